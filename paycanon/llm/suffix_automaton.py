"""A generalised suffix automaton over sequences of word codes (Blumer et al., TCS 1985)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from paycanon.llm import arrays

_LANE_WORDS = 256


class SuffixAutomaton:
    """Matches any contiguous word sequence from the given items and indexes which items contain each window.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. State 0 is the
    initial state. The automaton has fewer than two states and three transitions per input word.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int) -> None:
        transitions, links, lengths = _build_automaton(items)
        self._alphabet = max((max(item) for item in items if item), default=0) + 1
        self._shortest = min([window, *(len(item) for item in items if item)])
        self._longest = max(map(len, items), default=0)
        self._links = np.array(links)
        self._lengths = np.array(lengths)
        edges = [
            (state * self._alphabet + word, target)
            for state, outgoing in enumerate(transitions)
            for word, target in outgoing.items()
        ]
        self._keys, self._targets = (
            np.array(sorted(edges), np.int64).reshape(-1, 2).T.copy()
        )

        # All substrings of a state share the same end positions, so each state has at most one window.
        items_by_state = defaultdict(set)
        self._widths = np.zeros(len(links), np.int64)
        for item_index, item in enumerate(items):
            state, width = 0, min(window, len(item))
            for prefix_length, word in enumerate(item, 1):
                state = transitions[state][word]
                while lengths[links[state]] >= width:
                    state = links[state]
                if prefix_length >= width:
                    items_by_state[state].add(item_index)
                    self._widths[state] = width
        self._holder_bounds = arrays.counts_to_offsets(
            [len(items_by_state.get(state, ())) for state in range(len(links))]
        )
        self._holders = np.array(
            [
                item_index
                for state in sorted(items_by_state)
                for item_index in items_by_state[state]
            ],
            np.int64,
        )
        self._nearest_window = np.zeros(len(links), np.int64)
        for state in np.argsort(self._lengths)[1:]:
            self._nearest_window[state] = (
                state if self._widths[state] else self._nearest_window[links[state]]
            )

    def match(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word of the texts.

        An out-of-vocabulary word (code -1) resets the automaton, so the runs between such words are matched
        independently, as vectorised lanes. Runs too short for any window are skipped and keep length 0.
        """
        states = np.zeros(len(codes), np.int64)
        lengths = np.zeros(len(codes), np.int64)
        positions, output_starts, ends = self._lanes(codes, offsets)
        state, length = np.zeros_like(positions), np.zeros_like(positions)
        while len(positions):
            self._advance(state, length, codes[positions])
            in_output = positions >= output_starts
            states[positions[in_output]], lengths[positions[in_output]] = (
                state[in_output],
                length[in_output],
            )
            active = positions + 1 < ends
            positions, output_starts, ends, state, length = (
                x[active] for x in (positions + 1, output_starts, ends, state, length)
            )
        return states, lengths

    def windows(
        self, states: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the last word position, width and state of every window occurrence in :meth:`match` output."""
        positions = np.flatnonzero(lengths >= self._shortest)
        state = self._nearest_window[states[positions]]
        matches = [np.empty((2, 0), np.int64)]
        while len(positions := positions[state > 0]):
            state = state[state > 0]
            matches.append(
                np.stack([positions, state])[
                    :, self._widths[state] <= lengths[positions]
                ]
            )
            state = self._nearest_window[self._links[state]]
        positions, state = np.concatenate(matches, axis=1)
        return positions, self._widths[state], state

    def holders(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened indices of the items containing each state's window, and the item count per state."""
        counts = self._holder_bounds[states + 1] - self._holder_bounds[states]
        return (
            self._holders[arrays.concat_ranges(self._holder_bounds[states], counts)],
            counts,
        )

    def _lanes(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split runs of known words into lanes, with enough overlap to catch matches that cross a lane boundary."""
        runs = arrays.run_offsets(codes >= 0, arrays.offsets_to_row_indices(offsets))
        can_match = (codes[runs[:-1]] >= 0) & (np.diff(runs) >= self._shortest)
        starts = runs[:-1][can_match]
        ends = runs[1:][can_match]
        size = max(_LANE_WORDS, self._longest)
        counts = -((starts - ends) // size)
        starts = np.repeat(starts, counts)
        ends = np.repeat(ends, counts)
        output_starts = starts + size * arrays.concat_ranges(
            np.zeros_like(counts), counts
        )
        return (
            np.maximum(starts, output_starts - self._longest),
            output_starts,
            np.minimum(ends, output_starts + size),
        )

    def _advance(
        self, state: np.ndarray, length: np.ndarray, words: np.ndarray
    ) -> None:
        """Advance each lane by one word in place, following suffix links until a transition exists.

        This terminates because the initial state has a transition for every word in the items.
        """
        lanes = np.arange(len(words))
        while len(lanes):
            keys = state[lanes] * self._alphabet + words[lanes]
            edges = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            has_transition = self._keys[edges] == keys
            state[lanes] = np.where(
                has_transition, self._targets[edges], self._links[state[lanes]]
            )
            length[lanes] = np.where(
                has_transition, length[lanes] + 1, self._lengths[state[lanes]]
            )
            lanes = lanes[~has_transition]


def _build_automaton(
    items: Sequence[Sequence[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Return each state's transitions, suffix link and longest substring length."""
    transitions: list[dict[int, int]] = [{}]
    links, lengths = [-1], [0]

    def add_state(outgoing: dict[int, int], link: int, length: int) -> int:
        transitions.append(outgoing)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return the transition's target, cloning it if it has substrings longer than ``lengths[state] + 1``."""
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        links[target] = clone = add_state(
            dict(transitions[target]), links[target], lengths[state] + 1
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    for item in items:
        last = 0
        for word in item:
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state({}, 0, lengths[last] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, word)
    return transitions, links, lengths
