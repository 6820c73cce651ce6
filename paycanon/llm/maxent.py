"""A hashed maximum-entropy language model with a class-factored softmax.

Based on Goodman, "Classes for fast maximum entropy training" (2001), and Mikolov et al., "Strategies
for training large scale neural network language models" (2011).

A word is predicted hierarchically: its class, its subclass, and then the word itself, each by a softmax
over ``fan_out`` choices. Words are the leaves of this tree, ordered by frequency. The last class holds a
subtree of rare words, whose depth grows with the vocabulary. Each softmax adds the weights of hashed
context features to the unigram log-probabilities, so a model with zero weights is the unigram model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from paycanon.llm import arrays

_BATCH_TOKENS = 2048
_FEATURE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Cap each feature's per-batch update at this multiple of its mean gradient to keep frequent features stable.
_MAX_BATCH_STEP = 1.0
_WARM_UP_COUNT = 16


@dataclass(frozen=True)
class ModelShape:
    """The context features and dimensions of a model.

    Attributes:
        contexts: Lookback distances of each feature's words. Defaults to a bigram, a trigram and a skip bigram.
        depth: Number of softmax levels on the path to a shortlist word.
        table_bits: Each feature has ``2**table_bits`` hashed weight rows per level.
    """

    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    fan_out: int = 16
    depth: int = 3
    table_bits: int = 15

    @property
    def shortlist(self) -> int:
        """The number of words outside the last class, which is also the index of that class's first leaf."""
        return (self.fan_out - 1) * self.fan_out ** (self.depth - 1)


@dataclass(frozen=True)
class MaxEntModel:
    shape: ModelShape
    priors: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def unigram(cls, shape: ModelShape, probabilities: np.ndarray) -> MaxEntModel:
        """Build an untrained model from leaf probabilities. An extra leaf holds the remaining probability mass."""
        mass = np.zeros(max(len(probabilities), shape.shortlist) + 1, np.float32)
        mass[: len(probabilities)], mass[len(probabilities)] = probabilities, max(
            1 - probabilities.sum(), 1e-15
        )
        head = np.zeros(shape.fan_out**shape.depth)
        tail = mass[shape.shortlist :]
        head[: shape.shortlist], head[shape.shortlist] = mass[
            : shape.shortlist
        ], tail.sum(dtype=np.float64)
        priors = _tree_priors(head, shape.fan_out) + _tree_priors(tail, shape.fan_out)
        n_rows = len(priors) * len(shape.contexts) << shape.table_bits
        return cls(shape, priors, np.zeros((n_rows, shape.fan_out), np.float32))

    def features(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Hash the preceding tokens for each context and position. ``token_ids`` must be 64-bit integers."""
        return np.stack(
            [
                self._context_hashes(token_ids, offsets, context)
                for context in self.shape.contexts
            ]
        )

    def gains(
        self,
        leaves: np.ndarray,
        offsets: np.ndarray,
        features: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each text's gain in log10 probability over the unigram model.

        ``features`` may be omitted when the leaf indices are also the token IDs.
        """
        features = self.features(leaves, offsets) if features is None else features
        return arrays.row_sums(self.token_gains(leaves, features), offsets)

    def token_gains(self, leaves: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return each token's gain in log10 probability over the unigram model."""
        gains = np.zeros(len(leaves))
        for positions, weight_rows, prior, targets in self._decisions(leaves, features):
            odds, normalizer = self._odds(weight_rows, prior)
            gains[positions] += np.log10(
                odds[np.arange(len(positions)), targets] / normalizer
            )
        return gains

    def learn(
        self,
        leaves: np.ndarray,
        features: np.ndarray,
        usage: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Run gradient ascent on the log-likelihood, in place. ``usage`` counts the uses of each weight row."""
        flat_weights = self.weights.reshape(-1)
        columns = np.arange(self.shape.fan_out)
        for positions, weight_rows, prior, targets in self._decisions(leaves, features):
            odds, normalizer = self._odds(weight_rows, prior)
            gradient = odds * prior / -normalizer[:, None]
            gradient[np.arange(len(positions)), targets] += 1
            for feature_rows in weight_rows:
                before = usage[feature_rows]
                np.add.at(usage, feature_rows, 1)
                after = usage[feature_rows]
                step = np.minimum(
                    learning_rate / np.sqrt(after + _WARM_UP_COUNT),
                    _MAX_BATCH_STEP / (after - before),
                )
                update = gradient * step.astype(np.float32)[:, None]
                np.add.at(
                    flat_weights,
                    ((feature_rows * len(columns))[:, None] + columns).ravel(),
                    update.ravel(),
                )

    def _odds(
        self, weight_rows: np.ndarray, prior: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        logits = self.weights.take(weight_rows[0], axis=0)
        for feature_rows in weight_rows[1:]:
            logits += self.weights.take(feature_rows, axis=0)
        odds = np.exp(logits.clip(-40, 40, out=logits), out=logits)
        return odds, np.einsum("ij,ij->i", odds, prior)

    def _decisions(
        self, leaves: np.ndarray, features: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of softmax inputs: token positions, weight row indices per feature, priors and targets."""
        shape = self.shape
        head = np.flatnonzero(leaves < shape.shortlist)
        tail = np.flatnonzero(leaves >= shape.shortlist)
        for level, priors in enumerate(self.priors):
            if level < shape.depth:
                positions = head if level else np.arange(len(leaves))
                children = np.minimum(
                    leaves[positions], shape.shortlist
                ) // shape.fan_out ** (shape.depth - 1 - level)
            else:
                positions = tail
                children = (leaves[positions] - shape.shortlist) // shape.fan_out ** (
                    len(self.priors) - 1 - level
                )
            nodes = children // shape.fan_out
            targets = children - nodes * shape.fan_out
            hashes = (
                features.take(positions, axis=1) + nodes.view(np.uint64)
            ) * _FEATURE_MULTIPLIER
            table_offsets = (
                level * len(features) + np.arange(len(features))[:, None]
                << shape.table_bits
            )
            weight_rows = (hashes >> np.uint64(64 - shape.table_bits)).view(
                np.int64
            ) + table_offsets
            for start in range(0, len(positions), _BATCH_TOKENS):
                batch = slice(start, start + _BATCH_TOKENS)
                yield positions[batch], weight_rows[:, batch], priors.take(
                    nodes[batch], axis=0
                ), targets[batch]

    @staticmethod
    def _context_hashes(
        token_ids: np.ndarray, offsets: np.ndarray, context: tuple[int, ...]
    ) -> np.ndarray:
        hashes = np.zeros(len(token_ids), np.uint64)
        for distance in context:
            lagged_ids = np.roll(token_ids, distance) + 2
            lagged_ids[
                arrays.concat_ranges(
                    offsets[:-1], np.minimum(np.diff(offsets), distance)
                )
            ] = 1
            hashes = arrays.mix64(hashes + lagged_ids.view(np.uint64))
        return hashes


def _tree_priors(mass: np.ndarray, fan_out: int) -> list[np.ndarray]:
    """Compute each node's distribution over its children, root level first. Zero-mass nodes get a uniform one."""
    priors = []
    while len(mass) > 1:
        children = np.pad(mass, (0, -len(mass) % fan_out)).reshape(-1, fan_out)
        mass = children.sum(axis=1)
        probabilities = np.full(children.shape, 1 / fan_out, np.float32)
        priors.insert(
            0,
            np.divide(
                children, mass[:, None], out=probabilities, where=mass[:, None] > 0
            ),
        )
    return priors
