"""Suffix array construction with the DC3 difference-cover algorithm (Kärkkäinen, Sanders and Burkhardt, JACM 2006)."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a non-negative integer array, in lexicographic order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    padded = np.zeros(size + 3, np.int64)
    np.add(symbols, 1, out=padded[:size], dtype=np.int64)
    base = max(int(padded.max()), size) + 2
    pairs = padded[:-1] * base + padded[1:]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort and rank the triples at the sample positions (those not divisible by 3).
    # The first half of the sample ends with a padded triple, which acts as a sentinel between the halves.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    n_mod1 = (size + 2) // 3
    triples = pairs[sample] * base + padded[sample + 2]
    order = np.argsort(triples)
    sorted_ranks = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if sorted_ranks[-1] < len(sample):
        triple_ranks = np.empty_like(sorted_ranks)
        triple_ranks[order] = sorted_ranks
        order = suffix_array(triple_ranks)
    sample, is_mod1 = sample[order], order < n_mod1
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Any two suffixes both reach sample positions within two symbols, where they can be compared by rank.
    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return padded[starts] * base + rank[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * base + rank[starts + 2]

    non_sample = 3 * np.argsort(one_symbol_key(np.arange(0, size, 3)))
    positions = np.arange(len(non_sample))
    positions += np.searchsorted(
        one_symbol_key(sample[is_mod1]), one_symbol_key(non_sample)
    )
    positions += np.searchsorted(
        two_symbol_key(sample[~is_mod1]), two_symbol_key(non_sample)
    )
    merged = np.full(len(sample) + len(non_sample), -1)
    merged[positions] = non_sample
    merged[merged < 0] = sample
    return merged[-size:]
