"""Hashing and ragged-array helpers for the NumPy code that runs inside tasks.

A ragged array is a flat array plus ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from itertools import pairwise

import numpy as np
import pandas as pd

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one, so that every bit depends on all others."""
    mixed = values + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine(hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """One hash for each pair of a hash and an integer."""
    return mix64(hashes + numbers.astype(np.uint64) * GOLDEN_RATIO_64)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` values from each position on. Near the end it covers those that are left."""
    rolled = hashes.copy()
    for shift in range(1, width):
        rolled *= _MIX_MULTIPLIERS[0]
        rolled[:-shift] += hashes[shift:]
    return mix64(rolled)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """The row of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row's elements, which may be vectors; zero for an empty row."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], axis=0)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut rows into stretches whose sizes add up to ``limit``, or exceed it by the last row. There is always one."""
    if sizes.sum() < limit:
        return [slice(0, len(sizes))]
    cuts = run_starts(lengths_to_offsets(sizes)[:-1] // limit)[1:].tolist()
    return [slice(start, stop) for start, stop in pairwise([0, *cuts, len(sizes)])]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct values: each element's number, and for each number one element's position."""
    codes, uniques = pd.factorize(values)
    examples = np.empty(len(uniques), np.int64)
    examples[codes] = np.arange(len(values))
    return codes, examples


def lookup_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value stands among the distinct ``keys``; -1 if it is not there."""
    return pd.Index(keys).get_indexer(values)


def group_minima(codes: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """The least integer value for each code."""
    minima = np.full(n_groups, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minima, codes, values)
    return minima


def group_sums(codes: np.ndarray, vectors: np.ndarray, n_groups: int) -> np.ndarray:
    """The sum of the vectors for each code."""
    return np.stack(
        [np.bincount(codes, column, n_groups) for column in vectors.T], axis=1
    )
