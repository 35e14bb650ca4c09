"""Weighted word shingles and their DartMinHash signatures (Christiani 2020).

For each shingle, a Poisson process seeded by its hash generates points ("darts") in a weight-by-rank plane. A dart
hits a text if it lies below the text's weight for that shingle. Each dart is hashed to one coordinate of the
signature, and each coordinate keeps the hit with the lowest rank. Two texts match in a coordinate with probability
equal to their weighted Jaccard similarity. The cost for n shingles and k coordinates is O(n + k log k), compared with
O(n k) for k independent hash functions.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import (
    combine,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    row_sums,
    lengths_to_row_indices,
    run_starts,
)
from halfstar.llm.frames import MAX_SLICE_ROWS
from halfstar.llm.words import Words, fold_case

# A key packs the text's index in its slice (high bits) and the shingle hash (low bits), so one sort groups by both.
_SHINGLE_BITS = 64 - (MAX_SLICE_ROWS - 1).bit_length()
# Ranks are fixed-point numbers with this many fractional bits.
_FRACTION_BITS = 48
_NO_DART = np.iinfo(np.uint64).max
# CDF of the Poisson distribution with mean 1, scaled to 53-bit integers.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(17)]) * 2.0**53
).astype(np.uint64)


@dataclass(frozen=True)
class WeightedShingles:
    """The distinct shingles of each text in a slice, as sorted keys. A shingle occurring n times has weight 1 + ln n."""

    keys: np.ndarray
    weights: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "WeightedShingles":
        """Build case-insensitive shingles. A text of under ``shingle_size`` words, even zero, becomes one shingle."""
        words = Words.of(fold_case(texts))
        hashes = words.hashes()
        has_full_window = words.remaining() >= shingle_size
        short_texts = np.flatnonzero(words.counts < shingle_size)
        word_counts = words.counts[short_texts]
        positional_hashes = combine(
            hashes[concat_ranges(words.offsets[short_texts], word_counts)],
            concat_ranges(0, word_counts),
        )
        shingles = np.concatenate(
            [
                rolling_hashes(hashes, shingle_size)[has_full_window],
                mix64(row_sums(positional_hashes, lengths_to_offsets(word_counts))),
            ]
        )
        text_idx = np.concatenate(
            [words.owners()[has_full_window], short_texts]
        ).astype(np.uint64)

        keys = np.sort(text_idx << _SHINGLE_BITS | shingles >> 64 - _SHINGLE_BITS)
        starts = run_starts(keys)
        return cls(
            keys[starts], 1 + np.log(np.diff(starts, append=len(keys))), len(texts)
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return (self.keys >> _SHINGLE_BITS).view(np.int64)

    @property
    def hashes(self) -> np.ndarray:
        """The hash of each shingle, independent of the text it occurs in."""
        return self.keys & (1 << _SHINGLE_BITS) - 1

    def totals(self) -> np.ndarray:
        """Return the total shingle weight of each text."""
        return np.bincount(self.owners, self.weights, self.n_texts)

    def similarity(self, other: "WeightedShingles") -> np.ndarray:
        """Compute the exact weighted Jaccard similarity of each text to the text at the same index in ``other``."""
        other_idx = np.minimum(
            np.searchsorted(other.keys, self.keys), len(other.keys) - 1
        )
        shared_weights = np.minimum(self.weights, other.weights[other_idx]) * (
            other.keys[other_idx] == self.keys
        )
        intersection = np.bincount(self.owners, shared_weights, self.n_texts)
        return intersection / (self.totals() + other.totals() - intersection)


def compute_signatures(shingles: WeightedShingles, n_hashes: int) -> np.ndarray:
    """Compute each text's signature: the minimum dart rank in each of ``n_hashes`` coordinates.

    A shingle's plane is divided into unit cells that hold one dart on average, indexed by strip along the weight axis
    and by level along the rank axis. Levels are scanned in ascending order, about k ln k + 2 k darts at a time, until
    every coordinate has a hit.
    """
    n_strips = np.ceil(shingles.weights).astype(np.int64)
    shingle_idx = lengths_to_row_indices(n_strips)
    lower_bounds = concat_ranges(0, n_strips)
    seeds = combine(shingles.hashes[shingle_idx], lower_bounds)
    text_idx = shingles.owners[shingle_idx]
    strip_coverage = shingles.weights[shingle_idx] - lower_bounds

    min_ranks = np.full((shingles.n_texts, n_hashes), _NO_DART, np.uint64)
    levels_per_pass = np.ceil(
        n_hashes * (math.log(n_hashes) + 2) / shingles.totals()
    ).astype(np.int64)
    levels_scanned = np.zeros(shingles.n_texts, np.int64)
    while len(seeds):
        n_levels = levels_per_pass[text_idx]
        strip_idx = lengths_to_row_indices(n_levels)
        levels = concat_ranges(levels_scanned[text_idx], n_levels)
        cell_hashes = combine(seeds[strip_idx], levels)
        n_darts = np.searchsorted(_POISSON_CDF, cell_hashes >> 11, side="right")
        cell_idx = lengths_to_row_indices(n_darts)
        darts = combine(cell_hashes[cell_idx], concat_ranges(1, n_darts))
        strip_idx = strip_idx[cell_idx]

        is_hit = (darts >> 32) * 2.0**-32 < strip_coverage[strip_idx]
        coordinates = ((darts & 0xFFFFFFFF) * n_hashes >> 32).view(np.int64)
        ranks = (
            levels[cell_idx].view(np.uint64) << _FRACTION_BITS
            | mix64(darts) >> 64 - _FRACTION_BITS
        )
        np.minimum.at(
            min_ranks.ravel(),
            (text_idx[strip_idx] * n_hashes + coordinates)[is_hit],
            ranks[is_hit],
        )

        levels_scanned += levels_per_pass
        is_incomplete = (min_ranks == _NO_DART).any(axis=1)[text_idx]
        seeds = seeds[is_incomplete]
        text_idx = text_idx[is_incomplete]
        strip_coverage = strip_coverage[is_incomplete]
    return min_ranks


def band_keys(
    shingles: WeightedShingles, n_bands: int, rows_per_band: int
) -> np.ndarray:
    """Compute each text's ``n_bands`` LSH band keys, each a hash of ``rows_per_band`` signature coordinates."""
    coordinate_hashes = combine(
        compute_signatures(shingles, n_bands * rows_per_band),
        np.arange(n_bands * rows_per_band),
    )
    return (
        coordinate_hashes.reshape(-1, n_bands, rows_per_band).sum(axis=2).view(np.int64)
    )
