"""Hashed bag-of-features vectors for documents, used as input to the linear classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import mix64, lengths_to_row_indices, run_starts
from halfstar.llm.words import Words

FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS

_ENTRY_DTYPE = np.dtype([("feature", "<u2"), ("value", "<f2")])


@dataclass(frozen=True)
class Bags:
    """A sparse matrix with one row per document, stored as a ragged array of (``feature``, ``value``) entries."""

    offsets: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, row_indices: np.ndarray, hashes: np.ndarray, n_rows: int) -> "Bags":
        """Count hashed features per row. Values are square roots of relative frequencies, so bags have unit L2 norm."""
        keys = np.sort(
            row_indices << FEATURE_BITS | (hashes & NUM_FEATURES - 1).view(np.int64)
        )
        starts = run_starts(keys)
        rows = keys[starts] >> FEATURE_BITS
        entries = np.empty(len(starts), _ENTRY_DTYPE)
        entries["feature"] = keys[starts] & NUM_FEATURES - 1
        entries["value"] = np.sqrt(
            np.diff(starts, append=len(keys))
            / np.bincount(row_indices, minlength=n_rows)[rows]
        )
        return cls(np.searchsorted(rows, np.arange(n_rows + 1)), entries)

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Bags":
        """Featurize whole texts using each word, its two-byte suffix, and whether it repeats the previous word."""
        words = Words.of(texts)
        row_indices = words.owners()
        hashes = words.hashes()
        repeats = np.flatnonzero(
            (hashes[1:] == hashes[:-1]) & (row_indices[1:] == row_indices[:-1])
        )
        features = np.concatenate(
            [hashes, mix64(words.endings(2)), np.zeros(len(repeats), np.uint64)]
        )
        return cls.of(
            np.concatenate([row_indices, row_indices, row_indices[repeats]]),
            features,
            len(texts),
        )

    @classmethod
    def of_hash_lists(cls, hash_lists: pa.Array) -> "Bags":
        """Build bags from lists of features already hashed by Spark."""
        hashes = pc.list_flatten(hash_lists).to_numpy().view(np.uint64)
        return cls.of(
            lengths_to_row_indices(pc.list_value_length(hash_lists).to_numpy()),
            hashes,
            len(hash_lists),
        )

    @classmethod
    def unpack(cls, packed: pa.Array) -> "Bags":
        """Deserialize bags produced by :meth:`pack`."""
        rows = packed.to_pylist()
        return cls(
            np.cumsum([0, *map(len, rows)]) // _ENTRY_DTYPE.itemsize,
            np.frombuffer(b"".join(rows), _ENTRY_DTYPE),
        )

    def pack(self) -> pa.Array:
        """Serialize each bag to a binary value."""
        byte_offsets = (self.offsets * _ENTRY_DTYPE.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(self.entries.tobytes()),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the entries in coordinate (COO) format: row indices, features and values."""
        return (
            lengths_to_row_indices(np.diff(self.offsets)),
            self.entries["feature"],
            self.entries["value"].astype(np.float32),
        )

    def dense(self, features: np.ndarray) -> np.ndarray:
        """Return a dense matrix with one column for each of the given features."""
        feature_to_column = np.full(NUM_FEATURES, -1, np.int32)
        feature_to_column[features] = np.arange(len(features))
        rows, entry_features, values = self.cells()
        selected = np.flatnonzero(feature_to_column[entry_features] >= 0)
        matrix = np.zeros((len(self), len(features)), np.float32)
        matrix[rows[selected], feature_to_column[entry_features[selected]]] = values[
            selected
        ]
        return matrix


def packed_content(texts: pa.Array) -> pa.Array:
    """Featurize each text and serialize it to a binary value of at most 256 KiB, regardless of text length."""
    return Bags.of_texts(texts).pack()
