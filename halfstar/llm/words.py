"""Vectorised tokenisation and word hashing for a batch of texts, working directly from its Arrow buffer."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import (
    combine,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    lengths_to_row_indices,
)

# Lookup tables of the bytes that count as part of a word. Non-ASCII characters always count.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
ALPHABETIC = bytes(byte > 127 or bytes([byte]).isalpha() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def fold_case(texts: pa.Array) -> pa.Array:
    """Lowercase texts and expand sharp s to "ss" for case-insensitive comparison."""
    return pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    Attributes:
        data: The concatenated UTF-8 bytes of the texts, each followed by a space.
        text_starts: The byte offset of each text in ``data``, followed by the offset just past the last text's space.
        starts, ends: The byte range of each word in ``data``.
        offsets: The index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> "Words":
        """Tokenise texts into runs of ``word_bytes``. A null text has no words."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        text_starts = 1 + lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64) + 1
        )
        # Pad the buffer so that an eight-byte read from any position in a text stays in bounds.
        buffer = b" ".join([b"", *encoded, b" " * 8])
        is_word_byte = np.frombuffer(buffer.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            np.frombuffer(buffer, np.uint8),
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_row_indices(self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def read(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each position in ``data`` as a little-endian integer."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def endings(self, length: int) -> np.ndarray:
        """Return the last ``length`` bytes of each word, or the whole word if shorter, as an integer."""
        suffix_starts = np.maximum(self.starts, self.ends - length)
        return self.read(suffix_starts, self.ends - suffix_starts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        lengths = self.ends - self.starts
        hashes = combine(self.read(self.starts, lengths), lengths)
        long_indices = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = combine(
            mix64(
                self.read(
                    self.starts[word_indices] + chunk_offsets,
                    lengths[word_indices] - chunk_offsets,
                )
            ),
            chunk_offsets,
        )
        hashes[long_indices] = mix64(
            hashes[long_indices]
            + row_sums(tail_hashes, lengths_to_offsets(n_tail_chunks))
        )
        return hashes

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by ``keep_mask`` with single spaces."""
        starts = self.starts[keep_mask]
        ends = self.ends[keep_mask]
        offsets = lengths_to_offsets(keep_mask)[self.offsets]
        has_separator = np.ones(len(starts), bool)
        has_separator[offsets[1:][np.diff(offsets) > 0] - 1] = False

        data = self.data.copy()
        data[ends] = ord(" ")
        deltas = np.zeros(len(data), np.int8)
        deltas[starts] = 1
        deltas[ends + has_separator] -= 1
        content = data[np.cumsum(deltas, dtype=np.int8).view(bool)]
        byte_offsets = lengths_to_offsets(ends + has_separator - starts)[offsets]
        return pa.LargeStringArray.from_buffers(
            len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(content)
        )
