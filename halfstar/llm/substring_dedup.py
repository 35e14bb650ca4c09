"""Remove substrings that also occur in an earlier document, using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half the minimum match length, so every duplicate contains at
least one complete block.

1. Index the blocks, and probe the index with every block-sized rolling window.
2. Extend each hit in both directions by comparing the windows of the minimum match length that contain it.
3. Merge the windows that occur in an earlier document into maximal spans, and remove those spans.

Hits are never joined pairwise. Both comparisons group by hash after deduplicating within each bucket of documents, so
a passage shared by a third of the corpus costs one entry per bucket. All hashes that a bucket sends to one hash
partition are packed into a single row, at four bytes per probe. The texts are shuffled once and read three times.

Two windows are considered equal if they have the same 64-bit hash and the same hash partition, which is chosen by a
second hash. There are as many hash partitions as buckets, so the false positive rate per window, about one in 10**13,
does not grow with the corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfstar.llm.arrays import (
    combine,
    distinct,
    group_minima,
    mix64,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    rolling_hashes,
    run_starts,
)
from halfstar.llm.buckets import bucket_documents
from halfstar.llm.frames import list_array, struct_array
from halfstar.llm.words import Words
from halfstar.session import get_shuffle_partitions

BUCKET_BYTES = 4 << 20

# Probe bit flags: the probe is a block of some document; it occurs in multiple documents of the sending bucket.
_IS_BLOCK, _IS_SHARED = 1, 2

_PACKET_SCHEMA = "address long, sender long, keys binary, values binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, length: long>>, kept_text string"


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 13, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also occurs in a document with a smaller id.

    Texts are split on ASCII whitespace, and words are compared without normalisation using 64-bit hashes of whole
    windows. Matching runs against the original texts, so the first document that contains a passage keeps it.

    Returns:
        One row per input row, with ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` (zero-based
        start word and length), and ``kept_text``, the remaining words joined by spaces. Other columns are ignored.
        A null text has no words. Rows with the same id are not deduplicated against each other, and rows with a null
        id are excluded from matching. Texts are never truncated, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = docs.select(col("doc_id").cast("long"), "text")
    buckets = bucket_documents(
        texts, bucket_bytes, min_buckets=get_shuffle_partitions(docs.sparkSession)
    )
    search = _DuplicateSearch(min_words, buckets.count)
    by_bucket = (
        buckets.rows.select("bucket", "record.*")
        .repartition("bucket")
        .groupBy("bucket")
    )

    def cogroup_with_matches(
        packets: DataFrame, find_matches: Callable[[pa.Table], pa.Table]
    ):
        return by_bucket.cogroup(
            packets.groupBy("address")
            .applyInArrow(find_matches, _PACKET_SCHEMA)
            .groupBy("address")
        )

    probes = by_bucket.applyInArrow(lambda rows: search.probe(rows), _PACKET_SCHEMA)
    windows = cogroup_with_matches(probes, _find_probe_matches).applyInArrow(
        lambda rows, hits: search.extend(rows, hits), _PACKET_SCHEMA
    )
    return cogroup_with_matches(windows, _find_earlier_occurrences).applyInArrow(
        lambda rows, duplicates: search.cut(rows, duplicates), _RESULT_SCHEMA
    )


class _HashedBucket:
    """The hashed words of one bucket of documents."""

    def __init__(self, rows: pa.Table) -> None:
        self.number = rows["bucket"][0].as_py()
        self.words = Words.of(rows["text"])
        self.hashes = self.words.hashes()
        self.doc_ids = np.repeat(
            rows["doc_id"].fill_null(0).to_numpy(), self.words.counts
        )
        self._room = self.words.remaining() * np.repeat(
            rows["doc_id"].is_valid().to_numpy(), self.words.counts
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each window of ``width`` words within a document with a non-null id."""
        starts = np.flatnonzero(self._room >= width)
        return starts, rolling_hashes(self.hashes, width)[starts]

    def first_ids(
        self, starts: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's index into the distinct hashes, those hashes, and the minimum document id per hash."""
        codes, unique_indices = distinct(hashes)
        return (
            codes,
            hashes[unique_indices],
            group_minima(codes, self.doc_ids[starts], len(unique_indices)),
        )


@dataclass(frozen=True)
class _DuplicateSearch:
    """The three deduplication passes over a bucket of documents."""

    min_words: int
    n_ranges: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def probe(self, rows: pa.Table) -> pa.Table:
        """Emit the bucket's distinct probes, flagging those that are also index blocks."""
        bucket = _HashedBucket(rows)
        starts, keys = self._probes(bucket)
        codes, keys, first_ids = bucket.first_ids(starts, keys)
        flags = np.zeros(len(keys), np.uint8)
        flags[
            codes[concat_ranges(0, bucket.words.counts)[starts] % self.block_words == 0]
        ] = _IS_BLOCK
        flags[codes[bucket.doc_ids[starts] > first_ids[codes]]] |= _IS_SHARED
        # Sort by flags, since runs of equal values compress well.
        order = np.argsort(flags, kind="stable")
        return _encode_packets(
            (keys >> 32)[order],
            bucket.number,
            keys.astype(np.uint32)[order],
            flags[order],
        )

    def extend(self, rows: pa.Table, hits: pa.Table) -> pa.Table:
        """Emit the full-length windows that contain a hit, each with its two smallest document ids in this bucket."""
        bucket = _HashedBucket(rows)
        senders, short_keys, _ = _decode_packets(hits, np.uint32)
        starts, keys = self._probes(bucket)
        is_hit = np.zeros(len(bucket.words), bool)
        probes = np.zeros(len(bucket.words), np.uint64)
        is_hit[starts] = (
            lookup_indices(senders.astype(np.uint64) << 32 | short_keys, keys) >= 0
        )
        probes[starts] = keys
        hit_prefix_sums = lengths_to_offsets(is_hit)
        last_probe_offset = self.min_words - self.block_words

        starts, hashes = bucket.windows(self.min_words)
        contains_hit = (
            hit_prefix_sums[starts + last_probe_offset + 1] > hit_prefix_sums[starts]
        )
        starts = starts[contains_hit]
        hashes = hashes[contains_hit]
        codes, keys, first_ids = bucket.first_ids(starts, hashes)
        # Partition by the window's first and last probes, which together cover all of its words.
        addresses = np.empty_like(keys)
        addresses[codes] = (
            combine(mix64(probes[starts]), probes[starts + last_probe_offset])
            % self.n_ranges
        )

        is_duplicate = bucket.doc_ids[starts] > first_ids[codes]
        _, shared_codes, second_ids = bucket.first_ids(
            starts[is_duplicate], codes[is_duplicate]
        )
        output_codes = np.concatenate([np.arange(len(keys)), shared_codes])
        return _encode_packets(
            addresses[output_codes],
            bucket.number,
            keys[output_codes],
            np.concatenate([first_ids, second_ids]),
        )

    def cut(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Merge the windows first seen in an earlier document into spans, and remove those spans."""
        bucket = _HashedBucket(rows)
        words = bucket.words
        _, keys, first_ids = _decode_packets(duplicates, np.uint64)
        _, unique_indices = distinct(keys)
        starts, hashes = bucket.windows(self.min_words)
        match_indices = lookup_indices(keys[unique_indices], hashes)
        starts = starts[match_indices >= 0]
        match_indices = match_indices[match_indices >= 0]
        starts = starts[
            first_ids[unique_indices[match_indices]] < bucket.doc_ids[starts]
        ]

        deltas = np.zeros(len(words) + 1, np.int32)
        deltas[starts] = 1
        deltas[starts + self.min_words] -= 1
        is_removed = np.cumsum(deltas[:-1]) > 0
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(is_removed)[words.offsets]),
                "spans": _get_removed_spans(words, is_removed),
                "kept_text": words.joined(~is_removed).cast(pa.string()),
            }
        )

    def _probes(self, bucket: _HashedBucket) -> tuple[np.ndarray, np.ndarray]:
        """Return each block-sized window's start index and a key made of its hash partition and 32 more hash bits.

        A false positive, about one probe in 50,000, only costs an extension that finds no match.
        """
        starts, hashes = bucket.windows(self.block_words)
        return starts, (hashes >> 32) % self.n_ranges << 32 | hashes & 0xFFFFFFFF


def _find_probe_matches(packets: pa.Table) -> pa.Table:
    """Return the probes that match an index block and occur in multiple documents, addressed to their senders."""
    senders, keys, flags = _decode_packets(packets, np.uint32, np.uint8)
    block_indices = lookup_indices(np.unique(keys[flags & _IS_BLOCK > 0]), keys)
    senders, keys, flags, block_indices = (
        values[block_indices >= 0] for values in (senders, keys, flags, block_indices)
    )
    is_hit = (np.bincount(block_indices)[block_indices] > 1) | (flags & _IS_SHARED > 0)
    return _encode_packets(senders[is_hit], packets["address"][0].as_py(), keys[is_hit])


def _find_earlier_occurrences(packets: pa.Table) -> pa.Table:
    """Return each window first seen in an earlier document with that document's id, addressed to its sender."""
    senders, keys, doc_ids = _decode_packets(packets, np.uint64)
    codes, unique_indices = distinct(keys)
    first_ids = group_minima(codes, doc_ids, len(unique_indices))[codes]
    is_duplicate = doc_ids > first_ids
    return _encode_packets(
        senders[is_duplicate],
        packets["address"][0].as_py(),
        keys[is_duplicate],
        first_ids[is_duplicate],
    )


def _get_removed_spans(words: Words, is_removed: np.ndarray) -> pa.Array:
    """Return the spans of consecutive removed words in each text."""
    positions = np.flatnonzero(is_removed)
    text_indices = words.owners()[positions]
    run_offsets = run_starts(positions - np.arange(len(positions)) + text_indices)
    starts = positions[run_offsets] - words.offsets[text_indices[run_offsets]]
    lengths = np.diff(run_offsets, append=len(positions))
    return list_array(
        np.searchsorted(positions[run_offsets], words.offsets),
        struct_array(start=starts, length=lengths),
    )


def _encode_packets(
    addresses: np.ndarray,
    sender: int,
    keys: np.ndarray,
    values: np.ndarray | None = None,
) -> pa.Table:
    """Encode keys and values as binary columns, with one row per destination address."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    group_starts = run_starts(addresses[order])
    offsets = np.append(group_starts, len(order))

    def to_binary_array(payload: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer((offsets * payload.itemsize).astype(np.int32)),
            pa.py_buffer(payload[order]),
        ]
        return pa.Array.from_buffers(pa.binary(), len(group_starts), buffers)

    return pa.table(
        {
            "address": addresses[order[group_starts]].astype(np.int64),
            "sender": np.full(len(group_starts), sender, np.int64),
            "keys": to_binary_array(keys),
            "values": (
                pa.repeat(b"", len(group_starts))
                if values is None
                else to_binary_array(values)
            ),
        }
    )


def _decode_packets(
    packets: pa.Table, key_type: type, value_type: type = np.int64
) -> tuple[np.ndarray, ...]:
    """Decode rows produced by :func:`_encode_packets` into arrays of senders, keys and values."""
    keys = packets["keys"].to_pylist()
    values = packets["values"].to_pylist()
    counts = np.fromiter(map(len, keys), np.int64) // np.dtype(key_type).itemsize
    senders = np.repeat(packets["sender"].to_numpy(), counts)
    return (
        senders,
        np.frombuffer(b"".join(keys), key_type),
        np.frombuffer(b"".join(values), value_type),
    )
