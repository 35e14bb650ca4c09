"""Detect benchmark contamination in documents using sliding-window SimHash.

1. Fingerprint: compute a 64-bit SimHash (Charikar 2002) for each item-sized window at every word offset of every
   document. Window sizes are rounded down to a fixed set, and all windows of that size within an item are indexed, so
   a copy is detected at any offset. Windows of at most half the item's size are also indexed, at half the radius, to
   catch what full windows miss: excerpts, texts shorter than the item, and partially reworded copies.
2. Find candidates: the index is keyed on each of four 16-bit bands. Fingerprints within Hamming distance ``radius``
   differ by at most ``radius // 4`` bits in some band, so probing those neighbours finds all (Norouzi et al. 2012).
3. Verify: each candidate aligns the whole item with a document span. It matches if the exact weighted Jaccard
   similarity of word shingles between the item and that span, or its best subspan, reaches the threshold. The words
   surrounding an excerpt therefore do not lower its score.

The benchmark is sent to the tasks in blocks of bounded size, one at a time, and the corpus is scanned once per block.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from halfstar.llm.arrays import (
    combine,
    distinct,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    rolling_hashes,
    lengths_to_row_indices,
    run_starts,
    split_by_size,
)
from halfstar.llm.frames import (
    list_array,
    struct_array,
    text_digest,
    make_text_udf,
    unique_column_name,
    with_derived_columns,
)
from halfstar.llm.words import ALPHANUMERIC, Words, fold_case
from halfstar.operators.joins import lookup_join
from halfstar.operators.reshape import union_all
from halfstar.sources.scratch import materialize

HAMMING_RADIUS = 7
SIMILARITY_THRESHOLD = 0.5
SHINGLE_WORDS = 3
BLOCK_BYTES = 4 << 20
# Sizes grow by about a third. They are odd to avoid ties in the majority vote, and small enough for 8-bit counters.
WINDOW_SIZES = np.array([5, 7, 9, 13, 17, 23, 31, 41, 55, 73, 97, 129, 171, 227])
# Each size in use costs a search of the corpus, so half windows use fewer sizes.
HALF_WINDOW_SIZES = np.array([5, 7, 13, 31, 73])

_MATCHES_SCHEMA = "array<struct<item_id: long, first_word: long, similarity: double>>"
_KEY_BITS = 16
_NUM_KEYS = 64 // _KEY_BITS
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_SLICE_BYTES = 1 << 18
_MAX_BATCH_WORK = 1 << 19


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = HAMMING_RADIUS,
    threshold: float = SIMILARITY_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``leaks``, the benchmark items (``item_id``, ``text``) found in each document, and a ``contaminated`` flag.

    Each leak holds the item id and the ``first_word`` and ``similarity`` of its best match. Words are case-insensitive
    alphanumeric runs. The more items share a shingle, the lower its weight. An item of ten or more words is always
    compared with any text that contains half of its words in one unchanged run, which holds after any single edit.

    Each row is evaluated independently on its full text, regardless of its id. Null or empty texts are never flagged,
    and an empty benchmark flags nothing. Items under five words never match, as they could occur by chance. Duplicate
    items produce one leak each. Ties are broken by the earliest match. Empty input returns no rows.
    """
    *earlier_blocks, last_block = _split_benchmark(benchmark, block_bytes)

    def build_search_expr(block: tuple[DataFrame, DataFrame]) -> Column:
        indexed_block = _BenchmarkBlock(*(df.toArrow() for df in block), radius)
        return make_text_udf(
            partial(_search_block, indexed_block, threshold),
            _MATCHES_SCHEMA,
            _SLICE_BYTES,
        )("text")

    def build_output_columns(leaks: Column) -> dict[str, Column]:
        return {"leaks": sort_array(leaks), "contaminated": F.size(leaks) > 0}

    if not earlier_blocks:
        return with_derived_columns(
            docs, build_search_expr(last_block), build_output_columns
        )
    leaks_col = unique_column_name(docs, "leaks")
    searched_df = _run_leak_searches(
        docs, map(build_search_expr, earlier_blocks), leaks_col
    )
    return with_derived_columns(
        searched_df,
        concat(leaks_col, build_search_expr(last_block)),
        build_output_columns,
    ).drop(leaks_col)


def _run_leak_searches(
    docs: DataFrame, search_exprs: Iterator[Column], output_col: str
) -> DataFrame:
    """Run the searches sequentially, materialize matches per distinct text, and join them back as ``output_col``."""
    join_key = unique_column_name(docs, "digest")
    keyed_df = docs.withColumn(join_key, text_digest())
    match_dfs = [
        materialize(
            keyed_df.select(join_key, expr.alias(output_col))
            .where(F.size(output_col) > 0)
            .distinct()
        )
        for expr in search_exprs
    ]
    leaks_df = materialize(
        union_all(match_dfs)
        .groupBy(join_key)
        .agg(flatten(collect_list(output_col)).alias(output_col))
    )
    return (
        lookup_join(keyed_df, join_key, leaks_df)
        .withColumn(output_col, coalesce(output_col, array()))
        .drop(join_key)
    )


class WindowHasher:
    """Computes SimHash fingerprints for all windows over a sequence of word hashes, in constant time per window.

    Prefix counts for the 64 bits are packed as 8-bit counters, eight per integer. Counters overflow into their
    neighbours, but the overflow cancels out when subtracting across a window of fewer than 256 words.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        self._counts = np.zeros((8, len(hashes) + 1), np.uint64)
        for bit, counts in enumerate(self._counts):
            np.cumsum(hashes >> bit & _BYTE_LSB_MASK, out=counts[1:])

    def fingerprints(self, size: int) -> np.ndarray:
        """Return the bitwise majority of the word hashes in each window of ``size`` words."""
        result = np.zeros(max(self._counts.shape[1] - size, 0), np.uint64)
        majority_bias = _BYTE_LSB_MASK * np.uint64(127 - size // 2)
        for counts in self._counts:
            votes = counts[size:] - counts[: len(result)]
            votes += majority_bias
            votes &= _BYTE_LSB_MASK << 7
            result >>= 1
            result |= votes
        return result


class HammingIndex:
    """Finds all indexed 64-bit fingerprints within Hamming distance ``radius`` of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        bit_combinations = (
            bits
            for n in range(radius // _NUM_KEYS + 1)
            for bits in combinations(range(_KEY_BITS), n)
        )
        flip_masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint16
        )
        self._tables = []
        for keys in _split_fingerprints(fingerprints):
            neighbours = (keys[:, None] ^ flip_masks).ravel()
            counts = np.bincount(neighbours, minlength=1 << _KEY_BITS)
            entries = np.argsort(neighbours, kind="stable") // len(flip_masks)
            self._tables.append(
                (
                    counts > 0,
                    lengths_to_offsets(counts).astype(np.int32),
                    entries.astype(np.int32),
                )
            )

    def within_radius(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, fingerprint indices) for pairs within the radius. Pairs may repeat."""
        for keys, (occupied, offsets, entries) in zip(
            _split_fingerprints(queries), self._tables
        ):
            probe_indices = np.flatnonzero(occupied.take(keys))
            probe_keys = keys[probe_indices].astype(np.intp)
            bucket_starts = offsets.take(probe_keys)
            counts = offsets.take(probe_keys + 1) - bucket_starts
            for batch in split_by_size(counts, _MAX_BATCH_WORK):
                query_indices = np.repeat(probe_indices[batch], counts[batch])
                entry_indices = entries.take(
                    concat_ranges(bucket_starts[batch], counts[batch])
                )
                in_radius = (
                    np.bitwise_count(
                        queries.take(query_indices)
                        ^ self._fingerprints.take(entry_indices)
                    )
                    <= self._radius
                )
                yield query_indices[in_radius], entry_indices[in_radius]


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_KEYS).T


@dataclass(frozen=True)
class _WindowIndex:
    """An index of same-sized windows, with each window's item and its word offset within that item."""

    index: HammingIndex
    items: np.ndarray
    shifts: np.ndarray


class _BenchmarkBlock:
    """A block of benchmark items with their weighted shingles and indexed ``windows``, keyed by window size."""

    def __init__(self, items: pa.Table, shared: pa.Table, radius: int) -> None:
        words = _words(items["text"])
        hashes = words.hashes()
        item_indices = words.owners()
        remaining = words.remaining()
        self.ids = items["item_id"].combine_chunks()
        self.offsets = words.offsets
        self.lengths = words.counts
        self.shingles = rolling_hashes(hashes, SHINGLE_WORDS)
        self._shared = shared["shingle"].to_numpy().view(np.uint64)
        self._weights = np.append(1 / np.sqrt(shared["n_items"].to_numpy()), 1.0)

        hasher = WindowHasher(hashes)
        self.windows = defaultdict(list)
        for allowed_sizes, divisor in ((WINDOW_SIZES, 1), (HALF_WINDOW_SIZES, 2)):
            sizes = np.append(0, allowed_sizes)[
                np.searchsorted(allowed_sizes, self.lengths // divisor, side="right")
            ]
            for size in np.unique(sizes[sizes > 0]).tolist():
                starts = np.flatnonzero(
                    (sizes[item_indices] == size) & (remaining >= size)
                )
                index = HammingIndex(
                    hasher.fingerprints(size)[starts], radius // divisor
                )
                self.windows[size].append(
                    _WindowIndex(
                        index,
                        item_indices[starts],
                        starts - self.offsets[item_indices[starts]],
                    )
                )

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's weight: ``1 / sqrt(n_items)`` if several items share it, otherwise 1."""
        return self._weights[lookup_indices(self._shared, shingles)]


def _words(texts: pa.Array) -> Words:
    return Words.of(fold_case(texts), ALPHANUMERIC)


def _split_benchmark(
    benchmark: DataFrame, block_bytes: int
) -> list[tuple[DataFrame, DataFrame]]:
    """Return, per block of about ``block_bytes``, its items and the shingles they share with any other item."""
    items_df = benchmark.select(col("item_id").cast("long"), "text").where(
        octet_length("text") > 0
    )
    n_blocks = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    items_df = items_df.withColumn(
        "block", pmod(xxhash64("item_id", "text"), lit(n_blocks))
    )
    shingles_expr = make_text_udf(_distinct_shingles, "array<long>")("text")
    by_shingle = items_df.select(
        "block", explode(shingles_expr).alias("shingle")
    ).groupBy("shingle")
    shared = by_shingle.agg(
        count("*").alias("n_items"), collect_set("block").alias("blocks")
    ).where("n_items > 1")
    return [
        (
            items_df.where(col("block") == block_id),
            shared.where(array_contains("blocks", block_id)).drop("blocks"),
        )
        for block_id in range(n_blocks)
    ]


def _distinct_shingles(texts: pa.Array) -> pa.Array:
    words = _words(texts)
    is_complete = words.remaining() >= SHINGLE_WORDS
    shingles = rolling_hashes(words.hashes(), SHINGLE_WORDS)[is_complete]
    row_indices = words.owners()[is_complete]
    unique_indices = np.sort(distinct(combine(shingles, row_indices))[1])
    return list_array(
        np.searchsorted(row_indices[unique_indices], np.arange(len(texts) + 1)),
        shingles[unique_indices].view(np.int64),
    )


def _search_block(
    block: _BenchmarkBlock, threshold: float, texts: pa.Array
) -> pa.Array:
    words = _words(texts)
    hashes = words.hashes()
    matches = [
        _verify_alignments(block, threshold, words, hashes, batch)
        for batch in _batch_alignments(_find_candidate_alignments(block, words, hashes))
    ]
    docs, items, starts, similarity = map(np.concatenate, zip(*matches))

    order = np.lexsort((starts, -similarity, items, docs))
    best = order[run_starts((docs * len(block.ids) + items)[order])]
    first_words = starts[best] - words.offsets[docs[best]]
    leaks = struct_array(
        item_id=block.ids.take(items[best]),
        first_word=first_words,
        similarity=similarity[best],
    )
    return list_array(np.searchsorted(docs[best], np.arange(len(texts) + 1)), leaks)


def _find_candidate_alignments(
    block: _BenchmarkBlock, words: Words, hashes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield candidate alignments from fingerprint matches as three rows: document index, item index, start word."""
    hasher = WindowHasher(hashes)
    for size, window_indexes in block.windows.items():
        fingerprints = hasher.fingerprints(size)
        for windows in window_indexes:
            for starts, entries in windows.index.within_radius(fingerprints):
                if len(starts):
                    docs = np.searchsorted(words.offsets, starts, side="right") - 1
                    within_doc = starts + size <= words.offsets[docs + 1]
                    yield np.stack(
                        [docs, windows.items[entries], starts - windows.shifts[entries]]
                    )[:, within_doc]


def _batch_alignments(candidates: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield at least one batch of alignments. Batch size stays bounded even if all items share a passage."""
    buffer = np.empty((3, 0), np.int64)
    for alignments in candidates:
        if buffer.shape[1] >= _MAX_BATCH_WORK:
            yield buffer
            buffer = buffer[:, :0]
        buffer = np.concatenate([buffer, alignments], axis=1)
    yield buffer


def _verify_alignments(
    block: _BenchmarkBlock,
    threshold: float,
    words: Words,
    hashes: np.ndarray,
    alignments: np.ndarray,
) -> list[np.ndarray]:
    """Return the document, item, start word and similarity of each distinct alignment that reaches the threshold."""
    _, unique_indices = distinct(reduce(combine, alignments, np.uint64(0)))
    docs, items, aligned_starts = alignments[:, unique_indices]
    starts = np.maximum(aligned_starts, words.offsets[docs])
    lengths = (
        np.minimum(aligned_starts + block.lengths[items], words.offsets[docs + 1])
        - starts
    )
    batches = split_by_size(block.lengths[items], _MAX_BATCH_WORK)
    matches = [
        _find_best_matches(
            block, threshold, items[batch], hashes, starts[batch], lengths[batch]
        )
        for batch in batches
    ]
    starts, similarity = map(np.concatenate, zip(*matches))
    return [
        values[similarity >= threshold] for values in (docs, items, starts, similarity)
    ]


def _find_best_matches(
    block: _BenchmarkBlock,
    threshold: float,
    items: np.ndarray,
    hashes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word and similarity of each span, or of its best subspan if that scores higher."""
    comparison = _ShingleComparison(block, items, hashes, starts, lengths)
    starts = starts.copy()
    similarity = comparison.similarity.copy()
    # The item's containment in the full span is an upper bound on the similarity of any subspan.
    candidates = np.flatnonzero(
        (comparison.contained >= threshold) & (comparison.contained > similarity)
    )
    if len(candidates):
        subspan_offsets, subspan_lengths = comparison.best_parts(threshold)
        subspan_similarity = _ShingleComparison(
            block,
            items[candidates],
            hashes,
            starts[candidates] + subspan_offsets[candidates],
            subspan_lengths[candidates],
        ).similarity
        starts[candidates] += np.where(
            subspan_similarity > similarity[candidates], subspan_offsets[candidates], 0
        )
        similarity[candidates] = np.maximum(subspan_similarity, similarity[candidates])
    return starts, similarity


class _ShingleComparison:
    """Compares the shingles of each item with those of its aligned document span.

    ``similarity`` is the weighted Jaccard similarity. ``contained`` is the intersection weight over the item's weight.
    """

    def __init__(
        self,
        block: _BenchmarkBlock,
        items: np.ndarray,
        hashes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        n_item_shingles = block.lengths[items] - (SHINGLE_WORDS - 1)
        n_span_shingles = lengths - (SHINGLE_WORDS - 1)
        item_shingles = block.shingles[
            concat_ranges(block.offsets[items], n_item_shingles)
        ]
        span_shingles = rolling_hashes(
            hashes[concat_ranges(starts, lengths)], SHINGLE_WORDS
        )[concat_ranges(lengths_to_offsets(lengths)[:-1], n_span_shingles)]
        shingles = np.concatenate([item_shingles, span_shingles])
        pair_ids = np.concatenate(
            [
                lengths_to_row_indices(n_item_shingles),
                lengths_to_row_indices(n_span_shingles),
            ]
        )

        codes, unique_indices = distinct(combine(shingles, pair_ids))
        counts = [
            np.bincount(side, minlength=len(unique_indices))
            for side in np.split(codes, [len(item_shingles)])
        ]
        weights = block.weights(shingles[unique_indices])
        intersection = np.bincount(
            pair_ids[unique_indices], weights * np.minimum(*counts), len(items)
        )
        self.similarity = intersection / np.bincount(
            pair_ids[unique_indices], weights * np.maximum(*counts), len(items)
        )
        self.contained = intersection / np.bincount(
            pair_ids[unique_indices], weights * counts[0], len(items)
        )
        self._codes = codes[len(item_shingles) :]
        self._lengths = n_span_shingles
        self._in_item = counts[0]
        self._weights = weights

    def best_parts(self, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each span, the word offset and length of the subspan with the largest margin over the threshold.

        A subspan reaches the threshold if its matched weight minus ``threshold`` times its unmatched weight is at least
        ``threshold`` times the item's weight, so this is a maximum subarray problem. A shingle that occurs n times in
        the item matches only its first n occurrences in the span.
        """
        pair_ids = lengths_to_row_indices(self._lengths)
        shared = (
            pd.Series(self._codes).groupby(self._codes).cumcount().to_numpy()
            < self._in_item[self._codes]
        )
        gains = pd.Series(self._weights[self._codes] * np.where(shared, 1, -threshold))
        inclusive_sums = gains.groupby(pair_ids).cumsum()
        exclusive_sums = inclusive_sums - gains
        last = (
            (inclusive_sums - exclusive_sums.groupby(pair_ids).cummin())
            .groupby(pair_ids)
            .idxmax()
            .to_numpy()
        )
        first = (
            exclusive_sums.where(exclusive_sums.index <= last[pair_ids], np.inf)
            .groupby(pair_ids)
            .idxmin()
            .to_numpy()
        )
        return (
            first - lengths_to_offsets(self._lengths)[:-1],
            last - first + SHINGLE_WORDS,
        )
