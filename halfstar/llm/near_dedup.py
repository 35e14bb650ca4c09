"""Near-duplicate detection using banded DartMinHash signatures (LSH) and exact weighted Jaccard similarity.

1. Exact duplicates are collapsed into a single node before any join.
2. Nodes whose signatures match in a band share a bucket. Buckets of two are compared directly. Across its larger
   buckets, a node is compared only with the lowest node id. Verified pairs are merged into connected components.
3. A bucket that still spans several components may contain missed edges, so its nodes go through an exact prefix filter
   (Xiao et al. 2008). Each node is first compared with the best candidate per shingle, which merges clusters of
   variants around a single centre. Clusters with many centres are merged by sampling a few components per shingle,
   repeated while it yields many merges. Only components still separate after that are compared exhaustively.

No bucket is capped or expanded into all pairs, whether its size comes from near-duplicates or a common passage. Counts
use partial aggregation, and joins on potentially skewed keys are between materialized tables, which Spark can split.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    first,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.components import connected_components
from halfstar.llm.dart_minhash import WeightedShingles, band_keys
from halfstar.llm.frames import list_array, slice_by_bytes, text_digest, make_text_udf
from halfstar.operators.joins import prefilter_lookup_table
from halfstar.sources.scratch import materialize

# Tolerance so that floating-point error in sums does not drop a pair exactly at the threshold.
_EPSILON = 1e-9

# Components sampled per shingle in each round. Sampling stops once a round contributes at most this share of merges.
_NUM_SAMPLED_PARTNERS = 4
_FINAL_SAMPLING_SHARE = 0.1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    With the defaults, LSH misses 1 in 20,000 pairs at the threshold and 1 in 5 billion at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5

    def band_keys(self, texts: pa.Array) -> pa.Array:
        """Return the LSH bucket keys for each text."""
        keys = band_keys(
            WeightedShingles.of(texts, self.shingle_words), self.bands, self.rows
        )
        return list_array(np.arange(len(texts) + 1) * self.bands, keys.ravel())

    def holds(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each pair of texts meets the similarity threshold."""
        left, right = (
            WeightedShingles.of(texts, self.shingle_words)
            for texts in (left_texts, right_texts)
        )
        return pa.array(left.similarity(right) >= self.threshold - _EPSILON)

    def shingle_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode each ``node``'s ``text`` into distinct ``shingle`` rows with ``weight`` and the text's ``total``."""
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                shingles = WeightedShingles.of(batch["text"][chunk], self.shingle_words)
                nodes = batch["node"][chunk].take(shingles.owners)
                totals = shingles.totals()[shingles.owners]
                hashes = shingles.hashes.view(np.int64)
                yield pa.record_batch(
                    {
                        "node": nodes,
                        "shingle": hashes,
                        "weight": shingles.weights,
                        "total": totals,
                    }
                )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``group_id`` (the lowest id in its group) and ``is_duplicate``.

    A group is a connected component of near-duplicate pairs. Texts are split on ASCII whitespace and compared in full,
    case-insensitively. Every document in a group except the first is marked as a duplicate.

    Null text is treated as empty. Texts shorter than one shingle are grouped only if their words match. Null ids sort
    last, and ties on id are broken by text digest; rows with the same id and text get the same result.
    Other columns are ignored, and empty input returns no rows.
    """
    groups = _build_duplicate_groups(docs, similarity)
    grouped_docs = docs.select("doc_id", _digest_column()).join(
        groups, "digest", "left"
    )
    is_first = col("leads") & col("doc_id").eqNullSafe(col("first_id"))
    return grouped_docs.select("doc_id", "group_id", (~is_first).alias("is_duplicate"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the first row of each :func:`group_near_duplicates` group, preserving all columns.

    If several rows share that row's id and text, an arbitrary one is kept.
    """
    return _attach_first_records(
        docs, _build_duplicate_groups(docs, similarity).filter("leads")
    ).select("record.*")


def _digest_column() -> Column:
    return text_digest().alias("digest")


def _attach_first_records(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each node to its first document's ``record``. The id in the join key avoids skew from exact duplicates."""
    join_keys = ["digest", "id_hash"]
    records = docs.select(
        struct("*").alias("record"),
        _digest_column(),
        xxhash64("doc_id").alias("id_hash"),
    )
    keyed_nodes = nodes.withColumn("id_hash", xxhash64("first_id"))
    return (
        prefilter_lookup_table(records, keyed_nodes, *join_keys)
        .dropDuplicates(join_keys)
        .join(keyed_nodes, join_keys)
    )


def _build_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``digest``, ``first_id`` and ``group_id`` per distinct text; ``leads`` marks the group representative."""
    signatures = docs.select(
        "doc_id",
        _digest_column(),
        make_text_udf(similarity.band_keys, "array<long>")("text").alias("bands"),
    )
    deduplicated = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), first("bands").alias("bands")
    )
    nodes = materialize(deduplicated.withColumn("node", monotonically_increasing_id()))
    members = _get_bucket_members(nodes)
    nodes = nodes.drop("bands")

    candidates = nodes.join(members.select("node").distinct(), "node", "left_semi")
    texts = materialize(
        _attach_first_records(docs.select("doc_id", "text"), candidates).select(
            "node", "record.text"
        )
    )
    roots = connected_components(
        _verify_pairs(_build_pivot_pairs(members), texts, similarity)
    )
    roots = _merge_linked_components(roots, members, texts, similarity)

    nodes_with_roots = _with_roots(nodes, roots)
    sort_key = struct(col("first_id").isNull(), "first_id", "digest")
    leaders = (
        nodes_with_roots.groupBy("root")
        .agg(F.min(sort_key).alias("leader"), F.count("*").alias("n"))
        .filter(col("n") > 1)
    )
    is_singleton = col("leader").isNull()
    return nodes_with_roots.join(materialize(leaders), "root", "left").select(
        "digest",
        "first_id",
        when(is_singleton, col("first_id"))
        .otherwise(col("leader.first_id"))
        .alias("group_id"),
        (is_singleton | (col("leader.digest") == col("digest"))).alias("leads"),
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, with the bucket's ``size`` and ``pivot`` (lowest node)."""
    entries = nodes.select("node", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    return materialize(
        entries.join(materialize(buckets.filter(col("size") > 1)), "bucket")
    )


def _build_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with the pivots of its two-node buckets and with the lowest pivot across its larger buckets."""
    non_pivots = members.filter(col("node") != col("pivot"))
    two_node_pivot = when(col("size") == 2, col("pivot"))
    pairs = non_pivots.groupBy(col("node").alias("a"), two_node_pivot).agg(
        F.min("pivot").alias("b")
    )
    return pairs.select("a", "b").distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs (``a``, ``b``) whose texts meet the similarity threshold."""
    text_pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(
        texts.toDF("b", "text_b"), "b"
    )
    return materialize(
        text_pairs.filter(
            make_text_udf(similarity.holds, "boolean")("text_a", "text_b")
        ).select("a", "b")
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _merge_linked_components(
    roots: DataFrame, members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge components connected within a bucket by edges that do not involve its pivot."""
    large_buckets = members.filter(col("size") > 2)
    bucket_flags = (
        _with_roots(large_buckets, roots)
        .groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("mixed"))
    )
    mixed_buckets = materialize(bucket_flags.filter("mixed"))
    if mixed_buckets.isEmpty():
        return roots
    unresolved_texts = texts.join(
        large_buckets.join(mixed_buckets, "bucket", "left_semi"), "node", "left_semi"
    )
    prefixes = _build_prefix_index(unresolved_texts, similarity)

    def verify_and_merge(
        roots: DataFrame, generate_pairs: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        pairs = materialize(
            generate_pairs(_with_roots(prefixes, roots))
            .select(col("node").alias("a"), "b")
            .distinct()
        )
        edges = pairs if pairs.isEmpty() else _verify_pairs(pairs, texts, similarity)
        return roots if edges.isEmpty() else connected_components(edges.union(roots))

    roots = verify_and_merge(roots, _select_best_candidate_pairs)
    linked_counts = [roots.count()]
    for draw in count():
        roots = verify_and_merge(roots, partial(_sample_candidate_pairs, draw=draw))
        linked_counts.append(roots.count())
        if linked_counts[-1] - linked_counts[-2] <= _FINAL_SAMPLING_SHARE * (
            linked_counts[-1] - linked_counts[0]
        ):
            break
    return verify_and_merge(roots, _remaining_pairs)


def _build_prefix_index(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index the shingles that could be the rarest one a node shares with a near-duplicate.

    Near-duplicates overlap by at least t / (1 + t) of their combined ``total`` weight, all of it in their rarest shared
    shingle and more frequent ones. Each shingle therefore gives an upper bound, ``reach``, on the total weight of a
    match whose rarest shared shingle it is.
    """
    shingles = texts.mapInArrow(
        similarity.shingle_rows, "node long, shingle long, weight double, total double"
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle").agg(F.count("*").alias("n")).filter(col("n") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("n"), "shingle")
    suffix_weight = F.sum("weight").over(frequency_window)
    total = col("total")
    t = similarity.threshold - 2 * _EPSILON
    entries = shingles.join(shared_shingles, "shingle").withColumn(
        "reach", suffix_weight * (1 + t) / t - total
    )
    return materialize(
        entries.filter(col("reach") >= t * total).select(
            "node", "shingle", "total", "reach"
        )
    )


def _select_best_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each prefix entry with at most one node ``b``: the candidate with the highest ``reach`` for its shingle."""
    best = F.max(struct("reach_b", "b", "root_b", "total_b")).alias("best")
    best_candidates = materialize(
        _filter_partner_candidates(prefixes)
        .groupBy("shingle")
        .agg(best)
        .select("shingle", "best.*")
    )
    return prefixes.join(best_candidates, "shingle").filter(_is_candidate_pair())


def _sample_candidate_pairs(prefixes: DataFrame, draw: int) -> DataFrame:
    """For each shingle with many candidates, pair every component with a few sampled components.

    Each component is represented by its node with the highest ``reach``, and ``draw`` seeds the sample.
    """
    best = F.max(struct("reach", "node", "total")).alias("best")
    n_candidates = count_if(col("reach") >= col("total")).alias("n")
    representatives = materialize(
        prefixes.groupBy("shingle", "root").agg(best, n_candidates)
    )
    sample_keys = [
        xxhash64(lit(draw), lit(i), "shingle", "root")
        for i in range(_NUM_SAMPLED_PARTNERS)
    ]
    samples = array_distinct(
        array(*(min_by("best", key) for key in sample_keys))
    ).alias("winners")
    shingle_samples = (
        representatives.filter(col("n") > 0)
        .groupBy("shingle")
        .agg(samples, F.sum("n").alias("n"))
    )
    sampled_nodes = materialize(
        shingle_samples.filter(col("n") > _NUM_SAMPLED_PARTNERS).select(
            "shingle", explode("winners").alias("drawn")
        )
    )
    within_bounds = (col("drawn.total") <= col("best.reach")) & (
        col("best.total") <= col("drawn.reach")
    )
    pairs = representatives.join(sampled_nodes, "shingle").filter(
        (col("best.node") != col("drawn.node")) & within_bounds
    )
    return pairs.select("best.node", col("drawn.node").alias("b"))


def _remaining_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each prefix entry with every node ``b`` it could still match, pruning by component-level bounds first."""
    candidates = _filter_partner_candidates(prefixes)
    bounds = F.min("total_b").alias("total_b"), F.max("reach_b").alias("reach_b")
    component_matches = prefixes.join(
        candidates.groupBy("shingle", "root_b").agg(*bounds), "shingle"
    ).filter(_is_candidate_pair())
    return (
        component_matches.drop("total_b", "reach_b")
        .join(candidates, ["shingle", "root_b"])
        .filter(_is_candidate_pair())
    )


def _filter_partner_candidates(prefixes: DataFrame) -> DataFrame:
    """Return the entries that can be the lower-weight side of a pair, which requires ``reach >= total``.

    On a frequent shingle, few entries qualify without being connected, no matter how many texts quote the same passage.
    """
    candidates = prefixes.filter(col("reach") >= col("total"))
    return candidates.withColumnsRenamed(
        {"node": "b", "root": "root_b", "total": "total_b", "reach": "reach_b"}
    )


def _is_candidate_pair() -> Column:
    """Check that an entry and a lower-weight candidate are in different components and meet both weight bounds."""
    within_bounds = (col("total_b") <= least("reach", "total")) & (
        col("total") <= col("reach_b")
    )
    return (col("root") != col("root_b")) & within_bounds
