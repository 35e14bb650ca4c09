"""Tests that shards are contiguous, balanced, reproducible and randomly ordered."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, transform

from halfstar.llm import queries
from halfstar.llm.buckets import bucket_documents
from halfstar.llm.sharding import assign_shards, fisher_yates, swap_target, write_shards
from tests.llm.samples import EDGE_CASE_DOCUMENTS


def assert_shards_contiguous_and_balanced(rows, n_shards):
    sizes = [sum(row.shard == shard for row in rows) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_fisher_yates_matches_in_place_swaps(spark):
    n = (col("id") * col("id") / 9 + 1).cast("int")
    seed = col("id")
    targets = transform(sequence(lit(0), n - 1), lambda step: swap_target(step, seed))
    for positions, swaps in (
        spark.range(70).select(fisher_yates(n, seed), targets).collect()
    ):
        items = list(range(len(swaps)))
        for step, target in enumerate(swaps):
            items[step], items[target] = items[target], items[step]
        assert [items[pos] for pos in positions] == sorted(items)


def test_written_shards_preserve_all_documents(spark, corpus_dir, documents):
    rows = queries.sharding(spark, corpus_dir).collect()
    assert_shards_contiguous_and_balanced(rows, 8)
    encoded = {row.doc_id: row.text.encode() for row in documents.collect()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in sorted(encoded.items())
    ]
    assert sorted(row[:4] for row in rows) == expected


def test_order_depends_on_seed_not_input_order_or_partitioning(docs_of):
    docs = docs_of((doc_id, "same") for doc_id in range(6000))

    def get_shuffled_ids(df, seed):
        sharded = assign_shards(df, 7, seed, bucket_bytes=2000).collect()
        assert_shards_contiguous_and_balanced(sharded, 7)
        return [
            row.doc_id for row in sorted(sharded, key=lambda row: (row.shard, row.slot))
        ]

    baseline_ids = get_shuffled_ids(docs, seed=1)
    assert baseline_ids == get_shuffled_ids(docs.repartition(5), seed=1)
    correlations = np.corrcoef(
        [baseline_ids, get_shuffled_ids(docs, seed=2), range(6000)]
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.05


def test_duplicate_rows_do_not_skew_buckets(docs_of):
    docs = docs_of([(1, "same")] * 1000 + [(doc_id, "other") for doc_id in range(2000)])
    assert (
        bucket_documents(docs, bucket_bytes=26_000).sizes.agg(F.max("n")).first()[0]
        < 150
    )


def test_writes_all_edge_case_documents_sorted_by_slot(odd_docs, output):
    written_df = write_shards(odd_docs, output, n_shards=3)
    rows = written_df.collect()
    assert_shards_contiguous_and_balanced(rows, 3)
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_DOCUMENTS)
    assert {(row.bucket, row["dotted.name"]) for row in rows} == {
        ("bucket", "dotted.name")
    }
    for path in written_df.inputFiles():
        slots = (
            pq.ParquetFile(path.removeprefix("file://"))
            .read(["slot"])["slot"]
            .to_pylist()
        )
        assert slots == sorted(slots)


def test_assign_shards_uses_no_python_udf_and_handles_empty_input(odd_docs):
    assert (
        "Python"
        not in assign_shards(odd_docs)._jdf.queryExecution().executedPlan().toString()
    )
    assert assign_shards(odd_docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        assign_shards(odd_docs, n_shards=0)
