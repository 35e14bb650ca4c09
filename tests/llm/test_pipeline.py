"""End-to-end tests that each pipeline stage processes the output of the previous stage."""

from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from halfstar.llm.tables import read_domains, read_table


@pytest.fixture
def tables_with(corpus_dir, tmp_path):
    def write_corpus(docs):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        for name in ("labels.parquet", "benchmark.parquet"):
            (tmp_path / name).write_bytes(Path(corpus_dir, name).read_bytes())
        return str(tmp_path)

    return write_corpus


def test_stages_drop_expected_documents_and_rerun_reuses_output(
    spark, corpus_dir, documents, odd_docs, tables_with, output
):
    domains = dict(read_domains(spark, corpus_dir).collect())
    long_docs = (
        documents.filter("n_chars > 3000 and lang = 'en'").orderBy("doc_id").collect()
    )
    words = next(
        row.text for row in long_docs if domains.get(row.doc_id) == "clean"
    ).split()
    benchmark_text = read_table(spark, corpus_dir, "benchmark").first().text
    injected_by_stage = {
        "language_id": (5001, "1 2 3"),
        "near_dedup": (5002, " ".join(words[:100] + words[101:])),
        "decontamination": (5003, " ".join([*words[::-1], benchmark_text])),
    }
    injected_df = spark.createDataFrame(
        injected_by_stage.values(), "doc_id long, text string"
    )
    edge_case_df = odd_docs.withColumn("doc_id", col("doc_id").bitwiseXOR(1 << 20))
    docs = (
        documents.unionByName(injected_df, True)
        .unionByName(edge_case_df, True)
        .coalesce(3)
    )
    input_dir = tables_with(docs)
    shards = corpus_pipeline.run(spark, input_dir, output)

    results = {"input": docs} | {
        name: output.read(name) for name, _ in corpus_pipeline.STAGES
    }
    ids = {
        name: {row.doc_id for row in df.select("doc_id").collect()}
        for name, df in results.items()
    }
    for previous_stage, stage in pairwise(results):
        assert ids[stage] <= ids[previous_stage]
        assert (
            stage not in injected_by_stage
            or injected_by_stage[stage][0] in ids[previous_stage] - ids[stage]
        )
        assert stage == "sharding" or results[stage].dtypes == docs.dtypes

    def compute_retention_rate(domain):
        candidate_ids = {
            doc_id for doc_id in ids["decontamination"] if domains.get(doc_id) == domain
        }
        return len(candidate_ids & ids["mixing"]) / len(candidate_ids)

    assert (
        compute_retention_rate("clean") > 0.97 and compute_retention_rate("toxic") < 0.4
    )
    assert ids["sharding"] == ids["mixing"] and len(ids["language_id"]) > 0.97 * len(
        ids["input"]
    )
    assert sorted(corpus_pipeline.run(spark, input_dir, output).inputFiles()) == sorted(
        shards.inputFiles()
    )


def test_empty_corpus_produces_empty_shards(spark, documents, tables_with):
    shards = corpus_pipeline.run(spark, tables_with(documents.limit(0)))
    assert (shards.columns, shards.count()) == (
        [*documents.columns, "shard", "slot"],
        0,
    )
