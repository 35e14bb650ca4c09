"""Build shuffled training shards from raw documents: language filter, near-dedup, decontamination, mixing and sharding.

    spark-submit --py-files halfstar.zip corpus_pipeline.py TABLES OUTPUT

Each stage reads the full output of the previous one. Every stage except the last preserves its input schema. The first
stage drops null or empty texts, and the second deduplicates rows with the same id and text. Nulls in other columns
pass through, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from halfstar.llm.decontamination import find_leaks
from halfstar.llm.language_id import UNDETERMINED, fit_language_tagger
from halfstar.llm.mixing import mix_corpus
from halfstar.llm.near_dedup import drop_near_duplicates
from halfstar.llm.sharding import assign_shards
from halfstar.llm.tables import DOMAIN_WEIGHTS, read_domains, read_table
from halfstar.session import build_session
from halfstar.sources.output import OutputFolder

MIN_LANGUAGE_SHARE = 0.6


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or in which no language accounts for at least 60% of the words.

    The tagger is trained on the documents' own ``lang`` labels. If no document is labeled, no language can be
    identified and all rows are dropped.
    """
    tagged_df = fit_language_tagger(docs).identify(_to_text_records(docs))
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SHARE
    )
    return tagged_df.filter(is_identified).select("record.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an exact or near match of an item in the ``benchmark`` table."""
    flagged_df = find_leaks(
        _to_text_records(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("record.*")


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the domains in ``labels`` to their target weights. Never upsamples, so no duplicates are added."""
    return mix_corpus(docs, read_domains(spark, sf_dir), DOMAIN_WEIGHTS, max_rate=1.0)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to one of eight shards (``shard``) and a position within it (``slot``)."""
    return assign_shards(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_domains),
    ("sharding", shuffle_into_shards),
]


def run(
    spark: SparkSession, sf_dir: str, output: OutputFolder | None = None
) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir`` and return the shards.

    Each stage is written to ``output`` as Parquet and read back; the last is partitioned by shard. Rerunning with the
    same folder resumes after the last completed stage. If ``output`` is omitted, a scratch folder is used.
    """
    output = output or OutputFolder.scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        partition_cols = ["shard"] if stage is shuffle_into_shards else []
        docs = output.table(
            name, partial(stage, spark, docs, sf_dir), partition_by=partition_cols
        )
    return docs


def _to_text_records(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a ``record`` struct to avoid name collisions with result columns."""
    return docs.select(struct("*").alias("record"), "text")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    args = parser.parse_args()
    spark = build_session()
    input_paths = [
        f"{args.tables}/{name}.parquet" for name in ("documents", "labels", "benchmark")
    ]
    shards_df = run(
        spark,
        args.tables,
        OutputFolder.for_run(spark, args.output, "corpus", *input_paths),
    )
    shards_df.groupBy("shard").count().orderBy("shard").show()


if __name__ == "__main__":
    main()
