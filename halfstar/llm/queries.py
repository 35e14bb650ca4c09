"""Predefined queries, each applying one corpus operator to a full stored table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
)

from halfstar.llm.decontamination import find_leaks
from halfstar.llm.html_extraction import extract_main_text
from halfstar.llm.language_id import fit_language_tagger
from halfstar.llm.language_model import fit_language_model
from halfstar.llm.mixing import compute_mixing_rates
from halfstar.llm.near_dedup import group_near_duplicates
from halfstar.llm.quality_classifier import score_quality
from halfstar.llm.quality_rules import BASE_RULES, apply_rules
from halfstar.llm.sharding import write_shards
from halfstar.llm.substring_dedup import remove_duplicate_substrings
from halfstar.llm.tables import DOMAIN_WEIGHTS, read_domains, read_table
from halfstar.sources.output import OutputFolder


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, plus its sampling rate and copy count for the target domain weights."""
    rates = compute_mixing_rates(
        read_table(spark, data_dir, "documents"),
        read_domains(spark, data_dir),
        DOMAIN_WEIGHTS,
    )
    posteriors = [
        col("posteriors")[i].alias(f"p_{domain}")
        for i, domain in enumerate(DOMAIN_WEIGHTS)
    ]
    return rates.select("doc_id", "source", "n_tokens", *posteriors, "rate", "copies")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, based on content, on metadata and on both combined."""
    return score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and most similar item."""
    docs_with_leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    max_similarity = array_max("leaks.similarity")
    item_id = get(
        "leaks.item_id",
        array_position("leaks.similarity", max_similarity).cast("int") - 1,
    )
    return docs_with_leaks.select(
        "doc_id",
        "contaminated",
        size("leaks").alias("n_items"),
        item_id.alias("item_id"),
        coalesce(max_similarity, lit(0.0)).alias("similarity"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on an 80% split, and under a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, of=5)
    model = fit_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scores = model.score(docs).withColumn("held_out", is_held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and monolingual span count, using a tagger trained on a 75% split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=4)
    tagged = fit_language_tagger(docs.filter(~is_held_out)).identify(docs)
    return tagged.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near-duplicates, and whether it duplicates an earlier document."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards of equal row counts and return a manifest of the written rows."""
    shards = write_shards(
        read_table(spark, data_dir, "documents"), OutputFolder.scratch(spark, "shards")
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shards.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13+ words found in an earlier document; return word counts and a hash of the remaining text."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and filter result; ``base_failed`` flags too-short or mostly repetitive text."""
    results = apply_rules(read_table(spark, data_dir, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id",
        *metric_cols,
        base_failed,
        "kept",
        concat_ws(",", "failed_rules").alias("reasons"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo ``of``, equals ``fold``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
