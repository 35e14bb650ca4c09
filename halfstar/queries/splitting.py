"""Queries that create, repair and audit splits of the stored ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import coverage, splits
from halfstar.plans.prepare import write_splits
from halfstar.sources.output import OutputFolder
from halfstar.sources.tables import Tables


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return all valid ratings, with exactly 10% of each rating stratum assigned to the test set."""
    return splits.stratified_split(Tables(spark, data_dir).ratings, seed)


def covered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation ratings, moving validation rows with an unseen user or movie to training."""
    tables = Tables(spark, data_dir)
    return splits.covered_split(tables.ratings, tables.validation)


def nested_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid rating to train, validation or holdout so that training covers every user and movie."""
    return write_splits(
        Tables(spark, data_dir).ratings, OutputFolder.scratch(spark, "splits")
    )


def scorable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout ratings whose user and movie both appear in the training set."""
    tables = Tables(spark, data_dir)
    return coverage.scorable_ratings(tables.holdout, tables.ratings)


def cold_start_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout ratings whose user or movie is missing from the training set."""
    tables = Tables(spark, data_dir)
    return coverage.cold_start_ratings(tables.holdout, tables.ratings, tables.movies)


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, mean rating, coverage and leakage of the three stored splits."""
    tables = Tables(spark, data_dir)
    table_by_split = {
        splits.TRAIN: "ratings",
        splits.VALIDATION: "validation_ratings",
        splits.HOLDOUT: "holdout_ratings",
    }
    return coverage.split_audit(
        {split: tables.read(table) for split, table in table_by_split.items()}
    )
