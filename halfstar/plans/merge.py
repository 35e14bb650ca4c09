"""Batch upserts of raw lines into the current ratings and movies tables.

Each batch has its own output folder for its typed and quarantined rows. In the target table, ``delivery`` holds the
folder path of the batch that last changed the row, and ``outcome`` the type of change. Both are null for rows from
the initial load.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from halfstar.operators.current import (
    KEPT,
    MOVIE_KEY,
    RATING_KEY,
    catalog_changes,
    latest_ratings,
    rating_changes,
)
from halfstar.operators.joins import prefilter_lookup_table
from halfstar.plans.ingest import ingest_movies, ingest_ratings
from halfstar.sources.keyed_table import KeyedTable
from halfstar.sources.output import OutputFolder

_COMMIT_MARKER = "merged.json"


def open_ratings_table(folder: OutputFolder, ratings: DataFrame) -> KeyedTable:
    """Open the table of latest ratings per user and movie, initializing it from valid ``ratings`` if it is missing."""
    return _open(KeyedTable(folder, RATING_KEY), latest_ratings(ratings).drop("n"))


def open_catalog_table(folder: OutputFolder, movies: DataFrame) -> KeyedTable:
    """Open the catalog table, initializing it from ``movies`` if it is missing."""
    return _open(KeyedTable(folder, MOVIE_KEY), movies)


def merge_ratings(
    table: KeyedTable, lines: DataFrame, output: OutputFolder
) -> DataFrame:
    """Upsert a batch of rating lines and return every table row with its ``outcome`` for this batch."""
    return _upsert_batch(
        table, ingest_ratings(lines, output).table, rating_changes, output
    )


def merge_catalog(
    table: KeyedTable, lines: DataFrame, output: OutputFolder
) -> DataFrame:
    """Upsert a batch of catalog lines and return every table row with its ``outcome`` for this batch."""
    return _upsert_batch(
        table, ingest_movies(lines, output).table, catalog_changes, output
    )


def _open(table: KeyedTable, initial_df: DataFrame) -> KeyedTable:
    if not table.exists():
        table.upsert(
            initial_df.withColumns(
                dict.fromkeys(("outcome", "delivery"), lit(None).cast("string"))
            )
        )
    return table


def _upsert_batch(
    table: KeyedTable,
    batch_df: DataFrame,
    find_changes: Callable[[DataFrame, DataFrame], DataFrame],
    output: OutputFolder,
) -> DataFrame:
    """Upsert a batch idempotently. The commit marker also prevents a replay from overwriting a later batch."""
    if not output.has(_COMMIT_MARKER):
        current_df = prefilter_lookup_table(table.read(), batch_df, *table.keys)
        table.upsert(
            find_changes(current_df, batch_df).withColumn("delivery", lit(output.path))
        )
        output.document(_COMMIT_MARKER, {"version": table.version()})
    outcome = when(col("delivery") == output.path, col("outcome")).otherwise(KEPT)
    return table.read().withColumn("outcome", outcome).drop("delivery")
