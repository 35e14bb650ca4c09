"""Ingestion of raw lines into typed tables. Invalid lines are quarantined and never fail the load."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from halfstar.operators.current import latest_movies
from halfstar.schema import RATING_COLUMNS
from halfstar.sources.output import OutputFolder
from halfstar.sources.scratch import materialize, temporary_tables
from halfstar.sources.text import (
    STATUS_OK,
    is_rejected,
    nullify_unless_rejected,
    parse_movie_lines,
    parse_rating_lines,
)

# Columns of the two tables written by ratings ingestion.
RATING_TABLES = {
    "ratings": RATING_COLUMNS,
    "ratings_quarantine": ("file_name", "line", *RATING_COLUMNS, "status"),
}


class IngestResult(NamedTuple):
    """The typed table, and the rejected lines with their raw text, ``status`` and successfully parsed fields."""

    table: DataFrame
    quarantine: DataFrame


def ingest_ratings(lines: DataFrame, output: OutputFolder) -> IngestResult:
    """Write ``ratings`` (one row per valid line) and ``ratings_quarantine`` in a single pass. Idempotent."""
    parsed = nullify_unless_rejected(
        parse_rating_lines(lines.select("file_name", "line")),
        "file_name",
        "line",
        "status",
    )
    return IngestResult(
        *output.tables(RATING_TABLES, lambda: parsed, is_rejected().cast("int"))
    )


def ingest_movies(lines: DataFrame, output: OutputFolder) -> IngestResult:
    """Write ``movies``, deduplicated to the last valid line per movie, and ``movies_quarantine``. Idempotent."""
    if not output.has("movies"):
        with temporary_tables(output.spark):
            parsed = materialize(
                nullify_unless_rejected(parse_movie_lines(lines), "line")
            )
            output.table("movies_quarantine", parsed.filter(is_rejected()))
            output.table("movies", latest_movies(parsed.filter(~is_rejected())))
    return IngestResult(output.read("movies"), output.read("movies_quarantine"))


def line_statuses(result: IngestResult) -> DataFrame:
    """Return the four rating fields and the ``status`` of every ingested line, whether accepted or quarantined."""
    accepted = result.table.withColumn("status", lit(STATUS_OK))
    return accepted.unionByName(result.quarantine.select(*accepted.columns))
