"""Streaming jobs that maintain tables from a stream of ratings.

Ratings can arrive years late and must still be counted, so there are no watermarks and state is never evicted. State
is partitioned by key and stored in RocksDB, and every aggregation uses a map-side combine before the shuffle. Results
are independent of arrival order and micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfstar.functions.ratings import is_valid
from halfstar.models.additive import DEFAULT_PENALTY
from halfstar.models.incremental import effects_from_totals, aggregate_movie_totals
from halfstar.operators.current import (
    RATING_KEY,
    combine_latest_ratings,
    latest_ratings,
)
from halfstar.operators.raters import BURST_SIZE, minute_activity
from halfstar.operators.summaries import as_moments, monthly_mean
from halfstar.plans.ingest import RATING_TABLES
from halfstar.schema import RATING_COLUMNS
from halfstar.sources.output import OutputFolder
from halfstar.sources.text import (
    is_rejected,
    nullify_unless_rejected,
    parse_rating_lines,
)
from halfstar.streaming.deduplication import deduplicate_stream
from halfstar.streaming.sinks import (
    StreamJob,
    incremental_aggregate_sink,
    routing_sink,
    upsert_sink,
)


def ingest_ratings(
    lines: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamJob:
    """Append deduplicated valid ratings to ``ratings`` and every rejected line to ``ratings_quarantine``.

    A single query writes both tables, so each file is read and parsed only once.
    """
    parsed = nullify_unless_rejected(
        parse_rating_lines(lines), *lines.columns, "status"
    )
    deduplicated = deduplicate_stream(parsed, RATING_COLUMNS, exempt="origin").drop(
        "origin"
    )
    return routing_sink(
        deduplicated, RATING_TABLES, is_rejected().cast("int"), output, interval
    )


def track_monthly_mean(
    ratings: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamJob:
    """Maintain ``monthly_mean``, the count and mean rating grouped by nearest month start."""
    monthly_stats = monthly_mean(as_moments(ratings.filter(is_valid())))
    return upsert_sink(monthly_stats, ["month_start"], output, "monthly_mean", interval)


def track_latest_ratings(
    ratings: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamJob:
    """Maintain ``latest_ratings`` per user and movie. A late-arriving older rating only increments the count."""
    valid_ratings = ratings.filter(is_valid())
    return incremental_aggregate_sink(
        valid_ratings,
        latest_ratings,
        combine_latest_ratings,
        RATING_KEY,
        output,
        "latest_ratings",
        interval,
    )


def track_movie_effects(
    ratings: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> StreamJob:
    """Maintain ``movie_totals`` and derive regularized movie effects on read.

    Every rating changes the global mean and thus all effects. Storing totals lets a batch write only affected movies.
    """
    job = upsert_sink(
        aggregate_movie_totals(ratings.filter(is_valid())),
        ["movie_id"],
        output,
        "movie_totals",
        interval,
    )
    return job.viewed_as(lambda totals: effects_from_totals(totals, penalty))


def track_bursts(
    ratings: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
    size: int = BURST_SIZE,
) -> StreamJob:
    """Maintain ``bursts``, the one-minute windows in which a user submitted at least ``size`` ratings."""
    bursts = minute_activity(ratings.filter(is_valid())).filter(col("n") >= size)
    return upsert_sink(bursts, ["user_id", "minute_start"], output, "bursts", interval)
