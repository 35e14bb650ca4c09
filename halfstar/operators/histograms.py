"""Histograms computed as DataFrames.

With width ``w``, bin number ``bin_no`` covers ``((bin_no - 0.5) * w, (bin_no + 0.5) * w]``. Bins are right-closed, so a
value on an edge belongs to the lower bin. The exception is the minimum, which goes to the upper bin if it is on an edge.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    col,
    create_map,
    explode,
    floor,
    greatest,
    lit,
    log10,
    pmod,
    sequence,
    when,
)

from halfstar.functions.moments import sum_columns
from halfstar.operators.reshape import union_with_label
from halfstar.operators.summaries import rating_distribution
from halfstar.schema import ID_COLUMN_BY_KIND
from halfstar.sources.scratch import materialize

# Chart defaults: bin widths for ids, and the number of bins for rating values and for ratings per movie or user.
ID_BIN_WIDTHS = {"movie": 10, "user": 50}
RATING_BINS = 30
ACTIVITY_BINS = 75
LOG_ACTIVITY_BINS = {"movie": (30, 40), "user": (30,)}

# Fallback bin width when all values are equal, and the tolerance for matching a bin edge, as a fraction of the width.
CONSTANT_WIDTH = 0.1
EDGE_TOLERANCE = 1e-8


def histogram_by_width(counts: DataFrame, column: str, width: int) -> DataFrame:
    """Sum ``n`` over fixed-width bins of an integer column. Empty bins are omitted because ids can be very sparse.

    Uses integer arithmetic, so 64-bit ids are binned exactly. Bin edges that overflow 64 bits are null.
    """
    if width <= 0 or width % 2:
        raise ValueError(
            "the width must be positive and even, so that the edges are whole numbers"
        )
    half_width = width // 2
    value = col(column)
    remainder = pmod(value, lit(width))
    floor_bin = call_function("div", value, lit(width)) - (value % width < 0).cast(
        "int"
    )
    is_minimum = value == counts.agg(F.min(column)).scalar()
    rounds_up = (remainder > half_width) | ((remainder == half_width) & is_minimum)

    histogram = (
        counts.select((floor_bin + rounds_up.cast("int")).alias("bin_no"), "n")
        .groupBy("bin_no")
        .agg(*sum_columns("n"))
    )
    center = col("bin_no").cast("decimal(20, 0)") * width
    return histogram.select(
        "bin_no",
        (center - half_width).try_cast("bigint").alias("lo"),
        (center + half_width).try_cast("bigint").alias("hi"),
        "n",
    )


def histogram_by_count(
    counts: DataFrame, series_columns: Sequence[str] = ()
) -> DataFrame:
    """Sum ``n`` over a fixed number of equal-width bins of ``value``, including empty bins.

    Produces one histogram per combination of ``series_columns`` and the ``bins`` column (the requested number of bins).
    Each combination identifies a chart, so cardinality is low and the bin specs are broadcast.
    """
    group_keys = [*series_columns, "bins"]
    frequencies = materialize(
        counts.groupBy(*group_keys, "value").agg(*sum_columns("n"))
    )

    value_range = col("highest") - col("lowest")
    bin_specs = (
        frequencies.groupBy(*group_keys)
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
        .withColumn(
            "width",
            when(value_range > 0, value_range / (col("bins") - 1)).otherwise(
                CONSTANT_WIDTH
            ),
        )
        .withColumn(
            "first_bin", floor(col("lowest") / col("width") + (0.5 + EDGE_TOLERANCE))
        )
    )
    joined = frequencies.join(broadcast(bin_specs), group_keys)
    binned_counts = joined.select(
        *group_keys, "width", _bin_index("value").alias("bin_no"), "n"
    )
    all_bins = explode(sequence("first_bin", _bin_index("highest")))
    zero_counts = bin_specs.select(
        *group_keys, "width", all_bins.alias("bin_no"), lit(0).alias("n")
    )

    histogram = (
        binned_counts.unionByName(zero_counts)
        .groupBy(*group_keys, "width", "bin_no")
        .agg(*sum_columns("n"))
    )
    edges = [
        ((col("bin_no") + offset) * col("width")).alias(name)
        for name, offset in (("lo", -0.5), ("hi", 0.5))
    ]
    return histogram.select(*group_keys, "bin_no", *edges, "n")


def _bin_index(column: str) -> Column:
    return greatest(
        ceil(col(column) / col("width") - (0.5 + EDGE_TOLERANCE)), "first_bin"
    )


def id_histograms(
    by_movie: DataFrame, by_user: DataFrame, widths: Mapping[str, int] = ID_BIN_WIDTHS
) -> DataFrame:
    """Compute histograms of rating counts over movie ids and user ids, from moments that include the respective id."""
    moments = {"movie": by_movie, "user": by_user}
    return union_with_label(
        {
            kind: histogram_by_width(moments[kind], ID_COLUMN_BY_KIND[kind], width)
            for kind, width in widths.items()
        },
        "kind",
    )


def rating_histogram(moments: DataFrame, n_bins: int = RATING_BINS) -> DataFrame:
    """Compute an equal-width histogram of rating values."""
    counts = rating_distribution(moments).withColumns(
        {"value": col("rating"), "bins": lit(n_bins)}
    )
    return histogram_by_count(counts).drop("bins")


def activity_histograms(activity: DataFrame, n_bins: int = ACTIVITY_BINS) -> DataFrame:
    """Compute equal-width histograms of the number of ratings per movie and per user."""
    counts = activity.select(
        "kind", lit(n_bins).alias("bins"), col("n").alias("value"), lit(1).alias("n")
    )
    return histogram_by_count(counts, ["kind"]).drop("bins")


def activity_log_histograms(
    activity: DataFrame, bins_by_kind: Mapping[str, Sequence[int]] = LOG_ACTIVITY_BINS
) -> DataFrame:
    """Compute :func:`activity_histograms` on a log10 scale; ``lo`` and ``hi`` are converted back to rating counts."""
    bins_map = create_map(
        *(
            lit(item)
            for kind, bin_counts in bins_by_kind.items()
            for item in (kind, list(bin_counts))
        )
    )
    counts = activity.select(
        "kind",
        explode(bins_map[col("kind")]).alias("bins"),
        log10("n").alias("value"),
        lit(1).alias("n"),
    )
    return histogram_by_count(counts, ["kind"]).withColumns(
        {edge: F.pow(10.0, edge) for edge in ("lo", "hi")}
    )
