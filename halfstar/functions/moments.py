"""Group statistics computed from rating moments: count (``n``), sum (``total``) and sum of squares (``squares``).

Moments are additive, so fine-grained groups can be rolled up without rescanning the ratings. Half-step ratings and
their squares are exact in floating point, so the sums do not depend on Spark's aggregation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, sqrt, try_divide, when

MOMENT_COLUMNS = ("n", "total", "squares")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_or_zero(column: Column | str) -> Column:
    """Return a sum aggregate that yields 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def mean() -> Column:
    """Return the group's mean rating, or null for an empty group."""
    return try_divide("total", "n")


def variance() -> Column:
    """Return the group's sample variance, or null for fewer than two ratings."""
    sum_squared_deviations = greatest(col("squares") - col("total") * mean(), lit(0.0))
    return when(col("n") > 1, sum_squared_deviations / (col("n") - 1))


def standard_deviation() -> Column:
    """Return the group's sample standard deviation, or null for fewer than two ratings."""
    return sqrt(variance())


def standard_error() -> Column:
    """Return the standard error of the group's mean, or null for fewer than two ratings."""
    return sqrt(try_divide(variance(), "n"))


def shrunk_effect(mu: Column | float | None, penalty: float) -> Column:
    """Return the group's mean deviation from ``mu``, regularized with ``penalty`` pseudo-ratings equal to ``mu``."""
    return (col("total") - col("n") * lit(mu).cast("double")) / (
        col("n") + float(penalty)
    )
