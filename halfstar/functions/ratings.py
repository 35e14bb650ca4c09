"""Validation rules for ratings, and sort keys for sampling and for selecting the latest rating."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    lit,
    md5,
    rint,
    shiftleft,
    shiftright,
    substring,
)

# Ratings use half steps; timestamps are epoch seconds that fit in a signed 32-bit integer.
MIN_RATING = 0.5
MAX_RATING = 5.0
MIN_TS = 1
MAX_TS = 2147483647

MID_RATING = (MIN_RATING + MAX_RATING) / 2

_RATING_BITS = 4


def is_valid_rating() -> Column:
    """Check whether ``rating`` is one of the ten half-step values; null if ``rating`` is null."""
    doubled = col("rating") * 2
    return col("rating").between(MIN_RATING, MAX_RATING) & (rint(doubled) == doubled)


def is_valid_timestamp() -> Column:
    """Check whether ``ts`` is within the valid range of epoch seconds; null if ``ts`` is null."""
    return col("ts").between(MIN_TS, MAX_TS)


def is_valid() -> Column:
    """Check whether a row has a valid rating and timestamp. The range filters are pushed down to the Parquet scan."""
    return is_valid_rating() & is_valid_timestamp()


def to_half_steps() -> Column:
    """Convert a valid ``rating`` to an integer from 1 to 10."""
    return (col("rating") * 2).cast("int")


def sampling_hash(seed: int) -> Column:
    """Return the sort key for sampling: the hexadecimal MD5 of ``seed|user_id|movie_id|ts``.

    For a given seed it depends only on the row, so samples are deterministic across clusters, input orders and retries.
    """
    return md5(concat_ws("|", lit(seed), "user_id", "movie_id", "ts"))


def sampling_hash_int(seed: int, digits: int) -> Column:
    """Convert the first ``digits`` hex digits of the sampling hash to a bigint. ``digits`` must be at most 15."""
    return conv(substring(sampling_hash(seed), 1, digits), 16, 10).cast("bigint")


def fold_number(n_folds: int, seed: int) -> Column:
    """Assign each row a deterministic fold from 0 to ``n_folds - 1``."""
    return (sampling_hash_int(seed, digits=8) % n_folds).cast("int")


def pack_recency_key() -> Column:
    """Pack ``ts`` and ``rating`` into one integer that orders valid rows by ``ts``, then by ``rating``.

    Spark uses hash aggregation for the max of an integer, but falls back to sort aggregation for a struct.
    """
    return shiftleft("ts", _RATING_BITS) + to_half_steps()


def unpack_recency_key(key_col: str) -> list[Column]:
    """Unpack a key built by :func:`pack_recency_key` into ``rating`` and ``ts`` columns."""
    return [
        (col(key_col) % (1 << _RATING_BITS) / 2).alias("rating"),
        shiftright(key_col, _RATING_BITS).alias("ts"),
    ]
