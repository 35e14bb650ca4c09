"""Bitmasks that store a set of up to 64 small integers in one bigint, which aggregates much faster than an array."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def single_bit_mask(offset: Column) -> Column:
    """Return a bitmask with only bit ``offset`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), offset.cast("int"))
