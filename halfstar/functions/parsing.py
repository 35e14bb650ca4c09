"""Strict parsing of delimited text. Malformed fields become null and never raise an error."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, split, when

FIELD_SEPARATOR = "::"

# Spark's casts also accept tabs, exponents, 'NaN' and type suffixes, so validate the format before casting.
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *+\z"


def split_fields(
    line_col: str, n_fields: int, separator: str = FIELD_SEPARATOR
) -> Column:
    """Split a line into its first ``n_fields`` fields plus any remainder. Quotes are treated as ordinary characters."""
    return split(line_col, re.escape(separator), n_fields + 1)


def get_field(fields_col: str, index: int) -> Column:
    """Return the field at a zero-based index, or an empty string if the line has too few fields."""
    return coalesce(get(fields_col, index), lit(""))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed, optionally space-padded digits as a bigint; null if malformed or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse an optionally signed, optionally space-padded plain decimal number as a double; null if malformed."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
