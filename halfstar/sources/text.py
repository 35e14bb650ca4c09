"""Readers and parsers for raw rating and catalog files: ``::``-delimited fields with no header or quoting.

Reading is separate from parsing so that lines can come from files, a stream or a table. Spark's CSV reader
is not used because it drops blank lines and accepts numbers such as ``1e0`` and ``NaN``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from halfstar.functions.parsing import (
    get_field,
    parse_decimal,
    parse_integer,
    split_fields,
)
from halfstar.functions.ratings import is_valid_rating, is_valid_timestamp
from halfstar.sources import filesystem
from halfstar.sources.tables import FILES_PER_BATCH

STATUS_OK = "ok"

_LINE_SCHEMA = "line string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read lines from the text files at a path or glob pattern.

    Each ``line`` has a ``file_path``, a ``file_name`` and a ``line_id``. The ID orders lines by path and then by
    position in the file, regardless of how Spark splits the files. It is a struct because consecutive IDs would
    require an extra pass over the data.
    """
    lines = spark.read.schema(_LINE_SCHEMA).text(
        filesystem.expand_glob(spark, path), recursiveFileLookup=True
    )
    lines_with_metadata = lines.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_name",
        "line",
    )
    line_id = struct(
        "file_path", "file_block_start", monotonically_increasing_id().alias("serial")
    )
    return lines_with_metadata.select(
        line_id.alias("line_id"), "file_path", "file_name", "line"
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the text files arriving under a directory as rows of ``origin``, ``file_name`` and ``line``.

    ``origin`` identifies the file split that each line was read from.
    """
    reader = spark.readStream.schema(_LINE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    file_split_id = xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
        "origin"
    )
    return reader.text(path, recursiveFileLookup=True).select(
        file_split_id, "_metadata.file_name", "line"
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user_id::movie_id::rating::ts`` lines, adding the four rating columns and a ``status``.

    The status is the first match among ``bad_key``, ``bad_rating``, ``bad_time`` and ``ok``. Rejected lines retain
    any fields that parsed successfully.
    """
    parsed_df = _add_parsed_fields(
        lines,
        parse_integer(get_field("fields", 0)).alias("user_id"),
        parse_integer(get_field("fields", 1)).alias("movie_id"),
        parse_decimal(get_field("fields", 2)).alias("rating"),
        parse_integer(get_field("fields", 3)).alias("ts"),
    )
    status = (
        when(isnull("user_id") | isnull("movie_id"), "bad_key")
        .when(isnull("rating") | ~is_valid_rating(), "bad_rating")
        .when(isnull("ts") | ~is_valid_timestamp(), "bad_time")
        .otherwise(STATUS_OK)
    )
    return parsed_df.withColumn("status", status)


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse ``movie_id::title::genres`` lines, adding the three catalog columns and ``status`` (``bad_key`` or ``ok``).

    Title and genres are preserved verbatim; missing values become empty strings.
    """
    parsed_df = _add_parsed_fields(
        lines,
        parse_integer(get_field("fields", 0)).alias("movie_id"),
        get_field("fields", 1).alias("title"),
        get_field("fields", 2).alias("genres"),
    )
    return parsed_df.withColumn(
        "status", when(isnull("movie_id"), "bad_key").otherwise(STATUS_OK)
    )


def is_rejected() -> Column:
    """Return whether a parsed line's ``status`` indicates a validation error."""
    return coalesce(col("status") != STATUS_OK, lit(False))


def nullify_unless_rejected(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Set ``columns`` to null in accepted lines to save space."""
    return parsed_df.withColumns(
        {column: when(is_rejected(), col(column)) for column in columns}
    )


def _add_parsed_fields(lines: DataFrame, *field_exprs: Column) -> DataFrame:
    """Split each line into the array ``fields`` and add the columns parsed from it.

    A single-row generator acts as an optimization barrier. With a plain projection, Spark would inline the split and
    regex expressions into every downstream filter and parse each line several times.
    """
    split_df = lines.withColumn("fields", split_fields("line", len(field_exprs)))
    return split_df.withColumn("parsed", struct(*field_exprs)).select(
        *lines.columns, inline(array("parsed"))
    )
