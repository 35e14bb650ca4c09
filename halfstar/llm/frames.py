"""What the corpus operators share on the Spark side: batch functions, result columns and bounded samples."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    md5,
    pmod,
    unhex,
    xxhash64,
)

from halfstar.llm.arrays import split_by_size
from halfstar.session import materialize_small_table
from halfstar.sources.scratch import materialize

SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 4096


def slice_by_bytes(*columns: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Cut rows of texts into stretches of about ``max_bytes``, which bounds a task's working memory.

    A text is never cut, so a stretch may exceed the size by its last row. No rows give one empty stretch.
    """
    lengths = [
        pc.binary_length(texts)
        for texts in columns
        if not pa.types.is_nested(texts.type)
    ]
    sizes = sum(length.fill_null(0).to_numpy().astype(np.int64) for length in lengths)
    return split_by_size(np.maximum(sizes, -(-max_bytes // MAX_SLICE_ROWS)), max_bytes)


def make_text_udf(
    compute: Callable[..., pa.Array], result_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Make a column function of ``compute``, which gets :func:`slices` of text columns and gives a value per row."""

    def over_slices(*columns: pa.Array) -> pa.Array:
        parts = slice_by_bytes(*columns, max_bytes=max_bytes)
        return pa.concat_arrays(
            [compute(*(texts[part] for texts in columns)) for part in parts]
        )

    over_slices.__name__ = getattr(compute, "func", compute).__name__
    return arrow_udf(over_slices, result_type)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """An Arrow array of structs with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow array of lists from a ragged array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """A name for a working column that ``rows`` does not have."""
    taken = {name.lower() for name in rows.columns}
    name = f"_{stem}"
    while name in taken:
        name += "_"
    return name


def with_derived_columns(
    rows: DataFrame, value: Column, results: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``results`` derives from it, replacing namesakes."""
    name = unique_column_name(rows, "value")
    return rows.withColumn(name, value).withColumns(dict(results(col(name)))).drop(name)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing namesakes."""
    names = rows.select(struct).schema[0].dataType.names
    return with_derived_columns(
        rows, struct, lambda value: {name: value[name] for name in names}
    )


def sample_labelled_docs(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """A computed, uniform sample of at most ``size`` of the ``doc_id`` in ``docs``, each with its least ``label``.

    The ids of least hash are taken, so the order of the rows does not matter. A bar on the hash comes first, so that
    the tasks together pass on about twice the sample, however many they are.
    """
    known = labels.groupBy("doc_id").agg(F.min("label").cast("long").alias("label"))
    present = materialize(
        known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    draw = hash_uniform("doc_id")
    return materialize_small_table(
        present.filter(draw * present.count() < 2 * size + 100)
        .orderBy(draw, "doc_id")
        .limit(size)
    )


def hash_uniform(*keys: Column | str) -> Column:
    """A number from 0 up to 1 that looks random, but follows from the keys."""
    return pmod(xxhash64(*keys), lit(2**53)) / 2**53


def text_digest() -> Column:
    """Sixteen bytes that stand for a row's ``text``. A null text is empty."""
    return unhex(md5(coalesce("text", lit(""))))
