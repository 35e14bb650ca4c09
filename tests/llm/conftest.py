"""Shared fixtures for the corpus operator tests. All texts are synthetic."""

import os

import pytest
from pyspark.sql.functions import lit

from halfstar.llm.tables import read_table
from halfstar.session import create_local_dataframe
from tests.llm.samples import EDGE_CASE_DOCUMENTS, INTERNAL_COLUMN_NAMES


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use fewer shuffle partitions, since Python task overhead dominates the runtime on small inputs."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def corpus_dir(sample_tables):
    return os.path.join(sample_tables, "sf0.01")


@pytest.fixture(scope="session")
def documents(spark, corpus_dir):
    return read_table(spark, corpus_dir, "documents")


@pytest.fixture(scope="session")
def docs_of(spark):
    """Build a documents DataFrame from ``(doc_id, text)`` tuples."""
    return lambda rows: create_local_dataframe(
        spark, rows, "doc_id long, text string"
    ).coalesce(2)


@pytest.fixture(scope="session")
def odd_docs(docs_of):
    """Build edge-case documents with null language and source, plus columns that collide with every internal name."""
    null_columns = dict.fromkeys(("lang", "source"), lit(None).cast("string"))
    return (
        docs_of(EDGE_CASE_DOCUMENTS)
        .withColumns(null_columns)
        .select("*", *(lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES))
    )
