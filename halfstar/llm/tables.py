"""Readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

# Token share of each labelled domain in the production mix. A model needs some exposure to low-quality and toxic text.
DOMAIN_WEIGHTS = {"clean": 0.93, "low_quality": 0.05, "toxic": 0.02}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a single file or a directory.

    The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
    ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled ``doc_id``'s ``domain``: toxic, low quality or clean, in priority order; null if unknown."""
    quality, toxic = col("quality"), col("toxic")
    domain = (
        when(toxic == 1, "toxic")
        .when(quality == 0, "low_quality")
        .when((quality == 1) & (toxic == 0), "clean")
    )
    return read_table(spark, data_dir, "labels").select(
        "doc_id", domain.alias("domain")
    )
