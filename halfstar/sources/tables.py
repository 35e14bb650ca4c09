"""Batch and streaming readers for a rating site's stored tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar import schema
from halfstar.functions.ratings import is_valid

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 1000

TABLE_SCHEMAS = {
    "ratings": schema.RATINGS_SCHEMA,
    "validation_ratings": schema.RATINGS_SCHEMA,
    "holdout_ratings": schema.RATINGS_SCHEMA,
    "movies": schema.MOVIES_SCHEMA,
    "rating_lines": schema.RATING_LINES_SCHEMA,
    "movie_lines": schema.MOVIE_LINES_SCHEMA,
    "score_requests": schema.SCORE_REQUESTS_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """A directory that stores each table as ``<name>.parquet``, either a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def path_of(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, including invalid rows."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path_of(name))

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The file stream source treats a plain path as a directory; a glob pattern can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @property
    def movies(self) -> DataFrame:
        """The catalog, one row per movie."""
        return self.read("movies")

    @property
    def ratings(self) -> DataFrame:
        """The valid ratings used for statistics and model training."""
        return self.read("ratings").filter(is_valid())

    @property
    def validation(self) -> DataFrame:
        """The valid ratings reserved for hyperparameter tuning."""
        return self.read("validation_ratings").filter(is_valid())

    @property
    def holdout(self) -> DataFrame:
        """The valid ratings reserved for final evaluation."""
        return self.read("holdout_ratings").filter(is_valid())

    @property
    def development(self) -> DataFrame:
        """The union of ``ratings`` and ``validation``, which excludes the holdout set."""
        return self.ratings.unionByName(self.validation)
