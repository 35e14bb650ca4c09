"""Incremental refresh of movie effects from new rating files.

Each effect depends on the global mean, which changes with every new rating. The store therefore persists each movie's
count and total, from which all effects are derived, along with a manifest of the files already processed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from halfstar.functions.moments import sum_columns
from halfstar.models.additive import DEFAULT_PENALTY
from halfstar.models.incremental import effects_from_totals, aggregate_movie_totals
from halfstar.operators.joins import lookup_join
from halfstar.session import run_concurrently, create_local_dataframe
from halfstar.sources.output import OutputFolder
from halfstar.sources.scratch import materialize
from halfstar.sources.text import STATUS_OK, parse_rating_lines

# Files are identified by name and content, so a new file that reuses a name is not mistaken for a duplicate.
_MANIFEST_SCHEMA = "file_name string, n bigint, checksum bigint"


@dataclass(frozen=True)
class MovieEffectStore:
    """A folder of numbered versions, each published atomically with its ``totals`` and its ``files`` manifest."""

    folder: OutputFolder

    def initialize(self, ratings: DataFrame) -> None:
        """Publish the initial totals from valid ``ratings``, unless the store already has a version."""
        if not self.folder.names():
            totals = aggregate_movie_totals(ratings).withColumn(
                "n_new", lit(0).cast("bigint")
            )
            self._publish(
                totals, create_local_dataframe(self.folder.spark, [], _MANIFEST_SCHEMA)
            )

    def apply(self, lines: DataFrame) -> None:
        """Add the valid ratings in a batch of lines to the totals, skipping files that were already processed.

        Files within a batch are distinguished by ``file_path``, or by ``file_name`` if there is no path column.
        Files with the same name and content are deduplicated.
        """
        latest = self._latest()
        manifest = latest.read("files")
        if "file_path" not in lines.columns:
            lines = lines.withColumn("file_path", col("file_name"))
        fingerprint_aggs = [
            count("*").alias("n"),
            F.sum(F.hash("line")).alias("checksum"),
        ]
        batch_files = lines.groupBy("file_path", "file_name").agg(*fingerprint_aggs)
        distinct_files = batch_files.groupBy(*manifest.columns).agg(
            F.min("file_path").alias("file_path")
        )
        new_files = materialize(
            distinct_files.join(manifest, manifest.columns, "left_anti")
        )
        if new_files.isEmpty():
            return

        paths = new_files.select("file_path")
        new_lines = lookup_join(
            lines.select("file_path", "line"),
            "file_path",
            paths,
            how="inner",
            counts=new_files,
        )
        # Null out rejected ratings instead of filtering: Spark would inline the parser into a filter and run it twice.
        valid_rating = when(col("status") == STATUS_OK, col("rating"))
        batch_totals = aggregate_movie_totals(
            parse_rating_lines(new_lines).withColumn("rating", valid_rating)
        )
        combined = latest.read("totals").unionByName(
            batch_totals.filter(col("n") > 0).withColumn("n_new", col("n"))
        )
        totals = combined.groupBy("movie_id").agg(*sum_columns("n", "total", "n_new"))
        self._publish(totals, manifest.unionByName(new_files.drop("file_path")))

    def effects(self, penalty: float = DEFAULT_PENALTY) -> DataFrame:
        """Return each movie's rating count ``n``, the incrementally added portion ``n_new``, ``effect`` and ``mu``."""
        return effects_from_totals(self._latest().read("totals"), penalty)

    def _latest(self) -> OutputFolder:
        versions = self.folder.names()
        if not versions:
            raise FileNotFoundError(f"{self.folder.path} has not been initialized")
        return self.folder.child(versions[-1])

    def _publish(self, totals: DataFrame, manifest: DataFrame) -> None:
        def write_version(version: OutputFolder) -> None:
            run_concurrently(
                version.spark,
                lambda: version.table("totals", totals),
                lambda: version.table("files", manifest),
            )

        versions = self.folder.names()
        self.folder.subfolder(
            f"{int(versions[-1]) + 1 if versions else 0:012d}", write_version
        )
