"""Upserts on plain Parquet."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from halfstar.operators.reshape import union_with_label, union_all
from halfstar.session import estimate_size_in_bytes
from halfstar.sources.output import OutputFolder

LAYERS_PER_MERGE = 4


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base layer plus delta layers.

    An upsert writes only its own rows, as a new layer named by its version range. Once several layers accumulate and
    the newer ones together are at least as large as the oldest, they are compacted into one. This keeps the layer
    count logarithmic, and a small upsert rarely rewrites a large table. Keys must not be null.

    Attributes:
        combine: Reduces rows from several layers to one per key, with the same columns. Defaults to last-write-wins.
    """

    folder: OutputFolder
    keys: tuple[str, ...]
    combine: Callable[[DataFrame], DataFrame] | None = None

    def version(self) -> int:
        """Return the zero-based version of the latest upsert, or -1 if there is none."""
        return max(
            (_parse_version_range(name)[1] for name in self.folder.names()), default=-1
        )

    def exists(self) -> bool:
        """Return whether any version has been written."""
        return self.version() >= 0

    def read(self) -> DataFrame:
        """Read the current snapshot. While the deltas are small, the base layer is scanned but not shuffled."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        base_df, *deltas = map(self.folder.read, self._live_layers())
        if not deltas:
            return base_df
        changed_keys = union_all(deltas).select(*self.keys)
        if self.combine is not None:
            deltas = [base_df.join(changed_keys, list(self.keys), "left_semi"), *deltas]
        unchanged_df = base_df.join(changed_keys, list(self.keys), "left_anti")
        return unchanged_df.unionByName(self._merged(deltas)).select(*base_df.columns)

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes``, which must have one row per key, as ``version`` (the next version by default)."""
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            raise ValueError(
                f"{self.folder.path} is already at version {latest_version}"
            )
        self.folder.table(_format_layer_name(version, version), changes)
        self._merge_recent_layers(version)

    def superseded(self) -> list[str]:
        """Return the paths of layers replaced by compaction. They can be deleted once no reader uses them."""
        live_layers = set(self._live_layers())
        return [
            self.folder.path_of(name)
            for name in self.folder.names()
            if name not in live_layers
        ]

    def _live_layers(self) -> list[str]:
        """Return the names of the layers with the widest non-overlapping version ranges, oldest first."""
        live_layers, max_covered_version = [], -1
        for name in sorted(
            self.folder.names(),
            key=lambda name: (
                _parse_version_range(name)[0],
                -_parse_version_range(name)[1],
            ),
        ):
            first_version, last_version = _parse_version_range(name)
            if first_version > max_covered_version:
                live_layers.append(name)
                max_covered_version = last_version
        return live_layers

    def _merge_recent_layers(self, version: int) -> None:
        names = self._live_layers()
        if len(names) < LAYERS_PER_MERGE:
            return
        layers = [self.folder.read(name) for name in names]
        sizes = [estimate_size_in_bytes(layer) for layer in layers]
        for start in range(len(names) - LAYERS_PER_MERGE + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                self.folder.table(
                    _format_layer_name(_parse_version_range(names[start])[0], version),
                    self._merged(layers[start:]),
                )
                return

    def _merged(self, layers: list[DataFrame]) -> DataFrame:
        if len(layers) == 1:
            return layers[0]
        if self.combine is not None:
            return self.combine(union_all(layers))
        latest_row = max_by(struct(*layers[0].columns), "layer").alias("row")
        return (
            union_with_label(dict(enumerate(layers)), "layer")
            .groupBy(*self.keys)
            .agg(latest_row)
            .select("row.*")
        )


def _format_layer_name(first_version: int, last_version: int) -> str:
    return f"{first_version:012d}-{last_version:012d}"


def _parse_version_range(layer_name: str) -> tuple[int, int]:
    first_version, last_version = layer_name.split("-")
    return int(first_version), int(last_version)
