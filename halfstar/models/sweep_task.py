"""Executor-side partition functions for the regularization penalty sweep.

Each first-stage task receives all ratings for its users, joined with per-movie aggregates. That is enough to fit the
movie and user effects for any penalty, so it loops over the penalties in NumPy and returns only sums per *level* (a
distinct value of a catalog factor). This avoids shuffling per-rating or per-user vectors. Later stages fit the level
effects from those sums.

This module is pickled by value for the executors and must not import the rest of the package.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

# Small enough that a block's arrays stay in the CPU cache while iterating over the penalties.
ROWS_PER_BLOCK = 50_000

# Reserved level names used to accumulate the squared errors of the test rows.
TWO_FACTOR_ERROR = "two_factor_error"
FIVE_FACTOR_ERROR = "five_factor_error"

FIT, TEST = SIDES = ("fit", "test")

# Precomputed aggregates for hot users, whose ratings span multiple tasks: sorted user ids, training row counts by
# (trial, user), and sums of training residuals after subtracting movie effects by (trial, penalty, user).
HotUserSums = tuple[np.ndarray, np.ndarray, np.ndarray]

# ``sums`` holds the level's row count for that side (fit or test), followed by the current residual sum per penalty.
# ``shared`` holds the level's co-occurrence counts with each level of the subsequent factors.
SUMS_SCHEMA = pa.schema(
    {
        "trial": pa.int32(),
        "level": pa.string(),
        "side": pa.string(),
        "sums": pa.list_(pa.float64()),
        "shared": pa.map_(pa.string(), pa.int64()),
    }
)


def level_name(factor: str, value: object) -> str:
    """Return the level name ``factor=value``, or just the factor name for a null value."""
    return factor if value is None else f"{factor}={value}"


class LevelSumsAccumulator:
    """Aggregates ``SUMS_SCHEMA`` rows in memory by trial, level and side."""

    def __init__(self) -> None:
        self.sums = defaultdict(float)
        self.shared = defaultdict(Counter)

    def read(self, batch: pa.RecordBatch) -> None:
        """Merge a record batch into the running totals."""
        keys = zip(
            *(batch[column].to_pylist() for column in ("trial", "level", "side"))
        )
        for key, sums, cooccurrences in zip(
            keys, batch["sums"].to_pandas(), batch["shared"].to_pandas()
        ):
            self.sums[key] += sums
            self.shared[key].update(dict(cooccurrences))

    def to_batch(self) -> pa.RecordBatch:
        """Return the accumulated totals as a single record batch."""
        key_columns = [[key[i] for key in self.sums] for i in range(3)]
        cooccurrences = [list(self.shared[key].items()) for key in self.sums]
        return pa.record_batch(
            [*key_columns, list(self.sums.values()), cooccurrences], SUMS_SCHEMA
        )


@dataclass(frozen=True)
class TrialContext:
    """Trial settings and global statistics that a task cannot derive from its own partition.

    Attributes:
        fitted_ages: Names of the age levels present in the training rows.
    """

    fit_parts: Sequence[int]
    test_part: int
    mu: float
    fitted_ages: frozenset[str]


@dataclass(frozen=True)
class FitMoviesAndUsers:
    """A ``mapInArrow`` function that fits movie and user effects. Input must be sorted by ``user_id``."""

    penalties: np.ndarray
    trials: Mapping[int, TrialContext]
    hot: Broadcast[HotUserSums]
    catalog_factors: Sequence[str]
    rows_per_block: int = ROWS_PER_BLOCK

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = LevelSumsAccumulator()
        for block in self._blocks_of_whole_users(batches):
            factors = {name: _Levels.of(block, name) for name in self.catalog_factors}
            for trial in self.trials:
                self._fit_block(block, factors, trial, acc)
        yield acc.to_batch()

    def _blocks_of_whole_users(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.Table]:
        """Regroup batches on user boundaries. Only hot users, whose effects are precomputed, may span blocks."""
        hot_users, _, _ = self.hot.value
        buffer, buffered_rows, last_user = [], 0, None
        for batch in filter(len, batches):
            user_ids = batch["user_id"].to_numpy()
            if buffered_rows >= self.rows_per_block:
                split_idx = (
                    0
                    if last_user in hot_users
                    else np.searchsorted(user_ids, last_user, side="right")
                )
                if split_idx < len(batch):
                    yield pa.Table.from_batches([*buffer, batch[:split_idx]])
                    buffer = []
                    buffered_rows = 0
                    batch = batch[split_idx:]
            buffer.append(batch)
            buffered_rows += len(batch)
            last_user = user_ids[-1]
        if buffer:
            yield pa.Table.from_batches(buffer)

    def _fit_block(
        self,
        block: pa.Table,
        factors: Mapping[str, "_Levels"],
        trial: int,
        acc: LevelSumsAccumulator,
    ) -> None:
        context = self.trials[trial]
        hot_users, hot_counts, hot_sums = self.hot.value
        user_ids, user_codes = np.unique(
            block["user_id"].to_numpy(), return_inverse=True
        )
        _, hot_local_idx, hot_global_idx = np.intersect1d(
            user_ids, hot_users, assume_unique=True, return_indices=True
        )
        part = block["part"].to_numpy()
        movie_counts = block[f"movie_n_{trial}"].to_numpy().astype(float)
        movie_sums = (
            block[f"movie_total_{trial}"].to_numpy() - movie_counts * context.mu
        )
        ratings = _Ratings(
            user_codes,
            block["rating"].to_numpy() - context.mu,
            movie_counts,
            movie_sums,
        )

        train_idx = np.flatnonzero(np.isin(part, context.fit_parts))
        user_counts = np.bincount(user_codes[train_idx], minlength=len(user_ids))
        user_counts[hot_local_idx] = hot_counts[trial, hot_global_idx]
        test_idx = np.flatnonzero(
            (part == context.test_part)
            & (movie_counts > 0)
            & (user_counts[user_codes] > 0)
        )
        train = ratings.take(train_idx)
        test = ratings.take(test_idx)
        train_users, user_offsets = np.unique(train.user, return_index=True)

        # A movie seen in training has known genres and release year. Only its age at rating time can be unseen.
        scorable = (
            factors["age"].is_in(context.fitted_ages)[test_idx]
            if factors
            else np.ones(len(test_idx), dtype=bool)
        )
        train_aggs = _BlockAggregates(factors, train_idx, len(self.penalties))
        test_aggs = _BlockAggregates(factors, test_idx[scorable], len(self.penalties))
        error_sums = [(len(test_idx), scorable.sum())]

        for penalty_idx, penalty in enumerate(self.penalties):
            train_residuals = train.without_movie_effect(penalty)
            user_sums = np.zeros(len(user_ids))
            user_sums[train_users] = np.add.reduceat(train_residuals, user_offsets)
            user_sums[hot_local_idx] = hot_sums[trial, penalty_idx, hot_global_idx]
            user_effect = user_sums / (np.maximum(user_counts, 1) + penalty)

            test_residuals = test.without_movie_effect(penalty) - user_effect[test.user]
            error_sums.append(
                (
                    np.square(test_residuals).sum(),
                    np.square(test_residuals[scorable]).sum(),
                )
            )
            if factors:
                train_aggs.record(
                    penalty_idx,
                    np.subtract(
                        train_residuals,
                        user_effect.take(train.user),
                        out=train_residuals,
                    ),
                )
                test_aggs.record(penalty_idx, test_residuals[scorable])

        for name, sums in zip(
            (TWO_FACTOR_ERROR, FIVE_FACTOR_ERROR), np.array(error_sums, dtype=float).T
        ):
            acc.sums[trial, name, TEST] += sums
        train_aggs.report(acc, trial, FIT)
        test_aggs.report(acc, trial, TEST)


@dataclass(frozen=True)
class FitCatalogFactor:
    """A ``mapInArrow`` function that fits one catalog factor from level sums partitioned by trial and level.

    It replaces the factor's rows with adjustments to the remaining sums. Subtracting an effect ``b`` from ``n`` test
    rows whose residuals sum to ``s`` changes their squared error by ``b * (n * b - 2 * s)``. It also reduces the
    residual sums of each subsequent level by ``b`` for every row in which the two levels co-occur.
    """

    factor: str
    penalties: np.ndarray

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = LevelSumsAccumulator()
        for batch in batches:
            acc.read(batch)

        for trial, level in {
            key[:2] for key in acc.sums if key[1].partition("=")[0] == self.factor
        }:
            train_sums = acc.sums.pop((trial, level, FIT))
            test_sums = acc.sums.pop((trial, level, TEST), np.zeros_like(train_sums))
            effect = np.append(0.0, train_sums[1:] / (train_sums[0] + self.penalties))
            acc.sums[trial, FIVE_FACTOR_ERROR, TEST] += effect * (
                test_sums[0] * effect - 2 * test_sums
            )
            for side in SIDES:
                for later_level, n in acc.shared[trial, level, side].items():
                    acc.sums[trial, later_level, side] -= n * effect
        yield acc.to_batch()


@dataclass(frozen=True)
class _Ratings:
    """Ratings as columnar arrays. ``rating`` and ``movie_sum`` are centered on the trial's mean."""

    user: np.ndarray
    rating: np.ndarray
    movie_n: np.ndarray
    movie_sum: np.ndarray

    def take(self, indices: np.ndarray) -> "_Ratings":
        return _Ratings(
            self.user[indices],
            self.rating[indices],
            self.movie_n[indices],
            self.movie_sum[indices],
        )

    def without_movie_effect(self, penalty: float) -> np.ndarray:
        buffer = self.movie_n + penalty
        np.divide(self.movie_sum, buffer, out=buffer)
        return np.subtract(self.rating, buffer, out=buffer)


@dataclass(frozen=True)
class _Levels:
    """A dictionary-encoded factor column: ``codes`` holds each row's index into the level ``names``."""

    names: list[str]
    codes: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, factor: str) -> "_Levels":
        encoded = (
            block[factor].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        names = [level_name(factor, value) for value in encoded.dictionary.to_pylist()]
        return cls(names, encoded.indices.to_numpy().astype(np.intp))

    def is_in(self, level_names: frozenset[str]) -> np.ndarray:
        return np.array([name in level_names for name in self.names])[self.codes]

    def add_up(self, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(self.codes, values, len(self.names))


class _BlockAggregates:
    """Row counts and per-penalty residual sums by level for the selected rows of a block."""

    def __init__(
        self, factors: Mapping[str, _Levels], indices: np.ndarray, penalty_count: int
    ):
        self.factors = [
            _Levels(levels.names, levels.codes[indices]) for levels in factors.values()
        ]
        self.sums = [
            np.tile(levels.add_up().astype(float), (1 + penalty_count, 1))
            for levels in self.factors
        ]

    def record(self, penalty_idx: int, residuals: np.ndarray) -> None:
        for levels, sums in zip(self.factors, self.sums):
            sums[1 + penalty_idx] = levels.add_up(residuals)

    def report(self, acc: LevelSumsAccumulator, trial: int, side: str) -> None:
        for levels, sums in zip(self.factors, self.sums):
            for code in np.flatnonzero(sums[0]):
                acc.sums[trial, levels.names[code], side] += sums[:, code]
        for earlier, later in combinations(self.factors, 2):
            cooccurrences = [acc.shared[trial, name, side] for name in earlier.names]
            pair_codes, counts = np.unique(
                earlier.codes * len(later.names) + later.codes, return_counts=True
            )
            for code, later_code, n in np.column_stack(
                [*np.divmod(pair_codes, len(later.names)), counts]
            ).tolist():
                cooccurrences[code][later.names[later_code]] += n
