"""Distributed conjugate gradient solver on DataFrames, for sparse systems too large for a single machine.

This is the variant of Chronopoulos and Gear (J. Comput. Appl. Math. 1989) with a diagonal preconditioner. Each
iteration takes one matrix-vector product and one aggregation, and collects only three scalars to the driver.

The unknowns have contiguous ids within each block, and the matrix is partitioned into tiles by the blocks that it
connects. A task multiplies one tile by the few vector blocks it needs, so a product shuffles no data per matrix entry.
A vector is a DataFrame with one array for each short segment of a block.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    zip_with,
)

from halfstar.functions.moments import sum_or_zero
from halfstar.models import conjugate_gradient_task
from halfstar.models.conjugate_gradient_task import (
    POSITION_BITS,
    SEGMENT_BITS,
    multiply,
    pack,
)
from halfstar.operators.joins import broadcast_lookup_join
from halfstar.operators.reshape import union_all
from halfstar.session import cached, eager_shuffle_cleanup, create_local_dataframe
from halfstar.sources.scratch import IterationState

cloudpickle.register_pickle_by_value(conjugate_gradient_task)

# The upper bounds cap task memory. Within them, prefer large blocks, as fewer tiles mean less vector replication.
MIN_BLOCK_UNKNOWNS = 1 << 14
MAX_BLOCK_UNKNOWNS = 1 << 22
TERMS_PER_TASK = 1 << 25

_FAMILY_SHIFT = 56


@dataclass(frozen=True)
class Estimate:
    """An approximate solution ``x`` of ``A x = b``.

    Attributes:
        solution: The ``id`` and ``value`` of each unknown. Valid only until the next estimate is computed.
        gain: ``2 b'x - x'A x``, the reduction in least-squares loss relative to ``x = 0``.
        deviation: The largest absolute change in any unknown if it were solved for with the others held fixed.
    """

    solution: DataFrame
    gain: float
    deviation: float


def numbered(table: DataFrame, key: str, family: int) -> DataFrame:
    """Assign each row a solver ``id`` and materialize. Each table needs one row per ``key`` and its own ``family``."""
    checkpoints = IterationState()
    materialized = checkpoints.replace(table)
    n_rows = materialized.count()
    n_cores = table.sparkSession.sparkContext.defaultParallelism
    # Size the grid so the tiles between two consecutive families run in one wave of tasks, with no partial second wave.
    grid_side = math.isqrt(n_cores) if family % 2 else n_cores // math.isqrt(n_cores)
    n_blocks = math.ceil(
        max(n_rows / MAX_BLOCK_UNKNOWNS, min(grid_side, n_rows / MIN_BLOCK_UNKNOWNS), 1)
    )
    ids = monotonically_increasing_id() + (family << _FAMILY_SHIFT)
    return checkpoints.replace(
        materialized.repartition(n_blocks, key).withColumn("id", ids)
    )


def solve(
    unknowns: DataFrame,
    terms: Sequence[tuple[DataFrame, float]],
    should_stop: Callable[[Estimate], bool],
) -> Estimate:
    """Solve ``A x = b`` iteratively from zero, until ``should_stop`` returns True or the solution is exact.

    The matrix is partitioned once; after that only vectors are shuffled. Every iteration is checkpointed to scratch
    space, so query plans stay short and a lost executor costs at most one iteration and that executor's tiles.

    Args:
        unknowns: One row per unknown: its ``id`` from :func:`numbered`, its ``diagonal`` entry of the symmetric
            positive definite ``A``, and its entry ``target`` of ``b``.
        terms: The off-diagonal part of ``A``, as pairs of an id table and a weight. Each row adds the weight to the
            entry for every pair of its ids, which must be distinct. Null ids are ignored.
    """
    members = sort_array(collect_list(struct("id", "diagonal", "target"))).alias(
        "members"
    )
    segments = unknowns.groupBy(shiftright("id", SEGMENT_BITS).alias("segment")).agg(
        members
    )
    with _tiled_matvec(terms) as matvec, eager_shuffle_cleanup(unknowns.sparkSession):
        for estimate in _iterate_estimates(
            segments.select("segment", "members.diagonal", "members.target"), matvec
        ):
            if should_stop(estimate):
                break
    return estimate


@contextmanager
def _tiled_matvec(
    terms: Sequence[tuple[DataFrame, float]],
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that multiplies a vector's ``values`` by the off-diagonal part of the matrix."""
    packed = union_all(
        ids.mapInArrow(
            pack, "blocks array<bigint>, places binary, n bigint"
        ).withColumn("weight", lit(float(weight)))
        for ids, weight in terms
    ).withColumn("origin", spark_partition_id())
    spark = packed.sparkSession

    with ExitStack() as stack:
        with cached(packed, StorageLevel.DISK_ONLY):
            task_ranges, n_tasks = [], 0
            for blocks, n in sorted(packed.groupBy("blocks").agg(F.sum("n")).collect()):
                task_ranges.append((blocks, n_tasks, math.ceil(n / TERMS_PER_TASK)))
                n_tasks += task_ranges[-1][-1]
            # With a single partition, Spark would reshuffle the matrix for every product.
            n_tasks = max(n_tasks, 2)
            tiles = create_local_dataframe(
                spark, task_ranges, "blocks array<bigint>, first int, tasks int"
            )
            task = (col("first") + pmod(F.hash("origin"), "tasks")).alias("task")
            assigned_terms = broadcast_lookup_join(packed, "blocks", tiles).select(
                task, "blocks", "places", "weight"
            )
            matrix = assigned_terms.repartitionById(
                n_tasks, "task"
            ).sortWithinPartitions("task")
            stack.enter_context(cached(matrix, StorageLevel.DISK_ONLY)).count()
        target_tasks = explode(sequence("first", col("first") + col("tasks") - 1))
        routes = tiles.withColumn("to", target_tasks).select(
            explode(array_distinct("blocks")).alias("block"), "to"
        )

        def matvec(vector: DataFrame) -> DataFrame:
            with_block = vector.withColumn(
                "block", shiftright("segment", POSITION_BITS - SEGMENT_BITS)
            )
            replicated = with_block.join(broadcast(routes), "block").repartitionById(
                n_tasks, "to"
            )
            cogrouped = matrix.groupBy("task").cogroup(replicated.groupBy("to"))
            partial_products = cogrouped.applyInArrow(
                multiply, "segment bigint, from_others array<double>"
            )
            by_segment = partial_products.groupBy("segment").agg(
                collect_list("from_others").alias("parts")
            )
            total = aggregate(
                "parts",
                _zeros_like(col("parts")[0]),
                lambda acc, x: _add_scaled(acc, 1.0, x),
            )
            return by_segment.select("segment", total.alias("from_others"))

        yield matvec


def _iterate_estimates(
    unknowns: DataFrame, multiply_off_diagonal: Callable[[DataFrame], DataFrame]
) -> Iterator[Estimate]:
    checkpoints = IterationState()
    zeros = _zeros_like("diagonal")
    state = checkpoints.replace(unknowns.withColumnRenamed("target", "residual"))
    state = state.withColumns(
        dict.fromkeys(("solution", "direction", "direction_product"), zeros)
    )
    precond_residual = zip_with(
        "residual", "diagonal", lambda residual, diagonal: residual / diagonal
    )
    product = _add_scaled("residual", 1.0, coalesce("from_others", zeros))
    aggregates = [
        sum_or_zero(_dot(precond_residual, "residual")),
        sum_or_zero(_dot(precond_residual, product)),
        F.max(greatest(array_max(precond_residual), -array_min(precond_residual))),
    ]
    id_col = (shiftleft("segment", SEGMENT_BITS) + col("place")).alias("id")
    gain = 0.0
    previous_rho = float("inf")
    previous_alpha = 1.0

    while True:
        off_diagonal_product = multiply_off_diagonal(
            state.select("segment", precond_residual.alias("values"))
        )
        # The sums are already partitioned by segment, so a sort-merge join avoids the extra stage of a broadcast join.
        state = checkpoints.replace(
            state.join(off_diagonal_product.hint("merge"), "segment", "left")
        )
        rho, curvature, deviation = state.agg(*aggregates).first()
        solution = state.select(
            "segment", posexplode("solution").alias("place", "value")
        ).select(id_col, "value")
        yield Estimate(solution, gain, deviation or 0.0)

        beta = rho / previous_rho
        curvature -= beta * rho / previous_alpha
        if rho <= 0 or curvature <= 0:
            return
        alpha = rho / curvature
        direction = _add_scaled(precond_residual, beta, "direction")
        direction_product = _add_scaled(product, beta, "direction_product")
        state = state.withColumns(
            {"direction": direction, "direction_product": direction_product}
        ).select(
            "segment",
            "diagonal",
            _add_scaled("residual", -alpha, "direction_product").alias("residual"),
            _add_scaled("solution", alpha, "direction").alias("solution"),
            "direction",
            "direction_product",
        )
        gain = gain + alpha * rho
        previous_rho = rho
        previous_alpha = alpha


def _zeros_like(vector: Column | str) -> Column:
    return array_repeat(lit(0.0), size(vector))


def _add_scaled(vector: Column | str, scale: float, other: Column | str) -> Column:
    return zip_with(vector, other, lambda x, y: x + scale * y)


def _dot(vector: Column | str, other: Column | str) -> Column:
    products = zip_with(vector, other, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
