"""Distributed connected components for graphs too large for a single machine."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from halfstar.sources.scratch import IterationState

EDGES_PER_TASK = 1 << 20


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component. Root nodes are omitted.

    ``edges`` should be materialized, with integer endpoints ``a`` and ``b``. In each iteration, every task contracts
    its edges into stars, ``edges_per_task`` at a time. Each node then takes its smallest star center as its parent and
    is relinked to its grandparent (pointer jumping), and its other edges move to the parents of their endpoints. Path
    lengths halve each time, so few iterations are needed. Each iteration is materialized, which truncates the lineage
    and lets Spark split the skewed join when a parent has very many children.
    """
    stars_state = IterationState()
    parents_state = IterationState()
    current_edges = edges.select("a", "b")
    n_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
    contract = partial(_contract_partition, edges_per_task)
    while True:
        stars = stars_state.replace(
            current_edges.coalesce(n_tasks).mapInArrow(contract, "node long, root long")
        )
        if _are_stars_disjoint(stars):
            return stars
        parents = parents_state.replace(
            stars.groupBy("node").agg(F.min("root").alias("parent"))
        )
        cross_edges = (
            stars.join(parents, "node")
            .filter(col("root") != col("parent"))
            .select("parent", "root")
        )
        joined_edges = (
            parents.union(cross_edges)
            .toDF("a", "b")
            .join(parents.toDF("b", "beyond"), "b", "left")
        )
        current_edges = joined_edges.select("a", coalesce("beyond", "b").alias("b"))


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Check that every leaf node of a star appears in exactly one edge."""
    endpoints = stars.select(posexplode(array("node", "root")).alias("side", "end"))
    is_shared_leaf = (F.min("side") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_shared_leaf.alias("shared"))
        .filter("shared")
        .count()
        == 0
    )


def _contract_partition(
    at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= at_once:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Link each non-root node directly to the smallest node in its component, considering only the given edges."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[leaves], "root": nodes[roots[leaves]]})
