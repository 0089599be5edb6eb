"""Connected components of a graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from marketloom.operators.common.joins import can_broadcast, lookup_join
from marketloom.runtime import materialize_as_parquet, materialize


def find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the root of each node in the union-find forest ``parents``, compressing paths in place."""
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[roots] = parents[ancestors]
        roots = parents[roots]
    parents[nodes] = roots
    return roots


def union_trees(parents: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the trees containing the endpoints of each edge. The root of a tree is always its lowest node id."""
    while len(src):
        src = find_roots(parents, src)
        dst = find_roots(parents, dst)
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))


def relabel_nodes(
    df: DataFrame,
    column: str,
    components: DataFrame,
    is_broadcastable: bool | None = None,
) -> DataFrame:
    """Replace each node id in ``column`` with its component id. Unmatched nodes keep their own id."""
    joined = lookup_join(
        df, components.toDF(column, "_component"), column, "left", is_broadcastable
    )
    return joined.withColumn(column, coalesce("_component", column)).select(df.columns)


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the id that has the lowest seeded hash among itself and its neighbours."""
    endpoints = array("first", "second")
    candidates = edges.withColumn("node", explode(endpoints)).withColumn(
        "name", explode(endpoints)
    )
    return candidates.groupBy("node").agg(
        min_by("name", xxhash64(lit(seed), "name")).alias("component")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for a two-column edge list. A component's id is one of its node ids.

    Nodes with no edge to another node are omitted. The algorithm is randomized contraction: in each iteration,
    every node takes the minimum label among itself and its neighbours under a new random order. This contracts a
    clique in one iteration and a path by a constant fraction, so the iteration count is logarithmic in the size of
    the largest component. Each iteration only needs a minimum per node, which Spark pre-aggregates before the shuffle.
    """
    iterations = []
    edges = edges.toDF("first", "second")
    while True:
        endpoints = least("first", "second").alias("first"), greatest(
            "first", "second"
        ).alias("second")
        # A checkpoint would propagate the plan's size estimate, whose digit count the two joins triple per iteration.
        edges = materialize_as_parquet(
            edges.filter(col("first") != col("second")).select(*endpoints).distinct()
        )
        if not edges.count():
            break
        labels = materialize(_min_neighbour_labels(edges, seed=len(iterations)))
        is_broadcastable = (bool(iterations) and iterations[-1][1]) or can_broadcast(
            labels
        )
        iterations.append((labels, is_broadcastable))
        edges = relabel_nodes(
            relabel_nodes(edges, "first", labels, is_broadcastable),
            "second",
            labels,
            is_broadcastable,
        )

    components, is_broadcastable = (
        iterations.pop() if iterations else (edges.toDF("node", "component"), True)
    )
    for labels, labels_broadcastable in reversed(iterations):
        components = materialize(
            relabel_nodes(labels, "component", components, is_broadcastable)
        )
        is_broadcastable = labels_broadcastable
    return components
