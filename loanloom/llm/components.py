"""Distributed connected components, for graphs that need not fit on one machine.

Large-star and small-star steps (Kiveris et al., 2014) alternate until the edges form a star forest. After each
step, every task also contracts the edges in its own partition, in bounded chunks. This saves most of the
rounds, and all remaining rounds once the whole graph fits in one chunk.
"""

from collections.abc import Iterator
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import Batches, Columns, map_partitions
from loanloom.llm.tables import settled
from loanloom.operators.skew import SkewedRows

EDGES_AT_ONCE = 1_000_000


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges between ``left`` and ``right``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _to_star_edges(edge_batches: list[np.ndarray]) -> Columns:
    nodes, endpoints = np.unique(
        np.concatenate(edge_batches, axis=1), return_inverse=True
    )
    roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
    return nodes[nodes != roots], roots[nodes != roots]


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition into ``high``-to-``low`` edges, preserving connectivity and never adding to the count."""
    chunk_size = EDGES_AT_ONCE

    def contract_partition(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(np.array([column.to_numpy() for column in batch.columns]))
            if sum(edge_batch.shape[1] for edge_batch in buffer) >= chunk_size:
                yield _to_star_edges(buffer)
                buffer = []
        if buffer:
            yield _to_star_edges(buffer)

    return settled(
        map_partitions(edges, contract_partition, "high bigint, low bigint"), "edges"
    )


def _with_min_neighbour(edges: DataFrame, end: str) -> DataFrame:
    min_neighbour_df = edges.groupBy("high").agg(F.min("low")).toDF(end, "least")
    return SkewedRows.detect(edges, [end]).join(min_neighbour_df, "left")


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges, "high").selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints_df = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_leaf)"
    )
    is_leaf_with_multiple_edges = F.bool_or("is_leaf") & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_leaf_with_multiple_edges.alias("unfinished"))
        .filter("unfinished")
        .count()
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the smallest id in its component as ``root``. Node ids must be non-null."""
    edges = _contract_edges(edges.toDF("high", "low"))
    steps = cycle((_small_star, _large_star))
    while edges.count() >= EDGES_AT_ONCE:
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _contract_edges(next(steps)(edges).distinct())
    return _contract_edges(edges.coalesce(1)).toDF("node", "root")
