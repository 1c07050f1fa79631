"""Connected components for skewed duplicate graphs, where one node may have most of the edges."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.steps import materialize
from offblock.operators.joins import join_lookup

EDGE_SCHEMA = "node bigint, other bigint"

_EDGES_PER_BATCH = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the smallest reachable node.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a
    star. Each node's minimum neighbour is computed by aggregation and propagated with a salted
    join, so no task receives all edges of a high-degree node. Each task also contracts its local
    edges, so small components converge early.
    """
    while True:
        edges = materialize(edges.mapInArrow(_contract_batches, EDGE_SCHEMA))
        symmetric = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        neighbour_bounds = materialize(
            symmetric.groupBy("node").agg(
                F.min("other").alias("least"), F.max("other").alias("most")
            )
        )
        if neighbour_bounds.filter("least < node AND least < most").count() == 0:
            return edges.select("node", F.col("other").alias("component")).distinct()
        large_star = join_lookup(
            edges.toDF("larger", "node"), neighbour_bounds, ["node"], "inner"
        )
        reparented = large_star.selectExpr(
            "larger AS node", "least(least, node) AS other"
        )
        # Contracting each node's outgoing edges performs the small-star step.
        edges = reparented.repartition("node").sortWithinPartitions("node")


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that connect each non-root node directly to its component's smallest node."""
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    parent = np.arange(len(node_ids))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    is_leaf = parent != np.arange(len(node_ids))
    return node_ids[is_leaf], node_ids[parent[is_leaf]]


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch(list(contract_edges(*endpoints)), ["node", "other"])

    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= _EDGES_PER_BATCH:
            yield contract_buffer(buffer)
            buffer, edge_count = [], 0
    if buffer:
        yield contract_buffer(buffer)
