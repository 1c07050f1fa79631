"""Exact top-k inner product search, pruned using vector segment statistics.

Split two vectors into segments of l components, with means m and standard deviations s. Their
squared distance is at least the sum of l * ((m1 - m2)^2 + (s1 - s2)^2) over the segments (Hwang,
Han and Ahn, 2012), and shorter segments give a tighter bound. A score t requires a squared distance
of at most |q|^2 + |x|^2 - 2t, so the bound can prune candidates before they are scored.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.llm.steps import materialize

# Below this squared norm, every distance and score fits in a 64-bit integer.
_MAX_SQUARED_NORM = 2.0**60
# Bounds are computed in floating point, so lower them by a margin well above their rounding error.
_ROUNDING_MARGIN = 1e-9
_PAIRS_PER_BATCH = 1 << 18


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to floor(scale * x), or to null if it is null, non-finite or too large."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    segment_sizes: Sequence[int] = (16, 4, 2),
    queries_per_block: int = 2048,
    candidates_per_block: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``, and the score is the inner product.
    Both may be of any size: they are hash-partitioned into blocks, and a task holds one of each.

    Ties are broken by ascending ``vec_id``, and a query never matches its own id. Duplicate query
    and candidate rows are treated independently. Shorter vectors are zero-padded. A row is
    dropped if its id, its vector or any component is null, or if its norm is at least 2^30. With
    fewer than ``k`` candidates, all are returned. Empty input yields no rows, and extra columns
    are ignored.
    """
    blocked_queries, num_query_blocks = _assign_blocks(queries, queries_per_block)
    blocked_candidates, num_candidate_blocks = _assign_blocks(
        candidates, candidates_per_block
    )

    def group_by_tile(
        df: DataFrame, stride: int, num_other_blocks: int, other_stride: int
    ):
        other_block = F.explode(
            F.sequence(F.lit(0), F.lit(num_other_blocks - 1).cast("bigint"))
        ).alias("other")
        tile_id = (F.col("block") * stride + F.col("other") * other_stride).alias(
            "tile"
        )
        return (
            df.select("*", other_block)
            .select(tile_id, "row", "vec_id", "vector")
            .groupBy("tile")
        )

    top_k_per_tile = (
        group_by_tile(blocked_queries, num_candidate_blocks, num_candidate_blocks, 1)
        .cogroup(
            group_by_tile(blocked_candidates, 1, num_query_blocks, num_candidate_blocks)
        )
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k, segment_sizes),
            "row bigint, query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    ranked = top_k_per_tile.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def segment_statistics(vectors: np.ndarray, size: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so squared distance is the lower bound."""
    padded = np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % size)))
    segments = padded.reshape(len(vectors), padded.shape[1] // size, size)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(size)


def _assign_blocks(df: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Return the valid rows with ``row`` and ``block`` ids added, and the number of blocks."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = materialize(
        df.select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>"))
        .filter(F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM))
        .withColumn("row", F.monotonically_increasing_id())
    )
    num_blocks = max(math.ceil(valid_df.count() / block_size), 1)
    return (
        valid_df.withColumn("block", F.pmod(F.xxhash64("row"), num_blocks)),
        num_blocks,
    )


class _VectorBlock:
    """A block's vectors as a matrix, with their statistics for each segment size."""

    def __init__(self, table: pa.Table, width: int, segment_sizes: Sequence[int]):
        self.ids = table["vec_id"].to_numpy()
        lengths = pc.list_value_length(table["vector"]).to_numpy()
        self.vectors = np.zeros((len(table), width), np.int64)
        self.vectors[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            table["vector"]
        )
        self.norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.levels = [segment_statistics(self.vectors, size) for size in segment_sizes]


def _search_tile(
    query_table: pa.Table,
    candidate_table: pa.Table,
    k: int,
    segment_sizes: Sequence[int],
) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if len(query_table) and len(candidate_table):
        width = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (query_table, candidate_table)
        )
        candidates = _VectorBlock(candidate_table, width, segment_sizes)
        batch_size = max(_PAIRS_PER_BATCH // len(candidate_table), 1)
        for start in range(0, len(query_table), batch_size):
            batch = query_table.slice(start, batch_size)
            queries = _VectorBlock(batch, width, segment_sizes)
            query_idx, vec_ids, scores = _select_top_k(queries, candidates, k)
            results.append(
                [
                    batch["row"].to_numpy()[query_idx],
                    queries.ids[query_idx],
                    vec_ids,
                    scores,
                ]
            )
    return pa.table(list(np.hstack(results)), ["row", "query_id", "vec_id", "score"])


def _select_top_k(
    queries: _VectorBlock, candidates: _VectorBlock, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query indices, candidate ids and scores of each query's top ``k`` pairs."""
    query_idx, candidate_idx = np.nonzero(_prune_candidates(queries, candidates, k))
    scores = _exact_scores(queries, query_idx, candidates, candidate_idx)
    ids = candidates.ids[candidate_idx]
    offsets = np.searchsorted(query_idx, np.arange(len(queries.ids) + 1))
    selected = []
    for pair_idx in np.split(np.arange(len(query_idx)), offsets[1:-1]):
        if len(pair_idx) > k:
            pair_idx = pair_idx[
                scores[pair_idx] >= np.partition(scores[pair_idx], -k)[-k]
            ]
        selected.append(pair_idx[np.lexsort((ids[pair_idx], -scores[pair_idx]))[:k]])
    top_idx = np.concatenate(selected)
    return query_idx[top_idx], ids[top_idx], scores[top_idx]


def _prune_candidates(
    queries: _VectorBlock, candidates: _VectorBlock, k: int
) -> np.ndarray:
    """Return a mask of the query-candidate pairs that remain after coarse-to-fine pruning.

    At each level, the candidates with the highest upper bounds for a query are scored exactly.
    The k-th best score is the threshold that every other candidate's upper bound must reach.
    """
    keep_mask = queries.ids[:, None] != candidates.ids
    thresholds = np.full(len(queries.ids), -np.inf)
    num_probes = 8 * k
    for query_stats, candidate_stats in zip(
        queries.levels, candidates.levels, strict=True
    ):
        remaining = np.flatnonzero(keep_mask.any(axis=0))
        if len(remaining) <= num_probes:
            break
        # Segment statistics preserve the vector norm, so reuse the precomputed norms.
        norm_sums = (queries.norms[:, None] + candidates.norms[remaining]).astype(float)
        min_distances = (
            norm_sums * (1 - _ROUNDING_MARGIN)
            - 2 * query_stats @ candidate_stats[remaining].T
        )
        upper_bounds = np.where(
            keep_mask[:, remaining], (norm_sums - min_distances) / 2, -np.inf
        )

        probe_idx = remaining[
            np.argpartition(upper_bounds, -num_probes, axis=1)[:, -num_probes:]
        ].ravel()
        query_idx = np.repeat(np.arange(len(thresholds)), num_probes)
        scores = _exact_scores(queries, query_idx, candidates, probe_idx)
        scores = np.where(keep_mask[query_idx, probe_idx], scores, -np.inf).reshape(
            -1, num_probes
        )
        thresholds = np.maximum(thresholds, np.sort(scores, axis=1)[:, -k])
        keep_mask[:, remaining] &= upper_bounds >= thresholds[:, None]
    return keep_mask


def _exact_scores(
    queries: _VectorBlock,
    query_idx: np.ndarray,
    candidates: _VectorBlock,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Compute the inner products of the given pairs from their exact squared distances."""
    distances = np.empty(len(query_idx), np.int64)
    batch_size = max(_PAIRS_PER_BATCH // (queries.vectors.shape[1] + 1), 1)
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        diffs = (
            queries.vectors[query_idx[batch]] - candidates.vectors[candidate_idx[batch]]
        )
        distances[batch] = np.einsum("ij,ij->i", diffs, diffs)
    return (queries.norms[query_idx] + candidates.norms[candidate_idx] - distances) // 2
