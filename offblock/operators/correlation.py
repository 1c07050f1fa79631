"""Pairwise Pearson correlation of series with missing values, using tiled matrix products.

A self-join on position would produce one row per pair per position. Instead, each series is
shuffled once per tile as an array, and each task multiplies two blocks of series.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.session import register_pickle_by_value
from offblock.sources.scratch import checkpoint

register_pickle_by_value(__name__)


def correlate(
    observations: DataFrame, min_overlap: int, series_per_block: int = 64
) -> DataFrame:
    """Compute ``overlap`` and ``correlation`` for each pair of series ``a`` and ``b`` with a < b.

    ``observations`` has one ``value`` per ``series`` (string) and ``position``. Positions must come
    from a bounded set, such as calendar days. Only positions present in both series are compared,
    and the correlation is null if either series is constant over them.
    """
    series_df = checkpoint(
        observations.groupBy("series")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "value"))).alias("points")
        )
        .where(F.size("points") >= min_overlap)
        .select("series", "points.position", "points.value")
    )
    num_blocks = max(math.ceil(series_df.count() / series_per_block), 1)
    return (
        series_df.withColumn("block", F.pmod(F.hash("series"), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .groupBy(F.least("block", "partner"), F.greatest("block", "partner"))
        .applyInPandas(
            lambda tile, pdf: _correlate_tile(tile, pdf, min_overlap),
            "a STRING, b STRING, overlap BIGINT, correlation DOUBLE",
        )
    )


def _correlate_tile(
    tile: tuple[int, int], pdf: pd.DataFrame, min_overlap: int
) -> pd.DataFrame:
    axis = np.unique(np.concatenate(pdf["position"].tolist()))
    left, right = (pdf[pdf["block"] == block] for block in tile)
    (mask_x, x, rank_x), (mask_y, y, rank_y) = _to_dense_matrices(
        left, axis
    ), _to_dense_matrices(right, axis)

    overlap = mask_x @ mask_y.T
    eligible = overlap >= min_overlap
    i, j = np.nonzero(np.triu(eligible, 1) if tile[0] == tile[1] else eligible)

    def pairwise_dot(left_matrix: np.ndarray, right_matrix: np.ndarray) -> np.ndarray:
        return (left_matrix @ right_matrix.T)[i, j]

    n = overlap[i, j]
    sum_x = pairwise_dot(x, mask_y)
    sum_y = pairwise_dot(mask_x, y)
    covariance = pairwise_dot(x, y) - sum_x * sum_y / n
    sum_sq_x = pairwise_dot(x * x, mask_y) - sum_x**2 / n
    sum_sq_y = pairwise_dot(mask_x, y * y) - sum_y**2 / n
    # Rounding can hide zero variance. For integer ranks the centred sum of squares is 0 or >= 1/2.
    has_variance = (
        pairwise_dot(rank_x**2, mask_y) - pairwise_dot(rank_x, mask_y) ** 2 / n > 0.25
    )
    has_variance &= (
        pairwise_dot(mask_x, rank_y**2) - pairwise_dot(mask_x, rank_y) ** 2 / n > 0.25
    )
    has_variance &= (sum_sq_x > 0) & (sum_sq_y > 0)
    correlation = covariance / np.sqrt(
        np.where(has_variance, sum_sq_x * sum_sq_y, np.nan)
    )

    names = np.sort(
        [left["series"].to_numpy()[i], right["series"].to_numpy()[j]], axis=0
    )
    return pd.DataFrame(
        {
            "a": names[0],
            "b": names[1],
            "overlap": n.astype(np.int64),
            "correlation": correlation.clip(-1, 1),
        }
    )


def _to_dense_matrices(block: pd.DataFrame, axis: np.ndarray) -> np.ndarray:
    """Build presence, centred value and rank matrices with a row per series and 0 where missing."""
    mask, centred, ranks = matrices = np.zeros((3, len(block), len(axis)))
    for row, (positions, values) in enumerate(
        zip(block["position"], block["value"], strict=True)
    ):
        columns = axis.searchsorted(positions)
        mask[row, columns] = 1
        centred[row, columns] = values - np.median(values)
        ranks[row, columns] = np.unique(values, return_inverse=True)[1]
    return matrices
