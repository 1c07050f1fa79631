"""K-means initialised from existing clusters, so it is deterministic and never makes them worse."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Squared distances below this are floating-point error, so the points count as identical.
_SQUARED_DISTANCE_EPSILON = 1e-24


def refine_clusters(points: DataFrame, k: int, tolerance: float = 1e-3) -> DataFrame:
    """Reassign ``cluster`` by ``features`` (array) until centroids move at most ``tolerance``.

    Each iteration is one aggregation that returns k rows. An empty cluster is reseeded at the point
    farthest from its centroid, so the result has k clusters unless there are fewer distinct points.
    """
    assignments = points.withColumn("distance", F.lit(0.0))
    (num_features,) = points.agg(F.max(F.size("features"))).first()
    if num_features is None:
        return points
    centroids = []
    while True:
        cluster_stats = sorted(
            assignments.groupBy("cluster")
            .agg(
                F.array(*(F.avg(F.col("features")[i]) for i in range(num_features))),
                F.max(F.struct("distance", "features")),
            )
            .collect()
        )
        new_centroids = [mean for _, mean, _ in cluster_stats]
        max_distance, farthest_point = max(farthest for _, _, farthest in cluster_stats)
        if len(new_centroids) < k and max_distance > _SQUARED_DISTANCE_EPSILON:
            new_centroids.append(farthest_point)
        elif (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, new_centroids, centroids)) <= tolerance
        ):
            return assignments.drop("distance")
        centroids = new_centroids
        nearest = _nearest_centroid(centroids)
        assignments = points.withColumns(
            {"cluster": nearest.cluster, "distance": nearest.distance}
        )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    centroids_sql = ", ".join(
        f"array({', '.join(f'{x:.17e}D' for x in centroid)})" for centroid in centroids
    )
    squared_diffs_sql = "zip_with(features, centre, (a, b) -> (a - b) * (a - b))"
    return F.expr(
        f"""array_min(transform(array({centroids_sql}), (centre, number) -> named_struct(
            'distance', aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square),
            'cluster', bigint(number)
        )))"""
    )
