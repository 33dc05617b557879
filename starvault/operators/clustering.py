"""K-means over numeric columns, with centroids as plain floats that can be stored in a table."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from starvault.session import run_concurrently
from starvault.sources.scratch import materialize

Centroid = tuple[float, ...]

_MAX_ATTEMPTS = 5


def fit_centroids(
    df: DataFrame, features: Column, k: int, restarts: int = 3, max_steps: int = 30
) -> list[Centroid]:
    """Return up to ``k`` sorted centroids for the array column ``features``, from the best of several runs.

    Duplicate points are first merged into one weighted point. With at most ``k`` distinct points,
    each is its own centroid; otherwise fitting is retried if the best run has an empty cluster.
    """
    points = materialize(
        df.groupBy(features.alias("point")).agg(expr("double(count(*)) AS weight"))
    )
    points = points.withColumn("features", array_to_vector(col("point"))).persist()
    try:
        sample_rows = points.select("point").take(k + 1)
        if len(sample_rows) <= k:
            return sorted(tuple(row.point) for row in sample_rows)
        results = []
        for attempt in range(_MAX_ATTEMPTS):
            seeds = range(attempt * restarts, (attempt + 1) * restarts)
            fit_jobs = [partial(_fit, points, k, max_steps, seed) for seed in seeds]
            results += run_concurrently(df.sparkSession, fit_jobs)
            num_empty, _, centroids = min(results)
            if not num_empty:
                break
        return centroids
    finally:
        points.unpersist()


def _fit(
    points: DataFrame, k: int, max_steps: int, seed: int
) -> tuple[int, float, list[Centroid]]:
    model = KMeans(k=k, maxIter=max_steps, tol=5e-3, seed=seed, weightCol="weight").fit(
        points
    )
    num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
    centroids = sorted(tuple(centroid.tolist()) for centroid in model.clusterCenters())
    return k - num_non_empty, model.summary.trainingCost, centroids


def nearest_centroid(features_col: str, centroids: Sequence[Centroid]) -> Column:
    """Return the zero-based index of the centroid closest to the array column ``features_col``."""
    if not centroids:
        return lit(None).cast("int")
    centroids_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    squared_diffs_sql = f"zip_with({features_col}, centre, (x, y) -> (x - y) * (x - y))"
    distance_sql = f"aggregate({squared_diffs_sql}, 0D, (sum, square) -> sum + square)"
    indexed_distances_sql = f"transform(array({centroids_sql}), (centre, position) -> struct({distance_sql}, position AS at))"
    return expr(f"array_min({indexed_distances_sql}).at")
