"""K-means with no empty clusters and optional initial centroids for reproducible results."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.learning.encoding import VECTOR
from playlake.learning.examples import PREDICTION, SEED, TrainingSet, Fitted
from playlake.session import materialize

Centroids = list[Sequence[float]]


def _distances_sql(examples: TrainingSet, centroids: Centroids) -> str:
    return f"array({', '.join(map(examples.encoding.squared_distance_sql, centroids))})"


def _nearest_centroid_sql(examples: TrainingSet, centroids: Centroids) -> str:
    """Build SQL for the index of the nearest centroid, breaking ties by lowest index."""
    distances = _distances_sql(examples, centroids)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _cluster_means(
    examples: TrainingSet, centroids: Centroids
) -> dict[int, list[float]]:
    clusters = examples.rows.groupBy(
        F.expr(_nearest_centroid_sql(examples, centroids)).alias("cluster")
    )
    return dict(
        clusters.agg(
            F.array(*map(F.avg, examples.encoding.values())).alias("mean")
        ).collect()
    )


def _update_centroids(
    examples: TrainingSet, centroids: Centroids, max_iterations: int
) -> Centroids:
    """Run Lloyd's algorithm, leaving the final assignment step to the caller. Empty clusters keep their centroid."""
    for _ in range(max_iterations - 1):
        means = _cluster_means(examples, centroids)
        updated = [
            means.get(cluster, centroid) for cluster, centroid in enumerate(centroids)
        ]
        if updated == centroids:
            break
        centroids = updated
    return centroids


def _fill_empty_clusters(
    examples: TrainingSet, centroids: Centroids, k: int, max_iterations: int
) -> Centroids:
    """Add the farthest point as a centroid until ``k`` clusters are non-empty or every point is a centroid."""
    while True:
        centroids = [
            centroids[cluster]
            for cluster in sorted(_cluster_means(examples, centroids))
        ]
        if len(centroids) == k:
            return centroids
        point = F.array(*examples.encoding.values())
        min_distance = F.array_min(F.expr(_distances_sql(examples, centroids)))
        stats_df = examples.rows.groupBy(
            F.expr(_nearest_centroid_sql(examples, centroids)).alias("cluster")
        ).agg(
            F.max(F.struct(min_distance.alias("gap"), point.alias("point"))).alias(
                "farthest"
            ),
            (F.min(point) != F.max(point)).alias("can_split"),
        )
        farthest = stats_df.filter("can_split").agg(F.max("farthest")).first()[0]
        if farthest is None or farthest.gap == 0:
            return centroids
        extended = [*centroids, farthest.point]
        updated = _update_centroids(examples, extended, max_iterations)
        centroids = (
            updated
            if len(_cluster_means(examples, updated)) == len(extended)
            else extended
        )


def _all_vectors_equal(vectors_df: DataFrame) -> bool:
    """Check whether all vectors are equal, which makes MLlib fail. The scan stops at the first mismatch."""
    vector_hash = F.xxhash64(VECTOR)
    return vectors_df.filter(
        vector_hash != vectors_df.select(vector_hash).first()[0]
    ).isEmpty()


def fit_kmeans(
    examples: TrainingSet,
    k: int = 2,
    start: Centroids | None = None,
    max_iterations: int = 60,
    tolerance: float = 1e-4,
) -> Fitted:
    """Fit with MLlib's k-means||, or run up to ``max_iterations`` assignment steps from the ``start`` centroids."""
    if start is not None:
        if any(len(centroid) != examples.encoding.width for centroid in start):
            raise ValueError(
                f"every start centre needs {examples.encoding.width} values"
            )
        materialized = replace(examples, rows=materialize(examples.rows))
        return _nearest_centroid_sql(
            examples,
            _update_centroids(
                materialized, [list(centroid) for centroid in start], max_iterations
            ),
        )
    vectors_df = examples.vectors()
    if k == 1 or _all_vectors_equal(vectors_df):
        return "0"
    estimator = KMeans(k=k, maxIter=max_iterations, tol=tolerance, seed=SEED)
    model = estimator.setParams(featuresCol=VECTOR, predictionCol=PREDICTION).fit(
        vectors_df
    )
    if sum(size > 0 for size in model.summary.clusterSizes) == k:
        return [model]
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return _nearest_centroid_sql(
        examples, _fill_empty_clusters(examples, centroids, k, max_iterations)
    )
