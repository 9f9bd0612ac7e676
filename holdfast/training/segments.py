"""K-means customer segmentation for planning retention offers."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array, avg, col, lit, zip_with

from holdfast.features.matrix import filter_complete_rows, feature_names
from holdfast.functions.text import named
from holdfast.schema import KEY


def segment_customers(
    features: DataFrame, n_segments: int = 8, n_starts: int = 2
) -> DataFrame:
    """Return each complete row's k-means segment and squared distance to the segment centroid."""
    feature_cols = feature_names(features)
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    points = assembler.transform(filter_complete_rows(features))
    if points.isEmpty():
        return points.select(
            KEY, lit(0).alias("segment"), lit(0.0).alias("squared_distance")
        )
    feature_means = array(*[avg(named(name)) for name in feature_cols])
    # Two init steps are enough, unless extreme outliers exhaust them before all centroids are found.
    for init_steps in (2, 2 * n_segments):
        clustered_df = _fit_best_kmeans(
            points, n_segments, n_starts, init_steps
        ).transform(points)
        # Recompute the centroids, since the model's reflect the previous iteration's assignments.
        centroids = dict(clustered_df.groupBy("segment").agg(feature_means).collect())
        if len(centroids) == n_segments:
            break
    centroid = lit([centroids.get(i) for i in range(n_segments)])[col("segment")]
    squared_diffs = zip_with(
        array(*map(named, feature_cols)), centroid, lambda x, mean: (x - mean) ** 2
    )
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    return clustered_df.select(
        KEY, "segment", squared_distance.alias("squared_distance")
    )


def _fit_best_kmeans(
    points: DataFrame, k: int, n_starts: int, init_steps: int
) -> KMeansModel:
    """Fit k-means with `n_starts` seeds in parallel and return the lowest-cost model."""

    @inheritable_thread_target(points.sparkSession)
    def fit_with_seed(seed: int) -> KMeansModel:
        estimator = KMeans(k=k, seed=seed, initSteps=init_steps, maxIter=100, tol=0.01)
        return estimator.setPredictionCol("segment").fit(points)

    with ThreadPoolExecutor(n_starts) as pool:
        return min(
            pool.map(fit_with_seed, range(n_starts)),
            key=lambda model: model.summary.trainingCost,
        )
