"""Clustering of regions into climate types by their typical weather."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.operators.readings import filter_valid, has_position
from embergrid.operators.regions import aggregate_by_region
from embergrid.scaling.workspace import materialise_with_metrics

_FEATURES = ("mean_temperature", "sd_temperature", "mean_humidity", "mean_wind_speed")
# Below this standard deviation, a feature is treated as constant apart from rounding errors.
_MIN_STDDEV = 1e-9


def cluster_climates(
    readings: DataFrame, n_clusters: int = 4, min_readings: int = 24, n_runs: int = 4
) -> DataFrame:
    """Return each region's four climate features and its ``cluster``, using k-means on standardised features.

    K-means can converge to a poor local optimum, so it is run with ``n_runs`` different seeds and the
    model with the lowest training cost is used.
    """
    profiles, feature_stats = materialise_with_metrics(
        aggregate_by_region(
            filter_valid(readings).filter(has_position()),
            [],
            F.count("*").alias("readings"),
            F.avg("temperature").alias("mean_temperature"),
            F.stddev_pop("temperature").alias("sd_temperature"),
            F.avg("humidity").alias("mean_humidity"),
            F.avg("wind_speed").alias("mean_wind_speed"),
        ).filter(F.col("readings") >= min_readings),
        **{f"centre_{name}": F.avg(name) for name in _FEATURES},
        **{f"spread_{name}": F.stddev_pop(name) for name in _FEATURES},
    )
    standardised = [
        (F.col(name) - feature_stats[f"centre_{name}"])
        / feature_stats[f"spread_{name}"]
        for name in _FEATURES
        if (feature_stats[f"spread_{name}"] or 0) > _MIN_STDDEV
    ]
    if not standardised:
        return profiles.select("region", *_FEATURES, F.lit(0).alias("cluster"))
    region_features = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )

    @inheritable_thread_target(readings.sparkSession)
    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_clusters, initSteps=n_clusters - 1, maxIter=40, tol=0.01, seed=seed
        )
        return kmeans.setPredictionCol("cluster").fit(region_features)

    with ThreadPoolExecutor(n_runs) as pool:
        best_model = min(
            pool.map(fit_kmeans, range(n_runs)),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(region_features).select("region", *_FEATURES, "cluster")
