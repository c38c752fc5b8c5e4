"""Clustering of stations by daily PM2.5 profile, such as rush-hour or night-time peaks."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import hour_of_day
from airledger.operators.readings import filter_station_pm25
from airledger.scratch import materialize
from airledger.tables import POLLUTION

HOURS = 24

_KMEANS_RESTARTS = 3
_MAX_ITERATIONS = 300


def daily_profiles(pollution: DataFrame) -> DataFrame:
    """Compute each station's `peak_hour` and `profile` (24 hourly means divided by their mean)."""
    hourly = (
        filter_station_pm25(pollution)
        .groupBy("name", hour_of_day(F.col("reading_time")).alias("hour"))
        .agg(F.avg("pm25").alias("mean"))
    )
    stations = hourly.groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"].alias("means"),
        F.avg("mean").alias("average"),
    )
    return stations.filter((F.size("means") == HOURS) & (F.col("average") > 0)).select(
        "name",
        F.transform("means", lambda mean: mean / F.col("average")).alias("profile"),
        (F.array_position("means", F.array_max("means")) - 1)
        .cast("int")
        .alias("peak_hour"),
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add `cluster` using the lowest-cost of several k-means restarts, each run to convergence."""
    distinct_profiles = sorted(
        profile
        for (profile,) in profiles.select("profile").distinct().take(num_clusters + 1)
    )
    if len(distinct_profiles) <= num_clusters:
        # Spark's k-means fails with too few distinct profiles, so give each its own cluster.
        position = F.array_position(
            F.lit(distinct_profiles).cast("array<array<double>>"), F.col("profile")
        )
        return profiles.withColumn("cluster", (position - 1).cast("int"))
    points = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="cluster",
        tol=0.0,
        maxIter=_MAX_ITERATIONS,
        initSteps=4,
    )
    models = [
        kmeans.fit(points, {kmeans.seed: seed}) for seed in range(_KMEANS_RESTARTS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def cluster_profiles(
    pollution: DataFrame, num_clusters: int = 4, centres_folder: str | None = None
) -> DataFrame:
    """Return each station's `cluster`, `distance` to the cluster centroid, and `peak_hour`.

    The centroids, each the mean of its cluster's profiles, are written to `centres_folder`.
    """
    assignments = _assign_clusters(materialize(daily_profiles(pollution)), num_clusters)
    centroid = F.array(*[F.avg(F.col("profile")[hour]) for hour in range(HOURS)])
    centroids = assignments.groupBy("cluster").agg(
        centroid.alias("centre"), F.count("*").alias("stations")
    )
    # Small enough to broadcast: one row per cluster.
    centroids = F.broadcast(materialize(centroids, centres_folder))
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster").select(
        "name", "cluster", distance.alias("distance"), "peak_hour"
    )


def cluster_station_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group stations into four clusters by daily profile and write the centroids to `output`."""
    return cluster_profiles(POLLUTION.read(spark, data_dir), centres_folder=output)
