"""Behavioural segmentation of households with k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, struct, when

from tillworks.models.classifiers import repartition_deterministically
from tillworks.operators.ordering import rank_within_groups
from tillworks.runtime import materialize

_MAX_ATTEMPTS = 10


def cluster_households(
    households: DataFrame, features: Sequence[str], k: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster households on standardised features, adding ``cluster_id`` and the ``distance`` to the centroid.

    Clusters are numbered from 0 in ascending order of the first feature's mean. There are fewer than ``k`` clusters
    only if there are fewer than ``k`` distinct points. The result is deterministic for the same input rows.
    """
    households = materialize(households.select("household_id", *features))
    row_count, *feature_stats = households.select(
        count("*"),
        *(struct(avg(f), when(F.min(f) < F.max(f), F.stddev(f))) for f in features),
    ).first()
    if not row_count:
        return households.selectExpr("*", "0 AS cluster_id", "0D AS distance")

    def standardise(feature: str, mean: float, stddev: float | None) -> Column:
        return (col(feature) - mean) / stddev if stddev else lit(0.0)

    scaled = {
        f"scaled_{feature}": standardise(feature, *stats)
        for feature, stats in zip(features, feature_stats)
    }
    points = repartition_deterministically(
        households.withColumns(scaled), "household_id", row_count
    )
    assigned = _assign_clusters(
        VectorAssembler(inputCols=list(scaled), outputCol="features").transform(points),
        k,
        seed,
    )
    centroids = (
        assigned.groupBy("prediction")
        .agg(*(avg(name).alias(f"mean_{name}") for name in scaled))
        .withColumn(
            "cluster_id",
            rank_within_groups([], *(f"mean_{name}" for name in scaled)) - 1,
        )
    )
    squared_distance = " + ".join(
        f"pow(`{name}` - `mean_{name}`, 2)" for name in scaled
    )
    return assigned.join(broadcast(centroids), "prediction").selectExpr(
        *households.columns,
        "cluster_id",
        f"round(sqrt({squared_distance}), 9) AS distance",
    )


def _assign_clusters(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Run k-means, retrying with different initial centroids in the rare case that a cluster is empty."""
    for attempt in range(_MAX_ATTEMPTS):
        # The block solver fails when there are fewer distinct points than clusters.
        model = KMeans(
            k=k,
            seed=seed + attempt,
            initSteps=2 + attempt,
            tol=0.01,
            maxIter=200,
            solver="row",
        ).fit(points)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == k
            or num_nonempty == points.select("features").distinct().limit(k).count()
        ):
            break
    return model.transform(points)


def cluster_profiles(clustered: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the household count and feature means for each cluster."""
    means = (avg(feature).alias(f"mean_{feature}") for feature in features)
    return clustered.groupBy("cluster_id").agg(count("*").alias("households"), *means)
