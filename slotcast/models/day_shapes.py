"""K-means clustering of intraday volume shapes across all posts and days."""

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.domain import DAY_KEY, SEED
from slotcast.sources.storage import create_local_dataframe, stage

CLUSTERS = 8
_CENTRES_SCHEMA = "cluster_no int, centre array<double>"
# K-means caches its input in memory, where each day takes about 450 bytes regardless of its size on disk.
_DAYS_PER_TASK = 200_000


class Clustering(NamedTuple):
    days: DataFrame
    centres: DataFrame


def cluster_shapes(shapes: DataFrame, num_clusters: int = CLUSTERS) -> Clustering:
    """Fit k-means and assign each day the `cluster_no` of its nearest centroid."""
    points = _bound_partition_size(stage(shapes)).withColumn(
        "features", array_to_vector(F.col("shape"))
    )
    if points.isEmpty():
        assignments = points.withColumn("cluster_no", F.lit(0))
        centroids = []
    else:
        model = KMeans(
            k=num_clusters, seed=SEED, maxIter=20, tol=1e-3, predictionCol="cluster_no"
        ).fit(points)
        assignments = model.transform(points)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return Clustering(
        assignments.select(*DAY_KEY, "amount", "cluster_no"),
        create_local_dataframe(
            shapes.sparkSession, list(enumerate(centroids)), _CENTRES_SCHEMA
        ),
    )


def _bound_partition_size(days: DataFrame) -> DataFrame:
    num_partitions = math.ceil(days.count() / _DAYS_PER_TASK)
    return (
        days.repartition(num_partitions, *DAY_KEY)
        if num_partitions > days.rdd.getNumPartitions()
        else days
    )
