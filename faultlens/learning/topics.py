"""Cluster stored chunks into topics using k-means on their embeddings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.vectors import l2_norm
from faultlens.operators.search import select_valid_embeddings
from faultlens.sources.scratch import materialize


def cluster_chunks(
    chunks: DataFrame, dimensions: int, num_topics: int = 16, seed: int = 0
) -> DataFrame:
    """Return each valid chunk's ``cluster_no`` and squared distance to its centroid.

    Embeddings are L2-normalized before clustering.
    """
    points = (
        select_valid_embeddings(chunks, dimensions, "chunk_id")
        .withColumn("lengths", F.array_repeat(l2_norm("embedding"), dimensions))
        .select(
            "chunk_id",
            F.zip_with("embedding", "lengths", lambda x, norm: x / norm).alias("unit"),
        )
        .withColumn("features", array_to_vector("unit"))
    )
    if points.isEmpty():
        return points.select(
            "chunk_id",
            F.lit(0).alias("cluster_no"),
            F.lit(0.0).alias("squared_distance"),
        )
    model = KMeans(
        k=num_topics, maxIter=100, tol=5e-3, seed=seed, predictionCol="cluster_no"
    ).fit(points)
    assignments = materialize(model.transform(points).drop("features"))
    cluster_sizes = dict(enumerate(model.summary.clusterSizes))
    empty_clusters = [
        cluster_no
        for cluster_no in range(num_topics)
        if not cluster_sizes.get(cluster_no)
    ]
    if empty_clusters:
        assignments = _reseed_empty_clusters(assignments, empty_clusters)
    return _with_distances(assignments).select(
        "chunk_id", "cluster_no", "squared_distance"
    )


def _with_distances(assignments: DataFrame) -> DataFrame:
    coordinates = F.sort_array(F.collect_list(F.struct("axis", "mean"))).mean
    centroids = (
        assignments.select("cluster_no", F.posexplode("unit").alias("axis", "value"))
        .groupBy("cluster_no", "axis")
        .agg(F.avg("value").alias("mean"))
        .groupBy("cluster_no")
        .agg(coordinates.alias("centre"))
    )
    diffs = F.zip_with("unit", "centre", lambda x, mean: x - mean)
    squared_distance = F.aggregate(
        diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff
    )
    # Safe to broadcast: there is one centroid per topic, regardless of the number of chunks.
    return assignments.join(F.broadcast(centroids), "cluster_no").withColumn(
        "squared_distance", squared_distance
    )


def _reseed_empty_clusters(
    assignments: DataFrame, empty_clusters: list[int]
) -> DataFrame:
    """Reseed each empty cluster with one of the vectors farthest from their centroids.

    Every cluster retains the vector with its lowest ``chunk_id``, so reseeding never empties one.
    """
    vectors = materialize(
        _with_distances(assignments)
        .groupBy("cluster_no", "unit")
        .agg(
            F.min("chunk_id").alias("chunk_id"),
            F.max("squared_distance").alias("distance"),
        )
    )
    retained_chunks = vectors.groupBy("cluster_no").agg(
        F.min("chunk_id").alias("chunk_id")
    )
    candidates = vectors.join(retained_chunks, "chunk_id", "left_anti").orderBy(
        F.desc("distance"), "chunk_id"
    )
    cluster_expr = F.col("cluster_no")
    for cluster_no, seed_row in zip(
        empty_clusters, candidates.take(len(empty_clusters))
    ):
        cluster_expr = F.when(
            F.col("unit") == F.lit(seed_row.unit), cluster_no
        ).otherwise(cluster_expr)
    return assignments.withColumn("cluster_no", cluster_expr)
