"""k-means over integer vectors: exact, so every run gives the same clusters.

Vectors are scaled and rounded down to integers.  A distance is ``zip_with``
and ``aggregate`` over a vector and a literal centroid; the nearest centroid is
the smallest struct of distance and number.  A round is one aggregate of column
sums per cluster, with a partial step in every task, so a cluster that holds
most vectors costs one row per task.  Only the centroids, ``k`` times ``dims``
integers, ever reach the driver.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import Scratch, saved
from rivulet.sources.tables import read_table

Centroid = list[int]


def integer_vectors(table: DataFrame, vec_id: str, vector: str, dims: int, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, the integers floor(scale * x), of vectors with ``dims`` finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return table.where((F.size(vector) == dims) & finite).select(
        F.col(vec_id).alias("vec_id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def _distance(centroid: Centroid) -> Column:
    c = F.expr(f"array({', '.join(f'{x}L' for x in centroid)})")
    return F.aggregate(F.zip_with("v", c, lambda x, y: (x - y) * (x - y)), F.lit(0).cast("long"), lambda a, b: a + b)


def with_nearest(vectors: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add ``cluster``, the number of the nearest centroid (the smaller of equally near ones), and the squared ``distance``."""
    nearest = F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(i).alias("cluster"))
                                    for i, c in enumerate(centroids)]))
    return vectors.withColumn("nearest", nearest).select("*", "nearest.cluster", "nearest.distance").drop("nearest")


def first_centroids(vectors: DataFrame, k: int, seed: str) -> list[Centroid]:
    """The ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``; those without an id come last, equal ids by vector."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r["v"] for r in vectors.orderBy(order.asc_nulls_last(), "v").limit(k).select("v").collect()]


def moved(vectors: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Every centroid as the mean of its vectors, rounded down; those without vectors stay."""
    dims = range(len(centroids[0]))
    sums = with_nearest(vectors, centroids).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.get("v", F.lit(i))).alias(f"s{i}") for i in dims]).collect()
    means = {r["cluster"]: [r[f"s{i}"] // r["n"] for i in dims] for r in sums}
    return [means.get(i, c) for i, c in enumerate(centroids)]


def cluster_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", dims: int = 64, k: int = 40,
                    rounds: int = 5, scale: int = 256, seed: str = "2") -> tuple[DataFrame, list[Centroid]]:
    """(``vec_id``, ``cluster``, ``distance``) of every usable vector after ``rounds`` rounds, and the centroids.

    Vectors that are null, of another length or with a null or non-finite
    component are left out.  Repeated rows each count, with or without an id.
    Fewer than ``k`` vectors make fewer clusters, none an empty result.  Other
    columns are ignored.  Distances are exact while components stay below half
    a million; far larger ones end in an overflow error, not in wrong clusters.
    """
    with Scratch(table.sparkSession) as scratch:
        vectors = scratch.save(integer_vectors(table, vec_id, vector, dims, scale), "vectors")
        centroids = first_centroids(vectors, k, seed) or [[0] * dims]
        for _ in range(rounds):
            centroids = moved(vectors, centroids)
        return saved(with_nearest(vectors, centroids).drop("v"), "vector-clusters"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its cluster, its squared distance, the sums of distances and a digest of the centroid."""
    clustered, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    per_cluster = clustered.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # a row per centroid
    digests = F.array(*[F.lit(sha256(",".join(map(str, c)).encode()).hexdigest()) for c in centroids])
    return clustered.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", clustered.select(F.sum("distance")).scalar().alias("inertia"),
        F.get(digests, F.col("cluster")).alias("centroid_sha256"))
