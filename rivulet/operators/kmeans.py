"""Lloyd's k-means from fixed starting centres, run as Spark aggregates.

Points are first reduced to (point, weight) rows, so equal points cost one
row.  Each round is one aggregate over those rows: the nearest centre of
every point under the current and under the previous centres (a column
expression over the k centre literals), the weighted means per new cluster
and the number of points whose cluster changed.  Only the k centres come
back to the driver.  Ties go to the lower cluster number, and a centre
without points stays where it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centre = tuple[float, ...]


def _nearest(dims: Sequence[str], centres: Sequence[Centre]) -> Column:
    dist = [
        sum((F.col(d) - F.lit(float(c[i]))) ** 2 for i, d in enumerate(dims)) for c in centres
    ]
    best = F.lit(0)
    best_d = dist[0]
    for j in range(1, len(centres)):
        # strictly smaller distance moves to cluster j, so ties keep the lower number
        closer = dist[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dist[j]).otherwise(best_d)
    return best


def kmeans(points: DataFrame, dims: Sequence[str], start: Sequence[Centre], weight: str | None = None) -> tuple[list[Centre], list[int], DataFrame]:
    """Cluster ``points`` from the ``start`` centres until no assignment changes.

    Returns the final centres, the weight of points assigned to each, and a
    DataFrame with ``cluster`` per input row.
    """
    w = F.col(weight) if weight else F.lit(1)
    pts = points.select(*dims, w.cast("long").alias("_w")).groupBy(*dims).agg(F.sum("_w").alias("_w"))
    pts = pts.cache()
    centres = [tuple(float(x) for x in c) for c in start]
    prev: list[Centre] | None = None
    while True:
        cluster = _nearest(dims, centres)
        changed = F.lit(0) if prev is None else F.when(cluster != _nearest(dims, prev), F.col("_w")).otherwise(0)
        stats = pts.withColumn("_c", cluster).groupBy("_c").agg(
            *[F.sum(F.col(d) * F.col("_w")).alias(f"_s{i}") for i, d in enumerate(dims)],
            F.sum("_w").alias("_n"),
            F.sum(changed).alias("_changed"),
        ).collect()
        if prev is not None and sum(r["_changed"] for r in stats) == 0:
            break
        moved = list(centres)
        for r in stats:
            moved[r["_c"]] = tuple(r[f"_s{i}"] / r["_n"] for i in range(len(dims)))
        prev, centres = centres, moved
    pts.unpersist()
    members = [0] * len(centres)
    for r in stats:
        members[r["_c"]] = int(r["_n"])
    return centres, members, points.withColumn("cluster", _nearest(dims, centres))
