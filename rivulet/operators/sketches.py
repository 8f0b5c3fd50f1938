"""Approximate and heavy-hitter summaries that keep one small state per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts: 1%, so a
# 5% error bound is five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, by: Sequence[str | Column], value: str, out: str,
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per group.

    Each task keeps one sketch per group and the sketches merge after the
    shuffle, so repeats need no dedupe and a hot group costs one sketch.
    """
    return df.groupBy(*by).agg(F.approx_count_distinct(value, rsd).cast("long").alias(out))


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str, quantiles: Sequence[float],
                     names: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Greenwald-Khanna quantiles of ``value`` per group, plus the exact row count."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    return out.select(*by, "requests", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_keys(df: DataFrame, key: str, min_share: float, out: str = "est_records") -> DataFrame:
    """Keys holding at least ``min_share`` of all non-null-key rows, with their counts.

    Counts are exact: a grouped count with a map-side partial step, whose
    output has one row per distinct key.  The total is a scalar subquery,
    one global count computed once.
    """
    keyed = df.where(F.col(key).isNotNull())
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    total = keyed.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col(out) >= F.lit(min_share) * total)
