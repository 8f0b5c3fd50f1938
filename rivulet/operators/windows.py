"""Tumbling-window aggregates and joins of window results.

Windows are epoch-aligned, start inclusive and end exclusive; an empty
window emits nothing.  The same functions serve batch and streaming inputs:
``F.window`` keeps the event-time watermark attached to the grouping key, so
a streaming aggregate can drop its state once a window closes.

A window result keeps its ``window`` struct.  To join results of different
window lengths, each result is placed in the join window that holds the last
instant of its own window (``F.window`` over a window struct does exactly
that), and the join is an equi-join on that join window plus the key, so the
few keys never turn into a skewed or quadratic join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.hashing import key_label, salted_bucket


def tumbling_aggregate(df: DataFrame, ts: str | Column, size: str, *aggs: Column,
                       by: Sequence[str] = ()) -> DataFrame:
    """Run ``aggs`` per tumbling window of ``size`` (and per ``by`` columns).

    Spark splits every aggregate into a map-side partial and a final step,
    so a hot window costs one partial row per task before the shuffle.
    """
    return df.groupBy(*by, F.window(ts, size).alias("window")).agg(*aggs)


def tumbling_sum(df: DataFrame, ts: str | Column, size: str, value: str,
                 by: Sequence[str] = (), out: str = "sum") -> DataFrame:
    """Sum of ``value`` per tumbling window, as a 64-bit integer."""
    return tumbling_aggregate(df, ts, size, F.sum(F.col(value).cast("long")).alias(out), by=by)


def coarsen_sums(sums: DataFrame, size: str, out: str = "sum", by: Sequence[str] = ()) -> DataFrame:
    """Sums per longer window from sums per shorter window (batch).

    Valid when the short length divides the long one; it turns a second pass
    over the raw rows into a pass over one row per short window.
    """
    return sums.groupBy(*by, F.window(F.col("window"), size).alias("window")).agg(
        F.sum(out).alias(out)
    )


def window_key(window: Column, salt: str, n_keys: int) -> Column:
    """Key label of a window: bucket of (salt, window start in epoch ms), mod n, plus one."""
    return key_label(salted_bucket(salt, F.unix_millis(window.getField("start"))), n_keys)


def holding_window(window: Column, size: str) -> Column:
    """The window of ``size`` that holds the last instant of ``window``."""
    return F.window(window, size)


def window_join(left: DataFrame, right: DataFrame, size: str, on: Sequence[str] = ("key",),
                left_window: str = "window", right_window: str = "window") -> DataFrame:
    """Inner, many-to-many join of window results that fall in the same join window.

    Both sides get ``join_window`` (the window of ``size`` holding their own
    window's last instant) and are joined on it plus ``on``.  The keys are
    never null, so a null-safe equality gives the same pairs; it also keeps
    the optimizer from pushing inferred not-null filters into each side, so
    two sides computed from one aggregate share its shuffle.
    """
    lw = left.withColumn("join_window", holding_window(F.col(left_window), size))
    rw = right.withColumn("join_window", holding_window(F.col(right_window), size))
    keys = ["join_window", *on]
    rw = rw.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in rw.columns])
    cond = [lw[c].eqNullSafe(rw[f"_r_{c}"]) for c in keys]
    joined = lw.join(rw, cond, "inner")
    return joined.drop(*[f"_r_{c}" for c in keys])


def sliding_sums_from_buckets(buckets: DataFrame, slide_micros: int, windows_per_bucket: int,
                              length_micros: int) -> DataFrame:
    """Sliding-window totals from per-slide bucket totals (batch).

    ``buckets`` holds ``bucket_start`` (timestamp), ``ticks`` and ``total`` per
    slide-long bucket.  A bucket lies in the ``windows_per_bucket`` windows
    that start at it and at the slides before it, so each bucket row is
    repeated that many times and re-aggregated: a pass over one row per slide
    instead of one copy of every raw row per window.
    """
    offsets = F.sequence(F.lit(0), F.lit(windows_per_bucket - 1))
    b = buckets.withColumn("_k", F.explode(offsets))
    start_us = F.unix_micros("bucket_start") - F.col("_k") * F.lit(slide_micros)
    b = b.withColumn("window_start", F.timestamp_micros(start_us))
    out = b.groupBy("window_start").agg(F.sum("ticks").alias("ticks"), F.sum("total").alias("total"))
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(length_micros))
    return out.withColumn("window_end", end)


def arrival_sum(df: DataFrame, value: str, size: str, clock: Column | None = None,
                by: Sequence[str] = (), out: str = "sum") -> DataFrame:
    """Sum per processing-time window: stamp each row with its arrival, then sum per window of it."""
    from rivulet.operators.rows import stamp_arrival

    return tumbling_sum(stamp_arrival(df, clock, "_arrival"), "_arrival", size, value, by=by, out=out)


def slot_join(frames: Sequence[DataFrame], slot: str, on: Sequence[str] = ("key",),
              window: str = "window") -> DataFrame:
    """Inner join of several window results whose windows close in the same ``slot``.

    Each frame holds ``window`` plus ``on`` and its own value columns; the
    result holds the slot, the keys once, and every frame's values.
    """
    def prepared(i: int, f: DataFrame) -> DataFrame:
        f = f.withColumn("slot", holding_window(F.col(window), slot)).drop(window)
        return f.select("slot", *on, *[c for c in f.columns if c not in ("slot", *on)])

    out = prepared(0, frames[0])
    for i, f in enumerate(frames[1:], start=1):
        out = out.join(prepared(i, f), ["slot", *on], "inner")
    return out


def event_time(df: DataFrame, column: str, out: str = "event_ts", delay: str | None = "0 seconds",
               epoch_millis: bool = False) -> DataFrame:
    """Declare the event-time column: convert it to a timestamp and, on a stream, set the
    watermark ``delay`` (rows later than that are dropped by windowed operators)."""
    ts = F.timestamp_millis(F.col(column)) if epoch_millis else F.col(column).cast("timestamp")
    d = df.withColumn(out, ts)
    return d.withWatermark(out, delay) if (df.isStreaming and delay) else d
