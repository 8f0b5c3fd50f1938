"""Ordered scans (running maximum, previous and next row, gaps) without hot tasks.

A window function partitioned by a few keys (a log file, a topic partition,
a sensor) sends each key to one task; with a key holding a third of the data
that task becomes the job.  These helpers split every key's rows into
blocks of consecutive order values, compute the answer inside each block
with a window partitioned by (key, block), and carry what crosses block
boundaries through a much smaller table with one row per block.  The block
table holds (rows / block size) rows, so its own window stays small.

``block`` is a column that is non-decreasing in the order, e.g.
``floor(offset / 100000)`` or the hour of a timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_BLOCK = "_block"


def prior_max(df: DataFrame, by: Sequence[str], order: str | Sequence[str], value: str | Column, out: str,
              block: Column, strict: bool = True) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same ``by`` group that
    come before the row in ``order``.

    With ``strict`` the order is one numeric column and rows with an equal
    order value never see each other.  Otherwise ``order`` may be several
    columns (unique within a group) and the row itself is included.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    val = F.col(value) if isinstance(value, str) else value
    d = df.withColumn("_val", val).withColumn(_BLOCK, block)
    keys = [*by, _BLOCK]
    w_in = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order_cols])
    if strict:
        if len(order_cols) != 1:
            raise ValueError("a strict prior_max needs one numeric order column")
        w_in = w_in.rangeBetween(Window.unboundedPreceding, -1)
    else:
        w_in = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = d.withColumn("_in", F.max("_val").over(w_in))
    blocks = d.groupBy(*keys).agg(F.max("_val").alias("_bmax"))
    w_b = Window.partitionBy(*by).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.max("_bmax").over(w_b)).drop("_bmax")
    joined = inner.join(blocks, keys, "left")
    return joined.withColumn(out, F.greatest("_in", "_before")).drop("_in", "_before", "_val", _BLOCK)


def session_starts(df: DataFrame, by: Sequence[str], at_us: str, gap_us: int, block: Column, out: str) -> DataFrame:
    """Add ``out``: when the session of each row began, in the time ``at_us`` (microseconds).

    A session begins with the first row of a ``by`` group and after every gap
    strictly over ``gap_us``.  Each row belongs to the latest beginning at or
    before it.
    """
    prev = prior_max(df, by, at_us, at_us, "_prev", block, strict=True)
    begins = F.col("_prev").isNull() | (F.col(at_us) - F.col("_prev") > F.lit(gap_us))
    marked = prev.withColumn("_begin", F.when(begins, F.col(at_us)))
    return prior_max(marked, by, at_us, "_begin", out, block, strict=False).drop("_prev", "_begin")


def adjacent(df: DataFrame, by: Sequence[str], order: Sequence[str], cols: Sequence[str],
             block: Column, direction: str = "next", out: str = "adj") -> DataFrame:
    """Add struct ``out`` with ``cols`` of the next (or previous) row of the same
    ``by`` group under ``order``; null for the last (first) row.

    ``order`` must be unique within a group.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction is 'next' or 'previous'")
    d = df.withColumn(_BLOCK, block)
    keys = [*by, _BLOCK]
    payload = F.struct(*[F.col(c) for c in cols])
    okey = F.struct(*[F.col(c) for c in order])
    w_in = Window.partitionBy(*keys).orderBy(*order)
    step = F.lead if direction == "next" else F.lag
    inner = d.withColumn("_in", step(payload).over(w_in))
    pick = F.min_by if direction == "next" else F.max_by
    edge = d.groupBy(*keys).agg(pick(payload, okey).alias("_edge"))
    w_b = Window.partitionBy(*by).orderBy(_BLOCK)
    edge = edge.withColumn("_cross", step("_edge").over(w_b)).drop("_edge")
    joined = inner.join(edge, keys, "left")
    return joined.withColumn(out, F.coalesce("_in", "_cross")).drop("_in", "_cross", _BLOCK)


def sequence_gaps(df: DataFrame, by: Sequence[str], seq: str, block: Column) -> DataFrame:
    """Missing ranges in each group's integer sequence.

    Repeated values count once.  One row per gap: ``by`` columns, ``gap_from``
    (first missing value), ``gap_to`` (last missing value) and ``missing``.
    Values below the smallest or above the largest present are not gaps.
    """
    distinct = df.select(*by, seq).distinct()
    nxt = adjacent(distinct, by, [seq], [seq], block, "next", out="_next")
    nv = F.col("_next").getField(seq)
    gaps = nxt.where(nv - F.col(seq) > 1).select(
        *by,
        (F.col(seq) + 1).alias("gap_from"),
        (nv - 1).alias("gap_to"),
    )
    return gaps.withColumn("missing", F.col("gap_to") - F.col("gap_from") + 1)


def totals_before(points: DataFrame, facts: DataFrame, by: Sequence[str], at: str, values: Sequence[str], step: int) -> DataFrame:
    """Add to each row of ``points`` the sums of ``values`` over the ``facts`` of its ``by`` group with a smaller ``at``.

    ``at`` is a whole number in both tables, such as microseconds, and blocks
    are ``step`` long.  A point without earlier facts gets 0.  The ``by``
    columns hold no nulls.
    """
    both = points.withColumn("_point", F.lit(True)).unionByName(facts.select(*by, at, *values), allowMissingColumns=True)
    both = both.withColumn(_BLOCK, F.col(at) - F.pmod(at, F.lit(step)))
    within = Window.partitionBy(*by, _BLOCK).orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*by).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = both.groupBy(*by, _BLOCK).agg(*[F.sum(v).alias(v) for v in values]).select(
        *by, _BLOCK, *[F.sum(v).over(earlier).alias(f"_before_{v}") for v in values])
    inner = both.select(*[c for c in both.columns if c not in values], *[F.sum(v).over(within).alias(v) for v in values])
    totals = [(F.coalesce(v, F.lit(0)) + F.coalesce(f"_before_{v}", F.lit(0))).alias(v) for v in values]
    return inner.where("_point").join(blocks, [*by, _BLOCK]).select(*points.columns, *totals)
