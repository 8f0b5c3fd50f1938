"""How many intervals overlap, and for how long, per block of time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def load_by_block(spans: DataFrame, by: Sequence[str], start: str, end: str, step: int) -> DataFrame:
    """Per ``by`` group and block of ``step``: ``spans`` open in it, ``busy`` time with one open at least, and the ``peak`` number.

    ``start`` (inclusive) and ``end`` (exclusive) are whole numbers, such as
    microseconds; blocks are multiples of ``step`` (column ``block``) and those
    without an open span are left out.  A sweep adds one at each start and
    takes one off at each end.  It runs within a block and begins with the
    number of spans still open from the blocks before, which comes from a table
    of one row per block, so neither a busy group nor a long span ends up in one
    task.
    """
    by = list(by)
    ends = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("d"), F.lit(1).alias("began")),
                   F.struct(F.col(end).alias("at"), F.lit(-1).alias("d"), F.lit(0).alias("began")))
    moves = spans.where(F.col(start) < F.col(end)).select(*by, F.explode(ends).alias("e")).select(*by, "e.*")
    moves = moves.withColumn("block", F.col("at") - F.pmod("at", F.lit(step))).groupBy(*by, "block", "at").agg(
        F.sum("d").alias("d"), F.sum("began").alias("began"))
    blocks = moves.groupBy(*by, "block").agg(
        F.sum("d").alias("d"), F.sum("began").alias("began"), F.min("at").alias("first"),
        # spans that end as the block begins aren't open in it
        F.sum(F.when(F.col("at") == F.col("block"), F.col("began") - F.col("d")).otherwise(0)).alias("over"))
    order = Window.partitionBy(*by).orderBy("block")
    blocks = blocks.withColumn("left", F.sum("d").over(order)).withColumn("open", F.col("left") - F.col("d")).withColumn(
        "next", F.lead("block").over(order))
    inner = Window.partitionBy(*by, "block").orderBy("at")
    levels = moves.select(*by, "block", "at", F.sum("d").over(inner).alias("level"),
                          F.coalesce(F.lead("at").over(inner), F.col("block") + step).alias("until"))
    level = F.col("level") + F.col("open")
    swept = levels.join(blocks, [*by, "block"]).groupBy(*by, "block", "open", "began", "over", "first").agg(
        F.sum(F.when(level > 0, F.col("until") - F.col("at")).otherwise(0)).alias("busy"), F.max(level).alias("peak"))
    before = F.col("first") > F.col("block")  # what was open as the block began stays so until the first move
    swept = swept.select(
        *by, "block", (F.col("open") + F.col("began") - F.col("over")).alias("spans"),
        (F.col("busy") + F.when(before & (F.col("open") > 0), F.col("first") - F.col("block")).otherwise(0)).alias("busy"),
        F.when(before, F.greatest("peak", "open")).otherwise(F.col("peak")).alias("peak"))
    full = blocks.where((F.col("left") > 0) & (F.col("next") > F.col("block") + step)).select(
        *by, F.explode(F.sequence(F.col("block") + step, F.col("next") - step, F.lit(step).cast("long"))).alias("block"),
        F.col("left").alias("spans"), F.lit(step).cast("long").alias("busy"), F.col("left").alias("peak"))
    return swept.where("busy > 0").unionByName(full)
