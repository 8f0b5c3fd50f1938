"""Taking every numbered record once, however late its copies arrive.

Records of an at-least-once export carry a number that is unique in their
group: an offset in a partition, a line in a file, the id of a message.  Which
numbers a stream has taken is kept as bitmaps of 32,768 consecutive numbers.
Full bitmaps compress to a few bytes, so this state grows with the gaps in the
numbers and not with the records, and no record is too late to be recognised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.buckets import BucketTable


def _has_bit(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.get(F.array(*[F.shiftright(byte, i) for i in range(8)]), F.pmod(position, F.lit(8)).cast("int")).bitwiseAND(1) == 1


class SeenNumbers:
    """The numbers (column ``number``) that a stream has taken, for each group of the columns ``by`` (``"name type"`` each)."""

    def __init__(self, spark: SparkSession, path: str, number: str, by: Sequence[str] = ()) -> None:
        self.number, self.by = number, [c.split()[0] for c in by]
        self.keys = [*self.by, "_block"]
        self.table = BucketTable(spark, path, ", ".join([*by, "_block long", "_bits binary"]), self.keys)

    def unseen(self, batch: DataFrame, version: int) -> DataFrame:
        """The rows of ``batch`` that no earlier version had, one for each number; they then count as seen."""
        n = F.col(self.number).cast("long")
        rows = batch.withColumn("_block", F.bitmap_bucket_number(n)).withColumn("_bit", F.bitmap_bit_position(n))
        taken = rows.groupBy(*self.keys).agg(F.bitmap_construct_agg("_bit").alias("_bits"))
        touched = self.table.touched(rows)
        before = self.table.read(version, touched)
        self.table.replace(touched, before.unionByName(taken).groupBy(*self.keys).agg(F.bitmap_or_agg("_bits").alias("_bits")), version)
        new = rows.dropDuplicates([*self.by, self.number]).join(before, self.keys, "left").where(
            F.col("_bits").isNull() | ~_has_bit(F.col("_bits"), F.col("_bit")))
        return new.select(*batch.columns)
