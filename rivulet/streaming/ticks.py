"""The dual-time number join as a restartable stream over tick files.

Ticks arrive as Parquet files in arrival order.  Every batch of them is
summed at once: copies are known by bitmaps of the tick numbers taken so far,
and what is kept is one sum per 1 s of event time and 500 ms of arrival time,
so state grows with the time that the ticks span and not with their number.

The sums are a stream of their own, split into its two time domains, each
with its own watermark: event-time sums per 1 s and arrival-time sums per
500 ms.  They are keyed like the batch job, and the two sides are joined on
(5 s join window, key).  Joining on the window struct lets Spark evict join
state once the watermark passes a join window.  The file sink commits every
micro-batch exactly once, so a stop and a restart neither lose nor repeat a
pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from rivulet.functions.time import floor_time
from rivulet.operators.rows import keep_above
from rivulet.operators.windows import holding_window, window_key
from rivulet.sources.tables import path_exists
from rivulet.streaming.control import close_input, run_available, shuffle_partitions
from rivulet.streaming.seen import SeenNumbers

TICK_SCHEMA = StructType([
    StructField("spout", StringType()), StructField("seq", LongType()), StructField("operation", IntegerType()),
    StructField("timestamp", LongType()), StructField("arrival", TimestampType()),
])
SUM_SCHEMA = "event_start timestamp, arrival_start timestamp, total bigint"
THRESHOLD = 10
# The join holds a few rows per second of the allowed lateness, however many ticks there are; every partition costs time in every batch.
JOIN_PARTITIONS = 8


def sum_ticks(spark: SparkSession, source_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Add the sums of the tick files that have arrived under ``source_dir`` to the files below ``checkpoint``/sums."""
    seen = SeenNumbers(spark, f"{checkpoint}/seen", "seq", ["spout string"])

    def run(batch: DataFrame, batch_id: int) -> None:
        new = seen.unseen(keep_above(batch, "operation", THRESHOLD), batch_id)
        sums = new.groupBy(floor_time(F.timestamp_millis("timestamp"), 1).alias("event_start"),
                           floor_time(F.col("arrival"), 0.5).alias("arrival_start"))
        sums.agg(F.sum(F.col("operation").cast("long")).alias("total")).write.mode("overwrite").parquet(
            f"{checkpoint}/sums/batch-{batch_id:06d}")

    reader = spark.readStream.schema(TICK_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_available(reader.parquet(source_dir).writeStream.foreachBatch(run).option("checkpointLocation", f"{checkpoint}/ticks"))


def dual_time_pairs(sums: DataFrame, lateness: str) -> DataFrame:
    left = (sums.withWatermark("event_start", lateness).groupBy(F.window("event_start", "1 second").alias("lwin"))
            .agg(F.sum("total").alias("sum_left")))
    right = (sums.withWatermark("arrival_start", lateness).groupBy(F.window("arrival_start", "500 milliseconds").alias("rwin"))
             .agg(F.sum("total").alias("sum_right")))
    left = left.withColumn("key", window_key(F.col("lwin"), "a", 3)).withColumn(
        "jw", holding_window(F.col("lwin"), "5 seconds"))
    right = right.withColumn("rkey", window_key(F.col("rwin"), "b", 3)).withColumn(
        "rjw", holding_window(F.col("rwin"), "5 seconds"))
    j = left.join(right, (F.col("jw") == F.col("rjw")) & (F.col("key") == F.col("rkey")), "inner")
    return j.select(F.col("jw.start").alias("window_start"), "key", F.col("lwin.start").alias("left_start"),
                    "sum_left", F.col("rwin.start").alias("right_start"), "sum_right")


def run_dual_time_join(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       lateness: str = "10 minutes", max_files_per_trigger: int | None = None) -> None:
    """Process the tick files that have arrived under ``source_dir``, then stop.

    ``lateness`` must cover how far a tick's event time may trail the newest
    event time already read, or such ticks are dropped as too late.
    """
    sum_ticks(spark, source_dir, checkpoint, max_files_per_trigger)
    if path_exists(spark, f"{checkpoint}/sums"):
        join_sums(spark, out_dir, checkpoint, lateness)


def join_sums(spark: SparkSession, out_dir: str, checkpoint: str, lateness: str) -> None:
    """Append the pairs of all windows that the sums so far have closed."""
    sums = spark.readStream.schema(SUM_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{checkpoint}/sums")
    pairs = dual_time_pairs(sums, lateness).writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/pairs")
    with shuffle_partitions(spark, JOIN_PARTITIONS):  # a stream keeps the settings that it starts with
        join = pairs.outputMode("append").trigger(availableNow=True).start(out_dir)
    join.awaitTermination()


def close_ticks(spark: SparkSession, source_dir: str) -> None:
    """End the tick stream: a marker tick far in the future (value above the threshold)."""
    marker = spark.createDataFrame(
        [("end-of-input", -1, 99, 4_102_444_800_000, None)], TICK_SCHEMA
    ).withColumn("arrival", F.timestamp_millis(F.lit(4_102_444_800_000)))
    close_input(spark, source_dir, marker)


def finish_dual_time_join(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          lateness: str = "10 minutes") -> None:
    """End the input and flush the last windows.

    The first run reads the end marker and moves the watermark; windows and
    join windows behind it are emitted by the following no-data batch, which
    the second start runs.
    """
    close_ticks(spark, source_dir)
    run_dual_time_join(spark, source_dir, out_dir, checkpoint, lateness)
    join_sums(spark, out_dir, checkpoint, lateness)
