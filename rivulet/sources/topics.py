"""Partitioned topic logs: read, publish and consume record envelopes.

An envelope is one log record: key and value bytes, topic, partition,
offset, record timestamp and timestamp type, the schema of Spark's Kafka
source.  With ``kafka_servers`` the Kafka connector is used; otherwise a
topic is a folder of Parquet files with the envelope schema, which is how
topic exports are stored and how the jobs run offline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from rivulet.functions.hashing import crc32_partition
from rivulet.sources.tables import latest_snapshot, stream_source

ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def read_topic(spark: SparkSession, source: str, topics: Sequence[str] | None = None, stream: bool = False,
               kafka_servers: str | None = None, starting_offsets: str = "earliest",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of ``topics`` (all when None) from the start of the log, as envelopes."""
    if kafka_servers:
        reader = spark.readStream if stream else spark.read
        df = (reader.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
              .option("subscribe", ",".join(topics or [source]))
              .option("startingOffsets", starting_offsets).load())
        return df.select(*ENVELOPE_COLUMNS)
    if stream:
        folder, name = stream_source(spark, source)
        reader = spark.readStream.schema(ENVELOPE)
        if name:
            reader = reader.option("pathGlobFilter", name)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(folder)
    else:
        df = spark.read.schema(ENVELOPE).parquet(source)
    df = df.select(*ENVELOPE_COLUMNS)
    if topics:
        df = df.where(F.col("topic").isin(*topics))
    return df


def as_text_records(df: DataFrame) -> DataFrame:
    """Envelopes with key and value as UTF-8 text."""
    return df.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"), "timestamp", "timestampType")


def _end_of(spark: SparkSession, target: str) -> tuple[int, int]:
    """(number of the next publication, next offset) of a topic folder; offsets rise, so only the newest publication is read."""
    newest = latest_snapshot(spark, target)
    number = 0 if newest is None else int(newest.rsplit("v=", 1)[1]) + 1
    while newest is not None:
        last = spark.read.schema(ENVELOPE).parquet(newest).agg(F.max("offset")).first()[0]
        if last is not None:
            return number, last + 1
        newest = latest_snapshot(spark, target, below=int(newest.rsplit("v=", 1)[1]))  # that publication was empty
    return number, 0


def publish(df: DataFrame, target: str, topic: str, kafka_servers: str | None = None,
            partitions: int = 3) -> None:
    """Publish rows with ``key`` (nullable), ``value`` and optional ``partition`` (batch).

    To Kafka when ``kafka_servers`` is given.  Otherwise the records are
    added to the topic folder ``target`` as envelopes, in a folder for each
    publication that holds one for each partition; each gets a unique offset
    above the topic's current end (the log may have gaps, as a compacted log
    does) and log-append time.  Without a
    partition column, a keyed record goes to the partition of its key's CRC-32
    and the others are spread over all ``partitions``.
    """
    out = df.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        *([F.col("partition").cast("int").alias("partition")] if "partition" in df.columns else []),
    )
    if kafka_servers:
        out.withColumn("topic", F.lit(topic)).write.format("kafka").option(
            "kafka.bootstrap.servers", kafka_servers).save()
        return
    if "partition" not in out.columns:
        out = out.withColumn("partition", F.coalesce(
            crc32_partition(F.col("key"), partitions), F.pmod(F.xxhash64("value"), F.lit(partitions)).cast("int")))
    number, base = _end_of(out.sparkSession, target)
    out = (out.withColumn("topic", F.lit(topic))
           .withColumn("offset", F.lit(base) + F.monotonically_increasing_id())
           .withColumn("timestamp", F.current_timestamp())
           .withColumn("timestampType", F.lit(1)))
    out.select(*ENVELOPE_COLUMNS).write.mode("overwrite").partitionBy("partition").parquet(f"{target}/v={number:06d}")


def consume(spark: SparkSession, source: str, table: str, checkpoint: str,
            topics: Sequence[str] | None = None, kafka_servers: str | None = None,
            max_files_per_trigger: int | None = None, dedupe_within: str | None = None) -> StreamingQuery:
    """Copy every record of the log into an append-only table, each record once.

    Progress lives in ``checkpoint``, one folder per consumer identity: a
    restart with the same folder continues where it stopped, and a new folder
    reads the log again from its start.  Repeats of a record (same topic,
    partition and offset) from an at-least-once export are dropped by a
    stateful dedupe; the file sink commits each micro-batch exactly once.
    Runs until the available input is consumed.

    By default the dedupe remembers every record key, which is exact for any
    order of arrival.  ``dedupe_within`` (e.g. ``"1 hour"``) bounds that
    state with a watermark on the record time: repeats are then caught only
    within that horizon, and records older than the watermark are dropped, so
    set it only where the log's disorder is known to be smaller.
    """
    records = read_topic(spark, source, topics, stream=True, kafka_servers=kafka_servers,
                         max_files_per_trigger=max_files_per_trigger)
    if dedupe_within:
        records = records.withWatermark("timestamp", dedupe_within)
        once = records.dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    else:
        once = records.dropDuplicates(["topic", "partition", "offset"])
    q = (as_text_records(once).writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(table))
    q.awaitTermination()
    return q
