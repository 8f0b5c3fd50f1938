"""Topic log jobs: resumable consumption, republishing, gaps, counts, skew and compaction.

Every job reads ``topic_records``, a partitioned log exported at least once:
rows equal in (topic, partition, offset) are copies of one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.functions.decode import utf8_text
from rivulet.functions.hashing import crc32_partition
from rivulet.functions.time import MICROS_PER_SECOND, floor_time, utc_date
from rivulet.operators.ordered import adjacent, prior_max, sequence_gaps
from rivulet.operators.rows import drop_copies
from rivulet.operators.sketches import approx_distinct, heavy_keys
from rivulet.sources.buckets import BucketTable
from rivulet.sources.tables import read_table, table_path, upsert_latest, work_dir
from rivulet.sources.topics import consume

NOTES_TOPIC = "device-notes"
RECORD_KEY = ["topic", "partition", "offset"]
OFFSET_BLOCK = 100_000
# Records that one task compares when it looks for retries; each takes up to about a kilobyte.
RECORDS_PER_TASK = 250_000


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def unique_records(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """One row per record, projected to ``cols`` (plus the record key) before the dedupe shuffle.

    Repeats are exact copies, so dropping identical projected rows is the
    dedupe: a hash aggregate, below which filters on raw columns still push.
    """
    keep = list(dict.fromkeys([*RECORD_KEY, *cols]))
    return drop_copies(records(spark, data_dir).select(*keep))


def topic_consume_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole log into an append-only table with a checkpoint, then resume.

    The second run uses the same consumer checkpoint and finds nothing new,
    so the table holds every record exactly once.
    """
    base = work_dir(spark, "topic-consume")
    table, checkpoint = f"{base}/records", f"{base}/checkpoints/consumer-1"
    source = table_path(data_dir, "topic_records")
    consume(spark, source, table, checkpoint)
    consume(spark, source, table, checkpoint)
    return spark.read.parquet(table).select("topic", "partition", "offset", "key", "value", "timestamp",
                                            "timestampType")


def keyed_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device notes to republish: key and value as text, partition crc32(key) mod 3."""
    notes = unique_records(spark, data_dir, "key", "value").where(
        (F.col("topic") == NOTES_TOPIC) & F.col("value").isNotNull()
    )
    # unkeyed records are spread by a hash of their position in the log
    placed = F.when(F.col("key").isNotNull(), crc32_partition(F.col("key"), 3)).otherwise(
        F.pmod(F.xxhash64("partition", "offset"), F.lit(3)).cast("int")
    )
    return notes.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        placed.alias("partition"),
    )


def topic_publish_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the keyed notes to a folder partitioned by topic partition, and return what it holds."""
    target = work_dir(spark, "keyed-notes")
    notes = keyed_notes(spark, data_dir)
    notes.write.partitionBy("partition").parquet(target)
    return spark.read.schema(notes.schema).parquet(target).select(*notes.columns)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    r = records(spark, data_dir).select("topic", "partition", "offset")
    gaps = sequence_gaps(r, ["topic", "partition"], "offset", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)))
    return gaps.select("topic", "partition", "gap_from", "gap_to", "missing")


def topic_key_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, tombstones and payload bytes per topic, key and hour of record time."""
    # the length is taken before the dedupe, so no payload is shuffled; a tombstone has none
    r = drop_copies(records(spark, data_dir).select(*RECORD_KEY, "key", "timestamp", F.octet_length("value").alias("bytes")))
    agg = r.groupBy("topic", F.col("key").cast("string").alias("key"),
                    floor_time(F.col("timestamp"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("bytes").isNull(), 1)).alias("tombstones"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("value_bytes"),
    )
    return agg


def topic_heavy_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys holding at least 1% of the keyed records, with their counts."""
    r = unique_records(spark, data_dir, "key")
    return heavy_keys(r, "key", 0.01).select(F.col("key").cast("string").alias("key"), "est_records")


def topic_distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per topic and hour (repeats do not change a distinct count)."""
    r = records(spark, data_dir).where(F.col("key").isNotNull())
    return approx_distinct(r, ["topic", floor_time(F.col("timestamp"), 3600).alias("hour_start")], "key",
                           "est_keys")


def topic_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, share of the topic, and its largest key with that key's share."""
    r = unique_records(spark, data_dir, "key")
    per_key = r.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("n"))
    # smallest (-count, key) = most records, ties to the smallest key bytes
    cand = F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("key").alias("key")))
    parts = per_key.groupBy("topic", "partition").agg(F.sum("n").alias("records"), F.min(cand).alias("top"))
    # one row per topic partition: a small table
    topic_total = F.sum("records").over(Window.partitionBy("topic"))
    return parts.select(
        "topic", "partition", "records", (F.col("records") / topic_total).alias("share"),
        F.col("top.key").cast("string").alias("top_key"),
        F.coalesce(-F.col("top.neg") / F.col("records"), F.lit(0.0)).alias("top_key_share"),
    )


def latest_per_partition(notes: DataFrame) -> DataFrame:
    """Per (key, partition), the record with the largest offset."""
    rec = F.struct("key", "value", "partition", "offset", "timestamp")
    return notes.groupBy("key", "partition").agg(F.max_by(rec, F.col("offset")).alias("r")).select("r.*")


def compacted(latest: DataFrame) -> DataFrame:
    """Per key, the latest record across partitions (later time, then larger partition); tombstones delete."""
    rec = F.struct("key", "value", "partition", "offset", "timestamp")
    best = latest.groupBy("key").agg(F.max_by(rec, F.struct("timestamp", "partition")).alias("r")).select("r.*")
    return best.where(F.col("value").isNotNull()).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "partition",
        "offset", "timestamp",
    )


def device_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_records(spark, data_dir, "key", "value", "timestamp").where(
        (F.col("topic") == NOTES_TOPIC) & F.col("key").isNotNull()
    )


def topic_compacted_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all device notes into a keyed table: the latest value per key; a tombstone as latest record deletes the key."""
    return merge_notes(spark, work_dir(spark, "device-notes"), device_notes(spark, data_dir))


def merge_notes(spark: SparkSession, table: str, increment: DataFrame) -> DataFrame:
    """Upsert an increment of device notes into the keyed table and return the compacted view.

    The table keeps the latest record per (key, partition), tombstones
    included, so a later tombstone in one partition can still delete a key
    whose value came from another.
    """
    inc = latest_per_partition(increment.where(F.col("key").isNotNull()).select(
        "key", "value", "partition", "offset", "timestamp"))
    state = upsert_latest(spark, table, inc, ["key", "partition"], ["offset"])
    return compacted(state)


def note_history_table(spark: SparkSession, table: str) -> BucketTable:
    """The record that counts at each key and time, in buckets of a key's day, so that a busy key lies in many."""
    return BucketTable(spark, table, "key binary, day date, timestamp timestamp, offset bigint, partition int, value binary", ["key", "day"])


def merge_note_history(spark: SparkSession, table: str, increment: DataFrame, version: int) -> None:
    """Add device notes (``key``, ``value``, ``timestamp``, ``offset``, ``partition``) to the history, in any order.

    Of several records of a key at one time only that with the largest offset,
    then partition, counts.  Records that repeat a value stay in the table: a
    late one between them can split the span that they make up.
    """
    history = note_history_table(spark, table)
    new = increment.where(F.col("key").isNotNull()).withColumn("day", utc_date(F.col("timestamp")))
    touched = history.touched(new)
    both = history.read(version, touched).unionByName(new.select("key", "day", "timestamp", "offset", "partition", "value"))
    best = both.groupBy("key", "day", "timestamp").agg(F.max(F.struct("offset", "partition", "value")).alias("r"))
    history.replace(touched, best.select("key", "day", "timestamp", "r.*"), version)


def note_spans(notes: DataFrame) -> DataFrame:
    """The spans in which each value of each key held: from its record to the next with another value or a tombstone.

    Both steps, dropping repeats and finding the next change, compare
    neighbours within an hour of a key and pass one row on from hour to hour.
    """
    hour = F.floor(F.unix_micros("timestamp") / F.lit(3600 * MICROS_PER_SECOND))
    before = adjacent(notes, ["key"], ["timestamp"], ["value"], hour, "previous", out="before")
    changes = before.where(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value"))).select("key", "timestamp", "value")
    spans = adjacent(changes, ["key"], ["timestamp"], ["timestamp"], hour, "next", out="after").where(F.col("value").isNotNull())
    return spans.select(utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"),
                        F.col("timestamp").alias("valid_from"), F.col("after.timestamp").alias("valid_to"))


def device_note_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all device notes into a history table and return the spans that it holds."""
    table = work_dir(spark, "note-history")
    merge_note_history(spark, table, read_table(spark, data_dir, "topic_records").where(F.col("topic") == NOTES_TOPIC), 0)
    return note_spans(note_history_table(spark, table).read())


def spread_retries(log: DataFrame) -> DataFrame:
    """The columns that tell retries, with all copies and retries of a record in one task.

    The number of tasks follows the number of records, so that a longer log
    takes more tasks and not more memory.  Payloads of 64 bytes or more are
    compared by their SHA-256, in 64 digits, which no shorter payload equals.
    """
    payload = F.when(F.octet_length("value") < 64, F.col("value")).otherwise(F.sha2("value", 256).cast("binary"))
    tasks = max(log.sparkSession.sparkContext.defaultParallelism, -(-log.count() // RECORDS_PER_TASK))
    same = ["topic", "partition", "key", "value", "timestamp"]
    return log.select(*RECORD_KEY, "key", payload.alias("value"), "timestamp").repartition(tasks, *same)


def topic_producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of records equal in topic, partition, key, value and time at different offsets."""
    # one shuffle serves both steps
    r = drop_copies(spread_retries(records(spark, data_dir)))
    g = r.groupBy("topic", "partition", "key", "value", "timestamp").agg(
        F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2).select("topic", "partition", "first_offset", "copies",
                                                F.col("key").cast("string").alias("key"))


def topic_create_time_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and key: records whose create time runs behind an earlier offset's, and the largest lag."""
    r = unique_records(spark, data_dir, "key", "timestamp", "timestampType").where(F.col("timestampType") == 0)
    r = r.withColumn("ts_us", F.unix_micros("timestamp"))
    pm = prior_max(r, ["topic", "partition"], "offset", "ts_us", "seen_us",
                   F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)), strict=True)
    lag = pm.where(F.col("ts_us") < F.col("seen_us")).withColumn(
        "lag_ms", F.floor((F.col("seen_us") - F.col("ts_us")) / F.lit(1000)).cast("long"))
    return lag.groupBy("topic", F.col("key").cast("string").alias("key")).agg(
        F.count(F.lit(1)).alias("lagging"), F.max("lag_ms").alias("max_lag_ms"))
