"""Number pipelines: decoded topic numbers and source ticks, summed per window and joined.

The window jobs keep values strictly above 10, sum them per tumbling window,
label every sum with one of a few keys drawn from a stable hash of its
window start (salt 'a' for the left side, 'b' for the right), and join the
sums that share a key inside a longer join window.  Sums are placed in the
join window that holds the last instant of their own window.

Scale notes: every job makes one aggregate pass over its raw rows.  Where
one window length divides the other, a short window lies in exactly one
long window, so the join of their sums becomes a grouped or windowed sum
over the short-window table (one row per window) instead of a second pass
and a join.  Only the dual-time job, whose sides live on different clocks,
joins two aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.functions.decode import utf8_text, with_json_int
from rivulet.functions.time import MICROS_PER_SECOND
from rivulet.operators.ordered import prior_max, sequence_gaps
from rivulet.functions.hashing import key_label, salted_bucket
from rivulet.operators.rows import drop_copies, keep_above
from rivulet.operators.windows import (holding_window, sliding_sums_from_buckets, tumbling_aggregate, tumbling_sum,
                                       window_join, window_key)
from rivulet.sources.tables import read_table

NUMBERS_TOPIC = "numbers-in"
THRESHOLD = 10


# ---------------------------------------------------------------- topic numbers

def valid_numbers(records: DataFrame) -> DataFrame:
    """One row per (partition, offset): ``timestamp``, ``number`` and ``valid``.

    The payload is decoded once per input row, before the dedupe, and the
    shuffle carries only fixed-width values, so the dedupe is a hash
    aggregate.  Filters on ``valid`` and ``number`` sit above that
    aggregate, where the optimizer cannot push them back into the parse.
    """
    d = with_json_int(records, "value", "number", "d").select(
        "partition", "offset", "timestamp", F.col("d.number").alias("number"),
        F.col("d.reason").isNull().alias("valid"))
    return d.groupBy("partition", "offset").agg(
        F.first("timestamp").alias("timestamp"), F.first("number").alias("number"), F.first("valid").alias("valid"))


def decoded_numbers(records: DataFrame) -> DataFrame:
    """One row per (partition, offset) with ``value``, ``number`` and ``reason`` (null when valid)."""
    d = with_json_int(records, "value", "number", "d")
    d = d.groupBy("partition", "offset").agg(F.first("d").alias("d"), F.first("timestamp").alias("timestamp"),
                                             F.first("value").alias("value"))
    return d.select("partition", "offset", "timestamp", "value", "d.number", "d.reason")


def number_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records").where(F.col("topic") == NUMBERS_TOPIC)


def topic_numbers(records: DataFrame) -> DataFrame:
    """Valid numbers above the threshold, one row per (partition, offset)."""
    d = valid_numbers(records)
    return keep_above(d.where("valid"), "number", THRESHOLD).select("timestamp", "number")


def join_topic_sums(numbers: DataFrame, ts: str = "timestamp", n_keys: int = 5) -> DataFrame:
    """5 s sums (left, five keys) paired with the 10 s sum holding them (right) when keys match.

    Every 5 s window lies in exactly one 10 s window, so the join of the two
    sum tables is a window sum over the 5 s table partitioned by the 10 s
    window: one pass over the raw rows, and no join at all.
    """
    return pair_topic_sums(tumbling_sum(numbers, ts, "5 seconds", "number", out="sum_left"), n_keys)


def pair_topic_sums(left: DataFrame, n_keys: int = 5) -> DataFrame:
    """The pairs of ``join_topic_sums`` from its 5 s sums (``window``, ``sum_left``)."""
    left = left.withColumn("rwin", holding_window(F.col("window"), "10 seconds"))
    paired = left.withColumn("sum_right", F.sum("sum_left").over(Window.partitionBy("rwin")))
    paired = paired.withColumn("key", window_key(F.col("window"), "a", n_keys)).where(
        F.col("key") == window_key(F.col("rwin"), "b", n_keys))
    return paired.select(F.col("rwin.start").alias("window_start"), F.col("window.start").alias("left_start"),
                         "key", "sum_left", "sum_right")


def number_topic_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: topic numbers, 5 s and 10 s sums on record time, five keys, 10 s join."""
    return join_topic_sums(topic_numbers(number_records(spark, data_dir)))


def number_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the number topic whose payload is not {"number": <32-bit integer>}, with a reason."""
    bad = decoded_numbers(number_records(spark, data_dir)).where(F.col("reason").isNotNull())
    return bad.select("partition", "offset", utf8_text(F.col("value")).alias("value"), "reason")


def number_note_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid number with the note that its device had at that moment.

    Numbers and notes of a key are put in one order of time.  The note of a
    number is the last one before it, found hour by hour, so that a busy key is
    spread over many tasks.
    """
    records = read_table(spark, data_dir, "topic_records")
    decoded = with_json_int(records.where(F.col("topic") == NUMBERS_TOPIC), "value", "number", "d")
    number = decoded.groupBy("partition", "offset").agg(F.first(F.struct("key", "timestamp", "d")).alias("r")).where(F.col("r.d.reason").isNull())
    number = number.select("partition", "offset", "r.key", "r.timestamp", "r.d.number", F.lit(1).alias("turn"))
    notes = records.where((F.col("topic") == "device-notes") & F.col("key").isNotNull()).select(
        "partition", "offset", "key", "timestamp", F.struct("timestamp", "offset", "partition", "value").alias("seen"), F.lit(0).alias("turn"))
    both = number.unionByName(drop_copies(notes), allowMissingColumns=True)
    hour = F.floor(F.unix_micros("timestamp") / F.lit(3600 * MICROS_PER_SECOND))
    # a null key joins nothing across hours and so finds no note, as it should
    found = prior_max(both, ["key"], ["timestamp", "turn", "partition", "offset"], "seen", "note", hour, strict=False).where("turn = 1")
    return found.select("partition", "offset", utf8_text(F.col("key")).alias("key"), "number", "timestamp", utf8_text(F.col("note.value")).alias("note"),
                        F.when(F.col("note.value").isNotNull(), F.col("note.timestamp")).alias("noted_at"))


def relay_lines(results: DataFrame) -> DataFrame:
    """The JSON array text [key, sum_left, sum_right] of each join result."""
    from rivulet.sources.files import json_array_line

    return results.select(json_array_line("key", "sum_left", "sum_right").alias("line"))


# ---------------------------------------------------------------- source ticks

def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks, one row per (spout, seq), with ``event_ts`` from the epoch-ms timestamp."""
    t = read_table(spark, data_dir, "number_ticks").select("spout", "seq", "operation", "timestamp", "arrival")
    return drop_copies(t).withColumn("event_ts", F.timestamp_millis("timestamp"))


def kept_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks above the threshold, one row per (spout, seq); copies are exact, so filtering first is safe."""
    t = read_table(spark, data_dir, "number_ticks").select("spout", "seq", "operation", "timestamp", "arrival")
    return drop_copies(keep_above(t, "operation", THRESHOLD)).withColumn("event_ts", F.timestamp_millis("timestamp"))


def join_dual_time(kept: DataFrame, n_keys: int = 3) -> DataFrame:
    """1 s event-time sums and 500 ms arrival sums, three keys, paired per 5 s join window."""
    left = tumbling_sum(kept, "event_ts", "1 second", "operation", out="sum_left")
    right = tumbling_sum(kept, "arrival", "500 milliseconds", "operation", out="sum_right")
    left = left.withColumn("key", window_key(F.col("window"), "a", n_keys)).withColumnRenamed("window", "lwin")
    right = right.withColumn("key", window_key(F.col("window"), "b", n_keys)).withColumnRenamed("window", "rwin")
    j = window_join(left, right, "5 seconds", left_window="lwin", right_window="rwin")
    return j.select(
        F.col("join_window.start").alias("window_start"), "key", F.col("lwin.start").alias("left_start"),
        "sum_left", F.col("rwin.start").alias("right_start"), "sum_right",
    )


def number_dual_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_dual_time(kept_ticks(spark, data_dir))


def join_slots(kept: DataFrame, n_keys: int = 5) -> DataFrame:
    """10 s (left) and 5 s (right) arrival sums, five keys, paired when they close in the same 500 ms slot.

    A 10 s window closes together with exactly one 5 s window, its second
    half, so both sums come from one aggregate of the 5 s sums per 10 s
    window: the left sum adds both halves, the right sum is the second half
    (absent when that half is empty).
    """
    five = tumbling_sum(kept, "arrival", "5 seconds", "operation", out="sum")
    five = five.withColumn("lwin", holding_window(F.col("window"), "10 seconds"))
    second_half = F.col("window.end") == F.col("lwin.end")
    ten = five.groupBy("lwin").agg(F.sum("sum").alias("sum_left"),
                                   F.sum(F.when(second_half, F.col("sum"))).alias("sum_right"))
    rstart = F.timestamp_micros(F.unix_micros(F.col("lwin.start")) + F.lit(5 * MICROS_PER_SECOND))
    rkey = key_label(salted_bucket("b", F.unix_millis(rstart)), n_keys)
    paired = ten.where(F.col("sum_right").isNotNull()).withColumn("key", window_key(F.col("lwin"), "a", n_keys))
    paired = paired.where(F.col("key") == rkey)
    slot = F.timestamp_micros(F.unix_micros(F.col("lwin.end")) - F.lit(MICROS_PER_SECOND // 2))
    return paired.select(slot.alias("slot_start"), "key", "sum_left", "sum_right")


def number_slot_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_slots(kept_ticks(spark, data_dir))


LATENESS_MS = 10_000


def late_tick_audit(spark: SparkSession, data_dir: str, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Ticks a stream with a ``lateness_ms`` allowance would drop, reading in arrival order.

    A tick's watermark is the largest event time among ticks that arrived
    strictly earlier, minus the allowance.  The running maximum is computed
    per minute of arrival, and minutes pass their maximum to the later ones
    through a table with one row per minute.
    """
    t = ticks(spark, data_dir).select("spout", "seq", "timestamp", "arrival",
                                      F.unix_micros("arrival").alias("arrival_us"))
    block = F.floor(F.col("arrival_us") / F.lit(60 * MICROS_PER_SECOND))
    pm = prior_max(t, [], "arrival_us", "timestamp", "seen_ms", block, strict=True)
    wm = F.col("seen_ms") - F.lit(lateness_ms)
    late = pm.where(F.col("seen_ms").isNotNull() & (F.col("timestamp") < wm))
    return late.select("spout", "seq", "timestamp", "arrival", wm.alias("watermark_ms"),
                       (wm - F.col("timestamp")).alias("behind_ms"))


def spout_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing sequence numbers per source."""
    t = read_table(spark, data_dir, "number_ticks").select("spout", "seq")
    return sequence_gaps(t, ["spout"], "seq", F.floor(F.col("seq") / F.lit(100_000)))


def tick_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and event-time minute: ticks, null operations, sum, min, max and mean."""
    t = ticks(spark, data_dir)
    op = F.col("operation")
    agg = tumbling_aggregate(
        t, "event_ts", "1 minute",
        F.count(F.lit(1)).alias("ticks"), F.count(F.when(op.isNull(), 1)).alias("nulls"),
        F.sum(op.cast("long")).alias("total"), F.min(op).alias("min_op"), F.max(op).alias("max_op"),
        F.avg(op).alias("mean_op"), by=["spout"],
    )
    return agg.select("spout", F.col("window.start").alias("minute_start"), "ticks", "nulls", "total", "min_op",
                      "max_op", "mean_op")


def tick_sliding_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks above 10 over 10 s windows sliding by 5 s of event time.

    Summed once per 5 s bucket; each bucket then feeds the two windows that
    hold it, so the raw rows are aggregated once and never duplicated.
    """
    kept = kept_ticks(spark, data_dir)
    buckets = tumbling_aggregate(kept, "event_ts", "5 seconds", F.count(F.lit(1)).alias("ticks"),
                                 F.sum(F.col("operation").cast("long")).alias("total"))
    buckets = buckets.select(F.col("window.start").alias("bucket_start"), "ticks", "total")
    out = sliding_sums_from_buckets(buckets, 5 * MICROS_PER_SECOND, 2, 10 * MICROS_PER_SECOND)
    return out.select("window_start", "window_end", "ticks", "total")


RELAY_TOPIC = "number-results"


def join_result_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flagship results as JSON array records, read the topic back, write its lines.

    The topic is consumed twice with the same checkpoint; the second run
    finds nothing new, so every result appears as exactly one line.
    """
    from rivulet.sources.tables import work_dir
    from rivulet.streaming.relay import consume_lines, relay

    base = work_dir(spark, "relay")
    topic_dir, out_dir, checkpoint = f"{base}/topic", f"{base}/lines", f"{base}/checkpoints/lines"
    relay(spark, relay_lines(number_topic_join(spark, data_dir)), topic_dir, RELAY_TOPIC, out_dir, checkpoint)
    consume_lines(spark, topic_dir, RELAY_TOPIC, out_dir, checkpoint)
    return spark.read.text(out_dir).select(F.col("value").alias("line"))


def tick_arrival_delay(spark: SparkSession, data_dir: str, behind_ms: int = LATENESS_MS) -> DataFrame:
    """How far arrival trails event time, per source and minute of arrival.

    One row per spout and arrival minute: ticks, mean and largest delay
    (arrival, truncated to the millisecond, minus event time) and the ticks more than ``behind_ms``
    behind, the figures that size a stream's lateness allowance.
    """
    t = ticks(spark, data_dir)
    delay = F.unix_millis("arrival") - F.col("timestamp")
    agg = tumbling_aggregate(
        t.withColumn("delay_ms", delay), "arrival", "1 minute", F.count(F.lit(1)).alias("ticks"),
        F.avg("delay_ms").alias("mean_delay_ms"), F.max("delay_ms").alias("max_delay_ms"),
        F.count(F.when(F.col("delay_ms") > behind_ms, 1)).alias("late_ticks"), by=["spout"])
    return agg.select("spout", F.col("window.start").alias("minute_start"), "ticks", "mean_delay_ms",
                      "max_delay_ms", "late_ticks")
