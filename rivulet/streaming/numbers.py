"""The flagship number join as a restartable stream that accepts records of any age.

The stream keeps the sum of every 5 s window in a state table.  A record that
comes late, even by days, changes the sum of its own window and nothing else,
so the order of arrival never matters and no record is dropped as too late.
The joined results follow from the sums.  They are delivered when asked for:
once at the end of the input, or from time to time, when only results that are
new or have changed since are published again.

Everything lies below one folder, ``store``: the state (``seen``, ``sums``),
undecodable records with a reason (``quarantine``), the results as a table
(``results``) and as JSON array lines (``lines``), and the output ``topic``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.decode import utf8_text, with_json_int
from rivulet.operators.rows import keep_above
from rivulet.operators.windows import tumbling_sum
from rivulet.plans.numbers import NUMBERS_TOPIC, RELAY_TOPIC, THRESHOLD, pair_topic_sums
from rivulet.sources.buckets import BucketTable
from rivulet.sources.files import json_array_line, write_json_rows
from rivulet.sources.tables import latest_snapshot, next_version
from rivulet.sources.topics import publish, read_topic
from rivulet.streaming.control import run_available, tee
from rivulet.streaming.seen import SeenNumbers

LINE = ("key", "sum_left", "sum_right")


def window_sums(spark: SparkSession, store: str) -> BucketTable:
    """The sum of each 5 s window so far."""
    return BucketTable(spark, f"{store}/sums", "left_start timestamp, sum_left bigint", ["left_start"])


def ingest_numbers(spark: SparkSession, source: str, store: str, max_files_per_trigger: int | None = None) -> None:
    """Add the topic files that have arrived under ``source`` to the window sums, then stop."""
    seen = SeenNumbers(spark, f"{store}/seen", "offset", ["partition int"])
    sums = window_sums(spark, store)

    def run(batch: DataFrame, batch_id: int) -> None:
        new = seen.unseen(batch.select("partition", "offset", "timestamp", "value"), batch_id)

        def quarantine(decoded: DataFrame) -> None:
            bad = decoded.where(F.col("d.reason").isNotNull())
            bad.select("partition", "offset", utf8_text(F.col("value")).alias("value"), "d.reason").write.mode(
                "overwrite").parquet(f"{store}/quarantine/batch={batch_id}")

        def add(decoded: DataFrame) -> None:
            good = decoded.where(F.col("d.reason").isNull()).select("timestamp", "d.number")
            part = tumbling_sum(keep_above(good, "number", THRESHOLD), "timestamp", "5 seconds", "number", out="sum_left")
            part = part.select(F.col("window.start").alias("left_start"), "sum_left")
            touched = sums.touched(part)
            both = sums.read(batch_id, touched).unionByName(part)
            sums.replace(touched, both.groupBy("left_start").agg(F.sum("sum_left").alias("sum_left")), batch_id)

        tee(with_json_int(new, "value", "number", "d"), [quarantine, add])

    records = read_topic(spark, source, [NUMBERS_TOPIC], stream=True, max_files_per_trigger=max_files_per_trigger)
    run_available(records.writeStream.foreachBatch(run).option("checkpointLocation", f"{store}/checkpoint"))


def deliver_results(spark: SparkSession, store: str) -> DataFrame:
    """Write the results of all sums so far and publish those that are new or have changed; returns all of them.

    A published record has the start of its 5 s window as key, so that of
    several records of a key the last one holds.  If a delivery fails, the
    next one publishes what it may have missed.
    """
    last = latest_snapshot(spark, f"{store}/results")
    version = next_version(last, None)
    results = f"{store}/results/v={version:06d}"
    sums = window_sums(spark, store).read()
    matches = pair_topic_sums(sums.select(F.window("left_start", "5 seconds").alias("window"), "sum_left"))
    changed = matches.exceptAll(spark.read.parquet(last)) if last else matches
    publish(changed.select(F.col("left_start").cast("string").alias("key"), json_array_line(*LINE).alias("value")), f"{store}/topic", RELAY_TOPIC)
    write_json_rows(matches, LINE, f"{store}/lines/v={version:06d}", mode="overwrite")
    matches.write.mode("overwrite").parquet(results)
    return spark.read.parquet(results)
