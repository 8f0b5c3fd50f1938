"""Held-value rule firings on a stream of temperature messages.

Each sensor's newest reading is held and fires its rules every second until the
next one.  An older reading that arrives late takes over the seconds from its
own time to the next reading, so counts that are already written may rise or
fall.  The stream therefore keeps the valid readings of every sensor, and each
micro-batch replaces the counts of the sensors that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.plans.sensors import decode_temperature_rows, held_firings
from rivulet.sources.buckets import BucketTable
from rivulet.streaming.control import run_available
from rivulet.streaming.ingest import _stream
from rivulet.streaming.seen import SeenNumbers


def firing_counts(spark: SparkSession, store: str) -> BucketTable:
    """Firings so far, one row per sensor and action."""
    return BucketTable(spark, f"{store}/firings", "sender string, action string, firings bigint", ["sender"])


def run_held_firings(spark: SparkSession, source: str, store: str, schema: StructType, until: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Process the queue files that have arrived under ``source``; the last reading of a sensor fires until ``until``.

    State, progress and counts lie below ``store``.
    """
    seen = SeenNumbers(spark, f"{store}/seen", "message_id")
    readings = BucketTable(spark, f"{store}/readings", "sender string, message_id bigint, published_at timestamp, temperature int", ["sender"])
    counts = firing_counts(spark, store)
    end = F.unix_micros(F.lit(until).cast("timestamp"))

    def run(batch: DataFrame, batch_id: int) -> None:
        new = decode_temperature_rows(seen.unseen(batch, batch_id)).where(F.col("reason").isNull())
        touched = readings.touched(batch)
        readings.replace(touched, readings.read(batch_id, touched).unionByName(new.select("sender", "message_id", "published_at", "temperature")), batch_id)
        counts.replace(touched, held_firings(readings.read(batch_id + 1, touched), end), batch_id)

    messages = _stream(spark, source, schema, max_files_per_trigger).where((F.col("exchange") == "") & (F.col("routing_key") == "temperature"))
    run_available(messages.select("sender", "message_id", "published_at", "body").writeStream.foreachBatch(run)
                  .option("checkpointLocation", f"{store}/checkpoint"))
