"""Forecast messages routed through direct and fan-out exchanges, and queue depth.

Forecast bodies are JSON objects ``{"weather": ..., "degrees": ...}``; the
decoder keeps a field only when it has the expected JSON type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StringType, StructField, StructType, TimestampType

from rivulet.functions.decode import with_json_fields
from rivulet.functions.time import floor_time
from rivulet.operators.routing import route, unrouted
from rivulet.operators.rows import once_per
from rivulet.sources.queues import read_queue, write_queues
from rivulet.sources.tables import path_exists, read_table, work_dir
from rivulet.streaming.control import run_available
from rivulet.streaming.seen import SeenNumbers

WEATHER_TYPES = ("sunny", "rainy", "snowy", "cloudy")


def with_forecast_fields(df: DataFrame, out: str) -> DataFrame:
    """Add struct ``out`` of ``weather`` (a JSON string) and ``degrees`` (a JSON number) of the body."""
    return with_json_fields(df, "body", out, strings=("weather",), numbers=("degrees",))

MESSAGE_SCHEMA = StructType([
    StructField("message_id", LongType()), StructField("exchange", StringType()),
    StructField("routing_key", StringType()), StructField("body", BinaryType()),
    StructField("content_type", StringType()), StructField("sender", StringType()),
    StructField("published_at", TimestampType()), StructField("redelivered", BooleanType()),
])


def forecast_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast messages (exchange other than ''), one per message_id, with ``weather`` and ``degrees``.

    The body is decoded once per input row, before the dedupe aggregate and
    before routing copies a message to several queues.
    """
    m = read_table(spark, data_dir, "queue_messages").where(F.col("exchange") != "")
    firsts = [F.first(c).alias(c) for c in MESSAGE_SCHEMA.fieldNames() if c != "message_id"]
    d = with_forecast_fields(m, "_f").groupBy("message_id").agg(F.first("_f").alias("_f"), *firsts)
    return d.select("*", "_f.*").drop("_f")


def bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "queue_bindings")


def decode_forecast(df: DataFrame) -> DataFrame:
    """Add ``weather`` (a JSON string, as given) and ``degrees`` (a JSON number, as double)."""
    return with_forecast_fields(df, "_f").select("*", "_f.*").drop("_f")


def forecast_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver every forecast to its queues, then read all queues back: one decoded row per forecast and queue."""
    queue_dir = work_dir(spark, "queues")
    deliver_forecasts(spark, data_dir, queue_dir)
    schema = StructType([*MESSAGE_SCHEMA.fields, StructField("queue", StringType())])
    return decode_forecast(spark.read.schema(schema).parquet(queue_dir)).select("queue", "message_id", "sender", "published_at", "weather", "degrees")


def deliver_forecasts(spark: SparkSession, data_dir: str, queue_dir: str) -> DataFrame:
    """Route forecasts, append each copy to its queue folder and return the unrouted messages."""
    msgs = forecast_messages(spark, data_dir)
    b = bindings(spark, data_dir)
    write_queues(route(msgs, b, use_default_exchange=False).select(*MESSAGE_SCHEMA.fieldNames(), "queue"),
                 queue_dir)
    return unrouted(msgs, b, use_default_exchange=False)


def deliver_once(messages: DataFrame, bound: DataFrame, queue_dir: str, delivery: int) -> DataFrame:
    """Delivery number ``delivery``: put each forecast that no earlier one had into its queues; returns the unrouted ones.

    So a message enters a queue once, however often it is sent, and a delivery
    that is repeated after a failure replaces what it had written.
    """
    spark = messages.sparkSession
    sent = SeenNumbers(spark, f"{queue_dir}/sent", "message_id")
    new = sent.unseen(messages.where(F.col("exchange") != "").select(*MESSAGE_SCHEMA.fieldNames()), delivery)
    routed = route(new, bound, use_default_exchange=False).withColumn("delivery", F.lit(delivery))
    routed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("queue", "delivery").parquet(f"{queue_dir}/queues")
    return unrouted(new, bound, use_default_exchange=False)


def consume_forecasts(spark: SparkSession, queue_dir: str, queue: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Add what has arrived in one queue since the last call to ``table``, decoded, and return all of it; an unknown queue has no rows."""
    schema = "queue string, message_id bigint, sender string, published_at timestamp, weather string, degrees double"
    if not path_exists(spark, f"{queue_dir}/queues/queue={queue}"):
        return spark.createDataFrame([], schema)
    arrived = read_queue(spark, f"{queue_dir}/queues", queue, MESSAGE_SCHEMA, stream=True, max_files_per_trigger=max_files_per_trigger)
    columns = [c.split()[0] for c in schema.split(", ")]
    run_available(decode_forecast(arrived).select(*columns).writeStream.format("parquet")
                  .option("checkpointLocation", f"{table}-checkpoint"), table)
    return spark.read.schema(schema).parquet(table)


def forecast_queue_readback(spark: SparkSession, data_dir: str, queue: str = "forecasts-main") -> DataFrame:
    """Deliver all forecasts to their queues, keep the unrouted ones apart, and consume one queue as a stream."""
    folder = work_dir(spark, "forecast-queues")
    rest = deliver_once(read_table(spark, data_dir, "queue_messages"), bindings(spark, data_dir), folder, 0)
    rest.write.parquet(f"{folder}/unrouted")
    return consume_forecasts(spark, folder, queue, f"{folder}/read/{queue}", max_files_per_trigger=8)


def forecast_unrouted(spark: SparkSession, data_dir: str) -> DataFrame:
    u = unrouted(forecast_messages(spark, data_dir), bindings(spark, data_dir), use_default_exchange=False)
    return u.select("message_id", "exchange", "routing_key", "sender")


def forecast_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised weather type and hour: count, mean, min and max degrees."""
    f = forecast_messages(spark, data_dir).where(F.col("exchange").isin("forecast-x", "forecast-fan"))
    f = f.withColumn("weather", F.lower(F.btrim(F.col("weather"), F.lit(" \t\n\x0b\x0c\r")))).where(
        F.col("weather").isin(*WEATHER_TYPES) & F.col("degrees").isNotNull())
    d = F.col("degrees")
    return f.groupBy("weather", floor_time(F.col("published_at"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(d).alias("mean_degrees"), F.min(d).alias("min_degrees"),
        F.max(d).alias("max_degrees"))


def queue_hourly_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed copies and body bytes per queue and hour, default exchange included."""
    # redeliveries repeat a message_id; only the length of a body is shuffled
    sized = read_table(spark, data_dir, "queue_messages").select(
        "message_id", "exchange", "routing_key", "published_at", F.octet_length("body").alias("bytes"))
    routed = route(once_per(sized, ["message_id"]), bindings(spark, data_dir), use_default_exchange=True)
    return routed.groupBy("queue", floor_time(F.col("published_at"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))
