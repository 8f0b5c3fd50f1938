"""Relay: publish results to a topic, consume that topic with its own checkpoint, write lines.

The consumer drops repeated records (same topic, partition, offset) and the
text sink commits each micro-batch once, so reading the topic again after a
restart adds no line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.topics import publish, read_topic
from rivulet.streaming.control import run_available


def relay(spark: SparkSession, lines: DataFrame, topic_dir: str, topic: str, out_dir: str, checkpoint: str,
          kafka_servers: str | None = None) -> None:
    """Publish ``lines`` (column ``line``) as unkeyed records, then copy the topic's records to ``out_dir``."""
    publish(lines.select(F.lit(None).cast("binary").alias("key"), F.col("line").alias("value")), topic_dir, topic,
            kafka_servers)
    consume_lines(spark, topic_dir, topic, out_dir, checkpoint, kafka_servers)


def consume_lines(spark: SparkSession, topic_dir: str, topic: str, out_dir: str, checkpoint: str,
                  kafka_servers: str | None = None) -> None:
    recs = read_topic(spark, topic_dir, [topic], stream=True, kafka_servers=kafka_servers)
    once = recs.dropDuplicates(["topic", "partition", "offset"])
    run_available(once.select(F.col("value").cast("string").alias("value")).writeStream.format("text")
                  .option("checkpointLocation", checkpoint), out_dir)
