"""Running and closing streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Start ``writer`` on all available input, wait until it stops, and return it."""
    w = writer.trigger(availableNow=True)
    q = w.start(path) if path else w.start()
    q.awaitTermination()
    return q


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int) -> Iterator[None]:
    """Streams that start for the first time within this context spread their state over ``n`` partitions."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, n)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def close_input(spark: SparkSession, source_dir: str, marker: DataFrame, name: str = "end-of-input") -> None:
    """Mark the end of a file source by appending ``marker`` rows as their own file.

    The marker rows carry event and arrival times far beyond any real row
    and pass the job's filters, so the next batch advances the watermark
    past every real window.  The marker's own windows never close, so it
    never appears in a result.
    """
    marker.coalesce(1).write.mode("overwrite").parquet(f"{source_dir.rstrip('/')}/{name}")


def tee(batch: DataFrame, writers: Sequence[Callable[[DataFrame], None]]) -> None:
    """Feed one result to several sinks: compute it once (persisted), write it with each writer."""
    batch.persist()
    try:
        for write in writers:
            write(batch)
    finally:
        batch.unpersist()
