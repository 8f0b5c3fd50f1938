"""Queues as folders: routed messages are stored partitioned by queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_queues(routed: DataFrame, path: str) -> None:
    """Append routed message copies to ``path``, one sub-folder per queue (batch)."""
    routed.write.mode("append").partitionBy("queue").parquet(path)


def read_queue(spark: SparkSession, path: str, queue: str, schema: StructType, stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The messages of one queue, as a table or as a stream of newly delivered files.

    Only that queue's folder is listed and read.
    """
    folder = f"{path.rstrip('/')}/queue={queue}"
    if stream:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(folder)
    else:
        df = spark.read.schema(schema).parquet(folder)
    return df.withColumn("queue", F.lit(queue))
