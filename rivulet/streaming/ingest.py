"""Incremental ingestion jobs over file sources, each with a checkpoint.

* ``ingest_access_logs``: raw log lines to typed request rows and a
  quarantine of lines that do not parse.
* ``ingest_run_events``: job notifications to a table of distinct, normalised
  events and a quarantine of unknown statuses.
* ``temperature_outbox``: the temperature queue to rule firings with one
  trigger request each (stable request id) and a quarantine of bad bodies.
* ``word_counts``: closed 10 s word-count windows written as JSON lines.
* ``index_sentences``: new sentences into a full-text index.

Repeated deliveries are removed by record identity, however late they come,
and every output folder is written by a sink that commits a micro-batch once,
so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.operators.rules import TEMPERATURE_RULES, fire_rules
from rivulet.sources.access_log import parse_access_lines
from rivulet.sources.outbox import request_id
from rivulet.sources.tables import stream_source
from rivulet.sources.text_index import TextIndex
from rivulet.streaming.control import run_available
from rivulet.streaming.seen import SeenNumbers


def _stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None):
    folder, name = stream_source(spark, source)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _split_writer(good_filter: str, good_cols, bad_cols, good_path: str, bad_path: str):
    """foreachBatch body writing good rows and rejects of a batch, each replayable by batch id."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(good_filter).select(*good_cols).write.mode("overwrite").parquet(f"{good_path}/batch={batch_id}")
        batch.where(f"NOT ({good_filter})").select(*bad_cols).write.mode("overwrite").parquet(
            f"{bad_path}/batch={batch_id}")
        batch.unpersist()

    return run


def ingest_access_logs(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                       schema: StructType, max_files_per_trigger: int | None = None) -> None:
    """Raw ``(log_file, line_no, line)`` rows to typed requests and rejected lines."""
    from rivulet.plans.access import REQUEST_COLUMNS

    seen = SeenNumbers(spark, f"{checkpoint}/seen", "line_no", ["log_file string"])
    write = _split_writer("parsed", REQUEST_COLUMNS, ["log_file", "line_no", "line"], table, quarantine)

    def run(batch: DataFrame, batch_id: int) -> None:
        lines = seen.unseen(batch.select("log_file", "line_no", "line"), batch_id)
        write(parse_access_lines(lines, "line", "request").select("*", "request.*").drop("request"), batch_id)

    run_available(_stream(spark, source, schema, max_files_per_trigger).writeStream.foreachBatch(run)
                  .option("checkpointLocation", checkpoint))


def ingest_run_events(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                      schema: StructType, max_files_per_trigger: int | None = None) -> None:
    """Notifications to distinct normalised events; unknown statuses go to the quarantine."""
    from rivulet.plans.runs import EVENT_COLUMNS, normalise_events

    events = normalise_events(_stream(spark, source, schema, max_files_per_trigger))
    once = events.dropDuplicates([*EVENT_COLUMNS])
    body = _split_writer("known", EVENT_COLUMNS, EVENT_COLUMNS, table, quarantine)
    run_available(once.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint))


def temperature_outbox(spark: SparkSession, source: str, outbox: str, quarantine: str, checkpoint: str,
                       schema: StructType, max_files_per_trigger: int | None = None) -> None:
    """Temperature messages to one trigger request per rule firing, with a stable request id.

    Late messages count like any other: the dedupe remembers every message id.
    """
    from rivulet.plans.sensors import decode_temperature_rows, trigger_requests

    m = _stream(spark, source, schema, max_files_per_trigger).where(
        (F.col("exchange") == "") & (F.col("routing_key") == "temperature"))
    m = m.dropDuplicates(["message_id", "published_at"])
    d = decode_temperature_rows(m.select("message_id", "sender", "published_at", "body"))

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good = batch.where(F.col("reason").isNull())
        fired = trigger_requests(fire_rules(good, "temperature", TEMPERATURE_RULES))
        fired = fired.withColumn("request_id", request_id("trigger", F.col("message_id"), F.col("action")))
        fired.select("request_id", "message_id", "sender", "published_at", "temperature", "action", "priority",
                     "url", "body").write.mode("overwrite").parquet(f"{outbox}/batch={batch_id}")
        batch.where(F.col("reason").isNotNull()).select(
            "message_id", "sender", F.col("body").cast("string").alias("body"), "reason"
        ).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        batch.unpersist()

    run_available(d.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint))


def word_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str, schema: StructType,
                lateness: str = "2 minutes", max_files_per_trigger: int | None = None) -> None:
    """Closed 10 s windows of exact word counts, appended as JSON lines.

    A window is written once the watermark (newest sentence time minus
    ``lateness``) passes its end; later sentences within the allowance still
    count in the window of their own time.
    """
    from rivulet.plans.words import count_words

    s = _stream(spark, source, schema, max_files_per_trigger).withWatermark("ts", lateness)
    counts = count_words(s.select("ts", "sentence"))
    run_available(counts.writeStream.format("json").option("checkpointLocation", checkpoint)
                  .outputMode("append"), out_dir)


def index_sentences(spark: SparkSession, source: str, index: TextIndex, checkpoint: str, schema: StructType,
                    max_files_per_trigger: int | None = None) -> None:
    """Add the sentences that are new since the last run to ``index``; a sentence that comes again isn't added twice."""
    seen = SeenNumbers(spark, f"{checkpoint}/seen", "sentence_id")

    def run(batch: DataFrame, batch_id: int) -> None:
        new = seen.unseen(batch, batch_id)
        index.add(new.select(F.col("sentence_id").alias("id"), F.col("sentence").alias("text")), batch_id)

    run_available(_stream(spark, source, schema, max_files_per_trigger).writeStream.foreachBatch(run)
                  .option("checkpointLocation", checkpoint))


def close_sentences(spark: SparkSession, source_dir: str, schema: StructType) -> None:
    """End a sentence stream: one marker sentence far in the future moves the watermark past every window."""
    from rivulet.streaming.control import close_input

    row = {f.name: None for f in schema.fields}
    row.update({"sentence_id": -1, "sentence": "end-of-input"})
    marker = spark.createDataFrame([row], schema).withColumn("ts", F.timestamp_millis(F.lit(4_102_444_800_000)))
    close_input(spark, source_dir, marker)


def finish_word_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str, schema: StructType,
                       lateness: str = "2 minutes") -> None:
    """Close the sentence stream and write the last windows (the second start runs the no-data batch)."""
    close_sentences(spark, source, schema)
    word_counts(spark, source, out_dir, checkpoint, schema, lateness)
    word_counts(spark, source, out_dir, checkpoint, schema, lateness)


def latest_temperature_state(spark: SparkSession, source: str, table: str, checkpoint: str, schema: StructType,
                             max_files_per_trigger: int | None = None) -> None:
    """Keep the per-sensor latest-temperature table current, one upsert per micro-batch.

    A redelivered message counts once, however late it comes, and a late one
    still counts.  The table is read with ``plans.sensors.held_temperatures``.
    """
    from rivulet.plans.sensors import merge_latest_temperatures

    m = _stream(spark, source, schema, max_files_per_trigger).where(
        (F.col("exchange") == "") & (F.col("routing_key") == "temperature"))
    seen = SeenNumbers(spark, f"{checkpoint}/seen", "message_id")

    def run(batch: DataFrame, batch_id: int) -> None:
        merge_latest_temperatures(spark, table, seen.unseen(batch, batch_id), version=batch_id)

    run_available(m.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint))
