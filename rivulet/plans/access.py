"""Web access log jobs: load, reject, tag, count, rank, estimate and sessionise.

``access_lines`` holds raw lines of several log files, exported at least
once: rows equal in (log_file, line_no) are copies of one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.time import MICROS_PER_SECOND, floor_time, utc_date
from rivulet.functions.text import tag_lines
from rivulet.operators.ordered import prior_max, session_starts
from rivulet.operators.rows import drop_copies, recent, top_n_per_group
from rivulet.operators.sketches import approx_distinct, approx_quantiles
from rivulet.sources.access_log import parse_access_lines, path_of
from rivulet.sources.tables import read_table, table_path, work_dir
from rivulet.streaming.ingest import ingest_access_logs

REQUEST_COLUMNS = ["log_file", "line_no", "client_ip", "ident", "auth_user", "ts", "method", "target", "protocol",
                   "status", "bytes", "referrer", "user_agent"]
SESSION_GAP_SECONDS = 30 * 60
# Tags, in output order: a 5xx status after the request, a 404 status, a robot agent.
LINE_TAGS = (
    ("server_error", r'" 5[0-9][0-9] '),
    ("not_found", r'" 404 '),
    ("robot", r"(?i)bot"),
)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines, one per (log_file, line_no); repeats are exact copies."""
    return drop_copies(read_table(spark, data_dir, "access_lines").select("log_file", "line_no", "line"))


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (log_file, line_no) with the raw line and its parsed fields.

    Lines are parsed before the dedupe aggregate, one regular-expression
    match per input row, and the shuffle carries the typed fields; filters
    on them run above the aggregate and never repeat the parse.
    """
    raw = parse_access_lines(read_table(spark, data_dir, "access_lines"), "line", "_p")
    d = raw.groupBy("log_file", "line_no").agg(F.first("_p").alias("_p"), F.first("line").alias("line"))
    return d.select("log_file", "line_no", "line", "_p.*")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request rows of the lines that parse."""
    return parsed_lines(spark, data_dir).where("parsed").select(*REQUEST_COLUMNS)


def access_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log as a stream and return the table of typed requests that it wrote."""
    folder = work_dir(spark, "access-log")
    schema = read_table(spark, data_dir, "access_lines").schema
    ingest_access_logs(spark, table_path(data_dir, "access_lines"), f"{folder}/requests", f"{folder}/rejects",
                       f"{folder}/checkpoint", schema)
    return spark.read.parquet(f"{folder}/requests").select(*REQUEST_COLUMNS)


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_lines(spark, data_dir).where(~F.col("parsed")).select("log_file", "line_no", "line")


def recent_access_requests(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Requests of the last ``minutes`` before (and including) the newest request."""
    r = recent(requests(spark, data_dir), "ts", minutes * 60)
    return r.select("log_file", "line_no", "ts", "client_ip", "method", "target", "status")


def tag_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = lines(spark, data_dir).withColumn("tags", tag_lines(F.coalesce(F.col("line"), F.lit("")), LINE_TAGS))
    return t.where(F.size("tags") > 0).select("log_file", "line_no", "tags")


def access_status_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    r = requests(spark, data_dir)
    cls = F.concat(F.substring(F.col("status").cast("string"), 1, 1), F.lit("xx"))
    return r.groupBy(floor_time(F.col("ts"), 60).alias("minute_start"), cls.alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))


def access_top_paths(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most requested paths per UTC day, ties by path."""
    r = requests(spark, data_dir)
    counts = r.groupBy(utc_date(F.col("ts")).alias("day"), path_of(F.col("target")).alias("path")).agg(
        F.count(F.lit(1)).alias("requests"))
    top = top_n_per_group(counts, ["day"], [F.col("requests").desc(), F.col("path").asc()], n)
    return top.select("day", "rank", "path", "requests")


def access_client_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = requests(spark, data_dir)
    return r.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("status") >= 400, 1)).alias("errors"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


def access_distinct_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated clients per hour; repeated lines can't change them, so none is removed first."""
    # fields of lines that don't parse are null; a filter on them below the aggregate would parse every line again
    r = parse_access_lines(read_table(spark, data_dir, "access_lines"), "line", "_p").select("_p.ts", "_p.client_ip")
    return approx_distinct(r, [floor_time(F.col("ts"), 3600).alias("hour_start")], "client_ip", "est_clients").where(
        F.col("hour_start").isNotNull())


def access_bytes_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    r = requests(spark, data_dir).where(F.col("bytes").isNotNull()).withColumn("path", path_of(F.col("target")))
    return approx_quantiles(r, ["path"], "bytes", [0.5, 0.95], ["p50", "p95"])


def access_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per client, sessions of requests split by gaps strictly over ``gap_seconds``.

    Sessions are found hour by hour, so a busy client is spread over many tasks.
    """
    table = work_dir(spark, "session-requests")  # read several times below; the log is parsed once
    requests(spark, data_dir).select("client_ip", "ts", path_of(F.col("target")).alias("path")).write.parquet(table)
    r = spark.read.parquet(table)
    r = r.withColumn("ts_us", F.unix_micros("ts"))
    block = F.floor(F.col("ts_us") / F.lit(3600 * MICROS_PER_SECOND))
    sess = session_starts(r, ["client_ip"], "ts_us", gap_seconds * MICROS_PER_SECOND, block, "session_us")
    out = sess.groupBy("client_ip", "session_us").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("requests"),
        F.count_distinct("path").alias("paths"))
    return out.select("client_ip", "session_start", "session_end", "requests", "paths")


def access_out_of_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: parsed lines, lines timed before an earlier line, and the largest lag in seconds."""
    r = requests(spark, data_dir).select("log_file", "line_no", F.unix_micros("ts").alias("ts_us"))
    pm = prior_max(r, ["log_file"], "line_no", "ts_us", "seen_us", F.floor(F.col("line_no") / F.lit(100_000)))
    late = F.col("ts_us") < F.col("seen_us")
    lag_s = F.floor((F.col("seen_us") - F.col("ts_us")) / F.lit(MICROS_PER_SECOND)).cast("long")
    return pm.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(late, 1)).alias("out_of_order"),
        F.coalesce(F.max(F.when(late, lag_s)), F.lit(0)).cast("long").alias("max_lag_s"))


INCIDENT_SECONDS = 5 * 60


def error_incidents(lines: DataFrame, seconds: int = INCIDENT_SECONDS) -> DataFrame:
    """Server errors of each log file, grouped into incidents wherever over ``seconds`` pass without one.

    ``lines`` holds parsed lines with their raw text.  Each incident has its
    first and last error, the number of errors and of clients, and in
    ``recent``, by time and line, the (``ts``, ``line_no``, ``line``) of the
    ``seconds`` before and at its start.  Those are found by joining on time
    buckets as long as that span, of which an incident needs two.
    """
    step = seconds * MICROS_PER_SECOND
    lines = lines.withColumn("ts_us", F.unix_micros("ts"))
    errors = lines.where(F.col("status").between(500, 599)).select("log_file", "ts_us", "ts", "client_ip")
    hour = F.floor(F.col("ts_us") / F.lit(3600 * MICROS_PER_SECOND))
    found = session_starts(errors, ["log_file"], "ts_us", step, hour, "start_us").groupBy("log_file", "start_us").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("errors"),
        F.count_distinct("client_ip").alias("clients"))
    bucket = F.floor(F.col("start_us") / F.lit(step))
    near = found.withColumn("bucket", F.explode(F.array(bucket - 1, bucket)))
    text = lines.select("log_file", F.floor(F.col("ts_us") / F.lit(step)).alias("bucket"), "ts_us", F.struct("ts", "line_no", "line").alias("recent"))
    within = near.join(text, ["log_file", "bucket"]).where(F.col("ts_us").between(F.col("start_us") - step, F.col("start_us")))
    return within.groupBy("log_file", "started_at", "ended_at", "errors", "clients").agg(F.array_sort(F.collect_list("recent")).alias("recent"))


def server_error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a message for each incident, with the text of its recent lines, and return the incidents with their line numbers."""
    found = error_incidents(parsed_lines(spark, data_dir).where("parsed"))
    head = F.format_string("%d server errors in %s from %s to %s", "errors", "log_file", "started_at", "ended_at")
    message = F.concat_ws("\n", head, F.transform("recent", lambda r: r["line"]))
    folder = work_dir(spark, "incidents")
    found.select("*", message.alias("message")).write.parquet(folder)
    return spark.read.parquet(folder).select(
        "log_file", "started_at", "ended_at", "errors", "clients", F.array_sort(F.transform("recent", lambda r: r["line_no"])).alias("recent_lines"))


def ingested_lines(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    """What ``ingest_access_logs`` has written so far: requests and, in ``rejected_line``, lines that don't parse."""
    good = spark.read.parquet(table).select("log_file", "line_no", F.lit(True).alias("parsed"), *REQUEST_COLUMNS[2:])
    bad = spark.read.parquet(quarantine).select("log_file", "line_no", F.lit(False).alias("parsed"), F.col("line").alias("rejected_line"))
    return good.unionByName(bad, allowMissingColumns=True)
