"""Job run notifications: ingest, notify, join and merge patterns, durations, failures, captures.

``run_events`` holds run-level events (null step) and step events, with
repeated deliveries, out-of-order rows, missing times and unnormalised
status text.  ``run_output`` holds captured output lines of the runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import capture_pair
from rivulet.functions.time import MICROS_PER_SECOND, utc_date
from rivulet.operators.intervals import load_by_block
from rivulet.operators.ordered import totals_before
from rivulet.operators.rows import choose_branch
from rivulet.plans import access
from rivulet.sources.tables import read_table, table_path, upsert_latest, work_dir
from rivulet.streaming.ingest import ingest_run_events

STATUSES = ("start", "success", "failure", "aborted")
EVENT_COLUMNS = ["run_id", "job", "step", "status", "ts", "runner"]
TRIGGERS = {"start": "onstart", "success": "onsuccess", "failure": "onfailure"}
WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalise_events(raw: DataFrame) -> DataFrame:
    """Status trimmed and lower-cased, plus ``known`` (a status of start/success/failure/aborted)."""
    e = raw.select(*EVENT_COLUMNS).withColumn("status", F.lower(F.btrim(F.col("status"), F.lit(WHITE_SPACE))))
    return e.withColumn("known", F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)))


def known_events(raw: DataFrame) -> DataFrame:
    """Events with a known status, repeated deliveries included: enough for minima, maxima and distinct steps."""
    return normalise_events(raw).where("known").drop("known")


def clean_events(raw: DataFrame) -> DataFrame:
    """One row per distinct event with a known status; repeated deliveries collapse."""
    return known_events(raw).dropDuplicates(EVENT_COLUMNS)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(read_table(spark, data_dir, "run_events"))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return known_events(read_table(spark, data_dir, "run_events"))


def run_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the events as a stream and return the table of distinct, normalised events that it wrote."""
    folder = work_dir(spark, "run-events")
    schema = read_table(spark, data_dir, "run_events").schema
    ingest_run_events(spark, table_path(data_dir, "run_events"), f"{folder}/events", f"{folder}/unknown",
                      f"{folder}/checkpoint", schema)
    return spark.read.parquet(f"{folder}/events").select(*EVENT_COLUMNS)


def run_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One notification per run-level start, success or failure event."""
    e = events(spark, data_dir).where(F.col("step").isNull() & F.col("status").isin(*TRIGGERS))
    trigger = F.concat(F.lit("on"), F.col("status"))
    return e.select("run_id", "job", trigger.alias("trigger"), "ts", "runner")


def run_all_steps_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that succeeded in every step their job is seen with, and when the last one did."""
    e = deliveries(spark, data_dir).where(F.col("ts").isNotNull())
    job_steps = e.where(F.col("step").isNotNull()).select("job", "step").distinct().groupBy("job").agg(
        F.count(F.lit(1)).cast("int").alias("steps"))
    ok = e.where(F.col("step").isNotNull() & (F.col("status") == "success")).groupBy("run_id", "job", "step").agg(
        F.min("ts").alias("ok_at"))
    per_run = ok.groupBy("run_id", "job").agg(F.count(F.lit(1)).alias("done"), F.max("ok_at").alias("ready_at"))
    ready = per_run.join(job_steps, "job").where(F.col("done") == F.col("steps"))
    return ready.select("run_id", "job", "ready_at", "steps")


def run_first_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the earliest successful step (ties by step name)."""
    e = deliveries(spark, data_dir).where(
        F.col("step").isNotNull() & (F.col("status") == "success") & F.col("ts").isNotNull())
    first = e.groupBy("run_id").agg(F.min(F.struct("ts", "step")).alias("f"))
    return first.select("run_id", F.col("f.step").alias("step"), F.col("f.ts").alias("ts"))


def finished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with a run-level start and outcome: times, outcome and duration; ``start_job`` is the job that the first start names."""
    e = deliveries(spark, data_dir).where(F.col("step").isNull() & F.col("ts").isNotNull())
    outcome = F.col("status").isin("success", "failure")
    g = e.groupBy("run_id").agg(
        F.max("job").alias("job"), F.max("runner").alias("runner"),
        F.min(F.when(F.col("status") == "start", F.col("ts"))).alias("started_at"),
        F.min(F.when(F.col("status") == "start", F.struct("ts", "job"))).alias("first"),
        F.max(F.when(outcome, F.struct("ts", "status"))).alias("last"),
    )
    g = g.where(F.col("started_at").isNotNull() & F.col("last").isNotNull())
    dur = (F.unix_micros(F.col("last.ts")) - F.unix_micros("started_at")) / F.lit(1e6)
    return g.select("run_id", "job", "runner", "started_at", F.col("last.ts").alias("ended_at"),
                    F.col("last.status").alias("outcome"), dur.alias("duration_s"), F.col("first.job").alias("start_job"))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return finished_runs(spark, data_dir).drop("start_job")


def overtime(runs: DataFrame) -> DataFrame:
    """Finished runs that took longer than their job's average so far, with that average and its number of runs.

    The average counts the successful runs of the job that had ended when this
    one started, so runs that come later never change an alert.
    """
    start, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    runs = runs.withColumn("took", end - start)
    done = runs.where(F.col("outcome") == "success").select(
        "job", end.alias("at"), F.lit(1).cast("long").alias("earlier_runs"), F.col("took").alias("total"))
    # a run that ended at this start counts, so the totals are those before the next microsecond
    seen = totals_before(runs.withColumn("at", start + 1), done, ["job"], "at", ["earlier_runs", "total"], 3600 * MICROS_PER_SECOND)
    own = (F.col("outcome") == "success") & (F.col("took") <= 0)  # it ended by its own start, but never counts for itself
    seen = seen.withColumn("earlier_runs", F.col("earlier_runs") - own.cast("int")).withColumn(
        "total", F.col("total") - F.when(own, F.col("took")).otherwise(0)).where("earlier_runs > 0")
    longer = F.col("took").cast("decimal(19,0)") * F.col("earlier_runs") > F.col("total")
    return seen.where(longer).withColumn("average_s", F.col("total") / F.col("earlier_runs") / F.lit(1e6))


def run_overtime_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for each finished run that took longer than its job's successful runs before it did on average."""
    late = overtime(finished_runs(spark, data_dir).withColumn("job", F.col("start_job")))
    return late.select("run_id", "job", "started_at", "outcome", "duration_s", "average_s", "earlier_runs")


IMPACT_SECONDS = 5 * 60


def web_errors_around(runs: DataFrame, requests: DataFrame, seconds: int = IMPACT_SECONDS) -> DataFrame:
    """Requests and server errors in the ``seconds`` before each run started and after it ended.

    Requests are summed per instant first, and a span's count is the difference
    of two running totals, so no run is ever paired with the requests around it.
    Runs without any request on either side are left out.
    """
    span = seconds * MICROS_PER_SECOND
    start, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    edges = F.array(*[F.struct(at.alias("at"), F.lit(before).alias("before"), F.lit(after).alias("after")) for at, before, after in (
        (start - span, -1, 0), (start, 1, 0), (end, 0, -1), (end + span, 0, 1))])
    edges = runs.select("run_id", "job", "outcome", F.inline(edges))
    error = F.col("status").between(500, 599)
    traffic = requests.groupBy(F.unix_micros("ts").alias("at")).agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(error, 1)).alias("errors"))
    totals = totals_before(edges, traffic, [], "at", ["requests", "errors"], 3600 * MICROS_PER_SECOND)
    counts = totals.groupBy("run_id", "job", "outcome").agg(
        *[F.sum(F.col(side) * F.col(what)).alias(f"{what}_{side}") for side in ("before", "after") for what in ("requests", "errors")])
    return counts.where("requests_before > 0 OR requests_after > 0")


def run_web_error_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the share of server errors on the web rose from before a job run to after it."""
    runs = finished_runs(spark, data_dir).withColumn("job", F.col("start_job"))
    around = web_errors_around(runs, access.requests(spark, data_dir))
    rate = {side: F.try_divide(f"errors_{side}", f"requests_{side}") for side in ("before", "after")}
    return around.withColumn("error_rate_change", rate["after"] - rate["before"])


def runner_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per runner and hour: the runs that occupied it, the seconds with one at least, and the most at once.

    A run occupies a runner from its first to its last event there.
    """
    e = deliveries(spark, data_dir).where(F.col("ts").isNotNull())
    spans = e.groupBy("run_id", "runner").agg(F.min(F.unix_micros("ts")).alias("start"), F.max(F.unix_micros("ts")).alias("end"))
    load = load_by_block(spans, ["runner"], "start", "end", 3600 * MICROS_PER_SECOND)
    return load.select("runner", F.timestamp_micros("block").alias("hour_start"), F.col("spans").alias("runs"),
                       (F.col("busy") / F.lit(MICROS_PER_SECOND)).alias("busy_s"), F.col("peak").alias("peak_runs"))


def run_daily_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and UTC day of the run's first event: runs, failures, aborts and failure rate."""
    e = deliveries(spark, data_dir)
    runs = e.groupBy("run_id").agg(
        F.max("job").alias("job"), F.min("ts").alias("first_ts"),
        F.max(F.when(F.col("step").isNull() & (F.col("status") == "failure"), 1).otherwise(0)).alias("failed"),
        F.max(F.when(F.col("status") == "aborted", 1).otherwise(0)).alias("aborted"),
    ).where(F.col("first_ts").isNotNull())
    out = runs.groupBy("job", utc_date(F.col("first_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("failed").cast("long").alias("failures"),
        F.sum("aborted").cast("long").alias("aborted"))
    return out.withColumn("failure_rate", F.col("failures") / F.col("runs"))


# Tie order for a run's last event at one instant: the first listed wins.
LAST_STATUS_ORDER = ("aborted", "failure", "success", "start")


def stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with events but no run-level outcome, with their last known step and status."""
    e = deliveries(spark, data_dir)
    rank = F.array_position(F.array(*[F.lit(s) for s in LAST_STATUS_ORDER]), F.col("status"))
    # largest time first, then the status order, then the step name
    last = F.when(F.col("ts").isNotNull(), F.struct(
        (-F.unix_micros("ts")).alias("t"), rank.alias("r"), F.coalesce(F.col("step"), F.lit("")).alias("s"),
        F.col("step").alias("step"), F.col("status").alias("status"), F.col("ts").alias("ts")))
    outcome = F.col("step").isNull() & F.col("status").isin("success", "failure")
    g = e.groupBy("run_id").agg(F.max("job").alias("job"), F.max("runner").alias("runner"),
                                F.min(last).alias("last"), F.max(outcome.cast("int")).alias("_done"))
    return g.where(F.col("_done") == 0).select(
        "run_id", "job", "runner", F.col("last.ts").alias("last_ts"), F.col("last.step").alias("last_step"),
        F.col("last.status").alias("last_status"))


def captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed (run_id, name, value) captures; the line with the largest line_no wins per name."""
    out = read_table(spark, data_dir, "run_output")
    name, value = capture_pair(F.col("line"))
    c = out.select("run_id", "line_no", name.alias("name"), value.alias("value")).where(F.col("name").isNotNull())
    best = c.groupBy("run_id", "name").agg(F.max_by("value", "line_no").alias("value"))
    return best


def run_output_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map of captured name -> value per run (a run's output is one small group)."""
    c = captures(spark, data_dir)
    return c.groupBy("run_id").agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("pairs"))


def run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job and earliest non-null event time of each run."""
    raw = read_table(spark, data_dir, "run_events")
    return raw.groupBy("run_id").agg(F.max("job").alias("job"), F.min("ts").alias("as_of")).where(
        F.col("as_of").isNotNull())


def job_capture_increment(captured: DataFrame, times: DataFrame) -> DataFrame:
    """Per job and name, the capture of the latest run (ties by larger run id)."""
    c = captured.join(times, "run_id")
    best = c.groupBy("job", "name").agg(
        F.max_by(F.struct("value", "run_id", "as_of"), F.struct("as_of", "run_id")).alias("b"))
    return best.select("job", "name", F.col("b.value").alias("value"), F.col("b.run_id").alias("run_id"),
                       F.col("b.as_of").alias("as_of"))


def job_captures_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the captures of all runs into a keyed table and return its state."""
    increment = job_capture_increment(captures(spark, data_dir), run_times(spark, data_dir))
    return merge_job_captures(spark, work_dir(spark, "job-captures"), increment)


def merge_job_captures(spark: SparkSession, table: str, increment: DataFrame) -> DataFrame:
    """Upsert per-(job, name) captures into a keyed table: a later run replaces an earlier one."""
    return upsert_latest(spark, table, increment.select("job", "name", "value", "run_id", "as_of"),
                         ["job", "name"], ["as_of", "run_id"])


def run_summary_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Job <job> run <id> <outcome> on <runner> (version=<v>)' per finished run."""
    runs = finished_runs(spark, data_dir)
    version = captures(spark, data_dir).where(F.col("name") == "version").select(
        "run_id", F.col("value").alias("version"))
    j = runs.join(version, "run_id", "left")
    msg = F.format_string("Job %s run %d %s on %s (version=%s)", F.col("job"), F.col("run_id"), F.col("outcome"),
                          F.col("runner"), F.coalesce(F.col("version"), F.lit("n/a")))
    return j.select("run_id", msg.alias("message"))


def run_branch_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run down exactly one branch: 'task_2' for slots 3-5 of 5 (about 60%), else 'task_3'."""
    runs = read_table(spark, data_dir, "run_events").select("run_id").distinct()
    slot, branch = choose_branch(F.col("run_id"), "branch", 5, (3, 4, 5), "task_2", "task_3")
    return runs.select("run_id", slot.alias("i"), branch.alias("branch"))


def run_failure_model(spark: SparkSession, data_dir: str, holdout_mod: int = 5, max_iter: int = 1000) -> DataFrame:
    """Chance that a run fails, from job, runner, hour and weekday of its start.

    A logistic regression (Spark ML, distributed) over hashed one-hot
    features is trained on runs whose id mod ``holdout_mod`` is not 0 and
    scores the rest.  Feature hashing needs no fitted vocabulary, so no
    category list is collected to the driver.  Equal training runs are one
    row with their count as its weight.  The fit ends when it has converged;
    one that hasn't after ``max_iter`` steps is an error.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher
    from pyspark.ml.functions import vector_to_array

    runs = finished_runs(spark, data_dir).select(
        "run_id", "job", "runner", F.hour("started_at").cast("string").alias("hour"),
        F.dayofweek("started_at").cast("string").alias("weekday"),
        (F.col("outcome") == "failure").cast("int").alias("label"))
    traits = ["job", "runner", "hour", "weekday"]
    hasher = FeatureHasher(inputCols=traits, outputCol="features", numFeatures=1 << 18)
    held = F.pmod(F.col("run_id"), F.lit(holdout_mod)) == 0
    equal_runs = runs.where(~held).groupBy(*traits, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    train = hasher.transform(equal_runs).cache()
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.001, maxIter=max_iter).fit(train)
    train.unpersist()
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"the failure model has not converged after {max_iter} steps")
    scored = model.transform(hasher.transform(runs.where(held)))
    return scored.select("run_id", "label", vector_to_array("probability")[1].alias("p_fail"))


def notifications(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Notifications for subscribed (job, trigger) pairs: run-level events joined to a small
    subscription table (job, trigger, url), broadcast behind a size check."""
    from rivulet.operators.rows import bounded_broadcast

    e = events.where(F.col("step").isNull() & F.col("status").isin(*TRIGGERS))
    e = e.withColumn("trigger", F.concat(F.lit("on"), F.col("status")))
    return e.join(bounded_broadcast(subscriptions), ["job", "trigger"], "inner")
