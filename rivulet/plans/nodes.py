"""Host inventory jobs: selection, ranking, sampling, service reconciliation and validation.

``nodes`` is the host inventory (unique names, attributes in a map);
``service_checks`` holds observed service states, exported at least once
(rows equal in check_id are copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.hashing import salted_bucket
from rivulet.functions.time import MICROS_PER_SECOND
from rivulet.operators.compare import flag_present, reconcile_action
from rivulet.operators.ordered import adjacent
from rivulet.operators.rows import Check, drop_copies, rank_within, select_by_attributes, select_matching, validate
from rivulet.sources.tables import read_table, work_dir

SERVICES = ("nginx", "postgres", "redis", "cron", "sshd", "fortune", "W32Time")
DESIRED_STATES = ("running", "stopped")
OBSERVED_STATES = ("running", "stopped", "not-found")


def nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nodes")


def checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service checks, one per check_id (repeats are exact copies)."""
    return drop_copies(read_table(spark, data_dir, "service_checks"))


def attr(name: str):
    return F.try_element_at(F.col("attrs"), F.lit(name))


def node_rank():
    """The rank attribute of a node; null unless it is digits only."""
    return F.when(attr("rank").rlike(r"\A[0-9]+\z"), attr("rank").try_cast("int"))


def select_nodes_by_pattern(spark: SparkSession, data_dir: str, include: str = "web.*",
                            exclude: str = "web0+1.*") -> DataFrame:
    return select_matching(nodes(spark, data_dir), "name", include, exclude).select("name", "hostname")


def select_nodes_by_attributes(spark: SparkSession, data_dir: str, equals: dict | None = None) -> DataFrame:
    equals = equals or {"osFamily": "unix", "env": "prod"}
    sel = select_by_attributes(nodes(spark, data_dir), "attrs", equals)
    return sel.select("name", attr("osName").alias("osName"), attr("role").alias("role"))


def rank_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role, nodes in ascending rank (digits only, else null and last), then name."""
    n = nodes(spark, data_dir).select("name", attr("role").alias("role"), node_rank().alias("rank"))
    ranked = rank_within(n, ["role"], [F.col("rank").asc_nulls_last(), F.col("name").asc()])
    return ranked.select("role", "name", "rank", F.col("position").cast("int").alias("position"))


def sample_one_node_per_role(spark: SparkSession, data_dir: str, salt: str = "pick") -> DataFrame:
    """One node per role, chosen by the smallest stable hash of its name (ties by name)."""
    n = nodes(spark, data_dir).select("name", attr("role").alias("role"))
    pick = F.min_by(F.col("name"), F.struct(salted_bucket(salt, F.col("name")), F.col("name")))
    return n.groupBy("role").agg(pick.alias("name"))


def latest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and service, the latest check (time, then check id)."""
    c = checks(spark, data_dir)
    rec = F.struct("desired", "observed", "checked_at")
    best = c.groupBy("host", "service").agg(F.max_by(rec, F.struct("checked_at", "check_id")).alias("r"))
    return best.select("host", "service", "r.*")


def service_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action per host service: start, stop, install, none, unknown or invalid.  Nothing runs."""
    latest = latest_checks(spark, data_dir).withColumn("desired", F.lower(F.trim(F.col("desired"))))
    out = latest.withColumn("action", reconcile_action(F.col("desired"), F.col("observed")))
    return out.select("host", "service", "desired", "observed", "action", "checked_at")


# Commands by operating system family and action; %s is the service.
COMMANDS = {
    ("unix", "start"): "sudo /etc/init.d/%s start",
    ("unix", "stop"): "sudo /etc/init.d/%s stop",
    ("unix", "install"): "sudo apt-get install -y %s",
    ("windows", "start"): "Start-Service -Name %s",
    ("windows", "stop"): "Stop-Service -Name %s",
    ("windows", "install"): "Install-WindowsFeature -Name %s",
}


def service_remediation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The command for each host service that must be started, stopped or installed, and its place in the dispatch.

    All hosts of one service and action are visited one at a time, by rank and
    name.  Actions on unknown hosts or operating systems are written to a table
    of their own.  Nothing is executed.
    """
    known = nodes(spark, data_dir).select(F.col("name").alias("host"), F.lower(F.btrim(attr("osFamily"), F.lit(" \t\r\n"))).alias("os_family"),
                                          node_rank().alias("rank"))
    due = service_reconcile(spark, data_dir).where(F.col("action").isin("start", "stop", "install")).select("host", "service", "action")
    command = F.coalesce(*[F.when((F.col("os_family") == family) & (F.col("action") == action), F.format_string(text, "service"))
                           for (family, action), text in COMMANDS.items()])
    folder = work_dir(spark, "remediation")
    due.join(known, "host", "left").withColumn("command", command).withColumn(
        "planned", F.col("command").isNotNull()).write.partitionBy("planned").parquet(folder)
    planned = spark.read.parquet(folder).where("planned = 'true'").drop("planned")
    ranked = rank_within(planned, ["service", "action"], [F.col("rank").asc_nulls_last(), F.col("host").asc()])
    return ranked.select("host", "service", "action", "os_family", "command", "position")


def service_uptime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds up, down and unknown per host, service and UTC day; a state holds from its check to the next one."""
    best = checks(spark, data_dir).groupBy("host", "service", "checked_at").agg(F.max_by("observed", "check_id").alias("observed"))
    day = 86_400 * MICROS_PER_SECOND
    after = adjacent(best, ["host", "service"], ["checked_at"], ["checked_at"], F.floor(F.unix_micros("checked_at") / F.lit(day)), "next", out="after")
    held = after.select("host", "service", "observed", F.unix_micros("checked_at").alias("a"), F.unix_micros("after.checked_at").alias("b")).where("a < b")
    days = F.sequence(F.floor(F.col("a") / F.lit(day)), F.floor((F.col("b") - 1) / F.lit(day)))
    parts = held.withColumn("d", F.explode(days)).withColumn("s", (F.least("b", (F.col("d") + 1) * day) - F.greatest("a", F.col("d") * day)))
    up, down = F.col("observed") == "running", F.col("observed").isin("stopped", "not-found")

    def seconds(when):
        return (F.sum(F.when(when, F.col("s")).otherwise(0)) / F.lit(MICROS_PER_SECOND))

    out = parts.groupBy("host", "service", F.date_from_unix_date(F.col("d").cast("int")).alias("day")).agg(
        seconds(up).alias("up_s"), seconds(down).alias("down_s"), seconds(~F.coalesce(up | down, F.lit(False))).alias("unknown_s"))
    return out.withColumn("uptime", F.try_divide("up_s", F.col("up_s") + F.col("down_s")))


def service_presence(spark: SparkSession, data_dir: str, service: str = "nginx") -> DataFrame:
    seen = checks(spark, data_dir).where(
        (F.col("service") == service) & F.col("observed").isin("running", "stopped"))
    return flag_present(nodes(spark, data_dir).select("name"), "name", seen, "host")


def validated_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks with defaults applied, ``valid`` and ``reasons`` (failed rules in rule order)."""
    known = nodes(spark, data_dir).select(F.col("name").alias("_node")).distinct().withColumn("_known", F.lit(True))
    c = checks(spark, data_dir).withColumn(
        "desired", F.lower(F.trim(F.coalesce(F.col("desired"), F.lit("running")))))
    c = c.join(known, F.col("host") == F.col("_node"), "left")
    rules = [
        Check("desired_allowed", F.col("desired").isin(*DESIRED_STATES)),
        Check("observed_required", F.col("observed").isNotNull()),
        Check("observed_allowed", F.col("observed").isNull() | F.col("observed").isin(*OBSERVED_STATES)),
        Check("host_known", F.col("_known").isNotNull()),
    ]
    return validate(c, rules).drop("_node", "_known")


def validate_service_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid checks to a table and the others to a quarantine, then report both."""
    folder = work_dir(spark, "service-checks")
    write_validated_checks(spark, data_dir, f"{folder}/valid", f"{folder}/quarantine")
    good = spark.read.parquet(f"{folder}/valid").select(
        "check_id", "desired", F.lit(True).alias("valid"), F.array().cast("array<string>").alias("reasons"))
    return good.union(spark.read.parquet(f"{folder}/quarantine").select("check_id", "desired", "valid", "reasons"))


def write_validated_checks(spark: SparkSession, data_dir: str, table: str, quarantine: str) -> None:
    """Write valid checks to ``table`` and rejects with their reasons to ``quarantine``."""
    v = validated_checks(spark, data_dir).cache()
    v.where("valid").drop("valid", "reasons").write.mode("append").parquet(table)
    v.where(~F.col("valid")).write.mode("append").parquet(quarantine)
    v.unpersist()


def service_state_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observed state per host, one column per service, in one grouped pass."""
    c = checks(spark, data_dir)
    cols = [
        F.max_by(F.col("observed"), F.when(F.col("service") == s, F.struct("checked_at", "check_id"))).alias(s)
        for s in SERVICES
    ]
    return c.groupBy("host").agg(*cols)


def service_flapping(spark: SparkSession, data_dir: str, min_changes: int = 3) -> DataFrame:
    """State changes per host service, flagged when frequent.

    Each check is compared with the previous check of its host service;
    the comparison is blocked by day, so a long history is spread over
    many tasks.
    """
    c = checks(spark, data_dir).where(F.col("observed").isNotNull())
    block = F.floor(F.unix_micros("checked_at") / F.lit(86_400_000_000))
    prev = adjacent(c, ["host", "service"], ["checked_at", "check_id"], ["observed"], block, "previous", "prev")
    changed = F.col("prev").isNotNull() & (F.col("prev.observed") != F.col("observed"))
    g = prev.groupBy("host", "service").agg(F.count(F.lit(1)).alias("checks"),
                                            F.count(F.when(changed, 1)).alias("changes"))
    g = g.where(F.col("checks") >= 2)
    flapping = (F.col("changes") >= (F.col("checks") - 1) / 2) & (F.col("changes") >= min_changes)
    return g.withColumn("flapping", flapping)


def node_service_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per environment and OS family: nodes, nodes with reconciled services, fully compliant nodes."""
    per_host = service_reconcile(spark, data_dir).groupBy("host").agg(
        F.count(F.lit(1)).alias("_services"), F.count(F.when(F.col("action") != "none", 1)).alias("_off"))
    n = nodes(spark, data_dir).select(
        "name", F.lower(F.trim(attr("env"))).alias("env"), F.lower(F.trim(attr("osFamily"))).alias("os_family"))
    j = n.join(per_host, F.col("name") == F.col("host"), "left")
    checked = F.col("_services") > 0
    return j.groupBy("env", "os_family").agg(
        F.count(F.lit(1)).alias("nodes"), F.count(F.when(checked, 1)).alias("checked_nodes"),
        F.count(F.when(checked & (F.col("_off") == 0), 1)).alias("compliant_nodes"))
