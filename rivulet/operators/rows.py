"""Row-level operators: dedupe, filters, selection, validation, branch choice."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.functions.hashing import salted_bucket
from rivulet.sources.tables import work_dir

# Largest number of rows a side may hold to be broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def once_per(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key.

    For at-least-once exports whose repeats are exact copies, so the copy
    kept does not matter.  Runs as a hash aggregate with a map-side partial
    step, so repeats within a task are removed before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def drop_copies(df: DataFrame) -> DataFrame:
    """Keep one of each group of identical rows.

    For at-least-once exports whose repeats are exact copies: project to
    the columns a job needs, then drop copies.  Planned as a hash aggregate
    keyed by all columns, with a map-side partial step that drops repeats
    within each task before the shuffle.
    """
    return df.distinct()


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap when the
    side is large; a large side is returned unchanged and the planner picks a
    shuffle join for it.
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def keep_above(df: DataFrame, column: str, threshold: float = 10) -> DataFrame:
    """Rows whose ``column`` is strictly above ``threshold``; nulls are dropped."""
    return df.where(F.col(column) > F.lit(threshold))


def full_match(value: Column, pattern: str) -> Column:
    """Regular expression matched against the whole value (Java syntax, case-sensitive)."""
    return value.rlike(r"\A(?:" + pattern + r")\z")


def select_matching(df: DataFrame, column: str, include: str, exclude: str | None = None) -> DataFrame:
    """Rows whose ``column`` matches ``include`` and not ``exclude``; the exclusion wins.

    An empty selection is an empty DataFrame, never an error.
    """
    cond = full_match(F.col(column), include)
    if exclude:
        cond = cond & ~full_match(F.col(column), exclude)
    return df.where(F.coalesce(cond, F.lit(False)))


def select_by_attributes(df: DataFrame, attrs: str, equals: Mapping[str, str]) -> DataFrame:
    """Rows whose map column ``attrs`` holds every key with exactly the given value."""
    cond = F.lit(True)
    for k, v in equals.items():
        cond = cond & (F.try_element_at(F.col(attrs), F.lit(k)) == F.lit(v))
    return df.where(F.coalesce(cond, F.lit(False)))


def recent(df: DataFrame, ts: str, lookback_seconds: int, as_of: Column | None = None) -> DataFrame:
    """Rows with ``ts`` in [as_of - lookback, as_of], both ends inclusive.

    Without ``as_of`` the newest ``ts`` of ``df`` is used, as a scalar
    subquery: one global aggregate, computed once, and no join.
    """
    if as_of is None:
        as_of = df.select(F.max(ts)).scalar()
    lo = as_of - F.make_interval(secs=F.lit(lookback_seconds))
    return df.where(F.col(ts).between(lo, as_of))


@dataclass(frozen=True)
class Check:
    """A named rule for ``validate``: the row fails the rule when ``passes`` is false."""

    name: str
    passes: Column


def validate(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Add ``reasons`` (failed rule names, in rule order) and ``valid``.

    A rule whose expression is null counts as failed.
    """
    checks = list(checks)
    reasons = F.array_compact(
        F.array(*[F.when(~F.coalesce(c.passes, F.lit(False)), F.lit(c.name)) for c in checks])
    )
    return df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def choose_branch(identity: Column, salt: str, n_slots: int, first_branch_slots: Sequence[int],
                  first_branch: str, other_branch: str) -> tuple[Column, Column]:
    """Stable branch choice: slot = bucket(salt, identity) mod n + 1.

    Returns (slot, branch); ``first_branch`` when the slot is one of
    ``first_branch_slots``.
    """
    slot = (F.pmod(salted_bucket(salt, identity), F.lit(n_slots)) + 1).cast("int")
    branch = F.when(slot.isin(*first_branch_slots), F.lit(first_branch)).otherwise(F.lit(other_branch))
    return slot, branch


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], out: str = "position") -> DataFrame:
    """1-based position of each row within its ``by`` group under ``order``.

    The rows are dealt into ranges of group and order, which are written once.
    Positions count within a range and go on from the rows that the group has
    in earlier ranges, so a group that holds most rows is spread over many
    tasks.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = work_dir(spark, "ranges")
    df.repartitionByRange(parts, *by, *order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    ranges = spark.read.parquet(folder)
    counts = ranges.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*[F.col(c).alias(f"_by_{c}") for c in by], F.col("_range").alias("_r"),
                           F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    same = F.col("_range") == F.col("_r")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    within = F.row_number().over(Window.partitionBy(*by, "_range").orderBy(*order))
    return ranges.withColumn(out, within).join(starts, same).withColumn(out, F.col(out) + F.col("_start")).select(*df.columns, out)


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                    out: str = "rank") -> DataFrame:
    """The first ``n`` rows per group under ``order``, with their rank.

    Spark plans this as a group limit: each task keeps only the top ``n``
    rows of every group before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= n)


def stamp_arrival(df: DataFrame, clock: Column | None = None, out: str = "arrival") -> DataFrame:
    """Add the time a row was read: ``clock`` (e.g. a record's log-append time) or, as a
    fallback, the query's current time, which is constant within one micro-batch."""
    return df.withColumn(out, clock if clock is not None else F.current_timestamp())


def project(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and rename: ``{output name: input column or expression}``."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def assign_key(df: DataFrame, identity: Column, n_keys: int, salt: str, out: str = "key") -> DataFrame:
    """Label each row with one of ``key1`` .. ``keyN``, drawn from a stable hash of (salt, identity)."""
    from rivulet.functions.hashing import key_label

    return df.withColumn(out, key_label(salted_bucket(salt, identity), n_keys))


def sample_n(df: DataFrame, n: int, identity: str, salt: str, by: Sequence[str] = ()) -> DataFrame:
    """A repeatable random subset of exactly ``n`` rows (per ``by`` group): the rows with the
    smallest hash of (salt, identity), ties by identity."""
    order = [salted_bucket(salt, F.col(identity)), F.col(identity)]
    if not by:
        return df.orderBy(*order).limit(n)
    return top_n_per_group(df, by, order, n, out="_pick").drop("_pick")
