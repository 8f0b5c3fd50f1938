"""Comparisons: list difference, desired-versus-observed state, presence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import split_items


def missing_entries(expected: Column, actual: Column) -> Column:
    """Array of struct(pos, item): the expected items absent from the actual list.

    Items are comma-separated, trimmed, empty ones dropped; ``pos`` is the
    1-based position among the expected list's items.  Repeats of a missing
    item each count.  Computed inside the row, so it needs no shuffle.
    """
    exp = split_items(expected)
    act = split_items(actual)
    numbered = F.transform(exp, lambda x, i: F.struct((i + 1).cast("int").alias("pos"), x.alias("item")))
    return F.filter(numbered, lambda s: ~F.array_contains(act, s.getField("item")))


def missing_items(df: DataFrame, id_col: str, expected: str, actual: str) -> DataFrame:
    """One row per missing occurrence: ``id_col``, ``pos``, ``item``."""
    return df.select(F.col(id_col), F.inline(missing_entries(F.col(expected), F.col(actual))))


def missing_report(df: DataFrame, id_col: str, expected: str, actual: str) -> DataFrame:
    """One row per list: the missing items in order, an all-present flag and a message."""
    missing = F.transform(missing_entries(F.col(expected), F.col(actual)), lambda s: s.getField("item"))
    out = df.select(F.col(id_col), missing.alias("missing"))
    out = out.withColumn("all_present", F.size("missing") == 0)
    msg = F.when(F.col("all_present"), F.lit("all present")).otherwise(
        F.concat(F.lit("missing: "), F.array_join("missing", ","))
    )
    return out.withColumn("message", msg)


def reconcile_action(desired: Column, observed: Column) -> Column:
    """Action that brings a service from ``observed`` to ``desired`` (already normalised).

    'invalid' for a desired state other than running/stopped, 'start',
    'install', 'stop', 'unknown' when nothing was observed, else 'none'.
    """
    return (
        F.when(desired.isNull() | ~desired.isin("running", "stopped"), F.lit("invalid"))
        .when(observed.isNull(), F.lit("unknown"))
        .when((desired == "running") & (observed == "stopped"), F.lit("start"))
        .when((desired == "running") & (observed == "not-found"), F.lit("install"))
        .when((desired == "stopped") & (observed == "running"), F.lit("stop"))
        .otherwise(F.lit("none"))
    )


def flag_present(entities: DataFrame, on_left: str, observations: DataFrame, on_right: str,
                 out: str = "present") -> DataFrame:
    """Every entity with a boolean: does any observation carry its key?

    The observations are reduced to their distinct keys first, so the join
    is one-to-one and never multiplies entity rows.
    """
    keys = observations.select(F.col(on_right).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = entities.join(keys, F.col(on_left) == F.col("_k"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_hit"), F.lit(False))).drop("_k", "_hit")
