"""List comparison: expected items missing from the actual list, per list pair.

Both lists sit in one row, so the comparison runs inside the row with
array functions and needs no shuffle at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.compare import missing_items, missing_report
from rivulet.sources.tables import read_table


def list_missing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_items(read_table(spark, data_dir, "list_pairs"), "list_id", "expected", "actual")


def list_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_report(read_table(spark, data_dir, "list_pairs"), "list_id", "expected", "actual")
