"""File sinks: positional JSON-array lines and nested documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_array_line(*cols: str | Column) -> Column:
    """One JSON array per row, e.g. ``["key2",61,31]``: strings quoted, numbers bare, no spaces.

    Each value is cast to VARIANT so that one array can mix types.
    """
    items = [(F.col(c) if isinstance(c, str) else c).cast("variant") for c in cols]
    return F.to_json(F.array(*items))


def write_json_rows(df: DataFrame, cols: Sequence[str], path: str, mode: str = "append") -> None:
    """Write one JSON array line per row (batch)."""
    df.select(json_array_line(*cols).alias("value")).write.mode(mode).text(path)


def write_documents(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Append rows as nested documents (JSON lines or Parquet); no identity, so repeats stay."""
    df.write.mode("append").format(fmt).save(path)
