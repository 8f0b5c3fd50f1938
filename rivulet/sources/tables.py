"""Input tables, scratch locations and keyed snapshot tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table: ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(directory, file-name filter) for a streaming file source.

    A streaming file source watches a directory; a path to one file becomes
    its directory plus a filter on the file name.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(hpath) and files.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for checkpoints and written tables of one job run.

    It lives under the session's ``spark.checkpoint.dir``, the folder every
    executor shares.  Only a local session without that setting gets a
    temporary folder of its own machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="rivulet-")
    elif "://" not in base and not spark.sparkContext.master.startswith("local"):
        # name the cluster's default file system, which Python code on executors doesn't know
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
        full = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()
        base = full.replace("file:/", "file:///", 1) if full.startswith("file:/") and "://" not in full else full
    return f"{base.rstrip('/')}/rivulet/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def latest_snapshot(spark: SparkSession, table: str, below: int | None = None) -> str | None:
    """Path of the newest complete version of a snapshot table (below version ``below``
    when given), or None when it has none."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    versions = sorted((int(name.removeprefix("v=")), name) for s in fs.listStatus(hpath)
                      if (name := s.getPath().getName()).startswith("v="))
    for number, name in reversed(versions):
        if (below is None or number < below) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table}/{name}/_SUCCESS")):
            return f"{table}/{name}"
    return None


def next_version(current: str | None, version: int | None) -> int:
    if version is not None:
        return version
    return 0 if current is None else int(current.rsplit("v=", 1)[1]) + 1


def upsert_latest(spark: SparkSession, table: str, increment: DataFrame, keys: Sequence[str],
                  order: Sequence[str | Column], deleted: Column | None = None,
                  version: int | None = None) -> DataFrame:
    """Merge ``increment`` into the keyed snapshot ``table`` and return the new state.

    Per key the row with the largest ``order`` wins, whether it is already in
    the table or new.  Rows for which ``deleted`` holds remove their key.
    Every merge writes a new version folder ``v=<n>`` and readers take the
    newest complete one, so a failed merge leaves the previous state intact
    and the written table cuts the lineage of the increments.  With
    ``version`` (a micro-batch id) the merge is idempotent: it always builds
    that version from the newest one below it, so a replayed batch rewrites
    the same result.
    """
    current = latest_snapshot(spark, table, below=version)
    cols = increment.columns
    merged = increment
    if current is not None:
        merged = spark.read.parquet(current).select(*cols).unionByName(increment)
    okey = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    best = merged.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), okey).alias("_r"))
    state = best.select("_r.*")
    if deleted is not None:
        state = state.where(~F.coalesce(deleted, F.lit(False)))
    target = f"{table}/v={next_version(current, version):06d}"
    state.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
