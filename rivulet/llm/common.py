"""Helpers shared by the corpus operators: written intermediates and size-checked joins."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import work_dir

# White space and words as most corpus jobs see them (ASCII white space only).
WORD = r"[^\x20\x09-\x0D]+"

# Python workers and executors each hold a few batches of this size at a time; Spark's default is 10,000 rows of any length.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 8 << 20

# Rows of a few fixed-width columns that may be copied to every task: about 100 MB in memory.
SMALL_ROWS = 1_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on the executors that
    made it, and the planner knows its real size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_batches(spark: SparkSession) -> None:
    """From now on, Python functions of this session get their rows in batches of ``MAX_BATCH_BYTES``."""
    spark.conf.set(BATCH_BYTES, str(MAX_BATCH_BYTES))


class Scratch:
    """Written tables that only one computation needs: ``with Scratch(spark) as scratch`` removes them at the end.

    What outlives the block must be written elsewhere before it ends.  Inside it, Python functions get their rows in
    batches of ``MAX_BATCH_BYTES``.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: list[str] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """As ``saved``, until the block ends."""
        self.paths.append(work_dir(self.spark, name))
        df.write.parquet(self.paths[-1])
        return self.spark.read.parquet(self.paths[-1])

    def drop(self, table: DataFrame) -> None:
        """Remove a table before the block ends, once all that needs it is written."""
        folders = {p for p in self.paths if any(f"{p.rsplit('/', 1)[1]}/" in file for file in table.inputFiles())}
        self.paths = [p for p in self.paths if p not in folders]
        self._delete(folders)

    def _delete(self, paths: Iterable[str]) -> None:
        for path in paths:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)

    def __enter__(self) -> Scratch:
        self.batch_bytes = self.spark.conf.get(BATCH_BYTES, None)
        self.spark.conf.set(BATCH_BYTES, str(MAX_BATCH_BYTES))
        return self

    def __exit__(self, *_) -> None:
        if self.batch_bytes is None:
            self.spark.conf.unset(BATCH_BYTES)
        else:
            self.spark.conf.set(BATCH_BYTES, self.batch_bytes)
        self._delete(self.paths)


def if_small(df: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """A broadcast hint for a written table of narrow rows, when it has at most ``max_rows`` rows.

    A larger table is returned as it is, and joins with it shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, with underscores before them until no column of ``df`` has one of them."""
    taken = {c.lower() for c in df.columns}
    while taken & {n.lower() for n in names}:
        names = tuple(f"_{n}" for n in names)
    return list(names)


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of one piece hold about ``max_bytes`` (one row at least)."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)
