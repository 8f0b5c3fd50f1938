"""Keyed state tables in hash buckets: an update writes only the buckets that it touches."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import latest_snapshot, path_exists

_BUCKET = "_bucket"


class BucketTable:
    """Rows of ``schema`` below ``path``, in ``buckets`` groups by a hash of ``keys``.

    Every update has a version, such as a micro-batch number.  It writes the
    new rows of its buckets into a folder of its own and then a list of where
    each bucket now lies, so readers see an update whole or not at all, and an
    update that is repeated after a failure replaces what it had written.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], buckets: int = 32) -> None:
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, path.rstrip("/"), schema, list(keys), buckets

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def places(self, below: int | None = None) -> dict[int, int]:
        """The version that holds each bucket's rows, as of the newest update (below version ``below``)."""
        current = latest_snapshot(self.spark, f"{self.path}/places", below)
        return {int(b): v for b, v in json.loads(self.spark.read.text(current).first()[0]).items()} if current else {}

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets to which the keys of ``rows`` belong."""
        return sorted(r[0] for r in self._with_bucket(rows).select(_BUCKET).distinct().collect())

    def read(self, below: int | None = None, only: Sequence[int] | None = None) -> DataFrame:
        """All rows, or those of the buckets ``only``, as of the newest update (below version ``below``)."""
        places = self.places(below)
        folders = [f"{self.path}/rows/v={v:06d}/{_BUCKET}={b}" for b, v in places.items() if only is None or b in only]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, touched: Sequence[int], rows: DataFrame, version: int) -> None:
        """Make ``rows`` all that the ``touched`` buckets hold, as update number ``version``."""
        places = self.places(version)
        target = f"{self.path}/rows/v={version:06d}"
        self._with_bucket(rows).hint("rebalance", F.col(_BUCKET)).write.mode("overwrite").partitionBy(_BUCKET).parquet(target)
        places |= dict.fromkeys(touched, version)
        held = {b: v for b, v in places.items() if v != version or path_exists(self.spark, f"{target}/{_BUCKET}={b}")}
        self.spark.createDataFrame([(json.dumps(held),)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{self.path}/places/v={version:06d}")
