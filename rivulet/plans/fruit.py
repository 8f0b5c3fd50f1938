"""Fruit documents: nested document load, per-kind statistics and k-means clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from rivulet.functions.text import nfkc_casefold
from rivulet.operators.kmeans import kmeans
from rivulet.sources.files import write_documents
from rivulet.sources.tables import read_table, work_dir

START_CENTRES = ((2.0, 2.0), (5.0, 5.0), (9.0, 9.0))


def fruit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fruit_rows")


def as_documents(rows: DataFrame) -> DataFrame:
    """Nested documents: kind, color and dimensions{weight, size}, values as given."""
    dims = F.struct(F.col("weight").cast("int").alias("weight"), F.col("size").cast("int").alias("size"))
    return rows.select("kind", "color", dims.alias("dimensions"))


def load_documents(spark: SparkSession, data_dir: str, collection: str, fmt: str = "json") -> None:
    """Append the documents to a collection folder; no id is assigned, so repeats stay."""
    write_documents(as_documents(fruit_rows(spark, data_dir)), collection, fmt)


def fruit_document_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all fruit documents into a new collection and return what it holds."""
    collection = work_dir(spark, "fruit-documents")
    load_documents(spark, data_dir, collection, "parquet")
    return spark.read.parquet(collection)


def fruit_dimension_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised kind and colour: documents, mean and max weight and size.

    Rows are first aggregated per raw (kind, colour), so the Unicode
    normalisation (a small vectorised Python function) runs once per
    distinct raw kind rather than once per row; the partial sums and counts
    are then combined per normalised kind.
    """
    f = fruit_rows(spark, data_dir).where(F.col("kind").isNotNull())
    raw = f.groupBy("kind", "color").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("weight").alias("sw"), F.count("weight").alias("nw"),
        F.sum("size").alias("ss"), F.count("size").alias("ns"), F.max("weight").alias("max_weight"),
        F.max("size").alias("max_size"))
    norm = raw.withColumn("kind", nfkc_casefold(F.col("kind")))
    out = norm.groupBy("kind", "color").agg(
        F.sum("docs").cast("long").alias("docs"), (F.sum("sw") / F.sum("nw")).alias("mean_weight"),
        (F.sum("ss") / F.sum("ns")).alias("mean_size"), F.max("max_weight").cast("int").alias("max_weight"),
        F.max("max_size").cast("int").alias("max_size"))
    return out


CLUSTER_SCHEMA = StructType([
    StructField("cluster", IntegerType()), StructField("centre_weight", DoubleType()),
    StructField("centre_size", DoubleType()), StructField("members", LongType()),
])


def fruit_dimension_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means clusters of (weight, size) from fixed starting centres."""
    f = fruit_rows(spark, data_dir).where(
        F.col("weight").between(1, 10) & F.col("size").between(1, 10)).select("weight", "size")
    centres, members, _ = kmeans(f, ["weight", "size"], START_CENTRES)
    rows = [(i, float(c[0]), float(c[1]), int(members[i])) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, CLUSTER_SCHEMA)
