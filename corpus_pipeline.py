"""A training corpus from raw documents, in five stages.

Low-quality documents go, one document of each near-duplicate group stays,
documents with benchmark passages go, personal data is replaced, and the
sources are mixed to their target weights.  Every stage is written as Parquet
before the next one reads it, and a run that is given the folder of a failed one
goes on after the last stage that was complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm import decontamination, mixing, near_duplicates, quality, surrogates
from rivulet.llm.common import small_batches
from rivulet.sources.tables import path_exists, read_table, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    small_batches(spark)  # also holds while the result is written
    return quality.keep_good(docs, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every person's data a surrogate."""
    small_batches(spark)
    return surrogates.with_surrogates(docs, surrogates.surrogate_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every source as often as its weight asks for; ``copy`` numbers the repeats of a document."""
    return mixing.take_mix(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``; ``folder`` holds the tables of the stages, by default a fresh one."""
    folder = folder or work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        table = f"{folder}/{name}"
        if not path_exists(spark, f"{table}/_SUCCESS"):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(table)
        docs = spark.read.parquet(table)
    return STAGES[-1][1](spark, docs, sf_dir)
