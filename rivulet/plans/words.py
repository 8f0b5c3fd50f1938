"""Sentence jobs: word suffixes, windowed word counts, top words and distinct words.

Words are the maximal runs of non-separator characters; case, punctuation
and non-ASCII characters are kept unless a job says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import append_suffix, words
from rivulet.functions.time import floor_time
from rivulet.operators.rows import top_n_per_group
from rivulet.operators.sketches import approx_distinct
from rivulet.operators.windows import tumbling_aggregate
from rivulet.sources.tables import read_table, table_path, work_dir
from rivulet.sources.text_index import TextIndex
from rivulet.streaming.ingest import index_sentences

SUFFIX = "!!!"
SEARCHES = ("river stone", "Café lantern", "harbor tide glacier")


def sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentences")


def word_rows(df: DataFrame) -> DataFrame:
    """One row per word occurrence: the sentence columns plus ``pos`` (1-based) and ``word``."""
    return df.select("*", F.posexplode(words(F.col("sentence"))).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int"))


def exclaim(word):
    """Two suffix stages in sequence: 'river' -> 'river!!!!!!'."""
    return append_suffix(append_suffix(word, SUFFIX), SUFFIX)


def exclaim_words(spark: SparkSession, data_dir: str) -> DataFrame:
    w = word_rows(sentences(spark, data_dir).select("sentence_id", "sentence"))
    return w.select("sentence_id", "pos", exclaim(F.col("word")).alias("word"))


def count_words(df: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Occurrences per tumbling window of ``ts`` and exact word (batch or stream)."""
    w = df.select("ts", F.explode(words(F.col("sentence"))).alias("word"))
    agg = tumbling_aggregate(w, "ts", size, F.count(F.lit(1)).alias("occurrences"), by=["word"])
    return agg.select(F.col("window.start").alias("window_start"), "word", "occurrences")


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_words(sentences(spark, data_dir))


def windowed_word_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and sentences with words per 10 s window, counted per sentence without exploding."""
    s = sentences(spark, data_dir).withColumn("n", F.size(words(F.col("sentence"))))
    agg = tumbling_aggregate(s.where(F.col("n") > 0), "ts", "10 seconds",
                             F.sum("n").cast("long").alias("words"), F.count(F.lit(1)).alias("sentences"))
    return agg.select(F.col("window.start").alias("window_start"), "words", "sentences")


def top_words_per_minute(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent lower-cased words per minute, ties by word."""
    w = sentences(spark, data_dir).select("ts", F.explode(words(F.col("sentence"))).alias("word"))
    counts = w.groupBy(floor_time(F.col("ts"), 60).alias("minute_start"), F.lower("word").alias("word")).agg(
        F.count(F.lit(1)).alias("occurrences"))
    top = top_n_per_group(counts, ["minute_start"], [F.col("occurrences").desc(), F.col("word").asc()], n)
    return top.select("minute_start", "rank", "word", "occurrences")


def word_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    w = sentences(spark, data_dir).select("ts", F.explode(words(F.col("sentence"))).alias("word"))
    return approx_distinct(w, [floor_time(F.col("ts"), 3600).alias("hour_start")], "word", "est_words")


def sentence_search(spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES, n: int = 10) -> DataFrame:
    """Index the sentences as a stream and return the ``n`` most relevant ones for each search."""
    folder = work_dir(spark, "sentence-index")
    index = TextIndex(spark, f"{folder}/index")
    index_sentences(spark, table_path(data_dir, "sentences"), index, f"{folder}/checkpoint", sentences(spark, data_dir).schema)
    return index.search(searches, n).withColumnRenamed("id", "sentence_id")
