"""Lines that many documents share (headers, menus, licences) are removed from all but one of them.

Lines are compared trimmed and in lower case, by a 128-bit hash.  Only hashes
and places are shuffled to find the repeated ones; texts meet the places of
their dropped lines once, at the end.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import Scratch, free_names, saved
from rivulet.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"

# The most frequent lines are copied to every task.  They are those in more than one of this many shares of all
# repetitions, so there are fewer of them than this.
FREQUENT = 50_000


def line_key(line: Column) -> Column:
    """What equal lines have in common: no white space at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase)


def _hash128(*values: Column) -> tuple[Column, Column]:
    return F.xxhash64(*values), F.xxhash64(F.lit(1), *values)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_lines(docs: DataFrame, least_chars: int, least_documents: int) -> DataFrame:
    """Hash (``h1``, ``h2``) of every line in ``least_documents`` rows or more, their number ``documents`` and the smallest id ``keeper``."""
    keys = F.array_distinct(F.filter(F.transform(_lines(F.col("text")), line_key), lambda k: F.length(k) >= least_chars))
    h1, h2 = _hash128(F.col("key"))
    each = docs.select("doc_id", F.explode(keys).alias("key")).select("doc_id", h1.alias("h1"), h2.alias("h2"))
    return each.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("keeper")).where(
        F.col("documents") >= least_documents)


def _dropped(docs: DataFrame, repeated: DataFrame, least_chars: int) -> DataFrame:
    """Per document (``d1``, ``d2``), the places of the lines that it loses.

    Frequent lines are settled by a broadcast.  They then get keys of their own, so that no key of the second join,
    which may shuffle, holds more than its share.
    """
    d1, d2 = _hash128(F.col("doc_id"), F.col("text"))
    h1, h2 = _hash128(F.col("key"))
    lines = docs.select("doc_id", d1.alias("d1"), d2.alias("d2"), F.posexplode(_lines(F.col("text"))).alias("place", "line"))
    lines = lines.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= least_chars).select(
        "doc_id", "d1", "d2", "place", h1.alias("h1"), h2.alias("h2"))
    share = repeated.select(F.sum("documents") / FREQUENT).scalar()
    frequent = repeated.where(F.col("documents") > share).select("h1", "h2", F.lit(True).alias("settled"), F.col("keeper").alias("first"))
    others = repeated.where(F.col("documents") <= share).select("h1", "h2", F.lit(False).alias("settled"), "keeper", F.lit(True).alias("found"))
    lines = lines.join(F.broadcast(frequent), ["h1", "h2"], "left").withColumn("settled", F.coalesce("settled", F.lit(False)))
    lines = lines.withColumn("h1", F.when(F.col("settled"), F.xxhash64("d1", "place")).otherwise(F.col("h1")))
    lines = lines.join(others, ["h1", "h2", "settled"], "left")
    kept_by = F.when(F.col("settled"), F.col("first")).otherwise(F.col("keeper"))
    lost = lines.where((F.col("settled") | F.col("found").isNotNull()) & ~kept_by.eqNullSafe(F.col("doc_id")))
    return lost.groupBy("d1", "d2").agg(F.collect_list("place").alias("places"))


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10, least_documents: int = 2, n_lines: str | None = None,
                        n_dropped: str | None = None) -> DataFrame:
    """``docs`` without the lines of ``least_chars`` or more that ``least_documents`` documents or more have.

    The document with the smallest id keeps them, all of them where it repeats
    one.  Rows with the same id keep the same lines; rows without an id lose
    what a row with one has, and keep what only they share.  Every row counts
    as a document.  Null texts stay null.  ``n_lines`` and ``n_dropped`` name
    columns for the number of lines before and of those dropped.
    """
    with Scratch(docs.sparkSession) as scratch:
        repeated = scratch.save(repeated_lines(docs, least_chars, least_documents), "repeated-lines")
        lost = saved(_dropped(docs, repeated, least_chars), "dropped-lines")
    d1, d2, places = free_names(docs, "d1", "d2", "places")
    h1, h2 = _hash128(F.col("doc_id"), F.col("text"))
    joined = docs.withColumn(d1, h1).withColumn(d2, h2).join(lost.toDF(d1, d2, places), [d1, d2], "left")
    # the text is split once, outside the lookups by place
    kept = F.transform(F.array(_lines(F.col("text"))), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(places)), lambda i: F.get(lines, i)), "\n"))[0]
    counts = {n_lines: F.size(_lines(F.col("text"))).cast("long"),
              n_dropped: F.coalesce(F.size(F.array_distinct(places)), F.lit(0)).cast("long")}
    return joined.select(*[F.when(F.col(places).isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(c)
                           for c in docs.columns if c not in counts], *[v.alias(n) for n, v in counts.items() if n])


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of lines, how many it loses because another has them, and a digest of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, n_lines="n_lines", n_dropped="n_dropped").select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
