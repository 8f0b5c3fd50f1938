"""Finding and removing benchmark passages in training documents.

The benchmark's word windows become a set of hashes that is copied to every
task.  One scan hashes the word windows of the documents and looks each one up;
only hits leave the scan, and their words are then compared with the
benchmark's.  Everything runs in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.common import SMALL_ROWS, free_names, if_small, saved
from rivulet.sources.tables import read_table

WINDOW_WORDS = 10

# Letters and digits of ASCII and everything beyond ASCII, after A-Z have been lower-cased.
_BENCH_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    # lower() also changes letters beyond ASCII, but is much faster where there are none.
    lower = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, _UPPER, _LOWER)).otherwise(F.lower(text))
    return F.coalesce(F.regexp_extract_all(lower, F.lit(_BENCH_WORD), F.lit(0)),
                      F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: ``hash``, ``words`` and the ``items`` that hold them.

    An item with fewer than ``size`` words, but at least one, is one window.
    """
    words = benchmark.select("item_id", normal_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    windows = words.select("item_id", "w", F.explode(starts).alias("at")).select(
        "item_id", F.slice("w", F.col("at"), F.lit(size)).alias("words"))
    return windows.groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")).select(
        F.xxhash64("words").alias("hash"), "words", F.size("words").alias("length"), "items")


def _hits(docs: DataFrame, windows: DataFrame, copied_rows: int) -> DataFrame:
    """Verified windows in the documents, and one row without a window for every document.

    ``docs`` has ``row``, ``doc_id`` and ``text``.  Returns ``row``, ``doc_id``, ``text_hash``, ``n_words``, ``at``
    (0-based word position of the window), ``length`` and ``items``.
    """
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # at most ``size`` values
    lengths = lengths or [WINDOW_WORDS]
    kinds, n_kinds = F.array(*[F.lit(n) for n in lengths]), len(lengths)
    own = F.lit(0).cast("long")
    wanted = saved(windows.select("hash").union(docs.sparkSession.range(1).select(own)).distinct(), "window-hashes")
    # Entry i is the window of length kinds[i % n_kinds] at word i / n_kinds; a window that the text's
    # end cuts short is simply a shorter one.  The entry after the last stands for the document.
    at = F.col("_i") if n_kinds == 1 else F.expr(f"_i div {n_kinds}").cast("int")
    length = F.lit(lengths[0]) if n_kinds == 1 else F.element_at(kinds, F.col("_i") % n_kinds + 1)
    last = F.size("words") * n_kinds
    window_hash = F.when(F.col("_i") < last, F.xxhash64(F.slice("words", at + 1, length))).otherwise(own)
    words, text_hash = normal_words(F.col("text")).alias("words"), F.xxhash64("text").alias("text_hash")
    if wanted.count() <= copied_rows:
        entries = docs.select("*", words).select("*", F.explode(F.sequence(F.lit(0), last)).alias("_i")).withColumn(
            "hash", window_hash).join(F.broadcast(wanted), "hash").withColumn("text_hash", text_hash)
    else:
        # Only hashes and positions meet the benchmark's hashes; the texts then move once, to the positions found in them.
        places = docs.select(text_hash, words).select("text_hash", "words", F.explode(F.sequence(F.lit(0), last)).alias("_i")).where(
            F.col("_i") < last).select("text_hash", "_i", window_hash.alias("hash")).join(wanted, "hash").groupBy("text_hash").agg(
            F.collect_set("_i").alias("_places"))
        entries = docs.select("*", text_hash).join(places, "text_hash", "left").select("*", words).select(
            "*", F.explode(F.array_append(F.coalesce("_places", F.array().cast("array<int>")), last)).alias("_i")).withColumn("hash", window_hash)
    found = entries.select(
        "row", "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), at.alias("at"),
        F.when(F.col("_i") < last, F.slice("words", at + 1, length)).alias("_window"), F.when(F.col("_i") < last, F.col("hash")).alias("hash"))
    known = windows.select("hash", F.col("words").alias("_words"), "length", "items")
    return found.join(known, "hash", "left").where(F.col("hash").isNull() | (F.col("_window") == F.col("_words"))).select(
        "row", "doc_id", "text_hash", "n_words", "at", "length", "items")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, copied_rows: int = SMALL_ROWS) -> DataFrame:
    """How much of every document is benchmark text.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  One row per document row: ``doc_id``, ``text_hash``,
    ``n_words``, ``n_hit`` (words inside any window), ``items`` (sorted ids)
    and ``spans`` (``first`` and ``end`` word of every run of hit words).
    Null and empty texts have no words and no hits; repeated rows are
    reported one by one.  A benchmark of more than ``copied_rows`` windows is
    not copied to every task but joined by its hashes, with the same result.
    """
    windows = saved(benchmark_windows(benchmark, size), "benchmark-windows")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    hits = _hits(rows, windows, copied_rows)
    keep = ["row", "doc_id", "text_hash", "n_words"]
    order = Window.partitionBy(*keep).orderBy(F.col("at"))
    end = F.col("at") + F.col("length")
    before = F.coalesce(F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = hits.withColumn("_fresh", F.greatest(end - F.greatest(F.col("at"), before), F.lit(0))).withColumn(
        "_from", F.greatest(F.col("at"), before))
    return runs.groupBy(*keep).agg(
        F.coalesce(F.sum("_fresh"), F.lit(0)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.collect_list(F.when(F.col("_fresh") > 0, F.struct(
            F.col("_from").alias("first"), (F.col("_from") + F.col("_fresh")).alias("end")))).alias("spans"),
    ).drop("row")


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without benchmark passages: whole documents, or with ``remove="spans"`` only the hit words.

    Columns stay as they are.  Rows with equal ``doc_id`` and ``text`` are treated alike.
    """
    report = contamination(docs, benchmark, size).where(F.col("n_hit") > 0)
    doc_id, text_hash, spans = free_names(docs, "_id", "_hash", "_spans")
    found = saved(report.select(F.col("doc_id").alias(doc_id), F.col("text_hash").alias(text_hash), F.col("spans").alias(spans))
                  .dropDuplicates([doc_id, text_hash]), "contaminated")
    match = F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(text_hash))
    if remove == "documents":
        return docs.join(if_small(found.select(doc_id, text_hash)), match, "left_anti")
    # A piece is a word with the separators before it; the rest after the last word stays.
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    gap = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
    pieces = F.regexp_extract_all("text", F.lit(gap + word), F.lit(0))
    kept = F.filter(pieces, lambda _, i: ~F.exists(spans, lambda s: (i >= s["first"]) & (i < s["end"])))
    cleaned = F.concat(F.array_join(kept, ""), F.regexp_extract("text", gap + r"\z", 0))
    return docs.join(found, match, "left").withColumn(
        "text", F.when(F.col(spans).isNotNull(), cleaned).otherwise(F.col("text"))).select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, those inside benchmark windows, and the items concerned."""
    report = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
