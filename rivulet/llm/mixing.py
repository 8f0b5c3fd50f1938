"""Mixing the sources of a corpus to target weights.

Every document has a position in its source, a hash.  The words of a source
are summed by hash bucket, the bucket in which the source's budget runs out is
split into finer buckets, and so on; documents before the final threshold are
taken, without a sort.  A larger budget moves the threshold up, so a smaller
mix is always contained in a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.common import WORD, Scratch, saved
from rivulet.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2

# Each of the steps splits a bucket into 2**12; three of them separate 2**36 positions.
BUCKET_BITS = 12
STEPS = 3


def n_words(text: Column) -> Column:
    """Number of runs between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    The sources in code point order, null last, weigh ``weights`` in turn and
    share ``share`` times all words.  A target stops at ``max_repeats`` times
    its source, and what it leaves is shared by the others by weight.  All
    sources below their limit then get the same amount per unit of weight,
    the level; taking the sources by the level at which each one fills up, it
    is the largest of (words left) / (weight left).
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn - 1) % len(weights) + 1)
    limit = F.col("source_size") * F.lit(float(max_repeats))
    filling = everything.orderBy(F.col("_limit") / F.col("_weight"), F.col("source"))
    return (
        sizes.withColumn("_weight", weight).withColumn("_limit", limit)
        .withColumn("_left", F.sum("source_size").over(everything) * share
                    - F.sum("_limit").over(filling.rowsBetween(Window.unboundedPreceding, 0)) + F.col("_limit"))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("target", F.least("_limit", F.max("_level").over(everything) * F.col("_weight")))
        .drop("_weight", "_limit", "_left", "_level")
    )


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole rounds, the hash prefix of the boundary bucket, and the share of it that is taken."""
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cut = targets.select("source", "source_size", "target", rounds.cast("long").alias("rounds"),
                         (F.col("target") - rounds * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("bucket"))
    for step in range(1, STEPS + 1):
        cut = saved(cut, "mix-thresholds")
        shift = 64 - BUCKET_BITS * step
        bucket = F.shiftrightunsigned("place", shift + BUCKET_BITS) if step > 1 else F.lit(0).cast("long")
        inside = rows.join(cut.select(F.col("source").alias("_s"), F.col("bucket").alias("_b")),
                           F.col("source").eqNullSafe(F.col("_s")) & (bucket == F.col("_b")))
        bins = inside.groupBy("source", F.shiftrightunsigned("place", shift).alias("bin")).agg(F.sum("size").alias("bin_size"))
        upto = F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin"))
        bins = bins.withColumn("upto", upto).withColumnRenamed("source", "_s")
        # The first bin that reaches the budget; rounding may leave the last one just short of it.
        reached = F.col("upto") >= F.col("budget")
        found = (
            cut.join(bins, F.col("source").eqNullSafe(F.col("_s")))
            .groupBy("source", "source_size", "target", "rounds", "budget")
            .agg(F.coalesce(F.min(F.when(reached, F.struct("bin", "upto", "bin_size"))),
                            F.max(F.struct("bin", "upto", "bin_size"))).alias("at"))
        )
        cut = found.select("source", "source_size", "target", "rounds",
                           (F.col("budget") - F.col("at.upto") + F.col("at.bin_size")).alias("budget"),
                           F.col("at.bin").alias("bucket"), F.col("at.bin_size").alias("bucket_size"))
    return saved(cut, "mix-thresholds")


def _measured(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("place"))


def _taken(size: Column, place: Column) -> Column:
    """Words that the mix takes of a document, next to the thresholds of its source."""
    bucket = F.shiftrightunsigned(place, 64 - BUCKET_BITS * STEPS)
    more = (
        F.when(bucket < F.col("bucket"), size)
        .when((bucket == F.col("bucket")) & (F.col("bucket_size") > 0),
              F.least(size, F.round(size * F.col("budget") / F.col("bucket_size")).cast("long")))
        .otherwise(0)
    )
    return F.col("rounds") * size + more


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             max_repeats: float = MAX_REPEATS) -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Returns ``doc_id``,
    ``size``, ``source``, ``source_size``, ``target`` and ``taken``.  A source
    is taken as many whole times as fit its target, then the documents below
    its hash threshold once more.  The documents of the last boundary bucket,
    nearly always a single one, give an equal part of their words, so that
    every source meets its target.

    Null texts have size 0 and give nothing; a null source is a source of its
    own; repeated rows share a hash and are treated alike.
    """
    rows = saved(_measured(docs), "mix-sizes")
    cut = mix_thresholds(rows, weights, share, max_repeats).withColumnRenamed("source", "_s")
    return rows.join(cut, F.col("source").eqNullSafe(F.col("_s"))).select(
        "doc_id", "size", "source", "source_size", "target", _taken(F.col("size"), F.col("place")).alias("taken"))


def mix_thresholds(rows: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The thresholds of every source of measured documents."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    return _thresholds(rows, source_targets(sizes, weights, share, max_repeats))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, always whole.

    The columns of ``docs`` and ``copy`` (1, 2, ...), which replaces a column
    of that name.  The boundary document of a source is taken once more or not,
    whichever comes nearer to the target, so a source misses its target by half
    that document at most.  Documents of which nothing is taken are left out.
    """
    with Scratch(docs.sparkSession) as scratch:
        thresholds = mix_thresholds(scratch.save(_measured(docs), "mix-sizes"), **options)
    documents = F.struct(*docs.columns)  # keeps their names apart from those of the thresholds
    rows = docs.select(documents.alias("doc"), n_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("place"))
    times = F.when(F.col("size") > 0, F.round(_taken(F.col("size"), F.col("place")) / F.col("size"))).otherwise(0).cast("int")
    rows = rows.join(thresholds, F.col("doc.source").eqNullSafe(F.col("source"))).select("doc", times.alias("times")).where("times > 0")
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select(
        *[F.col("doc")[c].alias(c) for c in docs.columns if c.lower() != "copy"], "copy")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: one row each with its size, its source's size and target, and the words taken."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")
