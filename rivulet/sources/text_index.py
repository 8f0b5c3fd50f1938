"""A full-text index in Parquet files, with matches ranked by relevance (BM25)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.rows import top_n_per_group
from rivulet.sources.tables import path_exists

TERM = r"[\p{L}\p{M}\p{Nd}]+"
POSTINGS = "term string, id long, length int, times long, version int, bucket int"


def terms(text: Column) -> Column:
    """The runs of letters, digits and combining marks of ``text``, lower-cased; null has none."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM), F.lit(0))
    return F.transform(found, lambda t: F.lower(t))


class TextIndex:
    """For every term, the documents that hold it, below ``path``.

    Each addition is a version of its own: postings in ``buckets`` folders by a
    hash of the term, then one row with the number of documents and terms.
    Searches read only versions that have this row, so they see an addition
    whole or not at all, and of those only the buckets of their terms.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64) -> None:
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("term"), F.lit(self.buckets)).cast("int").alias("bucket")

    def add(self, documents: DataFrame, version: int) -> None:
        """Add ``documents`` (``id``, a whole number that the index doesn't hold yet, and ``text``).

        A ``version`` that was added before is left as it is, so a repeated
        micro-batch changes nothing.  Documents without a term are not counted.
        """
        if path_exists(self.spark, f"{self.path}/sizes/version={version}/_SUCCESS"):
            return
        found = documents.select("id", terms(F.col("text")).alias("terms")).where(F.size("terms") > 0)
        length = F.size("terms").alias("length")
        postings = found.select("id", length, F.explode("terms").alias("term")).groupBy("term", "id", "length").agg(
            F.count(F.lit(1)).alias("times"))
        # a common term's bucket may be split over several files; sorted files let a search skip most of each
        postings.select("*", self._bucket()).hint("rebalance", F.col("bucket")).sortWithinPartitions("bucket", "term").write.mode(
            "overwrite").partitionBy("bucket").parquet(f"{self.path}/postings/version={version}")
        found.select(length).agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).write.mode(
            "overwrite").parquet(f"{self.path}/sizes/version={version}")

    def search(self, searches: Sequence[str], n: int = 10) -> DataFrame:
        """The ``n`` best documents (``search``, ``rank``, ``id``, ``score``) that hold any term of each search.

        Scores that agree to six decimals are ties, which the smaller id wins.
        """
        sizes = self.spark.read.schema("documents long, terms long, version int").parquet(f"{self.path}/sizes")
        size = sizes.agg(F.collect_list("version").alias("versions"), F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).first()
        asked = self.spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").select(
            "search", F.explode(F.array_distinct(terms(F.col("search")))).alias("term"))
        keys = asked.select("term", self._bucket()).distinct().collect()  # the words of the searches, never of the documents
        postings = self.spark.read.schema(POSTINGS).parquet(f"{self.path}/postings").where(
            F.col("version").isin(size["versions"]) & F.col("bucket").isin([k["bucket"] for k in keys]) & F.col("term").isin([k["term"] for k in keys]))
        holders = postings.groupBy("term").agg(F.count(F.lit(1)).alias("holders"))
        rarity = F.log(1 + (F.lit(size["documents"]) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
        relative = F.col("length") * F.lit(size["documents"]) / F.lit(size["terms"])
        weight = rarity * 2.2 * F.col("times") / (F.col("times") + 1.2 * (0.25 + 0.75 * relative))
        scores = postings.join(F.broadcast(asked.join(holders, "term")), "term").groupBy("search", "id").agg(F.sum(weight).alias("score"))
        best = top_n_per_group(scores, ["search"], [F.round("score", 6).desc(), F.col("id").asc()], n)
        return best.select("search", "rank", "id", "score")
