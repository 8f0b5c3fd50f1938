"""A quality classifier made of two compression dictionaries.

One zstandard dictionary is trained on good and one on bad labelled text.  Text
compresses better with the dictionary of its own kind, so the normalised
difference of the two compressed sizes tells them apart; a logistic curve turns
it into a probability.  How well a text compresses at all is the curve's second
input: repetitive text is small with either dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import Scratch
from rivulet.sources.tables import read_table

DICTIONARY_BYTES = 32_768
PIECE_BYTES = 400
SAMPLE_ROWS = 4_000
THRESHOLD = 0.3
FOLDS = 5


def _pieces(text: str | None) -> list[bytes]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    return [raw[i:i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of the logistic curve over ``features``; a few dozen kilobytes."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for data in (self.good, self.bad):
            if not data:
                out.append(zstandard.ZstdCompressor(level=3))
                continue
            words = zstandard.ZstdCompressionDict(data)
            words.precompute_compress(level=3)
            out.append(zstandard.ZstdCompressor(level=3, dict_data=words, write_checksum=False, write_content_size=False,
                                                write_dict_id=False))
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return _curve(features(texts, self.compressors()), np.array(self.weights))


def features(texts: list[str | None], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Per text: 1, the normalised difference of the compressed sizes, and the log of the compressed share.

    The whole text counts, in pieces, so that the dictionary matters as much at its end as at its start.
    """
    out = np.zeros((len(texts), 3))
    out[:, 0] = 1
    for i, text in enumerate(texts):
        pieces = _pieces(text)
        if pieces:
            good, bad = (sum(len(c.compress(p)) for p in pieces) for c in compressors)
            out[i, 1] = 20 * (bad - good) / (bad + good)
            out[i, 2] = min(0.0, np.log((bad + good) / 2 / sum(map(len, pieces))) + 1)
    return out


def _curve(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def _fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; it stops when the weights no longer move."""
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    while True:
        p = _curve(x, w)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (y - p) - penalty @ w)
        w = w + step * min(1.0, 2 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            return w


def held_out(doc_id: Column, folds: int = FOLDS) -> Column:
    """Rows that a model never learns from: crc32 of the id as text is a multiple of ``folds``; never for null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``sample_rows`` labelled documents outside the held-out fold, those with the smallest id hashes.

    Half of them make the dictionaries and the other half the curve, all from
    whole texts.  If one kind of text is missing, every score is 0.5.
    """
    chosen = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    with Scratch(docs.sparkSession) as scratch:
        rows = scratch.save(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").groupBy(
            "doc_id", "quality").agg(F.min("text").alias("text")), "labelled-texts")
        for_words = F.xxhash64("doc_id") % 2 == 0

        @F.pandas_udf("array<binary>")
        def pieces(texts: pd.Series) -> pd.Series:
            return texts.map(_pieces)

        words = rows.where(for_words).select("doc_id", "quality", pieces("text").alias("pieces")).toPandas().sort_values("doc_id")
        samples = [[bytes(p) for own in words.loc[words["quality"] == q, "pieces"] for p in own] for q in (1, 0)]
        if min(map(len, samples)) < 8:
            return QualityModel(b"", b"", (0.0, 0.0, 0.0))
        model = QualityModel(*(_dictionary(s) for s in samples), (0.0, 0.0, 0.0))

        @F.pandas_udf("array<double>")
        def measured(texts: pd.Series) -> pd.Series:
            return pd.Series(list(features(list(texts), model.compressors())))

        curve = rows.where(~for_words).select("doc_id", "quality", measured("text").alias("x")).toPandas().sort_values("doc_id")
    if curve["quality"].nunique() < 2:
        return QualityModel(b"", b"", (0.0, 0.0, 0.0))
    return QualityModel(model.good, model.bad, tuple(_fit_curve(np.array(curve["x"].tolist()), curve["quality"].to_numpy(dtype=float))))


def _dictionary(samples: list[bytes]) -> bytes:
    """Trained on the samples; where they are too few for training, they are the dictionary."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 4), samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def keep_good(docs: DataFrame, labelled: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score below ``threshold``; ``labelled`` holds the texts of ``labels``."""
    score = quality_column(fit_quality(labelled, labels))
    return docs.where(score(F.col("text")) >= threshold)


def quality_column(model: QualityModel):
    """The model as a vectorised function of a text column.

    Null and empty texts get the score of a text without evidence.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(list(texts.where(texts.notna(), None))))

    return score


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score, whether it was held out of learning, and the prediction."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    score = quality_column(fit_quality(docs, read_table(spark, data_dir, "labels")))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
