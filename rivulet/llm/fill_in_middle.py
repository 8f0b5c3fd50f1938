"""Fill-in-the-middle training texts: a document is cut in three and its middle moved to the end.

A model that reads such texts learns to write what belongs between a given
start and end.  Cuts fall between tokens, which are runs of A-Z and a-z and
single other characters.  One match of the repeated token over the whole text
keeps the end of every repetition, which gives the number of tokens and both
cuts.
"""

from __future__ import annotations

from array import array

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Possessive: a token is never given back.  A match keeps some 150 bytes for each repetition, hence the limit.
_TOKENS = regex.compile(r"([A-Za-z]++|[^A-Za-z]){0,1000000}+")

_RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


def token_ends(text: str) -> array:
    """Where each token ends: one match, and another for every further million tokens."""
    ends = array("q")
    while (at := ends[-1] if ends else 0) < len(text):
        ends.extend(_TOKENS.match(text, at).ends(1))
    return ends


def rearrange(text: str, draw: str, plain_percent: int, spm_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """(tokens, form, characters of the prefix, of the middle, output) of one text.

    ``draw`` is a random-looking hex string of 32 digits or more; its groups of
    eight choose the two cuts, whether the text stays plain, and the order.
    """
    ends = token_ends(text)
    cut_1, cut_2, plain, order = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or plain % 100 >= 100 - plain_percent:
        return len(ends), "plain", None, None, text
    a, b = (ends[c - 1] if c else 0 for c in sorted((cut_1 % (len(ends) + 1), cut_2 % (len(ends) + 1))))
    start, middle, end = text[:a], text[a:b], text[b:]
    if order % 100 < spm_percent:
        return len(ends), "spm", a, b - a, f"{SUFFIX}{end}{PREFIX}{start}{MIDDLE}{middle}"
    return len(ends), "psm", a, b - a, f"{PREFIX}{start}{SUFFIX}{end}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, out: str = "fim", seed: str = "1", plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``docs`` with struct ``out``: ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, the training text.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: unchanged, as are ``plain_percent`` of all texts, empty ones and
    those that hold a marker already.  Null texts count as empty.  The cuts
    follow from ``seed`` and ``doc_id`` alone, so reruns agree and rows with the
    same id and text get the same output; a null id counts as an empty one.  A
    column named ``out`` is replaced.
    """

    @F.pandas_udf(_RESULT)
    def cut(texts: pd.Series, draws: pd.Series) -> pd.DataFrame:
        rows = [rearrange(t, d, plain_percent, spm_percent) for t, d in zip(texts, draws, strict=True)]
        columns = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return columns.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return docs.withColumn(out, cut(F.coalesce("text", F.lit("")), draw))


def restored(output: Column, form: Column) -> Column:
    """The text from which an output was made."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # nothing, the two pieces in front, the middle
    return F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2])).otherwise(
        F.concat(part[2], part[3], part[1]))


def documents_filled_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its tokens, form and cuts, and digests of its training text and of the text rebuilt from that."""
    fim = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "fim.*")
    return fim.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
