"""Text helpers: word splitting, suffixes, name=value capture, tagging, templates."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The Python that runs on executors (senders, vectorised helpers) is shipped
# with each task by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Word separators: space, tab and line breaks.  Everything else, including
# punctuation, emoji and non-ASCII letters, belongs to a word.
WORD_SEPARATORS = r"[ \t\n\r\f\x0B]+"


def words(text: Column) -> Column:
    """Array of the words of ``text``; null, empty and blank text give an empty array."""
    parts = F.split(F.coalesce(text, F.lit("")), WORD_SEPARATORS)
    return F.filter(parts, lambda w: w != "")


def append_suffix(text: Column, suffix: str = "!!!") -> Column:
    return F.concat(text, F.lit(suffix))


def trim_chars(text: Column, chars: str) -> Column:
    """Strip any of ``chars`` from both ends."""
    return F.btrim(text, F.lit(chars))


def split_items(text: Column) -> Column:
    """Comma-separated items, each trimmed of spaces, empty items dropped; null gives []."""
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != "")


def capture_pair(line: Column) -> tuple[Column, Column]:
    """Split ``name = value`` at the first '='; both sides trimmed of spaces and tabs.

    Returns (name, value); both are null when the line holds no '=' or the
    capture is not allowed: an empty value, or a name that is empty or holds
    white space, '$', braces or a backslash.
    """
    at = F.instr(line, "=")
    name = trim_chars(F.substr(line, F.lit(1), at - 1), " \t")
    value = trim_chars(F.substr(line, at + 1), " \t")
    allowed = (at > 0) & (value != "") & (name != "") & ~name.rlike(r"[\s${}\\]")
    return F.when(allowed, name), F.when(allowed, value)


def tag_lines(line: Column, patterns: Sequence[tuple[str, str]]) -> Column:
    """Names of the patterns (regular expressions) that match ``line``, in the given order."""
    return F.array_compact(F.array(*[F.when(line.rlike(p), F.lit(tag)) for tag, p in patterns]))


@F.pandas_udf(StringType())
def nfkc_casefold(s: pd.Series) -> pd.Series:
    """Unicode NFKC, then trimmed of white space and lower-cased ('ｋｉｗｉ ' -> 'kiwi')."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v).strip().lower())


def render(template: str, *cols: Column) -> Column:
    """Fill a printf-style template from columns, e.g. ``render("Job %s run %d", job, run_id)``."""
    return F.format_string(template, *cols)


def encode_json(*cols: str) -> Column:
    """The named columns as one UTF-8 JSON object, as bytes (a message body)."""
    return F.encode(F.to_json(F.struct(*cols)), "UTF-8")


def encode_text(col: Column) -> Column:
    """A value as plain UTF-8 text bytes (a message body)."""
    return F.encode(col.cast("string"), "UTF-8")
