"""Scanning documents for secrets with a trigram index.

Every rule is a regular expression.  From its syntax follows a Boolean query of
trigrams that any match must contain.  Each task indexes its documents block by
block: for the trigrams that some rule asks about, the list of documents that
hold them.  The lists are intersected and merged as the query says, and the
expression itself runs only on the documents that are left.  A rule without
mandatory trigrams runs on all.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser as parser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` (ASCII rules) in which ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", ASSIGNED, least=6, group=2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("hosting_token", r"gh[opsu]_[A-Za-z0-9]{36}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{0,30}://[^\s/:@]+:[^\s/@]+@"),
)

# A query is a trigram, ("and", ...), ("or", ...) or None, which every text meets.
Query = str | tuple | None
_MOST_STRINGS = 32


def _join(how: str, parts: list[Query]) -> Query:
    if how == "or" and None in parts:
        return None
    parts = list(dict.fromkeys(p for p in parts if p is not None))
    return None if not parts else parts[0] if len(parts) == 1 else (how, *parts)


def _strings(op, arg) -> set[str] | None:
    """All strings that a piece of a pattern can match, if they are few."""
    if op is syntax.LITERAL:
        return {chr(arg).lower()}
    if op is syntax.IN and all(o is syntax.LITERAL for o, _ in arg):
        return {chr(a).lower() for _, a in arg}
    if op is syntax.SUBPATTERN:
        return _sequence(arg[3])
    if op is syntax.BRANCH:
        each = [_sequence(p) for p in arg[1]]
        return None if None in each else set().union(*each)
    if op is syntax.MAX_REPEAT and arg[1] <= 4 and (once := _sequence(arg[2])) is not None:
        out, run = set(), {""}
        for n in range(arg[1] + 1):
            out |= run if n >= arg[0] else set()
            run = {a + b for a in run for b in once}
        return out
    return None


def _sequence(pattern) -> set[str] | None:
    out = {""}
    for op, arg in pattern:
        if (more := _strings(op, arg)) is None:
            return None
        out = {a + b for a in out for b in more}
        if len(out) > _MOST_STRINGS:
            return None
    return out


def _of_strings(strings: set[str]) -> Query:
    return _join("or", [_join("and", [s[i:i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def trigram_query(pattern) -> Query:
    """The trigrams, in lower case, that a match of a parsed pattern must contain."""
    found: list[Query] = []
    run = {""}
    for op, arg in pattern:
        more = _strings(op, arg)
        if more is not None and len(run) * len(more) <= _MOST_STRINGS:
            run = {a + b for a in run for b in more}
            continue
        found.append(_of_strings(run))
        run = more if more is not None else {""}
        if more is None:
            if op is syntax.SUBPATTERN:
                found.append(trigram_query(arg[3]))
            elif op is syntax.BRANCH:
                found.append(_join("or", [trigram_query(p) for p in arg[1]]))
            elif op is syntax.MAX_REPEAT and arg[0] > 0:
                found.append(trigram_query(arg[2]))
    return _join("and", [*found, _of_strings(run)])


def _trigrams(query: Query) -> set[str]:
    return set() if query is None else {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1:]))


class TrigramIndex:
    """The documents of one block by trigram, for the trigrams in ``wanted``."""

    def __init__(self, texts: list[str], wanted: set[str]) -> None:
        self.size = len(texts)
        lower = [t.lower() for t in texts]
        self.postings = {tri: {i for i, t in enumerate(lower) if tri in t} for tri in wanted}

    def candidates(self, query: Query) -> set[int]:
        if query is None:
            return set(range(self.size))
        if isinstance(query, str):
            return self.postings[query]
        parts = [self.candidates(q) for q in query[1:]]
        return set.intersection(*parts) if query[0] == "and" else set.union(*parts)


def scan(texts: list[str], rules: tuple[Rule, ...]) -> list[list[tuple[int, int, int]]]:
    """Per text: (start, rule number, end) of every match, in order."""
    queries = [trigram_query(parser.parse(r.pattern, re.ASCII)) for r in rules]
    index = TrigramIndex(texts, set().union(*map(_trigrams, queries)))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for number, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        expression = rule.compiled()
        for i in index.candidates(query):
            out[i] += [(m.start(), number, m.end()) for m in expression.finditer(texts[i])
                       if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [sorted(x) for x in out]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (code points, end exclusive) of every match by start, then rule.

    Matches of one rule don't overlap, those of different rules may.  Null texts have none.
    """

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in hits]
                          for hits in scan(list(texts.fillna("")), rules)], dtype=object)

    return docs.withColumn("secrets", found("text"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of secrets of the base kinds, a digest of their places, and all places."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    base = [r.kind for r in BASE_RULES]

    def of(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def places(column):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[of(k).alias(f"n_{k}") for k in base],
        F.sha2(places(F.filter("secrets", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"))
