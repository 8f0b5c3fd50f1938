"""Removing passages that occur more than once in a corpus, byte for byte.

A byte goes if any string of 200 bytes around it also starts somewhere else.
Sorting the suffixes at all positions would move many times the corpus, so
positions are sampled first, as a difference cover would, but by content: the
anchor of a 200-byte string is the place of its smallest 96-byte hash.  Equal
strings have equal anchors, and one anchor serves all strings in a row that
share it, about one position in fifty.

The stretch of text that an anchor serves is named by its hash.  If the name
occurs again, all strings in the stretch are repeated.  Only where stretches
around the same anchor differ, at the edges of repeated passages, the strings
are named and counted one by one.  Names have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.common import Scratch, if_small, saved, slices
from rivulet.llm.shingles import mixed, powers
from rivulet.sources.tables import read_table

PASSAGE_BYTES = 200
_CORE = 96
_BLOCK = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
_POWERS, _INVERSES = powers(_BASE, _BLOCK + 2 * PASSAGE_BYTES), powers(_INVERSE, _BLOCK + 2 * PASSAGE_BYTES)


class _Spans:
    """Hashes of any spans of one block of bytes, from prefix sums."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * _POWERS[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * _INVERSES[starts])


def _blocks(text: bytes, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text in which together every string of ``size`` bytes lies exactly once."""
    data = np.frombuffer(text, dtype=np.uint8)
    for start in range(0, len(data) - size + 1, _BLOCK):
        yield start, data[start:start + _BLOCK + size - 1]


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours: running minima from both ends of blocks of that width."""
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, dtype=np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def stretches(text: bytes, size: int = PASSAGE_BYTES) -> Iterator[tuple[np.ndarray, ...]]:
    """Per block: anchor name, stretch name, and first and last start of the strings that each anchor serves."""
    for offset, data in _blocks(text, size):
        hashes = _Spans(data)
        at = np.arange(len(data) - _CORE + 1)
        core = hashes(at, at + _CORE)
        anchor = (_window_minimum((core & ~_PLACE) | at.astype(np.uint64), size - _CORE + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        last = np.append(first[1:], len(anchor)) - 1
        anchor = anchor[first]
        name = mixed(hashes(first, last + size) + (anchor - first).astype(np.uint64) * np.uint64(_BASE) + (last - first).astype(np.uint64))
        yield core[anchor].astype(np.int64), name.astype(np.int64), first + offset, last + offset


def _bytes_of(column: pa.Array) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in column.to_pylist()]


def _with_key(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a key that equal texts share."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key"))


def _occurrence(values: np.ndarray) -> np.ndarray:
    """0 for the first of equal values, 1 for the second, and so on."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    new = np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    at = np.arange(len(values))
    out = np.empty(len(values), dtype=np.int64)
    out[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return out


def _stretch_rows(docs: DataFrame, size: int) -> DataFrame:
    """The stretches of every text, of copies within a task only once.

    Two equal stretches of one batch prove each other repeated wherever they are counted, so any more of them are
    ``known`` to be repeated and needn't meet the others: they are dealt out by their place.
    """
    columns = ["key", "anchor", "name", "first", "last"]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(batches, "text"):
            found = []
            for key, text in zip(part.column("key").to_pylist(), _bytes_of(part.column("text")), strict=True):
                if key not in seen:
                    seen.add(key)
                    found += [(np.full(len(rows[0]), key), *rows) for rows in stretches(text, size)]
            if found:
                key, anchor, name, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
                known = _occurrence(name) > 1
                place = mixed(key.astype(np.uint64) + (first >> 14).astype(np.uint64)).astype(np.int64)
                rows = key, np.where(known, place, anchor), np.where(known, 0, name), first, last
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*rows, known)], [*columns, "known"])

    return docs.select("key", "text").mapInArrow(emit, ", ".join(f"{c} long" for c in columns) + ", known boolean")


def _string_rows(ranges: DataFrame, size: int) -> DataFrame:
    """The name of every single string in the ranges of starts of each text."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 18):
            for i, (text, spans) in enumerate(zip(_bytes_of(part.column("text")), part.column("ranges").to_pylist(), strict=True)):
                wanted = np.zeros(len(text), dtype=bool)
                for r in spans:
                    wanted[r["first"]:r["last"] + 1] = True
                for offset, data in _blocks(text, size):
                    starts = np.flatnonzero(wanted[offset:offset + len(data) - size + 1])
                    if len(starts):
                        yield pa.RecordBatch.from_arrays(
                            [part.column("key").take(pa.array(np.full(len(starts), i))), pa.array(starts + offset),
                             pa.array(_Spans(data)(starts, starts + size).astype(np.int64))], ["key", "first", "name"])

    return ranges.select("key", "text", "ranges").mapInArrow(emit, "key long, first long, name long")


def repeated_starts(docs: DataFrame, scratch: Scratch, size: int = PASSAGE_BYTES) -> DataFrame:
    """``key`` and ``ranges`` (``first`` and ``last`` start of repeated strings) of every text that has any.

    ``docs`` has ``key`` and ``text``.
    """
    # All strings of a text that occurs twice are repeated; elsewhere, copies need to count only once.
    copies = docs.groupBy("key").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("bytes")).where(
        (F.col("n") > 1) & (F.col("bytes") >= size)).select("key", F.lit(0).cast("long").alias("first"), (F.col("bytes") - size).cast("long").alias("last"))
    anchor, name = Window.partitionBy("anchor"), Window.partitionBy("anchor", "name")
    rows = _stretch_rows(docs, size).repartition("anchor").withColumns({
        "n": F.count("*").over(name) + F.col("known").cast("int"), "turn": F.row_number().over(name.orderBy("key", "first"))})
    rows = rows.withColumn("edge", (F.min("name").over(anchor) != F.max("name").over(anchor)) & (F.min("n").over(anchor) == 1))
    rows = scratch.save(rows.where("n > 1 or edge").drop("anchor", "name"), "stretches")
    # Of each distinct stretch around an anchor where they differ, one text names its strings.
    ranges = scratch.save(rows.where("edge and turn = 1").groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges")), "edge-ranges")
    wanted = if_small(ranges.select(F.col("key").alias("_key")))
    texts = docs.join(wanted, F.col("key") == F.col("_key"), "left_semi").dropDuplicates(["key"]).withColumnRenamed("key", "_key")
    strings = _string_rows(ranges.join(texts, F.col("key") == F.col("_key")), size)
    again = strings.withColumn("n", F.count("*").over(Window.partitionBy("name"))).where("n > 1").select(
        "key", "first", F.col("first").alias("last"))
    return rows.where("n > 1").select("key", "first", "last").union(again).union(copies).groupBy("key").agg(
        F.collect_set(F.struct("first", "last")).alias("ranges"))


def remove_repeated(docs: DataFrame, size: int = PASSAGE_BYTES) -> DataFrame:
    """Every document without the bytes that a repeated string of ``size`` bytes covers.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per document row:
    ``doc_id``, ``n_bytes``, ``spans`` (``start`` and ``end`` of the removed
    runs, in bytes) and ``kept``, the remaining bytes.  Null texts count as
    empty; a text that occurs twice is removed from both documents if it has
    ``size`` bytes.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts, spans, kept = _bytes_of(part.column("text")), [], []
            for text, ranges in zip(texts, part.column("ranges").to_pylist(), strict=True):
                own = _merged([(r["first"], r["last"] + size) for r in ranges or ()])
                spans.append([{"start": a, "end": b} for a, b in own])
                edges = [0, *(x for s in own for x in s), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary())})

    keyed = _with_key(docs)
    with Scratch(docs.sparkSession) as scratch:
        found = saved(repeated_starts(keyed, scratch, size).withColumnRenamed("key", "_key"), "repeated-passages")
    joined = keyed.join(found, F.col("key") == F.col("_key"), "left").select(F.col("doc_id").cast("long"), "text", "ranges")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: bigint, end: bigint>>, kept binary")


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how much of it is repeated elsewhere and a digest of what remains."""
    out = remove_repeated(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
