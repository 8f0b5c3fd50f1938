"""Near-duplicate documents: an exact Jaccard join of word shingle sets.

Shingles are put in one global order, rare ones first.  Two sets with a Jaccard
similarity of at least t then share a shingle among the first
n - ceil(t * n) + 1 of each, the prefix.  Documents with the same prefix and
size are collapsed into one group before anything is compared, so a shuffle
carries a group once; candidate group pairs are filtered by size and by where
their first common shingle stands, expanded into their members, ruled out where
small sketches of the sets already differ too much, and verified on the whole
sets.

Links are found in passes.  The first ones verify, for every shared shingle,
documents that are neighbours in an arbitrary order, which already connects
large clusters; the last verifies every remaining pair between clusters.  So
no pair that could join two clusters is skipped, but a cluster of thousands of
copies doesn't cost millions of comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.common import Scratch, free_names, if_small, saved, slices
from rivulet.llm.components import connected_components
from rivulet.llm.shingles import mixed, shingle_sets
from rivulet.sources.tables import read_table

PERCENT = 75

# Shingles are counted in 2**20 cells; the counts only order the shingles, so sharing a cell is harmless.
CELL_BITS = 20
_BLOCKS = 64
_NEIGHBOURS = 6
_PASSES = 2


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences of shingles by cell, over all documents: a table of fixed size (4 MB)."""
    width = (1 << CELL_BITS) // _BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for part in slices(batches, "text"):
            np.add.at(total, _cells(shingle_sets(part.column("text").to_pylist())[1]), 1)
        for b in range(_BLOCKS):
            cells = total[b * width:(b + 1) * width]
            used = np.flatnonzero(cells)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([b], pa.int32()), "cells": pa.array([used.astype(np.int16)], pa.list_(pa.int16())),
                "counts": pa.array([cells[used]], pa.list_(pa.int64()))})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(width, dtype=np.int64)
        for cells, counts in zip(table.column("cells"), table.column("counts"), strict=True):
            total[cells.values.to_numpy()] += counts.values.to_numpy()
        return pa.table({"block": table.column("block").slice(0, 1).cast(pa.int32()), "counts": pa.array([total], pa.list_(pa.int64()))})

    parts = docs.select("text").mapInArrow(count, "block int, cells array<smallint>, counts array<bigint>")
    sums = parts.groupBy("block").applyInArrow(add, "block int, counts array<bigint>").toPandas()
    total = np.zeros((_BLOCKS, width), dtype=np.int32)
    for block, counts in zip(sums["block"], sums["counts"], strict=True):
        total[block] = np.minimum(counts, 2**31 - 1)
    return total.ravel()


def _set_hash(hashes: np.ndarray) -> int:
    """One 64-bit value per set; equal sets have equal values."""
    return int(mixed(np.add.reduce(mixed(hashes + np.uint64(1)), keepdims=True) + np.uint64(len(hashes)))[0].astype(np.int64))


def prefixes(docs: DataFrame, counts: np.ndarray, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n`` (set size), ``class`` (same for equal sets), ``group`` (same for equal prefix and size) and ``prefix``.

    The prefix is left out of rows whose set has occurred before in the same task.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(batches, "text"):
            offsets, hashes = shingle_sets(part.column("text").to_pylist())
            rank = counts[_cells(hashes)]
            kind, group, sizes, heads = [], [], np.diff(offsets), []
            for i, n in enumerate(sizes):
                own = hashes[offsets[i]:offsets[i + 1]]
                kind.append(_set_hash(own))
                head = own[:0]
                if n and kind[-1] not in seen:
                    seen.add(kind[-1])
                    head = own[np.argsort(rank[offsets[i]:offsets[i + 1]], kind="stable")[:n - -(-percent * n // 100) + 1]]
                group.append(_set_hash(head * np.uint64(3) + np.uint64(n)))
                heads.append(head.astype(np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "text_hash": part.column("text_hash"), "n": pa.array(sizes, pa.int64()), "class": pa.array(kind, pa.int64()),
                "group": pa.array(group, pa.int64()), "prefix": pa.array(heads, pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        emit, "doc_id long, text_hash long, n long, class long, group long, prefix array<bigint>")


def _postings(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """(``token``, ``class``, ``n``, ``at``) for prefix shingles that several groups share, and for groups with several members."""
    heads = rows.where(F.size("prefix") > 0)
    tokens = heads.select(F.posexplode("prefix").alias("at", "token"), "group", "n").repartition("token")
    token = Window.partitionBy("token")
    shared = (
        tokens.withColumn("_low", F.min("group").over(token)).withColumn("_high", F.max("group").over(token))
        .where("_low != _high").select("token", "group", "n", "at").distinct()
    )
    shared = scratch.save(shared, "shared-shingles")
    members = scratch.save(heads.select("group", "class", "n").distinct(), "group-members")
    crowded = members.groupBy("group").agg(F.min("class").alias("_low"), F.max("class").alias("_high")).where("_low != _high")
    inside = members.join(crowded.select("group"), "group").select(F.col("group").alias("token"), "class", "n", F.lit(0).alias("at"))
    postings = scratch.save(shared.join(members.select("group", "class"), "group").select("token", "class", "n", "at").union(inside), "postings")
    for used in (shared, members):
        scratch.drop(used)
    return postings


def _may_link(percent: int, a: str = "a", b: str = "b"):
    """Size and position filter: what can still overlap from the common shingle on must suffice."""
    def of(side: str, name: str):
        return F.col(f"{side}_{name}")
    rest = F.least(of(a, "n") - of(a, "at"), of(b, "n") - of(b, "at"))
    return ((100 * F.least(of(a, "n"), of(b, "n")) >= percent * F.greatest(of(a, "n"), of(b, "n")))
            & ((100 + percent) * rest >= percent * (of(a, "n") + of(b, "n"))))


def _sketch(hashes: np.ndarray) -> bytes:
    """Shingles counted by their leading bits, two to four in a cell: a sixteenth of the set's size or less."""
    bits = max(len(hashes).bit_length() - 2, 0)
    cells = (hashes >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
    return np.minimum(np.bincount(cells, minlength=1 << bits), 255).astype(np.uint8).tobytes()


def _common_at_most(x: pa.Scalar, y: pa.Scalar) -> tuple[int, int]:
    """From two sketches: how many shingles the sets can share, and the sum of their sizes."""
    short, long = sorted((np.frombuffer(s.as_buffer(), dtype=np.uint8).astype(np.int64) for s in (x, y)), key=len)
    long = long.reshape(len(short), -1).sum(axis=1)
    return int(np.minimum(short, long).sum()), int(short.sum() + long.sum())


def _common(x: pa.Scalar, y: pa.Scalar) -> tuple[int, int]:
    """How many shingles two sets share, and the sum of their sizes."""
    both = np.concatenate([x.values.to_numpy(), y.values.to_numpy()])
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1])), len(both)


def _similar(pairs: DataFrame, sets: DataFrame, column: str, common: Callable[[pa.Scalar, pa.Scalar], tuple[int, int]], percent: int) -> DataFrame:
    """Of written pairs (``a``, ``b``) those that are similar enough by what ``common`` says of one column of their sets."""
    pairs = if_small(pairs)  # the sets that no pair needs are then left where they are
    left = sets.select(F.col("class").alias("a"), F.col(column).alias("_x")).join(pairs, "a")
    right = sets.select(F.col("class").alias("b"), F.col(column).alias("_y")).join(pairs, "b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [common(x, y) for x, y in zip(batch.column("_x"), batch.column("_y"), strict=True)]
            keep = pa.array([100 * shared >= percent * (total - shared) for shared, total in found], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(keep)

    return left.join(right, ["a", "b"]).select("a", "b", "_x", "_y").mapInArrow(check, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Of written pairs those whose whole sets are similar enough; sketches first rule out most others."""
    possible = scratch.save(_similar(pairs, sets, "sketch", _common_at_most, percent), "possible-pairs")
    return _similar(possible, sets, "shingles", _common, percent)


def _class_sets(docs: DataFrame, rows: DataFrame, wanted: DataFrame, scratch: Scratch) -> DataFrame:
    """The whole shingle set of every wanted ``class``, from one of its documents."""
    wanted = rows.join(wanted.distinct(), "class").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    wanted = if_small(scratch.save(wanted, "candidates"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # an id that many rows share brings a set once per task
        for part in slices(batches, "text"):
            offsets, hashes = shingle_sets(part.column("text").to_pylist())
            sets = {_set_hash(own): own for own in np.split(hashes, offsets[1:-1])}
            new = [k for k in sets if k not in seen]
            seen.update(new)
            yield pa.RecordBatch.from_pydict({
                "class": pa.array(new, pa.int64()), "sketch": pa.array([_sketch(sets[k]) for k in new], pa.binary()),
                "shingles": pa.array([sets[k].astype(np.int64) for k in new], pa.list_(pa.int64()))})

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        wanted.select(F.col("doc_id").alias("_id")), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return scratch.save(texts.select("text").mapInArrow(emit, "class long, sketch binary, shingles array<bigint>"), "candidate-sets")


def _near_pairs(placed: DataFrame, turn: int, percent: int) -> DataFrame:
    """Candidate pairs of different clusters that stand next to each other in some order of a shingle's documents."""
    order = Window.partitionBy("token").orderBy(F.xxhash64("class", F.lit(turn)), "class")
    next_ones = F.array(*[F.lead(F.struct("class", "n", "at", "c"), k).over(order) for k in range(1, _NEIGHBOURS + 1)])
    pairs = placed.select("token", *_sided("a"), next_ones.alias("_next")).withColumn("_b", F.explode("_next"))
    return pairs.select(*[F.col(f"a_{x}") for x in _FIELDS], *[F.col("_b")[x].alias(f"b_{x}") for x in _FIELDS]).where(
        (F.col("a_c") != F.col("b_c")) & _may_link(percent))


def _remaining_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """All candidate pairs of different clusters.

    Of a shingle's documents, those outside its largest cluster are compared with all others, so the
    documents of one cluster never meet each other.
    """
    main = placed.groupBy("token", "c").agg(F.count("*").alias("_k")).groupBy("token").agg(
        F.max_by("c", F.struct("_k", "c")).alias("main"), F.count("*").alias("clusters")).where("clusters > 1")
    placed = placed.join(main, "token")
    outside = placed.where("c != main").select("token", *_sided("a"))
    others = placed.select("token", "main", *_sided("b"))
    return outside.join(others, "token").where((F.col("a_c") != F.col("b_c")) & _may_link(percent)).where(
        "b_c = main or a_class < b_class")


_FIELDS = ("class", "n", "at", "c")


def _sided(side: str) -> list[Column]:
    return [F.col(x).alias(f"{side}_{x}") for x in _FIELDS]


def _ordered(pairs: DataFrame) -> DataFrame:
    """Every pair once, as ``a`` < ``b``."""
    return pairs.select(F.least("a_class", "b_class").alias("a"), F.greatest("a_class", "b_class").alias("b")).distinct()


def _components(docs: DataFrame, rows: DataFrame, postings: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """(``node``, ``component``) for every class that has links."""
    placed = postings.withColumn("c", F.col("class"))
    pairs = scratch.save(_ordered(_near_pairs(placed, 0, percent)), "pairs")
    # Only shingles with more documents than a neighbourhood can bring pairs later that aren't there yet.
    crowded = postings.groupBy("token").count().where(F.col("count") > _NEIGHBOURS + 1).select("token")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).union(postings.join(crowded, "token").select("class"))
    sets = _class_sets(docs, rows, wanted, scratch)
    checked = pairs
    component = None
    for turn in range(_PASSES + 1):
        if component is not None:
            placed = scratch.save(postings.join(component, postings["class"] == component["node"], "left").select(
                "token", "class", "n", "at", F.coalesce("component", "class").alias("c")), "placed-postings")
            more = _near_pairs(placed, turn, percent) if turn < _PASSES else _remaining_pairs(placed, percent)
            pairs = scratch.save(_ordered(more).join(checked, ["a", "b"], "left_anti"), "pairs")
            checked = checked.union(pairs)
        links = scratch.save(_verified(pairs, sets, percent, scratch), "links")
        if component is not None:
            links = links.union(component.select("node", "component"))
        component = connected_components(links, scratch)
    return component


def _linked(docs: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``n`` of every row, and ``first``: which of the rows that it reaches comes first.

    Rows are in order of id, those without one last, and then of text hash.  Without words there is no ``first``.
    """
    heads = scratch.save(prefixes(docs, shingle_counts(docs), percent), "prefixes")
    postings = _postings(heads, scratch)
    rows = scratch.save(heads.drop("group", "prefix"), "classes")
    scratch.drop(heads)  # by far the largest table
    components = _components(docs, rows, postings, percent, scratch)
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    ids = scratch.save(rows.where("n > 0").groupBy("class").agg(F.min(row).alias("least")), "class-ids")
    placed = scratch.save(ids.join(components, F.col("class") == F.col("node"), "left").select(
        "class", "least", F.coalesce("component", "class").alias("c")), "class-clusters")
    named = scratch.save(placed.groupBy("c").agg(F.min("least").alias("first")).join(placed, "c").select(
        F.col("class").alias("_class"), "first"), "class-components")
    return rows.join(named, (F.col("class") == F.col("_class")) & (F.col("n") > 0), "left").select("doc_id", "text_hash", "n", "first")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Documents that near-duplicate links connect, directly or through others.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per document row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    that it reaches.  Null texts and texts without words have an empty set and
    no links; rows without an id are linked but never name a component unless
    all its rows lack one.
    """
    with Scratch(docs.sparkSession) as scratch:
        return saved(_linked(docs, percent, scratch).select(
            "doc_id", F.col("n").alias("n_shingles"),
            F.when(F.col("n") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id")), "near-duplicates")


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document left of every near-duplicate component, that with the smallest id.

    Documents without words have no duplicates and stay.  Of repeated rows one
    stays.  A document is known by its id and text together, so different texts
    without an id, or with the same one, don't count as one document.
    """
    doc_id, text_hash = free_names(docs, "_id", "_hash")
    own = [F.col("doc_id").alias(doc_id), F.col("text_hash").alias(text_hash)]
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    with Scratch(docs.sparkSession) as scratch:
        found = scratch.save(_linked(docs, percent, scratch).where("n > 0").withColumn("stays", stays), "linked")
        extra = if_small(saved(found.where("not stays").select(*own).distinct(), "duplicates"))
        repeated = if_small(saved(found.where("stays").groupBy(*own).count().where("count > 1").select(doc_id, text_hash), "repeated-rows"))
    same = F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(text_hash))
    unique = docs.join(extra, same, "left_anti")
    return unique.join(repeated, same, "left_anti").unionByName(
        unique.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its near-duplicate component."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
