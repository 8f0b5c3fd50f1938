"""Shared lines, fill-in-the-middle texts and vector clusters against brute force, on small rows that include odd ones."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from rivulet.llm import fill_in_middle, repeated_lines, vector_clusters

DOCS = "doc_id long, text string, d1 int, places string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    pick = random.Random(7)
    stock = ["All rights reserved", "  ALL rights Reserved\t", "Terms of use apply here", "short", "", "ÀÉ long enough line", "àé long enough line",
             "<P> a marker", "x" * 300, *[f"only line number {i}" for i in range(40)]]
    rows = [(i, "\n".join(pick.choice(stock) for _ in range(pick.randrange(12))), i, "p") for i in range(1, 60)]
    rows += [(100, None, 1, None), (101, "", 1, ""), (102, "\n\n", 1, ""), (103, "All rights reserved\nAll rights reserved", 1, ""),
             (104, "a line of a very long text\n" * 20_000 + "end", 1, ""), (105, "a line of a very long text", 1, "")]
    return rows


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(texts, DOCS).write.parquet(f"{path}/documents.parquet")
    return path


def test_shared_lines_stay_in_one_document(spark, folder, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m.group().lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, text, *_ in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text, *_ in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    assert sum(n for _, n, _ in want.values()) > 100
    for frequent in (50_000, 2):  # with 2, the most frequent lines take the way past the shuffle
        repeated_lines.FREQUENT, before = frequent, repeated_lines.FREQUENT
        try:
            got = repeated_lines.documents_without_repeated_lines(spark, folder).collect()
        finally:
            repeated_lines.FREQUENT = before
        assert len(got) == len(texts) and {r[0]: tuple(r[1:]) for r in got} == want


def test_shared_lines_with_missing_and_repeated_ids(spark):
    line = "a line that all share"
    rows = [(None, line, 1, "x"), (5, line, 1, "x"), (5, line, 1, "x"), (5, f"{line}\nmore", 1, "x"), (9, line, 1, "x"),
            (None, "without any id", 1, "x"), (None, "without any id", 1, "x"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    out = repeated_lines.drop_repeated_lines(docs)
    assert out.columns == docs.columns
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in out.collect()) == sorted([
        ("None", ""), ("5", line), ("5", line), ("5", f"{line}\nmore"), ("9", ""), ("None", "without any id"),
        ("None", "without any id"), ("None", "None")])
    assert repeated_lines.drop_repeated_lines(docs.where("false")).count() == 0
    three = repeated_lines.drop_repeated_lines(docs, least_documents=6)
    assert sorted(map(str, three.collect())) == sorted(map(str, docs.collect()))


def test_middles_follow_from_the_id_and_restore_the_text(spark, folder, texts):
    forms = set()
    for r in fill_in_middle.documents_filled_in_middle(spark, folder).collect():
        [text] = [t or "" for i, t, *_ in texts if i == r["doc_id"]]
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        h = sha256(f"1:{r['doc_id']}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(h[k:k + 8], 16) for k in (0, 8, 16, 24))
        a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        start, middle, end = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            want = ("plain", None, None, text)
        elif h4 % 100 < 20:
            want = ("spm", len(start), len(middle), f"<S>{end}<P>{start}<M>{middle}")
        else:
            want = ("psm", len(start), len(middle), f"<P>{start}<S>{end}<M>{middle}")
        assert tuple(r)[1:] == (len(units), *want[:3], digest(want[3]), digest(text))
        forms.add(want[0])
    assert forms == {"plain", "spm", "psm"}


def test_middles_of_odd_rows(spark):
    rows = [(None, "some text", 1, "x"), (None, None, None, None), (1, "é" * 5, 1, "x"), (1, "é" * 5, 1, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    out = fill_in_middle.fill_in_middle(docs, plain_percent=0)
    assert out.columns == [*docs.columns, "fim"]
    back = out.select("text", fill_in_middle.restored(out["fim.output"], out["fim.form"]).alias("back")).collect()
    assert all((r["text"] or "") == r["back"] for r in back)
    assert fill_in_middle.fill_in_middle(docs.where("false")).count() == 0


def test_token_ends_over_several_matches():
    text = "ab 1" * 700_000
    ends = fill_in_middle.token_ends(text)
    assert len(ends) == 2_100_000 and list(ends[:3]) == [2, 3, 4] and ends[-1] == len(text)


def brute_clusters(rows, dims, k, rounds):
    points = [(i, [int(256 * x // 1) for x in v]) for i, v in rows
              if v is not None and len(v) == dims and all(x is not None and abs(x) < float("inf") for x in v)]
    centroids = [v for _, v in sorted(points, key=lambda p: (p[0] is None, sha256(f"2:{p[0]}".encode()).hexdigest(), p[1]))[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in points:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(x) for x in zip(*members[n], strict=True)] if n in members else c for n, c in enumerate(centroids)]
    return sorted((str(i), *reversed(nearest(v))) for i, v in points), centroids


def test_vector_clusters_match_brute_force(spark):
    pick = random.Random(3)
    rows = [(i, [pick.gauss(i % 5, 1) for _ in range(4)]) for i in range(200)]
    rows += [(None, [0.5, -0.5, 0.0, 1.0]), (3, rows[3][1]), (500, rows[3][1]), (501, None), (502, []), (503, [1.0, 2.0]),
             (504, [1.0, None, 0.0, 0.0]), (505, [1.0, float("nan"), 0.0, 0.0]), (506, [float("inf"), 0.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS cluster", "2 AS v")
    got, centroids = vector_clusters.cluster_vectors(table, dims=4, k=7)
    want, want_centroids = brute_clusters(rows, 4, 7, 5)
    assert centroids == want_centroids
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"]) for r in got.collect()) == want
    few, _ = vector_clusters.cluster_vectors(table.limit(3), dims=4, k=7)
    assert few.where("distance = 0").count() == 3
    assert vector_clusters.cluster_vectors(table.where("false"), dims=4)[0].count() == 0


def test_embedding_clusters_sums_and_digests(spark, sf001):
    got = vector_clusters.embedding_clusters(spark, sf001).collect()
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    want, centroids = brute_clusters(rows, 64, 40, 5)
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"]) for r in got) == want
    per_cluster = defaultdict(int)
    for _, cluster, distance in want:
        per_cluster[cluster] += distance
    for r in got:
        assert r["cluster_inertia"] == per_cluster[r["cluster"]] and r["inertia"] == sum(per_cluster.values())
        assert r["centroid_sha256"] == digest(",".join(map(str, centroids[r["cluster"]])))
