"""Jobs without reference SQL, checked against brute-force computations over the same tables."""

import json
import math
import re
import unicodedata
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rivulet.plans import access, fruit, numbers, runs, topics, words
from tests.compare import duck

DIRS = ["sf001", "odd_dir"]


@pytest.fixture(params=DIRS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def python_number(value):
    if value is None:
        return None
    text = value.decode("utf-8", "replace").strip(" \t\n\r")
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict) or "number" not in obj:
        return None
    n = obj["number"]
    if isinstance(n, bool) or not isinstance(n, int) or not (-2**31 <= n < 2**31):
        return None
    return n


def test_number_rejects_match_python_json(spark, data_dir):
    con = duck(data_dir)
    recs = con.sql("SELECT DISTINCT partition, \"offset\", value FROM topic_records WHERE topic = 'numbers-in'").fetchall()
    want = {(p, o) for p, o, v in recs if python_number(v) is None}
    got = numbers.number_decode_rejects(spark, data_dir).collect()
    assert {(r["partition"], r["offset"]) for r in got} == want
    assert all(r["reason"] for r in got)


def test_keyed_records_use_crc32_partitions(spark, data_dir):
    got = topics.topic_publish_keyed(spark, data_dir).collect()
    con = duck(data_dir)
    n = con.sql("SELECT count(*) FROM (SELECT DISTINCT partition, \"offset\" FROM topic_records "
                "WHERE topic = 'device-notes' AND value IS NOT NULL)").fetchall()[0][0]
    assert len(got) == n
    for r in got:
        if r["key"] is not None:
            assert r["partition"] == zlib.crc32(r["key"].encode("utf-8")) % 3
        else:
            assert r["partition"] in (0, 1, 2)


def test_heavy_keys_within_bounds(spark, data_dir):
    con = duck(data_dir)
    counts = dict(con.sql("SELECT decode(key), count(*) FROM (SELECT DISTINCT topic, partition, \"offset\", key "
                          "FROM topic_records WHERE key IS NOT NULL) GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r["key"]: r["est_records"] for r in topics.topic_heavy_keys_approx(spark, data_dir).collect()}
    for k, c in counts.items():
        if c >= 0.01 * total:
            assert k in got
    for k, est in got.items():
        assert counts[k] >= 0.005 * total
        assert abs(est - counts[k]) <= 0.001 * total


def check_estimates(got, want, tol=0.05):
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= tol * v, (k, got[k], v)


def test_distinct_key_estimates(spark, data_dir):
    con = duck(data_dir)
    want = {(t, h.replace(tzinfo=None)): n for t, h, n in con.sql(
        "SELECT topic, to_timestamp(epoch_us(\"timestamp\") // 3600000000 * 3600), count(DISTINCT key) "
        "FROM topic_records WHERE key IS NOT NULL GROUP BY 1, 2").fetchall()}
    got = {(r["topic"], r["hour_start"]): r["est_keys"] for r in topics.topic_distinct_keys_approx(spark, data_dir).collect()}
    check_estimates(got, want)


def test_distinct_client_and_word_estimates(spark, data_dir):
    req = access.requests(spark, data_dir)
    want = {r[0]: r[1] for r in req.groupBy(F.window("ts", "1 hour").start).agg(F.count_distinct("client_ip")).collect()}
    got = {r["hour_start"]: r["est_clients"] for r in access.access_distinct_clients_approx(spark, data_dir).collect()}
    check_estimates(got, want)
    w = words.sentences(spark, data_dir).select("ts", F.explode(words.words(F.col("sentence"))).alias("word"))
    want = {r[0]: r[1] for r in w.groupBy(F.window("ts", "1 hour").start).agg(F.count_distinct("word")).collect()}
    got = {r["hour_start"]: r["est_words"] for r in words.word_distinct_approx(spark, data_dir).collect()}
    check_estimates(got, want)


def test_byte_quantiles_within_rank_bounds(spark, data_dir):
    req = access.requests(spark, data_dir).where(F.col("bytes").isNotNull())
    by_path = {}
    for r in req.select(access.path_of(F.col("target")).alias("p"), "bytes").collect():
        by_path.setdefault(r["p"], []).append(r["bytes"])
    got = access.access_bytes_quantiles_approx(spark, data_dir).collect()
    assert {r["path"] for r in got} == set(by_path)
    for r in got:
        vals = sorted(by_path[r["path"]])
        n = len(vals)
        assert r["requests"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            exact = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= slack


def test_fruit_stats_match_python_nfkc(spark, data_dir):
    con = duck(data_dir)
    rows = con.sql("SELECT kind, color, weight, size FROM fruit_rows WHERE kind IS NOT NULL").fetchall()
    groups = {}
    for kind, color, w, s in rows:
        k = unicodedata.normalize("NFKC", kind).strip().lower()
        groups.setdefault((k, color), []).append((w, s))
    got = {(r["kind"], r["color"]): r for r in fruit.fruit_dimension_stats(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        ws = [w for w, _ in vals if w is not None]
        ss = [s for _, s in vals if s is not None]
        r = got[key]
        assert r["docs"] == len(vals)
        assert (r["mean_weight"] is None) == (not ws) and (not ws or math.isclose(r["mean_weight"], sum(ws) / len(ws)))
        assert (r["mean_size"] is None) == (not ss) and (not ss or math.isclose(r["mean_size"], sum(ss) / len(ss)))
        assert r["max_weight"] == (max(ws) if ws else None) and r["max_size"] == (max(ss) if ss else None)


def test_kmeans_matches_plain_lloyd(spark, data_dir):
    con = duck(data_dir)
    pts = con.sql("SELECT weight, size FROM fruit_rows WHERE weight BETWEEN 1 AND 10 AND size BETWEEN 1 AND 10").fetchall()
    centres = [(2.0, 2.0), (5.0, 5.0), (9.0, 9.0)]

    def assign(cs):
        out = []
        for w, s in pts:
            d = [(w - a) ** 2 + (s - b) ** 2 for a, b in cs]
            out.append(min(range(3), key=lambda j: (d[j], j)))
        return out

    prev = None
    while True:
        a = assign(centres)
        if a == prev:
            break
        new = list(centres)
        for j in range(3):
            mine = [p for p, c in zip(pts, a) if c == j]
            if mine:
                new[j] = (sum(p[0] for p in mine) / len(mine), sum(p[1] for p in mine) / len(mine))
        prev, centres = a, new
    got = {r["cluster"]: r for r in fruit.fruit_dimension_clusters(spark, data_dir).collect()}
    members = Counter(assign(centres))
    for j in range(3):
        assert math.isclose(got[j]["centre_weight"], centres[j][0]) and math.isclose(got[j]["centre_size"], centres[j][1])
        assert got[j]["members"] == members[j]


def test_branch_split_is_stable_and_near_sixty_percent(spark, sf001):
    a = {r["run_id"]: r["branch"] for r in runs.run_branch_choice(spark, sf001).collect()}
    b = {r["run_id"]: r["branch"] for r in runs.run_branch_choice(spark, sf001).collect()}
    assert a == b
    share = sum(v == "task_2" for v in a.values()) / len(a)
    assert 0.5 < share < 0.7


def auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_failure_model_quality_on_held_out_runs(spark):
    from tests.conftest import data_root

    d = str(data_root() / "sf0.1")
    got = runs.run_failure_model(spark, d).collect()
    assert got and all(r["run_id"] % 5 == 0 and 0.0 <= r["p_fail"] <= 1.0 for r in got)
    labels = [r["label"] for r in got]
    scores = [r["p_fail"] for r in got]
    if sum(labels) >= 50:
        assert auc(labels, scores) >= 0.65
        assert abs(sum(scores) / len(scores) - sum(labels) / len(labels)) <= 0.03
