"""Overlapping intervals, error incidents and pending requests against brute force on small rows."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from rivulet.operators.intervals import load_by_block
from rivulet.operators.rows import rank_within
from rivulet.plans.access import error_incidents
from rivulet.plans.runs import overtime, web_errors_around


def test_load_by_block_matches_brute_force(spark):
    pick, step = random.Random(5), 10
    spans = [(pick.choice("ab"), a := pick.randrange(-30, 200), a + pick.choice([0, 1, 3, 10, 10, 47])) for _ in range(60)]
    spans += [("c", 5, 95), ("c", 20, 30), ("c", 30, 40), ("d", 0, 10), ("d", 10, 20), ("e", 7, 7)]
    want = {}
    for who in "abcde":
        open_at = defaultdict(set)
        for i, (w, a, b) in enumerate(spans):
            for t in range(a, b) if w == who else ():
                open_at[t].add(i)
        for block in {t // step * step for t in open_at}:
            sets = [open_at[t] for t in range(block, block + step) if open_at.get(t)]
            want[who, block] = (len(set().union(*sets)), len(sets), max(map(len, sets)))
    df = spark.createDataFrame(spans, "who string, a long, b long")
    got = {(r["who"], r["block"]): (r["spans"], r["busy"], r["peak"]) for r in load_by_block(df, ["who"], "a", "b", step).collect()}
    assert got == want


def test_positions_in_a_group_that_spans_ranges(spark):
    pick = random.Random(2)
    rows = [("big" if i % 9 else None, pick.randrange(40) if i % 5 else None, i) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, r int, i int")
    ranked = rank_within(df, ["g"], [F.col("r").asc_nulls_last(), F.col("i").desc()])
    want = {}
    for g in ("big", None):
        for place, i in enumerate(sorted((r is None, r or 0, -i) for h, r, i in rows if h == g), 1):
            want[-i[2]] = place
    assert {r["i"]: r["position"] for r in ranked.collect()} == want


def test_incidents_match_brute_force(spark):
    pick = random.Random(9)
    lines = [(f, n, f"{f} {n}", pick.randrange(0, 40_000), pick.choice([200, 200, 404, 500, 599, 600]), f"c{pick.randrange(4)}")
             for f in ("x", "y") for n in range(250)]
    lines += [("z", 1, "z 1", 300, 500, "c"), ("z", 2, "z 2", 600, 500, "c"), ("z", 3, "z 3", 901, 503, "c"), ("z", 4, "z 4", 0, 200, "c")]
    want = []
    for name in ("x", "y", "z"):
        errors = sorted((t, c) for f, _, _, t, s, c in lines if f == name and 500 <= s < 600)
        groups = []
        for t, c in errors:
            if not groups or t - groups[-1][-1][0] > 300:
                groups.append([])
            groups[-1].append((t, c))
        for g in groups:
            recent = sorted((t, n) for f, n, _, t, _, _ in lines if f == name and g[0][0] - 300 <= t <= g[0][0])
            want.append((name, g[0][0], g[-1][0], len(g), len({c for _, c in g}), [n for _, n in recent]))
    df = spark.createDataFrame(lines, "log_file string, line_no long, line string, s long, status int, client_ip string")
    got = error_incidents(df.withColumn("ts", F.timestamp_seconds("s")))
    got = got.select("log_file", F.unix_seconds("started_at"), F.unix_seconds("ended_at"), "errors", "clients", "recent.line_no")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_overtime_alerts_match_brute_force(spark):
    pick = random.Random(4)
    runs = []
    for i in range(300):  # some runs end as they start or, by clocks that differ, before
        start = pick.randrange(20_000)
        runs.append((i, pick.choice("aab"), start, start + pick.choice([-5, 0, 10, 10, 60, 900]), pick.choice(["success", "success", "failure"])))
    want = {}
    for i, job, start, end, _ in runs:
        past = [e - s for j, k, s, e, o in runs if k == job and o == "success" and e <= start and j != i]
        if past and (end - start) * len(past) > sum(past):
            want[i] = (len(past), round(sum(past) / len(past), 6))
    df = spark.createDataFrame(runs, "run_id long, job string, s long, e long, outcome string").withColumns(
        {"started_at": F.timestamp_seconds("s"), "ended_at": F.timestamp_seconds("e")})
    assert {r["run_id"]: (r["earlier_runs"], round(r["average_s"], 6)) for r in overtime(df).collect()} == want


def test_web_errors_around_runs_match_brute_force(spark):
    pick = random.Random(6)
    hits = [(pick.randrange(9_000), pick.choice([200, 500, 599, 600])) for _ in range(400)] + [(20_000, 500)] * 3
    runs = [(i, start := pick.randrange(9_000), start + pick.choice([0, 50, 4_000])) for i in range(80)]
    runs += [(100, 20_000, 20_000), (101, 20_300, 20_400), (102, 19_000, 19_700), (103, 50_000, 50_001)]
    want = {}
    for i, start, end in runs:
        sides = [[s for t, s in hits if a <= t < b] for a, b in ((start - 300, start), (end, end + 300))]
        if any(sides):
            want[i] = [n for side in sides for n in (len(side), sum(500 <= s < 600 for s in side))]
    df = spark.createDataFrame(runs, "run_id long, s long, e long").select(
        "run_id", F.lit("j").alias("job"), F.lit("success").alias("outcome"), F.timestamp_seconds("s").alias("started_at"), F.timestamp_seconds("e").alias("ended_at"))
    requests = spark.createDataFrame(hits, "s long, status int").withColumn("ts", F.timestamp_seconds("s"))
    got = web_errors_around(df, requests).collect()
    assert {r["run_id"]: [r[c] for c in ("requests_before", "errors_before", "requests_after", "errors_after")] for r in got} == want
