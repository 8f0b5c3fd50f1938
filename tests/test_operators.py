"""Hand-worked cases for the operators, on small rows built here."""

import datetime as dt
from collections import Counter
import random

from pyspark.sql import functions as F

from rivulet.functions.decode import with_json_int, with_plain_int
from rivulet.functions.text import capture_pair, words
from rivulet.operators.compare import missing_items, missing_report, reconcile_action
from rivulet.operators.ordered import adjacent, prior_max, sequence_gaps
from rivulet.operators.routing import route, unrouted
from rivulet.operators.rows import select_matching
from rivulet.operators.windows import tumbling_sum
from rivulet.plans.numbers import join_slots, join_topic_sums
from rivulet.plans.words import count_words, exclaim
from rivulet.sources.access_log import parse_access_lines

UTC = dt.timezone.utc
# (event time in ms, value); values 10 and 5 are not above the threshold
POINTS = [(0, 10), (100, 11), (499, 20), (500, 30), (999, 5), (1000, 40), (4999, 50), (5000, 60), (9999, 99),
          (10000, 70)]


def points(spark):
    df = spark.createDataFrame(POINTS, "ms long, value int")
    return df.withColumn("ts", F.timestamp_millis("ms")).where(F.col("value") > 10)


def sums(df, size):
    out = tumbling_sum(df, "ts", size, "value").select(F.unix_millis("window.start").alias("s"), "sum")
    return {r["s"]: r["sum"] for r in out.collect()}


def test_tumbling_sums_at_window_edges(spark):
    p = points(spark)
    assert sums(p, "500 milliseconds") == {0: 31, 500: 30, 1000: 40, 4500: 50, 5000: 60, 9500: 99, 10000: 70}
    assert sums(p, "1 second") == {0: 61, 1000: 40, 4000: 50, 5000: 60, 9000: 99, 10000: 70}
    assert sums(p, "5 seconds") == {0: 151, 5000: 159, 10000: 70}
    assert sums(p, "10 seconds") == {0: 310, 10000: 70}


def test_nested_window_join_with_one_key(spark):
    got = join_topic_sums(points(spark).withColumnRenamed("value", "number"), "ts", n_keys=1)
    rows = sorted((r["key"], r["sum_left"], r["sum_right"]) for r in got.collect())
    assert rows == [("key1", 70, 70), ("key1", 151, 310), ("key1", 159, 310)]


def test_slot_join_pairs_only_windows_closing_together(spark):
    p = points(spark).withColumnRenamed("value", "operation").withColumnRenamed("ts", "arrival")
    got = [(r["key"], r["sum_left"], r["sum_right"]) for r in join_slots(p, n_keys=1).collect()]
    assert got == [("key1", 310, 159)]


def test_json_number_decoder(spark):
    vals = ['{"number":12}', '{"number":"12"}', '{"number":12.7}', "{}", "{x", ' {"number": 7, "x": 1} ', None,
            "null", '{"Number": 1}', '{"number": 3000000000}', '{"number": 1} x']
    df = spark.createDataFrame([(v.encode() if v is not None else None,) for v in vals], "value binary")
    out = with_json_int(df, "value", "number", "d").select("d.number", "d.reason").collect()
    assert [r["number"] for r in out] == [12, None, None, None, None, 7, None, None, None, None, None]
    assert all((r["reason"] is None) == (r["number"] is not None) for r in out)


def test_plain_integer_decoder(spark):
    vals = ["12", "-3", "12.5", " 12 ", "", "030", "+7", "1e2", "2147483648", "12\n", "١", None]
    df = spark.createDataFrame([(v.encode() if v is not None else None,) for v in vals], "body binary")
    got = [r["value"] for r in with_plain_int(df, "body", "d").select("d.value").collect()]
    assert got == [12, -3, None, None, None, 30, None, None, None, None, None, None]


def test_exclaim_and_word_splitting(spark):
    df = spark.createDataFrame([("spark",), ("a\tb  c ",), ("   ",), (None,)], "s string")
    assert [r[0] for r in df.select(exclaim(F.col("s"))).limit(1).collect()] == ["spark!!!!!!"]
    assert [r[0] for r in df.select(words(F.col("s"))).collect()] == [["spark"], ["a", "b", "c"], [], []]


def test_word_counts_per_window(spark):
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=UTC)
    df = spark.createDataFrame([(t0, "a b a"), (t0 + dt.timedelta(seconds=10), "b")], "ts timestamp, sentence string")
    got = sorted((r["window_start"].second, r["word"], r["occurrences"]) for r in count_words(df).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (10, "b", 1)]


def test_direct_and_fanout_routing(spark):
    b = spark.createDataFrame([("x", "direct", "k", "q1"), ("x", "direct", "k", "q1"), ("x", "direct", "k", "q2"),
                               ("f", "fanout", "", "a"), ("f", "fanout", "", "b"), ("f", "fanout", "", "c")],
                              "exchange string, exchange_type string, routing_key string, queue string")
    m = spark.createDataFrame([(1, "x", "k"), (2, "x", "other"), (3, "f", "any"), (4, "f", "")],
                              "message_id long, exchange string, routing_key string")
    routed = sorted((r["message_id"], r["queue"]) for r in route(m, b, use_default_exchange=False).collect())
    assert routed == [(1, "q1"), (1, "q2"), (3, "a"), (3, "b"), (3, "c"), (4, "a"), (4, "b"), (4, "c")]
    assert [r["message_id"] for r in unrouted(m, b, use_default_exchange=False).collect()] == [2]


def test_missing_items_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(1, "7,1,9,9,1", "1"), (2, "1, 2,,", "2,1"), (3, "", None), (4, "5", None)],
                               "id long, expected string, actual string")
    got = sorted((r["id"], r["pos"], r["item"]) for r in missing_items(df, "id", "expected", "actual").collect())
    assert got == [(1, 1, "7"), (1, 3, "9"), (1, 4, "9"), (4, 1, "5")]
    rep = {r["id"]: (r["missing"], r["all_present"], r["message"]) for r in
           missing_report(df, "id", "expected", "actual").collect()}
    assert rep[1] == (["7", "9", "9"], False, "missing: 7,9,9")
    assert rep[2] == ([], True, "all present")


def test_reconcile_actions(spark):
    df = spark.createDataFrame([("running", "stopped"), ("running", "running"), ("running", "not-found"),
                                ("stopped", "running"), ("paused", "running"), (None, "running"),
                                ("running", None)], "d string, o string")
    got = [r[0] for r in df.select(reconcile_action(F.col("d"), F.col("o"))).collect()]
    assert got == ["start", "none", "install", "stop", "invalid", "invalid", "unknown"]


def test_name_selection_exclusion_wins(spark):
    df = spark.createDataFrame([("web1",), ("web2",), ("xweb1",)], "name string")
    assert [r[0] for r in select_matching(df, "name", "web.*", "web1").collect()] == ["web2"]
    assert select_matching(df, "name", "db.*").count() == 0


def test_capture_pairs(spark):
    df = spark.createDataFrame([("mode=a",), ("noise",), ("mode = b",), ("k=v=w",), ("bad name=x",), ("e=",),
                                ("$x=1",)], "line string")
    got = [(r[0], r[1]) for r in df.select(*capture_pair(F.col("line"))).collect()]
    assert got == [("mode", "a"), (None, None), ("mode", "b"), ("k", "v=w"), (None, None), (None, None),
                   (None, None)]


def test_access_line_parsing(spark):
    # made-up log lines for the test, with documentation addresses
    lines = [
        '192.0.2.1 - - [02/Mar/2024:10:00:09 +0000] "GET /a?x=1 HTTP/1.1" 200 512 "https://example.org/" "demo/1.0"',
        '192.0.2.2 - - [02/Mar/2024:12:00:00 +0200] "GET /b HTTP/1.0" 304 - "-" "-"',
        "not a log line",
    ]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "n long, line string")
    p = parse_access_lines(df, "line", "r").select("n", "r.*").orderBy("n").collect()
    assert [r["parsed"] for r in p] == [True, True, False]
    assert p[1]["ts"] == dt.datetime(2024, 3, 2, 10, 0, 0)
    assert (p[1]["bytes"], p[1]["referrer"], p[1]["user_agent"]) == (None, None, None)
    assert (p[0]["target"], p[0]["status"], p[0]["bytes"]) == ("/a?x=1", 200, 512)


def brute_prior_max(rows, strict):
    out = {}
    for g, o, v, i in rows:
        cand = [v2 for g2, o2, v2, _ in rows if g2 == g and v2 is not None and (o2 < o if strict else o2 <= o)]
        out[i] = max(cand) if cand else None
    return out


def test_blocked_scans_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("ab"), rnd.randrange(60), rnd.choice([None, *range(50)]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, o long, v int, i long")
    block = F.floor(F.col("o") / 7)
    for strict in (True, False):
        order = "o" if strict else ["o", "i"]
        got = {r["i"]: r["m"] for r in prior_max(df, ["g"], order, "v", "m", block, strict=strict).collect()}
        if strict:
            assert got == brute_prior_max(rows, True)
        else:
            want = {}
            for g, o, v, i in rows:
                cand = [v2 for g2, o2, v2, i2 in rows if g2 == g and v2 is not None and (o2, i2) <= (o, i)]
                want[i] = max(cand) if cand else None
            assert got == want
    nxt = {r["i"]: (r["n"]["i"] if r["n"] else None) for r in
           adjacent(df, ["g"], ["o", "i"], ["i"], block, "next", "n").collect()}
    for g in "ab":
        seq = sorted((o, i) for g2, o, _, i in rows if g2 == g)
        for (o, i), nx in zip(seq, seq[1:] + [None]):
            assert nxt[i] == (nx[1] if nx else None)
    gaps = sorted(tuple(r) for r in sequence_gaps(df, ["g"], "o", block).collect())
    want = []
    for g in "ab":
        vals = sorted({o for g2, o, _, _ in rows if g2 == g})
        want += [(g, a + 1, b - 1, b - a - 1) for a, b in zip(vals, vals[1:]) if b - a > 1]
    assert gaps == sorted(want)


def test_generic_slot_join_and_arrival_sums(spark):
    from rivulet.operators.windows import arrival_sum, slot_join

    p = points(spark)
    left = arrival_sum(p, "value", "10 seconds", clock=F.col("ts"), out="sum_left").withColumn("key", F.lit("key1"))
    right = arrival_sum(p, "value", "5 seconds", clock=F.col("ts"), out="sum_right").withColumn("key", F.lit("key1"))
    got = [(r["key"], r["sum_left"], r["sum_right"]) for r in slot_join([left, right], "500 milliseconds").collect()]
    assert got == [("key1", 310, 159)]


def test_keys_samples_and_stamps_are_repeatable(spark):
    from rivulet.operators.rows import assign_key, project, sample_n, stamp_arrival

    df = spark.createDataFrame([(i, "r" + str(i % 3)) for i in range(30)], "id long, role string")
    a = [r["key"] for r in assign_key(df, F.col("id"), 5, "a").orderBy("id").collect()]
    assert a == [r["key"] for r in assign_key(df, F.col("id"), 5, "a").orderBy("id").collect()]
    assert set(a) <= {f"key{i}" for i in range(1, 6)}
    picks = sample_n(df, 2, "id", "pick", by=["role"]).collect()
    assert sorted(Counter(r["role"] for r in picks).values()) == [2, 2, 2]
    assert sample_n(df, 4, "id", "pick").count() == 4
    stamped = stamp_arrival(df, F.lit("2026-03-02 00:00:00").cast("timestamp")).first()["arrival"]
    assert stamped == dt.datetime(2026, 3, 2)
    assert project(df, {"n": "id", "twice": F.col("id") * 2}).columns == ["n", "twice"]


def test_tee_encode_and_subscribed_notifications(spark, scratch):
    from rivulet.functions.text import encode_json, render
    from rivulet.plans.runs import notifications
    from rivulet.streaming.control import tee

    df = spark.createDataFrame([(1, "a")], "id long, name string")
    tee(df, [lambda b: b.write.parquet(f"{scratch}/one"), lambda b: b.write.json(f"{scratch}/two")])
    assert spark.read.parquet(f"{scratch}/one").count() == 1 and spark.read.json(f"{scratch}/two").count() == 1
    body = df.select(encode_json("id", "name").cast("string"), render("%s-%d", F.col("name"), F.col("id"))).first()
    assert tuple(body) == ('{"id":1,"name":"a"}', "a-1")
    ev = spark.createDataFrame([(1, "j", None, "start", None, "r"), (1, "j", None, "failure", None, "r"),
                                (2, "k", None, "success", None, "r"), (1, "j", "s", "start", None, "r")],
                               "run_id long, job string, step string, status string, ts timestamp, runner string")
    subs = spark.createDataFrame([("j", "onfailure", "http://hooks.example/j")], "job string, trigger string, url string")
    got = [(r["run_id"], r["trigger"]) for r in notifications(ev, subs).collect()]
    assert got == [(1, "onfailure")]
