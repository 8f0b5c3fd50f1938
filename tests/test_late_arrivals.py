"""Jobs whose result doesn't depend on when records arrive: increments in any order, copies between them, restarts."""

import json

from pyspark.sql import functions as F

from rivulet.plans import access, forecasts, numbers, topics
from rivulet.sources.buckets import BucketTable
from rivulet.sources.tables import read_table
from rivulet.sources.topics import read_topic
from rivulet.streaming import ingest
from rivulet.streaming.numbers import deliver_results, ingest_numbers
from rivulet.streaming.seen import SeenNumbers
from tests.compare import diff
from tests.test_streams import rows


def increments(df, folder, n=3):
    """Write ``df`` in ``n`` parts without regard to time or copies; yields a path that covers one part more each time."""
    df.withColumn("increment", F.pmod(F.monotonically_increasing_id(), F.lit(n))).write.partitionBy("increment").parquet(folder)
    for k in reversed(range(n)):
        yield f"{folder}/increment=[{k}-{n - 1}]"


def test_bucket_table_keeps_untouched_buckets_and_repeats_an_update(spark, scratch):
    table = BucketTable(spark, f"{scratch}/t", "k string, n bigint", ["k"], buckets=4)
    start = spark.createDataFrame([(f"k{i}", i) for i in range(40)], table.schema)
    table.replace(table.touched(start), start, 0)
    assert table.read().count() == 40 and set(table.places().values()) == {0}
    change = spark.createDataFrame([("k7", 700)], table.schema)
    [bucket] = touched = table.touched(change)
    for _ in range(2):  # the second time as after a failure
        old = table.read(1, touched)
        table.replace(touched, old.where("k != 'k7'").union(change), 1)
    assert {r["k"]: r["n"] for r in table.read().collect()} == {f"k{i}": i for i in range(40)} | {"k7": 700}
    assert {b for b, v in table.places().items() if v == 1} == {bucket}
    table.replace(touched, old.where("false"), 2)  # a bucket that loses all its rows
    assert bucket not in table.places() and table.read().count() == 40 - old.count()


def test_numbers_are_seen_once_in_every_group(spark, scratch):
    seen = SeenNumbers(spark, f"{scratch}/s", "n", ["g string"])
    values = [0, 1, 2, 7, 8, 32767, 32768, 32769, 65536, 10**12, -1, -5, -32768]
    first = spark.createDataFrame([(g, n, "x") for g in "ab" for n in values] * 2, "g string, n long, x string")
    assert sorted(r["n"] for r in seen.unseen(first, 0).where("g = 'a'").collect()) == sorted(values)
    more = spark.createDataFrame([("a", n, "y") for n in [*values, 3, 9, 32770, -2]] + [("c", 1, "y")], first.schema)
    for _ in range(2):  # a repeated batch gives the same rows again
        assert sorted((r["g"], r["n"]) for r in seen.unseen(more, 1).collect()) == [("a", -2), ("a", 3), ("a", 9), ("a", 32770), ("c", 1)]
    assert seen.unseen(more, 2).count() == 0


def test_flagship_stream_accepts_records_in_any_order(spark, sf001, scratch):
    store = f"{scratch}/store"
    steps = increments(read_table(spark, sf001, "topic_records"), f"{scratch}/topic")
    ingest_numbers(spark, next(steps), store)
    early = rows(deliver_results(spark, store))
    for source in steps:
        ingest_numbers(spark, source, store)
        ingest_numbers(spark, source, store)  # finds nothing new
    got, want = deliver_results(spark, store), rows(numbers.number_topic_join(spark, sf001))
    assert early and diff(early, want)
    assert not diff(rows(got), want)
    lines = sorted([r.key, r.sum_left, r.sum_right] for r in got.collect())
    assert sorted(json.loads(r[0]) for r in spark.read.text(f"{store}/lines/v=000001").collect()) == lines
    published = read_topic(spark, f"{store}/topic").groupBy("key").agg(F.max_by("value", "offset").alias("v")).collect()
    assert sorted(json.loads(r["v"]) for r in published) == lines
    bad = spark.read.parquet(f"{store}/quarantine").select("partition", "offset", "value", "reason")
    assert not diff(rows(bad), rows(numbers.number_decode_rejects(spark, sf001)))
    before = read_topic(spark, f"{store}/topic").count()
    deliver_results(spark, store)
    assert read_topic(spark, f"{store}/topic").count() == before  # nothing has changed, so nothing is published


def test_note_history_is_the_same_for_any_split(spark, sf001, scratch):
    notes = read_table(spark, sf001, "topic_records").where(F.col("topic") == topics.NOTES_TOPIC)
    for version, source in enumerate(increments(notes, f"{scratch}/notes")):
        topics.merge_note_history(spark, f"{scratch}/history", spark.read.parquet(source), version)
    got = topics.note_spans(topics.note_history_table(spark, f"{scratch}/history").read())
    assert not diff(rows(got), rows(topics.device_note_history(spark, sf001)))


def test_late_notes_split_and_shorten_spans(spark, scratch):
    def merged(version, *notes):
        df = spark.createDataFrame([(b"k", v, t, o, 0) for t, v, o in notes], "key binary, value binary, t long, offset long, partition int")
        topics.merge_note_history(spark, scratch, df.withColumn("timestamp", F.timestamp_seconds("t")), version)
        spans = topics.note_spans(topics.note_history_table(spark, scratch).read())
        return sorted(spans.select("value", F.unix_seconds("valid_from"), F.unix_seconds("valid_to")).collect(), key=lambda r: r[1])

    day = 86_400
    assert merged(0, (0, b"a", 1), (5 * day, b"a", 2)) == [("a", 0, None)]
    assert merged(1, (day, b"b", 3)) == [("a", 0, day), ("b", day, 5 * day), ("a", 5 * day, None)]
    assert merged(2, (2 * day, None, 4), (day, b"c", 0)) == [("a", 0, day), ("b", day, 2 * day), ("a", 5 * day, None)]
    assert merged(3, (6 * day, b"a", 9), (5 * day, None, 10)) == [("a", 0, day), ("b", day, 2 * day), ("a", 6 * day, None)]


def test_copies_of_log_lines_in_later_increments_add_no_row(spark, sf001, scratch):
    raw, out = read_table(spark, sf001, "access_lines"), f"{scratch}/requests"
    for source in increments(raw, f"{scratch}/lines"):
        ingest.ingest_access_logs(spark, source, out, f"{scratch}/rejects", f"{scratch}/checkpoint", raw.schema)
    want = access.requests(spark, sf001)
    assert not diff(rows(spark.read.parquet(out).select(*want.columns)), rows(want))
    state = spark.read.parquet(f"{scratch}/checkpoint/seen/rows")
    assert state.count() < raw.count() / 20


def test_forecasts_enter_their_queues_once(spark, sf001, scratch):
    messages, bound = read_table(spark, sf001, "queue_messages"), forecasts.bindings(spark, sf001)
    want = forecasts.forecast_routing(spark, sf001).cache()
    for delivery, source in enumerate([*increments(messages, f"{scratch}/messages"), f"{scratch}/messages"]):
        forecasts.deliver_once(spark.read.parquet(source), bound, f"{scratch}/broker", delivery)
        got = forecasts.consume_forecasts(spark, f"{scratch}/broker", "forecasts-main", f"{scratch}/read")
    assert not diff(rows(got), rows(want.where("queue = 'forecasts-main'")))
    for queue in [r[0] for r in bound.select("queue").distinct().collect()] + ["none"]:
        got = forecasts.consume_forecasts(spark, f"{scratch}/broker", queue, f"{scratch}/{queue}")
        assert not diff(rows(got), rows(want.where(F.col("queue") == queue)))
