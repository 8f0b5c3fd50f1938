"""Streaming jobs: increments, stops and restarts give the batch result, each row once."""

from pathlib import Path

from pyspark.sql import functions as F

from rivulet.plans import access, numbers, runs, topics, words
from rivulet.sources.tables import read_table
from rivulet.sources.topics import consume
from rivulet.streaming import ingest
from rivulet.streaming.ticks import JOIN_PARTITIONS, finish_dual_time_join, run_dual_time_join
from tests.compare import diff, norm


def rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def stage(df, folder, key, n, flat=False):
    """Write ``df`` as ``n`` increments cut by the hash of ``key`` (the test's own input files).

    Each increment is a sub-folder, or with ``flat`` more files appended to the folder itself.
    """
    for k in range(n):
        part = df.where(F.pmod(F.xxhash64(key), F.lit(n)) == k)
        if flat:
            part.write.mode("append").parquet(folder)
        else:
            part.write.parquet(f"{folder}/increment-{k}")
        yield k


def test_topic_consumer_resumes_and_new_identity_replays(spark, sf001, scratch):
    src, table = f"{scratch}/log", f"{scratch}/table"
    recs = read_table(spark, sf001, "topic_records")
    for _ in stage(recs, src, "offset", 3, flat=True):
        consume(spark, src, table, f"{scratch}/ck-a")
    consume(spark, src, table, f"{scratch}/ck-a")
    got = spark.read.parquet(table).select(*topics.topic_consume_resume(spark, sf001).columns)
    assert not diff(rows(got), rows(topics.topic_consume_resume(spark, sf001)))
    consume(spark, src, f"{scratch}/table-b", f"{scratch}/ck-b")
    assert spark.read.parquet(f"{scratch}/table-b").count() == got.count()


def test_dual_time_stream_equals_batch(spark, sf001, scratch):
    src, out, ck = f"{scratch}/ticks", f"{scratch}/pairs", f"{scratch}/ck"
    t = read_table(spark, sf001, "number_ticks")
    us = F.unix_micros("arrival")
    lo, hi = t.agg(F.min(us), F.max(us)).first()
    for k in range(2):
        cut = t.where(F.floor((us - F.lit(lo)) * 2 / F.lit(hi - lo + 1)) == k)
        cut.write.parquet(f"{src}/increment-{k}")
        run_dual_time_join(spark, src, out, ck)
    finish_dual_time_join(spark, src, out, ck)
    assert not diff(rows(spark.read.parquet(out)), rows(numbers.number_dual_time_join(spark, sf001)))


def test_access_log_stream_ingest(spark, sf001, scratch):
    src, table, bad, ck = f"{scratch}/lines", f"{scratch}/requests", f"{scratch}/rejects", f"{scratch}/ck"
    raw = read_table(spark, sf001, "access_lines")
    for _ in stage(raw, src, "line_no", 2):
        ingest.ingest_access_logs(spark, src, table, bad, ck, raw.schema)
    got = spark.read.parquet(table).drop("batch")
    want = access.access_log_load(spark, sf001)
    assert not diff(rows(got.select(*want.columns)), rows(want))
    rej = spark.read.parquet(bad).drop("batch")
    assert not diff(rows(rej), rows(access.access_log_rejects(spark, sf001)))


def test_run_event_stream_ingest(spark, sf001, scratch):
    src, table, bad, ck = f"{scratch}/events", f"{scratch}/clean", f"{scratch}/unknown", f"{scratch}/ck"
    raw = read_table(spark, sf001, "run_events")
    for _ in stage(raw, src, "run_id", 2):
        ingest.ingest_run_events(spark, src, table, bad, ck, raw.schema)
    got = spark.read.parquet(table).drop("batch")
    assert not diff(rows(got), rows(runs.run_event_ingest(spark, sf001)))


def test_word_count_stream_writes_closed_windows(spark, sf001, scratch):
    src, out, ck = f"{scratch}/sentences", f"{scratch}/counts", f"{scratch}/ck"
    raw = read_table(spark, sf001, "sentences")
    top = raw.agg(F.max("sentence_id")).first()[0] + 1
    for k in range(2):
        # increments in arrival (id) order; times within them may run up to a minute late
        raw.where(F.floor(F.col("sentence_id") * 2 / F.lit(top)) == k).write.parquet(f"{src}/increment-{k}")
        ingest.word_counts(spark, src, out, ck, raw.schema)
    ingest.finish_word_counts(spark, src, out, ck, raw.schema)
    got = spark.read.schema("window_start timestamp, word string, occurrences long").json(out)
    assert not diff(rows(got), rows(words.windowed_word_count(spark, sf001)))


def test_compaction_upsert_in_increments(spark, sf001, scratch):
    notes = topics.device_notes(spark, sf001)
    table = f"{scratch}/notes"
    for k in range(3):
        view = topics.merge_notes(spark, table, notes.where(F.pmod(F.col("offset"), F.lit(3)) == k))
    assert not diff(rows(view), rows(topics.topic_compacted_view(spark, sf001)))


def test_job_capture_upsert_in_increments(spark, sf001, scratch):
    caps, times = runs.captures(spark, sf001), runs.run_times(spark, sf001)
    table = f"{scratch}/captures"
    for k in range(2):
        inc = runs.job_capture_increment(caps.where(F.pmod(F.col("run_id"), F.lit(2)) == k), times)
        state = runs.merge_job_captures(spark, table, inc)
    assert not diff(rows(state), rows(runs.job_captures_upsert(spark, sf001)))


def test_bounded_dedupe_horizon_keeps_every_record_of_an_ordered_log(spark, sf001, scratch):
    src, table = f"{scratch}/log", f"{scratch}/table"
    recs = read_table(spark, sf001, "topic_records")
    recs.write.parquet(src)
    consume(spark, src, table, f"{scratch}/ck", dedupe_within="1 day")
    got = spark.read.parquet(table).select(*topics.topic_consume_resume(spark, sf001).columns)
    assert not diff(rows(got), rows(topics.topic_consume_resume(spark, sf001)))


def test_tick_stream_keeps_sums_and_not_ticks(spark, scratch):
    src, out, ck = f"{scratch}/ticks", f"{scratch}/pairs", f"{scratch}/ck"
    t = spark.range(6000).selectExpr("concat('s', id % 3) AS spout", "id div 3 AS seq", "20 AS operation", "1772438400000 + id AS timestamp",
                                     "timestamp_millis(1772438400000 + id) AS arrival")
    for k in (2, 3):  # the second increment repeats the first
        t.where(F.col("seq") < 500 * (k + 1)).write.parquet(f"{src}/increment-{k}")
        run_dual_time_join(spark, src, out, ck)
    sums = spark.read.option("recursiveFileLookup", "true").parquet(f"{ck}/sums")
    assert sums.agg(F.sum("total")).first()[0] == 6000 * 20 and sums.count() <= 6 * 2 * 2
    # the join's state has its own number of partitions, and the session keeps its own
    assert len(list(Path(f"{ck}/pairs/state/0").glob("[0-9]*"))) == JOIN_PARTITIONS != int(spark.conf.get("spark.sql.shuffle.partitions"))
