"""Inputs that real exports bring sooner or later: broken payloads, very long fields, late rows, failed requests."""

import zlib
from datetime import datetime
from hashlib import sha256

from rivulet.functions.decode import with_json_fields, with_json_int
from rivulet.plans import topics
from rivulet.sources.access_log import parse_access_lines
from rivulet.sources.topics import consume, publish
from tests.compare import diff
from tests.test_streams import rows


def test_text_after_a_json_object_is_rejected(spark):
    # payloads corrupted on purpose
    bodies = ['{"number": 50}', '{"number": 50}}', '{"number": 50}{"number": 7}', '{"number": 50} junk}',
              '{"number": 50},{"number": 7}', '{"number": 50}],[{"number": 7}']
    df = spark.createDataFrame([(b,) for b in bodies], "v string")
    got = [r["o"]["number"] for r in with_json_int(df, "v", "number", "o").collect()]
    assert got == [50, None, None, None, None, None]
    fields = [r["o"]["number"] for r in with_json_fields(df, "v", "o", numbers=("number",)).collect()]
    assert fields == [50.0, None, None, None, None, None]


def test_long_quoted_fields_parse(spark):
    agent = "x" * 60_000
    line = f'198.51.100.7 - - [01/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 12 "-" "{agent}"'
    row = parse_access_lines(spark.createDataFrame([(line,)], "line string")).first()["request"]
    assert row["parsed"] and row["user_agent"] == agent


def test_publishing_twice_keeps_every_record_and_places_keys(spark, scratch):
    topic = f"{scratch}/topic"
    for turn in range(2):
        publish(spark.createDataFrame([(k, f"{k}-{turn}-{i}") for k in ("a", "b", None) for i in range(20)],
                                      "key string, value string"), topic, "out")
    consume(spark, topic, f"{scratch}/table", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/table").collect()
    assert len(got) == 120 and len({r["offset"] for r in got}) == 120
    assert all(r["partition"] == zlib.crc32(r["key"].encode()) % 3 for r in got if r["key"])
    assert {r["partition"] for r in got if not r["key"]} == {0, 1, 2}


def test_a_longer_log_takes_more_tasks_to_find_retries(spark, scratch, monkeypatch):
    long = b"x" * 3000
    sent = [(b"k", long), (b"k", long + b"y"), (b"k", None), (None, b"v"), (b"k", b""), (b"k", sha256(long).hexdigest().encode())]
    made_up = [("t", 0, i, *sent[i % 6], datetime(2026, 3, 2, 8, i // 12)) for i in range(600)]
    log = spark.createDataFrame(made_up + made_up[:50], "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    log.write.parquet(f"{scratch}/topic_records.parquet")
    monkeypatch.setattr(topics, "RECORDS_PER_TASK", 50)
    assert topics.spread_retries(topics.records(spark, scratch)).rdd.getNumPartitions() == 13
    got = topics.topic_producer_retries(spark, scratch).collect()
    assert sorted(r["first_offset"] for r in got) == [i for i in range(600) if i % 12 < 6]
    assert {r["copies"] for r in got} == {2}
