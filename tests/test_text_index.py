"""The full-text index: additions in any portions, repeated deliveries, and words in many spellings."""

from rivulet.plans.words import SEARCHES, sentence_search
from rivulet.sources.tables import read_table
from rivulet.sources.text_index import TextIndex
from rivulet.streaming.ingest import index_sentences


def test_sentences_added_over_several_runs(spark, sf001, scratch):
    rows = read_table(spark, sf001, "sentences")
    index = TextIndex(spark, f"{scratch}/index", buckets=4)
    for part in (2, 0, 1):
        # every portion also repeats some sentences of the others
        rows.where(f"sentence_id % 3 = {part} OR sentence_id % 10 = 0").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        index_sentences(spark, f"{scratch}/in", index, f"{scratch}/checkpoint", rows.schema)
    got = [(r["search"], r["rank"], r["id"], round(r["score"], 9)) for r in index.search(SEARCHES).collect()]
    want = [(r["search"], r["rank"], r["sentence_id"], round(r["score"], 9)) for r in sentence_search(spark, sf001).collect()]
    assert want and sorted(got) == sorted(want)


def test_spelling_ties_and_repeated_versions(spark, scratch):
    docs = spark.createDataFrame([(1, "CAFÉ, café!"), (2, "cafe"), (3, "«café» 42"), (4, "42: Café"), (5, None), (6, " ?! "), (7, "")], "id long, text string")
    index = TextIndex(spark, scratch)
    index.add(docs, 0)
    index.add(docs, 0)  # the same portion again, as after a failure
    index.add(docs.where("id > 7"), 1)
    found = {}
    for r in index.search(["café", "café", "(Café)", "none", "?"]).orderBy("search", "rank").collect():
        found.setdefault(r["search"], []).append(r["id"])
    assert found == {"café": [1, 3, 4], "(Café)": [1, 3, 4]}
