"""The whole corpus pipeline over the smallest tables, in one go and after a stop."""

import shutil

import corpus_pipeline


def test_pipeline_keeps_documents_whole_and_resumes(spark, sf001, scratch):
    folder = f"{scratch}/corpus"
    whole = corpus_pipeline.run(spark, sf001, folder)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert whole.columns == [*docs.columns, "copy"]
    rows = sorted(map(tuple, whole.select("doc_id", "copy", "text").collect()))
    assert rows and len({r[:2] for r in rows}) == len(rows)
    before = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/personal_data").collect()}
    assert all(before[i] == text for i, _, text in rows)
    counts = [spark.read.parquet(f"{folder}/{name}").count() for name, _ in corpus_pipeline.STAGES[:-1]]
    assert docs.count() > counts[0] > counts[1] > counts[2] == counts[3]
    shutil.rmtree(f"{folder}/personal_data")  # as if the run had stopped before it
    again = corpus_pipeline.run(spark, sf001, folder)
    assert sorted(map(tuple, again.select("doc_id", "copy", "text").collect())) == rows
