"""The whole pipeline on a small folder: what each stage keeps, and the records at its end."""

import corpus_pipeline
from tagstream.llm.decontamination import contained_items
from tagstream.llm.near_duplicates import near_duplicates
from tagstream.llm.token_records import read_records
from tagstream.session import written


def test_stages_keep_what_they_should(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, items = docs.columns, spark.read.parquet(f"{sf001}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        before, docs = docs, written(stage(spark, docs, sf001), "test-stage")
        assert docs.columns == columns
        kept.append(docs)
    assert kept[0].count() == spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").count() == 1000
    groups = near_duplicates(kept[0]).select("component_id").distinct()
    assert {r.doc_id for r in kept[1].collect()} == {r.component_id for r in groups.collect()} and kept[1].count() == groups.count()
    found = {r.doc_id for r in contained_items(kept[1], items).collect()}
    assert found and {r.doc_id for r in kept[2].collect()} == {r.doc_id for r in kept[1].collect()} - found
    assert {tuple(r) for r in kept[3].collect()} <= {tuple(r) for r in kept[2].collect()}

    index = corpus_pipeline.tokenized(spark, kept[3], sf001)
    folder = index.first().folder
    order = [r.doc_id for r in read_records(index, folder).orderBy("start").collect()]
    stored = kept[3].select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index")
    assert order == [r.doc_id for r in stored.collect()]


def test_odd_rows_pass_through(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
