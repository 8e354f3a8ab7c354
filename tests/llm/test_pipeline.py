"""The whole pipeline on small, odd and empty tables."""

import random

import pytest

import corpus_pipeline


@pytest.fixture
def folder(spark, odd, scratch):
    def write(docs):
        docs.drop("shard").selectExpr("*", "length(text) AS n_chars").write.parquet(f"{scratch}/documents.parquet")
        labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic", "int(1) AS quality").where("doc_id < 1000")
        labels.write.parquet(f"{scratch}/labels.parquet")
        return scratch
    return write


def test_odd_and_empty_tables_go_through_all_stages(spark, odd, empty, folder):
    pieces = corpus_pipeline.run(spark, folder(odd)).collect()
    assert {p.doc_id for p in pieces} <= {None, *range(10)}
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources, corpus_pipeline.pack_sequences):
        assert stage(spark, empty.drop("shard"), "").count() == 0


def test_clean_documents_pass_and_copies_go(spark, folder):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(60)) for _ in range(40)]
    rows = [(1000 + k, text, "en", "a", 0) for k, text in enumerate(texts + texts[:10])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int")
    kept = corpus_pipeline.drop_near_copies(spark, docs, folder(docs))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(1000, 1040))
    mixed = corpus_pipeline.mix_sources(spark, kept, "")
    assert sorted(r.doc_id for r in mixed.collect()) == list(range(1000, 1040))
