"""The corpus pipeline, stage by stage, on odd rows and on a whole table."""

import pytest

import corpus_pipeline
from votegrid.llm import exact_dedup, simhash

stages = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def odd_rows(odd_documents):
    """Odd documents with extra columns named like those that the operators add."""
    return odd_documents.withColumnRenamed("size", "n_chars").selectExpr(
        "*", "1 AS content", "'x' AS parts", "2 AS _key", "true AS kept")


def test_stages_keep_all_columns_of_odd_rows(spark, odd_rows):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for docs in (odd_rows, odd_rows.limit(0)):
            kept = stage(spark, docs, "")
            assert kept.columns == docs.columns, name
            assert kept.count() <= 2 * docs.count()
    assert stages["packing"](spark, odd_rows, "").where("doc_id = 8").count() > 0


def test_other_texts_of_a_key_stay(spark):
    """Documents made up for the test: keys that repeat, or are missing."""
    docs = spark.createDataFrame([(1, "one two three four"), (1, "quite another text here"), (2, "ONE two three four"),
                                  (None, "one TWO three four"), (None, "a text without a key")], "doc_id long, text string")
    left = {(r.doc_id, r.text) for r in exact_dedup.without_duplicates(docs).collect()}
    others = {(1, "quite another text here"), (None, "a text without a key")}
    assert left == {(2, "ONE two three four"), *others}
    left = {(r.doc_id, r.text) for r in simhash.one_of_each(docs, 3, 2).collect()}
    assert left == {(1, "one two three four"), *others}


def test_pipeline_packs_what_its_stages_keep(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct()
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
