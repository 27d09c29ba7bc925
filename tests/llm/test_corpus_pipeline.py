"""The stages that prepare a corpus, one by one, on invented documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import prose


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(21)
    rows = [(i, prose(rng, "aa" if i % 2 else "bb", 60), "aa" if i % 2 else "bb", f"s{i % 2}", 0) for i in range(80)]
    rows += [(100, rows[7][1], "aa", "s0", 0), (101, "12 !?", "aa", "s0", 0), (102, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def kept(df):
    return {r["doc_id"] for r in df.collect()}


def test_texts_without_a_known_language_go(spark, docs):
    assert kept(corpus_pipeline.known_languages(spark, docs, "")) == set(range(80)) | {100}


def test_a_corpus_without_labels_stays_whole(spark, docs):
    plain = docs.withColumn("lang", F.lit(None).cast("string"))
    assert kept(corpus_pipeline.known_languages(spark, plain, "")) == kept(docs)


def test_one_document_of_each_group_stays(spark, docs):
    assert kept(corpus_pipeline.one_per_group(spark, docs, "")) == set(range(80)) | {101, 102}


def test_secrets_go_and_documents_stay(spark, docs):
    """The credential is made up for the test."""
    text = F.when(F.col("doc_id") % 8 == 0, F.concat("text", F.lit(" password=4f9a1c7e2b8d6035aa17"))).otherwise(F.col("text"))
    given = docs.withColumn("text", text)
    clean = {r["doc_id"]: r for r in corpus_pipeline.without_secrets(spark, given, "").collect()}
    assert kept(given) == set(clean)
    assert all(r["n_chars"] == len(r["text"]) and "4f9a1c" not in r["text"] for i, r in clean.items() if i != 102)
    assert clean[8]["text"].endswith("password=[secret]")
    assert "n_chars" not in corpus_pipeline.without_secrets(spark, given.drop("n_chars"), "").columns


def test_mixed_documents_keep_their_columns(spark, docs):
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.exceptAll(docs.union(docs).union(docs)).isEmpty()
