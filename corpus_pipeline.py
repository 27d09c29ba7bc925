"""Preparing a training corpus: the text operators one after another.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and returns documents again; the last returns token ids.
``run`` writes each stage's result to the shared folder before the next reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import language_id, mixing, secrets, sentencepiece_codec, simhash
from marketlens.llm.common import read, stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the labelled languages or have no letter.
    Without labels no language can be learned, and every document stays."""
    models = language_id.fit(docs)
    if models is None:
        return docs
    return docs.where(~language_id.identify(models, F.col("text"))["rejected"])


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one(docs, shingle=3, radius=3)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    clean = secrets.redact(secrets.train(docs), F.col("text"), F.col("source"))
    docs = docs.withColumn("text", clean)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each text."""
    return sentencepiece_codec.encode_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [("language", known_languages), ("near duplicates", one_per_group), ("secrets", without_secrets),
          ("mix", mixed_sources), ("tokens", token_ids)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the prepared corpus."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
