"""The corpus operators on the tables of a data folder, one job per operator.

Each job takes a session and the folder that holds ``documents``, ``labels`` and
``embeddings`` as Parquet tables, works on all their rows, and returns one row per document,
vector or packed piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm import (
    bpe,
    credentials,
    language,
    lm,
    packing,
    quality,
    repeats,
    shingle_join,
    syncmers,
    toxicity,
    vectors,
)


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text into token ids and decode them again, with digests of both."""
    return bpe.round_trip_digests(table(spark, data_dir, "documents"), tokenizer_file())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name every document's language with a model that a quarter of them is held out from."""
    return language.held_out_languages(table(spark, data_dir, "documents"))


def text_log_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every text in a language model that a seventh of them is held out from."""
    return lm.held_out_scores(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences of 2048."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The perplexity of every document under trusted text, and whether its language's limits keep it."""
    return quality.quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents, as components of links between their shingle sets."""
    return shingle_join.link_documents(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document with a model whose labels leave out a fifth of them."""
    return toxicity.held_out_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-equal vectors of the same label, as links and components."""
    return vectors.link_vectors(table(spark, data_dir, "embeddings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with digests of where they stand."""
    return credentials.secret_digests(table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return syncmers.edit_likeness(table(spark, data_dir, "documents"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that stand before in the corpus."""
    return repeats.repeat_digests(table(spark, data_dir, "documents"))
