"""Turn a table of raw documents into packed training sequences.

Five stages follow each other. Each takes the documents that the one before has kept, as a
table, and all but the last return documents with the same columns:

1. toxicity: documents with insults go;
2. quality: documents that don't read like trusted text of their language go;
3. near-duplicates: of each group of similar documents, the one with the least id stays;
4. secrets: credentials in the texts are replaced by a mark;
5. packing: the tokens of all documents are laid out in sequences of 2048.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm.credentials import redact_secrets
from tallyframe.llm.jobs import table, tokenizer_file
from tallyframe.llm.packing import pack_documents
from tallyframe.llm.quality import keep_good
from tallyframe.llm.shingle_join import keep_one_of_each
from tallyframe.llm.toxicity import keep_civil
from tallyframe.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    return keep_civil(docs, table(spark, sf_dir, "labels"))


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity under trusted text is usual for their language."""
    return keep_good(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is linked by a shingle similarity of 0.75 or more."""
    return keep_one_of_each(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack),
]

#: Texts are long, so fewer rows than Spark's default go to Python at once; each core holds one such batch, and its copy.
BATCH_ROWS = 1000


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send at most ``BATCH_ROWS`` rows to Python at once, then go back to the session's own setting."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is written before the next one reads it."""
    folder = scratch_path(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    with small_batches(spark):
        for i, (name, stage) in enumerate(STAGES):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}-{name}")
            docs = spark.read.parquet(f"{folder}/{i}-{name}")
    return docs
