"""The stages of the corpus pipeline on the smallest table set."""

from __future__ import annotations

import os

import pyarrow as pa

import corpus_pipeline
from tallyframe.llm.jobs import table
from tests.llm.helpers import documents


def test_every_stage_keeps_the_columns_and_most_documents(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = docs = table(spark, folder, "documents")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.count()
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == first.columns
            assert before * 0.7 < docs.count() <= before
            kept = docs.select("doc_id").distinct().count()
    assert docs.select("doc_id").distinct().count() == kept


def test_few_rows_go_to_python_at_once(spark, tmp_path, monkeypatch):
    def sizes(spark, docs, folder):
        return docs.mapInArrow(lambda batches: (pa.record_batch({"n": [len(b)]}) for b in batches), "n long")

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    documents(spark, ["a text"] * 3000).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    found = [r.n for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(found) == 3000 and max(found) <= 1000
    assert spark.conf.get(setting) == before
