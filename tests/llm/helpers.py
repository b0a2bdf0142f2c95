"""Small tables for the corpus operators' tests."""

from __future__ import annotations

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=0):
    """A documents table with one row per text, numbered from ``first``."""
    rows = [(first + i, t, None, "made", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)
