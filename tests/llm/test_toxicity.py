"""The string kernel against plain loops, and held-out accuracy on sentences made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyframe.llm.toxicity import (BEGIN, DECAY, LETTERS, ORDER, RUNS, SPAN, STARTS, held_out_toxicity, keep_civil,
                                     letters_of, string_scores)
from tests.llm.helpers import documents


def test_scores_match_plain_loops():
    weights = np.random.default_rng(1).normal(size=RUNS).astype(np.float32)
    letters = letters_of(pa.array(["Banana-bread, x", "", "oranges", "a b c d e"]))
    got = string_scores(letters, weights, step=5)
    words = [[BEGIN, *(ord(c) - 97 for c in w)] for w in ("bananabread", "x", "oranges", "abcde")]
    want = []
    for word in words:
        runs = [0.0] * (len(word) + STARTS)
        for i in range(len(word)):
            for later in combinations(range(1, SPAN), ORDER - 1):
                if i + later[-1] < len(word):
                    code = sum(word[i + j] * LETTERS ** (ORDER - 1 - k) for k, j in enumerate((0, *later)))
                    runs[i] += weights[code] * DECAY ** (later[-1] - ORDER + 1)
        want += [sum(runs[i:i + STARTS]) for i in range(len(word))]
    assert np.allclose(got, want, atol=1e-4)


def test_insults_are_found_when_spelled_with_gaps(spark):
    rng = random.Random(4)
    clean = ["river", "stone", "walks", "under", "bright", "morning", "lights", "gentle", "music", "plays"]
    insults = ["blockhead", "numbskull", "dimwit"]  # mild invented examples
    def sentence(insult=None):
        words = [rng.choice(clean) + rng.choice(["", "s", "ing"]) for _ in range(30)]
        return " ".join(words[:9] + [insult] * bool(insult) + words[9:])
    texts = [sentence(insults[i % 3] if i % 4 == 0 else None) for i in range(400)]
    extra = [sentence("b l o c k h e a d"), sentence("num-bsk-ull"), sentence("dimxwit"), sentence(), None, "", "x" * 50_000]
    docs = documents(spark, texts + extra).selectExpr("*", "1 as score")
    labels = spark.createDataFrame([(i, None, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in held_out_toxicity(docs, labels).collect()}
    assert len(rows) == len(texts) + len(extra) and all(0 <= r.score <= 1 for r in rows.values())
    held = [r for r in rows.values() if r.held_out and r.doc_id < 400]
    assert len(held) > 50 and sum(r.predicted == (r.doc_id % 4 == 0) for r in held) / len(held) > 0.97
    assert [rows[400 + i].predicted for i in range(7)] == [1, 1, 1, 0, 0, 0, 0]
    civil = keep_civil(docs, labels)
    assert civil.columns == docs.columns and {401, 400}.isdisjoint(r.doc_id for r in civil.collect())
    assert keep_civil(docs, labels.limit(0)).count() == docs.count()
    assert held_out_toxicity(documents(spark, []), labels).count() == 0


def test_own_columns_stay_and_labels_may_be_required(spark):
    """The insults are made up for the test."""
    texts = [f"{'you are a grobnik ' if i % 2 else 'nice weather today '}number {i}" for i in range(40)]
    docs = documents(spark, [*texts, None, ""]).withColumn("toxicity_score", F.lit("own")).withColumn("score", F.lit(7))
    labels = spark.range(40).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 1, 1).otherwise(0).alias("toxic"))
    kept = keep_civil(docs, labels).collect()
    assert {r.doc_id for r in kept} == {*range(0, 40, 2), 40, 41}
    assert {(r.toxicity_score, r.score) for r in kept} == {("own", 7)}
