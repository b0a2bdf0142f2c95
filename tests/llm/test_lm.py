"""The language model: exact base scores, probabilities that add up, and better predictions than word frequencies."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from tallyframe.llm import lm
from tests.llm.helpers import documents


def test_scores(spark, monkeypatch):
    rng = random.Random(1)
    words = {k: [f"{k}{rng.randint(0, 99)}{e}" for e in ("ing", "ed", "er", "en") for _ in range(40)] for k in "ab"}
    texts = [" ".join(rng.choices(words["ab"[i % 2]], k=rng.randint(5, 80))) for i in range(400)]
    texts += [None, "", "A1ing unseen unseen", "\t", texts[0], texts[0]]
    docs = documents(spark, texts).selectExpr("*", "1 as score", "2 as row").coalesce(1)
    monkeypatch.setattr(lm, "CARRIED", 300)  # some words have to be looked up by the join
    monkeypatch.setattr(lm, "BATCH", 64)  # few texts, so shorter steps
    rows = {r.doc_id: r for r in lm.held_out_scores(docs).collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for i, t in enumerate(texts)}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i in tokens.keys() - held for w in tokens[i])
    total = counts.total() + len(counts) + 1
    assert len(rows) == len(texts)
    for i, r in rows.items():
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i in held, len(tokens[i]), counts.total())
        assert r.n_known == sum(counts[w] > 0 for w in tokens[i])
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / total) for w in tokens[i]), rel_tol=1e-9)
    assert sum(rows[i].score for i in held if i < 400) > sum(rows[i].base_score for i in held if i < 400)


def test_chances_of_all_units_and_words_add_up_to_one(spark):
    docs = documents(spark, ["a b c d e f g", "a b unusual words here", "c d"])
    vocab = lm.vocabulary(lm.count_words(docs))
    model = lm.train(docs, vocab)
    at = np.full(lm.UNITS, lm.CONTEXT)
    chance = 10 ** np.concatenate([model.log_chances(np.append(np.arange(lm.CONTEXT), u), at[:1]) for u in range(lm.UNITS)])
    assert math.isclose(chance.sum(), 1, rel_tol=1e-5)


def test_without_documents_or_training_texts(spark):
    assert lm.held_out_scores(documents(spark, [])).count() == 0
    (row,) = lm.score_texts(documents(spark, ["a b"]), documents(spark, [])).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)


def test_every_token_is_learned_from(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(lm.LogBilinear, "step", lambda self, units, at, rng: seen.extend(at.tolist()))
    docs = documents(spark, ["a b c d e f g", None, "h", "i j " * 900])
    vocab = lm.vocabulary(lm.count_words(docs))
    batch = docs.select("text").toArrow().combine_chunks().to_batches()
    (learned,) = lm.learn_from(batch, vocab, 64)
    assert len(set(seen)) == len(seen) == 8 + 1 + 2 + 1801
    assert set(learned["tokens"].to_pylist()) == {len(seen)}
