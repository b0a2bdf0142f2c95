"""The conditional random field against listing all label paths, and on texts made up for the test."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa

from tallyframe.llm.language import LanguageField, features_of, fit, held_out_languages

WORDS = {"aa": ["kalo", "kamu", "kaleri", "tokal"], "bb": ["wenst", "prenst", "unst", "grenz"]}


def test_forward_backward_matches_all_paths():
    field, rng = LanguageField(["a", "b", "c"]), np.random.default_rng(1)
    field.word[:], field.triple[:] = rng.normal(size=field.word.shape), rng.normal(size=field.triple.shape) * 0.1
    field.change[:] = rng.normal(size=(3, 3))
    f = features_of(pa.array(["one two three four", "", "five"]))
    chance, changes = field.probabilities(f)
    score, weight, want, moves = field.word_scores(f), {}, np.zeros((4, 3)), np.zeros((3, 3))
    for path in product(range(3), repeat=4):
        weight[path] = np.exp(sum(score[i, k] for i, k in enumerate(path))
                              + sum(field.change[a, b] for a, b in zip(path, path[1:])))
    for path, w in weight.items():
        for i, k in enumerate(path):
            want[i, k] += w / sum(weight.values())
        for a, b in zip(path, path[1:]):
            moves[a, b] += w / sum(weight.values())
    assert np.allclose(chance[:4], want, atol=1e-4) and np.allclose(changes, moves, atol=1e-4)


def test_features_depend_on_the_text_alone():
    texts = ["hello world", "a", "", " bc  d ", "é", "  ", "xyz"]
    together = features_of(pa.array(texts))
    for i, text in enumerate(texts):
        alone, own = features_of(pa.array([text])), np.flatnonzero(together.text == i)
        assert (together.words[own] == alone.words).all()
        if len(own):
            begin = together.begin[own[0]]
            assert (together.triples[begin:begin + len(alone.triples)] == alone.triples).all()


def test_switched_text_is_labelled_word_by_word():
    rng = random.Random(2)
    languages = [rng.choice(["aa", "bb"]) for _ in range(200)]
    field = fit(pa.array([" ".join(rng.choices(WORDS[x], k=20)) for x in languages]), languages)
    chance, _ = field.probabilities(features_of(pa.array(["kalo kamu kaleri tokal wenst prenst unst grenz"])))
    assert chance.argmax(1).tolist() == [0] * 4 + [1] * 4


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(WORDS["aa" if i % 3 else "bb"], k=rng.randint(1, 300))), "aa" if i % 3 else "bb")
            for i in range(300)]
    rows += [(300, None, "aa"), (301, "", "aa"), (302, "12 !? \n", "aa"), (303, "KALO kamu", None), (304, "漢字", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as score")
    got = {r.doc_id: r for r in held_out_languages(docs).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:300])
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (300, 301, 302, 303)] == ["und", "und", "und", "aa"]
    assert got[304].lang_pred in ("aa", "bb")
    unlabelled = held_out_languages(docs.selectExpr("doc_id", "text", "string(null) as lang"))
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}
    assert held_out_languages(docs.limit(0)).count() == 0
