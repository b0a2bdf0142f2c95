"""The shingle join against all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from tallyframe.llm import shingle_join
from tallyframe.llm.shingle_join import keep_one_of_each, link_documents
from tests.llm.helpers import documents


def brute_force(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if a and sets[j] and 100 * shared >= 75 * (len(a) + len(sets[j]) - shared):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def collection(rng):
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=70)  # quoted by many texts that are otherwise different
    base = rng.choices(words, k=90)
    texts = []
    for i in range(160):
        own = rng.choices(words, k=rng.randint(3, 60))
        texts.append(own + passage if i % 2 else own)
    for i in range(130):  # near copies, some of them only linked through others
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(copy[rng.randint(0, 8):])
    for text in list(texts[:40]):
        edited = list(text)
        edited[rng.randrange(len(edited))] = "edited"
        texts.append(edited)
    texts = [" ".join(t) for t in texts]
    return texts + [None, "", " \n", "one", "One", "one two three four", "ONE  two\tthree four", texts[0], texts[200]]


@pytest.mark.parametrize("frequent", [2, 20, 64])
def test_components_match_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(shingle_join, "FREQUENT", frequent)
    monkeypatch.setattr(shingle_join, "BLOCK", 16)
    texts = collection(random.Random(frequent))
    docs = documents(spark, texts).selectExpr("*", "1 as digest", "2 as hub").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(docs).collect()}
    want = brute_force(texts)
    assert {i: (got[i], want[i]) for i in want if got[i] != want[i]} == {}
    if frequent == 20:
        kept = keep_one_of_each(docs.union(docs))
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in want.items() if i == c)


def test_versions_that_share_only_frequent_shingles_are_linked(spark, monkeypatch):
    """Notices of 7 and 8 words are similar, even where the one of 6 words, similar to neither, brings them together."""
    monkeypatch.setattr(shingle_join, "FREQUENT", 1)
    rng = random.Random(3)
    notices = [[f"n{rng.randrange(10**6)}" for _ in range(8)] for _ in range(150)]
    texts = [" ".join(notice[:k]) for notice in notices for k in (6, 7, 8)]
    want = brute_force(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(documents(spark, texts)).collect()}
    assert {i: (got[i], want[i]) for i in want if got[i] != want[i]} == {}


def test_no_documents_give_no_rows(spark):
    assert link_documents(documents(spark, [])).count() == 0


def test_rows_without_an_id_stay(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", "g h i"]).union(
        documents(spark, ["a b c d e f", None]).selectExpr("null", "text", "lang", "source", "n_chars"))
    kept = [(r.doc_id, r.text) for r in keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(0, "a b c d e f"), (2, "g h i"), (None, "a b c d e f"), (None, None)], key=str)
