"""The word and character models against plain counting, and the verdicts on prose and junk made up for the test."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np

from tallyframe.llm.quality import CLASSES, ORDER, count_ngrams, keep_good, kneser_ney, quality_scores, with_perplexity
from tests.llm.helpers import documents


def prose(rng, n=60):
    return " ".join(rng.choice(["the", "river", "runs", "past", "an", "old", "mill", "and", "turns"]) for _ in range(n)) + "."


def symbols(text):
    def kind(b):
        c = chr(b)
        return (ord(c) - 97 if "a" <= c <= "z" else 26 if c in " \t\n\v\f\r" else 27 if "A" <= c <= "Z"
                else 28 if "0" <= c <= "9" else 29 if c in ".," else 31 if b > 127 else 30)
    return [26] * (ORDER - 1) + [kind(b) for b in text.encode()]


def off(counts):
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and more."""
    n = [max(1, sum(c == k for c in counts)) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [0] + [min(k, max(0.1 * k, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3)]


def word_chance(texts, units):
    """Probability of a word's unit after another's, from plain counts over some texts."""
    pairs = Counter()
    for text in texts:
        row = ["<start>"] + [w if w in units else "<rare>" for w in text.split()]
        pairs.update(zip(row, row[1:]))
    before = Counter(b for _, b in pairs)
    d2, d1 = off(pairs.values()), off(before.values())
    left = sum(d1[min(3, c)] for c in before.values()) / len(pairs) if pairs else 1

    def chance(a, b):
        alone = (before[b] - d1[min(3, before[b])]) / max(1, len(pairs)) + left / (len(units) + 1)
        after = [n for (x, _), n in pairs.items() if x == a]
        if not after:
            return alone
        return (pairs[a, b] - d2[min(3, pairs[a, b])] + sum(d2[min(3, n)] for n in after) * alone) / sum(after)

    return chance


def test_counts_and_perplexity_match_plain_loops(spark):
    texts = ["Ab c", "", None, "x", "é!", "the the 12. ok", "\tq", "the mill the mill the ok", "ok the mill", "the old mill", "  "]
    docs = documents(spark, texts)
    counts = np.zeros(CLASSES ** ORDER, int)
    for text in texts:
        s = symbols(text or "")
        for i in range(ORDER - 1, len(s)):
            counts[sum(s[i - k] * CLASSES ** k for k in range(ORDER))] += 1
    assert (count_ngrams(docs) == counts).all()
    chances = kneser_ney(counts)
    assert np.allclose(chances.reshape(-1, CLASSES).sum(1), 1) and (chances > 0).all()
    units = {w for w, n in Counter(w for t in texts for w in (t or "").split()).items() if n > 1}
    half = lambda text: zlib.crc32(text.encode()) % 2
    models = [word_chance([t for t in texts if t and half(t) != h], units) for h in (0, 1)]
    got = {r.doc_id: r for r in with_perplexity(docs, docs, ["doc_id"]).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        if not (text or "").split():
            assert got[i].perplexity is None and got[i].spelling is None
            continue
        s, size = symbols(text), len(text.encode())
        spelled = [-math.log2(chances[sum(s[j - k] * CLASSES ** k for k in range(ORDER))]) for j in range(ORDER - 1, len(s))]
        assert math.isclose(got[i].spelling, 2 ** (sum(spelled) / size), rel_tol=1e-4)
        bits, last, at = 0, "<start>", 0
        for word in text.split():
            unit = word if word in units else "<rare>"
            bits -= math.log2(models[half(text)](last, unit))
            start = len(text[:text.index(word, at)].encode())
            if unit == "<rare>":
                bits += sum(spelled[start:start + len(word.encode()) + 1])
            last, at = unit, text.index(word, at) + len(word)
        assert math.isclose(got[i].perplexity, 2 ** (bits / size), rel_tol=1e-4)


def test_words_in_random_order_go(spark):
    rng = random.Random(5)
    order = ["the", "river", "runs", "past", "an", "old", "mill", "and", "turns", "its", "wheel", "by", "day"]

    def walk():  # made-up prose in which each word is followed by one of the next two
        at, words = rng.randrange(len(order)), []
        for _ in range(80):
            words.append(order[at % len(order)])
            at += rng.choice([1, 1, 1, 2])
        return words

    texts = [" ".join(walk()) for _ in range(300)] + [" ".join(rng.sample(w := walk(), len(w))) for _ in range(20)]
    labels = spark.range(0, 200).selectExpr("id as doc_id", "1 as quality", "0 as toxic")
    kept = {r.doc_id for r in quality_scores(documents(spark, texts), labels).collect() if r.kept}
    assert len(kept & set(range(300))) >= 285 and not kept & set(range(300, 320))


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(3)
    texts = [prose(rng) for _ in range(300)] + ["RUN!! NOW!! " * 20, "a$$$ b### c&&& " * 20, None, ""]
    docs = documents(spark, texts).selectExpr("*", "'x' as language", "1D as perplexity", "2 as least", "3 as most", "4 as own")
    labels = spark.range(0, 200).selectExpr("id as doc_id", "1 as quality", "0 as toxic")
    kept = {r.doc_id for r in quality_scores(docs, labels).collect() if r.kept}
    assert len(kept & set(range(300))) >= 290 and not kept & {300, 301} and {302, 303} <= kept
    stay = keep_good(docs, labels)
    assert stay.columns == docs.columns
    assert sorted(stay.collect()) == sorted(r for r in docs.collect() if r.doc_id in kept)
    assert keep_good(docs, labels.limit(0)).count() == len(texts)
    assert quality_scores(documents(spark, []), labels).count() == 0
