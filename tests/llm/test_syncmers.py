"""Syncmer fingerprints against a plain Python version of their edits, and their basic promises."""

from __future__ import annotations

import hashlib
import random

from tallyframe.llm.syncmers import edit_likeness
from tests.llm.helpers import documents


def test_edits_and_likeness(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeéß", k=rng.randint(1, 9)))
    texts = [" ".join(word() for _ in range(rng.randint(30, 200))) for _ in range(60)]
    texts += [None, "", " ", "one", "a b c d e", texts[3], texts[3], "x" * 3000]
    docs = documents(spark, texts, first=-20).selectExpr("*", "1 as anchors", "2 as range")
    rows = sorted(edit_likeness(docs).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == list(range(-20, len(texts) - 20))
    texts = [t or "" for t in texts]
    prints = {}
    for i, r in enumerate(rows):
        text, after = texts[i], texts[(i + 1) % len(texts)]
        cut = len(text) // 4
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if i < 59:
            assert r.near_edited > 0.3 > r.near_next
    assert rows[65].near_next == 1  # two equal texts in a row


def test_one_document_follows_itself_and_no_documents_give_no_rows(spark):
    (row,) = edit_likeness(documents(spark, ["a b c d e f g h"])).collect()
    assert row.near_next == 1
    assert edit_likeness(documents(spark, [])).count() == 0


def test_short_texts_and_texts_without_spaces_have_anchors(spark):
    rng = random.Random(8)
    short = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(40)]
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(400))
    texts = [t for text in short for t in (text, text)] + [chinese, "end"]
    rows = sorted(edit_likeness(documents(spark, texts)).collect(), key=lambda r: r.doc_id)
    assert all(r.fingerprint for r in rows)
    assert all(r.near_next == 1 for r in rows[:80:2])
    assert rows[80].near_edited > 0.5 > rows[80].near_next


def test_a_passage_counts_only_near_its_place(spark):
    rng = random.Random(9)
    first, second = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(300)) for _ in range(2))
    rows = sorted(edit_likeness(documents(spark, [f"{first} {second}", f"{second} {first}", f"new {second} {first}"])).collect())
    assert rows[0].near_next < 0.1 and rows[1].near_next > 0.95
