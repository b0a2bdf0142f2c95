"""Repeated passages against a plain search for every window."""

from __future__ import annotations

import hashlib
import random

from tallyframe.llm import repeats
from tests.llm.helpers import documents


def plain(rows):
    """Bytes kept and number of stretches removed, by remembering every window in order."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\x01" * 100
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result[doc_id] = (len(data), sum(gone), len([x for x in bytes(gone).split(b"\x00") if x]), hashlib.sha256(kept).hexdigest())
    return result


def found(spark, texts):
    return {r.doc_id: tuple(r)[1:] for r in repeats.repeat_digests(documents(spark, texts).repartition(5)).collect()}


def test_equals_a_plain_search(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé ", k=rng.randint(2, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = [prose(n) for n in (15, 22, 30, 60)]
    texts = [prose(5).join(rng.choices(shared, k=rng.randint(1, 3))) + prose(rng.randint(0, 60)) for _ in range(60)]
    texts += [texts[3], texts[7][:150], texts[8][40:] + "x", "ab" * 400, "ab" * 90, "z" * 300, None, "", "short", "z" * 100]
    long = prose(300_000)  # longer than one step of a task
    texts += [long, long[1_000_000:1_000_500] + "end"]
    assert found(spark, texts) == plain(enumerate(texts))


def test_only_the_edge_of_a_common_passage_differs(spark):
    passage = "".join(random.Random(1).choices("abcdefgh ", k=130))
    texts = [f"{i:07d}" * 20 + passage[i % 40:] + f"{-i:07d}" * 20 for i in range(400)]
    assert found(spark, texts) == plain(enumerate(texts))


def test_rows_without_id_and_repeated_rows(spark):
    text = "".join(random.Random(2).choices("abcdefgh ", k=250))
    rows = [(None, text, "own"), (4, text, "own"), (4, text, "own"), (5, text[:200] + "?" * 120, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    result = sorted((r.doc_id or -1, r.n_bytes, r.n_removed, r.n_spans) for r in repeats.repeat_digests(docs).collect())
    assert result == [(-1, 250, 0, 0), (4, 250, 250, 1), (4, 250, 250, 1), (5, 320, 319, 2)]


def test_empty_table(spark):
    assert found(spark, []) == {}
