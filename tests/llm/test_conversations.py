"""Repairs against a plain search over whole edit strings. All chat turns here are made up for the test."""

from __future__ import annotations

import random
import re
from heapq import heappop, heappush

from tallyframe.llm.conversations import cheapest_edits, faults, repair_conversations


def plain_edits(rows):
    """The least (cost, edits) of all edits that give legal roles, in order of cost and edits."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, roles = heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if (i, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, roles[-1:]))
        for new in "ua":
            heappush(heap, (cost + 3, edits + "I", i, roles + new))
        if i < len(rows):
            initial, fault = rows[i]
            heappush(heap, (cost + 4, edits + "D", i + 1, roles))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heappush(heap, (cost + more, edits + "K", i + 1, roles + (initial or "-")))
                for new in "ua":
                    heappush(heap, (cost + 3 + more, edits + "R", i + 1, roles + new))


def test_edits_equal_a_plain_search():
    rng = random.Random(4)
    for _ in range(3000):
        rows = [(rng.choice(["s", "u", "u", "a", "a", "", " "]), rng.choice(["", "", "blank", "duplicate", "truncated"]))
                for _ in range(rng.randrange(9))]
        assert cheapest_edits(rows) == plain_edits(rows), rows


def test_long_conversation():
    rows = [("ua"[i % 2], "") for i in range(50_000)]
    assert cheapest_edits(rows) == (0, "K" * 50_000)
    assert cheapest_edits(rows[1:]) == (3, "I" + "K" * 49_999)


def test_first_fault_counts():
    rows = [("user", " \t"), ("user", " \t"), ("user", "Hi"), ("user", "Hi"), ("assistant", "Hi"), ("user", "Done.\n"), ("user", "\xa0")]
    assert faults(rows) == ["blank", "blank", "truncated", "duplicate", "truncated", "", "truncated"]


def test_repairs_on_spark(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Why?", "x"), (1, 4, "assistant", "So.", "x"),
        (2, 3, "assistant", "Late.", "x"), (2, None, "user", "First!", "x"), (2, 3, "assistant", "Late.", "x"),
        (3, None, None, None, "x"),
        (None, 1, "user", "No id?", None),
    ]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(4)
    found = {r.conv_id: r for r in repair_conversations(talks).collect()}
    assert tuple(found[1])[1:8] == (2, 0, 0, 0, 0, 0, "KKK")
    assert tuple(found[2])[1:8] == (0, 0, 1, 0, 1, 4, "KKD")
    assert [tuple(x) for x in found[2].repaired] == [("user", "First!"), ("assistant", "Late.")]
    assert tuple(found[3])[1:8] == (0, 1, 0, 0, 0, 4, "D") and found[3].repaired == []
    assert [tuple(x) for x in found[None].repaired] == [("user", "No id?"), ("assistant", "")]
    assert repair_conversations(talks.limit(0)).count() == 0
