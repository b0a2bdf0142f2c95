"""Repair the structure of conversations with as few changes as possible.

A well-formed conversation is an optional system row, then user and assistant in turns, ending with the assistant. Each
row can be kept, given the role that is due, or deleted, and a row can be inserted anywhere. Rows read and
role last seen span a lattice, in which the cheapest repair is a shortest path. Two Dijkstra searches look for it, from the
start and from the ends. Once they have met they go on until no crossing can be as cheap, and of all
cheapest paths the one whose edits read first in ASCII order is taken.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from heapq import heappop, heappush
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SPACE = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""
REROLE, DELETE, INSERT, LEFT_TRUNCATED = 3, 4, 3, 3

#: What was seen last: nothing, the system row, a user row, an assistant row; and what is due after each.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role:string,text:string>>")

#: State before, edit, state after, cost.
Move = tuple[int, str, int, int]
INSERTS: list[Move] = [(s, "I", DUE[s], INSERT) for s in DUE]


@cache
def moves(initial: str, fault: str) -> list[Move]:
    """All edits that read a row whose role begins with ``initial``."""
    found = [(s, "D", s, DELETE) for s in DUE]
    if fault in (BLANK, DUPLICATE):
        return found
    more, role = LEFT_TRUNCATED if fault else 0, INITIALS.get(initial)
    found += [(s, "R", DUE[s], REROLE + more) for s in DUE]
    return found + [(s, "K", role, more) for s in DUE if role == DUE[s] or (s, role) == (NOTHING, SYSTEM)]


def cheapest_edits(rows: Sequence[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of rows given by initial and fault; the least edits in ASCII order among equals."""
    n = len(rows)

    def after(node: tuple[int, int]) -> Iterator[tuple[str, tuple[int, int], int]]:
        i, state = node
        for step, found in ((0, INSERTS), (1, moves(*rows[i]) if i < n else [])):
            yield from ((edit, (i + step, new), cost) for old, edit, new, cost in found if old == state)

    def before(node: tuple[int, int]) -> Iterator[tuple[str, tuple[int, int], int]]:
        i, state = node
        for step, found in ((0, INSERTS), (1, moves(*rows[i - 1]) if i else [])):
            yield from ((edit, (i - step, old), cost) for old, edit, new, cost in found if new == state)

    start, ends = (0, NOTHING), ((n, NOTHING), (n, ASSISTANT))
    reached = {start: 0}, dict.fromkeys(ends, 0)
    heaps = [(0, start)], [(0, end) for end in ends]
    settled: tuple[dict, dict] = ({}, {})
    best = 0 if start in ends else float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] <= heaps[0][0][0])
        cost, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost
        for _, other, more in (before if side else after)(node):
            if cost + more < reached[side].get(other, float("inf")):
                reached[side][other] = cost + more
                heappush(heaps[side], (cost + more, other))
                best = min(best, cost + more + reached[1 - side].get(other, float("inf")))

    # A cheapest path is settled from the start up to some edge, and from the ends beyond it.
    ahead, behind = settled
    crosses = lambda other, cost: cost + behind.get(other, float("inf")) == best
    leading = {node for node, cost in ahead.items() if any(crosses(other, cost + more) for _, other, more in after(node))}
    open_nodes = list(leading)
    while open_nodes:
        node = open_nodes.pop()
        for _, other, more in before(node):
            if other not in leading and ahead.get(other, float("inf")) + more == ahead[node]:
                leading.add(other)
                open_nodes.append(other)
    node, cost, edits = start, 0, []
    while cost < best or node not in ends:
        edit, node, more = min((edit, other, more) for edit, other, more in after(node)
                               if crosses(other, cost + more) or other in leading and ahead[other] == cost + more)
        cost += more
        edits.append(edit)
    return int(best), "".join(edits)


def faults(rows: Sequence[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, seen before, or without a full stop, exclamation or question mark at its end."""
    seen, found = set(), []
    for row in rows:
        text = row[1].rstrip(SPACE)
        found.append(BLANK if not text else DUPLICATE if row in seen else SOUND if text[-1] in ".!?" else TRUNCATED)
        seen.add(row)
    return found


def repaired(rows: Sequence[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """The rows after the edits."""
    left, state = iter(rows), NOTHING
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit != "D":
            state = INITIALS[role[0]] if edit == "K" else DUE[state]
            yield role if edit == "K" else ROLES[state], text


def repair(conv_id: int | None, turns: list[int | None], rows: list[tuple[str, str]]) -> tuple:
    """One row of ``RESULT``."""
    numbers = {t for t in turns if t is not None}
    found, initials = faults(rows), [role[:1] for role, _ in rows]
    cost, edits = cheapest_edits(list(zip(initials, found)))
    return (conv_id, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(found.count(x) for x in (BLANK, DUPLICATE, TRUNCATED)),
            sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)), cost, edits,
            [{"role": role, "text": text} for role, text in repaired(rows, edits)])


def repair_sorted(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose rows follow each other."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)

    def results() -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            _, turns, roles, texts = zip(*own)
            yield repair(conv_id, list(turns), list(zip(roles, texts)))

    found = results()
    while some := list(islice(found, 256)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Repair every conversation; ``rows`` has conv_id, turn, role and text.

    Per conversation: gaps in the numbering of turns; rows that are blank, duplicate or truncated, each counted by its first
    fault; neighbouring roles that may not follow each other (illegal); the cost of the repair; its edits (audit) as K for
    keep, R for a new role, D for delete and I for insert; and the rows after it (repaired).

    Rows stand by turn (null first), then by role and text. A null role or text counts as a space. Rows without a conv_id are one
    conversation. An empty table gives no rows. One task holds one conversation, since its repair is one value; others share nothing with it.
    """
    clean = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    schema = to_arrow_schema(T._parse_datatype_string(RESULT))
    return (clean.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(lambda batches: repair_sorted(batches, schema), RESULT))
