"""The vector join against all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np

from tallyframe.llm.vectors import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, least):
    sound = {i: (np.array(v, np.float64), k) for i, v, k in rows
             if v and k is not None and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: set() for i, *_ in rows}
    for i, (v, k) in sound.items():
        for j, (w, m) in sound.items():
            if i != j and k == m and len(v) == len(w):
                v32, w32 = np.float32(v).astype(float), np.float32(w).astype(float)
                if v32 @ w32 / np.sqrt((v32 @ v32) * (w32 @ w32)) >= least:
                    links[i].add(j)
    root = {i: i for i in links}
    changed = True
    while changed:
        changed = False
        for i, others in links.items():
            least_id = min([root[i], *(root[j] for j in others)])
            changed |= least_id != root[i]
            root[i] = least_id
    return {i: (len(links[i]), root[i], root[i] == i) for i in links}


def test_links_and_components_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows, bases = [], rng.normal(size=(12, 16))
    for i in range(700):  # clusters wide enough for chains of links
        rows.append((i, (bases[i % 12] + rng.normal(size=16) * 0.1).tolist(), i % 3))
    rows += [(1000 + i, bases[0].tolist(), 0) for i in range(40)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0],
           [2.0, 4.0]]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(3000, bases[0].tolist(), None)]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n_links", "'x' as size")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(vectors).collect()}
    want = brute_force(rows, 0.98)
    assert len(got) == len(rows)
    assert {i: (got[i], want[i]) for i in want if got[i] != want[i]} == {}
    assert want[2006][0] == 1 and want[1000][0] >= 39


def test_no_vectors_give_no_rows(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
