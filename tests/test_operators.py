"""Operators checked against brute-force Python on small made-up inputs."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.operators.dedup import latest_per_key
from tallyframe.operators.graph import bfs_hops, connected_components, pagerank
from tallyframe.operators.materialize import StepTables
from tallyframe.operators.ranking import sort_by_key, top_k_ascending
from tallyframe.operators.sessions import sessionize
from tallyframe.plans.models import fit_biases


def random_graph(seed=3, n=40, m=90):
    rnd = random.Random(seed)
    nodes = [f"v{i:02d}" for i in range(n)]
    edges = {(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(m)}
    return nodes, sorted((a, b) for a, b in edges if a != b)


def test_pagerank_matches_dense_solution(spark):
    nodes, edges = random_graph()
    got = {r.id: r.rank for r in pagerank(
        spark, spark.createDataFrame([(x,) for x in nodes], "id string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    idx = {v: i for i, v in enumerate(nodes)}
    n, d = len(nodes), 0.85
    out = collections.Counter(a for a, _ in edges)
    m = np.zeros((n, n))
    for a, b in edges:
        m[idx[b], idx[a]] += 1.0 / out[a]
    for v in nodes:
        if out[v] == 0:
            m[:, idx[v]] += 1.0 / n
    exact = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    for v in nodes:
        assert math.isclose(got[v], exact[idx[v]], rel_tol=1e-4)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)


def test_step_inputs_dealt_by_key_stay_where_they_are(spark):
    steps = StepTables(spark, "dealt")
    links = steps.deal(spark.range(1000).selectExpr("id % 50 as src", "id as dst"), "src")
    ranks = spark.range(50).selectExpr("id as src", "1D as rank")
    joined = links.join(ranks.hint("shuffle_hash"), "src")
    assert joined.count() == 1000
    plan = joined._jdf.queryExecution().executedPlan().toString()
    join = plan.index("ShuffledHashJoin")
    assert "Exchange" not in plan[join:plan.index("InMemoryTableScan", join)] and "Broadcast" not in plan
    assert steps.finish(joined.select("dst")).count() == 1000 and not links.is_cached


def test_components_and_hops_match_python(spark):
    nodes, edges = random_graph(seed=5, n=50, m=45)
    ndf = spark.createDataFrame([(x,) for x in nodes], "id string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    want = {v: min(members) for members in groups.values() for v in members}
    got = {r.id: r.component for r in connected_components(spark, ndf, edf).collect()}
    assert got == want

    seed = nodes[0]
    adj = collections.defaultdict(list)
    for a, b in edges:
        adj[a].append(b)
    dist, frontier = {seed: 0}, [seed]
    while frontier:
        nxt = []
        for u in frontier:
            for w in adj[u]:
                if w not in dist:
                    dist[w] = dist[u] + 1
                    nxt.append(w)
        frontier = nxt
    got = {r.id: r.hops for r in bfs_hops(spark, edf, spark.createDataFrame([(seed,)], "id string")).collect()}
    assert got == dist


def test_bias_model_is_the_exact_minimizer(spark):
    rnd = random.Random(7)
    rows = {(u, i): rnd.randint(1, 5) for u in range(30) for i in range(20) if rnd.random() < 0.4}
    rows[(99, 0)] = 5
    df = spark.createDataFrame([(u, i, r) for (u, i), r in rows.items()], "user_id long, movie_id long, rating int")
    mu, users, films = fit_biases(df)
    us = sorted({u for u, _ in rows})
    its = sorted({i for _, i in rows})
    ui, ii = {u: k for k, u in enumerate(us)}, {i: len(us) + k for k, i in enumerate(its)}
    a = np.eye(len(us) + len(its)) * 10.0
    b = np.zeros(len(us) + len(its))
    m = np.mean(list(rows.values()))
    for (u, i), r in rows.items():
        x, y = ui[u], ii[i]
        a[x, x] += 1
        a[y, y] += 1
        a[x, y] += 1
        a[y, x] += 1
        b[x] += r - m
        b[y] += r - m
    exact = np.linalg.solve(a, b)
    assert math.isclose(mu, m)
    for r in users.collect():
        assert abs(r.b_u - exact[ui[r.user_id]]) < 1e-5
    for r in films.collect():
        assert abs(r.b_i - exact[ii[r.movie_id]]) < 1e-5



def test_sessions_match_python_with_a_hot_key(spark):
    rnd = random.Random(2)
    t0 = dt.datetime(2016, 1, 1)
    rows = []
    for u in range(4):
        t = t0
        for _ in range(300 if u == 0 else 30):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 90, 600]))
            rows.append((u, t, rnd.randint(1, 9)))
    df = spark.createDataFrame(rows, "user_id long, ts timestamp, movie_id long")
    got = sorted((r.user_id, r.session_start, r.session_end, r.n) for r in sessionize(
        df, "user_id", "ts", 1800, measures={"n": F.count(F.lit(1))}, bucket_seconds=3600).collect())
    want = []
    for u in range(4):
        ts = sorted(t for uu, t, _ in rows if uu == u)
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > 1800:
                want.append((u, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((u, start, prev, n))
    assert got == sorted(want)


def test_sessions_shuffle_the_rows_once_before_they_are_summed_up(spark, tmp_path):
    spark.range(100).selectExpr("id % 5 as user_id", "timestamp_seconds(id * id) as ts", "id as item").write.parquet(f"{tmp_path}/t")
    rows = spark.read.parquet(f"{tmp_path}/t")
    out = sessionize(rows, "user_id", "ts", 1800, measures={"n": F.count(F.lit(1))}, distinct_rows=True)
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan


@pytest.mark.parametrize("bucket_seconds", [1200, 7200, 86400])
def test_sessions_do_not_depend_on_where_buckets_end(spark, bucket_seconds):
    rnd = random.Random(4)
    midnight = dt.datetime(2016, 1, 2)
    ends = [(1, midnight - dt.timedelta(minutes=m), 1) for m in (0, 30, 60)]  # each just within the gap
    ends += [(2, midnight + dt.timedelta(microseconds=x), 1) for x in (0, -1_800_000_001)]  # just beyond it
    ends += [(3, midnight + dt.timedelta(minutes=20 * i), i % 7) for i in range(200)]  # goes on for days
    t = midnight
    for _ in range(200):
        t += dt.timedelta(minutes=rnd.choice([0, 1, 30, 31, 300]))
        ends.append((4, t, rnd.choice([None, 1, 2])))
    rows = ends + ends[::3] + [(None, midnight, 1), (5, None, 1)]
    df = spark.createDataFrame(rows, "user_id long, ts timestamp, movie_id long").repartition(5)
    got = sorted(tuple(r) for r in sessionize(
        df, "user_id", "ts", 1800, bucket_seconds=bucket_seconds, distinct_rows=True,
        measures={"n": F.count(F.lit(1)), "films": F.countDistinct("movie_id")}).collect())
    want = []
    for u in range(1, 5):
        run = []
        for row in [*sorted({r for r in ends if r[0] == u}, key=lambda r: r[1]), None]:
            if run and (row is None or row[1] - run[-1][1] > dt.timedelta(minutes=30)):
                want.append((u, run[0][1], run[-1][1], len(run), len({r[2] for r in run} - {None})))
                run = []
            run.append(row)
    assert got == want


def test_sessions_inside_a_bucket_are_summed_up_without_another_shuffle(spark):
    rows = spark.range(100).selectExpr("id % 5 as user_id", "timestamp_seconds(id * id) as ts", "id as item")
    out = sessionize(rows, "user_id", "ts", 1800, measures={"n": F.countDistinct("item")}, distinct_rows=True)
    plan = out._jdf.queryExecution().executedPlan().toString()
    counts = plan.index("count(distinct item")
    assert "Window" in plan[counts:plan.index("Exchange", counts)]


def test_sessions_shuffle_rows_as_they_are(spark):
    rows = spark.range(100).selectExpr("id % 5 as user_id", "timestamp_seconds(id * id) as ts", "id as item")
    out = sessionize(rows, "user_id", "ts", 1800, distinct_rows=True)
    assert out.columns == ["user_id", "session_start", "session_end"]
    plan = out._jdf.queryExecution().executedPlan()
    first = plan.toString().split("Exchange")[1]  # up to the next shuffle
    assert "REPARTITION_BY_COL" in first and "_b#" not in first


def test_steps_do_not_pile_up_behind_each_other(spark):
    steps = StepTables(spark, "test-steps")
    state = spark.range(3)
    for _ in range(3):
        state, _ = steps.step(state.selectExpr("id + 1 as id"))
        assert "InMemoryRelation" not in state._jdf.queryExecution().withCachedData().toString()
    assert sorted(r.id for r in state.collect()) == [3, 4, 5]


def test_latest_per_key_breaks_ties_by_order_columns(spark):
    df = spark.createDataFrame([("B1", 1, 5, None), ("B1", 1, 5, 7), ("B1", 1, 4, 9), ("B2", 2, None, 1)],
                               "region string, t int, trips int, vehicles int")
    got = {r.region: tuple(r) for r in latest_per_key(df, ["region"], ["t", "trips", "vehicles"]).collect()}
    assert got == {"B1": ("B1", 1, 5, 7), "B2": ("B2", 2, None, 1)}


def test_rows_come_in_the_stated_order(spark):
    rows = [("b", 2.0), ("a", 2.0), ("c", 9.0), ("d", 1.0), ("e", 5.0), ("f", float("nan")), ("g", None)]
    df = spark.createDataFrame(rows, "label string, score double").repartition(4)
    assert [tuple(r) for r in top_k_ascending(df, "label", "score", 4).collect()] == [
        ("a", 2.0), ("b", 2.0), ("e", 5.0), ("c", 9.0)]
    keys = [("B1", "TUE"), ("B1", "FRI"), ("B", "WED"), ("B10", "MON"), ("a", "MON"), (None, "SUN")]
    ordered = sort_by_key(spark.createDataFrame(keys, "region string, day string").repartition(4), ["region", "day"])
    assert [tuple(r) for r in ordered.collect()] == sorted(keys, key=lambda r: f"{r[0] or ''},{r[1]}")


def test_unsettled_offsets_are_an_error(spark):
    rows = [(u, i, (u * i) % 5 + 1) for u in range(6) for i in range(7) if (u + i) % 3]
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_biases(spark.createDataFrame(rows, "user_id long, movie_id long, rating int"), max_iter=1)
