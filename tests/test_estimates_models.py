"""Estimates within their stated error bounds, and models beating their baselines."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.functions.text import weekday_label
from tallyframe.operators.graph import bfs_hops
from tallyframe.plans import estimates, models
from tallyframe.plans.catalog import current_ratings, film_genres, valid_ratings
from tallyframe.plans.trips import current_reports
from tallyframe.plans.videos import latest_snapshots
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_distinct_raters_within_five_percent(spark, table_set):
    d = os.path.join(data_root(), table_set)
    est = estimates.approx_distinct_raters_per_movie(spark, d)
    exact = spark.read.parquet(f"{d}/ratings.parquet").groupBy("movie_id").agg(F.countDistinct("user_id").alias("x"))
    rows = est.join(exact, "movie_id", "full").collect()
    assert all(r.est_raters is not None and r.x is not None for r in rows)
    assert all(abs(r.est_raters - r.x) <= 0.05 * r.x for r in rows)


def _quantile_ok(values, q, pq, slack):
    n = len(values)
    below = sum(1 for v in values if v <= pq)
    above = sum(1 for v in values if v >= pq)
    return pq in values and below >= (q - slack) * n and above >= (1 - q - slack) * n


def test_genre_quartiles_within_bounds(spark, sf001):
    got = {r.genre: r for r in estimates.approx_rating_quantiles_per_genre(spark, sf001).collect()}
    ratings = valid_ratings(spark.read.parquet(f"{sf001}/ratings.parquet"))
    rows = ratings.join(film_genres(spark.read.parquet(f"{sf001}/movies.parquet")), "movie_id").select("genre", "rating")
    per_genre = {}
    for r in rows.collect():
        per_genre.setdefault(r.genre, []).append(r.rating)
    assert set(got) == set(per_genre)
    for g, vals in per_genre.items():
        assert got[g].n_ratings == len(vals)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _quantile_ok(vals, q, getattr(got[g], name), 0.01)


def test_view_quantiles_within_bounds(spark, sf001):
    got = {r.category: r for r in estimates.approx_view_quantiles_per_category(spark, sf001).collect()}
    latest = latest_snapshots(spark.read.parquet(f"{sf001}/videos.parquet")).where(F.col("category").isNotNull())
    per_cat = {}
    for r in latest.select("category", "views").collect():
        per_cat.setdefault(r.category, []).append(r.views)
    assert set(got) == set(per_cat)
    for c, vals in per_cat.items():
        assert got[c].n_videos == len(vals)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _quantile_ok(vals, q, getattr(got[c], name), 0.005)


def test_heavy_hitters(spark, sf001):
    got = {r.movie_id: r.est_share for r in estimates.heavy_hitter_movies(spark, sf001).collect()}
    counts = valid_ratings(spark.read.parquet(f"{sf001}/ratings.parquet")).groupBy("movie_id").count().collect()
    total = sum(r["count"] for r in counts)
    for r in counts:
        share = r["count"] / total
        if share >= 0.01:
            assert r.movie_id in got
        if share < 0.009:
            assert r.movie_id not in got
        if r.movie_id in got:
            assert abs(got[r.movie_id] - share) <= 0.001


def test_stratified_sample(spark, sf001):
    a = estimates.stratified_rating_sample(spark, sf001)
    b = estimates.stratified_rating_sample(spark, sf001)
    assert sorted(a.collect()) == sorted(b.collect())
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    sizes = {r.rating: r["count"] for r in valid_ratings(ratings).groupBy("rating").count().collect()}
    kept = {r.rating: r["count"] for r in a.groupBy("rating").count().collect()}
    assert set(kept) <= set(range(1, 6))
    for star, n in sizes.items():
        assert abs(kept.get(star, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert a.join(ratings.distinct(), a.columns, "left_anti").count() == 0


def test_predictions_beat_film_means(spark, sf001):
    pred = models.rating_predictions_als(spark, sf001).cache()
    train = current_ratings(spark.read.parquet(f"{sf001}/ratings.parquet")).where(
        F.col("rated_at") < F.lit(models.TRAIN_CUTOFF))
    film_mean = train.groupBy("movie_id").agg(F.avg("rating").alias("fm"))
    row = pred.join(film_mean, "movie_id").agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("fm") - F.col("rating")) ** 2)).alias("base"), F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.isnan("prediction") | F.col("prediction").isNull(), 1)).alias("bad")).first()
    assert row.n > 0 and row.bad == 0
    assert row.model <= 0.97 * row.base


def test_forecast_beats_last_week(spark):
    d = os.path.join(data_root(), "sf0.1")
    trips = spark.read.parquet(f"{d}/trips.parquet")
    fc = models.forecast_trips(trips)
    train = current_reports(trips).where(F.col("trips").isNotNull() & (F.col("trip_date") < F.lit("2016-11-01")))
    last_week = train.where(F.col("trip_date") >= F.lit("2016-10-25")).select(
        "region", weekday_label("trip_date").alias("wd"), F.col("trips").alias("lw"))
    recent = Window.partitionBy("region").orderBy(F.col("trip_date").desc())
    last28 = train.withColumn("rn", F.row_number().over(recent)).where("rn <= 28").groupBy("region").agg(
        F.avg("trips").alias("m28"))
    both = (fc.withColumn("wd", weekday_label("trip_date")).join(last_week, ["region", "wd"], "left")
            .join(last28, "region", "left").withColumn("base", F.coalesce("lw", "m28")))
    row = both.agg(F.avg(F.abs(F.col("forecast") - F.col("trips"))).alias("model"),
                   F.avg(F.abs(F.col("base") - F.col("trips"))).alias("base"), F.count(F.lit(1)).alias("n")).first()
    assert row.n > 0 and row.model <= row.base


def test_recommendations_are_unrated_and_ranked(spark):
    d = os.path.join(data_root(), "odd")
    recs = models.movie_recommendations(spark, d, k=5).cache()
    ratings = spark.read.parquet(f"{d}/ratings.parquet")
    assert recs.join(ratings.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_semi").count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"), F.max("rank").alias("m")).collect()
    assert per_user and all(r.c == r.m <= 5 for r in per_user)


def test_taste_clusters_cover_raters(spark):
    d = os.path.join(data_root(), "odd")
    clusters = models.user_taste_clusters(spark, d)
    assert clusters.select("user_id").distinct().count() == clusters.count() > 0
    assert {r.cluster for r in clusters.collect()} <= set(range(6))


def test_taste_clusters_with_very_many_genres(spark):
    films = spark.range(1500).select(F.col("id").alias("movie_id"), F.concat(F.lit("g"), "id").alias("genres"))
    ratings = spark.range(3000).select((F.col("id") % 40).alias("user_id"), (F.col("id") % 1500).alias("movie_id"),
                                       (F.col("id") % 11 % 5 + 1).cast("int").alias("rating"))
    assert models.taste_clusters(films, ratings, k=2).count() == 40


def test_search_that_does_not_end_in_time_raises(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(6)], "src long, dst long")
    with pytest.raises(RuntimeError):
        bfs_hops(spark, edges, spark.range(1), max_iter=3)


def test_bias_model_on_the_tables_is_the_exact_minimizer(spark):
    import numpy as np
    d = os.path.join(data_root(), "odd")
    got = {(r.kind, r.id): (r.n, r.bias) for r in models.rating_bias_model(spark, d).collect()}
    cur = current_ratings(spark.read.parquet(f"{d}/ratings.parquet")).collect()
    users = sorted({r.user_id for r in cur})
    films = sorted({r.movie_id for r in cur})
    ui = {u: i for i, u in enumerate(users)}
    fi = {f: len(users) + i for i, f in enumerate(films)}
    a = np.eye(len(users) + len(films)) * 10.0
    b = np.zeros(len(users) + len(films))
    mu = sum(r.rating for r in cur) / len(cur)
    for r in cur:
        x, y = ui[r.user_id], fi[r.movie_id]
        a[x, x] += 1
        a[y, y] += 1
        a[x, y] += 1
        a[y, x] += 1
        b[x] += r.rating - mu
        b[y] += r.rating - mu
    exact = np.linalg.solve(a, b)
    assert len(got) == len(users) + len(films)
    for u in users:
        assert abs(got[("user", u)][1] - exact[ui[u]]) < 1e-4
    for f in films:
        assert abs(got[("movie", f)][1] - exact[fi[f]]) < 1e-4


def test_recommendations_are_the_best_of_all_unrated_films(spark):
    d = os.path.join(data_root(), "odd")
    far = 1 << 40  # ids beyond 32 bits
    films = spark.read.parquet(f"{d}/movies.parquet").withColumn("movie_id", F.col("movie_id") + far)
    ratings = (spark.read.parquet(f"{d}/ratings.parquet").withColumn("user_id", F.col("user_id") + far)
               .withColumn("movie_id", F.col("movie_id") + far))
    model, users, items, mu = models.fit_tastes(ratings)
    raters = {r.user: r for r in users.collect()}
    named = {r.item: r.movie_id for r in items.collect()}
    assert sorted(named) == list(range(len(named))) and min(named.values()) >= far
    user_factors = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    film_factors = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    seen = {(r.user_id, r.movie_id) for r in ratings.collect()}
    got = {}
    for r in models.best_unrated(model, users, items, mu, films, ratings, 10).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append(r.predicted_rating)
    for user, features in user_factors.items():
        rater = raters[user]
        scores = sorted((float(features @ f) for i, f in film_factors.items() if (rater.user_id, named[i]) not in seen), reverse=True)
        assert np.allclose(got.get(rater.user_id, []), np.array(scores[:10]) + mu + rater.b_u, atol=1e-4)


def test_recommendations_leave_out_films_that_cannot_score(spark, monkeypatch):
    d = os.path.join(data_root(), "odd")
    films, ratings = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("movies", "ratings"))
    fitted = models.fit_tastes(ratings)
    want = sorted(map(str, models.best_unrated(*fitted, films, ratings, 3).collect()))
    monkeypatch.setattr(models, "FILM_BLOCK", max(4, fitted[2].count() // 4))
    assert sorted(map(str, models.best_unrated(*fitted, films, ratings, 3).collect())) == want
    long, short = np.full((1, 2), 9, np.float32), np.full((5000, 2), 1, np.float32)
    factors = np.concatenate([long, short, np.full((1, 2), np.nan, np.float32)])  # the last one must never be met
    rater = pa.RecordBatch.from_pylist([{"features": [1.0, 1.0], "rated": [7], "scores": [], "films": []}], pa.schema(
        [("features", pa.list_(pa.float32())), ("rated", pa.list_(pa.int64())), ("scores", pa.list_(pa.float32())),
         ("films", pa.list_(pa.int64()))]))
    lengths = np.array([12.8] + [1.42] * 4095 + [0.5] * 906)
    best = models.score_block(rater, np.arange(5002), factors, lengths, 3).to_pylist()[0]
    assert best["films"] == [0, 1, 2] and best["scores"] == [18, 2, 2]


def test_sample_depends_on_the_rows_alone(spark, sf001):
    want = sorted(map(str, estimates.stratified_rating_sample(spark, sf001).collect()))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert sorted(map(str, estimates.stratified_rating_sample(spark, sf001).collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
