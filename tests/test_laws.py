"""Invariants that hold whatever the data: totals add up, top-k nests, shares sum to one."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.text import tokenize
from tallyframe.plans import landed, movies, trips, videos
from tallyframe.plans.catalog import current_ratings
from tests.conftest import data_root


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "odd")


def test_genre_counts_sum_to_token_count(spark, d):
    m = spark.read.parquet(f"{d}/movies.parquet")
    tokens = m.select(F.sum(F.size(tokenize(F.col("genres"), "|")))).first()[0]
    assert movies.genre_counts(spark, d).agg(F.sum("n")).first()[0] == tokens


def test_weekday_totals_sum_to_dated_input(spark, d):
    t = spark.read.parquet(f"{d}/trips.parquet").where(F.col("trip_date").isNotNull())
    assert (trips.region_weekday_totals(spark, d).agg(F.sum("trips")).first()[0]
            == t.agg(F.sum(F.col("trips").cast("bigint"))).first()[0])


def test_top_k_nests(spark, d):
    m, r = spark.read.parquet(f"{d}/movies.parquet"), spark.read.parquet(f"{d}/ratings.parquet")
    five = {tuple(x) for x in movies.top_rated(m, r, 5).collect()}
    six = {tuple(x) for x in movies.top_rated(m, r, 6).collect()}
    assert len(five) == 5 and five < six


def test_weekday_shares_sum_to_one(spark, d):
    for row in trips.region_weekday_share(spark, d).groupBy("region").agg(F.sum("share").alias("s")).collect():
        assert row.s is None or abs(row.s - 1) < 1e-9


def test_validation_split_covers_every_row(spark, d):
    r = spark.read.parquet(f"{d}/ratings.parquet")
    checked = movies.validate_ratings(r, spark.read.parquet(f"{d}/movies.parquet"))
    assert checked.count() == r.count()


def test_no_later_valid_rating_than_the_current_one(spark, d):
    r = spark.read.parquet(f"{d}/ratings.parquet").where(F.col("rating").between(1, 5))
    cur = current_ratings(r).select("user_id", "movie_id", F.col("rated_at").alias("cur_at"))
    assert r.join(cur, ["user_id", "movie_id"]).where(F.col("rated_at") > F.col("cur_at")).count() == 0


def test_landed_statuses_add_up(spark, d):
    for row in landed.landed_file_summary(spark, d).collect():
        assert row.blank + row.ok + row.malformed == row.lines


def test_pagerank_sums_to_one_and_is_positive(spark, d):
    ranks = videos.related_video_pagerank(spark, d)
    row = ranks.agg(F.sum("rank").alias("s"), F.min("rank").alias("m")).first()
    assert abs(row.s - 1) < 1e-6 and row.m > 0


def test_results_do_not_depend_on_partitioning(spark, d, tmp_dir):
    r = spark.read.parquet(f"{d}/ratings.parquet")
    r.repartition(7, "user_id").write.parquet(f"{tmp_dir}/ratings.parquet")
    spark.read.parquet(f"{d}/movies.parquet").write.parquet(f"{tmp_dir}/movies.parquet")
    a = sorted(movies.user_rating_sessions(spark, d).collect())
    b = sorted(movies.user_rating_sessions(spark, tmp_dir).collect())
    assert a == b
    assert sorted(movies.movie_rating_median(spark, d).collect()) == sorted(movies.movie_rating_median(spark, tmp_dir).collect())
