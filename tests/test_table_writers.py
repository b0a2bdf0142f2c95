"""Keyed merges and validated outputs: later rows win, and repeating a merge changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyframe.plans import movies, trips, videos
from tests.conftest import data_root
from tests.helpers import rows_of


def odd():
    return os.path.join(data_root(), "odd")


def split_halves(df):
    return df.where(F.xxhash64(*df.columns) % 2 == 0), df.where(F.xxhash64(*df.columns) % 2 != 0)


def test_catalog_merge(spark, tmp_dir):
    cat = spark.read.parquet(f"{odd()}/movies.parquet")
    first, second = split_halves(cat)
    path = f"{tmp_dir}/catalog"
    movies.merge_catalog(spark, path, first)
    merged = movies.merge_catalog(spark, path, second)
    again = movies.merge_catalog(spark, path, second)
    assert rows_of(merged) == rows_of(again)
    assert rows_of(merged) == rows_of(movies.clean_catalog(cat))


def test_catalog_keeps_the_greatest_title_and_all_genres(spark, tmp_dir):
    def delivery(*rows):
        return spark.createDataFrame(rows, "movie_id long, title string, genres string")
    path = f"{tmp_dir}/catalog"
    movies.merge_catalog(spark, path, delivery((1, "B (2000)", "Drama|War"), (2, "C (2001)", None)))
    merged = movies.merge_catalog(spark, path, delivery((1, "A (2000)", "Comedy"), (3, None, "")))
    assert sorted(map(tuple, merged.collect())) == [
        (1, "B (2000)", ["Comedy", "Drama", "War"]), (2, "C (2001)", []), (3, None, [])]


def test_current_ratings_merge_equals_one_pass(spark, tmp_dir):
    r = spark.read.parquet(f"{odd()}/ratings.parquet")
    first, second = split_halves(r)
    path = f"{tmp_dir}/current"
    movies.merge_current_ratings(spark, path, second)
    movies.merge_current_ratings(spark, path, first)
    merged = movies.merge_current_ratings(spark, path, first)
    want = rows_of(movies.current_ratings(r))
    assert rows_of(merged.select("user_id", "movie_id", "rating", "rated_at")) == want


def test_trip_and_video_merges_equal_one_pass(spark, tmp_dir):
    t = spark.read.parquet(f"{odd()}/trips.parquet")
    a, b = split_halves(t)
    trips.merge_current_reports(spark, f"{tmp_dir}/trips", b)
    got = trips.merge_current_reports(spark, f"{tmp_dir}/trips", a)
    assert rows_of(got) == rows_of(trips.current_reports(t))
    v = spark.read.parquet(f"{odd()}/videos.parquet")
    a, b = split_halves(v.drop("related"))
    a = v.join(a.select("video_id", "crawled_at"), ["video_id", "crawled_at"], "left_semi")
    b = v.join(b.select("video_id", "crawled_at"), ["video_id", "crawled_at"], "left_semi")
    videos.merge_latest_snapshots(spark, f"{tmp_dir}/videos", a)
    got = videos.merge_latest_snapshots(spark, f"{tmp_dir}/videos", b)
    videos.merge_latest_snapshots(spark, f"{tmp_dir}/videos", b)
    assert rows_of(got) == rows_of(videos.latest_snapshots(v))


def test_validated_ratings_split_every_row(spark, tmp_dir):
    r = spark.read.parquet(f"{odd()}/ratings.parquet")
    m = spark.read.parquet(f"{odd()}/movies.parquet")
    for _ in range(2):
        movies.write_validated_ratings(r, m, f"{tmp_dir}/ok", f"{tmp_dir}/bad")
    ok, bad = spark.read.parquet(f"{tmp_dir}/ok"), spark.read.parquet(f"{tmp_dir}/bad")
    assert ok.count() + bad.count() == r.count()
    assert {x.reason for x in bad.select("reason").distinct().collect()} <= {"null_rating", "out_of_range", "orphan_movie"}
