"""Physical plans: map-side aggregation, bounded top-k, pruned and filtered scans, no Python."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tallyframe.plans import estimates, landed, movies, trips, videos
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    movies.genre_counts, movies.top_rated_movies, movies.movie_rating_coverage, movies.current_user_ratings,
    movies.rating_quality_report, movies.movie_rating_stats, movies.genre_rating_means, movies.top_movies_per_genre,
    movies.movie_rating_median, movies.user_rating_sessions, movies.movie_rolling_mean_30d,
    movies.similar_movie_pairs, movies.genre_year_rollup, trips.region_weekday_totals, trips.trip_totals_cube,
    trips.region_rolling_7day_trips, videos.top_rated_categories, videos.category_stats,
    videos.related_category_affinity, estimates.approx_view_quantiles_per_category,
    landed.landed_file_summary, landed.trip_file_weekday_report,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sf():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_batch_jobs(spark, sf, job):
    text = plan_text(job(spark, sf))
    assert not any(node in text for node in PYTHON_NODES)


def test_aggregates_combine_before_the_shuffle(spark, sf):
    text = plan_text(movies.genre_counts(spark, sf))
    assert "partial_count" in text
    text = plan_text(trips.region_weekday_totals(spark, sf))
    assert "partial_sum" in text


def test_global_top_k_is_bounded_per_task(spark, sf):
    assert "TakeOrderedAndProject" in plan_text(movies.top_rated_movies(spark, sf))
    assert "TakeOrderedAndProject" in plan_text(videos.top_rated_categories(spark, sf))


def test_per_group_top_k_limits_before_the_shuffle(spark, sf):
    assert "WindowGroupLimit" in plan_text(movies.top_movies_per_genre(spark, sf))
    assert "WindowGroupLimit" in plan_text(videos.top_videos_per_category(spark, sf))


def test_scans_are_pruned_and_filtered(spark, sf):
    text = plan_text(movies.movie_rating_stats(spark, sf))
    assert "GreaterThanOrEqual(rating,1)" in text and "LessThanOrEqual(rating,5)" in text
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:int>" in text
    text = plan_text(movies.top_rated_movies(spark, sf))
    assert "ReadSchema: struct<movie_id:bigint,rating:int>" in text


def test_latest_rows_use_an_aggregate_not_a_window(spark, sf):
    for df in (movies.current_user_ratings(spark, sf), trips.current_trip_reports(spark, sf),
               videos.latest_video_snapshot(spark, sf)):
        text = plan_text(df)
        assert "Window" not in text and "partial_" in text
