"""The four reports from delimited text to text, line for line, and the edge-case rules."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.ranking import top_k
from tallyframe.operators.relational import join_labels
from tallyframe.plans import text_reports
from tallyframe.plans.trips import weekday_totals
from tallyframe.sources.text import route_by_filename, scan_lines, scan_movies, scan_ratings, scan_scores, scan_trips

# Made-up catalog, ratings, trip and video lines for the tests.
MOVIES = """1::Paper Harbor (1995)::Animation|Comedy
2::Long Winter, The (1996)::Drama
3::Orbit: Second Dawn (1999)::Action|Drama|Sci-Fi
4::Nobody Watched (2000)::Comedy||Comedy
5::Twin (2001)::Drama
6::Twin (2001)::extra::Action
7::No Genre (2002)::
"""
RATINGS = """10::1::5::1000
11::1::4::1001
12::1::4::1002
10::2::5::1003
10::3::3::1004
11::3::4::1005
10::5::4::1006
11::6::4::1007
10::7::3::1008
12::7::4::1009
10::99::5::1010
"""
TRIPS = """B1,1/1/2015,10,100
B1,01/08/2015,20,250
B1,1/2/2015,5,40
B1,1/4/2015,7,60
B2,1/1/2015,3,9
B2,1/5/2015,0,0
"""
VIDEOS = """v1|u1|1|Music|60|100|4.5
v2|u2|2|Music|70|200|3.5|extra
v3|u3|3|News & Politics|80|300|4.75
v4|u4|4|Comedy|90|400|5
v5|u5|5|Comedy|30|500|0
v6|||Sports|||4.0
"""


def put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def lines_at(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


def test_genre_report_golden(spark, tmp_dir):
    src = put(f"{tmp_dir}/in", "movies.dat", MOVIES)
    text_reports.genre_report(spark, src, f"{tmp_dir}/out")
    assert lines_at(f"{tmp_dir}/out") == ["Action\t2", "Animation\t1", "Comedy\t3", "Drama\t3", "Sci-Fi\t1"]


def test_weekday_report_golden_and_rerun(spark, tmp_dir):
    src = put(f"{tmp_dir}/in", "trips.csv", TRIPS)
    expected = ["B1,FRI\t40,5", "B1,SUN\t60,7", "B1,THR\t350,30", "B2,MON\t0,0", "B2,THR\t9,3"]
    text_reports.weekday_report(spark, src, f"{tmp_dir}/out")
    assert lines_at(f"{tmp_dir}/out") == expected
    text_reports.weekday_report(spark, src, f"{tmp_dir}/out")
    assert lines_at(f"{tmp_dir}/out") == expected


def test_top_movies_report_golden(spark, tmp_dir):
    put(f"{tmp_dir}/in", "movies.dat", MOVIES)
    put(f"{tmp_dir}/in", "ratings.dat", RATINGS)
    text_reports.top_movies_report(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", 4)
    assert lines_at(f"{tmp_dir}/out") == [
        "No Genre (2002)\t3.5", "Twin (2001)\t4.0", "Paper Harbor (1995)\t4.333333333333333",
        "Long Winter, The (1996)\t5.0"]


def test_top_movies_keeps_titles_whole_and_all_rows_when_k_is_large(spark, tmp_dir):
    put(f"{tmp_dir}/in", "movies.dat", MOVIES)
    put(f"{tmp_dir}/in", "ratings.dat", RATINGS)
    result = text_reports.top_movies_report(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", 100)
    titles = [r.title for r in result.collect()]
    assert len(titles) == 5 and "Orbit: Second Dawn (1999)" in titles


def test_top_categories_report_golden(spark, tmp_dir):
    src = put(f"{tmp_dir}/in", "videos.txt", VIDEOS)
    text_reports.top_categories_report(spark, src, f"{tmp_dir}/out", 2)
    assert lines_at(f"{tmp_dir}/out") == ["Music\t4.0", "News & Politics\t4.75"]


def test_results_do_not_depend_on_partitioning(spark, tmp_dir):
    from tallyframe.plans.movies import top_rated
    from tallyframe.plans.videos import top_categories
    from tallyframe.sources.text import scan_movie_folder, scan_videos
    put(f"{tmp_dir}/in", "movies.dat", MOVIES)
    put(f"{tmp_dir}/in", "ratings.dat", RATINGS)
    m, r = scan_movie_folder(spark, f"{tmp_dir}/in")
    assert top_rated(m, r, 4).collect() == top_rated(m.repartition(7), r.repartition(7), 4).collect()
    v = scan_videos(spark, put(f"{tmp_dir}/v", "videos.txt", VIDEOS))
    assert top_categories(v, 2).collect() == top_categories(v.repartition(7), 2).collect()


def test_stored_scores_with_and_without_separator(spark, tmp_dir):
    src = put(f"{tmp_dir}/in", "part-r-00000", "A: B::\t4.5\nA: B\t4.5\n")
    assert [tuple(r) for r in scan_scores(spark, src).collect()] == [("A: B", 4.5), ("A: B", 4.5)]


def test_full_outer_label_join(spark, tmp_dir):
    m = scan_movies(spark, put(f"{tmp_dir}/in", "movies.dat", MOVIES))
    r = scan_ratings(spark, put(f"{tmp_dir}/r", "ratings.dat", RATINGS))
    means = r.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))
    joined = {row.movie_id: row for row in join_labels(means, m, "movie_id", "title").collect()}
    assert len(joined) == 8
    assert joined["4"].avg_rating is None and joined["99"].title is None


def test_duplicate_label_rows_never_multiply(spark):
    facts = spark.createDataFrame([("1", 3.0)], "movie_id string, avg_rating double")
    labels = spark.createDataFrame([("1", "A"), ("1", "B")], "movie_id string, title string")
    rows = join_labels(facts, labels, "movie_id", "title", "inner").collect()
    assert [(r.title, r.avg_rating) for r in rows] == [("B", 3.0)]


def test_top_k_drops_nan_and_null(spark):
    df = spark.createDataFrame([("a", float("nan")), ("b", None), ("c", 1.0)], "label string, score double")
    assert [tuple(r) for r in top_k(df, "label", "score", 3).collect()] == [("c", 1.0)]


@pytest.mark.parametrize("k", [0, -1])
def test_k_below_one_is_rejected(spark, k):
    df = spark.createDataFrame([("a", 1.0)], "label string, score double")
    with pytest.raises(ValueError):
        top_k(df, "label", "score", k)


def test_sums_do_not_wrap_at_32_bits(spark):
    import datetime as dt
    df = spark.createDataFrame([("B1", dt.date(2015, 1, 1), 1, 2147483647)] * 2,
                               "region string, trip_date date, vehicles int, trips int")
    assert weekday_totals(df).first().trips == 4294967294


def test_other_date_layouts_and_bad_dates(spark, tmp_dir):
    good = put(f"{tmp_dir}/g", "trips.csv", "B1,2015/01/02,1,1\nB1,2 Jan 2015,1,1\nB1,1/2/2015 10:30,1,1\n")
    assert {r.weekday for r in weekday_totals(scan_trips(spark, good)).collect()} == {"FRI"}
    for i, bad in enumerate(["2/30/2015", "1/1/15", "2015-01-01"]):
        path = put(f"{tmp_dir}/b{i}", "trips.csv", f"B1,{bad},1,1\n")
        with pytest.raises(Exception):
            scan_trips(spark, path).collect()


def test_routing_by_base_name(spark, tmp_dir):
    put(f"{tmp_dir}/in", "old_ratings.dat.1", "1::2::3::4\n")
    put(f"{tmp_dir}/in", "users.dat", "5::Title::Drama\n")
    rating_lines, movie_lines = route_by_filename(scan_lines(spark, f"{tmp_dir}/in"), "ratings.dat")
    assert [os.path.basename(r.file_name) for r in rating_lines.collect()] == ["old_ratings.dat.1"]
    assert [os.path.basename(r.file_name) for r in movie_lines.collect()] == ["users.dat"]


def test_movie_line_without_title_fails(spark, tmp_dir):
    with pytest.raises(Exception):
        scan_movies(spark, put(f"{tmp_dir}/in", "movies.dat", "8\n")).collect()


def test_empty_lines_skipped_and_padded_numbers_accepted(spark, tmp_dir):
    path = put(f"{tmp_dir}/in", "ratings.dat", "\n10::1:: 4::1000\n")
    assert [tuple(r)[:3] for r in scan_ratings(spark, path).collect()] == [("10", "1", 4)]


@pytest.mark.parametrize("name, text", [
    ("ratings.dat", "10::1::3.5::1000\n"),
    ("trips.csv", "B1,1/1/2015,10\n"),
    ("trips.csv", "region,date,vehicles,trips\n"),
])
def test_malformed_lines_raise(spark, tmp_dir, name, text):
    path = put(f"{tmp_dir}/in", name, text)
    scan = scan_ratings if name == "ratings.dat" else scan_trips
    with pytest.raises(Exception):
        scan(spark, path).collect()


def test_output_may_not_overlap_input(spark, tmp_dir):
    src = put(f"{tmp_dir}/in", "trips.csv", TRIPS)
    with pytest.raises(ValueError):
        text_reports.weekday_report(spark, src, f"{tmp_dir}/in")
    assert os.path.exists(src)


def test_output_may_lie_beside_the_input(spark, tmp_dir):
    src = put(tmp_dir, "trips.csv", TRIPS)
    text_reports.weekday_report(spark, src, f"{tmp_dir}/out/weekdays")
    assert os.path.exists(src) and os.path.exists(f"{tmp_dir}/out/weekdays/_SUCCESS")


def test_command_line_writes_the_report(spark, tmp_dir):
    from tallyframe import cli
    src = put(f"{tmp_dir}/in", "videos.txt", VIDEOS)
    assert cli.main(["top-categories", src, f"{tmp_dir}/out", "2"]) == 0
    assert lines_at(f"{tmp_dir}/out") == ["Music\t4.0", "News & Politics\t4.75"]
