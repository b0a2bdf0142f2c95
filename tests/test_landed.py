"""Landed-line loads, reports, validation and per-file summary on small hand-built files.

The file contents are made up for the test; they include the defects the
loaders must set aside (short rows, bad numbers, bad dates, headers,
carriage returns, blank lines).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import landed
from tallyframe.sources.landed import classify_lines, load_kind
from tallyframe.sources.records import rating_record

LINES = [
    ("landing/b1/films/movies.dat", 1, "1::Paper Harbor (1995)::Animation|Comedy"),
    ("landing/b1/films/movies.dat", 2, "6::Twin (2001)::extra::Action\r"),
    ("landing/b1/films/movies.dat", 3, "7::No Genre (2002)::"),
    ("landing/b1/films/movies.dat", 4, "8"),
    ("landing/b1/films/movies.dat", 5, ""),
    ("landing/b1/films/movies.dat", 6, "01::Zero Padded::Drama||drama| Drama"),
    ("landing/b1/films/ratings.dat", 1, "10::1::5::1000"),
    ("landing/b1/films/ratings.dat", 2, "11::1:: 4 ::x"),
    ("landing/b1/films/ratings.dat", 3, "12::1::3.5::1002"),
    ("landing/b1/films/ratings.dat", 4, "12::6"),
    ("landing/b1/films/old_ratings.dat.1", 1, "13::6::4::1003\r"),
    ("landing/b1/rides/trips.csv", 1, "region,date,vehicles,trips"),
    ("landing/b1/rides/trips.csv", 2, "B1,1/1/2015,10,100"),
    ("landing/b1/rides/trips.csv", 3, "B1,2/30/2015,10,100"),
    ("landing/b1/rides/trips.csv", 4, "B1,7 Mar 2016, 3 ,4"),
    ("landing/b1/rides/trips.csv", 5, "B1,1/2/2015,10"),
    ("landing/b1/rides/trips.csv", 6, "b1 ,1/8/2015 14:05,1,2147483647"),
    ("landing/b1/clips/videos.txt", 1, "v1|u1|1|Music|60|100|4.5|3|1|r1||r2"),
    ("landing/b1/clips/videos.txt", 2, "v2|u2|2|Music|70|200| n/a |3|1"),
    ("landing/b1/clips/videos.txt", 3, "v3|u3|3||80|300|0"),
    ("landing/b1/clips/videos.txt", 4, "v4|u4|4|Comedy|90"),
    ("landing/b2/results/part-r-00000", 1, "A: B::\t4.5"),
    ("landing/b2/results/part-r-00000", 2, "A: B\t4.5"),
    ("landing/b2/results/part-r-00000", 3, "C, D\tNaN"),
    ("landing/b2/results/part-r-00000", 4, "no tab here 3.0"),
    ("landing/b2/results/part-r-00000", 5, "E\t x"),
    ("landing/b2/notes/readme.txt", 1, "anything"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_movie_lines(spark, lines):
    typed, bad = load_kind(lines, "movies")
    got = {r.line_no: (r.movie_id, r.title, r.genres) for r in typed.collect()}
    assert got == {1: ("1", "Paper Harbor (1995)", ["Animation", "Comedy"]),
                   2: ("6", "Twin (2001)", ["Action"]),
                   3: ("7", "No Genre (2002)", []),
                   6: ("01", "Zero Padded", ["Drama", "drama", " Drama"])}
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(4, "too_few_fields")]


def test_rating_lines(spark, lines):
    typed, bad = load_kind(lines, "ratings")
    got = {(r.file_name.rsplit("/", 1)[1], r.line_no): (r.user_id, r.movie_id, r.rating, r.rated_at) for r in typed.collect()}
    assert got == {("ratings.dat", 1): ("10", "1", 5, dt.datetime(1970, 1, 1, 0, 16, 40)),
                   ("ratings.dat", 2): ("11", "1", 4, None),
                   ("old_ratings.dat.1", 1): ("13", "6", 4, dt.datetime(1970, 1, 1, 0, 16, 43))}
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [(3, "bad_rating"), (4, "too_few_fields")]


def test_a_time_beyond_all_timestamps_is_null(spark):
    line = spark.createDataFrame([("1::1::4::99999999999999999",)], "line string")
    assert [tuple(r) for r in line.select(rating_record(F.col("line"))["rated_at"]).collect()] == [(None,)]


def test_trip_lines(spark, lines):
    typed, bad = load_kind(lines, "trips")
    got = {r.line_no: (r.region, r.trip_date, r.vehicles, r.trips) for r in typed.collect()}
    assert got == {2: ("B1", dt.date(2015, 1, 1), 10, 100), 4: ("B1", dt.date(2016, 3, 7), 3, 4),
                   6: ("b1 ", dt.date(2015, 1, 8), 1, 2147483647)}
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [
        (1, "bad_date"), (3, "bad_date"), (5, "too_few_fields")]


def test_video_lines(spark, lines):
    typed, bad = load_kind(lines, "videos")
    got = {r.line_no: (r.video_id, r.category, r.rating, r.related) for r in typed.collect()}
    assert got == {1: ("v1", "Music", 4.5, ["r1", "r2"]), 3: ("v3", "", 0.0, [])}
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [(2, "bad_rating"), (4, "too_few_fields")]


def test_score_lines(spark, lines):
    typed, bad = load_kind(lines, "scores")
    got = sorted((r.line_no, r.label, r.score) for r in typed.collect())
    assert got[:2] == [(1, "A: B", 4.5), (2, "A: B", 4.5)]
    assert got[2][1] == "C, D"
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [(4, "no_tab"), (5, "bad_score")]


def test_reports(spark, lines):
    genres = {r.genre: r.n for r in landed.genre_report(lines).collect()}
    assert genres == {"Animation": 1, "Comedy": 1, "Action": 1, "Drama": 1, "drama": 1, " Drama": 1}
    weekday = {(r.region, r.weekday): (r.trips, r.vehicles) for r in landed.trip_report(lines).collect()}
    assert weekday == {("B1", "THR"): (100, 10), ("B1", "MON"): (4, 3), ("b1 ", "THR"): (2147483647, 1)}
    films = [tuple(r) for r in landed.film_file_top_movies(lines, 10).collect()]
    assert films == [("Twin (2001)", 4.0), ("Paper Harbor (1995)", 4.5)]
    cats = [tuple(r) for r in landed.video_file_top_categories(lines, 10).collect()]
    assert cats == [("", 0.0), ("Music", 4.5)]
    scores = [tuple(r) for r in landed.stored_score_top_k(lines, 10).collect()]
    assert scores == [("A: B", 4.5)]


def test_validation_and_summary(spark, lines):
    status = {(r.file_name.split("/", 2)[2], r.line_no): (r.kind, r.status) for r in landed.line_status(lines).collect()}
    assert status[("films/movies.dat", 5)] == ("movies", "blank")
    assert status[("films/movies.dat", 4)] == ("movies", "malformed")
    assert status[("films/old_ratings.dat.1", 1)] == ("ratings", "ok")
    assert status[("rides/trips.csv", 1)] == ("trips", "malformed")
    assert status[("notes/readme.txt", 1)] == ("other", "ok")
    assert len(status) == len(LINES)
    summary = {r.file_name.split("/", 2)[2]: r for r in landed.file_summary(lines).collect()}
    m = summary["films/movies.dat"]
    assert (m.kind, m.lines, m.blank, m.ok, m.malformed, m.crlf) == ("movies", 6, 1, 4, 1, False)
    assert summary["films/old_ratings.dat.1"].crlf is True
    for r in summary.values():
        assert r.blank + r.ok + r.malformed == r.lines


def test_ok_lines_are_exactly_the_lines_the_loads_use(spark, lines):
    ok = classify_lines(lines).where("status = 'ok' AND kind <> 'other'")
    used = None
    for kind in ("movies", "ratings", "trips", "videos", "scores"):
        t = load_kind(lines, kind)[0].select("file_name", "line_no")
        used = t if used is None else used.unionByName(t)
    assert sorted(ok.select("file_name", "line_no").collect()) == sorted(used.collect())


def test_loads_write_and_rerun_replaces(spark, lines, tmp_dir):
    landed.load_to_tables(lines, "trips", f"{tmp_dir}/trips", f"{tmp_dir}/bad")
    landed.load_to_tables(lines, "trips", f"{tmp_dir}/trips", f"{tmp_dir}/bad")
    assert spark.read.parquet(f"{tmp_dir}/trips").count() == 3
    assert spark.read.parquet(f"{tmp_dir}/bad").count() == 3


def test_file_reports_written(spark, lines, tmp_dir):
    import glob
    import os
    landed.run_file_reports(lines, f"{tmp_dir}/out", 10)
    text = []
    for part in sorted(glob.glob(os.path.join(f"{tmp_dir}/out/top_movies", "part-*"))):
        text += open(part, encoding="utf-8").read().splitlines()
    assert text == ["Twin (2001)\t4.0", "Paper Harbor (1995)\t4.5"]
    scores = []
    for part in sorted(glob.glob(os.path.join(f"{tmp_dir}/out/top_scores", "part-*"))):
        scores += open(part, encoding="utf-8").read().splitlines()
    assert scores == [f"{r.label}\t{r.score}" for r in landed.stored_score_top_k(lines).collect()] != []
    assert spark.read.parquet(f"{tmp_dir}/out/quarantine").where(F.col("kind") == "scores").count() == 2
