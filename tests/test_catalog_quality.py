"""Delivery checks, clean titles, gapless series and lockstep pairs on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tallyframe.plans.catalog_quality import clean_title, delivery_counts
from tallyframe.plans.trips import daily_series, merged_reports


def test_deliveries_are_counted_apart(spark):
    lines = [
        ("landing/b1/films/movies.dat", "1::Harbor (1999)::Drama\r"),
        ("landing/b1/films/movies.dat", "1::Harbour (1999)::Drama"),
        ("landing/b1/films/movies.dat", "2::Quiet (2001)::Drama"),
        ("landing/b1/films/ratings.dat", "7::1::4::100"),
        ("landing/b1/films/ratings.dat", "7::1::4::100"),
        ("landing/b1/films/ratings.dat", "7::3::4::100"),
        ("landing/b2/films/ratings.dat", "7::2::5::100"),
        ("landing/b3/films/movies.dat", ""),
        ("landing/b3/films/movies.dat", "no fields"),
        ("landing/b4/rides/trips.csv", "B1,1/2/2015,3,4"),
        ("films/movies.dat", "5::Lone (2001)::Drama"),
    ]
    rows = [(name, i, line) for i, (name, line) in enumerate(lines)]
    got = delivery_counts(spark.createDataFrame(rows, "file_name string, line_no long, line string")).collect()
    assert {tuple(r) for r in got} == {
        ("landing/b1", 2, 1, 1, 3, 1), ("landing/b2", 0, 0, 0, 1, 1), ("landing/b3", 0, 0, 0, 0, 0), ("", 1, 0, 1, 0, 0)}


def test_clean_titles(spark):
    cases = {"Harbor,  The (1999)": "the harbor", "the HARBOR (1999) ": "the harbor", "(1999)": "",
             "Plan, A (2000)": "a plan", "Theatre, Them (2000)": "theatre, them"}
    got = spark.createDataFrame([(t,) for t in cases], "t string").select("t", clean_title(F.col("t")).alias("c")).collect()
    assert {r.t: r.c for r in got} == cases


def test_series_fills_missing_days_and_values(spark):
    def day(n):
        return dt.date(2016, 3, n)

    at = dt.datetime(2016, 4, 1)
    rows = [("b1 ", day(1), 2, 10, at), ("B1", day(3), None, None, at), ("B1", day(5), None, 30, at)]
    trips = spark.createDataFrame(rows, "region string, trip_date date, vehicles int, trips int, reported_at timestamp")
    got = [tuple(r) for r in daily_series(merged_reports(trips)).orderBy("trip_date").collect()]
    assert got == [("B1", day(1), True, 10.0, 2.0), ("B1", day(2), False, 15.0, None), ("B1", day(3), True, 20.0, None),
                   ("B1", day(4), False, 25.0, None), ("B1", day(5), True, 30.0, None)]


def most_rows(df):
    """The most rows that a step of a finished plan has made."""
    def sizes(node):
        own = node.metrics().get("numOutputRows")
        yield own.get().value() if own.isDefined() else 0
        for name in ("executedPlan", "plan"):
            if name in dir(node):
                yield from sizes(getattr(node, name)())
        children = node.children()
        for i in range(children.size()):
            yield from sizes(children.apply(i))

    return max(sizes(df._jdf.queryExecution().executedPlan()))
