"""Streaming jobs: results over files arriving in several deliveries, with a restart between them,
equal the batch answer over all rows. Rows are made up for the test and
include repeats, late arrivals, re-ratings and null ratings."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyframe.plans import movies as movie_jobs
from tallyframe.plans import trips as trip_jobs
from tallyframe.plans import videos as video_jobs
from tallyframe.streaming import jobs as streams
from tests.conftest import data_root
from tests.helpers import assert_rows_match, duck, rows_of, sql_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2016, 3, 1, 8, 0, tzinfo=UTC)


def minutes(m):
    return T0 + dt.timedelta(minutes=m)


RATING_TYPES = pa.schema([("user_id", pa.int64()), ("movie_id", pa.int64()), ("rating", pa.int32()),
                          ("rated_at", pa.timestamp("us", tz="UTC")), ("received_at", pa.timestamp("us", tz="UTC"))])


def rating_deliveries():
    """Rows in arrival (received_at) order, split into files."""
    r = []
    for u in range(1, 4):
        for i in range(12):
            t = minutes(u * 7 + i * 25)
            r.append((u, 100 + i % 4, 1 + (u + i) % 5, t, t + dt.timedelta(seconds=5)))
    r.append((1, 100, 5, minutes(30), minutes(30) + dt.timedelta(seconds=5)))
    r.append(r[0])                                        # exact redelivery
    r.append((2, 101, None, minutes(40), minutes(40) + dt.timedelta(seconds=3)))
    r.append((3, 102, 9, minutes(41), minutes(41) + dt.timedelta(seconds=3)))
    r.append((2, 103, 4, minutes(10), minutes(10) + dt.timedelta(minutes=100)))   # late by 100 minutes
    r.append((1, 104, 2, minutes(5), minutes(5) + dt.timedelta(days=2)))          # later than a day
    r.sort(key=lambda x: x[4])
    n = len(r)
    return [r[: n // 3], r[n // 3: 2 * n // 3], r[2 * n // 3:]]


def write_delivery(folder, index, rows, schema):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{index:03d}.parquet")
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema), path)
    stamp = time.time() - 1000 + index
    os.utime(path, (stamp, stamp))


def staged(tmp_dir, table, deliveries, schema, upto):
    for i, rows in enumerate(deliveries[:upto]):
        write_delivery(os.path.join(tmp_dir, "data", f"{table}.parquet"), i, rows, schema)
    return os.path.join(tmp_dir, "data")


def run_twice(spark, tmp_dir, table, deliveries, schema, job, **kw):
    state = os.path.join(tmp_dir, "state")
    data = staged(tmp_dir, table, deliveries, schema, 2)
    job(spark, data, state_dir=state, **kw).collect()
    data = staged(tmp_dir, table, deliveries, schema, len(deliveries))
    return data, job(spark, data, state_dir=state, **kw)


def test_dedup_after_restart(spark, tmp_dir):
    data, out = run_twice(spark, tmp_dir, "ratings", rating_deliveries(), RATING_TYPES, streams.rating_stream_dedup)
    assert_rows_match(rows_of(out), sql_rows(duck(data), streams.RATING_STREAM_DEDUP_SQL))


def test_hourly_counts_after_restart(spark, tmp_dir):
    data, out = run_twice(spark, tmp_dir, "ratings", rating_deliveries(), RATING_TYPES, streams.rating_stream_hourly_counts)
    assert_rows_match(rows_of(out), sql_rows(duck(data), streams.RATING_STREAM_HOURLY_COUNTS_SQL))


def test_sessions_after_restart(spark, tmp_dir):
    data, out = run_twice(spark, tmp_dir, "ratings", rating_deliveries(), RATING_TYPES, streams.rating_stream_user_sessions)
    assert_rows_match(rows_of(out), sql_rows(duck(data), streams.RATING_STREAM_USER_SESSIONS_SQL))


def test_top_movies_after_restart(spark, tmp_dir):
    cat = pa.schema([("movie_id", pa.int64()), ("title", pa.string()), ("genres", pa.string())])
    write_delivery(os.path.join(tmp_dir, "data", "movies.parquet"), 0,
                [(100, "A (2001)", "Drama"), (101, "B (2002)", None), (102, "B (2002)", "X"), (103, None, "Y")], cat)
    data, out = run_twice(spark, tmp_dir, "ratings", rating_deliveries(), RATING_TYPES, streams.rating_stream_top_movies)
    assert_rows_match(rows_of(out), rows_of(movie_jobs.top_rated_movies(spark, data)))


TRIP_TYPES = pa.schema([("region", pa.string()), ("trip_date", pa.date32()), ("vehicles", pa.int32()),
                        ("trips", pa.int32()), ("reported_at", pa.timestamp("us", tz="UTC"))])


def test_trip_totals_after_restart(spark, tmp_dir):
    d0 = dt.date(2015, 1, 1)
    rows = [("B1", d0 + dt.timedelta(days=i), 10 + i, 100 * i, T0 + dt.timedelta(days=i)) for i in range(9)]
    rows += [("B1", d0, 1, 2147483647, T0 + dt.timedelta(days=10)), ("b1 ", None, 1, 5, T0 + dt.timedelta(days=11)),
             ("B2", d0, None, None, T0 + dt.timedelta(days=12)), rows[0]]
    deliveries = [rows[:4], rows[4:8], rows[8:]]
    data, out = run_twice(spark, tmp_dir, "trips", deliveries, TRIP_TYPES, streams.trip_stream_weekday_totals)
    assert_rows_match(rows_of(out), rows_of(trip_jobs.region_weekday_totals(spark, data)))


VIDEO_TYPES = pa.schema([("video_id", pa.string()), ("uploader", pa.string()), ("age_days", pa.int32()),
                         ("category", pa.string()), ("length_sec", pa.int32()), ("views", pa.int64()),
                         ("rating", pa.float64()), ("ratings_count", pa.int32()), ("comments", pa.int32()),
                         ("crawled_at", pa.timestamp("us", tz="UTC")), ("related", pa.list_(pa.string()))])


def test_latest_videos_after_restart_and_replay(spark, tmp_dir):
    def v(vid, views, day):
        return (vid, "u", 1, "Music", 60, views, 4.0, 3, 1, T0 + dt.timedelta(days=day), ["x", vid])
    deliveries = [[v("a", 10, 0), v("b", 5, 0)], [v("a", 20, 3), v("a", 20, 3)], [v("a", 15, 1), v("c", 1, 2)]]
    data, out = run_twice(spark, tmp_dir, "videos", deliveries, VIDEO_TYPES, streams.video_crawl_stream_latest)
    want = rows_of(video_jobs.latest_video_snapshot(spark, data))
    assert_rows_match(rows_of(out), want)
    again = streams.video_crawl_stream_latest(spark, data, state_dir=os.path.join(tmp_dir, "state"))
    assert_rows_match(rows_of(again), want)


LINE_TYPES = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])


def test_landed_ingest_restart_and_seen_files(spark, tmp_dir):
    from tallyframe.plans import landed
    deliveries = [
        [("l/b1/films/movies.dat", 1, "1::A (2000)::Drama"), ("l/b1/films/movies.dat", 2, "9"),
         ("l/b1/films/movies.dat", 3, "")],
        [("l/b1/films/ratings.dat", 1, "1::1::4::5"), ("l/b1/rides/trips.csv", 1, "B1,1/1/2015,1,2")],
        [("l/b1/films/movies.dat", 1, "1::A (2000)::Drama"), ("l/b2/clips/videos.txt", 1, "v|u|1|M|1|1|3.5")],
    ]
    data, out = run_twice(spark, tmp_dir, "landed_lines", deliveries, LINE_TYPES, streams.landed_incremental_ingest)
    got = {r.kind: (r.valid_rows, r.quarantined) for r in out.collect()}
    assert got == {"movies": (1, 1), "ratings": (1, 0), "trips": (1, 0), "videos": (1, 0), "scores": (0, 0)}
    first_two = staged(os.path.join(tmp_dir, "batch"), "landed_lines", deliveries, LINE_TYPES, 2)
    assert landed.movie_lines_load(spark, first_two).count() == got["movies"][0]


def scattered(table, n_files):
    """The rows of a small table dealt at random over many files."""
    rows = pq.read_table(os.path.join(data_root(), "sf0.001", f"{table}.parquet"))
    deliveries = [[] for _ in range(n_files)]
    rng = random.Random(5)
    for row in zip(*[c.to_pylist() for c in rows.columns]):
        rng.choice(deliveries).append(row)
    return deliveries, rows.schema


@pytest.mark.parametrize("job, sql", [
    (streams.rating_stream_dedup, streams.RATING_STREAM_DEDUP_SQL),
    (streams.rating_stream_hourly_counts, streams.RATING_STREAM_HOURLY_COUNTS_SQL),
    (streams.rating_stream_user_sessions, streams.RATING_STREAM_USER_SESSIONS_SQL),
])
def test_many_files_in_any_order(spark, tmp_dir, job, sql):
    deliveries, schema = scattered("ratings", 230)
    state = os.path.join(tmp_dir, "state")
    job(spark, staged(tmp_dir, "ratings", deliveries, schema, 120), state_dir=state).collect()
    data = staged(tmp_dir, "ratings", deliveries, schema, len(deliveries))
    assert_rows_match(rows_of(job(spark, data, state_dir=state)), sql_rows(duck(data), sql))


def test_landed_files_that_span_batches(spark, tmp_dir):
    deliveries, schema = scattered("landed_lines", 130)
    data = staged(tmp_dir, "landed_lines", deliveries, schema, len(deliveries))
    got = rows_of(streams.landed_incremental_ingest(spark, data))
    assert got == rows_of(streams.landed_incremental_ingest(spark, os.path.join(data_root(), "sf0.001")))
