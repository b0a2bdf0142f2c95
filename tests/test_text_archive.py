"""Landed files written as text and read again, and reports that replace earlier ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.text import split_fields
from tallyframe.operators import project_fields
from tallyframe.plans import building_blocks, landed, text_archive
from tallyframe.sinks import input_folders, overwrite_table, write_landed_files, write_lines
from tallyframe.sources.text import scan_lines
from tests.conftest import data_root
from tests.helpers import assert_rows_match, duck, rows_of, sql_rows


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def data(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("archived, load", [
    (text_archive.archived_movies, landed.movie_lines_load),
    (text_archive.archived_ratings, landed.rating_lines_load),
    (text_archive.archived_trips, landed.trip_lines_load),
    (text_archive.archived_videos, landed.video_lines_load),
])
def test_strict_readers_match_loads(spark, data, archived, load):
    found = archived(spark, data)
    assert rows_of(found) == rows_of(load(spark, data).select(found.columns))


@pytest.mark.parametrize("job, sql", [
    (text_archive.archived_lines, text_archive.ARCHIVED_LINES_SQL),
    (text_archive.republished_region_totals, text_archive.REPUBLISHED_REGION_TOTALS_SQL),
])
def test_against_sql(spark, data, job, sql):
    assert_rows_match(rows_of(job(spark, data)), sql_rows(duck(data), sql))


def test_film_folders_fall_apart_by_file_name(spark, data):
    sides = {(r.file_name, r.side) for r in text_archive.archived_film_folder(spark, data).collect()}
    assert {name.split("/")[-1] for name, side in sides if side == "movies"} == {"movies.dat"}
    assert all("ratings.dat" in name for name, side in sides if side == "ratings")


def test_scores_and_means(spark, data):
    means = {r.category: r.avg_rating for r in text_archive.category_means(spark, data).collect()}
    assert {r.label: r.score for r in text_archive.stored_category_scores(spark, data).collect()} == means
    assert {r.value for r in text_archive.published_category_means(spark, data).collect()} == {f"{c}\t{m!r}" for c, m in means.items()}


def test_lines_of_a_file_stay_in_order(spark, tmp_dir):
    rows = [(f"landing/b{i % 3}/films/x.dat", i, f"line {i}\r") for i in range(3000)]
    write_landed_files(spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(7), f"{tmp_dir}/out")
    found = {}
    for folder, _, names in os.walk(f"{tmp_dir}/out"):
        text = "".join(open(os.path.join(folder, n)).read() for n in sorted(names) if n.startswith("part-"))
        if text:
            found[os.path.basename(folder)] = text
    assert sorted(found.values()) == sorted("".join(f"line {i}\n" for i in range(k, 3000, 3)) for k in range(3))
    assert {r.file_name for r in scan_lines(spark, f"{tmp_dir}/out").collect()} == {r[0] for r in rows}


def test_a_failed_write_leaves_the_earlier_output(spark, tmp_dir):
    good = spark.range(50).select(F.col("id").cast("string").alias("line"))
    bad = good.select(F.when(F.col("line") == "49", F.raise_error(F.lit("broken"))).otherwise(F.col("line")).alias("line"))
    for write, read in ((lambda df, p: write_lines(df, "line", p), spark.read.text), (overwrite_table, spark.read.parquet)):
        path = f"{tmp_dir}/{read.__name__}"
        write(good, path)
        with pytest.raises(Exception, match="broken"):
            write(bad, path)
        assert read(path).count() == 50
        write(good.limit(3), path)
        assert read(path).count() == 3


def test_output_is_held_against_input_folders(spark, tmp_dir):
    for i in range(5):
        spark.range(3).write.mode("append").parquet(f"{tmp_dir}/in/a={i}")
    df = spark.read.parquet(f"{tmp_dir}/in")
    assert [r.rsplit("/", 1)[-1] for r in input_folders(df.join(df, "id").cache())] == ["in"]
    for path in (tmp_dir, f"{tmp_dir}/in", f"{tmp_dir}/in/a=3"):
        with pytest.raises(ValueError, match="overlaps"):
            overwrite_table(df, path)
    overwrite_table(df, f"{tmp_dir}/in/_beside")
    assert spark.read.parquet(f"{tmp_dir}/in").count() == 15


def test_projection_by_position(spark):
    lines = spark.createDataFrame([("1::2::5",), ("1::2",)], "text string").select(split_fields("text", "::").alias("fields"))
    with pytest.raises(Exception, match="INVALID_ARRAY_INDEX"):
        project_fields(lines, "fields", {"stars": 2}).collect()
    assert project_fields(lines.limit(1), "fields", {"stars": 2, "user": 0}).collect() == [("5", "1")]


def test_field_jobs_read_the_lines_once(spark, data):
    for job in (building_blocks.projected_rating_fields, building_blocks.last_genre_fields):
        plan = job(spark, data)._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan and plan.count("Relation") == 1


def test_malformed_lines_are_quarantined(spark, data, tmp_dir):
    status = landed.landed_line_validation(spark, data, f"{tmp_dir}/bad")
    bad = spark.read.parquet(f"{tmp_dir}/bad")
    assert bad.where("reason is null").count() == 0
    assert rows_of(bad.select("file_name", "line_no")) == rows_of(status.where("status = 'malformed'").select("file_name", "line_no"))
