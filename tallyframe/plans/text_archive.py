"""Landed lines and results as plain text files, for tools that read no Parquet.

Landed files are written back under their own names in one pass, and read again with the strict
readers, which fail on any malformed line. What a job returns here is therefore what
such a tool would find in the files. Every run writes a new folder under the checkpoint folder unless given one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import avg_by_key
from tallyframe.session import scratch_path
from tallyframe.sinks import write_key_value, write_landed_files
from tallyframe.sources import tables
from tallyframe.sources.landed import classify_lines
from tallyframe.sources.text import (
    route_by_filename,
    scan_lines,
    scan_movies,
    scan_ratings,
    scan_scores,
    scan_trips,
    scan_videos,
)


def archive(spark: SparkSession, data_dir: str, *kinds: str, path: str | None = None) -> str:
    """Write the landed files as text and return their folder: all of them, or the well-formed lines of some kinds."""
    path = path or scratch_path(spark, "text-archive")
    lines = tables.landed_lines(spark, data_dir)
    if kinds:
        lines = classify_lines(lines).where(F.col("kind").isin(*kinds) & (F.col("status") == "ok"))
    write_landed_files(lines, path)
    return path


def archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every landed file, blank and malformed ones too: value, file_name."""
    return scan_lines(spark, archive(spark, data_dir))


ARCHIVED_LINES_SQL = "SELECT regexp_replace(line, '\\r$', '') AS value, file_name FROM landed_lines"


def archived_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films in the archived film files: movie_id, title, genres."""
    return scan_movies(spark, archive(spark, data_dir, "movies"))


def archived_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings in the archived rating files: user_id, movie_id, rating, rated_at."""
    return scan_ratings(spark, archive(spark, data_dir, "ratings"))


def archived_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports in the archived trip files: region, trip_date, vehicles, trips."""
    return scan_trips(spark, archive(spark, data_dir, "trips"))


def archived_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl records in the archived video files: video_id, uploader, category, rating, related."""
    return scan_videos(spark, archive(spark, data_dir, "videos"))


def archived_film_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the archived film folders, told apart by file name into films and ratings: value, file_name, side."""
    ratings, rest = route_by_filename(scan_lines(spark, archive(spark, data_dir, "movies", "ratings")), "ratings.dat")
    return ratings.withColumn("side", F.lit("ratings")).unionByName(rest.withColumn("side", F.lit("movies")))


def category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    videos = tables.videos(spark, data_dir).where(F.col("category").isNotNull() & F.col("rating").isNotNull())
    return avg_by_key(videos, ["category"], "rating")


def stored_category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean video rating per category, stored as score lines for a later ranking: label, score."""
    path = scratch_path(spark, "scores")
    means = category_means(spark, data_dir).withColumn("label", F.concat(F.col("category"), F.lit("::")))
    write_key_value(means, ["label"], ["avg_rating"], path)
    return scan_scores(spark, path)


def published_category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published report of mean video ratings: 'category<TAB>mean' lines."""
    path = scratch_path(spark, "category-means")
    write_key_value(category_means(spark, data_dir), ["category"], ["avg_rating"], path)
    return spark.read.text(path)


def republished_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A report per region published twice: the number of reports first, then trips, which alone remain."""
    path = scratch_path(spark, "region-totals")
    trips = tables.trips(spark, data_dir).groupBy("region")
    write_key_value(trips.agg(F.count("*").alias("n")), ["region"], ["n"], path)
    write_key_value(trips.agg(F.sum(F.col("trips").cast("long")).alias("n")), ["region"], ["n"], path)
    return spark.read.text(path)


REPUBLISHED_REGION_TOTALS_SQL = """
SELECT concat(region, chr(9), CAST(sum(trips) AS BIGINT)) AS value FROM trips GROUP BY region"""
