"""Readers for the Parquet tables, one file or folder per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("movies", "ratings", "trips", "videos", "landed_lines")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film catalog: movie_id, title, genres (pipe-joined names)."""
    return read_table(spark, data_dir, "movies")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events: user_id, movie_id, rating, rated_at, received_at."""
    return read_table(spark, data_dir, "ratings")


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily dispatch reports: region, trip_date, vehicles, trips, reported_at."""
    return read_table(spark, data_dir, "trips")


def videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled video snapshots, one row per crawl."""
    return read_table(spark, data_dir, "videos")


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landed text lines: file_name, line_no, line."""
    return read_table(spark, data_dir, "landed_lines")
