"""Strict readers for delimited text files in their delivery layouts.

These read files straight from storage with ``spark.read.text``. Empty lines
are skipped; any other malformed line raises an error when the parsed
columns are computed. For lenient loading with a quarantine, see
``tallyframe.sources.landed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import strip_one_cr
from tallyframe.sources.records import RECORD_PARSERS


def scan_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of a file or folder: ``value`` and the source ``file_name``.

    Landed files written by ``sinks.write_landed_files`` keep the names they landed with.
    """
    lines = spark.read.text([path] if isinstance(path, str) else list(path))
    name = F.col("file_name") if "file_name" in lines.columns else F.col("_metadata.file_path")
    return lines.select("value", name.alias("file_name"))


def route_by_filename(lines: DataFrame, marker: str) -> tuple[DataFrame, DataFrame]:
    """Split lines into those of files whose base name contains ``marker`` and the rest."""
    base = F.regexp_extract(F.col("file_name"), r"([^/]*)\z", 1)
    return lines.where(base.contains(marker)), lines.where(~base.contains(marker))


def _guarded(lines: DataFrame, kind: str) -> DataFrame:
    """Parse every non-empty line; every output column fails on a malformed line."""
    parser, columns = RECORD_PARSERS[kind]
    rec = parser(F.col("text"))
    bad = F.raise_error(F.concat(F.lit(f"malformed {kind} line ("), rec["reason"], F.lit("): "), F.col("text")))
    return (
        lines.withColumn("text", strip_one_cr(F.col("value"))).where(F.col("text") != "")
        .select(*[F.when(rec["reason"].isNull(), rec[c]).otherwise(bad.cast(_cast_type(c, kind))).alias(c)
                  for c in columns])
    )


def _cast_type(column: str, kind: str) -> str:
    types = {
        "genres": "array<string>", "related": "array<string>", "rating": "int" if kind == "ratings" else "double",
        "rated_at": "timestamp", "trip_date": "date", "vehicles": "int", "trips": "int", "score": "double",
    }
    return types.get(column, "string")


def scan_movies(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``movie_id::title::genres`` files: movie_id, title, genres array."""
    return _guarded(scan_lines(spark, path), "movies")


def scan_ratings(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``user::movie::stars::seconds`` files: user_id, movie_id, rating, rated_at."""
    return _guarded(scan_lines(spark, path), "ratings")


def scan_trips(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``region,M/d/yyyy,vehicles,trips`` files: region, trip_date, vehicles, trips."""
    return _guarded(scan_lines(spark, path), "trips")


def scan_videos(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Pipe-separated crawl records: video_id, uploader, category, rating, related."""
    return _guarded(scan_lines(spark, path), "videos")


def scan_scores(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Stored ``label<TAB>score`` result lines (an optional '::' ends the label)."""
    return _guarded(scan_lines(spark, path), "scores")


def scan_movie_folder(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """One folder holding both kinds: (movies, ratings), routed by file base name."""
    rating_lines, movie_lines = route_by_filename(scan_lines(spark, path), "ratings.dat")
    return _guarded(movie_lines, "movies"), _guarded(rating_lines, "ratings")
