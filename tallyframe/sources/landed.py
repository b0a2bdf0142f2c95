"""Landed text files, held one row per line in a ``landed_lines`` table.

Files arrive in delivery folders; the folder names the kind of data:
``films/`` (movies, or ratings when the base name contains ``ratings.dat``),
``rides/`` trips, ``clips/`` videos and ``results/`` stored label scores.
This module routes lines to their kind, classifies them as blank, ok or
malformed, and parses them into typed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import strip_one_cr
from tallyframe.sources.records import RECORD_PARSERS

KINDS = ("movies", "ratings", "trips", "videos", "scores")

# Cheap substring tests Parquet can evaluate at the scan, before the exact path rules.
_FOLDER = {"movies": "films/", "ratings": "films/", "trips": "rides/", "videos": "clips/", "scores": "results/"}


def base_name(path: Column) -> Column:
    """The last path segment."""
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def _under(path: Column, folder: str) -> Column:
    return path.rlike(r"(^|/)" + folder + "/")


def file_kind(path: Column) -> Column:
    """Kind of a landed file from its path; 'other' when no rule applies."""
    return (
        F.when(_under(path, "films"),
               F.when(base_name(path).contains("ratings.dat"), F.lit("ratings")).otherwise(F.lit("movies")))
        .when(_under(path, "rides"), F.lit("trips"))
        .when(_under(path, "clips"), F.lit("videos"))
        .when(_under(path, "results"), F.lit("scores"))
        .otherwise(F.lit("other"))
    )


def lines_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Non-blank lines of one kind with one trailing carriage return removed, as ``text``."""
    return (
        lines.where(F.col("file_name").contains(_FOLDER[kind]))
        .where(file_kind(F.col("file_name")) == kind)
        .withColumn("text", strip_one_cr(F.col("line")))
        .where(F.col("text") != "")
    )


def parse_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Parse the non-blank lines of one kind: file_name, line_no, typed columns, reason."""
    parser, columns = RECORD_PARSERS[kind]
    rec = parser(F.col("text"))
    src = lines_of_kind(lines, kind)
    return src.select("file_name", "line_no", *[rec[c].alias(c) for c in columns], rec["reason"].alias("reason"), "line")


def load_kind(lines: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Split one kind into (typed rows, quarantined lines with reason)."""
    _, columns = RECORD_PARSERS[kind]
    parsed = parse_kind(lines, kind)
    typed = parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *columns)
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.lit(kind).alias("kind"), "reason", "line")
    return typed, quarantine


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every landed line with its kind, status (blank, ok, malformed) and reason.

    All kinds are handled in one projection: each row evaluates only the
    parser of its own kind.
    """
    text = strip_one_cr(F.col("line"))
    kind = F.col("kind")
    reason = F.lit(None).cast("string")
    for k in reversed(KINDS):
        parser, _ = RECORD_PARSERS[k]
        reason = F.when(kind == k, parser(text)["reason"]).otherwise(reason)
    return (
        lines.withColumn("kind", file_kind(F.col("file_name")))
        .withColumn("reason", F.when(text == "", F.lit(None)).otherwise(reason))
        .withColumn("status", F.when(text == "", F.lit("blank"))
                    .when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("malformed")))
    )
