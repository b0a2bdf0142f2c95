"""Derived inputs shared by the film jobs.

Every helper takes DataFrames and returns a lazy DataFrame; Catalyst prunes
the columns each job does not use down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import strip_white, tokenize, trim_space
from tallyframe.operators.dedup import latest_per_key
from tallyframe.operators.relational import in_range


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating lies in 1..5, repeats included."""
    return ratings.where(in_range("rating"))


def film_titles(movies: DataFrame) -> DataFrame:
    """One row per catalog movie_id: the greatest non-null title (null if none)."""
    return movies.groupBy("movie_id").agg(F.max("title").alias("title"))


def film_genres(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) over all catalog rows of a film; tokens kept exactly."""
    return (
        movies.select("movie_id", F.explode(tokenize(F.col("genres"), "|")).alias("genre"))
        .distinct()
    )


def clean_film_genres(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) with surrounding white space removed and lower-cased."""
    tokens = movies.select("movie_id", F.explode(tokenize(F.col("genres"), "|")).alias("genre"))
    return tokens.select("movie_id", F.lower(strip_white("genre")).alias("genre")).where("genre != ''").distinct()


def release_year(title: Column) -> Column:
    """The year of a trailing '(YYYY)' once surrounding spaces are removed, else null."""
    return F.regexp_extract(trim_space(title), r"\(([0-9]{4})\)\z", 1).try_cast("int")


def per_film_totals(ratings: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Valid-rating count and sum per film (and extra keys); combined map-side.

    Joining these small totals instead of the rating rows keeps the big
    table out of every join that only needs counts and means.
    """
    return (
        valid_ratings(ratings)
        .groupBy("movie_id", *extra_keys)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("bigint")).alias("s"))
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each rater's current valid rating per film.

    The row with the latest rated_at; ties go to the latest received_at, then
    the greatest rating. Output: user_id, movie_id, rating, rated_at.
    """
    latest = latest_per_key(
        valid_ratings(ratings).select("user_id", "movie_id", "rating", "rated_at", "received_at"),
        keys=["user_id", "movie_id"],
        order=["rated_at", "received_at", "rating"],
    )
    return latest.select("user_id", "movie_id", "rating", "rated_at")
