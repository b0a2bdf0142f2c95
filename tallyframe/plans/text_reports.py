"""The four delimited-text reports, from input files to key/value text output.

Inputs are read with the strict scanners (a malformed line fails the job,
an empty one is skipped); output is unquoted ``key<TAB>value`` text that
replaces any earlier output at the target, refusing a target that overlaps
the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.relational import count_by_key
from tallyframe.plans.landed import write_report
from tallyframe.plans.movies import top_rated
from tallyframe.plans.trips import weekday_totals
from tallyframe.plans.videos import top_categories
from tallyframe.sources.text import scan_movie_folder, scan_movies, scan_trips, scan_videos


def count_genre_lists(movies: DataFrame) -> DataFrame:
    """Genre occurrences of a catalog whose genres are already lists: genre, n."""
    return count_by_key(movies.select(F.explode("genres").alias("genre")), ["genre"], "n")


def genre_report(spark: SparkSession, source: str, target: str) -> DataFrame:
    """``genre<TAB>n`` lines in byte order of genre."""
    result = count_genre_lists(scan_movies(spark, source))
    write_report(result, ["genre"], ["n"], target, [F.col("genre").cast("binary")])
    return result


def weekday_report(spark: SparkSession, source: str, target: str) -> DataFrame:
    """``region,DAY<TAB>trips,vehicles`` lines in byte order of ``region,DAY``."""
    result = weekday_totals(scan_trips(spark, source))
    write_report(result, ["region", "weekday"], ["trips", "vehicles"], target,
                 [F.concat_ws(",", "region", "weekday").cast("binary")])
    return result


def top_movies_report(spark: SparkSession, source: str, target: str, k: int = 10) -> DataFrame:
    """``title<TAB>mean`` for the k best films of a folder holding film and rating files, lowest first."""
    movies, ratings = scan_movie_folder(spark, source)
    result = top_rated(movies, ratings, k)
    write_report(result, ["title"], ["avg_rating"], target,
                 [F.col("avg_rating").asc(), F.col("title").cast("binary").asc()])
    return result


def top_categories_report(spark: SparkSession, source: str, target: str, k: int = 10) -> DataFrame:
    """``category<TAB>mean`` for the k best video categories, lowest first."""
    result = top_categories(scan_videos(spark, source), k)
    write_report(result, ["category"], ["avg_rating"], target,
                 [F.col("avg_rating").asc(), F.col("category").cast("binary").asc()])
    return result
