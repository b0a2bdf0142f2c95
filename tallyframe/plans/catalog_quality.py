"""Checks and reports on the film catalog and its deliveries. Each public job takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import squeeze_white, strip_one_cr, trim_space
from tallyframe.plans.audience import CLEAN_GENRES_SQL
from tallyframe.plans.catalog import clean_film_genres, film_titles, per_film_totals, release_year
from tallyframe.sources import tables
from tallyframe.sources.landed import file_kind
from tallyframe.sources.records import movie_record, rating_record


def genre_years(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films, share of the year's catalog, ratings and mean per (clean genre, release year)."""
    years = (film_titles(movies).select("movie_id", release_year(F.col("title")).alias("release_year"))
             .where("release_year is not null"))
    catalog = years.groupBy("release_year").agg(F.count(F.lit(1)).alias("n_films"))
    carried = (years.join(clean_film_genres(movies), "movie_id").join(per_film_totals(ratings), "movie_id", "left")
               .groupBy("genre", "release_year")
               .agg(F.count(F.lit(1)).alias("n_movies"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
                    (F.sum("s") / F.sum("n")).alias("avg_rating")))
    return carried.join(catalog, "release_year").select(
        "genre", "release_year", "n_movies", (F.col("n_movies") / F.col("n_films")).alias("catalog_share"),
        "n_ratings", "avg_rating")


def genre_quality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of each genre per release year, and the share of that year's films carrying it."""
    return genre_years(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def clean_title(title: Column) -> Column:
    """A title without its year, in lower case and single spaces, with a trailing article moved to the front."""
    name = squeeze_white(F.lower(F.regexp_replace(trim_space(title), r"\([0-9]{4}\)\z", "")))
    return F.trim(F.regexp_replace(name, r"^(.*), (the|a|an)\z", "$2 $1"))


def repeated_films(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films of equal clean title and year under several ids, with the ratings of all these ids."""
    films = film_titles(movies).select("movie_id", clean_title(F.col("title")).alias("clean_title"),
                                       release_year(F.col("title")).alias("release_year"))
    return (films.where("release_year is not null and clean_title != ''")
            .join(per_film_totals(ratings), "movie_id", "left").groupBy("clean_title", "release_year")
            .agg(F.sort_array(F.collect_list("movie_id")).alias("movie_ids"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating"))
            .where(F.size("movie_ids") >= 2))


def duplicate_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films catalogued under several ids, with the rating each would have once these are united."""
    return repeated_films(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def delivery_counts(lines: DataFrame) -> DataFrame:
    """Per delivery folder: films, conflicting titles, unrated films, ratings, and ratings without a film.

    One scan parses film and rating lines; deliveries whose lines are all blank or malformed count 0.
    """
    text, path = strip_one_cr("line"), F.col("file_name")
    film, rating = movie_record(text), rating_record(text)
    is_film = (F.col("kind") == "movies") & (text != "") & film["reason"].isNull()
    is_rating = (F.col("kind") == "ratings") & (text != "") & rating["reason"].isNull()
    rows = (lines.where(path.contains("films/")).withColumn("kind", file_kind(path)).where("kind in ('movies', 'ratings')")
            .select(F.regexp_extract(path, r"^(?:(.*?)/)?films/", 1).alias("delivery"),
                    F.when(is_film, film["movie_id"]).when(is_rating, rating["movie_id"]).alias("movie_id"),
                    F.when(is_film, film["title"]).alias("title"), is_rating.alias("is_rating")))
    ids = rows.groupBy("delivery", "movie_id").agg(
        F.min("title").alias("least"), F.max("title").alias("greatest"), F.count_if("is_rating").alias("n"))
    listed = F.col("least").isNotNull()
    return ids.groupBy("delivery").agg(
        F.count_if(listed).alias("n_movies"), F.count_if(F.col("least") != F.col("greatest")).alias("n_conflicting"),
        F.count_if(listed & (F.col("n") == 0)).alias("n_unrated"), F.sum("n").alias("n_ratings"),
        F.sum(F.when(listed, 0).otherwise(F.col("n"))).alias("n_orphans"))


def landed_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the ratings and films of each landed delivery belong together."""
    return delivery_counts(tables.landed_lines(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

_FILMS = """SELECT movie_id, title, TRY_CAST(regexp_extract(trim(title), '\\(([0-9]{4})\\)$', 1) AS INTEGER) AS release_year
FROM (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id) WHERE release_year IS NOT NULL"""

GENRE_QUALITY_BY_YEAR_SQL = f"""
WITH f AS ({_FILMS}), g AS ({CLEAN_GENRES_SQL})
SELECT genre, release_year, count(DISTINCT f.movie_id) AS n_movies,
  count(DISTINCT f.movie_id) / (SELECT count(*) FROM f y WHERE y.release_year = f.release_year) AS catalog_share,
  count(rating) AS n_ratings, avg(rating) AS avg_rating
FROM f JOIN g USING (movie_id) LEFT JOIN (SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5) r USING (movie_id)
GROUP BY genre, release_year"""

DUPLICATE_FILMS_SQL = f"""
WITH s AS (SELECT movie_id, release_year, trim(regexp_replace(lower(regexp_replace(trim(title), '\\([0-9]{{4}}\\)$', '')),
             '[\\s\\v\\x{{85}}\\pZ]+', ' ', 'g')) AS name FROM ({_FILMS})),
c AS (SELECT movie_id, release_year, trim(CASE WHEN name LIKE '%, the' THEN 'the ' || name[:-6] WHEN name LIKE '%, an'
        THEN 'an ' || name[:-5] WHEN name LIKE '%, a' THEN 'a ' || name[:-4] ELSE name END) AS clean_title FROM s)
SELECT clean_title, release_year, list_sort(list(DISTINCT movie_id)) AS movie_ids, count(rating) AS n_ratings,
  avg(rating) AS avg_rating
FROM c LEFT JOIN (SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5) r USING (movie_id)
WHERE clean_title <> '' GROUP BY clean_title, release_year HAVING count(DISTINCT movie_id) >= 2"""
