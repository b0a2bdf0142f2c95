"""Each reusable operator applied on its own to the tables, one job per operator.

These jobs expose the building blocks of the reports (splitting, tokens,
parsing, labels, record text, projection, joins, aggregates, top-k, key
order) as results of their own, so each can be inspected and checked at full
table size. Text operators run over the landed text lines; relational ones
over the typed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import (
    format_record,
    last_field,
    parse_date,
    parse_double,
    parse_int,
    split_fields,
    tokenize,
    weekday_label,
)
from tallyframe.operators import (
    avg_by_key,
    count_by_key,
    distinct_scores,
    explode_tokens,
    join_labels,
    project_fields,
    sort_by_key,
    sum_by_keys,
    top_k,
    top_k_ascending,
)
from tallyframe.plans.trips import weekday_totals
from tallyframe.sources import tables
from tallyframe.sources.landed import lines_of_kind
from tallyframe.sources.records import RECORD_PARSERS


def _kind_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return lines_of_kind(tables.landed_lines(spark, data_dir), kind)


def well_formed(lines: DataFrame, kind: str) -> DataFrame:
    """The lines of one kind that its parser accepts, in one pass over them."""
    parser, _ = RECORD_PARSERS[kind]
    return lines_of_kind(lines, kind).where(parser(F.col("text"))["reason"].isNull())


def split_field_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of every non-blank landed film line split on '::', trailing empty fields dropped."""
    lines = _kind_lines(spark, data_dir, "movies")
    return lines.select("file_name", "line_no", split_fields(F.col("text"), "::").alias("fields"))


def genre_token_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre tokens of every catalog row: movie_id, tokens (empty tokens dropped, kept exactly)."""
    return tables.movies(spark, data_dir).select("movie_id", tokenize(F.col("genres"), "|").alias("tokens"))


def parsed_trip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date field of every non-blank landed trip line and its parsed date (null if invalid)."""
    fields = split_fields(F.col("text"), ",")
    return _kind_lines(spark, data_dir, "trips").select(
        "file_name", "line_no", F.get(fields, 1).alias("date_text"), parse_date(F.get(fields, 1)).alias("trip_date"))


def trip_weekday_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated trip report with the label of its weekday."""
    return (tables.trips(spark, data_dir).where(F.col("trip_date").isNotNull())
            .select("region", "trip_date", weekday_label("trip_date").alias("weekday")))


def parsed_rating_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stars field of every non-blank landed rating line and its 32-bit value (null if invalid)."""
    fields = split_fields(F.col("text"), "::")
    return _kind_lines(spark, data_dir, "ratings").select(
        "file_name", "line_no", F.get(fields, 2).alias("rating_text"), parse_int(F.get(fields, 2)).alias("rating"))


def parsed_score_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score text after the last tab of every stored result line and its double value."""
    score = F.regexp_extract(F.col("text"), r"(?s)\t([^\t]*)\z", 1)
    return _kind_lines(spark, data_dir, "scores").where(F.col("text").contains("\t")).select(
        "file_name", "line_no", score.alias("score_text"), parse_double(score).alias("score"))


def parsed_video_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating field (7th) of every non-blank landed video line with seven or more
    fields, and its double value after trimming white space (null if not a number)."""
    fields = split_fields(F.col("text"), "|", keep_trailing=True)
    return (_kind_lines(spark, data_dir, "videos").where(F.size(fields) >= 7)
            .select("file_name", "line_no", F.get(fields, 6).alias("rating_text"),
                    parse_double(F.get(fields, 6)).alias("rating")))


def weekday_total_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday trip totals rendered as 'region,DAY<TAB>trips,vehicles' text."""
    totals = weekday_totals(tables.trips(spark, data_dir))
    return totals.select(format_record(["region", "weekday"], ["trips", "vehicles"]).alias("line"))


def projected_rating_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed landed rating lines projected by position to user_id, movie_id, stars."""
    lines = well_formed(tables.landed_lines(spark, data_dir), "ratings")
    split = lines.select(split_fields(F.col("text"), "::").alias("fields"))
    return project_fields(split, "fields", {"user_id": 0, "movie_id": 1, "stars": 2})


def last_genre_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre field of every well-formed landed film line: the last non-empty field from the third on."""
    lines = well_formed(tables.landed_lines(spark, data_dir), "movies")
    return lines.select("file_name", "line_no", last_field(split_fields(F.col("text"), "::"), 3).alias("genres"))


def exploded_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre token of every catalog row."""
    movies = genre_token_lists(spark, data_dir)
    return explode_tokens(movies, "tokens", "genre")


def film_means(ratings: DataFrame) -> DataFrame:
    """Mean of the non-null ratings per movie_id."""
    return avg_by_key(ratings.where(F.col("rating").isNotNull()), ["movie_id"], "rating")


def labelled_film_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film means joined full outer with one title per id (the greatest)."""
    return join_labels(film_means(tables.ratings(spark, data_dir)), tables.movies(spark, data_dir),
                       "movie_id", "title", "full")


def ratings_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per movie_id, any rating."""
    return count_by_key(tables.ratings(spark, data_dir), ["movie_id"], "n")


def trip_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-bit trip and vehicle sums per region over all reports."""
    return sum_by_keys(tables.trips(spark, data_dir), ["region"], ["trips", "vehicles"])


def mean_rating_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-null integer ratings per movie_id, as a double."""
    return film_means(tables.ratings(spark, data_dir))


def mean_rating_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-null double ratings per video category (null category included)."""
    return avg_by_key(tables.videos(spark, data_dir), ["category"], "rating")


def _titled_means(spark: SparkSession, data_dir: str) -> DataFrame:
    means = film_means(tables.ratings(spark, data_dir))
    return join_labels(means, tables.movies(spark, data_dir), "movie_id", "title", "inner").where(
        F.col("title").isNotNull())


def distinct_title_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """(title, mean) pairs of titled films, equal pairs collapsed."""
    return distinct_scores(_titled_means(spark, data_dir), "title", "avg_rating")


def best_title_means(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best distinct (title, mean) pairs, best first."""
    return top_k(distinct_title_means(spark, data_dir), "title", "avg_rating", k)


def best_title_means_ascending(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best distinct (title, mean) pairs, lowest mean first."""
    return top_k_ascending(distinct_title_means(spark, data_dir), "title", "avg_rating", k)


def weekday_totals_in_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday trip totals ordered by the bytes of 'region,DAY'."""
    return sort_by_key(weekday_totals(tables.trips(spark, data_dir)), ["region", "weekday"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

GENRE_TOKEN_LISTS_SQL = """
SELECT movie_id, coalesce(list_filter(string_split(genres, '|'), lambda x: x <> ''), CAST([] AS VARCHAR[])) AS tokens
FROM movies"""

TRIP_WEEKDAY_LABELS_SQL = """
SELECT region, trip_date, ['SUN','MON','TUE','WED','THR','FRI','SAT'][dayofweek(trip_date) + 1] AS weekday
FROM trips WHERE trip_date IS NOT NULL"""

WEEKDAY_TOTAL_LINES_SQL = """
SELECT region || ',' || ['SUN','MON','TUE','WED','THR','FRI','SAT'][dayofweek(trip_date) + 1] || chr(9)
  || coalesce(CAST(CAST(sum(trips) AS BIGINT) AS VARCHAR), '') || ',' || coalesce(CAST(CAST(sum(vehicles) AS BIGINT) AS VARCHAR), '') AS line
FROM trips WHERE trip_date IS NOT NULL GROUP BY region, dayofweek(trip_date)"""

EXPLODED_GENRES_SQL = """
SELECT movie_id, genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) WHERE genre <> ''"""

RATINGS_PER_FILM_SQL = "SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id"

TRIP_SUMS_SQL = """
SELECT region, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(vehicles) AS BIGINT) AS vehicles FROM trips GROUP BY region"""

MEAN_RATING_PER_FILM_SQL = """
SELECT movie_id, avg(rating) AS avg_rating FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id"""

MEAN_RATING_PER_CATEGORY_SQL = "SELECT category, avg(rating) AS avg_rating FROM videos GROUP BY category"

LABELLED_FILM_MEANS_SQL = """
SELECT coalesce(r.movie_id, m.movie_id) AS movie_id, r.avg_rating, m.title
FROM (SELECT movie_id, avg(rating) AS avg_rating FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id) r
FULL JOIN (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id) m ON r.movie_id = m.movie_id"""

DISTINCT_TITLE_MEANS_SQL = """
SELECT DISTINCT m.title, r.avg_rating
FROM (SELECT movie_id, avg(rating) AS avg_rating FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id) r
JOIN (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id) m USING (movie_id)
WHERE m.title IS NOT NULL"""

BEST_TITLE_MEANS_SQL = DISTINCT_TITLE_MEANS_SQL + "\nORDER BY avg_rating DESC, title LIMIT 10"

WEEKDAY_TOTALS_IN_KEY_ORDER_SQL = """
SELECT region, ['SUN','MON','TUE','WED','THR','FRI','SAT'][dayofweek(trip_date) + 1] AS weekday,
  CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(vehicles) AS BIGINT) AS vehicles
FROM trips WHERE trip_date IS NOT NULL GROUP BY 1, 2"""
