"""Film catalog and rating jobs. Each public job takes ``(spark, data_dir)``.

The ratings table is the large one and is skewed (a single film or rater
can hold a large share of rows). The jobs therefore reduce ratings with
map-side-combinable aggregates (count, sum, min, max) keyed by film, rater
or both before any join, and join only those compact totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import tokenize, trim_white
from tallyframe.functions.time import month_start, utc_date, week_start
from tallyframe.operators.dedup import latest_per_key
from tallyframe.operators.pairs import pair_sums
from tallyframe.operators.ranking import check_k, top_k_ascending, top_k_per_group
from tallyframe.operators.relational import count_by_key
from tallyframe.operators.sessions import sessionize
from tallyframe.plans.catalog import (
    current_ratings,
    film_genres,
    film_titles,
    per_film_totals,
    release_year,
    valid_ratings,
)
from tallyframe.sinks import add_rows, overwrite_table
from tallyframe.sources import tables


# ---------------------------------------------------------------- catalog

def count_genres(movies: DataFrame) -> DataFrame:
    """Genre token occurrences over all catalog rows: genre, n."""
    tokens = movies.select(F.explode(tokenize(F.col("genres"), "|")).alias("genre"))
    return count_by_key(tokens, ["genre"], "n")


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of genre occurrences in the film catalog, one row per genre."""
    return count_genres(tables.movies(spark, data_dir))


def clean_catalog(movies: DataFrame) -> DataFrame:
    """One row per movie_id: greatest title and the sorted distinct genre tokens."""
    genres = film_genres(movies).groupBy("movie_id").agg(F.array_sort(F.collect_list("genre")).alias("genres"))
    return (
        film_titles(movies).join(genres, "movie_id", "left")
        .select("movie_id", "title", F.coalesce("genres", F.array().cast("array<string>")).alias("genres"))
    )


def movie_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge catalog deliveries into a clean catalog with one row per film id."""
    return clean_catalog(tables.movies(spark, data_dir))


def conflicting_titles(movies: DataFrame) -> DataFrame:
    """Film ids delivered with two or more distinct non-null titles."""
    pairs = movies.where(F.col("title").isNotNull()).select("movie_id", "title").distinct()
    return (
        pairs.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_titles"), F.array_sort(F.collect_list("title")).alias("titles"))
        .where(F.col("n_titles") >= 2)
    )


def conflicting_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find film ids delivered with more than one distinct title."""
    return conflicting_titles(tables.movies(spark, data_dir))


def genre_variants(movies: DataFrame) -> DataFrame:
    """Genre spellings equal after trimming white space and lower-casing."""
    tokens = tokenize(F.col("genres"), "|")
    norm = F.array_distinct(F.transform(tokens, lambda t: F.lower(trim_white(t))))
    rows_per_form = movies.select(F.explode(norm).alias("normalized")).groupBy("normalized").agg(
        F.count(F.lit(1)).alias("n_rows"))
    variants = (
        movies.select(F.explode(tokens).alias("token")).distinct()
        .groupBy(F.lower(trim_white(F.col("token"))).alias("normalized"))
        .agg(F.array_sort(F.collect_list("token")).alias("variants"))
        .where(F.size("variants") >= 2)
    )
    return variants.join(rows_per_form, "normalized").select("normalized", "variants", "n_rows")


def genre_token_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genre spellings that differ only by case or surrounding spaces."""
    return genre_variants(tables.movies(spark, data_dir))


def genre_pair_counts(movies: DataFrame) -> DataFrame:
    """Films per unordered pair of genres they carry together.

    Pairs are formed within one film's distinct genre set, whose size is
    bounded by the genre vocabulary, not by the data volume.
    """
    g = film_genres(movies)
    a = g.select("movie_id", F.col("genre").alias("genre_a"))
    b = g.select("movie_id", F.col("genre").alias("genre_b"))
    return (
        a.join(b, "movie_id").where(F.col("genre_a") < F.col("genre_b"))
        .groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("n_movies"))
    )


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many films carry each pair of genres together."""
    return genre_pair_counts(tables.movies(spark, data_dir))


# ---------------------------------------------------------------- ratings x catalog

def top_rated(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k (title, mean) rows with the highest mean rating, lowest mean first.

    Means use every non-null rating as stored; titles are the greatest per id;
    rows equal in (title, mean) collapse before ranking.
    """
    check_k(k)
    means = ratings.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    titled = film_titles(movies).where(F.col("title").isNotNull())
    scored = means.join(titled, "movie_id").select("title", "avg_rating").distinct()
    return top_k_ascending(scored, "title", "avg_rating", k)


def top_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k films with the highest mean rating, with their titles."""
    return top_rated(tables.movies(spark, data_dir), tables.ratings(spark, data_dir), k)


def rating_coverage(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Full outer match of per-film rating means with catalog titles."""
    stats = ratings.groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"), F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    return (
        stats.join(film_titles(movies), "movie_id", "full")
        .select("movie_id", "title", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "avg_rating")
    )


def movie_rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match per-film mean ratings with catalog titles, keeping both unmatched sides."""
    return rating_coverage(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def current_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each rater's current rating per film, replacing older ratings with newer ones."""
    return current_ratings(tables.ratings(spark, data_dir))


def quality_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count each defect kind in the ratings: issue, n (always six rows).

    Only the count of exact repeats groups whole rows. The others read and
    shuffle just the columns they need, combined map-side.
    """
    r = F.col("rating")
    gap_us = F.unix_micros("received_at") - F.unix_micros("rated_at")
    simple = ratings.agg(
        F.count_if(r.isNull()).alias("null_rating"), F.count_if(~r.between(1, 5)).alias("out_of_range"),
        F.count_if(gap_us > 3600 * 1_000_000).alias("late"),
    ).select(F.expr("stack(3, 'null_rating', null_rating, 'out_of_range', out_of_range, 'late', late) as (issue, n)"))

    def total(issue: str, counts: DataFrame, n: Column) -> DataFrame:
        return counts.agg(F.coalesce(F.sum(n), F.lit(0)).alias("n")).select(F.lit(issue).alias("issue"), "n")

    c = F.count(F.lit(1)).alias("c")
    copies = ratings.groupBy(*ratings.columns).agg(c)
    orphans = ratings.groupBy("movie_id").agg(c).join(movies.select("movie_id").distinct(), "movie_id", "left_anti")
    latest = F.max("rated_at").over(Window.partitionBy("user_id", "movie_id"))
    older = (ratings.where(r.between(1, 5)).groupBy("user_id", "movie_id", "rated_at").agg(c)
             .withColumn("latest", latest).where("rated_at < latest"))
    return (simple.unionByName(total("exact_repeat", copies, F.col("c") - 1))
            .unionByName(total("orphan_movie", orphans, F.col("c"))).unionByName(total("superseded", older, F.col("c"))))


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each kind of defect in the ratings table."""
    return quality_counts(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every ratings row with ``reason``: the first failed check, or null when accepted."""
    known = movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    r = F.col("rating")
    return (
        ratings.join(known, "movie_id", "left")
        .withColumn("reason", F.when(r.isNull(), F.lit("null_rating"))
                    .when(~r.between(1, 5), F.lit("out_of_range"))
                    .when(F.col("_known").isNull(), F.lit("orphan_movie")))
        .select(*ratings.columns, "reason")
    )


def ratings_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows rejected by validation, with the reason."""
    checked = validate_ratings(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))
    return checked.where(F.col("reason").isNotNull())


def film_stats(ratings: DataFrame) -> DataFrame:
    """Per film over valid ratings: count, distinct raters, mean, min, max."""
    return valid_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_raters"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: valid ratings, raters, and the mean, lowest and highest rating."""
    return film_stats(tables.ratings(spark, data_dir))


def genre_means(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Valid-rating count and mean per genre; each rating counts once per genre of its film."""
    return (
        per_film_totals(ratings).join(film_genres(movies), "movie_id")
        .groupBy("genre").agg(F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating"))
    )


def genre_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and rating count per genre."""
    return genre_means(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def _film_scores(ratings: DataFrame, min_ratings: int) -> DataFrame:
    return (
        per_film_totals(ratings).where(F.col("n") >= min_ratings)
        .select("movie_id", F.col("n").alias("n_ratings"), (F.col("s") / F.col("n")).alias("avg_rating"))
    )


def best_per_genre(movies: DataFrame, ratings: DataFrame, k: int = 5, min_ratings: int = 20) -> DataFrame:
    """Top k films per genre by mean (then movie_id) among films with enough valid ratings."""
    scored = _film_scores(ratings, min_ratings).join(film_genres(movies), "movie_id")
    ranked = top_k_per_group(scored, ["genre"], [F.col("avg_rating").desc(), F.col("movie_id").asc()], k)
    return ranked.select("genre", F.col("rank").cast("int"), "movie_id", "n_ratings", "avg_rating")


def top_movies_per_genre(spark: SparkSession, data_dir: str, k: int = 5, min_ratings: int = 20) -> DataFrame:
    """The k best-rated films within each genre, among films with enough ratings."""
    return best_per_genre(tables.movies(spark, data_dir), tables.ratings(spark, data_dir), k, min_ratings)


def best_with_min_votes(movies: DataFrame, ratings: DataFrame, k: int = 10, min_ratings: int = 100) -> DataFrame:
    """The k highest-mean films with at least ``min_ratings`` valid ratings, with titles."""
    check_k(k)
    best = _film_scores(ratings, min_ratings).orderBy(F.col("avg_rating").desc(), F.col("movie_id").asc()).limit(k)
    return best.join(film_titles(movies), "movie_id", "left").select("movie_id", "title", "n_ratings", "avg_rating")


def top_movies_min_votes(spark: SparkSession, data_dir: str, k: int = 10, min_ratings: int = 100) -> DataFrame:
    """The k highest-rated films among those with at least a minimum number of ratings."""
    return best_with_min_votes(tables.movies(spark, data_dir), tables.ratings(spark, data_dir), k, min_ratings)


def most_rated(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k films with the most valid ratings, with titles."""
    check_k(k)
    best = (per_film_totals(ratings).select("movie_id", F.col("n").alias("n_ratings"))
            .orderBy(F.col("n_ratings").desc(), F.col("movie_id").asc()).limit(k))
    return best.join(film_titles(movies), "movie_id", "left").select("movie_id", "title", "n_ratings")


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k films with the most valid ratings."""
    return most_rated(tables.movies(spark, data_dir), tables.ratings(spark, data_dir), k)


def never_rated(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog films with no ratings row at all, with their titles."""
    rated = ratings.select("movie_id").distinct()
    return film_titles(movies).join(rated, "movie_id", "left_anti")


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog films that have no rating row at all."""
    return never_rated(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def orphan_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per film id missing from the catalog: rows, raters, first and last rating time."""
    per_film = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("user_id").alias("n_raters"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    return per_film.join(movies.select("movie_id").distinct(), "movie_id", "left_anti")


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings that point at films missing from the catalog, summarized per film id."""
    return orphan_summary(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def median_per_film(ratings: DataFrame) -> DataFrame:
    """Exact median of valid ratings per film from a per-star histogram.

    Ratings take five values, so each film reduces to at most five
    (star, count) rows before any ordering: a film with a third of all
    rows costs no more than any other.
    """
    hist = valid_ratings(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    film = Window.partitionBy("movie_id")
    cum = F.sum("c").over(film.orderBy("rating").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    h = hist.withColumn("cum", cum).withColumn("n", F.sum("c").over(film))
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    return h.groupBy("movie_id").agg(
        F.first("n").alias("n_ratings"),
        ((F.min(F.when(F.col("cum") >= lo, F.col("rating"))) + F.min(F.when(F.col("cum") >= hi, F.col("rating"))))
         / 2.0).alias("median_rating"),
    )


def movie_rating_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median rating per film."""
    return median_per_film(tables.ratings(spark, data_dir))


def decade_means(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean valid rating by decade of release (year from the title)."""
    years = film_titles(movies).select("movie_id", release_year(F.col("title")).alias("year")).where(
        F.col("year").isNotNull())
    return (
        per_film_totals(ratings).join(years, "movie_id")
        .groupBy((F.col("year") - F.col("year") % 10).cast("int").alias("decade"))
        .agg(F.count(F.lit(1)).alias("n_movies"), F.sum("n").alias("n_ratings"),
             (F.sum("s") / F.sum("n")).alias("avg_rating"))
    )


def decade_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of films by decade of release."""
    return decade_means(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def monthly_trend(ratings: DataFrame) -> DataFrame:
    """Valid ratings, distinct raters and mean per UTC calendar month."""
    return (
        valid_ratings(ratings).withColumn("month", month_start(utc_date(F.col("rated_at"))))
        .groupBy("month").agg(F.count(F.lit(1)).alias("n_ratings"), F.countDistinct("user_id").alias("n_raters"),
                              F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings given, active raters and mean rating per calendar month."""
    return monthly_trend(tables.ratings(spark, data_dir))


def genre_month_means(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Valid-rating count and mean per (genre, UTC month)."""
    totals = per_film_totals(ratings, month_start(utc_date(F.col("rated_at"))).alias("month"))
    return (
        totals.join(film_genres(movies), "movie_id")
        .groupBy("genre", "month").agg(F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating"))
    )


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean per genre and calendar month."""
    return genre_month_means(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def genre_year_totals(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Counts and means by (genre, release year), per genre, and overall.

    The overall row counts each rating of a catalog film with a genre once,
    not once per genre, so it is computed from per-film totals directly.
    """
    films = film_titles(movies).select("movie_id", release_year(F.col("title")).alias("release_year"))
    totals = per_film_totals(ratings)
    by_genre = totals.join(film_genres(movies), "movie_id").join(films, "movie_id")
    sets = (
        by_genre.rollup("genre", "release_year")
        .agg(F.grouping_id().alias("gid"), F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating"))
        .where(F.col("gid") < 3)
        .select(F.when(F.col("gid") == 0, F.lit("genre_year")).otherwise(F.lit("genre")).alias("level"),
                "genre", F.col("release_year").cast("int"), "n_ratings", "avg_rating")
    )
    genred = film_genres(movies).select("movie_id").distinct()
    overall = (
        totals.join(genred, "movie_id")
        .agg(F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating"))
        .where(F.col("n_ratings").isNotNull())
        .select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("genre"),
                F.lit(None).cast("int").alias("release_year"), "n_ratings", "avg_rating")
    )
    return sets.unionByName(overall)


def genre_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating counts and means by genre and release year, with subtotals and a grand total."""
    return genre_year_totals(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


# ---------------------------------------------------------------- raters

def rater_stats(ratings: DataFrame) -> DataFrame:
    """Per rater over valid ratings: count, distinct films, mean, first and last time."""
    return valid_ratings(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater: ratings, distinct films, mean rating, first and last rating time."""
    return rater_stats(tables.ratings(spark, data_dir))


def favorite_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each rater's most-rated genre; ties to the higher mean, then the smaller genre."""
    per_genre = (
        per_film_totals(ratings, "user_id").join(film_genres(movies), "movie_id")
        .groupBy("user_id", "genre").agg(F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating"))
    )
    best = top_k_per_group(
        per_genre, ["user_id"],
        [F.col("n_ratings").desc(), F.col("avg_rating").desc(), F.col("genre").asc()], 1)
    return best.select("user_id", "genre", "n_ratings", "avg_rating")


def user_favorite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rater, the genre they rated most often."""
    return favorite_genre(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def rater_sessions(ratings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each rater's activity split by gaps longer than ``gap_minutes``."""
    return sessionize(ratings, "user_id", "rated_at", gap_minutes * 60,
                      measures={"n_rows": F.count(F.lit(1)), "n_movies": F.countDistinct("movie_id")},
                      distinct_rows=True)


def user_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each rater's activity into sessions split by thirty silent minutes."""
    return rater_sessions(tables.ratings(spark, data_dir))


# ---------------------------------------------------------------- time series

def rolling_film_means(ratings: DataFrame, days: int = 30) -> DataFrame:
    """Per film and rated day: count and mean of valid ratings over the trailing ``days`` days.

    Ratings are first reduced to one row per (film, day); the window then
    spans at most one row per calendar day of the film.
    """
    daily = per_film_totals(ratings, utc_date(F.col("rated_at")).alias("day"))
    w = (Window.partitionBy("movie_id").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), Window.currentRow))
    return daily.select(
        "movie_id", "day",
        F.sum("n").over(w).alias("n_30d"),
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("avg_30d"),
    )


def movie_rolling_mean_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film and rated day, count and mean over the trailing thirty days."""
    return rolling_film_means(tables.ratings(spark, data_dir))


def weekly_top_films(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k most-rated films of each Monday-based UTC week."""
    weekly = per_film_totals(ratings, week_start(utc_date(F.col("rated_at"))).alias("week_start"))
    ranked = top_k_per_group(weekly, ["week_start"], [F.col("n").desc(), F.col("movie_id").asc()], k)
    return ranked.select("week_start", F.col("rank").cast("int"), "movie_id", F.col("n").alias("n_ratings"))


def movie_weekly_rank(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most-rated films of every week."""
    return weekly_top_films(tables.ratings(spark, data_dir), k)


def film_similarity(ratings: DataFrame, min_common: int = 20) -> DataFrame:
    """Cosine similarity of films over common raters' current ratings, for pairs with
    at least ``min_common`` common raters."""
    current = current_ratings(ratings).select("user_id", "movie_id", F.col("rating").cast("tinyint").alias("r"))
    sums = pair_sums(current, "user_id", "movie_id", "r", min_groups=min_common)
    return sums.select(
        F.col("a").alias("movie_a"), F.col("b").alias("movie_b"), F.col("n").alias("n_common"),
        (F.col("dot") / F.sqrt(F.col("sum_aa") * F.col("sum_bb"))).alias("similarity"))


def similar_movie_pairs(spark: SparkSession, data_dir: str, min_common: int = 20) -> DataFrame:
    """Cosine similarity between films over the raters they share."""
    return film_similarity(tables.ratings(spark, data_dir), min_common)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states a job's result over the tables registered as views under
# their own names; the tests compare the Spark job with it.

_GENRE_TOKENS = """SELECT movie_id, genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
 WHERE genre <> ''"""
_FILM_GENRES = f"SELECT DISTINCT movie_id, genre FROM ({_GENRE_TOKENS})"
_VALID = "SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5"
_UTC_DAY = "(DATE '1970-01-01' + CAST(floor(epoch(rated_at) / 86400) AS INTEGER))"
_TITLES = "SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id"
_CURRENT = """SELECT user_id, movie_id, arg_max(rating, (rated_at, received_at, rating)) AS rating,
 max(rated_at) AS rated_at FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY user_id, movie_id"""
_YEARS = f"""SELECT movie_id, title, CASE WHEN regexp_matches(trim(title), '\\(([0-9]{{4}})\\)$')
 THEN CAST(regexp_extract(trim(title), '\\(([0-9]{{4}})\\)$', 1) AS INTEGER) END AS release_year FROM ({_TITLES})"""

GENRE_COUNTS_SQL = f"SELECT genre, count(*) AS n FROM ({_GENRE_TOKENS}) GROUP BY genre"

TOP_RATED_MOVIES_SQL = f"""
SELECT DISTINCT m.title, r.avg_rating
FROM (SELECT movie_id, avg(rating) AS avg_rating FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id) r
JOIN ({_TITLES}) m USING (movie_id)
WHERE m.title IS NOT NULL
ORDER BY avg_rating DESC, title LIMIT 10"""

MOVIE_RATING_COVERAGE_SQL = f"""
SELECT coalesce(r.movie_id, m.movie_id) AS movie_id, m.title, coalesce(r.n_ratings, 0) AS n_ratings, r.avg_rating
FROM (SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id) r
FULL JOIN ({_TITLES}) m ON r.movie_id = m.movie_id"""

MOVIE_CATALOG_UPSERT_SQL = f"""
SELECT t.movie_id, t.title, coalesce(g.genres, CAST([] AS VARCHAR[])) AS genres
FROM ({_TITLES}) t
LEFT JOIN (SELECT movie_id, list_sort(list(genre)) AS genres FROM ({_FILM_GENRES}) GROUP BY movie_id) g USING (movie_id)"""

CURRENT_USER_RATINGS_SQL = _CURRENT

RATING_QUALITY_REPORT_SQL = """
SELECT 'null_rating' AS issue, count(*) AS n FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'out_of_range', count(*) FROM ratings WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5
UNION ALL SELECT 'orphan_movie', count(*) FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)
UNION ALL SELECT 'exact_repeat', CAST(coalesce(sum(c - 1), 0) AS BIGINT)
  FROM (SELECT count(*) AS c FROM ratings GROUP BY user_id, movie_id, rating, rated_at, received_at)
UNION ALL SELECT 'superseded', count(*) FROM ratings v WHERE v.rating BETWEEN 1 AND 5 AND EXISTS (
  SELECT 1 FROM ratings w WHERE w.user_id = v.user_id AND w.movie_id = v.movie_id
  AND w.rating BETWEEN 1 AND 5 AND w.rated_at > v.rated_at)
UNION ALL SELECT 'late', count(*) FROM ratings WHERE received_at > rated_at + INTERVAL 1 HOUR"""

RATINGS_VALIDATION_QUARANTINE_SQL = """
SELECT user_id, movie_id, rating, rated_at, received_at,
  CASE WHEN rating IS NULL THEN 'null_rating' WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range'
  ELSE 'orphan_movie' END AS reason
FROM ratings
WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5 OR movie_id NOT IN (SELECT movie_id FROM movies)"""

CONFLICTING_MOVIE_IDS_SQL = """
SELECT movie_id, count(*) AS n_titles, list_sort(list(title)) AS titles
FROM (SELECT DISTINCT movie_id, title FROM movies WHERE title IS NOT NULL)
GROUP BY movie_id HAVING count(*) >= 2"""

GENRE_TOKEN_VARIANTS_SQL = """
WITH t AS (SELECT row_number() OVER () AS rid, genres FROM movies),
tok AS (SELECT rid, tok FROM (SELECT rid, unnest(string_split(genres, '|')) AS tok FROM t) WHERE tok <> ''),
n AS (SELECT rid, tok, lower(regexp_replace(tok, '^\\s+|\\s+$', '', 'g')) AS normalized FROM tok)
SELECT normalized, list_sort(list(DISTINCT tok)) AS variants, count(DISTINCT rid) AS n_rows
FROM n GROUP BY normalized HAVING count(DISTINCT tok) >= 2"""

GENRE_PAIRS_SQL = f"""
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies
FROM ({_FILM_GENRES}) a JOIN ({_FILM_GENRES}) b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2"""

MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters, avg(rating) AS avg_rating,
  min(rating) AS min_rating, max(rating) AS max_rating FROM ({_VALID}) GROUP BY movie_id"""

GENRE_RATING_MEANS_SQL = f"""
SELECT genre, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ({_VALID}) v JOIN ({_FILM_GENRES}) g USING (movie_id) GROUP BY genre"""

_FILM_SCORES = f"SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ({_VALID}) GROUP BY movie_id"

TOP_MOVIES_PER_GENRE_SQL = f"""
SELECT genre, rank, movie_id, n_ratings, avg_rating FROM (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
    movie_id, n_ratings, avg_rating
  FROM ({_FILM_SCORES}) s JOIN ({_FILM_GENRES}) g USING (movie_id) WHERE n_ratings >= 20)
WHERE rank <= 5"""

TOP_MOVIES_MIN_VOTES_SQL = f"""
SELECT s.movie_id, t.title, s.n_ratings, s.avg_rating
FROM (SELECT * FROM ({_FILM_SCORES}) WHERE n_ratings >= 100 ORDER BY avg_rating DESC, movie_id LIMIT 10) s
LEFT JOIN ({_TITLES}) t USING (movie_id)"""

MOST_RATED_MOVIES_SQL = f"""
SELECT s.movie_id, t.title, s.n_ratings
FROM (SELECT movie_id, n_ratings FROM ({_FILM_SCORES}) ORDER BY n_ratings DESC, movie_id LIMIT 10) s
LEFT JOIN ({_TITLES}) t USING (movie_id)"""

UNRATED_MOVIES_SQL = """
SELECT movie_id, max(title) AS title FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings) GROUP BY movie_id"""

ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_raters,
  min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""

MOVIE_RATING_MEDIAN_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, CAST(median(rating) AS DOUBLE) AS median_rating
FROM ({_VALID}) GROUP BY movie_id"""

DECADE_RATING_MEANS_SQL = f"""
SELECT CAST(release_year - release_year % 10 AS INTEGER) AS decade, count(DISTINCT movie_id) AS n_movies,
  count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ({_VALID}) v JOIN ({_YEARS}) y USING (movie_id) WHERE release_year IS NOT NULL GROUP BY 1"""

MONTHLY_RATING_TREND_SQL = f"""
SELECT CAST(date_trunc('month', {_UTC_DAY}) AS DATE) AS month, count(*) AS n_ratings,
  count(DISTINCT user_id) AS n_raters, avg(rating) AS avg_rating FROM ({_VALID}) GROUP BY 1"""

GENRE_MONTHLY_TREND_SQL = f"""
SELECT genre, CAST(date_trunc('month', {_UTC_DAY}) AS DATE) AS month, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ({_VALID}) v JOIN ({_FILM_GENRES}) g USING (movie_id) GROUP BY 1, 2"""

GENRE_YEAR_ROLLUP_SQL = f"""
WITH j AS (SELECT g.genre, y.release_year, v.rating, v.movie_id
           FROM ({_VALID}) v JOIN ({_FILM_GENRES}) g USING (movie_id) JOIN ({_YEARS}) y USING (movie_id))
SELECT 'genre_year' AS level, genre, release_year, count(*) AS n_ratings, avg(rating) AS avg_rating
  FROM j GROUP BY genre, release_year
UNION ALL SELECT 'genre', genre, CAST(NULL AS INTEGER), count(*), avg(rating) FROM j GROUP BY genre
UNION ALL SELECT 'all', CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), count(*), avg(rating)
  FROM ({_VALID}) v WHERE movie_id IN (SELECT movie_id FROM ({_FILM_GENRES}))
  HAVING count(*) > 0"""

USER_ACTIVITY_STATS_SQL = f"""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
  min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at FROM ({_VALID}) GROUP BY user_id"""

USER_FAVORITE_GENRE_SQL = f"""
SELECT user_id, genre, n_ratings, avg_rating FROM (
  SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS avg_rating,
    row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, avg(rating) DESC, genre) AS rn
  FROM ({_VALID}) v JOIN ({_FILM_GENRES}) g USING (movie_id) GROUP BY user_id, genre)
WHERE rn = 1"""

USER_RATING_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM ratings),
o AS (SELECT user_id, movie_id, rated_at,
        CASE WHEN lag(rated_at) OVER w IS NULL OR rated_at - lag(rated_at) OVER w > INTERVAL 30 MINUTE
        THEN 1 ELSE 0 END AS s
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY rated_at, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(*) AS n_rows,
  count(DISTINCT movie_id) AS n_movies FROM g GROUP BY user_id, sid"""

MOVIE_ROLLING_MEAN_30D_SQL = f"""
WITH d AS (SELECT movie_id, {_UTC_DAY} AS day, count(*) AS n, sum(rating) AS s FROM ({_VALID}) GROUP BY 1, 2)
SELECT a.movie_id, a.day, CAST(sum(b.n) AS BIGINT) AS n_30d, CAST(sum(b.s) AS DOUBLE) / sum(b.n) AS avg_30d
FROM d a JOIN d b ON a.movie_id = b.movie_id AND b.day BETWEEN a.day - 29 AND a.day GROUP BY 1, 2"""

MOVIE_WEEKLY_RANK_SQL = f"""
SELECT week_start, rank, movie_id, n_ratings FROM (
  SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, movie_id) AS INTEGER) AS rank,
    movie_id, count(*) AS n_ratings
  FROM (SELECT CAST(date_trunc('week', {_UTC_DAY}) AS DATE) AS week_start, movie_id FROM ({_VALID}))
  GROUP BY week_start, movie_id)
WHERE rank <= 10"""

SIMILAR_MOVIE_PAIRS_SQL = f"""
WITH c AS ({_CURRENT})
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_common,
  sum(a.rating * b.rating) / sqrt(sum(a.rating * a.rating) * sum(b.rating * b.rating)) AS similarity
FROM c a JOIN c b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2 HAVING count(*) >= 20"""


# ---------------------------------------------------------------- table writers

def merge_catalog(spark: SparkSession, table_path: str, movies: DataFrame) -> DataFrame:
    """Merge a catalog delivery into the clean catalog table keyed by movie_id.

    A film keeps its greatest title and all genres of all deliveries, so the table equals one
    clean-up over all of them. Merging the same delivery again leaves it unchanged.
    """
    return add_rows(spark, table_path, clean_catalog(movies), lambda stored: stored.groupBy("movie_id").agg(
        F.max("title").alias("title"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("genres")))).alias("genres")))


def merge_current_ratings(spark: SparkSession, table_path: str, ratings: DataFrame) -> DataFrame:
    """Merge ratings into the table of current ratings keyed by (user_id, movie_id).

    The latest rating counts (by rated_at, then received_at, then the greater
    rating); applying the same input twice changes nothing.
    """
    order = ["rated_at", "received_at", "rating"]
    cols = ["user_id", "movie_id", "rating", "rated_at", "received_at"]
    newest = lambda rows: latest_per_key(rows, ["user_id", "movie_id"], order, cols)
    return add_rows(spark, table_path, newest(valid_ratings(ratings).select(*cols)), newest)


def write_validated_ratings(ratings: DataFrame, movies: DataFrame, accepted_path: str, rejected_path: str) -> None:
    """Write accepted ratings and rejected ones with their reason, replacing earlier outputs."""
    checked = validate_ratings(ratings, movies)
    overwrite_table(checked.where(F.col("reason").isNull()).drop("reason"), accepted_path)
    overwrite_table(checked.where(F.col("reason").isNotNull()), rejected_path)


# ---------------------------------------------------------------- arrival delay

def arrival_delay(ratings: DataFrame) -> DataFrame:
    """Per UTC month of rated_at: rows, rows later than one hour and one day, mean and
    greatest delay in seconds between rated_at and received_at.

    The figures size the allowed lateness of the rating streams.
    """
    delay = (F.unix_micros("received_at") - F.unix_micros("rated_at")) / 1_000_000.0
    return (ratings.withColumn("month", month_start(utc_date(F.col("rated_at"))))
            .groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"),
                                  F.count(F.when(delay > 3600, 1)).alias("n_over_hour"),
                                  F.count(F.when(delay > 86400, 1)).alias("n_over_day"),
                                  F.avg(delay).alias("avg_delay_sec"), F.max(delay).alias("max_delay_sec")))


def rating_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rating rows arrive after they were given, per month."""
    return arrival_delay(tables.ratings(spark, data_dir))


RATING_ARRIVAL_DELAY_SQL = f"""
SELECT CAST(date_trunc('month', {_UTC_DAY}) AS DATE) AS month, count(*) AS n_rows,
  count(*) FILTER (WHERE epoch(received_at) - epoch(rated_at) > 3600) AS n_over_hour,
  count(*) FILTER (WHERE epoch(received_at) - epoch(rated_at) > 86400) AS n_over_day,
  avg(epoch(received_at) - epoch(rated_at)) AS avg_delay_sec, max(epoch(received_at) - epoch(rated_at)) AS max_delay_sec
FROM ratings GROUP BY 1"""
