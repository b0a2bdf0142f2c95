"""Jobs over landed text files (the ``landed_lines`` table, one row per line).

Loads turn each kind of file into a typed table and set malformed lines
aside with a reason. Reports aggregate the well-formed lines and write
key/value text. Every line is parsed by one projection with no Python, and
each kind is selected with a filter Parquet can apply at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import format_record, weekday_label
from tallyframe.operators.ranking import check_k, top_k_ascending
from tallyframe.session import scratch_path
from tallyframe.sinks import overwrite_table, write_lines
from tallyframe.sources import tables
from tallyframe.sources.landed import classify_lines, load_kind


# ---------------------------------------------------------------- typed loads

def movie_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed film rows (genre list parsed) from landed film files."""
    return load_kind(tables.landed_lines(spark, data_dir), "movies")[0]


def rating_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows from landed rating files."""
    return load_kind(tables.landed_lines(spark, data_dir), "ratings")[0]


def trip_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip rows with parsed dates from landed trip files."""
    return load_kind(tables.landed_lines(spark, data_dir), "trips")[0]


def video_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed video rows from landed video files."""
    return load_kind(tables.landed_lines(spark, data_dir), "videos")[0]


def score_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed (label, score) rows read back from stored result files."""
    return load_kind(tables.landed_lines(spark, data_dir), "scores")[0]


def load_to_tables(lines: DataFrame, kind: str, typed_path: str, quarantine_path: str) -> None:
    """Write the typed rows and the quarantined lines of one kind, replacing earlier loads."""
    typed, quarantine = load_kind(lines, kind)
    overwrite_table(typed, typed_path)
    overwrite_table(quarantine, quarantine_path)


# ---------------------------------------------------------------- reports

def genre_report(lines: DataFrame) -> DataFrame:
    """Genre token occurrences over well-formed film lines: genre, n."""
    films, _ = load_kind(lines, "movies")
    return films.select(F.explode("genres").alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias("n"))


def movie_file_genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genre occurrences over all landed film files."""
    return genre_report(tables.landed_lines(spark, data_dir))


def trip_report(lines: DataFrame) -> DataFrame:
    """Trips and vehicles per (region, weekday) over well-formed trip lines."""
    trips, _ = load_kind(lines, "trips")
    return (trips.withColumn("weekday", weekday_label("trip_date")).groupBy("region", "weekday")
            .agg(F.sum(F.col("trips").cast("bigint")).alias("trips"),
                 F.sum(F.col("vehicles").cast("bigint")).alias("vehicles")))


def trip_file_weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total trips and vehicles per region and weekday over all landed trip files."""
    return trip_report(tables.landed_lines(spark, data_dir))


def film_file_top_movies(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k best (title, mean) from landed film and rating files, lowest mean first."""
    check_k(k)
    films, _ = load_kind(lines, "movies")
    ratings, _ = load_kind(lines, "ratings")
    titles = films.groupBy("movie_id").agg(F.max("title").alias("title"))
    means = ratings.groupBy("movie_id").agg(F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    scored = means.join(titles, "movie_id").select("title", "avg_rating").distinct()
    return top_k_ascending(scored, "title", "avg_rating", k)


def rating_file_top_movies_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k films with the highest mean rating from landed film and rating files."""
    return film_file_top_movies(tables.landed_lines(spark, data_dir), k)


def video_file_top_categories(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the highest mean rating from landed video files, lowest first."""
    check_k(k)
    videos, _ = load_kind(lines, "videos")
    means = videos.groupBy("category").agg(F.avg("rating").alias("avg_rating"))
    return top_k_ascending(means, "category", "avg_rating", k)


def video_file_top_categories_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k video categories with the highest mean rating from landed video files."""
    return video_file_top_categories(tables.landed_lines(spark, data_dir), k)


def stored_score_top_k(lines: DataFrame, k: int = 10) -> DataFrame:
    """Re-rank stored (label, score) lines: drop NaN, collapse repeats, keep the k best."""
    check_k(k)
    scores, _ = load_kind(lines, "scores")
    distinct = scores.where(~F.isnan("score")).select("label", "score").distinct()
    return top_k_ascending(distinct, "label", "score", k)


def stored_score_top_k_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank stored label-score result files and keep the k best labels."""
    return stored_score_top_k(tables.landed_lines(spark, data_dir), k)


def write_report(report: DataFrame, keys: list[str], values: list[str], path: str,
                 order: list[F.Column]) -> None:
    """Write a report as ``keys<TAB>values`` lines in ``order``, replacing earlier output."""
    lines = report.select(format_record(keys, values).alias("value"), *report.columns).orderBy(*order)
    write_lines(lines, "value", path)


def run_file_reports(lines: DataFrame, out_dir: str, k: int = 10) -> None:
    """Write the four file reports, the best stored scores and every kind's quarantine under ``out_dir``."""
    out = out_dir.rstrip("/")
    genres = genre_report(lines)
    write_report(genres, ["genre"], ["n"], f"{out}/genre_counts", [F.col("genre").cast("binary")])
    trips = trip_report(lines)
    write_report(trips, ["region", "weekday"], ["trips", "vehicles"], f"{out}/weekday_totals",
                 [F.concat_ws(",", "region", "weekday").cast("binary")])
    films = film_file_top_movies(lines, k)
    write_report(films, ["title"], ["avg_rating"], f"{out}/top_movies",
                 [F.col("avg_rating").asc(), F.col("title").cast("binary").asc()])
    cats = video_file_top_categories(lines, k)
    write_report(cats, ["category"], ["avg_rating"], f"{out}/top_categories",
                 [F.col("avg_rating").asc(), F.col("category").cast("binary").asc()])
    scores = stored_score_top_k(lines, k)
    write_report(scores, ["label"], ["score"], f"{out}/top_scores",
                 [F.col("score").asc(), F.col("label").cast("binary").asc()])
    quarantine = None
    for kind in ("movies", "ratings", "trips", "videos", "scores"):
        q = load_kind(lines, kind)[1]
        quarantine = q if quarantine is None else quarantine.unionByName(q)
    overwrite_table(quarantine, f"{out}/quarantine")


# ---------------------------------------------------------------- validation

def line_status(lines: DataFrame) -> DataFrame:
    """Every landed line with its kind and status: blank, ok or malformed."""
    return classify_lines(lines).select("file_name", "line_no", "kind", "status")


def landed_line_validation(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Classify every landed line by file kind and status, and write the malformed ones to the table ``quarantine``."""
    lines = tables.landed_lines(spark, data_dir)
    quarantine_malformed(lines, quarantine or scratch_path(spark, "malformed-lines"))
    return line_status(lines)


def file_summary(lines: DataFrame) -> DataFrame:
    """Per landed file: kind, line counts by status, and whether all non-empty lines end in CR."""
    classified = classify_lines(lines)
    st = F.col("status")
    return classified.groupBy("file_name").agg(
        F.first("kind").alias("kind"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(st == "blank", 1)).alias("blank"),
        F.count(F.when(st == "ok", 1)).alias("ok"),
        F.count(F.when(st == "malformed", 1)).alias("malformed"),
        F.coalesce(F.bool_and(F.when(F.col("line") != "", F.col("line").endswith("\r"))), F.lit(True)).alias("crlf"),
    )


def landed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, count its lines, blank lines, well-formed lines and malformed lines."""
    return file_summary(tables.landed_lines(spark, data_dir))


def quarantine_malformed(lines: DataFrame, path: str) -> None:
    """Write malformed lines with file name, line number, kind and reason to a table."""
    bad = classify_lines(lines).where(F.col("status") == "malformed").select(
        "file_name", "line_no", "kind", "reason", "line")
    overwrite_table(bad, path)
