"""Cheap one-pass estimates: distinct counts, quantiles, heavy hitters, samples.

All are mergeable aggregates (HLL sketches, per-star histograms, the
Greenwald-Khanna sketch behind ``percentile_approx``, exact counts), so
they combine map-side and a hot key costs one partial state per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.plans.catalog import film_genres, per_film_totals, valid_ratings
from tallyframe.plans.videos import latest_snapshots
from tallyframe.sources import tables


def distinct_raters_estimate(ratings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HLL sketch estimate of distinct raters per film (relative error about 1.04 / 2^(k/2)).

    The DataSketches HLL sketch stays a short list while a film has few
    raters and grows to at most 2^k registers, so partial sketches are small
    to shuffle; sketches also merge (``hll_union_agg``) across days or files.
    """
    sketch = F.hll_sketch_agg("user_id", lg_config_k)
    return ratings.groupBy("movie_id").agg(F.hll_sketch_estimate(sketch).alias("est_raters"))


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters of every film in one pass."""
    return distinct_raters_estimate(tables.ratings(spark, data_dir))


def histogram_quantiles(hist: DataFrame, group: str, value: str, count: str, qs: dict[str, float]) -> DataFrame:
    """Lower quantiles from a (group, value, count) histogram: the least value whose
    cumulative count reaches q * n. The window spans one group's distinct values."""
    w = Window.partitionBy(group).orderBy(value)
    h = (hist.withColumn("_cum", F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
         .withColumn("_n", F.sum(count).over(Window.partitionBy(group))))
    return h.groupBy(group).agg(
        F.first("_n").alias("n"),
        *[F.min(F.when(F.col("_cum") >= q * F.col("_n"), F.col(value))).alias(name) for name, q in qs.items()])


def genre_quartiles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Quartiles of valid ratings per genre (each rating once per genre of its film).

    Ratings take five values, so per-(genre, star) counts give the quantiles
    exactly at the cost of an approximate sketch.
    """
    per_star = per_film_totals(ratings, "rating").select("movie_id", "rating", "n")
    hist = per_star.join(film_genres(movies), "movie_id").groupBy("genre", "rating").agg(F.sum("n").alias("c"))
    q = histogram_quantiles(hist, "genre", "rating", "c", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return q.select("genre", F.col("n").alias("n_ratings"), F.col("p25").cast("int"), F.col("p50").cast("int"),
                    F.col("p75").cast("int"))


def approx_rating_quantiles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of ratings per genre."""
    return genre_quartiles(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def view_quantiles(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of views per category (rank error 1/accuracy)."""
    qs = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return (latest.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_videos"), qs.alias("_q"))
            .select("category", "n_videos", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_view_quantiles_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of views per category."""
    return view_quantiles(latest_snapshots(tables.videos(spark, data_dir)))


def heavy_hitters(ratings: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Films holding at least ``threshold`` of all valid ratings, with their share.

    Per-film counts combine map-side, so exact shares cost one aggregation. The
    total is a subquery over the same counts.
    """
    counts = per_film_totals(ratings).select("movie_id", "n")
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("movie_id", (F.col("n") / total).alias("est_share")).where(F.col("est_share") >= threshold)


def heavy_hitter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films that each take at least one percent of all valid ratings, with their share."""
    return heavy_hitters(tables.ratings(spark, data_dir))


def stratified_sample(ratings: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Independent Bernoulli sample of valid ratings, the same fraction per star level.

    ``ratings`` is read from Parquet. A hash of the seed, the file and the row's place there
    decides on a row, so the same input gives the same sample however a scan is split.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    draw = F.pmod(place, F.lit(1 << 53)) / float(1 << 53)
    return valid_ratings(ratings.select("*", draw.alias("_draw"))).where(F.col("_draw") < fraction).drop("_draw")


def stratified_rating_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A one-percent sample of valid ratings from each star level."""
    return stratified_sample(tables.ratings(spark, data_dir), fraction, seed)
