"""Learned models: rating biases, matrix factorization, taste clusters, trip forecasts.

Training runs on Spark: the bias model solves its normal equations with
conjugate gradient over grouped aggregates,
factorization uses Spark ML's ALS, clustering Spark ML's KMeans and the
forecast per-region aggregates. Only scalars and convergence statistics
reach the driver. Iterative fits checkpoint to the session's checkpoint
folder so that a lost executor does not replay the whole history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import weekday_label
from tallyframe.operators.materialize import StepTables
from tallyframe.operators.ranking import check_k
from tallyframe.plans.catalog import clean_film_genres, current_ratings, film_titles, per_film_totals
from tallyframe.plans.trips import current_reports
from tallyframe.session import scratch_path
from tallyframe.sources import tables

TRAIN_CUTOFF = dt.datetime(2016, 7, 1, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- bias model

def fit_biases(data: DataFrame, reg: float = 10.0, tol: float = 1e-7, max_iter: int = 300
               ) -> tuple[float, DataFrame, DataFrame]:
    """Global mean plus regularized rater and film offsets.

    ``data``: user_id, movie_id, rating, one row per (user, film). With mu the
    mean rating, the offsets minimize
    sum (r - mu - b_u - b_i)^2 + reg * (sum b_u^2 + sum b_i^2), i.e. solve the
    normal equations (n_u + reg) b_u + sum_i b_i = sum_i (r - mu) and the
    same per film. Solved by conjugate gradient with a diagonal
    preconditioner. A step joins the rating pairs, which stay where they are, with the search direction
    and sums per rater and per film; the solver state (one row per rater and
    per film) is written as a step table, with the scalars CG needs observed
    by the same job. Returns (mu, user offsets [user_id, n, b_u],
    film offsets [movie_id, n, b_i]).
    """
    spark = data.sparkSession
    steps = StepTables(spark, "bias-model")
    pairs, stats = steps.write(data.select("user_id", "movie_id", F.col("rating").cast("double").alias("r")),
                               F.avg("r").alias("mu"), pinned=True)
    mu = stats["mu"]
    if mu is None:
        empty_u = pairs.select("user_id", F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("b_u")).limit(0)
        empty_i = pairs.select("movie_id", F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("b_i")).limit(0)
        return 0.0, empty_u, empty_i

    def side(key: str, tag: str) -> DataFrame:
        g = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("r") - mu).alias("rhs"))
        return g.select(F.lit(tag).alias("side"), F.col(key).alias("id"), "n", (F.col("n") + reg).alias("d"),
                        F.lit(0.0).alias("x"), F.col("rhs").alias("res"), (F.col("rhs") / (F.col("n") + reg)).alias("p"))

    by_film, by_user = (steps.deal(pairs.select("user_id", "movie_id"), key) for key in ("movie_id", "user_id"))

    # Each step writes one table: the state (x, res, p) with q = A p, and observes every sum
    # the update needs. With alpha = rz / (p.q), the next residual norm follows algebraically:
    # sum (res - alpha q)^2 / d = rz - 2 alpha sum(res q / d) + alpha^2 sum(q^2 / d).
    state = side("user_id", "u").unionByName(side("movie_id", "i"))
    alpha = beta = 0.0
    rz = None
    n_steps = 0
    for n_steps in range(1, max_iter + 1):
        if n_steps > 1:
            state = state.select("side", "id", "n", "d", (F.col("x") + alpha * F.col("p")).alias("x"),
                                 (F.col("res") - alpha * F.col("q")).alias("res"), "p")
            state = state.withColumn("p", F.col("res") / F.col("d") + beta * F.col("p"))
        # q = A p: the diagonal part plus the other side's direction summed over rated pairs.
        # The directions grow with the ratings, so they are dealt to the pairs, not sent whole to every task.
        film_p, user_p = (state.where(F.col("side") == side).select(F.col("id").alias(key), F.col("p").alias("o"))
                          .hint("shuffle_hash") for side, key in (("i", "movie_id"), ("u", "user_id")))
        sums = (by_film.join(film_p, "movie_id").groupBy(F.col("user_id").alias("id")).agg(F.sum("o").alias("s"))
                .select(F.lit("u").alias("side"), "id", "s")
                .unionByName(by_user.join(user_p, "user_id").groupBy(F.col("movie_id").alias("id"))
                             .agg(F.sum("o").alias("s")).select(F.lit("i").alias("side"), "id", "s")))
        with_q = (state.join(sums.hint("shuffle_hash"), ["side", "id"], "left")
                  .withColumn("q", F.col("d") * F.col("p") + F.coalesce("s", F.lit(0.0))).drop("s"))
        state, st = steps.step(
            with_q,
            F.sum(F.col("p") * F.col("q")).alias("pq"),
            F.sum(F.col("res") * F.col("res") / F.col("d")).alias("rz"),
            F.sum(F.col("res") * F.col("q") / F.col("d")).alias("rq"),
            F.sum(F.col("q") * F.col("q") / F.col("d")).alias("qq"),
            F.max(F.abs("p")).alias("pmax"),
        )
        rz = st["rz"] or 0.0
        if rz <= 0 or not st["pq"]:
            alpha = beta = 0.0
            break
        alpha = rz / st["pq"]
        rz_next = rz - 2 * alpha * st["rq"] + alpha * alpha * st["qq"]
        beta = max(rz_next, 0.0) / rz
        if alpha * (st["pmax"] or 0.0) < tol or rz_next <= 0:
            break
    else:
        raise RuntimeError(f"rater and film offsets did not settle in {max_iter} steps")
    state = steps.finish(state.select("side", "id", "n", (F.col("x") + alpha * F.col("p")).alias("x")))
    fit_biases.steps = n_steps
    return (mu,
            state.where(F.col("side") == "u").select(F.col("id").alias("user_id"), "n", F.col("x").alias("b_u")),
            state.where(F.col("side") == "i").select(F.col("id").alias("movie_id"), "n", F.col("x").alias("b_i")))


def bias_table(ratings: DataFrame, reg: float = 10.0) -> DataFrame:
    """The fitted offsets as rows: kind ('user' or 'movie'), id, n, bias."""
    _, user, film = fit_biases(current_ratings(ratings), reg)
    return (user.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "n", F.col("b_u").alias("bias"))
            .unionByName(film.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "n",
                                     F.col("b_i").alias("bias"))))


def rating_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline rating model: global mean plus regularized rater and film offsets."""
    return bias_table(tables.ratings(spark, data_dir))


# ---------------------------------------------------------------- factorization

def _als(rank: int = 8, reg: float = 1.0, iters: int = 6, seed: int = 7, col: str = "rating") -> ALS:
    return ALS(rank=rank, regParam=reg, maxIter=iters, seed=seed, userCol="user", itemCol="item",
               ratingCol=col, coldStartStrategy="nan", nonnegative=False, checkpointInterval=5)


def dense_ids(ids: DataFrame, name: str, number: str, parts: int = 1024) -> DataFrame:
    """Number the distinct ids in column ``name`` from 0, as the 32-bit numbers that ALS needs.

    Ids are numbered within hashed parts; only the sizes of the parts meet in one task.
    """
    split = ids.select(name).distinct().withColumn("_part", F.pmod(F.xxhash64(name), F.lit(parts)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = split.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("_part").orderBy(name)) - 1
    return (split.withColumn("_rank", rank).join(starts, "_part")
            .select(name, (F.col("_start") + F.col("_rank")).cast("int").alias(number)))


def stored_ratings(ratings: DataFrame) -> DataFrame:
    """Current ratings, written once for the several passes of a fit."""
    path = scratch_path(ratings.sparkSession, "current-ratings")
    current_ratings(ratings).write.parquet(path)
    return ratings.sparkSession.read.parquet(path)


def predict_later_ratings(ratings: DataFrame, cutoff: dt.datetime = TRAIN_CUTOFF) -> DataFrame:
    """Predict current ratings given on or after ``cutoff`` from those before it.

    prediction = mu + b_u + b_i + ALS factors fitted to the residuals of the
    bias model; only raters and films seen in training are predicted.
    """
    current = stored_ratings(ratings)
    train = current.where(F.col("rated_at") < F.lit(cutoff))
    test = (current.where(F.col("rated_at") >= F.lit(cutoff))
            .join(train.select("user_id").distinct(), "user_id", "left_semi")
            .join(train.select("movie_id").distinct(), "movie_id", "left_semi"))
    mu, user, film = fit_biases(train)
    resid = (train.join(user.select("user_id", "b_u"), "user_id").join(film.select("movie_id", "b_i"), "movie_id")
             .withColumn("resid", F.col("rating") - mu - F.col("b_u") - F.col("b_i")))
    users = dense_ids(user, "user_id", "user").checkpoint()
    items = dense_ids(film, "movie_id", "item").checkpoint()
    model = _als(col="resid").fit(resid.join(users, "user_id").join(items, "movie_id"))
    scored = model.transform(test.join(users, "user_id").join(items, "movie_id"))
    return (scored.join(user.select("user_id", "b_u"), "user_id").join(film.select("movie_id", "b_i"), "movie_id")
            .select("user_id", "movie_id", "rating",
                    (F.lit(mu) + F.col("b_u") + F.col("b_i")
                     + F.when(F.isnan("prediction"), 0.0).otherwise(F.col("prediction"))).alias("prediction")))


def rating_predictions_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rater and film factors from past ratings and predict later ratings."""
    return predict_later_ratings(tables.ratings(spark, data_dir))


def fit_tastes(ratings: DataFrame) -> tuple[ALSModel, DataFrame, DataFrame, float]:
    """Factors for current ratings less the mean and the rater's offset.

    Returns the model, raters (user_id, user, b_u), films (movie_id, item) and the mean.
    What a film is rated above others is part of its factors, so
    the order of factor scores is the order of predicted ratings.
    """
    current = stored_ratings(ratings)
    mu, user, film = fit_biases(current)
    users = user.select("user_id", "b_u").join(dense_ids(user, "user_id", "user"), "user_id").checkpoint()
    items = dense_ids(film, "movie_id", "item").checkpoint()
    rest = (current.join(users, "user_id").join(items, "movie_id")
            .withColumn("score", F.col("rating") - mu - F.col("b_u")))
    return _als(col="score", reg=0.3).fit(rest), users, items, mu


def recommend_unrated(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Top k films per rater among films they have not rated, by predicted rating."""
    check_k(k)
    model, users, items, mu = fit_tastes(ratings)
    return best_unrated(model, users, items, mu, movies, ratings, k)


#: Films that are sent to the raters at a time, and the sizes of one comparison inside a task.
FILM_BLOCK, TILE, RATERS = 1 << 17, 4096, 512


def keep_best(row: np.ndarray, score: np.ndarray, film: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores per row, equal ones by film id, in that order."""
    order = np.lexsort((film, -score, row))
    row, score, film = row[order], score[order], film[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], score[best], film[best]


def score_block(raters: pa.RecordBatch, ids: np.ndarray, factors: np.ndarray, lengths: np.ndarray, k: int) -> pa.RecordBatch:
    """Add a block of films, longest factors first, to the best unrated films that the raters have so far.

    A score is at most the product of both factors' lengths, so a rater skips the films whose
    length can't reach the k-th best score.
    """
    n = len(raters)
    taste = raters["features"].flatten().to_numpy().reshape(n, -1)
    reach = np.linalg.norm(taste.astype(float), axis=1) * (1 + 1e-5)
    size = lambda name: pc.fill_null(pc.list_value_length(raters[name]), 0).to_numpy(zero_copy_only=False)
    by_id = np.argsort(ids)
    rated_by, rated = np.repeat(np.arange(n), size("rated")), raters["rated"].flatten().to_numpy()
    at = by_id[np.minimum(np.searchsorted(ids, rated, sorter=by_id), len(ids) - 1)]
    here = ids[at] == rated
    order = np.argsort(at[here], kind="stable")
    at, rated_by = at[here][order], rated_by[here][order]
    best = (np.repeat(np.arange(n), size("films")), raters["scores"].flatten().to_numpy(), raters["films"].flatten().to_numpy())
    for first in range(0, len(ids), TILE):
        least = np.full(n, -np.inf, np.float32)
        held = np.bincount(best[0], minlength=n)
        full = held == k
        least[full] = best[1][np.cumsum(held)[full] - 1]
        open_ = np.flatnonzero(reach * lengths[first] >= least)
        if not len(open_):
            break
        scores = taste[open_] @ factors[first:first + TILE].T
        place = np.full(n, -1)
        place[open_] = np.arange(len(open_))
        inside = slice(*np.searchsorted(at, [first, first + TILE]))
        known = place[rated_by[inside]] >= 0
        scores[place[rated_by[inside]][known], at[inside][known] - first] = -np.inf
        if scores.shape[1] > k and not full.all():
            least[open_] = np.maximum(least[open_], np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero((scores >= least[open_, None]) & (scores > -np.inf))
        found = open_[row], scores[row, column], ids[first + column]
        best = keep_best(*(np.concatenate(x) for x in zip(best, found)), k)
    ends = pa.array(np.searchsorted(best[0], np.arange(n + 1)), pa.int32())
    lists = {"scores": pa.ListArray.from_arrays(ends, pa.array(best[1], pa.float32())),
             "films": pa.ListArray.from_arrays(ends, pa.array(best[2], pa.int64()))}
    return pa.RecordBatch.from_arrays([lists.get(c, raters[c]) for c in raters.schema.names], names=raters.schema.names)


def best_unrated(model: ALSModel, users: DataFrame, items: DataFrame, mu: float, movies: DataFrame,
                 ratings: DataFrame, k: int) -> DataFrame:
    """The k unrated films with the highest predicted rating per rater.

    Films go to the raters in blocks, those with the longest factors first. A rater is done
    when no later film can score higher than the k-th best so far, so the result is exact although most
    raters never meet most films. Any rating row marks a film as rated, whatever its value.
    """
    spark = ratings.sparkSession
    path = scratch_path(spark, "best-unrated")
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    (model.itemFactors.withColumnRenamed("id", "item").join(items, "item")
     .select("movie_id", "features", length.alias("length")).write.parquet(f"{path}/films"))
    films = spark.read.parquet(f"{path}/films")
    rated = ratings.groupBy("user_id").agg(F.collect_set("movie_id").alias("rated"))
    pending = (model.userFactors.withColumnRenamed("id", "user").join(users, "user").join(rated, "user_id")
               .select("user_id", "b_u", "features", "rated", F.array().cast("array<float>").alias("scores"),
                       F.array().cast("array<bigint>").alias("films")))
    found, left, step = [], films, 0
    block = left.orderBy(F.desc("length"), "movie_id").limit(FILM_BLOCK).toArrow().combine_chunks()
    while len(block):
        ids, lengths = (block[c].to_numpy() for c in ("movie_id", "length"))
        factors = block["features"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)

        def score(batches: Iterator[pa.RecordBatch], block: tuple = (ids, factors, lengths)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, len(batch), RATERS):
                    yield score_block(batch.slice(first, RATERS), *block, k)

        pending.mapInArrow(score, pending.schema).write.parquet(f"{path}/raters-{step}")
        scored = spark.read.parquet(f"{path}/raters-{step}")
        last = F.lit(float(lengths[-1]))
        left = films.where((F.col("length") < last) | ((F.col("length") == last) & (F.col("movie_id") > int(ids[-1]))))
        block = left.orderBy(F.desc("length"), "movie_id").limit(FILM_BLOCK).toArrow().combine_chunks()
        reach = length * (1 + 1e-5) * (float(block["length"][0].as_py()) if len(block) else 0.0)
        is_open = (F.size("films") < k) | (reach >= F.element_at("scores", -1)) if len(block) else F.lit(False)
        found.append(scored.where(~is_open).select("user_id", "b_u", "scores", "films"))
        pending, step = scored.where(is_open), step + 1
        if len(block) and pending.isEmpty():
            break
    if not found:
        found = [pending.select("user_id", "b_u", "scores", "films")]
    best = reduce(DataFrame.unionByName, found).select(
        "user_id", "b_u", "scores", F.posexplode("films").alias("place", "movie_id"))
    return (best.join(film_titles(movies), "movie_id", "left")
            .select("user_id", (F.col("place") + 1).alias("rank"), "movie_id", "title",
                    (F.lit(mu) + F.col("b_u") + F.get("scores", F.col("place"))).alias("predicted_rating")))


def movie_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Recommend for every rater the top films they have not rated yet."""
    return recommend_unrated(tables.movies(spark, data_dir), tables.ratings(spark, data_dir), k)


# ---------------------------------------------------------------- taste clusters

def taste_clusters(movies: DataFrame, ratings: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """KMeans clusters of raters over their mean rating per genre, centred on their own mean.

    Genre names are compared without case and surrounding white space. A genre
    the rater never rated counts as 0, i.e. no preference either way.
    """
    genres = clean_film_genres(movies)
    numbered = genres.select("genre").distinct().withColumn("place", F.row_number().over(Window.orderBy("genre")))
    width = numbered.count()
    per_film = per_film_totals(ratings, "user_id")
    per_user = per_film.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating"))
    liked = (per_film.join(genres, "movie_id").groupBy("user_id", "genre").agg((F.sum("s") / F.sum("n")).alias("mean"))
             .join(numbered, "genre").groupBy("user_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("place", "mean"))).alias("means"))
             .join(per_user, "user_id"))
    preference = F.transform(F.sequence(F.lit(1), F.lit(width)), lambda i: F.coalesce(
        F.try_element_at("means", i) - F.col("avg_rating"), F.lit(0.0)))
    raters = liked.select("user_id", "n_ratings", "avg_rating", array_to_vector(preference).alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(raters)
    return model.transform(raters).select("user_id", F.col("cluster").cast("int"), "n_ratings", "avg_rating")


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raters by their mean rating per genre to find taste groups."""
    return taste_clusters(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


# ---------------------------------------------------------------- trip forecast

def forecast_trips(trips: DataFrame, test_start: str = "2016-11-01", test_end: str = "2016-12-31",
                   half_life: float = 42.0, spread: float = 0.5, min_reports: int = 28) -> DataFrame:
    """Forecast daily trips per region for [test_start, test_end] from all earlier reports.

    Per region, a linear trend of the logarithm of trips plus an effect per
    weekday. A report's weight halves every ``half_life`` days into the past, and falls
    with the square of its distance from the region's median in units of ``spread``, so
    spikes hardly count. All of it comes from one row of sums per region and weekday.
    Only regions with ``min_reports`` training reports are forecast.
    """
    start = F.to_date(F.lit(test_start))
    t = (F.unix_date("trip_date") - F.unix_date(start)).cast("double")
    cur = current_reports(trips).where(F.col("trips").isNotNull()).select(
        "region", "trip_date", "trips", weekday_label("trip_date").alias("weekday"), t.alias("t"),
        F.log1p(F.greatest("trips", F.lit(0))).alias("y"))
    train = cur.where(F.col("trip_date") < start)
    test = cur.where((F.col("trip_date") >= start) & (F.col("trip_date") <= F.to_date(F.lit(test_end))))

    age = F.pow(F.lit(2.0), F.col("t") / half_life)
    usual = train.groupBy("region").agg(F.count(F.lit(1)).alias("reports"), F.median("y").alias("usual"))
    weighted = (train.join(usual.where(F.col("reports") >= min_reports), "region")
                .withColumn("w", age / (1 + F.pow((F.col("y") - F.col("usual")) / spread, 2))))
    w, y = F.col("w"), F.col("y")
    sums = weighted.groupBy("region", "weekday").agg(
        F.sum(w).alias("w"), F.sum(w * F.col("t")).alias("wt"), F.sum(w * y).alias("wy"),
        F.sum(w * F.col("t") * F.col("t")).alias("wtt"), F.sum(w * F.col("t") * y).alias("wty"))
    total = sums.groupBy("region").agg(*(F.sum(c).alias(f"all_{c}") for c in ("w", "wt", "wy", "wtt", "wty")))
    spread_t = F.col("all_wtt") - F.col("all_wt") * F.col("all_wt") / F.col("all_w")
    slope = F.when(spread_t > 1e-9, (F.col("all_wty") - F.col("all_wt") * F.col("all_wy") / F.col("all_w")) / spread_t)
    trend = (total.withColumn("slope", F.coalesce(slope, F.lit(0.0)))
             .select("region", "slope", ((F.col("all_wy") - F.col("slope") * F.col("all_wt")) / F.col("all_w")).alias("level")))
    effects = sums.join(trend, "region").select(
        "region", "weekday", ((F.col("wy") - F.col("slope") * F.col("wt")) / F.col("w") - F.col("level")).alias("effect"))
    expected = F.col("level") + F.col("slope") * F.col("t") + F.coalesce("effect", F.lit(0.0))
    return (test.join(trend, "region").join(effects, ["region", "weekday"], "left")
            .select("region", "trip_date", "trips", F.expm1(expected).alias("forecast")))


def trip_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily trips per region for the last two months from earlier reports."""
    return forecast_trips(tables.trips(spark, data_dir))
