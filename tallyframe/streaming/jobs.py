"""Structured Streaming jobs over tables that grow by arriving files.

Every job reads its source with the file stream source (one or more files
per micro-batch), keeps progress and operator state in a checkpoint folder,
and writes results to sinks that make replays harmless: the Parquet file
sink (exactly-once through its log) or ``foreachBatch`` writers whose
output for a batch id overwrites the same folder. A stopped job restarted with the same ``state_dir`` resumes
from the last committed batch.

The public jobs take ``(spark, data_dir)``, run the stream until all
currently available files are consumed, and return the result table.
Files are read by modification time, which says nothing about the times of their
rows once a table was copied or compacted. So no job relies on a watermark, which would
drop rows: whether a row is too late is told from the row alone, and what earlier
batches have kept is matched or added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.text import weekday_label
from tallyframe.functions.time import hour_start
from tallyframe.operators.dedup import latest_by_time
from tallyframe.operators.ranking import top_k_ascending
from tallyframe.operators.relational import in_range
from tallyframe.operators.sessions import sessionize
from tallyframe.plans.catalog import film_titles
from tallyframe.plans.movies import top_rated
from tallyframe.plans.videos import VIDEO_COLUMNS
from tallyframe.session import scratch_path
from tallyframe.sinks import path_exists
from tallyframe.sources import tables
from tallyframe.sources.landed import KINDS, file_kind, load_kind


# ---------------------------------------------------------------- sources and runs

def _as_stream_path(spark: SparkSession, path: str) -> str:
    """The file stream source needs a folder or a glob; a single file becomes a one-file glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int = 100) -> DataFrame:
    """A streaming DataFrame over a Parquet table whose files arrive over time."""
    schema = spark.read.parquet(path).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(_as_stream_path(spark, path)))


def _state(spark: SparkSession, state_dir: str | None, purpose: str) -> str:
    return state_dir.rstrip("/") if state_dir else scratch_path(spark, purpose)


def _run(writer) -> dict:
    """Start a query that consumes every available file, wait for it, return its last progress."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query.lastProgress or {}


def _read_parquet_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- dedup

def _earlier_batches(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """What the batches before ``batch_id`` have written to ``table``; None if there are none."""
    if not path_exists(spark, table):
        return None
    return spark.read.parquet(table).where(F.col("batch_id") < batch_id)


def unseen_rows(batch: DataFrame, stored: DataFrame | None, time: str) -> DataFrame:
    """Distinct rows of ``batch`` that ``stored`` doesn't hold; nulls equal each other.

    Equal rows share ``time``, so only stored rows in the batch's range of it are read.
    """
    rows = batch.distinct()
    if stored is None:
        return rows
    low, high = batch.agg(F.min(F.unix_micros(time)), F.max(F.unix_micros(time))).first()
    near = F.col(time).isNull()
    if low is not None:
        near |= F.col(time).between(F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high)))
    old = stored.where(near).select(*[F.col(c).alias(f"_old_{c}") for c in batch.columns])
    return rows.join(old, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in batch.columns], "left_anti")


def _store_distinct(spark: SparkSession, stream: DataFrame, state_dir: str) -> DataFrame:
    """Append each distinct row of a ratings stream once to ``<state_dir>/table``."""
    table = f"{state_dir}/table"
    columns = stream.columns

    def store(batch: DataFrame, batch_id: int) -> None:
        new = unseen_rows(batch, _earlier_batches(batch.sparkSession, table, batch_id), "received_at")
        new.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    _run(stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{state_dir}/checkpoint"))
    if not path_exists(spark, table):
        return spark.createDataFrame([], stream.schema)
    return spark.read.parquet(table).select(*columns)


def dedup_ratings(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """Append each distinct ratings row once to ``<state_dir>/table``, in whatever order the files arrive."""
    return _store_distinct(spark, stream_table(spark, source), state_dir)


def rating_stream_dedup(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Drop redelivered duplicate rating rows from the stream before they reach storage."""
    return dedup_ratings(spark, tables.table_path(data_dir, "ratings"), _state(spark, state_dir, "rating-dedup"))


RATING_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM ratings"


# ---------------------------------------------------------------- keyed running totals

def weekday_totals_stream(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """Running 64-bit trip and vehicle sums per (region, weekday).

    Every batch stores its own sums in a folder named by its id, and reading adds them up.
    """
    stream = stream_table(spark, source)
    table = f"{state_dir}/table"

    def totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy("region", "weekday").agg(
            F.sum(F.col("trips").cast("bigint")).alias("trips"), F.sum(F.col("vehicles").cast("bigint")).alias("vehicles"))

    def store(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(F.col("trip_date").isNotNull()).withColumn("weekday", weekday_label("trip_date"))
        totals(dated).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    _run(stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{state_dir}/checkpoint"))
    return totals(_read_parquet_or_empty(spark, table, "region string, weekday string, trips bigint, vehicles bigint"))


def trip_stream_weekday_totals(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Region-and-weekday trip totals kept up to date as trip reports stream in."""
    return weekday_totals_stream(spark, tables.table_path(data_dir, "trips"),
                                 _state(spark, state_dir, "trip-weekday-stream"))


def latest_videos_stream(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """The newest snapshot of each video; every batch adds its newest ones in a folder named by its id."""
    stream = stream_table(spark, source)
    table = f"{state_dir}/table"

    def newest(rows: DataFrame) -> DataFrame:
        return latest_by_time(rows.select(*VIDEO_COLUMNS), ["video_id"], "crawled_at", VIDEO_COLUMNS)

    def store(batch: DataFrame, batch_id: int) -> None:
        newest(batch).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    _run(stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{state_dir}/checkpoint"))
    if not path_exists(spark, table):
        return spark.read.parquet(source).select(*VIDEO_COLUMNS).limit(0)
    return newest(spark.read.parquet(table))


def video_crawl_stream_latest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Upsert the newest snapshot of each video as crawl records stream in."""
    return latest_videos_stream(spark, tables.table_path(data_dir, "videos"),
                                _state(spark, state_dir, "video-latest-stream"))


def top_movies_stream(spark: SparkSession, source: str, movies: DataFrame, state_dir: str, k: int = 10) -> DataFrame:
    """Keep per-film rating sums as the stream's state and publish the top-k list after every batch."""
    stream = stream_table(spark, source)
    sums = (stream.where(F.col("rating").isNotNull()).groupBy("movie_id")
            .agg(F.sum(F.col("rating").cast("bigint")).alias("s"), F.count(F.lit(1)).alias("n")))
    lists = f"{state_dir}/top_lists"

    def publish(film_sums: DataFrame, batch_id: int) -> None:
        _top_from_means(movies, film_sums, k).write.mode("overwrite").parquet(f"{lists}/batch_id={batch_id}")

    _run(sums.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{state_dir}/checkpoint"))
    if not path_exists(spark, lists):
        return top_rated(movies, spark.read.parquet(source).limit(0), k)
    published = spark.read.parquet(lists)
    latest = published.agg(F.max("batch_id")).first()[0]
    return top_k_ascending(published.where(F.col("batch_id") == latest).drop("batch_id"), "title", "avg_rating", k)


def _top_from_means(movies: DataFrame, film_sums: DataFrame, k: int) -> DataFrame:
    """top_rated over per-film (sum, count) totals instead of rating rows."""
    means = film_sums.select("movie_id", (F.col("s").cast("double") / F.col("n")).alias("avg_rating"))
    titled = film_titles(movies).where(F.col("title").isNotNull())
    scored = means.join(titled, "movie_id").select("title", "avg_rating").distinct()
    return top_k_ascending(scored, "title", "avg_rating", k)


def rating_stream_top_movies(spark: SparkSession, data_dir: str, state_dir: str | None = None, k: int = 10) -> DataFrame:
    """Maintain the top-rated films list continuously as ratings stream in."""
    return top_movies_stream(spark, tables.table_path(data_dir, "ratings"), tables.movies(spark, data_dir),
                             _state(spark, state_dir, "top-movies-stream"), k)


# ---------------------------------------------------------------- event-time windows

_HOURLY_SCHEMA = "window_start timestamp, movie_id bigint, n_rows bigint, n_valid bigint"


def _hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy(hour_start(F.col("rated_at")).alias("window_start"), "movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(in_range("rating"), 1)).alias("n_valid"))


def _counted(rows: DataFrame, lateness_seconds: int) -> DataFrame:
    """Rows received before their hour window's end plus the allowed lateness."""
    close = F.unix_seconds(hour_start(F.col("rated_at"))) + 3600 + lateness_seconds
    return rows.where(F.unix_micros("received_at") < close * 1_000_000)


def hourly_counts_stream(spark: SparkSession, source: str, state_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Per (hour of rated_at, film): counted rows and valid ratings, one row per window.

    A row counts only if it was received before its window's end plus the allowed
    lateness; the others are dropped and counted in the ``late_rows``
    metric of the query progress. Every batch stores its own counts per window, and
    the windows add them up, so neither batch sizes nor the order of files matter.
    """
    stream = stream_table(spark, source)
    late = F.unix_micros("received_at") >= (F.unix_seconds(hour_start(F.col("rated_at"))) + 3600 + lateness_seconds) * 1_000_000
    observed = stream.observe("late_rows", F.count(F.when(late, 1)).alias("late_rows"))
    out = f"{state_dir}/windows"

    def count(batch: DataFrame, batch_id: int) -> None:
        _hourly(_counted(batch, lateness_seconds)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    _run(observed.writeStream.foreachBatch(count).option("checkpointLocation", f"{state_dir}/checkpoint"))
    return (_read_parquet_or_empty(spark, out, _HOURLY_SCHEMA).groupBy("window_start", "movie_id")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_valid").alias("n_valid")))


def rating_stream_hourly_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Count ratings per film in hourly windows as they arrive, with one hour of allowed lateness."""
    return hourly_counts_stream(spark, tables.table_path(data_dir, "ratings"),
                                _state(spark, state_dir, "hourly-counts-stream"))


RATING_STREAM_HOURLY_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(rated_at) / 3600) * 3600) AS window_start, movie_id, count(*) AS n_rows,
  count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_valid
FROM ratings WHERE epoch(received_at) < floor(epoch(rated_at) / 3600) * 3600 + 7200
GROUP BY 1, 2"""


def _used(rows: DataFrame, lateness_seconds: int) -> DataFrame:
    return rows.where(F.unix_micros("received_at") <= F.unix_micros("rated_at") + lateness_seconds * 1_000_000)


def sessions_stream(spark: SparkSession, source: str, state_dir: str, gap_minutes: int = 30,
                    lateness_seconds: int = 86400) -> DataFrame:
    """Rater sessions (gap ``gap_minutes``) over all ratings that streamed in, one row per session.

    Rows arriving more than the lateness after rated_at are not used. Exact
    repeats count once. The used rows are kept, since a file read later may still
    join two sessions. Each batch adds its rows as they come; repeats go when sessions are formed.
    """
    stream = _used(stream_table(spark, source), lateness_seconds)
    table = f"{state_dir}/table"

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    _run(stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{state_dir}/checkpoint"))
    rows = _read_parquet_or_empty(spark, table, stream.schema).select(*stream.columns)
    sessions = sessionize(rows, "user_id", "rated_at", gap_minutes * 60, distinct_rows=True,
                          measures={"n_rows": F.count(F.lit(1)), "n_movies": F.countDistinct("movie_id")})
    return sessions.select("user_id", "session_start", "session_end", "n_rows", "n_movies")


def rating_stream_user_sessions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Close rater sessions as ratings stream in (30-minute gap, one-day lateness limit)."""
    return sessions_stream(spark, tables.table_path(data_dir, "ratings"), _state(spark, state_dir, "sessions-stream"))


RATING_STREAM_USER_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM ratings WHERE received_at <= rated_at + INTERVAL 1 DAY),
o AS (SELECT user_id, movie_id, rated_at,
        CASE WHEN lag(rated_at) OVER w IS NULL OR rated_at - lag(rated_at) OVER w > INTERVAL 30 MINUTE
        THEN 1 ELSE 0 END AS s
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY rated_at, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(*) AS n_rows,
  count(DISTINCT movie_id) AS n_movies FROM g GROUP BY user_id, sid"""


# ---------------------------------------------------------------- landed file ingest

def ingest_landed(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """Load newly landed files into one typed table per kind plus a quarantine, batch by batch.

    A batch's output goes to folders named by its batch id and is written
    with overwrite, so a replayed batch replaces its own earlier attempt.
    Lines already loaded by an earlier batch are skipped; the list of loaded
    lines is itself such a per-batch table. A file's lines may come in several batches.
    """
    stream = stream_table(spark, source)
    root = state_dir.rstrip("/")

    def load(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        seen = f"{root}/lines"
        earlier = _earlier_batches(s, seen, batch_id)
        lines = batch if earlier is None else batch.join(
            earlier.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        lines = lines.cache()
        tag = f"batch_id={batch_id}"
        for kind in KINDS:
            typed, quarantine = load_kind(lines, kind)
            typed.write.mode("overwrite").parquet(f"{root}/typed/{kind}/{tag}")
            quarantine.write.mode("overwrite").parquet(f"{root}/quarantine/{kind}/{tag}")
        other = lines.where(file_kind(F.col("file_name")) == "other").select(
            "file_name", "line_no", F.lit("other").alias("kind"), F.lit("unknown_kind").alias("reason"), "line")
        other.write.mode("overwrite").parquet(f"{root}/quarantine/other/{tag}")
        lines.select("file_name", "line_no").write.mode("overwrite").parquet(f"{seen}/{tag}")
        lines.unpersist()

    _run(stream.writeStream.foreachBatch(load).option("checkpointLocation", f"{root}/checkpoint"))
    counts = []
    for kind in KINDS + ("other",):
        typed_path, q_path = f"{root}/typed/{kind}", f"{root}/quarantine/{kind}"
        n_typed = spark.read.parquet(typed_path).count() if path_exists(spark, typed_path) else 0
        n_bad = spark.read.parquet(q_path).count() if path_exists(spark, q_path) else 0
        if kind != "other" or n_bad:
            counts.append((kind, n_typed, n_bad))
    return spark.createDataFrame(counts, "kind string, valid_rows bigint, quarantined bigint")


def landed_incremental_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Continuously load newly landed files into typed tables and a quarantine, surviving restarts."""
    return ingest_landed(spark, tables.table_path(data_dir, "landed_lines"), _state(spark, state_dir, "landed-ingest"))
