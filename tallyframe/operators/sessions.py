"""Gap-based sessions without a per-key window over all of a key's rows.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task; a single very active key then dominates the job. Here rows are
windowed only inside (key, time bucket) partitions. Most sessions lie well
inside their bucket and are summed up where they are. Only those that come
within the gap of a bucket's edge may go on in the next one; their rows are
shuffled again to put them together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int,
               measures: Mapping[str, Column] | None = None,
               bucket_seconds: int = 86400, distinct_rows: bool = False) -> DataFrame:
    """One row per session: key, session_start, session_end and ``measures``.

    A session is a maximal run of a key's rows, ordered by ``ts``, in which
    each row is at most ``gap_seconds`` after the previous one. Rows without key or time are in none. With
    ``distinct_rows`` exact repeated rows count once. The result is the same for any
    ``bucket_seconds``; the longer a bucket is than the gap, the fewer sessions reach its edges.
    """
    gap, length = gap_seconds * 1_000_000, bucket_seconds * 1_000_000
    t = F.unix_micros(F.col(ts))
    # The start of the row's bucket. Written so that it can't be null: no filter on it is then added, and one shuffle serves both uses of the rows.
    bucket = F.coalesce(t - F.pmod(t, F.lit(length)), F.lit(0))
    # It is worked out on both sides of the shuffle rather than sent along.
    rows = (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
            .repartition(F.col(key), bucket).withColumn("_b", bucket))

    # Exact repeats stand next to each other in this order.
    order = [ts, *(c for c in df.columns if c not in (key, ts))] if distinct_rows else [ts]
    in_bucket = Window.partitionBy(key, "_b").orderBy(*order)
    in_piece = Window.partitionBy(key, "_piece").orderBy(*order)
    all_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def counted(some: DataFrame, window: WindowSpec) -> DataFrame:
        return _without_repeats(some, order, window) if distinct_rows else some

    def near_edge(start: Column, end: Column) -> Column:
        return (start - F.col("_b") < gap) | (F.col("_b") + length - end <= gap)

    aggs = [F.max(F.col(ts)).alias("session_end"), *(expr.alias(name) for name, expr in (measures or {}).items())]

    # A piece is what one bucket has of a session, known by its first time.
    pieces = _with_starts(rows, in_bucket, t, t, gap, "_piece")
    whole = (counted(pieces, in_bucket).groupBy(key, "_b", "_piece").agg(*aggs)
             .where(~near_edge(F.col("_piece"), F.unix_micros("session_end"))))

    # Only the last piece of a bucket can reach its end.
    is_last = F.col("_piece") == F.max("_piece").over(all_bucket)
    end = F.when(is_last, F.max(t).over(all_bucket)).otherwise(F.col("_piece"))
    cut = pieces.withColumn("_end", end).where(near_edge(F.col("_piece"), F.col("_end"))).drop("_b", "_end")
    cut = counted(cut.repartition(key, "_piece"), in_piece)
    ends = cut.groupBy(key, "_piece").agg(F.max(t).alias("_end"))
    by_key = Window.partitionBy(key).orderBy("_piece")
    sessions = _with_starts(ends, by_key, F.col("_piece"), F.col("_end"), gap, "_session").drop("_end")
    joined = cut.join(sessions, [key, "_piece"]).groupBy(key, "_session").agg(*aggs)
    both = whole.drop("_b").withColumnRenamed("_piece", "_session").unionByName(joined)
    return both.select(key, F.timestamp_micros("_session").alias("session_start"), "session_end", *(measures or {}))


def _with_starts(rows: DataFrame, window: WindowSpec, start: Column, end: Column, gap: int, name: str) -> DataFrame:
    """Adds the first ``start`` of each row's run; a new run begins more than ``gap`` after the previous row's ``end``."""
    begins = F.coalesce(start - F.lag(end).over(window) > gap, F.lit(True))
    so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_begin", F.when(begins, start))
            .withColumn(name, F.coalesce(F.max("_begin").over(so_far), F.lit(0))).drop("_begin"))


def _without_repeats(rows: DataFrame, columns: list[str], window: WindowSpec) -> DataFrame:
    """Drops rows equal to the one before them. The window has sorted them anyway, so no table of all rows is needed."""
    row = F.struct(*columns)
    return rows.withColumn("_again", row.eqNullSafe(F.lag(row).over(window))).where(~F.col("_again")).drop("_again")
