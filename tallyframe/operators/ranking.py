"""Top-k and ordering operators.

Global top-k plans as ``TakeOrderedAndProject``: each task keeps its own k
best rows and only those cross the network. Per-group top-k with
``row_number() <= k`` plans a ``WindowGroupLimit`` before the shuffle, so a
huge group also sends only k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_k(k: int) -> int:
    """Validate a top-k size before any plan is built."""
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    return k


def top_k(df: DataFrame, label: str, score: str, k: int) -> DataFrame:
    """The k highest scores, ties broken by the smaller label; NULL and NaN scores never rank."""
    check_k(k)
    valid = df.where(F.col(score).isNotNull() & ~F.isnan(F.col(score)))
    return valid.orderBy(F.col(score).desc(), F.col(label).asc()).limit(k)


def top_k_ascending(df: DataFrame, label: str, score: str, k: int) -> DataFrame:
    """``top_k``, emitted lowest score first (ties by label), as the text reports write it."""
    return top_k(df, label, score, k).orderBy(F.col(score).asc(), F.col(label).asc())


def sort_by_key(df: DataFrame, keys: Sequence[str], sep: str = ",") -> DataFrame:
    """Order rows by the bytes of the keys joined with ``sep``."""
    packed = F.concat_ws(sep, *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return df.orderBy(packed)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a strict order gives distinct ranks)."""
    check_k(k)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
