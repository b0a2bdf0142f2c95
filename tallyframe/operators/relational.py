"""Relational operators: projection by position, token explode, label join, keyed aggregates.

Every aggregate here is algebraic (count, sum, mean, max), so Spark runs a
partial aggregate before the shuffle and a hot key costs one small row per
map task instead of all its rows in one reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_fields(df: DataFrame, fields: str, positions: Mapping[str, int]) -> DataFrame:
    """Name fields of an array column by 0-based position. A missing field is an error (ANSI)."""
    return df.select(*[F.col(fields)[i].alias(name) for name, i in positions.items()])


def explode_tokens(df: DataFrame, tokens: str, alias: str | None = None) -> DataFrame:
    """One row per list element, none for an empty or null list."""
    others = [c for c in df.columns if c != tokens]
    return df.select(*others, F.explode(tokens).alias(alias or tokens))


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key, as a 64-bit count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_keys(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """64-bit sums of several integer measures per key in one pass; NULLs skipped."""
    return df.groupBy(*keys).agg(*[F.sum(F.col(m).cast("bigint")).alias(m) for m in measures])


def avg_by_key(df: DataFrame, keys: Sequence[str], value: str, name: str = "avg_rating") -> DataFrame:
    """Mean of the non-null values per key, as a double (sum / count)."""
    return df.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias(name))


def labels_per_key(labels: DataFrame, key: str, label: str) -> DataFrame:
    """One label per key: the greatest non-null one, so duplicate label rows never multiply facts."""
    return labels.groupBy(key).agg(F.max(label).alias(label))


def join_labels(facts: DataFrame, labels: DataFrame, key: str, label: str, how: str = "full") -> DataFrame:
    """Attach one label per key to keyed facts; ``full`` keeps keys found on either side."""
    return facts.join(labels_per_key(labels, key, label), key, how)


def distinct_scores(df: DataFrame, label: str, score: str) -> DataFrame:
    """Collapse rows equal in (label, score)."""
    return df.select(label, score).distinct()


def in_range(c: Column | str, low: int = 1, high: int = 5) -> Column:
    """True for values in ``low..high``, NULL for NULL (a filter drops such rows).

    Kept as a plain range test so that Parquet scans receive it as pushed filters.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.between(low, high)
