"""Keep the current row per key.

Implemented as an aggregate (``max`` over a struct whose first fields are the
ordering columns), not a window: the aggregate combines map-side, so a key
holding a third of all rows still sends one row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the greatest by ``order`` (lexicographic, NULLs lowest).

    Rows tied on every ``order`` column are resolved by the remaining
    columns in ``columns`` order, so the pick is deterministic.
    """
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"r{i}") for i, c in enumerate(rest)])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    fields = {c: F.col(f"_best.o{i}") for i, c in enumerate(order)}
    fields.update({c: F.col(f"_best.r{i}") for i, c in enumerate(rest)})
    return agg.select(*[F.col(c) if c in keys else fields[c].alias(c) for c in columns])


def latest_by_time(df: DataFrame, keys: Sequence[str], ts: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the one with the greatest ``ts``; for keys whose rows at that
    time are identical copies (no full-row ordering is needed)."""
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(ts)).alias("_best"))
    return agg.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in columns])
