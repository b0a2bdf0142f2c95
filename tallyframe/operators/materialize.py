"""Materialize intermediate results of iterative jobs.

Iterative jobs keep one state table per step, each step derived from the
one before. Every ``durable_every``-th step is written, by default each one,
as a table under the session's checkpoint folder, which cuts the lineage and
survives lost executors, so a failure replays at most that many steps.
The others are cached, and tasks report on all cached steps they build on, which adds up in the driver.
Earlier steps are dropped only right after such a write, when nothing in use
still depends on them. With ``Observation`` the
convergence statistics come from the same job that materializes the step,
so one step costs one Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyframe.session import scratch_path


class StepTables:
    """Step results of one run of an iterative job; only these are ever removed."""

    def __init__(self, spark: SparkSession, purpose: str, durable_every: int = 1):
        self.spark = spark
        self.root = scratch_path(spark, purpose)
        self.durable_every = durable_every
        self._count = 0
        self._live: list[DataFrame | str] = []
        self._dealt: list[DataFrame] = []

    def _observe(self, df: DataFrame, metrics: tuple[Column, ...]) -> tuple[DataFrame, Observation | None]:
        if not metrics:
            return df, None
        obs = Observation(f"step{self._count}")
        return df.observe(obs, *metrics), obs

    def write(self, df: DataFrame, *metrics: Column, pinned: bool = False) -> tuple[DataFrame, dict]:
        """Write ``df`` as a table; returns (table, observed metrics).

        A ``pinned`` table (an input every step reads) is never released.
        """
        self._count += 1
        path = f"{self.root}/step-{self._count:05d}"
        observed, obs = self._observe(df, metrics)
        observed.write.parquet(path)
        values = obs.get if obs else {}
        if not pinned:
            # The written table has no lineage, so nothing still in use depends on
            # the earlier steps: drop them now. (Unpersisting a cached step while a
            # later cached step depends on it would make Spark recompute the later one.)
            self._release_all()
            self._live.append(path)
        return self.spark.read.parquet(path), values

    def step(self, df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
        """Materialize one step: cached, or written when the cadence says so."""
        if (self._count + 1) % self.durable_every == 0:
            return self.write(df, *metrics)
        self._count += 1
        observed, obs = self._observe(df, metrics)
        cached = observed.cache()
        cached.count()
        self._live.append(cached)
        return cached, (obs.get if obs else {})

    def deal(self, df: DataFrame, key: str) -> DataFrame:
        """Cache an input of every step dealt by ``key``, so that joining it on that key moves only the other side."""
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        dealt = df.repartition(parts, key).cache()
        dealt.count()
        self._dealt.append(dealt)
        return dealt

    def finish(self, df: DataFrame) -> DataFrame:
        """Write the result and drop all that the steps have cached."""
        result, _ = self.write(df)
        while self._dealt:
            self._dealt.pop().unpersist()
        return result

    def _release_all(self) -> None:
        """Drop every earlier unpinned step of this run (cached data and written folders)."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while self._live:
            item = self._live.pop(0)
            if isinstance(item, str):
                p = jvm.org.apache.hadoop.fs.Path(item)
                p.getFileSystem(conf).delete(p, True)
            else:
                item.unpersist()
