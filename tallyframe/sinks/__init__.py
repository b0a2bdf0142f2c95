"""Writers: key/value text reports and tables that replace earlier output, and tables that grow by batches.

A result that replaces earlier output is first written in full under the checkpoint folder. Only then does Spark
overwrite the target with a copy, so a job that fails on the way leaves the earlier output as it was.

Keyed tables are plain Parquet folders to which every delivery adds its rows; reading them reduces the rows of a
key to one. A delivery added twice therefore changes nothing, and no batch rewrites what is there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import format_record, strip_one_cr
from tallyframe.session import scratch_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path, for comparisons."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toUri().toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def input_folders(df: DataFrame) -> set[str]:
    """The files and folders named as input of ``df``, not the files in them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    roots = set()
    while leaves.hasNext():
        leaf = leaves.next()
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths = leaf.relation().location().rootPaths().iterator()
            while paths.hasNext():
                roots.add(paths.next().toUri().toString().rstrip("/"))
    return roots


def guard_output(df: DataFrame, path: str) -> None:
    """Refuse an output path that equals or holds input of ``df``, which writing would delete.

    Output beside the files of an input folder is fine; single files are looked at only in that case.
    """
    target = qualified(df.sparkSession, path)
    within = lambda inner, outer: f"{inner}/".startswith(f"{outer}/")
    roots = input_folders(df)
    lost = [r for r in roots if within(r, target)]
    if not lost and any(within(target, r) for r in roots):
        lost = [f for f in df.inputFiles() if within(f, target)]
    if lost:
        raise ValueError(f"output path {path!r} overlaps input {lost[0]!r}")


def _publish(df: DataFrame, path: str, layout: str) -> None:
    """Write ``df`` in full elsewhere, then let Spark replace the target with it."""
    guard_output(df, path)
    spark, staged = df.sparkSession, scratch_path(df.sparkSession, "output")
    df.write.format(layout).save(staged)
    spark.read.format(layout).schema(df.schema).load(staged).write.format(layout).mode("overwrite").save(path)
    fs, written = _fs(spark, staged)
    fs.delete(written, True)


def write_lines(df: DataFrame, value: str, path: str) -> None:
    """Replace the text output at ``path`` with one line per row of column ``value``.

    Row order is kept: a globally sorted DataFrame gives part files whose
    lines are in order when the files are read by name.
    """
    _publish(df.select(F.col(value).alias("value")), path, "text")


def write_key_value(df: DataFrame, keys: Sequence[str], values: Sequence[str], path: str,
                    order: Sequence[F.Column] | None = None) -> None:
    """Write unquoted ``k1,k2<TAB>v1,v2`` lines to ``path``, replacing earlier output."""
    lines = df.select(format_record(list(keys), list(values)).alias("value"), *df.columns)
    if order is not None:
        lines = lines.orderBy(*order)
    write_lines(lines, "value", path)


def write_landed_files(lines: DataFrame, path: str) -> None:
    """Write landed lines as text, all files in one pass: a folder per ``file_name`` with its lines in order.

    Files are cut at range borders, not gathered, so their sizes don't matter. Line ends become line feeds.
    """
    (lines.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
     .select("file_name", strip_one_cr("line").alias("value")).write.partitionBy("file_name").text(path))


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path``, refusing to overwrite an input of ``df``."""
    _publish(df, path, "parquet")


def add_rows(spark: SparkSession, path: str, rows: DataFrame, current: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``rows`` to the Parquet table at ``path``; returns what ``current`` makes of all rows there, one per key."""
    rows.write.mode("append").parquet(path)
    return current(spark.read.parquet(path))
