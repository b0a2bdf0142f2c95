"""Link nearly equal vectors of the same label: an epsilon grid order join.

Unit vectors are projected on the leading principal axes and sorted by the grid
cells they fall into there. Consecutive vectors form blocks with known bounds. Two
blocks are compared only if their bounds come within the largest distance a link
may have; a projection never lengthens a distance, so no link is lost. Within two blocks,
intervals are halved and skipped by the same rule until they are small enough to
multiply as matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.graph import connected_components
from tallyframe.session import scratch_path

#: Leading principal axes, vectors they are fitted on, vectors per block and per interval that is multiplied whole.
AXES, FITTED, BLOCK, INTERVAL = 3, 4096, 512, 128

BLOCKS = "label long, size int, ids binary, copies binary, vectors binary, low array<double>, high array<double>"


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def principal_axes(groups: DataFrame) -> np.ndarray:
    """Leading principal axes of a bounded sample; other axes cost time but lose no link."""
    rows = groups.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED).collect()
    size = max((len(r.embedding) for r in rows), default=1)
    units = [unit_rows(np.array([r.embedding]))[0] for r in rows if len(r.embedding) == size]
    spread = np.atleast_2d(np.cov(np.array(units).T)) if len(units) > 1 else np.eye(size)
    return np.linalg.eigh(spread)[1][:, ::-1][:, :AXES]


def project(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates on the axes; vectors of another length use the components they share with the axes."""
    n = min(units.shape[1], len(axes))
    return units[:, :n] @ axes[:n]


def build_blocks(groups: DataFrame, axes: np.ndarray, reach: float) -> DataFrame:
    """Sort vectors by label and grid cell over all tasks, and store runs of them as one row each."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [np.floor(project(unit_rows(np.array([v])), axes)[0] / reach).astype(int).tolist()
                     for v in batch["embedding"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "cell"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("label", pa.int64()), ("size", pa.int32()), ("ids", pa.binary()), ("copies", pa.binary()),
                            ("vectors", pa.binary()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))])
        for batch in batches:
            label, size = batch["label"].to_numpy(), batch["size"].to_numpy()
            turns = np.flatnonzero((np.diff(label) != 0) | (np.diff(size) != 0)) + 1
            rows = []
            for a, b in zip([0, *turns.tolist()], [*turns.tolist(), len(label)]):
                for i in range(a, b, BLOCK):
                    part = batch.slice(i, min(BLOCK, b - i))
                    vectors = part["embedding"].flatten().to_numpy().reshape(len(part), -1)
                    at = project(unit_rows(vectors), axes)
                    rows.append({"label": label[i], "size": size[i], "ids": part["vec_id"].to_numpy().tobytes(),
                                 "copies": part["copies"].to_numpy().tobytes(), "vectors": vectors.tobytes(),
                                 "low": at.min(0).tolist(), "high": at.max(0).tolist()})
            yield pa.RecordBatch.from_pylist(rows, schema)

    fields = "vec_id long, label long, size int, copies long, embedding array<double>"
    columns = ["vec_id", "label", "size", "copies", "embedding"]
    placed = groups.select(columns).mapInArrow(place, fields + ", cell array<int>")
    return (placed.repartitionByRange("label", "size", "cell", "vec_id")
            .sortWithinPartitions("label", "size", "cell", "vec_id").select(columns)
            .mapInArrow(gather, BLOCKS).withColumn("block", F.monotonically_increasing_id()))


def near_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks of one label whose bounds come within reach; only bounds are joined here."""
    first_cell = lambda bound, by: (F.floor(F.col(bound)[0] / reach) + by).cast("int")
    bounds = blocks.select("label", "size", "block", "low", "high")
    left = bounds.withColumn("cell", F.explode(F.sequence(first_cell("low", 0), first_cell("high", 0))))
    right = (bounds.withColumn("cell", F.explode(F.sequence(first_cell("low", -1), first_cell("high", 1))))
             .withColumnsRenamed({"block": "other", "low": "other_low", "high": "other_high"}))
    gaps = F.transform(F.arrays_zip("low", "high", "other_low", "other_high"), lambda x: F.greatest(
        F.lit(0.0), x["low"] - x["other_high"], x["other_low"] - x["high"]))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    return (left.join(right, ["label", "size", "cell"]).where(F.col("block") <= F.col("other"))
            .where(apart <= reach * reach).select("block", "other").distinct())


def links_between(a: np.ndarray, b: np.ndarray, axes: np.ndarray, reach: float, least: float) -> np.ndarray:
    """Pairs of row numbers of ``a`` and ``b`` with cosine of at least ``least``."""
    at_a, at_b, found = project(a, axes), project(b, axes), [np.zeros((2, 0), np.int64)]

    def join(i: int, j: int, k: int, m: int) -> None:
        gap = np.maximum(0, np.maximum(at_a[i:j].min(0) - at_b[k:m].max(0), at_b[k:m].min(0) - at_a[i:j].max(0)))
        if gap @ gap > reach * reach:
            return
        if max(j - i, m - k) <= INTERVAL:
            found.append(np.array(np.nonzero(a[i:j] @ b[k:m].T >= least)) + [[i], [k]])
        elif j - i >= m - k:
            half = (i + j) // 2
            join(i, half, k, m)
            join(half, j, k, m)
        else:
            half = (k + m) // 2
            join(i, j, k, half)
            join(i, j, half, m)

    join(0, len(a), 0, len(b))
    return np.concatenate(found, 1)


def least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the least node it is connected to."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        least = least[least]
        if (least == before).all():
            return least


def link_blocks(pairs: DataFrame, axes: np.ndarray, reach: float, least: float) -> DataFrame:
    """Per pair of blocks: each linked vector, the number of vectors it links with there, and one it is connected to."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sides = []
                for side in ("", "other_"):
                    ids = np.frombuffer(row[side + "ids"], np.int64)
                    sides.append((ids, np.frombuffer(row[side + "copies"], np.int64), unit_rows(
                        np.frombuffer(row[side + "vectors"], np.float64).reshape(len(ids), -1))))
                (ids, copies, units), (others, other_copies, other_units) = sides
                a, b = links_between(units, other_units, axes, reach, least)
                n = np.bincount(a, other_copies[b], minlength=len(ids))
                if row["block"] == row["other"]:
                    b_node = b
                else:
                    n = np.concatenate([n, np.bincount(b, copies[a], minlength=len(others))])
                    ids, b_node = np.concatenate([ids, others]), b + len(ids)
                root = ids[least_linked(len(ids), a, b_node)]
                linked = n > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(n[linked].astype(np.int64)), pa.array(root[linked])],
                    ["vec_id", "n", "root"])

    return pairs.mapInArrow(link, "vec_id long, n long, root long")


def link_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Per vector, how many others of its label have a cosine of at least ``least`` with it, and its component.

    Returns vec_id, n_links, component_id (the least vec_id reachable by links) and kept (whether that is
    its own). Vectors without a label, and those that are null, zero, or hold null or infinite components or
    none, link with nothing, as do vectors of different lengths. Rows that repeat a vec_id each get a row, count as
    other vectors, and share the greatest number of links.
    """
    spark = vectors.sparkSession
    reach = float(np.sqrt(2 - 2 * least)) * (1 + 1e-6) + 1e-9
    path = scratch_path(spark, "vectors")
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    sound = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
             & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    groups = (rows.where("sound").groupBy("label", "embedding")
              .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
              .withColumn("size", F.size("embedding")))
    groups.write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")

    axes = principal_axes(groups)
    build_blocks(groups, axes, reach).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks").select("block", "ids", "copies", "vectors", "label", "size", "low", "high")
    data = blocks.select("block", "ids", "copies", "vectors")
    pairs = (near_blocks(blocks, reach).join(data, "block")
             .join(data.select(*(F.col(c).alias("other" if c == "block" else f"other_{c}") for c in data.columns)), "other"))
    link_blocks(pairs, axes, reach, least).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    # a vector may have very many copies, so they are matched with their group by a join
    members = (rows.where("sound").select(F.col("vec_id").alias("id"), "label", "embedding")
               .join(groups.select("label", "embedding", "vec_id"), ["label", "embedding"]).select("id", "vec_id"))
    members.write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members").distinct()
    counted = (links.groupBy("vec_id").agg((F.sum("n") - 1).alias("n_links")).join(members, "vec_id")
               .groupBy("id").agg(F.max("n_links").alias("n_links")))
    edges = (links.select(F.col("vec_id").alias("src"), F.col("root").alias("dst"))
             .unionByName(members.select(F.col("id").alias("src"), F.col("vec_id").alias("dst"))).where("src != dst"))
    ids = rows.select(F.col("vec_id").alias("id"))
    return (connected_components(spark, ids, edges).join(counted, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")))
