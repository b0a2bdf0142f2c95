"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs to them.

Rows are the leaves of one tree per group (a source, say), and the roots of these trees are the leaves of the last
one. Up to ``FAN`` neighbouring nodes become one node above. The trees are worked through forward in time: a node is due when
the last row below it has been read, and a priority queue ordered by these labels brings it the digests of its children.
The reversed sweep goes from the root to the rows, and brings every node the end of its rows' proofs.

Spark sorts the rows and deals them out in blocks, whole subtrees of ``LEVELS`` levels. A block holds its queue in
memory; digests for nodes above it travel through a shuffle, to the blocks of the next levels.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.session import scratch_path

#: Children of a node, and levels of a block at most.
FAN, LEVELS = 16, 3

PROOF = "array<struct<left:string,right:string>>"


def row_digest(columns: Sequence[Column | str]) -> Column:
    """The sha256 of a row: each value as its length in bytes, a colon and its text, or a dash if it is null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(digest: Column | str, proof: Column | str) -> Column:
    """The root that a row's digest and its proof lead to."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda below, x: F.sha2(F.concat(x["left"], below, x["right"]), 256))


def due(node: int, level: int, n: int) -> int:
    """The last of ``n`` leaves below a node."""
    return min((node + 1) * FAN ** level, n) - 1


def sweep_up(leaves: list[str], levels: int) -> tuple[str, list[list[str]]]:
    """The digest at the top of a block, and the children of all its nodes in the order the nodes were due."""
    n, queue, families = len(leaves), [], []

    def send(digest: str, node: int, level: int) -> None:
        parent = node // FAN
        heappush(queue, (due(parent, level + 1, n), level + 1, parent, node, digest))

    top = leaves[0]
    for time, leaf in enumerate(leaves if levels else []):
        send(leaf, time, 0)
        while queue and queue[0][0] <= time:
            label, children = queue[0][:3], []
            while queue and queue[0][:3] == label:
                children.append(heappop(queue)[-1])
            families.append(children)
            top = sha256("".join(children).encode()).hexdigest()
            if label[1] < levels:
                send(top, label[2], label[1])
    return top, families


def sweep_down(n: int, levels: int, families: list[list[str]], above: tuple) -> list[tuple]:
    """The proof of each of ``n`` leaves: what stands left and right of its path on each level, then the block's own proof."""
    proofs: list[tuple] = [()] * n
    queue = [(-due(0, levels, n), -levels, 0, above)]
    while queue:  # the latest label first, so the families come in reverse
        _, level, node, proof = heappop(queue)
        if not level:
            proofs[node] = proof
            continue
        children = families.pop()
        for i in range(len(children)):
            child = node * FAN + i
            beside = ("".join(children[:i]), "".join(children[i + 1:]))
            heappush(queue, (-due(child, -level - 1, n), level + 1, child, (beside, *proof)))
    return proofs


def block_levels(n: int, most: int) -> int:
    """Levels of a block in a tree that has ``n`` nodes where the block begins."""
    return next((levels for levels in range(most) if n <= FAN ** levels), most)


def top_of(rows: pa.Table, levels: int) -> pa.Table:
    """The node at the top of one block."""
    rows = rows.sort_by("rank")
    n, size = rows["n"][0].as_py(), FAN ** levels
    top, _ = sweep_up(rows["digest"].to_pylist(), block_levels(n, levels))
    return pa.table({"tree": rows["tree"][:1], "rank": [rows["rank"][0].as_py() // size], "n": [-(-n // size)], "digest": [top]})


def prove_block(rows: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Add subroot, root and proof to the rows of one block, given those of its top."""
    rows = rows.sort_by("rank")
    levels = block_levels(rows["n"][0].as_py(), levels)
    rest = tuple((x["left"], x["right"]) for x in above["proof"][0].as_py())
    _, families = sweep_up(rows["digest"].to_pylist(), levels)
    proofs = sweep_down(rows.num_rows, levels, families, rest)
    sides = [pa.array([x[i] for p in proofs for x in p], pa.string()) for i in (0, 1)]
    ends = pa.array(np.cumsum([0, *map(len, proofs)]), pa.int32())
    for name in ("subroot", "root"):
        rows = rows.append_column(name, pa.array([above[name][0].as_py()] * rows.num_rows, pa.string()))
    return rows.append_column("proof", pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["left", "right"])))


def ranked(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's ``rank`` in its tree, from 0, and the tree's size ``n``. No task gathers a tree."""
    spark = nodes.sparkSession
    flat, path = scratch_path(spark, "manifest-rows"), scratch_path(spark, "manifest-order")
    nodes.write.parquet(flat)
    by = ["tree", *order]
    (spark.read.parquet(flat).repartitionByRange(*by).sortWithinPartitions(*by)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path).withColumn("part", F.shiftright("place", 33))
    tree = Window.partitionBy("tree")
    parts = (rows.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("size"))
             .withColumn("n", F.sum("size").over(tree))
             .withColumn("before", F.sum("size").over(tree.orderBy("part")) - F.col("size")))
    return (rows.join(parts, ["tree", "part"])
            .withColumn("rank", F.col("place") - F.col("first") + F.col("before"))
            .drop("part", "place", "first", "size", "before"))


def prove(nodes: DataFrame, largest: int, levels: int, roots: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add subroot, root and proof to ranked nodes of trees that have at most ``largest`` of them.

    ``roots`` gets the top node of every tree and adds these columns to it.
    """
    spark, path, size = nodes.sparkSession, scratch_path(nodes.sparkSession, "manifest-tops"), FAN ** levels
    block = F.floor(F.col("rank") / size).alias("block")
    (nodes.select("tree", "rank", "n", "digest").groupBy("tree", block)
     .applyInArrow(lambda rows: top_of(rows, levels), "tree string, rank long, n long, digest string").write.parquet(path))
    tops = spark.read.parquet(path)
    above = roots(tops) if largest <= size else prove(tops, -(-largest // size), levels, roots)
    schema = T.StructType(nodes.schema.fields + T._parse_datatype_string(f"subroot string, root string, proof {PROOF}").fields)
    return (nodes.groupBy("tree", block)
            .cogroup(above.select("tree", "rank", "subroot", "root", "proof").groupBy("tree", F.col("rank").alias("block")))
            .applyInArrow(lambda rows, top: prove_block(rows, top, levels), schema))


def largest_tree(nodes: DataFrame) -> int:
    return nodes.agg(F.max("n")).first()[0] or 0


def manifest(rows: DataFrame, digest: Column, group: str = "source", order: str = "doc_id", keep: Sequence[str] = (),
             levels: int = LEVELS) -> DataFrame:
    """The manifest of ``rows``: each row's digest, the root of its group and of all, and its proof.

    Columns: ``order``, ``group`` and those in ``keep``, then leaf, subroot, root and proof. Within a group rows stand by
    ``order`` (null first), equal ones by digest; groups stand by the bytes of their name (null first). A group of one row has that row's
    digest as its root. Repeated rows are leaves of their own. An empty table has no rows here either.
    """
    names = [order, group, *keep]
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                         F.struct(*names).alias("row"), F.col(order).alias("key"), digest.alias("digest"))
    leaves = ranked(leaves, ["key", "digest"])

    def all_roots(tops: DataFrame) -> DataFrame:
        one = ranked(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), ["key"])
        last = prove(one, largest_tree(one), levels, lambda top: top.select(
            "*", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof")))
        return last.select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("rank"),
                           F.col("digest").alias("subroot"), "root", "proof")

    proved = prove(leaves, largest_tree(leaves), levels, all_roots)
    return proved.select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")
