"""Manifests against a plain construction of the trees."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import manifest
from tests.llm.helpers import DOCUMENT

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root and the siblings on each leaf's way up."""
    beside, place, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for siblings, i in zip(beside, place):
            run = runs[i // 16]
            siblings += run[:i % 16] + run[i % 16 + 1:]
        place, level = [i // 16 for i in place], [digest(*run) for run in runs]
    return level[0], beside


def plain_manifest(rows):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: digest(*(value(r[c]) for c in COLUMNS))
    groups = {}
    for r in rows:
        groups.setdefault(r["source"], []).append((r["doc_id"], leaf(r)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([x for _, x in sorted(groups[s])]) for s in names]
    root, above = plain_tree([t[0] for t in trees])
    return {(i, x, subroot, root, digest(*siblings, *rest))
            for s, (subroot, beside), rest in zip(names, trees, above) for (i, x), siblings in zip(sorted(groups[s]), beside)}


@pytest.mark.parametrize("levels", [1, 3])
def test_equals_plain_trees(spark, levels):
    rng = random.Random(levels)
    sources = [None, "", "Z", "a", "é", *(f"s{i}" for i in range(30))]
    sizes = {None: 17, "": 1, "Z": 300, "a": 16, "é": 257}
    rows = [(None if rng.random() < 0.1 else f"text {rng.random()} é", rng.choice(["de", None]), s, rng.randrange(99))
            for s in sources for _ in range(sizes.get(s, 2))]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], DOCUMENT).repartition(7)
    docs = docs.withColumn("tree", F.lit(1)).withColumn("digest", F.lit("own")).withColumn("rank", F.lit(None).cast("int"))
    result = manifest.manifest(docs, manifest.row_digest(COLUMNS), keep=["rank", "tree"], levels=levels)
    beside = F.concat_ws("", F.flatten(F.transform("proof", lambda x: F.array(x["left"], x["right"]))))
    found = result.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof"),
                          manifest.folded("leaf", "proof").alias("again"), manifest.folded("root", "proof").alias("other"), "tree").collect()
    assert {tuple(r)[:5] for r in found} == plain_manifest([r.asDict() for r in docs.collect()])
    assert len(found) == len(rows)
    assert all(r.again == r.root != r.other and r.tree == 1 for r in found)


def test_repeated_rows_no_ids_and_one_row(spark):
    rows = [(None, "x", None, "a", 1), (None, "x", None, "a", 1), (3, None, None, "a", None)]
    found = manifest.manifest(spark.createDataFrame(rows, DOCUMENT), manifest.row_digest(COLUMNS)).collect()
    assert len(found) == 3 and len({r.root for r in found}) == 1
    one = manifest.manifest(spark.createDataFrame(rows[2:], DOCUMENT), manifest.row_digest(COLUMNS)).first()
    assert one.leaf == one.subroot == one.root and one.proof == []
    assert manifest.manifest(spark.createDataFrame([], DOCUMENT), manifest.row_digest(COLUMNS)).count() == 0
