"""Link documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Two similar sets differ in few shingles, so the first ones of each, in an order common
to all documents, must include a shared one. Rare shingles come first in that order:

- Documents that share a rare shingle in their prefixes are compared pair by pair.
- Frequent shingles would bring together everything that quotes the same passage. Documents made up
  almost wholly of them are indexed by combinations of two, neighbours in the order, from an extended
  prefix. So few shingles can differ that one such combination must be shared. Documents with the same
  combination go into one cluster, through the one among them that has the fewest rare shingles.

Pairs that share a rare shingle are dropped if bitmaps of the two sets prove them different; those through which a
combination holds together stay, since the others need not resemble it to resemble each other. The pairs join
documents into clusters, in which the shingles themselves are compared: all with the hub of the cluster, then those that are not
linked to it with every other one, in blocks. Equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.texts import LOWER, find_words, hash_words, map_texts, mix, returning_memory, text_bytes, text_slices
from tallyframe.llm.vectors import least_linked
from tallyframe.operators.graph import connected_components
from tallyframe.session import scratch_path

WORDS = 5
#: Documents from which a shingle can count as frequent, and the most shingles that do.
FREQUENT, MOST_FREQUENT = 64, 1 << 20
#: Bits of a shingle's hash that one bucket tells apart while counting.
BUCKET_BITS = 24
#: Documents of a cluster that one task compares with as many others.
BLOCK = 256

_ROLES = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as sorted hashes, text by text, and where each text's begin, end last.

    Words are compared with A to Z in lower case. A text with fewer than five words is one shingle.
    """
    data, at = text_bytes(texts)
    data = LOWER[data]
    words = find_words(data, at)
    hashes, bounds = hash_words(data, words), words.bounds(len(texts))
    n = max(0, len(hashes) - WORDS + 1)
    whole = words.text[:n] == words.text[len(hashes) - n:]
    shingle = mix(sum(hashes[i:i + n] * _ROLES[i] for i in range(WORDS)))[whole] if n else np.zeros(0, np.uint64)
    text = words.text[:n][whole]
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < WORDS))
    few = [mix(np.sum(hashes[bounds[i]:bounds[i + 1]] * _ROLES[:bounds[i + 1] - bounds[i]], keepdims=True)) for i in short]
    shingle, text = np.concatenate([shingle, *few]), np.concatenate([text, short])
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    return shingle[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def set_digests(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A 64-bit number per set that equal sets share."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    return mix(sums[begin[1:]] - sums[begin[:-1]] + np.diff(begin).astype(np.uint64)).view(np.int64)


def bitmap(shingles: np.ndarray) -> bytes:
    """One bit per shingle in a map of two to four times as many bits, at least 64."""
    bits = np.zeros(1 << max(6, int(2 * len(shingles) - 1).bit_length()), np.uint8)
    bits[(shingles & np.uint64(len(bits) - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def describe_sets(docs: DataFrame) -> DataFrame:
    """Per document the size, digest and bitmap of its set."""
    def describe(texts: pa.StringArray) -> tuple:
        shingles, begin = shingle_sets(texts)
        return (np.diff(begin), set_digests(shingles, begin),
                [bitmap(shingles[a:b]) for a, b in zip(begin[:-1].tolist(), begin[1:].tolist())])

    return map_texts(docs, describe, "n_shingles long, digest long, bits binary")


def frequent_shingles(docs: DataFrame, total: int) -> tuple[np.ndarray, int]:
    """The leading hash bits of frequent shingles, sorted, and how many bits those are.

    Tasks send the hashes they have met to buckets of 2^24 possible values, packed into three bytes each, with
    counts where a hash repeats. More documents give more buckets, so few hashes fall together by
    chance. The least number of documents that makes a shingle frequent doubles until the list is short enough to
    send to all tasks; it only changes the order of shingles, never the result.
    """
    bucket_bits = max(8, int(8 * total).bit_length() - BUCKET_BITS)
    low = np.uint64((1 << BUCKET_BITS) - 1)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                value, n = np.unique(shingle_sets(texts)[0] >> np.uint64(64 - BUCKET_BITS - bucket_bits), return_counts=True)
                bucket, again = (value >> np.uint64(BUCKET_BITS)).astype(np.int64), n > 1
                edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
                packed = (value & low).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
                rows = [(packed[a:b].tobytes(), packed[a:b][again[a:b]].tobytes(),
                         (n[a:b][again[a:b]] - 1).astype("<u4").tobytes()) for a, b in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[edges[:-1]]), *(pa.array(c, pa.binary()) for c in zip(*rows) or [[]] * 3)]
                    if rows else [pa.array([], t) for t in (pa.int64(), *[pa.binary()] * 3)],
                    ["bucket", "once", "again", "times"])

    def unpack(data: bytes) -> np.ndarray:
        three = np.frombuffer(data, np.uint8).reshape(-1, 3).astype(np.uint32)
        return three[:, 0] | three[:, 1] << 8 | three[:, 2] << 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, total = None, np.zeros(1 << BUCKET_BITS, np.uint32)

        def found() -> pa.RecordBatch:
            often = np.flatnonzero(total >= FREQUENT)
            return pa.RecordBatch.from_arrays([pa.array((bucket or 0) << BUCKET_BITS | often, pa.int64()),
                                               pa.array(total[often].astype(np.int64))], ["value", "n"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != bucket:
                    yield found()
                    bucket = row["bucket"]
                    total[:] = 0
                total[unpack(row["once"])] += 1
                total[unpack(row["again"])] += np.frombuffer(row["times"], "<u4")
        yield found()

    path = scratch_path(docs.sparkSession, "frequent-shingles")
    (docs.select("text").mapInArrow(returning_memory(gather), "bucket long, once binary, again binary, times binary")
     .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(returning_memory(count), "value long, n long").write.parquet(path))
    counts = docs.sparkSession.read.parquet(path)
    by_size = dict(counts.groupBy(F.floor(F.log2("n")).alias("k")).count().collect())
    least = 0
    while sum(n for k, n in by_size.items() if k >= least) > MOST_FREQUENT:
        least += 1
    values = counts.where(F.col("n") >= 2 ** least).select("value").toArrow()["value"].to_numpy()
    return np.sort(values).astype(np.uint64), BUCKET_BITS + bucket_bits


def index_rows(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of one set: rare shingles of its prefix, and combinations of frequent ones of its extended prefix."""
    n, rare, often = len(shingles), shingles[~frequent], shingles[frequent]
    spare = n // 4  # shingles that a similar set may lack
    singles = rare[:spare + 1]
    # similar sets differ in at most a third of n shingles, and each breaks at most one pair of shared neighbours
    often = often[:spare + n // 3 + 2] if len(rare) <= spare else often[:0]
    return singles, mix(often[:-1] * _ROLES[0] + often[1:] * _ROLES[1])


def build_index(docs: DataFrame, frequent: np.ndarray, bits: int) -> DataFrame:
    """Keys of all sets: columns key, combined, rare (number of rare shingles), digest and n. Copies in a task count once."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                shingles, begin = shingle_sets(texts)
                value = shingles >> np.uint64(64 - bits)
                place = np.searchsorted(frequent, value)
                often = frequent[np.minimum(place, len(frequent) - 1)] == value if len(frequent) else np.zeros(len(value), bool)
                keys, columns = [np.zeros(0, np.uint64)], []
                for digest, a, b in zip(set_digests(shingles, begin).tolist(), begin[:-1].tolist(), begin[1:].tolist()):
                    if a == b or digest in met:
                        continue
                    met.add(digest)
                    singles, pairs = index_rows(shingles[a:b], often[a:b])
                    n_rare = b - a - int(often[a:b].sum())
                    keys += singles, pairs
                    columns += (len(singles), False, n_rare, digest, b - a), (len(pairs), True, n_rare, digest, b - a)
                times, combined, rare, digest, n = zip(*columns) if columns else [[]] * 5
                spread = lambda x, kind: pa.array(np.repeat(np.array(x, kind), np.array(times, np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), spread(combined, bool), spread(rare, np.int32),
                     spread(digest, np.int64), spread(n, np.int32)], ["key", "combined", "rare", "digest", "n"])

    return docs.select("text").mapInArrow(returning_memory(index), "key long, combined boolean, rare int, digest long, n int")


def candidate_pairs(index: DataFrame) -> DataFrame:
    """Pairs of sets that share a rare shingle and whose sizes allow them to be similar, and every set with the first of its combinations.

    The latter are marked ``combined``. They may differ in any way: they only bring together sets that can be similar.
    """
    columns = ["key", "combined", "rare", "digest", "n"]

    def pairs_of(key: np.ndarray, combined: np.ndarray, digest: np.ndarray, n: np.ndarray) -> Iterator[np.ndarray]:
        """Row numbers of pairs in sorted rows."""
        first = np.flatnonzero(np.diff(key, prepend=key[:1] - 1) | np.diff(combined, prepend=False))
        lead = np.repeat(first, np.diff(first, append=len(key)))
        hub = np.flatnonzero(combined & (lead != np.arange(len(key))))
        yield np.stack([lead[hub], hub])
        rare, apart = np.flatnonzero(~combined), 1
        while len(rare := rare[rare + apart < len(key)]):
            rare = rare[lead[rare] == lead[rare + apart]]
            yield np.stack([rare, rare + apart])
            apart += 1

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [batch[c].to_numpy(zero_copy_only=False) for c in columns]
            if held is not None:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            if not len(rows[0]):
                continue
            # the last key may go on in the next batch; of a frequent one, only the first row is needed then
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            if rows[1][-1]:
                yield from emit(rows, len(rows[0]))
                last += int(np.argmax(rows[1][last:]))
                held = [x[last:last + 1] for x in rows]
            else:
                yield from emit(rows, last)
                held = [x[last:] for x in rows]
        if held is not None:
            yield from emit(held, len(held[0]))

    def emit(rows: list[np.ndarray], end: int) -> Iterator[pa.RecordBatch]:
        key, combined, _, digest, n = (x[:end] for x in rows)
        if not end:
            return
        for a, b in pairs_of(key, combined, digest, n):
            near = (combined[a] | (4 * np.minimum(n[a], n[b]) >= 3 * np.maximum(n[a], n[b]))) & (digest[a] != digest[b])
            together, a, b = combined[a[near]], digest[a[near]], digest[b[near]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(together)],
                                             ["a", "b", "combined"])

    return (index.repartition("key").sortWithinPartitions("key", "combined", "rare", "digest").select(columns)
            .mapInArrow(returning_memory(pair), "a long, b long, combined boolean").distinct())


def may_be_similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of a combination, and others that bitmaps don't prove different: a bit of one set alone is a shingle of it alone."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b, n, m in zip(*(batch[c].to_pylist() for c in ("a_bits", "b_bits", "a_n", "b_n"))):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                size = min(len(a), len(b))  # a longer map is folded to the length of the shorter
                a, b = (np.bitwise_or.reduce(x.reshape(-1, size), 0) for x in (a, b))
                shared = min(n - int(np.bitwise_count(a & ~b).sum()), m - int(np.bitwise_count(b & ~a).sum()))
                keep.append(100 * shared >= 75 * (n + m - shared))
            yield batch.select(["a", "b"]).filter(pc.or_(batch["combined"], pa.array(keep, pa.bool_())))

    side = lambda x: sets.select(F.col("digest").alias(x), F.col("bits").alias(f"{x}_bits"), F.col("n_shingles").alias(f"{x}_n"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(returning_memory(compare), "a long, b long")


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= 75 * (len(a) + len(b) - shared)


def link_to_hubs(members: DataFrame) -> DataFrame:
    """Compare every member of a cluster with its hub: columns id, cluster, hub, shingles and linked."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64))
                      for a, b in zip(batch["shingles"].to_pylist(), batch["hub_shingles"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["hub"], pa.array(linked, pa.bool_())], ["id", "hub", "linked"])

    hubs = members.where("id = hub").select("hub", F.col("shingles").alias("hub_shingles"))
    return members.select("id", "hub", "shingles").join(hubs, "hub").mapInArrow(returning_memory(compare), "id long, hub long, linked boolean")


def link_the_rest(members: DataFrame, compared: DataFrame) -> DataFrame:
    """Compare members that aren't linked to their hub with all members of the cluster, block by block."""
    sizes = compared.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"),
                                        F.ceil(F.sum((~F.col("linked")).cast("int")) / BLOCK).alias("open_blocks"))
    rows = (members.select("id", "hub", "shingles").join(compared.select("id", "linked"), "id")
            .join(sizes.where("open_blocks > 0"), "hub"))
    spread = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = rows.select("*", own("blocks").alias("i"), F.explode(spread("open_blocks")).alias("j"), F.lit(False).alias("open"))
    rest = rows.where("not linked").select("*", F.explode(spread("blocks")).alias("i"), own("open_blocks").alias("j"),
                                           F.lit(True).alias("open"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("open", kind="stable")
        ids, others = group["id"].to_numpy(), int((~group["open"]).sum())
        sizes = group["shingles"].str.len().to_numpy() // 8
        # shingles as numbers from 0, so that a table tells which of them a set has
        numbers = np.unique(np.frombuffer(b"".join(group["shingles"]), np.uint64), return_inverse=True)[1]
        begin = np.concatenate([[0], np.cumsum(sizes)])
        has, links = np.zeros(len(numbers), bool), [np.zeros((2, 0), np.int64)]
        for i in range(others, len(ids) if others else 0):
            own = numbers[begin[i]:begin[i + 1]]
            has[own] = True
            shared = np.add.reduceat(has[numbers[:begin[others]]], begin[:others], dtype=np.int64)
            has[own] = False
            near = np.flatnonzero(100 * shared >= 75 * (sizes[i] + sizes[:others] - shared))
            links.append(np.stack([np.full(len(near), i), near]))
        a, b = np.concatenate(links, axis=1)
        return pd.DataFrame({"src": ids, "dst": ids[least_linked(len(ids), a, b)]}).query("src != dst")

    return (every.unionByName(rest).select("hub", "i", "j", "open", "id", "shingles")
            .groupBy("hub", "i", "j").applyInPandas(compare, "src long, dst long"))


def link_documents(docs: DataFrame) -> DataFrame:
    """Per document the size of its shingle set and its component, the least doc_id it is linked to in any number of steps.

    Documents without words have no shingles and link with nothing. Repeated rows each get a row.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "shingle-join")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    described = stored(describe_sets(docs), "documents")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    frequent, bits = frequent_shingles(docs, total)
    sets = stored(described.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits")), "sets")
    pairs = stored(may_be_similar(candidate_pairs(build_index(docs, frequent, bits)), sets), "pairs")

    ids = sets.select("digest", "id")
    edges = stored(pairs.join(ids.withColumnsRenamed({"digest": "a", "id": "src"}), "a")
                   .join(ids.withColumnsRenamed({"digest": "b", "id": "dst"}), "b").select("src", "dst"), "edges")
    degrees = (edges.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(F.count("*").alias("partners")))
    clusters = connected_components(spark, degrees.select("id"), edges).join(degrees, "id")
    hubs = clusters.groupBy("component").agg(F.max_by("id", F.struct("partners", "id")).alias("hub"))
    grouped = clusters.join(hubs, "component").select(F.col("id").alias("doc_id"), "hub")

    def shingles_of(texts: pa.StringArray) -> list[list[bytes]]:
        shingles, begin = shingle_sets(texts)
        return [[shingles[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:])]]

    chosen = docs.select("doc_id", "text").join(grouped, "doc_id").dropDuplicates(["doc_id"])
    members = stored(map_texts(chosen, shingles_of, "shingles binary", keep=["doc_id", "hub"])
                     .withColumnRenamed("doc_id", "id"), "members")
    compared = stored(link_to_hubs(members), "compared")
    links = (compared.where("linked and id != hub").select(F.col("id").alias("src"), F.col("hub").alias("dst"))
             .unionByName(link_the_rest(members, compared)))
    components = connected_components(spark, ids.select("id"), stored(links, "links"))
    known = ids.join(components, "id").select("digest", "component")
    component: Column = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (described.select("doc_id", "n_shingles", "digest").join(known, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with the least doc_id of their component, with all their columns; rows that repeat it go.

    Rows without a doc_id can't be told apart by it, so they stay as they are.
    """
    named = docs.where("doc_id is not null")
    first = link_documents(named).where("doc_id = component_id").select("doc_id").distinct()
    kept = named.dropDuplicates(["doc_id"]).join(first, "doc_id", "left_semi").select(docs.columns)
    return kept.unionByName(docs.where("doc_id is null"))
