"""Cut out passages that texts repeat, byte by byte, with a radix sort of suffixes that ends at a given depth.

Every position of every text begins a window of ``LENGTH`` bytes. Windows are ordered by their most
significant digit first, and only those that still share all digits so far with another one go on to the next
digit. Groups left after the last digit are exactly the repeated windows; all but the first of each group are repeats.

1. The leading digit is the piece of ``PIECE`` bytes in the window that has the least hash. Neighbouring windows share
   it, so they travel as one run of windows. Most pieces occur once, and their runs go no further.
2. The second digit is all that a run covers. A run equal to an earlier one holds repeats only.
3. The rest, runs around the edges of repeated passages, send their bytes. Their windows are ordered digit by digit.

Texts are visited three times: to find runs, to cut out the bytes of step 3, and to remove the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.texts import Words, hash_words, map_texts, mix, text_bytes, text_slices
from tallyframe.session import scratch_path

#: Bytes of a window, of the piece that stands for it, and of each further digit.
LENGTH, PIECE, DIGIT = 100, 24, 25
#: Windows that one step orders at once; a group with more is its own step.
STEP = 1 << 20

#: A run's place is one number: its first window (30 bits), number of windows (7) and part of its text's hash (26).
COUNT_BITS, TEXT_BITS = 7, 26
NO_ID = -(1 << 63)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes between each start and end."""
    return hash_words(data, Words(start, end, start))


def least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of every ``reach`` values in a row."""
    width = 1
    while 2 * width <= reach:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - reach + width], values[reach - width:]) if reach > width else values


def window_runs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same leading piece: first window, number of windows, hashes of piece and run.

    ``at`` is where each text begins in ``data``, end last. Windows never reach from one text into the next.
    """
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    begin = np.arange(len(data) - PIECE + 1)
    piece = hash_spans(data, begin, begin + PIECE)
    ranked = piece >> np.uint64(32) << np.uint64(32) | begin.astype(np.uint64)  # the first of equal pieces counts
    owner = (least_in_reach(ranked, LENGTH - PIECE + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.arange(len(owner)) + LENGTH <= np.repeat(at[1:], np.diff(at))[:len(owner)]
    edge = np.ones(len(owner) + 1, bool)
    edge[1:-1] = (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(edge)
    first, n = edges[:-1], np.diff(edges)
    first, n = first[inside[first]], n[inside[first]]
    middle = owner[first]
    whole = hash_spans(data, first, first + n + LENGTH - 1) ^ mix((middle - first).astype(np.uint64))
    return first, n, piece[middle].view(np.int64), whole.view(np.int64)


def keyed(docs: DataFrame) -> DataFrame:
    """Columns doc (the id as a number, none: least), mark (some bits of the text's hash) and text."""
    mark = F.xxhash64("text").bitwiseAND((1 << TEXT_BITS) - 1)
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), mark.alias("mark"), "text")


def all_runs(docs: DataFrame) -> DataFrame:
    """Runs of all texts: piece, whole, doc and place."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                data, at = text_bytes(texts)
                first, n, piece, whole = window_runs(data, at)
                text = np.searchsorted(at, first, "right") - 1
                mark = rows.column("mark").to_numpy()[text]
                place = (first - at[text]) << (COUNT_BITS + TEXT_BITS) | n << TEXT_BITS | mark
                yield pa.RecordBatch.from_arrays(
                    [pa.array(piece), pa.array(whole), pa.array(rows.column("doc").to_numpy()[text]), pa.array(place)],
                    ["piece", "whole", "doc", "place"])

    return docs.mapInArrow(find, "piece long, whole long, doc long, place long")


def met_before(runs: DataFrame) -> DataFrame:
    """Runs whose piece occurs again: ``repeated`` if an equal run comes before, else open and to be compared window by window."""
    piece = Window.partitionBy("piece")
    same = Window.partitionBy("piece", "whole").orderBy("doc", "place")
    at = F.struct("doc", "place")
    return (runs.withColumn("repeated", at > F.first(at).over(same))
            .withColumn("alone", F.min("whole").over(piece) == F.max("whole").over(piece))
            .where("repeated or not alone").select("piece", "doc", "place", "repeated"))


def beside_texts(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Join texts, compressed for the way, with what is known about each; rows equal in id and text share it."""
    def squeeze(texts: pa.StringArray) -> list[list[bytes]]:
        press = zstandard.ZstdCompressor(level=3)
        return [[press.compress(t.as_buffer()) for t in texts.cast(pa.binary())]]

    return map_texts(docs, squeeze, "packed binary", keep=("doc", "mark")).join(lists, ["doc", "mark"], how)


def unpack(packed: pa.Array) -> Iterator[bytes]:
    open_up = zstandard.ZstdDecompressor()
    return (open_up.decompress(p.as_buffer()) for p in packed)


def open_bytes(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The bytes that open runs cover: piece, doc, place and covered."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(unpack(batch.column("packed"))):
                found = batch.column("runs")[i].values
                piece, place = found.field("piece"), found.field("place").to_numpy()
                first = place >> (COUNT_BITS + TEXT_BITS)
                end = first + (place >> TEXT_BITS & (1 << COUNT_BITS) - 1) + LENGTH - 1
                yield pa.RecordBatch.from_arrays(
                    [piece, pa.array(np.full(len(place), batch.column("doc")[i].as_py())), pa.array(place),
                     pa.array([text[a:b] for a, b in zip(first.tolist(), end.tolist())], pa.binary())],
                    ["piece", "doc", "place", "covered"])

    lists = (runs.withColumn("mark", F.col("place").bitwiseAND((1 << TEXT_BITS) - 1)).groupBy("doc", "mark")
             .agg(F.collect_list(F.struct("piece", "place")).alias("runs")))
    return beside_texts(docs, lists, "inner").mapInArrow(cut, "piece long, doc long, place long, covered binary")


def later_windows(group: np.ndarray, data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which of the windows that begin at ``start`` in ``data`` equal an earlier one of their group.

    A radix sort by most significant digits: after each digit, windows alone in their group drop out.
    """
    left = np.arange(len(start))
    for digit in range(0, LENGTH, DIGIT):
        value = hash_spans(data, start[left] + digit, start[left] + digit + DIGIT)
        order = np.lexsort((value, group))  # stable, so windows of a group stay in the order of their texts
        left, group, value = left[order], group[order], value[order]
        new = np.ones(len(left) + 1, bool)
        new[1:-1] = (group[1:] != group[:-1]) | (value[1:] != value[:-1])
        shared = ~(new[:-1] & new[1:])
        left, group, again = left[shared], np.cumsum(new[:-1])[shared], ~new[:-1][shared]
        if not len(left):
            return left
    return np.sort(left[again])


def repeated_windows(table: pa.Table) -> pa.RecordBatch:
    """Stretches of repeated windows in open runs, sorted by piece, doc and place: doc, mark, first and n."""
    piece, doc, place = (table[c].to_numpy() for c in ("piece", "doc", "place"))
    new = np.ones(len(piece), bool)  # rows equal in id and text send the same runs
    new[1:] = (piece[1:] != piece[:-1]) | (doc[1:] != doc[:-1]) | (place[1:] != place[:-1])
    covered = table["covered"].filter(pa.array(new)).combine_chunks()
    piece, doc, place = piece[new], doc[new], place[new]
    data, at = text_bytes(covered)
    n = np.diff(at) - LENGTH + 1
    run = np.repeat(np.arange(len(n)), n)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    again = later_windows(np.cumsum(np.diff(piece, prepend=piece[:1]) != 0)[run], data, at[run] + offset)
    edge = np.ones(len(again) + 1, bool)
    edge[1:-1] = (np.diff(again) != 1) | (run[again[1:]] != run[again[:-1]])
    edges = np.flatnonzero(edge) if len(again) else np.zeros(1, np.int64)
    first = again[edges[:-1]]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[run[first]]), pa.array(place[run[first]] & (1 << TEXT_BITS) - 1),
         pa.array((place[run[first]] >> (COUNT_BITS + TEXT_BITS)) + offset[first]), pa.array(np.diff(edges))],
        ["doc", "mark", "first", "n"])


def compare_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the windows of each piece with each other, many pieces at a time."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.column("covered").nbytes
        if size < STEP:
            continue
        table = pa.Table.from_batches(held)
        piece = table["piece"].to_numpy()
        whole = int(np.searchsorted(piece, piece[-1]))  # the last piece may go on in the next batch
        if whole:
            yield repeated_windows(table.slice(0, whole))
            table = table.slice(whole)
        held = table.to_batches()
        size = 0
    if held:
        yield repeated_windows(pa.Table.from_batches(held))


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text, and the stretches removed from it."""
    for batch in batches:
        for begin in range(0, batch.num_rows, 64):
            rows = batch.slice(begin, 64)
            kept, removed = [], []
            for text, found in zip(unpack(rows.column("packed")), rows.column("windows")):
                spans: list[list[int]] = []
                for first, n in sorted(zip(*(found.values.field(i).to_pylist() for i in (0, 1)))) if found.is_valid else []:
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], first + n + LENGTH - 1)
                    else:
                        spans.append([first, first + n + LENGTH - 1])
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "length": b - a} for a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc"), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))],
                ["doc", "kept", "removed"])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a window of 100 bytes which also begins earlier, in a text with a smaller doc_id or before in the same text.

    Columns: doc_id, kept (the bytes left; a cut may split a character) and removed (start and length of each
    stretch, in bytes). What counts as a repeat is judged on the texts as given. Null and empty texts, and those
    shorter than a window, are kept as they are. Rows without a doc_id come before all others. Rows equal in doc_id and text
    are one document and get the same result; where texts differ under one doc_id, the earlier start counts.
    """
    spark, texts = docs.sparkSession, keyed(docs)
    path = scratch_path(spark, "repeats")
    met_before(all_runs(texts)).write.parquet(path)
    runs = spark.read.parquet(path)
    found = (open_bytes(texts, runs.where("not repeated")).repartition("piece")
             .sortWithinPartitions("piece", "doc", "place").mapInArrow(compare_open, "doc long, mark long, first long, n long"))
    whole = runs.where("repeated").select(
        "doc", F.col("place").bitwiseAND((1 << TEXT_BITS) - 1).alias("mark"),
        F.shiftright("place", COUNT_BITS + TEXT_BITS).alias("first"),
        F.shiftright("place", TEXT_BITS).bitwiseAND((1 << COUNT_BITS) - 1).alias("n"))
    lists = whole.unionByName(found).groupBy("doc", "mark").agg(F.collect_list(F.struct("first", "n")).alias("windows"))
    schema = "doc long, kept binary, removed array<struct<start:long,length:long>>"
    return (beside_texts(texts, lists, "left").mapInArrow(cut_texts, schema)
            .select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "kept", "removed"))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document the bytes of its text, how many lie in repeats, in how many stretches, and the sha256 of what is left."""
    taken = F.aggregate("removed", F.lit(0).cast("long"), lambda sum_, x: sum_ + x["length"])
    return cut_repeats(docs).select("doc_id", (F.octet_length("kept") + taken).alias("n_bytes"), taken.alias("n_removed"),
                                    F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
