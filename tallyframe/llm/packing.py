"""Pack token sequences of documents into windows of fixed length with next to no padding.

Every document is cut into full windows and one tail. The histogram of tail
lengths, at most one row per length, decides which lengths share a window:

1. Enumerate short combinations of lengths that fill a window exactly, and find
   how often to repeat each so that together they use up the histogram, as
   non-negative least squares.
2. Round the repeat counts down to what the histogram still holds.
3. Pack what is left greedily, longest first. Where that leaves a gap, the
   tails are cut at powers of two instead; sorted by size, such pieces fill windows
   without gaps, and the last window ends in sequences that are powers of two.

Spark then numbers the tails of each length and hands every one its place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.bpe import pack, vocabulary
from tallyframe.llm.texts import map_texts
from tallyframe.session import scratch_path

PIECE = "struct<start:long,length:int,ids_crc32:long,cut_crc32:array<long>>"


def powers_of_two(length: int) -> list[int]:
    """The powers of two that add up to ``length``, largest first."""
    return [1 << k for k in reversed(range(length.bit_length())) if length >> k & 1]


def cut_document(ids: bytes, window: int) -> list[dict]:
    """Full windows and the tail of packed 32-bit ids, with checksums; those of the tail's powers of two as well."""
    pieces = []
    for start in range(0, len(ids) // 4, window):
        piece = memoryview(ids)[4 * start:4 * (start + window)]
        length, cuts = len(piece) // 4, []
        if length < window:
            sizes = powers_of_two(length)
            ends = np.cumsum(sizes)
            cuts = [zlib.crc32(piece[4 * (e - s):4 * e]) for s, e in zip(sizes, ends.tolist())]
        pieces.append({"start": start, "length": length, "ids_crc32": zlib.crc32(piece), "cut_crc32": cuts})
    return pieces


def repeat_counts(histogram: np.ndarray, window: int, grid: int = 16, passes: int = 8) -> dict[tuple[int, ...], int]:
    """Combinations of two or three lengths that fill a window, with how often to use each.

    Minimizes the squared distance between the histogram and the lengths used,
    over counts that are not negative, by coordinate descent; the counts are
    then rounded down to what the histogram holds. The shortest length of
    three is a multiple of ``grid``, which keeps the list of combinations short.
    """
    there = [n for n in range(1, window) if histogram[n]]
    held = set(there)
    combos = [(a, window - a) for a in there if a <= window - a and window - a in held]
    combos += [(a, b, window - a - b) for a in there if a % grid == 0
               for b in there if a <= b <= window - a - b and window - a - b in held]
    left = histogram.astype(float).tolist()
    counts = [0.0] * len(combos)
    norms = [float(sum(c.count(n) ** 2 for n in set(c))) for c in combos]
    for _ in range(passes):
        for i, combo in enumerate(combos):
            count = max(0.0, counts[i] + sum(map(left.__getitem__, combo)) / norms[i])
            if change := count - counts[i]:
                counts[i] = count
                for n in combo:
                    left[n] -= change
    used: dict[tuple[int, ...], int] = {}
    free = histogram.tolist()
    for i in sorted(range(len(combos)), key=lambda i: -counts[i]):
        n = min(int(counts[i]), *(free[x] // combos[i].count(x) for x in combos[i]))
        if n > 0:
            used[combos[i]] = n
            for x in combos[i]:
                free[x] -= n
    return used


def greedy_fill(free: list[int], window: int, gap: int) -> dict[tuple[int, ...], int]:
    """Fill windows from the lengths left in ``free``, longest first, each as often as it can be repeated.

    A window that stays more than ``gap`` short is not used; its longest
    length is then left for cutting. ``free`` ends up holding what is left.
    """
    used: dict[tuple[int, ...], int] = defaultdict(int)
    longest = window - 1
    while True:
        while longest and not free[longest]:
            longest -= 1
        if not longest:
            return used
        combo, room, n = [longest], window - longest, longest
        taken = defaultdict(int, {longest: 1})
        while room:
            n = min(n, room)
            while n and free[n] <= taken[n]:
                n -= 1
            if not n:
                break
            combo.append(n)
            taken[n] += 1
            room -= n
        if room > gap:
            longest -= 1
            continue
        times = min(free[x] // k for x, k in taken.items() if k)
        used[tuple(combo)] += times
        for x, k in taken.items():
            free[x] -= times * k


def numbered(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Add ``rank``, counting from 0 within each ``key``, without gathering a key's rows in one task.

    ``df`` has a column ``part`` that splits every key; rows are counted per part first.
    """
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (df.groupBy(key, "part").count()
              .select(key, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy(key, "part").orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(within) - 1)
            .join(begins, [key, "part"])
            .withColumn("rank", F.col("rank") + F.col("before")).drop("before"))


def place_tails(pieces: DataFrame, combos: dict[tuple[int, ...], int]) -> tuple[DataFrame, int]:
    """Give pieces their sequence and offset in the windows of ``combos``; null where none is left.

    Also returns the number of sequences. The places of one length are a short
    list, looked up by the piece's rank among the pieces of that length.
    """
    places: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    given: dict[int, int] = defaultdict(int)
    sequences = 0
    for combo, n in combos.items():
        offset = 0
        for length in combo:
            places[length].append((given[length], n, sequences, offset))
            given[length] += n
            offset += length
        sequences += n
    schema = "length int, places array<struct<first:long,n:long,sequence:long,offset:long>>"
    table = pieces.sparkSession.createDataFrame(list(places.items()), schema)
    fits = F.filter("places", lambda p: (F.col("rank") >= p["first"]) & (F.col("rank") < p["first"] + p["n"]))
    placed = (numbered(pieces, "length", ["doc_id", "start", "ids_crc32"])
              .join(F.broadcast(table), "length", "left")  # at most one row per length
              .withColumn("place", F.get(fits, F.lit(0)))
              .withColumn("sequence_id", F.col("place.sequence") + F.col("rank") - F.col("place.first"))
              .withColumn("offset", F.col("place.offset")).drop("places", "place", "rank"))
    return placed, sequences


def place_cuts(tails: DataFrame, left: list[int], window: int, sequences: int) -> DataFrame:
    """Cut tails at powers of two and lay the pieces out by size, largest first, from sequence ``sequences`` on."""
    sizes = [1 << k for k in reversed(range((window - 1).bit_length()))]
    totals = [size * sum(n for length, n in enumerate(left) if length & size) for size in sizes]
    begins = dict(zip(sizes, (np.cumsum(totals) - totals).tolist()))
    full, rest = divmod(sum(totals), window)
    ends = np.cumsum(powers_of_two(rest)).tolist()

    bits = F.filter(F.array(*map(F.lit, sizes)), lambda s: F.col("length").bitwiseAND(s) != 0)
    cuts = (tails.withColumn("sizes", bits)
            .select("doc_id", "doc_tokens", "part", F.col("start").alias("tail"), "length",
                    F.posexplode(F.arrays_zip("sizes", "cut_crc32")).alias("i", "cut"))
            .select("doc_id", "doc_tokens", "part", F.col("cut.sizes").alias("size"),
                    # the larger powers come first, so a piece starts at the length without its own and lower bits
                    (F.col("tail") + F.col("length") - F.col("length") % (F.col("cut.sizes") * 2)
                     ).alias("start"), F.col("cut.cut_crc32").alias("ids_crc32")))
    first = F.create_map(*(F.lit(x) for pair in begins.items() for x in pair))
    at = first[F.col("size")] + F.col("rank") * F.col("size")
    ended = F.size(F.filter(F.array(*(F.lit(e) for e in ends)).cast("array<long>"), lambda e: e <= F.col("offset")))
    begun = F.coalesce(F.element_at(F.array(*(F.lit(e) for e in ends)).cast("array<long>"), F.nullif(ended, F.lit(0))),
                       F.lit(0))
    in_last = F.col("window") == full
    return (numbered(cuts, "size", ["doc_id", "start", "ids_crc32"])
            .withColumn("window", F.floor(at / window)).withColumn("offset", at % window)
            .withColumn("ended", F.when(in_last, ended).otherwise(0))
            .withColumn("begun", F.when(in_last, begun).otherwise(0))
            .select("doc_id", "start", F.col("size").alias("length"), "ids_crc32", "doc_tokens",
                    (F.col("window") + F.col("ended") + sequences).alias("sequence_id"),
                    (F.col("offset") - F.col("begun")).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, gap: int = 16) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens; one row per piece of a document.

    A document's tokens are the ids of its whole text (null: empty) and
    ``end_id``. Columns: doc_id, start and length of the piece in the document,
    ids_crc32 of its ids as little-endian 32-bit numbers, doc_tokens,
    sequence_id, and offset in the sequence. Every token lies in exactly one piece.
    A sequence is full, at most ``gap`` tokens short, or a power of two long.
    Repeated doc_ids are packed as documents of their own. An empty table gives no rows.
    """
    spark: SparkSession = docs.sparkSession

    def cut(texts: pa.StringArray) -> tuple[list, list]:
        end, encode = pack([end_id]), vocabulary(tokenizer).encode
        ids = [encode(x) + end for x in texts.to_pylist()]
        return [len(x) // 4 for x in ids], [cut_document(x, window) for x in ids]

    path = scratch_path(spark, "packing")
    (map_texts(docs, cut, f"doc_tokens long, pieces array<{PIECE}>", uses_kept=True)
     .select("doc_id", "doc_tokens", F.inline("pieces"))
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    pieces = spark.read.parquet(path)

    histogram = np.zeros(window + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        histogram[length] = n
    combos = {(window,): int(histogram[window])} if histogram[window] else {}
    combos |= repeat_counts(histogram, window)
    left = histogram.copy()
    for combo, n in combos.items():
        for length in combo:
            left[length] -= n
    left = left.tolist()
    for combo, n in greedy_fill(left, window, gap).items():
        combos[combo] = combos.get(combo, 0) + n

    placed, sequences = place_tails(pieces, combos)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    tails = placed.where("sequence_id is null")
    return (placed.where("sequence_id is not null").select(columns)
            .unionByName(place_cuts(tails, left, window, sequences))
            .withColumn("length", F.col("length").cast("long")))
