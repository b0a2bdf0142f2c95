"""Tell prose from junk by its perplexity under a model of trusted text.

The model is an interpolated Kneser-Ney model with modified discounts over pairs of words in a
row. The most frequent words of the trusted text are units of their own. All others share one unit
and are spelled: their characters are predicted by a second Kneser-Ney model, over four characters
in a row, which are sorted into 32 classes (the 26 small letters, capitals, white space, digits, full
stops and commas, other signs, and bytes beyond ASCII).

Counts of pairs are kept in a table that is cut into shards. Every text's pairs are sent to the shards
that hold them, which answer with the surprise they add to each text. Only figures per unit and the most
frequent pairs, whose number is bounded, travel with the tasks.

Texts are dealt into halves by a checksum, and each half is judged by the trusted text of the
other. So no text is judged by its own words, nor by those of its exact copies.

A document is rejected if its perplexity, or that of its spelling alone, lies outside the range that nearly all trusted
documents of its language keep to. Junk is too hard to predict when it shouts, is full of signs or has its
words in no sensible order, and too easy when it repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyframe.llm.texts import SPACE, find_words, hash_words, mix, returning_memory, text_bytes, text_slices
from tallyframe.session import scratch_path

ORDER = 4
CLASSES = 32
BLANK = 26

CLASS = np.full(256, 30, np.int32)  # other signs
CLASS[ord("a"):ord("z") + 1] = np.arange(26)
CLASS[SPACE] = BLANK
CLASS[ord("A"):ord("Z") + 1] = 27
CLASS[ord("0"):ord("9") + 1] = 28
CLASS[[ord("."), ord(",")]] = 29
CLASS[128:] = 31

#: Units of words: the first is shared by rare words, the last stands before a text.
UNITS = 1 << 16
RARE, START = 0, UNITS - 1
#: Words and pairs travel with the tasks only if they make up at least this part of all, so there are no more than that.
CARRIED = 1 << 20
#: Different numbers that a task holds while it counts.
HELD = 2_000_000
#: Bytes of text per shard of the table of pairs.
SHARD_BYTES = 1 << 28
#: What is known of a text: perplexity under the characters alone, and under words, of which rare ones are spelled.
MEASURES = ["spelling", "perplexity"]
#: The half of the texts that a text belongs to.
HALF = "cast(coalesce(crc32(text), 0) % 2 as int) as half"


def discounts(kinds: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many n-grams occur once, twice, three and four times."""
    n = [max(1, int(k)) for k in kinds]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(min(k, max(0.1 * k, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))])


def ngram_codes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For every byte, the number of the n-gram that ends there; before a text there is white space."""
    code = symbols = CLASS[data]
    for back in range(1, ORDER):
        earlier = np.empty_like(symbols)
        earlier[back:] = symbols[:-back]
        for i in range(back):
            begins = at[:-1] + i
            earlier[begins[begins < len(data)]] = BLANK
        code = code + earlier * CLASSES ** back
    return code


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """How often each n-gram occurs in all texts; tasks add up their own text before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** ORDER, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                total += np.bincount(ngram_codes(*text_bytes(texts)), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["ngram", "n"])

    counts = docs.select("text").mapInArrow(returning_memory(count), "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    total = np.zeros(CLASSES ** ORDER, np.int64)
    total[table["ngram"].to_numpy()] = table["n"].to_numpy()
    return total


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Probability of the last symbol of every n-gram given those before it.

    Interpolated with modified Kneser-Ney discounts: shorter n-grams count how
    many different symbols they follow, and single symbols fall back on equal shares.
    """
    lower: np.ndarray | float = 1 / CLASSES
    if len(counts) > CLASSES:
        followed = (counts.reshape(CLASSES, -1) > 0).sum(0)
        lower = np.tile(kneser_ney(followed).reshape(-1, CLASSES), (CLASSES, 1))  # the first symbol makes no difference
    rows = counts.reshape(-1, CLASSES).astype(float)
    taken = discounts([(counts == k).sum() for k in range(1, 5)])[np.minimum(rows, 3).astype(int)]
    total = rows.sum(1, keepdims=True)
    with np.errstate(invalid="ignore", divide="ignore"):
        own = np.where(total > 0, (rows - taken) / total, 0.0)
        rest = np.where(total > 0, taken.sum(1, keepdims=True) / total, 1.0)
    return (own + rest * lower).ravel()


def learn_spelling(trusted: DataFrame) -> np.ndarray:
    """Surprise in bits of every n-gram's last symbol, learned from all trusted texts."""
    return -np.log2(kneser_ney(count_ngrams(trusted))).astype(np.float32)


def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different numbers in order, and the sum of the counts of each."""
    values, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(values, kind="stable")
    values, n = values[order], n[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[first], np.add.reduceat(n, first) if len(first) else n


def tally(found: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count numbers; what has been counted so far is given out when it gets too large to hold."""
    held, size = [], 0
    for values in found:
        held.append(np.unique(values, return_counts=True))
        size += len(held[-1][0])
        if size > HELD:
            held = [add_up(held)]
            size = len(held[0][0])
            if size > HELD // 2:
                yield held.pop()
                size = 0
    if held:
        yield add_up(held)


@dataclass
class Vocabulary:
    """Units of the most frequent words, by hash, and the surprise of characters that spells all others."""

    hash: np.ndarray
    unit: np.ndarray
    spelling: np.ndarray

    def spelled(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Bits of surprise at the characters of every text: at those of rare words with one after each, and at all."""
        data, at = text_bytes(texts)
        words = find_words(data, at)
        rare = self.units(hash_words(data, words).view(np.int64)) == RARE
        bits = np.concatenate([[0.0], np.cumsum(self.spelling[ngram_codes(data, at)], dtype=np.float64)])
        end = np.minimum(words.end[rare] + 1, at[words.text[rare] + 1])
        return np.bincount(words.text[rare], bits[end] - bits[words.start[rare]], len(texts)), np.diff(bits[at])

    def units(self, hashes: np.ndarray) -> np.ndarray:
        """The unit of every word."""
        if not len(self.hash):
            return np.full(len(hashes), RARE, np.uint32)
        place = np.minimum(np.searchsorted(self.hash, hashes), len(self.hash) - 1)
        return np.where(self.hash[place] == hashes, self.unit[place], np.uint32(RARE))

    def pairs(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """For every word, the number of the pair that ends there, and the index of its text."""
        data, at = text_bytes(texts)
        words = find_words(data, at)
        unit = self.units(hash_words(data, words).view(np.int64))
        before = np.append(np.uint32(START), unit[:-1])[:len(unit)]
        before[np.diff(words.text, prepend=-1) != 0] = START
        return before * np.uint32(UNITS) + unit, words.text


def learn_words(trusted: DataFrame) -> Vocabulary:
    """Count all words of the trusted texts and give the most frequent ones a unit each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashes() -> Iterator[np.ndarray]:
            for batch in batches:
                for _, texts in text_slices(batch, "text"):
                    data, at = text_bytes(texts)
                    yield hash_words(data, find_words(data, at)).view(np.int64)

        for values, n in tally(hashes()):
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n)], ["hash", "n"])

    path = scratch_path(trusted.sparkSession, "trusted-words")
    (trusted.select("text").mapInArrow(returning_memory(count), "hash long, n long")
     .groupBy("hash").agg(F.sum("n").alias("n")).write.parquet(path))
    words = trusted.sparkSession.read.parquet(path)
    total = words.agg(F.sum("n")).first()[0] or 0
    top = words.where((F.col("n") > 1) & (F.col("n") * CARRIED >= total)).toArrow().sort_by([("n", "descending"), ("hash", "ascending")])
    hashes = top["hash"].to_numpy()[:UNITS - 2]
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], (order + 1).astype(np.uint32), learn_spelling(trusted))


def shard_rows(model: int, codes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """An order that sorts pairs by shard, the shards in it, and where each begins, with the end last."""
    shard = (mix(codes.astype(np.uint64)) % np.uint64(shards)).astype(np.int32) * 2 + np.int32(model)
    order = np.argsort(shard, kind="stable")
    begins = np.flatnonzero(np.diff(shard[order], prepend=-1))
    return order, shard[order][begins], [*begins.tolist(), len(codes)]


def count_pairs(trusted: DataFrame, words: Vocabulary, shards: int) -> DataFrame:
    """How often each pair of units occurs in each half of the trusted texts: a row per shard, with packed pairs and counts.

    Columns thrice and four_times say how many pairs occur that often.
    """
    fields = "shard int, codes binary, n binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs() -> Iterator[np.ndarray]:
            for batch in batches:
                for rows, texts in text_slices(batch, "text"):
                    codes, text = words.pairs(texts)
                    yield codes | rows.column("half").to_numpy()[text].astype(np.uint64) << np.uint64(32)

        for values, n in tally(pairs()):
            cut = int(np.searchsorted(values, np.uint64(1 << 32)))
            for half, part in enumerate((slice(0, cut), slice(cut, None))):
                codes, times = values[part].astype("<u4"), n[part].astype("<u4")
                order, shard, at = shard_rows(half, codes, shards)
                codes, times = codes[order], times[order]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard), *(pa.array([x[a:b].tobytes() for a, b in zip(at, at[1:])][:len(shard)], pa.binary())
                                        for x in (codes, times))], ["shard", "codes", "n"])

    def merge(table: pa.Table) -> pa.Table:
        codes, n = add_up([tuple(np.frombuffer(r, "<u4") for r in row) for row in zip(table["codes"].to_pylist(), table["n"].to_pylist())])
        return pa.table({"shard": table["shard"][:1], "codes": pa.array([codes.tobytes()], pa.binary()),
                         "n": pa.array([n.astype("<u4").tobytes()], pa.binary()),
                         "thrice": pa.array([int((n == 3).sum())]), "four_times": pa.array([int((n == 4).sum())])})

    path = scratch_path(trusted.sparkSession, "trusted-pairs")
    (trusted.selectExpr("text", HALF).mapInArrow(returning_memory(count), fields)
     .groupBy("shard").applyInArrow(merge, f"{fields}, thrice long, four_times long").write.parquet(path))
    return trusted.sparkSession.read.parquet(path)


def find_counts(codes: np.ndarray, known: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The count of every pair by a sorted table, 0 if it isn't there, and whether it is."""
    if not len(known):
        return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
    place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    there = known[place] == codes
    return np.where(there, n[place], 0).astype(np.int64), there


class KneserNey:
    """What one half of the trusted texts tells about each unit, and its most frequent pairs.

    ``units`` has a row for each figure: how many different units follow a unit once, twice and at all, how often
    any does, and how many different units it follows itself.
    """

    def __init__(self, words: Vocabulary, units: np.ndarray, often: list[int], codes: np.ndarray, n: np.ndarray):
        once, twice, kinds, total, before = units
        self.codes, self.n = codes, n
        self.off = discounts([once.sum(), twice.sum(), *often])
        self.total = np.maximum(total, 1)
        self.rest = np.where(total > 0, self.off[1:] @ np.stack([once, twice, kinds - once - twice]) / self.total, 1.0)
        taken = discounts([(before == k).sum() for k in range(1, 5)])[np.minimum(before, 3)]
        left = taken.sum() / before.sum() if before.any() else 1.0
        self.alone = (before - taken) / max(1, before.sum()) + left / (len(words.hash) + 1)
        self.follows = before > 0

    def possible(self, codes: np.ndarray) -> np.ndarray:
        """Whether both units of a pair stand in such pairs at all."""
        return (self.rest[codes // UNITS] < 1) & self.follows[codes % UNITS]

    def surprise(self, codes: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Bits of surprise at the last word of pairs that occur ``n`` times."""
        first, last = codes // UNITS, codes % UNITS
        own = (n - self.off[np.minimum(n, 3)]) / self.total[first]
        return -np.log2(own + self.rest[first] * self.alone[last])


def learn_pairs(pairs: DataFrame, words: Vocabulary) -> list[KneserNey]:
    """A model of each half of the trusted texts; the driver receives figures per unit and the most frequent pairs."""
    names = ["once", "twice", "kinds", "total", "before"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for half, codes, n in unpacked(batches):
            first, last = codes // UNITS, codes % UNITS
            found = np.stack([np.bincount(x, weights, UNITS).astype(np.int64) for x, weights in (
                (first, n == 1), (first, n == 2), (first, None), (first, n), (last, None))])
            unit = np.flatnonzero(found.any(0))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(unit), half)), pa.array(unit), *map(pa.array, found[:, unit])],
                                             ["half", "unit", *names])

    units = (pairs.select("shard", "codes", "n").mapInArrow(describe, "half long, unit long, " + ", ".join(f"{x} long" for x in names))
             .groupBy("half", "unit").agg(*(F.sum(x).alias(x) for x in names)).toArrow())
    figures = np.zeros((2, len(names), UNITS), np.int64)
    for i, name in enumerate(names):
        figures[units["half"].to_numpy(), i, units["unit"].to_numpy()] = units[name].to_numpy()
    least = figures[:, 3].sum(1) / CARRIED

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for half, codes, n in unpacked(batches):
            top = n >= max(2, least[half])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(top.sum(), half)), pa.array(codes[top].astype(np.int64)),
                                              pa.array(n[top].astype(np.int64))], ["half", "code", "n"])

    top = pairs.select("shard", "codes", "n").mapInArrow(select, "half long, code long, n long").toArrow().sort_by("code")
    half, codes, n = (top[x].to_numpy() for x in ("half", "code", "n"))
    often = {r.half: [r.thrice, r.four_times] for r in pairs.groupBy((F.col("shard") % 2).alias("half")).agg(
        F.sum("thrice").alias("thrice"), F.sum("four_times").alias("four_times")).collect()}
    return [KneserNey(words, figures[h], often.get(h, [0, 0]), codes[half == h].astype(np.uint32), n[half == h].astype(np.uint32))
            for h in (0, 1)]


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The half, pairs and counts of every row of the table of pairs."""
    for batch in batches:
        for shard, codes, n in zip(*(batch.column(x) for x in ("shard", "codes", "n"))):
            yield shard.as_py() % 2, np.frombuffer(codes.as_buffer(), "<u4"), np.frombuffer(n.as_buffer(), "<u4")


def with_perplexity(docs: DataFrame, trusted: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep``, and per character of each whole text the perplexity of its ``spelling`` and its ``perplexity``.

    Texts without words have none.

    Every text's pairs are joined with the table of pairs shard by shard; only their numbers go through the shuffle.
    """
    shards = 4 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES
    words = learn_words(trusted)
    pairs = count_pairs(trusted, words, shards)
    models = learn_pairs(pairs, words)
    kept = docs.select(*keep).schema
    spelling, perplexity = (T.StructField(x, T.DoubleType()) for x in MEASURES)
    own = T.StructType([*kept, spelling, T.StructField("size_", T.LongType()), T.StructField("bits_", T.DoubleType())])
    asked = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("slice", T.LongType()),
                          T.StructField("codes", T.BinaryType()), T.StructField("texts", T.BinaryType()),
                          T.StructField("size", T.IntegerType()), T.StructField("docs", T.ArrayType(own))])
    answered = T.StructType([asked["slice"], T.StructField("bits", T.BinaryType()), asked["docs"]])
    asked_arrow, answered_arrow = to_arrow_schema(asked), to_arrow_schema(answered)
    own_arrow = asked_arrow.field("docs").type.value_type

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                halves = rows.column("half").to_numpy()
                for half in (0, 1):
                    mine = np.flatnonzero(halves == half)
                    if len(mine):
                        yield ask_shards(rows.take(pa.array(mine)), texts.take(pa.array(mine)), 1 - half, number)
                        number += 1

    def ask_shards(rows: pa.RecordBatch, texts: pa.StringArray, half: int, number: int) -> pa.RecordBatch:
        """What the carried pairs tell about the texts in the first row, and pairs to look up in the table in all rows."""
        model, size = models[half], len(rows)
        codes, text = words.pairs(texts)
        n, there = find_counts(codes, model.codes, model.n)
        open_ = ~there & model.possible(codes)
        bits = np.bincount(text, np.where(open_, 0, model.surprise(codes, n)), size)
        rare, spelled = words.spelled(texts)
        length = np.where(np.bincount(text, minlength=size) > 0, pc.binary_length(texts).to_numpy(), 0)
        spelling = pa.array(2.0 ** (spelled / np.maximum(length, 1)), mask=length == 0)
        judged = pa.StructArray.from_arrays([*(rows.column(c).cast(own_arrow.field(c).type) for c in kept.names),
                                             spelling, pa.array(length, pa.int64()), pa.array(bits + rare, pa.float64())], fields=list(own_arrow))
        codes, text = codes[open_], text[open_]
        order, shard, at = shard_rows(half, codes, shards)
        codes, text = codes[order].astype("<u4"), text[order].astype("<i4")
        # texts ascend within a shard, so their steps are small numbers
        packed = [(codes[a:b].tobytes(), np.diff(text[a:b], prepend=0).astype("<i4").tobytes()) for a, b in zip(at, at[1:])]
        if not len(shard):
            shard, packed = np.array([number % shards * 2 + half]), [(b"", b"")]
        n_rows = len(shard)
        docs = pa.ListArray.from_arrays(pa.array([0] + [size] * n_rows, pa.int32()), judged)
        return pa.RecordBatch.from_arrays(
            [pa.array(shard, pa.int32()), pa.array([number] * n_rows, pa.int64()), *(pa.array(c, pa.binary()) for c in zip(*packed)),
             pa.array([size] * n_rows, pa.int32()), docs.cast(asked_arrow.field("docs").type)], schema=asked_arrow)

    def answer(known: pa.Table, asked: pa.Table) -> pa.Table:
        """The surprise that a shard's pairs add to each text."""
        known_codes, known_n = ([np.frombuffer(x, "<u4") for x in known[c].to_pylist()] for c in ("codes", "n"))
        bits = []
        for shard, codes, texts, size in zip(*(asked[c].to_pylist() for c in ("shard", "codes", "texts", "size"))):
            codes, text = np.frombuffer(codes, "<u4"), np.cumsum(np.frombuffer(texts, "<i4"))
            n, _ = find_counts(codes, known_codes[0], known_n[0]) if known_codes else (np.zeros(len(codes), np.int64), None)
            bits.append(np.bincount(text, models[shard % 2].surprise(codes, n), size).astype("<f4").tobytes())
        return pa.table([asked["slice"], pa.array(bits, pa.binary()), asked["docs"]], schema=answered_arrow)

    def finish(table: pa.Table) -> pa.Table:
        rows = pa.concat_arrays([x.flatten() for x in table["docs"].chunks])
        more = sum(np.frombuffer(x, "<f4").astype(float) for x in table["bits"].to_pylist())
        *columns, n, bits = rows.flatten()
        n = n.to_numpy()
        mean = (bits.to_numpy() + more) / np.maximum(n, 1)
        return pa.table([*columns, pa.array(2.0 ** mean, mask=n == 0)], names=[*kept.names, *MEASURES])

    questions = docs.selectExpr(*keep, "text as text", HALF).mapInArrow(returning_memory(ask), asked)
    return (pairs.select("shard", "codes", "n").groupBy("shard").cogroup(questions.groupBy("shard")).applyInArrow(answer, answered)
            .groupBy("slice").applyInArrow(finish, T.StructType([*kept, spelling, perplexity])))


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that a label calls good.

    Labels are packed into one bit each, 64 ids a row, so that the table is small enough for Spark to
    send it to the documents unless there are very many, and texts stay where they are.
    """
    path = scratch_path(docs.sparkSession, "trusted-ids")
    (labels.where("quality = 1 and doc_id is not null").groupBy(F.expr("shiftright(cast(doc_id as long), 6)").alias("block_"))
     .agg(F.expr("bit_or(shiftleft(1L, cast(doc_id & 63 as int)))").alias("members_")).write.parquet(path))
    return (docs.withColumn("block_", F.expr("shiftright(cast(doc_id as long), 6)")).join(docs.sparkSession.read.parquet(path), "block_")
            .where("getbit(members_, cast(doc_id & 63 as int)) = 1").select(*docs.columns))


def language_limits(scored: DataFrame, labels: DataFrame, share: float) -> DataFrame:
    """Per language, the range of perplexity that ``share`` of its trusted documents keep to on either side.

    A language without trusted documents takes the range of all of them.
    """
    good = trusted_documents(scored.where("perplexity is not null"), labels)
    limits = [F.percentile_approx(x, [1 - share, share], 10_000) for x in MEASURES]
    known = good.groupBy("language").agg(*(x.alias(f"{name}_range") for name, x in zip(MEASURES, limits)))
    everywhere = good.agg(*(x.alias(f"{name}_any") for name, x in zip(MEASURES, limits)))
    ranges = {x: F.coalesce(f"{x}_range", f"{x}_any") for x in MEASURES}
    return (scored.select("language").distinct().join(known, "language", "left").join(F.broadcast(everywhere))
            .select("language", ranges["perplexity"][0].alias("least"), ranges["perplexity"][1].alias("most"),
                    ranges["spelling"][0].alias("spelling_least"), ranges["spelling"][1].alias("spelling_most")))


#: Numbers that equal texts share.
SAME_TEXT = ["xxhash64(text) as same", "crc32(text) as same_too"]
#: A document is kept if it has no words to judge, or if no trusted text has shown where the limits lie.
KEPT = "coalesce(perplexity between least and most and spelling between spelling_least and spelling_most, true)"


def judge(docs: DataFrame, labels: DataFrame, share: float, keep: list[str]) -> DataFrame:
    """Columns ``keep``, both perplexities, the limits of the language, and whether each document is kept."""
    named = docs.selectExpr("doc_id", "text", "coalesce(lang, '') as language", *SAME_TEXT)
    path = scratch_path(docs.sparkSession, "perplexity")
    columns = list(dict.fromkeys(["doc_id", "language", *keep]))
    with_perplexity(named, trusted_documents(docs.select("doc_id", "text"), labels), columns).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    return scored.join(language_limits(scored, labels, share), "language").selectExpr(
        *keep, "perplexity", "least", "most", f"{KEPT} as kept", "spelling", "spelling_least", "spelling_most")


def quality_scores(docs: DataFrame, labels: DataFrame, share: float = 0.995) -> DataFrame:
    """Per document its perplexities, the limits of its language, and whether it is kept.

    Documents without words have no perplexity and are kept; repeated rows each get a row.
    """
    return judge(docs, labels, share, ["doc_id"])


def keep_good(docs: DataFrame, labels: DataFrame, share: float = 0.995) -> DataFrame:
    """The documents whose perplexity is within the limits of their language, with all their columns as they are.

    Documents without words stay, and repeated rows are each judged by their text. Only texts go to Python.
    """
    path = scratch_path(docs.sparkSession, "rejected")
    by = ["language", "same", "same_too"]
    judge(docs, labels, share, by).where("not kept").select(*by).distinct().write.parquet(path)
    own = docs.select(F.struct(*docs.columns).alias("own"), F.coalesce("lang", F.lit("")).alias("language"), *map(F.expr, SAME_TEXT))
    return own.join(docs.sparkSession.read.parquet(path), by, "left_anti").select("own.*")
