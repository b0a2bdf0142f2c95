"""Score whole texts with a log-bilinear language model trained by noise-contrastive estimation.

A token is a word, with A to Z in lower case, or the end of a text. The model
predicts a token's unit from the units before it: the most frequent words are units of their
own, all others share 128 units by their last two bytes. Within a shared unit, words keep the
shares of their counts in the training texts, with one place for unknown words.
So probabilities add up to one over all known words and the unknown one.

Word counts cover every training text and stay in a table. The counts of words that make up at least
one in 2^20 of all, which can't be more than 2^20 words, travel with the tasks; all other words are
looked up in the table by a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.texts import LOWER, find_words, hash_words, map_texts, mix, text_bytes, text_slices
from tallyframe.session import scratch_path

#: Units of their own (the first is the end of a text) and units shared by word ending.
OWN, SHARED = 128, 128
UNITS = OWN + SHARED
#: Unit that stands before the start of a text, in contexts only.
START = UNITS
CARRIED = 1 << 20
END = np.int64(-1)

#: Units before a token that predict it, and numbers per unit.
CONTEXT, WIDTH = 8, 16
#: Tokens per step of training, and noise samples per step.
BATCH, NOISE = 1024, 64
#: Bytes of text whose tokens are shuffled together while learning.
LEARNED_BYTES = 2 << 20


@dataclass
class Tokens:
    """The words of several texts: index of the text, hash, and number of the word's ending."""

    text: np.ndarray
    hash: np.ndarray
    ending: np.ndarray


def words_of(texts: pa.StringArray) -> Tokens:
    data, at = text_bytes(texts)
    data = LOWER[data]
    words = find_words(data, at)
    long = words.end - words.start > 1
    tail = data[words.end - 1].astype(np.uint64) if len(data) else np.zeros(0, np.uint64)
    if len(data):
        tail += np.where(long, data[words.end - 2], 0).astype(np.uint64) << np.uint64(8)
    return Tokens(words.text, hash_words(data, words).view(np.int64), (mix(tail) % np.uint64(SHARED)).astype(np.int64))


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every word and of text ends: columns hash, ending, n. Each task adds up its own first."""
    def merged(parts: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(parts, 1)
        rows = rows[:, np.argsort(rows[0], kind="stable")]
        first = np.flatnonzero(np.diff(rows[0], prepend=rows[0, :1] - 1))
        return np.stack([rows[0, first], rows[1, first], np.add.reduceat(rows[2], first)]) if len(first) else rows

    def batch_of(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(r) for r in rows], ["hash", "ending", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros((3, 0), np.int64)]
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                words = words_of(texts)
                hashes, first, n = np.unique(words.hash, return_index=True, return_counts=True)
                held += np.stack([hashes, words.ending[first], n]), np.array([[END], [0], [len(texts)]])
                if sum(x.shape[1] for x in held) > 2_000_000:
                    held = [merged(held)]
                    if held[0].shape[1] > 1_000_000:
                        yield batch_of(held.pop())
        if held:
            yield batch_of(merged(held))

    return (docs.select("text").mapInArrow(count, "hash long, ending long, n long")
            .groupBy("hash").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """Counts that travel with the tasks: the most frequent words by hash, and totals of all words."""

    hash: np.ndarray
    count: np.ndarray
    unit: np.ndarray
    ends: int
    tokens: int
    kinds: int
    unit_count: np.ndarray
    #: Decimal logarithm of what counts are divided by within each unit; 0 for a unit of its own.
    unit_share: np.ndarray


def vocabulary(counts: DataFrame) -> Vocabulary:
    words = counts.where(F.col("hash") != int(END))
    tokens = words.agg(F.sum("n")).first()[0] or 0
    top = words.where(F.col("n") * CARRIED >= tokens).toArrow().sort_by([("n", "descending"), ("hash", "ascending")])
    hashes, n, ending = (top[c].to_numpy() for c in ("hash", "n", "ending"))
    rank = np.arange(len(n))
    unit = np.where(rank < OWN - 1, rank + 1, OWN + ending)
    ends = counts.where(F.col("hash") == int(END)).agg(F.sum("n")).first()[0] or 0
    total, kinds = np.zeros(UNITS, np.int64), np.zeros(UNITS, np.int64)
    for row in words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        total[OWN + row.ending], kinds[OWN + row.ending] = row.n, row.kinds
    own = slice(0, OWN - 1)
    np.subtract.at(total, OWN + ending[own], n[own])
    np.subtract.at(kinds, OWN + ending[own], 1)
    share = np.where(np.arange(UNITS) < OWN, 0.0, np.log10(total + kinds + 1))
    total[0], total[1:len(n[own]) + 1] = ends, n[own]
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], n[order], unit[order], ends, int(total.sum()),
                      int(kinds.sum()) + len(n[own]) + (ends > 0), total, share)


@dataclass
class Sequence:
    """Units of the tokens of several texts, ends included, with the places of the tokens in ``units``.

    ``texts`` has the index of each token's text; before each text stand ``CONTEXT`` start units.
    """

    units: np.ndarray
    at: np.ndarray
    texts: np.ndarray


def find_known(words: Tokens, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word in the carried vocabulary, and whether it is there."""
    if not len(vocab.hash):
        return np.zeros(len(words.hash), np.int64), np.zeros(len(words.hash), bool)
    place = np.minimum(np.searchsorted(vocab.hash, words.hash), len(vocab.hash) - 1)
    return place, vocab.hash[place] == words.hash


def lay_out(words: Tokens, word_units: np.ndarray, n_texts: int) -> Sequence:
    size = np.bincount(words.text, minlength=n_texts) + 1
    texts = np.repeat(np.arange(n_texts), size)
    at = np.arange(len(texts)) + CONTEXT * (texts + 1)
    units = np.full(len(texts) + CONTEXT * n_texts, START)
    inner = np.ones(len(texts), bool)
    inner[np.cumsum(size) - 1] = False
    units[at[inner]] = word_units
    units[at[~inner]] = 0
    return Sequence(units, at, texts)


def sum_rows(index: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Add up the rows that have the same index; one row for each index below ``size``."""
    return np.stack([np.bincount(index, column, size) for column in np.ascontiguousarray(rows.T)], 1)


class LogBilinear:
    """Predicts a unit from the sum of the vectors before it, each scaled by a vector of its distance."""

    SHAPES = {"seen": (UNITS + 1, WIDTH), "distance": (CONTEXT, WIDTH), "next": (UNITS, WIDTH), "bias": (UNITS,)}

    def __init__(self, unit_count: np.ndarray):
        rng = np.random.default_rng(7)
        self.noise = (unit_count + 1) / (unit_count + 1).sum()
        self.weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in self.SHAPES.items()}
        self.weights["distance"][:] = 1 / CONTEXT
        self.weights["next"] *= 0.1
        self.weights["bias"] = np.log(self.noise).astype(np.float32)
        self.slopes = {k: np.full(s, 1e-3, np.float32) for k, s in self.SHAPES.items()}

    def flat(self) -> np.ndarray:
        return np.concatenate([self.weights[k].ravel() for k in self.SHAPES])

    def load(self, flat: np.ndarray) -> None:
        ends = np.cumsum([np.prod(s) for s in self.SHAPES.values()])
        for (k, shape), part in zip(self.SHAPES.items(), np.split(flat, ends[:-1])):
            self.weights[k] = part.reshape(shape).astype(np.float32)

    def predict(self, units: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The predicted vector for the tokens at the given places."""
        seen, distance = self.weights["seen"], self.weights["distance"]
        return sum((seen * distance[i])[units[at - i - 1]] for i in range(CONTEXT))

    def step(self, units: np.ndarray, at: np.ndarray, rng: np.random.Generator, rate: float = 0.15) -> None:
        """One step of noise-contrastive estimation: tell the true units from noise drawn by frequency."""
        w = self.weights
        vector, target = self.predict(units, at), units[at]
        drawn = rng.choice(UNITS, NOISE, p=self.noise)
        odds = np.log(NOISE * self.noise).astype(np.float32)
        true = (vector * w["next"][target]).sum(1) + w["bias"][target] - odds[target]
        false = vector @ w["next"][drawn].T + (w["bias"][drawn] - odds[drawn])
        pull = 1 / (1 + np.exp(true))
        push = -1 / (1 + np.exp(-false))
        back = push @ w["next"][drawn] + pull[:, None] * w["next"][target]
        slope = {"next": sum_rows(target, pull[:, None] * vector, UNITS), "bias": np.bincount(target, pull, UNITS)}
        np.add.at(slope["next"], drawn, push.T @ vector)
        np.add.at(slope["bias"], drawn, push.sum(0))
        context = units[at - np.arange(1, CONTEXT + 1)[:, None]]
        places = context + np.arange(CONTEXT)[:, None] * (UNITS + 1)
        gathered = sum_rows(places.ravel(), np.tile(back, (CONTEXT, 1)), CONTEXT * (UNITS + 1)).reshape(CONTEXT, UNITS + 1, WIDTH)
        slope["distance"] = (gathered * w["seen"]).sum(1)
        slope["seen"] = (gathered * w["distance"][:, None]).sum(0)
        for k, g in slope.items():
            g /= len(at)
            self.slopes[k] += g * g
            w[k] += rate * g / np.sqrt(self.slopes[k])

    def log_chances(self, units: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Decimal logarithm of the probability of the units at the given places, over all units."""
        out = np.empty(len(at))
        for i in range(0, len(at), 8192):
            part = at[i:i + 8192]
            score = self.predict(units, part) @ self.weights["next"].T + self.weights["bias"]
            chosen = score[np.arange(len(part)), units[part]]
            np.exp(score, out=score)
            out[i:i + 8192] = (chosen - np.log(score.sum(1))) / np.log(10)
        return out


def learn_from(batches: Iterable[pa.RecordBatch], vocab: Vocabulary, step: int) -> Iterator[pa.RecordBatch]:
    """Learn from every token of the texts, ``step`` at a time: the weights times the number of tokens, and that number."""
    model, rng, learned = LogBilinear(vocab.unit_count), np.random.default_rng(11), 0
    for batch in batches:
        for _, texts in text_slices(batch, "text", LEARNED_BYTES):
            words = words_of(texts)
            place, known = find_known(words, vocab)
            units = np.where(known, vocab.unit[place], OWN + words.ending) if len(vocab.unit) else OWN + words.ending
            tokens = lay_out(words, units, len(texts))
            at = rng.permutation(tokens.at)
            for i in range(0, len(at), step):
                model.step(tokens.units, at[i:i + step], rng)
            learned += len(at)
    flat = model.flat()
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * learned, pa.float64()),
                                      pa.array(np.full(len(flat), learned))], ["i", "weight", "tokens"])


def train(docs: DataFrame, vocab: Vocabulary) -> LogBilinear:
    """Each task learns from all its texts, starting from the same weights; the model is their mean by tokens."""
    summed = (docs.select("text").mapInArrow(lambda batches: learn_from(batches, vocab, BATCH), "i long, weight double, tokens long").groupBy("i")
              .agg((F.sum("weight") / F.nullif(F.sum("tokens"), F.lit(0))).alias("weight"))
              .where("weight is not null").toArrow())
    model = LogBilinear(vocab.unit_count)
    if len(summed):
        flat = np.empty(len(summed))
        flat[summed["i"].to_numpy()] = summed["weight"].to_numpy()
        model.load(flat)
    return model


def score_texts(docs: DataFrame, training: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every text of ``docs`` with a model of all texts of ``training``.

    Adds n_tokens, n_known (tokens that occur in the training texts), train_tokens, base_score and
    score. ``score`` is the decimal logarithm of the text's probability in the model;
    ``base_score`` that of add-one smoothed word frequencies. Null and empty texts hold
    only their end; without training texts every word is unknown.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "word-counts")
    count_words(training).write.parquet(path)
    counts = spark.read.parquet(path)
    vocab = vocabulary(counts)
    model = train(training, vocab)
    shared = {"vocab": vocab, "model": model}

    def measure(texts: pa.StringArray) -> tuple:
        vocab, model, n = shared["vocab"], shared["model"], len(texts)
        words = words_of(texts)
        place, known = find_known(words, vocab)
        count = np.where(known, vocab.count[place], 0) if len(vocab.count) else np.zeros(len(place), np.int64)
        units = np.where(known, vocab.unit[place], OWN + words.ending) if len(vocab.unit) else OWN + words.ending
        tokens = lay_out(words, units, n)
        add = lambda index, values: np.bincount(index, values, minlength=n)
        logs = np.log10(count + 1)
        chance = add(tokens.texts, model.log_chances(tokens.units, tokens.at)) + add(
            words.text, np.where(units < OWN, 0, logs) - vocab.unit_share[units])
        text, rare = words.text[~known], words.hash[~known]
        order = np.lexsort((rare, text))
        text, rare = text[order], rare[order]
        first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(rare, prepend=0) != 0))
        times = np.diff(first, append=len(rare))
        looked_up = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(text[first], np.arange(n + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(rare[first]), pa.array(times)], ["hash", "times"]))
        return (np.bincount(tokens.texts, minlength=n), add(words.text, known) + (vocab.ends > 0),
                add(words.text, logs) + np.log10(vocab.ends + 1), chance, looked_up)

    path = scratch_path(spark, "text-scores")
    fields = "n_tokens long, n_known long, logs double, chance double, rare array<struct<hash:long,times:long>>"
    map_texts(docs, measure, fields, keep=keep).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    scored = spark.read.parquet(path)
    rare = (scored.select("row", F.inline("rare")).join(counts.select("hash", "n"), "hash")
            .groupBy("row").agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        *keep, "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocab.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * float(np.log10(vocab.tokens + vocab.kinds + 1))).alias("base_score"),
        (F.col("chance") + more).alias("score"))


def held_out_scores(docs: DataFrame) -> DataFrame:
    """Score all documents with a model of six sevenths of them, chosen by a checksum of doc_id; the rest is held out."""
    marked = docs.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 7 == 2).alias("held_out"))
    return score_texts(marked, marked.where("not coalesce(held_out, false)"), ("doc_id", "held_out"))
