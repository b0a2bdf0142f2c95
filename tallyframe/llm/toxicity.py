"""Score texts for toxicity with a string-kernel support vector machine on Nyström landmarks.

The kernel compares short strings by the runs of four letters they share, in order
but not necessarily side by side; every letter skipped lowers a run's weight. So an
insult is still recognized with letters inserted, and with signs or spaces between its
letters, which are left out beforehand. The start of a word counts as a letter.

Landmarks are strings that occur in toxic texts far more often than in others.
A linear machine on the kernel values with the landmarks can be written as one
weight per run, so scoring a text takes one pass however many landmarks there are. A
text is as toxic as its most toxic string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.texts import SPACE, drop_kept, map_texts, returning_memory, text_bytes, text_slices

LETTERS = 32
#: A run has ``ORDER`` of at most ``SPAN`` letters; a string is the runs that begin at ``STARTS`` letters in a row.
ORDER, SPAN, STARTS, DECAY = 4, 6, 4, 0.6
RUNS = LETTERS ** ORDER
#: Labelled texts of each kind to learn from, their bytes, and the most landmarks.
SAMPLE, SAMPLE_BYTES, LANDMARKS = 1500, 2_000_000, 96
#: Parts in which these strings are counted.
SHARES = 7
#: Places of a telling string to learn from.
EXAMPLES = 40
#: Letters at the start of a string, the word's own start included, that toxic texts are searched for; the longer wins among equals.
MARKS = 9, 7, 5, 4

NONE, BEGIN = 255, 31
LETTER = np.full(256, NONE, np.uint8)  # signs and the first bytes of accented letters are left out
LETTER[ord("a"):ord("z") + 1] = LETTER[ord("A"):ord("Z") + 1] = np.arange(26)
LETTER[0x80:0xC0] = 26 + np.arange(64) % 5
LETTER[SPACE] = BEGIN
for _digit, _letter in zip(b"01345@$", b"oieasas"):  # digits and signs that stand for letters
    LETTER[_digit] = _letter - ord("a")

#: Distances of a run's later letters from its first, and its weight.
SHAPES = [(later, DECAY ** (later[-1] - ORDER + 1)) for later in combinations(range(1, SPAN), ORDER - 1)]


@dataclass
class Letters:
    """Letters of several texts: number, word and text of each; lone letters in a row form one word."""

    letter: np.ndarray
    word: np.ndarray
    text: np.ndarray


def letters_of(texts: pa.StringArray) -> Letters:
    data, at = text_bytes(pc.binary_join_element_wise(" ", texts, ""))
    letter = LETTER[data]
    there = np.flatnonzero(letter != NONE)
    letter = letter[there]
    empty = (letter == BEGIN) & (np.append(letter[1:], BEGIN) == BEGIN)
    there, letter = there[~empty], letter[~empty]
    text = np.searchsorted(at, there, "right").astype(np.int32) - 1
    begins = letter == BEGIN
    first = np.flatnonzero(begins)
    lone = np.diff(first, append=len(letter)) == 2
    joined = np.zeros(len(first), bool)
    joined[1:] = lone[1:] & lone[:-1] & (text[first][1:] == text[first][:-1])
    begins[first[joined]] = False
    kept = np.ones(len(letter), bool)
    kept[first[joined]] = False
    return Letters(letter[kept].astype(np.int32), np.cumsum(begins, dtype=np.int32)[kept], text[kept])


def run_codes(letters: Letters, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs that begin at each of the given letters and stay in its word: numbers and weights."""
    letter, word = (np.concatenate([x, np.full(SPAN, -1, np.int32)]) for x in (letters.letter, letters.word))
    codes, weights = [], []
    for later, weight in SHAPES:
        code = letter[at]
        for j in later:
            code = code * LETTERS + letter[at + j]
        inside = word[at + later[-1]] == word[at]
        codes.append(np.where(inside, code, 0))
        weights.append(inside * np.float32(weight))
    return np.stack(codes, 1), np.stack(weights, 1)


def string_runs(letters: Letters, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of the strings that begin at each of the given letters."""
    rows = [run_codes(letters, np.minimum(at + i, len(letters.letter) - 1)) for i in range(STARTS)]
    for i, (_, weights) in enumerate(rows):
        reached = np.minimum(at + i, len(letters.letter) - 1)
        weights[(at + i > reached) | (letters.word[reached] != letters.word[at])] = 0
    return np.concatenate([c for c, _ in rows], 1), np.concatenate([w for _, w in rows], 1)


def run_scores(letter: np.ndarray, word: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of all runs that begin at each of the first ``n`` letters."""
    total = np.zeros(n, np.float32)
    inside = [(word[k:n + k] == word[:n]).astype(np.float32) * np.float32(DECAY ** (k - ORDER + 1)) for k in range(SPAN)]

    def extend(code: np.ndarray, last: int, length: int) -> None:
        for k in range(last + 1, SPAN - ORDER + length + 1):
            longer = code * LETTERS + letter[k:n + k]
            if length + 1 == ORDER:
                np.add(total, weights[longer] * inside[k], out=total)
            else:
                extend(longer, k, length + 1)

    extend(letter[:n], 0, 1)
    return total


def string_scores(letters: Letters, weights: np.ndarray, step: int = 1 << 15) -> np.ndarray:
    """Score of the string that begins at each letter; works in steps that fit the processor's cache."""
    n = len(letters.letter)
    letter = np.concatenate([letters.letter, np.zeros(SPAN, np.int32)])
    word = np.concatenate([letters.word, np.full(SPAN, -1, np.int32)])
    total = np.zeros(n + STARTS, np.float32)
    for i in range(0, n, step):
        size = min(step, n - i)
        total[i:i + size] = run_scores(letter[i:i + size + SPAN], word[i:i + size + SPAN], size, weights)
    score = total[:n].copy()
    for i in range(1, STARTS):
        score += total[i:n + i] * (word[i:n + i] == word[:n])
    return score


def best_strings(letters: Letters, scores: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest score of each text, 0 or more, and the letter its string begins at (-1: none)."""
    best, at = np.zeros(n_texts, np.float32), np.full(n_texts, -1)
    if len(scores):
        first = np.flatnonzero(np.diff(letters.text, prepend=-1))
        top = np.maximum.reduceat(scores, first)
        best[letters.text[first]] = np.maximum(top, 0)
        hits = np.flatnonzero(scores == np.repeat(top, np.diff(first, append=len(scores))))
        at[letters.text[hits[::-1]]] = hits[::-1]
    return best, at


def best_by_text(letters: Letters, weights: np.ndarray, n_texts: int, size: int = 1 << 15) -> tuple[np.ndarray, np.ndarray]:
    """What ``best_strings`` finds, a few texts at a time to save memory."""
    best, at, start = np.zeros(n_texts, np.float32), np.full(n_texts, -1), 0
    while start < len(letters.letter):
        end = int(np.searchsorted(letters.text, letters.text[min(start + size, len(letters.text) - 1)], "right"))
        part = Letters(letters.letter[start:end], letters.word[start:end], letters.text[start:end])
        score, place = best_strings(part, string_scores(part, weights), n_texts)
        found = place >= 0
        best[found], at[found] = score[found], place[found] + start
        start = end
    return best, at


def letters_by_slice(texts: pa.StringArray, size: int = 64) -> Letters:
    """The letters of many texts, found a few texts at a time to save memory."""
    parts, words = [], 0
    for first in range(0, len(texts), size):
        part = letters_of(texts.slice(first, size))
        parts.append(Letters(part.letter, part.word + np.int32(words), part.text + np.int32(first)))
        words += int(part.word[-1]) + 1 if len(part.word) else 0
    return Letters(*(np.concatenate([getattr(p, x) for p in parts] or [np.zeros(0, np.int32)]) for x in ("letter", "word", "text")))


def marked_texts(letters: Letters, toxic: np.ndarray, mark: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Texts and places of every string that toxic texts hold far more often than others, told apart by its first ``mark`` letters."""
    return [x for share in range(SHARES) for x in marked_share(letters, toxic, mark, share)]


def marked_share(letters: Letters, toxic: np.ndarray, mark: int, share: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Those of the strings whose number leaves the remainder ``share``; one part at a time saves memory."""
    n, bits, step = len(letters.letter), len(toxic).bit_length(), 1 << 18
    parts = [np.zeros((2, 0), np.int64)]
    for start in range(0, n - mark + 1, step):  # strings and their texts, once each; in steps to save memory
        word = letters.word[start:start + step + mark - 1]
        inside = start + np.flatnonzero(word[mark - 1:] == word[:len(word) - mark + 1])
        code = np.zeros(len(inside), np.int64)
        for i in range(mark):
            code = code << 5 | letters.letter[inside + i]
        mine = code % SHARES == share
        code, inside = code[mine], inside[mine]
        pairs, first = np.unique(code << bits | letters.text[inside], return_index=True)
        parts.append(np.stack([pairs, inside[first]]))
    pairs, place = np.concatenate(parts, 1)
    pairs, first = np.unique(pairs, return_index=True)
    place, code, text = place[first], pairs >> bits, pairs & (1 << bits) - 1
    begins = np.flatnonzero(np.diff(code, prepend=-1))
    if not len(begins):
        return []
    bad = np.add.reduceat(toxic[text].astype(int), begins)
    good = np.diff(begins, append=len(code)) - bad
    ratio = (bad + 0.5) / (toxic.sum() + 1) / ((good + 0.5) / ((~toxic).sum() + 1))
    ends = np.append(begins, len(code))
    return [(text[ends[i]:ends[i + 1]].copy(), place[ends[i]:ends[i + 1]].copy()) for i in np.flatnonzero((bad >= 3) & (ratio >= 8))]


def telling_strings(letters: Letters, toxic: np.ndarray) -> list[np.ndarray]:
    """Few strings that together mark most toxic texts: where each begins in them."""
    found = [x for mark in MARKS for x in marked_texts(letters, toxic, mark)]
    covered, chosen = np.zeros(len(toxic), int), []
    gain = np.array([int(toxic[text].sum()) for text, _ in found])
    while len(found) and len(chosen) < LANDMARKS:
        i = int(np.argmax(gain))
        text, place = found[i]
        new = int((toxic[text] & (covered[text] < 2)).sum()) if gain[i] > 0 else 0
        if gain[i] > new >= 0 and gain[i] > 0:  # others may gain more now
            gain[i] = new
            continue
        if new < 3:
            break
        covered[text] += 1
        chosen.append(place[toxic[text]])
        gain[i] = 0
    return chosen


def fit_machine(features: np.ndarray, sign: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; the last is the offset."""
    x = np.column_stack([features, np.ones(len(features))])
    balance = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum()))
    rate = 0.5 / (np.linalg.norm(x * np.sqrt(balance)[:, None], 2) ** 2 + penalty)
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead + rate * (2 * x.T @ (balance * sign * short) - penalty * ahead)
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w


@dataclass
class ToxicityModel:
    """Weight per run of letters, and how a text's best score becomes a probability."""

    weights: np.ndarray
    slope: float
    middle: float

    def score(self, texts: pa.StringArray) -> np.ndarray:
        letters = letters_of(texts)
        best, _ = best_strings(letters, string_scores(letters, self.weights), len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * (best - self.middle), -30, 30)))


def fit(texts: pa.StringArray, toxic: np.ndarray, rounds: int = 8) -> ToxicityModel:
    """Learn from labelled texts; each round adds the strings of clean texts that look most toxic so far."""
    letters = letters_by_slice(texts)
    telling = telling_strings(letters, toxic)
    if not telling:
        return ToxicityModel(np.zeros(RUNS, np.float32), 1.0, 5.0)
    rng = np.random.default_rng(3)
    clean = np.flatnonzero(~toxic[letters.text])
    negative = rng.choice(clean, min(4000, len(clean)), replace=False) if len(clean) else clean

    # every string counts alike, whatever the language and however many texts hold it
    positive = np.concatenate([rng.choice(places, EXAMPLES, replace=len(places) < EXAMPLES) for places in telling])
    marks = np.unique(np.concatenate([*(places[:1] for places in telling), negative[:LANDMARKS // 4]]))
    codes, weights = string_runs(letters, marks)
    known = np.unique(codes)  # runs that no landmark has add nothing to the kernel
    place = np.full(RUNS, len(known), np.int32)
    place[known] = np.arange(len(known))
    table = np.zeros((len(known) + 1, len(marks)), np.float32)
    np.add.at(table, (place[codes], np.arange(len(marks))[:, None]), weights)
    table /= np.linalg.norm(table, axis=0) + 1e-9
    values, vectors = np.linalg.eigh(table.T @ table)
    table = (table @ (vectors / np.sqrt(np.maximum(values, 1e-3)))).astype(np.float32)

    def features(at: np.ndarray) -> np.ndarray:
        parts = [np.zeros((0, table.shape[1]))]
        for i in range(0, len(at), 100):
            codes, weights = string_runs(letters, at[i:i + 100])
            parts.append(np.einsum("nt,ntm->nm", weights, table[place[codes]]))
        return np.concatenate(parts)

    x_positive, x_negative = features(positive), features(negative)
    for _ in range(rounds):
        x = np.concatenate([x_positive, x_negative])
        machine = fit_machine(x, np.concatenate([np.ones(len(x_positive)), -np.ones(len(x_negative))]))
        weights = np.zeros(RUNS, np.float32)
        weights[known] = table[:-1] @ machine[:-1]
        best, at = best_by_text(letters, weights, len(texts))
        x_negative = np.concatenate([x_negative, features(at[~toxic & (at >= 0)])])
    middle, slope = fit_threshold(best, toxic)
    return ToxicityModel(weights, slope, middle)


def fit_threshold(best: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """The score that separates the labelled texts best, amid the widest gap there, and a slope.

    Most texts are clean, so a clean text taken for a toxic one counts as two errors.
    """
    order = np.argsort(best)
    errors = np.concatenate([[0], np.cumsum(toxic[order])]) + np.concatenate([4 * np.cumsum(~toxic[order][::-1])[::-1], [0]])
    edges = np.concatenate([[best[order[0]] - 1], best[order], [best[order[-1]] + 1]])
    gap = np.where(errors == errors.min(), np.diff(edges), -1)
    i = int(np.argmax(gap))
    return float((edges[i] + edges[i + 1]) / 2), 4 / max(1e-3, float(np.std(best)))


def fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Learn from all labelled rows of one task; gives one row that holds the model."""
    found = list(batches)
    if not found:
        return
    rows = pa.Table.from_batches(found).sort_by("doc_id")  # the same model whatever order the rows arrive in
    model = fit(rows["text"].combine_chunks(), rows["toxic"].to_numpy())
    yield pa.RecordBatch.from_pylist([{"weights": model.weights.tobytes(), "slope": model.slope, "middle": model.middle}])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, sample_bytes: int = SAMPLE_BYTES) -> ToxicityModel:
    """Learn from at most ``sample`` toxic and as many clean labelled documents, chosen by a hash of doc_id.

    The texts of each kind have ``sample_bytes`` at most; those beyond are left out whole. One task
    reads these documents; the driver receives only the model.
    """
    order = (F.xxhash64("doc_id"), "doc_id")
    known = labels.where("doc_id is not null").select("doc_id", "toxic")
    chosen = known.where("toxic = 1").orderBy(*order).limit(sample).unionByName(
        known.where("toxic = 0").orderBy(*order).limit(sample))
    rows = docs.select("doc_id", "text").where(F.octet_length("text") <= sample_bytes // 8).join(F.broadcast(chosen), "doc_id")
    so_far = F.sum(F.octet_length("text")).over(Window.partitionBy("toxic").orderBy(*order))
    found = (rows.withColumn("so_far", so_far).where(F.col("so_far") <= sample_bytes).select(F.col("doc_id").cast("long"), "text", (F.col("toxic") == 1).alias("toxic")).repartition(1)
             .mapInArrow(returning_memory(fit_rows), "weights binary, slope double, middle double").collect())
    if not found:  # no labelled text at all
        return fit(pa.array([], pa.string()), np.zeros(0, bool))
    return ToxicityModel(np.frombuffer(found[0].weights, np.float32), found[0].slope, found[0].middle)


def with_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """Add the probability that each whole text is toxic; null and empty texts count as having no words."""
    return map_texts(docs, lambda texts: [model.score(texts).astype(np.float64)], "score double", keep=keep)


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text is not toxic, with all their columns as they are.

    Null and empty texts stay, and repeated rows are each judged by their text. Only texts go to Python.
    """
    model = train(docs, labels)

    def civil(texts: pa.Array) -> pa.Array:
        drop_kept()
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([model.score(part) < 0.5 for _, part in text_slices(batch, "text")] or [np.zeros(0, bool)]))

    return docs.where(F.arrow_udf(civil, "boolean")("text"))


def held_out_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model of the labels of four fifths of them, chosen by a checksum of doc_id.

    Returns doc_id, held_out, score and predicted (1 from a score of one half).
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, labels.where(~held_out))
    scored = with_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
