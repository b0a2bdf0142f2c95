"""Name the language of texts with a linear-chain conditional random field over their words.

Each word is scored for each language by itself (lexicon), its first and last letters (affixes) and all
its letter triples; learned transitions say how likely the language changes from one word
to the next. Forward-backward gives every word its probabilities, so texts that switch language are
labelled word by word; a text's language is the one with the greatest share of its words.

A text is read in chains of up to ``CHAIN`` words, which bounds memory whatever its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.texts import LOWER, SPACE, Words, find_words, hash_words, map_texts, text_bytes

CHAIN = 64
#: Hashed places for features of words and affixes, and for letter triples.
WORD_PLACES, TRIPLE_PLACES = 1 << 18, 1 << 16
#: Labelled texts per language to learn from.
SAMPLE = 300
UNKNOWN = "und"


@dataclass
class Features:
    """Places of the features of all words, in chains: ``chain`` and ``at`` say where each word stands.

    ``triples`` holds one place per byte of a word, for the triple that ends there; ``begin`` says where each word's begin.
    """

    words: np.ndarray
    triples: np.ndarray
    begin: np.ndarray
    chain: np.ndarray
    at: np.ndarray
    text: np.ndarray


def features_of(texts: pa.StringArray) -> Features:
    data, starts = text_bytes(texts)
    data = LOWER[data]
    words = find_words(data, starts)
    size = np.minimum(words.end - words.start, 3)
    parts = [words, Words(words.start, words.start + size, words.text), Words(words.end - size, words.end, words.text)]
    places = [(hash_words(data, p) + np.uint64(i)) % np.uint64(WORD_PLACES) for i, p in enumerate(parts)]
    triple = data.astype(np.uint32)
    for back in (1, 2):
        earlier = np.full(len(data), ord(" "), np.uint32)
        earlier[back:] = data[:-back]
        for i in range(back):  # before a text there is white space, not the text before it
            begins = starts[:-1] + i
            earlier[begins[begins < len(data)]] = ord(" ")
        triple += earlier << np.uint32(8 * back)
    triple = ((triple * np.uint32(2654435761)) >> np.uint32(16))[~SPACE[data]]
    length = words.end - words.start
    first = words.bounds(len(texts))
    within = np.arange(len(words.start)) - first[words.text]
    chains = -(-np.diff(first) // CHAIN)
    return Features(np.stack(places, 1).astype(np.int64), triple, np.cumsum(length) - length,
                    (np.cumsum(chains) - chains)[words.text] + within // CHAIN, within % CHAIN, words.text)


class LanguageField:
    """The field's weights for a list of languages."""

    def __init__(self, languages: list[str]):
        n = len(languages)
        self.languages = languages
        self.word, self.triple = np.zeros((WORD_PLACES, n), np.float32), np.zeros((TRIPLE_PLACES, n), np.float32)
        self.change = np.eye(n, dtype=np.float32)

    def word_scores(self, f: Features) -> np.ndarray:
        score = self.word[f.words].sum(1)
        if len(f.begin):
            score += np.add.reduceat(self.triple[f.triples], f.begin)
        return score

    def probabilities(self, f: Features) -> tuple[np.ndarray, np.ndarray]:
        """Per word the probability of each language, and the expected number of changes between languages."""
        n, n_chains = len(self.languages), int(f.chain[-1]) + 1 if len(f.chain) else 0
        score = self.word_scores(f)
        weight = np.ones((CHAIN, n_chains, n), np.float32)
        weight[f.at, f.chain] = np.exp(score - score.max(1, keepdims=True))
        size = np.bincount(f.chain, minlength=n_chains)
        step = np.exp(self.change - self.change.max())
        forward, backward = np.empty_like(weight), np.ones_like(weight)
        forward[0] = weight[0] / weight[0].sum(1, keepdims=True)
        longest = int(size.max(initial=0))
        for t in range(1, longest):
            forward[t] = (forward[t - 1] @ step) * weight[t] + 1e-30
            forward[t] /= forward[t].sum(1, keepdims=True)
        changes = np.zeros((n, n))
        for t in range(longest - 2, -1, -1):
            inside = (size > t + 1)[:, None]
            ahead = weight[t + 1] * backward[t + 1]
            back = ahead @ step.T + 1e-30
            backward[t] = np.where(inside, back / back.sum(1, keepdims=True), 1)
            total = (forward[t] * back).sum(1, keepdims=True)
            changes += (np.where(inside, forward[t] / total, 0).T @ ahead) * step
        joint = forward[f.at, f.chain] * backward[f.at, f.chain]
        return joint / joint.sum(1, keepdims=True), changes

    def learn(self, f: Features, label: np.ndarray, slopes: list[np.ndarray], rate: float = 0.2) -> None:
        """One step up the slope of the log-likelihood of the words' languages."""
        chance, changes = self.probabilities(f)
        off = -chance
        off[np.arange(len(label)), label] += 1
        linked = np.flatnonzero(f.at[1:] > 0)
        seen = np.zeros_like(changes)
        np.add.at(seen, (label[linked], label[linked + 1]), 1)
        scale = 1 / len(label)
        per_byte = np.repeat(off, np.diff(f.begin, append=len(f.triples)), 0)
        triples = f.triples[f.begin[0]:]
        slope = [np.zeros_like(self.word), np.zeros_like(self.triple), (seen - changes) * scale - 1e-3 * self.change]
        for k in range(len(self.languages)):
            for column in f.words.T:
                slope[0][:, k] += np.bincount(column, off[:, k] * scale, WORD_PLACES)
            slope[1][:, k] = np.bincount(triples, per_byte[:, k] * scale, TRIPLE_PLACES)
        for weights, g, total in zip((self.word, self.triple, self.change), slope, slopes):
            total += g * g
            weights += rate * g / np.sqrt(total + 1e-12)

    def predict(self, texts: pa.StringArray) -> tuple[list[str], np.ndarray]:
        """Language and certainty of each text; a text without a letter has none."""
        n = len(texts)
        letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * n, np.zeros(n)
        f = features_of(texts)
        chance, _ = self.probabilities(f)
        total = np.stack([np.bincount(f.text, c, n) for c in chance.T], 1)
        best = total.argmax(1)
        score = np.minimum(total.max(1) / np.maximum(total.sum(1), 1e-9), 1)
        return [self.languages[b] if x else UNKNOWN for b, x in zip(best, letters)], np.where(letters, score, 0)


def fit(texts: pa.StringArray, languages: list[str], rounds: int = 6, batch: int = 64) -> LanguageField:
    """Learn from texts of known language, all of whose words carry it."""
    field = LanguageField(sorted(set(languages)))
    label = np.array([field.languages.index(x) for x in languages])
    slopes = [np.zeros_like(w) for w in (field.word, field.triple, field.change)]
    rng = np.random.default_rng(5)
    for _ in range(rounds if len(texts) else 0):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), batch):
            chosen = order[i:i + batch]
            f = features_of(texts.take(pa.array(chosen)))
            if len(f.text):
                field.learn(f, label[chosen][f.text], slopes)
    return field


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageField:
    """Learn from at most ``sample`` documents of each language in ``lang``, chosen by a hash of doc_id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where("lang is not null and doc_id is not null").select("doc_id", "lang")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample).select("doc_id", "lang"))
    rows = (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen), "doc_id")  # a few hundred rows per language
            .toArrow().sort_by("doc_id"))
    return fit(rows["text"].cast(pa.string()).combine_chunks(), rows["lang"].to_pylist())


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Name the language of every document with a model of three quarters of them, chosen by a checksum of doc_id.

    Returns doc_id, held_out, lang_pred and score (0 to 1). Texts that are null or have no letter, and all texts if
    nothing is labelled, get ``und`` and 0. Repeated rows are each named.
    """
    marked = docs.select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    field = train(marked.where("not held_out"))
    return map_texts(marked, field.predict, "lang_pred string, score double", keep=["doc_id", "held_out"])
