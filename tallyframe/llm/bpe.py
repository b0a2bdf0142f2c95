"""Byte-level BPE: encode whole texts through a lexicon of frequent words, and decode them.

The lexicon is a minimal acyclic transducer. Words share prefixes and
suffixes as paths of one automaton, and every arc carries a number; the numbers
along a word's path add up to its rank, which points at its token ids. The
arrays are written once to the shared folder, shipped to the executors as a file
and mapped into memory there. Words outside the lexicon are merged pair by pair
in the order of the tokenizer's merge list, so the ids never depend on it.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm.texts import kept_by_worker, map_texts
from tallyframe.session import scratch_path

#: The split of byte-level BPE into pieces that merges never cross.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words that one worker remembers between texts.
REMEMBERED = 600_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Vocabulary:
    """Token ids and token bytes of a byte-level BPE file in the tokenizers library's format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        characters = byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        merged = [*(ids[c] for c in characters), *(ids[a + b] for a, b in pairs)]  # bytes first, then in order of merging
        self.ids = np.array([*merged, *self.special.values()], "<u4")
        self.coder = tiktoken.Encoding(
            path, pat_str=PIECES, mergeable_ranks={self.token_bytes[i]: rank for rank, i in enumerate(merged)},
            special_tokens={token: len(merged) + i for i, token in enumerate(self.special)})
        self.opens = np.array([self.token_bytes.get(i, b"").startswith(b" ") for i in self.ids.tolist()])
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.decimal = {i: b"%d," % i for i in self.token_bytes}
        self.path = path

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The library's own tokenizer: slower, but it takes white space of any length."""
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        return tokenizer

    def encode(self, text: str) -> bytes:
        """Packed ids of a text; the text of a special token gives its id."""
        try:
            return self.ids[self.coder.encode_to_numpy(text, allowed_special="all")].tobytes()
        except ValueError:  # a run of white space too long for the pattern
            return pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of words that begin with a space and hold no other; merged in one go, as each space opens a token."""
        found = self.coder.encode_to_numpy("".join(words), disallowed_special=())
        edges = (4 * np.append(np.flatnonzero(self.opens[found]), len(found))).tolist()
        ids = self.ids[found].tobytes()
        return [ids[a:b] for a, b in zip(edges, edges[1:])]


@kept_by_worker
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


V = TypeVar("V")


class TextEncoder(Generic[V]):
    """Encodes whole texts word by word, remembering what it has made of words it has met.

    A cut before a space never changes the ids unless white space stands on
    both sides of it; such texts, and texts with special tokens, are encoded in
    one go. ``encode_words`` gets new words with the space before them, ``encode_text`` the rest.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[V]], encode_text: Callable[[str], V], specials: Iterable[str]):
        self.encode_words, self.encode_text, self.specials = encode_words, encode_text, tuple(specials)
        self.known: dict[str, V] = {}  # by word, without the space before it

    def encode(self, texts: list[str]) -> Iterator[list[V]]:
        """What was made of the parts of each text, in order."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        parts = [t.split(" ") for t in texts]
        new = set().union(*(p[1:] for p in parts)) - self.known.keys()
        new = [x for x in new if x and not x[0].isspace()]
        self.known.update(zip(new, self.encode_words([" " + x for x in new])))
        get = self.known.__getitem__
        for text, (start, *words) in zip(texts, parts):
            try:
                found = list(map(get, words))
            except KeyError:  # white space on both sides of a cut
                found = None
            yield [self.encode_text(text)] if found is None or any(s in text for s in self.specials) else [self.encode_text(start), *found]


def pack(ids: Iterable[int]) -> bytes:
    ids = tuple(ids)
    return struct.pack(f"<{len(ids)}I", *ids)


def minimal_transducer(words: list[bytes], ids: list[bytes]) -> np.ndarray:
    """Compile sorted distinct ``words`` and their packed ids into one array of 32-bit numbers.

    States with the same continuations are shared while the words are added in
    order. Layout: number of arcs, states and words; then per arc its state,
    byte, target and number; then per state whether a word ends there; then
    where each word's ids begin, with the end last; then the ids.
    """
    shared: dict[tuple, int] = {}
    finished: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    open_arcs: list[list[tuple[int, int]]] = [[]]
    open_final = [False]
    last = b""

    def close(depth: int) -> None:
        while len(open_arcs) > depth + 1:
            state = (open_final.pop(), tuple(open_arcs.pop()))
            if state not in shared:
                shared[state] = len(finished)
                finished.append(state)
            open_arcs[-1].append((last[len(open_arcs) - 1], shared[state]))

    for word in words:
        common = len(os.path.commonprefix([last, word]))
        close(common)
        open_arcs += [[] for _ in word[common:]]
        open_final += [False for _ in word[common:]]
        open_final[-1] = True
        last = word
    close(0)
    finished.append((open_final[0], tuple(open_arcs[0])))

    below = []
    arcs = []
    for state, (final, out) in enumerate(finished):
        number = int(final)
        for byte, target in out:
            arcs.append((state, byte, target, number))
            number += below[target]
        below.append(number)
    begins = np.cumsum([0, *(len(x) // 4 for x in ids)])
    return np.concatenate([
        np.array([len(arcs), len(finished), len(words)]), np.array(arcs, np.int64).reshape(-1, 4).T.ravel(),
        np.array([f for f, _ in finished]), begins, np.frombuffer(b"".join(ids), "<u4")]).astype("<i4")


class Lexicon:
    """Looks words up in a compiled transducer, many at a time."""

    def __init__(self, table: np.ndarray):
        n_arcs, self.n_states, n_words = map(int, table[:3])
        parts = np.split(table[3:], np.cumsum([4 * n_arcs, self.n_states, n_words + 1]))
        state, byte, self.target, self.number = parts[0].reshape(4, n_arcs)
        self.arcs = state.astype(np.int64) * 256 + byte
        self.final, self.begins, self.ids = parts[1:]

    def find(self, words: list[str]) -> list[bytes | None]:
        """The packed ids of each word, or None if the lexicon lacks it."""
        found: list[bytes | None] = [None] * len(words)
        if not len(self.arcs) or not words:
            return found
        raw = [w.encode() for w in words]
        size = np.array([len(w) for w in raw])
        begin = np.cumsum(size) - size
        data = np.frombuffer(b"".join(raw), np.uint8)
        at = np.flatnonzero(size)
        state = np.full(len(at), self.n_states - 1, np.int64)
        number = np.zeros(len(at), np.int64)
        step = 0
        while len(at):
            key = state * 256 + data[begin[at] + step]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            there = self.arcs[arc] == key
            at, arc = at[there], arc[there]
            number, state = number[there] + self.number[arc], self.target[arc].astype(np.int64)
            step += 1
            done = size[at] == step
            for i, rank in zip(at[done & (self.final[state] == 1)].tolist(),
                               number[done & (self.final[state] == 1)].tolist()):
                found[i] = self.ids[self.begins[rank]:self.begins[rank + 1]].tobytes()
            at, number, state = at[~done], number[~done], state[~done]
        return found


def frequent_words(docs: DataFrame, size: int, text: str = "text") -> list[str]:
    """Space-separated words, with the space before them, that make up at least one in ``size`` words of all texts.

    There can be no more than ``size`` of them, so the list is safe to collect.
    """
    path = scratch_path(docs.sparkSession, "words")
    (docs.select(F.explode(F.split(text, " ")).alias("word")).where("word != ''")
     .groupBy("word").agg(F.count("*").alias("n")).write.parquet(path))
    counts = docs.sparkSession.read.parquet(path)
    total = counts.agg(F.sum("n")).first()[0] or 0
    words = (r.word for r in counts.where(F.col("n") * size >= total).select("word").collect())
    return [" " + w for w in words if not w[0].isspace()]


def publish_lexicon(spark: SparkSession, words: Iterable[str], tokenizer: str) -> str:
    """Compile words, write the arrays under the checkpoint folder and ship them; returns the file's name."""
    vocab = vocabulary(tokenizer)
    words = list(set(words))
    entries = sorted(zip((w.encode() for w in words), vocab.encode_words(words)))
    table = minimal_transducer([w for w, _ in entries], [i for _, i in entries])
    path = scratch_path(spark, "lexicon")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(table.tobytes()))
    out.close()
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def lexicon_lookup(name: str, vocab: Vocabulary) -> Callable[[list[str]], list[bytes]]:
    """Packed ids of words: from the lexicon, or merged if it lacks them."""
    lexicon = Lexicon(np.memmap(SparkFiles.get(name), "<i4", "r"))

    def encode_words(words: list[str]) -> list[bytes]:
        found = lexicon.find(words)
        merged = iter(vocab.encode_words([w for w, x in zip(words, found) if x is None]))
        return [next(merged) if x is None else x for x in found]

    return encode_words


@kept_by_worker
def _id_encoder(name: str, tokenizer: str) -> TextEncoder[bytes]:
    vocab = vocabulary(tokenizer)
    return TextEncoder(lexicon_lookup(name, vocab), vocab.encode, vocab.special)


def encode_documents(docs: DataFrame, tokenizer: str, lexicon_words: int = 1_000_000, text: str = "text") -> DataFrame:
    """Token ids of every whole text: columns ``doc_id`` and ``ids`` (packed 32-bit numbers).

    ``tokenizer`` is the path of a byte-level BPE file, present on every node.
    A word is in the lexicon if it makes up one in ``lexicon_words`` of all; this changes only the speed. A null or
    empty text has no ids; repeated rows each keep their row.
    """
    name = publish_lexicon(docs.sparkSession, frequent_words(docs, lexicon_words, text), tokenizer)
    return map_texts(docs, lambda texts: [list(map(b"".join, _id_encoder(name, tokenizer).encode(texts.to_pylist())))],
                     "ids binary", text=text, uses_kept=True)


def spelled(ids: bytes, vocab: Vocabulary) -> tuple[bytes, bytes]:
    """Packed ids as decimal numbers, each with a comma, and the bytes that they decode to."""
    numbers = memoryview(ids).cast("I").tolist()
    return b"".join(map(vocab.decimal.__getitem__, numbers)), b"".join(map(vocab.token_bytes.__getitem__, numbers))


@kept_by_worker
def _spelling_encoder(name: str, tokenizer: str) -> TextEncoder[tuple[bytes, bytes]]:
    vocab = vocabulary(tokenizer)
    look_up = lexicon_lookup(name, vocab)
    return TextEncoder(lambda words: [spelled(x, vocab) for x in look_up(words)],
                       lambda text: spelled(vocab.encode(text), vocab), vocab.special)


def round_trip_digests(docs: DataFrame, tokenizer: str, lexicon_words: int = 1_000_000) -> DataFrame:
    """Encode every text and decode its ids; per document the number of ids and digests of ids and text.

    The ids are digested as decimal numbers joined by commas, the text as UTF-8.
    Null and empty texts give 0 ids and the digests of empty strings.
    """
    name = publish_lexicon(docs.sparkSession, frequent_words(docs, lexicon_words), tokenizer)

    def digests(texts: pa.StringArray) -> tuple[list, list, list]:
        rows = []
        for parts in _spelling_encoder(name, tokenizer).encode(texts.to_pylist()):
            numbers, data = map(b"".join, zip(*parts))
            try:
                data.decode()
            except UnicodeDecodeError:  # bytes that are not UTF-8 become replacement characters
                data = data.decode("utf-8", "replace").encode()
            rows.append((numbers.count(b","), hashlib.sha256(numbers[:-1]).hexdigest(), hashlib.sha256(data).hexdigest()))
        return tuple(map(list, zip(*rows)))

    return map_texts(docs, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string", uses_kept=True)
