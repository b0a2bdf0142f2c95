"""Whole texts inside Arrow tasks: slicing by bytes, word boundaries and word hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All of these are ASCII, so working on UTF-8 bytes
gives the same words as working on characters.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Bytes of text that one step of a task holds at once; a longer text is its own step.
SLICE_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Cut a batch into runs of rows with about ``size`` bytes of text; null texts become empty."""
    texts = batch.column(column).cast(pa.string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(first, last - first), texts.slice(first, last - first)
        first = last


M = TypeVar("M", bound=Callable)
_kept: list = []


def kept_by_worker(make: M) -> M:
    """Keep what ``make`` returned last for later tasks of the same worker, until ``drop_kept`` is called."""
    kept = lru_cache(1)(make)
    _kept.append(kept)
    return kept


def return_memory() -> None:
    """Give freed memory back to the system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def drop_kept() -> None:
    """Let go of all that earlier tasks have left in this worker."""
    if any(x.cache_info().currsize for x in _kept):
        for x in _kept:
            x.cache_clear()
        return_memory()


def returning_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], uses_kept: bool = False
                     ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same function over batches, which gives freed memory back to the system when a task ends.

    Spark keeps Python workers for later tasks, and with them all memory their allocators hold on to.
    What ``kept_by_worker`` has kept is dropped first, unless the function uses it.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not uses_kept:
            drop_kept()
        yield from run(batches)
        return_memory()

    return runs


def map_texts(df: DataFrame, compute: Callable[[pa.StringArray], Sequence], fields: str,
              keep: Sequence[str] = ("doc_id",), text: str = "text", uses_kept: bool = False) -> DataFrame:
    """Columns ``keep`` of ``df`` plus new ``fields`` computed from each whole text.

    ``compute`` gets an array of texts (null: empty) and returns one column of
    the same length per field. A kept column named like a new one is replaced.
    Rows keep their partition, so nothing is shuffled. ``uses_kept`` says that ``compute`` calls
    functions marked ``kept_by_worker``.
    """
    new = T._parse_datatype_string(fields)
    kept = [c for c in keep if c not in new.names]
    schema = T.StructType([df.schema[c] for c in kept] + new.fields)
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, text):
                made = [pa.array(x, t) for x, t in zip(compute(texts), types)]
                yield pa.RecordBatch.from_arrays([rows.column(c) for c in kept] + made, names=schema.names)

    return df.select(*dict.fromkeys([*kept, text])).mapInArrow(returning_memory(run, uses_kept), schema)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the position where each text begins, with the end last."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


@dataclass
class Words:
    """Words of several texts in order: first byte, byte after the last, and index of the text."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def bounds(self, n_texts: int) -> np.ndarray:
        """Where the words of each text begin, with the end last."""
        return np.searchsorted(self.text, np.arange(n_texts + 1))


def find_words(data: np.ndarray, at: np.ndarray) -> Words:
    """The words of the texts that begin at ``at`` in ``data``."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(at, start, "right") - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, kept between slices."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        if n > 4 * SLICE_BYTES + 1:
            return tables
        _powers[:] = tables
    return _powers


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of the bytes of every word, from prefix sums of a polynomial."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:len(data)], out=sums[1:])
    return mix((sums[words.end] - sums[words.start]) * inverse[words.start])
