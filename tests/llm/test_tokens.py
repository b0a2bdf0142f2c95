"""BPE and packing against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyframe.llm.bpe import Lexicon, encode_documents, minimal_transducer, pack, round_trip_digests
from tallyframe.llm.packing import pack_documents
from tests.llm.helpers import documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "the cat sat on the mat", "", None, " ", "  ", "   a", "a  \n b", "a\n b \n", "tab\t the  the   x ",
    "it's 'they'll", "<|endoftext|>", "a \n <|endoftext|> b<|endoftext|>", "Äpfel für 12345 Übermüdete!!! 漢字 🎉🎉",
    "x" * 5000, "!?" * 300, "ab " * 3000, "the cat sat on the mat", "\x1c \x85 y", "\n\n\n", " " * 1_000_000 + "x", " <|endoftext|>x the", "é a‍ b",
]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(FILE)


def test_ids_and_text_equal_the_tokenizers_library(spark, reference):
    docs = documents(spark, TEXTS).selectExpr("*", "1 as n_tokens")
    got = {r.doc_id: r for r in round_trip_digests(docs, FILE, lexicon_words=5).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids), repr(text)
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), repr(text)
        back = reference.decode(ids, skip_special_tokens=False)
        assert got[i].decoded_sha256 == hashlib.sha256(back.encode()).hexdigest(), repr(text)


def test_transducer_shares_suffixes_and_finds_only_its_words():
    words = sorted(w.encode() for w in [" walking", " talking", " walked", " talked", " über"])
    table = minimal_transducer(words, [pack([i, i + 1]) for i in range(len(words))])
    lexicon = Lexicon(table)
    assert lexicon.find([w.decode() for w in words]) == [pack([i, i + 1]) for i in range(len(words))]
    assert lexicon.find([" wal", " walks", "", " walkings", "x"]) == [None] * 5
    assert lexicon.n_states == 14  # both verbs run through the same states after their first letter
    assert Lexicon(minimal_transducer([], [])).find([" a"]) == [None]


def test_encoded_documents(spark, reference):
    got = {r.doc_id: r.ids for r in encode_documents(documents(spark, TEXTS), FILE).collect()}
    assert got == {i: pack(reference.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("texts", [TEXTS, ["word " * n for n in range(1, 400, 3)], []])
def test_packing_places_every_token_once(spark, reference, texts):
    rows = pack_documents(documents(spark, texts), FILE, window=256).collect()
    ids = {i: np.array([*reference.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
           for i, t in enumerate(texts)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, x in ids.items():
        assert sum(n for _, n in pieces[i]) == len(x)
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(pieces[i]), sorted(pieces[i])[1:]))
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:]))
        total = sum(n for _, n in parts)
        assert total & (total - 1) == 0 or 240 <= total <= 256
