"""Secret scans on credentials that are all made up for the test."""

from __future__ import annotations

import base64
import hashlib
import json

import pytest

from tallyframe.llm.credentials import find_secrets, is_private_key, redact_secrets, secret_digests, secret_spans
from tests.llm.helpers import documents


def element(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + content


# An invented PKCS#1 structure of nine small integers; not a usable key.
FAKE_KEY = element(0x30, b"".join(element(2, bytes([i + 1]) * 20) for i in range(9)))
FAKE_BASE64 = base64.b64encode(FAKE_KEY).decode()
FAKE_TOKEN = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=")
                      for x in (json.dumps({"alg": "HS256"}).encode(), b'{"user": 1}', b"made-up-signature"))


def spans(spark, *texts):
    return [[(s["kind"], s["start"], s["end"]) for s in r.secrets]
            for r in secret_spans(documents(spark, texts)).orderBy("doc_id").collect()]


def test_base_patterns_keep_their_rules(spark):
    got = spans(spark, 'é PassWord: "abcdefgh"', "token=short", "secret=token=abcdefgh", "x AKIA0123456789AB.",
                "AKIA012345", "f" * 32 + "F", "f" * 31, None, "", "ſecret=abcdefghij")
    assert got == [[("assign", 2, 21)], [], [("assign", 0, 21)], [("access", 2, 18)], [], [("hex", 0, 32)], [], [], [], []]


def test_encoded_keys_need_a_valid_structure(spark):
    assert is_private_key(FAKE_KEY) and not is_private_key(FAKE_KEY[:-1]) and not is_private_key(b"")
    block = f"-----BEGIN RSA PRIVATE KEY-----\n{FAKE_BASE64[:64]}\n{FAKE_BASE64[64:]}\n-----END RSA PRIVATE KEY-----"
    broken = FAKE_TOKEN.replace("eyJ", "eyJx", 1)
    got = spans(spark, f"a {FAKE_BASE64} b", "a " + FAKE_BASE64[4:], block, f"go {FAKE_TOKEN}", broken, FAKE_KEY.hex())
    assert got[0] == [("key", 2, 2 + len(FAKE_BASE64))]
    assert got[1] == [] and got[2] == [("key", 0, len(block))]
    assert got[3] == [("signed", 3, 3 + len(FAKE_TOKEN))] and got[4] == []
    assert ("hex", 0, 2 * len(FAKE_KEY)) in got[5] and ("key", 0, 2 * len(FAKE_KEY)) in got[5]


def lines(data: bytes, width: int = 64) -> str:
    text = base64.b64encode(data).decode()
    return "\n".join(text[i:i + width] for i in range(0, len(text), width))


# More invented structures without a usable key: a DSA key, an encrypted PKCS#8 key and blocks around them.
FAKE_DSA = element(0x30, element(2, b"\0") + b"".join(element(2, bytes([i + 1]) * 20) for i in range(5)))
FAKE_ENCRYPTED = element(0x30, element(0x30, element(6, bytes.fromhex("2a864886f70d01050d")) + element(0x30, b""))
                         + element(4, b"made up " * 12))
FAKE_BLOCK = f"-----BEGIN RSA PRIVATE KEY-----\n{lines(FAKE_KEY)}\n-----END RSA PRIVATE KEY-----"
FAKE_LOCKED = ("-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233\n\n"
               f"{lines(b'made up ' * 12)}\n-----END RSA PRIVATE KEY-----")


@pytest.mark.parametrize("secret", [
    base64.b64encode(FAKE_BLOCK.encode()).decode(), lines(FAKE_BLOCK.encode(), 76), json.dumps(FAKE_BLOCK)[1:-1],
    lines(FAKE_KEY), json.dumps(lines(FAKE_KEY))[1:-1], FAKE_LOCKED, json.dumps(FAKE_LOCKED)[1:-1],
    lines(FAKE_ENCRYPTED, 1000), lines(FAKE_DSA, 1000),
], ids=["encoded block", "wrapped encoded block", "block in JSON", "wrapped", "wrapped in JSON", "headers",
        "headers in JSON", "encrypted", "DSA"])
def test_keys_are_found_however_they_are_stored(secret):
    for before, after in (("", ""), ("key: ", "\n\nand more"), ('"a\\n', '"')):
        keys = [(a, b) for a, b, kind in find_secrets(before + secret + after) if kind == "key"]
        assert keys == [(len(before), len(before) + len(secret))]


def test_digests_and_redaction(spark):
    docs = documents(spark, ["my token=abcdefgh01 and " + "0" * 40, None, "", "clean"]).selectExpr("*", "7 as spans")
    rows = {r.doc_id: r for r in secret_digests(docs).collect()}
    assert (rows[0].n_assign, rows[0].n_access, rows[0].n_hex) == (1, 0, 1)
    assert rows[0].spans == "assign:3:19,hex:24:64"
    assert rows[0].base_sha256 == hashlib.sha256(rows[0].spans.encode()).hexdigest()
    assert rows[1].base_sha256 == rows[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    docs = docs.selectExpr("*", "'own' as clean_text")
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns
    assert {r.clean_text for r in clean.collect()} == {"own"}
    assert {r.doc_id: (r.text, r.n_chars) for r in clean.collect()} == {
        0: ("my [secret] and [secret]", 24), 1: (None, None), 2: ("", 0), 3: ("clean", 5)}
