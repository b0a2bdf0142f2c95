"""Find credentials in whole texts and confirm structured keys by decoding them.

Three plain patterns are always reported: an assignment to a name such as
``password``, an access key id, and a long hexadecimal number. Longer encoded
strings are reported only if their content proves to be a key:

- ``key``: base64 or hexadecimal text, bare or between BEGIN and END lines, whose
  nested lengths parse as a private key (PKCS#1, PKCS#8, SEC 1, DSA or OpenSSH), or that holds
  such a block itself. Lines may be wrapped, and their breaks written out as in JSON. Encrypted keys count too;
- ``signed``: a signed web token whose header decodes to a JSON object that names
  its algorithm.
"""

from __future__ import annotations

import binascii
import hashlib
import json
import re
from base64 import b64decode, urlsafe_b64decode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.texts import map_texts, unused_name

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "signed")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
BLOCK = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:(?!-----).)+)-----END \1-----", re.DOTALL)
HEADERS = re.compile(r"\s*((?:[A-Za-z-]+:[^\n]*\n)+)")
WRITTEN_BREAK = re.compile(r"\\+[nr]")
#: Not from the letter of a written-out break, but right after it.
ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/])(?!(?<=\\)[nrt])|(?<=\\[nrt]))[A-Za-z0-9+/]{40,}={0,2}")
NEXT_LINE = re.compile(r"(?:\s|\\+[nr])+([A-Za-z0-9+/]+={0,2})")
#: Object identifiers of password-based encryption begin so (PKCS#5 and PKCS#12).
ENCRYPTION = bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01")
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")

Span = tuple[int, int, str]


def read_element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, content start and content end of the DER element at ``at``, or None if its length doesn't fit."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size > 0x80:
        n = size & 0x7F
        size, start = int.from_bytes(data[start:start + n], "big"), start + n
        if n > 4 or size < 0x80:
            return None
    elif size == 0x80:
        return None
    return (data[at], start, start + size) if start + size <= len(data) else None


def der_elements(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """The elements that fill ``data[at:end]`` exactly, or None."""
    found = []
    while at < end:
        element = read_element(data, at)
        if element is None or element[2] > end:
            return None
        found.append(element)
        at = element[2]
    return found


def is_private_key(data: bytes) -> bool:
    """Whether bytes parse to the end as a private key in a common encoding."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options, each with its length
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        keys, at = int.from_bytes(data[at:at + 4], "big"), at + 4
        for _ in range(min(keys, 64) + 1):  # public keys, then the private part
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return keys > 0 and at == len(data)
    whole = read_element(data, 0)
    if whole is None or whole[0] != 0x30 or whole[2] != len(data):
        return False
    parts = der_elements(data, whole[1], whole[2])
    tags = [t for t, _, _ in parts or []]
    if tags[:3] == [0x02, 0x30, 0x04]:
        return der_elements(data, *parts[1][1:]) is not None
    if tags == [0x30, 0x04]:  # encrypted: the method, then the key
        method = der_elements(data, *parts[0][1:])
        return bool(method) and method[0][0] == 0x06 and data[method[0][1]:method[0][2]].startswith(ENCRYPTION)
    if tags == [0x02] * 6:  # DSA: version 0 and five numbers
        return data[parts[0][1]:parts[0][2]] == b"\0"
    return tags[:9] == [0x02] * 9 or tags[:2] == [0x02, 0x04] and parts[0][2] - parts[0][1] == 1


def decodes_to_key(text: str) -> bool:
    """Whether base64 or hexadecimal text holds a private key, or a block with one."""
    text = "".join(WRITTEN_BREAK.sub("", text).split())
    try:
        data = b64decode(text + "=" * (-len(text) % 4), validate=True)
        if is_private_key(data) or b"-----BEGIN " in data and key_blocks(data.decode("latin-1")):
            return True
    except binascii.Error:
        pass
    try:
        return is_private_key(bytes.fromhex(text))
    except ValueError:
        return False


def is_key_block(body: str) -> bool:
    """Whether the lines between BEGIN and END hold a private key, or an encrypted one as their headers say."""
    body = WRITTEN_BREAK.sub("\n", body).replace("\\/", "/")
    headers = HEADERS.match(body)
    if headers is None:
        return decodes_to_key(body)
    content = "".join(body[headers.end():].split())
    if "ENCRYPTED" not in headers[1]:
        return decodes_to_key(content)
    try:
        size = len(b64decode(content, validate=True))
    except binascii.Error:
        return False
    return size >= 32 and size % 8 == 0  # whole blocks of the cipher


def key_blocks(text: str) -> list[re.Match]:
    return [m for m in BLOCK.finditer(text) if is_key_block(m[2])] if "-----BEGIN " in text else []


def encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of bare encoded keys, on one line or wrapped into lines of equal length and a last one."""
    at = 0
    while first := ENCODED.search(text, at):
        lines, width = [first.span()], len(first[0])
        while text[lines[-1][1] - 1] != "=" and lines[-1][1] - lines[-1][0] == width:
            line = NEXT_LINE.match(text, lines[-1][1])
            if line is None or len(line[1]) > width:
                break
            lines.append(line.span(1))
        short = lines[-1][1] - lines[-1][0] < width
        # what follows a full last line may be a word of its own
        for end in [lines[-1][1], *([lines[-2][1]] if short else [])]:
            if decodes_to_key(text[first.start():end]):
                yield first.start(), end
                at = end
                break
        else:
            lines = lines[:-1] if short else lines  # another key may begin with a shorter line
            yield from (x for x in lines if len(lines) > 1 and decodes_to_key(text[slice(*x)]))
            at = lines[-1][1]


def is_signed_token(text: str) -> bool:
    """Whether a web token's header is a JSON object with an algorithm."""
    header = text.partition(".")[0]
    try:
        fields = json.loads(urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def find_secrets(text: str) -> Iterator[Span]:
    """Start, end and kind of every secret, in characters; base patterns don't overlap within their kind."""
    yield from ((*m.span(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8)
    if "AKIA" in text:
        yield from ((*m.span(), "access") for m in ACCESS.finditer(text))
    yield from ((*m.span(), "hex") for m in HEX.finditer(text))
    blocks = key_blocks(text)
    yield from ((*m.span(), "key") for m in blocks)
    for start, end in encoded_keys(text):
        if not any(b.start() <= start < b.end() for b in blocks):
            yield start, end, "key"
    if "eyJ" in text:
        yield from ((*m.span(), "signed") for m in SIGNED.finditer(text) if is_signed_token(m[0]))


def sorted_secrets(text: str) -> list[Span]:
    return sorted(find_secrets(text), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def redact(text: str, mark: str = "[secret]") -> str:
    """Replace every secret, and secrets that overlap as one, with a mark."""
    kept, at = [], 0
    for start, end, _ in sorted_secrets(text):
        if start >= at:
            kept += text[at:start], mark
        at = max(at, end)
    return "".join(kept) + text[at:] if kept else text


def secret_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Secrets of every document: columns doc_id and ``secrets``, an array of kind, start and end.

    Null and empty texts have none; repeated rows are each scanned.
    """
    def scan(texts: pa.StringArray) -> list[list]:
        return [[[{"kind": k, "start": a, "end": b} for a, b, k in sorted_secrets(t)] for t in texts.to_pylist()]]

    return map_texts(docs, scan, "secrets array<struct<kind:string,start:long,end:long>>", text=text)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by a mark and ``n_chars`` counted anew; null texts stay null."""
    def clean(texts: pa.StringArray) -> list[list]:
        return [[redact(t) for t in texts.to_pylist()]]

    cleaned_text = unused_name(docs, "clean_text")
    cleaned = map_texts(docs, clean, f"{cleaned_text} string", keep=docs.columns)
    text = F.when(F.col("text").isNotNull(), F.col(cleaned_text))
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
                                if "n_chars" in docs.columns else {})
    return cleaned.withColumns(changed).select(docs.columns)


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each base kind, a digest of those, and all spans as text.

    A span reads ``kind:start:end``; spans are joined by commas in order of start, then kind.
    """
    def digests(texts: pa.StringArray) -> tuple[list, ...]:
        rows = []
        for text in texts.to_pylist():
            spans = [(k, f"{k}:{a}:{b}") for a, b, k in sorted_secrets(text)]
            base = [s for k, s in spans if k in BASE_KINDS]
            rows.append((*(sum(k == kind for k, _ in spans) for kind in BASE_KINDS),
                         hashlib.sha256(",".join(base).encode()).hexdigest(), ",".join(s for _, s in spans)))
        return tuple(map(list, zip(*rows)))

    return map_texts(docs, digests, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
