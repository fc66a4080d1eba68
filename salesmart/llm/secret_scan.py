"""Find passwords, access keys and private keys in texts.

Three plain patterns give candidates by their looks:

* ``assign``: a name such as ``password`` or ``api_key``, ``:`` or ``=``, and a value of six characters or more
* ``access``: ``AKIA`` and capitals or digits, 20 characters or more
* ``hex``: 24 lower-case hexadecimal digits or more

Two more kinds are reported only if their structure holds after decoding:

* ``key``: base64 or hexadecimal text that decodes to an encoded private key.
  Its nested lengths must add up to the last byte, and it must start as the
  known private-key formats do.  Below a ``BEGIN ... PRIVATE KEY`` line its lines
  may be indented, or parted by spaces or written-out line breaks.
* ``signed``: three dotted base64 parts, the first two of them JSON objects
  and the first naming a signing algorithm.

Positions count characters (code points), the end exclusive.  Spans of one
kind do not overlap, spans of different kinds may.  A null or empty text has
none.  Repeated rows are scanned alike; other columns are not read.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "key", "signed")  # also the order of spans with the same start
PATTERN_KINDS = KINDS[:3]

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_NAME_BYTES = tuple(name.encode() for name in _NAMES)
_ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# A run is tried from its first character only and never given back, so very long runs cost no more than others.
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}+(?:\r?\n[A-Za-z0-9+/]++)*+={0,2}")
# White space, a written-out line break or the backslash of a written-out slash, as in JSON.
_BREAK = r"(?:\s|\\+[nrt]|\\(?=/))"
_KEY_BLOCK = re.compile(rf"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----{_BREAK}*+([A-Za-z0-9+/=]++(?:{_BREAK}++[A-Za-z0-9+/=]++)*+)")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{4,}+\.[A-Za-z0-9_-]*+")

# Every pattern but the first needs a run of this many of these characters.
_RUN = 16
_IN_RUN = np.zeros(256, dtype=bool)
_IN_RUN[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-."]] = True

_INTEGER, _OCTETS, _SEQUENCE = 0x02, 0x04, 0x30


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) pairs that fill ``data`` exactly, or None if their lengths do not add up."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length = data[at], data[at + 1]
        at += 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length = int.from_bytes(data[at : at + size], "big")
            at += size
        if at + length > len(data):
            return None
        found.append((tag, data[at : at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """True if the bytes are an encoded private key with consistent nested lengths."""
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):
        at = len(magic)
        for _ in range(3):  # cipher, key derivation and its options
            if at + 4 > len(data):
                return False
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 <= len(data) and int.from_bytes(data[at : at + 4], "big") >= 1
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    inner = _elements(outer[0][1])
    if not inner or len(inner) < 3 or inner[0][0] != _INTEGER or inner[0][1] not in (b"\0", b"\1"):
        return False
    tags = [tag for tag, _ in inner]
    if tags[1] == _SEQUENCE:  # any algorithm: its name, then the key as octets
        return tags[2] == _OCTETS and bool(_elements(inner[1][1]))
    if tags[1] == _OCTETS:  # elliptic curve
        return len(inner[1][1]) >= 16
    return len(tags) >= 6 and set(tags[:6]) == {_INTEGER}  # the numbers of an RSA or DSA key


def _decoded(text: str) -> bytes:
    text = re.sub(r"[\r\n=]", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except binascii.Error:
        return b""


def is_signed_token(text: str) -> bool:
    """True for a signed web token: its header and claims are JSON objects, and the header names an algorithm."""
    try:
        header, claims = (json.loads(_decoded(part)) for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(claims, dict) and isinstance(header.get("alg"), str)


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every secret, in order."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    for m in _HEX.finditer(text):
        spans.append((m.start(), 2, m.end()))
        if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0])):
            spans.append((m.start(), 3, m.end()))
    blocks = [m.span(1) for m in _KEY_BLOCK.finditer(text) if is_private_key(_decoded(re.sub(_BREAK, "", m[1])))]
    spans += [(start, 3, stop) for start, stop in blocks]
    inside = 0  # the first block that ends after the current match begins
    for m in _ENCODED.finditer(text):
        while inside < len(blocks) and blocks[inside][1] <= m.start():
            inside += 1
        if inside < len(blocks) and blocks[inside][0] < m.end():
            continue
        # The lines below may belong to the key or to the text.
        for encoded in dict.fromkeys((m[0], m[0].split()[0])):
            if is_private_key(_decoded(encoded)):
                spans.append((m.start(), 3, m.start() + len(encoded)))
                break
    spans += [(m.start(), 4, m.end()) for m in _SIGNED.finditer(text) if is_signed_token(m[0])]
    return sorted(spans)


def _worth_a_look(column: pa.Array) -> np.ndarray:
    """Whether each text holds a long run or a telling name; most texts do not."""
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    out = np.zeros(len(column), bool)
    for i in range(len(column)):
        data = raw[ends[i] : ends[i + 1]]
        gaps = np.flatnonzero(~_IN_RUN[data])
        longest = np.diff(gaps, prepend=-1, append=len(data)).max() - 1
        out[i] = longest >= _RUN or any(name in data.tobytes().lower() for name in _NAME_BYTES)
    return out


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``secrets``: an array of (kind, start, stop), by start, then kind."""

    @F.arrow_udf("array<struct<kind: string, start: long, stop: long>>")
    def spans(column: pa.Array) -> pa.Array:
        found = [
            [{"kind": KINDS[kind], "start": start, "stop": stop} for start, kind, stop in find_spans(text.as_py())] if look else []
            for text, look in zip(column, _worth_a_look(column))
        ]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])))

    return docs.withColumn("secrets", spans(F.col("text")))


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts per pattern kind, a digest of the pattern spans, and all spans as text."""

    def of_kinds(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(joined(of_kinds(*PATTERN_KINDS)), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )
