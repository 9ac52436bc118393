"""Secret scan: credentials by pattern, and encoded keys confirmed by their structure.

Assigned passwords and tokens, access key ids and long hexadecimal strings are found by
pattern.  Encoded keys and signed tokens look like any other base64 or hexadecimal text,
so a candidate is decoded first and reported only if it parses: a private key in DER whose
nested lengths add up, an OpenSSH key with its header fields, or a signed token whose
header is a JSON object that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.common import read_table
from paystream.llm.spans import Finder, Span, count_kind, find_spans, in_order, joined, redact_spans

PATTERN_KINDS = ("assign", "access", "hex")
#: All kinds in reporting order; the last two are confirmed by structure.
KINDS = (*PATTERN_KINDS, "signed_token", "private_key")

_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: The letter of an escaped line break or tab, as in JSON or source code, is no part of the word after it.
_ESCAPED = r"(?<=\\[nrt])"
#: A line break inside a key, real or escaped, and the indentation of the next line.
_BREAK = r"(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*"
_BREAKS = re.compile(_BREAK)
_MORE_LINES = rf"(?:{_BREAK}[A-Za-z0-9+/]+)*"

#: A JSON object in base64 starts with "ey" or "ew".
_TOKEN = re.compile(rf"(?:(?<![A-Za-z0-9_-])|{_ESCAPED})(e[yw][A-Za-z0-9_-]{{6,}})\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: A DER sequence starts with the byte 0x30: "M" and one of "A" to "P" in base64.
_DER_BASE64 = re.compile(rf"(?:(?<![A-Za-z0-9+/])|{_ESCAPED})M[A-P][A-Za-z0-9+/]{{30,}}{_MORE_LINES}")
_DER_HEX = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")
_OPENSSH = re.compile(rf"b3BlbnNzaC1rZXktdjEA[A-Za-z0-9+/]{{20,}}{_MORE_LINES}")

_INTEGER, _OCTETS, _SEQUENCE, _OBJECT_ID = 0x02, 0x04, 0x30, 0x06


def _from_base64(text: str) -> bytes:
    """Decode as much as whole groups of base64 letters give; padding is not needed."""
    data = text.replace("-", "+").replace("_", "/")
    data = data[: len(data) - (len(data) % 4 == 1)]
    return base64.b64decode(data + "=" * (-len(data) % 4))


def _field(data: bytes, at: int) -> tuple[int, int, int] | None:
    """(tag, start, end) of the DER field at ``at``, or None if its length does not fit."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size >= 0x80:
        wide = size & 0x7F
        if not 1 <= wide <= 4 or start + wide > len(data):
            return None
        size, start = int.from_bytes(data[start : start + wide], "big"), start + wide
    return (tag, start, start + size) if start + size <= len(data) else None


def private_key_length(data: bytes) -> int:
    """The number of leading bytes that form a private key in DER, 0 if they don't."""
    outer = _field(data, 0)
    if not outer or outer[0] != _SEQUENCE:
        return 0
    tags, at, algorithm = [], outer[1], False
    while at < outer[2]:
        field = _field(data[: outer[2]], at)
        if not field:
            return 0
        if field[0] == _SEQUENCE:
            inner = _field(data[: field[2]], field[1])
            algorithm |= bool(inner) and inner[0] == _OBJECT_ID
        tags.append(field[0])
        at = field[2]
    numbers = len(tags) >= 6 and all(t == _INTEGER for t in tags)  # version and the numbers of the key
    elliptic = tags[:2] == [_INTEGER, _OCTETS]
    wrapped = algorithm and tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]
    encrypted = algorithm and tags == [_SEQUENCE, _OCTETS]
    return outer[2] if numbers or elliptic or wrapped or encrypted else 0


def openssh_key(data: bytes) -> bool:
    """Whether the bytes open with the header of an OpenSSH private key: three sized strings and a key count."""
    at = len(b"openssh-key-v1\0")
    if data[:at] != b"openssh-key-v1\0":
        return False
    for _ in range(3):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        if at + 4 > len(data):
            return False
    return 1 <= int.from_bytes(data[at : at + 4], "big") <= 16


def _signed_tokens(text: str) -> list[Span]:
    found = []
    for m in _TOKEN.finditer(text):
        try:
            header = json.loads(_from_base64(m[1]))
        except (ValueError, RecursionError):  # not JSON, or nested deeper than any header
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str):
            found.append(("signed_token", m.start(), m.end()))
    return found


def _end_of_letters(found: re.Match[str], letters: int) -> int:
    """Where the given number of a match's letters ends, line breaks and indentation not counted."""
    at = found.start()
    for gap in _BREAKS.finditer(found.string, at, found.end()):
        if gap.start() - at >= letters:
            break
        letters -= gap.start() - at
        at = gap.end()
    return at + letters


def _private_keys(text: str) -> list[Span]:
    found = []
    for m in _DER_BASE64.finditer(text):
        letters = _BREAKS.sub("", m[0])
        if size := private_key_length(_from_base64(letters)):
            found.append(("private_key", m.start(), _end_of_letters(m, -(-size * 4 // 3))))
    for m in _DER_HEX.finditer(text):
        if size := private_key_length(binascii.unhexlify(m[0][: len(m[0]) & ~1])):
            found.append(("private_key", m.start(), m.start() + 2 * size))
    for m in _OPENSSH.finditer(text):
        if openssh_key(_from_base64(_BREAKS.sub("", m[0]))):
            found.append(("private_key", m.start(), m.end()))
    return found


def secrets_in(text: str) -> list[Span]:
    """All secrets of one text, by start."""
    found: list[Span] = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return in_order(found + _signed_tokens(text) + _private_keys(text), KINDS)


def _finder() -> Finder:
    return lambda texts: [secrets_in(t) for t in texts]


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ``spans``) for every row: kind, start and end (code points) of each secret.

    A null or empty text has none.  Rows with repeated keys are each answered, other
    columns are not read, and an empty table gives an empty result.
    """
    return find_spans(docs, _finder, key, text)


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every secret replaced by its kind in angle brackets."""
    return redact_spans(docs, _finder, text)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all ``documents``: counts by pattern, a digest of the pattern spans, and all spans."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_kind("spans", kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        F.sha2(joined("spans", PATTERN_KINDS), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
