"""Personal data: patterns with checks, and a character tagger for what they miss.

E-mail and IP addresses, payment cards and phone numbers in usual notation are found by
pattern.  The spans so found label the windows that a small bidirectional LSTM with CRF
transitions is trained on.  In training some of them are rewritten in looser notation (a
phone number without its country code, an address with "at" for "@"), so the tagger also
finds forms that no pattern covers.

Every form has a digit or an at sign, or spells it out between blanks.  The tagger reads
all overlapping windows around such places; scores of windows that overlap are averaged,
and each connected stretch of text is decoded once as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.common import read_table, sampled, slices
from paystream.llm.spans import Finder, Span, count_kind, find_spans, in_order, joined
from paystream.llm.tagger import CharacterTagger

PATTERN_KINDS = ("email", "ip", "card", "phone")
#: All kinds in reporting order; the last four are spans that the tagger adds.
KINDS = (*PATTERN_KINDS, *(f"likely_{kind}" for kind in PATTERN_KINDS))

#: Documents that training windows are taken from, at most about so many.
SAMPLE = 20_000
WINDOW = 64
STRIDE = 32

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: An address with its at sign in any notation.
_SPELLED = re.compile(r"[^\s@]+\s?(?:@|\bat\b|\(at\)|\[at\])\s?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", re.IGNORECASE)
_PLACE = re.compile(r"[0-9@]|\sat\s|\(at\)|\[at\]", re.IGNORECASE)

_SYMBOLS = "\0abcdefghijklmnopqrstuvwxyz0@.-_+() \n,:;%[]/"
_OTHER = len(_SYMBOLS)
_SYMBOL_OF = {c: n for n, c in enumerate(_SYMBOLS)} | {str(d): _SYMBOLS.index("0") for d in range(10)}


def _luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that a pattern finds and its check confirms."""
    found: list[Span] = []
    at, done = text.find("@"), 0  # a name begins after the address or at sign before it
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = done + len(text[done:at].rstrip(_LOCAL)) if domain else at
        done = at + 1
        if start < at:
            found.append(("email", start, domain.end()))
            done = domain.end()
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def symbols_of(text: str) -> np.ndarray:
    """A small number for each character; digits are alike, and so are upper and lower case."""
    return np.array([_SYMBOL_OF.get(c.lower(), _OTHER) for c in text], dtype=np.int64)


def _loosen(text: str, spans: list[Span], draw: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with some spans in looser notation, and where the spans are then."""
    parts, out, at, length = [], [], 0, 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start < at:
            continue
        value, lead = text[start:end], text[at:start]
        if draw.random() < 0.5:
            if kind == "phone":
                value = re.sub(r"^\+[0-9]+[\x20-]*", "", value)
            elif kind == "email":
                value = value.replace("@", str(draw.choice([" at ", "(at)", "[at]"])))
            elif kind == "card":
                value = str(draw.choice([" ", "-"])).join(re.findall(".{1,4}", re.sub(r"[\x20-]", "", value)))
        length += len(lead)
        out.append((kind, length, length + len(value)))
        parts += [lead, value]
        length += len(value)
        at = end
    return "".join(parts) + text[at:], out


def _labelled(texts: list[str], seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Training windows and their tags (0 outside, then begin and inside of each kind)."""
    draw = np.random.default_rng(seed)
    windows, tags = [], []
    for text in texts:
        for variant in range(2):
            changed, spans = _loosen(text, pattern_spans(text), draw) if variant else (text, pattern_spans(text))
            tag = np.zeros(len(changed) + WINDOW, dtype=np.int64)
            for kind, start, end in spans:
                tag[start:end] = 2 * PATTERN_KINDS.index(kind) + 2
                tag[start] -= 1
            symbols = np.concatenate([symbols_of(changed), np.zeros(WINDOW, dtype=np.int64)])
            starts = {max(0, m.start() - int(draw.integers(0, WINDOW))) for m in _PLACE.finditer(changed)}
            for start in sorted(starts)[:: max(1, len(starts) // 8)]:
                windows.append(symbols[start : start + WINDOW])
                tags.append(tag[start : start + WINDOW])
    return np.array(windows).reshape(-1, WINDOW), np.array(tags).reshape(-1, WINDOW)


def train_tagger(
    docs: DataFrame, key: str = "doc_id", text: str = "text", sample_docs: int = SAMPLE, spans_per_text: int = 8
) -> CharacterTagger:
    """Train on windows of about ``sample_docs`` documents, chosen by a hash of the key (of the text where the key is null).

    Of each sampled text only the surroundings of its first ``spans_per_text`` pattern spans reach
    the driver.  Without any span the tagger is left untrained and marks nothing.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = []
            for value in batch.column("text").to_pylist():
                for _, start, end in pattern_spans(value or "")[:spans_per_text]:
                    found.append(value[max(0, start - WINDOW) : end + WINDOW])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["text"])

    sample = sampled(rows, "key", "text", F.lit(sample_docs / max(1, rows.count()))).select("text").mapInArrow(surroundings, "text string")
    texts = sorted(r.text for r in sample.toLocalIterator())
    tagger = CharacterTagger(_OTHER + 1, 2 * len(PATTERN_KINDS) + 1)
    if texts:
        tagger.train(*_labelled(texts))
    else:
        tagger.weights["out_bias"][0] = 100
    return tagger


def _stretches(text: str) -> list[tuple[int, int]]:
    """Connected stretches of text within half a window of any place that personal data can have."""
    found: list[list[int]] = []
    for m in _PLACE.finditer(text):
        start, end = max(0, m.start() - STRIDE), min(len(text), m.end() + STRIDE)
        if found and start <= found[-1][1]:
            found[-1][1] = end
        else:
            found.append([start, end])
    return [(a, b) for a, b in found]


def _plausible(kind: str, text: str, start: int, end: int) -> bool:
    """Whether a tagged span is whole and has what its kind needs."""
    value = text[start:end]
    if text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum():
        return False
    if kind == "email":
        return _SPELLED.fullmatch(value) is not None
    digits = "".join(c for c in value if c in "0123456789")
    if not re.fullmatch(r"[0-9\x20().+-]+", value):
        return False
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return 9 <= len(digits) <= 15 if kind == "phone" else _IP.fullmatch(value) is not None


def _tagged(tagger: CharacterTagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger marks in each text."""
    places = [(n, a, b) for n, text in enumerate(texts) for a, b in _stretches(text)]
    found: list[list[Span]] = [[] for _ in texts]
    if not places:
        return found
    windows, origin = [], []
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)[:, None]
    summed = []
    for p, (n, a, b) in enumerate(places):
        symbols = np.concatenate([symbols_of(texts[n][a:b]), np.zeros(WINDOW, dtype=np.int64)])
        summed.append(np.zeros((len(symbols), 2 * len(PATTERN_KINDS) + 2), dtype=np.float32))
        for start in range(0, max(1, b - a - STRIDE), STRIDE):
            windows.append(symbols[start : start + WINDOW])
            origin.append((p, start))
    for first in range(0, len(windows), 4096):
        scores = tagger.scores(np.array(windows[first : first + 4096]))
        for (p, start), score in zip(origin[first : first + 4096], scores, strict=True):
            summed[p][start : start + WINDOW, :-1] += score * weight
            summed[p][start : start + WINDOW, -1:] += weight
    for (n, a, b), total in zip(places, summed, strict=True):
        tags = tagger.decode(total[: b - a, :-1] / total[: b - a, -1:])
        marked = np.flatnonzero(np.diff((tags + 1) // 2, prepend=0, append=0) | np.append(tags % 2, 0))
        for start, end in zip(marked[:-1].tolist(), marked[1:].tolist(), strict=True):
            if tags[start]:
                kind = PATTERN_KINDS[(int(tags[start]) - 1) // 2]
                if _plausible(kind, texts[n], a + start, a + end):
                    found[n].append((f"likely_{kind}", a + start, a + end))
    return found


def spans_of(tagger: CharacterTagger, texts: list[str]) -> list[list[Span]]:
    """All spans of each text; the tagger only adds spans that touch none found by pattern."""
    out = []
    for text, tagged in zip(texts, _tagged(tagger, texts), strict=True):
        sure = pattern_spans(text)
        new = [s for s in tagged if all(s[2] <= a or s[1] >= b for _, a, b in sure)]
        out.append(in_order(sure + new, KINDS))
    return out


def find_personal_data(docs: DataFrame, tagger: CharacterTagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ``spans``) for every row: kind, start and end (code points) of personal data.

    A null or empty text has none.  Rows with repeated keys are each answered, other
    columns are not read, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def finder() -> Finder:
        return lambda texts: spans_of(shared.value, texts)

    return find_spans(docs, finder, key, text)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    found = find_personal_data(docs, train_tagger(docs))
    return found.select(
        "doc_id",
        *[count_kind("spans", kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        F.sha2(joined("spans", PATTERN_KINDS), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
