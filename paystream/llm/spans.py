"""Marked spans in texts: how finders run over a table, and how spans are digested or removed."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.common import slices

#: (kind, start, end) in code points, end exclusive.
Span = tuple[str, int, int]
#: Finds the spans of each text of a batch.
Finder = Callable[[list[str]], list[list[Span]]]

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def in_order(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """Spans by start, then by the order of kinds, each once."""
    return sorted(set(spans), key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def find_spans(docs: DataFrame, finder: Callable[[], Finder], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ``spans``) for every row; ``finder`` is called once in each task and returns the function to use."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = finder()
        for batch in slices(batches, "text"):
            spans = found([t or "" for t in batch.column("text").to_pylist()])
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in spans]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(rows, _SPANS)], names=["key", "spans"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, spans array<struct<kind: string, start: long, end: long>>"
    return rows.mapInArrow(find, schema).withColumnRenamed("key", key)


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one mark."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_spans(docs: DataFrame, finder: Callable[[], Finder], text: str = "text") -> DataFrame:
    """The documents with every found span replaced by a mark; all other columns and a null text stay as they are."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = finder()
        for batch in slices(batches, text):
            texts = batch.column(text).to_pylist()
            spans = found([t or "" for t in texts])
            cleaned = [redact(t, s) if s else t for t, s in zip(texts, spans, strict=True)]
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, text, pa.array(cleaned, batch.column(text).type))

    return docs.mapInArrow(clean, docs.schema)


def joined(spans: str, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as ``kind:start:end`` joined by commas, all of them or those of some kinds."""
    chosen = F.col(spans) if kinds is None else F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.concat_ws(",", F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def count_kind(spans: str, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
