"""Packing token sequences: length patterns by non-negative least squares, then best fit.

Documents are cut to the length of a training sequence where they are longer, and the
pieces are packed so that few tokens are left unused.  What is packed is the histogram of
piece lengths, which has at most one entry per length, however large the corpus is:

1. Enumerate the patterns of up to three lengths that fill a sequence (lengths rounded
   up to a grid).
2. Fit a repeat count of each pattern to the histogram by non-negative least squares and
   round it.
3. Lay out the patterns with real lengths, the last one as the largest that still fits.
4. Pack what remains by best fit, longest first, into the gaps or into new sequences.

The result is a short table of runs: so many equal sequences, with these lengths.  Spark
numbers the pieces of each length and joins them with the runs.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.llm.common import read_table, slices, staged

SEQUENCE_TOKENS = 2048
#: The id that ends each document.
END_ID = 0
GRID = 8
#: Pieces numbered together in one task.
NUMBERED_TOGETHER = 50_000

#: The split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that the split pattern's look-ahead could run out of stack.
_LONG_SPACE = re.compile(r"[\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]{65536,}")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files of byte-level BPE."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class VocabularyEncoder:
    """Token ids of a byte-level BPE vocabulary in a ``tokenizer.json`` file.

    Ids count up in merge order there, so they serve as merge ranks.  Special tokens in
    a text are treated as ordinary text.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = _byte_letters()
        special = {t["content"] for t in content["added_tokens"]}
        vocabulary = content["model"]["vocab"]
        self.ranks = {bytes(letters[c] for c in token): n for token, n in vocabulary.items() if token not in special}

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def _spaces(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids as unsigned 32-bit numbers.

        Very long white space is encoded apart from the rest, cut where the split pattern
        cuts: its last character belongs to what follows.
        """
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [self._encoding.encode_to_numpy(text[at : run.start()], disallowed_special=())]
            parts += [self._spaces.encode_to_numpy(text[run.start() : end], disallowed_special=())]
            at = end
        parts.append(self._encoding.encode_to_numpy(text[at:], disallowed_special=()))
        return np.concatenate(parts).astype("<u4", copy=False)


def cut(tokens: int, most: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a first that may be shorter."""
    first = tokens % most or most
    return [(0, first)] + [(start, most) for start in range(first, tokens, most)] if tokens else []


def fit_nonnegative(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * len(b)):
        slope = np.where(used, -np.inf, a.T @ (b - a @ x))
        best = int(slope.argmax())
        if slope[best] <= tolerance:
            break
        used[best] = True
        while used.any():
            at = np.flatnonzero(used)
            trial = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if trial.min() > 0:
                x[:] = 0
                x[at] = trial
                break
            low = trial <= 0
            step = (x[at][low] / np.maximum(x[at][low] - trial[low], 1e-300)).min()
            x[at] += step * (trial - x[at])
            used[at[x[at] <= 1e-12]] = False
            x[~used] = 0
    return x


def patterns(units: int) -> np.ndarray:
    """All ways to fill ``units`` with one to three parts, largest part first (0 for a missing part)."""
    found = []
    for a in range(units, 0, -1):
        for b in range(min(a, units - a), -1, -1):
            c = units - a - b
            if c <= b:
                found.append((a, b, c))
    return np.array(found, dtype=np.int64)


@dataclass
class Run:
    """``count`` sequences that hold pieces of the same lengths."""

    count: int
    lengths: list[int] = field(default_factory=list)


def plan_runs(histogram: np.ndarray, most: int, grid: int = GRID) -> list[Run]:
    """Sequences for ``histogram[n]`` pieces of each length n < ``most``.

    Patterns are laid out once only where they fill a sequence to the last token and
    once wherever they fit; the plan with fewer sequences is returned.
    """
    grid = max(1, min(grid, most // 8))
    units = most // grid
    lengths = np.arange(len(histogram))
    parts = patterns(units)
    fill = np.zeros((units + 1, len(parts)))
    for column in parts.T:
        np.add.at(fill, (column, np.arange(len(parts))), 1)
    wanted = np.bincount(np.minimum(-(-lengths // grid), units), weights=histogram, minlength=units + 1)
    repeats = np.rint(fit_nonnegative(fill[1:], wanted[1:])).astype(np.int64)
    plans = [_lay_out(histogram, parts, repeats, most, grid, slack) for slack in (0, grid)]
    return min(plans, key=lambda runs: sum(run.count for run in runs))


def _lay_out(histogram: np.ndarray, parts: np.ndarray, repeats: np.ndarray, most: int, grid: int, slack: int) -> list[Run]:
    """Fill the patterns with real lengths, leaving at most ``slack`` tokens a piece unused, and pack the rest."""
    left = histogram.astype(np.int64).copy()
    runs: list[Run] = []
    for p in np.argsort(-repeats, kind="stable"):
        todo = int(repeats[p])
        while todo:
            chosen, gap = [], most
            for n, part in enumerate(parts[p][parts[p] > 0]):
                last = n + 1 == np.count_nonzero(parts[p])
                at = _largest(left, chosen, gap if last and n else min(gap, int(part) * grid))
                if not at:
                    break
                chosen.append(at)
                gap -= at
            if len(chosen) < np.count_nonzero(parts[p]) or gap > slack * len(chosen):
                break
            times = min([todo] + [int(left[n]) // chosen.count(n) for n in set(chosen)])
            for n in chosen:
                left[n] -= times
            runs.append(Run(times, chosen))
            todo -= times
    return _best_fit(left, runs, most)


def _largest(left: np.ndarray, taken: list[int], most: int) -> int:
    """The largest length up to ``most`` of which a piece is left beside those taken; 0 if there is none."""
    for n in np.flatnonzero(left[1 : most + 1])[::-1] + 1:
        if left[n] > taken.count(int(n)):
            return int(n)
    return 0


def _best_fit(left: np.ndarray, runs: list[Run], most: int) -> list[Run]:
    """Place the remaining pieces, longest first, where the smallest gap is left, or open new sequences."""
    by_gap: list[list[Run]] = [[] for _ in range(most + 1)]
    for run in runs:
        by_gap[most - sum(run.lengths)].append(run)
    for n in range(len(left) - 1, 0, -1):
        todo = int(left[n])
        while todo:
            gap = n
            while gap <= most and not by_gap[gap]:
                gap += 1
            if gap > most:
                fits = most // n
                whole, rest = divmod(todo, fits)
                if whole:
                    by_gap[most - fits * n].append(Run(whole, [n] * fits))
                if rest:
                    by_gap[most - rest * n].append(Run(1, [n] * rest))
                break
            run = by_gap[gap].pop()
            times = min(todo, run.count)
            if run.count > times:
                by_gap[gap].append(Run(run.count - times, run.lengths))
            by_gap[gap - n].append(Run(times, [*run.lengths, n]))
            todo -= times
    return [run for group in by_gap for run in group]


def _slots(runs: list[Run]) -> pa.Table:
    """One row per run and piece in it: which pieces of a length go there, and where."""
    following: dict[int, int] = {}
    rows, sequence = [], 0
    for run in runs:
        offset = 0
        for n in run.lengths:
            first = following.get(n, 0)
            following[n] = first + run.count
            rows.append((n, first, first + run.count, sequence, offset))
            offset += n
        sequence += run.count
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    names = ["length", "first", "after", "sequence", "offset"]
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns, strict=True)})


def _pieces(docs: DataFrame, encoder: VocabularyEncoder, key: str, text: str, most: int) -> DataFrame:
    """(key, piece, start, length, ids_crc32) of every piece."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        end = np.array([END_ID], dtype="<u4")
        for batch in slices(batches, "text"):
            source, piece, start, length, crc = [], [], [], [], []
            for row, value in enumerate(batch.column("text").to_pylist()):
                ids = np.concatenate([encode(value or ""), end])
                for n, (at, size) in enumerate(cut(len(ids), most)):
                    source.append(row)
                    piece.append(n)
                    start.append(at)
                    length.append(size)
                    crc.append(zlib.crc32(ids[at : at + size]))
            arrays = [batch.column("key").take(pa.array(source, pa.int64())), pa.array(piece, pa.int32())]
            arrays += [pa.array(x, pa.int64()) for x in (start, length, crc)]
            yield pa.RecordBatch.from_arrays(arrays, names=["key", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(measure, f"key {kind}, piece int, start long, length long, ids_crc32 long")


def _numbered(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0, in shares of bounded size."""
    shares = total // NUMBERED_TOGETHER + 1
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("key", "piece", "row"), F.lit(shares)))
    sizes = shared.groupBy("length", "share").count()
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("row")) - 1
    return shared.withColumn("within", within).join(sizes, ["length", "share"]).withColumn("number", F.col("before") + F.col("within"))


def pack_documents(
    docs: DataFrame, encoder: VocabularyEncoder, key: str = "doc_id", text: str = "text", most: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``most`` tokens.

    A document is its token ids and one end id.  Returns one row per piece: the key,
    ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` (over little-endian 32-bit ids), ``sequence_id`` and ``offset`` (place in
    the sequence; a sequence has no gaps).  A null text counts as empty and is packed as its
    end id.  Rows with repeated keys are packed each; other columns are not read; an empty
    table gives an empty result.  :func:`packed_sequences` turns the rows into token ids.
    """
    spark = docs.sparkSession
    pieces = _pieces(docs, encoder, key, text, most).withColumn("row", F.monotonically_increasing_id())
    pieces = staged(pieces, "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().toLocalIterator()}
    histogram = np.array([counts.get(n, 0) for n in range(most)], dtype=np.int64)
    slots = F.broadcast(spark.createDataFrame(_slots(plan_runs(histogram, most))))
    numbered = _numbered(pieces.where(F.col("length") < most), int(histogram.sum()))
    fits = (numbered.length == slots.length) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("after"))
    columns = ["key", "piece", "start", numbered.length, "ids_crc32"]
    placed = numbered.join(slots, fits).select(*columns, (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")
    full = pieces.where(F.col("length") == most).select(
        "key", "piece", "start", "length", "ids_crc32", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return placed.unionByName(full).withColumnRenamed("key", key)


def packed_sequences(placed: DataFrame, docs: DataFrame, encoder: VocabularyEncoder, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``sequence_id``, ``ids``) of packed documents whose keys are unique; ids are joined in order of their offset."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def slice_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for value, start, length in zip(*[batch.column(c).to_pylist() for c in ("text", "start", "length")], strict=True):
                ids = np.append(shared.value.encode(value or ""), np.uint32(END_ID))
                rows.append(ids[start : start + length].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("sequence_id"), batch.column("offset"), pa.array(rows, pa.list_(pa.int32()))],
                names=["sequence_id", "offset", "ids"],
            )

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    parts = placed.withColumnRenamed(key, "key").join(texts, "key").select("sequence_id", "offset", "text", "start", "length")
    parts = parts.mapInArrow(slice_ids, "sequence_id long, offset long, ids array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All ``documents`` packed into training sequences.

    ``vocabulary`` is a tokenizer.json file, by default byte_bpe_50k.json in TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, sf_dir, "documents"), VocabularyEncoder(path))
