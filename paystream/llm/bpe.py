"""Byte-level BPE by replaying merges over a whole block of text at once.

Texts are split by the vocabulary's pattern, and every distinct piece of a block is
encoded once.  All pieces lie in one byte buffer.  An inverted index leads from each
possible merge to the places where it applies; merges are taken in rank order, each is
applied at all its places, and only the two neighbours of a merged pair are looked at
again.  Pieces already known to a worker are kept for its later blocks.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.common import read_table, slices

#: The split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pieces that a worker remembers (about 100 MB).
REMEMBERED = 400_000


class MergeCodec:
    """Encodes and decodes text with the merge ranks of a ``.tiktoken`` file."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks

    @classmethod
    def from_file(cls, path: str) -> MergeCodec:
        with open(path, "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def _tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def _byte_pairs(self) -> np.ndarray:
        """The rank of every pair of bytes, -1 for none."""
        found = np.full((256, 256), -1, dtype=np.int64)
        for token, rank in self.ranks.items():
            if len(token) == 2:
                found[token[0], token[1]] = rank
        return found

    @cached_property
    def _numerals(self) -> dict[int, str]:
        return {rank: str(rank) for rank in self.ranks.values()}

    @cached_property
    def _split(self) -> regex.Pattern:
        return regex.compile(SPLIT)

    @cached_property
    def _known(self) -> list[dict[str, tuple[int, ...]]]:
        """Pieces used lately, and those used before."""
        return [{}, {}]

    def encode_pieces(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """The ids of every piece, by one replay of the merges over all of them."""
        ranks, tokens = self.ranks, self._tokens
        text = b"\0".join(pieces) + b"\0\0"
        # The length of the symbol that starts at each byte; 0 inside a symbol and between pieces.
        size = [1] * len(text)
        before = list(range(-1, len(text) - 1))
        ends = np.cumsum([len(piece) + 1 for piece in pieces], dtype=np.int64) - 1
        starts = [0, *(ends[:-1] + 1).tolist()] if pieces else []
        for start, end in zip(starts, ends.tolist(), strict=True):
            before[start] = -1
            size[end] = 0
        size[-1] = 0
        raw = np.frombuffer(text, dtype=np.uint8)
        rank_at = self._byte_pairs[raw[:-1], raw[1:]]
        rank_at[ends] = rank_at[ends - 1] = -1
        merging = np.flatnonzero(rank_at >= 0)
        merging = merging[np.argsort(rank_at[merging], kind="stable")]
        order, firsts = (x.tolist() for x in np.unique(rank_at[merging], return_index=True))
        listed = merging.tolist()
        places = {rank: listed[i:j] for rank, i, j in zip(order, firsts, [*firsts, len(listed)][1:], strict=True)}
        while order:
            rank = heapq.heappop(order)
            width = len(tokens[rank])
            found = places.pop(rank)
            found.sort()
            wait_until = -1
            for i in found:
                if i < wait_until:  # an earlier merge has come up in this piece
                    places.setdefault(rank, []).append(i)
                    continue
                left = size[i]
                right = size[i + left] if left else 0
                if not right or left + right != width:
                    continue
                size[i + left] = 0
                size[i] = width
                after = i + width
                first = before[i]
                earlier = False
                if size[after]:
                    before[after] = i
                    new = ranks.get(text[i : after + size[after]])
                    if new is not None:
                        if new not in places:
                            places[new] = []
                            heapq.heappush(order, new)
                        places[new].append(i)
                        earlier = new < rank
                if first >= 0:
                    new = ranks.get(text[first:after])
                    if new is not None:
                        if new not in places:
                            places[new] = []
                            heapq.heappush(order, new)
                        places[new].append(first)
                        earlier = earlier or new < rank
                if earlier:
                    piece = bisect_right(starts, i) - 1
                    wait_until = starts[piece] + len(pieces[piece])
            if rank in places:
                heapq.heappush(order, rank)
        encoded = []
        for start, piece in zip(starts, pieces, strict=True):
            ids, i, end = [], start, start + len(piece)
            while i < end:
                ids.append(ranks[text[i : i + size[i]]])
                i += size[i]
            encoded.append(tuple(ids))
        return encoded

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of every text."""
        split = [self._split.findall(t) for t in texts]
        recent, older = self._known
        needed, merged = {}, []
        for piece in set(chain.from_iterable(split)):
            ids = recent.get(piece) or older.get(piece)
            if ids is None:
                whole = self.ranks.get(piece.encode())
                if whole is None:
                    merged.append(piece)
                    continue
                ids = (whole,)
            needed[piece] = ids
        needed.update(zip(merged, self.encode_pieces([p.encode() for p in merged]), strict=True))
        recent.update(needed)
        if len(recent) > REMEMBERED // 2:
            self._known[:] = [{}, recent]
        return [list(chain.from_iterable(map(needed.__getitem__, pieces))) for pieces in split]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._tokens.__getitem__, ids))

    def listed(self, ids: list[int]) -> str:
        """The ids as decimal numbers joined by commas."""
        return ",".join(map(self._numerals.__getitem__, ids))


def encode_documents(docs: DataFrame, codec: MergeCodec, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ``ids``) for every whole text.

    A null text counts as empty and has no ids.  Rows with repeated keys are each
    encoded, other columns are not read, and an empty table gives an empty result.
    """
    return _by_text(docs, codec, key, text, {"ids": ("array<int>", pa.list_(pa.int32()), lambda codec, ids: ids)})


def round_trip(docs: DataFrame, codec: MergeCodec, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode the ids, and return the count and digests of both.

    Columns: key, ``n_tokens``, ``ids_sha256`` (ids joined by commas) and
    ``decoded_sha256`` (decoded bytes).  Odd rows are treated as in :func:`encode_documents`.
    """
    digests = {
        "n_tokens": ("long", pa.int64(), lambda codec, ids: len(ids)),
        "ids_sha256": ("string", pa.string(), lambda codec, ids: hashlib.sha256(codec.listed(ids).encode()).hexdigest()),
        "decoded_sha256": ("string", pa.string(), lambda codec, ids: hashlib.sha256(codec.decode(ids)).hexdigest()),
    }
    return _by_text(docs, codec, key, text, digests)


def _by_text(docs: DataFrame, codec: MergeCodec, key: str, text: str, columns: dict) -> DataFrame:
    """One row per document with columns computed from its ids."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in slices(batches, "text"):
            encoded = codec.encode([t or "" for t in batch.column("text").to_pylist()])
            arrays = [pa.array([make(codec, ids) for ids in encoded], kind) for _, kind, make in columns.values()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *arrays], names=["key", *columns])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = ", ".join(f"{name} {kind}" for name, (kind, *_) in columns.items())
    schema = f"key {rows.schema['key'].dataType.simpleString()}, {kinds}"
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, sf_dir: str, ranks: str | None = None) -> DataFrame:
    """Token counts and digests of all ``documents``.

    ``ranks`` is a .tiktoken file, by default byte_bpe_multi_50k.tiktoken in TOKENIZER_DIR.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip(read_table(spark, sf_dir, "documents"), MergeCodec.from_file(path))
