"""Nearest neighbours by cosine, with multi-index hashing of learned binary codes.

Vectors are rotated so that the signs of their coordinates keep as much of the angle as
possible (iterative quantisation), and the signs form a binary code.  Each code is cut into
substrings of one byte, and every block of vectors is indexed by each of them.  If two codes
differ in at most r places, some substring differs in at most r divided by the number of
substrings, so probing all byte values that near finds every code within the radius.  What
is found is ranked by the exact cosine of the original vectors.

The radius is learned from a sample of vectors, so that it covers nearly all true
neighbours.  A query that finds too few vectors within it is searched again over all codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.llm.common import read_table, sampled, staged

#: Vectors that the codes are learned from, at most about so many.
SAMPLE = 20_000
#: Share of true neighbours that the radius covers in the sample.
COVERED = 0.98
#: Queries searched in one pass over the vectors, and vectors indexed together.
QUERY_BLOCK = 8192
INDEX_BLOCK = 32_768
MOST_BITS = 256

_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def usable(ids: pa.Array, vectors: pa.Array, dimensions: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors (double precision) without null, zero, non-finite or otherwise sized ones."""
    size = pc.fill_null(pc.list_value_length(vectors), 0)
    if dimensions is None:
        sizes = size.to_numpy(zero_copy_only=False)
        dimensions = int(np.bincount(sizes[sizes > 0]).argmax()) if (sizes > 0).any() else 1
    keep = pc.and_(pc.equal(size, dimensions), pc.is_valid(ids))
    values = pc.cast(vectors.filter(keep).flatten(), pa.float64()).to_numpy(zero_copy_only=False)
    found = values.reshape(-1, dimensions)
    good = np.isfinite(found).all(axis=1) & (np.abs(found) > 0).any(axis=1)
    return ids.filter(keep).to_numpy(zero_copy_only=False)[good], found[good]


@dataclass
class BinaryCodes:
    """A rotation whose signs are the code, and the radius to search."""

    rotation: np.ndarray
    radius: int

    def encode(self, units: np.ndarray) -> np.ndarray:
        """Codes as bytes, one row per vector of length 1."""
        return np.packbits(units @ self.rotation > 0, axis=1)


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_codes(vectors: np.ndarray, k: int = 5, rounds: int = 30) -> BinaryCodes:
    """Fit the rotation and the radius to a sample of vectors."""
    units = _units(vectors)
    dimensions = units.shape[1]
    _, _, axes = np.linalg.svd(units, full_matrices=False)
    kept = axes[:MOST_BITS].T
    projected = units @ kept
    turn = np.linalg.qr(np.random.default_rng(7).normal(size=(kept.shape[1], kept.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (left @ right).T
    codes = BinaryCodes(kept @ turn, dimensions)
    encoded, asked = codes.encode(units), min(len(units), 500)
    near = np.argsort(-(units[:asked] @ units.T), axis=1, kind="stable")[:, 1 : k + 1]
    apart = _DISTANCE[encoded[:asked, None], encoded[near]].sum(axis=2, dtype=np.int64)
    codes.radius = int(np.quantile(apart, COVERED, method="higher")) if apart.size else dimensions
    return codes


class ByteIndex:
    """Codes of a block of vectors, indexed by each of their bytes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable").T
        self.bounds = [np.searchsorted(np.sort(column), np.arange(257)) for column in codes.T.astype(np.int64)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The places of all codes that differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), dtype=bool)
        for byte, order, bounds in zip(code, self.order, self.bounds, strict=True):
            for value in np.flatnonzero(_DISTANCE[byte] <= radius // len(code)):
                found[order[bounds[value] : bounds[value + 1]]] = True
        places = np.flatnonzero(found)
        return places[_DISTANCE[code, self.codes[places]].sum(axis=1, dtype=np.int64) <= radius]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        chosen = np.flatnonzero(scores >= least)
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))][:k]


def _search(rows: DataFrame, ids: np.ndarray, vectors: np.ndarray, codes: BinaryCodes, radius: int, k: int) -> DataFrame:
    """(query_id, vec_id, score): each block's best for every query."""
    shared = rows.sparkSession.sparkContext.broadcast((ids, vectors, codes))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, wanted, codes = shared.value
        query_codes, lengths = codes.encode(_units(wanted)), np.linalg.norm(wanted, axis=1)
        for batch in _blocks(batches, INDEX_BLOCK):
            names, found = usable(batch.column("id"), batch.column("vector"), wanted.shape[1])
            if not len(names):
                continue
            norms = np.linalg.norm(found, axis=1)
            index = ByteIndex(codes.encode(found / norms[:, None]))
            out = []
            for n, code in enumerate(query_codes):
                places = index.within(code, radius)
                places = places[names[places] != asked[n]]
                scores = found[places] @ wanted[n] / (norms[places] * lengths[n])
                best = _best(names[places], scores, k)
                out.append((np.full(len(best), asked[n]), names[places][best], scores[best]))
            columns = [pa.array(np.concatenate(column)) for column in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    return rows.mapInArrow(search, "query_id long, vec_id long, score double")


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Join small record batches until a block has enough rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= rows:
            yield pa.concat_batches(waiting)
            waiting = []
    if waiting:
        yield pa.concat_batches(waiting)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5) -> DataFrame:
    """The k vectors with the largest cosine to each query.

    ``queries`` has the same columns as ``vectors``; a query never finds its own id.  Returns
    (``query_id``, ``rank`` from 1, ``vec_id``, ``score``), ties to the smaller id.  Null or zero
    vectors, those with null or non-finite parts and those of an unusual length take no part.
    Rows that repeat an id count once.  Queries are searched in blocks, each against all
    vectors.  Other columns are not read, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    sample = sampled(rows, "id", "vector", F.lit(SAMPLE / max(1, rows.count()))).toArrow().combine_chunks()
    found = [usable(b.column("id"), b.column("vector"))[1] for b in sample.to_batches()]
    asked = queries.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).dropDuplicates(["id"])
    if not found or not len(found[0]):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = learn_codes(found[0], k)
    blocks = asked.count() // QUERY_BLOCK + 1
    asked = staged(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), "queries")
    parts = []
    for block in range(blocks):
        table = asked.where(F.col("block") == block).toArrow().combine_chunks()
        for batch in table.to_batches():
            ids, wanted = usable(batch.column("id"), batch.column("vector"), found[0].shape[1])
            if not len(ids):
                continue
            part = staged(_top(_search(rows, ids, wanted, codes, codes.radius, k), k), "neighbours")
            full = {r.query_id for r in part.where(F.col("rank") == k).select("query_id").toLocalIterator()}
            short = np.array([i not in full for i in ids.tolist()])
            if short.any():
                again = _search(rows, ids[short], wanted[short], codes, 8 * codes.rotation.shape[1], k)
                part = part.join(F.broadcast(part.where(F.col("rank") == k).select("query_id")), "query_id", "left_semi")
                part = part.unionByName(_top(again, k))
            parts.append(part)
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
