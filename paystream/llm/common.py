"""Pieces shared by the text operators: table access, staged tables, splits and skew-safe joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.session import new_run_dir

#: A group with more than one in HEAVY_SHARE of all rows is heavy; there are at most HEAVY_SHARE of them.
HEAVY_SHARE = 10_000

#: Cells of one bitmap row that Spark's bitmap functions build (4 KB).
BITMAP_CELLS = 32_768


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then read a small finished table instead of repeating the work,
    and a lost executor costs no more than its own tasks.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def crc_split(key: str, parts: int, held: int) -> Column:
    """True for rows whose crc32 of the key as text leaves ``held`` modulo ``parts``; a null key is never held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == held, F.lit(False))


def sampled(rows: DataFrame, key: str, content: str, share: Column) -> DataFrame:
    """About ``share`` of the rows, always the same ones: chosen by a hash of the key, or of the content where the key is null.

    Rows without content are left out.
    """
    unnamed = F.when(F.col(key).isNull(), F.col(content))  # a null adds nothing to the hash
    chance = F.pmod(F.xxhash64(key, unnamed), F.lit(1_000_000)) / 1_000_000
    return rows.where(F.col(content).isNotNull() & (chance < share))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of rows with one-row-per-key groups, where one key may hold a large share of the rows.

    ``size`` counts a group's rows among ``total``.  At most HEAVY_SHARE groups
    can hold more than one in HEAVY_SHARE of them, so those are broadcast and
    their rows stay where they are.  Every other group is small, and its rows
    are shuffled by key.
    """
    is_heavy = F.col(size) * HEAVY_SHARE > total
    heavy = groups.where(is_heavy)
    light = rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(groups.where(~is_heavy), key)
    return rows.join(F.broadcast(heavy), key).unionByName(light)


def bitmap(cells: DataFrame, cell: str) -> DataFrame:
    """Rows (bucket, bits) of a bitmap over the non-negative numbers in column ``cell``."""
    place = F.col(cell) + 1
    return cells.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )


def collect_bitmap(cells: DataFrame, cell: str, size: int) -> np.ndarray:
    """The same bitmap as packed bytes with ``size`` places (the caller bounds ``size``)."""
    out = np.zeros((-(-size // BITMAP_CELLS), BITMAP_CELLS // 8), dtype=np.uint8)
    for row in bitmap(cells, cell).toLocalIterator():
        out[row.bucket - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return out.reshape(-1)


def in_bitmap(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit values fall on a set place, taken modulo the bitmap's size (a power of two)."""
    place = (values & np.uint64(8 * len(bits) - 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


def power_of_two(n: int, least: int, most: int) -> int:
    """The smallest power of two that is at least ``n``, kept within two bounds."""
    return min(most, max(least, 1 << max(0, int(n) - 1).bit_length()))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about ``limit`` bytes of text, and one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, end - at)
            at = end


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]
