"""Exact removal of repeated texts with a two-pass Bloom filter.

Two texts are equal when they are identical after every run of white space
(space and the control characters 9 to 13) is replaced by one space.

The first pass counts how many rows fall on each cell of a Bloom filter with two
hash functions and keeps the cells hit at least twice.  A row with a cell that was
hit once is certainly unique.  The second pass tests every row against the filter:
only rows that may be repeated are shuffled by their digest and compared, and the
rest pass straight through.  The filter never misses a repeated text; a row it
flags wrongly forms a group of one and is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.common import bitmap, join_groups, power_of_two, read_table, staged

#: Bloom filter cells per row, and the most cells that are broadcast (32 MB of bits).
CELLS_PER_ROW = 16
MOST_CELLS = 1 << 28


def text_digest(text: str = "text") -> Column:
    """SHA-256 (lower-case hex) of the text with white space runs made single; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[\\x20\\x09-\\x0D]+", " "), 256)


def _cells(digest: str, cells: int) -> list[Column]:
    """The two filter cells of a digest."""
    return [F.pmod(F.xxhash64(F.lit(seed), F.col(digest)), F.lit(cells)) for seed in (1, 2)]


def _repeated_cells(digests: DataFrame, digest: str, cells: int) -> DataFrame:
    """First pass: the filter's cells that two or more rows hit, as bitmap rows."""
    hits = digests.select(F.explode(F.array(*_cells(digest, cells))).alias("cell"))
    return staged(bitmap(hits.groupBy("cell").count().where("count > 1"), "cell"), "repeated-cells")


def _flag_repeated(rows: DataFrame, digest: str, repeated: DataFrame, cells: int) -> DataFrame:
    """Second pass: add ``maybe_repeated``, true when both cells of a row were hit twice."""
    found = F.lit(True)
    for n, cell in enumerate(_cells(digest, cells)):
        place = cell + 1
        at = F.bitmap_bit_position(place)
        bucket, bits = f"bucket_{n}", f"bits_{n}"
        part = F.broadcast(repeated.select(F.col("bucket").alias(bucket), F.col("bits").alias(bits)))
        rows = rows.join(part, F.bitmap_bucket_number(place) == F.col(bucket), "left")
        byte = F.conv(F.hex(F.substring(F.col(bits), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        set_bit = byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0
        found = found & F.coalesce(set_bit, F.lit(False))
    return rows.withColumn("maybe_repeated", found).drop("bucket_0", "bucket_1", "bits_0", "bits_1")


def find_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Say for every row which row of its equal texts stays.

    Returns one row per input row: the id, ``keep_id`` (smallest id among equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.  A null text equals an
    empty one.  Exactly one row of a group is kept, also when ids repeat; a null id
    is kept only if the group has no other.  Other columns of the input are not read.
    An empty table gives an empty result.
    """
    row = F.monotonically_increasing_id()
    digests = staged(
        docs.select(F.col(id_column).alias("id"), text_digest(text).alias("text_sha256"), row.alias("row")), "digests"
    )
    total = digests.count()
    cells = power_of_two(total * CELLS_PER_ROW, 1 << 15, MOST_CELLS)
    flagged = _flag_repeated(digests, "text_sha256", _repeated_cells(digests, "text_sha256", cells), cells)
    flagged = staged(flagged, "flagged")
    maybe = flagged.where("maybe_repeated").drop("maybe_repeated")
    order = F.struct(F.col("id").isNull(), F.col("id"), F.col("row"))
    groups = maybe.groupBy("text_sha256").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
    groups = staged(
        groups.select("text_sha256", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"), "group_size"),
        "copies",
    )
    compared = join_groups(maybe, groups, "text_sha256", "group_size", total).select(
        "id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )
    alone = flagged.where("not maybe_repeated").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return alone.unionByName(compared).withColumnRenamed("id", id_column)


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row of each group of equal texts, all columns unchanged.

    The row with the smallest id stays, as in :func:`find_copies`.  Rows that the
    filter calls unique are not shuffled; of the others, each task first keeps one
    row per text, so a text with very many copies is never gathered.
    """
    digests = staged(docs.select(text_digest(text).alias("digest")), "digests")
    cells = power_of_two(digests.count() * CELLS_PER_ROW, 1 << 15, MOST_CELLS)
    repeated = _repeated_cells(digests, "digest", cells)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), text_digest(text).alias("digest"))
    flagged = _flag_repeated(whole, "digest", repeated, cells)
    key = F.col("doc").getField(id_column)
    first = (
        flagged.where("maybe_repeated")
        .groupBy("digest")
        .agg(F.min_by("doc", F.struct(key.isNull(), key)).alias("doc"))
        .select("doc.*")
    )
    return flagged.where("not maybe_repeated").select("doc.*").unionByName(first)


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies among all ``documents``: which row of each group of equal texts stays, and the group's size."""
    return find_copies(read_table(spark, sf_dir, "documents"))
