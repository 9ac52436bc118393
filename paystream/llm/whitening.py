"""Whitening of embeddings with distributed block matrices.

Every distinct vector counts once.  The tasks that hold the vectors centre them and gather
them into blocks, which a distributed matrix indexes.  Its transpose times itself is the
scatter matrix, which is as wide as the vectors are long and fits on the driver.  Its
eigenvectors, divided by the standard deviations along them, form the whitening matrix, and
one more block multiplication projects all rows.

Vectors are first rounded down to a fixed number of steps per unit.  Their sums are then
exact integers, and equal vectors are found whatever order they are read in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paystream.llm.common import read_table, staged
from paystream.session import new_run_dir

#: Steps per unit to which vectors are rounded down.
STEPS = 256
COMPONENTS = 4
#: Entries of a block at most (32 MB), and its rows at most.
BLOCK_ENTRIES, BLOCK_ROWS = 1 << 22, 4096
#: Blocks multiplied in one task.
BLOCKS_TOGETHER = 8
#: A direction with less than this share of the whole variance has none but rounding errors.
NO_VARIANCE = 1e-12


@dataclass
class Moments:
    """What is known of the distinct vectors before they are multiplied."""

    n: int
    sums: list[int]
    largest: int

    @property
    def means(self) -> list[float]:
        return [s / self.n for s in self.sums]


def _usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _moments(points: DataFrame) -> Moments:
    """Number, exact sums and largest absolute entry of the vectors in column ``x``."""
    entries = points.select(F.posexplode("x").alias("place", "c"))
    found = entries.groupBy("place").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("c").cast("decimal(20,0)")).alias("sum"), F.max(F.abs("c")).alias("largest")
    )
    rows = found.orderBy("place").collect()
    return Moments(rows[0].n, [int(r["sum"]) for r in rows], max(r.largest for r in rows))


def _deviation(x: str, moments: Moments) -> Column:
    """The sum over dimensions of (n * x - sum)^2, exact; null if no long can hold it."""
    most = moments.n * moments.largest + max(map(abs, moments.sums))
    if len(moments.sums) * most**2 < 1 << 63:
        gaps = F.zip_with(x, F.lit(moments.sums), lambda c, s: moments.n * c - s)
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap * gap)
    exact = "decimal(38,0)"
    sums = F.array(*[F.lit(str(s)).cast(exact) for s in moments.sums])
    scaled = lambda c: F.try_multiply(c.cast("decimal(19,0)"), F.lit(moments.n).cast("decimal(19,0)")).cast(exact)
    gaps = F.zip_with(x, sums, lambda c, s: F.try_subtract(scaled(c), s).cast(exact))
    squares = F.aggregate(gaps, F.lit(0).cast(exact), lambda total, gap: F.try_add(total, F.try_multiply(gap, gap).cast(exact)).cast(exact))
    return squares.try_cast("long")


#: A row-major matrix as a table stores it.
_MATRIX = pa.struct(
    [("type", pa.int8()), ("numRows", pa.int32()), ("numCols", pa.int32()), ("colPtrs", pa.list_(pa.int32())),
     ("rowIndices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64())), ("isTransposed", pa.bool_())]
)


@dataclass
class Blocks:
    """Centred vectors as a distributed matrix, with the table that says whose rows a block holds."""

    owners: DataFrame
    matrix: BlockMatrix
    count: int


def _blocks_of(rows: DataFrame, moments: Moments) -> Blocks:
    """Gather the vectors of each task into blocks and number the blocks from 0."""
    spark, wide = rows.sparkSession, len(moments.sums)
    most = max(1, min(BLOCK_ROWS, BLOCK_ENTRIES // wide))
    means = np.array(moments.means)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                part = batch.slice(at, most)
                centred = part.column("x").flatten().to_numpy().reshape(-1, wide) - means
                matrix = {"type": 1, "numRows": len(centred), "numCols": wide, "values": centred.ravel(), "isTransposed": True}
                owners = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(c)) for c in ("key", "deviation")]
                yield pa.RecordBatch.from_arrays([*owners, pa.array([matrix], _MATRIX)], names=["key", "deviation", "block"])

    kind = rows.schema["key"].dataType.simpleString()
    named = rows.select("key", _deviation("x", moments).alias("deviation"), "x")
    gathered = named.mapInArrow(gather, f"key array<{kind}>, deviation array<long>, block {MatrixUDT.sqlType().simpleString()}")
    path = new_run_dir(spark, "blocks")
    gathered.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    owners = spark.read.schema(f"row long, key array<{kind}>, deviation array<long>").parquet(path)
    # monotonically_increasing_id holds the partition above bit 33 and counts below it.
    part, at, starts = F.shiftright("row", 33), 0, []
    for r in owners.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((r.part, at - (r.part << 33)))
        at += r["count"]
    starts = F.broadcast(spark.createDataFrame(starts, "part long, start long"))
    place = (F.col("row") + F.col("start")).alias("place")
    typed = spark.read.schema(StructType([StructField("row", LongType()), StructField("block", MatrixUDT())])).parquet(path)
    typed = typed.join(starts, part == F.col("part")).select(F.struct(place, F.lit(0).cast("long").alias("column")), "block")
    matrix = BlockMatrix(callMLlibFunc("createBlockMatrix", typed, most, wide, at * most, wide), most, wide)
    return Blocks(owners.join(starts, part == F.col("part")).select(place, "key", "deviation"), matrix, at)


def _square(matrix: BlockMatrix, blocks: int) -> np.ndarray:
    """The transpose of a tall matrix times the matrix.

    The product is a single block, and Spark sends all factors of a block to one task unless the
    multiplication is split along the rows, which only the Java method takes as an argument.
    """
    left = matrix.transpose()._java_matrix_wrapper
    product = left.call("multiply", matrix._java_matrix_wrapper._java_model, blocks // BLOCKS_TOGETHER + 1)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _coordinates(blocks: Blocks, projected: BlockMatrix) -> DataFrame:
    """(key, deviation, ``values``) of every vector, from the blocks of the projected matrix."""
    spark = blocks.owners.sparkSession
    path = new_run_dir(spark, "projected")
    found = callMLlibFunc("getMatrixBlocks", projected._java_matrix_wrapper._java_model)
    found.toDF("place", "block").select("place.*", "block").toDF("place", "column", "block").write.parquet(path)
    plain = spark.read.schema(f"place long, block {MatrixUDT.sqlType().simpleString()}").parquet(path)
    rows = blocks.owners.join(plain, "place").select("block", F.posexplode(F.arrays_zip("key", "deviation")).alias("at", "owner"))
    size, width = F.col("block.numRows"), F.col("block.numCols")
    entry = lambda column: F.get("block.values", F.when(F.col("block.isTransposed"), F.col("at") * width + column).otherwise(column * size + F.col("at")))
    return rows.select("owner.*", F.transform(F.sequence(F.lit(0), width - 1), entry).alias("values"))


def whiten_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS, steps: int = STEPS
) -> DataFrame:
    """Coordinates of every vector along the directions of largest variance, scaled to variance 1.

    Mean and covariance are those of the distinct vectors, rounded down to ``steps`` per unit.
    Returns one row per vector and component (from 1, by falling variance, at most as many
    as there are dimensions): the key, ``component``, ``n`` (distinct vectors), ``deviation``
    (squared distance from the mean times n squared, exact; null if no long can hold it),
    ``whitened``, ``explained`` (the component's share of the whole variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from the identity).

    Null and empty vectors, those with null or non-finite entries and those of an unusual
    length take no part.  Rows that repeat a key are each answered.  A component without
    variance has the share 0 and null coordinates; if all vectors are equal, the shares are null.
    Other columns are not read, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    scaled = F.transform("vector", lambda c: F.floor(c.cast("double") * steps).cast("long"))
    points = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(_usable(F.col("vector")))
    points = points.select("key", scaled.alias("x"), F.size("vector").alias("size"), F.monotonically_increasing_id().alias("id"))
    points = staged(points, "whitening")
    sizes = points.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return spark.createDataFrame([], schema)
    points, total = points.where(F.col("size") == sizes["size"]).drop("size"), sizes["count"]

    # The first row of equal vectors stands for them in the fit; the others are only projected.
    first = staged(points.groupBy("x").agg(F.min(F.struct("id", "key")).alias("first")).select("x", "first.*"), "whitening")
    moments = _moments(first)
    fit = _blocks_of(first, moments)
    variances, directions = np.linalg.eigh(_square(fit.matrix, fit.count) / moments.n)
    whole = float(variances.clip(0).sum())
    order = np.argsort(-variances)[:components]
    variances, directions = variances[order].clip(0), directions[:, order]
    varied = variances > NO_VARIANCE * whole
    scaled = np.where(varied, directions / np.sqrt(np.where(varied, variances, 1.0)), 0.0)
    local = spark.sparkContext.parallelize([((0, 0), DenseMatrix(*scaled.shape, scaled.ravel(order="F")))], 1)
    whitening = BlockMatrix(local, *scaled.shape)
    projected = fit.matrix.multiply(whitening)
    error = float(np.abs(_square(projected, fit.count) / moments.n - np.diag(varied.astype(float))).max())

    found = _coordinates(fit, projected)
    if moments.n < total:
        copies = _blocks_of(points.join(first.select("id"), "id", "left_anti"), moments)
        found = found.unionByName(_coordinates(copies, copies.matrix.multiply(whitening)))
    shares = [float(v / whole) if whole else None for v in variances]
    along = [
        F.struct(
            F.lit(n + 1).alias("component"),
            F.lit(share).cast("double").alias("explained"),
            (F.get("values", F.lit(n)) if v else F.lit(None).cast("double")).alias("whitened"),
        )
        for n, (share, v) in enumerate(zip(shares, varied, strict=True))
    ]
    return found.select(F.col("key").alias(key), "deviation", F.inline(F.array(*along))).select(
        key, "component", F.lit(moments.n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error")
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``embeddings`` along their four directions of largest variance."""
    return whiten_vectors(read_table(spark, sf_dir, "embeddings"))
