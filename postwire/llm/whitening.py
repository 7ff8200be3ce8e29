"""Whitening of embeddings with distributed block matrices.

Vectors are rounded to a grid of whole numbers, so that equal ones can be told
and sums are exact. Statistics are taken over each distinct vector once. Its
centred rows are indexed into a block matrix; multiplying it by its transpose
gives the scatter matrix, whose size depends on the dimensions alone, so its
eigenvectors are found locally. One more multiplication projects all rows.

Defined cases: vectors that are null, empty or hold null or non-finite entries
are left out, and so are those of another length than most; directions without
variance give no component, so fewer distinct vectors than dimensions give fewer
components; an empty table gives an empty result.
"""

from __future__ import annotations

import sys
from operator import add

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwire.llm.tables import numbered, staged

# Executors get this module's functions by value, so they don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows of a block, and blocks whose products one task adds up.
ROWS, SLAB = 1024, 16

SCHEMA = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"


def on_grid(vectors: DataFrame, steps: int = 64, origin: int = 1_000_000) -> DataFrame:
    """``vec_id`` and the vector as whole numbers ``x``, for the vectors that are whole and finite."""
    entries = F.transform("embedding", lambda c: c.cast("double"))
    bad = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    good = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(~bad).select(
        "vec_id", F.transform(entries, lambda c: F.floor(steps * c) + origin).alias("x"))
    return good


def blocks_of(rows: DataFrame, means: np.ndarray, name: str) -> RDD:
    """The centred vectors of ``rows`` (``place, x``) as numbered blocks, each as wide as the vectors."""
    centred = F.zip_with("x", F.lit(means.tolist()), lambda x, mean: x - mean)
    placed = rows.select(F.floor(F.col("place") / ROWS).alias("block"), F.struct("place", centred.alias("vector")).alias("row"))
    columns = len(means)
    gathered = staged(placed.groupBy("block").agg(F.sort_array(F.collect_list("row")).alias("rows")).select(
        "block", F.flatten("rows.vector").alias("entries")), name)
    return gathered.rdd.map(lambda b: ((b[0], 0), DenseMatrix(len(b[1]) // columns, columns, b[1], True)))


def scatter(blocks: RDD, rows: int, columns: int) -> np.ndarray:
    """The transpose of a matrix, given by its blocks, times the matrix.

    The transposed blocks stand in one row for every ``SLAB`` of them, so the
    product has a part per slab, each made by a task of its own.
    """
    def turned(block):
        (number, _), m = block
        return (number // SLAB, number), DenseMatrix(m.numCols, m.numRows, m.toArray().ravel())

    slabs = BlockMatrix(blocks.map(turned), columns, ROWS, columns * -(-rows // (ROWS * SLAB)), rows)
    product = slabs.multiply(BlockMatrix(blocks, ROWS, columns, rows, columns))
    return product.blocks.map(lambda b: b[1].toArray()).treeReduce(add)


def whitened(vectors: DataFrame, components: int = 16) -> DataFrame:
    """``vec_id`` and its whitened coordinates, by falling variance, with how the fit went.

    ``n`` is the number of distinct vectors; ``deviation`` a row's squared
    distance from their mean, times ``n`` squared (null beyond 64 bits);
    ``explained`` each component's share of the variance; ``identity_error``
    how far the whitened covariance is from the identity at most.
    """
    spark = vectors.sparkSession
    grid = staged(on_grid(vectors), "grid-vectors")
    usual = grid.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return spark.createDataFrame([], SCHEMA)
    rows = numbered(grid.where(F.size("x") == usual["length"]), "vectors")
    fit = numbered(rows.select("x").distinct(), "distinct-vectors")
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    n, totals = sums[0]["n"], [r["sum"] for r in sums]
    means = np.array([t / n for t in totals])

    centred, columns = blocks_of(fit, means, "distinct-blocks"), len(means)
    values, directions = np.linalg.eigh(scatter(centred, n, columns) / n)
    kept = [i for i in np.argsort(-values)[:components] if values[i] > 1e-12 * values.sum()]
    if not kept:
        return spark.createDataFrame([], SCHEMA)
    turn = (directions[:, kept] / np.sqrt(values[kept])).ravel(order="F")
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), DenseMatrix(columns, len(kept), turn))], 1), columns, len(kept), columns, len(kept))

    def projected(blocks: RDD, rows: int) -> RDD:
        return BlockMatrix(blocks, ROWS, columns, rows, columns).multiply(whitening).blocks

    error = np.abs(scatter(projected(centred, n), n, len(kept)) / n - np.eye(len(kept))).max()
    numbered_rows = projected(blocks_of(rows, means, "blocks"), rows.count()).flatMap(
        lambda b: [(b[0][0] * ROWS + i, row) for i, row in enumerate(b[1].toArray().tolist())])
    coordinates = spark.createDataFrame(numbered_rows, "place long, whitened array<double>", verifySchema=False)
    exact = "decimal(38,0)"
    apart = F.zip_with("x", F.lit(totals), lambda x, total: (n * x - total).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast(exact), lambda a, d: (a + d * d).cast(exact)).try_cast("long")
    return rows.select("place", "vec_id", deviation.alias("deviation")).join(coordinates, "place").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit((values[kept] / values.sum()).tolist()).alias("explained"), F.lit(float(error)).alias("identity_error"))
