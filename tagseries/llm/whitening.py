"""Embedding whitening: vectors along their principal components, each with unit variance.

Centred vectors become the rows of a distributed BlockMatrix. Its transpose
times itself is the scatter matrix, which is as small as the vectors are long
and is decomposed on the driver. The matrix times the whitening matrix then
projects every row.

Null vectors and vectors that hold null or non-finite entries are left out.
Vectors of different lengths have no covariance, so each length is whitened by
itself. Repeated rows count as often as they occur. Along a component in which
the vectors don't differ, and where there is only one vector, ``whitened`` is
null. An empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagseries.session import ensure_checkpoint_dir

#: Vectors in a block: half a megabyte at 64 dimensions.
BLOCK_ROWS = 1024
#: Blocks that a task of the scatter matrix multiplies, so that the number of tasks grows with the table.
TASK_BLOCKS = 32
_ROW_BITS = 33  # monotonically_increasing_id: partition number above, place in the partition below
#: Share of the largest variance below which a component counts as constant: what rounding leaves.
_LEAST_VARIANCE = 1e-13


def finite(vector: str) -> Column:
    """Whether a vector is there and all of its entries are numbers."""
    return F.coalesce(~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows``, saved, with gapless numbers from 0 in column ``index``."""
    saved = rows.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", _ROW_BITS)
    counts = sorted(saved.groupBy(part.alias("part")).count().collect())  # a row for each partition
    starts = np.cumsum([0] + [r["count"] for r in counts])
    offsets = saved.sparkSession.createDataFrame([(r["part"], int(start)) for r, start in zip(counts, starts)], "_part long, _start long")
    index = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return saved.join(F.broadcast(offsets), part == F.col("_part")).withColumn("index", index).drop("_at", "_part", "_start")


def _multiply(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """The product, with the sum over inner blocks split among tasks. PySpark's own method leaves that sum to one task for each result block."""
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _whiten_one_length(rows: DataFrame, length: int, components: int) -> DataFrame:
    totals = rows.agg(F.count("*").alias("n"), F.array(*(F.sum(F.get("vector", F.lit(k))) for k in range(length))).alias("sums")).first()
    n, sums = totals["n"], totals["sums"]
    rows = _numbered(rows)
    centre = F.array(*(F.lit(float(s) / n) for s in sums))
    centred = MLUtils.convertVectorColumnsFromML(
        rows.select("index", array_to_vector(F.zip_with("vector", centre, lambda x, m: x.cast("double") - m)).alias("vector")), "vector")
    matrix = IndexedRowMatrix(centred, n, length).toBlockMatrix(BLOCK_ROWS, length).persist(StorageLevel.MEMORY_AND_DISK)
    scatter = _multiply(matrix.transpose(), matrix, -(-n // (BLOCK_ROWS * TASK_BLOCKS))).toLocalMatrix().toArray()
    variances, axes = np.linalg.eigh((scatter + scatter.T) / (2 * n))
    variances, axes = np.maximum(variances[::-1], 0.0), axes[:, ::-1]
    count = min(components, length)
    varied = variances[:count] > _LEAST_VARIANCE * variances[0]
    weights = np.where(varied, axes[:, :count] / np.sqrt(np.where(varied, variances[:count], 1.0)), 0.0)
    projection = BlockMatrix(rows.sparkSession.sparkContext.parallelize([((0, 0), Matrices.dense(length, count, weights.ravel("F")))]), length, count)
    projected = callMLlibFunc("getIndexedRows", matrix.multiply(projection).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    values = vector_to_array("values")
    whitened = F.array(*(values[k] if on else F.lit(None).cast("double") for k, on in enumerate(varied)))
    share = F.array(*(F.lit(float(v / variances.sum()) if variances.sum() else None).cast("double") for v in variances[:count]))
    out = (rows.join(projected.toDF("index", "values"), "index")
           .select("key", "vector", F.lit(n).cast("long").alias("n"), F.array(*map(F.lit, sums)).alias("sums"), whitened.alias("whitened"), share.alias("explained"))
           .checkpoint())
    matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)
    return out


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """(key, vector, n, sums, whitened, explained) for every usable row of ``vectors``.

    ``n`` and ``sums`` are the number and the sum of all vectors of the row's length. ``whitened`` holds
    the row along the first ``components`` components, ``explained`` each one's share of the whole variance.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(finite("vector") & (F.size("vector") > 0))
    lengths = [r[0] for r in rows.select(F.size("vector").alias("length")).distinct().orderBy("length").collect()]
    kind = rows.schema["vector"].dataType.elementType.simpleString()
    sum_kind = "bigint" if kind in ("tinyint", "smallint", "int", "bigint") else "double"
    empty = vectors.sparkSession.createDataFrame(
        [], f"key {rows.schema['key'].dataType.simpleString()}, vector array<{kind}>, n long, sums array<{sum_kind}>, whitened array<double>, explained array<double>")
    parts = [_whiten_one_length(rows.where(F.size("vector") == length), length, components) for length in lengths]
    return reduce(DataFrame.union, parts, empty).withColumnRenamed("key", key)


def identity_error(whitened: DataFrame, components: int) -> Column:
    """The largest difference between the covariance of ``whitened`` and the identity, as a column of one row's aggregate.

    Components that are null everywhere, as they have no variance, don't count.
    """
    pairs = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return F.greatest(*pairs, F.lit(0.0))
