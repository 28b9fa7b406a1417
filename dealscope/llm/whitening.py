"""Whitening of vectors with distributed block matrices.

Centred rows become a ``BlockMatrix`` that is one block wide.  Its transpose
times itself gives the scatter of the dimensions, a matrix small enough for a
local eigendecomposition.  A second multiplication projects every row on the
leading eigenvectors, each scaled so that the results have unit covariance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.sources.workspace import persist_and_read

BLOCK_ROWS = 1_024


@dataclass(frozen=True)
class Whitening:
    """What whitening learnt: ``n`` rows, the sum of each dimension, and for each component its variance and share of the total."""

    n: int
    sums: list
    variances: np.ndarray
    explained: np.ndarray


def _totals(rows: DataFrame, column: str) -> tuple[int, list]:
    """Number of rows and the sum of each position of an array column, in the column's own type."""
    sums = rows.select(F.posexplode(column).alias("at", "value")).groupBy("at").agg(F.count("*").alias("n"), F.sum("value").alias("sum")).orderBy("at").collect()
    return (sums[0]["n"], [row["sum"] for row in sums]) if sums else (0, [])


def _centred_blocks(rows: DataFrame, column: str, n: int, sums: list) -> BlockMatrix:
    """Rows less their mean, at the positions that ``index`` gives them; positions without a row hold zeros.

    The blocks are stored, because every product reads them several times.
    """
    mean = F.lit([float(s / n) for s in sums])
    centred = F.zip_with(F.col(column).cast("array<double>"), mean, lambda x, m: x - m)
    table = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    height = rows.agg(F.max("index")).first()[0] + 1
    return IndexedRowMatrix(table, height, len(sums)).toBlockMatrix(BLOCK_ROWS, len(sums)).persist(StorageLevel.MEMORY_AND_DISK)


def _covariance(blocks: BlockMatrix, n: int) -> np.ndarray:
    """Covariance of the columns of centred rows.

    Every block meets its own transpose, so the products are dealt over as many
    tasks as the blocks are and only their sums meet.  The Python class cannot
    pass that number on, the method it wraps can.
    """
    java = blocks._java_matrix_wrapper._java_model
    splits = max(1, java.blocks().getNumPartitions())
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", java, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray() / n


def _project(spark: SparkSession, blocks: BlockMatrix, matrix: np.ndarray) -> DataFrame:
    """All rows times a small matrix: columns ``index`` and ``whitened``."""
    height, width = matrix.shape
    small = spark.sparkContext.parallelize([((0, 0), Matrices.dense(height, width, matrix.ravel("F")))], 1)
    # row numbers are put together here because the class keeps them in 32 bits
    packed = blocks.multiply(BlockMatrix(small, height, width)).blocks.map(lambda block: (block[0][0], block[1].toArray().tolist()))
    table = spark.createDataFrame(packed, "block long, rows array<array<double>>")
    table = table.select("block", F.posexplode("rows").alias("at", "whitened"))
    return table.select((F.col("block") * BLOCK_ROWS + F.col("at")).alias("index"), "whitened")


def _numbered(rows: DataFrame) -> DataFrame:
    """Store rows and add ``index``; each partition starts on a block of its own, so that this needs no shuffle."""
    rows = persist_and_read(rows.withColumn("index", F.monotonically_increasing_id()), "whitening-rows")
    place = F.col("index").bitwiseAND((1 << 33) - 1)
    room = ((rows.agg(F.max(place)).first()[0] or 0) // BLOCK_ROWS + 1) * BLOCK_ROWS
    return rows.withColumn("index", F.shiftright("index", 33) * room + place)


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 8) -> tuple[DataFrame, Whitening]:
    """Each row's leading principal components, scaled to unit covariance over all rows.

    Returns the id and the vector with ``whitened``, an array of doubles.
    Components are numbered by falling variance; those whose variance is zero
    but for rounding have no scale and are left out, so few or equal rows give
    short or empty arrays.

    Rows whose vector is null or empty, or holds null or non-finite numbers,
    are dropped.  So are those of another length than most rows have (of two
    equally common lengths the greater counts).  Repeated rows each count.
    """
    wrong = F.exists("vector", lambda v: v.isNull() | F.isnan(v.cast("double")) | (F.abs(v.cast("double")) == float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where((F.size("vector") > 0) & ~wrong)
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = _numbered(rows.where(F.size("vector") == (width["width"] if width else 0)))
    n, sums = _totals(rows, "vector")
    kept, variances, whitened = 0, np.zeros(0), F.array().cast("array<double>")
    if n:
        blocks = _centred_blocks(rows, "vector", n, sums)
        variances, axes = (x[..., ::-1] for x in np.linalg.eigh(_covariance(blocks, n)))
        kept = int((variances[:components] > variances[0] * len(sums) * np.finfo(float).eps).sum())
    if kept:
        rows = rows.join(_project(vectors.sparkSession, blocks, axes[:, :kept] / np.sqrt(variances[:kept])), "index")
        whitened = F.col("whitened")
    found = Whitening(n, sums, variances[:kept], variances[:kept] / variances.sum() if kept else variances[:0])
    return rows.select(F.col("id").alias(id_column), F.col("vector").alias(vector_column), whitened.alias("whitened")), found


def identity_error(rows: DataFrame, column: str = "whitened") -> float:
    """Largest absolute difference between the covariance of whitened rows and the identity matrix; 0 if there are none."""
    rows = _numbered(rows.select(column))
    n, sums = _totals(rows, column)
    return float(np.abs(_covariance(_centred_blocks(rows, column, n, sums), n) - np.eye(len(sums))).max()) if n else 0.0
