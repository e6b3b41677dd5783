"""Whitening of vectors with MLlib block matrices.

Centred vectors are the rows of a matrix that is cut into distributed blocks.
The matrix times its own transpose gives the scatter, which is as wide as the
vectors are long and therefore small; its eigenvectors are found locally. One
more distributed product projects every vector on them.
"""

from __future__ import annotations

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caisse.operators.components import stored

COMPONENTS = 16
STEPS = 64                 # a vector entry is counted in steps of 1/64
SHIFT = 1_000_000
GREATEST = 2.0**24         # entries beyond this count as this, so that sums stay exact
BLOCK_ROWS = 1024
BLOCKS_A_TASK = 16
NO_VARIANCE = 1e-12        # of the greatest variance
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def quantised(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) of the usable vectors: entries as whole steps, shifted to be positive."""
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(finite)
    lengths = usable.groupBy(F.size("embedding").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    step = F.transform(entries, lambda c: F.floor(F.greatest(F.least(c, F.lit(GREATEST)), F.lit(-GREATEST)) * STEPS) + SHIFT)
    return usable.where(F.size("embedding") == (common["length"] if common else 0)).select(F.col("vec_id").cast("long"), step.alias("x"))


def numbered(spark: SparkSession, frame: DataFrame, label: str) -> DataFrame:
    """The rows, written down, with an index from 0 on without gaps.

    Each writing task counts its own rows; the rows of the tasks before it are
    added from a table of one row per task.
    """
    rows = stored(spark, frame.withColumn("place", F.monotonically_increasing_id()), label)
    task = F.shiftright("place", 33).alias("task")
    counts = rows.groupBy(task).agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("task", F.coalesce(before, F.lit(0)).alias("offset"))
    return (rows.withColumn("task", task).join(F.broadcast(offsets), "task")
            .withColumn("index", F.col("offset") + F.col("place") - F.shiftleft("task", 33)).drop("task", "offset", "place"))


def centred_blocks(rows: DataFrame, means: list[float], count: int) -> BlockMatrix:
    """The rows (index, x) less their means, as a matrix of blocks. They are kept
    until released, since every product reads them several times."""
    centred = F.zip_with("x", F.lit(means), lambda x, mean: x - mean)
    frame = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(frame, count, len(means)).toBlockMatrix(BLOCK_ROWS, len(means)).persist(StorageLevel.MEMORY_AND_DISK)


def _java(matrix: BlockMatrix | IndexedRowMatrix) -> JavaObject:
    """The JVM's matrix, for what the Python classes lack."""
    return matrix._java_matrix_wrapper._java_model


def scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transposed matrix times itself. The long dimension is split over many
    tasks whose products are added up."""
    splits = -(-blocks.numRowBlocks // BLOCKS_A_TASK)
    product = _java(blocks.transpose()).multiply(_java(blocks), splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def whitening_matrix(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """(scaled eigenvectors as columns, eigenvalues), both by falling eigenvalue."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components].clip(0), vectors[:, ::-1][:, :components]
    varies = values > max(values[0], 0) * NO_VARIANCE
    return np.where(varies, vectors / np.sqrt(np.where(varies, values, 1)), 0), values


def _exact_deviation(count: int, sums: list[int]) -> Column:
    from_mean = F.zip_with("x", F.lit(sums), lambda x, total: x * F.lit(count).cast("long") - total)
    squares = F.transform(from_mean, lambda d: F.try_multiply(d, d))
    return F.aggregate(squares, F.lit(0).cast("long"), F.try_add)


def whiten(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector projected on the directions of greatest variance, each scaled to variance 1.

    Input: vec_id and embedding; other columns are ignored. Vectors that are
    null or empty, hold null or non-finite entries, or differ in length from
    most others take no part. Means and variances count equal vectors once;
    repeated rows each get their own result. Directions without variance give
    0 and are left out of identity_error. deviation is null where it exceeds a
    long. No usable vector gives an empty result.

    Output, one row per vector and component: vec_id, component, n (different
    vectors), deviation (sum of squared n-fold distances from the means, in
    steps), whitened, explained (share of all variance) and identity_error (how
    far the covariance of the results is from the identity).
    """
    rows = numbered(spark, quantised(vectors), "vectors")
    fitted = numbered(spark, rows.select("x").distinct(), "different-vectors")
    total, count = rows.count(), fitted.count()
    if not count:
        return spark.createDataFrame([], RESULT)
    entries = fitted.select(F.posexplode("x").alias("dimension", "x"))
    sums = [int(r["total"]) for r in entries.groupBy("dimension").agg(F.sum("x").alias("total")).orderBy("dimension").collect()]
    means = [s / count for s in sums]

    blocks = centred_blocks(fitted, means, count)
    covariance = scatter(blocks) / count
    scaled, variances = whitening_matrix(covariance, components)
    width = scaled.shape[1]
    projector = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(*scaled.shape, scaled.ravel("F")))], 1), len(sums), width)
    varies = scaled.any(axis=0)
    found = scatter(blocks.multiply(projector)) / count
    error = float(np.abs(found - np.eye(width))[np.ix_(varies, varies)].max(initial=0))
    trace = float(np.trace(covariance))
    explained = [float(v) / trace if trace else 0.0 for v in variances]

    everything = centred_blocks(rows, means, total)
    projected = callMLlibFunc("getIndexedRows", _java(everything.multiply(projector).toIndexedRowMatrix()))
    projected = stored(spark, projected.select("index", vector_to_array("vector").alias("whitened")), "whitened")
    for matrix in (blocks, everything):
        _java(matrix).blocks().unpersist(False)
    whitened = projected.select("index", F.posexplode("whitened").alias("place", "whitened"))
    known = rows.select("index", "vec_id", _exact_deviation(count, sums).alias("deviation"))
    return known.join(whitened, "index").select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(explained), F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings, whitened."""
    return whiten(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
