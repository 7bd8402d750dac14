"""Whitened embeddings: uncorrelated components of variance one, largest variance first.

Centred rows are laid out as a distributed block matrix.  Its transpose times
itself is the scatter of the dimensions, small enough to decompose on the
driver; the block matrix times the whitening matrix gives all components.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.relational import global_index
from ..sources.store import write_table

ROWS_PER_BLOCK = 1024
#: Blocks of rows whose scatter one task adds up.
BLOCKS_PER_SUM = 8
#: Components with less than this share of the variance have none but rounding errors.
NO_VARIANCE = 1e-13


def whole_steps(vectors: DataFrame, id_col: str, vector_col: str, steps: int) -> DataFrame:
    """``(id, x)`` with entries in whole ``1 / steps``, without null vectors and those with null or non-finite entries."""
    v = F.col("v")
    finite = F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
                   .where(v.isNotNull()).where(finite)
                   .select("id", F.transform(v, lambda e: F.floor(e * steps).cast("bigint")).alias("x")))


def scatter(rows: BlockMatrix) -> np.ndarray:
    """``rows`` transposed times ``rows``, each task adding up some blocks of rows."""
    parts = max(1, -(-rows.numRows() // (ROWS_PER_BLOCK * BLOCKS_PER_SUM)))
    # The method of the Python class has no such split, and one task would get all rows.
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4,
           steps: int = 256) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` for each vector and component.

    Entries are first rounded down to whole ``1 / steps``.  The ``n`` distinct
    vectors are what means and covariances (with divisor ``n``) are of.
    Components are numbered from 1 by falling variance; ``explained`` is the
    share of the variance that one has, ``whitened`` the vector's value.
    ``deviation`` is the exact sum over the dimensions of ``(n * x - S) ** 2``
    for the rounded vector ``x`` and the sums ``S``, or null where that
    exceeds 64 bits.  ``identity_error`` tells how far the covariance of the
    whitened values is from the identity matrix, at most.

    Rows without a vector, or with a null or non-finite entry in it, are left
    out, and so are vectors that aren't as long as most.  Repeated rows each
    get theirs.  Without any variance in a component, its values and share are null.
    Other columns, whatever their names, are not read.
    """
    rows = write_table(whole_steps(vectors, id_col, vector_col, steps), "whitening-rows")
    size = F.size("x")
    lengths = rows.groupBy(size.alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    width = lengths["size"] if lengths else 0
    rows = rows.where(size == width)
    n = rows.select("x").distinct().count() if width else 0
    kind = vectors.schema[id_col].dataType.simpleString()
    if not n:
        return vectors.sparkSession.createDataFrame([], f"{id_col} {kind}, component int, n bigint, deviation bigint, "
                                                        "whitened double, explained double, identity_error double")
    fitted = write_table(global_index(rows.select("x").distinct(), ["x"], "i").select("i", "x"), "whitening-distinct")
    exact = "decimal(38,0)"
    sums = [int(s) for s in fitted.agg(*[F.sum(F.col("x")[d].cast(exact)) for d in range(width)]).first()]
    centred = F.zip_with("x", F.array(*[F.lit(s / n) for s in sums]), lambda x, mean: x - mean)
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(fitted.select("i", array_to_vector(centred).alias("row")), "row"), n, width)
    blocks = matrix.toBlockMatrix(ROWS_PER_BLOCK, width)

    variances, directions = np.linalg.eigh(scatter(blocks) / n)
    variances, directions, total = variances[::-1][:components], directions[:, ::-1][:, :components], variances.sum()
    held = int((variances > NO_VARIANCE * total).sum())
    values, error = fitted.select("i", F.array().cast("array<double>").alias("y")), None
    if held:
        whitening = directions[:, :held] / np.sqrt(variances[:held])
        right = BlockMatrix(vectors.sparkSession.sparkContext.parallelize(
            [((0, 0), DenseMatrix(width, held, whitening.ravel("F")))], 1), width, held)
        values = write_table(blocks.multiply(right).toIndexedRowMatrix().rows
                                   .map(lambda row: (row.index, row.vector.toArray().tolist())).toDF("i long, y array<double>"), "whitening-values")
        y = F.col("y")
        moments = np.array(values.agg(*[F.avg(y[a]) for a in range(held)],
                                      *[F.avg(y[a] * y[b]) for a in range(held) for b in range(held)]).first())
        covariance = moments[held:].reshape(held, held) - np.outer(moments[:held], moments[:held])
        error = float(np.abs(covariance - np.eye(held)).max())

    gaps = F.zip_with(F.col("x"), F.array(*[F.lit(Decimal(s)).cast(exact) for s in sums]), lambda x, s: x.cast(exact) * F.lit(n) - s)
    rough = F.aggregate(gaps, F.lit(0.0), lambda total, g: total + F.pow(g.cast("double"), F.lit(2)))
    deviation = F.when(rough < 2.0 ** 63, F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, g: total + g.cast("bigint") * g.cast("bigint")))
    shares = [F.struct(F.lit(k + 1).alias("component"), F.lit(float(variances[k] / total) if total > 0 else None).cast("double").alias("explained"))
              for k in range(len(variances))]
    whitened = fitted.join(values, "i").select("x", "y", deviation.alias("deviation"))
    return (rows.join(whitened, "x").select("id", "y", "deviation", F.inline(F.array(*shares)))
                .select(F.col("id").alias(id_col), "component", F.lit(n).cast("bigint").alias("n"), "deviation",
                        F.get("y", F.col("component") - 1).alias("whitened"), "explained", F.lit(error).cast("double").alias("identity_error")))
