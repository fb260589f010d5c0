"""Vectors as whole numbers, whose inner products are exact and so order the same on every machine.

Blocks of them travel as one row: bytes that numpy reads without a copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Largest sum of squares of a vector: up to here doubles hold every inner product exactly.
LONGEST = 2.0 ** 52


def whole_numbers(vectors: DataFrame, scale: float, id_column: str, vector_column: str, *keep: str) -> DataFrame:
    """``id, vector`` and the columns in ``keep``: each component x as floor(scale * x).

    Rows take part that have an id, a value in every column of ``keep``, and a
    vector without null or non-finite components. Rows with the same id count
    as one, the first in the order of their values. Vectors too long for exact
    inner products fail the job.
    """
    v = F.col("vector")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), *keep, F.col(vector_column).cast("array<double>").alias("vector"))
    for column in ("id", "vector", *keep):
        rows = rows.where(F.col(column).isNotNull())
    rows = rows.where(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    length = F.aggregate(v, F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * scale).cast("double"), 2))
    whole = F.when(length <= LONGEST, F.transform(v, lambda x: F.floor(x * scale))).otherwise(
        F.raise_error(F.concat(F.lit("too long for exact scores: vector "), F.col("id").cast("string"))))
    rows = rows.withColumn("vector", whole)
    return rows.groupBy("id").agg(F.min(F.struct(*keep, "vector")).alias("row")).select("id", "row.*")


def first_copies(rows: DataFrame, most: int, *also: str) -> DataFrame:
    """Of rows equal in their vector, and in the columns ``also``, the ``most`` with the smallest ids."""
    nth = F.row_number().over(Window.partitionBy(*also, "vector").orderBy("id"))
    return rows.withColumn("nth", nth).where(F.col("nth") <= most).drop("nth")


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """An Arrow column of vectors as doubles; shorter vectors are followed by zeros."""
    flat, lengths = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    if len(flat) == len(column) * size:
        return flat.reshape(len(column), size).astype(np.float64)
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = flat
    return out


def read(data: bytes, kind: type, width: int | None = None) -> np.ndarray:
    """An array written by ``tobytes``, in rows of ``width`` where that is given."""
    flat = np.frombuffer(data, kind)
    return flat if width is None else flat.reshape(-1, width)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest scores, best first, ties to the smaller id; never one of minus infinity."""
    last = scores.shape[1] - min(k, scores.shape[1])
    floor = np.partition(scores, last, axis=1)[:, last]
    row, column = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]
