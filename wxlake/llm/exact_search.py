"""Exact nearest vectors by inner product, over a file of approximations.

Every component is filed as the number of its cell, one byte instead of eight.
For each query a scan of these bytes gives an upper and a lower bound of every
score. Exact vectors are then read in the order of the upper bounds: the first
few settle a score that the result reaches at least, and only vectors that may
still beat it are read after them. The result is that of comparing everything.

Vectors and queries meet in blocks, as one row each. Where a block has very
many vectors that may belong to a query's result, it is compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.llm.columns import read_table
from wxlake.llm.integer_vectors import best, first_copies, matrix, read, whole_numbers
from wxlake.workspace import stored

#: Vectors of a block, and queries that meet it at once.
BLOCK, QUERIES = 4096, 512
#: Vectors that the borders of the cells are drawn from at most.
SAMPLE = 10_000
#: Vectors of one block that are named for one query; where more may belong to its result, the block is compared whole.
NAMED = 64
CELLS = 256


@dataclass
class Cells:
    """For each component the cells' borders, and the lowest and highest value in each cell."""

    borders: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lowest: np.ndarray, highest: np.ndarray, cells: int = CELLS) -> Cells:
        """Cells that hold about equal shares of the sample, and reach from the lowest to the highest value of all."""
        borders = np.floor(np.quantile(sample, np.linspace(0, 1, cells + 1)[1:-1], axis=0)).T
        return cls(borders, np.column_stack([lowest, borders]), np.column_stack([borders - 1, highest]))

    def file(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(b, v, "right").astype(np.uint8) for b, v in zip(self.borders, vectors.T)])

    def bounds(self, queries: np.ndarray, filed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Upper and lower bounds of the scores of every query with every filed vector."""
        at = np.arange(len(self.borders))
        low, high = self.low[at, filed], self.high[at, filed]
        middle, reach = queries @ ((low + high) / 2).T, np.abs(queries) @ ((high - low) / 2).T
        # More than rounding can amount to.
        reach += np.abs(queries).sum(axis=1, keepdims=True) * max(np.abs(self.low).max(), np.abs(self.high).max()) * 2.0 ** -48
        return middle + reach, middle - reach


def fit_cells(points: DataFrame, total: int, size: int) -> Cells:
    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = matrix(batch.column("vector"), size)
                yield pa.RecordBatch.from_arrays([pa.array(range(size)), pa.array(part.min(axis=0)), pa.array(part.max(axis=0))],
                                                 ["at", "low", "high"])

    rows = points.select("vector").mapInArrow(extremes, "at long, low double, high double") \
        .groupBy("at").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("at").collect()
    share = min(1.0, 1.2 * SAMPLE / total)
    drawn = points.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= share * 1_000_000).select("vector").limit(SAMPLE)
    sample = matrix(drawn.toArrow().column("vector").combine_chunks(), size)
    lowest, highest = np.array([r.low for r in rows]), np.array([r.high for r in rows])
    return Cells.fit(sample if len(sample) else lowest[None], lowest, highest)


def in_blocks(rows: DataFrame, most: int, size: int, cells: Cells | None = None) -> DataFrame:
    """One row for up to ``most`` vectors: the smallest id, all ids, the vectors, and their cells if given."""
    names = ["block", "ids", "vectors", "cells"][:4 if cells else 3]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                part = batch.slice(at, most)
                ids, vectors = part.column("id").to_numpy(), matrix(part.column("vector"), size)
                columns = [[int(ids.min())], [ids.tobytes()], [vectors.tobytes()]]
                if cells:
                    columns.append([cells.file(vectors).tobytes()])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    kinds = dict(block="long", ids="binary", vectors="binary", cells="binary")
    return rows.select("id", "vector").mapInArrow(pack, ", ".join(f"{n} {kinds[n]}" for n in names))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: ``query_id, rank, vec_id, score``.

    Components count as floor(scale * x), so scores are whole numbers. Ties go
    to the smaller id; a vector is no candidate for a query of the same id.
    Queries with fewer candidates get all of them. Rows without an id, and
    vectors that are null or hold null or non-finite components, take no part;
    rows with the same id count once; a shorter vector counts as followed by
    zeros. Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = whole_numbers(vectors, scale, id_column, vector_column)
    # Of equal vectors only those with the smallest ids can be in a result.
    points = stored(first_copies(rows, k + 1), "search-vectors")
    asked = stored(whole_numbers(queries, scale, id_column, vector_column), "search-queries")
    total, size = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    longest_query = asked.agg(F.max(F.size("vector"))).first()[0]
    if not total or longest_query is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size = max(1, size, longest_query)
    cells = fit_cells(points, total, size)
    blocks = stored(in_blocks(points, BLOCK, size, cells), "search-blocks")
    query_blocks = stored(in_blocks(asked, QUERIES, size), "search-query-blocks").select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, filed = read(row["ids"], np.int64), read(row["cells"], np.uint8, size)
                query_ids, wanted = read(row["query_ids"], np.int64), read(row["queries"], np.float64, size)
                for at in range(0, len(query_ids), 64):
                    own = query_ids[at:at + 64]
                    upper, lower = cells.bounds(wanted[at:at + 64], filed)
                    lower[own[:, None] == ids] = upper[own[:, None] == ids] = -np.inf
                    last = len(ids) - min(k, len(ids))
                    upper[upper < np.partition(lower, last, axis=1)[:, last, None]] = -np.inf
                    query, column = best(upper, ids, NAMED + 1)
                    nth = np.arange(len(query)) - np.searchsorted(query, query)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[query]), pa.array(np.full(len(query), row["block"])),
                         pa.array(ids[column], mask=nth == NAMED), pa.array(upper[query, column])],
                        ["query_id", "block", "vec_id", "upper"])

    hopeful = stored(blocks.select("block", "ids", "cells").crossJoin(query_blocks)
                     .mapInArrow(scan, "query_id long, block long, vec_id long, upper double"), "search-bounds")
    of_query = asked.select(F.col("id").alias("query_id"), F.col("vector").alias("query"))
    exact = F.aggregate(F.zip_with("query", "vector", lambda a, b: F.coalesce(a * b, F.lit(0))), F.lit(0).cast("long"), lambda a, b: a + b)

    def scored(pairs: DataFrame) -> DataFrame:
        return pairs.join(points.withColumnRenamed("id", "vec_id"), "vec_id").join(of_query, "query_id") \
            .select("query_id", "vec_id", exact.alias("score"))

    # The k vectors with the highest upper bounds come first; the worst of their scores is reached by the whole result.
    named = hopeful.where("vec_id IS NOT NULL").withColumn(
        "nth", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("upper"), "vec_id")))
    first = stored(scored(named.where(F.col("nth") <= k)), "search-first")
    reached = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("reached"))
    may_beat = F.col("reached").isNull() | (F.col("upper") >= F.col("reached"))
    rest = scored(named.where(F.col("nth") > k).join(reached, "query_id").where(may_beat))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries_ = matrix(batch.column("query"), size)
            for n, own in enumerate(batch.column("query_id").to_pylist()):
                ids = read(batch.column("ids")[n].as_py(), np.int64)
                scores = queries_[n:n + 1] @ read(batch.column("vectors")[n].as_py(), np.float64, size).T
                scores[0, ids == own] = -np.inf
                _, column = best(scores, ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(column), own)), pa.array(ids[column]),
                                                  pa.array(scores[0, column].astype(np.int64))], ["query_id", "vec_id", "score"])

    crowded = hopeful.where("vec_id IS NULL").join(reached, "query_id").where(may_beat).select("query_id", "block")
    whole = crowded.join(blocks.select("block", "ids", "vectors"), "block").join(of_query, "query_id") \
        .select("query_id", "query", "ids", "vectors").mapInArrow(compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.unionByName(rest).unionByName(whole).distinct().withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def run_exact_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the highest whole-number inner product for every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
