"""Approximate nearest neighbours over balanced posting lists.

Centroids fitted on a sample are kept even by charging a full list for what it
holds already. Vectors near a border are filed in every list about as near as
their nearest. A query walks a graph of the centroids, kept in memory, and
reads the lists with the nearest centroids. How many it reads is measured on
the table itself: enough that a sample of the queries, compared with every
vector, finds the wanted share of its true neighbours. Every vector is filed; distances are exact, on the original vectors.

Of equal vectors only the few with the smallest ids can be among anyone's
nearest, as ties go to smaller ids; the others are set aside before filing, so
a vector repeated millions of times fills no list.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.llm.columns import read_table
from wxlake.workspace import stored

#: Vectors that centroids are fitted on at most, and lists at most: their centroids go to every task.
SAMPLE = 50_000
MOST_LISTS = 4096
PER_LIST = 400
#: Lists that a query reads at least, and queries that are compared with every vector to see whether it needs more.
LEAST_READ = 64
PROBES = 200


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of two arrays, good for ranking."""
    return np.maximum((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1), 0)


def links(centroids: np.ndarray, nearest: int = 24) -> list[np.ndarray]:
    """For each centroid its nearest others, and one in every direction however far away.

    A centroid gets a link unless it is nearer to one linked before. These
    links join all centroids, so that a walk also leaves a group of centroids
    that are one another's nearest.
    """
    between = distances(centroids, centroids)
    np.fill_diagonal(between, 0)
    found = []
    for at, away in enumerate(between):
        order = np.argsort(away, kind="stable")
        left = order[order != at]
        linked = [left[:nearest]]
        while len(left):
            linked.append(left[:1])
            left = left[1:][between[left[0], left[1:]] >= away[left[1:]]]
        found.append(np.unique(np.concatenate(linked)))
    return found


@dataclass
class Lists:
    """Centroids of the posting lists, and for each the others that it is linked to."""

    centroids: np.ndarray
    neighbours: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, rounds: int = 8) -> Lists:
        draw = np.random.default_rng(3)
        lists = max(1, min(lists, len(sample)))
        centroids = sample[draw.permutation(len(sample))[:lists]].copy()
        charge = np.zeros(lists)
        for _ in range(rounds):
            near = np.concatenate([(distances(sample[k:k + 4096], centroids) + charge).argmin(axis=1)
                                   for k in range(0, len(sample), 4096)])
            held = np.bincount(near, minlength=lists)
            sums = np.zeros_like(centroids)
            np.add.at(sums, near, sample)
            centroids = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centroids)
            spread = distances(sample[:1000], centroids).min(axis=1).mean()
            charge += 0.05 * spread * (held / held.mean() - 1)
        return cls(centroids, links(centroids))

    def file(self, vectors: np.ndarray, ratio: float = 1.1, copies: int = 4) -> list[np.ndarray]:
        """The lists of each vector: the nearest, and others up to ``ratio`` times as far away."""
        away = np.sqrt(distances(vectors, self.centroids))
        order = np.argpartition(away, min(copies, away.shape[1]) - 1, axis=1)[:, :copies]
        near = np.take_along_axis(away, order, axis=1)
        return [o[n <= max(ratio * n.min(), 1e-12)] for o, n in zip(order, near)]

    def walk(self, query: np.ndarray, most: int) -> list[int]:
        """The ``most`` lists nearest to the query, found along the graph; all lists if there are no more."""
        if most >= len(self.centroids):
            return list(range(len(self.centroids)))
        seen: set[int] = set()
        open_: list[tuple[float, int]] = []
        best: list[tuple[float, int]] = []  # by negative distance, so that the farthest comes first

        def visit(rows: list[int]) -> None:
            seen.update(rows)
            for d, at in zip(np.sqrt(((self.centroids[rows] - query) ** 2).sum(axis=1)).tolist(), rows):
                if len(best) < most:
                    heapq.heappush(best, (-d, at))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, at))
                else:
                    continue
                heapq.heappush(open_, (d, at))

        visit(np.unique(np.linspace(0, len(self.centroids) - 1, 32).astype(int)).tolist())
        while open_:
            d, at = heapq.heappop(open_)
            if len(best) == most and d > -best[0][0]:
                break
            new = [n for n in self.neighbours[at].tolist() if n not in seen]
            if new:
                visit(new)
        return [at for _, at in best]


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector`` of the rows that take part, with double components.

    Left out are rows without an id, and vectors that are null, zero or hold a
    null or non-finite component. Shorter vectors are filled up with zeros.
    """
    v = F.col("vector")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")) \
        .where(F.col("id").isNotNull() & F.exists(v, lambda x: x != 0)
               & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    least, most = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if least == most:
        return rows
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(most) - F.size("vector"))))


def _array(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pa.Array) and len(column):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.array(column.tolist(), np.float64)


def lists_to_read(lists: Lists, points: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """Lists that a query must read for a sample of ``queries`` to find the share ``recall`` of its true neighbours."""
    if len(lists.centroids) <= LEAST_READ:
        return LEAST_READ
    drawn = [r.id for r in queries.select("id").orderBy(F.xxhash64("id")).limit(PROBES).collect()]
    if not drawn:
        return LEAST_READ
    probes = queries.where(F.col("id").isin(drawn)).select("id", "vector").toArrow().combine_chunks()
    own, wanted = probes.column("id").to_numpy(), _array(probes.column("vector").combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("id").to_numpy()
                away = distances(wanted, _array(batch.column("vector")))
                away[own[:, None] == ids] = np.inf
                top = np.argpartition(away, min(k, len(ids)) - 1, axis=1)[:, :k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.arange(len(own)), top.shape[1])), pa.array(ids[top].ravel()),
                     pa.array(np.take_along_axis(away, top, axis=1).ravel())], ["probe", "id", "away"])

    nearest_first = F.row_number().over(Window.partitionBy("probe").orderBy("away", "id"))
    true = points.select("id", "vector").mapInArrow(compare, "probe long, id long, away double") \
        .where(F.col("away") < float("inf")).withColumn("n", nearest_first).where(F.col("n") <= k).select("probe", "id").collect()
    held = points.where(F.col("id").isin(list({r.id for r in true}))).select("id", "vector").toArrow().combine_chunks()
    if not held.num_rows:
        return LEAST_READ
    filed = dict(zip(held.column("id").to_pylist(), map(set, map(np.ndarray.tolist, lists.file(_array(held.column("vector").combine_chunks()))))))
    most = LEAST_READ
    while most < len(lists.centroids):
        read = [set(lists.walk(q, most)) for q in wanted]
        if np.mean([not read[r.probe].isdisjoint(filed[r.id]) for r in true]) >= recall:
            break
        most += most // 4
    return most


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.95,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for every query: ``query_id, rank, vec_id, score``.

    ``queries`` are rows of ``vectors``; a query is no candidate for itself.
    ``score`` is the Euclidean distance; ties go to the smaller id. Repeated
    rows with one id count once. Queries read as many lists as it takes to find
    the share ``recall`` of the true neighbours, measured on a sample of them.
    """
    rows = usable(vectors, id_column, vector_column).dropDuplicates(["id"])
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = stored(rows.withColumn("n", first).where(F.col("n") <= k + 1).drop("n"), "vectors")
    total = points.count()
    if not total:
        return points.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, 1.2 * SAMPLE / total)
    sample = points.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= share * 1_000_000).limit(SAMPLE)
    lists = Lists.fit(_array(sample.toArrow().column("vector").combine_chunks()), min(MOST_LISTS, total // PER_LIST + 1))
    # Equal queries are searched once, under the smallest of their ids.
    asked = stored(queries.select(F.col(id_column).cast("long").alias("id")).distinct().join(rows, "id")
                   .withColumn("asked", F.min("id").over(Window.partitionBy("vector"))), "vector-queries")
    searched = asked.where("id = asked").select("id", "vector")
    most = lists_to_read(lists, points, searched, k, recall)
    # Lists that outgrow a task's memory are cut in even parts, each of which every query reads.
    parts = total // (len(lists.centroids) * 20_000) + 1

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([l.tolist() for l in lists.file(_array(part.column("vector")))])],
                    ["id", "vector", "lists"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lists.walk(q, most) for q in _array(batch.column("vector"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))],
                                             ["id", "vector", "lists"])

    filed = points.mapInArrow(file, "id long, vector array<double>, lists array<long>") \
        .select("id", "vector", F.explode("lists").alias("list"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("long").alias("part"))
    routed = searched.mapInArrow(route, "id long, vector array<double>, lists array<long>") \
        .select("id", "vector", F.explode("lists").alias("list")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def search(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"asked": [], "vec_id": [], "score": []})]
        if len(wanted) and len(held):
            asked_ids, asked_vectors = wanted["id"].to_numpy(), _array(wanted["vector"])
            ids, vectors_ = held["id"].to_numpy(), _array(held["vector"])
            last, step = min(k, len(ids) - 1), 2_000_000 // len(ids) + 1
            for at in range(0, len(asked_ids), step):
                part = asked_vectors[at:at + step]
                rough = distances(part, vectors_)
                # Rounding may swap vectors about as far away, so all of them are measured exactly.
                error = 1e-11 * ((part * part).sum(axis=1) + (vectors_ * vectors_).sum(axis=1).max())
                query, near = np.nonzero(~(rough > (np.partition(rough, last, axis=1)[:, last] + error)[:, None]))
                away = np.sqrt(((vectors_[near] - part[query]) ** 2).sum(axis=1))
                order = np.lexsort((ids[near], away, query))
                query, near, away = query[order], near[order], away[order]
                top = np.arange(len(query)) - np.searchsorted(query, query) <= k
                found.append(pd.DataFrame({"asked": asked_ids[at + query[top]], "vec_id": ids[near[top]], "score": away[top]}))
        return pd.concat(found[1:] or found)

    hits = routed.groupBy("list", "part").cogroup(filed.groupBy("list", "part")).applyInPandas(
        search, "asked long, vec_id long, score double").distinct()
    top = F.row_number().over(Window.partitionBy("asked").orderBy("score", "vec_id"))
    best = hits.withColumn("n", top).where(F.col("n") <= k + 1).drop("n")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return asked.select("id", "asked").join(best, "asked").where(F.col("id") != F.col("vec_id")) \
        .select(F.col("id").alias("query_id"), "vec_id", "score").withColumn("rank", rank) \
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
