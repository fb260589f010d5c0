"""Hard negatives: vectors of another label that score almost as high as an anchor's own kind.

Vectors are laid along a Hilbert curve, label by label, and stored in Parquet
as blocks, each with the lowest and highest value of every component. From
these alone interval arithmetic tells between which scores all vectors of a
block lie. A block is read for an anchor only if that range meets what the
anchor looks for: first scores that may be among its best of the same label,
then the windows that these best ones open below themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlake.llm.integer_vectors import best, first_copies, matrix, read, whole_numbers
from wxlake.workspace import stored

#: Vectors of a block, anchors that travel together, and blocks whose ranges do.
BLOCK, ANCHORS, RANGES = 2048, 256, 1024
#: Components that the curve runs through, those of the greatest spread, and steps along each as a power of two.
AXES, BITS = 8, 7
#: Vectors that the curve's scale is drawn from at most.
SAMPLE = 10_000


def along_curve(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point, a row of whole numbers below ``2**bits``, on the Hilbert curve through them all."""
    at, axes = points.astype(np.int64).T.copy(), points.shape[1]
    # From the coarsest cells to the finest: turn what lies within a cell as the curve runs through it.
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in range(axes):
            upper = (at[axis] >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (at[0] ^ at[axis]) & finer)
            at[0] ^= np.where(upper, finer, swapped)
            at[axis] ^= swapped
    for axis in range(1, axes):
        at[axis] ^= at[axis - 1]
    turned = np.zeros_like(at[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(at[-1] >> bit & 1, (1 << bit) - 1, 0)
    at ^= turned
    place = np.zeros_like(at[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(axes):
            place = place << 1 | (at[axis] >> bit & 1)
    return place


def with_place(rows: DataFrame, sample: np.ndarray) -> DataFrame:
    """Adds each vector's ``place`` on the curve through the components that vary most in the sample."""
    size = sample.shape[1]
    axes = np.argsort(-sample.std(axis=0), kind="stable")[:AXES]
    low, high = np.quantile(sample[:, axes], [0.01, 0.99], axis=0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = (matrix(batch.column("vector"), size)[:, axes] - low) / np.maximum(high - low, 1)
            cells = np.clip(parts * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(along_curve(cells, BITS))], [*batch.schema.names, "place"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(place, f"{kinds}, place long")


def in_blocks(rows: DataFrame, most: int, size: int) -> DataFrame:
    """Vectors in the curve's order, up to ``most`` a row, with the lowest and highest label and value of each component.

    ``wanted`` holds for each vector the scores that it looks below, padded with NaN; it is empty where ``rows`` has none.
    """
    looks = "wanted" in rows.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                vectors = matrix(part.column("vector"), size)
                wanted = b""
                if looks:
                    scores = part.column("wanted").to_pylist()
                    widest = max(map(len, scores))
                    wanted = np.array([s + [np.nan] * (widest - len(s)) for s in scores], np.float64).tobytes()
                values = [int(ids.min()), len(ids), int(labels.min()), int(labels.max()), vectors.min(axis=0).tobytes(),
                          vectors.max(axis=0).tobytes(), ids.tobytes(), labels.tobytes(), vectors.tobytes(), wanted]
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names)

    names = ["block", "n", "low_label", "high_label", "low", "high", "ids", "labels", "vectors", "wanted"]
    kinds = ["long"] * 4 + ["binary"] * 6
    ordered = rows.repartitionByRange("label", "place", "id").sortWithinPartitions("label", "place", "id")
    return ordered.mapInArrow(pack, ", ".join(map(" ".join, zip(names, kinds))))


def score_ranges(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every anchor and block the scores between which all vectors of the block lie."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def search(blocks: DataFrame, anchors: DataFrame, size: int, choose: Callable, look: Callable, found: str) -> DataFrame:
    """What ``look`` finds for the anchors in the blocks that ``choose`` picks from the ranges of all."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ranges = row["ranges"]
                low, high = (np.array([read(r[c], np.float64) for r in ranges]) for c in ("low", "high"))
                labels = np.array([[r["low_label"], r["high_label"]] for r in ranges])
                picked = choose(row, *score_ranges(read(row["vectors"], np.float64, size), low, high), labels,
                                np.array([r["n"] for r in ranges]))
                met = np.flatnonzero(picked.any(axis=0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(met), row["block"])), pa.array([ranges[b]["block"] for b in met], pa.int64()),
                     pa.array([np.packbits(picked[:, b]).tobytes() for b in met], pa.binary())], ["anchors", "block", "picked"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = row["own"]
                chosen = np.flatnonzero(np.unpackbits(read(row["picked"], np.uint8))[:own["n"]])
                yield from look(own, chosen, read(own["vectors"], np.float64, size)[chosen]
                                @ read(row["vectors"], np.float64, size).T, read(row["ids"], np.int64), read(row["labels"], np.int64))

    count = blocks.count()
    ranges = blocks.select(F.struct("block", "n", "low_label", "high_label", "low", "high").alias("range")) \
        .groupBy(F.pmod(F.xxhash64("range.block"), F.lit(count // RANGES + 1))).agg(F.collect_list("range").alias("ranges")).select("ranges")
    routes = stored(anchors.drop("low", "high").crossJoin(ranges).mapInArrow(pick, "anchors long, block long, picked binary"), "negative-routes")
    own = anchors.select(F.col("block").alias("anchors"), F.struct("n", "ids", "labels", "vectors", "wanted").alias("own"))
    return routes.join(own, "anchors").join(blocks.select("block", "ids", "labels", "vectors"), "block") \
        .select("own", "picked", "ids", "labels", "vectors").mapInArrow(compare, found)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                   scale: float = 256.0, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label") -> DataFrame:
    """For each anchor and each of its best vectors of the same label, the best of other labels within a window of scores.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Scores are inner products of floor(scale * x), higher ones
    first, ties to the smaller id. An anchor's positives are the ``positives``
    best other vectors of its label; a negative's score lies between the two
    percentages in ``window`` of the positive's score, both included. Fewer are
    returned where there are no more. Rows without an id or label, and vectors
    that are null or hold null or non-finite components, take no part; rows
    with the same id count once; a shorter vector counts as followed by zeros.
    Other columns are not read.
    """
    spark = vectors.sparkSession

    def labelled(table: DataFrame) -> DataFrame:
        table = table.select(F.col(id_column).alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).alias("vector"))
        return whole_numbers(table, scale, "id", "vector", "label")

    # Of equal vectors with one label only those with the smallest ids can be in a result.
    rows = stored(first_copies(labelled(vectors), max(positives + 1, negatives), "label"), "negative-vectors")
    asked = stored(labelled(anchors), "negative-anchors")
    total, size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    longest = asked.agg(F.max(F.size("vector"))).first()[0]
    if not total or longest is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    size = max(1, size, longest)
    share = min(1.0, 1.2 * SAMPLE / total)
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= share * 1_000_000).select("vector").limit(SAMPLE)
    sample = matrix(drawn.toArrow().column("vector").combine_chunks(), size)
    sample = sample if len(sample) else np.zeros((1, size))
    blocks = stored(in_blocks(with_place(rows, sample), BLOCK, size), "negative-blocks")
    asked = stored(with_place(asked, sample), "negative-places")

    def may_be_positive(row: dict, low: np.ndarray, high: np.ndarray, labels: np.ndarray, n: np.ndarray) -> np.ndarray:
        own = read(row["labels"], np.int64)[:, None]
        # A block of nothing but the anchor's label that is large enough promises that many scores above its lowest.
        promised = np.where((labels[:, 0] == own) & (labels[:, 1] == own) & (n > positives), low, -np.inf).max(axis=1, keepdims=True)
        return (labels[:, 0] <= own) & (labels[:, 1] >= own) & (high >= promised)

    def look_for_positives(own: dict, chosen: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
        anchor = read(own["ids"], np.int64)[chosen]
        scores[(read(own["labels"], np.int64)[chosen][:, None] != labels) | (anchor[:, None] == ids)] = -np.inf
        row, column = best(scores, ids, positives)
        yield pa.RecordBatch.from_arrays([pa.array(anchor[row]), pa.array(ids[column]), pa.array(scores[row, column].astype(np.int64))],
                                         ["anchor_id", "positive_id", "positive_score"])

    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    best_positives = stored(
        search(blocks, in_blocks(asked, ANCHORS, size), size, may_be_positive, look_for_positives,
               "anchor_id long, positive_id long, positive_score long")
        .withColumn("nth", rank).where(F.col("nth") <= positives).drop("nth"), "negative-positives")

    def meets_window(row: dict, low: np.ndarray, high: np.ndarray, labels: np.ndarray, n: np.ndarray) -> np.ndarray:
        own, wanted = read(row["labels"], np.int64)[:, None], read(row["wanted"], np.float64).reshape(row["n"], -1)
        inside = np.zeros(low.shape, bool)
        for score in wanted.T[:, :, None]:
            inside |= (100 * high >= window[0] * score) & (100 * low <= window[1] * score)
        return inside & ~((labels[:, 0] == own) & (labels[:, 1] == own))

    def look_for_negatives(own: dict, chosen: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
        anchor, wanted = read(own["ids"], np.int64)[chosen], read(own["wanted"], np.float64).reshape(own["n"], -1)[chosen]
        scores[read(own["labels"], np.int64)[chosen][:, None] == labels] = -np.inf
        for score in wanted.T[:, :, None]:
            inside = (100 * scores >= window[0] * score) & (100 * scores <= window[1] * score)
            row, column = best(np.where(inside, scores, -np.inf), ids, negatives)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[row]), pa.array(score[row, 0].astype(np.int64)), pa.array(ids[column]),
                 pa.array(scores[row, column].astype(np.int64))], ["anchor_id", "positive_score", "negative_id", "negative_score"])

    # Positives of equal score share a window.
    wanted = best_positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("wanted"))
    looking = stored(in_blocks(asked.join(wanted, "id"), ANCHORS, size), "negative-windows")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")).alias("rank")
    found = search(blocks, looking, size, meets_window, look_for_negatives,
                   "anchor_id long, positive_score long, negative_id long, negative_score long").select("*", rank)
    return best_positives.join(found.where(F.col("rank") <= negatives), ["anchor_id", "positive_score"]) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
