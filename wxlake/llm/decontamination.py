"""Benchmark items inside documents, by SimHash fingerprints of item-sized windows.

A window as long as an item slides over the text, and its shingles vote a
64-bit fingerprint. Item fingerprints are indexed by six blocks of bits: two
fingerprints within 23 bits of each other agree in some block up to three bits,
so looking up every block finds all items within that radius. Those that share
a shingle with the window are then compared with it exactly, by weighted shingles.
Windows without any shingle of the benchmark can't be similar to an item and
are passed over before they get a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.columns import held, read_table
from wxlake.llm.words import shingle_hashes, slices, split_words

RADIUS = 23
#: First bit and width of each block; RADIUS // 6 flipped bits are looked up in each.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: Shingles of a text whose votes are added up at once.
STRETCH = 1 << 15
#: Items that one pass over the documents compares; larger benchmarks take several passes.
ITEMS_A_PASS = 1500
FOUND = "array<struct<item_id: long, first_word: int, similarity: double>>"


def votes(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of a shingle's 64 bits."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.astype(np.int32) * 2 - 1


def fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1, bitorder="little").view("<u8").ravel()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of shingles, each weighted by how often it occurs."""
    kinds, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = np.bincount(index[:len(a)], minlength=len(kinds))
    right = np.bincount(index[len(a):], minlength=len(kinds))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


def near_values(width: int, flips: int) -> np.ndarray:
    """For each value of ``width`` bits a row with all values up to ``flips`` bits away."""
    values = np.arange(1 << width, dtype=np.uint16)
    masks = values[np.bitwise_count(values) <= flips]
    return values[:, None] ^ masks


class Benchmark:
    """Items by shingle, and by the blocks of their fingerprints, all in arrays."""

    def __init__(self, items: tuple[tuple[int, str], ...], size: int):
        self.size, self.ids, self.shingles = size, [], []
        for item_id, text in items:
            shingles = shingle_hashes(split_words([text]).hashes, size)
            if len(shingles):
                self.ids.append(item_id)
                self.shingles.append(shingles)
        self.lengths = np.array([len(s) for s in self.shingles], np.int64)
        self.prints = np.array([fingerprints(votes(s).sum(axis=0, keepdims=True))[0] for s in self.shingles], np.uint64)
        # Each known shingle with the items that hold it, by shingle.
        every = np.concatenate([np.zeros(0, np.uint64), *self.shingles])
        pairs = np.unique(np.rec.fromarrays([every, np.repeat(np.arange(len(self.ids)), self.lengths)]))
        self.known, self.holders = pairs.f0, pairs.f1
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[every & np.uint64((1 << 22) - 1)] = True
        #: For each block where the items near each value start, and the items.
        self.blocks: list[tuple[np.ndarray, np.ndarray]] = []
        for first, width in BLOCKS:
            own = (self.prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
            near = near_values(width, RADIUS // len(BLOCKS))[own]
            order = np.argsort(near, axis=None, kind="stable")
            starts = np.searchsorted(near.ravel()[order], np.arange((1 << width) + 1))
            self.blocks.append((starts, (order // max(1, near.shape[1])).astype(np.int32)))

    def may_hold(self, shingles: np.ndarray) -> np.ndarray:
        return self.maybe[shingles & np.uint64((1 << 22) - 1)]

    def near(self, fingerprint: int) -> np.ndarray:
        """Items whose fingerprint is within the radius of one."""
        values = [fingerprint >> first & (1 << width) - 1 for first, width in BLOCKS]
        found = np.unique(np.concatenate([items[starts[v]:starts[v + 1]] for v, (starts, items) in zip(values, self.blocks)]))
        return found[np.bitwise_count(self.prints[found] ^ np.uint64(fingerprint)) <= RADIUS]

    def windows(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Lengths of items, each with the starts of the windows that share a shingle with such an item, and their fingerprints."""
        hits = np.flatnonzero(self.may_hold(shingles))
        low, high = (np.searchsorted(self.known, shingles[hits], side) for side in ("left", "right"))
        hits, low, high = hits[high > low], low[high > low], high[high > low]
        places = np.repeat(hits, high - low)
        rows = np.arange(len(places)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
        lengths = self.lengths[self.holders[rows]]
        for length in np.unique(lengths).tolist():
            last = max(0, len(shingles) - length)
            at = np.unique(places[lengths == length])
            # The windows over each hit, without a list of them for every hit.
            change = np.zeros(last + 2, np.int64)
            np.add.at(change, np.minimum(np.maximum(at - length + 1, 0), last), 1)
            np.add.at(change, np.minimum(at, last) + 1, -1)
            starts = np.flatnonzero(np.cumsum(change[:-1]) > 0)
            for part in np.split(starts, np.flatnonzero(np.diff(starts // STRETCH)) + 1):
                begin, end = part[0], min(part[-1] + length, len(shingles))
                sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(votes(shingles[begin:end]), axis=0, dtype=np.int32)])
                yield length, part, fingerprints(sums[np.minimum(part + length, end) - begin] - sums[part - begin])

    def find(self, words: np.ndarray, similarity: float) -> list[dict]:
        """The best window of each item found in a text's words; of equally good ones the first."""
        shingles = shingle_hashes(words, self.size)
        best: dict[int, tuple[float, int]] = {}
        for length, starts, prints in self.windows(shingles):
            for start, own in zip(starts.tolist(), prints.tolist()):
                near = self.near(own)
                for k in near[self.lengths[near] == length].tolist():
                    window = shingles[start:start + length]
                    if np.isin(window, self.shingles[k]).any():
                        score = weighted_similarity(window, self.shingles[k])
                        if score >= similarity and (score, -start) > best.get(k, (0.0, 0)):
                            best[k] = (score, -start)
        return [{"item_id": self.ids[k], "first_word": -start, "similarity": score}
                for k, (score, start) in sorted(best.items())]


def leaks(text: F.Column, benchmark: DataFrame, similarity: float = 0.8, shingle_words: int = 5,
          id_column: str = "item_id", text_column: str = "text") -> F.Column:
    """The benchmark items that each text holds, as an array of ``item_id, first_word, similarity``.

    Empty for null and empty texts, and when the benchmark is empty. Items
    without an id or words are left out. An item of fewer words than a shingle
    is found only where it is the whole text.
    """
    def finder(items: tuple[tuple[int, str], ...]) -> F.Column:
        def find(texts: pa.Array) -> pa.Array:
            index, found = held(Benchmark, items, shingle_words), []
            for part in slices(t.as_py() for t in texts):
                words = split_words(part)
                # Shingles across two texts only add texts to look at.
                hits = np.flatnonzero(index.may_hold(shingle_hashes(words.hashes, shingle_words)))
                touched = np.diff(np.searchsorted(hits, np.maximum(words.first - shingle_words + 1, 0))) > 0
                touched |= np.diff(np.searchsorted(hits, words.first)) > 0
                touched |= np.diff(words.first) < shingle_words
                found += [index.find(words.hashes[a:b], similarity) if t else []
                          for t, a, b in zip(touched, words.first, words.first[1:])]
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("similarity", pa.float64())]))
            return pa.array(found, kind)
        return F.arrow_udf(find, FOUND)(text)

    rows = benchmark.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")) \
        .where("id IS NOT NULL AND text IS NOT NULL")
    passes, items = [], []
    for row in rows.toLocalIterator():
        items.append((row.id, row.text))
        if len(items) == ITEMS_A_PASS:
            passes.append(finder(tuple(items)))
            items = []
    if items or not passes:
        passes.append(finder(tuple(items)))
    return F.concat(*passes) if len(passes) > 1 else passes[0]


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, the place and the similarity."""
    docs = read_table(spark, tables_dir, "documents")
    found = leaks(F.col("text"), read_table(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", F.inline(found))
