"""Near copies: documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

1. Equal texts become one class, however many there are.
2. Every class gets MinHash signatures in bands of one length, the longest at
   which the expected recall at the threshold reaches its target; classes that
   agree in a whole band (a node, below) are candidates.
3. A node names its smallest class as hub, so it gives a link a member, not a
   link a pair; connected candidates form a group.
4. Groups are compared exactly, in packs of small groups and in pairs of
   blocks of large ones. A task counts links with array operations and returns
   a row a class, so a group of thousands of near copies never becomes
   millions of pairs, and no link is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.columns import read_table
from wxlake.llm.words import mix, shingle_hashes, slices, split_words
from wxlake.operators.geo import connected_components
from wxlake.workspace import stored

TREES = 32
#: The longest band.
LONGEST_PREFIX = 16
#: Classes compared with each other in one task, about.
BLOCK = 512


def prefix_length(similarity: float, recall: float, trees: int = TREES) -> int:
    """The longest band at which a pair of this similarity agrees in some band with the wanted chance."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def text_shingles(texts: list[str], size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    words = split_words(texts)
    for a, b in zip(words.first, words.first[1:]):
        yield np.unique(shingle_hashes(words.hashes[a:b], size))


def node_keys(texts: list[str], size: int, length: int) -> list[np.ndarray | None]:
    """For each text the keys of its nodes, one a band; none for a text without words."""
    sets = list(text_shingles(texts, size))
    full = [k for k, s in enumerate(sets) if len(s)]
    keys: list[np.ndarray | None] = [None] * len(texts)
    if not full:
        return keys
    values = (np.concatenate([sets[k] for k in full]) >> np.uint64(32)).astype(np.uint32)
    begins = np.cumsum([0] + [len(sets[k]) for k in full[:-1]])
    draw = np.random.default_rng(7)
    factors = draw.integers(1 << 31, size=TREES * length, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(1 << 32, size=TREES * length, dtype=np.uint32)
    nodes = np.zeros((len(full), TREES), np.uint64)
    for tree in range(TREES):
        node = np.full(len(full), tree + 1, np.uint64)
        for k in range(tree * length, (tree + 1) * length):
            node = mix(node ^ np.minimum.reduceat(values * factors[k] + shifts[k], begins).astype(np.uint64))
        nodes[:, tree] = node
    for row, k in enumerate(full):
        keys[k] = nodes[row].view(np.int64)
    return keys


def _signatures(docs: DataFrame, size: int, length: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [k for part in slices(t.as_py() for t in batch.column("text")) for k in node_keys(part, size, length)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copy"), pa.array(keys, pa.list_(pa.int64()))], ["id", "copy", "nodes"])

    return docs.mapInArrow(sign, "id long, copy binary, nodes array<long>")


def count_links(sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray, similarity: float
                ) -> tuple[np.ndarray, np.ndarray]:
    """For each set its links, weighted by copies, and the smallest index that it hangs together with.

    Compares all sets, or only those of different sides where there are two.
    """
    n, two_sides = len(sets), side.min() != side.max()
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    kinds, shingle, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(shingle, kind="stable")
    holders, begins = owner[order], np.concatenate([[0], np.cumsum(df)])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    links, root = np.zeros(n, np.int64), np.arange(n)

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for k in range(n):
        own = shingle[bounds[k]:bounds[k + 1]]
        own = own[df[own] > 1]
        if len(own) == 0:
            continue
        lengths = df[own]
        at = np.repeat(begins[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        shared = np.bincount(holders[at], minlength=n)
        # Integers, so that a similarity of exactly the threshold isn't lost to rounding.
        near = shared * 1000 >= round(similarity * 1000) * (sizes + sizes[k] - shared)
        near[k] = False
        if two_sides:
            near &= side != side[k]
        linked = np.flatnonzero(near)
        links[k] = copies[linked].sum()
        for other in linked[linked > k]:
            a, b = find(k), find(int(other))
            root[max(a, b)] = min(a, b)
    return links, np.array([find(k) for k in range(n)])


def near_copies(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5, recall: float = 0.995,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id column, ``class_id`` and ``n_links``.

    ``class_id`` is the smallest id among the documents that hang together
    through links, ``n_links`` the number of other documents at least as
    similar as ``similarity``, equal texts included. Documents without words
    and rows without an id have no links; their class is their own id.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    source = source.withColumn("copy", F.unhex(F.md5("text")))
    rows = stored(_signatures(source, shingle_words, prefix_length(similarity, recall)), "signatures")
    classes = stored(
        rows.where("id IS NOT NULL AND nodes IS NOT NULL").groupBy("copy")
        .agg(F.min("id").alias("holder"), F.count("*").alias("copies"), F.first("nodes").alias("nodes")), "classes")

    members = classes.select("copy", F.explode("nodes").alias("node"))
    hubs = members.groupBy("node").agg(F.min("copy").alias("hub"), F.count("*").alias("n")).where("n > 1")
    # One tie from a class to its smallest hub, and one from that to each other hub: the same groups as with all
    # ties from classes to hubs, but classes that share their hubs share these ties too.
    near = members.join(hubs, "node").groupBy("copy").agg(F.collect_set("hub").alias("hubs")).select("copy", "hubs", F.array_min("hubs").alias("dst"))
    edges = stored(near.select(F.explode(F.array_union("hubs", F.array("copy"))).alias("src"), "dst").where("src != dst").distinct(), "candidates")
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    groups = connected_components(ends, edges).withColumnsRenamed({"id": "copy", "label": "group"})

    verified = stored(_verify(groups, classes, source, similarity, shingle_words), "links")
    hung = verified.select(F.col("copy").alias("src"), F.col("root").alias("dst")).where("src != dst").distinct()
    joined = connected_components(verified.select(F.col("copy").alias("id")).distinct(), hung)
    links = verified.groupBy("copy").agg(F.sum("links").alias("links"))
    holders = classes.select("copy", "holder", "copies")
    named = joined.withColumnRenamed("id", "copy").join(holders, "copy")
    names = named.groupBy("label").agg(F.min("holder").alias("class_id"))
    found = named.join(names, "label").join(links, "copy").select("copy", "class_id", "links")
    by_class = holders.join(found, "copy", "left").select(
        "copy", F.coalesce("class_id", "holder").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.select("id", "copy").join(by_class, "copy", "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"))


def _verify(groups: DataFrame, classes: DataFrame, source: DataFrame, similarity: float, size: int) -> DataFrame:
    """Exact links within the groups: ``copy, root, links``, a row for each task that compared the class."""
    counts = groups.groupBy("group").agg(F.count("*").alias("members"))
    packs = max(1, groups.count() // BLOCK)
    # A text for each class: the one that its smallest id holds.
    wanted = groups.join(counts, "group").join(classes.select("copy", F.col("holder").alias("id"), "copies"), "copy")
    texts = wanted.join(source, ["copy", "id"]).select("copy", "copies", "group", "members", "text")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for part in slices(t.as_py() for t in batch.column("text")) for s in text_shingles(part, size)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sets, pa.binary())],
                                             [*batch.schema.names[:4], "shingles"])

    sets = texts.mapInArrow(shingle, "copy binary, copies long, group binary, members long, shingles binary")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("copy"), blocks).cast("int")
    large = sets.where(F.col("members") > BLOCK).withColumn("side", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .select("copy", "copies", "shingles", "side", F.hex("group").alias("pack"),
                F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    small = sets.where(F.col("members") <= BLOCK).select(
        "copy", "copies", "shingles", F.lit(0).alias("side"), F.pmod(F.xxhash64("group"), F.lit(packs)).cast("string").alias("pack"),
        F.lit(0).alias("low"), F.lit(0).alias("high"))

    def compare(pack: pd.DataFrame) -> pd.DataFrame:
        pack = pack.drop_duplicates("copy").sort_values("copy", ignore_index=True)
        links, root = count_links([np.frombuffer(s, np.uint64) for s in pack["shingles"]], pack["copies"].to_numpy(),
                                  pack["side"].to_numpy(), similarity)
        return pd.DataFrame({"copy": pack["copy"], "root": pack["copy"].to_numpy()[root], "links": links})

    # A pair of blocks that lacks one side has nothing to compare, but its rows do no harm.
    return small.unionByName(large).groupBy("pack", "low", "high").applyInPandas(
        _one_sided(compare), "copy binary, root binary, links long")


def _one_sided(compare):
    """Skips pairs of different blocks of which only one has rows."""
    def run(pack: pd.DataFrame) -> pd.DataFrame:
        if pack["low"].iat[0] != pack["high"].iat[0] and pack["side"].nunique() < 2:
            return pd.DataFrame({"copy": pack["copy"], "root": pack["copy"], "links": 0})
        return compare(pack)
    return run


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies and the number of links of every document."""
    return near_copies(read_table(spark, tables_dir, "documents"))
