"""The trie of conversations that begin alike, by cutting it at half depth again and again.

All conversations are cut at half the depth of the trie. The beginnings up to
the cut are named, equal ones alike, by the smallest id among them. Above the
cut one sequence stands for each name; below it every rest hangs in the tree of
its name. Both halves are cut in turn, all trees of one size in the same jobs,
until single turns remain. So the number of rounds is the logarithm of the
depth. Totals rise the same way: whole lower trees are summed up and grafted on
the nodes that they hang from, first at the middle, then within the halves.

Turns take part as 128-bit hashes, so texts are read and moved once.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.operators.numbering import range_starts, store_in_order, with_row_numbers
from wxlake.workspace import shared_root, stored

#: Number of characters that marks the end of a conversation, a turn of its own below the last one.
END = -1


def in_turn(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
            text_column: str = "text") -> DataFrame:
    """``conv_id, pos, role, text``: the turns of each conversation, numbered from 1.

    Turns without a number come first; equal numbers are ordered by role and
    text. A null role or text is empty. Rows without a conversation are left out.
    """
    rows = turns.select(F.col(id_column).cast("long").alias("conv_id"), F.col(turn_column).alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_column, "role"), (text_column, "text"))])
    rows = rows.where(F.col("conv_id").isNotNull())
    path = f"{shared_root(turns.sparkSession)}/turns-{uuid.uuid4().hex}"
    ordered = store_in_order(rows, [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")], path)
    numbered = with_row_numbers(ordered, F.broadcast(range_starts(ordered)), "row_no")
    first = with_row_numbers(ordered.groupBy("conv_id").agg(F.min("place").alias("place")), F.broadcast(range_starts(ordered)), "first_no")
    return numbered.join(first, "conv_id").select("conv_id", (F.col("row_no") - F.col("first_no") + 1).alias("pos"), "role", "text")


def _content(*when: F.Column) -> list[F.Column]:
    """128 bits that stand for a set of turns at their positions."""
    def part(name: str, seed: int) -> F.Column:
        value = F.xxhash64(F.lit(seed), name, "pos")
        return F.bit_xor(F.when(when[0], value) if when else value)
    return [part("z1", 3).alias("x1"), part("z2", 4).alias("x2")]


def _dealt_anew(groups: DataFrame, column: str) -> DataFrame:
    """Groups away from the rows that they were made of, so that Spark can split the rows of a large one when both are joined."""
    return groups.repartition(column)


def _cut(rows: DataFrame, half: int, level: int) -> DataFrame:
    """Cut the trees of ``2 * half`` turns in the middle: name the beginnings that go on below, and hang the rests under them."""
    segment = F.floor((F.col("pos") - 1) / (2 * half))
    below = F.floor((F.col("pos") - 1) / half) % 2 == 1
    # Sequences that end above the cut have no rest, and stay as they are.
    fronts = rows.groupBy(segment.alias("segment"), "tree", "seq").agg(
        *_content(~below), F.max("n").alias("n_all"), F.max(below).alias("goes_on")).where("goes_on")
    same = ["segment", "tree", "x1", "x2"]
    names = fronts.groupBy(*same).agg(F.min("seq").alias("name"), F.sum("n_all").alias("total"))
    named = fronts.join(_dealt_anew(names, "name"), same).select("segment", "seq", "name", "total")
    cut = rows.withColumn("segment", segment).withColumn("below", below).join(named, ["segment", "seq"], "left")
    # Above the cut, one of the sequences with a name stands for all.
    kept = cut.where(F.col("below") | F.col("name").isNull() | (F.col("seq") == F.col("name")))
    return kept.select(
        "seq", F.when(F.col("below") | F.col("name").isNull(), F.col("n")).otherwise(F.col("total")).alias("n"),
        F.when(F.col("below"), F.col("name")).otherwise(F.col("tree")).alias("tree"), "pos", "z1", "z2", "chars",
        *[f"under_{k}" for k in range(level)], F.when(F.col("below"), F.col("name")).alias(f"under_{level}"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn",
                role_column: str = "role", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of all conversations, and the node at which each conversation ends.

    A node is a sequence of turns with which a conversation begins, from the
    empty one at depth 0. Nodes: ``conv_id`` (the smallest whose conversation
    begins so; with the depth it names the node), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its subtree,
    itself included) and ``saved_tokens``: over its subtree, the characters of
    each last text times the conversations that needn't repeat it. Ends:
    ``conv_id, depth, node_conv_id``.

    ``conversations`` may name conversations without turns, which end at the
    root. Order, nulls and repeated rows are treated as by `in_turn`; other
    columns are not read. Without any conversation there are no nodes.
    """
    numbered = in_turn(turns, id_column, turn_column, role_column, text_column)
    z = [F.xxhash64(F.lit(seed), "role", "text").alias(name) for seed, name in ((1, "z1"), (2, "z2"))]
    said = stored(numbered.select("conv_id", "pos", *z, F.length("text").cast("long").alias("chars")), "trie-turns")
    lengths = said.groupBy("conv_id").agg(F.max("pos").alias("last"))
    if conversations is not None:
        silent = conversations.select(F.col(id_column).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("last")).where("conv_id IS NOT NULL")
        lengths = lengths.unionByName(silent).groupBy("conv_id").agg(F.max("last").alias("last"))
    nothing = F.lit(0).cast("long")
    ends = lengths.select("conv_id", (F.col("last") + 1).alias("pos"), nothing.alias("z1"), nothing.alias("z2"), F.lit(END).cast("long").alias("chars"))
    said = said.unionByName(ends)

    # Of equal conversations one goes on, with their number.
    whole = said.groupBy("conv_id").agg(*_content(), F.max("pos").alias("length"))
    classes = whole.groupBy("x1", "x2", "length").agg(F.min("conv_id").alias("seq"), F.count("*").alias("n"))
    members = stored(whole.join(_dealt_anew(classes, "seq"), ["x1", "x2", "length"]).select("conv_id", "seq", "n", "length"), "trie-classes")
    first, count, deepest = members.agg(F.min("conv_id"), F.count("*"), F.max("length")).first()
    leading = members.where("conv_id = seq").select("seq", "n", "length")
    sequences = stored(said.join(leading, said["conv_id"] == F.col("seq"))
                       .select("seq", "n", F.lit(first).cast("long").alias("tree"), "pos", "z1", "z2", "chars", "length"), "trie-sequences")
    halves = [1 << k for k in range(max(0, (deepest or 1) - 1).bit_length() - 1, -1, -1)]
    # A sequence joins at the first cut that it reaches beyond.
    rows = sequences.where("length < 0").drop("length")
    for level, half in enumerate(halves):
        joining = sequences.where(F.col("length").between(half + 1, 2 * half)).drop("length")
        rows = stored(_cut(rows.unionByName(joining, allowMissingColumns=True), half, level), "trie-cut")
    rows = rows.unionByName(sequences.where("length = 1").drop("length"), allowMissingColumns=True)

    unders = [f"under_{k}" for k in range(len(halves))]
    nodes = rows.groupBy("pos", "tree", "z1", "z2", (F.col("chars") == END).alias("is_end")).agg(
        F.min("seq").alias("conv_id"), F.sum("n").alias("n_convs"), F.max("chars").alias("chars"), *[F.max(u).alias(u) for u in unders])
    nodes = stored(nodes.select("conv_id", F.col("pos").alias("depth"), F.col("tree").alias("parent_conv_id"), "n_convs", "chars", "is_end", *unders), "trie-nodes")
    end_of = nodes.where("is_end").select(F.col("conv_id").alias("seq"), (F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("node_conv_id"))
    ended = members.select("conv_id", "seq").join(end_of, "seq").select("conv_id", "depth", "node_conv_id")

    nodes = nodes.where("NOT is_end")
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")).agg(F.count("*").alias("n_children"))
    totals = nodes.join(children, ["depth", "conv_id"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"), *unders)
    totals = stored(totals, "trie-totals")
    top = totals.agg(F.sum(F.when(F.col("depth") == 1, 1).otherwise(0)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                     F.sum("saved_tokens").alias("saved_tokens"))
    finished = totals.where("depth < 0")
    for level, half in enumerate(halves):
        # Nodes in the middle of larger trees have what hangs below them; those in the middle of these trees get it now.
        weights = finished.unionByName(totals.where(F.col("depth") % (2 * half) != 0))
        grafts = weights.where(F.col(f"under_{level}").isNotNull()).groupBy(
            (F.floor((F.col("depth") - 1) / half) * half).alias("depth"), F.col(f"under_{level}").alias("conv_id")
        ).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        middle = totals.where(F.col("depth") % (2 * half) == half)
        finished = finished.unionByName(stored(middle.join(grafts, ["depth", "conv_id"], "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"), *unders), "trie-grafted"))

    root = top.where(F.lit(count > 0)).select(
        F.lit(first).cast("long").alias("conv_id"), nothing.alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(count).cast("long").alias("n_convs"), F.coalesce("n_children", nothing).cast("long").alias("n_children"),
        F.greatest(F.coalesce("n_leaves", nothing), F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", nothing).alias("saved_tokens"))
    return finished.drop(*unders).unionByName(root), ended


def with_end_hashes(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Adds ``ends_sha256`` to the nodes: the hash of the ids that end there, ascending and joined by commas.

    Ids are sorted and joined in ranges, so that of a node where very many end,
    one task reads only finished pieces, one after another.
    """
    key = ["depth", "node_conv_id"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth, node, ids = (batch.column(c).to_numpy() for c in (*key, "conv_id"))
            starts = np.flatnonzero(np.diff(depth, prepend=-1) | np.diff(node, prepend=node[:1] - 1))
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])] if len(ids) else []
            yield pa.RecordBatch.from_arrays([pa.array(depth[starts]), pa.array(node[starts]), pa.array(ids[starts]), pa.array(texts, pa.string())],
                                             [*key, "first_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, running = None, hashlib.sha256()
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if (row["depth"], row["node_conv_id"]) == at:
                    running.update(b",")
                else:
                    if at:
                        done.append((*at, running.hexdigest()))
                    at, running = (row["depth"], row["node_conv_id"]), hashlib.sha256()
                running.update(row["ids"].encode())
            yield pa.RecordBatch.from_pylist([dict(zip((*key, "ends_sha256"), d)) for d in done], HASHED)
        if at:
            yield pa.RecordBatch.from_pylist([dict(zip((*key, "ends_sha256"), (*at, running.hexdigest())))], HASHED)

    kinds = "depth long, node_conv_id long"
    pieces = ends.select(*key, "conv_id").repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id") \
        .mapInArrow(join, f"{kinds}, first_id long, ids string")
    hashes = pieces.repartition(*key).sortWithinPartitions(*key, "first_id").mapInArrow(digest, f"{kinds}, ends_sha256 string") \
        .withColumnRenamed("node_conv_id", "conv_id")
    return nodes.join(hashes, ["depth", "conv_id"], "left").select(
        *nodes.columns, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


HASHED = pa.schema([("depth", pa.int64()), ("node_conv_id", pa.int64()), ("ends_sha256", pa.string())])
