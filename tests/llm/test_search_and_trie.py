"""Exact search, hard negatives and the conversation trie against plain versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from wxlake.llm import exact_search, hard_negatives, prefix_trie

VECTORS = "vec_id long, embedding array<double>, label int, id string, place string, upper int"


def vector_rows(n: int = 400, size: int = 6, seed: int = 2) -> list[tuple]:
    """Made-up vectors: ties, copies, repeated rows, short ones, and ones that take no part."""
    draw = np.random.default_rng(seed)
    rows = [(k, (draw.normal(size=size) * 0.2).tolist(), int(draw.integers(4)), "x", None, 1) for k in range(n)]
    same = rows[7][1]
    rows += [(k, same, 2, "x", None, 1) for k in range(n, n + 120)]
    rows += [rows[3], rows[3], (n + 200, [0.5, 0.25], 1, None, None, None), (n + 201, [0.0] * size, 1, "", "", 0)]
    rows += [(n + 202, None, 1, "", "", 0), (n + 250, [None] * size, 1, "", "", 0), (n + 300, [float("nan")] + [0.1] * (size - 1), 1, "", "", 0),
             (n + 350, [float("inf")] * size, 1, "", "", 0), (None, [0.1] * size, 1, "", "", 0), (n + 400, [0.3] * size, None, "", "", 0)]
    return rows


def usable(rows: list[tuple], size: int = 6, labelled: bool = False) -> dict[int, tuple[np.ndarray, int]]:
    kept = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is None or vector is None or (labelled and label is None) or not all(x is not None and np.isfinite(x) for x in vector):
            continue
        kept[vec_id] = np.floor(256 * np.array(vector + [0.0] * (size - len(vector)))).astype(int), label
    return kept


def ranked(query: int, kept: dict) -> list[tuple[int, int]]:
    scores = [(-int(kept[query][0] @ v), k) for k, (v, _) in kept.items() if k != query]
    return [(k, -s) for s, k in sorted(scores)]


@pytest.mark.parametrize("named", [64, 2])
def test_exact_search_matches_comparing_everything(spark, monkeypatch, named):
    monkeypatch.setattr(exact_search, "BLOCK", 50)
    monkeypatch.setattr(exact_search, "NAMED", named)  # with 2, crowded blocks are compared whole
    rows = vector_rows()
    vectors = spark.createDataFrame(rows, VECTORS)
    found = exact_search.top_products(vectors, vectors.where("vec_id % 10 = 0"), k=4)
    kept = usable(rows)
    wanted = {(q, n + 1, k, s) for q in kept if q % 10 == 0 for n, (k, s) in enumerate(ranked(q, kept)[:4])}
    got = [tuple(r) for r in found.collect()]
    assert set(got) == wanted and len(got) == len(wanted)


def test_exact_search_of_few_and_no_vectors(spark):
    few = spark.createDataFrame(vector_rows()[:3], VECTORS)
    assert exact_search.top_products(few, few, k=9).count() == 6
    none = few.where("vec_id < 0")
    assert exact_search.top_products(none, few).count() == exact_search.top_products(few, none).count() == 0


def test_vectors_too_long_for_exact_scores_fail(spark):
    huge = spark.createDataFrame([(1, [1e300], 1, "", "", 0), (2, [1.0], 1, "", "", 0)], VECTORS)
    with pytest.raises(PySparkException, match="too long for exact scores"):
        exact_search.top_products(huge, huge).collect()


def test_bounds_hold_and_cells_reach_all_values():
    draw = np.random.default_rng(1)
    vectors, queries = (np.floor(draw.standard_cauchy((n, 5)) * 100) for n in (3000, 20))
    cells = exact_search.Cells.fit(vectors[:200], vectors.min(axis=0), vectors.max(axis=0))
    upper, lower = cells.bounds(queries, cells.file(vectors))
    scores = queries @ vectors.T
    assert (lower <= scores).all() and (scores <= upper).all()


def test_curve_visits_each_cell_once_and_moves_one_step():
    grid = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)])
    place = hard_negatives.along_curve(grid, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_score_ranges_hold_every_vector_of_a_block():
    draw = np.random.default_rng(1)
    anchors, block = draw.normal(size=(9, 5)), draw.normal(size=(30, 5))
    low, high = hard_negatives.score_ranges(anchors, block.min(axis=0)[None], block.max(axis=0)[None])
    scores = anchors @ block.T
    assert (low <= scores + 1e-12).all() and (scores <= high + 1e-12).all()


def test_hard_negatives_match_comparing_everything(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "RANGES", 5)
    rows = vector_rows()
    vectors = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 10 = 0"))
    kept, wanted = usable(rows, labelled=True), []
    for q in (k for k in kept if k % 10 == 0):
        order = ranked(q, kept)
        for p, ps in [x for x in order if kept[x[0]][1] == kept[q][1]][:5]:
            inside = [x for x in order if kept[x[0]][1] != kept[q][1] and 50 * ps <= 100 * x[1] <= 95 * ps]
            wanted += [(q, p, n + 1, k, ps, s) for n, (k, s) in enumerate(inside[:3])]
    assert len(wanted) > 100
    assert sorted(tuple(r) for r in found.collect()) == sorted(wanted)
    assert hard_negatives.hard_negatives(vectors.where("vec_id < 0"), vectors).count() == 0


def test_far_blocks_are_not_read(spark, monkeypatch):
    """Two clusters that lie apart: a window inside one needs no block of the other."""
    monkeypatch.setattr(hard_negatives, "BLOCK", 25)
    draw = np.random.default_rng(5)
    rows = [(k, (np.array([1.0, 0.0] if k % 2 else [0.0, 1.0]) + draw.normal(size=2) * 0.03).tolist(), k // 2 % 2, "", "", 0) for k in range(400)]
    vectors, routes = spark.createDataFrame(rows, VECTORS), []
    plain = hard_negatives.stored

    def kept(df, name):
        out = plain(df, name)
        if name in ("negative-routes", "negative-blocks"):
            routes.append(out.count())
        return out

    monkeypatch.setattr(hard_negatives, "stored", kept)
    assert hard_negatives.hard_negatives(vectors, vectors.where("vec_id = 1")).count() == 15
    blocks, positive_reads, negative_reads = routes
    assert positive_reads <= blocks / 2 and negative_reads <= blocks / 2


def plain_trie(turns: list[tuple], silent: list[int]) -> tuple[list[tuple], dict]:
    """Nodes with their totals, by walking every prefix of every conversation."""
    said: dict[int, list] = {c: [] for c in silent}
    for c, turn, role, text, *_ in turns:
        if c is not None:
            said.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(v)) for c, v in said.items()}
    members: dict[tuple, list[int]] = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    nodes = []
    for node, held in members.items():
        under = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        nodes.append((min(held), len(node), min(members[node[:-1]]) if node else None, len(held),
                      sum(len(n) == len(node) + 1 for n in under), sum(n not in inner for n in under),
                      sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)))
    return nodes, {c: (len(p), min(members[p])) for c, p in paths.items()}


def test_trie_matches_walking_every_prefix(spark):
    # Made-up chat turns: shared openings, equal conversations, nulls, repeated rows, one long conversation.
    draw, rows = random.Random(3), []
    for c in range(60):
        rows += [(c, t, draw.choice(["user", "user", None]), draw.choice(["a", "bé", "", None]), "x") for t in range(draw.randint(1, 6))]
    rows += [(70 + c, t, "user", "a", "x") for c in range(30) for t in range(3)] + [(200, t, "user", "a", "x") for t in range(37)]
    rows += rows[:5] + [(61, None, "user", "late", "x"), (61, 0, "user", "a", "x"), (None, 1, "user", "a", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    silent = spark.createDataFrame([(500,), (0,), (None,)], "conv_id long")
    nodes, ends = prefix_trie.prefix_trie(turns, silent)
    wanted, ended = plain_trie(rows, [500])
    def key(row):
        return row[1], row[0]

    assert sorted((tuple(r) for r in nodes.collect()), key=key) == sorted(wanted, key=key)
    assert {r.conv_id: (r.depth, r.node_conv_id) for r in ends.collect()} == ended
    for row in prefix_trie.with_end_hashes(nodes, ends).collect():
        here = sorted(c for c, at in ended.items() if at == (row.depth, row.conv_id))
        assert row.ends_sha256 == hashlib.sha256(",".join(map(str, here)).encode()).hexdigest()


def test_trie_of_silent_and_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    nodes, ends = prefix_trie.prefix_trie(turns, spark.createDataFrame([(4,), (3,)], "conv_id long"))
    assert [tuple(r) for r in nodes.collect()] == [(3, 0, None, 2, 0, 1, 0)]
    assert {tuple(r) for r in ends.collect()} == {(3, 0, 3), (4, 0, 3)}
    nodes, ends = prefix_trie.prefix_trie(turns)
    assert nodes.count() == ends.count() == 0
