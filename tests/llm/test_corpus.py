"""Repeated lines, near copies, leaks, personal data, language, toxicity and vectors against plain versions."""

from __future__ import annotations

import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wxlake.llm import (
    decontamination,
    language_id,
    line_dedup,
    personal_data,
    similarity_join,
    toxicity,
    vector_search,
)
from wxlake.llm.words import shingle_hashes, split_words

DRAW = random.Random(4)
WORDS = ["".join(DRAW.choice("aeioulnrst") for _ in range(DRAW.randint(2, 8))) for _ in range(400)]
SCHEMA = "doc_id long, text string, class_id string"


def prose(n: int) -> str:
    return " ".join(DRAW.choice(WORDS) for _ in range(n))


def plain_classes(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    """Class and links of each text, comparing every pair."""
    sets = {}
    for k, text in texts.items():
        words = re.findall(r"[^\W_]+", text.lower())
        if words:
            sets[k] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))}
    root, links = {k: k for k in texts}, dict.fromkeys(texts, 0)

    def find(x):
        return x if root[x] == x else find(root[x])

    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (find(k), links[k]) for k in texts}


def test_near_copies_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK", 10)  # so that the large group is compared in blocks
    base, texts = prose(150).split(), {}
    for k in range(45):
        words = list(base)
        for _ in range(k % 4):
            words[DRAW.randrange(len(words))] = "changed"
        texts[k] = " ".join(words)
    texts |= {50: texts[3], 51: "", 52: "", 53: "one", 54: "One!", 55: "..."} | {k: prose(60) for k in range(60, 90)}
    docs = spark.createDataFrame([(k, t, "other") for k, t in texts.items()] + [(None, texts[0], None), (91, None, None)], SCHEMA)
    found = {r.doc_id: (r.class_id, r.n_links) for r in similarity_join.near_copies(docs).collect()}
    assert found.pop(None) == (None, 0)
    assert found.pop(91) == (91, 0)
    assert found == plain_classes(texts)
    assert similarity_join.near_copies(docs.limit(0)).count() == 0


def test_near_copies_in_one_group_share_their_ties(spark, monkeypatch):
    # Made-up texts: 150 copies of one text, each with another word at another place.
    words, sizes, store = prose(400).split(), {}, similarity_join.stored
    rows = [(k, " ".join([*words[:2 * k], f"changed{k}", *words[2 * k + 1:]])) for k in range(150)]

    def counted(df, name):
        kept = store(df, name)
        sizes[name] = kept.count()
        return kept

    monkeypatch.setattr(similarity_join, "stored", counted)
    found = similarity_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 149)}
    assert sizes["candidates"] <= 2 * len(rows)


def test_repeated_lines_match_sql(spark):
    rows = [(3, "A shared line here\nown one\n\tA SHARED line here "), (1, "a shared LINE here\nshort\nÉtude longue ici"),
            (2, "short\nétude longue ici\nlast shared words"), (4, "last shared words"), (5, ""), (6, None), (7, "\n\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", rows)
    found = line_dedup.dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256)).collect()
    assert sorted(map(tuple, found)) == sorted(con.execute(line_dedup.LINE_DEDUP_SQL).fetchall())
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_leaks_are_found_and_clean_texts_left(spark):
    items = {k: prose(20 + 5 * k) for k in range(6)}
    edited = items[5].split()
    edited[1] = "changed"
    docs = {0: prose(50) + ". " + items[2].upper() + "! " + prose(30), 1: prose(200), 2: items[0], 3: "", 4: None,
            5: prose(9) + " " + " ".join(edited), 6: items[1] + " " + items[3], 7: " ".join(items[4].split()[:12])}
    table = spark.createDataFrame(list(items.items()) + [(9, None), (None, "x")], "item_id long, text string")
    found = spark.createDataFrame(list(docs.items()), "doc_id long, text string").select(
        "doc_id", F.inline(decontamination.leaks(F.col("text"), table))).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 2), (2, 0), (5, 5), (6, 1), (6, 3)}
    assert {r.first_word for r in found if r.doc_id == 0} == {50}


def test_leaks_with_distant_fingerprints_are_found():
    draw, far = random.Random(6), 0
    for _ in range(3000):
        item = [draw.choice(WORDS) for _ in range(50)]
        edited = item[:25] + ["changed"] + item[26:]
        prints = [decontamination.fingerprints(decontamination.votes(shingle_hashes(split_words([" ".join(words)]).hashes, 5))
                                               .sum(axis=0, keepdims=True))[0] for words in (item, edited)]
        if int(prints[0] ^ prints[1]).bit_count() > 17:
            far += 1
            found = decontamination.Benchmark(((1, " ".join(item)),), 5).find(split_words([" ".join(edited)]).hashes, 0.8)
            assert [f["item_id"] for f in found] == [1]
    assert far


#: Made-up personal data for the test.
PERSONAL = ["a@b.c_d@e.f x@y.z", "1.2.3.4.5.6.7.8 999.1.1.1 001.02.3.4", "+1 (614) 555-8001. +49 30 1234567 -",
            "4111 1111 1111 1111 4111-1111-1111-1111 1", "🙂 a.b%c+d@mail.example.com, é 10.0.0.1", "", None, "1 " * 20000]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind: int, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        luhn = sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(digits[::-1])) % 10 == 0
        return [True, kind != 1 or all(int(p) <= 255 for p in found.split(".")), 12 <= len(digits) <= 19 and luhn,
                9 <= len(digits) <= 15][kind]

    return sorted((m.start(), kind, m.end()) for kind, p in enumerate(patterns) for m in re.finditer(p, text) if valid(kind, m[0]))


def test_personal_data_by_form_and_context(spark):
    known = [f"Passport 4111 1111 1111 1111 of {w}" for w in "abcdefgh"]
    texts = PERSONAL + known + ["Passport 77AB123456 of z", "Passport 12 of z", "about 77AB123457"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, confidence=0.1, support=1).collect()}
    for k, text in enumerate(texts):
        assert [(s.start, s.kind, s.end) for s in found[k].by_form] == plain_spans(text or "")
    unseen = len(texts) - 3
    assert [(s.start, s.end) for s in found[unseen].spans] == [(9, 19)]
    assert not found[unseen + 1].spans and not found[unseen + 2].spans


def test_secrets_are_found_by_what_introduces_them(spark):
    # Made-up access keys.
    keys = ["".join(DRAW.choice("0123456789abcdef") for _ in range(31)) + "7a" for _ in range(12)]
    texts = [f'set token = "{key}" and go' for key in keys] + [f"see {keys[0]} there", "the token = 5 holds", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs.union(docs)).collect()}
    for k in range(len(texts)):
        expected = [(personal_data.SECRET, 13, 46)] if k < len(keys) else []
        assert [tuple(s) for s in found[k].spans] == expected and not found[k].by_form
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_personal_data_written_with_blanks_is_learnt_from_and_found(spark):
    # Made-up numbers and addresses.
    texts = [f"Phone: +1 (614) 555-80{k} is new" for k in range(10, 22)]
    texts += [f"write to {a}{b}@example.org soon" for a in "abcd" for b in "xyz"]
    new = {"Phone: 0170 1234567 works": (7, 19), "Phone: (0170) 123-4567.": (7, 22), "write to user 1": None,
           "write to jo123456, please": (9, 17), "about 0170 1234568": None}
    docs = spark.createDataFrame(list(enumerate([*texts, *new])), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    for k, span in enumerate(new.values(), len(texts)):
        assert [(s.start, s.end) for s in found[k].spans] == ([span] if span else [])
        assert not found[k].by_form


def test_language_of_held_out_texts(spark):
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "éèêüöäst"}
    rows = [(k, " ".join("".join(DRAW.choice(alphabets[lang]) for _ in range(5)) for _ in range(20)), lang)
            for k, lang in enumerate(list(alphabets) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    names, prototypes = language_id.learn_prototypes(docs.where("doc_id < 60"))
    odd = spark.createDataFrame([(100, None, None), (101, "", None), (102, "12 !", None)], docs.schema)
    found = docs.where("doc_id >= 60").union(odd).select("lang", language_id.language(F.col("text"), names, prototypes).alias("f"))
    assert all(r.f.lang == (r.lang or "und") and 0 <= r.f.score <= 1 for r in found.collect())
    assert language_id.learn_prototypes(docs.limit(0))[0] == []


def test_missing_languages_are_filled_in(spark):
    rows = [(k, " ".join("".join(DRAW.choice(letters) for _ in range(5)) for _ in range(20)), lang)
            for k, (lang, letters) in enumerate([("aa", "abcdefgh"), ("bb", "mnopqrst")] * 20)]
    docs = spark.createDataFrame([*rows, (90, rows[0][1], None), (91, rows[1][1], None), (92, "12 !", None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert found == {k: lang for k, _, lang in rows} | {90: "aa", 91: "bb"}


def test_toxicity_of_held_out_texts_and_its_gradients():
    # Made-up words stand for insults.
    texts = [prose(60) + (" zorgish blarf " + prose(20) if k % 3 == 0 else "") for k in range(300)]
    toxic = np.array([int(k % 3 == 0) for k in range(300)])
    model = toxicity.train(texts[:200], toxic[:200])
    assert ((model.scores(texts[200:]) >= 0.5) == toxic[200:]).mean() > 0.95
    assert len(model.scores(["", "a"])) == 2
    network, x, y = toxicity.Network.fresh(), np.random.default_rng(1).normal(size=(6, 5, 3)).astype(np.float32), np.arange(6) % 2
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}

    def loss() -> float:
        p = 1 / (1 + np.exp(-network.forward(x)))
        return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())

    for name, gradient in network.gradients(x, y).items():
        at = (0,) * gradient.ndim
        network.weights[name][at] += 1e-3
        above = loss()
        network.weights[name][at] -= 2e-3
        below = loss()
        network.weights[name][at] += 1e-3
        assert gradient[at] == pytest.approx((above - below) / 2e-3, abs=2e-4), name


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [(k, [float(x) for x in v]) for k, v in enumerate(draw.normal(size=(300, 8)))]
    vectors += [(300 + k, vectors[0][1]) for k in range(40)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, table.where("vec_id % 50 = 0")).collect()
    data = np.array([v for _, v in vectors])
    for query in range(0, 340, 50):
        away = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        best = np.argsort(away, kind="stable")[:10].tolist()
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)] == best
    assert vector_search.nearest(table.limit(0), table.limit(0)).count() == 0


def test_nearest_vectors_read_more_lists_where_neighbours_lie_in_many(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PER_LIST", 5)  # so that a small table has 800 lists
    data = np.random.default_rng(5).normal(size=(4000, 32))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in vector_search.nearest(table, table.where("vec_id % 20 = 0")).collect()}
    true = set()
    for query in range(0, 4000, 20):
        away = ((data - data[query]) ** 2).sum(axis=1)
        away[query] = np.inf
        true |= {(query, k) for k in np.argsort(away)[:10].tolist()}
    assert len(found & true) >= 0.92 * len(true)


def test_nearest_vectors_of_several_lengths(spark):
    vectors = [(k, [1.0 + k, 2.0, 0.5][:1 + k % 3]) for k in range(30)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.nearest(table, table, k=3).collect()}
    data = np.array([v + [0.0] * (3 - len(v)) for _, v in vectors])
    assert len(found) == 90
    for query in range(30):
        away = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        best = [k for k in np.argsort(away, kind="stable").tolist() if k != query][:3]
        assert [found[query, n + 1] for n in range(3)] == [(k, pytest.approx(away[k])) for k in best]


def test_walks_leave_groups_of_centroids_far_from_others():
    draw = np.random.default_rng(7)
    centroids = (draw.normal(size=(60, 1, 16)) * 50 + draw.normal(size=(60, 40, 16))).reshape(-1, 16)
    lists = vector_search.Lists(centroids, vector_search.links(centroids))
    assert all(at in lists.walk(centroids[at] + 0.01, 40) for at in range(len(centroids)))


def test_line_dedup_of_very_long_texts_and_repeated_ids(spark):
    """Half of 50,000 lines go; with three documents asked for, rows that repeat an id count once."""
    first = [f"line number {k} of the text" for k in range(50_000)]
    second = [line if k % 2 else f"only here, line {k}" for k, line in enumerate(first)]
    docs = spark.createDataFrame([(1, "\n".join(first), "a"), (2, "\n".join(second), "b")], "doc_id long, text string, lines string")
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert (rows[1].n_dropped, rows[2].n_lines, rows[2].n_dropped, rows[2].lines) == (0, 50_000, 25_000, "b")
    assert rows[2].text == "\n".join(second[::2])
    few = spark.createDataFrame([(1, first[0]), (1, first[0]), (2, first[0])], "doc_id long, text string")
    assert {r.n_dropped for r in line_dedup.dedup_lines(few, min_docs=3).collect()} == {0}


def test_leaks_in_one_very_long_text(spark):
    items = [(k, prose(30)) for k in range(20)] + [(90, None), (None, prose(30)), (91, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    text = " ".join([prose(60_000), items[3][1], prose(60_000), items[7][1], items[7][1], prose(10)])
    docs = spark.createDataFrame([(1, text), (1, text), (2, None), (3, ""), (None, items[5][1])], "doc_id long, text string")
    found = docs.select("doc_id", F.inline(decontamination.leaks(F.col("text"), benchmark))).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.first_word) for r in found) == [(0, 5, 0)] + [(1, 3, 60_000)] * 2 + [(1, 7, 120_030)] * 2
    assert docs.select(F.size(decontamination.leaks(F.col("text"), benchmark.where("false"))).alias("n")).agg(F.sum("n")).first()[0] == 0


def test_every_near_fingerprint_is_found_through_the_blocks():
    draw = np.random.default_rng(1)
    index = decontamination.Benchmark(tuple((k, prose(12)) for k in range(40)), 5)
    for fingerprint in index.prints.tolist():
        for flips in (0, 5, decontamination.RADIUS):
            own = fingerprint
            for bit in draw.choice(64, flips, replace=False).tolist():
                own ^= 1 << bit
            wanted = [k for k, p in enumerate(index.prints.tolist()) if (p ^ own).bit_count() <= decontamination.RADIUS]
            assert index.near(own).tolist() == wanted


def test_pipeline_stages_take_effect(spark, tmp_path, monkeypatch):
    """Each stage rejects or cuts its own case and leaves clean documents alone."""
    shared, item, clean = "this line stands in two documents", prose(40), {k: prose(80) for k in range(10, 40)}
    rows = [(k, text, "en", "web", len(text)) for k, text in clean.items()]
    rows += [(1, "1234 5678", "en", "web", 9), (2, f"{shared}\n{prose(50)}", None, "web", 1), (3, f"{shared}\n{prose(50)}", "en", "web", 1),
             (50, clean[10] + " more", "en", "web", 1), (60, prose(20) + " " + item + " " + prose(20), "en", "web", 1), (None, prose(30), "en", None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    everyone = {r[0] for r in rows}
    assert set(kept["language"]) == everyone - {1} and kept["language"][2].lang == "en"
    assert shared in kept["repeated lines"][2].text and shared not in kept["repeated lines"][3].text
    assert set(kept["near copies"]) == everyone - {1, 50}
    assert set(kept["benchmark leaks"]) == everyone - {1, 50, 60}
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in encoded.collect()} == everyone - {1, 50, 60}
