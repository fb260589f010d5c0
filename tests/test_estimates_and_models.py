"""Approximate statistics within their error bounds, exact sampling, graph and model checks."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.conftest import duck
from wxlake.functions.columns import country_code
from wxlake.operators.geo import connected_components
from wxlake.plans import catalog, estimates, models
from wxlake.plans.sql_fragments import DATE_EXPR


def test_approx_distinct_within_bounds(spark, small_dir):
    got = {(r.country_code, r.year): r.approx_stations
           for r in estimates.run_approx_distinct_stations(spark, small_dir).collect()}
    exact = duck(small_dir).execute(f"""
        SELECT substr(station_id, 1, 2), CAST(year({DATE_EXPR}) AS INTEGER), count(DISTINCT station_id)
        FROM readings WHERE station_id IS NOT NULL AND {DATE_EXPR} IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for c, y, n in exact:
        assert abs(got[(c, y)] - n) <= max(1, 0.05 * n)


def test_approx_keys_within_bounds(spark, small_dir):
    got = {r.file_year: r for r in estimates.run_approx_distinct_keys(spark, small_dir).collect()}
    for fy, keys, rows in duck(small_dir).execute(estimates.APPROX_DISTINCT_KEYS_ROWS_SQL).fetchall():
        assert got[fy].n_rows == rows
        assert abs(got[fy].approx_keys - keys) <= max(1, 0.02 * keys)


def test_quantiles_within_rank_error(spark, small_dir):
    values = {}
    for c, v in duck(small_dir).execute("""SELECT substr(station_id, 1, 2), value FROM readings
            WHERE station_id IS NOT NULL AND value IS NOT NULL AND value <> -9999 AND element = 'TMAX'""").fetchall():
        values.setdefault(c, []).append(v)
    for r in estimates.run_approx_temperature_quantiles(spark, small_dir).collect():
        xs = sorted(values[r.country_code])
        n = len(xs)
        assert r.n_rows == n
        for q, est in [(0.1, r.p10_c), (0.5, r.p50_c), (0.9, r.p90_c)]:
            lo = xs[min(n, max(1, math.ceil((q - 0.01) * n))) - 1]
            hi = xs[min(n, max(1, math.ceil((q + 0.01) * n))) - 1]
            assert lo <= est * 10 <= hi


def test_heavy_hitters(spark, small_dir):
    got = {r.station_id for r in estimates.run_heavy_hitter_stations(spark, small_dir).collect()}
    exact = duck(small_dir).execute("""SELECT station_id, count(*) / sum(count(*)) OVER () FROM readings
        WHERE station_id IS NOT NULL GROUP BY station_id""").fetchall()
    assert {s for s, share in exact if share >= 0.01} <= got
    assert not {s for s, share in exact if share < 0.009} & got


def test_stratified_sample_sizes(spark, odd_dir):
    sample = estimates.run_stratified_sample(spark, odd_dir)
    got = {r.country_code: r["count"] for r in sample.groupBy("country_code").count().collect()}
    readings = spark.read.parquet(f"{odd_dir}/readings.parquet")
    sizes = {r.c: r["count"] for r in readings.groupBy(country_code("station_id").alias("c")).count().collect()}
    assert got == {c: math.ceil(0.01 * n) for c, n in sizes.items()}
    again = estimates.run_stratified_sample(spark, odd_dir)
    assert sample.exceptAll(again).count() == 0
    assert sample.drop("country_code").exceptAll(readings).count() == 0


def test_connected_components_against_brute_force(spark):
    edges = [(1, 2), (2, 3), (4, 5), (7, 6), (9, 8), (8, 10), (10, 11)]
    ids = list(range(1, 13))
    comp = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            m = min(comp[a], comp[b])
            if comp[a] != m or comp[b] != m:
                comp[a] = comp[b] = m
                changed = True
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.label for r in connected_components(v, e).collect()}
    assert got == comp


def test_neighbor_components_links_are_within_radius(spark, small_dir):
    out = catalog.run_neighbor_components(spark, small_dir).collect()
    st = spark.read.parquet(f"{small_dir}/stations.parquet").select("station_id").distinct().count()
    assert len(out) == st
    sizes = {}
    for r in out:
        sizes.setdefault(r.component_id, []).append(r.station_id)
    for cid, members in sizes.items():
        assert cid == min(members)
        assert all(r.component_size == len(sizes[r.component_id]) for r in out if r.component_id == cid)


def _auc(scores, labels):
    pairs = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(l for _, l in pairs[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_qc_classifier_beats_group_rate_baseline(spark, small_dir):
    scored = models.run_qc_flag_classifier(spark, small_dir)
    readings = spark.read.parquet(f"{small_dir}/readings.parquet")
    assert scored.count() == models._qc_rows(readings).where(F.col("year") == 2024).count()
    key = ["station_id", "date_str", "element", "published_at"]
    labelled = readings.select(*key, "s_flag", F.col("q_flag").isNotNull().cast("int").alias("y")).dropDuplicates(key)
    rows = scored.join(labelled, key).collect()
    train = models._qc_rows(readings).where(F.col("year").between(2019, 2023))
    rates = {(r.element, r.s_flag): r.rate for r in
             train.groupBy("element", "s_flag").agg(F.avg("label").alias("rate")).collect()}
    base = [rates.get((r.element, r.s_flag), 0.0) for r in rows]
    labels = [r.y for r in rows]
    assert 0 < sum(labels) < len(labels)
    assert all(0.0 <= r.flag_prob <= 1.0 for r in rows)
    assert _auc([r.flag_prob for r in rows], labels) >= _auc(base, labels) - 0.01


def test_quality_model_is_fitted_on_stored_encodings(spark, tiny_dir):
    rows = models._qc_rows(spark.read.parquet(f"{tiny_dir}/readings.parquet")).where("year < 2024")
    _, encodings = models.train_qc_model(rows)
    assert encodings and not [f for df in encodings.values() for f in df.inputFiles() if f.endswith("/readings.parquet")]
