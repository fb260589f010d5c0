"""Queries without a registered SQL statement, checked by brute force or by their bounds."""

from __future__ import annotations

import math

from tests.conftest import duck
from wxlake.plans import catalog, estimates, models
from wxlake.plans.sql_fragments import DATE_EXPR


def test_latency_quantiles_within_rank_error(spark, small_dir):
    delays = {}
    rows = duck(small_dir).execute(f"""
        SELECT substr(station_id, 1, 2),
               (epoch_us(published_at) - epoch_us(CAST({DATE_EXPR} AS TIMESTAMP))) / 3600000000.0
        FROM readings WHERE station_id IS NOT NULL AND {DATE_EXPR} IS NOT NULL""").fetchall()
    for c, d in rows:
        delays.setdefault(c, []).append(d)
    for r in estimates.run_latency_quantiles(spark, small_dir).collect():
        xs = sorted(delays[r.country_code])
        n = len(xs)
        assert r.n_rows == n
        for q, est in [(0.5, r.p50_h), (0.95, r.p95_h), (0.99, r.p99_h)]:
            lo = xs[min(n, max(1, math.ceil((q - 0.005) * n))) - 1]
            hi = xs[min(n, max(1, math.ceil((q + 0.005) * n))) - 1]
            assert lo - 1e-9 <= est <= hi + 1e-9


def test_neighbor_components_against_all_pairs(spark, small_dir):
    pts = duck(small_dir).execute("""
        SELECT DISTINCT station_id, CAST(lat AS DOUBLE), CAST(lon AS DOUBLE) FROM stations""").fetchall()

    def km(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    parent = {p[0]: p[0] for p in pts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            if km(a, b) <= 25.0:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for p in pts:
        members.setdefault(find(p[0]), []).append(p[0])
    want = {s: (min(m), len(m)) for m in members.values() for s in m}
    got = {r.station_id: (r.component_id, r.component_size)
           for r in catalog.run_neighbor_components(spark, small_dir).collect()}
    assert got == want


def test_station_clusters_cover_stations_and_repeat(spark, small_dir):
    first = models.run_station_clusters(spark, small_dir)
    rows = first.collect()
    assert rows and all(0 <= r.cluster < 6 for r in rows)
    assert len({r.station_id for r in rows}) == len(rows)
    measured = {s for s, in duck(small_dir).execute(
        "SELECT DISTINCT station_id FROM readings WHERE element = 'TMAX' AND value <> -9999").fetchall()}
    assert all(r.tmax_jan_jul_mean_c is None for r in rows if r.station_id not in measured)
    again = models.run_station_clusters(spark, small_dir)
    assert first.select("station_id", "cluster").exceptAll(again.select("station_id", "cluster")).count() == 0


def test_scan_csv_round_trip(spark, odd_dir):
    from wxlake.plans import steps
    from wxlake.schemas import OBSERVATION_FIELDS

    got = steps.run_scan_csv(spark, odd_dir)
    src = spark.read.parquet(f"{odd_dir}/readings.parquet").where("file_year = 2022").select(*OBSERVATION_FIELDS)
    assert got.count() == src.count()
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0
