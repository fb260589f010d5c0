"""Stations whose coordinates can't be read stay in the results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wxlake.operators import geo
from wxlake.plans import catalog
from wxlake.schemas import STATION_FIELDS


@pytest.fixture
def stations(spark):
    places = [("A", "10.0", "20.0"), ("B", "10.1", "20.0"), ("C", "", "20.0"), ("D", "95.0", "20.0"), ("E", "x", "y")]
    rows = spark.createDataFrame(places, "station_id string, lat string, lon string")
    return rows.select(*[c if c in rows.columns else F.lit("").alias(c) for c in STATION_FIELDS])


def test_nearest_station_keeps_stations_without_a_place(stations):
    found = {r.station_id: (r.neighbor_id, r.distance_km) for r in catalog.nearest_station(stations).collect()}
    assert found["A"][0] == "B" and found["B"][0] == "A"
    assert {k: found[k] for k in "CDE"} == dict.fromkeys("CDE", (None, None))


def test_components_keep_stations_without_a_place(stations):
    found = {r.station_id: (r.component_id, r.component_size) for r in catalog.neighbor_components(stations).collect()}
    assert found == {"A": ("A", 2), "B": ("A", 2), "C": ("C", 1), "D": ("D", 1), "E": ("E", 1)}


def test_cells_count_stations_without_a_place(spark, stations):
    readings = spark.createDataFrame([("A", "20240101", "TAVG", 10.0), ("C", "20240101", "TAVG", 30.0)],
                                     "station_id string, date_str string, element string, value double")
    density = {(r.cell_lat, r.cell_lon): (r.n_listed, r.n_reporting) for r in catalog.station_density(readings, stations).collect()}
    assert density == {(10, 20): (2, 1), (None, None): (3, 1)}
    means = {r.cell_lat: r.mean_tavg_c for r in catalog.grid_cell_means(readings, stations).collect()}
    assert means == {10: 1.0, None: 3.0}


def test_long_chains_are_joined_in_few_rounds(spark, monkeypatch):
    # A chain that falls from its second vertex to its last: the smallest id stands at one end, the next one at the other.
    chain, rounds, store = [0, *range(59, 0, -1)], [], geo.stored
    monkeypatch.setattr(geo, "stored", lambda df, name: rounds.append(name) or store(df, name))
    vertices = spark.createDataFrame([(v,) for v in [*chain, 60]], "id long")
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    found = {r.id: r.label for r in geo.connected_components(vertices, edges).collect()}
    assert found == dict.fromkeys(range(60), 0) | {60: 60}
    assert len(rounds) <= 12
