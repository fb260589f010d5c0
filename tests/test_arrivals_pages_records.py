"""Loads that renew only what they change, single pages of an ordered table, and single stations' records."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalized
from wxlake.plans import arrivals, pages, records
from wxlake.plans.reports import yearly_temperature
from wxlake.schemas import OBSERVATION_FIELDS
from wxlake.workspace import new_workspace

READINGS = ("station_id string, date_str string, element string, value double, m_flag string, q_flag string, s_flag string, "
            "obs_time string, file_year int, published_at timestamp")


class Stopped(RuntimeError):
    """Stands for the end of the process."""


def readings(spark, rows):
    """Rows of (station, date, value, file year), the rest filled in."""
    at = datetime.datetime(2022, 1, 1, tzinfo=datetime.timezone.utc)
    return spark.createDataFrame([(s, d, "TAVG", v, None, None, "S", None, y, at) for s, d, v, y in rows], READINGS)


FIRST = [("VM1", "20200101", 10.0, 2020), ("VM1", "20210101", 20.0, 2021), ("VM2", "2021", None, 2021), ("US1", "20210101", 5.0, 2021)]
LATER = [("VM1", "20210102", 40.0, 2021), ("VM1", "20210102", 40.0, 2021), ("VM2", None, 7.0, 2021), ("US1", "20200101", 1.0, 2020)]


@pytest.fixture
def store(spark):
    ws = new_workspace(spark)
    return arrivals.CountryReports(ws.path("lake"), ws.path("sums"), ws.path("finished"), ws.table("VM_raw"),
                                   lambda year: ws.table(f"VM_avg_tmp_{year}"))


def location(spark, table: str) -> str:
    return next(r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if r.col_name == "Location")


@pytest.mark.parametrize("step", ["lake", "raw table", "sums", "report 2021"])
def test_a_stopped_load_ends_like_one_full_run(spark, store, step):
    stations = spark.createDataFrame([("VM1", "ONE"), ("VM1", "ONE"), ("VM2", "TWO")], "station_id string, name string")
    assert arrivals.take_in(spark, readings(spark, FIRST), "first", stations, store) == [2020, 2021]
    untouched = location(spark, store.report_table(2020))

    def stop(at: str) -> None:
        if at == step:
            raise Stopped

    with pytest.raises(Stopped):
        arrivals.take_in(spark, readings(spark, LATER), "later", stations, store, stop)
    assert arrivals.take_in(spark, readings(spark, LATER), "later", stations, store) == [2021]
    assert arrivals.take_in(spark, readings(spark, LATER), "later", stations, store) == []

    everything = readings(spark, FIRST + LATER)
    full = yearly_temperature(everything, stations, "VM", extra_keys=["file_year"])
    reports = arrivals.read_reports(spark, store, [2020, 2021])
    assert normalized(reports.select(*full.columns).collect()) == normalized(full.collect())
    assert location(spark, store.report_table(2020)) == untouched
    own = everything.where(F.col("station_id").startswith("VM")).select(*OBSERVATION_FIELDS)
    assert normalized(spark.table(store.raw_table).select(*OBSERVATION_FIELDS).collect()) == normalized(own.collect())
    assert spark.read.parquet(store.lake).count() == len(FIRST + LATER)


def test_single_pages_are_those_of_the_whole_table(spark, odd_dir):
    ws = new_workspace(spark)
    source = spark.read.parquet(f"{odd_dir}/readings.parquet").where("file_year = 2021")
    table = pages.Pages.store(source.repartition(7), ws.path("pages"), page_rows=1000)
    rows = normalized(table.all().collect())
    last = rows[-1][0]
    assert [r[1] for r in rows] == list(range(1, source.count() + 1))
    for number in (1, 2, last // 2, last):
        assert normalized(table.page(number).collect()) == [r for r in rows if r[0] == number]
    assert table.page(last + 1).collect() == []


def test_one_station_reads_a_small_part_of_the_lake(spark, small_dir):
    lake = new_workspace(spark).path("records")
    source = spark.read.parquet(f"{small_dir}/readings.parquet")
    records.add_readings(source.where("file_year < 2022"), lake)
    records.add_readings(source.where("file_year >= 2022"), lake)
    station = source.where("station_id LIKE 'US%'").groupBy("station_id").count().orderBy("count", "station_id").first().station_id
    found = records.station_records(spark, lake, [station, station, "absent", None])
    assert normalized(found.collect()) == normalized(source.where(F.col("station_id") == station).select(*found.columns).collect())

    scan = records.station_records(spark, lake, [station])
    scan.collect()
    leaves = scan._jdf.queryExecution().executedPlan().collectLeaves()
    assert leaves.head().metrics().apply("numOutputRows").value() < source.count() / 10
    assert records.station_records(spark, lake, []).collect() == []
    assert spark.read.parquet(lake).count() == source.count()
