"""End to end from files: a fixed-width station file and a gzip CSV year file.

Every row is made up for the test. The expected results are worked out by hand.
"""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from wxlake.plans import pipelines, reports
from wxlake.sources import read_observation_csv, read_station_file
from wxlake.workspace import new_workspace

STATIONS = """\
VMM00000001  21.0170  105.8000    6.0    NORTH TOWN                     GSN     48001
VMM00000002  10.8170  106.6670   10.0    SOUTH TOWN                             48002
VMM00000003  16.0440  108.1990 -999.9    NO READINGS
USW00000004  40.7790  -73.9690   39.6 NY PARK, EAST SIDE                    HCN 72004
"""

YEAR_2020 = """\
VMM00000001,20200101,TAVG,150,H,,S,
VMM00000001,20200229,TAVG,200,H,,S,0700
VMM00000001,20200701,TAVG,310,H,I,S,
VMM00000001,20200701,TMAX,380,,,S,
VMM00000001,20200702,TAVG,,H,,S,
VMM00000002,20200101,TAVG,270,H,,S,
VMM00000002,20200101,TAVG,270,H,,S,
VMM00000002,20210101,TAVG,280,H,,S,
VMM00000009,20200101,TAVG,999,H,,S,
USW00000004,20200101,TAVG,-55,H,,W,2400
USW00000004,20200101,PRCP,0,T,,W,2400
"""


@pytest.fixture(scope="module")
def files():
    folder = tempfile.mkdtemp(prefix="wxlake-fixture-")
    with open(os.path.join(folder, "stations.txt"), "w") as fh:
        fh.write(STATIONS)
    os.makedirs(os.path.join(folder, "raw"))
    with gzip.open(os.path.join(folder, "raw", "2020.csv.gz"), "wt") as fh:
        fh.write(YEAR_2020)
    return folder


def _report(obs, stations):
    return {(r.station_id, r.year): (r.city, r.average_tmp, r.max_tmp, r.min_tmp)
            for r in reports.yearly_temperature(obs, stations, "VM").collect()}


def test_yearly_report_without_header(spark, files):
    obs = read_observation_csv(spark, f"{files}/raw", header=False)
    stations = read_station_file(spark, f"{files}/stations.txt")
    assert stations.count() == 4
    assert _report(obs, stations) == {
        ("VMM00000001", 2020): ("NORTH TOWN", 22.0, 31.0, 15.0),
        ("VMM00000002", 2020): ("SOUTH TOWN", 27.0, 27.0, 27.0),
        ("VMM00000002", 2021): ("SOUTH TOWN", 28.0, 28.0, 28.0),
    }


def test_header_true_loses_the_first_reading(spark, files):
    obs = read_observation_csv(spark, f"{files}/raw", header=True)
    stations = read_station_file(spark, f"{files}/stations.txt")
    assert _report(obs, stations)[("VMM00000001", 2020)] == ("NORTH TOWN", 25.5, 31.0, 20.0)


def test_stations_twice_double_daily_rows_not_yearly(spark, files):
    obs = read_observation_csv(spark, f"{files}/raw", header=False)
    stations = read_station_file(spark, f"{files}/stations.txt")
    twice = stations.unionByName(stations)
    assert reports.daily_temperature(obs, stations).count() == 7
    assert reports.daily_temperature(obs, twice).count() == 14
    assert _report(obs, twice) == _report(obs, stations)
    row = reports.daily_temperature(obs, stations).where(F.col("obs_time") == "0700").first()
    assert (str(row.created_date), row.value, str(row.lat), row.city) == ("2020-02-29", 200.0, "21.017000000", "NORTH TOWN")


def test_coverage_counts(spark, files):
    obs = read_observation_csv(spark, f"{files}/raw", header=False).withColumn("file_year", F.lit(2020))
    got = {(r.element, r.country_code): r.num_records for r in reports.coverage_counts(obs, 2020).collect()}
    assert got == {("TAVG", "VM"): 8, ("TMAX", "VM"): 1, ("TAVG", "US"): 1, ("PRCP", "US"): 1}


def test_invalid_date_nulls_year_but_fails_daily(spark, files):
    obs = read_observation_csv(spark, f"{files}/raw", header=False).withColumn(
        "date_str", F.when(F.col("date_str") == "20200229", "20200230").otherwise(F.col("date_str")))
    stations = read_station_file(spark, f"{files}/stations.txt")
    assert ("VMM00000001", None) in _report(obs, stations)
    daily = reports.daily_temperature(obs, stations).collect()
    assert len(daily) == 7 and [r.value for r in daily if r.created_date is None] == [200.0]


def test_file_lake_and_country_table(spark, files):
    ws = new_workspace(spark)
    lines = spark.read.text(f"{files}/raw").withColumnRenamed("value", "line")
    lake = ws.path("lake")
    year = pipelines.ingest_year(spark, lines, lake, 2020)
    assert year.where("country_code = 'VM'").count() == 9 and year.where("country_code = 'US'").count() == 2
    table = pipelines.load_country(spark, lake, 2020, "VM", ws.table("VM_raw"))
    assert table.count() == 9 and table.columns[0] == "station_id" and len(table.columns) == 8
    assert pipelines.load_country(spark, lake, 2020, "ZZ", ws.table("ZZ_raw")).count() == 0


def test_all_null_group_keeps_null_measures(spark, files):
    obs = read_observation_csv(spark, f"{files}/raw", header=False).where("NOT (station_id = 'VMM00000002' AND date_str = '20210101')")
    obs = obs.withColumn("value", F.when(F.col("station_id") == "VMM00000002", F.lit(None)).otherwise(F.col("value")))
    stations = read_station_file(spark, f"{files}/stations.txt")
    assert _report(obs, stations)[("VMM00000002", 2020)] == ("SOUTH TOWN", None, None, None)


def test_blank_latitude_fails_daily_only(spark, files):
    obs = read_observation_csv(spark, f"{files}/raw", header=False)
    stations = read_station_file(spark, f"{files}/stations.txt").withColumn(
        "lat", F.when(F.col("station_id") == "VMM00000001", F.lit("")).otherwise(F.col("lat")))
    assert _report(obs, stations) == _report(obs, read_station_file(spark, f"{files}/stations.txt"))
    with pytest.raises(SparkRuntimeException):
        reports.daily_temperature(obs, stations).collect()


def test_empty_station_id_counted_but_not_joined(spark, files):
    obs = read_observation_csv(spark, f"{files}/raw", header=False).withColumn(
        "station_id", F.when(F.col("station_id") == "VMM00000009", F.lit(None)).otherwise(F.col("station_id"))
    ).withColumn("file_year", F.lit(2020))
    counts = {(r.element, r.country_code): r.num_records for r in reports.coverage_counts(obs, 2020).collect()}
    assert counts[("TAVG", None)] == 1 and counts[("TAVG", "VM")] == 7
    stations = read_station_file(spark, f"{files}/stations.txt")
    assert reports.daily_temperature(obs, stations).where(F.col("station_id").isNull()).count() == 0
