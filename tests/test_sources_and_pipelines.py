"""Readers, lake writes, catalog loads and restarts on small hand-built inputs."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wxlake.plans import pipelines, reports
from wxlake.sources.lake import scan_lake
from wxlake.sources.observations import parse_observation_lines, raw_fields, read_observation_csv
from wxlake.sources.stations import parse_station_lines
from wxlake.workspace import new_workspace

# Made-up observation lines for the tests, with odd rows on purpose.
LINES = [
    "\ufeffID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME",
    "VMM00000001,20200101,TAVG,150,H,,S,",
    "VMM00000001,20200229,TAVG,200,H,,S,0700\r",
    '"VMM00000002","20200101","TAVG",270,H,,S,',
    "",
    "VMM00000002,20200101,TAVG,NaN,H,,S,",
    "USW00000004,20200101,PRCP,1O5",
    "USW00000004,20200102,PRCP,12.5,,,W,2400,X,9",
    "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME",
    " VMM00000003 ,20200101,TAVG,-5,,,S,",
    "#" + "x" * 300,
]

# Made-up fixed-width station lines; the third is short, the last has a tab and a carriage return.
STATION_LINES = [
    "VMM00000001  21.0170  105.8000    6.0    NORTH TOWN                     GSN     48001",
    "VMM00000002  10.8170  106.6670   10.0    SOUTH TOWN                             48002",
    "VMM00000003  16.0440  108.1990 -999.9    NO READINGS",
    "   ",
    "USW00000004  40.7790  -73.9690   39.6 NY PARK, EAST SIDE\t                   HCN 72004\r",
]


def _lines(spark, lines):
    return spark.createDataFrame([(i, 2020, line) for i, line in enumerate(lines)], "line_id long, file_year int, line string")


def test_parse_observation_lines(spark):
    rows = parse_observation_lines(_lines(spark, LINES)).collect()
    assert len(rows) == 8  # header twice and the empty line dropped
    by_id = [(r.station_id, r.date_str, r.value) for r in rows]
    assert ("VMM00000001", "20200229", 200.0) in by_id
    assert ("VMM00000002", "20200101", 270.0) in by_id  # quotes removed
    assert ("VMM00000002", "20200101", None) in by_id  # NaN is not a number
    assert ("USW00000004", "20200101", None) in by_id  # 1O5 is not a number
    assert (" VMM00000003 ", "20200101", -5.0) in by_id  # nothing trimmed
    short = [r for r in rows if r.value is None and r.station_id == "USW00000004"][0]
    assert short.m_flag is None and short.obs_time is None
    long_row = [r for r in rows if r.value == 12.5][0]
    assert long_row.obs_time == "2400"
    assert [r for r in rows if r.obs_time == "0700"][0].date_str == "20200229"  # carriage return removed


def test_raw_fields_keep_headers(spark):
    rows = raw_fields(_lines(spark, LINES)).collect()
    assert len(rows) == len(LINES) - 1
    assert rows[0]._c0 == "\ufeffID"


def test_station_layout(spark):
    lines = spark.createDataFrame([(i, l) for i, l in enumerate(STATION_LINES)], "line_no long, line string")
    rows = {r.station_id: r for r in parse_station_lines(lines).collect()}
    assert len(rows) == 4
    assert rows["VMM00000003"].gsn == "" and rows["VMM00000003"].wmo_id == ""
    assert rows["VMM00000001"].lat == "21.0170" and rows["VMM00000001"].gsn == "GSN"
    assert rows["USW00000004"].state == "NY" and rows["USW00000004"].name == "PARK, EAST SIDE"
    assert rows["USW00000004"].hcn_crn == "HCN" and rows["USW00000004"].wmo_id == "72004"
    assert rows["USW00000004"].country_code == "US"


def test_ingest_and_reingest_replace_whole_year(spark):
    ws = new_workspace(spark)
    lake = ws.path("lake")
    lines = _lines(spark, LINES)
    pipelines.ingest_year(spark, lines, lake, 2020)
    pipelines.ingest_year(spark, lines, lake, 2021)
    pipelines.ingest_year(spark, lines.where(~F.col("line").startswith("US")), lake, 2020)
    got = scan_lake(spark, lake).groupBy("file_year", "country_code").count().collect()
    counts = {(r.file_year, r.country_code): r["count"] for r in got}
    assert ("2020", "US") not in counts and (2020, "US") not in counts
    assert counts[(2021, "US")] == 2
    assert counts[(2020, "VM")] == 4
    assert counts[(2020, " V")] == 1
    assert counts[(2020, "#x")] == 1


def test_backfill_restart_loads_each_year_once(spark):
    ws = new_workspace(spark)
    lines = _lines(spark, LINES)
    args = (spark, lambda y: lines, ws.path("lake"), [2020, 2021, 2022], "VM", ws.table("VM_raw"), ws.path("p"))

    def stop(step, year):
        if step == "lake_written" and year == 2021:
            raise pipelines.Interrupted("stop")

    with pytest.raises(pipelines.Interrupted):
        pipelines.backfill(*args, hook=stop)
    assert spark.table(ws.table("VM_raw")).count() == 4
    out = pipelines.backfill(*args)
    assert out.count() == 12


def test_append_never_deduplicates(spark, tiny_dir):
    once = pipelines.run_load_country_table(spark, tiny_dir).count()
    twice = pipelines.run_append_country_twice(spark, tiny_dir).count()
    assert twice == 2 * once and once > 0


def test_csv_round_trip_is_lossless(spark, odd_dir):
    out = pipelines.run_export_csv_gzip(spark, odd_dir)
    src = spark.read.parquet(f"{odd_dir}/readings.parquet").where("file_year = 2022").select(*out.columns)
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def test_csv_reader_with_header_skips_first_line(spark):
    folder = tempfile.mkdtemp(prefix="wxlake-csv-")
    with gzip.open(os.path.join(folder, "2020.csv.gz"), "wt") as fh:
        fh.write("VMM00000001,20200101,TAVG,150,H,,S,\nVMM00000001,20200102,TAVG,abc,H,,S,\n")
    assert read_observation_csv(spark, folder, header=True).count() == 1
    rows = read_observation_csv(spark, folder, header=False).collect()
    assert len(rows) == 2 and rows[1].value is None


def test_daily_temperature_fails_on_bad_date(spark):
    readings = spark.createDataFrame(
        [("VMM00000001", "20200230", "TAVG", 1.0, None, None, None, None, 2020)],
        "station_id string, date_str string, element string, value double, m_flag string, q_flag string, "
        "s_flag string, obs_time string, file_year int")
    stations = spark.createDataFrame([("VMM00000001", "1.5", "2.5", "X")], "station_id string, lat string, lon string, name string")
    assert [(r.created_date, r.value, r.city) for r in reports.daily_temperature(readings, stations).collect()] == [(None, 1.0, "X")]
    good = readings.withColumn("date_str", F.lit("20200229"))
    row = reports.daily_temperature(good, stations).first()
    assert str(row.lat) == "1.500000000" and row.value == 1.0


def test_yearly_temperature_fixture(spark):
    readings = parse_observation_lines(_lines(spark, LINES))
    stations = spark.createDataFrame(
        [("VMM00000001", "NORTH TOWN"), ("VMM00000002", "SOUTH TOWN"), ("VMM00000002", "SOUTH TOWN")],
        "station_id string, name string")
    rows = {(r.station_id, r.year): r for r in reports.yearly_temperature(readings, stations).collect()}
    assert rows[("VMM00000001", 2020)].average_tmp == 17.5
    assert rows[("VMM00000002", 2020)].max_tmp == 27.0


def test_legacy_names_are_renamed(spark):
    from wxlake.sources import with_clean_names

    df = spark.createDataFrame([("VMM00000001", "H", "0700")], "StationId string, `M-Flag` string, `Obs-Time` string")
    assert with_clean_names(df).columns == ["station_id", "m_flag", "obs_time"]


def test_command_line_runs_a_job(spark, tiny_dir, capsys):
    from wxlake import cli

    assert "yearly_temperature" in cli.jobs() and len(cli.jobs()) >= 70
    assert cli.main(["coverage_top", "--tables", tiny_dir, "--show", "3"]) == 0
    assert "num_records" in capsys.readouterr().out


def test_null_country_goes_to_default_partition(spark):
    ws = new_workspace(spark)
    lake = ws.path("lake")
    lines = _lines(spark, [",20200101,TAVG,1,,,S,", "VMM00000001,20200101,TAVG,2,,,S,"])
    year = pipelines.ingest_year(spark, lines, lake, 2020)
    got = {(r.country_code, r.value) for r in year.collect()}
    assert got == {(None, 1.0), ("VM", 2.0)}
    folders = set(os.listdir(os.path.join(lake.removeprefix("file:"), "file_year=2020")))
    assert "country_code=__HIVE_DEFAULT_PARTITION__" in folders
