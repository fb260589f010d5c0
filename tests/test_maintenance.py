"""Exactly-once loads, table rebuilds, and upkeep of the lake, with stops between their steps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalized
from wxlake.plans import maintenance, pipelines
from wxlake.schemas import LEGACY_NAMES, OBSERVATION_FIELDS, OBSERVATION_SCHEMA
from wxlake.workspace import new_workspace


class Stopped(RuntimeError):
    """Stands for the end of the process."""


def observation(station: str | None, date: str = "20200101", element: str = "TAVG", value: float | None = 1.0) -> tuple:
    return station, date, element, value, None, None, "S", "0700"


def observations(spark, rows):
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def rows_of(df) -> list[tuple]:
    return normalized(df.select(*OBSERVATION_FIELDS).collect())


@pytest.mark.parametrize("step", ["lake_written", "appended", "loaded"])
def test_backfill_loads_each_year_once_wherever_it_stops(spark, step):
    ws = new_workspace(spark)
    lines = {year: spark.createDataFrame([(f"VM000000001,{year}0101,TAVG,5,,,S,",)] * 2, "line string") for year in (2020, 2021)}
    args = (spark, lines.__getitem__, ws.path("lake"), [2020, 2021], "VM", ws.table("VM_raw"), ws.path("progress"))

    def stop(at: str, year: int) -> None:
        if (at, year) == (step, 2020):
            raise Stopped

    with pytest.raises(Stopped):
        pipelines.backfill(*args, hook=stop)
    for _ in range(2):
        table = pipelines.backfill(*args)
        assert table.columns == OBSERVATION_FIELDS
        assert sorted(r.date_str for r in table.collect()) == ["20200101"] * 2 + ["20210101"] * 2


def test_migration_keeps_every_row_and_resumes(spark, monkeypatch):
    ws = new_workspace(spark)
    old_name = {new: old for old, new in reversed(LEGACY_NAMES.items())}
    rows = [observation(s) for s in ("US1", "us1", " VM1", None, "VM1", "VM1", "01X")]
    for year in (2020, 2021):
        df = observations(spark, rows).withColumnsRenamed({c: old_name[c] for c in OBSERVATION_FIELDS})
        df.withColumn("countryCode", F.substring("StationId", 1, 2)).write.partitionBy("countryCode").parquet(f"{ws.path('old')}/{year}")
    args = (spark, ws.path("old"), ws.path("lake"), [2020, 2021], ws.path("progress"))
    write, written = maintenance.write_lake_year, []

    def stop_in_second(df, lake, year):
        written.append(year)
        write(df, lake, year)
        if written == [2020, 2021]:
            raise Stopped

    monkeypatch.setattr(maintenance, "write_lake_year", stop_in_second)
    with pytest.raises(Stopped):
        maintenance.migrate_lake(*args)
    for _ in range(2):
        lake = maintenance.migrate_lake(*args)
        assert rows_of(lake) == rows_of(observations(spark, rows * 2))
        assert {r.country_code for r in lake.collect()} == {"US", "us", " V", None, "VM", "01"}
    assert written == [2020, 2021, 2021]


def test_compaction_changes_no_row_wherever_it_stops(spark, monkeypatch):
    ws = new_workspace(spark)
    rows = [observation(s, value=float(v)) for v in range(4) for s in ("US1", " VM1", None, "VM1", "VM1")]
    for at in range(4):
        observations(spark, rows[at * 5:at * 5 + 5]).withColumn("file_year", F.lit(2020)).withColumn("country_code", F.substring("station_id", 1, 2)) \
            .coalesce(1).write.mode("append").partitionBy("file_year", "country_code").parquet(ws.path("lake"))
    table = ws.table("observations")
    maintenance.create_lake_table(spark, table, ws.path("lake"))
    switch, switched = maintenance.switch_partition, []

    def stop_at_third(*args):
        if len(switched) == 2:
            raise Stopped
        switched.append(args)
        switch(*args)

    monkeypatch.setattr(maintenance, "switch_partition", stop_at_third)
    with pytest.raises(Stopped):
        maintenance.compact_lake(spark, table)
    assert rows_of(spark.table(table)) == rows_of(observations(spark, rows))
    monkeypatch.setattr(maintenance, "switch_partition", switch)
    packed = {r.country_code: r for r in maintenance.compact_lake(spark, table).collect()}
    assert {(k, r.n_rows, r.files_after) for k, r in packed.items()} == {("US", 4, 1), (" V", 4, 1), (None, 4, 1), ("VM", 8, 1)}
    assert sorted(r.files_before for r in packed.values()) == [1, 1, 4, 4]
    assert rows_of(spark.table(table)) == rows_of(observations(spark, rows))
    monkeypatch.setattr(maintenance, "switch_partition", stop_at_third)  # a third run switches nothing
    assert {r.files_before for r in maintenance.compact_lake(spark, table).collect()} == {1}
