"""Loads that must lose or repeat no row: blank dates, unreadable progress, line ends, rows out of order."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from wxlake.plans.increments import load_increment, merge_batch, read_increments, read_keyed, reading_schema
from wxlake.plans.pipelines import Interrupted, create_daily_view
from wxlake.plans.quality import quarantine_bad_lines, split_to_tables
from wxlake.sinks import replace_table
from wxlake.sources.observations import parse_observation_lines
from wxlake.streaming.jobs import _routed_batch_writer, read_arrivals, read_latest, start_dedupe, start_hourly_arrivals, start_ingest_lake
from wxlake.workspace import new_workspace


def reading(station, date, value, at):
    return (station, date, "TMAX", float(value), None, None, "S", None, 2022, at)


def test_merge_keeps_rows_with_blank_dates(spark):
    ws = new_workspace(spark)
    at = datetime.datetime(2022, 1, 5)
    first = spark.createDataFrame([reading(f"VM{n:09}", "", n, at) for n in range(40)], reading_schema())
    second = spark.createDataFrame([reading("VM000000099", "", 1, at)], reading_schema())
    merge_batch(spark, ws.path("keyed"), first)
    merge_batch(spark, ws.path("keyed"), second)
    assert read_keyed(spark, ws.path("keyed")).count() == 41


def test_merge_stopped_before_its_record_changes_nothing(spark, monkeypatch):
    table = new_workspace(spark).path("keyed")
    old, new = datetime.datetime(2022, 1, 5), datetime.datetime(2022, 2, 5)
    first = spark.createDataFrame([reading("VM000000001", "20220101", 1, old), reading("VM000000002", "20211231", 2, old)],
                                  reading_schema())
    second = spark.createDataFrame([reading("VM000000001", "20220101", 3, new)], reading_schema())
    merge_batch(spark, table, first)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        # The record of a merge is the only DataFrame made from local rows here.
        patch.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge_batch(spark, table, second)
    assert {r.station_id: r.value for r in read_keyed(spark, table).collect()} == {"VM000000001": 1, "VM000000002": 2}
    for _ in range(2):
        merge_batch(spark, table, second)
        assert {r.station_id: r.value for r in read_keyed(spark, table).collect()} == {"VM000000001": 3, "VM000000002": 2}


def test_merges_do_not_write_all_stored_rows_anew(spark):
    table = new_workspace(spark).path("keyed")
    for n in range(1, 10):
        rows = [reading(f"VM{n:09}", "20220101", n, datetime.datetime(2022, 1, n)), reading("VM000000000", "20220101", n, datetime.datetime(2022, 1, n))]
        merge_batch(spark, table, spark.createDataFrame(rows, reading_schema()))
    assert {r.station_id: r.value for r in read_keyed(spark, table).collect()} == {f"VM{n:09}": n or 9 for n in range(10)}
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{table}/rows").count()
    assert written <= 2 * 18


def test_copies_in_later_batches_are_found_without_a_state_store(spark, tmp_path):
    old, new = datetime.datetime(2022, 1, 5), datetime.datetime(2022, 3, 5)
    rows = [reading("VM000000001", "20220101", 1, old), reading(None, None, -0.0, old), reading("VM000000001", "20220101", 1, new)]
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "sink", "checkpoint"))
    for n, batch in enumerate((rows[:1] * 2, rows[1:], rows)):
        spark.createDataFrame(batch, reading_schema()).coalesce(1).write.parquet(f"{landing}/{n}")
        start_dedupe(read_arrivals(spark, f"{landing}/*", files_per_batch=None), sink, checkpoint).awaitTermination()
    found = [(r.station_id, str(r.value), r.published_at) for r in spark.read.parquet(sink).collect()]
    assert sorted(found, key=str) == sorted([("VM000000001", "1.0", old), (None, "-0.0", old), ("VM000000001", "1.0", new)], key=str)
    assert not (tmp_path / "checkpoint" / "state").exists()


@pytest.mark.parametrize("job", ["batch", "stream"])
def test_rows_of_one_large_part_are_written_by_several_tasks(spark, job):
    ws = new_workspace(spark)
    rows = spark.range(0, 20_000, 1, 1).select(F.concat(F.lit("VM"), "id").alias("station_id"), "id")
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, size in sizes.items():
            spark.conf.set(name, size)
        if job == "batch":
            split_to_tables(spark, rows, F.col("id") % 2 == 0, ws.path("rows"), ws.table("good"), ws.table("bad"))
        else:
            _routed_batch_writer(ws.path("rows"), F.when(F.col("id") % 2 == 0, "good").otherwise("bad"))(rows, 0)
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
    good = spark.read.parquet(f"{ws.path('rows')}/route=good")
    assert good.count() == 10_000 and len(good.inputFiles()) > 1


def test_load_stopped_between_file_years_repeats_and_skips_nothing(spark, tmp_path):
    lake, state = str(tmp_path / "lake"), str(tmp_path / "state")
    at = datetime.datetime(2022, 1, 5)
    rows = [reading(f"VM00000000{n}", "20220101", n, at)[:8] + (2020 + n % 3, at) for n in range(9)]
    source = spark.createDataFrame(rows * 2, reading_schema())

    def stop(year):
        raise Interrupted(f"after {year}")

    with pytest.raises(Interrupted, match="after 2020"):
        load_increment(spark, source, lake, state, datetime.datetime(2023, 1, 1), fault=stop)
    assert read_increments(spark, lake).count() == 6
    load_increment(spark, source, lake, state, datetime.datetime(2023, 1, 1))
    assert read_increments(spark, lake).exceptAll(source).count() == 0
    assert read_increments(spark, lake).count() == 18


def test_daily_view_fails_on_a_joined_bad_date_whatever_is_selected(spark):
    ws = new_workspace(spark)
    at = datetime.datetime(2022, 1, 5)
    stations = spark.createDataFrame([("VM000000001", "10.5", "106.25", "A TOWN")], "station_id string, lat string, lon string, name string")
    stations.write.saveAsTable(ws.table("stations"))

    def add(station, date):
        row = reading(station, date, 250, at)
        spark.createDataFrame([row[:2] + ("TAVG",) + row[3:]], reading_schema()).write.mode("append").saveAsTable(ws.table("raw"))

    add("VM000000001", None)
    add("VM000000001", "20220101")
    add("VM000000009", "no date")
    view = create_daily_view(spark, ws.table("daily"), ws.table("raw"), ws.table("stations"))
    assert {r.created_date for r in view.collect()} == {None, datetime.date(2022, 1, 1)}
    add("VM000000001", "20220230")
    view = spark.table(ws.table("daily"))
    assert view.count() == len(view.select("value").collect()) == 3
    assert sorted(str(r.created_date) for r in view.collect()) == ["2022-01-01", "None", "None"]


def test_unreadable_progress_stops_the_load(spark, tmp_path):
    state = tmp_path / "state"
    state.mkdir()
    (state / "part-0.parquet").write_text("not parquet; deliberately corrupted for the test")
    rows = spark.createDataFrame([reading("VM000000001", "20220101", 1, datetime.datetime(2022, 1, 2))], reading_schema())
    with pytest.raises(Exception):
        load_increment(spark, rows, str(tmp_path / "lake"), str(state), datetime.datetime(2023, 1, 1))


def test_only_one_carriage_return_is_removed(spark):
    line = "VM000000001,20220101,TMAX,15,,,S,0700"
    lines = spark.createDataFrame([(1, 2022, line + "\r"), (2, 2022, line + "\r\r"), (3, 2022, line.replace("15", "15\r"))],
                                  "line_id long, file_year int, line string")
    rows = {r.line_id: r for r in parse_observation_lines(lines, keep=["line_id"]).collect()}
    assert [rows[n].obs_time for n in (1, 2)] == ["0700", "0700\r"]
    assert rows[3].value is None
    found = {r.line_id: r for r in quarantine_bad_lines(lines).collect()}
    assert [found[n].reason for n in (1, 2, 3)] == [None, "bad_time", "bad_value"]
    assert found[2].line == line + "\r\r"


def test_split_of_no_lines_gives_two_empty_tables(spark):
    ws = new_workspace(spark)
    none = quarantine_bad_lines(spark.createDataFrame([], "line_id long, file_year int, line string"))
    split_to_tables(spark, none, F.col("reason").isNull(), ws.path("lines"), ws.table("good"), ws.table("bad"))
    assert spark.table(ws.table("good")).count() == spark.table(ws.table("bad")).count() == 0


def test_hourly_arrivals_count_rows_out_of_order(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for at in (datetime.datetime(2022, 3, 1, 12), datetime.datetime(2022, 1, 1, 3)):
        spark.createDataFrame([reading("VM000000001", "20220101", 1, at)] * 2, reading_schema()) \
            .write.mode("append").parquet(landing)
        arrivals = spark.readStream.schema(reading_schema()).parquet(landing)
        start_hourly_arrivals(arrivals, str(tmp_path / "table"), str(tmp_path / "checkpoint")).awaitTermination()
    counted = read_latest(spark, str(tmp_path / "table"), ["window_start", "country_code"])
    assert counted.agg(F.sum("n_rows")).first()[0] == 4


def test_rebuilt_table_keeps_its_rows_when_the_next_rebuild_fails(spark):
    table = new_workspace(spark).table("numbers")
    replace_table(spark, spark.range(3), table)
    before = spark.table(table)
    with pytest.raises(Exception, match="stopped for the test"):
        replace_table(spark, spark.range(5).select(F.raise_error(F.lit("stopped for the test")).cast("long").alias("id")), table)
    assert spark.table(table).count() == 3
    replace_table(spark, spark.range(5), table)
    assert spark.table(table).count() == 5
    assert before.count() == 3


def test_a_batch_takes_a_period_that_arrives_in_many_files(spark):
    ws = new_workspace(spark)
    row = reading("VM000000001", "20220101", 1, datetime.datetime(2022, 1, 5))
    for period, files in (("a", 3), ("b", 2)):
        spark.createDataFrame([row] * 6, reading_schema()).repartition(files).write.parquet(ws.path(f"landing/{period}"))
        arrivals = read_arrivals(spark, ws.path("landing/*"), files_per_batch=None)
        start_ingest_lake(arrivals, ws.path("lake"), ws.path("ckpt")).awaitTermination()
    assert spark.read.parquet(ws.path("lake")).count() == 12
    commits = spark.read.text(ws.path("ckpt/commits")).select(F.input_file_name()).distinct().count()
    assert commits == 2
