"""Physical plans: filters reach the scan, partitions are pruned, no Python runs per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from wxlake.plans import catalog, climate, estimates, quality, reports
from wxlake.plans.pipelines import ingest_year
from wxlake.sources.lake import scan_lake
from wxlake.workspace import new_workspace


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_yearly_report_pushes_filters_and_prunes_columns(spark, tiny_dir):
    plan = plan_text(reports.run_yearly_temperature(spark, tiny_dir))
    assert "StringStartsWith(station_id,VM)" in plan
    assert "EqualTo(element,TAVG)" in plan
    assert "BroadcastHashJoin" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "date_str" in line][0]
    assert "published_at" not in scan and "m_flag" not in scan


def test_lake_scan_prunes_partitions(spark, tiny_dir):
    ws = new_workspace(spark)
    lines = spark.read.parquet(f"{tiny_dir}/reading_lines.parquet").where("file_year = 2022")
    ingest_year(spark, lines, ws.path("lake"), 2022)
    plan = plan_text(scan_lake(spark, ws.path("lake"), years=[2022], countries=["VM"]))
    pruned = [line for line in plan.splitlines() if "PartitionFilters" in line][0]
    assert "file_year" in pruned and "country_code" in pruned


@pytest.mark.parametrize("job", [
    reports.run_coverage_top, climate.run_monthly_station_climate, climate.run_data_gaps,
    climate.run_hottest_days_top10, quality.run_latest_reading_version, quality.run_outlier_readings,
    catalog.run_grid_cell_means, estimates.run_approx_temperature_quantiles,
])
def test_no_python_in_plans(spark, tiny_dir, job):
    plan = plan_text(job(spark, tiny_dir))
    for marker in ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert marker not in plan


def test_country_load_pushes_prefix_and_year(spark, tiny_dir):
    from pyspark.sql import functions as F

    from wxlake.functions.columns import country_code

    readings = spark.read.parquet(f"{tiny_dir}/readings.parquet")
    rows = readings.where((F.col("file_year") == 2022) & F.col("station_id").startswith("VM"))
    plan = plan_text(rows)
    assert "StringStartsWith(station_id,VM)" in plan and "EqualTo(file_year,2022)" in plan
    assert rows.count() == readings.where((F.col("file_year") == 2022) & (country_code("station_id") == "VM")).count()
