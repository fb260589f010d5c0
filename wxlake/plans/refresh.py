"""The whole chain from raw files to one country's yearly reports in a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.plans.pipelines import LOAD_STATIONS_SQL, PARSED_LINES_CTE, ingest_year, load_stations
from wxlake.plans.reports import daily_temperature, yearly_temperature
from wxlake.schemas import OBSERVATION_FIELDS
from wxlake.sinks import Warehouse
from wxlake.sources.lake import read_table, scan_lake
from wxlake.workspace import new_workspace

YEARS = (2020, 2021, 2022, 2023)


def full_refresh(spark: SparkSession, lines_for_year: Callable[[int], DataFrame], station_lines: DataFrame, lake: str,
                 warehouse: Warehouse, years: Iterable[int] = YEARS, country: str = "VM", prefix: str = "") -> DataFrame:
    """Ingest the years and the stations, load both, and rebuild the daily model and a report for each year.

    Years and stations replace what the lake holds of them. The warehouse gets
    ``<country>_raw``, ``stations`` and ``<country>_avg_tmp_<year>`` in its own
    mode, each preceded by ``prefix``, and ``<country>_temp`` anew. A report
    reads only the lake folder of its year and country. Returns the reports
    with their ``file_year``.
    """
    years = [int(y) for y in years]
    for year in years:
        ingest_year(spark, lines_for_year(year), f"{lake}/observations", year)
    stations = load_stations(spark, station_lines, f"{lake}/stations", f"{prefix}stations", warehouse=warehouse)
    raw = scan_lake(spark, f"{lake}/observations", years=years, countries=[country]).select(*OBSERVATION_FIELDS)
    warehouse.write(raw, f"{prefix}{country}_raw")
    model = daily_temperature(warehouse.read(spark, f"{prefix}{country}_raw"), stations, country)
    warehouse.write(model, f"{prefix}{country}_temp", mode="overwrite")

    reports = None
    catalog = spark.read.parquet(f"{lake}/stations")
    for year in years:
        table = f"{prefix}{country}_avg_tmp_{year}"
        observed = scan_lake(spark, f"{lake}/observations", years=[year], countries=[country])
        warehouse.write(yearly_temperature(observed, catalog, country), table)
        report = warehouse.read(spark, table).select(F.lit(year).alias("file_year"), "*")
        reports = report if reports is None else reports.unionByName(report)
    return reports


def run_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two refreshes in mode ``overwrite`` to a destination outside the catalog; each row stays single."""
    ws = new_workspace(spark)
    lines = read_table(spark, tables_dir, "reading_lines")
    warehouse = Warehouse(mode="overwrite", options={"path": ws.path("warehouse_tables/{table}")}, external=True)
    for _ in range(2):
        reports = full_refresh(spark, lambda year: lines.where(F.col("file_year") == year),
                               read_table(spark, tables_dir, "station_lines"), ws.path("lake"), warehouse)
    return reports


# DuckDB statement for the reports of all years.
FULL_REFRESH_SQL = f"""WITH {PARSED_LINES_CTE},
s AS ({LOAD_STATIONS_SQL})
SELECT r.file_year, r.station_id, r.element,
       CAST(year(CASE WHEN regexp_full_match(r.date_str, '[0-9]{{8}}')
                      THEN try_strptime(r.date_str, '%Y%m%d') END) AS INTEGER) AS year,
       s.name AS city, avg(r.value) / 10 AS average_tmp, max(r.value) / 10 AS max_tmp, min(r.value) / 10 AS min_tmp
FROM parsed r JOIN s ON r.station_id = s.station_id
WHERE starts_with(r.station_id, 'VM') AND r.element = 'TAVG' AND r.file_year BETWEEN 2020 AND 2023
GROUP BY ALL"""
