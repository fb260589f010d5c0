"""Load pipelines: yearly files into the lake, the lake into warehouse tables.

* ``ingest_year``: parse one year's observation lines and replace that year's
  lake folder, partitioned by country.
* ``load_country``: append one year of one country from the lake to the
  country's raw table (pruned scan, no deduplication).
* ``backfill``: ingest then load a list of years, restartable: a progress log
  records every completed load, so a rerun skips finished years and redoes an
  interrupted one from its lake write.
* ``load_stations``: parse the fixed-width station file on the executors,
  overwrite the station dataset and append it to the stations table.
* ``publish_yearly_reports``: the yearly temperature report of one country,
  one table per file year, from one aggregation over all years.
* ``convert_to_parquet`` / ``export_csv_gzip``: format conversions that read
  back what they wrote.
* ``rebuild_daily_table`` / ``create_daily_view``: the daily temperature
  model as a rebuilt table or as a catalog view over the stored tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions.columns import country_code
from wxlake.plans.reports import daily_temperature, yearly_temperature
from wxlake.schemas import OBSERVATION_FIELDS, OBSERVATION_SCHEMA, STATION_FIELDS
from wxlake.sinks.writers import (
    CSV_OPTIONS,
    Warehouse,
    append_table,
    create_or_replace_view,
    write_csv_gzip,
    write_lake_year,
    write_parquet,
)
from wxlake.sinks.versions import load_once, replace_table
from wxlake.sources.lake import read_if_written, read_table, scan_lake
from wxlake.sources.observations import parse_observation_lines, raw_fields
from wxlake.sources.stations import parse_station_lines
from wxlake.workspace import new_workspace

Hook = Callable[[str, int], None]


def _no_hook(step: str, year: int) -> None:
    return None


def parse_year(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed observation rows with ``country_code`` from one year's lines."""
    return parse_observation_lines(lines, line=line).withColumn("country_code", country_code("station_id"))


def ingest_year(spark: SparkSession, lines: DataFrame, lake: str, year: int, line: str = "line") -> DataFrame:
    """Parse a year's observation lines and replace ``file_year=year`` in the lake.

    Other years' folders are not touched; countries missing from the new
    lines disappear from this year. Returns the year as read back.
    """
    write_lake_year(parse_year(lines, line), lake, year)
    return scan_lake(spark, lake, years=[year])


def load_country(spark: SparkSession, lake: str, year: int, country: str, table: str,
                 warehouse: Warehouse = Warehouse()) -> DataFrame:
    """Load one year of one country from the lake into ``table`` (eight columns).

    Only the ``file_year``/``country_code`` folders are read. An absent
    country appends nothing. Rows are never deduplicated.
    """
    rows = scan_lake(spark, lake, years=[year], countries=[country]).select(*OBSERVATION_FIELDS)
    warehouse.write(rows, table)
    return warehouse.read(spark, table).select(*OBSERVATION_FIELDS)


def load_country_rows(spark: SparkSession, observations: DataFrame, year: int, country: str,
                      table: str) -> DataFrame:
    """``load_country`` for observations that are not laid out as a partitioned lake.

    The year and country filters are pushed into the scan of ``observations``
    (a two-letter country becomes a prefix filter the Parquet reader can use).
    """
    in_country = country_code("station_id") == country
    if len(country) == 2:
        in_country = F.col("station_id").startswith(country)
    rows = observations.where((F.col("file_year") == year) & in_country).select(*OBSERVATION_FIELDS)
    append_table(rows, table)
    return spark.table(table)


class ProgressLog:
    """Append-only record of completed (task, key) steps in a Parquet dataset.

    A step is recorded only after the work it stands for has committed, so
    reading the log after a crash tells which steps must be redone.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def done(self, task: str) -> set[int]:
        df = read_if_written(self.spark, self.path, "task string, key long")
        if df is None:
            return set()
        return {int(r.key) for r in df.where(F.col("task") == task).select("key").distinct().collect()}

    def mark(self, task: str, key: int) -> None:
        self.mark_all(task, [key])

    def mark_all(self, task: str, keys: list[int]) -> None:
        rows = [(task, int(k)) for k in keys]
        self.spark.createDataFrame(rows, "task string, key long").write.mode("append").parquet(self.path)


def backfill(spark: SparkSession, lines_for_year: Callable[[int], DataFrame], lake: str,
             years: Iterable[int], country: str, table: str, progress: str,
             line: str = "line", hook: Hook = _no_hook) -> DataFrame:
    """Ingest each year into the lake, then append its ``country`` rows to ``table``.

    Restartable: completed loads are recorded in the progress log at
    ``progress``. A rerun with the same arguments skips years already loaded
    and redoes the others from their lake write, which replaces any
    half-written year folder. ``table`` keeps each year's rows apart, so a year
    loaded but not recorded before a stop replaces its own rows.
    ``hook(step, year)`` is called after each step ("lake_written",
    "appended", "loaded"), for monitoring.
    """
    log = ProgressLog(spark, progress)
    task = f"load:{table}:{country}"
    finished = log.done(task)
    for year in years:
        if int(year) in finished:
            continue
        ingest_year(spark, lines_for_year(int(year)), lake, int(year), line=line)
        hook("lake_written", int(year))
        load_once(spark, scan_lake(spark, lake, years=[int(year)], countries=[country]), table, f"{country} {int(year)}")
        hook("appended", int(year))
        log.mark(task, int(year))
        hook("loaded", int(year))
    return spark.table(table).select(*OBSERVATION_FIELDS)


def load_stations(spark: SparkSession, lines: DataFrame, lake_path: str, table: str,
                  line: str = "line", warehouse: Warehouse = Warehouse()) -> DataFrame:
    """Parse station lines, overwrite the station dataset and load it into ``table``.

    The table is filled from the dataset just written, so lake and table hold
    the same rows.
    """
    write_parquet(parse_station_lines(lines, line=line).select(*STATION_FIELDS), lake_path)
    warehouse.write(spark.read.parquet(lake_path), table)
    return warehouse.read(spark, table)


def publish_yearly_reports(spark: SparkSession, observations: DataFrame, stations: DataFrame,
                           years: Iterable[int], country: str, table_for_year: Callable[[int], str],
                           checkpoint: bool = True, warehouse: Warehouse = Warehouse()) -> dict[int, str]:
    """Write the yearly temperature report of each file year to its own table.

    One aggregation keyed also by ``file_year`` serves all years, and the
    stations are read once. The small aggregated result is checkpointed to
    the shared checkpoint folder so each per-year write reuses it instead of
    recomputing from the observations.
    """
    years = [int(y) for y in years]
    obs = observations.where(F.col("file_year").isin(years))
    report = yearly_temperature(obs, stations, country, extra_keys=["file_year"])
    if checkpoint:
        report = report.checkpoint(eager=True)
    tables = {}
    for year in years:
        name = table_for_year(year)
        warehouse.write(report.where(F.col("file_year") == year).drop("file_year"), name)
        tables[year] = name
    return tables


def convert_to_parquet(spark: SparkSession, lines: DataFrame, dest: str, line: str = "line") -> DataFrame:
    """Parse observation lines into an unpartitioned dataset with ``country_code``; read it back."""
    write_parquet(parse_year(lines, line), dest)
    return spark.read.parquet(dest)


def export_csv_gzip(spark: SparkSession, rows: DataFrame, dest: str) -> DataFrame:
    """Write rows as gzip CSV with a header line and read them back with the same types."""
    write_csv_gzip(rows, dest)
    return spark.read.schema(rows.schema).options(**CSV_OPTIONS).csv(dest)


def rebuild_daily_table(spark: SparkSession, raw: DataFrame, stations: DataFrame, table: str,
                        country: str = "VM") -> DataFrame:
    """Rebuild ``table`` with the daily temperature model; on a bad coordinate
    the job fails and the previous table stays."""
    replace_table(spark, daily_temperature(raw, stations, country), table)
    return spark.table(table)


# Catalog view form of the daily model, over stored raw and station tables. The check stands in the
# join's condition, so that it holds whichever columns a reader selects, and names both tables, so
# that only joined rows meet it.
DAILY_VIEW_SQL = r"""
SELECT r.station_id,
       CASE WHEN r.date_str RLIKE '^[0-9]{{8}}\\z' THEN try_to_date(r.date_str, 'yyyyMMdd') END AS created_date,
       r.element, r.value, r.m_flag, r.q_flag, r.s_flag, r.obs_time,
       try_cast(s.lat AS DECIMAL(38,9)) AS lat, try_cast(s.lon AS DECIMAL(38,9)) AS lon, s.name AS city
FROM {raw} r JOIN {stations} s ON r.station_id = s.station_id
  AND CASE WHEN try_cast(s.lat AS DECIMAL(38,9)) IS NULL OR try_cast(s.lon AS DECIMAL(38,9)) IS NULL
           THEN raise_error(concat_ws(' ', 'not decimal numbers:', s.lat, s.lon, 'of', r.station_id))
           ELSE true END
WHERE startswith(r.station_id, '{country}') AND r.element = 'TAVG'
"""


def create_daily_view(spark: SparkSession, view: str, raw_table: str, stations_table: str,
                      country: str = "VM") -> DataFrame:
    """Create or replace a catalog view of the daily model over stored tables.

    The view reads the tables at query time, so it follows later appends
    without a rebuild, and fails exactly when the daily model would.
    """
    if not country.isalnum():
        raise ValueError(f"country code must be alphanumeric: {country!r}")
    create_or_replace_view(spark, view, DAILY_VIEW_SQL.format(raw=raw_table, stations=stations_table,
                                                              country=country))
    return spark.table(view)


# Jobs over a folder of stored tables -------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    lines = read_table(spark, tables_dir, "reading_lines")
    return lines if year is None else lines.where(F.col("file_year") == year)


def run_ingest_year(spark: SparkSession, tables_dir: str, year: int = 2022) -> DataFrame:
    """Ingest one year of raw observation lines into a fresh lake; return the year."""
    ws = new_workspace(spark)
    return ingest_year(spark, _lines(spark, tables_dir, year), ws.path("lake"), year).select(
        *OBSERVATION_FIELDS, "country_code", "file_year"
    )


def run_load_country_table(spark: SparkSession, tables_dir: str, year: int = 2022,
                           country: str = "VM") -> DataFrame:
    """Append one year of one country to a fresh raw table and read it back."""
    ws = new_workspace(spark)
    return load_country_rows(spark, read_table(spark, tables_dir, "readings"), year, country,
                             ws.table(f"{country}_raw"))


def run_append_country_twice(spark: SparkSession, tables_dir: str, year: int = 2022,
                             country: str = "VM") -> DataFrame:
    """Run the country load twice into one table: both copies stay."""
    ws = new_workspace(spark)
    readings = read_table(spark, tables_dir, "readings")
    table = ws.table(f"{country}_raw")
    load_country_rows(spark, readings, year, country, table)
    return load_country_rows(spark, readings, year, country, table)


def run_backfill_years(spark: SparkSession, tables_dir: str, years: tuple[int, ...] = (2020, 2021, 2022, 2023),
                       country: str = "VM") -> DataFrame:
    """Ingest and load several years into a fresh lake and raw table."""
    ws = new_workspace(spark)
    return backfill(spark, lambda y: _lines(spark, tables_dir, y), ws.path("lake"), years, country,
                    ws.table(f"{country}_raw"), ws.path("progress"))


class Interrupted(RuntimeError):
    """Raised by a monitoring hook to stop a backfill part way."""


def run_backfill_restart(spark: SparkSession, tables_dir: str, years: tuple[int, ...] = (2020, 2021, 2022, 2023),
                         country: str = "VM", stop_at: int = 2022) -> DataFrame:
    """A backfill stopped after the lake write of ``stop_at``, then rerun to completion."""
    ws = new_workspace(spark)
    args = (spark, lambda y: _lines(spark, tables_dir, y), ws.path("lake"), years, country,
            ws.table(f"{country}_raw"), ws.path("progress"))

    def stop(step: str, year: int) -> None:
        if step == "lake_written" and year == stop_at:
            raise Interrupted(f"stopped after writing the lake folder of {year}")

    try:
        backfill(*args, hook=stop)
    except Interrupted:
        pass
    return backfill(*args)


def run_load_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the station lines into a fresh station dataset and stations table."""
    ws = new_workspace(spark)
    return load_stations(spark, read_table(spark, tables_dir, "station_lines"), ws.path("stations"),
                         ws.table("stations"))


def run_publish_yearly_reports(spark: SparkSession, tables_dir: str,
                               years: tuple[int, ...] = (2020, 2021, 2022, 2023),
                               country: str = "VM") -> DataFrame:
    """Publish one report table per file year and return them tagged with the year."""
    ws = new_workspace(spark)
    tables = publish_yearly_reports(
        spark, read_table(spark, tables_dir, "readings"), read_table(spark, tables_dir, "stations"),
        years, country, lambda y: ws.table(f"{country}_avg_tmp_{y}"),
    )
    parts = [spark.table(t).select(F.lit(y).cast("int").alias("file_year"), "*") for y, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_csv_to_parquet(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Convert one year's observation lines to an unpartitioned Parquet dataset."""
    ws = new_workspace(spark)
    return convert_to_parquet(spark, _lines(spark, tables_dir, year), ws.path("parquet"))


def run_scan_csv_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All observation lines as eight positional text fields."""
    return raw_fields(_lines(spark, tables_dir))


def run_export_csv_gzip(spark: SparkSession, tables_dir: str, year: int = 2022) -> DataFrame:
    """Export one file year as gzip CSV and read it back."""
    ws = new_workspace(spark)
    rows = read_table(spark, tables_dir, "readings").where(F.col("file_year") == year).select(
        *OBSERVATION_FIELDS, "file_year"
    )
    return export_csv_gzip(spark, rows, ws.path("export"))


def run_daily_temperature(spark: SparkSession, tables_dir: str, country: str = "VM") -> DataFrame:
    """Rebuild the daily temperature table of ``country`` and read it back."""
    ws = new_workspace(spark)
    return rebuild_daily_table(spark, read_table(spark, tables_dir, "readings"),
                               read_table(spark, tables_dir, "stations"), ws.table(f"{country}_temp"), country)


__all__ = [
    "OBSERVATION_SCHEMA",
    "backfill",
    "convert_to_parquet",
    "create_daily_view",
    "export_csv_gzip",
    "ingest_year",
    "load_country",
    "load_country_rows",
    "load_stations",
    "publish_yearly_reports",
    "rebuild_daily_table",
]


# DuckDB statements restating each job --------------------------------------------

# Observation lines parsed by the ingest rules: one leading U+FEFF and one trailing
# carriage return removed, empty and header lines dropped, split on commas, whole-field
# quotes removed, empty or missing fields null, value a plain decimal or null.
PARSED_LINES_CTE = r"""
c AS (SELECT line_id, file_year,
             regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS l FROM reading_lines),
k AS (SELECT line_id, file_year,
             [regexp_replace(x, '^"(.*)"$', '\1', 's') FOR x IN string_split(l, ',')] AS fs
      FROM c WHERE l <> '' AND l <> 'ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME'),
parsed AS (SELECT line_id, file_year,
             nullif(fs[1], '') AS station_id, nullif(fs[2], '') AS date_str, nullif(fs[3], '') AS element,
             CASE WHEN regexp_full_match(fs[4], '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(fs[4] AS DOUBLE) END AS value,
             nullif(fs[5], '') AS m_flag, nullif(fs[6], '') AS q_flag, nullif(fs[7], '') AS s_flag,
             nullif(fs[8], '') AS obs_time
           FROM k)"""

_EIGHT = "station_id, date_str, element, value, m_flag, q_flag, s_flag, obs_time"

INGEST_YEAR_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT {_EIGHT}, substr(station_id, 1, 2) AS country_code, file_year FROM parsed WHERE file_year = 2022"""

CSV_TO_PARQUET_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT {_EIGHT}, substr(station_id, 1, 2) AS country_code FROM parsed WHERE file_year = 2023"""

BACKFILL_YEARS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT {_EIGHT} FROM parsed WHERE file_year BETWEEN 2020 AND 2023 AND starts_with(station_id, 'VM')"""

SCAN_CSV_RAW_SQL = r"""
WITH c AS (SELECT regexp_replace(line, '\r$', '') AS l FROM reading_lines),
k AS (SELECT [regexp_replace(x, '^"(.*)"$', '\1', 's') FOR x IN string_split(l, ',')] AS fs FROM c WHERE l <> '')
SELECT nullif(fs[1], '') AS _c0, nullif(fs[2], '') AS _c1, nullif(fs[3], '') AS _c2, nullif(fs[4], '') AS _c3,
       nullif(fs[5], '') AS _c4, nullif(fs[6], '') AS _c5, nullif(fs[7], '') AS _c6, nullif(fs[8], '') AS _c7
FROM k"""

LOAD_STATIONS_SQL = r"""
SELECT regexp_replace(substr(line, 1, 11), '^\s+|\s+$', '', 'g') AS station_id,
       regexp_replace(substr(line, 1, 2), '^\s+|\s+$', '', 'g') AS country_code,
       regexp_replace(substr(line, 13, 8), '^\s+|\s+$', '', 'g') AS lat,
       regexp_replace(substr(line, 22, 9), '^\s+|\s+$', '', 'g') AS lon,
       regexp_replace(substr(line, 32, 6), '^\s+|\s+$', '', 'g') AS elevation,
       regexp_replace(substr(line, 39, 2), '^\s+|\s+$', '', 'g') AS state,
       regexp_replace(substr(line, 42, 30), '^\s+|\s+$', '', 'g') AS name,
       regexp_replace(substr(line, 73, 3), '^\s+|\s+$', '', 'g') AS gsn,
       regexp_replace(substr(line, 77, 3), '^\s+|\s+$', '', 'g') AS hcn_crn,
       regexp_replace(substr(line, 81, 5), '^\s+|\s+$', '', 'g') AS wmo_id
FROM station_lines WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''"""

LOAD_COUNTRY_TABLE_SQL = f"""
SELECT {_EIGHT} FROM readings WHERE file_year = 2022 AND substr(station_id, 1, 2) = 'VM'"""

APPEND_COUNTRY_TWICE_SQL = f"{LOAD_COUNTRY_TABLE_SQL}\nUNION ALL{LOAD_COUNTRY_TABLE_SQL}"

EXPORT_CSV_GZIP_SQL = f"SELECT {_EIGHT}, file_year FROM readings WHERE file_year = 2022"

PUBLISH_YEARLY_REPORTS_SQL = """
SELECT r.file_year, r.station_id, r.element,
       CAST(year(CASE WHEN regexp_full_match(r.date_str, '[0-9]{8}')
                      THEN try_strptime(r.date_str, '%Y%m%d') END) AS INTEGER) AS year,
       s.name AS city, avg(r.value) / 10 AS average_tmp, max(r.value) / 10 AS max_tmp, min(r.value) / 10 AS min_tmp
FROM readings r JOIN stations s ON r.station_id = s.station_id
WHERE starts_with(r.station_id, 'VM') AND r.element = 'TAVG' AND r.file_year BETWEEN 2020 AND 2023
GROUP BY ALL"""
