"""Single-operator jobs over the stored tables, for checking each building block alone.

* ``scan_fixed_width``: the station file layout applied to stored station lines.
* ``country_code``: readings with the country derived from the station id.
* ``filter_element``: readings of one element, compared exactly.
* ``join_stations``: readings joined to the catalog as stored (a station
  listed twice yields two rows), with the station's name and coordinates.
* ``parse_dates``: readings with the lenient ``yyyyMMdd`` date and its year.
* ``scan_csv``: one file year written as headerless gzip CSV and read back
  with the typed CSV reader (a round trip through the file format).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions.columns import country_code, obs_date
from wxlake.operators.stations import join_stations
from wxlake.plans.pipelines import LOAD_STATIONS_SQL
from wxlake.plans.reports import country_element
from wxlake.plans.sql_fragments import DATE_EXPR
from wxlake.schemas import OBSERVATION_FIELDS, READING_FIELDS
from wxlake.sources.lake import read_table
from wxlake.sources.observations import read_observation_csv
from wxlake.sources.stations import parse_station_lines
from wxlake.workspace import new_workspace


def run_scan_fixed_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored station lines cut into the ten station fields."""
    return parse_station_lines(read_table(spark, tables_dir, "station_lines"))


def run_country_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with ``country_code``."""
    readings = read_table(spark, tables_dir, "readings").select(*READING_FIELDS)
    return readings.withColumn("country_code", country_code("station_id"))


def run_filter_element(spark: SparkSession, tables_dir: str, element: str = "TAVG") -> DataFrame:
    """Readings whose element equals ``element`` exactly."""
    readings = read_table(spark, tables_dir, "readings").select(*READING_FIELDS)
    return readings.where(F.col("element") == element)


def run_join_stations(spark: SparkSession, tables_dir: str, country: str = "VM") -> DataFrame:
    """Daily-mean readings of ``country`` with the station's name and coordinates."""
    readings = read_table(spark, tables_dir, "readings").select(*READING_FIELDS)
    obs = country_element(readings, country)
    return join_stations(obs, read_table(spark, tables_dir, "stations"), ["name", "lat", "lon"])


def run_parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with ``obs_date`` (null when not a valid ``yyyyMMdd`` date) and ``year``."""
    readings = read_table(spark, tables_dir, "readings").select(*READING_FIELDS)
    return readings.withColumn("obs_date", obs_date("date_str")).withColumn("year", F.year("obs_date"))


def run_scan_csv(spark: SparkSession, tables_dir: str, year: int = 2022) -> DataFrame:
    """One file year written as headerless gzip CSV, then read with the typed reader."""
    ws = new_workspace(spark)
    path = ws.path("csv")
    rows = read_table(spark, tables_dir, "readings").where(F.col("file_year") == year).select(*OBSERVATION_FIELDS)
    (rows.write.mode("overwrite").option("header", "false").option("compression", "gzip")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    return read_observation_csv(spark, path, header=False)


_TEN = "station_id, date_str, element, value, m_flag, q_flag, s_flag, obs_time, file_year, published_at"

SCAN_FIXED_WIDTH_SQL = LOAD_STATIONS_SQL

COUNTRY_CODE_SQL = f"SELECT {_TEN}, substr(station_id, 1, 2) AS country_code FROM readings"

FILTER_ELEMENT_SQL = f"SELECT {_TEN} FROM readings WHERE element = 'TAVG'"

JOIN_STATIONS_SQL = """
SELECT r.station_id, r.date_str, r.element, r.value, r.m_flag, r.q_flag, r.s_flag, r.obs_time, r.file_year,
       r.published_at, s.name, s.lat, s.lon
FROM readings r JOIN stations s ON r.station_id = s.station_id
WHERE starts_with(r.station_id, 'VM') AND r.element = 'TAVG'"""

PARSE_DATES_SQL = f"""
SELECT {_TEN}, {DATE_EXPR} AS obs_date, CAST(year({DATE_EXPR}) AS INTEGER) AS year FROM readings"""
