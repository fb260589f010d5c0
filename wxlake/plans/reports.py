"""Temperature and coverage reports for one country.

* ``yearly_temperature``: mean, highest and lowest daily mean temperature in
  degrees per station, calendar year and station name.
* ``daily_temperature``: one row per daily mean reading, with parsed date,
  flags, exact decimal coordinates and station name. A date that can't be
  read is null; a coordinate that is no number fails the query.
* ``coverage_counts`` / ``coverage_top``: record counts per element and
  country in one file year, and the largest of them.
* ``preview_ordered``: the first rows under a total order, for repeatable
  previews.

Plans: the country and element filters are pushed into the Parquet scan,
the station catalog is broadcast after a size check, and the aggregations
combine map-side before their single shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.functions.columns import country_code, obs_date, strict_decimal, tenths
from wxlake.operators.stations import join_stations
from wxlake.schemas import OBSERVATION_FIELDS, READING_FIELDS
from wxlake.sources.lake import read_table

# DuckDB statement for the yearly temperature report of country VM.
YEARLY_TEMPERATURE_SQL = """
SELECT r.station_id, r.element,
       CAST(year(CASE WHEN regexp_full_match(r.date_str, '[0-9]{8}')
                      THEN try_strptime(r.date_str, '%Y%m%d') END) AS INTEGER) AS year,
       s.name AS city,
       avg(r.value) / 10 AS average_tmp,
       max(r.value) / 10 AS max_tmp,
       min(r.value) / 10 AS min_tmp
FROM readings r JOIN stations s ON r.station_id = s.station_id
WHERE starts_with(r.station_id, 'VM') AND r.element = 'TAVG'
GROUP BY ALL
"""

# DuckDB statement for the daily temperature rows of country VM.
DAILY_TEMPERATURE_SQL = """
SELECT r.station_id, CAST(CASE WHEN regexp_full_match(r.date_str, '[0-9]{8}')
                               THEN try_strptime(r.date_str, '%Y%m%d') END AS DATE) AS created_date, r.element, r.value,
       r.m_flag, r.q_flag, r.s_flag, r.obs_time,
       CAST(s.lat AS DECIMAL(38, 9)) AS lat, CAST(s.lon AS DECIMAL(38, 9)) AS lon, s.name AS city
FROM readings r JOIN stations s ON r.station_id = s.station_id
WHERE starts_with(r.station_id, 'VM') AND r.element = 'TAVG'
"""

# DuckDB statement for the record counts per element and country of file year 2022.
COVERAGE_COUNTS_SQL = """
SELECT element, substr(station_id, 1, 2) AS country_code, count(*) AS num_records
FROM readings WHERE file_year = 2022
GROUP BY ALL
"""

# DuckDB statement for the 100 largest element and country groups of file year 2022.
COVERAGE_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY num_records DESC, element ASC NULLS FIRST,
                                     country_code ASC NULLS FIRST) AS INTEGER) AS rank,
       element, country_code, num_records
FROM (SELECT element, substr(station_id, 1, 2) AS country_code, count(*) AS num_records
      FROM readings WHERE file_year = 2022 GROUP BY ALL)
QUALIFY rank <= 100
"""

# DuckDB statement for the first 100 readings under the total preview order.
PREVIEW_ORDERED_SQL = """
SELECT CAST(row_number() OVER w AS INTEGER) AS rank,
       station_id, date_str, element, value, m_flag, q_flag, s_flag, obs_time,
       file_year, published_at
FROM readings
WINDOW w AS (ORDER BY station_id ASC NULLS FIRST, date_str ASC NULLS FIRST,
             element ASC NULLS FIRST, published_at ASC NULLS FIRST,
             value ASC NULLS FIRST, m_flag ASC NULLS FIRST, q_flag ASC NULLS FIRST,
             s_flag ASC NULLS FIRST, obs_time ASC NULLS FIRST, file_year ASC NULLS FIRST)
QUALIFY rank <= 100
"""

# Spark SQL form of the yearly report; view names are bound as parameters.
YEARLY_TEMPERATURE_SPARK_SQL = """
SELECT r.station_id, r.element,
       year(CASE WHEN r.date_str RLIKE '^[0-9]{8}$'
                 THEN try_to_date(r.date_str, 'yyyyMMdd') END) AS year,
       s.name AS city,
       avg(r.value) / 10 AS average_tmp,
       max(r.value) / 10 AS max_tmp,
       min(r.value) / 10 AS min_tmp
FROM IDENTIFIER(:observations) r
JOIN (SELECT station_id, name FROM IDENTIFIER(:stations)) s ON r.station_id = s.station_id
WHERE startswith(r.station_id, :country) AND r.element = :element
GROUP BY 1, 2, 3, 4
"""


def country_element(readings: DataFrame, country: str, element: str = "TAVG") -> DataFrame:
    """Rows of one country (id prefix, case-sensitive) and one element (exact)."""
    return readings.where(F.col("station_id").startswith(country) & (F.col("element") == element))


def yearly_temperature(readings: DataFrame, stations: DataFrame, country: str = "VM",
                       element: str = "TAVG", extra_keys: list[str] | None = None) -> DataFrame:
    """Mean, highest and lowest value in degrees per station, element, year and city.

    ``year`` is the calendar year of the valid ``yyyyMMdd`` date, null for
    invalid or null dates (which form their own group). Repeats, revisions,
    flags and -9999 all count, as in the published report. ``extra_keys``
    adds grouping columns such as ``file_year``.
    """
    extra_keys = extra_keys or []
    obs = country_element(readings.select(*OBSERVATION_FIELDS, *extra_keys), country, element)
    joined = join_stations(obs, stations, ["name"])
    return (
        joined.groupBy(
            *extra_keys,
            "station_id",
            "element",
            F.year(obs_date("date_str")).alias("year"),
            F.col("name").alias("city"),
        )
        .agg(
            tenths(F.avg("value")).alias("average_tmp"),
            tenths(F.max("value")).alias("max_tmp"),
            tenths(F.min("value")).alias("min_tmp"),
        )
    )


def daily_temperature(readings: DataFrame, stations: DataFrame, country: str = "VM",
                      element: str = "TAVG") -> DataFrame:
    """One row per reading of ``element`` for ``country`` with station coordinates and name.

    ``created_date`` is null where the reading's date names no day, so that one
    misread date costs no other row. ``lat``/``lon`` become exact
    ``decimal(38,9)``; one that is not a number fails the query. The check runs
    after the join, so only matched stations can fail it. ``value`` stays in tenths.
    """
    obs = country_element(readings.select(*OBSERVATION_FIELDS), country, element)
    joined = join_stations(obs, stations, ["lat", "lon", "name"])
    return joined.select(
        "station_id",
        obs_date("date_str").alias("created_date"),
        "element",
        "value",
        "m_flag",
        "q_flag",
        "s_flag",
        "obs_time",
        strict_decimal("lat").alias("lat"),
        strict_decimal("lon").alias("lon"),
        F.col("name").alias("city"),
    )


def coverage_counts(readings: DataFrame, year: int | None = 2022) -> DataFrame:
    """Rows per element and country (as stored; nulls form groups) in one file year."""
    df = readings if year is None else readings.where(F.col("file_year") == year)
    return df.groupBy("element", country_code("station_id").alias("country_code")).agg(
        F.count(F.lit(1)).alias("num_records")
    )


def _ranked(df: DataFrame, order: list, top: int) -> DataFrame:
    """First ``top`` rows of ``df`` under ``order`` with their 1-based ``rank``.

    The sort and limit plan as one top-k step; the rank window then runs on
    at most ``top`` rows.
    """
    head = df.orderBy(*order).limit(top)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *df.columns)


def coverage_top(readings: DataFrame, year: int = 2022, top: int = 100) -> DataFrame:
    """The ``top`` element and country groups with most rows, largest first."""
    counts = coverage_counts(readings, year)
    order = [F.desc("num_records"), F.asc_nulls_first("element"), F.asc_nulls_first("country_code")]
    return _ranked(counts, order, top)


#: Columns that order readings totally, up to exact copies.
PREVIEW_ORDER = ["station_id", "date_str", "element", "published_at", "value", "m_flag", "q_flag", "s_flag", "obs_time", "file_year"]


def preview_ordered(readings: DataFrame, rows: int = 100) -> DataFrame:
    """The first ``rows`` readings under a total order, nulls first, ranked from 1."""
    df = readings.select(*READING_FIELDS)
    return _ranked(df, [F.asc_nulls_first(c) for c in PREVIEW_ORDER], rows).select(
        "rank", *OBSERVATION_FIELDS, "file_year", "published_at"
    )


def yearly_temperature_sql(spark: SparkSession, readings: DataFrame, stations: DataFrame,
                           country: str = "VM", element: str = "TAVG") -> DataFrame:
    """The yearly report as one SQL statement over session views of both inputs.

    View names, country and element are bound as statement parameters rather
    than pasted into the text.
    """
    suffix = uuid.uuid4().hex[:8]
    obs_view, st_view = f"observations_{suffix}", f"stations_{suffix}"
    readings.createOrReplaceTempView(obs_view)
    stations.createOrReplaceTempView(st_view)
    return spark.sql(
        YEARLY_TEMPERATURE_SPARK_SQL,
        args={"observations": obs_view, "stations": st_view, "country": country, "element": element},
    )


# Jobs over a folder of stored tables -------------------------------------------------


def run_yearly_temperature(spark: SparkSession, tables_dir: str, country: str = "VM") -> DataFrame:
    """Yearly temperature report of ``country`` over all file years."""
    return yearly_temperature(read_table(spark, tables_dir, "readings"),
                              read_table(spark, tables_dir, "stations"), country)


def run_coverage_counts(spark: SparkSession, tables_dir: str, year: int = 2022) -> DataFrame:
    """Record counts per element and country of one file year."""
    return coverage_counts(read_table(spark, tables_dir, "readings"), year)


def run_coverage_top(spark: SparkSession, tables_dir: str, year: int = 2022, top: int = 100) -> DataFrame:
    """The largest element and country groups of one file year."""
    return coverage_top(read_table(spark, tables_dir, "readings"), year, top)


def run_preview_ordered(spark: SparkSession, tables_dir: str, rows: int = 100) -> DataFrame:
    """Repeatable preview of the readings."""
    return preview_ordered(read_table(spark, tables_dir, "readings"), rows)


def run_sql_over_views(spark: SparkSession, tables_dir: str, country: str = "VM") -> DataFrame:
    """Yearly temperature report written in SQL over session views."""
    return yearly_temperature_sql(spark, read_table(spark, tables_dir, "readings"),
                                  read_table(spark, tables_dir, "stations"), country)
