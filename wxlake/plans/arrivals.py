"""New observations carried into the lake, one country's raw table and its yearly reports, redoing only what they change.

Every load keeps its rows in folders and partitions of its own, so a load that
stopped is simply repeated. The reports rest on stored sums: a load adds up its
own rows once, and the report of a file year puts the sums of all loads
together. A load therefore reads no observations but its own, and years that it
brings nothing for keep their report tables as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.functions.columns import country_code, obs_date, tenths
from wxlake.plans.reports import country_element
from wxlake.schemas import OBSERVATION_FIELDS
from wxlake.sinks.versions import LOAD_KEY, load_once, replace_table
from wxlake.sources.lake import LAKE_SCHEMA, read_if_written, read_table
from wxlake.workspace import new_workspace

Hook = Callable[[str], None]

_LOADED_LAKE = T.StructType([*LAKE_SCHEMA.fields, T.StructField(LOAD_KEY, T.StringType())])
_SUMS = (f"station_id string, element string, year int, total double, n_values long, highest double, lowest double, "
         f"n_rows long, {LOAD_KEY} string, file_year int")
_GROUP = ["file_year", "station_id", "element", "year"]


@dataclass(frozen=True)
class CountryReports:
    """Where a country's observations and yearly reports are kept: three folders, and the names of its tables."""

    lake: str
    sums: str
    finished: str
    raw_table: str
    report_table: Callable[[int], str]
    country: str = "VM"
    element: str = "TAVG"


def _replace_own_folders(rows: DataFrame, root: str, *keys: str) -> None:
    """Write to the folders that ``keys`` name, replacing only those; the load is one of the keys."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(root)


def partial_sums(observations: DataFrame, country: str, element: str) -> DataFrame:
    """What the yearly report needs to know of a set of rows, in a form that adds up over several sets."""
    return country_element(observations, country, element).groupBy(
        LOAD_KEY, "file_year", "station_id", "element", F.year(obs_date("date_str")).alias("year")).agg(
        F.sum("value").alias("total"), F.count("value").alias("n_values"), F.max("value").alias("highest"),
        F.min("value").alias("lowest"), F.count(F.lit(1)).alias("n_rows"))


def report_from_sums(sums: DataFrame, stations: DataFrame) -> DataFrame:
    """The yearly temperature report of each ``file_year`` in the stored sums, as `yearly_temperature` gives it."""
    merged = sums.groupBy(*_GROUP).agg(
        tenths(F.sum("total") / F.nullif(F.sum("n_values"), F.lit(0))).alias("average_tmp"),
        tenths(F.max("highest")).alias("max_tmp"), tenths(F.min("lowest")).alias("min_tmp"))
    names = stations.select("station_id", F.col("name").alias("city")).distinct()
    return merged.join(names, "station_id").select(*_GROUP, "city", "average_tmp", "max_tmp", "min_tmp")


def stored_sums(spark: SparkSession, store: CountryReports) -> DataFrame:
    """What every finished step has added up so far."""
    return spark.read.schema(_SUMS).parquet(store.sums)


def take_in(spark: SparkSession, arrivals: DataFrame, load: str, stations: DataFrame, store: CountryReports,
            hook: Hook = lambda step: None) -> list[int]:
    """Add a load of observations, with their ``file_year``, and renew the reports that it changes.

    ``load`` names these rows for good: a load that is recorded as finished is
    skipped, and one that stopped anywhere is repeated with the same rows and
    replaces what it left. Returns the file years whose reports were renewed.
    ``hook(step)`` is called after each step, for monitoring. Station names are
    those of ``stations`` at the time a report is renewed.
    """
    finished = read_if_written(spark, store.finished, f"{LOAD_KEY} string")
    if finished is not None and not finished.where(F.col(LOAD_KEY) == load).isEmpty():
        return []
    rows = arrivals.select(*OBSERVATION_FIELDS, "file_year", country_code("station_id").alias("country_code"),
                           F.lit(load).alias(LOAD_KEY))
    _replace_own_folders(rows.hint("rebalance", "file_year", "country_code"), store.lake, "file_year", "country_code", LOAD_KEY)
    hook("lake")
    lake = spark.read.schema(_LOADED_LAKE).parquet(store.lake)
    own = lake.where((F.col(LOAD_KEY) == load) & (F.col("country_code") == store.country[:2]) & F.col("station_id").startswith(store.country))
    load_once(spark, own, store.raw_table, load)
    hook("raw table")
    _replace_own_folders(partial_sums(own, store.country, store.element), store.sums, LOAD_KEY, "file_year")
    hook("sums")
    sums = stored_sums(spark, store)
    changed = sorted(r.file_year for r in sums.where(F.col(LOAD_KEY) == load).select("file_year").distinct().collect())
    for year in changed:
        report = report_from_sums(sums.where(F.col("file_year") == year), stations)
        replace_table(spark, report.drop("file_year"), store.report_table(year))
        hook(f"report {year}")
    spark.createDataFrame([(load,)], f"{LOAD_KEY} string").write.mode("append").parquet(store.finished)
    return changed


def read_reports(spark: SparkSession, store: CountryReports, years: Iterable[int]) -> DataFrame:
    """The report tables of several file years, with their ``file_year``."""
    reports = None
    for year in years:
        report = spark.table(store.report_table(year)).select(F.lit(int(year)).alias("file_year"), "*")
        reports = report if reports is None else reports.unionByName(report)
    return reports


def compare_reports(now: DataFrame, earlier: DataFrame, late: DataFrame) -> DataFrame:
    """The present reports beside the ``average_tmp`` of earlier ones and the number of rows that came since.

    ``late`` holds the stored sums of the loads since then.
    """
    def join(rows: DataFrame, other: DataFrame, keys: list[str], value: str) -> DataFrame:
        other = other.select(*[F.col(c).alias(f"{c}_there") for c in keys], value)
        # A null year is the group of unreadable dates, on both sides.
        return rows.join(other, reduce(and_, [F.col(c).eqNullSafe(F.col(f"{c}_there")) for c in keys]), "left").select(*rows.columns, value)

    before = earlier.withColumnRenamed("average_tmp", "earlier_average_tmp")
    since = late.groupBy(*_GROUP).agg(F.sum("n_rows").alias("late_rows"))
    return join(join(now, before, [*_GROUP, "city"], "earlier_average_tmp"), since, _GROUP, "late_rows").fillna(0, ["late_rows"])


def run_refresh_changed_reports(spark: SparkSession, tables_dir: str, country: str = "VM",
                                years: tuple[int, ...] = (2020, 2021, 2022, 2023),
                                since: datetime = datetime(2023, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """The reports of a country after the rows published from ``since`` on have followed all earlier ones."""
    ws = new_workspace(spark)
    store = CountryReports(ws.path("lake"), ws.path("sums"), ws.path("finished"), ws.table(f"{country}_raw"),
                           lambda year: ws.table(f"{country}_avg_tmp_{year}"), country)
    readings = read_table(spark, tables_dir, "readings").where(F.col("file_year").isin(*years))
    stations = read_table(spark, tables_dir, "stations")
    first = take_in(spark, readings.where(F.col("published_at") < F.lit(since)), "first", stations, store)
    earlier = read_reports(spark, store, first).checkpoint()
    later = take_in(spark, readings.where(F.col("published_at") >= F.lit(since)), "later", stations, store)
    late = stored_sums(spark, store).where(F.col(LOAD_KEY) == "later")
    return compare_reports(read_reports(spark, store, sorted({*first, *later})), earlier, late)


# DuckDB statement for the reports after both loads.
REFRESH_CHANGED_REPORTS_SQL = """
WITH r AS (
    SELECT *, published_at >= TIMESTAMPTZ '2023-07-01 00:00:00+00' AS late,
           CAST(year(CASE WHEN regexp_full_match(date_str, '[0-9]{8}') THEN try_strptime(date_str, '%Y%m%d') END) AS INTEGER) AS year
    FROM readings WHERE starts_with(station_id, 'VM') AND element = 'TAVG' AND file_year BETWEEN 2020 AND 2023),
s AS (SELECT DISTINCT station_id, name FROM stations)
SELECT file_year, r.station_id, element, year, name AS city, avg(value) / 10 AS average_tmp, max(value) / 10 AS max_tmp,
       min(value) / 10 AS min_tmp, avg(value) FILTER (NOT late) / 10 AS earlier_average_tmp, count(*) FILTER (late) AS late_rows
FROM r JOIN s ON r.station_id = s.station_id
GROUP BY ALL"""
