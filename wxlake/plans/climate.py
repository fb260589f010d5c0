"""Climate summaries per station, country and period.

Every job starts from *usable* readings (station id, valid ``yyyyMMdd``
date, value not null and not -9999) or from *daily values* (the latest
usable reading per station, date and exact element, ties to the greater
value). Elements always compare exactly as stored.

Scale notes: grouping keys always include the station or country plus a
date part, and aggregates combine map-side before the shuffle. Windows are
only used over daily values partitioned by station, whose size is bounded
by the number of days in the record, never by raw row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.functions.columns import country_code, day_index, tenths
from wxlake.operators.readings import daily_values, daily_wide, usable_readings
from wxlake.operators.runs import consecutive_runs, longest_gaps
from wxlake.plans.sql_fragments import DAILY_CTE, USABLE_CTE
from wxlake.schemas import COMPASS_SECTORS
from wxlake.sources.lake import read_table


def _year(c: str = "obs_date") -> F.Column:
    return F.year(c).alias("year")


def element_inventory(readings: DataFrame) -> DataFrame:
    """Years covered, distinct days and rows of usable data per station and element."""
    return usable_readings(readings).groupBy("station_id", "element").agg(
        F.min(F.year("obs_date")).alias("first_year"),
        F.max(F.year("obs_date")).alias("last_year"),
        F.countDistinct("obs_date").alias("n_days"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def country_year_summary(readings: DataFrame) -> DataFrame:
    """Stations, usable rows and temperature mean and extremes per country and year."""
    u = usable_readings(readings)
    return u.groupBy(country_code("station_id").alias("country_code"), _year()).agg(
        F.countDistinct("station_id").alias("n_stations"),
        F.count(F.lit(1)).alias("n_rows"),
        tenths(F.avg(F.when(F.col("element") == "TAVG", F.col("value")))).alias("mean_tavg_c"),
        tenths(F.max(F.when(F.col("element") == "TMAX", F.col("value")))).alias("max_tmax_c"),
        tenths(F.min(F.when(F.col("element") == "TMIN", F.col("value")))).alias("min_tmin_c"),
    )


def monthly_station_climate(readings: DataFrame) -> DataFrame:
    """Monthly mean daily maximum and minimum and total precipitation per station."""
    d = daily_wide(readings, ["TMAX", "TMIN", "PRCP"])
    return d.groupBy("station_id", _year(), F.month("obs_date").alias("month")).agg(
        tenths(F.avg("tmax")).alias("mean_tmax_c"),
        tenths(F.avg("tmin")).alias("mean_tmin_c"),
        tenths(F.sum("prcp")).alias("total_prcp_mm"),
        F.count("tmax").alias("tmax_days"),
        F.count("tmin").alias("tmin_days"),
        F.count("prcp").alias("prcp_days"),
    )


def daily_range_pivot(readings: DataFrame) -> DataFrame:
    """Daily maximum and minimum side by side per station and day, with their difference."""
    d = daily_wide(readings, ["TMAX", "TMIN"])
    return d.select(
        "station_id",
        "obs_date",
        tenths("tmax").alias("tmax_c"),
        tenths("tmin").alias("tmin_c"),
        (tenths("tmax") - tenths("tmin")).alias("range_c"),
    )


def station_completeness(readings: DataFrame, elements: tuple[str, ...] = ("TMAX", "TMIN", "PRCP")) -> DataFrame:
    """Share of the days of each calendar year with a report, per station and element."""
    u = usable_readings(readings, elements)
    g = u.groupBy("station_id", _year(), "element").agg(F.countDistinct("obs_date").alias("n_days"))
    days = F.dayofyear(F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    return g.select(
        "station_id", "year", "element", "n_days",
        days.alias("days_in_year"),
        (F.col("n_days") / days).alias("completeness"),
    )


def data_gaps(readings: DataFrame) -> DataFrame:
    """Longest run of missing days between reported daily maxima, per station."""
    dates = usable_readings(readings, ["TMAX"]).select("station_id", "obs_date").distinct()
    return longest_gaps(dates, "station_id", "obs_date")


def heat_spells(readings: DataFrame, threshold_tenths: float = 350.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with daily maximum at or above the threshold."""
    hot = daily_values(readings, ["TMAX"]).where(F.col("value") >= threshold_tenths)
    runs = consecutive_runs(hot, "station_id", "obs_date", {"peak": F.max("value")})
    return runs.where(F.col("n_days") >= min_days).select(
        "station_id", "start_date", "end_date", "n_days", tenths("peak").alias("peak_tmax_c")
    )


def record_highs(readings: DataFrame) -> DataFrame:
    """Highest daily maximum per station and calendar day (``MMdd``), with its earliest year."""
    u = usable_readings(readings, ["TMAX"]).withColumn("year", F.year("obs_date"))
    g = u.groupBy("station_id", F.substring("date_str", 5, 4).alias("month_day")).agg(
        F.min(F.struct((-F.col("value")).alias("neg"), F.col("year").alias("y"))).alias("best"),
        F.countDistinct("year").alias("n_years"),
    )
    return g.select(
        "station_id", "month_day",
        tenths(-F.col("best.neg")).alias("record_tmax_c"),
        F.col("best.y").alias("record_year"),
        "n_years",
    )


def rolling_precip_7d(readings: DataFrame, days: int = 7) -> DataFrame:
    """Running precipitation total over the ``days`` calendar days ending on each reported day."""
    d = daily_values(readings, ["PRCP"]).withColumn("day", day_index("obs_date"))
    w = Window.partitionBy("station_id").orderBy("day").rangeBetween(-(days - 1), 0)
    return d.select(
        "station_id", "obs_date",
        tenths(F.sum("value").over(w)).alias("prcp_7d_mm"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_reported"),
    )


def temperature_anomaly(readings: DataFrame) -> DataFrame:
    """Daily mean temperature minus the station's all-years mean for that calendar month."""
    d = daily_values(readings, ["TAVG"]).withColumn("month", F.month("obs_date"))
    normals = d.groupBy("station_id", "month").agg(F.avg("value").alias("normal"))
    return d.join(normals, ["station_id", "month"]).select(
        "station_id", "obs_date",
        tenths("value").alias("tavg_c"),
        tenths("normal").alias("normal_c"),
        (tenths("value") - tenths("normal")).alias("anomaly_c"),
    )


def yearly_precip_totals(readings: DataFrame, wet_tenths: float = 10.0) -> DataFrame:
    """Total, wet days, reporting days and wettest day per station and calendar year."""
    d = daily_values(readings, ["PRCP"])
    return d.groupBy("station_id", _year()).agg(
        tenths(F.sum("value")).alias("total_mm"),
        F.count(F.when(F.col("value") >= wet_tenths, 1)).alias("wet_days"),
        F.count(F.lit(1)).alias("report_days"),
        tenths(F.max("value")).alias("max_day_mm"),
    )


def frost_days(readings: DataFrame) -> DataFrame:
    """Frost days (minimum below 0 °C) and ice days (maximum below 0 °C) per station and year."""
    d = daily_wide(readings, ["TMIN", "TMAX"])
    return d.groupBy("station_id", _year()).agg(
        F.count(F.when(F.col("tmin") < 0, 1)).alias("frost_days"),
        F.count(F.when(F.col("tmax") < 0, 1)).alias("ice_days"),
        F.count("tmin").alias("tmin_days"),
        F.count("tmax").alias("tmax_days"),
    )


def growing_degree_days(readings: DataFrame, base_c: float = 10.0) -> DataFrame:
    """Growing degree days above ``base_c`` per station and year, from days with both extremes."""
    d = daily_wide(readings, ["TMAX", "TMIN"]).where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
    dd = F.greatest(F.lit(0.0), (F.col("tmax") + F.col("tmin")) / 2 / 10 - base_c)
    return d.groupBy("station_id", _year()).agg(F.sum(dd).alias("gdd"), F.count(F.lit(1)).alias("days"))


def climate_normals(readings: DataFrame) -> DataFrame:
    """Monthly normals of daily maximum and minimum per station over the whole record."""
    d = daily_values(readings, ["TMAX", "TMIN"])
    return d.groupBy("station_id", F.month("obs_date").alias("month"), "element").agg(
        tenths(F.avg("value")).alias("normal_c"),
        F.count(F.lit(1)).alias("n_days"),
        F.countDistinct(F.year("obs_date")).alias("n_years"),
    )


def tavg_fill_from_extremes(readings: DataFrame) -> DataFrame:
    """Daily mean as reported, else the midpoint of the day's maximum and minimum."""
    d = daily_wide(readings, ["TAVG", "TMAX", "TMIN"])
    d = d.where(F.col("tavg").isNotNull() | (F.col("tmax").isNotNull() & F.col("tmin").isNotNull()))
    return d.select(
        "station_id", "obs_date",
        F.when(F.col("tavg").isNotNull(), tenths("tavg"))
        .otherwise((F.col("tmax") + F.col("tmin")) / 2 / 10).alias("tavg_c"),
        F.when(F.col("tavg").isNotNull(), F.lit("reported")).otherwise(F.lit("estimated")).alias("source"),
    )


def country_daily_mean(readings: DataFrame) -> DataFrame:
    """Mean over stations of their daily mean temperature, per country and day."""
    d = daily_values(readings, ["TAVG"])
    return d.groupBy(country_code("station_id").alias("country_code"), "obs_date").agg(
        tenths(F.avg("value")).alias("mean_tavg_c"),
        F.count(F.lit(1)).alias("n_stations"),
    )


def snow_season(readings: DataFrame) -> DataFrame:
    """First and last snowfall day and snow days per station and July-to-June season."""
    u = usable_readings(readings, ["SNOW"]).where(F.col("value") > 0)
    season = (F.year("obs_date") - F.when(F.month("obs_date") < 7, 1).otherwise(0)).alias("season")
    return u.groupBy("station_id", season).agg(
        F.min("obs_date").alias("first_snow"),
        F.max("obs_date").alias("last_snow"),
        F.countDistinct("obs_date").alias("snow_days"),
    )


def wind_direction_counts(readings: DataFrame) -> DataFrame:
    """Distribution of the daily fastest-wind direction over eight compass sectors."""
    u = usable_readings(readings, ["WDF2"]).where(F.col("value").between(0, 360))
    idx = F.floor(F.pmod(F.col("value") + 22.5, F.lit(360.0)) / 45).cast("int")
    names = F.array(*[F.lit(s) for s in COMPASS_SECTORS])
    g = u.groupBy("station_id", F.get(names, idx).alias("sector")).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("station_id")
    return g.select("station_id", "sector", "n_rows", (F.col("n_rows") / F.sum("n_rows").over(w)).alias("share"))


def warmest_station_per_country(readings: DataFrame, min_days: int = 30) -> DataFrame:
    """Per country and year, the well-covered station with the highest mean daily temperature."""
    u = usable_readings(readings, ["TAVG"])
    sy = u.groupBy("station_id", _year()).agg(
        F.avg("value").alias("mean"), F.countDistinct("obs_date").alias("n_dates")
    ).where(F.col("n_dates") >= min_days)
    g = sy.groupBy(country_code("station_id").alias("country_code"), "year").agg(
        F.min(F.struct((-F.col("mean")).alias("neg"), F.col("station_id").alias("sid"))).alias("best"),
        F.count(F.lit(1)).alias("n_candidates"),
    )
    return g.select(
        "country_code", "year",
        F.col("best.sid").alias("station_id"),
        tenths(-F.col("best.neg")).alias("mean_tavg_c"),
        "n_candidates",
    )


def hottest_days_top10(readings: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest unflagged daily maxima per country, with station and date.

    Two-step top-k: each station first keeps its own ``top`` days (a window
    bounded by the days of one station), then each country ranks only those
    survivors, so a large country never sorts all its station-days in one task.
    """
    u = usable_readings(readings, ["TMAX"]).where(F.col("q_flag").isNull())
    cand = u.groupBy("station_id", "obs_date").agg(F.max("value").alias("value"))
    order = [F.desc("value"), F.asc("station_id"), F.asc("obs_date")]
    per_station = cand.withColumn("r", F.row_number().over(Window.partitionBy("station_id").orderBy(*order)))
    survivors = per_station.where(F.col("r") <= top).withColumn("country_code", country_code("station_id"))
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("country_code").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select(
        "country_code", "rank", "station_id", "obs_date", tenths("value").alias("tmax_c")
    )


def station_trend(readings: DataFrame, min_dates: int = 300, min_years: int = 3) -> DataFrame:
    """Least-squares trend of yearly mean temperature per station, in degrees per decade."""
    u = usable_readings(readings, ["TAVG"])
    sy = u.groupBy("station_id", _year()).agg(
        tenths(F.avg("value")).alias("mean_c"), F.countDistinct("obs_date").alias("n_dates")
    ).where(F.col("n_dates") >= min_dates)
    g = sy.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.covar_pop("year", "mean_c").alias("cov"),
        F.var_pop("year").alias("var"),
        F.avg("mean_c").alias("intercept_mean_c"),
    ).where(F.col("n_years") >= min_years)
    return g.select(
        "station_id", "n_years",
        (F.col("cov") / F.col("var") * 10).alias("slope_c_per_decade"),
        "intercept_mean_c",
    )


# DuckDB statements restating each job --------------------------------------------

ELEMENT_INVENTORY_SQL = f"""WITH {USABLE_CTE}
SELECT station_id, element, CAST(min(year(obs_date)) AS INTEGER) AS first_year,
       CAST(max(year(obs_date)) AS INTEGER) AS last_year,
       count(DISTINCT obs_date) AS n_days, count(*) AS n_rows
FROM usable GROUP BY ALL"""

COUNTRY_YEAR_SUMMARY_SQL = f"""WITH {USABLE_CTE}
SELECT substr(station_id, 1, 2) AS country_code, CAST(year(obs_date) AS INTEGER) AS year,
       count(DISTINCT station_id) AS n_stations, count(*) AS n_rows,
       avg(value) FILTER (WHERE element = 'TAVG') / 10 AS mean_tavg_c,
       max(value) FILTER (WHERE element = 'TMAX') / 10 AS max_tmax_c,
       min(value) FILTER (WHERE element = 'TMIN') / 10 AS min_tmin_c
FROM usable GROUP BY ALL"""

MONTHLY_STATION_CLIMATE_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       avg(value) FILTER (WHERE element = 'TMAX') / 10 AS mean_tmax_c,
       avg(value) FILTER (WHERE element = 'TMIN') / 10 AS mean_tmin_c,
       sum(value) FILTER (WHERE element = 'PRCP') / 10 AS total_prcp_mm,
       count(*) FILTER (WHERE element = 'TMAX') AS tmax_days,
       count(*) FILTER (WHERE element = 'TMIN') AS tmin_days,
       count(*) FILTER (WHERE element = 'PRCP') AS prcp_days
FROM daily WHERE element IN ('TMAX', 'TMIN', 'PRCP') GROUP BY ALL"""

DAILY_RANGE_PIVOT_SQL = f"""WITH {DAILY_CTE},
p AS (SELECT station_id, obs_date,
             max(value) FILTER (WHERE element = 'TMAX') AS tmax,
             max(value) FILTER (WHERE element = 'TMIN') AS tmin
      FROM daily WHERE element IN ('TMAX', 'TMIN') GROUP BY ALL)
SELECT station_id, obs_date, tmax / 10 AS tmax_c, tmin / 10 AS tmin_c, tmax / 10 - tmin / 10 AS range_c FROM p"""

STATION_COMPLETENESS_SQL = f"""WITH {USABLE_CTE}
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, element,
       count(DISTINCT obs_date) AS n_days,
       CASE WHEN (year(obs_date) % 4 = 0 AND year(obs_date) % 100 <> 0) OR year(obs_date) % 400 = 0
            THEN 366 ELSE 365 END AS days_in_year,
       count(DISTINCT obs_date) / (CASE WHEN (year(obs_date) % 4 = 0 AND year(obs_date) % 100 <> 0)
            OR year(obs_date) % 400 = 0 THEN 366 ELSE 365 END) AS completeness
FROM usable WHERE element IN ('TMAX', 'TMIN', 'PRCP') GROUP BY station_id, year(obs_date), element"""

DATA_GAPS_SQL = f"""WITH {USABLE_CTE},
d AS (SELECT DISTINCT station_id, obs_date FROM usable WHERE element = 'TMAX'),
g AS (SELECT station_id, obs_date,
             CAST(obs_date - lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) - 1 AS INTEGER) AS gap,
             lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) + 1 AS gstart
      FROM d),
best AS (SELECT station_id, arg_min(gstart, (-gap, gstart)) FILTER (WHERE gap > 0) AS gap_start,
                max(gap) FILTER (WHERE gap > 0) AS gap_days
         FROM g GROUP BY station_id)
SELECT d.station_id, min(obs_date) AS first_date, max(obs_date) AS last_date,
       CAST(coalesce(any_value(best.gap_days), 0) AS INTEGER) AS gap_days,
       CAST(any_value(best.gap_start) AS DATE) AS gap_start
FROM d JOIN best USING (station_id) GROUP BY d.station_id"""

HEAT_SPELLS_SQL = f"""WITH {DAILY_CTE},
h AS (SELECT station_id, obs_date, value,
             obs_date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS INTEGER) AS grp
      FROM daily WHERE element = 'TMAX' AND value >= 350)
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date,
       CAST(count(*) AS INTEGER) AS n_days, max(value) / 10 AS peak_tmax_c
FROM h GROUP BY station_id, grp HAVING count(*) >= 3"""

RECORD_HIGHS_SQL = f"""WITH {USABLE_CTE}
SELECT station_id, substr(date_str, 5, 4) AS month_day, max(value) / 10 AS record_tmax_c,
       CAST(arg_min(year(obs_date), (-value, year(obs_date))) AS INTEGER) AS record_year,
       count(DISTINCT year(obs_date)) AS n_years
FROM usable WHERE element = 'TMAX' GROUP BY ALL"""

ROLLING_PRECIP_7D_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, obs_date,
       sum(value) OVER w / 10 AS prcp_7d_mm, CAST(count(*) OVER w AS INTEGER) AS days_reported
FROM daily WHERE element = 'PRCP'
WINDOW w AS (PARTITION BY station_id ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

TEMPERATURE_ANOMALY_SQL = f"""WITH {DAILY_CTE},
t AS (SELECT *, avg(value) OVER (PARTITION BY station_id, month(obs_date)) AS normal
      FROM daily WHERE element = 'TAVG')
SELECT station_id, obs_date, value / 10 AS tavg_c, normal / 10 AS normal_c, value / 10 - normal / 10 AS anomaly_c FROM t"""

YEARLY_PRECIP_TOTALS_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, sum(value) / 10 AS total_mm,
       count(*) FILTER (WHERE value >= 10) AS wet_days, count(*) AS report_days, max(value) / 10 AS max_day_mm
FROM daily WHERE element = 'PRCP' GROUP BY ALL"""

FROST_DAYS_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year,
       count(DISTINCT obs_date) FILTER (WHERE element = 'TMIN' AND value < 0) AS frost_days,
       count(DISTINCT obs_date) FILTER (WHERE element = 'TMAX' AND value < 0) AS ice_days,
       count(*) FILTER (WHERE element = 'TMIN') AS tmin_days,
       count(*) FILTER (WHERE element = 'TMAX') AS tmax_days
FROM daily WHERE element IN ('TMIN', 'TMAX') GROUP BY ALL"""

GROWING_DEGREE_DAYS_SQL = f"""WITH {DAILY_CTE},
p AS (SELECT station_id, obs_date,
             max(value) FILTER (WHERE element = 'TMAX') AS tmax,
             max(value) FILTER (WHERE element = 'TMIN') AS tmin
      FROM daily WHERE element IN ('TMAX', 'TMIN') GROUP BY ALL)
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year,
       sum(greatest(0.0, (tmax + tmin) / 2 / 10 - 10)) AS gdd, count(*) AS days
FROM p WHERE tmax IS NOT NULL AND tmin IS NOT NULL GROUP BY ALL"""

CLIMATE_NORMALS_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, CAST(month(obs_date) AS INTEGER) AS month, element, avg(value) / 10 AS normal_c,
       count(*) AS n_days, count(DISTINCT year(obs_date)) AS n_years
FROM daily WHERE element IN ('TMAX', 'TMIN') GROUP BY ALL"""

TAVG_FILL_FROM_EXTREMES_SQL = f"""WITH {DAILY_CTE},
p AS (SELECT station_id, obs_date,
             max(value) FILTER (WHERE element = 'TAVG') AS tavg,
             max(value) FILTER (WHERE element = 'TMAX') AS tmax,
             max(value) FILTER (WHERE element = 'TMIN') AS tmin
      FROM daily WHERE element IN ('TAVG', 'TMAX', 'TMIN') GROUP BY ALL)
SELECT station_id, obs_date,
       CASE WHEN tavg IS NOT NULL THEN tavg / 10 ELSE (tmax + tmin) / 2 / 10 END AS tavg_c,
       CASE WHEN tavg IS NOT NULL THEN 'reported' ELSE 'estimated' END AS source
FROM p WHERE tavg IS NOT NULL OR (tmax IS NOT NULL AND tmin IS NOT NULL)"""

COUNTRY_DAILY_MEAN_SQL = f"""WITH {DAILY_CTE}
SELECT substr(station_id, 1, 2) AS country_code, obs_date, avg(value) / 10 AS mean_tavg_c, count(*) AS n_stations
FROM daily WHERE element = 'TAVG' GROUP BY ALL"""

SNOW_SEASON_SQL = f"""WITH {USABLE_CTE}
SELECT station_id, CAST(year(obs_date) - CASE WHEN month(obs_date) < 7 THEN 1 ELSE 0 END AS INTEGER) AS season,
       min(obs_date) AS first_snow, max(obs_date) AS last_snow, count(DISTINCT obs_date) AS snow_days
FROM usable WHERE element = 'SNOW' AND value > 0 GROUP BY ALL"""

WIND_DIRECTION_COUNTS_SQL = f"""WITH {USABLE_CTE},
s AS (SELECT station_id, (['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'])[
          CAST(floor(((value + 22.5) - 360 * floor((value + 22.5) / 360)) / 45) AS INTEGER) + 1] AS sector
      FROM usable WHERE element = 'WDF2' AND value BETWEEN 0 AND 360)
SELECT station_id, sector, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share
FROM s GROUP BY station_id, sector"""

WARMEST_STATION_PER_COUNTRY_SQL = f"""WITH {USABLE_CTE},
sy AS (SELECT station_id, year(obs_date) AS year, avg(value) AS mean
       FROM usable WHERE element = 'TAVG' GROUP BY ALL HAVING count(DISTINCT obs_date) >= 30)
SELECT substr(station_id, 1, 2) AS country_code, CAST(year AS INTEGER) AS year,
       arg_min(station_id, (-mean, station_id)) AS station_id,
       max(mean) / 10 AS mean_tavg_c, count(*) AS n_candidates
FROM sy GROUP BY ALL"""

HOTTEST_DAYS_TOP10_SQL = f"""WITH {USABLE_CTE},
c AS (SELECT station_id, obs_date, max(value) AS value FROM usable
      WHERE element = 'TMAX' AND q_flag IS NULL GROUP BY ALL),
r AS (SELECT substr(station_id, 1, 2) AS country_code,
             CAST(row_number() OVER (PARTITION BY substr(station_id, 1, 2)
                                     ORDER BY value DESC, station_id, obs_date) AS INTEGER) AS rank,
             station_id, obs_date, value / 10 AS tmax_c FROM c)
SELECT * FROM r WHERE rank <= 10"""

STATION_TREND_SQL = f"""WITH {USABLE_CTE},
sy AS (SELECT station_id, year(obs_date) AS year, avg(value) / 10 AS mean_c
       FROM usable WHERE element = 'TAVG' GROUP BY ALL HAVING count(DISTINCT obs_date) >= 300)
SELECT station_id, CAST(count(*) AS INTEGER) AS n_years,
       covar_pop(year, mean_c) / var_pop(year) * 10 AS slope_c_per_decade,
       avg(mean_c) AS intercept_mean_c
FROM sy GROUP BY station_id HAVING count(*) >= 3"""


# Jobs over a folder of stored tables -------------------------------------------------


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def run_element_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of every station and element."""
    return element_inventory(_readings(spark, tables_dir))


def run_country_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations, rows and temperatures per country and year."""
    return country_year_summary(_readings(spark, tables_dir))


def run_monthly_station_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly temperature and precipitation per station."""
    return monthly_station_climate(_readings(spark, tables_dir))


def run_daily_range_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily maximum, minimum and range per station."""
    return daily_range_pivot(_readings(spark, tables_dir))


def run_station_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of days reported per station, year and core element."""
    return station_completeness(_readings(spark, tables_dir))


def run_data_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest gap in each station's daily maximum record."""
    return data_gaps(_readings(spark, tables_dir))


def run_heat_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat spells of three or more days at 35 °C or above."""
    return heat_spells(_readings(spark, tables_dir))


def run_record_highs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record daily maximum per station and calendar day."""
    return record_highs(_readings(spark, tables_dir))


def run_rolling_precip_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day running precipitation per station."""
    return rolling_precip_7d(_readings(spark, tables_dir))


def run_temperature_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean temperature anomaly against the station's monthly normal."""
    return temperature_anomaly(_readings(spark, tables_dir))


def run_yearly_precip_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly precipitation totals per station."""
    return yearly_precip_totals(_readings(spark, tables_dir))


def run_frost_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frost and ice days per station and year."""
    return frost_days(_readings(spark, tables_dir))


def run_growing_degree_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growing degree days per station and year."""
    return growing_degree_days(_readings(spark, tables_dir))


def run_climate_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly normals of daily extremes per station."""
    return climate_normals(_readings(spark, tables_dir))


def run_tavg_fill_from_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean temperature, reported or estimated from the extremes."""
    return tavg_fill_from_extremes(_readings(spark, tables_dir))


def run_country_daily_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country mean of station daily means."""
    return country_daily_mean(_readings(spark, tables_dir))


def run_snow_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snow season bounds and snow days per station."""
    return snow_season(_readings(spark, tables_dir))


def run_wind_direction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fastest-wind direction by compass sector per station."""
    return wind_direction_counts(_readings(spark, tables_dir))


def run_warmest_station_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warmest well-covered station per country and year."""
    return warmest_station_per_country(_readings(spark, tables_dir))


def run_hottest_days_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten hottest unflagged days per country."""
    return hottest_days_top10(_readings(spark, tables_dir))


def run_station_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decadal temperature trend per station."""
    return station_trend(_readings(spark, tables_dir))
