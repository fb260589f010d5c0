"""Data-quality jobs: validation, quarantine, copies, versions and feed health.

* ``validate_readings``: every reading with the first rule it breaks; clean
  rows and quarantined rows go to separate tables.
* ``quarantine_bad_lines``: strict parse of raw lines with a reason per line.
* ``dedupe_exact_rows`` / ``latest_reading_version``: copies and revisions.
* ``orphan_readings``, ``inconsistent_extremes``, ``outlier_readings``.
* Feed health: ``qflag_rates``, ``source_flag_mix``, ``obs_time_profile``,
  ``publish_latency``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.functions.columns import country_code, hours_since_midnight, obs_date
from wxlake.operators.readings import usable_readings, with_obs_date
from wxlake.operators.skew import expand_copies, key_spreads, spread_join, with_copies
from wxlake.operators.stations import small_side, unique_stations
from wxlake.operators.versions import count_copies, latest_versions
from wxlake.plans.sql_fragments import DATE_EXPR, USABLE_CTE
from wxlake.schemas import HEADER_LINE, KNOWN_ELEMENTS, MISSING_VALUE, OBSERVATION_FIELDS, READING_FIELDS
from wxlake.sources.lake import read_table
from wxlake.sources.observations import clean_line, parse_number
from wxlake.functions.columns import strip_quotes
from wxlake.workspace import new_workspace


def station_ids(stations: DataFrame) -> DataFrame:
    """Distinct station ids of a catalog, marked ``listed``."""
    return stations.select("station_id").distinct().withColumn("listed", F.lit(True))


def validate_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per reading with ``reason``, the first broken rule, null when clean.

    Rules in order: null_station, unknown_station, bad_date, unknown_element,
    null_value, missing_value.
    """
    ids = small_side(station_ids(stations))
    df = with_obs_date(readings).join(ids, "station_id", "left")
    reason = (
        F.when(F.col("station_id").isNull(), "null_station")
        .when(F.col("listed").isNull(), "unknown_station")
        .when(F.col("obs_date").isNull(), "bad_date")
        .when(~F.col("element").isin(KNOWN_ELEMENTS) | F.col("element").isNull(), "unknown_element")
        .when(F.col("value").isNull(), "null_value")
        .when(F.col("value") == MISSING_VALUE, "missing_value")
    )
    return df.select("station_id", "date_str", "element", "value", "file_year", "published_at",
                     "obs_date", reason.alias("reason"))


def split_to_tables(spark: SparkSession, rows: DataFrame, good: F.Column, root: str,
                    good_table: str, bad_table: str) -> None:
    """Write rows once, split into a good and a bad catalog table.

    One pass writes every row under ``{root}/route=good`` or ``route=bad``;
    the two tables are defined over those folders, so the rows add up to the
    input without computing the split twice or copying it to a checkpoint.
    Rows are dealt out by station first: a writer sorts its rows by folder, and
    one part of a well packed input can hold more of them than a task has room for.
    """
    route = F.when(good, F.lit("good")).otherwise(F.lit("bad"))
    rows.withColumn("route", route).hint("rebalance", "station_id").write.mode("overwrite").partitionBy("route").parquet(root)
    for table, folder in [(good_table, "good"), (bad_table, "bad")]:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=f"{root}/route={folder}", source="parquet", schema=rows.schema)


# Strict shapes of the raw observation fields.
STATION_ID_PATTERN = r"^[A-Z0-9]{11}\z"
STRICT_VALUE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
OBS_TIME_PATTERN = r"^[0-9]{4}\z"


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Strict parse of observation lines: typed fields or a reason, one row per line.

    Reasons in order: empty, header, field_count, bad_station, bad_date,
    bad_element, bad_value, bad_time. Fields are filled only for good lines;
    ``line`` is the text as it came.
    """
    text = clean_line("line")
    staged = lines.select("line_id", "file_year", "line", text.alias("_line"))
    parts = F.split(F.col("_line"), ",", -1)
    fields = [strip_quotes(F.get(parts, i)) for i in range(8)]
    sid, date, elem, value, _, _, _, otime = fields
    reason = (
        F.when(F.col("_line") == "", "empty")
        .when(F.col("_line") == HEADER_LINE, "header")
        .when(F.size(parts) != 8, "field_count")
        .when(~sid.rlike(STATION_ID_PATTERN), "bad_station")
        .when(obs_date(date).isNull(), "bad_date")
        .when(elem == "", "bad_element")
        .when((value != "") & ~value.rlike(STRICT_VALUE_PATTERN), "bad_value")
        .when((otime != "") & ~otime.rlike(OBS_TIME_PATTERN), "bad_time")
    )
    staged = staged.withColumn("reason", reason)
    good = F.col("reason").isNull()
    typed = []
    for name, f in zip(OBSERVATION_FIELDS, fields):
        v = F.when(f != "", f)
        if name == "value":
            v = parse_number(v)
        typed.append(F.when(good, v).alias(name))
    return staged.select("line_id", "file_year", "reason", *typed, "line")


def dedupe_exact_rows(readings: DataFrame) -> DataFrame:
    """One row per distinct reading with ``copies``, the number of equal input rows."""
    return count_copies(readings.select(*READING_FIELDS), READING_FIELDS)


def orphan_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings of station ids absent from the catalog, summarised per id (null included)."""
    ids = small_side(station_ids(stations))
    orphans = readings.join(ids, "station_id", "left").where(F.col("listed").isNull())
    return orphans.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("element").alias("n_elements"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    )


def inconsistent_extremes(readings: DataFrame) -> DataFrame:
    """Station days whose highest daily maximum is below the lowest daily minimum."""
    u = usable_readings(readings, ["TMAX", "TMIN"])
    g = u.groupBy("station_id", "obs_date").agg(
        F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
        F.min(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"),
    )
    return g.where(F.col("tmax") < F.col("tmin"))


def outlier_readings(readings: DataFrame, z_limit: float = 5.0,
                     elements: tuple[str, ...] = ("TMAX", "TMIN", "TAVG")) -> DataFrame:
    """Temperature readings over ``z_limit`` population standard deviations from the
    station's mean for that element and calendar month."""
    u = usable_readings(readings, elements).withColumn("month", F.month("obs_date"))
    keys = ["station_id", "element", "month"]
    stats = u.groupBy(*keys).agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev"))
    stats = stats.where(F.col("stddev") > 0)
    # The statistics grow with the catalog, so they are not broadcast; copies are
    # collapsed and frequent keys spread, so one busy station-month cannot fill one task.
    rows = with_copies(u.select(*keys, "date_str", "value", "published_at"))
    joined = spread_join(rows, stats, keys, key_spreads(u, keys))
    z = (F.col("value") - F.col("mean")) / F.col("stddev")
    outliers = joined.where(F.abs(F.col("value") - F.col("mean")) > z_limit * F.col("stddev")).select(
        "station_id", "date_str", "element", "value", "published_at", "mean", "stddev", z.alias("z"), "_copies"
    )
    return expand_copies(outliers)


def qflag_rates(readings: DataFrame) -> DataFrame:
    """Share of quality-flagged rows per country and element, with the commonest flag."""
    df = readings.where(F.col("station_id").isNotNull()).withColumn("country_code", country_code("station_id"))
    per_flag = df.groupBy("country_code", "element", "q_flag").agg(F.count(F.lit(1)).alias("n"))
    g = per_flag.groupBy("country_code", "element").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("q_flag").isNotNull(), F.col("n")).otherwise(0)).alias("n_flagged"),
        F.min(F.when(F.col("q_flag").isNotNull(),
                     F.struct((-F.col("n")).alias("neg"), F.col("q_flag").alias("flag")))).alias("top"),
    )
    return g.select(
        "country_code", "element", "n_rows", "n_flagged",
        (F.col("n_flagged") / F.col("n_rows")).alias("flag_rate"),
        F.col("top.flag").alias("top_flag"),
    )


def _dated(readings: DataFrame) -> DataFrame:
    df = with_obs_date(readings).where(F.col("station_id").isNotNull() & F.col("obs_date").isNotNull())
    return df.withColumn("country_code", country_code("station_id")).withColumn("year", F.year("obs_date"))


def source_flag_mix(readings: DataFrame) -> DataFrame:
    """Rows per source flag as counts and shares of each country and year."""
    g = _dated(readings).groupBy("country_code", "year", "s_flag").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("country_code", "year")
    return g.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(w))


def obs_time_profile(readings: DataFrame) -> DataFrame:
    """Rows and stations per reported observation hour (null when not a valid HHMM) and country."""
    df = readings.where(F.col("station_id").isNotNull())
    t = F.col("obs_time")
    valid = (
        t.rlike(OBS_TIME_PATTERN)
        & (F.substring(t, 1, 2).try_cast("int") <= 24)
        & (F.substring(t, 3, 2).try_cast("int") <= 59)
    )
    hour = F.when(valid, F.substring(t, 1, 2).try_cast("int"))
    return df.groupBy(country_code("station_id").alias("country_code"), hour.alias("obs_hour")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("station_id").alias("n_stations")
    )


def publish_latency(readings: DataFrame, late_hours: float = 720.0) -> DataFrame:
    """Publication delay after the observation date per country and year."""
    df = _dated(readings).withColumn("delay", hours_since_midnight("published_at", "obs_date"))
    g = df.groupBy("country_code", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("delay").alias("mean_delay_h"),
        F.max("delay").alias("max_delay_h"),
        F.count(F.when(F.col("delay") > late_hours, 1)).alias("late_rows"),
    )
    return g.withColumn("late_share", F.col("late_rows") / F.col("n_rows"))


def enrich_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings of listed stations with the station's country, coordinates, elevation and name."""
    st = small_side(unique_stations(stations).select("station_id", "country_code", "lat", "lon", "elevation", "name"))
    return readings.select(*READING_FIELDS).join(st, "station_id", "inner")


# DuckDB statements restating each job --------------------------------------------

VALIDATE_READINGS_SQL = f"""
SELECT r.station_id, r.date_str, r.element, r.value, r.file_year, r.published_at,
       {DATE_EXPR.replace('date_str', 'r.date_str')} AS obs_date,
       CASE WHEN r.station_id IS NULL THEN 'null_station'
            WHEN s.station_id IS NULL THEN 'unknown_station'
            WHEN {DATE_EXPR.replace('date_str', 'r.date_str')} IS NULL THEN 'bad_date'
            WHEN r.element IS NULL OR r.element NOT IN ({', '.join(repr(e) for e in KNOWN_ELEMENTS)})
              THEN 'unknown_element'
            WHEN r.value IS NULL THEN 'null_value'
            WHEN r.value = -9999 THEN 'missing_value' END AS reason
FROM readings r LEFT JOIN (SELECT DISTINCT station_id FROM stations) s ON r.station_id = s.station_id"""

DEDUPE_EXACT_ROWS_SQL = """
SELECT station_id, date_str, element, value, m_flag, q_flag, s_flag, obs_time, file_year, published_at,
       count(*) AS copies
FROM readings GROUP BY ALL"""

LATEST_READING_VERSION_SQL = """
SELECT station_id, date_str, element, value, m_flag, q_flag, s_flag, obs_time, file_year, published_at, versions
FROM (SELECT *, count(*) OVER k AS versions,
             row_number() OVER (k ORDER BY published_at DESC, value DESC NULLS LAST,
                                m_flag ASC NULLS FIRST, q_flag ASC NULLS FIRST, s_flag ASC NULLS FIRST,
                                obs_time ASC NULLS FIRST, file_year DESC) AS rn
      FROM readings
      WHERE station_id IS NOT NULL AND date_str IS NOT NULL AND element IS NOT NULL
      WINDOW k AS (PARTITION BY station_id, date_str, element))
WHERE rn = 1"""

ORPHAN_READINGS_SQL = """
SELECT station_id, count(*) AS n_rows, count(DISTINCT element) AS n_elements,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM readings r
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = r.station_id)
GROUP BY station_id"""

INCONSISTENT_EXTREMES_SQL = f"""WITH {USABLE_CTE}
SELECT * FROM (
  SELECT station_id, obs_date,
         max(value) FILTER (WHERE element = 'TMAX') AS tmax,
         min(value) FILTER (WHERE element = 'TMIN') AS tmin
  FROM usable WHERE element IN ('TMAX', 'TMIN') GROUP BY ALL)
WHERE tmax < tmin"""

OUTLIER_READINGS_SQL = f"""WITH {USABLE_CTE},
u AS (SELECT *, avg(value) OVER k AS mean, stddev_pop(value) OVER k AS stddev FROM usable
      WHERE element IN ('TMAX', 'TMIN', 'TAVG')
      WINDOW k AS (PARTITION BY station_id, element, month(obs_date)))
SELECT station_id, date_str, element, value, published_at, mean, stddev, (value - mean) / stddev AS z
FROM u WHERE stddev > 0 AND abs(value - mean) > 5 * stddev"""

QFLAG_RATES_SQL = """
WITH f AS (SELECT substr(station_id, 1, 2) AS country_code, element, q_flag, count(*) AS n
           FROM readings WHERE station_id IS NOT NULL GROUP BY ALL)
SELECT country_code, element, sum(n) AS n_rows,
       coalesce(sum(n) FILTER (WHERE q_flag IS NOT NULL), 0) AS n_flagged,
       coalesce(sum(n) FILTER (WHERE q_flag IS NOT NULL), 0) / sum(n) AS flag_rate,
       arg_min(q_flag, (-n, q_flag)) FILTER (WHERE q_flag IS NOT NULL) AS top_flag
FROM f GROUP BY ALL"""

SOURCE_FLAG_MIX_SQL = f"""
WITH d AS (SELECT substr(station_id, 1, 2) AS country_code, CAST(year({DATE_EXPR}) AS INTEGER) AS year, s_flag
           FROM readings WHERE station_id IS NOT NULL AND {DATE_EXPR} IS NOT NULL)
SELECT country_code, year, s_flag, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY country_code, year) AS share
FROM d GROUP BY country_code, year, s_flag"""

OBS_TIME_PROFILE_SQL = """
SELECT substr(station_id, 1, 2) AS country_code,
       CASE WHEN regexp_full_match(obs_time, '[0-9]{4}') AND CAST(substr(obs_time, 1, 2) AS INTEGER) <= 24
                 AND CAST(substr(obs_time, 3, 2) AS INTEGER) <= 59
            THEN CAST(substr(obs_time, 1, 2) AS INTEGER) END AS obs_hour,
       count(*) AS n_rows, count(DISTINCT station_id) AS n_stations
FROM readings WHERE station_id IS NOT NULL GROUP BY ALL"""

PUBLISH_LATENCY_SQL = f"""
WITH d AS (SELECT substr(station_id, 1, 2) AS country_code, CAST(year({DATE_EXPR}) AS INTEGER) AS year,
                  (epoch_us(published_at) - epoch_us(CAST({DATE_EXPR} AS TIMESTAMP))) / 3600000000.0 AS delay
           FROM readings WHERE station_id IS NOT NULL AND {DATE_EXPR} IS NOT NULL)
SELECT country_code, year, count(*) AS n_rows, avg(delay) AS mean_delay_h, max(delay) AS max_delay_h,
       count(*) FILTER (WHERE delay > 720) AS late_rows,
       count(*) FILTER (WHERE delay > 720) / count(*) AS late_share
FROM d GROUP BY ALL"""

ENRICH_READINGS_SQL = """
SELECT r.station_id, r.date_str, r.element, r.value, r.m_flag, r.q_flag, r.s_flag, r.obs_time, r.file_year,
       r.published_at, s.country_code, s.lat, s.lon, s.elevation, s.name
FROM readings r JOIN (SELECT DISTINCT * FROM stations) s ON r.station_id = s.station_id"""

QUARANTINE_BAD_LINES_SQL = r"""
WITH c AS (SELECT line_id, file_year,
                  regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS l FROM reading_lines),
p AS (SELECT line_id, file_year, l, string_split(l, ',') AS parts FROM c),
f AS (SELECT line_id, file_year, l, len(parts) AS n,
             [regexp_replace(x, '^"(.*)"$', '\1', 's') FOR x IN parts] AS fs FROM p),
r AS (SELECT *, CASE
         WHEN l = '' THEN 'empty'
         WHEN l = 'ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME' THEN 'header'
         WHEN n <> 8 THEN 'field_count'
         WHEN NOT regexp_full_match(fs[1], '[A-Z0-9]{11}') THEN 'bad_station'
         WHEN NOT regexp_full_match(fs[2], '[0-9]{8}') OR try_strptime(fs[2], '%Y%m%d') IS NULL THEN 'bad_date'
         WHEN fs[3] = '' THEN 'bad_element'
         WHEN fs[4] <> '' AND NOT regexp_full_match(fs[4], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_value'
         WHEN fs[8] <> '' AND NOT regexp_full_match(fs[8], '[0-9]{4}') THEN 'bad_time'
       END AS reason FROM f)
SELECT line_id, file_year, reason,
       CASE WHEN reason IS NULL THEN nullif(fs[1], '') END AS station_id,
       CASE WHEN reason IS NULL THEN nullif(fs[2], '') END AS date_str,
       CASE WHEN reason IS NULL THEN nullif(fs[3], '') END AS element,
       CASE WHEN reason IS NULL THEN CAST(nullif(fs[4], '') AS DOUBLE) END AS value,
       CASE WHEN reason IS NULL THEN nullif(fs[5], '') END AS m_flag,
       CASE WHEN reason IS NULL THEN nullif(fs[6], '') END AS q_flag,
       CASE WHEN reason IS NULL THEN nullif(fs[7], '') END AS s_flag,
       CASE WHEN reason IS NULL THEN nullif(fs[8], '') END AS obs_time
FROM r"""


# Jobs over a folder of stored tables -------------------------------------------------


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def run_validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every reading into a clean table and a quarantine table; return all with reasons."""
    ws = new_workspace(spark)
    validated = validate_readings(_readings(spark, tables_dir), _stations(spark, tables_dir))
    clean, quarantine = ws.table("readings_clean"), ws.table("readings_quarantine")
    split_to_tables(spark, validated, F.col("reason").isNull(), ws.path("validated"), clean, quarantine)
    return spark.table(clean).unionByName(spark.table(quarantine))


def run_quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly parse raw lines into a typed table and a quarantine table; return one row per line."""
    ws = new_workspace(spark)
    parsed = quarantine_bad_lines(read_table(spark, tables_dir, "reading_lines"))
    typed, quarantine = ws.table("lines_typed"), ws.table("lines_quarantine")
    split_to_tables(spark, parsed, F.col("reason").isNull(), ws.path("lines"), typed, quarantine)
    both = spark.table(typed).unionByName(spark.table(quarantine))
    return both.select("line_id", "file_year", "reason", *OBSERVATION_FIELDS)


def run_dedupe_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings with their number of copies."""
    return dedupe_exact_rows(_readings(spark, tables_dir))


def run_latest_reading_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest published version of every observation key."""
    return latest_versions(_readings(spark, tables_dir))


def run_orphan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of unlisted stations, per station id."""
    return orphan_readings(_readings(spark, tables_dir), _stations(spark, tables_dir))


def run_inconsistent_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station days with maximum below minimum."""
    return inconsistent_extremes(_readings(spark, tables_dir))


def run_outlier_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature readings far from their station's monthly mean."""
    return outlier_readings(_readings(spark, tables_dir))


def run_qflag_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality-flag rates per country and element."""
    return qflag_rates(_readings(spark, tables_dir))


def run_source_flag_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source-flag mix per country and year."""
    return source_flag_mix(_readings(spark, tables_dir))


def run_obs_time_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation-hour profile per country."""
    return obs_time_profile(_readings(spark, tables_dir))


def run_publish_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication delay per country and year."""
    return publish_latency(_readings(spark, tables_dir))


def run_enrich_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of listed stations with station metadata."""
    return enrich_readings(_readings(spark, tables_dir), _stations(spark, tables_dir))
