"""Station catalog jobs: merging releases, history, differences and geography.

* ``merge_station_catalog``: upsert the newest station file into the stored
  catalog with a status per station; absent stations are kept.
* ``station_history``: every version of each station's fields with its
  validity period (slowly changing dimension, type 2).
* ``station_catalog_diff``: stations added, removed or changed, with the
  names of the changed fields.
* Geography: ``nearest_station``, ``neighbor_components``,
  ``grid_cell_means``, ``station_density``, ``idw_daily_grid``, and
  ``station_last_report``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions.columns import tenths
from wxlake.operators.geo import connected_components, nearest_neighbours, pairs_within, with_degrees
from wxlake.operators.readings import daily_values, usable_readings
from wxlake.operators.stations import small_side, unique_stations
from wxlake.plans.sql_fragments import STATIONS_CTE, USABLE_CTE
from wxlake.schemas import STATION_FIELDS
from wxlake.sinks.versions import replace_table
from wxlake.sources.lake import read_table
from wxlake.sources.stations import parse_station_lines
from wxlake.workspace import new_workspace, stored

COMPARED_FIELDS = [f for f in STATION_FIELDS if f != "station_id"]


def station_file_rows(lines: DataFrame) -> DataFrame:
    """Parsed station file, one row per id: the line with the highest ``line_no`` wins.

    Lines with an empty station id are dropped.
    """
    parsed = parse_station_lines(lines, keep=["line_no"]).where(F.col("station_id") != "")
    best = parsed.groupBy("station_id").agg(F.max(F.struct("line_no", *COMPARED_FIELDS)).alias("b"))
    return best.select("station_id", *[F.col(f"b.{f}").alias(f) for f in COMPARED_FIELDS])


def _differs(a: str, b: str) -> F.Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def compare_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer comparison of two catalogs keyed by ``station_id``.

    Columns: ``station_id``, ``in_old``, ``in_new``, each field as ``old_f``
    and ``new_f``, and ``changed_fields`` (names of differing fields, in
    catalog order; empty unless the station is in both).
    """
    o = old.select("station_id", F.lit(True).alias("in_old"), *[F.col(f).alias(f"old_{f}") for f in COMPARED_FIELDS])
    n = new.select("station_id", F.lit(True).alias("in_new"), *[F.col(f).alias(f"new_{f}") for f in COMPARED_FIELDS])
    j = o.join(n, "station_id", "full_outer")
    both = F.col("in_old") & F.col("in_new")
    changed = F.array_compact(F.array(*[
        F.when(both & _differs(f"old_{f}", f"new_{f}"), F.lit(f)) for f in COMPARED_FIELDS
    ]))
    return j.withColumn("in_old", F.coalesce("in_old", F.lit(False))).withColumn(
        "in_new", F.coalesce("in_new", F.lit(False))
    ).withColumn("changed_fields", changed)


def merge_station_catalog(stored: DataFrame, file_rows: DataFrame) -> DataFrame:
    """Merged catalog with ``status``: new, changed, unchanged or absent (kept)."""
    c = compare_catalogs(unique_stations(stored), file_rows)
    status = (
        F.when(~F.col("in_old"), "new")
        .when(~F.col("in_new"), "absent")
        .when(F.size("changed_fields") > 0, "changed")
        .otherwise("unchanged")
    )
    fields = [F.when(F.col("in_new"), F.col(f"new_{f}")).otherwise(F.col(f"old_{f}")).alias(f)
              for f in COMPARED_FIELDS]
    return c.select("station_id", *fields, status.alias("status"))


def station_catalog_diff(old: DataFrame, file_rows: DataFrame) -> DataFrame:
    """Stations added, removed or changed between two catalogs, with changed field names."""
    c = compare_catalogs(unique_stations(old), file_rows)
    change = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .when(F.size("changed_fields") > 0, "changed")
    )
    return c.select("station_id", change.alias("change"), "changed_fields").where(F.col("change").isNotNull())


HISTORY_COLUMNS = ["station_id", "valid_from", "valid_to", "is_current"] + COMPARED_FIELDS


def empty_history(spark: SparkSession) -> DataFrame:
    """A history with no versions, in the history schema."""
    schema = ("station_id string, valid_from date, valid_to date, is_current boolean, "
              + ", ".join(f"{f} string" for f in COMPARED_FIELDS))
    return spark.createDataFrame([], schema)


def apply_release(history: DataFrame, release: DataFrame, effective: datetime.date) -> DataFrame:
    """Apply one catalog release to a station history (type 2 slowly changing dimension).

    Open versions of stations that are absent from the release or differ in
    any field are closed at ``effective``; new and changed stations get an
    open version from ``effective``. Closed versions are kept. Applying the
    same release again changes nothing.
    """
    eff = F.lit(effective)
    current = history.where(F.col("is_current"))
    closed = history.where(~F.col("is_current"))
    c = compare_catalogs(current.select("station_id", *COMPARED_FIELDS), release)
    keep_open = c.where(F.col("in_old") & F.col("in_new") & (F.size("changed_fields") == 0)).select("station_id")
    opened_now = c.where(F.col("in_new") & (~F.col("in_old") | (F.size("changed_fields") > 0))).select(
        "station_id", eff.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"), *[F.col(f"new_{f}").alias(f) for f in COMPARED_FIELDS]
    )
    stays = current.join(keep_open, "station_id", "left_semi")
    ends = current.join(keep_open, "station_id", "left_anti").withColumn("valid_to", eff).withColumn(
        "is_current", F.lit(False)
    )
    return closed.unionByName(ends).unionByName(stays).unionByName(opened_now).select(*HISTORY_COLUMNS)


def station_points(stations: DataFrame) -> DataFrame:
    """Unique stations as points ``id, lat_deg, lon_deg``."""
    return with_degrees(unique_stations(stations)).select(F.col("station_id").alias("id"), "lat_deg", "lon_deg")


def nearest_station(stations: DataFrame) -> DataFrame:
    """Nearest other station and its great-circle distance, for every station; null where coordinates can't be read."""
    return nearest_neighbours(station_points(stations)).select(
        F.col("id").alias("station_id"), "neighbor_id", "distance_km"
    )


def neighbor_components(stations: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Components of stations linked through neighbours at most ``radius_km`` apart.

    A station whose coordinates can't be read is a component alone.
    """
    points = station_points(stations)
    edges = pairs_within(points, points, radius_km).where(F.col("id") < F.col("other_id")).select(
        F.col("id").alias("src"), F.col("other_id").alias("dst")
    )
    # The search for pairs is done once, not in every round.
    labels = connected_components(points.select("id"), stored(edges, "near-stations"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("station_id"), F.col("label").alias("component_id"), "component_size"
    )


def _cell(df: DataFrame) -> DataFrame:
    return df.withColumn("cell_lat", F.floor("lat_deg").cast("int")).withColumn("cell_lon", F.floor("lon_deg").cast("int"))


def grid_cell_means(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Yearly mean daily temperature, stations and rows per one-degree cell.

    Stations whose coordinates can't be read share a cell of nulls.
    """
    st = _cell(with_degrees(unique_stations(stations))).select("station_id", "cell_lat", "cell_lon")
    u = usable_readings(readings, ["TAVG"]).join(small_side(st), "station_id")
    return u.groupBy("cell_lat", "cell_lon", F.year("obs_date").alias("year")).agg(
        tenths(F.avg("value")).alias("mean_tavg_c"),
        F.countDistinct("station_id").alias("n_stations"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def station_density(readings: DataFrame, stations: DataFrame, year: int = 2024) -> DataFrame:
    """Listed stations and stations reporting in ``year``, per one-degree cell.

    Stations whose coordinates can't be read share a cell of nulls.
    """
    st = _cell(with_degrees(unique_stations(stations))).select("station_id", "cell_lat", "cell_lon")
    reporting = usable_readings(readings).where(F.year("obs_date") == year).select("station_id").distinct()
    flagged = st.join(reporting.withColumn("rep", F.lit(1)), "station_id", "left")
    g = flagged.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("n_listed"), F.count("rep").alias("n_reporting")
    )
    return g.withColumn("share_reporting", F.col("n_reporting") / F.col("n_listed"))


def station_last_report(readings: DataFrame, stations: DataFrame, active_days: int = 30) -> DataFrame:
    """Last report date of every listed station and whether it is still active."""
    ids = unique_stations(stations).select("station_id").distinct()
    last = usable_readings(readings).groupBy("station_id").agg(F.max("obs_date").alias("last_date"))
    end = last.agg(F.max("last_date").alias("end_date")).withColumn("_k", F.lit(1))
    j = ids.join(last, "station_id", "left").withColumn("_k", F.lit(1)).join(F.broadcast(end), "_k")
    silent = F.datediff("end_date", "last_date")
    return j.select(
        "station_id", "last_date", silent.alias("days_silent"),
        F.coalesce(silent <= active_days, F.lit(False)).alias("active"),
    )


def idw_daily_grid(readings: DataFrame, stations: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Daily mean temperature at one-degree cell centres by inverse distance weighting.

    Station-to-centre links within ``radius_km`` are found on the grid (the
    link table grows with the catalog, not with the readings) and joined to
    the daily values, which are then aggregated per cell and day.
    """
    pts = with_degrees(unique_stations(stations))
    cells = _cell(pts).select("cell_lat", "cell_lon").distinct().select(
        F.struct("cell_lat", "cell_lon").alias("cell"),
        (F.col("cell_lat") + 0.5).alias("lat_deg"), (F.col("cell_lon") + 0.5).alias("lon_deg"),
    )
    links = pairs_within(pts.select(F.col("station_id").alias("id"), "lat_deg", "lon_deg"),
                         cells.select(F.col("cell").alias("id"), "lat_deg", "lon_deg"), radius_km)
    links = links.select(F.col("id").alias("station_id"), F.col("other_id").alias("cell"), "distance_km")
    d = daily_values(readings, ["TAVG"]).join(small_side(links), "station_id")
    at_zero = F.col("distance_km") == 0
    w = 1.0 / (F.col("distance_km") * F.col("distance_km"))
    g = d.groupBy("cell", "obs_date").agg(
        F.count(F.when(at_zero, 1)).alias("n0"),
        F.sum(F.when(at_zero, F.col("value"))).alias("s0"),
        F.sum(F.when(~at_zero, w * F.col("value"))).alias("swv"),
        F.sum(F.when(~at_zero, w)).alias("sw"),
        F.count(F.lit(1)).alias("n_stations"),
    )
    tavg = F.when(F.col("n0") > 0, F.col("s0") / F.col("n0")).otherwise(F.col("swv") / F.col("sw")) / 10
    return g.select(F.col("cell.cell_lat").alias("cell_lat"), F.col("cell.cell_lon").alias("cell_lon"),
                    "obs_date", tavg.alias("tavg_c"), "n_stations")


# DuckDB statements restating each job --------------------------------------------

_FILE_ROWS_CTE = r"""
lines AS (SELECT line_no, line FROM station_lines
          WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''),
cut AS (SELECT line_no,
          regexp_replace(substr(line, 1, 11), '^\s+|\s+$', '', 'g') AS station_id, regexp_replace(substr(line, 1, 2), '^\s+|\s+$', '', 'g') AS country_code,
          regexp_replace(substr(line, 13, 8), '^\s+|\s+$', '', 'g') AS lat, regexp_replace(substr(line, 22, 9), '^\s+|\s+$', '', 'g') AS lon,
          regexp_replace(substr(line, 32, 6), '^\s+|\s+$', '', 'g') AS elevation, regexp_replace(substr(line, 39, 2), '^\s+|\s+$', '', 'g') AS state,
          regexp_replace(substr(line, 42, 30), '^\s+|\s+$', '', 'g') AS name, regexp_replace(substr(line, 73, 3), '^\s+|\s+$', '', 'g') AS gsn,
          regexp_replace(substr(line, 77, 3), '^\s+|\s+$', '', 'g') AS hcn_crn, regexp_replace(substr(line, 81, 5), '^\s+|\s+$', '', 'g') AS wmo_id
        FROM lines),
file AS (SELECT * EXCLUDE (line_no, rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY line_no DESC) AS rn
          FROM cut WHERE station_id <> '') WHERE rn = 1)"""

_DIFF_FIELDS = ["country_code", "lat", "lon", "elevation", "state", "name", "gsn", "hcn_crn", "wmo_id"]

STATION_CATALOG_DIFF_SQL = f"""WITH {STATIONS_CTE},{_FILE_ROWS_CTE}
SELECT coalesce(f.station_id, o.station_id) AS station_id,
       CASE WHEN o.station_id IS NULL THEN 'added' WHEN f.station_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.station_id IS NULL OR f.station_id IS NULL THEN []::VARCHAR[]
            ELSE list_filter([{', '.join(f"CASE WHEN o.{c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in _DIFF_FIELDS)}],
                             lambda x: x IS NOT NULL) END AS changed_fields
FROM st o FULL OUTER JOIN file f ON o.station_id = f.station_id
WHERE o.station_id IS NULL OR f.station_id IS NULL
   OR {' OR '.join(f'o.{c} IS DISTINCT FROM f.{c}' for c in _DIFF_FIELDS)}"""

MERGE_STATION_CATALOG_SQL = f"""WITH {STATIONS_CTE},{_FILE_ROWS_CTE}
SELECT coalesce(f.station_id, o.station_id) AS station_id,
       {', '.join(f'CASE WHEN f.station_id IS NOT NULL THEN f.{c} ELSE o.{c} END AS {c}' for c in _DIFF_FIELDS)},
       CASE WHEN o.station_id IS NULL THEN 'new' WHEN f.station_id IS NULL THEN 'absent'
            WHEN {' OR '.join(f'o.{c} IS DISTINCT FROM f.{c}' for c in _DIFF_FIELDS)} THEN 'changed'
            ELSE 'unchanged' END AS status
FROM st o FULL OUTER JOIN file f ON o.station_id = f.station_id"""

NEAREST_STATION_SQL = f"""WITH {STATIONS_CTE},
p AS (SELECT station_id, CAST(lat AS DOUBLE) AS la, CAST(lon AS DOUBLE) AS lo FROM st),
d AS (SELECT a.station_id, b.station_id AS neighbor_id,
             2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.la - a.la) / 2), 2)
               + cos(radians(a.la)) * cos(radians(b.la)) * pow(sin(radians(b.lo - a.lo) / 2), 2)))) AS distance_km
      FROM p a JOIN p b ON a.station_id <> b.station_id)
SELECT station_id, arg_min(neighbor_id, (distance_km, neighbor_id)) AS neighbor_id, min(distance_km) AS distance_km
FROM d GROUP BY station_id"""

GRID_CELL_MEANS_SQL = f"""WITH {USABLE_CTE}, {STATIONS_CTE}
SELECT CAST(floor(CAST(s.lat AS DOUBLE)) AS INTEGER) AS cell_lat, CAST(floor(CAST(s.lon AS DOUBLE)) AS INTEGER) AS cell_lon,
       CAST(year(u.obs_date) AS INTEGER) AS year, avg(u.value) / 10 AS mean_tavg_c,
       count(DISTINCT u.station_id) AS n_stations, count(*) AS n_rows
FROM usable u JOIN st s ON u.station_id = s.station_id
WHERE u.element = 'TAVG' GROUP BY ALL"""

STATION_DENSITY_SQL = f"""WITH {USABLE_CTE}, {STATIONS_CTE},
rep AS (SELECT DISTINCT station_id FROM usable WHERE year(obs_date) = 2024)
SELECT CAST(floor(CAST(s.lat AS DOUBLE)) AS INTEGER) AS cell_lat, CAST(floor(CAST(s.lon AS DOUBLE)) AS INTEGER) AS cell_lon,
       count(*) AS n_listed, count(r.station_id) AS n_reporting, count(r.station_id) / count(*) AS share_reporting
FROM st s LEFT JOIN rep r ON s.station_id = r.station_id GROUP BY ALL"""

STATION_LAST_REPORT_SQL = f"""WITH {USABLE_CTE},
ids AS (SELECT DISTINCT station_id FROM stations),
last AS (SELECT station_id, max(obs_date) AS last_date FROM usable GROUP BY station_id),
e AS (SELECT max(obs_date) AS end_date FROM usable)
SELECT i.station_id, l.last_date, CAST(e.end_date - l.last_date AS INTEGER) AS days_silent,
       coalesce(e.end_date - l.last_date <= 30, false) AS active
FROM ids i LEFT JOIN last l ON i.station_id = l.station_id, e"""

# Jobs over a folder of stored tables -------------------------------------------------


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def update_station_catalog(spark: SparkSession, catalog_table: str, lines: DataFrame) -> DataFrame:
    """Merge the newest station file into the stored catalog and replace it.

    Returns the merged catalog with each station's status. The merged rows
    are checkpointed before the table is replaced, because the merge reads
    the table it replaces; a second run with the same file changes nothing
    but the statuses.
    """
    merged = merge_station_catalog(spark.table(catalog_table), station_file_rows(lines)).checkpoint(eager=True)
    replace_table(spark, merged.select(*STATION_FIELDS), catalog_table)
    return merged


def run_station_catalog_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the stored catalog and the newest station file."""
    return station_catalog_diff(_stations(spark, tables_dir),
                                station_file_rows(read_table(spark, tables_dir, "station_lines")))


RELEASE_1_EFFECTIVE = datetime.date(2024, 6, 1)
RELEASE_2_EFFECTIVE = datetime.date(2025, 1, 1)


def run_station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History over two releases (stored catalog, then the station file), applied twice
    to show that a rerun adds nothing."""
    ws = new_workspace(spark)
    table = ws.table("station_history")
    release_1 = unique_stations(_stations(spark, tables_dir))
    release_2 = station_file_rows(read_table(spark, tables_dir, "station_lines"))
    history = empty_history(spark)
    for release, effective in [(release_1, RELEASE_1_EFFECTIVE), (release_2, RELEASE_2_EFFECTIVE),
                               (release_2, RELEASE_2_EFFECTIVE)]:
        history = apply_release(history, release, effective).checkpoint(eager=True)
        replace_table(spark, history, table)
        history = spark.table(table)
    return history


def run_nearest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest other station of every listed station."""
    return nearest_station(_stations(spark, tables_dir))


def run_neighbor_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations grouped through neighbours under 25 km."""
    return neighbor_components(_stations(spark, tables_dir))


def run_grid_cell_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean temperature per one-degree cell."""
    return grid_cell_means(_readings(spark, tables_dir), _stations(spark, tables_dir))


def run_station_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed and reporting stations per one-degree cell."""
    return station_density(_readings(spark, tables_dir), _stations(spark, tables_dir))


def run_station_last_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last report and activity of every listed station."""
    return station_last_report(_readings(spark, tables_dir), _stations(spark, tables_dir))


def run_idw_daily_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean temperature interpolated to one-degree cell centres."""
    return idw_daily_grid(_readings(spark, tables_dir), _stations(spark, tables_dir))


_HAVERSINE_SQL = """2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians({la2} - {la1}) / 2), 2)
  + cos(radians({la1})) * cos(radians({la2})) * pow(sin(radians({lo2} - {lo1}) / 2), 2))))"""

# DuckDB statement for the two-release station history, stated release by release.
STATION_HISTORY_SQL = f"""WITH {STATIONS_CTE},{_FILE_ROWS_CTE},
cmp AS (SELECT o.*, f.station_id AS new_id,
               ({' OR '.join(f'o.{c} IS DISTINCT FROM f.{c}' for c in _DIFF_FIELDS)}) AS differs
        FROM st o LEFT JOIN file f ON o.station_id = f.station_id)
SELECT station_id, DATE '2024-06-01' AS valid_from,
       CASE WHEN new_id IS NULL OR differs THEN DATE '2025-01-01' END AS valid_to,
       NOT (new_id IS NULL OR differs) AS is_current,
       {', '.join(_DIFF_FIELDS)}
FROM cmp
UNION ALL
SELECT f.station_id, DATE '2025-01-01', NULL, true, {', '.join('f.' + c for c in _DIFF_FIELDS)}
FROM file f LEFT JOIN st o ON o.station_id = f.station_id
WHERE o.station_id IS NULL OR {' OR '.join(f'o.{c} IS DISTINCT FROM f.{c}' for c in _DIFF_FIELDS)}"""

# DuckDB statement for inverse-distance daily means at cell centres, comparing every
# station with every cell.
IDW_DAILY_GRID_SQL = f"""WITH {USABLE_CTE.replace('usable AS', 'usable0 AS')},
usable AS (SELECT * FROM usable0),
daily AS (SELECT station_id, obs_date, value FROM (
    SELECT station_id, obs_date, value,
           row_number() OVER (PARTITION BY station_id, obs_date ORDER BY published_at DESC, value DESC) AS rn
    FROM usable WHERE element = 'TAVG') WHERE rn = 1),
{STATIONS_CTE},
p AS (SELECT station_id, CAST(lat AS DOUBLE) AS la, CAST(lon AS DOUBLE) AS lo FROM st),
cells AS (SELECT DISTINCT CAST(floor(la) AS INTEGER) AS cell_lat, CAST(floor(lo) AS INTEGER) AS cell_lon FROM p),
links AS (SELECT p.station_id, c.cell_lat, c.cell_lon,
                 {_HAVERSINE_SQL.format(la1='p.la', lo1='p.lo', la2='(c.cell_lat + 0.5)', lo2='(c.cell_lon + 0.5)')} AS d
          FROM p, cells c),
j AS (SELECT l.cell_lat, l.cell_lon, x.obs_date, x.value, l.d
      FROM daily x JOIN links l ON x.station_id = l.station_id WHERE l.d <= 100)
SELECT cell_lat, cell_lon, obs_date,
       CASE WHEN count(*) FILTER (WHERE d = 0) > 0 THEN avg(value) FILTER (WHERE d = 0)
            ELSE sum(value / (d * d)) / sum(1 / (d * d)) END / 10 AS tavg_c,
       count(*) AS n_stations
FROM j GROUP BY ALL"""
