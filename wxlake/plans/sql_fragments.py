"""Shared DuckDB SQL fragments for the statements that test the jobs.

The statements restate each report's definition in plain SQL, row by row,
so the DataFrame plans can be checked against an independent engine.
"""

# A date_str read as yyyyMMdd: exactly eight digits forming a real date, else null.
DATE_EXPR = (
    "(CASE WHEN regexp_full_match(date_str, '[0-9]{8}') "
    "THEN CAST(try_strptime(date_str, '%Y%m%d') AS DATE) END)"
)

# Usable readings: station id, valid date, value not null and not -9999.
USABLE_CTE = f"""
usable AS (
  SELECT *, {DATE_EXPR} AS obs_date FROM readings
  WHERE station_id IS NOT NULL AND value IS NOT NULL AND value <> -9999
    AND {DATE_EXPR} IS NOT NULL
)"""

# Latest usable value per station, date and exact element (ties to the greater value).
DAILY_CTE = USABLE_CTE + """,
daily AS (
  SELECT station_id, obs_date, element, value FROM (
    SELECT station_id, obs_date, element, value,
           row_number() OVER (PARTITION BY station_id, obs_date, element
                              ORDER BY published_at DESC, value DESC) AS rn
    FROM usable) WHERE rn = 1
)"""

# Stations with copies counted once.
STATIONS_CTE = "st AS (SELECT DISTINCT * FROM stations)"
