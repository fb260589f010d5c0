"""Approximate statistics and sampling for sizing and exploring the feed.

* ``approx_distinct_stations`` / ``approx_distinct_keys``: HyperLogLog++
  distinct counts (``approx_count_distinct``), mergeable map-side, so the
  state per group is a fixed-size sketch whatever the group's row count.
* ``approx_temperature_quantiles`` / ``latency_quantiles``: Greenwald-Khanna
  summaries (``percentile_approx``) with an accuracy chosen from the allowed
  rank error.
* ``heavy_hitter_stations``: stations holding at least a given share of the
  rows. The station count per id is an exact partial aggregation, which is
  cheaper than a sketch because the number of stations is bounded.
* ``stratified_sample``: an exact-size uniform sample per stratum.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.functions.columns import country_code, hours_since_midnight
from wxlake.operators.readings import with_obs_date
from wxlake.operators.stations import small_side
from wxlake.schemas import READING_FIELDS
from wxlake.sources.lake import read_table


def approx_distinct_stations(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting stations per country and calendar year."""
    df = with_obs_date(readings).where(F.col("station_id").isNotNull() & F.col("obs_date").isNotNull())
    return df.groupBy(country_code("station_id").alias("country_code"), F.year("obs_date").alias("year")).agg(
        F.approx_count_distinct("station_id", rsd).alias("approx_stations")
    )


def approx_distinct_keys(readings: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Estimated distinct (station, date, element) keys and exact rows per file year."""
    df = readings.where(F.col("station_id").isNotNull() & F.col("date_str").isNotNull() & F.col("element").isNotNull())
    key = F.concat_ws("\u0001", "station_id", "date_str", "element")
    return df.groupBy("file_year").agg(
        F.approx_count_distinct(key, rsd).alias("approx_keys"), F.count(F.lit(1)).alias("n_rows")
    )


def _accuracy(rank_error: float) -> int:
    """``percentile_approx`` accuracy whose rank error is well inside ``rank_error``."""
    return int(math.ceil(10.0 / rank_error))


def approx_temperature_quantiles(readings: DataFrame, qs: tuple[float, ...] = (0.1, 0.5, 0.9),
                                 rank_error: float = 0.01) -> DataFrame:
    """Estimated 10th, 50th and 90th percentiles of daily maximum per country, in degrees."""
    df = readings.where(
        F.col("station_id").isNotNull() & F.col("value").isNotNull() & (F.col("value") != -9999)
        & (F.col("element") == "TMAX")
    )
    g = df.groupBy(country_code("station_id").alias("country_code")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("value", list(qs), _accuracy(rank_error)).alias("p"),
    )
    names = [f"p{int(round(q * 100))}_c" for q in qs]
    return g.select("country_code", "n_rows", *[(F.col("p")[i] / 10).alias(n) for i, n in enumerate(names)])


def latency_quantiles(readings: DataFrame, qs: tuple[float, ...] = (0.5, 0.95, 0.99),
                      rank_error: float = 0.005) -> DataFrame:
    """Estimated median and tail publication delay in hours per country."""
    df = with_obs_date(readings).where(F.col("station_id").isNotNull() & F.col("obs_date").isNotNull())
    delay = hours_since_midnight("published_at", "obs_date")
    g = df.groupBy(country_code("station_id").alias("country_code")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(delay, list(qs), _accuracy(rank_error)).alias("p"),
    )
    names = [f"p{int(round(q * 100))}_h" for q in qs]
    return g.select("country_code", "n_rows", *[F.col("p")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitter_stations(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stations holding at least ``min_share`` of all rows with a station id."""
    df = readings.where(F.col("station_id").isNotNull())
    per = df.groupBy("station_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = per.agg(F.sum("approx_rows").alias("n")).withColumn("_k", F.lit(1))
    j = per.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return j.select("station_id", "approx_rows", (F.col("approx_rows") / F.col("n")).alias("share")).where(
        F.col("share") >= min_share
    )


def stratified_sample(df: DataFrame, stratum: F.Column, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` rows drawn uniformly without replacement from each stratum.

    Every row gets a seeded uniform key. Per stratum of ``n`` rows and
    ``k`` wanted, the k-th smallest key lies near ``k / n`` with standard
    deviation about ``sqrt(k) / n``; rows below a lower bound six deviations
    under it are taken outright, and only the narrow band up to six deviations
    above it is ranked, so no task ever sorts a whole stratum. The bounds are
    checked against exact counts and widened to the full range for any
    stratum they do not bracket. The keys depend only on the seed and the
    input split, so every pass over the same input (and every rerun) sees the
    same keys.
    """
    keyed = df.withColumn("_stratum", stratum).withColumn("_u", F.rand(seed))
    sizes = keyed.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_n"))
    k = F.ceil(F.col("_n") * F.lit(fraction))
    spread = F.lit(6.0) * F.sqrt(k) / F.col("_n")
    bounds = small_side(sizes.select(
        F.col("_stratum").alias("_s"), k.alias("_k"),
        F.greatest(F.lit(0.0), k / F.col("_n") - spread).alias("_lo"),
        F.least(F.lit(1.0), k / F.col("_n") + spread).alias("_hi"),
    ))
    same = F.col("_stratum").eqNullSafe(F.col("_s"))
    checks = keyed.join(bounds, same).groupBy("_s", "_k", "_lo", "_hi").agg(
        F.count(F.when(F.col("_u") < F.col("_lo"), 1)).alias("_below"),
        F.count(F.when(F.col("_u") <= F.col("_hi"), 1)).alias("_upto"),
    )
    ok = (F.col("_below") < F.col("_k")) & (F.col("_upto") >= F.col("_k"))
    fixed = small_side(checks.select(
        "_s", "_k",
        F.when(ok, F.col("_lo")).otherwise(F.lit(0.0)).alias("_lo"),
        F.when(ok, F.col("_hi")).otherwise(F.lit(1.0)).alias("_hi"),
        F.when(ok, F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    ))
    j = keyed.join(fixed, same)
    sure = j.where(F.col("_u") < F.col("_lo"))
    band = j.where((F.col("_u") >= F.col("_lo")) & (F.col("_u") <= F.col("_hi")))
    w = Window.partitionBy("_stratum").orderBy("_u")
    band = band.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_k") - F.col("_below"))
    cols = [c for c in df.columns]
    return sure.select(*cols, "_stratum").unionByName(band.select(*cols, "_stratum"))


# DuckDB statement for the exact row counts behind the approximate distinct keys.
APPROX_DISTINCT_KEYS_ROWS_SQL = """
SELECT file_year, count(DISTINCT (station_id, date_str, element)) AS exact_keys, count(*) AS n_rows
FROM readings WHERE station_id IS NOT NULL AND date_str IS NOT NULL AND element IS NOT NULL
GROUP BY file_year"""


# Jobs over a folder of stored tables -------------------------------------------------


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def run_approx_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated reporting stations per country and year."""
    return approx_distinct_stations(_readings(spark, tables_dir))


def run_approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct observation keys per file year."""
    return approx_distinct_keys(_readings(spark, tables_dir))


def run_approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated daily-maximum percentiles per country."""
    return approx_temperature_quantiles(_readings(spark, tables_dir))


def run_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated publication-delay percentiles per country."""
    return latency_quantiles(_readings(spark, tables_dir))


def run_heavy_hitter_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with at least one percent of the rows."""
    return heavy_hitter_stations(_readings(spark, tables_dir))


def run_stratified_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """One-percent sample of the readings drawn within every country."""
    readings = _readings(spark, tables_dir).select(*READING_FIELDS)
    sample = stratified_sample(readings, country_code("station_id"), fraction, seed)
    return sample.withColumnRenamed("_stratum", "country_code")

