"""Rainfall statistics of long station records, from one list of daily values a month.

* ``return_levels``: the one-day rainfall that a station must expect once in
  10, 50 and 100 years, for drains and dams.
* ``drought_index``: how dry or wet each month was against the station's own
  record (the standardized precipitation index over three months).
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wxlake.schemas import MISSING_VALUE
from wxlake.sources.lake import read_table

#: Euler's constant, which the mean of a Gumbel distribution holds.
EULER = 0.5772156649


def _rain(months: DataFrame) -> DataFrame:
    return months.where((F.col("element") == "PRCP") & F.col("station_id").isNotNull())


def _is_usable(value: F.Column) -> F.Column:
    return value.isNotNull() & (value != MISSING_VALUE)


def return_levels(months: DataFrame, periods: tuple[int, ...] = (10, 50, 100), min_days: int = 300, min_years: int = 10) -> DataFrame:
    """A station's highest daily rainfall, and the levels reached once in so many years, in mm.

    Yearly maxima of years with ``min_days`` usable days are fitted by a Gumbel
    distribution, by their moments. Stations with fewer than ``min_years`` of
    them, or with equal maxima only, have no row. A day counts once, however
    many rows report it.
    """
    day_bits = F.aggregate(F.transform("daily", lambda value, day: F.when(_is_usable(value), F.call_function("shiftleft", F.lit(1), day)).otherwise(0)),
                           F.lit(0), lambda all_days, day: all_days.bitwiseOR(day))
    monthly = _rain(months).groupBy("station_id", "year", "month").agg(
        F.bit_or(day_bits).alias("days"), F.max(F.array_max(F.filter("daily", _is_usable))).alias("highest"))
    yearly = monthly.groupBy("station_id", "year").agg(F.sum(F.bit_count("days")).alias("days"), (F.max("highest") / 10).alias("highest"))
    fitted = yearly.where(F.col("days") >= min_days).groupBy("station_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"), F.max("highest").alias("highest_mm"), F.min("highest").alias("lowest_mm"),
        F.avg("highest").alias("mean"), (F.stddev_samp("highest") * math.sqrt(6) / math.pi).alias("scale"))
    fitted = fitted.where((F.col("n_years") >= min_years) & (F.col("lowest_mm") < F.col("highest_mm")))
    levels = [(F.col("mean") - F.col("scale") * (EULER + math.log(-math.log(1 - 1 / t)))).alias(f"level_{t}_mm") for t in periods]
    return fitted.select("station_id", "n_years", "highest_mm", *levels)


def gamma_tails(shape: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The standard gamma distribution below and above each positive ``x``; the smaller of the two keeps its full precision."""
    front = np.exp(shape * np.log(x) - x - np.array([math.lgamma(a) for a in shape]))
    left = x < shape + 1
    lower, upper = np.zeros(len(x)), np.zeros(len(x))
    # Below the mean a power series, above it a continued fraction converges fast.
    a, at = shape[left], x[left]
    term = total = 1 / a
    while np.any(term > total * 1e-17):
        a = a + 1
        term = term * at / a
        total = total + term
    lower[left] = front[left] * total
    a, at = shape[~left], x[~left]
    b = at + 1 - a
    c, d = np.full(len(b), 1e300), 1 / b
    fraction, change, k = d, np.full(len(b), 2.0), 0
    while np.any(np.abs(change - 1) > 1e-15):
        k += 1
        factor, b = k * (a - k), b + 2
        d, c = 1 / (factor * d + b), b + factor / c
        change = c * d
        fraction = fraction * change
    upper[~left] = front[~left] * fraction
    return np.where(left, lower, 1 - upper), np.where(left, 1 - lower, upper)


def standard_quantile(zeros: np.ndarray, shape: np.ndarray, scale: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The standard normal quantile of each sum ``x``, of which a share is zero and the others follow a gamma distribution."""
    below, above = np.zeros(len(x)), np.ones(len(x))
    rain = x > 0
    below[rain], above[rain] = gamma_tails(shape[rain], x[rain] / scale[rain])
    below, above = zeros + (1 - zeros) * below, (1 - zeros) * above
    quantile, least = NormalDist().inv_cdf, 5e-324
    return np.array([quantile(max(p, least)) if p < 0.5 else -quantile(max(q, least)) if q < 0.5 else 0.0 for p, q in zip(below, above)])


@F.pandas_udf(DoubleType())
def _quantile(zeros: pd.Series, shape: pd.Series, scale: pd.Series, x: pd.Series) -> pd.Series:
    found = pd.Series(np.nan, x.index)  # not a number here becomes null in Spark
    known = shape.notna()
    found[known] = standard_quantile(*(s[known].to_numpy(float) for s in (zeros, shape, scale, x)))
    return found


def three_month_sums(months: DataFrame, min_days: int = 20) -> DataFrame:
    """``station_id, year, month, precip_3m_mm``: rainfall of each month and the two before it, where all three are known.

    A month's total is the mean of its usable days times its length. Copies of a
    row count once, unequal rows of one month are pooled.
    """
    usable = F.filter("daily", _is_usable)
    pooled = _rain(months).distinct().groupBy("station_id", "year", "month").agg(
        F.sum(F.greatest(F.size(usable), F.lit(0))).alias("days"), F.sum(F.aggregate(usable, F.lit(0.0), lambda a, b: a + b)).alias("total"))
    length = F.day(F.last_day(F.make_date("year", "month", F.lit(1))))
    totals = pooled.where(F.col("days") >= min_days).select(
        "station_id", "year", "month", (F.col("total") / F.col("days") / 10 * length).alias("mm"))
    recent = Window.partitionBy("station_id").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-2, 0)
    return totals.withColumn("n", F.count("mm").over(recent)).withColumn("precip_3m_mm", F.sum("mm").over(recent)) \
        .where("n = 3").select("station_id", "year", "month", "precip_3m_mm")


def drought_index(months: DataFrame, min_sums: int = 10) -> DataFrame:
    """``station_id, year, month, precip_3m_mm, spi``: three months' rainfall, and its place in the station's record.

    ``spi`` is negative where it was drier than usual. It is null where the
    station has fewer than ``min_sums`` sums above zero for that calendar month,
    or only equal ones.
    """
    sums = three_month_sums(months)
    rain = F.when(F.col("precip_3m_mm") > 0, F.col("precip_3m_mm"))
    spread = F.log(F.avg(rain)) - F.avg(F.log(rain))
    # Equal sums may differ in their last digits.
    varied = (F.count(rain) >= min_sums) & (F.max(rain) - F.min(rain) > 1e-9 * F.max(rain))
    record = sums.groupBy("station_id", "month").agg(
        (1 - F.count(rain) / F.count(F.lit(1))).alias("zeros"), F.avg(rain).alias("mean"),
        F.when(varied, (1 + F.sqrt(1 + 4 * spread / 3)) / (4 * spread)).alias("shape"))
    return sums.join(record, ["station_id", "month"]).select(
        "station_id", "year", "month", "precip_3m_mm", _quantile("zeros", "shape", F.col("mean") / F.col("shape"), "precip_3m_mm").alias("spi"))


def run_rainfall_return_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rainfall that the network stations must expect once in 10, 50 and 100 years."""
    return return_levels(read_table(spark, tables_dir, "network_months"))


def run_drought_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month drought index of every month of the network stations."""
    return drought_index(read_table(spark, tables_dir, "network_months"))


# DuckDB statement for the return levels.
RETURN_LEVELS_SQL = """
WITH days AS (SELECT station_id, year, month, unnest(range(1, 32)) AS day, unnest(daily) AS value FROM network_months WHERE element = 'PRCP'),
years AS (SELECT station_id, year, max(value) / 10 AS highest FROM days WHERE value IS NOT NULL AND value <> -9999
          GROUP BY ALL HAVING count(DISTINCT (month, day)) >= 300),
fit AS (SELECT station_id, count(*)::INT AS n_years, max(highest) AS highest_mm, stddev_samp(highest) * sqrt(6) / pi() AS b,
               avg(highest) - 0.5772156649 * b AS u
        FROM years GROUP BY station_id HAVING count(*) >= 10 AND min(highest) < max(highest))
SELECT station_id, n_years, highest_mm, u - b * ln(-ln(1 - 1 / 10)) AS level_10_mm, u - b * ln(-ln(1 - 1 / 50)) AS level_50_mm,
       u - b * ln(-ln(1 - 1 / 100)) AS level_100_mm
FROM fit"""
# The rainfall sums that the drought index rates.
THREE_MONTH_SUMS_SQL = """
WITH days AS (SELECT station_id, year, month, unnest(daily) AS value FROM (SELECT DISTINCT * FROM network_months WHERE element = 'PRCP')),
totals AS (SELECT station_id, year, month, year * 12 + month AS at, avg(value) / 10 * day(last_day(make_date(year, month, 1))) AS mm
           FROM days WHERE value IS NOT NULL AND value <> -9999 GROUP BY station_id, year, month HAVING count(*) >= 20)
SELECT a.station_id, a.year, a.month, a.mm + b.mm + c.mm AS precip_3m_mm
FROM totals a JOIN totals b ON a.station_id = b.station_id AND b.at = a.at - 1 JOIN totals c ON a.station_id = c.station_id AND c.at = a.at - 2"""
