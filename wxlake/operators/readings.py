"""Operators on observation rows: dates, usable rows and latest daily values.

Daily values collapse every (station, date, element) to one number with a
hash-partitioned aggregation that combines rows map-side first, so a station
holding a large share of the rows is reduced to at most one row per day and
element before anything is shuffled. Later per-station windows therefore see
a series bounded by the number of days in the record, not by raw row counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.functions.columns import country_code, is_usable, obs_date


def with_obs_date(readings: DataFrame) -> DataFrame:
    """Add ``obs_date``: the ``yyyyMMdd`` date, null when null or invalid."""
    return readings.withColumn("obs_date", obs_date("date_str"))


def with_country(readings: DataFrame) -> DataFrame:
    """Add ``country_code``: first two characters of the station id as stored."""
    return readings.withColumn("country_code", country_code("station_id"))


def usable_readings(readings: DataFrame, elements: Sequence[str] | None = None) -> DataFrame:
    """Rows with a station id, a valid date and a real value (not null, not -9999).

    ``elements`` keeps only rows whose element equals one of them exactly.
    Adds ``obs_date``.
    """
    df = with_obs_date(readings)
    cond = is_usable()
    if elements is not None:
        cond = cond & F.col("element").isin(list(elements))
    return df.where(cond)


def _latest(element: str | None = None) -> F.Column:
    """Value of the row with the greatest ``published_at``, ties to the greater value."""
    pair = F.struct(F.col("published_at").alias("p"), F.col("value").alias("v"))
    if element is not None:
        pair = F.when(F.col("element") == element, pair)
    return F.max(pair).getField("v")


def daily_values(readings: DataFrame, elements: Sequence[str]) -> DataFrame:
    """One row per station, date and element: the latest usable value.

    Columns ``station_id, obs_date, element, value``; elements compare exactly.
    """
    return (
        usable_readings(readings, elements)
        .groupBy("station_id", "obs_date", "element")
        .agg(_latest().alias("value"))
    )


def daily_wide(readings: DataFrame, elements: Sequence[str]) -> DataFrame:
    """One row per station and date with a latest usable value per element.

    Columns ``station_id, obs_date`` and one column per element, named in
    lower case, null when that element has no usable row that day. Built in
    a single aggregation, so several elements cost one shuffle.
    """
    return (
        usable_readings(readings, elements)
        .groupBy("station_id", "obs_date")
        .agg(*[_latest(e).alias(e.lower()) for e in elements])
    )
