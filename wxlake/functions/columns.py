"""Scalar column expressions shared by every job.

All helpers return built-in Spark ``Column`` expressions, so they run on the
executors inside generated code and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxlake.schemas import EARTH_RADIUS_KM, MISSING_VALUE

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def country_code(station_id: str | Column = "station_id") -> Column:
    """First two characters of a station id as stored (null for a null id)."""
    return F.substring(_col(station_id), 1, 2)


def obs_date(date_str: str | Column = "date_str") -> Column:
    """Lenient ``yyyyMMdd`` parse: exactly eight digits forming a real date, else null."""
    c = _col(date_str)
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def strict_date(date_str: str | Column = "date_str") -> Column:
    """Strict ``yyyyMMdd`` parse: null for null, and any other text that is no date fails the query.

    The check does not depend on the session's ANSI setting.
    """
    c = _col(date_str)
    parsed = obs_date(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("invalid yyyyMMdd date: "), c)),
    ).otherwise(parsed)


def strict_decimal(text: str | Column, precision: int = 38, scale: int = 9) -> Column:
    """Exact decimal from text, failing the query when the text is not a number."""
    c = _col(text)
    parsed = c.try_cast(f"decimal({precision},{scale})")
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("not a decimal number: "), F.coalesce(c, F.lit("NULL")))),
    ).otherwise(parsed)


def is_usable(
    value: str | Column = "value",
    date: str | Column = "obs_date",
    station_id: str | Column = "station_id",
) -> Column:
    """A reading that can enter a statistic: known station, valid date, real value."""
    v = _col(value)
    return (
        _col(station_id).isNotNull()
        & _col(date).isNotNull()
        & v.isNotNull()
        & (v != F.lit(MISSING_VALUE))
    )


def tenths(c: str | Column) -> Column:
    """Convert a value stored in tenths (of a degree or millimetre) to units."""
    return _col(c) / F.lit(10.0)


def day_index(date: str | Column) -> Column:
    """Days since 1970-01-01, for arithmetic on consecutive calendar days."""
    return F.unix_date(_col(date))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def hours_since_midnight(ts: str | Column, date: str | Column) -> Column:
    """Hours, as a fraction, from 00:00 UTC of ``date`` to the instant ``ts``."""
    midnight_micros = F.unix_date(_col(date)).cast("long") * F.lit(MICROS_PER_DAY)
    return (F.unix_micros(_col(ts)) - midnight_micros) / F.lit(float(MICROS_PER_HOUR))


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")


def strip_quotes(c: str | Column) -> Column:
    """Drop the double quotes around a field that is wholly quoted."""
    return F.regexp_replace(_col(c), r'(?s)^"(.*)"\z', "$1")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
