"""Copies and versions of observation rows.

Both operators are aggregations with a map-side partial step: a group of
copies or versions, however large, is reduced inside each task before the
shuffle, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.schemas import READING_FIELDS

VERSION_KEY = ["station_id", "date_str", "element"]


def count_copies(df: DataFrame, columns: list[str] | None = None, name: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal to nulls) with the number of its copies."""
    columns = columns or df.columns
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def _asc_nulls_first(c: str) -> F.Column:
    return F.struct(F.col(c).isNotNull().alias("set"), F.col(c).alias("v"))


def version_rank() -> F.Column:
    """Sort key whose minimum is the preferred version of an observation.

    Latest ``published_at`` first; then value descending with nulls last;
    then ``m_flag``, ``q_flag``, ``s_flag``, ``obs_time`` ascending with nulls
    first; then ``file_year`` descending.
    """
    return F.struct(
        (-F.unix_micros("published_at")).alias("p"),
        F.col("value").isNull().alias("vnull"),
        (-F.col("value")).alias("v"),
        _asc_nulls_first("m_flag").alias("m"),
        _asc_nulls_first("q_flag").alias("q"),
        _asc_nulls_first("s_flag").alias("s"),
        _asc_nulls_first("obs_time").alias("t"),
        (-F.col("file_year")).alias("fy"),
    )


def latest_versions(readings: DataFrame, with_count: bool = True) -> DataFrame:
    """The preferred version of every (station_id, date_str, element) key.

    Keys with a null part are left out. ``versions`` counts the input rows
    of the key, copies included.
    """
    payload = [c for c in READING_FIELDS if c not in VERSION_KEY]
    ranked = readings.where(
        F.col("station_id").isNotNull() & F.col("date_str").isNotNull() & F.col("element").isNotNull()
    )
    aggs = [F.min(F.struct(version_rank().alias("k"), *[F.col(c) for c in payload])).alias("best")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    out = ranked.groupBy(*VERSION_KEY).agg(*aggs)
    cols = [F.col(c) for c in VERSION_KEY] + [F.col("best").getField(c).alias(c) for c in payload]
    if with_count:
        cols.append(F.col("versions"))
    return out.select(*cols).select(*READING_FIELDS, *(["versions"] if with_count else []))
