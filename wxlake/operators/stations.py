"""Station catalog operators: unique stations and the observation-station join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.schemas import STATION_FIELDS

# A station catalog is broadcast to the join only when it has at most this
# many rows (the full worldwide catalog is about 130,000 stations).
MAX_BROADCAST_STATIONS = 2_000_000


def unique_stations(stations: DataFrame) -> DataFrame:
    """Stations with exact copies counted once."""
    return stations.select(*STATION_FIELDS).distinct()


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_STATIONS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is under the bound.

    Above the bound the DataFrame is returned unchanged and the optimizer
    falls back to a shuffle join.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def join_stations(observations: DataFrame, stations: DataFrame, columns: list[str]) -> DataFrame:
    """Inner join of observations with chosen station columns on identical ``station_id``.

    Unknown and null ids drop; a station listed twice yields two rows. The
    catalog side is broadcast after a size check, so the large observation
    side is never shuffled for the join.
    """
    side = stations.select("station_id", *[c for c in columns if c != "station_id"])
    return observations.join(small_side(side), "station_id", "inner")
