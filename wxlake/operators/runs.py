"""Runs of consecutive days and gaps between reported days (gaps and islands).

Inputs are per-station day series that have already been reduced to one row
per station and day, so each window partition holds at most one row per
calendar day of the record, however many raw rows a station had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.functions.columns import day_index


def consecutive_runs(days: DataFrame, key: str, date: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Maximal runs of consecutive calendar days per ``key``.

    ``days`` holds one row per key and date. A run's dates differ from their
    row number by a constant, which labels the run. Returns ``key,
    start_date, end_date, n_days`` plus the aggregates in ``extra``.
    """
    extra = extra or {}
    w = Window.partitionBy(key).orderBy(date)
    labelled = days.withColumn("_run", day_index(date) - F.row_number().over(w))
    return labelled.groupBy(key, "_run").agg(
        F.min(date).alias("start_date"),
        F.max(date).alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        *[agg.alias(name) for name, agg in extra.items()],
    ).drop("_run")


def with_previous_day(days: DataFrame, key: str, date: str) -> DataFrame:
    """Add ``prev_date``: the key's previous reported date (null for the first)."""
    w = Window.partitionBy(key).orderBy(date)
    return days.withColumn("prev_date", F.lag(date).over(w))


def longest_gaps(days: DataFrame, key: str, date: str) -> DataFrame:
    """Longest run of unreported days strictly between reported days, per key.

    Columns ``key, first_date, last_date, gap_days`` (0 when there is no gap)
    and ``gap_start`` (first missing day of the longest gap, the earliest on
    ties; null when there is no gap).
    """
    g = with_previous_day(days, key, date).withColumn(
        "gap", (F.datediff(F.col(date), F.col("prev_date")) - 1).cast("int")
    )
    best = F.min(
        F.when(F.col("gap") > 0, F.struct((-F.col("gap")).alias("neg"), F.date_add("prev_date", 1).alias("start")))
    )
    out = g.groupBy(key).agg(
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        best.alias("best"),
    )
    return out.select(
        key, "first_date", "last_date",
        F.coalesce(-F.col("best.neg"), F.lit(0)).cast("int").alias("gap_days"),
        F.col("best.start").alias("gap_start"),
    )
