"""Row numbers under one total order, without a task that holds or sorts the whole table.

Rows are dealt out by ranges of their order and sorted within each range. The
sorted rows are stored, each with its range and its place there; a range's rows
then start where the counts of the ranges before it end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits that `monotonically_increasing_id` keeps for the place within a partition.
PLACE_BITS = 33


def store_in_order(rows: DataFrame, order: list[Column], path: str, place: str = "place") -> DataFrame:
    """Write ``rows`` to ``path`` in ``order``, with a growing number ``place`` that has gaps between ranges.

    A long run of equal rows is split between ranges like any other.
    """
    marked = rows.withColumn(place, F.monotonically_increasing_id())
    ranged = marked.repartitionByRange(*order, F.col(place)).sortWithinPartitions(*order)
    ranged.withColumn(place, F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def range_starts(stored: DataFrame, place: str = "place") -> DataFrame:
    """For each range of rows stored by `store_in_order` its number, its rows, and how many rows come before it."""
    counts = stored.groupBy(F.shiftright(place, PLACE_BITS).alias("range")).agg(F.count(F.lit(1)).alias("n_rows"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.coalesce(F.sum("n_rows").over(before), F.lit(0)))


def with_row_numbers(stored: DataFrame, starts: DataFrame, name: str = "row_no", place: str = "place") -> DataFrame:
    """Replace ``place`` by the row's number from 1 without gaps."""
    within = F.col(place) - F.shiftleft(F.col("range"), PLACE_BITS)
    starts = starts.select("range", "before")
    return stored.withColumn("range", F.shiftright(place, PLACE_BITS)).join(starts, "range") \
        .withColumn(name, F.col("before") + within + 1).drop("range", "before", place)
