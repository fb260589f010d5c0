"""All observations in one total order, numbered and cut into pages that never change between runs."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.operators.numbering import PLACE_BITS, range_starts, store_in_order, with_row_numbers
from wxlake.plans.reports import PREVIEW_ORDER
from wxlake.schemas import OBSERVATION_FIELDS, READING_FIELDS
from wxlake.sources.lake import read_table
from wxlake.workspace import new_workspace

PAGE_ROWS = 100


class Pages:
    """Readings stored in order at ``path``, from which all pages or a single one can be read."""

    def __init__(self, spark: SparkSession, path: str, page_rows: int = PAGE_ROWS):
        self.stored = spark.read.parquet(path)
        self.page_rows = page_rows
        # A row for each range, as many as there were tasks: small however long the table is.
        self.starts = range_starts(self.stored).checkpoint()

    @classmethod
    def store(cls, readings: DataFrame, path: str, page_rows: int = PAGE_ROWS) -> Pages:
        """Sort readings by all their columns, nulls first, into a new folder."""
        store_in_order(readings.select(*READING_FIELDS), [F.asc_nulls_first(c) for c in PREVIEW_ORDER], path)
        return cls(readings.sparkSession, path, page_rows)

    def _numbered(self, rows: DataFrame) -> DataFrame:
        page = F.floor((F.col("row_no") - 1) / self.page_rows) + 1
        return with_row_numbers(rows, F.broadcast(self.starts)).select(
            page.alias("page"), "row_no", *OBSERVATION_FIELDS, "file_year", "published_at")

    def all(self) -> DataFrame:
        """Every row with its ``page`` and ``row_no``, both from 1."""
        return self._numbered(self.stored)

    def page(self, number: int) -> DataFrame:
        """The rows of one page; none where the table has no such page.

        The page's places in its ranges are known beforehand, so the scan skips
        all row groups but those that hold them.
        """
        first, last = (number - 1) * self.page_rows, number * self.page_rows
        held = self.starts.where((F.col("before") < last) & (F.col("before") + F.col("n_rows") > first)).collect()
        parts = [F.col("place").between((r.range << PLACE_BITS) + max(0, first - r.before),
                                        (r.range << PLACE_BITS) + min(r.n_rows, last - r.before) - 1) for r in held]
        return self._numbered(self.stored.where(reduce(or_, parts, F.lit(False))))


def run_numbered_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings, numbered and in pages of 100 rows."""
    ws = new_workspace(spark)
    return Pages.store(read_table(spark, tables_dir, "readings"), ws.path("pages")).all()


# DuckDB statement for the numbered readings; text is compared by its bytes.
NUMBERED_PAGES_SQL = """
SELECT CAST((row_no - 1) // 100 + 1 AS BIGINT) AS page, * FROM (
    SELECT row_number() OVER (ORDER BY station_id NULLS FIRST, date_str NULLS FIRST, element NULLS FIRST, published_at NULLS FIRST,
                                       value NULLS FIRST, m_flag NULLS FIRST, q_flag NULLS FIRST, s_flag NULLS FIRST,
                                       obs_time NULLS FIRST, file_year NULLS FIRST) AS row_no,
           station_id, date_str, element, value, m_flag, q_flag, s_flag, obs_time, file_year, published_at
    FROM readings)"""
