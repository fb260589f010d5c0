"""Fixed-width station catalog files (85-character lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions.columns import strip_whitespace
from wxlake.schemas import STATION_LAYOUT


def parse_station_lines(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Cut station lines into the ten text fields of ``STATION_LAYOUT``.

    Blank lines (empty or white space only) are dropped. Each field is the
    characters at its positions with surrounding white space removed; a
    position past the end of a short line is empty, so fields are ``''`` and
    never null. Characters after position 85 are ignored. Runs as a projection
    on the executors, so the file never passes through one machine.
    """
    keep = keep or []
    text = F.col(line)
    staged = lines.select(*keep, text.alias("_line")).where(strip_whitespace(F.col("_line")) != "")
    fields = [
        F.coalesce(strip_whitespace(F.substring(F.col("_line"), pos, length)), F.lit("")).alias(name)
        for name, pos, length in STATION_LAYOUT
    ]
    return staged.select(*keep, *fields)


def read_station_file(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read and parse one or more fixed-width station files."""
    return parse_station_lines(spark.read.text(paths), line="value")
