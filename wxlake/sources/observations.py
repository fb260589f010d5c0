"""Yearly observation files: ``ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME``.

The files are plain or gzip CSV. Rather than trusting a CSV parser's
leniency (which turns ``NaN`` into a number and trims or keeps quotes in
ways that vary by option), lines are read with ``spark.read.text`` and split
with built-in string expressions, so the same rules apply to files on storage
and to line tables already loaded. Every step is a per-row projection that
Spark runs on the executors; one gzip file is one task, so pass several
files per year to read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions.columns import strip_quotes
from wxlake.schemas import HEADER_LINE, LEGACY_NAMES, OBSERVATION_FIELDS, OBSERVATION_SCHEMA

# A number as written in the files: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def clean_line(line: str | Column = "line", drop_bom: bool = True) -> Column:
    """Remove one leading byte-order mark (optional) and one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    if drop_bom:
        c = F.regexp_replace(c, "^\ufeff", "")
    return F.regexp_replace(c, r"\r\z", "")


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _field(parts: Column, i: int) -> Column:
    """Field ``i`` (from 1) without surrounding quotes; empty or missing is null."""
    value = strip_quotes(F.get(parts, i - 1))
    return F.when(value != "", value)


def parse_number(text: Column) -> Column:
    """The number written in ``text``, or null when it is not a plain decimal."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_observation_lines(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parse observation lines into the eight typed observation columns.

    Drops empty lines and header lines; every other line, junk included, gives
    one row. Fields are split on commas, quotes around a whole field are
    removed, nothing is trimmed, missing and empty fields are null and a value
    that is not a plain number is null. Columns named in ``keep`` are carried
    along unchanged.
    """
    keep = keep or []
    text = clean_line(line)
    staged = lines.select(*keep, text.alias("_line")).where(
        (F.col("_line") != "") & (F.col("_line") != HEADER_LINE)
    )
    parts = _fields(F.col("_line"))
    cols = []
    for i, field in enumerate(OBSERVATION_SCHEMA.fields, start=1):
        raw = _field(parts, i)
        if field.name == "value":
            raw = parse_number(raw)
        cols.append(raw.alias(field.name))
    return staged.select(*keep, *cols)


def raw_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Schemaless view of observation lines: fields 1 to 8 as text ``_c0``..``_c7``.

    No line is a header, so header lines become rows and a leading byte-order
    mark stays in the first field. Empty lines are dropped.
    """
    text = clean_line(line, drop_bom=False)
    staged = lines.select(text.alias("_line")).where(F.col("_line") != "")
    parts = _fields(F.col("_line"))
    return staged.select(*[_field(parts, i + 1).alias(f"_c{i}") for i in range(8)])


def read_observation_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read plain or gzip observation files and parse them (see ``parse_observation_lines``)."""
    return parse_observation_lines(spark.read.text(paths), line="value")


def read_raw_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read observation files without schema or header, every field as text."""
    return raw_fields(spark.read.text(paths), line="value")


def read_observation_csv(spark: SparkSession, paths: str | list[str], *, header: bool) -> DataFrame:
    """Read observation files with Spark's CSV reader and the declared schema.

    ``header=True`` skips the first line of every file. The reader is
    permissive: bad numbers become null, short rows are padded and long rows
    cut. ``parse_observation_lines`` applies stricter, option-independent rules.
    """
    return (
        spark.read.schema(OBSERVATION_SCHEMA)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .csv(paths)
        .select(*OBSERVATION_FIELDS)
    )


def with_clean_names(df: DataFrame) -> DataFrame:
    """Rename columns written under earlier names (``StationId``, ``M-Flag``, ...) to snake_case."""
    return df.withColumnsRenamed({old: new for old, new in LEGACY_NAMES.items() if old in df.columns})
