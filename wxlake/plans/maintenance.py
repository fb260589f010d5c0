"""Upkeep of stored observations: repair a country's raw table, take over an older lake, pack small files.

* ``reconcile_table``: find rows that a table holds more or less often than the
  lake, and put the table right.
* ``migrate_lake``: move a lake with the earlier folder and column names into
  the present layout, year by year.
* ``compact_lake``: rewrite partitions of many small files into few large ones.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.functions.columns import country_code
from wxlake.schemas import LEGACY_NAMES, OBSERVATION_FIELDS, OBSERVATION_SCHEMA
from wxlake.sinks.versions import LOAD_KEY, new_folder, replace_table, switch_partition
from wxlake.sinks.writers import write_lake_year
from wxlake.sources.lake import LAKE_SCHEMA, read_if_written, scan_lake
from wxlake.sources.observations import with_clean_names
from wxlake.workspace import shared_root

#: Bytes of a data file at which a further one is worth having.
FILE_BYTES = 64 << 20


class NotReconciled(RuntimeError):
    """The table still differs after its repair."""


def copy_differences(lake_rows: DataFrame, table_rows: DataFrame) -> DataFrame:
    """Distinct observations that two sets of rows hold in different numbers, with ``lake_copies`` and ``table_copies``.

    All eight columns are compared exactly, nulls as equal. Rows are counted
    where they are read, so a row with very many copies is one row in the shuffle.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = lake_rows.select(*OBSERVATION_FIELDS, one.alias("in_lake"), none.alias("in_table")).unionByName(
        table_rows.select(*OBSERVATION_FIELDS, none.alias("in_lake"), one.alias("in_table")))
    return both.groupBy(*OBSERVATION_FIELDS).agg(
        F.sum("in_lake").alias("lake_copies"), F.sum("in_table").alias("table_copies")).where("lake_copies != table_copies")


def reconcile_table(spark: SparkSession, lake_rows: DataFrame, table: str, report: str) -> DataFrame:
    """Make ``table`` hold each row exactly as often as ``lake_rows``; return what differed before.

    The differences are stored at ``report`` first, so they outlast the repair.
    The table is switched to its repaired rows in one step, and is left alone
    when nothing differs. Raises if a second comparison finds anything, and for
    a table that tells loads apart: there, repeating a load repairs it.
    """
    if LOAD_KEY in spark.table(table).columns:
        raise ValueError(f"{table} keeps each load's rows apart; repeat the load instead")
    copy_differences(lake_rows, spark.table(table)).write.parquet(report)
    found = spark.read.parquet(report)
    if not found.isEmpty():
        replace_table(spark, lake_rows.select(*OBSERVATION_FIELDS), table)
        if not copy_differences(lake_rows, spark.table(table)).isEmpty():
            raise NotReconciled(f"{table} still differs from the lake")
    return found


def read_old_year(spark: SparkSession, old_lake: str, year: int) -> DataFrame:
    """One year of a lake in the earlier layout, ``{year}/countryCode=XX/``, under the present column names."""
    old_name = {new: old for old, new in reversed(LEGACY_NAMES.items())}
    schema = T.StructType([T.StructField(old_name[f.name], f.dataType, True) for f in OBSERVATION_SCHEMA])
    return with_clean_names(spark.read.schema(schema).parquet(f"{old_lake.rstrip('/')}/{int(year)}")).select(*OBSERVATION_FIELDS)


class RowsMissing(RuntimeError):
    """A migrated year holds another number of rows than the old one."""


def migrate_lake(spark: SparkSession, old_lake: str, lake: str, years: Iterable[int], progress: str) -> DataFrame:
    """Move the years of an old lake into the present layout, and return the lake as read back.

    Each year is written as a whole and recorded at ``progress`` once its rows
    are counted in both lakes. A rerun skips recorded years and writes others
    anew, so it may stop anywhere. The old lake is only read. The country of a
    row follows from its station id, not from the old folder's name.
    """
    done = read_if_written(spark, progress, "file_year int, n_rows long")
    finished = {r.file_year for r in done.collect()} if done is not None else set()
    for year in sorted({int(y) for y in years} - finished):
        old = read_old_year(spark, old_lake, year)
        write_lake_year(old.withColumn("country_code", country_code("station_id")), lake, year)
        before, after = old.count(), scan_lake(spark, lake, years=[year]).count()
        if before != after:
            raise RowsMissing(f"year {year}: {before} rows in the old lake, {after} in the new one")
        spark.createDataFrame([(year, after)], "file_year int, n_rows long").write.mode("append").parquet(progress)
    return scan_lake(spark, lake)


def create_lake_table(spark: SparkSession, table: str, lake: str) -> DataFrame:
    """A catalog table over the lake's folders, through which it can be appended to and compacted."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LAKE_SCHEMA)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (file_year, country_code) LOCATION '{lake}'")
    spark.sql(f"MSCK REPAIR TABLE {table}")
    return spark.table(table)


def lake_files(rows: DataFrame) -> DataFrame:
    """Rows, files and bytes of each partition of a lake."""
    files = rows.groupBy("file_year", "country_code", F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("_metadata.file_size").alias("bytes"))
    return files.groupBy("file_year", "country_code").agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.min("file").alias("a_file"))


def compact_lake(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite the partitions of a lake table that have more files than their size calls for.

    A partition may keep one file and one more for every ``file_bytes``; one
    within that is left untouched, so a second run rewrites nothing. All others
    are written in one job, and then switched to their new files one by one: a
    stop at any moment loses and doubles no row. Nothing may be appended to
    the table meanwhile. Old files stay for readers that still use them.

    Returns for each partition ``n_rows, files_before, files_after, bytes_after``.
    """
    key = ["file_year", "country_code"]
    shared_root(spark)
    before = lake_files(spark.table(table)).checkpoint()
    crowded = before.where(F.col("files") > 1 + F.floor(F.col("bytes") / file_bytes))
    if not crowded.isEmpty():
        folder = new_folder(spark, table)
        # Files twice as large as needed: packed rows may take less room than before.
        parts = crowded.select(F.col("file_year").alias("year"), F.col("country_code").alias("country"),
                               (1 + F.floor(F.col("bytes") / (2 * file_bytes))).alias("parts"))
        rows = spark.table(table).withColumn("place", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
        chosen = rows.join(F.broadcast(parts), (F.col("file_year") == F.col("year")) & F.col("country_code").eqNullSafe(F.col("country")))
        chosen.withColumn("part", F.pmod("place", "parts")).repartition(*key, "part").sortWithinPartitions(*key, "station_id", "date_str") \
            .select(*LAKE_SCHEMA.names).write.partitionBy(*key).parquet(folder)
        written = spark.read.schema(LAKE_SCHEMA).parquet(folder)
        for row in lake_files(written).select(*key, "a_file").toLocalIterator():
            home = urlsplit(row.a_file.rpartition("/")[0])
            path = unquote(home.path) if home.scheme == "file" else f"{home.scheme}://{home.netloc}{unquote(home.path)}"
            switch_partition(spark, table, {k: row[k] for k in key}, path)
    after = lake_files(spark.table(table)).select(*[F.col(k).alias(f"{k}_now") for k in key], "n_rows", F.col("files").alias("files_after"),
                                                  F.col("bytes").alias("bytes_after"))
    same = (F.col("file_year") == F.col("file_year_now")) & F.col("country_code").eqNullSafe(F.col("country_code_now"))
    return before.select(*key, F.col("files").alias("files_before")).join(after, same).select(
        *key, "n_rows", "files_before", "files_after", "bytes_after")
