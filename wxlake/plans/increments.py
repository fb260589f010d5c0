"""Incremental loads into the lake: exactly-once appends and keyed upserts.

* ``load_increment``: append the rows published in a time window to the
  lake. Each increment writes its own ``load_id`` partitions with dynamic
  overwrite, and the high-water mark is stored only after the write commits,
  so a restarted increment replaces whatever it half-wrote instead of adding
  to it, and never skips rows.
* ``upsert_batches``: merge publication batches into a table keyed by
  (station_id, date_str, element) that keeps the latest version of every
  key. A batch is stored as a run of its own, every eighth one together with
  the runs before it, and a record written last puts a run in place, so a stop
  at any moment loses nothing. Merging a batch again changes nothing.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.functions.columns import utc_date
from wxlake.operators.versions import VERSION_KEY, latest_versions
from wxlake.plans.pipelines import Interrupted
from wxlake.schemas import READING_FIELDS
from wxlake.sources.lake import read_if_written, read_table
from wxlake.workspace import new_workspace

Fault = Callable[[int | None], None]


def _no_fault(year: int | None) -> None:
    return None


def reading_schema(extra: list[T.StructField] | None = None) -> T.StructType:
    fields = [
        T.StructField(n, T.DoubleType() if n == "value" else T.IntegerType() if n == "file_year"
                      else T.TimestampType() if n == "published_at" else T.StringType(), True)
        for n in READING_FIELDS
    ]
    return T.StructType(fields + (extra or []))


def _marks(spark: SparkSession, state: str) -> list[tuple[int, datetime.datetime]]:
    rows = read_if_written(spark, state, "load_id long, upto timestamp")
    return sorted((int(r.load_id), r.upto) for r in rows.collect()) if rows else []


def load_increment(spark: SparkSession, source: DataFrame, lake: str, state: str,
                   upto: datetime.datetime, fault: Fault = _no_fault) -> int:
    """Append rows with ``published_at`` from the stored mark up to before ``upto``.

    Returns the increment's load id. The lake is partitioned by ``file_year``
    and ``load_id``. File years are written one after the other, and the mark
    is appended to ``state`` only after the last one; a load stopped between
    them starts again and replaces what it had written. ``fault`` is called
    after each file year, for monitoring.
    """
    marks = _marks(spark, state)
    last_id, low = (marks[-1] if marks else (0, None))
    load_id = last_id + 1
    rows = source.where(F.col("published_at") < F.lit(upto))
    if low is not None:
        rows = rows.where(F.col("published_at") >= F.lit(low))
    for year in [r.file_year for r in rows.select("file_year").distinct().orderBy("file_year").collect()]:
        (
            rows.where(F.col("file_year").eqNullSafe(F.lit(year).cast("int"))).select(*READING_FIELDS)
            .withColumn("load_id", F.lit(load_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_year", "load_id")
            .parquet(lake)
        )
        fault(year)
    spark.createDataFrame([(load_id, upto)], "load_id long, upto timestamp").write.mode("append").parquet(state)
    return load_id


def read_increments(spark: SparkSession, lake: str) -> DataFrame:
    """The lake written by ``load_increment``, with the ten reading columns."""
    schema = reading_schema([T.StructField("load_id", T.LongType(), True)])
    return spark.read.schema(schema).parquet(lake).select(*READING_FIELDS)


RUNS = "first long, step long, label string, folder string"
#: Runs of about one size that are merged into one.
FAN_IN = 8


def _runs(spark: SparkSession, table_path: str) -> list[Row]:
    """All runs ever written, one for each merge: ``folder`` has what the merges ``first`` to ``step`` brought."""
    log = read_if_written(spark, f"{table_path}/runs", RUNS)
    return sorted(log.collect(), key=lambda r: r.step) if log else []


def _current(runs: list[Row]) -> list[Row]:
    """The runs that no later one has taken in."""
    kept: list[Row] = []
    for run in runs:
        kept = [r for r in kept if r.first < run.first] + [run]
    return kept


def merge_batch(spark: SparkSession, table_path: str, batch: DataFrame, label: str = "") -> None:
    """Merge one batch into the keyed table, keeping the preferred version of each key.

    The batch becomes a run. Every eighth merge takes in the seven runs before
    it, every 64th the larger runs that came of these, and so on. So a row is
    written anew once for every eightfold growth in merges, however many old
    observations each batch corrects, and few runs are left for readers to merge.

    A run is recorded in a single file once it is written. That file is the
    switch: a merge stopped before it has changed nothing, and no stored file is
    ever overwritten. One merge runs at a time. Rows without a whole key are left out.
    """
    runs = _runs(spark, table_path)
    step = runs[-1].step + 1 if runs else 1
    span = 1
    while step % (span * FAN_IN) == 0:
        span *= FAN_IN
    first = step - span + 1
    rows = batch.select(*READING_FIELDS)
    taken = [r.folder for r in _current(runs) if r.first >= first]
    if taken:
        rows = rows.unionByName(spark.read.schema(reading_schema()).parquet(*taken))
    folder = f"{table_path}/rows/{uuid.uuid4().hex}"
    latest_versions(rows, with_count=False).write.parquet(folder)
    record = pa.table({"first": [first], "step": [step], "label": [label], "folder": [folder]})
    spark.createDataFrame(record).coalesce(1).write.mode("append").parquet(f"{table_path}/runs")


def read_keyed(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed table as the last complete merge left it, with the ten reading columns."""
    folders = [r.folder for r in _current(_runs(spark, table_path))]
    if not folders:
        return spark.createDataFrame([], reading_schema())
    rows = spark.read.schema(reading_schema()).parquet(*folders)
    return rows if len(folders) == 1 else latest_versions(rows, with_count=False)


def _publication_month() -> F.Column:
    return F.trunc(utc_date("published_at"), "month")


def publication_months(readings: DataFrame) -> list[datetime.date]:
    """First days of the publication months present (in UTC), in order."""
    month = _publication_month().alias("m")
    return [r.m for r in readings.where("published_at IS NOT NULL").select(month).distinct().orderBy("m").collect()]


def upsert_batches(spark: SparkSession, readings: DataFrame, table_path: str, stop_after: int | None = None) -> DataFrame:
    """Merge the readings into the keyed table, one publication month after the other.

    The readings are dealt out to their months in one pass. The table's own
    record of merges names the months that it holds, so a rerun resumes at the
    first unmerged one. ``stop_after`` pauses after that many merges in this call.
    """
    done = {r.label for r in _runs(spark, table_path)}
    pending = [m for m in publication_months(readings) if m.isoformat() not in done][:stop_after]
    if pending:
        batches = f"{table_path}/batches/{uuid.uuid4().hex}"
        readings.select(*READING_FIELDS, _publication_month().alias("batch")).where(F.col("batch").between(pending[0], pending[-1])) \
            .hint("rebalance", "batch").write.partitionBy("batch").parquet(batches)
        for month in pending:
            merge_batch(spark, table_path, spark.read.schema(reading_schema()).parquet(f"{batches}/batch={month}"), label=month.isoformat())
    return read_keyed(spark, table_path)


# Jobs over a folder of stored tables -------------------------------------------------

RUN_1_UPTO = datetime.datetime(2022, 1, 1, tzinfo=datetime.timezone.utc)
RUN_2_UPTO = datetime.datetime(2023, 1, 1, tzinfo=datetime.timezone.utc)


def run_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two increments; the second stops part way through its rows and is restarted with the same arguments."""
    ws = new_workspace(spark)
    source = read_table(spark, tables_dir, "readings")
    lake, state = ws.path("lake"), ws.path("load_state")
    load_increment(spark, source, lake, state, RUN_1_UPTO)

    def stop(year: int | None) -> None:
        raise Interrupted(f"stopped after file year {year} of the second increment")

    try:
        load_increment(spark, source, lake, state, RUN_2_UPTO, fault=stop)
    except Interrupted:
        pass
    load_increment(spark, source, lake, state, RUN_2_UPTO)
    return read_increments(spark, lake)


def run_upsert_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly publication batches merged into a keyed table, paused once and resumed."""
    ws = new_workspace(spark)
    readings = read_table(spark, tables_dir, "readings").select(*READING_FIELDS)
    upsert_batches(spark, readings, ws.path("latest"), stop_after=2)
    return upsert_batches(spark, readings, ws.path("latest"))


# DuckDB statement for the lake after both increments: every row published before 2023.
INCREMENTAL_LOAD_SQL = """
SELECT station_id, date_str, element, value, m_flag, q_flag, s_flag, obs_time, file_year, published_at
FROM readings WHERE published_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'"""

# DuckDB statement for the keyed table after all batches: the preferred version of every key.
UPSERT_READINGS_SQL = """
SELECT station_id, date_str, element, value, m_flag, q_flag, s_flag, obs_time, file_year, published_at
FROM (SELECT *, row_number() OVER (PARTITION BY station_id, date_str, element
                                   ORDER BY published_at DESC, value DESC NULLS LAST,
                                            m_flag ASC NULLS FIRST, q_flag ASC NULLS FIRST,
                                            s_flag ASC NULLS FIRST, obs_time ASC NULLS FIRST,
                                            file_year DESC) AS rn
      FROM readings WHERE station_id IS NOT NULL AND date_str IS NOT NULL AND element IS NOT NULL)
WHERE rn = 1"""
