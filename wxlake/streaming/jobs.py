"""Structured Streaming jobs over arriving observation files.

Arrivals are Parquet files of readings dropped into a landing folder, read
with ``readStream`` in arrival order. Every job keeps its progress and state
in a checkpoint folder, so a stopped job resumes where it left off. Sinks
that are not plain appends use ``foreachBatch`` with writes keyed by the
batch id (or idempotent merges), so a batch replayed after a failure
replaces its own output instead of adding to it.

Each ``start_*`` function returns a started ``StreamingQuery``; pass
``available_now=True`` to process what has arrived and stop. Update-mode
jobs write a changelog; read their current result with ``read_latest``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxlake.functions.columns import MICROS_PER_DAY, country_code, hours_since_midnight, obs_date, tenths, utc_date
from wxlake.plans.increments import merge_batch, reading_schema
from wxlake.plans.quality import validate_readings
from wxlake.plans.reports import yearly_temperature
from wxlake.schemas import READING_FIELDS
from wxlake.sources.lake import read_if_written

LATE_HOURS = 720.0


def read_arrivals(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream of readings from Parquet files arriving under ``landing`` (oldest first).

    With ``files_per_batch`` None a batch takes every file that is new, which
    suits feeds that deliver each period in many files.
    """
    arrivals = spark.readStream.schema(reading_schema())
    if files_per_batch is not None:
        arrivals = arrivals.option("maxFilesPerTrigger", files_per_batch)
    return arrivals.parquet(landing)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _batch_writer(path: str, partition: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing each batch under its own ``batch_id`` partition.

    A replayed batch overwrites its partition (dynamic overwrite), so output
    is exactly once across restarts.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *(partition or [])).parquet(path))
    return write


def _routed_batch_writer(root: str, route: F.Column) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink splitting each batch by ``route`` in one write.

    Rows land under ``{root}/route=R/batch_id=N``, so each route folder is a
    table of its own, and a replayed batch overwrites only its own folders.
    Rows are dealt out by station first, so that no task sorts all rows of a
    large, well packed file.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        (df.withColumn("route", route).withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", "station_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("route", "batch_id").parquet(root))
    return write


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current rows of a changelog written by update-mode jobs: per key, the row of
    the latest batch.

    Each batch of an update-mode aggregation writes the changed groups, with
    their full running values, under its own ``batch_id`` folder. A replayed
    batch overwrites only its own folder, so no earlier output is ever
    deleted; the current state of a group is its row from the highest batch.
    """
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_last"))
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


def start_ingest_lake(arrivals: DataFrame, lake: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append arriving readings to the lake, partitioned by file year and country."""
    rows = arrivals.withColumn("country_code", country_code("station_id"))
    w = rows.writeStream.format("parquet").option("path", lake).partitionBy("file_year", "country_code")
    return _start(w.outputMode("append"), checkpoint, available_now)


def start_running_counts(arrivals: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running record counts per element and country, updated after every batch."""
    counts = arrivals.groupBy("element", country_code("station_id").alias("country_code")).agg(
        F.count(F.lit(1)).alias("num_records"))
    w = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(table))
    return _start(w, checkpoint, available_now)


def start_dedupe(arrivals: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each distinct reading once, however far apart its copies arrive.

    What has passed is known from the sink itself, so no state grows in memory.
    Copies agree in ``published_at``: a batch is compared with the rows of its
    own publication months only, whose folders alone are read.
    """
    month = F.trunc(utc_date("published_at"), "month")

    def write(df: DataFrame, batch_id: int) -> None:
        rows = df.select(*READING_FIELDS, month.alias("month"), F.lit(batch_id).cast("long").alias("batch_id"))
        passed = read_if_written(df.sparkSession, sink, rows.schema)
        if passed is not None:
            first, last = rows.agg(F.min("month"), F.max("month")).first()
            passed = passed.where((F.col("batch_id") < batch_id) & (F.col("month").between(first, last) | F.col("month").isNull()))
            rows = passed.unionByName(rows)
        # Grouping turns -0.0 into 0.0, so the value is also kept as it came.
        found = rows.groupBy(*READING_FIELDS, "month").agg(F.min("batch_id").alias("found_in"), F.first("value").alias("as_came"))
        found = found.where(F.col("found_in") == batch_id).withColumn("value", F.col("as_came"))
        _batch_writer(sink, ["month"])(found.drop("found_in", "as_came"), batch_id)
    return _start(arrivals.writeStream.foreachBatch(write), checkpoint, available_now)


def start_latest_upsert(arrivals: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge every batch into a keyed table holding the latest version of each observation."""
    def merge(df: DataFrame, batch_id: int) -> None:
        merge_batch(df.sparkSession, table, df)
    return _start(arrivals.writeStream.foreachBatch(merge), checkpoint, available_now)


def route_late(rows: DataFrame) -> DataFrame:
    """Readings with ``delay_h`` and ``route``: bad_date, late (over 720 hours) or on_time."""
    d = obs_date("date_str")
    delay = hours_since_midnight("published_at", d)
    route = F.when(d.isNull(), "bad_date").when(delay > LATE_HOURS, "late").otherwise("on_time")
    return rows.select("station_id", "date_str", "element", "value", "published_at",
                       F.when(d.isNotNull(), delay).alias("delay_h"), route.alias("route"))


def start_late_quarantine(arrivals: DataFrame, root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Route arriving readings in one write per batch: on-time rows to ``{root}/route=main``,
    late and undated rows to ``{root}/route=quarantine``."""
    sink = _routed_batch_writer(root, F.when(F.col("reason") == "on_time", "main").otherwise("quarantine"))

    def write(df: DataFrame, batch_id: int) -> None:
        sink(route_late(df).withColumnRenamed("route", "reason"), batch_id)
    return _start(arrivals.writeStream.foreachBatch(write), checkpoint, available_now)


def start_station_freshness(arrivals: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Latest arrival, latest observation date and rows seen per station."""
    agg = arrivals.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.max("published_at").alias("last_published"),
        F.max(obs_date("date_str")).alias("last_obs_date"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    w = agg.writeStream.outputMode("update").foreachBatch(_batch_writer(table))
    return _start(w, checkpoint, available_now)


def start_hourly_arrivals(arrivals: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Arrivals per UTC publication hour and country, with rows over 30 days late.

    Counts every row, in whatever order rows arrive: without a watermark none
    is too late. The state holds one count for each hour and country.
    """
    d = obs_date("date_str")
    late = F.when(d.isNotNull() & (hours_since_midnight("published_at", d) > LATE_HOURS), 1)
    agg = (arrivals
           .groupBy(F.window("published_at", "1 hour").alias("w"), country_code("station_id").alias("country_code"))
           .agg(F.count(F.lit(1)).alias("n_rows"), F.count(late).alias("n_late"))
           .select(F.col("w.start").alias("window_start"), "country_code", "n_rows", "n_late"))
    w = agg.writeStream.outputMode("update").foreachBatch(_batch_writer(table))
    return _start(w, checkpoint, available_now)


def start_yearly_temperature(arrivals: DataFrame, stations: DataFrame, table: str, checkpoint: str,
                             country: str = "VM", available_now: bool = True) -> StreamingQuery:
    """The yearly temperature report of ``country``, kept current as readings arrive.

    A stream-static join with the station catalog feeds an update-mode
    aggregation; late readings update their year's group when they arrive.
    """
    report = yearly_temperature(arrivals, stations, country)
    w = report.writeStream.outputMode("update").foreachBatch(_batch_writer(table))
    return _start(w, checkpoint, available_now)


def start_validate_readings(arrivals: DataFrame, stations: DataFrame, root: str,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate arriving readings against the static station catalog (same rules as batch),
    clean rows to ``{root}/route=main`` and the rest to ``{root}/route=quarantine``."""
    sink = _routed_batch_writer(root, F.when(F.col("reason").isNull(), "main").otherwise("quarantine"))

    def write(df: DataFrame, batch_id: int) -> None:
        sink(validate_readings(df, stations), batch_id)
    return _start(arrivals.writeStream.foreachBatch(write), checkpoint, available_now)


def _event_micros(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_event", F.unix_date(obs_date("date_str")).cast("long") * F.lit(MICROS_PER_DAY)).withColumn(
        "_pub", F.unix_micros("published_at"))


def prefix_event_max(rows: DataFrame) -> DataFrame:
    """Add ``_seen``: the greatest event time among rows with strictly earlier ``published_at``.

    Two levels keep it distributed: per publication hour the greatest event
    time, accumulated over earlier hours (one row per hour of the batch), and
    within an hour a window over that hour's rows only.
    """
    hour = F.floor(F.col("_pub") / F.lit(3_600_000_000)).alias("_hour")
    rows = rows.withColumn("_hour", hour)
    per_hour = rows.groupBy("_hour").agg(F.max("_event").alias("_hmax"))
    before = per_hour.withColumn("_before", F.max("_hmax").over(
        Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))).select("_hour", "_before")
    inside = Window.partitionBy("_hour").orderBy("_pub").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.max("_event").over(inside)).join(before, "_hour")
    return rows.withColumn("_seen", F.greatest("_before", "_inside"))


def start_daily_extremes(arrivals: DataFrame, table: str, state: str, checkpoint: str,
                         horizon_days: int = 30, available_now: bool = True) -> StreamingQuery:
    """Daily TMAX maximum and TMIN minimum per station, dropping rows over the horizon late.

    A row is too late when its date is more than ``horizon_days`` before the
    latest date among rows published strictly earlier. That running maximum
    is the only state carried between batches (a one-row table), so state
    stays bounded; groups older than the horizon can no longer change. The
    number of dropped rows is recorded per batch.
    """
    horizon = horizon_days * MICROS_PER_DAY

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        marks = read_if_written(spark, f"{state}/watermark", "seen long, batch_id long")
        prev = marks.where(F.col("batch_id") < batch_id).agg(F.max("seen").alias("seen")).first()["seen"] if marks else None
        rows = prefix_event_max(_event_micros(df).where(F.col("_event").isNotNull()))
        seen = F.greatest(F.col("_seen"), F.lit(prev)) if prev is not None else F.col("_seen")
        rows = rows.withColumn("_late", F.coalesce(F.col("_event") < seen - F.lit(horizon), F.lit(False)))
        # Both outputs below read these rows; they are deterministic, so a cached
        # copy that is lost with an executor is simply recomputed.
        rows = rows.persist()
        kept = rows.where(~F.col("_late") & F.col("station_id").isNotNull() & F.col("value").isNotNull()
                          & (F.col("value") != -9999) & F.col("element").isin("TMAX", "TMIN"))
        part = kept.groupBy("station_id", obs_date("date_str").alias("obs_date")).agg(
            F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
            F.min(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"))
        _batch_writer(f"{table}")(part, batch_id)
        stats = rows.agg(F.max("_event").alias("batch_max"), F.count(F.when(F.col("_late"), 1)).alias("dropped"))
        stats = stats.select(F.greatest(F.col("batch_max"), F.lit(prev)).alias("seen") if prev is not None
                             else F.col("batch_max").alias("seen"), "dropped")
        _batch_writer(f"{state}/watermark")(stats, batch_id)
        rows.unpersist()
    return _start(arrivals.writeStream.foreachBatch(write), checkpoint, available_now)


def read_daily_extremes(spark: SparkSession, table: str) -> DataFrame:
    """Final daily extremes from the per-batch partial results."""
    parts = spark.read.parquet(table)
    g = parts.groupBy("station_id", "obs_date").agg(F.max("tmax").alias("tmax"), F.min("tmin").alias("tmin"))
    return g.select("station_id", "obs_date", tenths("tmax").alias("tmax_c"), tenths("tmin").alias("tmin_c"))


def start_daily_extremes_watermarked(arrivals: DataFrame, table: str, checkpoint: str,
                                     horizon: str = "30 days", available_now: bool = True) -> StreamingQuery:
    """Daily TMAX maximum and TMIN minimum per station with Spark's event-time watermark.

    The watermark trails the greatest observation date of earlier batches by
    ``horizon``; rows older than it are dropped and day groups behind it are
    evicted from the state store, so state stays bounded. Lateness is judged
    per batch rather than per row, unlike ``start_daily_extremes``.
    """
    d = obs_date("date_str")
    rows = arrivals.where(
        d.isNotNull() & F.col("station_id").isNotNull() & F.col("value").isNotNull()
        & (F.col("value") != -9999) & F.col("element").isin("TMAX", "TMIN")
    ).withColumn("event_time", F.to_timestamp(d))
    agg = (rows.withWatermark("event_time", horizon)
           .groupBy("station_id", "event_time")
           .agg(F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
                F.min(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"))
           .select("station_id", F.to_date("event_time").alias("obs_date"), "tmax", "tmin"))
    w = agg.writeStream.outputMode("update").foreachBatch(_batch_writer(table))
    return _start(w, checkpoint, available_now)
