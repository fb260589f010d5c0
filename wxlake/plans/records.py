"""The complete records of single stations, found without a search through the whole lake.

Readings are dealt into groups by a hash of their station id, a folder each,
and sorted by station within them. A request opens only its stations' folders,
and there skips the row groups whose range of ids, or whose Bloom filter,
rules the stations out. A busy station is spread over several files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.schemas import OBSERVATION_SCHEMA, READING_FIELDS
from wxlake.sources.lake import read_table
from wxlake.workspace import new_workspace

#: Folders of a lake of station records; part of its layout, so the same for all that is added later.
GROUPS = 64
#: Bytes of a row group: small, since a request mostly wants one station.
ROW_GROUP_BYTES = 8 << 20

_SCHEMA = T.StructType([*OBSERVATION_SCHEMA.fields, T.StructField("file_year", T.IntegerType()),
                        T.StructField("published_at", T.TimestampType()), T.StructField("station_group", T.IntegerType())])


def add_readings(readings: DataFrame, lake: str) -> None:
    """Append readings to a lake of station records. Rows without a station id, which nobody can request, are kept too."""
    group = F.coalesce(F.crc32(F.col("station_id").cast("binary")) % GROUPS, F.lit(0)).cast("int")
    (readings.select(*READING_FIELDS, group.alias("station_group"))
     .repartitionByRange("station_group", "station_id", "date_str", "published_at").sortWithinPartitions("station_group", "station_id", "date_str")
     .write.mode("append").partitionBy("station_group").option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.bloom.filter.enabled#station_id", "true").option("parquet.bloom.filter.expected.ndv#station_id", "10000")
     .parquet(lake))


def station_records(spark: SparkSession, lake: str, station_ids: Iterable[str]) -> DataFrame:
    """All readings of the requested stations, as stored.

    Ids must match exactly; one listed twice, or without readings, does no harm.
    The ids go into the query itself, so a request may name some thousands.
    """
    wanted = sorted({i for i in station_ids if i is not None})
    groups = sorted({zlib.crc32(i.encode()) % GROUPS for i in wanted})
    return spark.read.schema(_SCHEMA).parquet(lake).where(
        F.col("station_group").isin(groups) & F.col("station_id").isin(wanted)).select(*READING_FIELDS)


def run_station_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of all stations of the global reference network."""
    lake = new_workspace(spark).path("station_records")
    add_readings(read_table(spark, tables_dir, "readings"), lake)
    reference = read_table(spark, tables_dir, "stations").where("gsn = 'GSN'").select("station_id").distinct()
    return station_records(spark, lake, [r.station_id for r in reference.collect()])


# DuckDB statement for the reference network's records.
STATION_RECORDS_SQL = """
SELECT station_id, date_str, element, value, m_flag, q_flag, s_flag, obs_time, file_year, published_at
FROM readings WHERE station_id IN (SELECT station_id FROM stations WHERE gsn = 'GSN')"""
