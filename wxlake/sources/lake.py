"""The observation lake and stored tables.

Lake layout: ``{root}/file_year=Y/country_code=CC/part-*.parquet`` holding
the eight observation columns. Reads declare the schema, so partition values
such as ``US`` or ``01`` keep their string type and no footer is sampled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.schemas import OBSERVATION_SCHEMA

LAKE_SCHEMA = T.StructType(
    list(OBSERVATION_SCHEMA.fields)
    + [
        T.StructField("file_year", T.IntegerType(), True),
        T.StructField("country_code", T.StringType(), True),
    ]
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored Parquet table ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None if nothing was ever written there.

    Any other fault is raised: taking unreadable progress for none would load rows twice.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_lake(
    spark: SparkSession,
    root: str,
    years: Iterable[int] | None = None,
    countries: Iterable[str] | None = None,
) -> DataFrame:
    """Scan the lake, pruning folders by file year and country.

    Both filters are on partition columns, so only matching folders are
    listed and read (``PartitionFilters`` in the plan). A country or year with
    no folder gives an empty result rather than an error.
    """
    df = spark.read.schema(LAKE_SCHEMA).option("basePath", root).parquet(root)
    if years is not None:
        df = df.where(F.col("file_year").isin([int(y) for y in years]))
    if countries is not None:
        df = df.where(F.col("country_code").isin(list(countries)))
    return df
