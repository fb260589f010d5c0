"""Tables and partitions that change by one switch of their folder.

New rows are written to a folder of their own beside the table. One change in
the catalog then points the table, or one of its partitions, there. A stop
before it leaves the old rows, one after it the new ones, never both or
neither. Readers that started before finish on the old files, which stay until
they are removed by hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.schemas import OBSERVATION_SCHEMA

#: Partition column that names the load which brought a row.
LOAD_KEY = "load_id"


def new_folder(spark: SparkSession, table: str) -> str:
    """A folder that doesn't exist yet, beside the tables of the same database."""
    database, _, name = table.rpartition(".")
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return f"{home.rstrip('/')}/{name}__{uuid.uuid4().hex[:12]}"


def _text(value: object) -> str:
    """A value as it stands in SQL."""
    if value is None:
        return "NULL"
    return str(value) if isinstance(value, int) else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def switch_partition(spark: SparkSession, table: str, partition: dict[str, object], folder: str) -> None:
    """Point one partition of a table, new or old, at a folder of Parquet files."""
    spec = ", ".join(f"{column} = {_text(value)}" for column, value in partition.items())
    # Only the second statement changes a partition that exists; a new one appears with its rows at the first.
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION {_text(folder)}")
    spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION {_text(folder)}")
    spark.catalog.refreshTable(table)


def replace_table(spark: SparkSession, df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Replace the rows of a catalog table, or create it; a failure leaves the old rows in place.

    A table with the same columns and format is switched to the new rows in one
    step. Otherwise, as for a view of that name, the entry is dropped and made
    anew once the rows are written. ``df`` may read the table itself.
    """
    folder = new_folder(spark, table)
    df.write.format(fmt).save(folder)
    if spark.catalog.tableExists(table):
        about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        old, new = ([(f.name, f.dataType.simpleString()) for f in x.schema] for x in (spark.table(table), df))
        plain = about.get("Type") != "VIEW" and "# Partition Information" not in about
        if plain and old == new and about.get("Provider", "").lower() == fmt.lower():
            spark.sql(f"ALTER TABLE {table} SET LOCATION {_text(folder)}")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP {'VIEW' if about.get('Type') == 'VIEW' else 'TABLE'} {table}")
    spark.catalog.createTable(table, path=folder, source=fmt, schema=df.schema)


def load_once(spark: SparkSession, rows: DataFrame, table: str, load: str) -> None:
    """Put a load's observations in ``table`` exactly once, however often and wherever it stopped before.

    The table, made on first use, has the load's name as a partition: a repeated
    load replaces its own rows, and other loads stay. A load without rows leaves none.
    """
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATION_SCHEMA)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {LOAD_KEY} STRING) USING parquet PARTITIONED BY ({LOAD_KEY})")
    folder = new_folder(spark, table)
    rows.select(*OBSERVATION_SCHEMA.names).write.parquet(folder)
    switch_partition(spark, table, {LOAD_KEY: load}, folder)


def with_load_key(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Rows to append to ``table``: where it tells loads apart, as a load of their own that replaces nothing."""
    if spark.catalog.tableExists(table) and LOAD_KEY in spark.table(table).columns and LOAD_KEY not in rows.columns:
        return rows.withColumn(LOAD_KEY, F.lit(f"append-{uuid.uuid4().hex}"))
    return rows
