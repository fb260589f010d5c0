"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Keys whose frequency is told apart, and those that the sketch keeps track of meanwhile.
HOT_KEYS, TRACKED_KEYS = 10_000, 65_536
#: Rows of one key that a task may take.
ROWS_A_TASK = 2_000_000


def key_spreads(rows: DataFrame, keys: list[str], rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """``key_hash, spread``: over how many tasks each key should go that has more than ``rows_a_task`` rows.

    Frequencies come from one pass with a sketch of the most frequent items, so
    the result has at most `HOT_KEYS` rows, whatever the number of keys.
    """
    sketch = rows.select(F.xxhash64(*keys).alias("key_hash")).agg(
        F.expr(f"approx_top_k(key_hash, {HOT_KEYS}, {TRACKED_KEYS})").alias("top"))
    return sketch.select(F.inline("top").alias("key_hash", "n")).select(
        "key_hash", F.ceil(F.col("n") / rows_a_task).cast("int").alias("spread")).where("spread > 1")


def spread_join(big: DataFrame, small: DataFrame, keys: list[str], spreads: DataFrame, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` in which each key goes over as many tasks as ``spreads`` gives it, others over one.

    A row of ``big`` gets its task from a hash of all its columns (so retries
    agree), and a row of ``small`` is repeated for each task of its key; rows of
    keys that are not frequent stay single. Equal rows share a task, so collapse
    copies first where they may pile up (see ``with_copies``, ``expand_copies``).
    """
    hot = F.broadcast(spreads.select(F.col("key_hash").alias("_key"), F.col("spread").alias("_spread")))
    tasks = F.coalesce(F.col("_spread"), F.lit(1))

    def marked(rows: DataFrame, salt: F.Column) -> DataFrame:
        return rows.join(hot, F.xxhash64(*keys) == F.col("_key"), "left").withColumn("_salt", salt).drop("_key", "_spread")

    salted = marked(big, F.pmod(F.xxhash64(*big.columns), tasks).cast("int"))
    return salted.join(marked(small, F.explode(F.sequence(F.lit(0), tasks - 1))), [*keys, "_salt"], how).drop("_salt")


def with_copies(df: DataFrame, name: str = "_copies") -> DataFrame:
    """Distinct rows of ``df`` with their number of copies (combined map-side)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def expand_copies(df: DataFrame, name: str = "_copies") -> DataFrame:
    """Undo ``with_copies``: repeat each row as many times as it was copied."""
    return df.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col(name).cast("int")))).drop("_rep", name)
