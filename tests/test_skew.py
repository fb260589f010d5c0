"""Joins in which a frequent key is spread over tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalized
from wxlake.operators.skew import key_spreads, spread_join


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_key_with_a_third_of_the_rows_is_spread(spark, how):
    key = F.when(F.col("id") % 3 == 0, F.lit("busy")).when(F.col("id") % 100 != 1, F.concat(F.lit("k"), F.col("id") % 500))
    big = spark.range(30_000).select(key.alias("k"), "id")
    small = spark.createDataFrame([("busy", 1), ("busy", 2), ("k1", 3), ("k2", 4), (None, 5), ("absent", 6)], "k string, v int")
    spreads = key_spreads(big, ["k"], rows_a_task=1000)
    busy = spark.range(1).select(F.xxhash64(F.lit("busy")).alias("h")).first().h
    assert {r.key_hash: r.spread for r in spreads.collect()} == {busy: 10}

    joined = spread_join(big, small, ["k"], spreads, how)
    assert normalized(joined.collect()) == normalized(big.join(small, "k", how).collect())


def test_tables_without_rows_or_frequent_keys_join_as_usual(spark):
    big = spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "k string, n int")
    spreads = key_spreads(big, ["k"])
    assert spreads.collect() == [] and key_spreads(big.limit(0), ["k"]).collect() == []
    assert normalized(spread_join(big, big.distinct().withColumnRenamed("n", "m"), ["k"], spreads).collect()) == [("a", 1, 1)] * 2
