"""Ranks over many distinct values, whether or not Spark reuses a shuffle."""

import pytest
from pyspark.sql import functions as F

from gridpulse.operators.ranking import rank_desc


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_of_many_distinct_values(spark, reuse):
    old = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        n = 400_000
        values = spark.range(n).select(((F.col("id") * 7919) % n).alias("value"))
        wrong = rank_desc(values, "value").where(F.col("rank") != n - F.col("value")).count()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", old)
    assert wrong == 0


def test_ties_groups_and_nulls(spark):
    rows = [("a", 3), ("a", 3), ("a", 1), ("b", 5), (None, 2), (None, 9), ("b", None)]
    ranked = rank_desc(spark.createDataFrame(rows, "g string, v int"), "v", ("g",), partitions=3)
    assert sorted(((r.g or "", r.v or 0, r["rank"]) for r in ranked.collect())) == [
        ("", 2, 2), ("", 9, 1), ("a", 1, 3), ("a", 3, 1), ("a", 3, 1), ("b", 0, None), ("b", 5, 1),
    ]
