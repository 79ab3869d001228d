"""Distributed competition ranks ("1 + number of larger values").

A global rank needs a global order, but not one task: the distinct values
are range-partitioned in descending order and saved with their partition.
Each partition counts its rows before every value, and the counts of all
earlier partitions are added as an offset. Both read the saved copy, so they
agree on the partitions' bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridpulse.session import fresh_dir


def rank_desc(df: DataFrame, value: str, groups: tuple[str, ...] = (), out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + number of rows in the same group with a larger ``value``.

    Ties share a rank. Rows with a null value get a null rank.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(groups)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(value).desc()]
    path = fresh_dir(spark, "ranked-values")
    counts.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    saved = spark.read.parquet(path)

    earlier = (Window.unboundedPreceding, -1)
    within = Window.partitionBy("_pid", *keys).orderBy(F.col(value).desc()).rowsBetween(*earlier)
    across = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(*earlier)
    parts = saved.groupBy(*keys, "_pid").agg(F.sum("_n").alias("_part"))
    offsets = parts.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_pid").alias("_o_pid"), F.coalesce(F.sum("_part").over(across), F.lit(0)).alias("_offset"))
    local = saved.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    same = F.col("_pid") == F.col("_o_pid")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    ranks = local.join(offsets, same).select(
        *[F.col(c).alias(f"_r_{c}") for c in [*keys, value]], (F.col("_offset") + F.col("_before") + 1).cast("long").alias(out)
    )
    cond = df[value] == F.col(f"_r_{value}")
    for k in keys:
        cond = cond & df[k].eqNullSafe(F.col(f"_r_{k}"))
    return df.join(ranks, cond, "left").drop(*[f"_r_{c}" for c in [*keys, value]])
