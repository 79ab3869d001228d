"""City events: neighbouring cells that are far busier than usual for some hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridpulse.functions.activity import row_total
from gridpulse.operators.components import connected_components
from gridpulse.plans.activity import ROUNDING
from gridpulse.plans.grid import cell_neighbours
from gridpulse.session import fresh_dir
from gridpulse.sources import read_table

HOUR_MS = 3_600_000
# Standard deviations above what is usual at that hour of the day that make an hour busy.
DEVIATIONS = 3


def busy_hours(hours: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """The rows of ``hours`` (square_id, hour, activity) far above the cell's usual level, with their ``extra`` activity.

    ``hour`` counts hours since 1970 in UTC. An hour is compared with the same
    hour of all days on which the cell has any rows; a single one is never busy.
    """
    same = Window.partitionBy("square_id", F.pmod("hour", F.lit(24)))
    compared = hours.withColumns({"usual": F.avg("activity").over(same), "deviation": F.stddev_samp("activity").over(same)})
    busy = F.col("activity") * (1 - ROUNDING) > F.col("usual") + deviations * F.col("deviation")
    return compared.where(busy).select("square_id", "hour", (F.col("activity") - F.col("usual")).alias("extra"))


def events(spark: SparkSession, busy: DataFrame, neighbours: DataFrame) -> DataFrame:
    """One row per connected group of busy hours.

    Hours are connected if they follow each other in one cell, or are the same
    hour in two neighbouring cells (``cell_id``, ``neighbour_id``).
    """
    folder = fresh_dir(spark, "events")
    # Saved, so that every read finds the same numbers.
    busy.withColumn("node", F.monotonically_increasing_id()).write.parquet(folder)
    busy = spark.read.parquet(folder)
    u, v = busy.select("square_id", "hour", F.col("node").alias("u")), busy.select("square_id", "hour", F.col("node").alias("v"))
    later = u.join(v.withColumn("hour", F.col("hour") - 1), ["square_id", "hour"]).select("u", "v")
    pairs = neighbours.where("cell_id < neighbour_id").select(F.col("cell_id").alias("square_id"), "neighbour_id").distinct()
    beside = u.join(pairs, "square_id").join(v.withColumnRenamed("square_id", "neighbour_id"), ["neighbour_id", "hour"]).select("u", "v")
    groups = connected_components(spark, busy.select("node"), later.unionByName(beside))
    found = busy.join(groups, "node").groupBy("component").agg(
        F.min(F.struct("hour", "square_id")).alias("first"),
        F.max("hour").alias("last"),
        F.count_distinct("square_id").alias("cells"),
        F.count(F.lit(1)).alias("cell_hours"),
        F.sum("extra").alias("extra_activity"),
    )
    return found.select(
        F.timestamp_millis(F.col("first.hour") * HOUR_MS).alias("first_hour"), "first.square_id",
        F.timestamp_millis(F.col("last") * HOUR_MS).alias("last_hour"), "cells", "cell_hours", "extra_activity",
    )


def activity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events in the city, with their extent, duration and extra activity."""
    rows = read_table(spark, data_dir, "activity").where("square_id IS NOT NULL AND time_interval IS NOT NULL")
    hour = F.floor((F.col("time_interval") - F.pmod("time_interval", F.lit(HOUR_MS))) / HOUR_MS).alias("hour")
    hours = rows.select("square_id", hour, row_total().alias("total")).groupBy("square_id", "hour").agg(F.sum("total").alias("activity"))
    return events(spark, busy_hours(hours), cell_neighbours(spark, data_dir).select("cell_id", "neighbour_id"))
