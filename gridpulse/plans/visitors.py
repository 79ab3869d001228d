"""How widely each country's visitors spread over the city, from daily summaries.

A day's cells are kept as a sketch of fixed size. Sketches of several days
merge into that of the whole period, in which a cell counts once. So any
period is answered from the summaries, without the activity records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions import time as TM
from gridpulse.session import fresh_dir
from gridpulse.sources import read_table

# Exact distinct counts, for comparison with the estimates.
VISITOR_REACH_SQL = """
WITH a AS (SELECT country_code, square_id, make_date(1970, 1, 1) + (time_interval // 86400000)::INTEGER AS day
           FROM activity WHERE square_id IS NOT NULL AND time_interval IS NOT NULL),
l AS (SELECT DISTINCT country_code, day AS last_day, days FROM a, (VALUES (7), (30)) p(days))
SELECT l.country_code, last_day, l.days, count(DISTINCT square_id) AS cells, count(*) AS rows
FROM l JOIN a ON a.country_code = l.country_code AND a.day BETWEEN last_day - l.days + 1 AND last_day GROUP BY ALL
"""

PERIODS = (7, 30)
# Logarithm of a sketch's registers: 4096 give a standard error of 1.6 %.
REGISTERS = 12


def daily_visitors(activity: DataFrame) -> DataFrame:
    """One summary per country and UTC day: a sketch of the cells, and the row count."""
    rows = activity.where("square_id IS NOT NULL AND time_interval IS NOT NULL").withColumn("day", TM.utc_date(F.col("time_interval")))
    return rows.groupBy("country_code", "day").agg(F.hll_sketch_agg("square_id", REGISTERS).alias("cells"), F.count(F.lit(1)).alias("rows"))


def visitors_until(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Cells and rows in the ``days`` up to each day on which a country has rows.

    ``summaries`` are those of ``daily_visitors``, of any days.
    """
    # Each day counts towards the periods that end on it or on one of the days after it.
    ends = [F.struct(F.lit(days).alias("days"), F.lit(later).alias("later")) for days in periods for later in range(days)]
    counted = summaries.select("*", F.inline(F.array(*ends))).select("country_code", F.date_add("day", "later").alias("last_day"), "days", "cells", "rows")
    asked = summaries.select("country_code", F.col("day").alias("last_day"))
    return counted.join(asked, ["country_code", "last_day"]).groupBy("country_code", "last_day", "days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("cells"), F.sum("rows").alias("rows")
    )


def visitor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that each country's visitors reached in the past week and month, up to every day."""
    folder = fresh_dir(spark, "daily-visitors")
    daily_visitors(read_table(spark, data_dir, "activity")).write.parquet(folder)
    return visitors_until(spark.read.parquet(folder))
