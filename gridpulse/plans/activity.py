"""Activity views per cell: bands, hours, days, countries, hot cells, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridpulse.config import DEFAULT
from gridpulse.functions import time as TM
from gridpulse.functions.activity import row_total
from gridpulse.operators import zoning as Z
from gridpulse.plans.zoning import ROWS_SQL
from gridpulse.session import fresh_dir
from gridpulse.sources import read_table
from gridpulse.sources.schemas import MEASURES

CELL_BAND_SHARE_SQL = f"""
WITH r AS ({ROWS_SQL}),
c AS (SELECT square_id, coalesce(sum(total) FILTER (WHERE band = 'working'), 0) AS working_total,
             coalesce(sum(total) FILTER (WHERE band = 'living'), 0) AS living_total
      FROM r GROUP BY square_id)
SELECT square_id, working_total, living_total,
       CASE WHEN working_total + living_total = 0 THEN NULL
            ELSE working_total / (working_total + living_total) END AS working_share
FROM c
"""

CELL_HOURLY_PROFILE_SQL = f"""
WITH r AS ({ROWS_SQL})
SELECT square_id, ((((time_interval % 86400000) + 86400000) % 86400000) // 3600000)::INTEGER AS hour,
       sum(total) AS total, count(*) AS rows
FROM r GROUP BY ALL
"""

UNUSUAL_ACTIVITY_DAYS_SQL = """
WITH d AS (SELECT square_id, time_interval // 86400000 AS n,
                  sum(coalesce(sms_in_activity, 0) + coalesce(sms_out_activity, 0) + coalesce(call_in_activity, 0)
                      + coalesce(call_out_activity, 0) + coalesce(internet_traffic_activity, 0)) AS total
           FROM activity WHERE square_id IS NOT NULL AND time_interval IS NOT NULL GROUP BY ALL),
u AS (SELECT square_id, avg(total) AS usual_total, stddev_samp(total) AS deviation, count(*) AS days FROM d GROUP BY ALL)
SELECT square_id, make_date(1970, 1, 1) + n::INTEGER AS day, total, usual_total, deviation, days
FROM d JOIN u USING (square_id) WHERE total * (1 - 1e-9) > usual_total + 3 * deviation
"""

CELL_DAILY_ACTIVITY_SQL = """
SELECT square_id, make_date(1970, 1, 1) + ((time_interval - (((time_interval % 86400000) + 86400000) % 86400000)) // 86400000)::INTEGER AS day,
       sum(sms_in_activity) AS sms_in_activity, sum(sms_out_activity) AS sms_out_activity,
       sum(call_in_activity) AS call_in_activity, sum(call_out_activity) AS call_out_activity,
       sum(internet_traffic_activity) AS internet_traffic_activity,
       sum(coalesce(sms_in_activity, 0) + coalesce(sms_out_activity, 0) + coalesce(call_in_activity, 0)
           + coalesce(call_out_activity, 0) + coalesce(internet_traffic_activity, 0)) AS total,
       count(*) AS rows
FROM activity WHERE square_id IS NOT NULL AND time_interval IS NOT NULL
GROUP BY ALL
"""

CELL_COUNTRY_TOTALS_SQL = """
WITH r AS (SELECT square_id, country_code,
                  coalesce(sms_in_activity, 0) + coalesce(sms_out_activity, 0) + coalesce(call_in_activity, 0)
                  + coalesce(call_out_activity, 0) + coalesce(internet_traffic_activity, 0) AS total
           FROM activity WHERE square_id IS NOT NULL),
g AS (SELECT square_id, country_code, count(*) AS rows, sum(total) AS total FROM r GROUP BY ALL)
SELECT square_id, country_code, rows, total,
       CASE WHEN sum(total) OVER (PARTITION BY square_id) = 0 THEN NULL
            ELSE total / sum(total) OVER (PARTITION BY square_id) END AS share
FROM g
"""

HOT_CELLS_PER_HOUR_SQL = f"""
WITH r AS ({ROWS_SQL}),
h AS (SELECT make_timestamp((time_interval - (((time_interval % 3600000) + 3600000) % 3600000)) * 1000) AS hour_start,
             square_id, sum(total) AS total FROM r GROUP BY ALL)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY total DESC, square_id))::INTEGER AS rank,
       square_id, total
FROM h QUALIFY rank <= 3
"""

WEEKDAY_WEEKEND_ACTIVITY_SQL = f"""
WITH r AS ({ROWS_SQL}),
d AS (SELECT square_id,
             make_date(1970, 1, 1) + ((time_interval - (((time_interval % 86400000) + 86400000) % 86400000)) // 86400000)::INTEGER AS day,
             sum(total) AS total FROM r GROUP BY ALL),
w AS (SELECT square_id, isodow(day) >= 6 AS weekend, sum(total) AS total, count(*) AS days FROM d GROUP BY ALL),
c AS (SELECT square_id,
             coalesce(sum(total) FILTER (WHERE NOT weekend), 0) AS weekday_total,
             coalesce(sum(total) FILTER (WHERE weekend), 0) AS weekend_total,
             coalesce(sum(days) FILTER (WHERE NOT weekend), 0)::BIGINT AS weekday_days,
             coalesce(sum(days) FILTER (WHERE weekend), 0)::BIGINT AS weekend_days
      FROM w GROUP BY square_id)
SELECT *, CASE WHEN weekday_days = 0 THEN NULL ELSE weekday_total / weekday_days END AS weekday_mean,
          CASE WHEN weekend_days = 0 THEN NULL ELSE weekend_total / weekend_days END AS weekend_mean
FROM c
"""


HEAVY_CELLS_SQL = """
WITH c AS (SELECT square_id, count(*) AS n FROM activity WHERE square_id IS NOT NULL GROUP BY square_id),
t AS (SELECT sum(n) AS total FROM c)
SELECT square_id, n / total AS row_share FROM c, t WHERE n >= 0.01 * total
"""


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    act = read_table(spark, data_dir, "activity")
    return act.where(F.col("square_id").isNotNull() & F.col("time_interval").isNotNull())


def cell_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: office-hours and other activity, and the office-hours share."""
    cells = Z.cell_activity(read_table(spark, data_dir, "activity"), DEFAULT)
    w = F.coalesce(F.col("working_total"), F.lit(0.0))
    l = F.coalesce(F.col("living_total"), F.lit(0.0))
    return cells.select(
        "square_id",
        w.alias("working_total"),
        l.alias("living_total"),
        F.when(w + l == 0, F.lit(None).cast("double")).otherwise(w / (w + l)).alias("working_share"),
    )


def cell_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and UTC hour of day: total activity and row count."""
    rows = _kept(spark, data_dir).select("square_id", TM.utc_hour(F.col("time_interval")).alias("hour"), row_total().alias("t"))
    return rows.groupBy("square_id", "hour").agg(F.sum("t").alias("total"), F.count(F.lit(1)).alias("rows"))


def cell_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and UTC day: sum of each measure, their total and row count."""
    rows = _kept(spark, data_dir).withColumn("day", TM.utc_date(F.col("time_interval"))).withColumn("_t", row_total())
    return rows.groupBy("square_id", "day").agg(
        *[F.sum(c).alias(c) for c in MEASURES], F.sum("_t").alias("total"), F.count(F.lit(1)).alias("rows")
    )


# Standard deviations above a cell's usual day that make a day unusual.
UNUSUAL_DEVIATIONS = 3
# A total must exceed the bound by more than this share of itself, which rounding stays below.
ROUNDING = 1e-9


def unusual_activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a cell was far busier than it usually is.

    Finds events, incidents and faulty deliveries. A cell is compared with the
    mean and sample deviation of its own daily totals.
    """
    days = cell_daily_activity(spark, data_dir).select("square_id", "day", "total")
    cell = Window.partitionBy("square_id")
    compared = days.select(
        "*",
        F.avg("total").over(cell).alias("usual_total"),
        F.stddev_samp("total").over(cell).alias("deviation"),
        F.count(F.lit(1)).over(cell).alias("days"),
    )
    return compared.where(F.col("total") * (1 - ROUNDING) > F.col("usual_total") + UNUSUAL_DEVIATIONS * F.col("deviation"))


def cell_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and foreign-network country code: rows, total and share.

    The share's denominator is the cell's total, joined from a per-cell
    aggregate of the already reduced (cell, country) rows.
    """
    act = read_table(spark, data_dir, "activity").where(F.col("square_id").isNotNull())
    g = act.groupBy("square_id", "country_code").agg(F.count(F.lit(1)).alias("rows"), F.sum(row_total()).alias("total"))
    per_cell = g.groupBy("square_id").agg(F.sum("total").alias("_cell_total"))
    j = g.join(per_cell, "square_id")
    return j.select(
        "square_id",
        "country_code",
        "rows",
        "total",
        F.when(F.col("_cell_total") == 0, F.lit(None).cast("double")).otherwise(F.col("total") / F.col("_cell_total")).alias("share"),
    )


def weekday_weekend_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: totals, active days and mean daily activity on weekdays and weekends."""
    rows = _kept(spark, data_dir).select("square_id", TM.utc_date(F.col("time_interval")).alias("day"), row_total().alias("t"))
    daily = rows.groupBy("square_id", "day").agg(F.sum("t").alias("t"))
    weekend = F.dayofweek("day").isin(1, 7)
    c = daily.groupBy("square_id").agg(
        F.coalesce(F.sum(F.when(~weekend, F.col("t"))), F.lit(0.0)).alias("weekday_total"),
        F.coalesce(F.sum(F.when(weekend, F.col("t"))), F.lit(0.0)).alias("weekend_total"),
        F.count_if(~weekend).alias("weekday_days"),
        F.count_if(weekend).alias("weekend_days"),
    )
    return c.select(
        "*",
        F.when(F.col("weekday_days") > 0, F.col("weekday_total") / F.col("weekday_days")).alias("weekday_mean"),
        F.when(F.col("weekend_days") > 0, F.col("weekend_total") / F.col("weekend_days")).alias("weekend_mean"),
    )


def hot_cells_per_hour(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k busiest cells of every UTC hour.

    The rank filter lets Spark limit each hour's candidates on the map side
    before the shuffle (window group limit), so a busy hour ships at most k
    rows per task.
    """
    rows = _kept(spark, data_dir).select(
        TM.hour_start(F.col("time_interval")).alias("hour_start"), "square_id", row_total().alias("t")
    )
    totals = rows.groupBy("hour_start", "square_id").agg(F.sum("t").alias("total"))
    w = Window.partitionBy("hour_start").orderBy(F.col("total").desc(), F.col("square_id").asc())
    return totals.select("hour_start", F.row_number().over(w).alias("rank"), "square_id", "total").where(F.col("rank") <= k)


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_band_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of per-cell band totals (rank error below 0.01%)."""
    rows = Z.cell_band_rows(Z.cell_activity(read_table(spark, data_dir, "activity"), DEFAULT))
    agg = rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("cells"),
        F.percentile_approx("band_total", list(QUANTILES), 10000).alias("_q"),
    )
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    return agg.select(
        "band", F.inline(F.arrays_zip(ps.alias("p"), F.col("_q").alias("value"))), "cells"
    ).select("band", "p", "cells", "value")


def approx_distinct_cells_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of distinct cells (1% error), exact rows."""
    rows = _kept(spark, data_dir).withColumn("day", TM.utc_date(F.col("time_interval")))
    return rows.groupBy("day").agg(
        F.approx_count_distinct("square_id", 0.01).alias("cells"), F.count(F.lit(1)).alias("rows")
    )


def heavy_cells(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Cells holding at least ``min_share`` of all activity rows, with their share.

    Counts are exact. Activity is read once: the counts per cell are saved and
    the total comes from them.
    """
    folder = fresh_dir(spark, "heavy-cells")
    act = read_table(spark, data_dir, "activity").where(F.col("square_id").isNotNull())
    act.groupBy("square_id").agg(F.count(F.lit(1)).alias("n")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    # Without rows there is no total, and no cell either.
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "square_id", (F.col("n") / F.lit(float(total))).alias("row_share")
    )
