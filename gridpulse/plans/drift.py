"""Sensors whose level has shifted against others of the same pollutant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridpulse.functions import time as TM
from gridpulse.operators import sensors as S
from gridpulse.plans.sensors import INGEST_READINGS_SQL, SENSOR_REGISTRY_SQL
from gridpulse.sources import read_table

# Days that each side of a shift has at least.
SHORTEST_PART = 7

SENSOR_DRIFT_SQL = f"""
WITH d AS (SELECT sensor_id, reading_time::DATE AS day, avg(measurement) AS value FROM ({INGEST_READINGS_SQL})
           WHERE measurement >= 0 AND isfinite(measurement) GROUP BY ALL),
m AS (SELECT sensor_id, median(value) AS usual FROM d GROUP BY ALL),
l AS (SELECT sensor_id, sensor_type, day, value / usual AS level FROM d JOIN m USING (sensor_id)
      JOIN ({SENSOR_REGISTRY_SQL}) r USING (sensor_id) WHERE usual > 0 AND sensor_type IS NOT NULL),
f AS (SELECT a.sensor_id, a.day, a.level - median(b.level) AS x FROM l a
      JOIN l b ON a.sensor_type = b.sensor_type AND a.day = b.day AND a.sensor_id <> b.sensor_id
      GROUP BY a.sensor_id, a.day, a.level HAVING count(*) >= 2),
s AS (SELECT a.sensor_id, a.day, avg(b.x) FILTER (WHERE b.day < a.day) AS before, avg(b.x) FILTER (WHERE b.day >= a.day) AS after,
             count(*) FILTER (WHERE b.day < a.day) AS n, count(*) AS days, var_pop(b.x) * count(*) AS total
      FROM f a JOIN f b USING (sensor_id) GROUP BY a.sensor_id, a.day),
g AS (SELECT *, n * (days - n) * pow(after - before, 2) / days AS gain FROM s WHERE n >= 7 AND days - n >= 7)
SELECT sensor_id, days, day AS shift_day, after - before AS shift, CASE WHEN total > 1e-18 * days THEN gain / total END AS explained
FROM g QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY round(gain / greatest(total, 1e-18 * days), 9) DESC, day) = 1
"""


def with_median_of_others(levels: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Adds ``others``, the median of all other rows with the same keys, and their number.

    Taking a row out shifts the places after it by one, so the three values in
    the middle of a group give the median for each of its rows.
    """
    group = Window.partitionBy(*keys)
    ranked = levels.withColumns({"place": F.row_number().over(group.orderBy(value)), "n_others": F.count(F.lit(1)).over(group) - 1})
    low, high = F.floor((F.col("n_others") + 1) / 2), F.floor(F.col("n_others") / 2) + 1

    def at(place):
        return F.max(F.when(F.col("place") == place, F.col(value))).over(group)

    middle = ranked.withColumns({"low0": at(low), "low1": at(low + 1), "high0": at(high), "high1": at(high + 1)})
    # The kth of the others is the kth of all, or the next one if the row itself stands before it.
    kth = [F.when(F.col("place") > k, F.col(f"{name}0")).otherwise(F.col(f"{name}1")) for k, name in ((low, "low"), (high, "high"))]
    return middle.withColumn("others", (kth[0] + kth[1]) / 2).drop("place", "low0", "low1", "high0", "high1")


def largest_shifts(series: DataFrame, shortest: int = SHORTEST_PART) -> DataFrame:
    """The split of each sensor's ``difference`` by ``day`` that leaves the smallest squared deviations."""
    sensor = Window.partitionBy("sensor_id")
    earlier = sensor.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later = sensor.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    splits = series.select(
        "sensor_id", "day", F.count(F.lit(1)).over(sensor).alias("days"), F.count(F.lit(1)).over(earlier).alias("n"),
        (F.avg("difference").over(later) - F.avg("difference").over(earlier)).alias("shift"),
        (F.var_pop("difference").over(sensor) * F.count(F.lit(1)).over(sensor)).alias("total"),
    ).where((F.col("n") >= shortest) & (F.col("days") - F.col("n") >= shortest))
    gain = F.col("n") * (F.col("days") - F.col("n")) * F.col("shift") * F.col("shift") / F.col("days")
    # Deviations of a steady series come from rounding alone.
    steady = 1e-18 * F.col("days")
    share = F.round(gain / F.greatest("total", steady), 9)
    best = F.min(F.struct((-share).alias("share"), "day", "days", "shift", F.when(F.col("total") > steady, gain / F.col("total")).alias("explained")))
    found = splits.groupBy("sensor_id").agg(best.alias("b"))
    return found.select("sensor_id", "b.days", F.col("b.day").alias("shift_day"), "b.shift", "b.explained")


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the day of its clearest shift against the others of its pollutant.

    Finds sensors to recalibrate. Levels are relative to the sensor's own
    median, so neither its unit nor its place matters.
    """
    legend = read_table(spark, data_dir, "legend")
    readings = S.classify_readings(read_table(spark, data_dir, "readings"), legend)
    usable = readings.where(F.col("reason").isNull() & (F.col("measurement") >= 0) & (F.col("measurement") < float("inf")))
    days = usable.groupBy("sensor_id", TM.utc_date_of(F.col("reading_time")).alias("day")).agg(F.avg("measurement").alias("value"))
    usual = days.groupBy("sensor_id").agg(F.median("value").alias("usual")).where("usual > 0")
    types = S.sensor_registry(legend).select("sensor_id", "sensor_type").dropna()
    levels = days.join(usual, "sensor_id").join(types, "sensor_id").select("sensor_id", "sensor_type", "day", (F.col("value") / F.col("usual")).alias("level"))
    compared = with_median_of_others(levels, "level", ["sensor_type", "day"]).where("n_others >= 2")
    return largest_shifts(compared.withColumn("difference", F.col("level") - F.col("others")))
