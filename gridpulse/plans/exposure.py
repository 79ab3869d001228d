"""The air in cells hour by hour, against the activity there.

Sensors and cells are matched once, by position. Readings are reduced to one
row per position and hour before they meet cells, and activity to one row per
cell and hour, which also gives the zones. So no job joins single readings or
single activity records with cells.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridpulse.config import DEFAULT, JobConfig
from gridpulse.functions.time import HOUR_MS
from gridpulse.operators import grid as GR
from gridpulse.operators import sensors as S
from gridpulse.operators import spatial as SP
from gridpulse.operators import zoning as Z
from gridpulse.plans import common
from gridpulse.plans.report import ZONES_WITH_GEOMETRY_SQL, widths_for
from gridpulse.plans.sensors import TIMED_READINGS_SQL
from gridpulse.plans.zoning import ROWS_SQL
from gridpulse.session import fresh_dir

# Usable readings that reach a zoned cell, by all pairs (DuckDB).
REACHING_READINGS_SQL = f"""
SELECT z.square_id, z.square_zone_type, n.sensor_id, n.sensor_type, n.reading_time, n.value
FROM ({ZONES_WITH_GEOMETRY_SQL}) z JOIN ({TIMED_READINGS_SQL}) n
  ON ((z.x_center - n.sensor_lat) * z.coeff_x) * ((z.x_center - n.sensor_lat) * z.coeff_x)
   + ((z.y_center - n.sensor_long) * z.coeff_y) * ((z.y_center - n.sensor_long) * z.coeff_y)
   < n.sensor_radius::DOUBLE * n.sensor_radius::DOUBLE
WHERE n.value >= 0 AND isfinite(n.value)
"""

HOURS_SQL = f"""
a AS (SELECT square_id, time_interval // 3600000 AS hour, sum(total) AS activity FROM ({ROWS_SQL}) GROUP BY ALL),
c AS (SELECT square_id, square_zone_type, sensor_type, epoch_ms(reading_time) // 3600000 AS hour, avg(value) AS concentration
      FROM ({REACHING_READINGS_SQL}) GROUP BY ALL)
"""

ZONE_EXPOSURE_SQL = f"""
WITH {HOURS_SQL}
SELECT square_zone_type, sensor_type, count(*) AS cell_hours, sum(activity) AS activity,
       CASE WHEN sum(activity) <> 0 THEN sum(activity * concentration) / sum(activity) END AS exposure,
       avg(concentration) AS mean_concentration
FROM a JOIN c USING (square_id, hour) GROUP BY ALL
"""

POLLUTION_AFTER_ACTIVITY_SQL = f"""
WITH {HOURS_SQL},
ra AS (SELECT square_id, hour, activity / avg(activity) OVER w AS x FROM a
       WINDOW w AS (PARTITION BY square_id, hour % 24) QUALIFY avg(activity) OVER w <> 0 AND isfinite(avg(activity) OVER w)),
rc AS (SELECT square_id, square_zone_type, sensor_type, hour, concentration / avg(concentration) OVER w AS y FROM c
       WINDOW w AS (PARTITION BY square_id, sensor_type, hour % 24)
       QUALIFY avg(concentration) OVER w <> 0 AND isfinite(avg(concentration) OVER w)),
p AS (SELECT square_zone_type, sensor_type, (rc.hour - ra.hour)::INTEGER AS lag_hours, x, y
      FROM ra JOIN rc ON ra.square_id = rc.square_id AND rc.hour - ra.hour BETWEEN 0 AND 24)
SELECT square_zone_type, sensor_type, lag_hours, count(*) AS pairs,
       CASE WHEN stddev_pop(x) > 1e-9 * avg(x) AND stddev_pop(y) > 1e-9 * avg(y) THEN corr(x, y) END AS correlation
FROM p GROUP BY ALL
"""

AIR_WHEN_ACTIVE_SQL = f"""
WITH {HOURS_SQL},
r AS (SELECT square_id, sensor_id, reading_time, avg(value) AS measurement FROM ({REACHING_READINGS_SQL}) GROUP BY ALL),
s AS (SELECT DISTINCT square_id, sensor_id FROM r),
h AS (SELECT a.square_id, sensor_id, make_timestamp(hour * 3600000000) AS hour_start, activity FROM a JOIN s USING (square_id))
SELECT h.square_id, hour_start, h.sensor_id, activity, reading_time, measurement,
       epoch_ms(hour_start - reading_time) / 3600000 AS age_hours
FROM h ASOF JOIN r ON h.square_id = r.square_id AND h.sensor_id = r.sensor_id AND h.hour_start >= r.reading_time
"""

# Hours by which pollution may follow activity.
LONGEST_LAG = 24
# Values that vary by less than this share of their mean vary by rounding alone.
ROUNDING = 1e-9
POSITION = ["sensor_lat", "sensor_long", "sensor_radius"]


class CityHours(NamedTuple):
    """Activity by cell and hour, readings by position, and the positions that reach each cell.

    Hours count from 1970-01-01 00:00 UTC.
    """

    activity: DataFrame
    readings: DataFrame
    reached: DataFrame


def _hour(ms: Column) -> Column:
    return F.floor(ms / HOUR_MS)


def city_hours(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> CityHours:
    """Activity is read once and saved by cell and hour; zones come from that table."""
    t = common.inputs(spark, data_dir)
    folder = fresh_dir(spark, "city-hours")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    hours = saved(Z.cell_activity_parts(t["activity"].withColumn("hour", _hour(F.col("time_interval"))), ("hour",), cfg), "activity")
    zones, _ = Z.zones_and_stats(saved(Z.merge_cell_activity(hours), "cells"))
    cells = GR.zones_with_geometry(zones, GR.grid_cells(t["grid"]), cfg).select("square_id", "square_zone_type", *SP.CELL_GEOMETRY)
    readings = S.normalised_readings_timed(t["readings"], t["legend"], cfg).where((F.col("value") >= 0) & (F.col("value") < float("inf")))
    readings = readings.select("sensor_id", "sensor_type", "reading_time", "value", *POSITION).dropna(subset=POSITION)
    positions = S.usable_lines(t["legend"], cfg).select(
        "sensor_lat", "sensor_long", S.U.sensor_radius(F.col("sensor_id"), cfg).alias("sensor_radius")
    )
    reached = SP.reach_pairs(cells, positions.distinct(), widths_for(t["grid"], cfg)).select("square_id", "square_zone_type", *POSITION)
    activity = hours.select("square_id", "hour", F.col("general_square_activity").alias("activity"))
    return CityHours(activity, readings, saved(reached, "reached"))


def concentrations(city: CityHours) -> DataFrame:
    """Mean converted reading per cell, pollutant and hour."""
    hour = _hour(F.unix_millis("reading_time")).alias("hour")
    by_position = city.readings.groupBy(*POSITION, "sensor_type", hour).agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    cells = by_position.join(city.reached, POSITION).groupBy("square_id", "square_zone_type", "sensor_type", "hour")
    return cells.agg((F.sum("total") / F.sum("n")).alias("concentration"))


def zone_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone type and pollutant, the concentration that people meet.

    Hours in which a cell is busy weigh more, so it tells whether people are
    there when the air is bad; the plain mean beside it doesn't.
    """
    city = city_hours(spark, data_dir)
    both = concentrations(city).join(city.activity, ["square_id", "hour"])
    total = F.sum("activity")
    return both.groupBy("square_zone_type", "sensor_type").agg(
        F.count(F.lit(1)).alias("cell_hours"),
        total.alias("activity"),
        F.when(total != 0, F.sum(F.col("activity") * F.col("concentration")) / total).alias("exposure"),
        F.avg("concentration").alias("mean_concentration"),
    )


def _relative(hours: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """``value`` divided by its mean at the same hour of day; one cell's rows of one hour meet."""
    usual = F.avg(value).over(Window.partitionBy(*keys, F.pmod("hour", F.lit(24))))
    compared = hours.withColumn("usual", usual).where((F.abs("usual") > 0) & (F.abs("usual") < float("inf")))
    return compared.withColumn(value, F.col(value) / F.col("usual")).drop("usual")


def pollution_after_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of a cell's activity with its pollution up to a day later.

    Per zone type, pollutant and lag in hours. The daily rhythm, which both
    share, is taken out first.
    """
    city = city_hours(spark, data_dir)
    air = _relative(concentrations(city), "concentration", ["square_id", "sensor_type"])
    covered = city.activity.join(city.reached.select("square_id").distinct(), "square_id", "left_semi")
    lag = F.explode(F.sequence(F.lit(0), F.lit(LONGEST_LAG))).alias("lag_hours")
    busy = _relative(covered, "activity", ["square_id"]).select("square_id", "hour", "activity", lag).withColumn("hour", F.col("hour") + F.col("lag_hours"))
    varies = [F.stddev_pop(c) > ROUNDING * F.abs(F.avg(c)) for c in ("activity", "concentration")]
    return air.join(busy, ["square_id", "hour"]).groupBy("square_zone_type", "sensor_type", "lag_hours").agg(
        F.count(F.lit(1)).alias("pairs"), F.when(varies[0] & varies[1], F.corr("activity", "concentration")).alias("correlation")
    )


def air_when_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hour in which a cell is active, the latest reading known by then of each sensor in reach.

    A reading holds from the first full hour after it until the position's
    next one. These spans are cut at midnight, so that hours find their span
    by position and day, also if a sensor reports rarely.
    """
    city = city_hours(spark, data_dir)
    site = ["sensor_id", *POSITION]
    readings = city.readings.groupBy(*site, "reading_time").agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    first = F.ceil(F.unix_millis("reading_time") / HOUR_MS).alias("first")
    latest = readings.groupBy(*site, first).agg(F.max(F.struct("reading_time", "total", "n")).alias("latest"))
    # At most one row per position and hour, however many readings there are.
    end = F.lead("first").over(Window.partitionBy(*site).orderBy("first"))
    last_active = city.activity.agg(F.max("hour")).first()[0]
    spans = latest.withColumn("end", F.coalesce(end, F.lit(last_active) + 1)).where("end > first")
    days = F.explode(F.sequence(F.floor(F.col("first") / 24), F.floor((F.col("end") - 1) / 24))).alias("day")
    known = spans.select(*site, "first", "end", "latest.*", days)
    active = city.activity.join(city.reached, "square_id").withColumn("day", F.floor(F.col("hour") / 24))
    found = active.join(known, [*POSITION, "day"]).where("first <= hour AND hour < end")
    # A sensor that reaches the cell from several positions counts with its latest time.
    newest = F.max("reading_time").over(Window.partitionBy("square_id", "hour", "sensor_id"))
    found = found.withColumn("newest", newest).where("reading_time = newest").groupBy("square_id", "hour", "sensor_id", "activity", "reading_time")
    start = F.col("hour") * HOUR_MS
    return found.agg((F.sum("total") / F.sum("n")).alias("measurement")).select(
        "square_id", F.timestamp_millis(start).alias("hour_start"), "sensor_id", "activity", "reading_time", "measurement",
        ((start - F.unix_millis("reading_time")) / HOUR_MS).alias("age_hours"),
    )
