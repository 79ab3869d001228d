"""Pollution views built on the cell-sensor reach join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import DEFAULT
from gridpulse.functions import time as TM
from gridpulse.functions import units as U
from gridpulse.operators import grid as GR
from gridpulse.operators import reports as R
from gridpulse.operators import sensors as S
from gridpulse.operators import spatial as SP
from gridpulse.operators import zoning as Z
from gridpulse.operators.components import connected_components
from gridpulse.operators.outlines import outlines
from gridpulse.plans.sensors import TIMED_READINGS_SQL
from gridpulse.plans.report import REACH_SQL, ZONES_WITH_GEOMETRY_SQL, CELL_REPORT_SQL, report_frame, widths_for
from gridpulse.plans import common
from gridpulse.plans.grid import CELL_GEOMETRY_SQL, GRID_CELLS_SQL
from gridpulse.plans.zoning import ZONES_BY_MONTH_SQL, zones_by_month_frame
from gridpulse.session import fresh_dir
from gridpulse.sources import read_table

CELL_SENSOR_PAIRS_SQL = f"""
SELECT square_id, sensor_id, sqrt(min(d2)) AS distance_m, count(*) AS reading_rows,
       count(measurement) AS value_rows
FROM ({REACH_SQL}) GROUP BY square_id, sensor_id
"""

CELL_POLLUTANT_BREAKDOWN_SQL = f"""
SELECT square_id, sensor_type, count(DISTINCT sensor_id) AS sensor_count, count(measurement) AS value_rows,
       sum(measurement) AS pollution, avg(measurement) AS avg_pollution
FROM ({REACH_SQL}) GROUP BY square_id, sensor_type
"""

POLLUTION_BY_ZONE_TYPE_SQL = f"""
SELECT square_zone_type, count(*) AS cells, count(*) FILTER (WHERE sensor_count > 0) AS covered_cells,
       count(square_pollution) AS polluted_cells, avg(square_pollution) AS mean_pollution,
       sum(square_activity) AS total_activity
FROM ({CELL_REPORT_SQL}) GROUP BY square_zone_type
"""


# Reaching, time-parsed reading rows per zoned cell, by brute force (DuckDB).
TIMED_REACH_SQL = f"""
SELECT z.square_id, n.sensor_id, n.value, n.reading_time
FROM ({ZONES_WITH_GEOMETRY_SQL}) z JOIN ({TIMED_READINGS_SQL}) n
  ON ((z.x_center - n.sensor_lat) * z.coeff_x) * ((z.x_center - n.sensor_lat) * z.coeff_x)
   + ((z.y_center - n.sensor_long) * z.coeff_y) * ((z.y_center - n.sensor_long) * z.coeff_y)
   < n.sensor_radius::DOUBLE * n.sensor_radius::DOUBLE
"""

CELL_DAILY_POLLUTION_SQL = f"""
SELECT square_id, reading_time::DATE AS day, count(DISTINCT sensor_id) AS sensor_count, count(*) AS reading_rows,
       fsum(value) AS pollution, avg(value) AS avg_pollution
FROM ({TIMED_REACH_SQL}) GROUP BY ALL
"""

SENSOR_COVERAGE_SQL = f"""
WITH z AS ({ZONES_WITH_GEOMETRY_SQL}),
s AS (SELECT DISTINCT sensor_id, sensor_lat, sensor_long, CASE WHEN sensor_id > 0 THEN 500 END AS r FROM legend
      WHERE sensor_type IS NOT NULL AND sensor_type NOT IN ('Ozono', 'Ozone')),
p AS (SELECT DISTINCT s.sensor_id, z.square_id, z.square_zone_type FROM z JOIN s
      ON ((z.x_center - s.sensor_lat) * z.coeff_x) * ((z.x_center - s.sensor_lat) * z.coeff_x)
       + ((z.y_center - s.sensor_long) * z.coeff_y) * ((z.y_center - s.sensor_long) * z.coeff_y) < s.r::DOUBLE * s.r::DOUBLE),
a AS (SELECT sensor_id, count(*) AS cells, count(*) FILTER (WHERE square_zone_type = 'living') AS living_cells,
             count(*) FILTER (WHERE square_zone_type = 'working') AS working_cells,
             count(*) FILTER (WHERE square_zone_type = 'none') AS none_cells FROM p GROUP BY sensor_id)
SELECT u.sensor_id, coalesce(cells, 0) AS cells, coalesce(living_cells, 0) AS living_cells,
       coalesce(working_cells, 0) AS working_cells, coalesce(none_cells, 0) AS none_cells
FROM (SELECT DISTINCT sensor_id FROM s) u LEFT JOIN a USING (sensor_id)
"""

ACTIVITY_POLLUTION_CORRELATION_SQL = f"""
WITH r AS (SELECT * FROM ({CELL_REPORT_SQL}) WHERE square_pollution IS NOT NULL),
z AS (SELECT square_zone_type AS zone, square_activity, square_pollution FROM r
      UNION ALL SELECT 'all', square_activity, square_pollution FROM r)
SELECT zone, count(*) AS cells,
       CASE WHEN count(*) >= 2 AND var_pop(square_activity) > 0 AND var_pop(square_pollution) > 0
            THEN corr(square_activity, square_pollution) END AS correlation
FROM z GROUP BY zone
"""


NEAREST_SENSOR_SQL = f"""
WITH c AS (SELECT * FROM ({CELL_GEOMETRY_SQL})
           WHERE x_center IS NOT NULL AND y_center IS NOT NULL AND coeff_x IS NOT NULL AND coeff_y IS NOT NULL),
s AS (SELECT DISTINCT sensor_id, sensor_lat, sensor_long FROM legend
      WHERE sensor_lat IS NOT NULL AND sensor_long IS NOT NULL AND sensor_type IS NOT NULL
        AND sensor_type NOT IN ('Ozono', 'Ozone')),
d AS (SELECT c.cell_id, s.sensor_id,
             ((c.x_center - s.sensor_lat) * c.coeff_x) * ((c.x_center - s.sensor_lat) * c.coeff_x)
           + ((c.y_center - s.sensor_long) * c.coeff_y) * ((c.y_center - s.sensor_long) * c.coeff_y) AS d2
      FROM c, s)
SELECT cell_id, arg_min(sensor_id, (d2, sensor_id)) AS sensor_id, sqrt(min(d2)) AS distance_m FROM d GROUP BY cell_id
"""

CELL_REPORT_BY_MONTH_SQL = f"""
WITH zm AS ({ZONES_BY_MONTH_SQL}), g AS ({GRID_CELLS_SQL}),
z AS (SELECT zm.*, (x1 + x3) / 2 AS x_center, (y1 + y3) / 2 AS y_center,
             CASE WHEN x1 = x3 THEN NULL ELSE 235.0::DOUBLE / abs(x1 - x3) END AS coeff_x,
             CASE WHEN y1 = y3 THEN NULL ELSE 235.0::DOUBLE / abs(y1 - y3) END AS coeff_y
      FROM zm LEFT JOIN g ON zm.square_id = g.cell_id),
n AS (SELECT *, strftime(reading_time, '%Y-%m') AS month FROM ({TIMED_READINGS_SQL})),
m AS (SELECT z.month, z.square_id, n.sensor_id, n.value FROM z JOIN n ON z.month = n.month
      AND ((z.x_center - n.sensor_lat) * z.coeff_x) * ((z.x_center - n.sensor_lat) * z.coeff_x)
        + ((z.y_center - n.sensor_long) * z.coeff_y) * ((z.y_center - n.sensor_long) * z.coeff_y)
        < n.sensor_radius::DOUBLE * n.sensor_radius::DOUBLE),
a AS (SELECT month, square_id, count(DISTINCT sensor_id) AS sc, fsum(value) AS sp FROM m GROUP BY ALL)
SELECT z.month, z.square_id, coalesce(a.sc, 0) AS sensor_count, a.sp AS square_pollution, z.square_zone_type,
       z.general_square_activity AS square_activity
FROM z LEFT JOIN a ON z.month = a.month AND z.square_id = a.square_id
"""


def _inputs(spark, data_dir):
    return common.inputs(spark, data_dir)


def _zwg(t, job, cfg=DEFAULT):
    spark = t["activity"].sparkSession
    return common.zones_with_geometry(spark, t, job, cfg)


def _cells(zwg):
    return zwg.select("square_id", "square_zone_type", "x_center", "y_center", "coeff_x", "coeff_y")


def cell_sensor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell and sensor pairs within reach: distance and reaching reading rows."""
    t = _inputs(spark, data_dir)
    lines = S.sensor_line_stats(t["readings"], t["legend"])
    pairs = SP.reach_pairs(_cells(_zwg(t, "cell_sensor_pairs")).drop("square_zone_type"), lines, widths_for(t["grid"], DEFAULT))
    return pairs.groupBy("square_id", "sensor_id").agg(
        F.sqrt(F.min("d2")).alias("distance_m"),
        F.sum("rows").cast("long").alias("reading_rows"),
        F.sum("value_rows").cast("long").alias("value_rows"),
    )


def cell_pollutant_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and pollutant type: sensors in reach and their converted readings."""
    t = _inputs(spark, data_dir)
    lines = S.sensor_line_stats(t["readings"], t["legend"])
    pairs = SP.reach_pairs(_cells(_zwg(t, "cell_pollutant_breakdown")).drop("square_zone_type"), lines, widths_for(t["grid"], DEFAULT))
    agg = pairs.groupBy("square_id", "sensor_type").agg(
        F.count_distinct("sensor_id").alias("sensor_count"),
        F.sum("value_rows").cast("long").alias("value_rows"),
        R.stable_sum("sum_value").alias("pollution"),
    )
    return agg.withColumn(
        "avg_pollution", F.when(F.col("value_rows") > 0, F.col("pollution") / F.col("value_rows"))
    )


def sensor_coverage(spark: SparkSession, data_dir: str, cfg=DEFAULT) -> DataFrame:
    """Per usable sensor: cells reached, by zone type (0 when none)."""
    t = _inputs(spark, data_dir)
    lines = S.usable_lines(t["legend"], cfg).select(
        "sensor_id", "sensor_lat", "sensor_long", U.sensor_radius(F.col("sensor_id"), cfg).alias("sensor_radius")
    )
    pairs = SP.reach_pairs(_cells(_zwg(t, "sensor_coverage")), lines, widths_for(t["grid"], cfg))
    reached = pairs.select("sensor_id", "square_id", "square_zone_type").distinct()
    per = reached.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("square_zone_type") == "living").alias("living_cells"),
        F.count_if(F.col("square_zone_type") == "working").alias("working_cells"),
        F.count_if(F.col("square_zone_type") == "none").alias("none_cells"),
    )
    sensors = lines.select("sensor_id").distinct()
    j = sensors.join(per, "sensor_id", "left")
    return j.select("sensor_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("cells", "living_cells", "working_cells", "none_cells")])


def _timed_line_stats(t, keys, cfg=DEFAULT):
    """Reading rows with a parsed time, reduced per registry line and ``keys``."""
    n = S.normalised_readings_timed(t["readings"], t["legend"], cfg)
    n = n.withColumn("day", TM.utc_date_of(F.col("reading_time"))).withColumn(
        "month", TM.utc_month(F.unix_millis(F.col("reading_time")))
    )
    return n.groupBy("sensor_id", "sensor_lat", "sensor_long", "sensor_radius", *keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("value_rows"), F.sum("value").alias("sum_value")
    )


def cell_daily_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zoned cell and UTC day: sensors in reach, rows and pollution."""
    t = _inputs(spark, data_dir)
    pts = _timed_line_stats(t, ["day"])
    pairs = SP.reach_pairs(_cells(_zwg(t, "cell_daily_pollution")).drop("square_zone_type"), pts, widths_for(t["grid"], DEFAULT))
    agg = pairs.groupBy("square_id", "day").agg(
        F.count_distinct("sensor_id").alias("sensor_count"),
        F.sum("rows").cast("long").alias("reading_rows"),
        R.stable_sum("sum_value").alias("pollution"),
        F.sum("value_rows").alias("_n"),
    )
    return agg.select(
        "square_id", "day", "sensor_count", "reading_rows", "pollution",
        F.when(F.col("_n") > 0, F.col("pollution") / F.col("_n")).alias("avg_pollution"),
    )


CELL_BAND_POLLUTION_SQL = f"""
WITH r AS (SELECT *, CASE WHEN hour(reading_time) BETWEEN 9 AND 16 THEN 'working' ELSE 'living' END AS band FROM ({TIMED_REACH_SQL})),
a AS (SELECT square_id, count(DISTINCT sensor_id) FILTER (WHERE band = 'working') AS ws, count(DISTINCT sensor_id) FILTER (WHERE band = 'living') AS ls,
             fsum(value) FILTER (WHERE band = 'working') AS wp, fsum(value) FILTER (WHERE band = 'living') AS lp,
             avg(value) FILTER (WHERE band = 'working') AS wa, avg(value) FILTER (WHERE band = 'living') AS la FROM r GROUP BY ALL)
SELECT z.square_id, z.square_zone_type, coalesce(ws, 0) AS working_sensors, coalesce(ls, 0) AS living_sensors,
       wp AS working_pollution, lp AS living_pollution, wa AS working_avg_pollution, la AS living_avg_pollution
FROM ({ZONES_WITH_GEOMETRY_SQL}) z LEFT JOIN a USING (square_id)
"""


def cell_band_pollution(spark: SparkSession, data_dir: str, cfg=DEFAULT) -> DataFrame:
    """Per zoned cell, pollution in office hours and in the rest of the day.

    Compares what people breathe at work and at home. Readings are reduced to
    one row per registry line and band before they meet the cells.
    """
    t = _inputs(spark, data_dir)
    zwg = _zwg(t, "cell_band_pollution")
    band = TM.band_of(F.unix_millis("reading_time"), cfg.working_start_s, cfg.working_end_s)
    lines = (
        S.normalised_readings_timed(t["readings"], t["legend"], cfg).withColumn("band", band)
        .groupBy("sensor_id", "sensor_lat", "sensor_long", "sensor_radius", "band")
        .agg(F.count("value").alias("value_rows"), F.sum("value").alias("sum_value"))
    )
    pairs = SP.reach_pairs(_cells(zwg).drop("square_zone_type"), lines, widths_for(t["grid"], cfg))
    columns = {}
    for name in ("working", "living"):
        own = F.col("band") == name
        columns[name] = [
            F.count_distinct(F.when(own, F.col("sensor_id"))).alias(f"{name}_sensors"),
            F.sum(F.when(own, F.col("sum_value"))).alias(f"{name}_pollution"),
            F.sum(F.when(own, F.col("value_rows"))).alias(f"_{name}_rows"),
        ]
    per_cell = pairs.groupBy("square_id").agg(*columns["working"], *columns["living"])
    out = zwg.select("square_id", "square_zone_type").join(per_cell, "square_id", "left")
    return out.select(
        "square_id", "square_zone_type",
        *[F.coalesce(f"{n}_sensors", F.lit(0)).alias(f"{n}_sensors") for n in columns],
        *[f"{n}_pollution" for n in columns],
        *[F.when(F.col(f"_{n}_rows") > 0, F.col(f"{n}_pollution") / F.col(f"_{n}_rows")).alias(f"{n}_avg_pollution") for n in columns],
    )


def cell_report_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell report per calendar month: that month's zones and readings."""
    t = _inputs(spark, data_dir)
    zm = zones_by_month_frame(t["activity"])
    cells = GR.with_center_and_scale(
        zm.join(GR.grid_cells(t["grid"]), zm["square_id"] == F.col("cell_id"), "left"), DEFAULT
    )
    pts = _timed_line_stats(t, ["month"])
    c = cells.select("month", "square_id", "x_center", "y_center", "coeff_x", "coeff_y")
    pairs = SP.reach_pairs(c, pts, widths_for(t["grid"], DEFAULT), keys=("month",))
    agg = pairs.groupBy("month", "square_id").agg(
        F.count_distinct("sensor_id").alias("sensor_count"), R.stable_sum("sum_value").alias("square_pollution")
    )
    j = zm.join(agg, ["month", "square_id"], "left")
    return j.select(
        "month",
        "square_id",
        F.coalesce(F.col("sensor_count"), F.lit(0)).cast("long").alias("sensor_count"),
        "square_pollution",
        "square_zone_type",
        F.col("general_square_activity").alias("square_activity"),
    )


def pollution_by_zone_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone type: cells, covered cells, polluted cells, mean pollution, activity."""
    rep = report_frame(spark, data_dir, job="pollution_by_zone_type")
    return rep.groupBy("square_zone_type").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("sensor_count") > 0).alias("covered_cells"),
        F.count("square_pollution").alias("polluted_cells"),
        F.avg("square_pollution").alias("mean_pollution"),
        F.sum("square_activity").alias("total_activity"),
    )


def activity_pollution_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of cell activity and pollution, per zone type and overall."""
    rep = report_frame(spark, data_dir, job="activity_pollution_correlation").where(F.col("square_pollution").isNotNull())
    zones = F.array(F.col("square_zone_type"), F.lit("all"))
    rows = rep.select(F.explode(zones).alias("zone"), "square_activity", "square_pollution")
    agg = rows.groupBy("zone").agg(
        F.count(F.lit(1)).alias("cells"),
        F.corr("square_activity", "square_pollution").alias("_r"),
        F.var_pop("square_activity").alias("_va"),
        F.var_pop("square_pollution").alias("_vp"),
    )
    ok = (F.col("cells") >= 2) & (F.col("_va") > 0) & (F.col("_vp") > 0) & ~F.isnan(F.col("_r"))
    return agg.select("zone", "cells", F.when(ok, F.col("_r")).alias("correlation"))


def nearest_sensor(spark: SparkSession, data_dir: str, start_m: float = 500.0, cfg=DEFAULT) -> DataFrame:
    """For every grid cell, the nearest usable sensor and its distance in metres.

    The search widens from ``start_m`` metres for the cells that have found no
    sensor yet.
    """
    t = _inputs(spark, data_dir)
    geo = GR.cell_geometry(t["grid"], cfg).select("cell_id", "x_center", "y_center", "coeff_x", "coeff_y").dropna()
    sensors = S.usable_lines(t["legend"], cfg).select("sensor_id", "sensor_lat", "sensor_long").dropna().distinct()
    best = SP.nearest_pairs(geo, sensors, start_m).groupBy("cell_id").agg(F.min(F.struct("d2", "sensor_id")).alias("b"))
    return best.select("cell_id", F.col("b.sensor_id").alias("sensor_id"), F.sqrt("b.d2").alias("distance_m"))


def _boxes_of(cells: DataFrame) -> DataFrame:
    return cells.select(F.col("square_id").alias("cell_id"), *GR.bounding_box()).where(F.col("lat_min").isNotNull())


def zone_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected districts of edge-adjacent cells with the same zone type."""
    return _districts(spark, _zwg(_inputs(spark, data_dir), "zone_districts"))


def _districts(spark: SparkSession, zwg: DataFrame) -> DataFrame:
    zwg = zwg.where(F.col("square_zone_type").isin("living", "working"))
    boxes = _boxes_of(zwg)
    zone = zwg.select(F.col("square_id").alias("cell_id"), "square_zone_type", "general_square_activity")
    edges = SP.box_edges(boxes)
    za = zone.select(F.col("cell_id"), F.col("square_zone_type").alias("za"))
    zb = zone.select(F.col("cell_id").alias("neighbour_id"), F.col("square_zone_type").alias("zb"))
    same = edges.join(za, "cell_id").join(zb, "neighbour_id").where(F.col("za") == F.col("zb"))
    nodes = boxes.select(F.col("cell_id").alias("node"))
    comp = connected_components(spark, nodes, same.select(F.col("cell_id").alias("u"), F.col("neighbour_id").alias("v")))
    j = comp.join(zone, comp["node"] == zone["cell_id"])
    sizes = j.groupBy("component").agg(
        F.count(F.lit(1)).alias("district_cells"), F.sum("general_square_activity").alias("district_activity")
    )
    return j.join(sizes, "component").select(
        F.col("node").alias("square_id"),
        "square_zone_type",
        F.col("component").alias("district_id"),
        "district_cells",
        "district_activity",
    )


def district_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per living or working district: its activity, the sensors in reach and their pollution.

    A registry line that reaches several cells of a district counts once there.
    """
    t = _inputs(spark, data_dir)
    base = fresh_dir(spark, "district-report")
    _zwg(t, "district_report").write.parquet(f"{base}/cells")
    zwg = spark.read.parquet(f"{base}/cells")
    _districts(spark, zwg).write.parquet(f"{base}/districts")
    districts = spark.read.parquet(f"{base}/districts")
    # Saved with a number each, so that repeated lines stay apart.
    lines = S.sensor_line_stats(t["readings"], t["legend"]).withColumn("line", F.monotonically_increasing_id())
    lines.write.parquet(f"{base}/lines")
    lines = spark.read.parquet(f"{base}/lines")

    cells = _cells(zwg).drop("square_zone_type").join(districts.select("square_id", "district_id"), "square_id")
    reached = SP.reach_pairs(cells, lines, widths_for(t["grid"], DEFAULT)).select("district_id", "square_id", "line")
    covered = reached.groupBy("district_id").agg(F.count_distinct("square_id").alias("covered_cells"))
    once = reached.select("district_id", "line").distinct().join(lines, "line")
    polluted = once.groupBy("district_id").agg(
        F.count_distinct("sensor_id").alias("sensor_count"),
        F.sum("sum_value").alias("pollution"),
        F.min("min_value").alias("min_pollution"),
        F.max("max_value").alias("max_pollution"),
        (F.sum("sum_value") / F.sum(F.when(F.col("value_rows") > 0, F.col("value_rows")))).alias("avg_pollution"),
    )
    out = districts.drop("square_id").distinct().join(covered, "district_id", "left").join(polluted, "district_id", "left")
    return out.select(
        "district_id", "square_zone_type", "district_cells", F.coalesce("covered_cells", F.lit(0)).alias("covered_cells"), "district_activity",
        F.coalesce("sensor_count", F.lit(0)).alias("sensor_count"), "pollution", "min_pollution", "max_pollution", "avg_pollution",
    )


def district_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The common outline of each living or working district's cells, one row per ring."""
    base = fresh_dir(spark, "district-outlines")
    _zwg(_inputs(spark, data_dir), "district_outlines").write.parquet(f"{base}/cells")
    zwg = spark.read.parquet(f"{base}/cells")
    _districts(spark, zwg).write.parquet(f"{base}/districts")
    districts = spark.read.parquet(f"{base}/districts")
    boxes = _boxes_of(zwg).join(districts.select(F.col("square_id").alias("cell_id"), F.col("district_id").alias("area")), "cell_id")
    zone_types = districts.select(F.col("district_id").alias("area"), "square_zone_type").distinct()
    rings = outlines(spark, boxes).join(zone_types, "area")
    return rings.select(F.col("area").alias("district_id"), "ring_number", "square_zone_type", "is_hole", "ring")


def uncovered_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected regions of zoned cells that no sensor reaches."""
    t = _inputs(spark, data_dir)
    zwg = _zwg(t, "uncovered_regions")
    lines = S.sensor_line_stats(t["readings"], t["legend"])
    rep = R.cell_report(zwg, lines, widths_for(t["grid"], DEFAULT))
    uncovered = rep.where(F.col("sensor_count") == 0).select("square_id", "square_activity")
    cells = zwg.join(uncovered.select("square_id"), "square_id", "left_semi")
    boxes = _boxes_of(cells)
    edges = SP.box_edges(boxes)
    comp = connected_components(
        spark, boxes.select(F.col("cell_id").alias("node")), edges.select(F.col("cell_id").alias("u"), F.col("neighbour_id").alias("v"))
    )
    j = comp.join(uncovered, comp["node"] == uncovered["square_id"])
    sizes = j.groupBy("component").agg(F.count(F.lit(1)).alias("region_cells"), F.sum("square_activity").alias("region_activity"))
    return j.join(sizes, "component").select(
        F.col("node").alias("square_id"), F.col("component").alias("region_id"), "region_cells", "region_activity"
    )
