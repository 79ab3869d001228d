"""Where new sensors would reach the most activity that none reaches yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.config import DEFAULT, JobConfig
from gridpulse.operators import grid as GR
from gridpulse.operators import reports as R
from gridpulse.operators import sensors as S
from gridpulse.operators import spatial as SP
from gridpulse.plans import common
from gridpulse.plans.report import widths_for
from gridpulse.session import fresh_dir

SITES = 10
SITE = T.StructType(
    [
        T.StructField("site_rank", T.IntegerType()),
        T.StructField("square_id", T.LongType()),
        T.StructField("site_lat", T.DoubleType()),
        T.StructField("site_long", T.DoubleType()),
        T.StructField("new_cells", T.LongType()),
        T.StructField("new_activity", T.DoubleType()),
    ]
)


def best_sites(cells: DataFrame, widths, k: int = SITES, cfg: JobConfig = DEFAULT) -> DataFrame:
    """``k`` sites, each chosen for the most activity that the ones before it leave out.

    ``cells`` (square_id, square_activity, x_center, y_center, coeff_x,
    coeff_y) are to be covered, and each cell's centre is a possible site. Sums
    are compared to six decimals; ties go to the smaller id. A choice changes
    the gain of the sites around it alone, so only these are added up again.
    Fewer sites come back once all cells are covered.
    """
    spark = cells.sparkSession
    folder = fresh_dir(spark, "sites")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def gains(edges: DataFrame) -> DataFrame:
        return edges.groupBy("site").agg(F.sum("square_activity").alias("gain"), F.count(F.lit(1)).alias("cells"))

    cells = saved(cells, "cells")
    sites = cells.select(F.col("square_id").alias("site"), F.col("x_center").alias("site_lat"), F.col("y_center").alias("site_long"))
    sites = sites.withColumn("site_radius", F.lit(cfg.sensor_radius_m))
    reached = SP.reach_pairs(cells, sites, widths, lat="site_lat", lon="site_long", radius="site_radius")
    edges = saved(reached.select("site", "square_id", "square_activity"), "edges")
    gain = saved(gains(edges), "gains")
    chosen: list[tuple] = []
    covered = None
    for rank in range(1, k + 1):
        best = gain.orderBy(F.round("gain", 6).desc(), "site").first()
        if best is None:
            break
        place = cells.where(F.col("square_id") == best.site).select("x_center", "y_center").first()
        chosen.append((rank, best.site, *place, best.cells, best.gain))
        if rank == k:
            break
        new = edges.where(F.col("site") == best.site).select("square_id")
        covered = saved(new if covered is None else covered.unionByName(new).distinct(), f"covered-{rank}")
        around = saved(edges.join(new, "square_id", "left_semi").select("site").distinct(), f"around-{rank}")
        changed = gains(edges.join(around, "site", "left_semi").join(covered, "square_id", "left_anti"))
        gain = saved(gain.join(around, "site", "left_anti").unionByName(changed), f"gains-{rank}")
    return spark.createDataFrame(chosen, SITE)


def new_sensor_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten places for new sensors, in order of the activity that they add to what is covered."""
    t = common.inputs(spark, data_dir)
    widths = widths_for(t["grid"], DEFAULT)
    zwg = common.zones_with_geometry(spark, t, "new_sensor_sites")
    lines = S.sensor_line_stats(t["readings"], t["legend"])
    open_cells = R.cell_report(zwg, lines, widths).where("sensor_count = 0").select("square_id", "square_activity")
    geometry = zwg.select("square_id", *SP.CELL_GEOMETRY).dropna()
    return best_sites(open_cells.join(geometry, "square_id"), widths)
