"""Spatial matching of sensor positions and grid cells.

The reach test ``d^2 < r^2`` has no equality key, which Spark would run as a
nested loop. The corrected test is a true planar distance, so its reach is
bounded: along latitude a point is at most ``r / coeff_x`` degrees from the
centre, and the largest such reach over all cells and points is
``max(r) / min(coeff_x)``. Points are copied into the 3 x 3 buckets of that
width around them and equi-joined with each cell's bucket, then filtered by
the exact test. Spark picks broadcast-hash or sort-merge for the equi-join by
size, and every cell-point pair within reach shares a bucket exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions import geometry as G
from gridpulse.session import fresh_dir

CELL_GEOMETRY = ["x_center", "y_center", "coeff_x", "coeff_y"]


def reach_widths(cell_geometry: DataFrame, max_radius: float) -> tuple[float | None, float | None]:
    """Bucket widths in degrees: the largest possible reach along each axis.

    Runs one small aggregation over cell geometry (one row comes back).
    """
    row = cell_geometry.agg(
        F.min(F.when(F.col("coeff_x") > 0, F.col("coeff_x"))).alias("cx"),
        F.min(F.when(F.col("coeff_y") > 0, F.col("coeff_y"))).alias("cy"),
    ).first()
    if row is None or row["cx"] is None or row["cy"] is None:
        return None, None
    return max_radius / row["cx"], max_radius / row["cy"]


def _bucket(value, width: float):
    return F.floor(value / F.lit(width)).cast("long")


def reach_pairs(
    cells: DataFrame,
    points: DataFrame,
    widths: tuple[float | None, float | None],
    literal: bool = False,
    lat: str = "sensor_lat",
    lon: str = "sensor_long",
    radius: str = "sensor_radius",
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Inner pairs of cells and points with ``d2 < radius^2``, plus ``d2``.

    ``cells`` must carry x_center, y_center, coeff_x, coeff_y; the two inputs
    must have no other column names in common except ``keys``, which are
    equi-joined as well (e.g. a month). Null operands never match.
    """
    pts = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull() & F.col(radius).isNotNull())
    cl = cells.where(
        F.col("x_center").isNotNull()
        & F.col("y_center").isNotNull()
        & F.col("coeff_x").isNotNull()
        & F.col("coeff_y").isNotNull()
    )
    d2 = G.squared_distance("x_center", "y_center", "coeff_x", "coeff_y", lat, lon, literal)
    reach = d2 < F.col(radius).cast("double") * F.col(radius).cast("double")
    if literal:
        # The legacy test has unbounded reach, so it cannot be bucketed: Spark
        # runs a broadcast nested loop when the points are small, else a
        # partitioned cartesian product.
        p = pts.withColumnsRenamed({k: f"_p_{k}" for k in keys})
        cond = reach
        for k in keys:
            cond = cond & (F.col(k) == F.col(f"_p_{k}"))
        return cl.join(p, cond, "inner").drop(*[f"_p_{k}" for k in keys]).withColumn("d2", d2)
    wx, wy = widths
    if wx is None or wy is None:
        return cl.join(pts.drop(*keys), F.lit(False), "inner").withColumn("d2", d2)
    offsets = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    pts_b = pts.select(
        "*",
        F.inline(offsets),
    )
    pts_b = pts_b.withColumn("_bx", _bucket(F.col(lat), wx) + F.col("dx")).withColumn(
        "_by", _bucket(F.col(lon), wy) + F.col("dy")
    ).drop("dx", "dy")
    cl_b = cl.withColumn("_bx", _bucket(F.col("x_center"), wx)).withColumn("_by", _bucket(F.col("y_center"), wy))
    return cl_b.join(pts_b, ["_bx", "_by", *keys], "inner").where(reach).withColumn("d2", d2).drop("_bx", "_by")


# Wider than any distance on Earth; a cell out of this reach has no usable scale.
_WIDEST_M = 1e9


def nearest_pairs(cells: DataFrame, points: DataFrame, start_m: float, key: str = "cell_id") -> DataFrame:
    """Pairs of each cell with all points in reach, where the reach widens until there are any.

    The first search goes ``start_m`` metres far; only cells without a point
    are searched again, four times as far. So every cell meets its nearest
    point, and none is compared with all points. Columns as ``reach_pairs``.
    """
    spark = cells.sparkSession
    base = fresh_dir(spark, "nearest-pairs")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    left, points = saved(cells, "cells"), saved(points, "points")
    width = reach_widths(left, 1.0)
    found, reach = None, start_m
    while True:
        widths = (None, None) if width[0] is None else (width[0] * reach, width[1] * reach)
        pairs = saved(reach_pairs(left, points.withColumn("_reach", F.lit(reach)), widths, radius="_reach").drop("_reach"), f"pairs-{reach:.0f}")
        found = pairs if found is None else found.unionByName(pairs)
        left = saved(left.join(pairs.select(key).distinct(), key, "left_anti"), f"left-{reach:.0f}")
        reach *= 4
        if reach > _WIDEST_M or width[0] is None or left.isEmpty() or points.isEmpty():
            return found


def point_in_cell(points: DataFrame, boxes: DataFrame, lat: str = "sensor_lat", lon: str = "sensor_long", width: float = 1 / 64) -> DataFrame:
    """Left match of points to the box that strictly contains them.

    ``boxes`` has cell_id, lat_min, lat_max, lon_min, lon_max. Each box is
    listed in every bucket of ``width`` degrees it overlaps (a bounded number
    for cells of regular size), each point in its one bucket; the equi-join on
    the bucket is followed by the strict containment test. A point on an edge
    matches nothing.
    """
    b = boxes.where(F.col("lat_min").isNotNull() & F.col("lon_min").isNotNull())
    b = b.select(
        "cell_id",
        "lat_min",
        "lat_max",
        "lon_min",
        "lon_max",
        F.explode(F.sequence(_bucket(F.col("lat_min"), width), _bucket(F.col("lat_max"), width))).alias("_bx"),
    ).select("*", F.explode(F.sequence(_bucket(F.col("lon_min"), width), _bucket(F.col("lon_max"), width))).alias("_by"))
    p = points.withColumn("_bx", _bucket(F.col(lat), width)).withColumn("_by", _bucket(F.col(lon), width))
    inside = (
        (F.col("lat_min") < F.col(lat))
        & (F.col(lat) < F.col("lat_max"))
        & (F.col("lon_min") < F.col(lon))
        & (F.col(lon) < F.col("lon_max"))
    )
    cond = (p["_bx"] == b["_bx"]) & (p["_by"] == b["_by"]) & inside
    return p.join(b, cond, "left").drop(p["_bx"]).drop(p["_by"]).drop(b["_bx"]).drop(b["_by"])


def box_edges(boxes: DataFrame, width: float = 1 / 64) -> DataFrame:
    """Ordered pairs of boxes sharing an edge segment of positive length.

    North/south neighbours meet where one's lat_max equals the other's lat_min
    and their longitude ranges overlap with positive length; east/west alike.
    To avoid pairing whole grid rows with each other, both sides are also keyed
    by the ``width``-degree bucket of the overlap's start, so each pair is
    produced exactly once and only from one bucket.
    Columns: cell_id, neighbour_id, side.
    """
    b = boxes.select("cell_id", "lat_min", "lat_max", "lon_min", "lon_max").where(
        F.col("lat_min").isNotNull() & F.col("lon_min").isNotNull()
    )

    def spread(df, lo, hi):
        return df.select("*", F.explode(F.sequence(_bucket(F.col(lo), width), _bucket(F.col(hi), width))).alias("_k"))

    def pairs(edge_a, edge_b, lo, hi, side_ab, side_ba):
        a = spread(b, lo, hi).select(
            F.col("cell_id").alias("a_id"), F.col(edge_a).alias("_e"), F.col(lo).alias("a_lo"), F.col(hi).alias("a_hi"), "_k"
        )
        c = spread(b, lo, hi).select(
            F.col("cell_id").alias("b_id"), F.col(edge_b).alias("_e"), F.col(lo).alias("b_lo"), F.col(hi).alias("b_hi"), "_k"
        )
        start = F.greatest("a_lo", "b_lo")
        j = a.join(c, ["_e", "_k"]).where(
            (F.least("a_hi", "b_hi") > start) & (F.col("a_id") != F.col("b_id")) & (_bucket(start, width) == F.col("_k"))
        )
        one = j.select(F.col("a_id").alias("cell_id"), F.col("b_id").alias("neighbour_id"), F.lit(side_ab).alias("side"))
        other = j.select(F.col("b_id").alias("cell_id"), F.col("a_id").alias("neighbour_id"), F.lit(side_ba).alias("side"))
        return one.unionByName(other)

    # a's north edge meets b's south edge: b lies north of a.
    ns = pairs("lat_max", "lat_min", "lon_min", "lon_max", "north", "south")
    ew = pairs("lon_max", "lon_min", "lat_min", "lat_max", "east", "west")
    return ns.unionByName(ew)
