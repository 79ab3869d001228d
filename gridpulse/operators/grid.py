"""Grid cells from GeoJSON feature collections, and their geometry.

A grid row is one delivered file holding a FeatureCollection. Cells are taken
straight from array positions (no exploding of coordinates, no pivot), so the
only shuffle is the deduplication of cell ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.config import DEFAULT, JobConfig
from gridpulse.functions import geometry as G

VERTEX_COLUMNS = [f"{a}{i}" for i in range(1, 6) for a in ("x", "y")]
X_COLUMNS = [f"x{i}" for i in range(1, 6)]
Y_COLUMNS = [f"y{i}" for i in range(1, 6)]


def features(grid: DataFrame) -> DataFrame:
    """One row per feature: file_name, pos (0-based), cell_id, geometry, ring."""
    exploded = grid.select("file_name", F.posexplode("features").alias("pos", "f"))
    return exploded.select(
        "file_name",
        "pos",
        F.col("f.properties.cellId").alias("cell_id"),
        F.col("f.geometry").alias("geometry"),
        F.get(F.col("f.geometry.coordinates"), 0).alias("ring"),
    )


def cell_rings(grid: DataFrame) -> DataFrame:
    """(cell_id, geometry, ring) of each distinct cell, of the feature that stands for it.

    That is the one in the smallest file name, then at the earliest position.
    """
    feats = features(grid).where(F.col("cell_id").isNotNull())
    picked = feats.groupBy("cell_id").agg(F.min_by(F.struct("geometry", "ring"), F.struct("file_name", "pos")).alias("g"))
    return picked.select("cell_id", "g.geometry", "g.ring")


def grid_cells(grid: DataFrame, with_ring: bool = False) -> DataFrame:
    """One row per distinct cell id with its first five ring vertices.

    ``x_i`` is the latitude and ``y_i`` the longitude of position i.
    """
    picked = cell_rings(grid)
    cols = [F.col("cell_id")]
    for i in range(5):
        position = F.get(F.col("ring"), i)
        cols.append(F.get(position, 1).alias(f"x{i + 1}"))
        cols.append(F.get(position, 0).alias(f"y{i + 1}"))
    if with_ring:
        cols.append(
            F.when(F.col("geometry").isNull() | F.col("geometry.coordinates").isNull(), F.lit(None))
            .otherwise(F.coalesce(F.size(F.col("ring")), F.lit(0)))
            .cast("int")
            .alias("vertex_count")
        )
    return picked.select(*cols)


def bounding_box() -> list:
    """lat_min, lat_max, lon_min, lon_max over the non-null vertices."""
    xs = [F.col(c) for c in X_COLUMNS]
    ys = [F.col(c) for c in Y_COLUMNS]
    return [
        F.least(*xs).alias("lat_min"),
        F.greatest(*xs).alias("lat_max"),
        F.least(*ys).alias("lon_min"),
        F.greatest(*ys).alias("lon_max"),
    ]


def with_center_and_scale(cells: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    xc, yc = G.cell_center(cfg)
    cx, cy = G.cell_scale(cfg)
    return cells.withColumns({"x_center": xc, "y_center": yc, "coeff_x": cx, "coeff_y": cy})


def cell_geometry(grid: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Centre, scale, bounding box and ring size of every grid cell."""
    cells = with_center_and_scale(grid_cells(grid, with_ring=True), cfg)
    return cells.select(
        "cell_id", "x_center", "y_center", "coeff_x", "coeff_y", *bounding_box(), "vertex_count"
    )


def zones_with_geometry(zones: DataFrame, cells: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Left-join zoned cells to grid cells; add centre and metres per degree."""
    g = cells.select("cell_id", *VERTEX_COLUMNS)
    joined = zones.join(g, zones["square_id"] == g["cell_id"], "left")
    ordered = [*zones.columns, "cell_id", *VERTEX_COLUMNS]
    return with_center_and_scale(joined.select(*ordered), cfg)


def flatten_geojson(grid: DataFrame) -> DataFrame:
    """The grid table flattened to scalar columns (see reshape.flatten_nested)."""
    from gridpulse.operators.reshape import flatten_nested

    return flatten_nested(grid)
