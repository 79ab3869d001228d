"""Grid jobs: cells from GeoJSON, flattening, geometry, adjacency, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import DEFAULT
from gridpulse.functions.activity import row_total
from gridpulse.operators import grid as GR
from gridpulse.operators import spatial as SP
from gridpulse.operators.reshape import flatten_nested, pivot_vertices
from gridpulse.sources import read_table

# One row per feature with its 1-based position, as DuckDB SQL over ``grid``.
FEATURES_SQL = """
SELECT file_name, unnest(features) AS f, generate_subscripts(features, 1) AS pos FROM grid
"""

GRID_CELLS_SQL = f"""
WITH f AS ({FEATURES_SQL}),
p AS (SELECT f.properties.cellId AS cell_id, f.geometry AS g,
             row_number() OVER (PARTITION BY f.properties.cellId ORDER BY file_name, pos) AS rn
      FROM f WHERE f.properties.cellId IS NOT NULL)
SELECT cell_id,
       g.coordinates[1][1][2] AS x1, g.coordinates[1][1][1] AS y1,
       g.coordinates[1][2][2] AS x2, g.coordinates[1][2][1] AS y2,
       g.coordinates[1][3][2] AS x3, g.coordinates[1][3][1] AS y3,
       g.coordinates[1][4][2] AS x4, g.coordinates[1][4][1] AS y4,
       g.coordinates[1][5][2] AS x5, g.coordinates[1][5][1] AS y5
FROM p WHERE rn = 1
"""

CELL_GEOMETRY_SQL = f"""
WITH f AS ({FEATURES_SQL}),
p AS (SELECT f.properties.cellId AS cell_id, f.geometry AS g,
             row_number() OVER (PARTITION BY f.properties.cellId ORDER BY file_name, pos) AS rn
      FROM f WHERE f.properties.cellId IS NOT NULL),
c AS ({GRID_CELLS_SQL}),
v AS (SELECT cell_id, CASE WHEN g IS NULL OR g.coordinates IS NULL THEN NULL
                           ELSE coalesce(len(g.coordinates[1]), 0) END::INTEGER AS vertex_count
      FROM p WHERE rn = 1)
SELECT cell_id, (x1 + x3) / 2 AS x_center, (y1 + y3) / 2 AS y_center,
       CASE WHEN x1 = x3 THEN NULL ELSE 235.0::DOUBLE / abs(x1 - x3) END AS coeff_x,
       CASE WHEN y1 = y3 THEN NULL ELSE 235.0::DOUBLE / abs(y1 - y3) END AS coeff_y,
       least(x1, x2, x3, x4, x5) AS lat_min, greatest(x1, x2, x3, x4, x5) AS lat_max,
       least(y1, y2, y3, y4, y5) AS lon_min, greatest(y1, y2, y3, y4, y5) AS lon_max,
       vertex_count
FROM c JOIN v USING (cell_id)
"""

GRID_QUALITY_REPORT_SQL = f"""
WITH f AS ({FEATURES_SQL}),
k AS (SELECT file_name, pos, f.properties.cellId AS cell_id,
             row_number() OVER (PARTITION BY f.properties.cellId ORDER BY file_name, pos) AS occurrence
      FROM f WHERE f.properties.cellId IS NOT NULL),
q AS (SELECT f.file_name,
             count(f.f) AS features,
             count(*) FILTER (WHERE f.f IS NOT NULL AND (f.f.properties IS NULL OR f.f.properties.cellId IS NULL))
               AS null_cell_id,
             count(*) FILTER (WHERE f.f IS NOT NULL AND (f.f.geometry IS NULL OR f.f.geometry.coordinates IS NULL))
               AS null_geometry,
             count(*) FILTER (WHERE f.f.geometry IS NOT NULL AND f.f.geometry.coordinates IS NOT NULL
                   AND (f.f.geometry.coordinates[1] IS NULL OR len(f.f.geometry.coordinates[1]) <> 5
                        OR f.f.geometry.coordinates[1][1] IS DISTINCT FROM f.f.geometry.coordinates[1][5]))
               AS bad_ring,
             count(*) FILTER (WHERE k.occurrence > 1) AS repeated_cell_id
      FROM f LEFT JOIN k ON f.file_name = k.file_name AND f.pos = k.pos
      GROUP BY f.file_name)
SELECT g.file_name, coalesce(q.features, 0) AS features, coalesce(q.null_cell_id, 0) AS null_cell_id,
       coalesce(q.null_geometry, 0) AS null_geometry, coalesce(q.bad_ring, 0) AS bad_ring,
       coalesce(q.repeated_cell_id, 0) AS repeated_cell_id
FROM grid g LEFT JOIN q ON g.file_name = q.file_name
"""


CELLS_WITHOUT_GEOMETRY_SQL = f"""
WITH c AS ({GRID_CELLS_SQL}),
a AS (SELECT square_id, count(*) AS rows,
             sum(coalesce(sms_in_activity, 0) + coalesce(sms_out_activity, 0) + coalesce(call_in_activity, 0)
                 + coalesce(call_out_activity, 0) + coalesce(internet_traffic_activity, 0)) AS total_activity
      FROM activity WHERE square_id IS NOT NULL GROUP BY square_id)
SELECT a.square_id,
       CASE WHEN c.cell_id IS NULL THEN 'missing' ELSE 'null geometry' END AS reason, rows, total_activity
FROM a LEFT JOIN c ON a.square_id = c.cell_id
WHERE c.cell_id IS NULL OR (x1 IS NULL AND y1 IS NULL AND x2 IS NULL AND y2 IS NULL AND x3 IS NULL AND y3 IS NULL
                            AND x4 IS NULL AND y4 IS NULL AND x5 IS NULL AND y5 IS NULL)
"""

# Bounding boxes of cells with at least one vertex.
BOXES_SQL = f"""
SELECT cell_id, least(x1, x2, x3, x4, x5) AS lat_min, greatest(x1, x2, x3, x4, x5) AS lat_max,
       least(y1, y2, y3, y4, y5) AS lon_min, greatest(y1, y2, y3, y4, y5) AS lon_max
FROM ({GRID_CELLS_SQL}) WHERE least(x1, x2, x3, x4, x5) IS NOT NULL AND least(y1, y2, y3, y4, y5) IS NOT NULL
"""

SENSOR_HOME_CELL_SQL = f"""
WITH p AS (SELECT DISTINCT sensor_id, sensor_lat, sensor_long FROM legend
           WHERE sensor_lat IS NOT NULL AND sensor_long IS NOT NULL)
SELECT p.sensor_id, p.sensor_lat, p.sensor_long, b.cell_id
FROM p LEFT JOIN ({BOXES_SQL}) b
  ON b.lat_min < p.sensor_lat AND p.sensor_lat < b.lat_max AND b.lon_min < p.sensor_long AND p.sensor_long < b.lon_max
"""

CELL_NEIGHBOURS_SQL = f"""
WITH b AS ({BOXES_SQL})
SELECT a.cell_id, c.cell_id AS neighbour_id,
       CASE WHEN c.lat_min = a.lat_max AND least(a.lon_max, c.lon_max) > greatest(a.lon_min, c.lon_min) THEN 'north'
            WHEN c.lat_max = a.lat_min AND least(a.lon_max, c.lon_max) > greatest(a.lon_min, c.lon_min) THEN 'south'
            WHEN c.lon_min = a.lon_max THEN 'east' ELSE 'west' END AS side
FROM b a JOIN b c ON a.cell_id <> c.cell_id AND (
      ((c.lat_min = a.lat_max OR c.lat_max = a.lat_min) AND least(a.lon_max, c.lon_max) > greatest(a.lon_min, c.lon_min))
   OR ((c.lon_min = a.lon_max OR c.lon_max = a.lon_min) AND least(a.lat_max, c.lat_max) > greatest(a.lat_min, c.lat_min)))
"""


def grid_cells_by_pivot(grid: DataFrame) -> DataFrame:
    """Grid cells through numbered coordinate values pivoted to ten columns.

    Each kept feature's ring is exploded to positions and values, numbered
    1..10 from the array positions (position p, value v: 2p + v + 1), and
    pivoted with explicit pivot values, so no job runs to discover them.
    """
    feats = GR.features(grid).where(F.col("cell_id").isNotNull())
    first = feats.groupBy("cell_id").agg(F.min_by("ring", F.struct("file_name", "pos")).alias("ring"))
    positions = first.select("cell_id", F.posexplode_outer("ring").alias("p", "xy"))
    values = positions.select("cell_id", "p", F.posexplode_outer("xy").alias("v", "coordinates"))
    numbered = values.select("cell_id", (F.col("p") * 2 + F.col("v") + 1).alias("rn"), "coordinates")
    return pivot_vertices(numbered, "cell_id", "rn", "coordinates").select("cell_id", *GR.VERTEX_COLUMNS)


def pivot_vertices_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells by exploding and pivoting coordinate values."""
    return grid_cells_by_pivot(read_table(spark, data_dir, "grid"))


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per grid cell id with its first five ring vertices."""
    return GR.grid_cells(read_table(spark, data_dir, "grid"))


def flatten_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid table with every array exploded and every struct expanded."""
    return flatten_nested(read_table(spark, data_dir, "grid"))


def cell_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre, scale, bounding box and ring size of every grid cell."""
    return GR.cell_geometry(read_table(spark, data_dir, "grid"), DEFAULT)


def cells_without_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active cells missing from the grid or with an all-null ring."""
    act = read_table(spark, data_dir, "activity").where(F.col("square_id").isNotNull())
    per_cell = act.groupBy("square_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row_total()).alias("total_activity")
    )
    cells = GR.grid_cells(read_table(spark, data_dir, "grid"))
    all_null = F.lit(True)
    for c in GR.VERTEX_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    cells = cells.select("cell_id", all_null.alias("_empty"))
    j = per_cell.join(cells, per_cell["square_id"] == cells["cell_id"], "left")
    reason = F.when(F.col("cell_id").isNull(), F.lit("missing")).when(F.col("_empty"), F.lit("null geometry"))
    return j.select("square_id", reason.alias("reason"), "rows", "total_activity").where(F.col("reason").isNotNull())


def grid_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid file: feature count and counts of each geometry defect."""
    grid = read_table(spark, data_dir, "grid")
    feats = grid.select("file_name", F.posexplode("features").alias("pos", "f"))
    cid = F.col("f.properties.cellId")
    first_seen = (
        feats.where(cid.isNotNull())
        .groupBy(cid.alias("cell_id"))
        .agg(F.min(F.struct("file_name", "pos")).alias("first"))
    )
    keyed = feats.join(first_seen, cid == first_seen["cell_id"], "left")
    geom = F.col("f.geometry")
    ring = F.get(geom.getField("coordinates"), 0)
    has_geom = geom.isNotNull() & geom.getField("coordinates").isNotNull()
    bad_ring = has_geom & (
        ring.isNull() | (F.size(ring) != 5) | ~F.get(ring, 0).eqNullSafe(F.get(ring, F.size(ring) - 1))
    )
    repeated = cid.isNotNull() & (F.struct("file_name", "pos") != F.col("first"))
    per_file = keyed.groupBy("file_name").agg(
        F.count("f").alias("features"),
        F.count_if(F.col("f").isNotNull() & (F.col("f.properties").isNull() | cid.isNull())).alias("null_cell_id"),
        F.count_if(F.col("f").isNotNull() & ~has_geom).alias("null_geometry"),
        F.count_if(bad_ring).alias("bad_ring"),
        F.count_if(repeated).alias("repeated_cell_id"),
    )
    files = grid.select("file_name")
    j = files.join(per_file, "file_name", "left")
    return j.select(
        "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("features", "null_cell_id", "null_geometry", "bad_ring", "repeated_cell_id")],
    )


def boxes(grid: DataFrame) -> DataFrame:
    cells = GR.grid_cells(grid)
    return cells.select("cell_id", *GR.bounding_box()).where(F.col("lat_min").isNotNull())


def cell_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge-adjacent neighbours of every grid cell, with the side they lie on."""
    return SP.box_edges(boxes(read_table(spark, data_dir, "grid")))


def sensor_home_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each registered sensor position, the grid cell strictly containing it."""
    legend = read_table(spark, data_dir, "legend")
    pts = (
        legend.where(F.col("sensor_lat").isNotNull() & F.col("sensor_long").isNotNull())
        .select("sensor_id", "sensor_lat", "sensor_long")
        .distinct()
    )
    matched = SP.point_in_cell(pts, boxes(read_table(spark, data_dir, "grid")))
    return matched.select("sensor_id", "sensor_lat", "sensor_long", "cell_id")
