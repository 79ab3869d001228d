"""The cell report as a GeoJSON map layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.operators import grid as GR
from gridpulse.plans.report import report_frame
from gridpulse.session import fresh_dir, output_dir
from gridpulse.sources import read_table
from gridpulse.sources.schemas import REPORT
from gridpulse.sources.text import scan_json_multiline

PROPERTIES = ["square_id", "square_zone_type", "sensor_count", "square_pollution", "avg_square_pollution", "square_activity"]
# Features in a file on average; a map loads and draws a file at a time.
FILE_FEATURES = 5000


def closed_ring(ring: Column) -> Column:
    """Longitude and latitude of a ring's positions, the first one repeated at the end.

    Null for a ring with a position that lacks either, or of fewer than four
    positions once closed.
    """
    positions = F.transform(ring, lambda p: F.slice(p, 1, 2))
    whole = F.forall(ring, lambda p: F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull())
    last = F.element_at(positions, -1)
    closed = F.when(F.get(positions, 0) == last, positions).otherwise(F.concat(positions, F.slice(positions, 1, 1)))
    return F.when(whole & (F.size(ring) > 0), F.when(F.size(closed) >= 4, closed))


def write_features(cells: DataFrame, path: str, features: int = FILE_FEATURES) -> str:
    """Write one feature per row: ``ring`` as its polygon, all other columns as its properties.

    Every file is a complete FeatureCollection. An earlier layer at ``path``
    is replaced.
    """
    spark = cells.sparkSession
    folder = fresh_dir(spark, "map-layer")
    cells.write.parquet(folder)
    saved = spark.read.schema(cells.schema).parquet(folder)
    geometry = F.when(F.col("ring").isNotNull(), F.struct(F.lit("Polygon").alias("type"), F.array("ring").alias("coordinates")))
    properties = F.struct(*[c for c in cells.columns if c != "ring"])
    feature = F.struct(F.lit("Feature").alias("type"), properties.alias("properties"), geometry.alias("geometry"))
    files = saved.count() // features + 1
    dealt = saved.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"), F.pmod(F.xxhash64("square_id"), F.lit(files)).alias("file"))
    texts = dealt.groupBy("file").agg(F.array_join(F.collect_list("feature"), ",\n").alias("features"))
    whole = F.concat(F.lit('{"type":"FeatureCollection","features":[\n'), "features", F.lit("\n]}"))
    # One row, and so one document, per file.
    texts.select(whole.alias("value")).write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)
    return path


def read_features(spark: SparkSession, path: str, properties: T.StructType) -> DataFrame:
    """Rows of a layer: the properties, and the polygon's ring."""
    geometry = T.StructType([T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))])
    feature = T.StructType([T.StructField("properties", properties), T.StructField("geometry", geometry)])
    collections = scan_json_multiline(spark, path, T.StructType([T.StructField("features", T.ArrayType(feature))]))
    return collections.select(F.explode("features").alias("f")).select("f.properties.*", F.get("f.geometry.coordinates", 0).alias("ring"))


def report_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cell report for maps, one polygon per cell; returns the layer as read back."""
    rings = GR.cell_rings(read_table(spark, data_dir, "grid")).select(F.col("cell_id").alias("square_id"), closed_ring(F.col("ring")).alias("ring"))
    report = report_frame(spark, data_dir, job="report_map_layer").select(*PROPERTIES)
    path = write_features(report.join(rings, "square_id", "left"), f"{output_dir(spark, 'report_map_layer')}/layer")
    return read_features(spark, path, T.StructType([REPORT[c] for c in PROPERTIES]))
