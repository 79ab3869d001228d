"""Delimited-text and GeoJSON readers in the legacy file layouts.

Activity files are tab-separated, readings and the legend comma-separated;
none has a header and ``\\N`` marks a null, so empty text stays text. Grid files are multi-line GeoJSON
FeatureCollections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.sources import schemas

NULL_TOKEN = r"\N"


def scan_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = "\t",
    fmt: str = "csv",
    header: bool = False,
    free_text: bool = False,
) -> DataFrame:
    """Read a path or glob of delimited text with a declared schema.

    A field that does not parse becomes null; the row's other fields stay.
    ``free_text`` is for files whose quoted fields may hold line breaks and
    doubled quotes. Each is then read by one task.
    """
    quoted = {"multiLine": True, "lineSep": "\n", "escape": '"'} if free_text else {}
    return (
        spark.read.format(fmt)
        .options(**quoted)
        .schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("nullValue", NULL_TOKEN)
        .option("mode", "PERMISSIVE")
        .load(path)
    )


def scan_delimited_untyped(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read delimited text without a schema: string columns ``_c0 ... _cN``."""
    return (
        spark.read.option("sep", sep)
        .option("header", False)
        .option("nullValue", NULL_TOKEN)
        .option("inferSchema", False)
        .csv(path)
    )


def scan_json_multiline(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read whole-file JSON documents; infers the schema when none is given.

    Each file is parsed by one task, so large inputs should come as many files.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_activity(spark: SparkSession, path: str) -> DataFrame:
    return scan_delimited(spark, path, schemas.ACTIVITY_TEXT, sep="\t")


def scan_readings(spark: SparkSession, path: str) -> DataFrame:
    return scan_delimited(spark, path, schemas.READINGS_TEXT, sep=",", free_text=True)


def scan_legend(spark: SparkSession, path: str) -> DataFrame:
    return scan_delimited(spark, path, schemas.LEGEND_TEXT, sep=",", free_text=True)


def scan_geojson(spark: SparkSession, path: str) -> DataFrame:
    """GeoJSON files to the grid table layout, one row per file."""
    df = scan_json_multiline(spark, path, schemas.GEOJSON)
    return df.select(
        F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1).alias("file_name"), "type", "crs", "features"
    )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a table to SQL under ``name``; reruns replace the view."""
    df.createOrReplaceTempView(name)
    return df
