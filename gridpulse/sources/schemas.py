"""Declared schemas of the inputs.

Columnar inputs (one Parquet table per input) carry a ``source_file`` column
naming the delivery file each row arrived in; the legacy delimited layouts
omit it and are described by the ``*_TEXT`` schemas.
"""

from pyspark.sql import types as T

ACTIVITY_TEXT = T.StructType(
    [
        T.StructField("square_id", T.LongType()),
        T.StructField("time_interval", T.LongType()),
        T.StructField("country_code", T.IntegerType()),
        T.StructField("sms_in_activity", T.DoubleType()),
        T.StructField("sms_out_activity", T.DoubleType()),
        T.StructField("call_in_activity", T.DoubleType()),
        T.StructField("call_out_activity", T.DoubleType()),
        T.StructField("internet_traffic_activity", T.DoubleType()),
    ]
)
ACTIVITY = T.StructType(ACTIVITY_TEXT.fields + [T.StructField("source_file", T.StringType())])

MEASURES = [
    "sms_in_activity",
    "sms_out_activity",
    "call_in_activity",
    "call_out_activity",
    "internet_traffic_activity",
]

READINGS_TEXT = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("time_instant", T.StringType()),
        T.StructField("measurement", T.DoubleType()),
    ]
)
READINGS = T.StructType(READINGS_TEXT.fields + [T.StructField("source_file", T.StringType())])

LEGEND = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("sensor_street_name", T.StringType()),
        T.StructField("sensor_lat", T.DoubleType()),
        T.StructField("sensor_long", T.DoubleType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("uom", T.StringType()),
        T.StructField("time_instant_format", T.StringType()),
    ]
)
LEGEND_TEXT = LEGEND

_RING = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
FEATURE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.StructType([T.StructField("cellId", T.LongType())])),
        T.StructField(
            "geometry",
            T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", _RING)]),
        ),
    ]
)
CRS = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.StructType([T.StructField("name", T.StringType())])),
    ]
)
# One GeoJSON FeatureCollection, as read from a .geojson file.
GEOJSON = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("crs", CRS),
        T.StructField("features", T.ArrayType(FEATURE)),
    ]
)
# The columnar grid table: one row per delivered GeoJSON file.
GRID = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("crs", CRS),
        T.StructField("features", T.ArrayType(FEATURE)),
    ]
)

# Cell report, the main output of the zone and pollution job.
REPORT = T.StructType(
    [
        T.StructField("square_id", T.LongType()),
        T.StructField("sensor_count", T.LongType()),
        T.StructField("square_pollution", T.DoubleType()),
        T.StructField("min_square_pollution", T.DoubleType()),
        T.StructField("max_square_pollution", T.DoubleType()),
        T.StructField("avg_square_pollution", T.DoubleType()),
        T.StructField("square_activity", T.DoubleType()),
        T.StructField("min_square_activity", T.DoubleType()),
        T.StructField("max_square_activity", T.DoubleType()),
        T.StructField("avg_square_activity", T.DoubleType()),
        T.StructField("square_zone_type", T.StringType()),
    ]
)

SCHEMAS = {"activity": ACTIVITY, "readings": READINGS, "legend": LEGEND, "grid": GRID}
