"""Sensor readings: registry filtering, unit conversion and pre-aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.config import DEFAULT, JobConfig
from gridpulse.functions import timeparse as TP
from gridpulse.functions import units as U

NORMALISED_COLUMNS = [
    "sensor_id",
    "time_instant",
    "measurement",
    "sensor_street_name",
    "sensor_lat",
    "sensor_long",
    "sensor_type",
    "uom",
    "time_instant_format",
    "sensor_radius",
]
LEGEND_ATTRIBUTES = [
    "sensor_street_name",
    "sensor_lat",
    "sensor_long",
    "sensor_type",
    "uom",
    "time_instant_format",
]


def usable_lines(legend: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Registry lines whose type is not null and not excluded."""
    return legend.where(U.usable_type(F.col("sensor_type"), cfg))


def normalised_readings(readings: DataFrame, legend: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Each reading paired with every usable registry line of its sensor.

    The measurement is converted by the line's unit and a reach radius added.
    Spark broadcasts the registry when its size estimate allows, otherwise it
    plans a sort-merge join.
    """
    lines = usable_lines(legend, cfg).select("sensor_id", *LEGEND_ATTRIBUTES)
    joined = readings.select("sensor_id", "time_instant", "measurement").join(lines, "sensor_id")
    return joined.select(
        "sensor_id",
        "time_instant",
        U.convert(F.col("measurement"), F.col("uom"), cfg).alias("measurement"),
        "sensor_street_name",
        "sensor_lat",
        "sensor_long",
        "sensor_type",
        "uom",
        "time_instant_format",
        U.sensor_radius(F.col("sensor_id"), cfg).alias("sensor_radius"),
    )


def normalised_readings_timed(readings: DataFrame, legend: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Normalised readings plus ``reading_time``: the time parsed with the
    line's own pattern, as UTC; rows whose time does not match are dropped."""
    lines = usable_lines(legend, cfg).select("sensor_id", *LEGEND_ATTRIBUTES)
    joined = readings.select("sensor_id", "time_instant", "measurement").join(lines, "sensor_id")
    parsed = joined.withColumn(
        "reading_time", TP.parse_reading_time(F.col("time_instant"), F.col("time_instant_format"))
    ).where(F.col("reading_time").isNotNull())
    return parsed.select(
        "sensor_id",
        "time_instant",
        "reading_time",
        U.convert(F.col("measurement"), F.col("uom"), cfg).alias("value"),
        "sensor_lat",
        "sensor_long",
        "sensor_type",
        "uom",
        U.sensor_radius(F.col("sensor_id"), cfg).alias("sensor_radius"),
    )


def reading_stats_by_sensor(readings: DataFrame, cfg: JobConfig = DEFAULT, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per sensor id and ``keys``: row count, non-null count, min, max and one converted sum
    per known unit, each conversion applied row by row before summing."""
    m = F.col("measurement")
    sums = [
        F.sum(m * F.lit(mul) / F.lit(div)).alias(f"_sum{i}") for i, (_, mul, div) in enumerate(cfg.unit_factors)
    ]
    return readings.groupBy(*keys, "sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(m).alias("_values"),
        F.min(m).alias("_min"),
        F.max(m).alias("_max"),
        *sums,
    )


def merge_sensor_stats(parts: DataFrame) -> DataFrame:
    """Statistics per sensor of all readings, from those of disjoint parts of them."""
    merge = {"_min": F.min, "_max": F.max}
    return parts.groupBy("sensor_id").agg(*[merge.get(c, F.sum)(c).alias(c) for c in parts.columns if c != "sensor_id"])


def line_stats_from_sensor_stats(stats: DataFrame, legend: DataFrame, cfg: JobConfig = DEFAULT, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per-line statistics from per-sensor reading statistics (see below), with the columns ``keys`` of the lines."""
    lines = usable_lines(legend, cfg).select(*keys, "sensor_id", "sensor_lat", "sensor_long", "sensor_type", "uom")
    joined = lines.join(stats, "sensor_id")
    uom = F.col("uom")
    sum_value = None
    for i, (unit, _, _) in enumerate(cfg.unit_factors):
        s = F.col(f"_sum{i}")
        sum_value = F.when(uom == unit, s) if sum_value is None else sum_value.when(uom == unit, s)
    return joined.select(
        *keys,
        "sensor_id",
        "sensor_lat",
        "sensor_long",
        "sensor_type",
        "uom",
        U.sensor_radius(F.col("sensor_id"), cfg).alias("sensor_radius"),
        "rows",
        F.when(U.convertible_unit(uom, cfg), F.col("_values")).otherwise(F.lit(0)).cast("long").alias("value_rows"),
        sum_value.alias("sum_value"),
        U.convert(F.col("_min"), uom, cfg).alias("min_value"),
        U.convert(F.col("_max"), uom, cfg).alias("max_value"),
    )


def sensor_line_stats(readings: DataFrame, legend: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """One row per usable registry line of a sensor that has readings.

    Readings are reduced to one row per sensor before the registry join, so
    the join and the spatial match see registry-sized inputs only. Columns:
    sensor_id, sensor_lat, sensor_long, sensor_type, uom, sensor_radius,
    rows (reading rows), value_rows (non-null converted values), sum_value,
    min_value, max_value. Conversions are increasing, so the converted minimum
    is the conversion of the minimum.
    """
    return line_stats_from_sensor_stats(reading_stats_by_sensor(readings, cfg), legend, cfg)


def sensor_format(legend: DataFrame) -> DataFrame:
    """Per sensor id: its single time pattern, or null with ``format_ok`` false
    when its lines carry a null pattern or disagree."""
    fmt = F.col("time_instant_format")
    agg = legend.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(fmt).alias("_with_fmt"),
        F.count_distinct(fmt).alias("_fmts"),
        F.max(fmt).alias("_fmt"),
    )
    ok = (F.col("_lines") == F.col("_with_fmt")) & (F.col("_fmts") == 1)
    return agg.select("sensor_id", ok.alias("format_ok"), F.when(ok, F.col("_fmt")).alias("time_format"))


def classify_readings(readings: DataFrame, legend: DataFrame) -> DataFrame:
    """Readings with ``reading_time`` and ``reason`` (null when accepted).

    Reasons, tested in order: 'unknown sensor', 'unknown format', 'bad time'.
    """
    fmts = sensor_format(legend)
    joined = readings.join(fmts, "sensor_id", "left")
    parsed = TP.parse_reading_time(F.col("time_instant"), F.col("time_format"))
    reason = (
        F.when(F.col("format_ok").isNull(), F.lit("unknown sensor"))
        .when(~F.col("format_ok"), F.lit("unknown format"))
        .when(parsed.isNull(), F.lit("bad time"))
    )
    return joined.select(*readings.columns, parsed.alias("reading_time"), reason.alias("reason"))


def sensor_registry(legend: DataFrame) -> DataFrame:
    """One row per sensor id with its line and version counts.

    Attributes are kept only when all its lines agree (nulls equal nulls).
    """
    line = F.struct(*[F.col(c) for c in LEGEND_ATTRIBUTES])
    per_version = legend.groupBy("sensor_id", line.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    agg = per_version.groupBy("sensor_id").agg(
        F.sum("n").alias("line_count"),
        F.count(F.lit(1)).alias("version_count"),
        F.max("v").alias("v"),
    )
    conflict = F.col("version_count") > 1
    return agg.select(
        "sensor_id",
        F.col("line_count").cast("long").alias("line_count"),
        "version_count",
        conflict.alias("conflict"),
        *[F.when(~conflict, F.col("v").getField(c)).alias(c) for c in LEGEND_ATTRIBUTES],
    )
