"""Sensor registry rules: excluded types, unit conversion, reach radius."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.config import JobConfig


def usable_type(sensor_type: Column, cfg: JobConfig) -> Column:
    """False for null types and for excluded types (exact match)."""
    return sensor_type.isNotNull() & ~sensor_type.isin(*cfg.excluded_sensor_types)


def convertible_unit(uom: Column, cfg: JobConfig) -> Column:
    return F.coalesce(uom.isin(*[u for u, _, _ in cfg.unit_factors]), F.lit(False))


def convert(measurement: Column, uom: Column, cfg: JobConfig) -> Column:
    """Measurement converted by its unit; unknown or null units give null."""
    expr = None
    for unit, mul, div in cfg.unit_factors:
        value = measurement * F.lit(mul) / F.lit(div)
        expr = F.when(uom == unit, value) if expr is None else expr.when(uom == unit, value)
    return expr


def sensor_radius(sensor_id: Column, cfg: JobConfig) -> Column:
    """Reach radius in metres for positive ids; null (reaches nothing) otherwise."""
    return F.when(sensor_id > 0, F.lit(cfg.sensor_radius_m))
