"""Cell centre, metres-per-degree scale and the reach test.

``x`` is latitude and ``y`` longitude; vertices are numbered along the ring.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.config import JobConfig


def _c(name):
    return F.col(name) if isinstance(name, str) else name


def cell_center(cfg: JobConfig) -> tuple[Column, Column]:
    """(x_center, y_center). Corrected: opposite corners 1 and 3 on both axes.

    Literal: latitude from vertices 1 and 2, longitude from 1 and 3.
    """
    x_other = "x2" if cfg.literal else "x3"
    return (
        (F.col("x1") + F.col(x_other)) / F.lit(2),
        (F.col("y1") + F.col("y3")) / F.lit(2),
    )


def metres_per_degree(a: Column, b: Column, side_m: float, literal: bool = False) -> Column:
    """``side / |a - b|``. Equal inputs give null (literal: 0); null gives null."""
    diff = F.abs(a - b)
    zero = F.lit(0.0) if literal else F.lit(None).cast("double")
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).when(diff == 0, zero).otherwise(
        F.lit(side_m) / diff
    )


def cell_scale(cfg: JobConfig) -> tuple[Column, Column]:
    """(coeff_x, coeff_y), metres per degree of latitude and longitude."""
    x_other = "x2" if cfg.literal else "x3"
    return (
        metres_per_degree(F.col("x1"), F.col(x_other), cfg.cell_side_m, cfg.literal),
        metres_per_degree(F.col("y1"), F.col("y3"), cfg.cell_side_m, cfg.literal),
    )


def squared_distance(xc, yc, cx, cy, lat, lon, literal: bool = False) -> Column:
    """Planar squared distance in metres between a cell centre and a point.

    The literal form is the legacy expression, which is not a distance:
    ``(xc - lat)^2 * cx^2 + (yc - lon) * (xc - lon) * cy^2``.
    """
    xc, yc, cx, cy, lat, lon = map(_c, (xc, yc, cx, cy, lat, lon))
    if literal:
        return (xc - lat) * (xc - lat) * (cx * cx) + (yc - lon) * (xc - lon) * (cy * cy)
    dx = (xc - lat) * cx
    dy = (yc - lon) * cy
    return dx * dx + dy * dy
