"""The bucketed reach join against an all-pairs check, on invented points."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridpulse.operators import spatial as SP


def brute(cells, points):
    out = set()
    for cid, xc, yc, cx, cy in cells:
        for pid, lat, lon, r in points:
            if None in (xc, yc, cx, cy, lat, lon, r):
                continue
            dx, dy = (xc - lat) * cx, (yc - lon) * cy
            if dx * dx + dy * dy < float(r) * float(r):
                out.add((cid, pid))
    return out


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_bucketed_join_equals_all_pairs(spark, seed):
    rnd = random.Random(seed)
    cells = []
    for cid in range(60):
        sx = 1 / 512 * rnd.choice([1, 1, 1, 2])
        sy = 1 / 256 * rnd.choice([1, 1, 3])
        xc, yc = 45.0 + rnd.random() * 0.05, 9.0 + rnd.random() * 0.1
        cells.append((cid, xc, yc, 235 / sx, 235 / sy))
    cells.append((999, None, 9.0, 1.0, 1.0))
    points = [(1000 + i, 45.0 + rnd.random() * 0.05, 9.0 + rnd.random() * 0.1, rnd.choice([500, 500, 800, None])) for i in range(25)]
    points.append((2000, None, 9.0, 500))
    cdf = spark.createDataFrame(cells, "square_id long, x_center double, y_center double, coeff_x double, coeff_y double")
    pdf = spark.createDataFrame(points, "sensor_id long, sensor_lat double, sensor_long double, sensor_radius int")
    widths = SP.reach_widths(cdf, 800.0)
    got = {(r[0], r[1]) for r in SP.reach_pairs(cdf, pdf, widths).select("square_id", "sensor_id").collect()}
    assert got == brute(cells, points)


def test_plain_plan_has_no_nested_loop(spark):
    cdf = spark.createDataFrame([(1, 45.0, 9.0, 120320.0, 60160.0)], "square_id long, x_center double, y_center double, coeff_x double, coeff_y double")
    pdf = spark.createDataFrame([(7, 45.0, 9.0, 500)], "sensor_id long, sensor_lat double, sensor_long double, sensor_radius int")
    plan = SP.reach_pairs(cdf, pdf, (0.01, 0.01))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_point_in_cell_edges(spark):
    boxes = spark.createDataFrame([(1, 45.0, 45.1, 9.0, 9.1), (2, 45.0, 45.1, 9.1, 9.2)], "cell_id long, lat_min double, lat_max double, lon_min double, lon_max double")
    pts = spark.createDataFrame([(1, 45.05, 9.05), (2, 45.05, 9.1), (3, 46.0, 9.0), (4, 45.0, 9.15)], "sensor_id long, sensor_lat double, sensor_long double")
    got = {r["sensor_id"]: r["cell_id"] for r in SP.point_in_cell(pts, boxes).collect()}
    assert got == {1: 1, 2: None, 3: None, 4: None}


def test_box_edges_sides(spark):
    # Three cells in a row and one above the middle one.
    boxes = spark.createDataFrame(
        [(1, 0.0, 1.0, 0.0, 1.0), (2, 0.0, 1.0, 1.0, 2.0), (3, 0.0, 1.0, 2.0, 3.0), (4, 1.0, 2.0, 1.0, 2.0), (5, 1.0, 2.0, 3.0, 4.0)],
        "cell_id long, lat_min double, lat_max double, lon_min double, lon_max double",
    )
    got = {(r[0], r[1], r[2]) for r in SP.box_edges(boxes, width=0.5).collect()}
    assert got == {
        (1, 2, "east"), (2, 1, "west"), (2, 3, "east"), (3, 2, "west"),
        (2, 4, "north"), (4, 2, "south"),
    }
