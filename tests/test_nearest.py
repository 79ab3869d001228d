"""The widening search for the nearest point, against all distances."""

import random

from pyspark.sql import functions as F

from gridpulse.operators.spatial import nearest_pairs


def test_nearest_point_of_every_cell(spark):
    random.seed(3)
    # Made-up positions: two towns with many sensors, cells there and far away, and two sensors at one place.
    points = [(i, 45 + random.random() / 50 + (i % 2), 9 + random.random() / 50) for i in range(3000)]
    points.append((-5, *points[10][1:]))
    cells = [(i, 45 + random.random() * 3, 9 + random.random() * 3, 111_000.0, 78_000.0) for i in range(150)]
    cells.append((150, points[10][1], points[10][2], 111_000.0, 78_000.0))
    pairs = nearest_pairs(
        spark.createDataFrame(cells, "cell_id long, x_center double, y_center double, coeff_x double, coeff_y double"),
        spark.createDataFrame(points, "sensor_id long, sensor_lat double, sensor_long double"),
        200.0,
    )
    best = pairs.groupBy("cell_id").agg(F.min(F.struct("d2", "sensor_id")).alias("b"), F.count("*").alias("n"))
    got = {r.cell_id: (r.b.sensor_id, r.n) for r in best.collect()}
    want = {c: min((((x - a) * cx) ** 2 + ((y - o) * cy) ** 2, s) for s, a, o in points)[1] for c, x, y, cx, cy in cells}
    assert {c: s for c, (s, _) in got.items()} == want
    assert got[150][0] == -5


def test_no_points(spark):
    cells = spark.createDataFrame([(1, 45.0, 9.0, 1.0, 1.0)], "cell_id long, x_center double, y_center double, coeff_x double, coeff_y double")
    points = spark.createDataFrame([], "sensor_id long, sensor_lat double, sensor_long double")
    assert nearest_pairs(cells, points, 200.0).count() == 0
