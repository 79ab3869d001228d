"""Column functions on small rows built here, odd values included."""

import math

import pytest
from pyspark.sql import functions as F

from gridpulse.config import DEFAULT, LITERAL_CONFIG
from gridpulse.functions import activity as A
from gridpulse.functions import geometry as G
from gridpulse.functions import time as TM
from gridpulse.functions import units as U


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_time_of_day_zones(spark):
    got = one(spark, TM.time_of_day(F.col("t")), "t long", [(1383296400999,)])
    assert got == ["09:00:00"]
    got = one(spark, TM.time_of_day(F.col("t"), "Europe/Rome"), "t long", [(1383296400999,)])
    assert got == ["10:00:00"]


def test_bands_edges(spark):
    day = 1383264000000
    times = [day + s * 1000 for s in (0, 32399, 32400, 61199, 61200, 61200 + 1, 86399)] + [-1, None]
    got = one(spark, TM.band_of(F.col("t"), 9 * 3600, 17 * 3600), "t long", [(t,) for t in times])
    assert got == ["living", "living", "working", "working", "living", "living", "living", "living", "living"]
    lit = one(spark, TM.literal_bands(F.col("t"), 9 * 3600, 17 * 3600), "t long", [(day + s * 1000 + 999,) for s in (0, 32400, 61200, 61201)])
    assert lit == [["living"], ["working", "living"], ["working"], []]


def test_utc_date_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = one(spark, TM.utc_date(F.col("t")), "t long", [(1383264000000,), (1383263999999,), (-1,)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [str(d) for d in got] == ["2013-11-01", "2013-10-31", "1969-12-31"]


def test_label_by_thresholds(spark):
    vals = [1.0, 2.0, 24.0, 54.0, 55.0, None, float("nan")]
    expr = A.label_by_thresholds(F.col("v"), F.lit(2.0), F.lit(24.0), F.lit(54.0))
    assert one(spark, expr, "v double", [(v,) for v in vals]) == ["none", "living", "working", "working", "none", "none", "none"]


def test_majority_label(spark):
    rows = [(2, 1), (1, 1), (0, 0)]
    assert one(spark, A.majority_label(F.col("l"), F.col("w")), "l long, w long", rows) == ["living", "working", "none"]
    assert one(spark, A.majority_label(F.col("l"), F.col("w"), True), "l long, w long", rows) == ["living", "working", "working"]


def test_unit_conversion(spark):
    rows = [(7.0, "mg/m3"), (0.5, "g/m"), (50.0, "ppb"), (30.0, "ug/m3"), (1.0, None), (None, "ppb"), (-9999.0, "mg/m3"), (1.0, "MG/M3")]
    got = one(spark, U.convert(F.col("m"), F.col("u"), DEFAULT), "m double, u string", rows)
    assert got[:3] == [7.0 / 1000, 0.5 * 100, 50.0 * 0.12 / 1e9]
    assert got[3:6] == [None, None, None]
    assert got[6] == -9999.0 / 1000 and got[7] is None


def test_usable_types(spark):
    rows = [("Ozone",), ("Ozono",), (None,), ("ozone",), (" NO2",)]
    assert one(spark, U.usable_type(F.col("t"), DEFAULT), "t string", rows) == [False, False, False, True, True]


def test_centre_and_scale_ignore_ring_start(spark):
    # A cell with its ring starting at the north-west corner.
    n, s, w, e = 45.25 + 1 / 512, 45.25, 9.0, 9 + 1 / 256
    nw_start = {"x1": n, "y1": w, "x2": n, "y2": e, "x3": s, "y3": e}
    ne_start = {"x1": n, "y1": e, "x2": s, "y2": e, "x3": s, "y3": w}
    schema = "x1 double, y1 double, x2 double, y2 double, x3 double, y3 double"
    for cfg in (DEFAULT,):
        xc, yc = G.cell_center(cfg)
        cx, cy = G.cell_scale(cfg)
        a = spark.createDataFrame([tuple(nw_start.values())], schema).select(xc, yc, cx, cy).first()
        b = spark.createDataFrame([tuple(ne_start.values())], schema).select(xc, yc, cx, cy).first()
        assert all(math.isclose(p, q) for p, q in zip(a, b))
    xc, yc = G.cell_center(LITERAL_CONFIG)
    cx, _ = G.cell_scale(LITERAL_CONFIG)
    lit = spark.createDataFrame([tuple(nw_start.values())], schema).select(xc, cx).first()
    assert lit[0] == n and lit[1] == 0.0
