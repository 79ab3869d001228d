"""Flattening of nested rows and GeoJSON cells from odd feature collections."""

import pytest
from pyspark.sql import types as T

from gridpulse.operators import grid as GR
from gridpulse.operators.reshape import expand_struct, explode_array, flatten_nested
from gridpulse.sources.schemas import GRID


def test_explode_null_and_empty(spark):
    df = spark.createDataFrame([(1, None), (2, []), (3, [7, 8])], "k int, a array<int>")
    got = sorted((r["k"], r["a"]) for r in explode_array(df, "a").collect())
    assert got == [(1, None), (2, None), (3, 7), (3, 8)]
    assert explode_array(df, "a").columns == ["k", "a"]


def test_sibling_arrays_multiply_and_maps_stay(spark):
    df = spark.createDataFrame([([1, 2], ["a", "b", "c"], {"x": 1})], "p array<int>, q array<string>, m map<string,int>")
    flat = flatten_nested(df)
    assert flat.count() == 6
    assert isinstance(flat.schema["m"].dataType, T.MapType)


def test_struct_collision_raises(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b:int>, a_b int")
    with pytest.raises(ValueError):
        expand_struct(df, "a")


def test_flatten_geojson_row_count(spark):
    ring = [[9.0, 45.0], [9.1, 45.0], [9.1, 45.1], [9.0, 45.1], [9.0, 45.0]]
    feats = [("Feature", (1,), ("Polygon", [ring])), ("Feature", (2,), None)]
    grid = spark.createDataFrame([("f.geojson", "FeatureCollection", None, feats), ("g.geojson", "FeatureCollection", None, [])], GRID)
    flat = flatten_nested(grid)
    assert flat.columns == [
        "file_name", "type", "crs_type", "crs_properties_name", "features_type",
        "features_properties_cellId", "features_geometry_type", "features_geometry_coordinates",
    ]
    # 5 positions x 2 values for cell 1, one null row for cell 2, one row for the empty file.
    assert flat.count() == 12


def test_grid_cells_odd_rings(spark):
    # Invented cells: a four-position ring, a six-position ring, a short
    # position, a null geometry and a repeated id in a later file.
    ring4 = [[9.0, 45.0], [9.1, 45.0], [9.1, 45.1], [9.0, 45.1]]
    ring6 = [[9.0, 45.0], [9.0, 45.0], [9.1, 45.0], [9.1, 45.1], [9.0, 45.1], [9.0, 45.0]]
    short = [[9.0], [9.1, 45.0]]
    feats_a = [
        ("Feature", (1,), ("Polygon", [ring4])),
        ("Feature", (2,), ("Polygon", [ring6])),
        ("Feature", (3,), ("Polygon", [short])),
        ("Feature", (4,), None),
        ("Feature", (None,), ("Polygon", [ring4])),
    ]
    feats_b = [("Feature", (1,), ("Polygon", [ring6]))]
    grid = spark.createDataFrame(
        [("b.geojson", "FeatureCollection", None, feats_b), ("a.geojson", "FeatureCollection", None, feats_a)], GRID
    )
    cells = {r["cell_id"]: r for r in GR.grid_cells(grid, with_ring=True).collect()}
    assert sorted(cells) == [1, 2, 3, 4]
    assert cells[1]["x4"] == 45.1 and cells[1]["x5"] is None and cells[1]["vertex_count"] == 4
    assert cells[2]["vertex_count"] == 6 and cells[2]["y5"] == 9.0
    assert cells[3]["x1"] is None and cells[3]["y1"] == 9.0 and cells[3]["x2"] == 45.0
    assert cells[4]["x1"] is None and cells[4]["vertex_count"] is None
