"""Sites for new sensors and the map layer on small made-up cells."""

import json
import random
from pathlib import Path

from pyspark.sql import functions as F

from gridpulse.operators.spatial import reach_widths
from gridpulse.plans import map_layer, report, sites
from tests import fixture_data


def plain_greedy(cells, k):
    reach = {s[0]: [c for c in cells if ((c[2] - s[2]) * c[4]) ** 2 + ((c[3] - s[3]) * c[5]) ** 2 < 500**2] for s in cells}
    covered, out = set(), []
    for rank in range(1, k + 1):
        new = {s: [c for c in reach[s] if c[0] not in covered] for s in reach}
        best = min((s for s in new if new[s]), key=lambda s: (-round(sum(c[1] for c in new[s]), 6), s), default=None)
        if best is None:
            break
        covered |= {c[0] for c in new[best]}
        out.append((rank, best, len(new[best]), round(sum(c[1] for c in new[best]), 6)))
    return out


def test_sites_equal_plain_greedy_search(spark):
    rng = random.Random(8)
    schema = "square_id long, square_activity double, x_center double, y_center double, coeff_x double, coeff_y double"
    for size, k in ((14, 10), (9, 60)):
        # Activities repeat, so that many choices are ties.
        places = [(i, j) for i in range(size) for j in range(size) if rng.random() < 0.7]
        rng.shuffle(places)
        cells = [(n, rng.choice([0.0, 0.1, 0.7, 3.0]), 45 + i / 512, 9 + j / 256, 235 * 512.0, 235 * 256.0) for n, (i, j) in enumerate(places)]
        table = spark.createDataFrame(cells, schema)
        found = sites.best_sites(table, reach_widths(table, 500.0), k).collect()
        assert [(r.site_rank, r.square_id, r.new_cells, round(r.new_activity, 6)) for r in found] == plain_greedy(cells, k)
        assert all((r.site_lat, r.site_long) == cells[r.square_id][2:4] for r in found)
    assert sites.best_sites(table.limit(0), (None, None)).count() == 0


def test_layer_files_are_whole_documents(spark, scratch):
    square = [[9.0, 45.0], [9.0, 45.1], [9.1, 45.1], [9.0, 45.0]]
    rows = [(i, 'a "quoted"\nname' if i % 2 else None, 0.1 * i, None if i % 5 == 0 else square) for i in range(60)] + [(60, "x", float("nan"), square)]
    cells = spark.createDataFrame(rows, "square_id long, name string, value double, ring array<array<double>>")
    for most in (10, 1000):
        map_layer.write_features(cells, f"{scratch}/layer", most)
        files = list(Path(f"{scratch}/layer").glob("part-*"))
        found = [f for file in files for f in json.loads(file.read_text())["features"]]
        assert (len(files) > 3) == (most == 10) and sorted(f["properties"]["square_id"] for f in found) == list(range(61))
        assert all("geometry" in f and set(f["properties"]) == {"square_id", "name", "value"} for f in found)
    back = map_layer.read_features(spark, f"{scratch}/layer", cells.drop("ring").schema).orderBy("square_id").collect()
    assert str([tuple(r) for r in back]) == str(rows)
    map_layer.write_features(cells.limit(0), f"{scratch}/layer")
    assert map_layer.read_features(spark, f"{scratch}/layer", cells.drop("ring").schema).count() == 0


def test_rings_are_closed(spark):
    a, b, c, d = [1.0, 1.0], [1.0, 2.0, 7.0], [2.0, 2.0], [2.0, 1.0]
    cases = [([a, b, c, d], [a, b[:2], c, d, a]), ([a, b, c, a], [a, b[:2], c, a]), ([a, b, a], None), ([a, b], None), ([], None), (None, None), ([a, b, c, None], None), ([a, b, c, [1.0]], None)]
    rings = spark.createDataFrame([(i, r) for i, (r, _) in enumerate(cases)], "i int, ring array<array<double>>")
    got = [r.c for r in rings.orderBy("i").select(map_layer.closed_ring(F.col("ring")).alias("c")).collect()]
    assert got == [want for _, want in cases]


def test_layer_of_the_report(spark, scratch):
    city = fixture_data.write_tables(spark, scratch)
    layer = {r.square_id: r for r in map_layer.report_map_layer(spark, city).collect()}
    cells = {r.square_id: r for r in report.cell_report(spark, city).collect()}
    assert layer.keys() == cells.keys()
    for i, row in layer.items():
        assert [row[c] for c in map_layer.PROPERTIES] == [cells[i][c] for c in map_layer.PROPERTIES]
        assert row.ring == (fixture_data.ring(fixture_data.CELL_COLUMNS[i]) if i in fixture_data.CELL_COLUMNS else None)
