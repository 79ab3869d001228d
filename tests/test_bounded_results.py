"""Jobs whose answers are bounded rather than exact, and graph jobs,
checked against exact or brute-force versions computed here."""

import collections
import math

import duckdb
import pytest

from gridpulse.plans import activity, grid, pollution, sensors
from gridpulse.plans.report import CELL_REPORT_SQL, NORMALISED_READINGS_SQL, ZONES_WITH_GEOMETRY_SQL
from tests.sql_compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, testdata):
    path = f"{testdata}/{request.param}"
    return path, duck(path)


def test_approx_distinct_cells_per_day(spark, data):
    path, con = data
    exact = dict(
        con.sql(
            f"SELECT make_date(1970,1,1) + ((time_interval - (((time_interval % 86400000) + 86400000) % 86400000)) // 86400000)::INTEGER AS d, "
            "count(DISTINCT square_id) FROM activity WHERE square_id IS NOT NULL AND time_interval IS NOT NULL GROUP BY d"
        ).fetchall()
    )
    got = {r["day"]: r for r in activity.approx_distinct_cells_per_day(spark, path).collect()}
    assert set(got) == set(exact)
    within5 = sum(abs(got[d]["cells"] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert within5 >= 0.95 * len(exact)
    assert all(abs(got[d]["cells"] - exact[d]) <= 0.15 * exact[d] for d in exact)


def test_approx_sensor_median(spark, data):
    path, con = data
    vals = collections.defaultdict(list)
    for sid, m in con.sql(f"SELECT sensor_id, measurement FROM ({NORMALISED_READINGS_SQL}) WHERE measurement IS NOT NULL").fetchall():
        vals[sid].append(m)
    got = sensors.approx_sensor_median(spark, path).collect()
    assert {r["sensor_id"] for r in got} == set(vals)
    for r in got:
        v = sorted(vals[r["sensor_id"]])
        n = len(v)
        assert r["value_rows"] == n
        ranks = [i + 1 for i, x in enumerate(v) if x == r["median_value"]]
        assert any(abs(k - 0.5 * n) <= 0.01 * n + 1 for k in ranks)


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def _boxes(con, sql):
    return {
        r[0]: r[1:]
        for r in con.sql(
            f"SELECT square_id, least(x1,x2,x3,x4,x5), greatest(x1,x2,x3,x4,x5), least(y1,y2,y3,y4,y5), greatest(y1,y2,y3,y4,y5), "
            f"square_zone_type, general_square_activity FROM ({sql}) WHERE least(x1,x2,x3,x4,x5) IS NOT NULL"
        ).fetchall()
    }


def _adjacent(a, b):
    a0, a1, o0, o1 = a[:4]
    b0, b1, p0, p1 = b[:4]
    lat_edge = (b0 == a1 or b1 == a0) and min(o1, p1) > max(o0, p0)
    lon_edge = (p0 == o1 or p1 == o0) and min(a1, b1) > max(a0, b0)
    return lat_edge or lon_edge


def test_zone_districts_match_union_find(spark, data):
    path, con = data
    boxes = {k: v for k, v in _boxes(con, ZONES_WITH_GEOMETRY_SQL).items() if v[4] in ("living", "working")}
    ids = sorted(boxes)
    edges = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if boxes[a][4] == boxes[b][4] and _adjacent(boxes[a], boxes[b])]
    comp = components(ids, edges)
    got = {r["square_id"]: r for r in pollution.zone_districts(spark, path).collect()}
    assert set(got) == set(ids)
    sizes = collections.Counter(comp.values())
    for sid, r in got.items():
        assert r["district_id"] == comp[sid]
        assert r["district_cells"] == sizes[comp[sid]]
        act = sum(boxes[k][5] for k in ids if comp[k] == comp[sid])
        assert math.isclose(r["district_activity"], act, rel_tol=1e-9)


def test_uncovered_regions_match_union_find(spark, data):
    path, con = data
    boxes = _boxes(con, ZONES_WITH_GEOMETRY_SQL)
    uncovered = {r[0]: r[1] for r in con.sql(f"SELECT square_id, square_activity FROM ({CELL_REPORT_SQL}) WHERE sensor_count = 0").fetchall()}
    ids = sorted(k for k in boxes if k in uncovered)
    edges = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if _adjacent(boxes[a], boxes[b])]
    comp = components(ids, edges)
    got = {r["square_id"]: r for r in pollution.uncovered_regions(spark, path).collect()}
    assert set(got) == set(ids)
    for sid, r in got.items():
        assert r["region_id"] == comp[sid]
        assert r["region_cells"] == sum(1 for k in ids if comp[k] == comp[sid])


def test_flatten_geojson_counts_every_value(spark, data):
    path, con = data
    (expected,) = con.sql(
        "WITH f AS (SELECT file_name, unnest(CASE WHEN len(features) > 0 THEN features ELSE [NULL] END) AS f FROM grid) "
        "SELECT sum(CASE WHEN f IS NULL OR f.geometry IS NULL OR f.geometry.coordinates IS NULL OR len(f.geometry.coordinates) = 0 THEN 1 "
        "ELSE (SELECT sum(CASE WHEN r IS NULL OR len(r) = 0 THEN 1 ELSE "
        "(SELECT sum(CASE WHEN p IS NULL OR len(p) = 0 THEN 1 ELSE len(p) END) FROM unnest(r) t(p)) END) "
        "FROM unnest(f.geometry.coordinates) u(r)) END) FROM f"
    ).fetchall()[0]
    assert grid.flatten_geojson(spark, path).count() == expected
