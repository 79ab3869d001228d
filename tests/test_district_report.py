"""The district report against sums over readings, district by district."""

from collections import defaultdict

import pytest

from gridpulse.plans import pollution, report
from tests.sql_compare import duck


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_each_reading_counts_once_in_a_district(spark, testdata, size):
    path = f"{testdata}/{size}"
    district = {r.square_id: r for r in pollution.zone_districts(spark, path).collect()}
    # One row per reading row and registry line that reaches a cell, numbered before it meets the cells.
    reaching = duck(path).sql(
        f"WITH n AS (SELECT *, row_number() OVER () AS k FROM ({report.NORMALISED_READINGS_SQL})), z AS ({report.ZONES_WITH_GEOMETRY_SQL}) "
        "SELECT z.square_id, n.k, n.sensor_id, n.measurement FROM z JOIN n ON ((z.x_center - n.sensor_lat) * z.coeff_x) ** 2 "
        "+ ((z.y_center - n.sensor_long) * z.coeff_y) ** 2 < n.sensor_radius ** 2"
    ).fetchall()
    rows, covered = defaultdict(dict), defaultdict(set)
    for cell, k, sensor, value in reaching:
        if cell in district:
            rows[district[cell].district_id][k] = (sensor, value)
            covered[district[cell].district_id].add(cell)
    got = {r.district_id: r for r in pollution.district_report(spark, path).collect()}
    assert set(got) == {r.district_id for r in district.values()}
    assert any(r.sensor_count for r in got.values())
    for i, r in got.items():
        values = [v for _, v in rows[i].values() if v is not None]
        assert (r.covered_cells, r.sensor_count) == (len(covered[i]), len({s for s, _ in rows[i].values()}))
        if values:
            want = (sum(values), min(values), max(values), sum(values) / len(values))
            assert (r.pollution, r.min_pollution, r.max_pollution, r.avg_pollution) == pytest.approx(want, rel=1e-9)
        else:
            assert r.pollution is None and r.avg_pollution is None
