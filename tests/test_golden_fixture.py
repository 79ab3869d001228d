"""The whole workload on a hand-made city with known answers, both rule profiles."""

import math

import pytest

from gridpulse.plans import report
from tests.fixture_data import write_tables

BAND_STATS = {
    "corrected": {"living": (6, 102, 40), "working": (2, 50, 23)},
    "literal": {"living": (6, 40, 58 / 3), "working": (2, 54, 24)},
}

# square_id: (zone, activity, sensor_count, pollution)
REPORT = {
    "corrected": {
        1: ("working", 112, 1, 0.006),
        2: ("working", 94, 2, 50.006),
        3: ("living", 2, 2, 50.000000006),
        4: ("working", 30, 1, None),
        5: ("living", 6, 0, None),
        6: ("living", 8, 0, None),
    },
    "literal": {
        1: ("living", 22, 4, 50.006000006),
        2: ("working", 94, 3, 50.000000006),
        3: ("working", 2, 2, 0.000000006),
        4: ("working", 30, 0, None),
        5: ("living", 6, 0, None),
    },
}

SUBSETS = {
    "corrected": ([2, 3, 1, 4, 5], [1, 3, 2], [5, 6]),
    "literal": ([1, 2, 3, 4, 5], [3, 2, 1], [4, 5]),
}


@pytest.fixture(scope="module")
def city(spark):
    import tempfile

    return write_tables(spark, tempfile.mkdtemp(prefix="gridpulse-city-"))


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15)


@pytest.mark.parametrize("profile", ["corrected", "literal"])
def test_whole_job_report_and_subsets(spark, city, scratch, profile):
    from gridpulse.config import DEFAULT, LITERAL_CONFIG

    cfg = DEFAULT if profile == "corrected" else LITERAL_CONFIG
    rep = report.run_zone_pollution_report(spark, city, cfg, out_dir=scratch)
    got = {r["square_id"]: r for r in rep.collect()}
    assert set(got) == set(REPORT[profile])
    for sid, (zone, act, count, pol) in REPORT[profile].items():
        r = got[sid]
        assert r["square_zone_type"] == zone, sid
        assert close(r["square_activity"], act), sid
        assert r["sensor_count"] == count, sid
        assert close(r["square_pollution"], pol), sid
    top, clean, unknown = SUBSETS[profile]
    tp = spark.read.parquet(f"{scratch}/top_polluted").orderBy("rank").collect()
    assert [r["square_id"] for r in tp] == top
    assert [r["rank"] for r in tp] == list(range(1, len(top) + 1))
    tc = spark.read.parquet(f"{scratch}/top_clean").orderBy("rank").collect()
    assert [r["square_id"] for r in tc] == clean
    uk = spark.read.parquet(f"{scratch}/unknown_cells").collect()
    assert sorted(r["square_id"] for r in uk) == unknown
    stats = spark.read.parquet(f"{scratch}/band_stats")
    assert sorted(r["band"] for r in stats.collect()) == ["living", "working"]


def test_rerun_replaces_outputs(spark, city, scratch):
    first = sorted(report.run_zone_pollution_report(spark, city, out_dir=scratch).collect())
    second = sorted(report.run_zone_pollution_report(spark, city, out_dir=scratch).collect())
    assert first == second
    assert spark.read.parquet(f"{scratch}/report").count() == len(first)
