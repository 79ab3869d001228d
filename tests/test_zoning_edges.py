"""Zoning edge cases on small invented activity rows."""

from gridpulse.config import DEFAULT, LITERAL_CONFIG
from gridpulse.operators import zoning as Z
from gridpulse.plans import activity
from gridpulse.sources.schemas import ACTIVITY

DAY = 1383264000000


def rows(spark, data):
    return spark.createDataFrame(
        [(sid, t, 39, v, None, None, None, None, "f.txt") for sid, t, v in data], ACTIVITY
    )


def test_one_band_only(spark):
    act = rows(spark, [(1, DAY + 10 * 3_600_000, 5.0), (2, DAY + 11 * 3_600_000, 7.0)])
    stats = Z.band_stats(act, DEFAULT).collect()
    assert [r["band"] for r in stats] == ["working"]
    zones = {r["square_id"]: r["square_zone_type"] for r in Z.activity_zones(act, DEFAULT).collect()}
    assert zones == {1: "living", 2: "working"}
    lit = {r["square_id"] for r in Z.activity_zones(act, LITERAL_CONFIG).collect()}
    assert lit == {1, 2}


def test_null_keys(spark):
    act = rows(spark, [(None, DAY + 3_600_000, 1.0), (3, None, 2.0), (3, DAY + 3_600_000, 4.0)])
    corrected = {r["square_id"]: r["general_square_activity"] for r in Z.activity_zones(act, DEFAULT).collect()}
    assert corrected == {3: 4.0}
    literal = {r["square_id"]: r["general_square_activity"] for r in Z.activity_zones(act, LITERAL_CONFIG).collect()}
    # Null cell becomes cell 0; a null time is midnight, in the living band.
    assert literal == {0: 1.0, 3: 6.0}


def test_evening_only_cell(spark):
    act = rows(spark, [(6, DAY + 22 * 3_600_000, 8.0), (1, DAY + 3 * 3_600_000, 2.0)])
    assert {r["square_id"] for r in Z.activity_zones(act, DEFAULT).collect()} == {1, 6}
    assert {r["square_id"] for r in Z.activity_zones(act, LITERAL_CONFIG).collect()} == {1}


def test_empty_input(spark):
    act = rows(spark, [])
    assert Z.band_stats(act, DEFAULT).count() == 0
    assert Z.activity_zones(act, DEFAULT).count() == 0
    assert Z.activity_zones(act, LITERAL_CONFIG).count() == 0


def test_equal_days_are_not_unusual(spark, scratch):
    # Made-up rows: the mean of ten times 0.1 is just below 0.1.
    days = [(1, DAY + i * 86_400_000, 0.1) for i in range(10)] + [(2, DAY + i * 86_400_000, 5.0 if i == 19 else 0.1) for i in range(20)]
    rows(spark, days).write.parquet(f"{scratch}/activity.parquet")
    found = activity.unusual_activity_days(spark, scratch).collect()
    assert [(r["square_id"], str(r["day"])) for r in found] == [(2, "2013-11-20")]


def test_parts_merge_into_the_whole(spark):
    act = rows(spark, [(i % 3, DAY + i * 7_200_000, float(i)) for i in range(60)] + [(4, None, 1.0)])
    parts = Z.cell_activity_parts(act.withColumn("day", (act.time_interval / 86_400_000).cast("int")), ("day",))
    whole = {tuple(r.asDict().values()) for r in Z.cell_activity(act).collect()}
    assert {tuple(r.asDict().values()) for r in Z.merge_cell_activity(parts).collect()} == whole
