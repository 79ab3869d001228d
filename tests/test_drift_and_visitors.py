"""Planted shifts of made-up sensors, and estimates of distinct cells against exact counts."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from gridpulse.plans import drift, visitors
from gridpulse.sources.schemas import ACTIVITY, LEGEND, READINGS
from tests.sql_compare import compare, duck

START = datetime.date(2026, 11, 1)


def test_planted_shifts_are_found(spark, scratch):
    rng = random.Random(3)
    weather = [10 + 5 * rng.random() for _ in range(60)]
    readings, shifts = [], {4: (25, 1.6), 7: (40, 0.5)}
    for sensor in range(12):
        at, factor = shifts.get(sensor, (0, 1.0))
        for i, level in enumerate(weather):
            value = level * (sensor + 1) * (1 + 0.02 * rng.random()) * (factor if i >= at and sensor in shifts else 1)
            readings.append((sensor, (START + datetime.timedelta(i)).strftime("%Y/%m/%d 12:00"), value, "f.csv"))
    legend = [(sensor, "", 45.0, 9.0, "NO2", "mg/m3", "yyyy/MM/dd HH:mm") for sensor in range(12)]
    # Alone with its pollutant on most days, so it can't be compared.
    legend.append((20, "", 45.0, 9.0, "CO", "mg/m3", "yyyy/MM/dd HH:mm"))
    readings.append((20, "2026/11/01 12:00", 1.0, "f.csv"))
    spark.createDataFrame(readings, READINGS).coalesce(1).write.parquet(f"{scratch}/readings.parquet")
    spark.createDataFrame(legend, LEGEND).coalesce(1).write.parquet(f"{scratch}/legend.parquet")
    found = {r.sensor_id: r for r in drift.sensor_drift(spark, scratch).collect()}
    assert found.keys() == set(range(12)) and all(r.days == 60 for r in found.values())
    for sensor, (at, factor) in shifts.items():
        assert abs((found[sensor].shift_day - START).days - at) <= 2 and found[sensor].explained > 0.95
        assert (found[sensor].shift > 0) == (factor > 1)
    assert all(r.explained < 0.5 for s, r in found.items() if s not in shifts)


def test_steady_series_have_no_share(spark):
    days = [(1, START + datetime.timedelta(i), 0.1) for i in range(20)] + [(2, START + datetime.timedelta(i), 1.0) for i in range(13)]
    table = spark.createDataFrame(days, "sensor_id long, day date, difference double")
    (row,) = drift.largest_shifts(table).collect()
    assert (row.sensor_id, row.days, row.shift_day, row.explained) == (1, 20, START + datetime.timedelta(7), None)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_drift_matches_sql(spark, testdata, data):
    compare(drift.sensor_drift(spark, f"{testdata}/{data}"), duck(f"{testdata}/{data}"), drift.SENSOR_DRIFT_SQL)


def test_visitors_are_close_to_exact(spark, scratch):
    rng = random.Random(4)
    # Made-up visits: one country all over a city of 30,000 cells, another in a few, with repeated rows and gaps.
    rows = [(rng.randrange(30_000), day, 39) for day in (0, 1, 2, 5, 9, 33) for _ in range(9000)] + [(rng.randrange(5), day, 7) for day in (0, 31) for _ in range(50)]
    data = [(cell, 86_400_000 * (20_000 + day) + 5, code, None, None, None, None, None, "f.txt") for cell, day, code in rows + rows[:500]]
    activity = spark.createDataFrame([*data, (None, 5, 39, *[None] * 5, "f.txt"), (5, None, 39, *[None] * 5, "f.txt")], ACTIVITY)
    activity.coalesce(1).write.parquet(f"{scratch}/activity.parquet")
    got = {(r.country_code, r.last_day, r.days): r for r in visitors.visitor_reach(spark, scratch).collect()}
    for code in (39, 7):
        for last in {day for _, day, c in rows if c == code}:
            for days in (7, 30):
                own = [cell for cell, day, c in rows + rows[:500] if c == code and last - days < day <= last]
                row = got.pop((code, datetime.date(1970, 1, 1) + datetime.timedelta(20_000 + last), days))
                assert row.rows == len(own) and abs(row.cells - len(set(own))) <= 0.05 * len(set(own))
    assert not got
    whole = visitors.visitors_until(visitors.daily_visitors(activity), (365,)).where(F.col("country_code") == 39).orderBy(F.desc("last_day")).first()
    assert abs(whole.cells - len({c for c, _, code in rows if code == 39})) < 0.05 * 30_000
