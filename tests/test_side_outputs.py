"""Side outputs: quarantines with reasons, band statistics per band."""

from gridpulse.plans import ingest, sensors
from gridpulse.session import output_dir
from tests.sql_compare import duck


def test_activity_quarantine_reasons(spark, testdata):
    path = f"{testdata}/odd"
    con = duck(path)
    accepted = ingest.ingest_activity(spark, path).count()
    q = spark.read.parquet(f"{output_dir(spark, 'ingest_activity')}/quarantine")
    got = {r["reason"]: r["count"] for r in q.groupBy("reason").count().collect()}
    exp = dict(
        con.sql(
            "SELECT CASE WHEN square_id IS NULL THEN 'null square_id' ELSE 'null time_interval' END, count(*) "
            "FROM activity WHERE square_id IS NULL OR time_interval IS NULL GROUP BY 1"
        ).fetchall()
    )
    assert got == exp
    (total,) = con.sql("SELECT count(*) FROM activity").fetchall()[0]
    assert accepted + sum(got.values()) == total


def test_readings_quarantine_covers_every_rejected_row(spark, testdata):
    path = f"{testdata}/odd"
    con = duck(path)
    accepted = sensors.ingest_readings(spark, path).count()
    q = spark.read.parquet(f"{output_dir(spark, 'ingest_readings')}/quarantine")
    assert set(r["reason"] for r in q.select("reason").distinct().collect()) <= {"unknown sensor", "unknown format", "bad time"}
    (total,) = con.sql("SELECT count(*) FROM readings").fetchall()[0]
    assert accepted + q.count() == total


def test_registry_quarantine_holds_conflicting_lines(spark, testdata):
    path = f"{testdata}/odd"
    con = duck(path)
    reg = sensors.sensor_registry(spark, path)
    conflicting = {r["sensor_id"] for r in reg.where("conflict").collect()}
    q = spark.read.parquet(f"{output_dir(spark, 'sensor_registry')}/quarantine")
    assert {r["sensor_id"] for r in q.select("sensor_id").distinct().collect()} == conflicting
    (n,) = con.sql(
        "SELECT count(*) FROM legend WHERE sensor_id IN (SELECT sensor_id FROM legend GROUP BY sensor_id "
        "HAVING count(DISTINCT (sensor_street_name, sensor_lat, sensor_long, sensor_type, uom, time_instant_format)) > 1)"
    ).fetchall()[0]
    assert q.count() == n
