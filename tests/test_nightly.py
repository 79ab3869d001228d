"""The nightly job on a small made-up city: any order, repeats, withdrawals and stops."""

import math
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from gridpulse.plans import nightly
from gridpulse.sources.kept import KeptTables
from tests import fixture_data
from tests.sql_compare import compare, duck


def deliveries(spark):
    """Four nights of activity and readings, with late, repeated and undated rows."""
    tables = fixture_data.frames(spark)
    day = 86_400_000
    act, read = tables["activity"], tables["readings"]

    def act_file(name, shift, rows):
        return rows.withColumn("time_interval", F.col("time_interval") + shift * day).withColumn("source_file", F.lit(name))

    activity = act
    for name, shift, rows in [
        ("a-2013-11-02.txt", 1, act), ("a-2013-11-02.txt", 0, act.where("square_id < 3")), ("a-2013-11-03.txt", 2, act.where("square_id <> 5")),
        ("again-2013-11-03.txt", 2, act.where("square_id > 2")), ("no date.txt", 0, act.where("square_id = 2").withColumn("square_id", F.lit(7).cast("long"))),
    ]:
        activity = activity.unionByName(act_file(name, shift, rows))
    activity = activity.unionByName(act_file("a-2013-11-03.txt", 0, act.limit(1).withColumn("time_interval", F.lit(None).cast("long"))))
    later = read.withColumns({"time_instant": F.lit("2013/11/02 10:00"), "source_file": F.lit("readings-2013-11-02.csv")})
    odd = read.limit(2).withColumns({"time_instant": F.lit("n/a"), "source_file": F.lit("readings-2013-11-03.csv")})
    readings = read.unionByName(later).unionByName(odd).unionByName(read.withColumn("source_file", F.lit("readings-2013-11-03.csv")))
    return {**tables, "activity": activity, "readings": readings}


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("city"))
    for name, df in deliveries(spark).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(report):
    # Sums may differ in their last digits when partitions are added in another order.
    return sorted(tuple(float(f"{v:.12g}") if isinstance(v, float) and math.isfinite(v) else v for v in r) for r in report.collect())


def _duck(folder):
    con = duckdb.connect()
    for name in ("activity", "readings", "legend", "grid"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet/*.parquet'")
    return con


def test_refresh_and_withdrawal_match_sql(spark, city):
    compare(nightly.nightly_report_refresh(spark, city), _duck(city), nightly.NIGHTLY_REPORT_REFRESH_SQL)
    compare(nightly.withdraw_delivery(spark, city), _duck(city), nightly.WITHDRAW_DELIVERY_SQL)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_withdrawal_matches_sql_on_given_tables(spark, testdata, data):
    path = f"{testdata}/{data}"
    compare(nightly.withdraw_delivery(spark, path), duck(path), nightly.WITHDRAW_DELIVERY_SQL)


def test_order_repeats_and_withdrawals(spark, city, scratch):
    t = {name: spark.read.parquet(f"{city}/{name}.parquet") for name in ("activity", "readings", "legend", "grid")}

    def night(name):
        return {kind: t[kind].where(nightly.night_of(F.col("source_file")) == name) for kind in ("activity", "readings")}

    forwards = nightly.NightlyReport(spark, f"{scratch}/forwards", t["legend"], t["grid"])
    backwards = nightly.NightlyReport(spark, f"{scratch}/backwards", t["legend"], t["grid"])
    nights = ["2013-11-01", "2013-11-02", "2013-11-03", nightly.UNDATED]
    published = {}
    for name in nights:
        published[name] = rows(forwards.merge(**night(name)))
    for name in reversed(nights):
        last = backwards.merge(**night(name))
    assert rows(last) == published[nightly.UNDATED] == rows(forwards.report())
    for kind in ("activity", "readings"):
        assert sorted(forwards.table(kind).collect(), key=str) == sorted(backwards.table(kind).collect(), key=str)

    # The last two nights withdrawn, twice, leave the report of the night before; merged again, they restore it.
    files = [r.source_file for name in nights[2:] for rows_ in night(name).values() for r in rows_.select("source_file").distinct().collect()]
    for _ in range(2):
        assert rows(forwards.withdraw(files)) == published[nights[1]]
    assert rows(forwards.merge(**{kind: t[kind].where(F.col("source_file").isin(files)) for kind in ("activity", "readings")})) == published[nights[3]]
    everything = [r.source_file for kind in ("activity", "readings") for r in t[kind].select("source_file").distinct().collect()]
    assert forwards.withdraw(everything).count() == 0


def test_only_touched_partitions_are_written(spark, city, scratch):
    t = {name: spark.read.parquet(f"{city}/{name}.parquet") for name in ("activity", "readings", "legend", "grid")}
    job = nightly.NightlyReport(spark, f"{scratch}/kept", t["legend"], t["grid"])
    job.merge(activity=t["activity"], readings=t["readings"])
    before = job.kept.newest()
    job.merge(activity=t["activity"].where("source_file = 'again-2013-11-03.txt'"))
    after = job.kept.newest()
    # All of its records were kept already.
    assert {p for p in before["activity"] if before["activity"][p].path != after["activity"][p].path} == set()
    assert before["readings"] == after["readings"]


def test_late_records_are_added_without_writing_their_day_again(spark, scratch):
    t = fixture_data.frames(spark)
    day = t["activity"].withColumn("source_file", F.lit("a-2013-11-01.txt"))
    late = day.limit(2).withColumn("source_file", F.lit("late-2013-11-02.txt"))
    late = late.unionByName(late.withColumn("square_id", F.lit(70).cast("long")))
    job = nightly.NightlyReport(spark, f"{scratch}/kept", t["legend"], t["grid"])
    job.merge(activity=day)
    before, records = job.kept.newest()["activity"], job.table("activity").count()
    job.merge(activity=late)
    after = job.kept.newest()["activity"]
    touched = [p for p in after if after[p] != before.get(p)]
    assert touched and all(after[p].earlier == (before[p].path,) for p in touched)
    # Only what arrived is in the new folders, and a record that came again still counts once.
    assert sum(spark.read.parquet(after[p].path).count() for p in touched) == late.distinct().count()
    assert job.table("activity").count() == records + late.where("square_id = 70").distinct().count()
    report = {r.square_id: r.square_activity for r in job.report().collect()}
    assert report == {r.square_id: r.square_activity for r in job.merge(activity=late).collect()}


def test_a_stop_leaves_the_last_version(spark, city, scratch, monkeypatch):
    t = {name: spark.read.parquet(f"{city}/{name}.parquet") for name in ("activity", "readings", "legend", "grid")}
    job = nightly.NightlyReport(spark, f"{scratch}/kept", t["legend"], t["grid"])
    first = rows(job.merge(activity=t["activity"].where("source_file LIKE '%-01.txt'"), readings=t["readings"]))
    records = job.table("activity").count()

    def stop(*_):
        raise KeyboardInterrupt

    for name, at in (("publish", stop), ("write", stop)):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(KeptTables, name, at)
            job.merge(activity=t["activity"])
        assert rows(job.report()) == first and job.table("activity").count() == records
    # A version that was cut off while it was written doesn't count.
    spark.range(1).write.parquet(f"{scratch}/kept/versions/2")
    Path(f"{scratch}/kept/versions/2/_SUCCESS").unlink()
    assert rows(job.report()) == first
    job.merge(activity=t["activity"])
    assert job.table("activity").count() > records


def test_no_deliveries(spark, scratch):
    t = fixture_data.frames(spark)
    job = nightly.NightlyReport(spark, f"{scratch}/kept", t["legend"], t["grid"])
    assert job.report().count() == 0
    assert job.merge(activity=t["activity"].limit(0), readings=t["readings"].limit(0)).count() == 0
    assert len(job.merge(activity=t["activity"]).collect()) == 6


def test_a_merge_moves_its_records_once(spark, scratch, monkeypatch):
    t = fixture_data.frames(spark)
    job = nightly.NightlyReport(spark, f"{scratch}/kept", t["legend"], t["grid"])
    plans, write = {}, KeptTables.write

    def noted(self, df, table):
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        return write(self, df, table)

    monkeypatch.setattr(KeptTables, "write", noted)
    job.merge(activity=t["activity"], readings=t["readings"])
    # Repeats are found where equal records meet, not in each task that reads a delivery.
    assert plans["activity"].count("Exchange ") == plans["readings"].count("Exchange ") == 1
