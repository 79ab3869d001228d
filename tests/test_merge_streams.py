"""Streams that merge deliveries into the days they describe; the rows are made up."""

from gridpulse.sources.kept import KeptTables
from gridpulse.sources.schemas import ACTIVITY
from gridpulse.streaming.ingest import merge_activity_stream

DAY = 86_400_000


def test_late_deliveries_touch_only_their_days(spark, scratch):
    def deliver(name, *rows):
        spark.createDataFrame([(cell, time, 39, 1.0, *[None] * 4, name) for cell, time in rows], ACTIVITY).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        found = merge_activity_stream(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/progress")
        return sorted(((r.square_id, r.time_interval, r.source_file) for r in found.collect()), key=str)

    assert deliver("b.txt", (1, 0), (1, 0), (2, DAY), (3, None)) == [(1, 0, "b.txt"), (2, DAY, "b.txt"), (3, None, "b.txt")]
    before = KeptTables(spark, f"{scratch}/out").newest()["merged"]
    # An earlier name that comes later still names the record.
    assert deliver("a.txt", (2, DAY), (4, DAY)) == [(1, 0, "b.txt"), (2, DAY, "a.txt"), (3, None, "b.txt"), (4, DAY, "a.txt")]
    after = KeptTables(spark, f"{scratch}/out").newest()["merged"]
    assert {day for day in after if after[day] != before.get(day)} == {"1970-01-02"}
