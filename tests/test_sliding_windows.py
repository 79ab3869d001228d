"""Busiest cells of sliding windows, made anew only for the days that deliveries touch; the rows are made up."""

from datetime import datetime

from gridpulse.sources.kept import KeptTables
from gridpulse.sources.schemas import ACTIVITY
from gridpulse.streaming.rollups import sliding_hot_cells_stream

DAY = 86_400_000
MINUTE = 60_000


def test_windows_of_untouched_days_are_not_rewritten(spark, scratch):
    def deliver(*rows):
        spark.createDataFrame([(cell, time, 39, total, *[None] * 4, "a.txt") for cell, time, total in rows], ACTIVITY).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        found = sliding_hot_cells_stream(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/progress")
        return {(r.window_start - datetime(1970, 1, 1)).total_seconds() / 60: (r.square_id, r.total) for r in found.collect()}

    first = deliver((1, 5 * DAY + 600 * MINUTE, 2.0), (2, 8 * DAY + 5 * MINUTE, 1.0))
    assert len(first) == 12 and first[8 * 1440 - 50] == first[8 * 1440] == (2, 1.0)
    before = KeptTables(spark, f"{scratch}/out").newest()["windows"]
    # A late row just before midnight changes windows on both sides of it.
    second = deliver((2, 8 * DAY - 5 * MINUTE, 3.0), (1, 8 * DAY - 5 * MINUTE, 4.0))
    assert second[8 * 1440 - 60] == (1, 4.0) and second[8 * 1440 - 50] == (1, 4.0) == second[8 * 1440 - 10]
    assert second[8 * 1440] == (2, 1.0) and len(second) == 13
    after = KeptTables(spark, f"{scratch}/out").newest()["windows"]
    assert {day for day in after if after[day] != before.get(day)} == {"1970-01-08"}
