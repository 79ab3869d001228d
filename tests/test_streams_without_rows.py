"""Ingest streams whose deliveries hold no usable row; the rows are made up."""

from gridpulse.sources.schemas import ACTIVITY, LEGEND, READINGS
from gridpulse.streaming import ingest


def test_rejected_deliveries_leave_empty_tables(spark, scratch):
    spark.createDataFrame([(None, None, 39, *[None] * 5, "a-2026-11-01.txt")], ACTIVITY).write.parquet(f"{scratch}/activity")
    spark.createDataFrame([(1, "n/a", 1.0, "r-2026-11-01.csv")], READINGS).write.parquet(f"{scratch}/readings")
    legend = spark.createDataFrame([], LEGEND)
    found = ingest.ingest_activity_stream(spark, f"{scratch}/activity", f"{scratch}/out1", f"{scratch}/c1")
    assert found.count() == 0 and found.columns == [*ACTIVITY.fieldNames(), "day"]
    found = ingest.ingest_readings_stream(spark, f"{scratch}/readings", legend, f"{scratch}/out2", f"{scratch}/c2")
    assert found.count() == 0 and found.columns == ["sensor_id", "reading_time", "time_instant", "measurement", "source_file"]
    assert spark.read.parquet(f"{scratch}/out2/quarantine").count() == 1


def test_empty_deliveries_merge_to_nothing(spark, scratch):
    spark.createDataFrame([], ACTIVITY).write.parquet(f"{scratch}/activity")
    spark.createDataFrame([], READINGS).write.parquet(f"{scratch}/readings")
    assert ingest.merge_activity_stream(spark, f"{scratch}/activity", f"{scratch}/out1", f"{scratch}/c1").count() == 0
    assert ingest.dedupe_readings_stream(spark, f"{scratch}/readings", f"{scratch}/out2", f"{scratch}/c2").count() == 0
