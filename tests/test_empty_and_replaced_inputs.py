"""Jobs over inputs without rows, and restarts after an input was replaced."""

import pytest
from pyspark.sql import functions as F

from gridpulse.plans import ingest, report
from gridpulse.sources.schemas import SCHEMAS


@pytest.fixture()
def city(spark, testdata, scratch):
    """A copy of the smallest city whose activity can be replaced."""
    for name in SCHEMAS:
        spark.read.schema(SCHEMAS[name]).parquet(f"{testdata}/sf0.001/{name}.parquet").coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def replace_activity(spark, testdata, city, condition):
    rows = spark.read.schema(SCHEMAS["activity"]).parquet(f"{testdata}/sf0.001/activity.parquet").where(condition)
    rows.coalesce(1).write.mode("overwrite").parquet(f"{city}/activity.parquet")


@pytest.mark.parametrize("job", [ingest.ingest_activity, ingest.activity_daily_merge, report.zone_pollution_report])
def test_no_activity_gives_no_rows(spark, testdata, city, job):
    replace_activity(spark, testdata, city, F.lit(False))
    assert job(spark, city).collect() == []


def test_resume_notices_a_replaced_input(spark, testdata, city):
    before = report.resume_zone_pollution_report(spark, city).count()
    replace_activity(spark, testdata, city, "square_id % 2 = 0")
    resumed = {r.square_id for r in report.resume_zone_pollution_report(spark, city).collect()}
    full = report.zone_pollution_report(spark, city)
    assert resumed == {r.square_id for r in full.collect()}
    assert 0 < len(resumed) < before


def test_full_and_resumed_results_can_both_be_read(spark, city):
    resumed = report.resume_zone_pollution_report(spark, city)
    full = report.zone_pollution_report(spark, city)
    assert sorted(resumed.collect()) == sorted(full.collect())
