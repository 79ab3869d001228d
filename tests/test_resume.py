"""The restartable job: a stop after any stage, then a restart, gives the
outputs of an uninterrupted run."""

import pytest

from gridpulse.plans import report
from gridpulse.plans.report import STAGES


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("stop", STAGES)
def test_restart_after_each_stage(spark, testdata, scratch, stop):
    path = f"{testdata}/sf0.001"
    full = rows(report.run_zone_pollution_report(spark, path, out_dir=f"{scratch}/full", stage_dir=f"{scratch}/full_stages"))
    stages = f"{scratch}/stages"
    assert report.run_zone_pollution_report(spark, path, out_dir=f"{scratch}/out", resume=True, stop_after=stop, stage_dir=stages) is None
    job = report.ZonePollutionJob(spark, report.common.inputs(spark, path), f"{scratch}/out", stages, resume=True)
    again = rows(job.run())
    assert again == full
    done = list(STAGES[: STAGES.index(stop) + 1])
    assert not set(done) & set(job.computed)
    assert set(job.computed) == set(STAGES) - set(done)
    for name in ("top_polluted", "top_clean", "unknown_cells"):
        assert rows(spark.read.parquet(f"{scratch}/out/{name}")) == rows(spark.read.parquet(f"{scratch}/full/{name}"))


def test_half_written_stage_is_recomputed(spark, testdata, scratch):
    path = f"{testdata}/sf0.001"
    stages = f"{scratch}/stages"
    report.run_zone_pollution_report(spark, path, out_dir=f"{scratch}/out", resume=True, stop_after="zones", stage_dir=stages)
    # A stage folder without its commit marker, as a stop mid-write leaves it.
    spark.range(3).write.parquet(f"{stages}/zones_with_geometry")
    import os

    os.remove(f"{stages}/zones_with_geometry/_SUCCESS")
    job = report.ZonePollutionJob(spark, report.common.inputs(spark, path), f"{scratch}/out", stages, resume=True)
    job.run()
    assert "zones_with_geometry" in job.computed and "zones" not in job.computed
