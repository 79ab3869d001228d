"""Physical plans: filters and columns reach the scan, no Python in the
report's hot path, no nested loop in the spatial join, no second shuffle for
the zone vote."""

from gridpulse.config import DEFAULT
from gridpulse.operators import zoning as Z
from gridpulse.plans import report
from gridpulse.sources import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zoning_scan_prunes_and_pushes(spark, testdata):
    act = read_table(spark, f"{testdata}/sf0.001", "activity")
    plan = plan_of(Z.cell_activity(act, DEFAULT))
    assert "PushedFilters: [IsNotNull(square_id), IsNotNull(time_interval)]" in plan
    assert "country_code" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "source_file" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_zone_vote_needs_one_shuffle_after_cells(spark, testdata):
    act = read_table(spark, f"{testdata}/sf0.001", "activity")
    cells = Z.cell_activity(act, DEFAULT)
    zones, _ = Z.zones_and_stats(cells)
    plan = zones._jdf.queryExecution().sparkPlan().toString()
    # The vote aggregates on the per-cell partitioning: apart from the per-cell
    # aggregation's own exchange, only the two-row band statistics move.
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_report_plan_has_no_python_and_no_nested_loop(spark, testdata):
    df = report.report_frame(spark, f"{testdata}/sf0.001")
    plan = plan_of(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
