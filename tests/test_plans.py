"""Physical plans: filters reach the scan, activity shuffles once, no Python or pairwise joins."""

import contextlib
import io

import pytest

from metrolens.plans import dashboard, health


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_activity_is_one_scan_and_one_exchange(spark, sf001):
    plan = plan_of(dashboard.station_activity(spark, sf001))
    tree = plan.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
    assert tree.count("Exchange") == 1
    assert "partial_sum" in plan
    assert "GreaterThanOrEqual(service_date,2025-08-01)" in plan
    assert "IsNotNull(hour)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(dashboard.station_links_treemap(spark, sf001))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "loaded_at" not in read and "source_file" not in read and "day_type" not in read
    assert "Or(EqualTo(origin_station,Central Interchange),EqualTo(destination_station,Central Interchange))" in plan


LIGHT_QUERIES = [
    dashboard.pickup_hotspots,
    dashboard.directionality,
    dashboard.pickup_risk,
    dashboard.weekend_intensity,
    dashboard.revenue_score,
    dashboard.hourly_share_profile,
    dashboard.station_scorecard,
    dashboard.linked_stations,
    dashboard.top_linked_stations,
    dashboard.corridor_symmetry,
    dashboard.peak_pressure,
    health.coverage_grid,
    health.od_vs_station_reconciliation,
]


@pytest.mark.parametrize("job", LIGHT_QUERIES, ids=[j.__name__ for j in LIGHT_QUERIES])
def test_no_python_and_no_pairwise_join(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_repeated_rows_are_grouped_without_the_unique_ones(spark, sf001):
    tree = plan_of(health.duplicate_od_rows(spark, sf001)).split("\n\n")[0]
    # Whole rows are only grouped above the join that leaves out unique ones; below it hashes are counted.
    above, below = tree.split("ShuffledHashJoin LeftSemi")
    assert "Scan parquet" not in above and "SortMergeJoin" not in tree
    assert below.count("HashAggregate") == 2
