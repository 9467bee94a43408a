"""Physical plans keep the properties the jobs rely on at scale: pruned scans, pushed filters,
broadcast statistics, and aggregation before the shuffle."""

from dockstat.plans import daily_model, exploration, planted, trips
from dockstat.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_rows_read_only_the_columns_they_use(spark, sf001):
    plan = _plan(daily_model.daily_model_rows(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for col in ("yr", "mnth", "weekday", "weathersit", "temp", "hum", "windspeed", "cnt", "instant"):
        assert col in scan
    for col in ("atemp", "casual", "registered", "season", "holiday", "workingday"):
        assert f"{col}#" not in scan


def test_planted_row_view_pushes_null_tests_into_the_scan(spark, sf001):
    plan = _plan(planted.demand_row_view(read_table(spark, sf001, "lineitem")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(l_shipdate)" in scan
    assert "l_comment" not in scan and "l_partkey" not in scan


def test_box_statistics_are_broadcast_to_the_rows(spark, sf001):
    plan = _plan(exploration.grouped_box_stats(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_current_trips_aggregate_before_the_shuffle(spark, sf001):
    plan = _plan(trips._current(spark, sf001, ["start_station"]))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(trip_id" in line)
    assert any("partial_max" in line for line in lines[exchange + 1:])
