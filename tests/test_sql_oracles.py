"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

import importlib

import pytest

from tests.compare import assert_same, duck

PLAN_MODULES = ("exploration", "exports", "trips", "stations", "hourly", "daily_model", "system_model", "fleet")


def _cases():
    cases = []
    for mod in PLAN_MODULES:
        sql = importlib.import_module(f"dockstat.plans.{mod}_sql")
        for const in sorted(dir(sql)):
            if const.endswith("_SQL") and not const.startswith("_"):
                cases.append((mod, const[:-4].lower(), const))
    return cases


def _job(mod, name):
    for where in (f"dockstat.plans.{mod}", "dockstat.plans.incremental", "dockstat.plans.tuning_jobs",
                  "dockstat.streaming.station_hours", "dockstat.streaming.silent_stations"):
        m = importlib.import_module(where)
        if hasattr(m, name):
            return getattr(m, name)
    raise AttributeError(name)


CASES = _cases()


@pytest.mark.parametrize("mod,name,const", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, dataset, mod, name, const):
    base = request.getfixturevalue(dataset)
    sql = getattr(importlib.import_module(f"dockstat.plans.{mod}_sql"), const)
    assert_same(_job(mod, name)(spark, base), duck(base), sql)


def test_every_reference_sql_names_a_job():
    for mod, name, _ in CASES:
        assert callable(_job(mod, name))
