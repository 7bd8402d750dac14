"""Plan properties: SQL-only jobs stay in the JVM and read only the columns they use."""

import pytest

from quanta.plans import clicks, detection, jobs, parking, risk, shoppers

SQL_ONLY = [risk.crash_hourly_persons, risk.severity_association, risk.crash_scenario_frequency,
            risk.crash_distinct_values, shoppers.income_spending_heatmap, shoppers.spending_density_by_gender,
            
            clicks.clicks_per_user_top, clicks.map_values, clicks.column_profile, jobs.skill_demand_by_role,
            parking.lot_window_completeness, detection.decode_object_detections, detection.detections_per_camera]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", SQL_ONLY, ids=lambda f: f.__name__)
def test_no_python_in_sql_only_jobs(spark, sf01, fn):
    plan = _plan(fn(spark, sf01))
    for marker in ("EvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_projection_reaches_the_scan(spark, sf01):
    plan = _plan(clicks.clicks_per_user_top(spark, sf01))
    assert "ReadSchema: struct<impression_id:bigint,user_id:bigint,label:int>" in plan or \
        "struct<impression_id:bigint,user_id:bigint,label:int>" in plan


def test_filters_reach_the_scan(spark, sf01):
    plan = _plan(risk.crash_month_hour_heatmap(spark, sf01))
    assert "PushedFilters: [IsNotNull(month), IsNotNull(hour), Not(EqualTo(hour,99))]" in plan
