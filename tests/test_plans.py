"""Plan shape: built-in expressions only, no cartesian products."""

import pytest

from tunestar import jobs

CHECKED = ["build_songplays", "build_users", "users_level_history", "top_songs", "near_miss_plays",
           "check_foreign_keys", "quarantine_bad_rows", "daily_active_users", "session_summary"]


@pytest.mark.parametrize("name", CHECKED)
def test_plan_has_no_python_or_cartesian(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_scan_prunes_columns(spark, data_root):
    df = jobs.build_time(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<page:string,ts:bigint,userId:string>" in plan
