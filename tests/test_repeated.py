"""Rows with copies are told from the others without moving all rows."""

from tunestar import jobs
from tunestar.operators.repeated import split_repeated, without_stored
from tunestar.plans import plays as P


def _shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_rows_are_split_by_whether_their_key_occurs_again(spark):
    rows = [(1, None, "a"), (1, None, "b"), (1, 2, "c"), (None, 2, "d"), (None, None, "e")]
    single, repeated = split_repeated(spark.createDataFrame(rows, "x long, y long, z string"), ["x", "y"])
    assert {"a", "b"} <= {r.z for r in repeated.collect()}
    assert sorted(r.z for r in single.unionByName(repeated).collect()) == ["a", "b", "c", "d", "e"]
    assert not _shuffles(single) and not _shuffles(repeated)


def test_rows_stored_before_are_left_out(spark):
    ids = [f"{n:08x}-0000-0000-0000-00000000000a" for n in range(6)]
    rows = spark.createDataFrame([(i,) for i in ids], "id string")
    for held in ([], ids[:1], ids[1:], ids):
        left = without_stored(rows, spark.createDataFrame([(i,) for i in held], "id string"), "id")
        assert sorted(r.id for r in left.collect()) == sorted(set(ids) - set(held))
        assert not _shuffles(left)


def test_only_copies_are_shuffled_to_be_numbered(spark, data_root):
    plays = jobs.Inputs(spark, f"{data_root}/sf0.001").plays()
    plan = P.with_songplay_ids(plays)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan
    before_window = plan[plan.index("Window"):]
    assert "LeftSemi" in before_window


def test_duplicate_events_are_looked_for_among_repeated_rows(spark, data_root):
    plan = jobs.duplicate_events_report(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan
