import random

from tests.models import greedy_first_writer
from tunestar.operators.first_writer import first_writer_wins


def _run(spark, rows, taken=None):
    df = spark.createDataFrame(rows, "seq long, id string, name string")
    out = first_writer_wins(df, ["id", "name"], ["seq"], taken)
    return sorted((r.seq, r.id, r.name) for r in out.collect())


def test_loser_does_not_block_its_other_key(spark):
    assert _run(spark, [(1, "1", "A"), (2, "2", "A"), (3, "2", "B")]) == [(1, "1", "A"), (3, "2", "B")]


def test_null_keys_and_identical_rows(spark):
    rows = [(1, None, "A"), (2, "1", None), (3, "1", "A"), (3, "1", "A"), (4, "2", "A")]
    assert _run(spark, rows) == [(3, "1", "A")]


def test_taken_values_are_skipped(spark):
    taken = {"id": spark.createDataFrame([("1",)], "id string"),
             "name": spark.createDataFrame([("B",)], "name string")}
    rows = [(1, "1", "A"), (2, "2", "A"), (3, "3", "B"), (4, "4", "C")]
    assert _run(spark, rows, taken) == [(2, "2", "A"), (4, "4", "C")]


def test_matches_sequential_model_on_colliding_keys(spark):
    rng = random.Random(7)
    for _ in range(4):
        rows = [(i, str(rng.randrange(12)), "n" + str(rng.randrange(12))) for i in range(60)]
        want = sorted((r["seq"], r["id"], r["name"]) for r in greedy_first_writer(
            [{"seq": s, "id": i, "name": n} for s, i, n in rows], ["id", "name"]))
        assert _run(spark, rows) == want


def test_long_chain_needs_several_rounds(spark):
    # each row conflicts with the next on alternating keys
    rows = [(i, str(i // 2), "n" + str((i + 1) // 2)) for i in range(20)]
    want = sorted((r["seq"], r["id"], r["name"]) for r in greedy_first_writer(
        [{"seq": s, "id": i, "name": n} for s, i, n in rows], ["id", "name"]))
    assert _run(spark, rows) == want
