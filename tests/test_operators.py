import datetime as dt
import random

from pyspark.sql import functions as F

from tests.models import components_model
from tunestar.operators.components import connected_components
from tunestar.operators.runs import level_history
from tunestar.operators.top_n import top_n


def test_components_match_union_find(spark):
    rng = random.Random(3)
    pairs = [(f"id{rng.randrange(40):02d}", f"n{rng.randrange(30)}") for _ in range(50)]
    pairs += [("lonely", None)]
    df = spark.createDataFrame(pairs, "node string, label string")
    got = {r.node: r.component for r in connected_components(df, df, "node", "label").collect()}
    assert got == components_model(pairs)


def test_components_long_chain(spark):
    pairs = [(f"a{i:03d}", f"n{i}") for i in range(30)] + [(f"a{i + 1:03d}", f"n{i}") for i in range(30)]
    df = spark.createDataFrame(pairs, "node string, label string")
    got = {r.node: r.component for r in connected_components(df, df, "node", "label").collect()}
    assert set(got.values()) == {"a000"} and len(got) == 31


def test_level_runs_stitch_across_buckets(spark, data_root):
    from tunestar.plans.plays import valid_plays
    plays = valid_plays(spark.read.parquet(f"{data_root}/sf0.001/log_events.parquet"))
    coarse = sorted(tuple(r) for r in level_history(plays, bucket_ms=10 ** 13).collect())
    fine = sorted(tuple(r) for r in level_history(plays, bucket_ms=60_000).collect())
    assert coarse == fine


def test_level_runs_hand_made(spark):
    t0 = dt.datetime(2019, 1, 1)
    rows = [(7, 1000, 0, 1, "free", t0), (7, 2000, 1, 1, "free", t0 + dt.timedelta(seconds=1)),
            (7, 3000, 2, 1, "paid", t0 + dt.timedelta(seconds=2)), (7, 3000, 2, 1, "free", t0 + dt.timedelta(seconds=2)),
            (7, 9000, 3, 1, "free", t0 + dt.timedelta(seconds=8))]
    df = spark.createDataFrame(rows, "user_id long, ts long, item_in_session long, session_id long, level string, "
                                     "start_time timestamp_ntz")
    got = [(r.level, r.plays) for r in level_history(df, bucket_ms=2500).orderBy("valid_from", "level").collect()]
    assert got == [("free", 3), ("paid", 1), ("free", 1)]


def test_top_n_ranks(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "k string, n long")
    out = top_n(df, [F.desc("n"), F.asc("k")], [-F.col("n"), F.col("k")], 3)
    assert [tuple(r) for r in out.orderBy("rank").collect()] == [(1, "c", 9), (2, "a", 5), (3, "b", 5)]
