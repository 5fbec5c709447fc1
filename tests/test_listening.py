"""Skipped songs against a sequential model."""

from collections import Counter, defaultdict

import pytest

from tunestar import jobs
from tunestar.plans import listening


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_song_skip_rate_equals_a_walk_through_each_session(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    inp = jobs.Inputs(spark, path)
    sessions = defaultdict(list)
    for r in jobs.enrich(inp.plays(), inp.catalog()).select("user_id", "session_id", "ts", "length", "song_id").collect():
        sessions[r["user_id"], r["session_id"]].append(r)
    plays, skipped = Counter(), Counter()
    for session in sessions.values():
        for r in session:
            later = [o["ts"] for o in session if o["ts"] > r["ts"]]
            if later and r["song_id"]:
                plays[r["song_id"]] += 1
                skipped[r["song_id"]] += min(later) - r["ts"] < 1000 * r["length"]
    got = {r["song_id"]: r[1:] for r in jobs.song_skip_rate(spark, path).collect()}
    assert got == {s: (n, skipped[s], skipped[s] / n) for s, n in plays.items()}
    assert got


def test_the_next_play_may_come_days_later(spark):
    day = listening.DAY_MS
    # A song of 100 s: skipped across midnight, heard out until three days later, last of all.
    times = [(1, 7, day - 50_000), (1, 7, day + 10_000), (1, 7, 4 * day), (1, None, 5 * day - 1), (1, None, 5 * day + 1)]
    plays = spark.createDataFrame([(*t, "s", "a", 100.0) for t in times],
                                  "user_id long, session_id long, ts long, song string, artist string, length double")
    catalog = spark.createDataFrame([("s", "a", 100.0, "s1", "a1")],
                                    "title string, name string, duration double, song_id string, artist_id string")
    assert [tuple(r) for r in listening.song_skip_rate(plays, catalog).collect()] == [("s1", 3, 2, 2 / 3)]
