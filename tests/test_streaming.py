"""File-stream loads on a small hand-made tree of day files."""

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F
from tunestar.plans import loads
from tunestar.plans.plays import valid_plays
from tunestar.streaming import sessions

DAY_MS = 86_400_000
T0 = 1546300800000  # 2019-01-01 00:00:00 UTC


def _event(user, ts, item, page="NextSong", level="free", song="s", gender="F"):
    # made-up listening events for the test
    return {"artist": "a", "auth": "Logged In", "firstName": "F" + user, "gender": gender,
            "itemInSession": item, "lastName": "L", "length": 100.0, "level": level,
            "location": "X, YZ", "method": "PUT", "page": page, "registration": 1.0, "sessionId": 1,
            "song": song, "status": 200, "ts": ts, "userAgent": '"ua"', "userId": user}


def _tree(root):
    days = {
        "2019-01-01": [_event("1", T0 + 1000, 0), _event("2", T0 + 3_600_000, 0),
                       _event("2", T0 + 3_600_000, 0)],
        "2019-01-02": [_event("1", T0 + DAY_MS + 5, 1, level="paid"),
                       _event("2", T0 + 3_600_000, 0),  # redelivered from the day before
                       _event("", T0 + DAY_MS + 9, 2)],
        "2019-01-03": [_event("3", T0 + 2 * DAY_MS, 0, gender="FF"),
                       _event("1", T0 + 1500, 3)],  # arrives two days late
    }
    for i, (day, events) in enumerate(sorted(days.items())):
        path = f"{root}/log_data/2019/01/{day}-events.json"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(json.dumps(e) for e in events))
        stamp = 1_600_000_000 + i * 60
        os.utime(path, (stamp, stamp))
    return f"{root}/log_data"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _sessions(events):
    """(user, started, ended, events, plays) by a walk over each user's events in time order."""
    found = []
    for event in sorted((e for e in events if e["userId"]), key=lambda e: (e["userId"], e["ts"])):
        user, ts, play = int(event["userId"]), event["ts"], event["page"] == "NextSong"
        if not found or found[-1][0] != user or ts - found[-1][2] > sessions.GAP_MS:
            found.append([user, ts, ts, 0, 0])
        found[-1][2:] = ts, found[-1][3] + 1, found[-1][4] + play
    return sorted((u, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=a), dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=b), n, p)
                  for u, a, b, n, p in found)


def test_followed_sessions_equal_a_batch_cut_also_after_restarts(spark, scratch):
    rnd = random.Random(1)
    gap = sessions.GAP_MS
    batches = [[_event(str(rnd.randint(1, 3)), T0 + rnd.randrange(40) * gap // 2 + rnd.choice((0, 0, 1)), i,
                       page=rnd.choice(["NextSong", "Home"])) for i in range(25)] for _ in range(4)]
    batches[1] += [_event("", T0, 0), _event("7", T0, 0), _event("7", T0 + 2 * gap, 1)]
    batches[2] += [_event("7", T0 + gap, 2)]  # joins two written sessions
    os.makedirs(f"{scratch}/events")
    for i, events in enumerate(batches):
        with open(f"{scratch}/events/{i}.json", "w", encoding="utf-8") as fh:
            fh.write("\n".join(json.dumps(e) for e in events))
        stream = (spark.readStream.schema("userId string, ts long, page string").option("maxFilesPerTrigger", 1)
                  .json(f"{scratch}/events"))
        if i != 2:  # two files wait for the last run
            sessions.follow_sessions(stream, f"{scratch}/sessions", f"{scratch}/checkpoint")
            seen = [e for batch in batches[:i + 1] for e in batch]
            assert _rows(sessions.followed_sessions(spark, f"{scratch}/sessions")) == _sessions(seen)
    closed = sessions.followed_sessions(spark, f"{scratch}/sessions", closed_at_ms=T0 + 3 * gap)
    assert _rows(closed) == [s for s in _sessions(seen) if s[2] < dt.datetime(2019, 1, 1) + dt.timedelta(milliseconds=2 * gap)]
