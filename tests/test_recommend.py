"""Songs played together and suggestions against brute force over made-up listeners."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tunestar.plans import recommend


def _listens(seed):
    rnd = random.Random(seed)
    songs = [f"s{i:02d}" for i in range(40)]
    heard = {user: rnd.sample(songs, rnd.randint(1, 8)) for user in range(30)}
    return heard | {100: songs, 101: songs[::2], 102: songs[::3], 103: []}


def _partners(heard, top):
    shared, listeners = Counter(), Counter(song for songs in heard.values() for song in songs)
    for songs in heard.values():
        shared.update(permutations(songs, 2))
    by_song = defaultdict(list)
    for (song, other), n in shared.items():
        if n >= 2:
            by_song[song].append((-n, other))
    return {(song, rank, other, -n, listeners[song]) for song, found in by_song.items()
            for rank, (n, other) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("busy", [0, 2, 10])
def test_partners_equal_brute_force_however_many_listeners_are_busy(spark, busy):
    heard = _listens(busy)
    listened = spark.createDataFrame([(u, s) for u, songs in heard.items() for s in songs], "user_id long, song_id string")
    found = recommend.songs_played_together(listened, top=5, busy_listeners=busy, busy_songs=8)
    assert set(map(tuple, found.collect())) == _partners(heard, 5)


def test_suggestions_equal_brute_force(spark):
    heard = _listens(7)
    partners = _partners(heard, 10)
    want = set()
    for user, songs in heard.items():
        scores = Counter()
        for song, _, other, shared, _ in partners:
            if song in songs and other not in songs:
                scores[other] += shared
        ranked = sorted((-n, other) for other, n in scores.items())[:3]
        want |= {(user, rank, other, -n) for rank, (n, other) in enumerate(ranked, 1)}
    listened = spark.createDataFrame([(u, s) for u, songs in heard.items() for s in songs], "user_id long, song_id string")
    found = recommend.recommend_songs(listened, recommend.songs_played_together(listened), top=3)
    assert set(map(tuple, found.collect())) == want


def test_nobody_listens(spark):
    nothing = spark.createDataFrame([], "user_id long, song_id string")
    assert recommend.songs_played_together(nothing).count() == 0


def test_pairs_of_songs_are_counted_without_moving_each(spark, monkeypatch):
    monkeypatch.setattr(recommend, "PAIRS_PER_TASK", 100)
    listened = spark.createDataFrame([(u, s) for u, songs in _listens(3).items() for s in songs], "user_id long, song_id string")
    found = recommend.songs_played_together(listened, busy_listeners=0)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(song#" in plan
    assert not re.search(r"hashpartitioning\(\w+#\d+L?, \w+#", plan)


def test_suggestions_are_added_up_once_without_looking_up_heard_songs(spark):
    listened = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a")], "user_id long, song_id string")
    partners = spark.createDataFrame([("a", "b", 3), ("a", "c", 2), ("b", "c", 2), ("b", "a", 3)],
                                     "song_id string, other_song_id string, shared_listeners long")
    found = recommend.recommend_songs(listened, partners)
    assert sorted(map(tuple, found.collect())) == [(1, 1, "c", 4), (2, 1, "b", 3), (2, 2, "c", 2)]
    assert "LeftAnti" not in found._jdf.queryExecution().executedPlan().toString()
