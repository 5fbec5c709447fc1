"""Rolling listeners, subtotals and misspelt songs against brute force over made-up plays."""

import datetime as dt
import random
from collections import defaultdict
from itertools import product

import pytest

from tunestar.operators.misspelt import candidates, match_misspelt
from tunestar.plans import audience

T0 = dt.datetime(2018, 12, 20, 23, 30)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_rolling_listeners_are_near_the_exact_number(spark):
    rnd = random.Random(3)
    days = [d for d in range(60) if d % 9 != 4]
    plays = [(T0 + dt.timedelta(days=d), rnd.randint(1, 4000)) for d in days for _ in range(300)]
    sketches = audience.daily_listener_sketches(spark.createDataFrame(plays, "start_time timestamp_ntz, user_id long"))
    found = audience.rolling_listeners(sketches, {"week": 7, "month": 28}).collect()
    assert len(found) == len(days)
    for row in found:
        for name, length in (("week", 7), ("month", 28)):
            exact = len({user for at, user in plays if 0 <= (row.play_date - at.date()).days < length})
            assert row[name] == pytest.approx(exact, rel=0.05)


def test_each_subtotal_equals_a_count_of_its_own(spark):
    rnd = random.Random(4)
    facts = [(T0 + dt.timedelta(days=rnd.randint(0, 60)), rnd.choice(["free", "paid", None]), rnd.choice(["a", "b", None]),
              rnd.randint(1, 9), rnd.choice(["s", "t", None])) for _ in range(200)]
    found = audience.plays_with_subtotals(spark.createDataFrame(
        facts, "start_time timestamp_ntz, level string, artist_id string, user_id long, song_id string"))
    groups = defaultdict(list)
    for at, level, artist, user, song in facts:
        for months, levels, artists in product((False, True), repeat=3):
            groups[None if months else at.date().replace(day=1), None if levels else level, None if artists else artist,
                   months, levels, artists].append((user, song))
    want = {(*key, len(rows), len({u for u, _ in rows}), len({s for _, s in rows if s})) for key, rows in groups.items()}
    assert set(map(tuple, found.collect())) == want
    assert audience.plays_with_subtotals(spark.createDataFrame([], spark.createDataFrame(
        facts, "start_time timestamp_ntz, level string, artist_id string, user_id long, song_id string").schema)).count() == 0


def test_subtotals_never_repeat_pairs_of_listeners_and_songs(spark):
    found = audience.plays_with_subtotals(spark.createDataFrame(
        [], "start_time timestamp_ntz, level string, artist_id string, user_id long, song_id string"))
    repeated = [line for line in found._jdf.queryExecution().analyzed().toString().splitlines() if "Expand" in line]
    repeated += [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert not [line for line in repeated if "user_id" in line and "song_id" in line]


def test_misspelt_songs_equal_brute_force(spark):
    rnd = random.Random(5)
    word = lambda most: "".join(rnd.choices("abc ", k=rnd.randint(0, most))).strip()
    catalog = [(word(9), word(5), f"S{i:03d}") for i in range(120)] + [("Café", "Ólafur", "S900"), ("", "", "S901")]
    plays = [(word(9), word(5)) for _ in range(250)] + [("CafÃ©", "olafur "), ("Cafe!", "Olafr"), (None, "a"), ("a", None)]
    plays += [(t[:3] + "b" + t[4:], n) for t, n, _ in catalog[:40]] + plays[:5]
    found = match_misspelt(spark.createDataFrame(plays, "song string, artist string"),
                           spark.createDataFrame(catalog, "title string, name string, song_id string"))
    plain = lambda text: {"Café": "cafe", "CafÃ©": "cafe", "Ólafur": "olafur"}.get(text, text.lower().strip())
    want = {}
    for song, artist in plays:
        if song is None or artist is None:
            continue
        edits, song_id = min((_distance(plain(song), plain(t)) + _distance(plain(artist), plain(n)), i) for t, n, i in catalog)
        if edits <= 2:
            want[song, artist] = (song_id, edits, plays.count((song, artist)))
    assert {(r.song, r.artist): (r.song_id, r.edits, r.plays) for r in found.collect()} == want
    assert "Cartesian" not in found._jdf.queryExecution().toString() and "NestedLoop" not in found._jdf.queryExecution().toString()


def test_a_popular_artists_plays_do_not_meet_all_songs_of_the_artist(spark):
    rnd = random.Random(3)
    title = lambda: "".join(rnd.choices("abcdefghijklmnopqrst", k=15))
    name = "an artist with a rather long name"
    songs = spark.createDataFrame([(title(), name) for _ in range(200)], "_title string, _name string")
    texts = spark.createDataFrame([(title(), name) for _ in range(200)], "_song string, _artist string")
    assert candidates(texts, songs).count() < 20
