"""Queries over the enriched fact table against pandas models of the same rules.

The catalog itself is checked against a sequential model in test_dimensions;
here it is taken from Spark and every downstream rule is recomputed in pandas.
"""

import math

import numpy as np
import pandas as pd
import pytest

from tests.models import components_model
from tunestar import jobs
from tunestar.plans import dimensions as dims

FOLDERS = ["sf0.001", "odd"]


def _frame(df):
    return df.toPandas()


def _same(got: pd.DataFrame, want: pd.DataFrame):
    cols = list(want.columns)
    assert list(got.columns) == cols

    def rows(df):
        out = []
        for r in df.itertuples(index=False):
            vals = []
            for v in r:
                if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
                    vals.append(None)
                elif isinstance(v, (float, np.floating)):
                    vals.append(round(float(v), 6))
                elif isinstance(v, np.integer):
                    vals.append(int(v))
                elif isinstance(v, pd.Timestamp):
                    vals.append(v.to_pydatetime())
                else:
                    vals.append(v)
            out.append(tuple(vals))
        return sorted(out, key=repr)

    assert rows(got) == rows(want)


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    path = f"{data_root}/{request.param}"
    inp = jobs.Inputs(spark, path)
    plays = _frame(inp.plays())
    cat = _frame(inp.catalog())
    facts = plays.merge(cat, how="left", left_on=["song", "artist", "length"],
                        right_on=["title", "name", "duration"])
    return {"spark": spark, "path": path, "inp": inp, "plays": plays, "cat": cat, "facts": facts,
            "songs": _frame(inp.songs()), "artists": _frame(inp.artists())}


def test_lookup_and_counts(case):
    spark, path, facts, cat = case["spark"], case["path"], case["facts"], case["cat"]
    keys = set(zip(case["plays"]["song"], case["plays"]["artist"], case["plays"]["length"]))
    want = cat[[k in keys for k in zip(cat["title"], cat["name"], cat["duration"])]]
    want = want.rename(columns={"title": "song", "name": "artist", "duration": "length"})[
        ["song_id", "artist_id", "song", "artist", "length"]]
    _same(_frame(jobs.lookup_song_ids(spark, path)), want)
    got = jobs.count_matched_plays(spark, path).first()
    assert (got.plays, got.matched_plays) == (len(facts), int(facts["song_id"].notna().sum()))
    assert jobs.filter_matched_plays(spark, path).count() == int(facts["song_id"].notna().sum())


def test_top_songs_and_artists(case):
    spark, path, facts = case["spark"], case["path"], case["facts"]
    per_song = facts.dropna(subset=["song_id"]).groupby("song_id").size().rename("plays").reset_index()
    per_song = per_song.sort_values(["plays", "song_id"], ascending=[False, True]).head(10)
    per_song["rank"] = range(1, len(per_song) + 1)
    names = case["songs"].merge(case["artists"][["artist_id", "name"]], on="artist_id", how="left")
    want = per_song.merge(names, on="song_id", how="left").rename(columns={"name": "artist_name"})
    want["rank"] = want["rank"].astype("int32")
    _same(_frame(jobs.top_songs(spark, path)), want[["rank", "song_id", "title", "artist_name", "plays"]])
    per_artist = (facts.dropna(subset=["artist_id"]).groupby("artist_id")
                  .agg(plays=("user_id", "size"), listeners=("user_id", "nunique")).reset_index())
    per_artist = per_artist.sort_values(["plays", "artist_id"], ascending=[False, True]).head(10)
    per_artist["rank"] = range(1, len(per_artist) + 1)
    want = per_artist.merge(case["artists"][["artist_id", "name"]], on="artist_id", how="left")
    _same(_frame(jobs.top_artists(spark, path)), want[["rank", "artist_id", "name", "plays", "listeners"]])


def test_unmatched_and_near_misses(case):
    spark, path, facts, cat = case["spark"], case["path"], case["facts"], case["cat"]
    missed = facts[facts["song_id"].isna()]
    want = (missed.groupby(["song", "artist", "length"], dropna=False)
            .agg(plays=("user_id", "size"), users=("user_id", "nunique")).reset_index())
    _same(_frame(jobs.unmatched_play_keys(spark, path)), want)
    keyed = missed.dropna(subset=["song", "artist", "length"]).groupby(
        ["song", "artist", "length"]).size().rename("plays").reset_index()
    keyed["_s"] = keyed["song"].str.strip(" ").str.lower()
    keyed["_a"] = keyed["artist"].str.strip(" ").str.lower()
    c = cat.assign(_s=cat["title"].str.strip(" ").str.lower(), _a=cat["name"].str.strip(" ").str.lower())
    pairs = keyed.merge(c, on=["_s", "_a"])
    pairs = pairs[(pairs["length"] - pairs["duration"]).abs() <= 0.0001]
    _same(_frame(jobs.near_miss_plays(spark, path)), pairs[["song", "artist", "length", "song_id", "plays"]])


def test_per_day_session_and_user_summaries(case):
    spark, path, facts = case["spark"], case["path"], case["facts"]
    f = facts.assign(play_date=facts["start_time"].dt.date, matched=facts["song_id"].notna())
    want = f.groupby("play_date").agg(plays=("user_id", "size"), matched_plays=("matched", "sum")).reset_index()
    want["match_rate"] = want["matched_plays"] / want["plays"]
    _same(_frame(jobs.match_rate_by_day(spark, path)), want)
    s = f.groupby(["user_id", "session_id"]).agg(
        plays=("user_id", "size"), started=("start_time", "min"), ended=("start_time", "max"),
        distinct_songs=("song_id", "nunique")).reset_index()
    s["span_ms"] = ((s["ended"] - s["started"]).dt.total_seconds() * 1000).round().astype("int64")
    _same(_frame(jobs.session_summary(spark, path)),
          s[["user_id", "session_id", "plays", "started", "ended", "span_ms", "distinct_songs"]])
    users = _frame(dims.build_users(case["inp"].plays()))
    u = f.groupby("user_id").agg(
        plays=("user_id", "size"), sessions=("session_id", "nunique"), first_play=("start_time", "min"),
        last_play=("start_time", "max"), matched_plays=("matched", "sum"),
        distinct_songs=("song_id", "nunique")).reset_index().merge(users[["user_id", "level"]], on="user_id")
    _same(_frame(jobs.user_listening_summary(spark, path)),
          u[["user_id", "level", "plays", "sessions", "first_play", "last_play", "matched_plays", "distinct_songs"]])


def test_catalog_summaries(case):
    spark, path, facts = case["spark"], case["path"], case["facts"]
    songs, artists = case["songs"], case["artists"]
    played = set(facts["song_id"].dropna())
    _same(_frame(jobs.songs_never_played(spark, path)),
          songs[~songs["song_id"].isin(played)][["song_id", "title", "artist_id", "year"]])
    per_song = facts.dropna(subset=["song_id"]).groupby("song_id").size().rename("n")
    d = songs.merge(per_song, left_on="song_id", right_index=True, how="left")
    d["decade"] = d["year"] - d["year"] % 10
    want = d.groupby("decade", dropna=False).agg(
        songs=("song_id", "size"), plays=("n", "sum"), avg_duration=("duration", "mean")).reset_index()
    want["plays"] = want["plays"].astype("int64")
    _same(_frame(jobs.songs_by_decade(spark, path)), want)
    raw = pd.read_parquet(f"{path}/song_records.parquet")
    recs = raw.dropna(subset=["artist_id"]).groupby("artist_id").size().rename("records").reset_index()
    recs["loaded"] = recs["artist_id"].isin(set(artists["artist_id"]))
    recs["songs_loaded"] = recs["artist_id"].map(songs.groupby("artist_id").size()).fillna(0).astype("int64")
    recs["matched_plays"] = recs["artist_id"].map(
        facts.dropna(subset=["artist_id"]).groupby("artist_id").size()).fillna(0).astype("int64")
    _same(_frame(jobs.artist_catalog_summary(spark, path)),
          recs[["artist_id", "loaded", "records", "songs_loaded", "matched_plays"]])


def test_foreign_keys_and_quarantine(case):
    spark, path, facts = case["spark"], case["path"], case["facts"]
    users = set(_frame(dims.build_users(case["inp"].plays()))["user_id"])
    orphan = facts[~facts["user_id"].isin(users)].groupby("user_id").size()
    want = pd.DataFrame({"child_table": "songplays", "column_name": "user_id",
                         "value": [str(u) for u in orphan.index], "child_rows": orphan.values})
    _same(_frame(jobs.check_foreign_keys(spark, path)), want)
    raw = pd.read_parquet(f"{path}/song_records.parquet")
    known = set(case["artists"]["artist_id"])
    rows = []
    for r in raw.to_dict("records"):
        lat, lon, d = r["artist_latitude"], r["artist_longitude"], r["duration"]
        bad_d = d is not None and not math.isnan(d) and not d > 0
        missing_song = r["song_id"] is None or r["title"] is None or d is None or math.isnan(d)
        rules = {
            "missing_artist": r["artist_id"] is None or r["artist_name"] is None,
            "bad_latitude": lat is not None and not math.isnan(lat) and not -90 <= lat <= 90,
            "bad_longitude": lon is not None and not math.isnan(lon) and not -180 <= lon <= 180,
            "missing_song": missing_song,
            "bad_duration": bad_d,
            "unknown_artist": not missing_song and not bad_d and r["artist_id"] not in known,
        }
        rows += [("song_records", r["file_path"], k) for k, v in rules.items() if v]
    logs = pd.read_parquet(f"{path}/log_events.parquet")
    plays = logs[logs["page"] == "NextSong"]
    bad = plays[~plays["userId"].fillna("").str.fullmatch(r"[0-9]+")
                | plays["userId"].fillna("").map(lambda u: u.isdigit() and int(u) >= 2 ** 63)]
    rows += [("log_events", p, "bad_user_id") for p in bad["file_path"]]
    want = pd.DataFrame(rows, columns=["source", "file_path", "rule"]).groupby(
        ["source", "file_path", "rule"]).size().rename("rows").reset_index()
    _same(_frame(jobs.quarantine_bad_rows(spark, path)), want)


def test_approximate_summaries_within_bounds(case):
    spark, path, facts = case["spark"], case["path"], case["facts"]
    exact = facts.assign(d=facts["start_time"].dt.date).groupby("d")["user_id"].nunique()
    for r in jobs.approx_daily_listeners(spark, path).collect():
        assert abs(r.approx_listeners - exact[r.play_date]) <= 0.05 * exact[r.play_date]
    for r in jobs.approx_length_quantiles(spark, path).collect():
        group = np.sort(facts[(facts["level"] == r.level) & facts["length"].notna()]["length"].values)
        assert r.n == len(group)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * len(group))
            ranks = np.nonzero(group == v)[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= 0.01 * len(group) + 1
    matched = facts.dropna(subset=["song_id"])
    n = len(matched)
    counts = matched.groupby("song_id").size()
    got = {r.song_id: r.approx_plays for r in jobs.approx_top_songs(spark, path).collect()}
    assert set(counts[counts >= 0.015 * n].index) <= set(got)
    assert all(counts[s] >= 0.005 * n and abs(v - counts[s]) <= 0.005 * n for s, v in got.items())


def test_artist_identity_clusters(case):
    spark, path = case["spark"], case["path"]
    raw = pd.read_parquet(f"{path}/song_records.parquet")
    pairs = [(a, n) for a, n in zip(raw["artist_id"], raw["artist_name"]) if a is not None]
    comp = components_model(pairs)
    got = {r.artist_id: (r.cluster_id, r.cluster_size, r.names)
           for r in jobs.artist_identity_clusters(spark, path).collect()}
    sizes = pd.Series(comp).value_counts()
    names = {}
    for a, n in pairs:
        if n is not None:
            names.setdefault(comp[a], set()).add(n)
    assert got == {a: (c, int(sizes[c]), len(names.get(c, ()))) for a, c in comp.items()}
