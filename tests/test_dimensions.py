"""Dimension and fact builds against sequential models over the raw tables."""

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.models import artists_model, songs_model
from tunestar import jobs

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_artists_and_songs_follow_first_writer_rule(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    raw = pd.read_parquet(f"{path}/song_records.parquet")
    want_artists = artists_model(raw)
    inp = jobs.Inputs(spark, path)
    got_artists = sorted((r.artist_id, r.name) for r in inp.artists().collect())
    assert got_artists == sorted((a["artist_id"], a["name"]) for a in want_artists)
    want_songs = songs_model(raw, {a["artist_id"] for a in want_artists})
    got_songs = sorted((r.song_id, r.title, r.artist_id, r.duration) for r in inp.songs().collect())
    assert got_songs == sorted((s["song_id"], s["title"], s["artist_id"], s["duration"]) for s in want_songs)


@pytest.mark.parametrize("folder", FOLDERS)
def test_songplays_match_exact_catalog_lookup(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    inp = jobs.Inputs(spark, path)
    facts = inp.songplays().toPandas()
    plays = inp.plays().toPandas()
    assert len(facts) == len(plays)
    cat = inp.catalog().toPandas()
    keyed = plays.merge(cat, how="left", left_on=["song", "artist", "length"],
                        right_on=["title", "name", "duration"])
    assert len(keyed) == len(plays)
    assert int(keyed["song_id"].notna().sum()) == int(facts["song_id"].notna().sum())
    assert facts["songplay_id"].is_unique
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", i)
               for i in facts["songplay_id"])
    assert not facts["user_agent"].dropna().str.contains("\"").any()


def test_songplay_ids_do_not_depend_on_partitioning(spark, data_root):
    path = f"{data_root}/sf0.001"
    a = jobs.songplay_ids(spark, path).select("songplay_id")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.songplay_ids(spark, path).select("songplay_id")
        assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_users_quarantine_long_gender(spark, data_root):
    users = jobs.build_users(spark, f"{data_root}/odd")
    assert users.where(F.length("gender") > 1).count() == 0
    assert users.groupBy("user_id").count().where("count > 1").count() == 0


def test_copy_numbering_splits_large_groups(spark, monkeypatch):
    from tunestar.plans import plays as P
    rows = [("f", 1, 1, 5, 9, "a")] * 7 + [("f", 1, 1, 5, 9, "b")] * 2 + [("g", 1, 1, 5, 9, "a")]
    df = spark.createDataFrame(rows, "file_path string, session_id long, item_in_session long, ts long, "
                                     "user_id long, level string")
    want = sorted((r.file_path, r.level, r.occurrence, r.songplay_id)
                  for r in P.with_songplay_ids(df).collect())
    monkeypatch.setattr(P, "COPIES_PER_CHUNK", 3)
    got = sorted((r.file_path, r.level, r.occurrence, r.songplay_id) for r in P.with_songplay_ids(df).collect())
    assert got == want
    assert [o for f, lv, o, _ in got if f == "f"] == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert len({i for *_, i in got}) == 10
