"""Lookups, merges, incremental loads and backfills against a sequential model of the catalog."""

from collections import Counter

import pytest

from tests.models import artists_model, songs_model
from tunestar import jobs
from tunestar.plans import loads
from tunestar.sources import tables

PLAY = ["file_path", "sessionId", "itemInSession", "ts", "song", "artist", "length"]


class Model:
    """The catalog before and after the new song records, and the ids a play gets from each."""

    def __init__(self, spark, folder):
        pandas = lambda name: tables.read_table(spark, folder, name).toPandas()
        records, artists, songs = pandas("song_records"), pandas("dim_artists_prior"), pandas("dim_songs_prior")
        self.new_artists = artists_model(records)
        self.new_songs = songs_model(records, {a["artist_id"] for a in self.new_artists})
        added = artists_model(records, set(artists.artist_id), set(artists.name))
        self.artists = artists[["artist_id", "name"]].to_dict("records") + added
        self.songs = songs[["song_id", "title", "artist_id", "duration"]].to_dict("records") + songs_model(
            records, {a["artist_id"] for a in self.artists}, set(songs.song_id), set(songs.title))
        self.prior = self.catalog(songs.to_dict("records"), artists.to_dict("records"))
        self.merged = self.catalog(self.songs, self.artists)
        self.new = self.catalog(self.new_songs, self.new_artists)
        self.plays = [row for row in tables.log_events(spark, folder).where("page = 'NextSong'").collect()
                      if row.userId and row.userId.isascii() and row.userId.isdigit() and int(row.userId) < 2**63]

    @staticmethod
    def catalog(songs, artists):
        names = {a["artist_id"]: a["name"] for a in artists}
        return {(s["title"], names[s["artist_id"]], s["duration"]): (s["song_id"], s["artist_id"])
                for s in songs if s["artist_id"] in names}

    def enriched(self, catalog):
        return Counter((*(row[c] for c in PLAY), *catalog.get((row.song, row.artist, row.length), (None, None)))
                       for row in self.plays)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def model(spark, folder):
    return Model(spark, folder)


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_plays_get_the_ids_of_their_exact_match(spark, folder, model):
    assert _rows(jobs.enrich_plays(spark, folder)) == model.enriched(model.new)
    assert _rows(jobs.enrich_plays_no_match(spark, folder)) == model.enriched({})
    asked = {(p.song, p.artist, p.length) for p in model.plays}
    assert _rows(jobs.lookup_song_ids(spark, folder)) == Counter(
        (*ids, *key) for key, ids in model.new.items() if key in asked)


def test_songs_and_names_of_the_loaded_catalog(spark, folder, model):
    assert _rows(jobs.distinct_artist_names(spark, folder)) == Counter((a["name"],) for a in model.new_artists)
    song = model.new_songs[3]
    assert [r.song_id for r in jobs.filter_song_title(spark, folder, song["title"]).collect()] == [song["song_id"]]
    assert jobs.filter_song_title(spark, folder, song["title"] + " ").count() == 0
    first = min(model.new_songs, key=lambda s: s["song_id"])
    assert [r.title for r in jobs.filter_song_title(spark, folder).collect()] == [first["title"]]


def test_merges_equal_the_model(spark, folder, model):
    merged = jobs.merge_artists_into_prior(spark, folder).select("artist_id", "name")
    assert _rows(merged) == Counter((a["artist_id"], a["name"]) for a in model.artists)
    merged = jobs.merge_songs_into_prior(spark, folder).select("song_id", "title", "artist_id", "duration")
    assert _rows(merged) == Counter(tuple(s.values()) for s in model.songs)


def test_incremental_load_matches_plays_to_the_merged_catalog(spark, folder, model):
    added = jobs.incremental_load(spark, folder).select("user_id", "session_id", "song_id", "artist_id")
    assert _rows(added) == Counter((int(p.userId), p.sessionId, *model.merged.get((p.song, p.artist, p.length), (None, None)))
                                   for p in model.plays)
