"""Runnable jobs: each takes a session and the folder holding the raw tables.

A job reads only what it needs from ``<folder>/<table>.parquet`` and returns a
lazy DataFrame (loads that must write do so before returning). These are the
entry points a scheduler or notebook calls; the plans they use live in
``tunestar.plans`` and take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators import components, misspelt, stored_lookup
from tunestar.operators import enrich as E
from tunestar.operators.enrich import build_catalog, empty_catalog, enrich
from tunestar.operators.runs import level_history
from tunestar.operators.upsert import upsert
from tunestar.plans import (analytics, approx, audience, audit, backfill, churn, level_updates, listening, publish, quality,
                            recommend, repair, reports)
from tunestar.plans import dimensions as dims
from tunestar.plans import plays as P
from tunestar.plans import loads
from tunestar.schemas import SONGPLAYS
from tunestar.session import cut_lineage, new_work_dir
from tunestar.sources import files, tables
from tunestar.sources.warehouse import Warehouse, work_database, work_warehouse

# ------------------------------------------------------------------ shared inputs


class Inputs:
    """Raw tables of one folder, with the loaded catalog built once per job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._artists = None
        self._songs = None

    def songs_raw(self) -> DataFrame:
        return tables.song_records(self.spark, self.folder)

    def logs_raw(self) -> DataFrame:
        return tables.log_events(self.spark, self.folder)

    def plays(self) -> DataFrame:
        return P.valid_plays(self.logs_raw())

    def artists(self) -> DataFrame:
        if self._artists is None:
            self._artists = dims.build_artists(self.songs_raw())
        return self._artists

    def songs(self) -> DataFrame:
        if self._songs is None:
            self._songs = dims.build_songs(self.songs_raw(), self.artists())
        return self._songs

    def catalog(self) -> DataFrame:
        return build_catalog(self.songs(), self.artists())

    def songplays(self) -> DataFrame:
        return dims.songplays_from(self.plays(), self.catalog())

    def enriched_plays(self) -> DataFrame:
        """The facts without ids, which cost an aggregation over all play columns."""
        columns = [c for c in SONGPLAYS.columns if c != "songplay_id"]
        return enrich(self.plays(), self.catalog()).select(*columns)


# ------------------------------------------------------------------ dimensions and fact


def build_artists(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).artists()


def build_songs(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).songs()


def build_time(spark: SparkSession, folder: str) -> DataFrame:
    return dims.build_time(Inputs(spark, folder).plays())


def build_users(spark: SparkSession, folder: str) -> DataFrame:
    return dims.build_users(Inputs(spark, folder).plays())


def users_latest_level(spark: SparkSession, folder: str) -> DataFrame:
    return dims.users_latest_level(Inputs(spark, folder).plays())


def first_play_per_user_file(spark: SparkSession, folder: str) -> DataFrame:
    return dims.first_play_per_user_file(Inputs(spark, folder).plays()).select(
        "file_path", "user_id", "ts", "first_name", "last_name", "gender", "level", "plays")


def build_songplays(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).songplays()


def songplay_ids(spark: SparkSession, folder: str) -> DataFrame:
    return P.with_songplay_ids(Inputs(spark, folder).plays()).select(
        *P.ID_KEY, "occurrence", "songplay_id")


def conform_plays(spark: SparkSession, folder: str) -> DataFrame:
    return P.conform_plays(Inputs(spark, folder).logs_raw())


# ------------------------------------------------------------------ lookup


_ENRICHED = ["file_path", "session_id", "item_in_session", "ts", "song", "artist", "length",
             "song_id", "artist_id"]


def enrich_plays(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return enrich(inp.plays(), inp.catalog()).select(*_ENRICHED)


def enrich_plays_no_match(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return enrich(inp.plays(), empty_catalog(spark)).select(*_ENRICHED)


def enrich_stored_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays with their catalog ids, looked up between tables stored in matching buckets."""
    inp, base = Inputs(spark, folder), work_database(spark, "lookup")
    stored_lookup.store_plays(inp.plays(), f"{base}.plays")
    stored_lookup.store_catalog(inp.catalog(), f"{base}.catalog")
    return stored_lookup.enrich_stored(spark, f"{base}.plays", f"{base}.catalog").select(*_ENRICHED)


def lookup_song_ids(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return E.lookup_song_ids(inp.plays(), inp.catalog())


def filter_matched_plays(spark: SparkSession, folder: str) -> DataFrame:
    facts = Inputs(spark, folder).enriched_plays()
    return facts.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())


def count_matched_plays(spark: SparkSession, folder: str) -> DataFrame:
    facts = Inputs(spark, folder).enriched_plays()
    matched = F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()
    return facts.agg(F.count(F.lit(1)).alias("plays"),
                     F.count_if(matched).alias("matched_plays"))


def filter_song_title(spark: SparkSession, folder: str, title: str | None = None) -> DataFrame:
    """Loaded songs with exactly ``title``; by default the title of the smallest song_id."""
    songs = Inputs(spark, folder).songs()
    if title is None:
        first = songs.orderBy("song_id").select("title").limit(1).collect()
        if not first:
            return songs.limit(0)
        title = first[0]["title"]
    return songs.where(F.col("title") == F.lit(title))


def join_songs_artists(spark: SparkSession, folder: str) -> DataFrame:
    songs = tables.prior_songs(spark, folder)
    artists = tables.prior_artists(spark, folder)
    return songs.join(artists, "artist_id", "inner").select(
        "song_id", "title", "artist_id", F.col("name").alias("artist_name"), "location",
        "year", "duration")


def distinct_artist_names(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).artists().select("name").distinct()


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    names = ["dim_artists_prior", "dim_songs_prior", "dim_users_prior"]
    parts = [tables.read_table(spark, folder, n).groupBy().count()
             .select(F.lit(n).alias("table_name"), F.col("count").alias("row_count"))
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_users(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return tables.prior_users(spark, folder).orderBy("user_id").limit(n)


# ------------------------------------------------------------------ quality


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return quality.check_not_null(inp.songs_raw(), inp.logs_raw())


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_key(Inputs(spark, folder).songs_raw())


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(Inputs(spark, folder).songs_raw())


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_ranges(Inputs(spark, folder).songs_raw())


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_types(Inputs(spark, folder).logs_raw())


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    plays = inp.plays()
    return quality.check_foreign_keys({
        "artists": inp.artists(), "songs": inp.songs(), "time": dims.build_time(plays),
        "users": dims.build_users(plays), "songplays": inp.enriched_plays()})


def audit_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Every breach of the declared rules in warehouse tables stored as plain files."""
    return audit.audit_warehouse(_stored_warehouse(spark, folder), fact_id="id")


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rejected raw row with its rule to a quarantine folder; count them per file and rule."""
    inp = Inputs(spark, folder)
    songs = cut_lineage(quality.rejected_song_records(inp.songs_raw(), inp.artists()), "rejected-song-records")
    logs = cut_lineage(quality.rejected_log_events(inp.logs_raw()), "rejected-log-events")
    return quality.quarantine_counts(songs, logs)


# ------------------------------------------------------------------ analytics


def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return analytics.top_songs(inp.enriched_plays(), inp.songs(), inp.artists())


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return analytics.top_artists(inp.enriched_plays(), inp.artists())


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_users(Inputs(spark, folder).plays())


def plays_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    plays = Inputs(spark, folder).plays()
    return analytics.plays_by_hour(plays, dims.build_time(plays))


def plays_by_week_level(spark: SparkSession, folder: str) -> DataFrame:
    plays = Inputs(spark, folder).plays()
    return analytics.plays_by_week_level(plays, dims.build_time(plays))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_active_users(Inputs(spark, folder).plays())


def user_listening_summary(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return analytics.user_listening_summary(inp.enriched_plays(), dims.build_users(inp.plays()))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return analytics.session_summary(inp.enriched_plays())


def plays_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.plays_by_location(Inputs(spark, folder).plays())


def match_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.match_rate_by_day(Inputs(spark, folder).enriched_plays())


def songs_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return analytics.songs_by_decade(inp.songs(), inp.enriched_plays())


def songs_never_played(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return analytics.songs_never_played(inp.songs(), inp.enriched_plays())


def users_by_gender_level(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.users_by_gender_level(dims.build_users(Inputs(spark, folder).plays()))


def artist_catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return analytics.artist_catalog_summary(inp.songs_raw(), inp.artists(), inp.songs(), inp.enriched_plays())


def users_level_history(spark: SparkSession, folder: str) -> DataFrame:
    return level_history(Inputs(spark, folder).plays()).select(
        "user_id", "level", "valid_from", "valid_to", "plays")


def upgrade_events_by_week(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return reports.upgrade_events_by_week(inp.logs_raw(), level_history(inp.plays()))


def session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions re-cut by half an hour of inactivity over the events of both clients."""
    columns = ["userId", "sessionId", "ts"]
    return listening.session_gaps(tables.log_events(spark, folder).select(*columns).unionByName(
        tables.client_events(spark, folder).select(*columns)))


def song_skip_rate(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return listening.song_skip_rate(inp.plays(), inp.catalog())


def listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    return listening.listener_retention(Inputs(spark, folder).plays())


# ------------------------------------------------------------------ reports


def duplicate_events_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_events_report(Inputs(spark, folder).logs_raw())


def late_events_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_events_report(Inputs(spark, folder).logs_raw())


def user_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_attribute_drift(Inputs(spark, folder).plays())


def users_never_playing(spark: SparkSession, folder: str) -> DataFrame:
    return reports.users_never_playing(Inputs(spark, folder).logs_raw())


def listening_seconds_by_user_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.listening_seconds_by_user_day(Inputs(spark, folder).plays())


def unmatched_play_keys(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return reports.unmatched_play_keys(inp.plays(), inp.catalog())


def near_miss_plays(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return reports.near_miss_plays(inp.plays(), inp.catalog())


def artist_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.artist_spelling_variants(Inputs(spark, folder).songs_raw())


def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    return files.discover_files(tables.input_files(spark, folder))


def artist_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return components.artist_identity_clusters(Inputs(spark, folder).songs_raw())


# ------------------------------------------------------------------ approximate


def approx_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_listeners(Inputs(spark, folder).plays())


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_length_quantiles(Inputs(spark, folder).plays())


def approx_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_songs(Inputs(spark, folder).enriched_plays())


# ------------------------------------------------------------------ audience and suggestions


def songs_played_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each catalog song, the ten other songs that most of its listeners also play."""
    return recommend.songs_played_together(recommend.listens(Inputs(spark, folder).enriched_plays()))


def recommend_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Ten catalog songs for each listener that they have not played yet."""
    listened = cut_lineage(recommend.listens(Inputs(spark, folder).enriched_plays()), "listens")
    return recommend.recommend_songs(listened, recommend.songs_played_together(listened))


def rolling_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and monthly listeners as of every day, from stored daily summaries."""
    sketches = cut_lineage(audience.daily_listener_sketches(Inputs(spark, folder).plays()), "daily-listeners")
    return audience.rolling_listeners(sketches, {"listeners_7d": 7, "listeners_28d": 28})


def plays_with_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return audience.plays_with_subtotals(Inputs(spark, folder).enriched_plays())


def match_misspelt_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog songs that unmatched plays probably mean."""
    inp = Inputs(spark, folder)
    catalog = inp.catalog()
    return misspelt.match_misspelt(enrich(inp.plays(), catalog).where("song_id IS NULL"), catalog)


def predict_churn(spark: SparkSession, folder: str, cutoff_ms: int = 1_550_448_000_000) -> DataFrame:
    """Each listener's risk of not playing in the four weeks from the cutoff, by default 2019-02-18 UTC.

    Learned from four fifths of the users. The model is stored in the work folder, beside the
    share of pairs of other users that it ranks rightly.
    """
    events = tables.log_events(spark, folder)
    held_out = F.pmod("user_id", F.lit(5)) == 0
    habits = cut_lineage(churn.listener_habits(events, cutoff_ms), "listener-habits")
    stopped = cut_lineage(churn.stopped_listeners(events, cutoff_ms), "stopped-listeners")
    model = churn.fit_churn(habits, stopped.where(~held_out))
    out = new_work_dir(spark, "churn")
    model.save(f"{out}/model")
    scored = cut_lineage(stopped.join(churn.churn_risk(model, habits), "user_id")
                         .select("user_id", "stopped", held_out.alias("held_out"), "risk"), "churn-risk")
    quality_reached = churn.ranking_quality(scored.where("held_out"))
    spark.createDataFrame([(cutoff_ms, quality_reached)], "cutoff_ms long, ranked_rightly double").write.json(f"{out}/quality")
    return scored


# ------------------------------------------------------------------ reference SQL (DuckDB)

TABLE_COUNTS_SQL = """
SELECT 'dim_artists_prior' AS table_name, count(*) AS row_count FROM dim_artists_prior
UNION ALL SELECT 'dim_songs_prior', count(*) FROM dim_songs_prior
UNION ALL SELECT 'dim_users_prior', count(*) FROM dim_users_prior
"""

PREVIEW_USERS_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM dim_users_prior ORDER BY user_id LIMIT 5
"""

JOIN_SONGS_ARTISTS_SQL = """
SELECT s.song_id, s.title, s.artist_id, a.name AS artist_name, a.location, s.year, s.duration
FROM dim_songs_prior s JOIN dim_artists_prior a ON s.artist_id = a.artist_id
"""


# ------------------------------------------------------------------ merges into existing tables


def merge_artists_into_prior(spark: SparkSession, folder: str) -> DataFrame:
    prior = tables.prior_artists(spark, folder)
    new = dims.build_artists(tables.song_records(spark, folder), existing=prior)
    return prior.select(*new.columns).unionByName(new)


def merge_songs_into_prior(spark: SparkSession, folder: str) -> DataFrame:
    artists = merge_artists_into_prior(spark, folder)
    prior = tables.prior_songs(spark, folder).select(
        "song_id", "title", "artist_id", F.col("year").cast("int").alias("year"), "duration")
    new = dims.build_songs(tables.song_records(spark, folder), artists, existing=prior)
    return prior.unionByName(new)


def upsert_users_into_prior(spark: SparkSession, folder: str) -> DataFrame:
    prior = tables.prior_users(spark, folder)
    incoming = dims.users_before_quarantine(Inputs(spark, folder).plays())
    return upsert(prior, incoming, "user_id", ["level"], reject_new=dims.gender_too_long())


# ------------------------------------------------------------------ warehouse loads


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """New song and log rows applied to a warehouse seeded with the prior dimensions."""
    wh = work_warehouse(spark, "incremental")
    loads.seed_warehouse(wh, tables.prior_artists(spark, folder), tables.prior_songs(spark, folder),
                            tables.prior_users(spark, folder))
    return loads.incremental_load(wh, tables.song_records(spark, folder), tables.log_events(spark, folder))


def replay_load(spark: SparkSession, folder: str) -> DataFrame:
    """The full load run twice without a reset; counts after the second run."""
    wh = work_warehouse(spark, "replay")
    songs, logs = tables.song_records(spark, folder), tables.log_events(spark, folder)
    loads.load_all(wh, songs, logs)
    loads.load_all(wh, songs, logs)
    return wh.counts()


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """A load stopped after the dimensions and part of the facts, then retried without reset."""
    wh = work_warehouse(spark, "resume")
    songs, logs = tables.song_records(spark, folder), tables.log_events(spark, folder)
    loads.load_all(wh, songs, logs, steps=("artists", "songs", "time", "users"))
    first_file = logs.agg(F.min("file_path")).first()[0]
    if first_file is not None:
        loads.Loader(wh).load_logs(logs.where(F.col("file_path") == first_file), steps=("songplays",))
    loads.load_all(wh, songs, logs)
    return wh.counts()


def write_songplays_by_month(spark: SparkSession, folder: str) -> DataFrame:
    facts = Inputs(spark, folder).songplays()
    return loads.export_songplays_by_month(facts, new_work_dir(spark, "songplays-by-month"))


def publish_warehouse(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """The five tables under their names in ``database``, in place of an earlier run's, and what each column holds."""
    warehouse = Warehouse(spark, database, by_day=False) if database else work_warehouse(spark, "published", by_day=False)
    warehouse.reset()
    loads.load_all(warehouse, tables.song_records(spark, folder), tables.log_events(spark, folder))
    return publish.describe_tables(spark, warehouse.database)


def late_play_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Plays loaded against the prior catalog that get their ids once the new songs are loaded."""
    warehouse = work_warehouse(spark, "backfill")
    loads.seed_warehouse(warehouse, tables.prior_artists(spark, folder), tables.prior_songs(spark, folder),
                         tables.prior_users(spark, folder))
    logs = tables.log_events(spark, folder)
    loads.Loader(warehouse).load_logs(logs, steps=("songplays",))
    loads.Loader(warehouse).load_songs(tables.song_records(spark, folder))
    return backfill.backfill_late_songs(warehouse, logs)


def _stored_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    names = ("artists", "songs", "users", "time", "songplays")
    return {name: tables.read_table(spark, folder, f"stored_{name}") for name in names}


def repair_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Mended copies of warehouse tables stored as plain files, and what became of each load's rows."""
    return repair.repair_warehouse(_stored_warehouse(spark, folder), work_database(spark, "repaired"), fact_id="id")


def update_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """The level history of an older warehouse, carried on with the plays of new day files."""
    database = work_database(spark, "levels")
    level_updates.create_level_history(spark, database)
    older = tables.read_table(spark, folder, "stored_songplays").drop("loaded_at").distinct()
    level_updates.merge_plays(spark, database, older.withColumn("file_path", F.lit("stored_songplays")))
    level_updates.merge_plays(spark, database, Inputs(spark, folder).plays())
    return level_updates.stored_level_history(spark, database)
