"""The four dimensions and the fact table, built from raw records and events.

Arrival order is the order of file paths (ascending by code point), which is
chronological for day files; within a file, events are ordered by ts,
itemInSession, sessionId and then their remaining values, so every choice of a
"first" row is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions import calendar_columns, year_or_null
from tunestar.operators.enrich import build_catalog, enrich
from tunestar.operators.first_row import first_per_group
from tunestar.operators.first_writer import first_writer_wins
from tunestar.schemas import ARTISTS, SONGPLAYS, SONGS, USERS
from tunestar.plans.plays import VALID_PLAYS_SQL, songplay_id, with_occurrence

# ---------------------------------------------------------------- artists, songs


def artist_candidates(song_records: DataFrame) -> DataFrame:
    """One artist row per song record that passes the artists table's rules."""
    lat, lon = F.col("artist_latitude"), F.col("artist_longitude")
    ok = (F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull()
          & (lat.isNull() | lat.between(-90.0, 90.0))
          & (lon.isNull() | lon.between(-180.0, 180.0)))
    return song_records.where(ok).select(
        "file_path", "artist_id", F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))


def build_artists(song_records: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New artist rows, first writer winning on both artist_id and name.

    With ``existing`` (an artists table), candidates whose id or name is already
    present are skipped and the result holds only the rows to insert.
    """
    taken = None
    if existing is not None:
        taken = {"artist_id": existing.select("artist_id"), "name": existing.select("name")}
    accepted = first_writer_wins(artist_candidates(song_records), ["artist_id", "name"],
                                 ["file_path"], taken)
    return accepted.select(*ARTISTS.columns)


def song_candidates(song_records: DataFrame, artists: DataFrame) -> DataFrame:
    """One song row per record that passes the songs table's rules and whose artist is loaded."""
    ok = (F.col("song_id").isNotNull() & F.col("title").isNotNull()
          & F.col("duration").isNotNull() & (F.col("duration") > 0))
    rows = song_records.where(ok).select(
        "file_path", "song_id", "title", "artist_id",
        year_or_null("year").alias("year"), "duration")
    return rows.join(artists.select("artist_id"), on="artist_id", how="left_semi")


def build_songs(song_records: DataFrame, artists: DataFrame,
                existing: DataFrame | None = None) -> DataFrame:
    """New song rows, first writer winning on both song_id and exact title."""
    taken = None
    if existing is not None:
        taken = {"song_id": existing.select("song_id"), "title": existing.select("title")}
    accepted = first_writer_wins(song_candidates(song_records, artists), ["song_id", "title"],
                                 ["file_path"], taken)
    return accepted.select(*SONGS.columns)


# ---------------------------------------------------------------- time


def build_time(plays: DataFrame) -> DataFrame:
    """One row per distinct play timestamp with its calendar parts."""
    return plays.select("start_time").distinct().select("start_time", *calendar_columns("start_time"))


# ---------------------------------------------------------------- users

# Order of a user's plays inside one file; remaining ties go to the smallest
# (level, last name, first name, gender), nulls first.
PLAY_ORDER = ["ts", "item_in_session", "session_id", "level", "last_name", "first_name", "gender"]
USER_DETAILS = ["first_name", "last_name", "gender", "level"]


def first_play_per_user_file(plays: DataFrame) -> DataFrame:
    """Each user's first valid play in each file, with the user's play count there."""
    return first_per_group(plays, ["file_path", "user_id"], PLAY_ORDER,
                           ["ts", *USER_DETAILS], count_as="plays")


def users_before_quarantine(plays: DataFrame) -> DataFrame:
    """Details from the user's first play overall; level from the first play of
    the last file holding the user's plays (an upgrade mid-file is missed).

    Two grouped aggregations (per file, then per user) rather than a window per
    user, so a user with a huge share of all plays is combined map-side.
    """
    per_file = first_play_per_user_file(plays)
    return per_file.groupBy("user_id").agg(
        F.min_by(F.struct("first_name", "last_name", "gender"), F.col("file_path")).alias("d"),
        F.max_by(F.col("level"), F.col("file_path")).alias("level"),
    ).select("user_id", "d.first_name", "d.last_name", "d.gender", "level")


def gender_too_long():
    return F.coalesce(F.length("gender") > 1, F.lit(False))


def build_users(plays: DataFrame) -> DataFrame:
    """The users dimension; users whose chosen gender is longer than one character are quarantined."""
    return users_before_quarantine(plays).where(~gender_too_long()).select(*USERS.columns)


def users_latest_level(plays: DataFrame) -> DataFrame:
    """Variant of ``build_users`` whose level is the level at the user's latest play.

    Latest is by ts, itemInSession, sessionId, regardless of file; on a full tie
    the greater level text wins.
    """
    details = users_before_quarantine(plays).drop("level")
    latest = plays.groupBy("user_id").agg(
        F.max_by(F.col("level"), F.struct("ts", "item_in_session", "session_id", "level")).alias("level"))
    return (details.join(latest, "user_id").where(~gender_too_long())
            .select(*USERS.columns))


# ---------------------------------------------------------------- fact


def build_songplays(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One fact row per valid play, enriched from the loaded catalog, with a repeatable id."""
    return songplays_from(plays, build_catalog(songs, artists))


def songplays_from(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """As ``build_songplays`` with a ready catalog."""
    return facts_from(with_occurrence(plays), catalog)


def facts_from(numbered: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows of numbered plays. Ids are made last, as they are longer than what they are made of."""
    return enrich(numbered, catalog).withColumn("songplay_id", songplay_id()).select(*SONGPLAYS.columns)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FILE_ORDER = ("ts, item_in_session, session_id, level NULLS FIRST, last_name NULLS FIRST, "
               "first_name NULLS FIRST, gender NULLS FIRST")

BUILD_TIME_SQL = VALID_PLAYS_SQL + """
SELECT DISTINCT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM plays
"""

FIRST_PLAY_PER_USER_FILE_SQL = VALID_PLAYS_SQL + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_path, user_id ORDER BY {_FILE_ORDER}) AS rn,
         count(*) OVER (PARTITION BY file_path, user_id) AS plays
  FROM plays)
SELECT file_path, user_id, ts, first_name, last_name, gender, level, plays FROM ranked WHERE rn = 1
"""

_USER_DETAILS_SQL = f"""
, ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY user_id ORDER BY file_path, {_FILE_ORDER}) AS rn_first,
         row_number() OVER (PARTITION BY user_id ORDER BY file_path DESC, {_FILE_ORDER}) AS rn_last_file,
         row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, item_in_session DESC,
                                                        session_id DESC, level DESC NULLS LAST) AS rn_latest
  FROM plays)
"""

BUILD_USERS_SQL = VALID_PLAYS_SQL + _USER_DETAILS_SQL + """
SELECT a.user_id, a.first_name, a.last_name, a.gender, b.level
FROM ranked a JOIN ranked b ON a.user_id = b.user_id AND b.rn_last_file = 1
WHERE a.rn_first = 1 AND (a.gender IS NULL OR length(a.gender) <= 1)
"""

USERS_LATEST_LEVEL_SQL = VALID_PLAYS_SQL + _USER_DETAILS_SQL + """
SELECT a.user_id, a.first_name, a.last_name, a.gender, b.level
FROM ranked a JOIN ranked b ON a.user_id = b.user_id AND b.rn_latest = 1
WHERE a.rn_first = 1 AND (a.gender IS NULL OR length(a.gender) <= 1)
"""

USERS_BY_GENDER_LEVEL_SQL = VALID_PLAYS_SQL + _USER_DETAILS_SQL + """
SELECT a.gender, b.level, count(*) AS users
FROM ranked a JOIN ranked b ON a.user_id = b.user_id AND b.rn_last_file = 1
WHERE a.rn_first = 1 AND (a.gender IS NULL OR length(a.gender) <= 1)
GROUP BY a.gender, b.level
"""
