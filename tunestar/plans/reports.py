"""Diagnostic reports over raw records and events; they change no table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions import epoch_ms_to_timestamp, file_day, iso_week_year, is_valid_user_id
from tunestar.operators.enrich import enrich
from tunestar.operators.repeated import split_repeated
from tunestar.plans.plays import VALID_PLAYS_SQL as _PLAYS
from tunestar.schemas import LOG_RAW


def duplicate_events_report(log_events: DataFrame) -> DataFrame:
    """Raw events delivered more than once (equal in every column but the file)."""
    cols = LOG_RAW.fieldNames()
    _, repeated = split_repeated(log_events, cols)
    return (repeated.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_path").alias("files"))
            .where(F.col("copies") >= 2)
            .select(F.col("userId").alias("user_id_text"), F.col("sessionId").alias("session_id"),
                    F.col("itemInSession").alias("item_in_session"), "ts", "page", "copies", "files"))


def late_events_report(log_events: DataFrame) -> DataFrame:
    """Events found in a day file other than the UTC day of their own time."""
    per = (log_events
           .select("file_path", F.to_date(epoch_ms_to_timestamp("ts")).alias("event_date"))
           .groupBy("file_path", "event_date").agg(F.count(F.lit(1)).alias("events"))
           .withColumn("file_day", file_day("file_path")))
    return (per.where(~F.col("event_date").eqNullSafe(F.col("file_day")))
            .select("file_path", "file_day", "event_date", "events",
                    F.date_diff("file_day", "event_date").cast("int").alias("days_late")))


def _distinct_with_null(c: str) -> Column:
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))


def user_attribute_drift(plays: DataFrame) -> DataFrame:
    """Users whose plays disagree on name, gender or level (null counts as a value).

    Plays are first counted per combination of values, so the distinct counts see a few
    rows per user instead of every play.
    """
    combinations = plays.groupBy("user_id", "first_name", "last_name", "gender", "level").agg(
        F.count(F.lit(1)).alias("plays"))
    out = combinations.groupBy("user_id").agg(
        _distinct_with_null("first_name").alias("first_names"),
        _distinct_with_null("last_name").alias("last_names"),
        _distinct_with_null("gender").alias("genders"),
        _distinct_with_null("level").alias("levels"),
        F.sum("plays").alias("plays"))
    return out.where((F.col("first_names") > 1) | (F.col("last_names") > 1)
                     | (F.col("genders") > 1) | (F.col("levels") > 1)).select(
        "user_id", *[F.col(c).cast("long").alias(c) for c in ("first_names", "last_names", "genders", "levels")],
        "plays")


def users_never_playing(log_events: DataFrame) -> DataFrame:
    """Users with a valid id who have events but never a play."""
    users = log_events.where(is_valid_user_id("userId")).select(
        F.col("userId").try_cast("bigint").alias("user_id"), "page", "ts")
    out = users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("page").alias("pages"),
        F.max("ts").alias("_last_ts"),
        F.max(F.coalesce(F.col("page") == F.lit("NextSong"), F.lit(False)).cast("int")).alias("_played"))
    return out.where(F.col("_played") == 0).select(
        "user_id", "events", "pages", epoch_ms_to_timestamp("_last_ts").alias("last_seen"))


def listening_seconds_by_user_day(plays: DataFrame) -> DataFrame:
    return (plays.withColumn("play_date", F.to_date("start_time"))
            .groupBy("user_id", "play_date")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.coalesce(F.sum("length"), F.lit(0.0)).cast("double").alias("seconds")))


def unmatched_play_keys(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """(song, artist, length) keys of plays that found no catalog entry."""
    missed = enrich(plays, catalog).where(F.col("song_id").isNull())
    return missed.groupBy("song", "artist", "length").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users"))


def near_miss_plays(plays: DataFrame, catalog: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Unmatched play keys that equal a catalog entry up to case, outer blanks and tiny length.

    Unmatched plays are first counted per key, so the join compares distinct
    keys with the catalog on the normalized text, then checks the length gap.
    """
    missed = (enrich(plays, catalog).where(F.col("song_id").isNull())
              .groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
              .where(F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull()))
    def norm(c: str) -> Column:
        return F.lower(F.trim(F.col(c)))

    left = missed.select("*", norm("song").alias("_ns"), norm("artist").alias("_na"))
    right = catalog.select(norm("title").alias("_ns"), norm("name").alias("_na"), "duration", "song_id")
    pairs = left.join(right, ["_ns", "_na"]).where(F.abs(F.col("length") - F.col("duration")) <= tolerance)
    return pairs.select("song", "artist", "length", "song_id", "plays")


# A trailing guest credit such as " feat. X", " ft X" or " featuring X".
GUEST_CREDIT = r" +(feat\.?|ft\.?|featuring) .*$"


def artist_spelling_variants(song_records: DataFrame) -> DataFrame:
    """Artist names that differ only by case, outer blanks or a trailing guest credit.

    The warehouse compares names exactly, so such spellings load as separate
    artists or are skipped under a new id; this groups them for review: one row
    per base name (lower-cased, trimmed, guest credit removed) carried by at
    least two exact spellings, with the spellings, ids and records behind it.
    """
    base = F.regexp_replace(F.lower(F.trim(F.col("artist_name"))), GUEST_CREDIT, "")
    return (song_records.where(F.col("artist_name").isNotNull() & F.col("artist_id").isNotNull())
            .groupBy(base.alias("base_name"))
            .agg(F.count_distinct("artist_name").alias("spellings"),
                 F.count_distinct("artist_id").alias("artist_ids"),
                 F.count(F.lit(1)).alias("records"))
            .where(F.col("spellings") >= 2))


def upgrade_events_by_week(log_events: DataFrame, level_runs: DataFrame) -> DataFrame:
    """Upgrade and downgrade actions per ISO week, with users whose played level changed."""
    ev = log_events.select(epoch_ms_to_timestamp("ts").alias("t"), "page")
    actions = (ev.select(iso_week_year("t").alias("iso_year"), F.weekofyear("t").cast("int").alias("week"),
                         "page")
               .groupBy("iso_year", "week")
               .agg(F.count_if(F.col("page") == "Submit Upgrade").alias("submit_upgrades"),
                    F.count_if(F.col("page") == "Downgrade").alias("downgrades")))
    changes = (level_runs.where(F.col("prev_level").isNotNull())
               .select(iso_week_year("valid_from").alias("iso_year"),
                       F.weekofyear("valid_from").cast("int").alias("week"), "level", "prev_level")
               .groupBy("iso_year", "week")
               .agg(F.count_if((F.col("level") == "paid") & (F.col("prev_level") == "free")).alias("to_paid"),
                    F.count_if((F.col("level") == "free") & (F.col("prev_level") == "paid")).alias("to_free")))
    out = actions.join(changes, ["iso_year", "week"], "left")
    return out.select("iso_year", "week", "submit_upgrades", "downgrades",
                      F.coalesce("to_paid", F.lit(0)).cast("long").alias("to_paid"),
                      F.coalesce("to_free", F.lit(0)).cast("long").alias("to_free"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LOG_COLUMNS = ", ".join(LOG_RAW.fieldNames())

DUPLICATE_EVENTS_REPORT_SQL = f"""
SELECT userId AS user_id_text, sessionId AS session_id, itemInSession AS item_in_session, ts, page,
       count(*) AS copies, count(DISTINCT file_path) AS files
FROM log_events GROUP BY {_LOG_COLUMNS} HAVING count(*) >= 2
"""

LATE_EVENTS_REPORT_SQL = r"""
WITH e AS (
  SELECT file_path, CAST(make_timestamp(ts * 1000) AS DATE) AS event_date,
         TRY_CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE) AS file_day
  FROM log_events)
SELECT file_path, file_day, event_date, count(*) AS events,
       CAST(date_diff('day', event_date, file_day) AS INTEGER) AS days_late
FROM e WHERE event_date IS DISTINCT FROM file_day
GROUP BY file_path, file_day, event_date
"""

USER_ATTRIBUTE_DRIFT_SQL = _PLAYS + """
, d AS (
  SELECT user_id,
         count(DISTINCT first_name) + max(CASE WHEN first_name IS NULL THEN 1 ELSE 0 END) AS first_names,
         count(DISTINCT last_name) + max(CASE WHEN last_name IS NULL THEN 1 ELSE 0 END) AS last_names,
         count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) AS genders,
         count(DISTINCT level) + max(CASE WHEN level IS NULL THEN 1 ELSE 0 END) AS levels,
         count(*) AS plays
  FROM plays GROUP BY user_id)
SELECT user_id, CAST(first_names AS BIGINT) AS first_names, CAST(last_names AS BIGINT) AS last_names,
       CAST(genders AS BIGINT) AS genders, CAST(levels AS BIGINT) AS levels, plays
FROM d WHERE first_names > 1 OR last_names > 1 OR genders > 1 OR levels > 1
"""

USERS_NEVER_PLAYING_SQL = """
SELECT TRY_CAST(userId AS BIGINT) AS user_id, count(*) AS events, count(DISTINCT page) AS pages,
       make_timestamp(max(ts) * 1000) AS last_seen
FROM log_events
WHERE regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS BIGINT) IS NOT NULL
GROUP BY 1
HAVING max(CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END) = 0
"""

LISTENING_SECONDS_BY_USER_DAY_SQL = _PLAYS + """
SELECT user_id, CAST(start_time AS DATE) AS play_date, count(*) AS plays,
       coalesce(sum(length), 0.0) AS seconds
FROM plays GROUP BY 1, 2
"""

ARTIST_SPELLING_VARIANTS_SQL = r"""
SELECT regexp_replace(lower(trim(artist_name)), ' +(feat\.?|ft\.?|featuring) .*$', '') AS base_name,
       count(DISTINCT artist_name) AS spellings, count(DISTINCT artist_id) AS artist_ids, count(*) AS records
FROM song_records WHERE artist_name IS NOT NULL AND artist_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT artist_name) >= 2
"""

_LEVEL_RUNS_SQL = """
, o AS (
  SELECT user_id, level, start_time,
         lag(level) OVER (PARTITION BY user_id ORDER BY ts, item_in_session, session_id, level) AS prev,
         ts, item_in_session, session_id
  FROM plays)
, r AS (
  SELECT *, sum(CASE WHEN prev IS NOT DISTINCT FROM level THEN 0 ELSE 1 END)
              OVER (PARTITION BY user_id ORDER BY ts, item_in_session, session_id, level
                    ROWS UNBOUNDED PRECEDING) AS run
  FROM o)
, g AS (SELECT user_id, run, any_value(level) AS level, min(start_time) AS valid_from, count(*) AS plays
        FROM r GROUP BY user_id, run)
, h AS (SELECT user_id, level, valid_from, plays,
               lag(level) OVER (PARTITION BY user_id ORDER BY run) AS prev_level,
               lead(valid_from) OVER (PARTITION BY user_id ORDER BY run) AS valid_to
        FROM g)
"""

USERS_LEVEL_HISTORY_SQL = _PLAYS + _LEVEL_RUNS_SQL + """
SELECT user_id, level, valid_from, valid_to, plays FROM h
"""

UPGRADE_EVENTS_BY_WEEK_SQL = _PLAYS + _LEVEL_RUNS_SQL + """
, ev AS (SELECT make_timestamp(ts * 1000) AS t, page FROM log_events)
, a AS (SELECT CAST(isoyear(t) AS INTEGER) AS iso_year, CAST(week(t) AS INTEGER) AS week,
               count(*) FILTER (WHERE page = 'Submit Upgrade') AS submit_upgrades,
               count(*) FILTER (WHERE page = 'Downgrade') AS downgrades
        FROM ev GROUP BY 1, 2)
, c AS (SELECT CAST(isoyear(valid_from) AS INTEGER) AS iso_year, CAST(week(valid_from) AS INTEGER) AS week,
               count(*) FILTER (WHERE level = 'paid' AND prev_level = 'free') AS to_paid,
               count(*) FILTER (WHERE level = 'free' AND prev_level = 'paid') AS to_free
        FROM h GROUP BY 1, 2)
SELECT a.iso_year, a.week, a.submit_upgrades, a.downgrades,
       coalesce(c.to_paid, 0) AS to_paid, coalesce(c.to_free, 0) AS to_free
FROM a LEFT JOIN c USING (iso_year, week)
"""
