"""From raw events to typed plays.

A *play* is an event with page exactly ``NextSong``. A *valid play* also has a
user id made only of ASCII digits that fits a signed 64-bit integer; only valid
plays feed the time, users and songplays tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions import (
    epoch_ms_to_timestamp,
    is_valid_user_id,
    strip_double_quotes,
    user_id_or_null,
    uuid_from_columns,
)
from tunestar.operators.repeated import split_repeated

PLAY_PAGE = "NextSong"


def is_play() -> Column:
    """``page = 'NextSong'``; a plain comparison so Parquet scans can skip row groups."""
    return F.col("page") == F.lit(PLAY_PAGE)


def is_valid_play() -> Column:
    return is_play() & F.col("userId").isNotNull() & is_valid_user_id("userId")


def conform_plays(log_events: DataFrame) -> DataFrame:
    """Play events with warehouse types and cleaned text; repeats kept.

    Invalid user ids become null here (never an error); the loads reject them.
    """
    return log_events.where(is_play()).select(
        "file_path",
        epoch_ms_to_timestamp("ts").alias("start_time"),
        user_id_or_null("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "level", "location",
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "song", "artist", "length",
        strip_double_quotes("userAgent").alias("user_agent"),
    )


def valid_plays(log_events: DataFrame) -> DataFrame:
    """Valid plays with typed columns, the raw ``ts`` and the raw name columns."""
    return log_events.where(is_valid_play()).select(
        "file_path", "ts",
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").try_cast("bigint").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "level", "location",
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "song", "artist", "length",
        strip_double_quotes("userAgent").alias("user_agent"),
    )


ID_KEY = ["file_path", "session_id", "item_in_session", "ts", "user_id"]


# Copies of one event generated per array; larger groups are generated in chunks.
COPIES_PER_CHUNK = 1_000_000


def with_occurrence(plays: DataFrame) -> DataFrame:
    """Add ``occurrence``: raw rows equal in file, user, session, item and ts are numbered 1, 2, ...

    They are ordered by their remaining columns, so the numbering is repeatable and keeps
    redelivered copies as separate facts. Few events are delivered twice, so only rows whose
    key occurs again are compared; all others are number 1 and stay where they are.
    """
    single, repeated = split_repeated(plays, ID_KEY)
    return single.withColumn("occurrence", F.lit(1)).unionByName(_numbered(repeated))


def _numbered(plays: DataFrame) -> DataFrame:
    """Number the rows of each key.

    Exact copies are first collapsed into one row with a count (combined
    map-side, so a group of copies holding a large share of all rows is reduced
    before any shuffle), the window runs over distinct rows only, and the copies
    are regenerated from their counts in chunks of at most ``COPIES_PER_CHUNK``,
    so memory stays bounded however large a group is.
    """
    cols = plays.columns
    others = [c for c in cols if c not in ID_KEY]
    distinct = plays.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*ID_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in others])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chunk = F.lit(COPIES_PER_CHUNK)
    return (distinct
            .withColumn("_first", F.sum("_n").over(w) - F.col("_n") + 1)
            .withColumn("_part", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / chunk))))
            .withColumn("occurrence", F.explode(F.sequence(
                F.col("_first") + F.col("_part") * chunk,
                F.col("_first") + F.least((F.col("_part") + 1) * chunk, F.col("_n")) - 1)))
            .drop("_n", "_first", "_part")
            .withColumn("occurrence", F.col("occurrence").cast("int")))


def songplay_id() -> Column:
    """The repeatable id of a numbered play.

    It is a function of the key and the occurrence only, so reloading the same files yields
    the same ids however the input is partitioned.
    """
    return uuid_from_columns(
        F.col("file_path").alias("f"), F.col("session_id").alias("s"),
        F.col("item_in_session").alias("i"), F.col("ts").alias("t"),
        F.col("user_id").alias("u"), F.col("occurrence").alias("o"))


def with_songplay_ids(plays: DataFrame) -> DataFrame:
    """Add ``occurrence`` and a repeatable ``songplay_id`` to valid plays."""
    return with_occurrence(plays).withColumn("songplay_id", songplay_id())


# Reference SQL (DuckDB dialect) for the valid plays every play-based query starts
# from; the query constants below and in the other plan modules extend it.
VALID_PLAYS_SQL = """
WITH plays AS (
  SELECT file_path, ts, make_timestamp(ts * 1000) AS start_time,
         TRY_CAST(userId AS BIGINT) AS user_id,
         firstName AS first_name, lastName AS last_name, gender, level, location,
         sessionId AS session_id, itemInSession AS item_in_session,
         song, artist, length, replace(userAgent, '"', '') AS user_agent
  FROM log_events
  WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')
    AND TRY_CAST(userId AS BIGINT) IS NOT NULL
)
"""

CONFORM_PLAYS_SQL = """
SELECT file_path, make_timestamp(ts * 1000) AS start_time,
       CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS BIGINT) END AS user_id,
       firstName AS first_name, lastName AS last_name, gender, level, location,
       sessionId AS session_id, itemInSession AS item_in_session, song, artist, length,
       replace(userAgent, '"', '') AS user_agent
FROM log_events WHERE page = 'NextSong'
"""
