"""Analyst queries over the star schema.

Each query takes the warehouse tables as DataFrames. Aggregations run partial
then final, so a hot user, song or day is combined map-side; joins are between
an aggregated side and a dimension keyed one row per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions import ntz_diff_ms
from tunestar.operators.top_n import top_n
from tunestar.plans.plays import VALID_PLAYS_SQL as _PLAYS

PAID = "paid"


def _matched() -> Column:
    return F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()


def top_songs(songplays: DataFrame, songs: DataFrame, artists: DataFrame, n: int = 10) -> DataFrame:
    counts = songplays.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"))
    top = top_n(counts, [F.desc("plays"), F.asc("song_id")], [-F.col("plays"), F.col("song_id")], n)
    named = (top.join(songs.select("song_id", "title", "artist_id"), "song_id", "left")
             .join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left"))
    return named.select("rank", "song_id", "title", "artist_name", "plays")


def top_artists(songplays: DataFrame, artists: DataFrame, n: int = 10) -> DataFrame:
    counts = songplays.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
    top = top_n(counts, [F.desc("plays"), F.asc("artist_id")], [-F.col("plays"), F.col("artist_id")], n)
    return (top.join(artists.select("artist_id", "name"), "artist_id", "left")
            .select("rank", "artist_id", "name", "plays", "listeners"))


def top_users(songplays: DataFrame, n: int = 20) -> DataFrame:
    counts = songplays.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    top = top_n(counts, [F.desc("plays"), F.asc_nulls_first("user_id")],
                [-F.col("plays"), F.col("user_id")], n)
    total = counts.agg(F.sum("plays")).scalar()
    return top.select("rank", "user_id", "plays", (F.col("plays") / total).alias("share"))


def plays_by_hour(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Plays and paid plays per hour of day, through the time dimension.

    The fact table is first reduced to one row per (start_time, paid flag) with
    a count, so the join with the time dimension moves counts, not plays.
    """
    per_ts = songplays.groupBy("start_time").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("level") == PAID).alias("paid"))
    return (per_ts.join(time.select("start_time", "hour"), "start_time")
            .groupBy("hour").agg(F.sum("n").alias("plays"), F.sum("paid").alias("paid_plays")))


def plays_by_week_level(songplays: DataFrame, time: DataFrame) -> DataFrame:
    per_ts = songplays.groupBy("start_time", "level", "user_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_ts.join(time.select("start_time", "year", "week"), "start_time")
    return joined.groupBy("year", "week", "level").agg(
        F.sum("n").alias("plays"), F.count_distinct("user_id").alias("listeners"))


def daily_active_users(songplays: DataFrame) -> DataFrame:
    return (songplays.withColumn("play_date", F.to_date("start_time"))
            .groupBy("play_date")
            .agg(F.count_distinct("user_id").alias("listeners"),
                 F.count_distinct(F.when(F.col("level") == PAID, F.col("user_id"))).alias("paid_listeners"),
                 F.count(F.lit(1)).alias("plays")))


def user_listening_summary(songplays: DataFrame, users: DataFrame) -> DataFrame:
    per_user = songplays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
        F.count_if(F.col("song_id").isNotNull()).alias("matched_plays"),
        F.count_distinct("song_id").alias("distinct_songs"))
    return per_user.join(users.select("user_id", "level"), "user_id").select(
        "user_id", "level", "plays", "sessions", "first_play", "last_play", "matched_plays",
        "distinct_songs")


def session_summary(songplays: DataFrame) -> DataFrame:
    out = songplays.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("start_time").alias("started"),
        F.max("start_time").alias("ended"),
        F.count_distinct("song_id").alias("distinct_songs"))
    return out.select("user_id", "session_id", "plays", "started", "ended",
                      ntz_diff_ms("ended", "started").alias("span_ms"), "distinct_songs")


def plays_by_location(songplays: DataFrame) -> DataFrame:
    return songplays.groupBy("location").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        (F.count_if(F.col("level") == PAID) / F.count(F.lit(1))).cast("double").alias("paid_share"))


def match_rate_by_day(songplays: DataFrame) -> DataFrame:
    out = (songplays.withColumn("play_date", F.to_date("start_time")).groupBy("play_date")
           .agg(F.count(F.lit(1)).alias("plays"),
                F.count_if(F.col("song_id").isNotNull()).alias("matched_plays")))
    return out.withColumn("match_rate", (F.col("matched_plays") / F.col("plays")).cast("double"))


def count_matched(songplays: DataFrame) -> DataFrame:
    return songplays.agg(F.count(F.lit(1)).alias("plays"), F.count_if(_matched()).alias("matched_plays"))


def songs_by_decade(songs: DataFrame, songplays: DataFrame) -> DataFrame:
    plays = songplays.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("n"))
    decade = (F.col("year") - F.pmod(F.col("year"), F.lit(10))).cast("int")
    return (songs.join(plays, "song_id", "left").withColumn("decade", decade)
            .groupBy("decade").agg(F.count(F.lit(1)).alias("songs"),
                                   F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("plays"),
                                   F.avg("duration").cast("double").alias("avg_duration")))


def songs_never_played(songs: DataFrame, songplays: DataFrame) -> DataFrame:
    played = songplays.where(F.col("song_id").isNotNull()).select("song_id").distinct()
    return songs.join(played, "song_id", "left_anti").select("song_id", "title", "artist_id", "year")


def users_by_gender_level(users: DataFrame) -> DataFrame:
    return users.groupBy("gender", "level").agg(F.count(F.lit(1)).alias("users"))


def artist_catalog_summary(song_records: DataFrame, artists: DataFrame, songs: DataFrame,
                           songplays: DataFrame) -> DataFrame:
    records = song_records.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("records"))
    loaded = artists.select("artist_id", F.lit(True).alias("loaded"))
    per_song = songs.groupBy("artist_id").agg(F.count(F.lit(1)).alias("songs_loaded"))
    per_play = songplays.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("matched_plays"))
    out = (records.join(loaded, "artist_id", "left").join(per_song, "artist_id", "left")
           .join(per_play, "artist_id", "left"))
    return out.select("artist_id", F.coalesce("loaded", F.lit(False)).alias("loaded"), "records",
                      F.coalesce("songs_loaded", F.lit(0)).cast("long").alias("songs_loaded"),
                      F.coalesce("matched_plays", F.lit(0)).cast("long").alias("matched_plays"))


# ---------------------------------------------------------------- reference SQL (DuckDB)



TOP_USERS_SQL = _PLAYS + """
, c AS (SELECT user_id, count(*) AS plays FROM plays GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, user_id) AS INTEGER) AS rank, user_id, plays,
       CAST(plays AS DOUBLE) / (SELECT count(*) FROM plays) AS share
FROM c QUALIFY rank <= 20
"""

PLAYS_BY_HOUR_SQL = _PLAYS + """
SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM plays GROUP BY 1
"""

PLAYS_BY_WEEK_LEVEL_SQL = _PLAYS + """
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(week(start_time) AS INTEGER) AS week, level,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM plays GROUP BY 1, 2, 3
"""

DAILY_ACTIVE_USERS_SQL = _PLAYS + """
SELECT CAST(start_time AS DATE) AS play_date, count(DISTINCT user_id) AS listeners,
       count(DISTINCT CASE WHEN level = 'paid' THEN user_id END) AS paid_listeners, count(*) AS plays
FROM plays GROUP BY 1
"""

PLAYS_BY_LOCATION_SQL = _PLAYS + """
SELECT location, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       CAST(count(*) FILTER (WHERE level = 'paid') AS DOUBLE) / count(*) AS paid_share
FROM plays GROUP BY location
"""
