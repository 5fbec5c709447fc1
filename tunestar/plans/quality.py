"""Data-quality rules of the warehouse, as distributed violation reports.

Parquet tables enforce no NOT NULL, key, CHECK or reference rule, so each rule
is a plan that returns its violations instead of stopping at the first one. The
song and play rules run on candidate rows before conflicts are resolved; the
reference rules run on the loaded tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions import is_valid_user_id
from tunestar.plans.plays import is_play, is_valid_play
from tunestar.schemas import TABLES


def _unpivot_counts(df: DataFrame, ids: list[str], counts: Mapping[str, Column],
                    names: tuple[str, str], value: str) -> DataFrame:
    """Aggregate the named 0/1 flags per ``ids`` and return one row per non-zero flag."""
    agg = df.groupBy(*ids).agg(*[F.sum(c.cast("long")).alias(f"_n{i}") for i, c in enumerate(counts.values())])
    pairs = [F.struct(*[F.lit(part).alias(n) for part, n in zip(label, names)],
                      F.col(f"_n{i}").alias(value))
             for i, label in enumerate(counts.keys())]
    return (agg.select(*ids, F.explode(F.array(*pairs)).alias("_v"))
            .select(*[f"_v.{n}" for n in names], *ids, f"_v.{value}")
            .where(F.col(value) > 0))


def check_not_null(song_records: DataFrame, log_events: DataFrame) -> DataFrame:
    """Nulls in columns declared NOT NULL, per target table, column and file."""
    songs = _unpivot_counts(
        song_records, ["file_path"],
        {("artists", "artist_id"): F.col("artist_id").isNull(),
         ("artists", "name"): F.col("artist_name").isNull(),
         ("songs", "song_id"): F.col("song_id").isNull(),
         ("songs", "title"): F.col("title").isNull(),
         ("songs", "duration"): F.col("duration").isNull()},
        ("table_name", "column_name"), "violations")
    plays = _unpivot_counts(
        log_events.where(is_valid_play()), ["file_path"],
        {("time", "start_time"): F.col("ts").isNull()},
        ("table_name", "column_name"), "violations")
    return songs.unionByName(plays).select("table_name", "column_name", "file_path", "violations")


def check_primary_key(song_records: DataFrame) -> DataFrame:
    """Song ids delivered more than once, how many versions, and the copy a load keeps."""
    return (song_records.where(F.col("song_id").isNotNull())
            .groupBy("song_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct(F.struct("title", "artist_id", "year", "duration")).alias("versions"),
                 F.min("file_path").alias("first_file"))
            .where(F.col("records") > 1))


def check_unique(song_records: DataFrame) -> DataFrame:
    """Titles and artist names carried by two or more distinct ids."""
    def one(key: str, id_col: str, label: str) -> DataFrame:
        return (song_records.where(F.col(key).isNotNull())
                .groupBy(key)
                .agg(F.count_distinct(id_col).alias("ids"), F.count(F.lit(1)).alias("records"))
                .where(F.col("ids") >= 2)
                .select(F.lit(label).alias("key_column"), F.col(key).alias("key_value"), "ids", "records"))
    return one("title", "song_id", "title").unionByName(one("artist_name", "artist_id", "name"))


def check_ranges(song_records: DataFrame) -> DataFrame:
    """Records whose duration, latitude or longitude break the range rules; nulls pass."""
    d, lat, lon = F.col("duration"), F.col("artist_latitude"), F.col("artist_longitude")
    rules = F.array(
        F.when(d.isNotNull() & ~(d > 0), F.struct(F.lit("duration").alias("rule"), d.alias("value"))),
        F.when(lat.isNotNull() & ~lat.between(-90.0, 90.0),
               F.struct(F.lit("latitude").alias("rule"), lat.alias("value"))),
        F.when(lon.isNotNull() & ~lon.between(-180.0, 180.0),
               F.struct(F.lit("longitude").alias("rule"), lon.alias("value"))),
    )
    return (song_records.select("file_path", F.explode(F.array_compact(rules)).alias("r"))
            .select("file_path", "r.rule", "r.value"))


def check_types(log_events: DataFrame) -> DataFrame:
    """Raw play values that do not fit their column types, with how many plays hold each."""
    plays = log_events.where(is_play())
    bad = F.array_compact(F.array(
        F.when(~is_valid_user_id("userId"), F.struct(F.lit("user_id").alias("rule"),
                                                     F.col("userId").alias("raw_value"))),
        F.when(F.col("gender").isNotNull() & (F.length("gender") > 1),
               F.struct(F.lit("gender").alias("rule"), F.col("gender").alias("raw_value"))),
    ))
    return (plays.select(F.explode(bad).alias("r"))
            .groupBy("r.rule", "r.raw_value").agg(F.count(F.lit(1)).alias("plays")))


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """References whose non-null value has no parent row, with how many child rows hold each."""
    parts = []
    for spec in TABLES:
        for column, parent, parent_col in spec.foreign_keys:
            child = tables[spec.name].where(F.col(column).isNotNull()).groupBy(column).count()
            keys = tables[parent].select(F.col(parent_col).alias(column))
            missing = child.join(keys, on=column, how="left_anti")
            as_text = F.col(column).cast("string")
            if column == "start_time":
                # Formatting functions would shift a zoneless time through the session zone.
                as_text = F.concat(F.substring(as_text, 1, 19), F.lit("."), F.rpad(F.substring(as_text, 21, 3), 3, "0"))
            parts.append(missing.select(F.lit(spec.name).alias("child_table"),
                                        F.lit(column).alias("column_name"),
                                        as_text.alias("value"), F.col("count").alias("child_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ quarantine

SONG_RULES = ("missing_artist", "bad_latitude", "bad_longitude", "missing_song", "bad_duration",
              "unknown_artist")


def rejected_song_records(song_records: DataFrame, artists: DataFrame) -> DataFrame:
    """Raw song records a load rejects, one row per (record, broken rule).

    Skips caused by a key already taken are not rejections and do not appear.
    """
    lat, lon, d = F.col("artist_latitude"), F.col("artist_longitude"), F.col("duration")
    song_ok = (F.col("song_id").isNotNull() & F.col("title").isNotNull() & d.isNotNull() & (d > 0))
    known = artists.select(F.col("artist_id").alias("_known_artist"))
    flagged = song_records.join(known, F.col("artist_id") == F.col("_known_artist"), "left")
    rules = F.array_compact(F.array(
        F.when(F.col("artist_id").isNull() | F.col("artist_name").isNull(), F.lit("missing_artist")),
        F.when(lat.isNotNull() & ~lat.between(-90.0, 90.0), F.lit("bad_latitude")),
        F.when(lon.isNotNull() & ~lon.between(-180.0, 180.0), F.lit("bad_longitude")),
        F.when(F.col("song_id").isNull() | F.col("title").isNull() | d.isNull(), F.lit("missing_song")),
        F.when(d.isNotNull() & ~(d > 0), F.lit("bad_duration")),
        F.when(song_ok & F.col("_known_artist").isNull(), F.lit("unknown_artist")),
    ))
    return (flagged.withColumn("rule", F.explode(rules)).drop("_known_artist")
            .withColumn("source", F.lit("song_records")))


def rejected_log_events(log_events: DataFrame) -> DataFrame:
    """Raw play events a load rejects: plays without a valid user id."""
    return (log_events.where(is_play() & ~is_valid_user_id("userId"))
            .withColumn("rule", F.lit("bad_user_id")).withColumn("source", F.lit("log_events")))


def quarantine_counts(rejected_songs: DataFrame, rejected_logs: DataFrame) -> DataFrame:
    """Rejected raw rows per (source, file_path, rule)."""
    cols = ["source", "file_path", "rule"]
    both = rejected_songs.select(*cols).unionByName(rejected_logs.select(*cols))
    return both.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHECK_NOT_NULL_SQL = """
WITH s AS (
  SELECT 'artists' AS table_name, 'artist_id' AS column_name, file_path, count(*) FILTER (WHERE artist_id IS NULL) AS violations FROM song_records GROUP BY file_path
  UNION ALL SELECT 'artists', 'name', file_path, count(*) FILTER (WHERE artist_name IS NULL) FROM song_records GROUP BY file_path
  UNION ALL SELECT 'songs', 'song_id', file_path, count(*) FILTER (WHERE song_id IS NULL) FROM song_records GROUP BY file_path
  UNION ALL SELECT 'songs', 'title', file_path, count(*) FILTER (WHERE title IS NULL) FROM song_records GROUP BY file_path
  UNION ALL SELECT 'songs', 'duration', file_path, count(*) FILTER (WHERE duration IS NULL) FROM song_records GROUP BY file_path
  UNION ALL SELECT 'time', 'start_time', file_path, count(*) FILTER (WHERE ts IS NULL) FROM log_events
            WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS BIGINT) IS NOT NULL
            GROUP BY file_path)
SELECT * FROM s WHERE violations > 0
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT song_id, count(*) AS records,
       count(DISTINCT {'t': title, 'a': artist_id, 'y': year, 'd': duration}) AS versions,
       min(file_path) AS first_file
FROM song_records WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1
"""

CHECK_UNIQUE_SQL = """
SELECT 'title' AS key_column, title AS key_value, count(DISTINCT song_id) AS ids, count(*) AS records
FROM song_records WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT song_id) >= 2
UNION ALL
SELECT 'name', artist_name, count(DISTINCT artist_id), count(*)
FROM song_records WHERE artist_name IS NOT NULL GROUP BY artist_name HAVING count(DISTINCT artist_id) >= 2
"""

CHECK_RANGES_SQL = """
SELECT file_path, 'duration' AS rule, duration AS value FROM song_records WHERE duration <= 0
UNION ALL SELECT file_path, 'latitude', artist_latitude FROM song_records
          WHERE artist_latitude < -90 OR artist_latitude > 90
UNION ALL SELECT file_path, 'longitude', artist_longitude FROM song_records
          WHERE artist_longitude < -180 OR artist_longitude > 180
"""

CHECK_TYPES_SQL = """
WITH p AS (SELECT * FROM log_events WHERE page = 'NextSong')
SELECT 'user_id' AS rule, userId AS raw_value, count(*) AS plays FROM p
WHERE NOT coalesce(regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS BIGINT) IS NOT NULL, false)
GROUP BY userId
UNION ALL
SELECT 'gender', gender, count(*) FROM p WHERE length(gender) > 1 GROUP BY gender
"""
