"""Declared schemas of the raw inputs and of the five warehouse tables.

Raw inputs are read with these schemas, never inferred, so a type drift in one
file cannot change the type of a column for the whole load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

SONG_RAW = T.StructType([
    T.StructField("num_songs", T.LongType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.LongType()),
])

# userId stays text: logged-out events carry "" and some ids carry blanks.
LOG_RAW = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.LongType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])

SONG_COLUMNS = ["file_path"] + SONG_RAW.fieldNames()
LOG_COLUMNS = ["file_path"] + LOG_RAW.fieldNames()


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: columns, keys and the rules its rows must satisfy."""

    name: str
    schema: T.StructType
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    not_null: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)
    # Stored tables partitioned by the date of this timestamp column, in folders
    # ``start_date=yyyy-MM-dd``; None for unpartitioned tables.
    date_partition_of: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


ARTISTS = TableSpec(
    "artists",
    T.StructType([
        T.StructField("artist_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]),
    primary_key=("artist_id",), unique=(("name",),), not_null=("artist_id", "name"),
)

SONGS = TableSpec(
    "songs",
    T.StructType([
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.DoubleType()),
    ]),
    primary_key=("song_id",), unique=(("title",),), not_null=("song_id", "title", "duration"),
    foreign_keys=(("artist_id", "artists", "artist_id"),),
)

TIME = TableSpec(
    "time",
    T.StructType([
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
    ]),
    primary_key=("start_time",),
    not_null=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    date_partition_of="start_time",
)

USERS = TableSpec(
    "users",
    T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
    ]),
    primary_key=("user_id",), not_null=("user_id",),
)

SONGPLAYS = TableSpec(
    "songplays",
    T.StructType([
        T.StructField("songplay_id", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]),
    primary_key=("songplay_id",), not_null=("songplay_id", "start_time"),
    foreign_keys=(("start_time", "time", "start_time"), ("user_id", "users", "user_id"),
                  ("song_id", "songs", "song_id"), ("artist_id", "artists", "artist_id")),
    date_partition_of="start_time",
)

# Parents before children: the order tables are created and loaded in.
TABLES = (ARTISTS, SONGS, TIME, USERS, SONGPLAYS)
TABLES_BY_NAME = {t.name: t for t in TABLES}
