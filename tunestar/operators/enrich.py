"""Catalog lookup: attach song and artist ids to plays by exact (title, artist, length)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.first_row import first_per_group

CATALOG_COLUMNS = ["title", "name", "duration", "song_id", "artist_id"]


def build_catalog(songs: DataFrame, artists: DataFrame, unique_titles: bool = True) -> DataFrame:
    """Loaded songs joined to their loaded artists: title, name, duration, ids.

    Songs whose artist is not loaded drop out. With unique titles a play can
    match at most one entry; otherwise the catalog is first reduced to one entry
    (smallest song_id) per (title, name, duration) so the left join below never
    multiplies plays.
    """
    cat = (songs.select("song_id", "title", "artist_id", "duration")
           .join(artists.select("artist_id", "name"), on="artist_id", how="inner")
           .select(*CATALOG_COLUMNS))
    if not unique_titles:
        cat = first_per_group(cat, ["title", "name", "duration"], ["song_id"], ["song_id", "artist_id"])
    return cat


def empty_catalog(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "title string, name string, duration double, song_id string, artist_id string")


def enrich(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play, with ``song_id`` and ``artist_id`` of its exact catalog match or nulls.

    Exact means equal text and equal double: no trimming, case folding or
    tolerance; a null in any of the three never matches. The join strategy is
    left to adaptive execution: a small catalog is broadcast once its measured
    size allows it, a large one is joined by shuffle, and partitions swollen by
    hit songs are split.
    """
    cat = catalog.select(F.col("title").alias("_c_title"), F.col("name").alias("_c_name"),
                         F.col("duration").alias("_c_duration"), "song_id", "artist_id")
    cond = ((F.col("song") == F.col("_c_title")) & (F.col("artist") == F.col("_c_name"))
            & (F.col("length") == F.col("_c_duration")))
    base = plays.drop("song_id", "artist_id")
    return base.join(cat, cond, "left").drop("_c_title", "_c_name", "_c_duration")


def lookup_song_ids(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog entries whose (title, name, duration) occurs among the plays."""
    keys = plays.select("song", "artist", "length").where(
        F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull()).distinct()
    cond = ((F.col("title") == F.col("song")) & (F.col("name") == F.col("artist"))
            & (F.col("duration") == F.col("length")))
    return (catalog.join(keys, cond, "left_semi")
            .select("song_id", "artist_id", F.col("title").alias("song"),
                    F.col("name").alias("artist"), F.col("duration").alias("length")))
