"""Give stored plays the ids of songs that were loaded after them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.enrich import build_catalog, enrich
from tunestar.plans.plays import songplay_id, valid_plays, with_occurrence
from tunestar.session import cut_lineage
from tunestar.sources.warehouse import PARTITION_COLUMN, Warehouse

_RETURNED = ["file_path", "session_id", "item_in_session", "ts", "song", "artist", "length", "song_id", "artist_id"]


def backfill_late_songs(warehouse: Warehouse, log_events: DataFrame) -> DataFrame:
    """Set song_id and artist_id of stored plays that match the catalog by now; returns what was filled in.

    ``log_events`` are the raw events of the plays, which name the song as the facts don't.
    Only plays stored without ids change, and only the days that hold one are rewritten. A
    second run finds nothing. Returns file_path, session_id, item_in_session, ts, song,
    artist, length, song_id and artist_id of each play.
    """
    catalog = build_catalog(warehouse.read("songs"), warehouse.read("artists"), unique_titles=False)
    matching = (enrich(with_occurrence(valid_plays(log_events)), catalog).where("song_id IS NOT NULL")
                .select(songplay_id().alias("songplay_id"), "start_time", *_RETURNED))
    unmatched = warehouse.read("songplays").where("song_id IS NULL").select("songplay_id")
    found = cut_lineage(matching.join(unmatched, "songplay_id", "left_semi"), "late-plays")

    days = [row.day for row in found.select(F.to_date("start_time").alias("day")).distinct().collect()]
    if days:
        ids = found.select("songplay_id", F.col("song_id").alias("_song"), F.col("artist_id").alias("_artist"))
        stored = warehouse.spark.table(warehouse.name("songplays")).where(F.col(PARTITION_COLUMN).isin(days))
        filled = (stored.where("song_id IS NULL").join(ids, "songplay_id", "left")
                  .withColumns({"song_id": F.col("_song"), "artist_id": F.coalesce("artist_id", "_artist")}).drop("_song", "_artist"))
        warehouse.replace_days("songplays", stored.where("song_id IS NOT NULL").unionByName(filled))
    return found.select(*_RETURNED)
