"""Songs that the same listeners play, and suggestions made from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.session import cut_lineage

#: The listeners with the most songs, at most so many, are counted as bits of a number.
BUSY_LISTENERS = 10
#: Nobody with fewer songs counts as busy.
BUSY_SONGS = 500
#: Pairs of songs that a task counts at once.
PAIRS_PER_TASK = 2_000_000


def listens(songplays: DataFrame) -> DataFrame:
    """(user_id, song_id) of every listener and song, however often it was played."""
    return songplays.where("song_id IS NOT NULL AND user_id IS NOT NULL").select("user_id", "song_id").distinct()


def _ranked(rows: DataFrame, group: str, score: str, then: str, top: int) -> DataFrame:
    order = Window.partitionBy(group).orderBy(F.desc(score), then)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _numbered(songs: DataFrame) -> DataFrame:
    """Songs with a ``number`` each, gapless and in the order of ``song_id``: pairs of them are short."""
    placed = cut_lineage(songs.orderBy("song_id").withColumn("_place", F.monotonically_increasing_id()), "numbered-songs")
    part = F.shiftright("_place", 33)  # the upper bits are the task's number, the others count its rows
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    row = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("number", (F.col("_start") + row).cast("int")).drop("_part", "_place", "_start"))


def songs_played_together(listened: DataFrame, top: int = 10, least_shared: int = 2, busy_listeners: int = BUSY_LISTENERS,
                          busy_songs: int = BUSY_SONGS) -> DataFrame:
    """(song_id, rank, other_song_id, shared_listeners, listeners): each song's closest partners.

    ``listened`` holds distinct user_id and song_id. A listener of n songs adds n * n pairs,
    which one account that plays everything would make too many. The few busiest listeners
    are therefore a bit each in a number per song: two songs share as many of them as their
    numbers have bits in common. Songs with equal numbers are interchangeable, so a short
    list for each number replaces the pairs, and the counts stay exact.

    The pairs of all others are never moved one by one: each song gets the song lists of its
    listeners, and its partners are counted and ranked where the lists arrive.
    """
    listened = cut_lineage(listened, "listens")
    busiest = (listened.groupBy("user_id").agg(F.count(F.lit(1)).alias("songs")).where(F.col("songs") >= busy_songs)
               .orderBy(F.desc("songs"), "user_id").limit(busy_listeners).collect())
    bit = F.lit(0).cast("long")
    for i, row in enumerate(busiest):
        bit = F.when(F.col("user_id") == row.user_id, F.lit(1 << i).cast("long")).otherwise(bit)
    marked = listened.withColumn("_bit", bit)
    songs = cut_lineage(_numbered(marked.groupBy("song_id").agg(F.count(F.lit(1)).alias("listeners"), F.bit_or("_bit").alias("busy"))),
                        "song-listeners")

    found = _quiet_partners(marked.where("_bit = 0").select("user_id", "song_id")
                            .join(songs.where(F.col("listeners") >= least_shared), "song_id"), top, least_shared)
    if busiest:
        # A pair that quiet listeners share too is in both lists; its full count is the larger one.
        found = _ranked(found.unionByName(_busy_partners(songs, top)).groupBy("song", "other").agg(F.max("shared").alias("shared"))
                        .where(F.col("shared") >= least_shared), "song", "shared", "other", top)
    else:
        found = _ranked(found, "song", "shared", "other", top)
    return (found.join(songs.select(F.col("number").alias("other"), F.col("song_id").alias("other_song_id")), "other")
            .join(songs.select(F.col("number").alias("song"), "song_id", "listeners"), "song")
            .select("song_id", "rank", "other_song_id", F.col("shared").cast("long").alias("shared_listeners"), "listeners"))


def _quiet_partners(heard: DataFrame, top: int, least_shared: int) -> DataFrame:
    """(song, other, shared): the closest partners of each song among those that a quiet listener plays too.

    ``heard`` has user_id, number and busy; ``shared`` counts the busy listeners as well.
    """
    lists = cut_lineage(heard.groupBy("user_id").agg(F.collect_list(F.struct("number", F.col("busy").cast("int").alias("busy"))).alias("_heard"))
                        .select(F.col("_heard.number").alias("numbers"), F.col("_heard.busy").alias("busy")), "song-lists")
    pairs = lists.agg(F.sum(F.size("numbers").cast("long") * F.size("numbers"))).first()[0] or 0
    by_song = (lists.select("numbers", "busy", F.posexplode("numbers").alias("_i", "song"))
               .select("song", F.get("busy", "_i").alias("busy_song"), "numbers", "busy")
               .repartition(int(pairs // PAIRS_PER_TASK) + 1, "song"))
    common = F.bit_count(F.col("busy_song").bitwiseAND(F.get("busy", "_i")))
    shared = (by_song.select("song", "busy_song", "busy", F.posexplode("numbers").alias("_i", "other"))
              .where("song <> other").groupBy("song", "other", common.alias("_busy")).agg(F.count(F.lit(1)).alias("_quiet"))
              .select("song", "other", (F.col("_quiet") + F.col("_busy")).alias("shared")))
    return _ranked(shared.where(F.col("shared") >= least_shared), "song", "shared", "other", top).drop("rank")


def _busy_partners(songs: DataFrame, top: int) -> DataFrame:
    """Enough partners of each song by busy listeners alone: ``top``, and one in case it is among them.

    Lists are made for every set of busy listeners that a song's own set contains, so there
    are at most 2 ** BUSY_LISTENERS of them, whatever the number of songs.
    """
    within = F.filter(F.sequence(F.lit(1).cast("long"), F.col("busy")), lambda m: m.bitwiseAND(F.col("busy")) == m)
    smallest = lambda rows, group: (rows.withColumn("_n", F.row_number().over(Window.partitionBy(group).orderBy("number")))
                                    .where(F.col("_n") <= top + 1).drop("_n"))
    heard = smallest(songs.where("busy > 0").select("busy", "number"), "busy")
    lists = smallest(heard.select(F.explode(within).alias("subset"), "number"), "subset")
    sets = heard.select("busy").distinct().select("busy", F.explode(within).alias("subset"))
    best = (sets.join(lists, "subset").groupBy("busy", F.col("number").alias("other"))
            .agg(F.max(F.bit_count("subset")).cast("long").alias("shared")))
    best = _ranked(best, "busy", "shared", "other", top + 1).drop("rank")
    return songs.join(F.broadcast(best), "busy").where("number <> other").select(F.col("number").alias("song"), "other", "shared")


def recommend_songs(listened: DataFrame, partners: DataFrame, top: int = 10) -> DataFrame:
    """(user_id, rank, song_id, score): unheard songs that most listeners of a user's songs play.

    ``partners`` is the result of ``songs_played_together``; a song's score is the sum of
    ``shared_listeners`` over the user's songs that have it as a partner.
    """
    listened, partners = cut_lineage(listened, "listens"), cut_lineage(partners, "partners")
    songs = cut_lineage(_numbered(listened.select("song_id").union(partners.select("other_song_id")).distinct()), "song-numbers")
    others = (partners.join(songs.withColumnsRenamed({"song_id": "other_song_id", "number": "other"}), "other_song_id")
              .select("song_id", "other", "shared_listeners"))
    offered = listened.join(others, "song_id").select("user_id", F.col("other").alias("song"), F.col("shared_listeners").alias("score"))
    heard = listened.join(songs, "song_id").select("user_id", F.col("number").alias("song"), F.lit(None).cast("long").alias("score"))
    scored = (offered.unionByName(heard).groupBy("user_id", "song")
              .agg(F.sum("score").alias("score"), F.bool_or(F.col("score").isNull()).alias("_heard")).where("NOT _heard"))
    return (_ranked(scored, "user_id", "score", "song", top).join(songs.withColumnRenamed("number", "song"), "song")
            .select("user_id", "rank", "song_id", "score"))
