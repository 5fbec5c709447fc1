"""Catalog lookups that run again and again over stored plays, without a shuffle.

Plays and catalog are each shuffled once, when they are stored in matching buckets. Every
later lookup joins bucket by bucket. The plays of one song are dealt over several buckets,
each of which has a copy of the song's catalog entry, so a hit song does not fill one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.enrich import CATALOG_COLUMNS

BUCKETS = 64
#: Buckets that share the plays of one song; the catalog is stored as many times.
SPREAD = 8


def _store(rows: DataFrame, table: str, buckets: int, mode: str) -> None:
    # Dealt by the same hash as the buckets, so that each task writes whole buckets.
    (rows.repartition(buckets, "lookup_key").write.mode(mode).format("parquet")
     .bucketBy(buckets, "lookup_key").sortBy("lookup_key").saveAsTable(table))


def _lookup_key(title: str, name: str, duration: str, part: Column) -> Column:
    return F.xxhash64(title, name, duration, part.cast("int"))


def store_plays(plays: DataFrame, table: str, buckets: int = BUCKETS) -> None:
    """Add ``plays`` (song, artist, length, ...) to ``table``, which is created if it does not exist."""
    part = F.pmod(F.xxhash64("user_id", "ts"), F.lit(SPREAD))
    rows = plays.drop("song_id", "artist_id").withColumn("lookup_key", _lookup_key("song", "artist", "length", part))
    _store(rows, table, buckets, "append")


def store_catalog(catalog: DataFrame, table: str, buckets: int = BUCKETS) -> None:
    """Store ``catalog`` as ``table``, in place of an earlier one; ``buckets`` must be those of the plays."""
    parts = catalog.select(*CATALOG_COLUMNS, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    entries = (parts.select(_lookup_key("title", "name", "duration", F.col("part")).alias("lookup_key"),
                            F.struct("song_id", "artist_id", "title", "name", "duration").alias("entry"))
               .groupBy("lookup_key").agg(F.collect_list("entry").alias("entries")))
    _store(entries, table, buckets, "overwrite")


def enrich_stored(spark: SparkSession, plays_table: str, catalog_table: str) -> DataFrame:
    """Every stored play, with ``song_id`` and ``artist_id`` of its exact catalog match or nulls.

    The key only brings plays and entries together; title, artist and length are compared
    in full. If several entries are equal in all three, the smallest song_id counts.
    """
    equal = lambda e: (e["title"] == F.col("song")) & (e["name"] == F.col("artist")) & (e["duration"] == F.col("length"))
    found = F.array_min(F.filter("entries", equal))
    both = spark.table(plays_table).join(spark.table(catalog_table), "lookup_key", "left").withColumn("_found", found)
    return (both.withColumn("song_id", F.col("_found.song_id")).withColumn("artist_id", F.col("_found.artist_id"))
            .drop("lookup_key", "entries", "_found"))
