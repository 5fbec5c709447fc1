"""Warehouse loads: full, incremental and repeatable.

The load order follows the references between the tables: artists, then songs
(which point at artists), then time and users, then the songplays fact. Every
step is repeatable, so a load interrupted at any point converges when run again
without a reset, and a second run over the same input changes nothing:

* artists and songs: insert-if-absent on every unique key (first writer wins);
* time: insert timestamps not yet present;
* users: type-1 upsert of ``level`` (the table is rewritten);
* songplays: insert rows whose repeatable id is not yet present.

Rejected raw rows are written, with their rule, to quarantine tables beside
the others instead of stopping the load at the first bad row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.operators.enrich import build_catalog
from tunestar.operators.repeated import without_stored
from tunestar.operators.upsert import upsert
from tunestar.plans import dimensions as dims
from tunestar.plans import quality
from tunestar.plans.plays import valid_plays, with_songplay_ids
from tunestar.schemas import SONGPLAYS, USERS
from tunestar.session import cut_lineage
from tunestar.sources.files import read_log_files, read_song_files, stage
from tunestar.sources.warehouse import Warehouse

STEPS = ("artists", "songs", "time", "users", "songplays")


@dataclass
class Loader:
    """Loads raw DataFrames into a :class:`Warehouse`."""

    warehouse: Warehouse

    def quarantined_users(self) -> DataFrame:
        """Users set aside because their first play carried an over-long gender.

        Remembered across loads, so a user rejected on first sight stays out
        even when a later file shows a valid gender, as a single load would.
        """
        return self.warehouse.rejected("users", USERS.schema).select("user_id")

    def load_songs(self, song_records: DataFrame, steps: tuple[str, ...] = STEPS) -> None:
        wh = self.warehouse
        if "artists" in steps:
            wh.append("artists", dims.build_artists(song_records, existing=wh.read("artists")))
        artists = wh.read("artists")
        if "songs" in steps:
            wh.append("songs", dims.build_songs(song_records, artists, existing=wh.read("songs")))
            wh.set_aside("song_records", quality.rejected_song_records(song_records, artists), "file_path")

    def load_logs(self, log_events: DataFrame, steps: tuple[str, ...] = STEPS) -> None:
        wh = self.warehouse
        plays = valid_plays(log_events)
        if "time" in steps:
            stored = wh.read("time", batch_dates(plays)).select("start_time")
            wh.append("time", dims.build_time(plays).join(stored, "start_time", "left_anti"))
        if "users" in steps:
            held = self.quarantined_users()
            incoming = cut_lineage(dims.users_before_quarantine(plays).join(held, "user_id", "left_anti"),
                                   "incoming-users")
            current = wh.read("users")
            new_long = cut_lineage(incoming.join(current.select("user_id"), "user_id", "left_anti")
                                   .where(dims.gender_too_long()).select(*USERS.columns), "rejected-users")
            wh.replace("users", upsert(current, incoming, "user_id", ["level"],
                                       reject_new=dims.gender_too_long()))
            wh.set_aside("users", new_long, "user_id")
        if "songplays" in steps:
            wh.append("songplays", self.new_songplays(log_events))
            wh.set_aside("log_events", quality.rejected_log_events(log_events), "file_path")

    def new_songplays(self, log_events: DataFrame) -> DataFrame:
        """Fact rows of the events that are not stored yet, matched to the loaded catalog."""
        wh, plays = self.warehouse, valid_plays(log_events)
        stored, day = wh.read("songplays", batch_dates(plays)), F.to_date("start_time")
        days = [row[0] for row in stored.select(day).distinct().collect()]
        new = with_songplay_ids(plays)
        if days:  # before the lookup, so that plays loaded again are not looked up
            # A fact's id includes its ts, so a stored copy lies in the same day. Plays of other days are not compared.
            compared = F.coalesce(day.isin(days), F.lit(False))
            new = (without_stored(new.where(compared), stored.select("songplay_id"), "songplay_id")
                   .unionByName(new.where(~compared)))
        return dims.facts_from(new.drop("songplay_id"), build_catalog(wh.read("songs"), wh.read("artists")))


def staged_songs(spark: SparkSession, input_root: str) -> DataFrame:
    """Song files parsed once into a Parquet staging copy in the shared work folder.

    One song per file means the tree can hold millions of small files; listing
    and parsing them once, instead of once per load step, dominates load time.
    """
    return cut_lineage(read_song_files(spark, f"{input_root}/song_data"), "songs")


def staged_logs(spark: SparkSession, input_root: str) -> DataFrame:
    """Log files parsed once into a Parquet staging copy in the shared work folder."""
    return cut_lineage(read_log_files(spark, f"{input_root}/log_data"), "logs")


def batch_dates(plays: DataFrame) -> tuple:
    """The first and last play date of a batch, used to prune stored partitions."""
    day = F.to_date("start_time")
    return tuple(plays.agg(F.min(day), F.max(day)).first())


def run_etl(warehouse: Warehouse, input_root: str) -> DataFrame:
    """Full load from JSON files under ``input_root`` into an emptied warehouse.

    Returns the row count of each table.
    """
    warehouse.reset()
    load_all(warehouse, staged_songs(warehouse.spark, input_root), staged_logs(warehouse.spark, input_root))
    return warehouse.counts()


def load_all(wh: Warehouse, song_records: DataFrame, log_events: DataFrame,
             steps: tuple[str, ...] = STEPS) -> None:
    """Songs, then logs, into an existing warehouse (no reset)."""
    loader = Loader(wh)
    loader.load_songs(song_records, steps)
    loader.load_logs(log_events, steps)


def load_song_data(warehouse: Warehouse, input_root: str) -> DataFrame:
    """Load song files into an emptied warehouse; returns the songs table."""
    warehouse.reset()
    Loader(warehouse).load_songs(staged_songs(warehouse.spark, input_root))
    return warehouse.read("songs")


def load_log_data(warehouse: Warehouse, input_root: str) -> DataFrame:
    """Load log files into a warehouse whose songs are loaded; returns the fact rows without ids."""
    Loader(warehouse).load_logs(staged_logs(warehouse.spark, input_root))
    return warehouse.read("songplays").drop("songplay_id")


def incremental_load(wh: Warehouse, song_records: DataFrame, log_events: DataFrame) -> DataFrame:
    """Apply new raw rows to a warehouse that already holds earlier loads.

    Returns the fact rows this load appended (without ids).
    """
    loader = Loader(wh)
    loader.load_songs(song_records)
    loader.load_logs(log_events, steps=("time", "users"))
    added = cut_lineage(loader.new_songplays(log_events), "new-songplays")
    wh.append("songplays", added)
    wh.set_aside("log_events", quality.rejected_log_events(log_events), "file_path")
    return added.drop("songplay_id")


def seed_warehouse(wh: Warehouse, artists: DataFrame, songs: DataFrame, users: DataFrame) -> None:
    """Start a warehouse from existing dimension tables (time and songplays empty)."""
    wh.reset()
    wh.append("artists", artists)
    wh.append("songs", songs.withColumn("year", F.col("year").cast("int")))
    wh.append("users", users)


def export_songplays_by_month(songplays: DataFrame, out_dir: str) -> DataFrame:
    """Write the fact table into year=/month= folders; returns their row counts.

    Later date-bounded reads prune to the folders they need. Writing a month again replaces
    its folder and leaves other months as they are.
    """
    (songplays.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))
     .hint("rebalance", "year", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(out_dir))
    return songplays_by_month(songplays.sparkSession, out_dir).groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def songplays_by_month(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fact rows that ``export_songplays_by_month`` wrote, with their year and month."""
    return spark.read.schema(T.StructType([*SONGPLAYS.schema, T.StructField("year", T.IntegerType()),
                                           T.StructField("month", T.IntegerType())])).parquet(out_dir)


def stage_song_records(spark: SparkSession, input_root: str, staging_dir: str) -> DataFrame:
    """Read every song file under ``input_root/song_data`` into a Parquet staging table."""
    return stage(read_song_files(spark, f"{input_root}/song_data"), staging_dir)


def stage_log_events(spark: SparkSession, input_root: str, staging_dir: str, more: bool = False) -> DataFrame:
    """Read every day file under ``input_root/log_data`` into a Parquet staging table.

    With ``more``, they are added to the table. Day files can so be delivered, staged and removed
    in parts where the disk does not hold all of them; as JSON they take many times the table's space.
    """
    return stage(read_log_files(spark, f"{input_root}/log_data"), staging_dir, more)
