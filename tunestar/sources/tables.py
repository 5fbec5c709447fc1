"""Readers for the raw tables as delivered in columnar form.

``song_records`` and ``log_events`` hold the raw JSON records with the path of
the file each came from; ``input_files`` lists the input folders; the
``dim_*_prior`` tables are the warehouse dimensions from earlier loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def song_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_records")


def log_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_events")


def client_events(spark: SparkSession, folder: str) -> DataFrame:
    """Activity of the desktop client: ts, userId, sessionId, itemInSession and page."""
    return read_table(spark, folder, "client_events")


def input_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "input_files")


def prior_artists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dim_artists_prior")


def prior_songs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dim_songs_prior")


def prior_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dim_users_prior")
