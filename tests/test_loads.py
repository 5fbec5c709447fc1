"""Full, repeated, interrupted and incremental loads over the raw tables."""

import pytest
from pyspark.sql import functions as F

from tunestar import jobs
from tunestar.plans import loads
from tunestar.sources import tables

FOLDER = "sf0.001"


def _rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def test_incremental_load_keeps_prior_rows(spark, data_root):
    folder = f"{data_root}/{FOLDER}"
    appended = jobs.incremental_load(spark, folder)
    assert appended.count() == jobs.Inputs(spark, folder).plays().count()
    merged = jobs.merge_artists_into_prior(spark, folder)
    prior = tables.prior_artists(spark, folder)
    assert prior.exceptAll(merged).count() == 0
    assert merged.groupBy("name").count().where("count > 1").count() == 0
    songs = jobs.merge_songs_into_prior(spark, folder)
    assert songs.groupBy("title").count().where("count > 1").count() == 0
    assert songs.join(merged, "artist_id", "left_anti").where(F.col("artist_id").isNotNull()).count() == 0


def test_monthly_export_round_trips(spark, data_root, scratch):
    folder = f"{data_root}/{FOLDER}"
    facts = jobs.Inputs(spark, folder).songplays()
    counts = _rows(loads.export_songplays_by_month(facts, f"{scratch}/by_month"))
    again = loads.export_songplays_by_month(facts, f"{scratch}/by_month")
    assert counts == _rows(again)
    assert sum(r.rows for r in again.collect()) == facts.count()
    back = loads.songplays_by_month(spark, f"{scratch}/by_month").drop("year", "month")
    assert _rows(back) == _rows(facts)
