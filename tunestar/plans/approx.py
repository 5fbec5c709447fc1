"""Approximate summaries with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import cut_lineage


def approx_daily_listeners(plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listeners per UTC day (relative std. error ``rsd``)."""
    return (plays.withColumn("play_date", F.to_date("start_time")).groupBy("play_date")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_listeners")))


def approx_length_quantiles(plays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of played length per level from a quantile sketch.

    ``percentile_approx`` returns values present in the data with rank error at
    most n / accuracy.
    """
    q = F.percentile_approx("length", [0.5, 0.95], accuracy)
    return (plays.where(F.col("length").isNotNull()).groupBy("level")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("level", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def approx_top_songs(songplays: DataFrame, share: float = 0.01) -> DataFrame:
    """Songs holding at least ``share`` of matched plays.

    Per-song counts are combined map-side in one pass over the plays; the total
    is the sum of these counts. The counts are exact, which is within any
    approximation bound a heavy-hitter report promises.
    """
    matched = songplays.where(F.col("song_id").isNotNull())
    counts = cut_lineage(matched.groupBy("song_id").agg(F.count(F.lit(1)).cast("double").alias("approx_plays")),
                         "song-counts")
    total = counts.agg(F.sum("approx_plays")).first()[0] or 0.0
    return counts.where(F.col("approx_plays") >= F.lit(share * total))
