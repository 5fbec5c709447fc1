"""Follow listening sessions live.

A session is a run of a user's events without a pause of more than half an hour. New events
can only lengthen or join sessions, never split them, so the sessions found so far are all
the state there is: each micro-batch reads those of its users, merges its events into them
and writes what changed. An event counts however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions import epoch_ms_to_timestamp, is_valid_user_id
from tunestar.plans.plays import is_play
from tunestar.session import cut_lineage
from tunestar.streaming.ingest import run_to_end, write_batch

GAP_MS = 30 * 60 * 1000
_COLUMNS = ["user_id", "started", "ended", "events", "plays"]
_CHANGES = "user_id long, started long, ended long, events long, plays long, batch_id long"


def _short_runs(events: DataFrame, gap_ms: int) -> DataFrame:
    """Events counted by user and span of ``gap_ms``; those of one span belong to one session."""
    named = events.where(is_valid_user_id("userId")).select(
        F.col("userId").try_cast("bigint").alias("user_id"), "ts", F.coalesce(is_play(), F.lit(False)).alias("play"))
    return (named.groupBy("user_id", F.floor(F.col("ts") / gap_ms).alias("_span"))
            .agg(F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count(F.lit(1)).alias("events"),
                 F.count_if("play").alias("plays")).drop("_span"))


def _joined(runs: DataFrame, gap_ms: int) -> DataFrame:
    """Runs of a user with no longer pause than ``gap_ms`` between them as one; ``changed`` if any is."""
    order = Window.partitionBy("user_id").orderBy("started")
    before = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(before.isNull() | (F.col("started") - before > gap_ms), F.col("started"))
    return (runs.withColumn("_first", first).withColumn("_session", F.max("_first").over(order))
            .groupBy("user_id", F.col("_session").alias("started"))
            .agg(F.max("ended").alias("ended"), F.sum("events").alias("events"), F.sum("plays").alias("plays"),
                 F.max("changed").alias("changed")))


def _latest(changes: DataFrame) -> DataFrame:
    """The newest state of every session; one without events was joined to an earlier one."""
    return (changes.groupBy("user_id", "started").agg(F.max_by(F.struct("ended", "events", "plays"), "batch_id").alias("_s"))
            .select("user_id", "started", "_s.*").where("events > 0"))


def follow_sessions(events: DataFrame, out_dir: str, checkpoint_dir: str, gap_ms: int = GAP_MS) -> None:
    """Apply the events not yet in the checkpoint to the sessions under ``out_dir``, then stop.

    ``events`` is a stream of userId, ts (epoch ms) and page. A batch that was interrupted is
    applied again to the sessions as they were before it, so none of its events counts twice.
    """
    spark = events.sparkSession
    write_batch(spark.createDataFrame([], _CHANGES).drop("batch_id"), -1, out_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = cut_lineage(_short_runs(batch, gap_ms), "session-events")
        known = (_latest(_changes(spark, out_dir).where(F.col("batch_id") < batch_id))
                 .join(new.select("user_id").distinct(), "user_id", "left_semi"))
        joined = cut_lineage(_joined(new.withColumn("changed", F.lit(True))
                                     .unionByName(known.withColumn("changed", F.lit(False))), gap_ms), "sessions")
        gone = known.join(joined, ["user_id", "started"], "left_anti").withColumns(
            {"events": F.lit(0).cast("long"), "plays": F.lit(0).cast("long")})
        write_batch(joined.where("changed").select(*_COLUMNS).unionByName(gone.select(*_COLUMNS)), batch_id, out_dir)

    run_to_end(events.writeStream.foreachBatch(apply), checkpoint_dir)


def _changes(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(_CHANGES).parquet(out_dir)


def followed_sessions(spark: SparkSession, out_dir: str, closed_at_ms: int | None = None,
                      gap_ms: int = GAP_MS) -> DataFrame:
    """(user_id, started, ended, events, plays) of all sessions, or of those closed at a time."""
    sessions = _latest(_changes(spark, out_dir))
    if closed_at_ms is not None:
        sessions = sessions.where(F.col("ended") < closed_at_ms - gap_ms)
    return sessions.select("user_id", epoch_ms_to_timestamp("started").alias("started"),
                           epoch_ms_to_timestamp("ended").alias("ended"), "events", "plays")


# ------------------------------------------------------------------ reference SQL (DuckDB)

STREAM_SESSIONS_SQL = """
WITH both_clients AS (
  SELECT userId, ts, page FROM log_events UNION ALL SELECT userId, ts, page FROM client_events
), moments AS (
  SELECT TRY_CAST(userId AS BIGINT) AS user_id, ts, count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays
  FROM both_clients WHERE regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS BIGINT) IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS opens FROM moments
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked
)
SELECT user_id, make_timestamp(min(ts) * 1000) AS started, make_timestamp(max(ts) * 1000) AS ended,
       CAST(sum(events) AS BIGINT) AS events, CAST(sum(plays) AS BIGINT) AS plays
FROM numbered GROUP BY user_id, session
"""
