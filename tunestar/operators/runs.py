"""Gaps-and-islands: maximal runs of equal values in each key's time order.

A window over all of one user's rows would sort a very active user's entire
history in a single task. Runs are therefore found in two steps: first inside
fixed time buckets per user (bounded work per task), then stitched across
buckets over the per-bucket run summaries, which are few per user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_runs(df: DataFrame, key: str, order: Sequence[str], value: str, time_col: str,
               bucket_col: str, count_as: str = "plays") -> DataFrame:
    """One row per maximal run of equal ``value`` per ``key`` in ``order``.

    ``bucket_col`` must be non-decreasing along ``order`` within a key (for
    example the hour of the first order column). Returns key, value, valid_from
    (``time_col`` of the run's first row), valid_to (``time_col`` of the next
    run's first row, null for the last), prev_value, and the run's row count.
    """
    order_struct = F.struct(*order)
    w1 = Window.partitionBy(key, bucket_col).orderBy("_o")
    step = df.select(key, bucket_col, value, time_col, order_struct.alias("_o"))
    step = step.withColumn(
        "_new", (~F.coalesce(F.lag(value).over(w1).eqNullSafe(F.col(value)), F.lit(False))).cast("int"))
    step = step.withColumn("_run", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    local = step.groupBy(key, bucket_col, "_run").agg(
        F.min("_o").alias("_o"), F.any_value(value).alias(value),
        F.min(time_col).alias("valid_from"), F.count(F.lit(1)).alias(count_as))

    w2 = Window.partitionBy(key).orderBy("_o")
    stitched = local.withColumn(
        "_new", (~F.coalesce(F.lag(value).over(w2).eqNullSafe(F.col(value)), F.lit(False))).cast("int"))
    stitched = stitched.withColumn("_run", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    runs = stitched.groupBy(key, "_run").agg(
        F.min("_o").alias("_o"), F.any_value(value).alias(value),
        F.min("valid_from").alias("valid_from"), F.sum(count_as).alias(count_as))

    w3 = Window.partitionBy(key).orderBy("_o")
    return runs.select(key, value, "valid_from",
                       F.lead("valid_from").over(w3).alias("valid_to"),
                       F.lag(value).over(w3).alias(f"prev_{value}"),
                       F.col(count_as).cast("long").alias(count_as))


def level_history(plays: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Each user's free/paid level as validity intervals, from plays in time order.

    Order: ts, itemInSession, sessionId, then level ('free' before 'paid').
    """
    bucketed = plays.withColumn("_bucket", F.floor(F.col("ts") / F.lit(bucket_ms)))
    return value_runs(bucketed, "user_id", ["ts", "item_in_session", "session_id", "level"],
                      "level", "start_time", "_bucket")
