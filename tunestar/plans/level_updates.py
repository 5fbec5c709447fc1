"""Free and paid level history kept as a table and carried on as day files arrive.

A late play can split or join intervals of the past, which intervals alone can't tell. So two
tables are kept, both partitioned by day: ``level_moments`` counts the plays of each user,
time and level by the file they came from, and ``level_runs`` holds each user's runs of one
level within the day. A merge rewrites only the days of its plays. Reading the history puts
the few runs of a user together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.plans.plays import VALID_PLAYS_SQL
from tunestar.session import cut_lineage
from tunestar.sources.warehouse import finish_replacement, replace_contents

_MOMENTS = "user_id long, start_time timestamp_ntz, level string, file_path string, plays long, day date"
_RUNS = "user_id long, level string, valid_from timestamp_ntz, plays long, day date"


def create_level_history(spark: SparkSession, database: str) -> None:
    """Create the tables of an empty history in ``database`` unless they exist."""
    for table, columns in (("level_moments", _MOMENTS), ("level_runs", _RUNS)):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({columns}) USING parquet PARTITIONED BY (day)")


def merge_plays(spark: SparkSession, database: str, plays: DataFrame) -> None:
    """Merge ``plays`` (file_path, user_id, start_time, level) into the stored history.

    Files may come in any order and grouping. One that was merged before is taken anew, so
    merging it again changes nothing. Plays without a user, time or level are left out.
    """
    moments, runs = f"{database}.level_moments", f"{database}.level_runs"
    finish_replacement(spark, moments)
    finish_replacement(spark, runs)
    incoming = cut_lineage(plays.where("user_id IS NOT NULL AND start_time IS NOT NULL AND level IS NOT NULL")
                           .groupBy("user_id", "start_time", "level", "file_path").agg(F.count(F.lit(1)).alias("plays"))
                           .withColumn("day", F.to_date("start_time")), "level-moments")
    days = [row.day for row in incoming.select("day").distinct().collect()]
    if not days:
        return
    others = (spark.table(moments).where(F.col("day").isin(days))
              .join(incoming.select("file_path").distinct(), "file_path", "left_anti"))
    columns = [field.split()[0] for field in _MOMENTS.split(", ")]
    replace_contents(others.select(*columns).unionByName(incoming).hint("rebalance", "day"), moments, partitions_only=True)
    replace_contents(_day_runs(spark.table(moments).where(F.col("day").isin(days))).hint("rebalance", "day"), runs,
                     partitions_only=True)


def _joined_runs(rows: DataFrame, *keys: str) -> DataFrame:
    """Neighbouring rows of one level as one, in the order of time and level."""
    order = Window.partitionBy(*keys).orderBy("valid_from", "level")
    changed = F.lag("level").over(order).eqNullSafe(F.col("level"))
    numbered = (rows.withColumn("_changed", F.when(changed, 0).otherwise(1))
                .withColumn("_run", F.sum("_changed").over(order)))
    return (numbered.groupBy(*keys, "_run").agg(F.any_value("level").alias("level"), F.min("valid_from").alias("valid_from"),
                                                F.sum("plays").alias("plays")).drop("_run"))


def _day_runs(moments: DataFrame) -> DataFrame:
    # By the hour first, so that a very active user's day is not sorted whole.
    times = (moments.groupBy("user_id", "day", F.col("start_time").alias("valid_from"), "level").agg(F.sum("plays").alias("plays"))
             .withColumn("hour", F.hour("valid_from")))
    runs = _joined_runs(_joined_runs(times, "user_id", "day", "hour").drop("hour"), "user_id", "day")
    return runs.select("user_id", "level", "valid_from", "plays", "day")


def stored_level_history(spark: SparkSession, database: str) -> DataFrame:
    """(user_id, level, valid_from, valid_to, plays): the level of each user over time."""
    finish_replacement(spark, f"{database}.level_runs")
    runs = _joined_runs(spark.table(f"{database}.level_runs").drop("day"), "user_id")
    following = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from", "level"))
    return runs.select("user_id", "level", "valid_from", following.alias("valid_to"), "plays")


# ------------------------------------------------------------------ reference SQL (DuckDB)

UPDATE_LEVEL_HISTORY_SQL = VALID_PLAYS_SQL + """
, older AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM stored_songplays
), moments AS (
  SELECT user_id, start_time, level, count(*) AS plays
  FROM (SELECT user_id, start_time, level FROM older UNION ALL SELECT user_id, start_time, level FROM plays)
  WHERE user_id IS NOT NULL AND start_time IS NOT NULL AND level IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, CASE WHEN lag(level) OVER (PARTITION BY user_id ORDER BY start_time, level) = level THEN 0 ELSE 1 END AS opens
  FROM moments
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY start_time, level) AS run FROM marked
)
SELECT user_id, level, min(start_time) AS valid_from,
       lead(min(start_time)) OVER (PARTITION BY user_id ORDER BY run) AS valid_to, CAST(sum(plays) AS BIGINT) AS plays
FROM numbered GROUP BY user_id, run, level
"""
