"""How listeners use the app over time: re-cut sessions, skipped songs and returning listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions import epoch_ms_to_timestamp, is_valid_user_id
from tunestar.operators.enrich import enrich

GAP_MS = 30 * 60 * 1000
DAY_MS = 24 * 60 * 60 * 1000


def session_gaps(events: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Sessions re-cut by inactivity, compared with the app's own, per user and day.

    ``events`` holds userId, sessionId and ts. Runs of activity are found per user and day;
    only their ends are then put together across days. A user has at most 86,400,000 /
    ``gap_ms`` runs a day, so no task sorts all events of a busy user.
    """
    named = events.where(is_valid_user_id("userId")).select(
        F.col("userId").try_cast("bigint").alias("user_id"), F.col("sessionId").alias("session_id"), "ts",
        epoch_ms_to_timestamp("ts").cast("date").alias("day"))
    in_day = Window.partitionBy("user_id", "day").orderBy("ts")
    before = F.lag("ts").over(in_day)
    segments = (named.withColumn("_start", F.when(before.isNull() | (F.col("ts") - before > gap_ms), F.col("ts")))
                .withColumn("run", F.max("_start").over(in_day))
                .groupBy("user_id", "day", "run", "session_id").agg(F.max("ts").alias("last")))

    by_run = Window.partitionBy("user_id").orderBy("run")
    ended = F.lag("last").over(by_run)
    runs = (segments.groupBy("user_id", "run").agg(F.max("last").alias("last"))
            .withColumn("_start", F.when(ended.isNull() | (F.col("run") - ended > gap_ms), F.col("run")))
            .select("user_id", "run", F.max("_start").over(by_run).alias("gap_session")))
    both = segments.join(runs, ["user_id", "run"]).select("user_id", "day", F.explode(F.array(
        F.struct(F.lit("gap").alias("kind"), F.col("gap_session").alias("id"), F.col("session_id").alias("other")),
        F.struct(F.lit("app").alias("kind"), F.col("session_id").alias("id"), F.col("gap_session").alias("other")),
    )).alias("s")).select("user_id", "day", "s.*")
    mixed = both.groupBy("user_id", "kind", "id").agg((F.min("other") != F.max("other")).alias("mixed"))
    gap, app = F.col("kind") == "gap", F.col("kind") == "app"
    return (both.select("user_id", "day", "kind", "id").distinct().join(mixed, ["user_id", "kind", "id"])
            .groupBy("user_id", "day").agg(
                F.count_if(gap).alias("gap_sessions"), F.count_if(app).alias("app_sessions"),
                F.count_if(app & F.col("mixed")).alias("split_sessions"),
                F.count_if(gap & F.col("mixed")).alias("merged_sessions")))


def song_skip_rate(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog song, how often the listener's next play began before the song was over.

    The next play is the first later one of the same user and session, whatever its song.
    Plays without one are left out, since nothing tells when they ended. It is looked for
    within the day first; only the first moments of the days are put in order across days, so
    a session that never ends is not sorted in one task.
    """
    keys = ["user_id", "session_id", "day", "ts"]
    plays = plays.withColumn("day", F.floor(F.col("ts") / DAY_MS))
    moments = (plays.groupBy(*keys, "song", "artist", "length").agg(F.count(F.lit(1)).alias("copies"))
               .groupBy(*keys).agg(F.collect_list(F.struct("song", "artist", "length", "copies")).alias("_plays")))
    in_day = Window.partitionBy("user_id", "session_id", "day").orderBy("ts")
    by_day = Window.partitionBy("user_id", "session_id").orderBy("day")
    days = (plays.groupBy("user_id", "session_id", "day").agg(F.min("ts").alias("first"))
            .select(F.col("user_id").alias("_user"), F.col("session_id").alias("_session"), F.col("day").alias("_day"),
                    F.lead("first").over(by_day).alias("_later")))
    same_day = (F.col("user_id") == F.col("_user")) & F.col("session_id").eqNullSafe(F.col("_session")) & (F.col("day") == F.col("_day"))
    timed = (moments.withColumn("_next", F.lead("ts").over(in_day)).join(days, same_day)
             .withColumn("_next", F.coalesce("_next", "_later")).where(F.col("_next").isNotNull())
             .select("ts", "_next", F.inline("_plays")))
    skipped = F.col("_next") - F.col("ts") < 1000 * F.col("length")
    return (enrich(timed, catalog).where(F.col("song_id").isNotNull())
            .groupBy("song_id").agg(F.sum("copies").alias("plays"),
                                    F.sum(F.when(skipped, F.col("copies")).otherwise(0)).alias("skipped"))
            .withColumn("skip_rate", F.col("skipped") / F.col("plays")))


def listener_retention(plays: DataFrame) -> DataFrame:
    """Listeners by the week of their first play, and how many of them play in each later week."""
    week = F.trunc(F.col("start_time").cast("date"), "week").alias("week")
    weeks = plays.select("user_id", week).distinct().withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    after = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = weeks.groupBy("cohort_week", after.alias("weeks_after")).agg(F.count(F.lit(1)).alias("listeners"))
    # Every listener plays in the first week of their cohort.
    size = F.max("listeners").over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("listeners") / F.col("cohort_size"))


# ------------------------------------------------------------------ reference SQL (DuckDB)

SESSION_GAPS_SQL = r"""
WITH events AS (
  SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, sessionId AS app, ts, CAST(epoch_ms(ts) AS DATE) AS day
  FROM (SELECT userId, sessionId, ts FROM log_events UNION ALL SELECT userId, sessionId, ts FROM client_events)
  WHERE regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS BIGINT) IS NOT NULL),
starts AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000, true) AS fresh FROM events),
cut AS (
  SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS gap FROM starts),
split AS (SELECT user_id, app FROM cut GROUP BY ALL HAVING count(DISTINCT gap) > 1),
merged AS (SELECT user_id, gap FROM cut GROUP BY ALL HAVING count(DISTINCT app) > 1)
SELECT c.user_id, c.day, count(DISTINCT c.gap) AS gap_sessions, count(DISTINCT c.app) AS app_sessions,
       count(DISTINCT s.app) AS split_sessions, count(DISTINCT m.gap) AS merged_sessions
FROM cut c LEFT JOIN split s ON c.user_id = s.user_id AND c.app = s.app
LEFT JOIN merged m ON c.user_id = m.user_id AND c.gap = m.gap
GROUP BY c.user_id, c.day
"""

LISTENER_RETENTION_SQL = r"""
WITH weeks AS (
  SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
  FROM log_events
  WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS BIGINT) IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_after, count(*) AS listeners, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_after, cohort_size
"""
