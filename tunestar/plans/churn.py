"""Rank listeners by how likely they are to stop playing music."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions import is_valid_user_id
from tunestar.plans.plays import is_play

DAY_MS = 86_400_000
HORIZON_DAYS = 28
_PERIODS = (3, 7, 14, 28)
_FEATURES = ["silent", "known", "rate", "trend", "days", "upgraded", "paid", *(f"plays_{d}" for d in _PERIODS)]


def listener_habits(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """One row of features per user with a valid play before ``cutoff_ms``, from events before it alone."""
    before = (events.where(is_valid_user_id("userId") & (F.col("ts") < cutoff_ms))
              .withColumn("user_id", F.col("userId").try_cast("bigint")).withColumn("play", F.coalesce(is_play(), F.lit(False)))
              .withColumn("age", (cutoff_ms - F.col("ts")) / DAY_MS))
    days = (before.groupBy("user_id", F.floor("age").alias("day"))
            .agg(F.min(F.when(F.col("play"), F.col("age"))).alias("last"), F.max(F.when(F.col("play"), F.col("age"))).alias("first"),
                 F.count_if("play").alias("plays"), F.count_if(F.col("page").contains("grade")).alias("upgrades"),
                 F.count_if(F.col("level") == "paid").alias("paid"), F.count(F.lit(1)).alias("events")))
    recent = [F.log1p(F.coalesce(F.sum(F.when(F.col("day") < d, F.col("plays"))), F.lit(0))).alias(f"plays_{d}") for d in _PERIODS]
    habits = days.groupBy("user_id").agg(
        F.min("last").alias("silent"), F.max("first").alias("known"), F.log1p(F.sum("plays")).alias("total"),
        F.log1p(F.count_if(F.col("plays") > 0)).alias("days"), F.log1p(F.sum("upgrades")).alias("upgraded"),
        (F.sum("paid") / F.sum("events")).alias("paid"), *recent).where("silent IS NOT NULL")
    return (habits.withColumn("rate", F.col("total") - F.log1p("known")).withColumn("trend", F.col("plays_7") - F.col("plays_28"))
            .withColumn("silent", F.log1p("silent")).select("user_id", *_FEATURES))


def stopped_listeners(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """(user_id, stopped) of users with a valid play before ``cutoff_ms``: none in the four weeks after it."""
    until = cutoff_ms + HORIZON_DAYS * DAY_MS
    return (events.where(is_play() & is_valid_user_id("userId") & (F.col("ts") < until))
            .groupBy(F.col("userId").try_cast("bigint").alias("user_id"))
            .agg(F.min("ts").alias("first"), F.max("ts").alias("last")).where(F.col("first") < cutoff_ms)
            .select("user_id", (F.col("last") < cutoff_ms).alias("stopped")))


def fit_churn(habits: DataFrame, stopped: DataFrame) -> PipelineModel:
    """A model of ``stopped`` for the users it lists; it scores any ``listener_habits``."""
    labelled = habits.join(stopped, "user_id").withColumn("label", F.col("stopped").cast("double"))
    return Pipeline(stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"),
                            LogisticRegression(regParam=0.01, maxIter=50)]).fit(labelled)


def churn_risk(model: PipelineModel, habits: DataFrame) -> DataFrame:
    """(user_id, risk): the probability that each user stops."""
    return model.transform(habits).select("user_id", vector_to_array("probability")[1].alias("risk"))


def ranking_quality(scored: DataFrame) -> float:
    """Share of pairs of a user who ``stopped`` and one who did not in which the first has the higher ``risk``."""
    rows = scored.select(F.col("stopped").cast("double").alias("label"), F.col("risk").alias("rawPrediction"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(rows)
