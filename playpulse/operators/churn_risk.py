"""Learned churn risk of recently active players."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.operators.users import LEVEL_START, PURCHASE, SESSION_START, last_days, with_latest
from playpulse.sources.workspace import new_run_dir, shared_dir

HISTORY_DAYS = 28
FEATURES = ["idle_days", "days_7", "days_28", "log_sessions", "log_levels", "has_paid"]


def player_weeks(ev: DataFrame, weeks: int) -> DataFrame:
    """Players active in a week, what they did until its end, and whether they stayed away in the next.

    ``week`` 0 ends seven days before the latest date, week 1 seven days earlier, and so on.
    """
    name = F.col("event_name")
    days = last_days(ev, 7 * (weeks + 1) + HISTORY_DAYS).groupBy("user_id", "event_date").agg(
        F.count_if(name == SESSION_START).alias("sessions"),
        F.count_if(name == LEVEL_START).alias("levels"),
        F.count_if(name == PURCHASE).alias("purchases"),
    )
    age = F.datediff("latest", "event_date") - 7 - 7 * F.col("week")
    aged = with_latest(days, ev).withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks)))).withColumn("age", age)
    aged = aged.where(F.col("age").between(-7, HISTORY_DAYS - 1))
    known, played = F.col("age") >= 0, F.col("sessions") > 0
    return (
        aged.groupBy("user_id", "week")
        .agg(
            F.min(F.when(known & played, F.col("age"))).cast("double").alias("idle_days"),
            F.count_if(played & F.col("age").between(0, 6)).cast("double").alias("days_7"),
            F.count_if(played & known).cast("double").alias("days_28"),
            F.log1p(F.sum(F.when(known, F.col("sessions")))).alias("log_sessions"),
            F.log1p(F.sum(F.when(known, F.col("levels")))).alias("log_levels"),
            F.max((known & (F.col("purchases") > 0)).cast("double")).alias("has_paid"),
            (F.count_if(played & ~known) == 0).alias("churned"),
        )
        .where("days_7 > 0")
    )


def churn_risk_scores(ev: DataFrame, weeks: int = 4) -> DataFrame:
    """Chance that a player active in the week before last did not return in the last week.

    A logistic regression learns from the ``weeks`` weeks before, whose outcomes
    were known by then.  Where these do not show both outcomes, every player gets
    their overall share, drawn towards one half.
    """
    shared_dir(ev.sparkSession)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(player_weeks(ev, weeks))
    rows = rows.select("user_id", "week", "churned", "features").checkpoint()
    past, latest = rows.where("week > 0"), rows.where("week = 0")
    seen = past.agg(F.count("*").alias("players"), F.count_if("churned").alias("churned")).first()
    if 0 < seen["churned"] < seen["players"]:
        fitted = LogisticRegression(labelCol="label", regParam=0.01).fit(past.withColumn("label", F.col("churned").cast("double")))
        # A fitted model holds its session, which cannot be sent to tasks once it has observed a query; a stored one does not.
        path = f"{new_run_dir(ev.sparkSession, 'churn-risk')}/model"
        fitted.save(path)
        model = LogisticRegressionModel.load(path)
        return model.transform(latest).select("user_id", "churned", vector_to_array("probability")[1].alias("churn_probability"))
    return latest.select("user_id", "churned", F.lit((seen["churned"] + 1) / (seen["players"] + 2)).alias("churn_probability"))
