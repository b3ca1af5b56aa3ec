"""The risk that an active user stays away for the next week, learned from past weeks.

A user's row for a date sums up the activity of the weeks before it. Whether the user came
back within the following week is known for past dates, and a logistic regression learns from
those. Weeks are cut relative to the date of scoring, so nothing after it is read.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

WEEK = 7
# So many past weeks are learned from; the most recent one first serves to measure the quality.
PAST_WEEKS = 4
FEATURES = ("idle_days", "days_1", "days_2", "days_4", "events_1", "events_4", "known_for")


def user_weeks(user_days: DataFrame, as_of: dt.date) -> DataFrame:
    """Features of every user active in the week that ends with as_of; user_days is (user_id, event_date, events)."""
    before = F.datediff(F.lit(as_of), F.col("event_date"))
    within = {weeks: before < weeks * WEEK for weeks in (1, 2, 4)}
    summed = user_days.where(F.col("event_date") <= F.lit(as_of)).groupBy("user_id").agg(
        F.min(before).cast("double").alias("idle_days"), F.least(F.max(before), F.lit(8 * WEEK)).cast("double").alias("known_for"),
        *[F.count_if(inside).cast("double").alias(f"days_{weeks}") for weeks, inside in within.items()],
        *[F.log1p(F.coalesce(F.sum(F.when(within[weeks], F.col("events"))), F.lit(0))).alias(f"events_{weeks}") for weeks in (1, 4)])
    return summed.where(F.col("idle_days") < WEEK)


def labelled_weeks(user_days: DataFrame, as_of: dt.date, weeks_ago: int) -> DataFrame:
    """The same for an earlier date, with label 1 where no activity followed within a week."""
    date = as_of - dt.timedelta(days=weeks_ago * WEEK)
    came_back = user_days.where(F.col("event_date").between(date + dt.timedelta(days=1), date + dt.timedelta(days=WEEK)))
    returned = came_back.select("user_id").distinct().withColumn("_back", F.lit(1.0))
    return user_weeks(user_days, date).join(returned, "user_id", "left").withColumn("label", 1 - F.coalesce("_back", F.lit(0.0))).drop("_back")


def churn_risk_scores(user_days: DataFrame, as_of: dt.date) -> DataFrame:
    """(user_id, churn_risk) of every user active in the week that ends with as_of.

    With fewer than two outcomes to learn from, everybody gets the share of past users who
    stayed away, or one half without any past.
    """
    weeks = [labelled_weeks(user_days, as_of, ago).checkpoint(eager=True) for ago in range(1, PAST_WEEKS + 1)]
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LogisticRegression(regParam=0.001)])

    def joined(parts: list[DataFrame]) -> DataFrame:
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows

    def outcomes(rows: DataFrame) -> int:
        return rows.select("label").distinct().count()

    now, past = user_weeks(user_days, as_of), joined(weeks)
    if outcomes(past) < 2:
        share = past.agg(F.avg("label")).first()[0]
        return now.select("user_id", F.lit(0.5 if share is None else float(share)).alias("churn_risk"))
    if outcomes(joined(weeks[1:])) == 2 and outcomes(weeks[0]) == 2:
        quality = BinaryClassificationEvaluator().evaluate(model.fit(joined(weeks[1:])).transform(weeks[0]))
        log.info("users who stayed away the week before %s rank above others in %.3f of all pairs", as_of, quality)
    return model.fit(past).transform(now).select("user_id", vector_to_array("probability")[1].alias("churn_risk"))
