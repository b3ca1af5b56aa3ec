"""Visits to contents: viewers over a period, steps within a session, and the content clicked next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentpulse.functions.measures import ENGAGEMENT_TYPES, VIEWER_TYPES, rounded_ratio, type_is

# The steps of a visit, in order.
STEPS = ("impression", "click", "view_start", "view_end")


def content_period_viewers(events: DataFrame, first_date: dt.date, last_date: dt.date) -> DataFrame:
    """(content_id, unique_viewers) over the dates; pairs are made distinct before they are counted."""
    viewed = events.where(F.col("event_date").between(first_date, last_date) & type_is("event_type", *VIEWER_TYPES))
    return viewed.select("content_id", "user_id").distinct().groupBy("content_id").agg(F.count("*").alias("unique_viewers"))


def session_journeys(events: DataFrame) -> DataFrame:
    """One row per session, user and content.

    A step is reached at its earliest event that is no earlier than the time the
    step before was reached. All steps share one partitioning by the visit.
    """
    keys = ("session_id", "user_id", "content_id")
    visit = Window.partitionBy(*keys)
    rows = events.where(F.col("session_id") != "unknown_session").select(*keys, "event_ts", "event_type", "dwell_seconds")
    reached = None
    for place, step in enumerate(STEPS):
        own = type_is("event_type", step)
        if reached is not None:
            own = own & (F.col("event_ts") >= F.col(reached))
        rows = rows.withColumn(f"_step{place}", F.min(F.when(own, F.col("event_ts"))).over(visit))
        reached = f"_step{place}"
    passed = sum((F.max(F.col(f"_step{place}").isNotNull().cast("int")) for place in range(len(STEPS))), F.lit(0))
    return rows.groupBy(*keys).agg(
        F.min("event_ts").alias("started_at"), F.max("event_ts").alias("ended_at"), F.count("*").alias("events"),
        F.sum(F.col("dwell_seconds").cast("long")).alias("dwell_seconds"), passed.cast("int").alias("steps_passed"),
        F.max(type_is("event_type", *ENGAGEMENT_TYPES)).alias("engaged"))


def next_content(facts: DataFrame, n: int) -> DataFrame:
    """(content_id, rank, next_content_id, moves, share) of the n most frequent moves from each content."""
    day = Window.partitionBy("user_id", "event_date").orderBy("event_ts", "event_id")
    clicks = facts.where(type_is("event_type", "click")).select(
        "content_id", F.lead("content_id").over(day).alias("next_content_id"))
    moves = clicks.where(F.col("content_id") != F.col("next_content_id")).groupBy("content_id", "next_content_id").agg(
        F.count("*").alias("moves"))
    leaving = moves.groupBy("content_id").agg(F.sum("moves").alias("_all"))
    best = Window.partitionBy("content_id").orderBy(F.col("moves").desc(), "next_content_id")
    ranked = moves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.join(leaving, "content_id").select(
        "content_id", "rank", "next_content_id", "moves", rounded_ratio("moves", "_all", 4, 5).alias("share"))


def user_recommendations(facts: DataFrame, next_contents: DataFrame, n: int) -> DataFrame:
    """(user_id, rank, content_id, score, led_by) of the n best contents for each user.

    Candidates are what readers of the user's clicked contents click next (see next_content),
    without those that the user has clicked. The score adds up their shares.
    """
    clicked = facts.where(type_is("event_type", "click")).select("user_id", "content_id").distinct()
    led = clicked.join(next_contents.select("content_id", "next_content_id", "share"), "content_id").groupBy(
        "user_id", F.col("next_content_id").alias("content_id")).agg(
        F.sum("share").cast("decimal(18,4)").alias("score"), F.count("*").alias("led_by"))
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "content_id")
    unseen = led.join(clicked, ["user_id", "content_id"], "left_anti")
    return unseen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "user_id", "rank", "content_id", "score", "led_by")
