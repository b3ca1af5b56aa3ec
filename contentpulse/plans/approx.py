"""Approximate measures for scale: mergeable distinct-count sketches and sketch-based deciles.

Distinct users are counted with HyperLogLog sketches (Spark's hll_sketch_agg,
Apache DataSketches). A sketch is a small binary value that can be stored per
day and merged across days or contents with hll_union_agg, so wider periods
never rescan events. Sketches are partial aggregates: a hot content or a hot
user adds one register update per map task, not a shuffle of its events.

Activity deciles avoid a global sort of all users: users are grouped by their
(exact, rounded) mean events per active day; the number of users above each
mean comes from a running sum over the distinct means, and the position of a
user inside a group of equal means is estimated from a quantile sketch of
user_id within that group (percentile_approx, also a mergeable partial
aggregate). The estimated position then gives the tile.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contentpulse.functions.measures import VIEWER_TYPES, type_is
from contentpulse.operators.positions import tile_of
from contentpulse.plans.retention import user_activity
from contentpulse.runtime import checkpoint_root

# log2 of the number of HLL buckets: 2^14 buckets give about 0.8% standard error.
SKETCH_LG_K = 14
# Quantile levels (in hundredths) sketched per group of equal means, and sketch accuracy.
QUANTILE_STEPS = 100
QUANTILE_ACCURACY = 10_000


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """One HLL sketch of user_id per event_date."""
    return events.groupBy("event_date").agg(F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("users_sketch"))


def approx_dau(events: DataFrame) -> DataFrame:
    sketches = daily_user_sketches(events)
    return sketches.select("event_date", F.hll_sketch_estimate("users_sketch").cast("double").alias("dau_estimate"))


def content_day_viewer_sketches(events: DataFrame) -> DataFrame:
    """One HLL sketch of viewing users per (stat_date, content_id): a mart measure that merges across days."""
    viewers = events.where(type_is("event_type", *VIEWER_TYPES))
    return viewers.groupBy(F.col("event_date").alias("stat_date"), "content_id").agg(
        F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("viewers_sketch")
    )


def approx_content_daily_viewers(events: DataFrame) -> DataFrame:
    sketches = content_day_viewer_sketches(events)
    return sketches.select(
        "stat_date", "content_id", F.hll_sketch_estimate("viewers_sketch").cast("double").alias("viewers_estimate")
    )


def viewers_over_period(sketches: DataFrame) -> DataFrame:
    """Distinct viewers per content over all stat_dates in `sketches`, by merging daily sketches."""
    merged = sketches.groupBy("content_id").agg(F.hll_union_agg("viewers_sketch").alias("s"))
    return merged.select("content_id", F.hll_sketch_estimate("s").cast("double").alias("viewers_estimate"))


def approx_content_period_viewers(sketches: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Estimated distinct viewers per content over the `days` days ending at as_of (inclusive).

    `sketches` are the stored daily viewer sketches (content_day_viewer_sketches); a
    period is answered by merging them, without going back to the events.
    """
    start = as_of - dt.timedelta(days=days - 1)
    return viewers_over_period(sketches.where(F.col("stat_date").between(F.lit(start), F.lit(as_of))))


def approx_activity_deciles(facts: DataFrame, users: DataFrame) -> DataFrame:
    # One row per user, read by both the group sketches and the final join: materialised
    # once in the shared checkpoint folder rather than aggregated from the facts twice.
    checkpoint_root(facts.sparkSession)
    activity = user_activity(facts, users).select("user_id", "avg_events_per_active_day").checkpoint(eager=True)
    levels = [k / QUANTILE_STEPS for k in range(1, QUANTILE_STEPS)]
    groups = activity.groupBy("avg_events_per_active_day").agg(
        F.count("*").alias("_size"),
        F.percentile_approx("user_id", levels, QUANTILE_ACCURACY).alias("_ids"),
    )
    # One row per distinct mean: the users with a strictly higher mean, and the total.
    above = Window.orderBy(F.col("avg_events_per_active_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    placed = groups.select(
        "avg_events_per_active_day",
        "_size",
        "_ids",
        F.coalesce(F.sum("_size").over(above), F.lit(0)).alias("_above"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    joined = activity.join(placed, "avg_events_per_active_day")
    share_below = F.size(F.filter("_ids", lambda q: q < F.col("user_id"))) / F.lit(QUANTILE_STEPS)
    within = F.least(F.floor(share_below * F.col("_size")).cast("long"), F.col("_size") - 1)
    position = F.col("_above") + within + F.lit(1)
    return joined.select(
        "user_id",
        "avg_events_per_active_day",
        tile_of(position, F.col("_total"), 10).alias("activity_decile"),
    )
