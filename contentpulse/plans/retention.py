"""Retention-style jobs built on one shared user-day table.

Events are first reduced to one row per (user_id, event_date). Per-user windows
then run over at most one row per calendar day of a user, so even the most
active user contributes a bounded partition (days, not events).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contentpulse.functions.measures import rounded_ratio
from contentpulse.operators.positions import tile_of, with_position


def user_daily_activity(events: DataFrame) -> DataFrame:
    """One row per (user_id, event_date) with the number of events that day."""
    return events.groupBy("user_id", "event_date").agg(F.count("*").alias("events"))


def _user_days_with_neighbours(user_days: DataFrame) -> DataFrame:
    by_user = Window.partitionBy("user_id").orderBy("event_date")
    return user_days.select(
        "user_id",
        "event_date",
        F.min("event_date").over(Window.partitionBy("user_id")).alias("first_date"),
        F.lead("event_date").over(by_user).alias("next_date"),
    )


def new_vs_returning(events: DataFrame) -> DataFrame:
    """Active users per date split by whether the date is the user's first active date."""
    days = _user_days_with_neighbours(user_daily_activity(events))
    return days.groupBy("event_date").agg(
        F.count_if(F.col("event_date") == F.col("first_date")).alias("new_users"),
        F.count_if(F.col("event_date") > F.col("first_date")).alias("returning_users"),
    )


def _return_within(user_days: DataFrame, days: int) -> DataFrame:
    """Per base date: users active, and those active again within (d, d + days]."""
    marked = _user_days_with_neighbours(user_days)
    back = F.col("next_date").isNotNull() & (F.datediff("next_date", "event_date") <= days)
    return marked.groupBy(F.col("event_date").alias("base_date")).agg(
        F.count("*").alias("base_users"), F.count_if(back).alias("_back")
    )


def revisit_rate(events: DataFrame, days: int = 7) -> DataFrame:
    """Share of each day's users who come back within the next `days` days."""
    base = _return_within(user_daily_activity(events), days)
    return base.select(
        "base_date",
        "base_users",
        F.col("_back").alias("revisited_users_7d"),
        rounded_ratio("_back", "base_users").alias("revisit_rate_7d"),
    )


def churn_rate(facts: DataFrame, days: int = 7) -> DataFrame:
    """Share of each day's users not back within `days` days, with a 7-row rolling mean.

    The rolling mean averages the already rounded daily rates over rows (dates
    present), not calendar days. It runs over one row per date, a frame whose
    size is bounded by the calendar.
    """
    base = _return_within(user_daily_activity(facts), days)
    daily = base.select(
        "base_date",
        "base_users",
        F.col("_back").alias("retained_users_7d"),
        (F.col("base_users") - F.col("_back")).alias("churned_users_7d"),
    ).withColumn("churn_rate_7d", rounded_ratio("churned_users_7d", "base_users"))
    scaled = (F.col("churn_rate_7d") * F.lit(10000)).cast("long")
    last7 = Window.orderBy("base_date").rowsBetween(-6, 0)
    rolled = daily.withColumn("_sum", F.sum(scaled).over(last7)).withColumn("_n", F.count(scaled).over(last7))
    avg_scaled = rounded_ratio("_sum", "_n", 0, precision=20).cast("long")
    return rolled.withColumn(
        "churn_rate_7d_rolling_avg", rounded_ratio(avg_scaled, F.lit(10000))
    ).drop("_sum", "_n")


def cohort_d1_retention(events: DataFrame, users: DataFrame) -> DataFrame:
    """Day-1 retention (active the day after first activity) per Monday-based signup week."""
    days = _user_days_with_neighbours(user_daily_activity(events)).where(
        F.col("event_date") == F.col("first_date")
    )
    per_user = days.select(
        "user_id", (F.date_add("first_date", 1) == F.col("next_date")).alias("d1")
    ).fillna(False, ["d1"])
    cohorts = per_user.join(
        users.select("user_id", F.to_date(F.date_trunc("week", "signup_at")).alias("cohort_week")), "user_id"
    )
    agg = cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size"), F.count_if("d1").alias("d1_retained")
    )
    return agg.withColumn("d1_retention", rounded_ratio("d1_retained", "cohort_size"))


def user_activity(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Per user with facts: active days, events, mean events per active day, region and channel."""
    per_user = user_daily_activity(facts).groupBy("user_id").agg(
        F.count("*").alias("active_days"), F.sum("events").alias("total_events")
    )
    attrs = users.select("user_id", "region", "acquisition_channel")
    joined = per_user.join(attrs, "user_id", "left")
    return joined.select(
        "user_id",
        F.coalesce("region", F.lit("unknown")).alias("region"),
        F.coalesce("acquisition_channel", F.lit("unknown")).alias("acquisition_channel"),
        "active_days",
        "total_events",
        rounded_ratio("total_events", "active_days", 2).alias("avg_events_per_active_day"),
    )


def user_activity_deciles(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Ten equal tiles of users by mean events per active day (1 = most active, ties by user_id)."""
    activity = user_activity(facts, users)
    ranked = with_position(
        activity, [F.col("avg_events_per_active_day").desc(), F.col("user_id").asc()], "_pos"
    )
    out = ranked.withColumn("activity_decile", tile_of(F.col("_pos"), F.col("_pos_total"), 10))
    return out.orderBy(
        F.col("avg_events_per_active_day").desc(), F.col("total_events").desc(), F.col("user_id")
    ).select(
        "user_id", "region", "acquisition_channel", "active_days", "total_events",
        "avg_events_per_active_day", "activity_decile",
    )


# Reference formulations in DuckDB SQL over E (see cleansing.with_clean_events_sql),
# using EXISTS rather than the window rewrite above.
USER_DAILY_ACTIVITY_SQL = "SELECT user_id, event_date, count(*) AS events FROM E GROUP BY user_id, event_date"

NEW_VS_RETURNING_SQL = """
WITH ud AS (SELECT DISTINCT user_id, event_date FROM E),
     firsts AS (SELECT user_id, min(event_date) AS first_date FROM ud GROUP BY user_id)
SELECT ud.event_date,
       count(*) FILTER (WHERE ud.event_date = f.first_date) AS new_users,
       count(*) FILTER (WHERE ud.event_date > f.first_date) AS returning_users
FROM ud JOIN firsts f USING (user_id) GROUP BY ud.event_date
"""

REVISIT_RATE_SQL = """
WITH ud AS (SELECT DISTINCT user_id, event_date FROM E),
     marked AS (
       SELECT b.event_date AS base_date, b.user_id,
              EXISTS (SELECT 1 FROM ud r WHERE r.user_id = b.user_id
                      AND r.event_date > b.event_date AND r.event_date <= b.event_date + 7) AS back
       FROM ud b)
SELECT base_date, count(*) AS base_users, count(*) FILTER (WHERE back) AS revisited_users_7d,
       CAST(((2 * count(*) FILTER (WHERE back) * 10000 + count(*)) // (2 * count(*))) / 10000 AS DECIMAL(10, 4))
         AS revisit_rate_7d
FROM marked GROUP BY base_date
"""

# Over E and U (user attributes):
COHORT_D1_RETENTION_SQL = """
WITH ud AS (SELECT DISTINCT user_id, event_date FROM E),
     firsts AS (SELECT user_id, min(event_date) AS first_date FROM ud GROUP BY user_id),
     members AS (
       SELECT f.user_id, CAST(date_trunc('week', u.signup_at) AS DATE) AS cohort_week,
              EXISTS (SELECT 1 FROM ud r WHERE r.user_id = f.user_id AND r.event_date = f.first_date + 1) AS d1
       FROM firsts f JOIN U u ON u.user_id = f.user_id)
SELECT cohort_week, count(*) AS cohort_size, count(*) FILTER (WHERE d1) AS d1_retained,
       CAST(((2 * count(*) FILTER (WHERE d1) * 10000 + count(*)) // (2 * count(*))) / 10000 AS DECIMAL(10, 4))
         AS d1_retention
FROM members GROUP BY cohort_week
"""
