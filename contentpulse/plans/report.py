"""The daily dashboard table: active users, click-through, dwell, new/returning users, revisit.

Events are read once: they are summed up per user and day, and all measures of a date come
from those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contentpulse.functions.measures import rounded_ratio, type_is
from contentpulse.plans import kpis, retention

REPORT_COLUMNS = (
    "event_date", "dau", "impressions", "clicks", "ctr", "avg_dwell_seconds", "new_users", "returning_users",
    "revisit_rate_7d",
)


COUNTED = ("impression", "view", "click")


def daily_sums(events: DataFrame, revisit_days: int) -> DataFrame:
    """Events, users and dwell parts per date.

    Events are summed up per user and day first, and everything else comes from those rows.
    """
    completed = type_is("event_type", "view_end") & (F.col("dwell_seconds") != 0)
    days = events.groupBy("user_id", "event_date").agg(
        F.count("*").alias("events"), *[F.count_if(type_is("event_type", t)).alias(f"{t}s") for t in COUNTED],
        F.sum(F.when(completed, F.col("dwell_seconds").cast("long"))).alias("_dwell"), F.count_if(completed).alias("_completed"))
    by_user = Window.partitionBy("user_id").orderBy("event_date")
    marked = days.withColumns({"_first": F.row_number().over(by_user) == 1, "_next": F.lead("event_date").over(by_user)})
    return marked.groupBy("event_date").agg(
        F.count("*").alias("dau"), F.count_if("_first").alias("new_users"), F.count_if(~F.col("_first")).alias("returning_users"),
        F.count_if(F.datediff("_next", "event_date") <= revisit_days).alias("_back"),
        *[F.sum(c).alias(c) for c in ("events", *(f"{t}s" for t in COUNTED), "_dwell", "_completed")])


def daily_kpi_report(events: DataFrame, revisit_days: int = 7) -> DataFrame:
    return daily_sums(events, revisit_days).select(
        "event_date", "dau", "impressions", "clicks", rounded_ratio("clicks", "impressions").alias("ctr"),
        rounded_ratio("_dwell", "_completed", 2).alias("avg_dwell_seconds"), "new_users", "returning_users",
        rounded_ratio("_back", "dau").alias("revisit_rate_7d"))


def warehouse_kpi_report(events: DataFrame, revisit_days: int = 7) -> DataFrame:
    """The daily KPIs over stored events of all routes, with the number of events and plain views."""
    return daily_sums(events, revisit_days).select(
        "event_date", "events", "dau", "impressions", "views", "clicks",
        rounded_ratio("clicks", "impressions", precision=18).alias("ctr"),
        rounded_ratio("_dwell", "_completed", 2, 12).alias("avg_dwell_seconds"), "new_users", "returning_users",
        rounded_ratio("_back", "dau", precision=5).alias("revisit_rate_7d"))


def category_daily_report(mart: DataFrame, contents: DataFrame) -> DataFrame:
    """Daily performance per content category, from the stored mart by surrogate key.

    Rates are taken from the summed counts, never from the mart's own rates.
    """
    categorised = mart.join(contents.select("content_id", "content_category"), "content_id")
    sums = categorised.groupBy("stat_date", "content_category").agg(
        F.count("*").alias("contents"),
        *[F.sum(c).cast("long").alias(c) for c in ("impressions", "clicks", "view_completions")],
        F.sum(sum(F.col(c).cast("long") for c in ("likes", "comments", "shares", "bookmarks"))).alias("engagements"),
    )
    return sums.select(
        "*", rounded_ratio("clicks", "impressions", precision=18).alias("ctr"),
        rounded_ratio("engagements", "clicks", precision=18).alias("engagement_rate"),
    )


# Reference formulation in DuckDB SQL over E (see cleansing.with_clean_events_sql): the
# named daily tables joined on the date, each written as its own query.
DAILY_KPI_REPORT_SQL = f"""
SELECT d.event_date, d.dau, c.impressions, c.clicks, c.ctr, w.avg_dwell_seconds, n.new_users, n.returning_users,
       r.revisit_rate_7d
FROM ({kpis.DAU_SQL}) d
JOIN ({kpis.CTR_DAILY_SQL}) c ON c.event_date = d.event_date
LEFT JOIN ({kpis.DWELL_DAILY_SQL}) w ON w.event_date = d.event_date
JOIN ({retention.NEW_VS_RETURNING_SQL}) n ON n.event_date = d.event_date
JOIN ({retention.REVISIT_RATE_SQL}) r ON r.base_date = d.event_date
"""
