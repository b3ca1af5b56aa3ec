"""Daily and all-time KPI tables over the canonical event table E.

Every job is one aggregation (partial aggregate before the shuffle, so hot users
and hot contents collapse on the map side). Joins with the content dimension
happen after events are reduced to one row per content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentpulse.functions.measures import ENGAGEMENT_TYPES, rounded_ratio, type_is


def dau(events: DataFrame) -> DataFrame:
    """Exact distinct users per event_date; dates without events have no row."""
    per_user_day = events.select("event_date", "user_id").distinct()
    return per_user_day.groupBy("event_date").agg(F.count("*").alias("dau"))


def dau_latest(events: DataFrame, n: int = 30) -> DataFrame:
    """DAU of the n newest dates that have data, newest first."""
    return dau(events).orderBy(F.col("event_date").desc()).limit(n)


def ctr_daily(events: DataFrame) -> DataFrame:
    """Clicks over impressions per event date (not capped at 1; null without impressions)."""
    counts = events.groupBy("event_date").agg(
        F.count_if(type_is("event_type", "impression")).alias("impressions"),
        F.count_if(type_is("event_type", "click")).alias("clicks"),
    )
    return counts.withColumn("ctr", rounded_ratio("clicks", "impressions"))


def dwell_daily(events: DataFrame, completion_type: str = "view_end") -> DataFrame:
    """Mean non-zero dwell of completed views per date, to 2 places; null when all dwell is 0."""
    views = events.where(type_is("event_type", completion_type))
    sums = views.groupBy("event_date").agg(
        F.sum(F.when(F.col("dwell_seconds") != 0, F.col("dwell_seconds").cast("long"))).alias("_sum"),
        F.count_if(F.col("dwell_seconds") != 0).alias("_n"),
    )
    return sums.select("event_date", rounded_ratio("_sum", "_n", 2).alias("avg_dwell_seconds"))


def funnel_daily(events: DataFrame) -> DataFrame:
    """Impression -> click -> view_end event counts per date with step rates."""
    counts = events.groupBy("event_date").agg(
        F.count_if(type_is("event_type", "impression")).alias("impression_cnt"),
        F.count_if(type_is("event_type", "click")).alias("click_cnt"),
        F.count_if(type_is("event_type", "view_end")).alias("view_end_cnt"),
    )
    return counts.select(
        "*",
        rounded_ratio("click_cnt", "impression_cnt").alias("click_rate"),
        rounded_ratio("view_end_cnt", "click_cnt").alias("completion_rate"),
    )


def referrer_ctr(events: DataFrame) -> DataFrame:
    """All-time click-through per event's own referrer, best first (nulls last)."""
    counts = events.groupBy("referrer").agg(
        F.count_if(type_is("event_type", "impression")).alias("impressions"),
        F.count_if(type_is("event_type", "click")).alias("clicks"),
    )
    out = counts.withColumn("ctr", rounded_ratio("clicks", "impressions"))
    return out.orderBy(F.col("ctr").desc_nulls_last(), F.col("referrer").asc_nulls_last())


def _per_content(events: DataFrame, **measures) -> DataFrame:
    return events.groupBy("content_id").agg(*[m.alias(k) for k, m in measures.items()])


def dwell_by_content_type(events: DataFrame, contents: DataFrame) -> DataFrame:
    """Mean non-zero dwell of view_end rows per content type, descending with nulls first."""
    per_content = _per_content(
        events.where(type_is("event_type", "view_end")),
        _sum=F.sum(F.when(F.col("dwell_seconds") != 0, F.col("dwell_seconds").cast("long"))),
        _n=F.count_if(F.col("dwell_seconds") != 0),
    )
    joined = per_content.join(contents.select("content_id", "content_type"), "content_id")
    per_type = joined.groupBy("content_type").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    out = per_type.select("content_type", rounded_ratio("_sum", "_n", 2).alias("avg_dwell_seconds"))
    return out.orderBy(F.col("avg_dwell_seconds").desc_nulls_first(), F.col("content_type").asc_nulls_last())


def category_engagement(events: DataFrame, contents: DataFrame) -> DataFrame:
    """All-time engagements per click by content category, best first (nulls last)."""
    per_content = _per_content(
        events,
        engagements=F.count_if(type_is("event_type", *ENGAGEMENT_TYPES)),
        clicks=F.count_if(type_is("event_type", "click")),
    )
    joined = per_content.join(contents.select("content_id", "content_category"), "content_id")
    per_cat = joined.groupBy("content_category").agg(
        F.sum("engagements").alias("engagements"), F.sum("clicks").alias("clicks")
    )
    out = per_cat.withColumn("engagement_rate", rounded_ratio("engagements", "clicks"))
    return out.orderBy(F.col("engagement_rate").desc_nulls_last(), F.col("content_category").asc_nulls_last())


def with_type_codes(facts: DataFrame, event_types: DataFrame) -> DataFrame:
    """Warehouse facts with event_type_code read through the event-type dimension."""
    return facts.join(
        event_types.select("event_type_sk", "event_type_code"), "event_type_sk"
    )


def ctr_daily_views(facts: DataFrame, event_types: DataFrame) -> DataFrame:
    """Warehouse form: clicks over views per date, types read through the dimension.

    Facts are first reduced to (date, type key) counts, so the dimension join
    touches a handful of rows per date.
    """
    per_type = facts.groupBy("event_date", "event_type_sk").agg(F.count("*").alias("_n"))
    coded = with_type_codes(per_type, event_types)
    counts = coded.groupBy("event_date").agg(
        F.sum(F.when(type_is("event_type_code", "view"), F.col("_n")).otherwise(0)).alias("views"),
        F.sum(F.when(type_is("event_type_code", "click"), F.col("_n")).otherwise(0)).alias("clicks"),
    )
    return counts.withColumn("ctr", rounded_ratio("clicks", "views"))


def dwell_daily_views(facts: DataFrame, event_types: DataFrame) -> DataFrame:
    """Warehouse form: mean non-zero dwell of 'view' events per date."""
    per_type = facts.groupBy("event_date", "event_type_sk").agg(
        F.sum(F.when(F.col("dwell_seconds") != 0, F.col("dwell_seconds").cast("long"))).alias("_sum"),
        F.count_if(F.col("dwell_seconds") != 0).alias("_n"),
    )
    views = with_type_codes(per_type, event_types).where(type_is("event_type_code", "view"))
    per_day = views.groupBy("event_date").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    return per_day.select("event_date", rounded_ratio("_sum", "_n", 2).alias("avg_dwell_seconds"))


# Reference formulations in DuckDB SQL over E (see cleansing.with_clean_events_sql).
# ratio(a, b) rounded half away from zero to 4 places, on non-negative integers.
def _ratio_sql(a: str, b: str, scale: int = 4) -> str:
    m = 10**scale
    return (f"CASE WHEN ({b}) = 0 THEN NULL ELSE CAST(((2 * ({a}) * {m} + ({b})) // (2 * ({b}))) / {m} "
            f"AS DECIMAL(10, {scale})) END")


DAU_SQL = "SELECT event_date, count(DISTINCT user_id) AS dau FROM E GROUP BY event_date"

CTR_DAILY_SQL = f"""
SELECT event_date, impressions, clicks, {_ratio_sql('clicks', 'impressions')} AS ctr
FROM (SELECT event_date, count(*) FILTER (WHERE event_type = 'impression') AS impressions,
             count(*) FILTER (WHERE event_type = 'click') AS clicks
      FROM E GROUP BY event_date) t
"""

DWELL_DAILY_SQL = f"""
SELECT event_date, {_ratio_sql('s', 'n', 2)} AS avg_dwell_seconds
FROM (SELECT event_date, coalesce(sum(dwell_seconds) FILTER (WHERE dwell_seconds <> 0), 0) AS s,
             count(*) FILTER (WHERE dwell_seconds <> 0) AS n
      FROM E WHERE event_type = 'view_end' GROUP BY event_date) t
"""

FUNNEL_DAILY_SQL = f"""
SELECT event_date, impression_cnt, click_cnt, view_end_cnt,
       {_ratio_sql('click_cnt', 'impression_cnt')} AS click_rate,
       {_ratio_sql('view_end_cnt', 'click_cnt')} AS completion_rate
FROM (SELECT event_date, count(*) FILTER (WHERE event_type = 'impression') AS impression_cnt,
             count(*) FILTER (WHERE event_type = 'click') AS click_cnt,
             count(*) FILTER (WHERE event_type = 'view_end') AS view_end_cnt
      FROM E GROUP BY event_date) t
"""

REFERRER_CTR_SQL = f"""
SELECT referrer, impressions, clicks, {_ratio_sql('clicks', 'impressions')} AS ctr
FROM (SELECT referrer, count(*) FILTER (WHERE event_type = 'impression') AS impressions,
             count(*) FILTER (WHERE event_type = 'click') AS clicks
      FROM E GROUP BY referrer) t
"""

DAU_LATEST_SQL = f"SELECT event_date, dau FROM ({DAU_SQL}) d ORDER BY event_date DESC LIMIT 30"

# Over E and C (content attributes):
DWELL_BY_CONTENT_TYPE_SQL = f"""
SELECT content_type, {_ratio_sql('s', 'n', 2)} AS avg_dwell_seconds
FROM (SELECT c.content_type, coalesce(sum(e.dwell_seconds) FILTER (WHERE e.dwell_seconds <> 0), 0) AS s,
             count(*) FILTER (WHERE e.dwell_seconds <> 0) AS n
      FROM E e JOIN C c ON c.content_id = e.content_id
      WHERE e.event_type = 'view_end' GROUP BY c.content_type) t
"""

CATEGORY_ENGAGEMENT_SQL = f"""
SELECT content_category, engagements, clicks, {_ratio_sql('engagements', 'clicks')} AS engagement_rate
FROM (SELECT c.content_category,
             count(*) FILTER (WHERE e.event_type IN ('like', 'comment', 'share', 'bookmark')) AS engagements,
             count(*) FILTER (WHERE e.event_type = 'click') AS clicks
      FROM E e JOIN C c ON c.content_id = e.content_id GROUP BY c.content_category) t
"""
