"""Daily content marts and the dashboard tables read from them.

A mart row is one (stat_date, content). Events are reduced in two steps: first
per (date, content, user), which counts event types and marks viewers, then per
(date, content). Both steps aggregate before their shuffle, so a content that
carries a tenth of all events is spread over its users in the first step and
arrives pre-summed in the second; distinct viewers need no global distinct.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentpulse.functions.measures import ENGAGEMENT_TYPES, VIEWER_TYPES, rate_or_zero, rounded_ratio, type_is

MART_COLUMNS = (
    "stat_date", "content_id", "impressions", "clicks", "unique_viewers", "likes", "comments", "shares",
    "avg_dwell_seconds", "ctr", "engagement_rate",
)
COMPACT_COLUMNS = ("stat_date", "content_id", "impressions", "clicks", "unique_viewers", "avg_dwell_seconds", "ctr", "engagement_rate")
DW_MART_COLUMNS = (
    "stat_date", "content_sk", "content_id", "impressions", "clicks", "unique_users", "view_completions", "likes",
    "comments", "shares", "bookmarks", "avg_dwell_seconds", "ctr", "engagement_rate", "created_at", "updated_at",
)
STORED_MART = (
    "content_id bigint, impressions int, clicks int, unique_viewers int, likes int, comments int, shares int, "
    "avg_dwell_seconds decimal(10,2), ctr decimal(10,4), engagement_rate decimal(10,4), created_at timestamp_ntz, stat_date date"
)
STORED_KEYED_MART = (
    "content_sk bigint, content_id bigint, impressions int, clicks int, unique_users int, view_completions int, likes int, "
    "comments int, shares int, bookmarks int, avg_dwell_seconds decimal(10,2), ctr decimal(10,4), engagement_rate decimal(10,4), "
    "created_at timestamp_ntz, updated_at timestamp_ntz, stat_date date"
)
_COUNTED = ("impression", "click", "like", "comment", "share", "bookmark", "view_end")


def _nonzero_dwell_sum(dwell: Column) -> Column:
    return F.sum(F.when(dwell != 0, dwell.cast("long")))


def content_day_measures(events: DataFrame, keys: tuple[str, ...] = ("content_id",), type_col: str = "event_type") -> DataFrame:
    """Counts per event type, distinct viewers and dwell parts per (event_date, *keys)."""
    day_keys = ("event_date", *keys)
    per_user = events.groupBy(*day_keys, "user_id").agg(
        *[F.count_if(type_is(type_col, t)).alias(f"n_{t}") for t in _COUNTED],
        F.max(type_is(type_col, *VIEWER_TYPES)).alias("_viewer"),
        _nonzero_dwell_sum(F.col("dwell_seconds")).alias("_dsum"),
        F.count_if(F.col("dwell_seconds") != 0).alias("_dn"),
    )
    return per_user.groupBy(*day_keys).agg(
        *[F.sum(f"n_{t}").alias(f"n_{t}") for t in _COUNTED],
        F.count_if("_viewer").alias("_viewers"),
        F.sum("_dsum").alias("_dsum"),
        F.sum("_dn").alias("_dn"),
    )


def _mart_values(m: DataFrame) -> dict[str, Column]:
    engagements = sum((F.col(f"n_{t}") for t in ENGAGEMENT_TYPES), F.lit(0))
    return {
        "impressions": F.col("n_impression").cast("int"),
        "clicks": F.col("n_click").cast("int"),
        "unique_viewers": F.col("_viewers").cast("int"),
        "likes": F.col("n_like").cast("int"),
        "comments": F.col("n_comment").cast("int"),
        "shares": F.col("n_share").cast("int"),
        "bookmarks": F.col("n_bookmark").cast("int"),
        "view_completions": F.col("n_view_end").cast("int"),
        "avg_dwell_seconds": rate_or_zero("_dsum", "_dn", 2).cast("decimal(10,2)"),
        "ctr": rate_or_zero("n_click", "n_impression"),
        "engagement_rate": rate_or_zero(engagements, "n_click"),
    }


def mart_content_daily(events: DataFrame) -> DataFrame:
    """The daily content mart; undefined rates and dwell are stored as 0."""
    m = content_day_measures(events.where(F.col("content_id").isNotNull()))
    v = _mart_values(m)
    return m.select(F.col("event_date").alias("stat_date"), "content_id", *[v[c].alias(c) for c in MART_COLUMNS[2:]])


def mart_content_daily_compact(events: DataFrame) -> DataFrame:
    """The compact mart: no per-engagement columns, and no filter on content_id."""
    m = content_day_measures(events)
    v = _mart_values(m)
    return m.select(F.col("event_date").alias("stat_date"), "content_id", *[v[c].alias(c) for c in COMPACT_COLUMNS[2:]])


def mart_content_daily_dw(facts: DataFrame, event_types: DataFrame, now: dt.datetime) -> DataFrame:
    """Warehouse mart keyed by content_sk; event types are read through the dimension."""
    coded = facts.join(event_types.select("event_type_sk", "event_type_code"), "event_type_sk")
    m = content_day_measures(coded, keys=("content_sk", "content_id"), type_col="event_type_code")
    v = _mart_values(m)
    v["unique_users"] = v["unique_viewers"]
    stamp = F.lit(now).cast("timestamp_ntz")
    v["created_at"] = stamp
    v["updated_at"] = stamp
    return m.select(
        F.col("event_date").alias("stat_date"), "content_sk", "content_id", *[v[c].alias(c) for c in DW_MART_COLUMNS[3:]]
    )


def ctr_daily_from_mart(mart: DataFrame) -> DataFrame:
    """Daily click-through recomputed from summed mart counts (never averaged rates)."""
    sums = mart.groupBy("stat_date").agg(
        F.sum("impressions").cast("long").alias("impressions"), F.sum("clicks").cast("long").alias("clicks")
    )
    return sums.withColumn("ctr", rounded_ratio("clicks", "impressions"))


def stored_schema(recomputed: DataFrame) -> str:
    """Columns of the stored form of a mart: those of its rows with created_at, the partition column last."""
    columns = {f.name: f.dataType.simpleString() for f in recomputed.schema} | {"created_at": "timestamp_ntz"}
    return ", ".join(f"{name} {columns[name]}" for name in [*(c for c in columns if c != "stat_date"), "stat_date"])


def upsert_mart(existing: DataFrame | None, recomputed: DataFrame, now: dt.datetime,
                keys: tuple[str, ...] = ("stat_date", "content_id")) -> DataFrame:
    """Rows of the refreshed dates after a keyed upsert.

    Recomputed rows replace the measures of existing keys and keep their
    created_at; new keys get `now`; existing keys of the refreshed dates that
    were not recomputed stay as they were. Rows of other dates are not returned:
    writing this frame with dynamic partition overwrite leaves them untouched.
    """
    stamp = F.lit(now).cast("timestamp_ntz")
    if existing is None:
        return recomputed.withColumn("created_at", stamp)
    dates = recomputed.select("stat_date").distinct()
    old = existing.join(dates, "stat_date", "left_semi")
    kept_created = old.select(*keys, F.col("created_at").alias("_old_created"))
    fresh = recomputed.join(kept_created, list(keys), "left").withColumn(
        "created_at", F.coalesce("_old_created", stamp)
    ).drop("_old_created")
    untouched = old.join(recomputed.select(*keys), list(keys), "left_anti")
    return fresh.unionByName(untouched.select(*fresh.columns))


# Reference formulation of the daily content mart in DuckDB SQL over E
# (see cleansing.with_clean_events_sql), with a conditional distinct count.
MART_CONTENT_DAILY_SQL = """
SELECT stat_date, content_id, CAST(impressions AS INTEGER) AS impressions, CAST(clicks AS INTEGER) AS clicks,
       CAST(unique_viewers AS INTEGER) AS unique_viewers, CAST(likes AS INTEGER) AS likes,
       CAST(comments AS INTEGER) AS comments, CAST(shares AS INTEGER) AS shares,
       CASE WHEN dn = 0 THEN CAST(0 AS DECIMAL(10, 2))
            ELSE CAST(sign(ds) * ((2 * abs(ds) * 100 + dn) // (2 * dn)) / 100 AS DECIMAL(10, 2)) END AS avg_dwell_seconds,
       CASE WHEN impressions = 0 THEN CAST(0 AS DECIMAL(10, 4))
            ELSE CAST(((2 * clicks * 10000 + impressions) // (2 * impressions)) / 10000 AS DECIMAL(10, 4)) END AS ctr,
       CASE WHEN clicks = 0 THEN CAST(0 AS DECIMAL(10, 4))
            ELSE CAST(((2 * engagements * 10000 + clicks) // (2 * clicks)) / 10000 AS DECIMAL(10, 4)) END
         AS engagement_rate
FROM (
  SELECT event_date AS stat_date, content_id,
         count(*) FILTER (WHERE event_type = 'impression') AS impressions,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(DISTINCT user_id) FILTER (WHERE event_type IN ('click', 'view_start', 'view_end')) AS unique_viewers,
         count(*) FILTER (WHERE event_type = 'like') AS likes,
         count(*) FILTER (WHERE event_type = 'comment') AS comments,
         count(*) FILTER (WHERE event_type = 'share') AS shares,
         count(*) FILTER (WHERE event_type IN ('like', 'comment', 'share', 'bookmark')) AS engagements,
         coalesce(sum(dwell_seconds) FILTER (WHERE dwell_seconds <> 0), 0) AS ds,
         count(*) FILTER (WHERE dwell_seconds <> 0) AS dn
  FROM E WHERE content_id IS NOT NULL GROUP BY event_date, content_id
) t
"""

MART_CONTENT_DAILY_COMPACT_SQL = f"""
SELECT stat_date, content_id, impressions, clicks, unique_viewers, avg_dwell_seconds, ctr, engagement_rate
FROM ({MART_CONTENT_DAILY_SQL}) m
"""

CTR_DAILY_FROM_MART_SQL = f"""
SELECT stat_date, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CASE WHEN sum(impressions) = 0 THEN NULL
            ELSE CAST(((2 * sum(clicks) * 10000 + sum(impressions)) // (2 * sum(impressions))) / 10000 AS DECIMAL(10, 4))
       END AS ctr
FROM ({MART_CONTENT_DAILY_SQL}) m GROUP BY stat_date
"""
