"""Content rankings over a look-back window ending at an explicit `as_of` date.

Events are reduced to one row per content (partial aggregation absorbs hot
contents) before titles are joined. Global top-n uses orderBy + limit, which
Spark runs as a per-partition top-n followed by a merge (no full sort).
Per-category top-n uses row_number with a rank filter, which Spark turns into a
group limit applied before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contentpulse.functions.measures import (
    ENGAGEMENT_SCORE_TENTHS,
    ENGAGEMENT_TYPES,
    VIEW_SCORE_TENTHS,
    VIEWER_TYPES,
    rounded_ratio,
    type_is,
    weighted_score,
)

DEFAULT_AS_OF = dt.date(2026, 3, 31)


def _since(events: DataFrame, as_of: dt.date, days_back: int) -> DataFrame:
    start = as_of - dt.timedelta(days=days_back)
    return events.where(F.col("event_date") >= F.lit(start))


def _type_counts(codes: dict[str, int] | tuple[str, ...], type_col: str = "event_type") -> dict:
    return {c: F.count_if(type_is(type_col, c)) for c in codes}


def top_content_by_viewers(events: DataFrame, contents: DataFrame, as_of: dt.date = DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """The n contents with the most distinct click/view_start/view_end users since as_of - 6."""
    window = _since(events, as_of, 6).where(type_is("event_type", *VIEWER_TYPES))
    viewers = window.select("content_id", "user_id").distinct()
    per_content = viewers.groupBy("content_id").agg(F.count("*").alias("uv"))
    joined = per_content.join(
        contents.select("content_id", "content_title", "content_category"), "content_id"
    )
    return joined.orderBy(F.col("uv").desc(), F.col("content_id")).limit(n).select(
        "content_id", "content_title", "content_category", "uv"
    )


def _engagement_counts(events: DataFrame) -> DataFrame:
    counts = _type_counts(tuple(ENGAGEMENT_SCORE_TENTHS) + ("view_end",))
    per_content = events.groupBy("content_id").agg(*[v.alias(k) for k, v in counts.items()])
    return per_content.select(
        "*",
        weighted_score({k: F.col(k) for k in ENGAGEMENT_SCORE_TENTHS}, ENGAGEMENT_SCORE_TENTHS).alias("score"),
        sum((F.col(t) for t in ENGAGEMENT_TYPES), F.lit(0)).alias("engagements"),
    )


def content_ranking(events: DataFrame, contents: DataFrame, as_of: dt.date = DEFAULT_AS_OF, n: int = 20) -> DataFrame:
    """The n contents with the highest weighted engagement score since as_of - 6 (zero scores compete)."""
    scored = _engagement_counts(_since(events, as_of, 6))
    joined = scored.join(contents.select("content_id", "content_title", "content_category"), "content_id")
    return joined.orderBy(F.col("score").desc(), F.col("content_id")).limit(n).select(
        "content_id", "content_title", "content_category", F.col("score").alias("ranking_score")
    )


def _top_per_category(ranked: DataFrame, order: list, n: int) -> DataFrame:
    w = Window.partitionBy("content_category").orderBy(*order)
    return ranked.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)


def category_top_content(events: DataFrame, contents: DataFrame, as_of: dt.date = DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """Per category, the n best contents since as_of - 29 by score, then clicks."""
    scored = _engagement_counts(_since(events, as_of, 29))
    joined = scored.join(contents.select("content_id", "content_title", "content_category"), "content_id")
    top = _top_per_category(joined, [F.col("score").desc(), F.col("click").desc(), F.col("content_id")], n)
    return top.orderBy("content_category", "_rank").select(
        "content_category", "content_id", "content_title", F.col("click").alias("clicks"),
        "engagements", F.col("score").alias("popularity_score"),
    )


def category_top_content_completed(events: DataFrame, contents: DataFrame, as_of: dt.date = DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """As category_top_content, breaking score ties by completed views (view_end) before clicks."""
    scored = _engagement_counts(_since(events, as_of, 29))
    joined = scored.join(contents.select("content_id", "content_title", "content_category"), "content_id")
    top = _top_per_category(
        joined, [F.col("score").desc(), F.col("view_end").desc(), F.col("click").desc(), F.col("content_id")], n
    )
    return top.orderBy("content_category", "_rank").select(
        "content_category", "content_id", "content_title", F.col("click").alias("clicks"),
        F.col("view_end").alias("views_completed"), "engagements", F.col("score").alias("popularity_score"),
    )


def category_top_content_views(
    facts: DataFrame, event_types: DataFrame, contents: DataFrame, as_of: dt.date = DEFAULT_AS_OF, n: int = 10
) -> DataFrame:
    """Warehouse form: view-weighted score, dwell over all window rows, rank within category."""
    window = _since(facts, as_of, 29)
    per_type = window.groupBy("content_sk", "event_type_sk").agg(
        F.count("*").alias("_n"),
        F.sum(F.when(F.col("dwell_seconds") != 0, F.col("dwell_seconds").cast("long"))).alias("_dsum"),
        F.count_if(F.col("dwell_seconds") != 0).alias("_dn"),
    )
    coded = per_type.join(event_types.select("event_type_sk", "event_type_code"), "event_type_sk")
    counts = {c: F.sum(F.when(type_is("event_type_code", c), F.col("_n")).otherwise(0)) for c in VIEW_SCORE_TENTHS}
    per_content = coded.groupBy("content_sk").agg(
        *[v.alias(k) for k, v in counts.items()], F.sum("_dsum").alias("_dsum"), F.sum("_dn").alias("_dn")
    )
    scored = per_content.select(
        "*",
        weighted_score({k: F.col(k) for k in VIEW_SCORE_TENTHS}, VIEW_SCORE_TENTHS).alias("popularity_score"),
        rounded_ratio("_dsum", "_dn", 2).alias("avg_dwell_seconds"),
    )
    joined = scored.join(
        contents.select("content_sk", "content_id", "content_title", "content_category"), "content_sk"
    )
    w = Window.partitionBy("content_category").orderBy(
        F.col("popularity_score").desc(), F.col("click").desc(), F.col("view").desc(), F.col("content_id")
    )
    ranked = joined.withColumn("rank_in_category", F.row_number().over(w)).where(F.col("rank_in_category") <= n)
    return ranked.orderBy("content_category", "rank_in_category").select(
        "content_category", "rank_in_category", "content_id", "content_title",
        F.col("view").alias("views"), F.col("click").alias("clicks"), F.col("like").alias("likes"),
        F.col("share").alias("shares"), "avg_dwell_seconds", "popularity_score",
    )



# Reference formulations in DuckDB SQL over E and C (the content attributes), for the
# default as_of and n; see cleansing.with_clean_events_sql and
# dimensions.CONTENT_ATTRIBUTES_SQL.
_SCORE_SQL = ("(10 * count(*) FILTER (WHERE event_type = 'click') + 20 * count(*) FILTER (WHERE event_type = 'like') "
              "+ 30 * count(*) FILTER (WHERE event_type = 'comment') + 40 * count(*) FILTER (WHERE event_type = 'share') "
              "+ 15 * count(*) FILTER (WHERE event_type = 'bookmark'))")

TOP_CONTENT_BY_VIEWERS_SQL = """
SELECT e.content_id, c.content_title, c.content_category, count(DISTINCT e.user_id) AS uv
FROM E e JOIN C c ON c.content_id = e.content_id
WHERE e.event_date >= DATE '2026-03-25' AND e.event_type IN ('click', 'view_start', 'view_end')
GROUP BY e.content_id, c.content_title, c.content_category
ORDER BY uv DESC, e.content_id LIMIT 10
"""

CONTENT_RANKING_SQL = f"""
SELECT e.content_id, c.content_title, c.content_category, CAST({_SCORE_SQL} / 10 AS DECIMAL(20, 1)) AS ranking_score
FROM E e JOIN C c ON c.content_id = e.content_id
WHERE e.event_date >= DATE '2026-03-25'
GROUP BY e.content_id, c.content_title, c.content_category
ORDER BY {_SCORE_SQL} DESC, e.content_id LIMIT 20
"""

_CATEGORY_COUNTS_SQL = f"""
SELECT c.content_category, e.content_id, c.content_title,
       count(*) FILTER (WHERE e.event_type = 'click') AS clicks,
       count(*) FILTER (WHERE e.event_type = 'view_end') AS views_completed,
       count(*) FILTER (WHERE e.event_type IN ('like', 'comment', 'share', 'bookmark')) AS engagements,
       {_SCORE_SQL} AS score
FROM E e JOIN C c ON c.content_id = e.content_id
WHERE e.event_date >= DATE '2026-03-02'
GROUP BY c.content_category, e.content_id, c.content_title
"""

CATEGORY_TOP_CONTENT_SQL = f"""
SELECT content_category, content_id, content_title, clicks, engagements,
       CAST(score / 10 AS DECIMAL(20, 1)) AS popularity_score
FROM ({_CATEGORY_COUNTS_SQL}) t
QUALIFY row_number() OVER (PARTITION BY content_category ORDER BY score DESC, clicks DESC, content_id) <= 5
"""

CATEGORY_TOP_CONTENT_COMPLETED_SQL = f"""
SELECT content_category, content_id, content_title, clicks, views_completed, engagements,
       CAST(score / 10 AS DECIMAL(20, 1)) AS popularity_score
FROM ({_CATEGORY_COUNTS_SQL}) t
QUALIFY row_number() OVER (PARTITION BY content_category
                           ORDER BY score DESC, views_completed DESC, clicks DESC, content_id) <= 5
"""
