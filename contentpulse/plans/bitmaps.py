"""Active days and viewers as stored bitmaps that new events are merged into.

A set of whole numbers is kept as rows of 64 bits: number n is bit n mod 64 of word n div 64. Rows
of one word merge by OR, so events that are added again change nothing, and exact distinct counts of
long periods follow from those of short ones without the events.

* Calendars hold the days on which each user was active, 64 days a row. Returns within a week
  follow by shifting bits.
* Viewer sets hold the users who saw a content on a date, 64 user ids a row: never more rows than
  pairs of content and user, and fewer the denser the ids.

Only the spans of 64 days, or the dates, that new events touch are written anew, all at once.
Days and viewers are added but never taken out: after events were removed, build the sets anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentpulse.functions.measures import VIEWER_TYPES, rounded_ratio, type_is
from contentpulse.sources.published import PublishedTables

CALENDARS, CALENDAR_SCHEMA = "user_calendars", "user_id bigint, bits bigint, word bigint"
VIEWERS, VIEWER_SCHEMA = "content_viewers", "content_id bigint, word bigint, bits bigint, event_date date"
PERIODS = ("day", "week", "month")


def as_bits(rows: DataFrame, keys: list[str], number: Column) -> DataFrame:
    """(keys, word, bits) of the numbers that occur with each key."""
    n = number.cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), n.bitwiseAND(F.lit(63)).cast("int"))
    return rows.groupBy(*keys, F.shiftright(n, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))


def merge_into(tables: PublishedTables, table: str, schema: str, new: DataFrame, partition: str) -> DataFrame:
    """Merges new bits into a stored table, and returns the table."""
    fresh = new.checkpoint(eager=True)
    # Dates, or spans of 64 days: a list as long as the calendar.
    touched = [r[0] for r in fresh.select(partition).distinct().collect()]
    stored = tables.read(table, schema)
    rows = fresh if stored is None else fresh.unionByName(stored.where(F.col(partition).isin(touched)))
    merged = rows.groupBy(*[c for c in fresh.columns if c != "bits"]).agg(F.bit_or("bits").alias("bits"))
    tables.replace_partitions(table, tables.write(table, merged, partition))
    return tables.read(table, schema)


def add_active_days(tables: PublishedTables, events: DataFrame) -> DataFrame:
    """Marks the days of these events in the calendars of their users; returns all calendars."""
    return merge_into(tables, CALENDARS, CALENDAR_SCHEMA, as_bits(events, ["user_id"], F.unix_date("event_date")), "word")


def add_viewers(tables: PublishedTables, events: DataFrame) -> DataFrame:
    """Adds the users who clicked, started or finished a content to its viewers of that date; returns all viewers."""
    viewed = events.where(type_is("event_type", *VIEWER_TYPES))
    return merge_into(tables, VIEWERS, VIEWER_SCHEMA, as_bits(viewed, ["content_id", "event_date"], F.col("user_id")), "event_date")


def _earlier_days_marked(bits: Column, following: Column, days: int) -> Column:
    """Bits of the days that have an active day among the `days` days after them."""
    marked = F.lit(0).cast("long")
    for k in range(1, days + 1):
        marked = marked.bitwiseOR(F.shiftrightunsigned(bits, k)).bitwiseOR(F.shiftleft(following, 64 - k))
    return marked


def active_days(calendars: DataFrame, days: int = 7) -> DataFrame:
    """(user_id, event_date, is_first, back_next_day, back) for every active day; back: active again within `days` days.

    `days` is at most 63. Windows hold one row for 64 days of a user.
    """
    if not 1 <= days <= 63:
        raise ValueError("days must be between 1 and 63")
    by_user = Window.partitionBy("user_id").orderBy("word")
    adjacent = F.lead("word").over(by_user) == F.col("word") + 1
    rows = calendars.select(
        "user_id", "word", "bits", F.when(adjacent, F.lead("bits").over(by_user)).otherwise(F.lit(0)).cast("long").alias("following"),
        (F.row_number().over(by_user) == 1).alias("starts"))
    marks = rows.select("user_id", "word", "bits", "starts", _earlier_days_marked(F.col("bits"), F.col("following"), 1).alias("next_day"),
                        _earlier_days_marked(F.col("bits"), F.col("following"), days).alias("soon"))

    def holds(column: str, place: Column) -> Column:
        return F.call_function("getbit", F.col(column), place) == 1

    places = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda place: holds("bits", place))
    each = marks.select("user_id", "word", "starts", "next_day", "soon", F.posexplode(places).alias("nth", "place"))
    return each.select(
        "user_id", F.date_from_unix_date((F.col("word") * 64 + F.col("place")).cast("int")).alias("event_date"),
        (F.col("starts") & (F.col("nth") == 0)).alias("is_first"), holds("next_day", F.col("place")).alias("back_next_day"),
        holds("soon", F.col("place")).alias("back"))


def daily_retention(calendars: DataFrame, days: int = 7) -> DataFrame:
    """Per date: active, new and returning users, and how many of them came back within `days` days or did not."""
    sums = active_days(calendars, days).groupBy("event_date").agg(
        F.count("*").alias("active_users"), F.count_if("is_first").alias("new_users"),
        F.count_if(~F.col("is_first")).alias("returning_users"), F.count_if("back_next_day").alias("back_next_day"),
        F.count_if("back").alias("revisited_users"))
    lost = F.col("active_users") - F.col("revisited_users")
    return sums.withColumns({"revisit_rate": rounded_ratio("revisited_users", "active_users"), "churn_rate": rounded_ratio(lost, "active_users")})


def content_reach(viewers: DataFrame) -> DataFrame:
    """(content_id, period, period_start, unique_viewers) by day, week (from Monday) and month, merged from the daily viewers."""
    starts = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, F.col("event_date").cast("timestamp_ntz"))).alias("period_start"))
        for p in PERIODS]))
    merged = viewers.select("content_id", "word", "bits", starts.alias("p")).groupBy("content_id", "p.period", "p.period_start", "word").agg(
        F.bit_or("bits").alias("bits"))
    return merged.groupBy("content_id", "period", "period_start").agg(F.sum(F.bit_count("bits")).cast("long").alias("unique_viewers"))


# The same results in DuckDB SQL over all canonical events E (see cleansing.with_clean_events_sql).
DAILY_RETENTION_SQL = """
WITH ud AS (SELECT DISTINCT user_id, event_date FROM E),
     marked AS (
       SELECT event_date, event_date = min(event_date) OVER (PARTITION BY user_id) AS is_first,
              lead(event_date) OVER (PARTITION BY user_id ORDER BY event_date) - event_date AS gap
       FROM ud),
     sums AS (
       SELECT event_date, count(*) AS n, count(*) FILTER (WHERE is_first) AS fresh,
              count(*) FILTER (WHERE gap = 1) AS d1, count(*) FILTER (WHERE gap <= 7) AS back
       FROM marked GROUP BY event_date)
SELECT event_date, n AS active_users, fresh AS new_users, n - fresh AS returning_users, d1 AS back_next_day, back AS revisited_users,
       CAST(((2 * back * 10000 + n) // (2 * n)) / 10000 AS DECIMAL(10, 4)) AS revisit_rate,
       CAST(((2 * (n - back) * 10000 + n) // (2 * n)) / 10000 AS DECIMAL(10, 4)) AS churn_rate
FROM sums
"""

CONTENT_REACH_SQL = """
WITH viewed AS (SELECT content_id, user_id, event_date FROM E WHERE event_type IN ('click', 'view_start', 'view_end')),
     spans AS (
       SELECT content_id, user_id, 'day' AS period, event_date AS period_start FROM viewed
       UNION ALL SELECT content_id, user_id, 'week', CAST(date_trunc('week', event_date) AS DATE) FROM viewed
       UNION ALL SELECT content_id, user_id, 'month', CAST(date_trunc('month', event_date) AS DATE) FROM viewed)
SELECT content_id, period, period_start, count(DISTINCT user_id) AS unique_viewers
FROM spans GROUP BY content_id, period, period_start
"""
