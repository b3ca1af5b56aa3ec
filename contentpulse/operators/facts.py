"""Fact resolution: surrogate keys for cleaned events, and the events left out.

Events join the dimensions on their business keys. Spark broadcasts a dimension
whose stored size is below its own limit and shuffles on the key otherwise;
adaptive execution then splits the partitions of hot keys (a content with a tenth
of all events, a few very active users).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_COLUMNS = (
    "event_id", "event_ts", "event_date", "user_id", "content_id", "user_sk", "content_sk", "event_type_sk",
    "session_id", "event_type", "dwell_seconds", "device_type", "referrer", "metadata",
)


def resolve_event_keys(events: DataFrame, users: DataFrame, contents: DataFrame, event_types: DataFrame,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Events known to all three dimensions, with user_sk, content_sk and event_type_sk attached.

    Fact columns that `events` lacks are left out.
    """
    return resolve_event_types(look_up_keys(events, users, contents), event_types, carry)


def look_up_keys(events: DataFrame, users: DataFrame, contents: DataFrame) -> DataFrame:
    """All events with user_sk and content_sk, null where the dimension lacks the user or content."""
    with_users = events.join(users.select("user_id", "user_sk"), "user_id", "left")
    return with_users.join(contents.select("content_id", "content_sk"), "content_id", "left")


def resolve_event_types(looked_up: DataFrame, event_types: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The events of look_up_keys that have both keys and a known type, with event_type_sk."""
    types = event_types.select(F.col("event_type_code").alias("event_type"), "event_type_sk")
    with_types = looked_up.where("user_sk IS NOT NULL AND content_sk IS NOT NULL").join(types, "event_type")
    return with_types.select(*carry, *[c for c in FACT_COLUMNS if c in with_types.columns])


def orphan_events(events: DataFrame, users: DataFrame, contents: DataFrame) -> DataFrame:
    """Events whose user or content is missing from the dimensions."""
    known_users = users.select("user_id", F.lit(True).alias("_u"))
    known_contents = contents.select("content_id", F.lit(True).alias("_c"))
    looked_up = events.select("event_id", "user_id", "content_id").join(known_users, "user_id", "left").join(
        known_contents, "content_id", "left"
    )
    return looked_up.select(
        "event_id",
        "user_id",
        "content_id",
        F.col("_u").isNull().alias("missing_user"),
        F.col("_c").isNull().alias("missing_content"),
    ).where(F.col("missing_user") | F.col("missing_content"))


def unstored_events(left_out: DataFrame, users: DataFrame, contents: DataFrame, event_types: DataFrame) -> DataFrame:
    """Cleaned rows that the fact table did not take from their file, with the first reason that applies."""
    looked_up = (
        left_out.join(users.select("user_id", F.lit(True).alias("_u")), "user_id", "left")
        .join(contents.select("content_id", F.lit(True).alias("_c")), "content_id", "left")
        .join(event_types.select(F.col("event_type_code").alias("event_type"), F.lit(True).alias("_t")), "event_type", "left")
    )
    reason = (
        F.when(F.col("_u").isNull(), "unknown_user").when(F.col("_c").isNull(), "unknown_content")
        .when(F.col("_t").isNull(), "unknown_event_type").otherwise("already_stored")
    )
    return looked_up.select("ingest_seq", "src_file", "event_id", reason.alias("reason"))


def month_start(date_col: str = "event_date"):
    return F.trunc(F.col(date_col), "month")


def fact_month_partitions(facts: DataFrame) -> DataFrame:
    """One row per calendar month with facts: [month_start, month_end) and its row count."""
    per_month = facts.groupBy(month_start().alias("month_start")).agg(F.count("*").alias("rows"))
    return per_month.select("month_start", F.add_months("month_start", 1).alias("month_end"), "rows").orderBy("month_start")
