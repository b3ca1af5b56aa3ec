"""One event table for both routes: events from landing files and accepted API posts.

The table is partitioned by route and event month. An event is stored once per
route, whichever route is stored first and however often. Posts carry no id; theirs
is made from their place in the intake, so a retried post is an event of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentpulse.functions.ids import with_canonical_event_id
from contentpulse.sources.storage import path_exists, rebalanced

COMBINED_SCHEMA = (
    "source string, event_id string, event_ts timestamp_ntz, event_date date, user_id bigint, content_id bigint, "
    "session_id string, event_type string, dwell_seconds int, device_type string, referrer string, metadata string"
)
FILES, POSTS = "file", "api"


def with_post_ids(posts: DataFrame) -> DataFrame:
    """Accepted posts with an event id made from recv_seq."""
    named = posts.withColumn("_name", F.concat(F.lit("api-"), F.col("recv_seq").cast("string")))
    return with_canonical_event_id(named, "_name", "event_id")


def combined_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{COMBINED_SCHEMA}, event_month date").parquet(path).drop("event_month")


def store_events(spark: SparkSession, path: str, source: str, events: DataFrame) -> DataFrame:
    """Append the events of one route that are not stored yet; returns the whole table."""
    new = events
    if path_exists(spark, path):
        stored = combined_events(spark, path).where(F.col("source") == source)
        new = events.join(stored.select("event_id"), "event_id", "left_anti")
    rows = new.withColumn("source", F.lit(source)).withColumn("event_month", F.trunc("event_date", "month"))
    columns = [part.split()[0] for part in COMBINED_SCHEMA.split(", ")]
    rebalanced(rows.select(*columns, "event_month"), "event_month").write.mode("append").partitionBy(
        "source", "event_month").parquet(path)
    return combined_events(spark, path).select(*columns)
