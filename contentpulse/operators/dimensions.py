"""Warehouse dimensions: type-1 merges with stable surrogate keys, and event types.

A batch is the cleaned rows of one extract file; batches apply in order of the
extract date in the path (ties by path), and a batch's load time is midnight of
that date. Applying all batches one after another equals one aggregation per
business key: attributes from the last batch holding the key, created_at from
the first, updated_at from the last. Surrogate keys are fixed when a key first
appears: existing keys are never renumbered, new keys are numbered after the
current maximum in order of first appearance (date, file, business key), with
exact global positions computed without a single-task window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contentpulse.functions.text import path_date
from contentpulse.operators.positions import with_position

USER_ATTRIBUTES = ("signup_at", "age_group", "gender", "region", "acquisition_channel")
CONTENT_ATTRIBUTES = ("content_title", "content_category", "content_type", "author_id", "publish_at")
DEFAULT_REGISTRATION_TIME = dt.datetime(2026, 4, 6)
# Group given to event types registered on first sight; other codes get 'other'.
AUTO_EVENT_GROUPS = {"view": "consumption", "click": "exposure", "like": "engagement", "share": "engagement"}
AUTO_DESCRIPTION_PREFIX = "Auto-registered event type: "


def _batch_updates(batches: DataFrame, key: str, attributes: Sequence[str], path_key: str) -> DataFrame:
    """Per business key: last attributes, first and last batch, in batch order."""
    ordered = batches.withColumn(
        "_batch", F.struct(path_date("src_file", path_key).alias("d"), F.col("src_file").alias("f"))
    )
    agg = ordered.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(a) for a in attributes]), "_batch").alias("_last"),
        F.min("_batch").alias("_first"),
        F.max("_batch").alias("_latest"),
    )
    return agg.select(
        key,
        *[F.col("_last")[a].alias(a) for a in attributes],
        F.col("_first")["d"].cast("timestamp_ntz").alias("created_at"),
        F.col("_latest")["d"].cast("timestamp_ntz").alias("updated_at"),
        F.col("_first").alias("_first"),
    )


def merge_dimension(
    existing: DataFrame | None,
    batches: DataFrame,
    key: str,
    sk: str,
    flag: str,
    attributes: Sequence[str],
    path_key: str = "extract",
) -> DataFrame:
    """Type-1 upsert of cleaned batches into a dimension (existing may be None for an empty one)."""
    updates = _batch_updates(batches, key, attributes, path_key)
    columns = (sk, key, *attributes, flag, "created_at", "updated_at")
    if existing is None:
        base = 0
        matched = None
        new = updates
    else:
        max_sk = existing.agg(F.max(sk)).first()[0]
        base = int(max_sk or 0)
        old = existing.select(*columns)
        matched = (
            old.alias("o")
            .join(updates.alias("u"), key)
            .select(
                F.col(f"o.{sk}"),
                F.col(key),
                *[F.col(f"u.{a}") for a in attributes],
                F.col(f"o.{flag}"),
                F.col("o.created_at"),
                F.col("u.updated_at"),
            )
        )
        untouched = old.join(updates.select(key), key, "left_anti")
        new = updates.join(old.select(key), key, "left_anti")
    numbered = with_position(
        new, [F.col("_first")["d"].asc_nulls_last(), F.col("_first")["f"], F.col(key)], "_pos"
    )
    created = numbered.select(
        (F.col("_pos") + F.lit(base)).alias(sk),
        key,
        *attributes,
        F.lit(True).alias(flag),
        "created_at",
        "updated_at",
    )
    if matched is None:
        return created.select(*columns)
    return untouched.unionByName(matched).unionByName(created.select(*columns)).select(*columns)


def merge_dim_users(existing: DataFrame | None, cleaned_users: DataFrame) -> DataFrame:
    return merge_dimension(existing, cleaned_users, "user_id", "user_sk", "is_active", USER_ATTRIBUTES)


def merge_dim_contents(existing: DataFrame | None, cleaned_contents: DataFrame) -> DataFrame:
    return merge_dimension(existing, cleaned_contents, "content_id", "content_sk", "is_published", CONTENT_ATTRIBUTES)


def register_event_types(event_types: DataFrame, events: DataFrame,
                         now: dt.datetime = DEFAULT_REGISTRATION_TIME) -> DataFrame:
    """Existing codes unchanged; each unseen event_type of the events becomes a new code.

    New keys follow the current maximum in ascending code order (binary string
    order, i.e. by code point). The distinct codes of the events are few, so the
    numbering window runs over a frame bounded by the event vocabulary.
    """
    seen = events.select(F.col("event_type").alias("event_type_code")).distinct()
    unseen = seen.join(event_types.select("event_type_code"), "event_type_code", "left_anti")
    base = int(event_types.agg(F.max("event_type_sk")).first()[0] or 0)
    group = F.coalesce(
        F.try_element_at(F.create_map(*[F.lit(x) for kv in AUTO_EVENT_GROUPS.items() for x in kv]), F.col("event_type_code")),
        F.lit("other"),
    )
    added = unseen.select(
        (F.lit(base) + F.row_number().over(Window.orderBy(F.col("event_type_code").cast("binary")))).cast("smallint").alias("event_type_sk"),
        "event_type_code",
        group.alias("event_group"),
        F.concat(F.lit(AUTO_DESCRIPTION_PREFIX), F.col("event_type_code")).alias("description"),
        F.lit(now).cast("timestamp_ntz").alias("created_at"),
    )
    cols = ("event_type_sk", "event_type_code", "event_group", "description", "created_at")
    return event_types.select(*cols).unionByName(added.select(*cols))



# Reference formulations in DuckDB SQL over the landing extracts: the attributes of
# each business key after all batches (first row per key within a file, then the
# last file by extract date and path). Surrogate keys are left out: their values
# are open, only their stability is required.
_DECIMAL_TEXT = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'"
_TIMESTAMP_TEXT = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _strip_sql(column: str) -> str:
    return f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"


def _integer_part_sql(column: str) -> str:
    t = _strip_sql(column)
    return (f"CASE WHEN regexp_full_match({t}, {_DECIMAL_TEXT}) "
            f"THEN CAST(trunc(TRY_CAST({t} AS DECIMAL(38, 6))) AS BIGINT) END")


def _timestamp_or_default_sql(column: str) -> str:
    t = _strip_sql(column)
    return (f"coalesce(CASE WHEN regexp_full_match({t}, {_TIMESTAMP_TEXT}) AND NOT starts_with({t}, '0000') "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END, TIMESTAMP '2025-01-01 00:00:00')")


def _text_or_default_sql(column: str, default: str) -> str:
    return f"CASE WHEN {column} IS NULL OR {column} = '' THEN '{default}' ELSE {column} END"


USER_ATTRIBUTES_SQL = f"""
SELECT user_id, signup_at, age_group, gender, region, acquisition_channel FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY regexp_extract(src_file, 'extract=([0-9-]+)', 1) DESC, src_file DESC) AS last_rank
  FROM (
    SELECT *, row_number() OVER (PARTITION BY src_file, user_id ORDER BY ingest_seq) AS file_rank FROM (
      SELECT ingest_seq, src_file, {_integer_part_sql('user_id')} AS user_id,
             {_timestamp_or_default_sql('signup_at')} AS signup_at,
             {_text_or_default_sql('age_group', 'unknown')} AS age_group,
             {_text_or_default_sql('gender', 'U')} AS gender,
             {_text_or_default_sql('region', 'unknown')} AS region,
             {_text_or_default_sql('acquisition_channel', 'unknown')} AS acquisition_channel
      FROM user_extracts
    ) typed WHERE user_id IS NOT NULL
  ) firsts WHERE file_rank = 1
) batches WHERE last_rank = 1
"""

CONTENT_ATTRIBUTES_SQL = f"""
SELECT content_id, content_title, content_category, content_type, author_id, publish_at FROM (
  SELECT *, row_number() OVER (PARTITION BY content_id
                               ORDER BY regexp_extract(src_file, 'extract=([0-9-]+)', 1) DESC, src_file DESC) AS last_rank
  FROM (
    SELECT *, row_number() OVER (PARTITION BY src_file, content_id ORDER BY ingest_seq) AS file_rank FROM (
      SELECT ingest_seq, src_file, {_integer_part_sql('content_id')} AS content_id,
             {_text_or_default_sql('content_title', 'untitled')} AS content_title,
             {_text_or_default_sql('content_category', 'unknown')} AS content_category,
             {_text_or_default_sql('content_type', 'article')} AS content_type,
             coalesce({_integer_part_sql('author_id')}, 0) AS author_id,
             {_timestamp_or_default_sql('publish_at')} AS publish_at
      FROM content_extracts
    ) typed WHERE content_id IS NOT NULL
  ) firsts WHERE file_rank = 1
) batches WHERE last_rank = 1
"""
