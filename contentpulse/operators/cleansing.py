"""Cleansing of landing tables into typed, deduplicated tables.

Each rule is a plain projection plus filter over the whole table; nothing is
collected, and the only shuffle is the keep-first reduction per key.

Events (canonical table "E"):
    event_id     canonical UUID (see functions.ids); missing id drops the row
    event_ts     'yyyy-MM-dd HH:mm:ss' naming a real time; otherwise the row is dropped
    user_id, content_id   integer part of a decimal number; otherwise dropped
    session_id 'unknown_session', event_type 'view', device_type 'mobile',
    referrer 'unknown' when missing; present text is kept exactly
    dwell_seconds  integer part, with negatives, junk, missing and values above 2147483647 as 0
    metadata     repaired to valid JSON (see functions.jsonfix)
    first row per event_id in landing order wins
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentpulse.functions.ids import with_canonical_event_id
from contentpulse.functions.jsonfix import with_repaired_json
from contentpulse.functions.text import (
    default_if_missing,
    integer_part,
    integer_part_of_stripped,
    parse_timestamp,
    staged,
    strip_ws,
    timestamp_of_stripped,
)
from contentpulse.operators.dedup import keep_first
from contentpulse.operators.dimensions import CONTENT_ATTRIBUTES_SQL, USER_ATTRIBUTES_SQL

# Defaults for missing cells, as the loading rules define them.
EVENT_DEFAULTS = {"session_id": "unknown_session", "event_type": "view", "device_type": "mobile", "referrer": "unknown"}
USER_DEFAULTS = {"age_group": "unknown", "gender": "U", "region": "unknown", "acquisition_channel": "unknown"}
CONTENT_DEFAULTS = {"content_title": "untitled", "content_category": "unknown", "content_type": "article"}
DEFAULT_TIMESTAMP = "2025-01-01 00:00:00"

EVENT_COLUMNS = (
    "event_id", "event_ts", "event_date", "user_id", "content_id", "session_id",
    "event_type", "dwell_seconds", "device_type", "referrer", "metadata",
)
CONTENT_COLUMNS = ("content_id", "content_title", "content_category", "content_type", "author_id", "publish_at")

# Raw event cells carried to the kept rows and typed after deduplication.
_PASSED_THROUGH = ("session_id", "event_type", "dwell_seconds", "device_type", "referrer", "metadata")


def cell(df: DataFrame, name: str) -> Column:
    """A text column, or a missing cell for every row when the input lacks the column."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def default_ts() -> Column:
    return F.lit(DEFAULT_TIMESTAMP).cast("timestamp_ntz")


def dwell_from_stripped(t: Column) -> Column:
    """Integer part of a decimal number; negatives, non-numbers, missing and more than an int holds give 0."""
    n = integer_part_of_stripped(t)
    return F.when(n.between(0, 2**31 - 1), n).otherwise(F.lit(0)).cast("int")


def validate_events(raw: DataFrame) -> DataFrame:
    """Typed key columns plus `reason` (null for a valid row) for every raw event row.

    `reason` is derived from cheap checks on the trimmed text, not from the typed
    values: a filter on it may be pushed down to the scan and inlined there, and
    it must not drag the id-hashing expressions along.
    """
    cells = raw.select(
        "ingest_seq",
        "src_file",
        *[cell(raw, c).alias(f"_raw_{c}") for c in ("event_id", "event_ts", "user_id", "content_id")],
        *[cell(raw, c).alias(f"_raw_{c}") for c in _PASSED_THROUGH],
    )
    stripped = staged(
        cells,
        _ts_t=strip_ws("_raw_event_ts"),
        _uid_t=strip_ws("_raw_user_id"),
        _cid_t=strip_ws("_raw_content_id"),
        _id_blank=F.coalesce(strip_ws("_raw_event_id") == "", F.lit(True)),
    )
    typed = staged(
        stripped,
        event_ts=timestamp_of_stripped(F.col("_ts_t")),
        user_id=integer_part_of_stripped(F.col("_uid_t")),
        content_id=integer_part_of_stripped(F.col("_cid_t")),
    )
    reason = (
        F.when(F.col("_id_blank"), F.lit("missing_event_id"))
        .when(F.col("event_ts").isNull(), F.lit("bad_event_ts"))
        .when(F.col("user_id").isNull(), F.lit("bad_user_id"))
        .when(F.col("content_id").isNull(), F.lit("bad_content_id"))
    )
    with_id = with_canonical_event_id(typed, "_raw_event_id", "event_id")
    return with_id.select(
        "ingest_seq", "src_file", "event_id", "event_ts", "user_id", "content_id",
        *[f"_raw_{c}" for c in _PASSED_THROUGH], reason.alias("reason"),
    )


def finish_events(kept: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Defaults, dwell and metadata repair for kept rows; `carry` keeps landing columns."""
    prepared = with_repaired_json(staged(kept, _dwell_t=strip_ws("_raw_dwell_seconds")), "_raw_metadata", "_metadata")
    return prepared.select(
        *carry,
        "event_id",
        "event_ts",
        F.to_date("event_ts").alias("event_date"),
        "user_id",
        "content_id",
        default_if_missing("_raw_session_id", EVENT_DEFAULTS["session_id"]).alias("session_id"),
        default_if_missing("_raw_event_type", EVENT_DEFAULTS["event_type"]).alias("event_type"),
        dwell_from_stripped(F.col("_dwell_t")).alias("dwell_seconds"),
        default_if_missing("_raw_device_type", EVENT_DEFAULTS["device_type"]).alias("device_type"),
        default_if_missing("_raw_referrer", EVENT_DEFAULTS["referrer"]).alias("referrer"),
        F.col("_metadata").alias("metadata"),
    )


def kept_event_rows(raw: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """The valid raw rows that survive keep-first per event_id (per `within` group too)."""
    return first_valid_events(validate_events(raw), within)


def first_valid_events(checked: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """The same over rows already validated."""
    kept = keep_first(checked, (*within, "event_id"), "ingest_seq", eligible=F.col("reason").isNull())
    return kept.drop("reason")


def clean_events(raw: DataFrame) -> DataFrame:
    """The canonical event table E: one row per event_id."""
    return finish_events(kept_event_rows(raw))


def clean_events_by_file(raw: DataFrame) -> DataFrame:
    """E computed per landing file: first row per (src_file, event_id), keeping ingest_seq and src_file."""
    return finish_events(kept_event_rows(raw, ("src_file",)), carry=("ingest_seq", "src_file"))


def event_rejects(raw: DataFrame) -> DataFrame:
    """Every raw event row that clean_events does not keep, with the first reason that applies."""
    return refused_events(validate_events(raw))


def refused_events(validated: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """The validated rows that first_valid_events does not keep, with the first reason that applies.

    The first landing position of each valid id comes from a partial aggregate;
    each row is then compared with it through a join on the id. Rows without an
    id join on their own landing position instead, so missing ids never pile up
    in one task, and adaptive execution splits an id replayed very many times.
    No filter sits below the join: a filter on the validity reason would be
    pushed into the scan and re-evaluate the parsing expressions there.
    """
    checked = validated.select(
        "ingest_seq", "src_file", "event_id", "reason",
        # Never null (the last fallback is a literal), so no null filter is inferred on it.
        F.coalesce(F.col("event_id"), F.concat(F.lit("#"), F.col("ingest_seq").cast("string")), F.lit("#")).alias("_key"),
    )
    firsts = checked.groupBy(*within, "_key").agg(
        F.min(F.when(F.col("reason").isNull(), F.col("ingest_seq"))).alias("_first_seq")
    )
    compared = checked.join(firsts, [*within, "_key"], "left")
    final = F.coalesce(
        F.col("reason"), F.when(F.col("ingest_seq") > F.col("_first_seq"), F.lit("duplicate_event_id"))
    )
    return compared.select("ingest_seq", "src_file", "event_id", final.alias("reason")).where(F.col("reason").isNotNull())


def canonicalize_event_ids(raw: DataFrame) -> DataFrame:
    """Raw and canonical id of every row whose id is not blank."""
    ids = raw.select("ingest_seq", F.col("event_id").alias("event_id_raw")).where(strip_ws("event_id_raw") != "")
    return with_canonical_event_id(ids, "event_id_raw", "event_id")


def repair_metadata(raw: DataFrame) -> DataFrame:
    texts = raw.select("ingest_seq", cell(raw, "metadata").alias("_raw_metadata"))
    return with_repaired_json(texts, "_raw_metadata", "metadata").select("ingest_seq", "metadata")


def clean_users(raw: DataFrame) -> DataFrame:
    """Typed users, one row per (src_file, user_id): the first surviving row of each file."""
    typed = raw.select(
        "ingest_seq",
        "src_file",
        integer_part(cell(raw, "user_id")).alias("user_id"),
        F.coalesce(parse_timestamp(cell(raw, "signup_at")), default_ts()).alias("signup_at"),
        *[default_if_missing(cell(raw, c), v).alias(c) for c, v in USER_DEFAULTS.items()],
    ).where(F.col("user_id").isNotNull())
    first = keep_first(typed, ["src_file", "user_id"], "ingest_seq")
    return first.select("src_file", "user_id", "signup_at", "age_group", "gender", "region", "acquisition_channel")


def clean_contents(raw: DataFrame) -> DataFrame:
    """Typed contents, one row per (src_file, content_id): the first surviving row of each file."""
    typed = raw.select(
        "ingest_seq",
        "src_file",
        integer_part(cell(raw, "content_id")).alias("content_id"),
        *[default_if_missing(cell(raw, c), v).alias(c) for c, v in CONTENT_DEFAULTS.items()],
        F.coalesce(integer_part(cell(raw, "author_id")), F.lit(0).cast("long")).alias("author_id"),
        F.coalesce(parse_timestamp(cell(raw, "publish_at")), default_ts()).alias("publish_at"),
    ).where(F.col("content_id").isNotNull())
    first = keep_first(typed, ["src_file", "content_id"], "ingest_seq")
    return first.select("src_file", *CONTENT_COLUMNS)



# Reference formulations in DuckDB SQL over the landing table event_logs, written
# independently of the Spark plans above (row_number for keep-first, strptime for
# timestamps); tests compare the two. TYPED_EVENT_ROWS_SQL types every raw row.
TYPED_EVENT_ROWS_SQL = r"""
SELECT ingest_seq, src_file, raw_event_id, id_t, session_id, event_type, device_type, referrer, metadata, meta_t,
  CASE WHEN id_t IS NULL OR id_t = '' THEN NULL
       WHEN regexp_full_match(id_hex, '[0-9a-f]{32}')
         THEN substr(id_hex, 1, 8) || '-' || substr(id_hex, 9, 4) || '-' || substr(id_hex, 13, 4) || '-'
              || substr(id_hex, 17, 4) || '-' || substr(id_hex, 21, 12)
       ELSE substr(dg, 1, 8) || '-' || substr(dg, 9, 4) || '-5' || substr(dg, 14, 3) || '-'
            || lower(printf('%x', (CAST('0x' || substr(dg, 17, 1) AS INTEGER) & 3) | 8))
            || substr(dg, 18, 3) || '-' || substr(dg, 21, 12)
  END AS event_id,
  CASE WHEN regexp_full_match(ts_t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND NOT starts_with(ts_t, '0000')
       THEN try_strptime(ts_t, '%Y-%m-%d %H:%M:%S') END AS event_ts,
  CASE WHEN regexp_full_match(uid_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
       THEN CAST(trunc(TRY_CAST(uid_t AS DECIMAL(38, 6))) AS BIGINT) END AS user_id,
  CASE WHEN regexp_full_match(cid_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
       THEN CAST(trunc(TRY_CAST(cid_t AS DECIMAL(38, 6))) AS BIGINT) END AS content_id,
  CASE WHEN regexp_full_match(dw_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
       THEN CAST(trunc(TRY_CAST(dw_t AS DECIMAL(38, 6))) AS BIGINT) END AS dwell_n
FROM (
  SELECT *, lower(regexp_replace(id_t, '^(urn:uuid:)?[{}]*|[{}]+$|-', '', 'g')) AS id_hex,
         sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(id_t)) AS dg
  FROM (
    SELECT ingest_seq, src_file, event_id AS raw_event_id, session_id, event_type, device_type, referrer, metadata,
           regexp_replace(event_id, '^\s+|\s+$', '', 'g') AS id_t,
           regexp_replace(event_ts, '^\s+|\s+$', '', 'g') AS ts_t,
           regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS uid_t,
           regexp_replace(content_id, '^\s+|\s+$', '', 'g') AS cid_t,
           regexp_replace(dwell_seconds, '^\s+|\s+$', '', 'g') AS dw_t,
           regexp_replace(metadata, '^\s+|\s+$', '', 'g') AS meta_t
    FROM event_logs
  ) stripped
) decorated
"""

_REPAIRED_METADATA_SQL = r"""CASE WHEN meta_t IS NULL OR meta_t = '' THEN '{}'
            WHEN json_valid(meta_t) THEN meta_t
            ELSE CAST(to_json({'raw': meta_t}) AS VARCHAR) END"""

CLEAN_EVENTS_SQL = f"""
SELECT event_id, event_ts, CAST(event_ts AS DATE) AS event_date, user_id, content_id,
       CASE WHEN session_id IS NULL OR session_id = '' THEN 'unknown_session' ELSE session_id END AS session_id,
       CASE WHEN event_type IS NULL OR event_type = '' THEN 'view' ELSE event_type END AS event_type,
       CAST(CASE WHEN dwell_n IS NULL OR dwell_n NOT BETWEEN 0 AND 2147483647 THEN 0 ELSE dwell_n END AS INTEGER) AS dwell_seconds,
       CASE WHEN device_type IS NULL OR device_type = '' THEN 'mobile' ELSE device_type END AS device_type,
       CASE WHEN referrer IS NULL OR referrer = '' THEN 'unknown' ELSE referrer END AS referrer,
       {_REPAIRED_METADATA_SQL} AS metadata
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq) AS rn
  FROM ({TYPED_EVENT_ROWS_SQL}) typed
  WHERE event_id IS NOT NULL AND event_ts IS NOT NULL AND user_id IS NOT NULL AND content_id IS NOT NULL
) ranked
WHERE rn = 1
"""

CANONICALIZE_EVENT_IDS_SQL = f"""
SELECT ingest_seq, raw_event_id AS event_id_raw, event_id FROM ({TYPED_EVENT_ROWS_SQL}) typed WHERE event_id IS NOT NULL
"""

REPAIR_METADATA_SQL = f"""
SELECT ingest_seq, {_REPAIRED_METADATA_SQL} AS metadata FROM ({TYPED_EVENT_ROWS_SQL}) typed
"""

EVENT_REJECTS_SQL = f"""
SELECT ingest_seq, src_file, event_id, reason FROM (
  SELECT ingest_seq, src_file, event_id,
         CASE WHEN event_id IS NULL THEN 'missing_event_id'
              WHEN event_ts IS NULL THEN 'bad_event_ts'
              WHEN user_id IS NULL THEN 'bad_user_id'
              WHEN content_id IS NULL THEN 'bad_content_id'
              WHEN row_number() OVER (PARTITION BY event_id, (event_ts IS NOT NULL AND user_id IS NOT NULL
                                                               AND content_id IS NOT NULL)
                                      ORDER BY ingest_seq) > 1 THEN 'duplicate_event_id' END AS reason
  FROM ({TYPED_EVENT_ROWS_SQL}) typed
) checked
WHERE reason IS NOT NULL
"""


def with_clean_events_sql(select_sql: str) -> str:
    """A reference query over E, with E defined from event_logs."""
    body = select_sql.strip()
    if body[:4].upper() == "WITH":
        return f"WITH E AS ({CLEAN_EVENTS_SQL}),\n{body[4:].lstrip()}"
    return f"WITH E AS ({CLEAN_EVENTS_SQL})\n{body}"


def with_dimension_sql(select_sql: str) -> str:
    """A reference query over E, C (content attributes) and U (user attributes)."""
    body = select_sql.strip()
    ctes = f"WITH E AS ({CLEAN_EVENTS_SQL}), C AS ({CONTENT_ATTRIBUTES_SQL}), U AS ({USER_ATTRIBUTES_SQL})"
    if body[:4].upper() == "WITH":
        return f"{ctes},\n{body[4:].lstrip()}"
    return f"{ctes}\n{body}"
