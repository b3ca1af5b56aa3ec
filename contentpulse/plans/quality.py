"""Data-quality jobs: warehouse constraint checks and the strict typed load.

Constraint checks re-state the warehouse's key, not-null, foreign-key and
length rules as counts of violating rows. Each table is scanned once with all
its rules in one aggregate; foreign keys are checked on pre-aggregated key
counts, so the fact side is reduced before it is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentpulse.functions.text import integer_part, is_missing, strict_whole_number, timestamp_of_stripped
from contentpulse.operators.positions import with_position
from contentpulse.runtime import checkpoint_root
from contentpulse.sources.published import PublishedTables

# Length limits of the warehouse columns (characters).
USER_LENGTHS = {"age_group": 20, "gender": 10, "region": 100, "acquisition_channel": 50}
CONTENT_LENGTHS = {"content_category": 100, "content_type": 30}
EVENT_TYPE_LENGTHS = {"event_type_code": 30}
FACT_LENGTHS = {"session_id": 100, "device_type": 30, "referrer": 100}


def _too_long(column: str, limit: int) -> Column:
    return F.count_if(F.col(column).isNotNull() & (F.length(column) > limit)).alias(f"len_{column}_{limit}")


def _shared_or_null(df: DataFrame, key: str, rule: str, allow_null: bool = False) -> DataFrame:
    """Rows whose key is shared with another row (or null, for primary keys)."""
    per_key = df.groupBy(key).agg(F.count("*").alias("_n"))
    bad = (F.col("_n") > 1) if allow_null else (F.col("_n") > 1) | F.col(key).isNull()
    if allow_null:
        bad = bad & F.col(key).isNotNull()
    return per_key.agg(F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).alias(rule))


def _missing_reference(child_keys: DataFrame, key: str, parent_keys: DataFrame, rule: str) -> DataFrame:
    per_key = child_keys.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    orphans = per_key.join(parent_keys.select(key).distinct(), key, "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias(rule))


def _to_rows(table: str, wide: DataFrame) -> DataFrame:
    rules = wide.columns
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in rules])
    return wide.select(F.explode(pairs).alias("r")).select(F.lit(table).alias("table_name"), "r.rule", "r.violations")


def check_constraints(users: DataFrame, contents: DataFrame, event_types: DataFrame, events: DataFrame) -> DataFrame:
    """One row per (table, rule) with the number of violating rows, zero included."""
    parts = []
    u_pk = _shared_or_null(users, "user_id", "pk_user_id")
    u_len = users.agg(*[_too_long(c, n) for c, n in USER_LENGTHS.items()])
    parts += [_to_rows("dim_users", u_pk), _to_rows("dim_users", u_len)]
    c_pk = _shared_or_null(contents, "content_id", "pk_content_id")
    c_rest = contents.agg(
        F.count_if(F.col("content_title").isNull()).alias("not_null_content_title"),
        *[_too_long(c, n) for c, n in CONTENT_LENGTHS.items()],
    )
    parts += [_to_rows("dim_contents", c_pk), _to_rows("dim_contents", c_rest)]
    t_uk = _shared_or_null(event_types, "event_type_code", "uk_event_type_code", allow_null=True)
    t_len = event_types.agg(*[_too_long(c, n) for c, n in EVENT_TYPE_LENGTHS.items()])
    parts += [_to_rows("dim_event_types", t_uk), _to_rows("dim_event_types", t_len)]
    e_uk = _shared_or_null(events, "event_id", "uk_event_id", allow_null=True)
    fk_user = _missing_reference(events, "user_id", users, "fk_user_id")
    fk_content = _missing_reference(events, "content_id", contents, "fk_content_id")
    fk_type = _missing_reference(
        events.select(F.col("event_type").alias("event_type_code")), "event_type_code", event_types, "fk_event_type"
    )
    e_len = events.agg(*[_too_long(c, n) for c, n in FACT_LENGTHS.items()])
    parts += [_to_rows("fact_events", x) for x in (e_uk, fk_user, fk_content, fk_type, e_len)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- strict typed load ------------------------------------------------------------

def _failures(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    """One row per failing cell: (table_name, ingest_seq, column_name, raw_value)."""
    cells = F.array(*[
        F.when(~ok, F.struct(
            F.lit(col).alias("column_name"),
            F.when(is_missing(col), F.lit(None).cast("string")).otherwise(F.col(col)).alias("raw_value"),
        ))
        for col, ok in checks.items()
    ])
    exploded = df.select("ingest_seq", F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("f"))
    return exploded.select(F.lit(table).alias("table_name"), "ingest_seq", "f.column_name", "f.raw_value")


def _strict_ts(col: str) -> Column:
    return F.coalesce(timestamp_of_stripped(F.col(col)).isNotNull(), F.lit(False))


def _present_whole(col: str) -> Column:
    """A whole number that a 64-bit column can hold."""
    return ~is_missing(col) & strict_whole_number(col) & integer_part(col).isNotNull()


def _optional_whole(col: str) -> Column:
    return is_missing(col) | _present_whole(col)


def strict_failures(users: DataFrame, contents: DataFrame, events: DataFrame) -> DataFrame:
    """Every checked cell that fails strict typing."""
    return (
        _failures(users, "user_extracts", {"user_id": _present_whole("user_id"), "signup_at": _strict_ts("signup_at")})
        .unionByName(_failures(contents, "content_extracts", {
            "content_id": _present_whole("content_id"), "publish_at": _strict_ts("publish_at")}))
        .unionByName(_failures(events, "event_logs", {
            "event_ts": _strict_ts("event_ts"),
            "user_id": _present_whole("user_id"),
            "content_id": _optional_whole("content_id"),
            "dwell_seconds": _optional_whole("dwell_seconds"),
        }))
    )


def strict_log_load(spark: SparkSession, users: DataFrame, contents: DataFrame, events: DataFrame,
                    target: str) -> DataFrame:
    """Strict load: returns the failing cells and writes nothing if there are any.

    Otherwise users, contents and events are appended to the published tables under
    `target`, all three at once; a load that stops early appends nothing. Events get a serial
    event_id continuing after the largest stored one (in landing order) and event_date;
    missing dwell becomes 0.
    """
    checkpoint_root(spark)
    failures = strict_failures(users, contents, events).checkpoint(eager=True)
    if not failures.isEmpty():
        return failures
    typed_users = users.select(
        integer_part("user_id").alias("user_id"), F.col("signup_at").try_cast("timestamp_ntz").alias("signup_at"),
        *[c for c in ("age_group", "gender", "region", "acquisition_channel") if c in users.columns],
    )
    typed_contents = contents.select(
        integer_part("content_id").alias("content_id"), "content_title", "content_category", "content_type",
        integer_part("author_id").alias("author_id"), F.col("publish_at").try_cast("timestamp_ntz").alias("publish_at"),
    )
    tables = PublishedTables(spark, target)
    stored = tables.read("fact_user_events", "event_id bigint, event_date date")
    base = 0 if stored is None else int(stored.agg(F.max("event_id")).first()[0] or 0)
    numbered = with_position(events, [F.col("ingest_seq")], "_pos")
    typed_events = numbered.select(
        (F.col("_pos") + F.lit(base)).alias("event_id"),
        F.col("event_ts").try_cast("timestamp_ntz").alias("event_ts"),
        F.to_date(F.col("event_ts").try_cast("timestamp_ntz")).alias("event_date"),
        integer_part("user_id").alias("user_id"),
        integer_part("content_id").alias("content_id"),
        "session_id", "event_type",
        F.coalesce(integer_part("dwell_seconds"), F.lit(0)).alias("dwell_seconds"),
        *[c for c in ("device_type", "referrer", "metadata") if c in events.columns],
    )
    tables.publish({
        "dim_users": tables.write("dim_users", typed_users),
        "dim_content": tables.write("dim_content", typed_contents),
        "fact_user_events": tables.write("fact_user_events", typed_events, "event_date"),
    })
    return failures
