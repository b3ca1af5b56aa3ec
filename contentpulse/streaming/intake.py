"""Validation of JSON bodies posted to the event intake.

A body is accepted when it is one JSON object with:
    event_ts    string 'yyyy-MM-dd HH:mm:ss' naming a real time
    user_id, content_id    JSON integers
    session_id, event_type strings
    optional dwell_seconds (integer), device_type, referrer, metadata (strings;
    metadata must hold valid JSON text); an optional field may be absent but not null;
    a dwell that a 32-bit column cannot hold is a bad value
and its user and content exist in the dimensions. Absent optionals take
defaults (dwell 0, device 'mobile', the configured referrer, metadata '{}').
Values are kept as sent; of a repeated key the last value counts. Refused bodies get the first reason that applies:
bad_json, missing_field, bad_value, unknown_user, unknown_content.

Parsing uses Spark's VARIANT type (try_parse_json / try_variant_get /
schema_of_variant), so validation stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from contentpulse.functions.jsonfix import accept_repeated_keys, is_single_json_value
from contentpulse.functions.text import staged, strip_ws, timestamp_of_stripped

API_EVENTS_SCHEMA = StructType([
    StructField("recv_seq", LongType()),
    StructField("received_at", TimestampNTZType()),
    StructField("body", StringType()),
])
REQUIRED_FIELDS = ("event_ts", "user_id", "session_id", "content_id", "event_type")
OPTIONAL_FIELDS = ("dwell_seconds", "device_type", "referrer", "metadata")
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
DEFAULT_REFERRER = "home_feed"
ACCEPTED_COLUMNS = (
    "recv_seq", "received_at", "event_ts", "event_date", "user_id", "content_id", "session_id", "event_type",
    "dwell_seconds", "device_type", "referrer", "metadata",
)
REJECT_COLUMNS = ("recv_seq", "reason", "body")
# Stored accepted rows, with the micro-batch that stored them.
ACCEPTED_TABLE_SCHEMA = (
    "recv_seq bigint, received_at timestamp_ntz, event_ts timestamp_ntz, user_id bigint, content_id bigint, "
    "session_id string, event_type string, dwell_seconds int, device_type string, referrer string, "
    "metadata string, batch_id bigint, event_date date"
)


def _field(name: str) -> Column:
    return F.col(f"_f_{name}")


def _present(name: str) -> Column:
    """The key exists and its value is not JSON null."""
    return _field(name).isNotNull() & ~F.is_variant_null(_field(name))


def _type(name: str) -> Column:
    return F.schema_of_variant(_field(name))


def _is_int(name: str) -> Column:
    """A JSON integer; those beyond 64 bits are parsed as decimals, as 1.0 is, and told apart by their size."""
    beyond_long = F.abs(F.try_variant_get(_field(name), "$", "decimal(38,0)")) >= F.lit(2**63 - 1).cast("decimal(38,0)")
    return _type(name).isin(*INTEGER_TYPES) | F.coalesce(_type(name).rlike(r"^DECIMAL\([0-9]+,0\)") & beyond_long, F.lit(False))


def _is_str(name: str) -> Column:
    return _type(name) == F.lit("STRING")


def _get(name: str, to: str) -> Column:
    return F.try_variant_get(_field(name), "$", to)


def classify_bodies(bodies: DataFrame, default_referrer: str = DEFAULT_REFERRER) -> DataFrame:
    """Typed values and a format `reason` (null when the body is well formed) per body."""
    accept_repeated_keys(bodies)
    s = staged(bodies, _b=strip_ws("body"))
    s = staged(s, _v=F.try_parse_json(F.col("_b")))
    s = staged(s, _object=F.coalesce(
        is_single_json_value(F.col("_b")) & F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)))
    s = staged(s, **{f"_f_{f}": F.when(F.col("_object"), F.try_variant_get("_v", f"$.{f}", "variant"))
                     for f in REQUIRED_FIELDS + OPTIONAL_FIELDS})
    s = staged(s, _ts_text=F.when(_is_str("event_ts"), _get("event_ts", "string")),
               _meta_text=F.when(_is_str("metadata"), _get("metadata", "string")))
    s = staged(s, _ts=timestamp_of_stripped(F.col("_ts_text")))
    optional_ok = [
        _field("dwell_seconds").isNull() | (_is_int("dwell_seconds") & _get("dwell_seconds", "int").isNotNull()),
        _field("device_type").isNull() | _is_str("device_type"),
        _field("referrer").isNull() | _is_str("referrer"),
        _field("metadata").isNull() | (_is_str("metadata") & is_single_json_value(strip_ws(F.col("_meta_text")))),
    ]
    values_ok = (
        F.col("_ts").isNotNull() & _is_int("user_id") & _is_int("content_id")
        & _is_str("session_id") & _is_str("event_type")
    )
    for ok in optional_ok:
        values_ok = values_ok & F.coalesce(ok, F.lit(False))
    all_present = F.lit(True)
    for f in REQUIRED_FIELDS:
        all_present = all_present & _present(f)
    reason = (
        F.when(~F.col("_object"), F.lit("bad_json"))
        .when(~all_present, F.lit("missing_field"))
        .when(~F.coalesce(values_ok, F.lit(False)), F.lit("bad_value"))
    )
    return s.select(
        "recv_seq",
        "received_at",
        "body",
        reason.alias("reason"),
        F.col("_ts").alias("event_ts"),
        F.to_date("_ts").alias("event_date"),
        _get("user_id", "bigint").alias("user_id"),
        _get("content_id", "bigint").alias("content_id"),
        _get("session_id", "string").alias("session_id"),
        _get("event_type", "string").alias("event_type"),
        F.coalesce(_get("dwell_seconds", "int"), F.lit(0)).alias("dwell_seconds"),
        F.coalesce(_get("device_type", "string"), F.lit("mobile")).alias("device_type"),
        F.coalesce(_get("referrer", "string"), F.lit(default_referrer)).alias("referrer"),
        F.coalesce(F.col("_meta_text"), F.lit("{}")).alias("metadata"),
    )


def check_bodies(bodies: DataFrame, users: DataFrame, contents: DataFrame,
                 default_referrer: str = DEFAULT_REFERRER) -> DataFrame:
    """Every body with its final reason (null when accepted) and typed values.

    Malformed bodies have their reason already. They are looked up under a key of
    their own each, so that their missing ids do not meet in one task.
    """
    def key(name: str) -> Column:
        return F.when(F.col("reason").isNull(), F.col(name)).otherwise(-F.col("recv_seq"))

    classified = classify_bodies(bodies, default_referrer).select("*", key("user_id").alias("_user"), key("content_id").alias("_content"))
    known_users = users.select(F.col("user_id").alias("_user"), F.lit(True).alias("_known_user"))
    known_contents = contents.select(F.col("content_id").alias("_content"), F.lit(True).alias("_known_content"))
    looked_up = classified.join(known_users, "_user", "left").join(known_contents, "_content", "left")
    reason = F.coalesce(
        F.col("reason"),
        F.when(F.col("_known_user").isNull(), F.lit("unknown_user")),
        F.when(F.col("_known_content").isNull(), F.lit("unknown_content")),
    )
    return looked_up.withColumn("reason", reason).drop("_user", "_content", "_known_user", "_known_content")


def accepted_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def refused_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
