"""Event-id repair.

Any spelling of a UUID (upper case, hyphens or not, braces, a 'urn:uuid:' prefix,
surrounding white space) maps to one canonical lower-case 8-4-4-4-12 form. Any
other id text maps to its name-based UUID (version 5, SHA-1, RFC 4122) in the DNS
namespace, so legacy ids such as 'evt-1445' get a stable UUID too. Everything is
computed with sha1/concat/substring on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentpulse.functions.text import col_of, staged, strip_ws

# RFC 4122 name-space id for DNS names, as 32 hex digits.
DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def _undecorated(t: Column) -> Column:
    """Lower-case text without a leading 'urn:uuid:', then without surrounding braces, then without hyphens."""
    bare = F.regexp_replace(F.regexp_replace(t, r"^urn:uuid:", ""), r"^[{}]+|[{}]+\z", "")
    return F.lower(F.replace(bare, F.lit("-"), F.lit("")))


def _dashed(hex32: Column) -> Column:
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def _name_digest(name: Column) -> Column:
    return F.sha1(F.concat(F.unhex(F.lit(DNS_NAMESPACE_HEX)), F.encode(name, "UTF-8")))


def _uuid5_from_digest(digest: Column) -> Column:
    variant_nibble = F.conv(F.substring(digest, 17, 1), 16, 10).cast("int")
    variant = F.lower(F.hex(variant_nibble.bitwiseAND(3).bitwiseOR(8)))
    hex32 = F.concat(
        F.substring(digest, 1, 12), F.lit("5"), F.substring(digest, 14, 3), variant, F.substring(digest, 18, 15)
    )
    return _dashed(hex32)


def uuid5_dns(name: Column | str) -> Column:
    """Name-based (version 5) UUID of the UTF-8 text in the DNS namespace, lower case."""
    return _uuid5_from_digest(_name_digest(col_of(name)))


def with_canonical_event_id(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add `target`: the canonical id of `source`, or null when it is missing or blank."""
    staged_ids = staged(df, _id_t=strip_ws(source))
    staged_ids = staged(
        staged_ids, _id_hex=_undecorated(F.col("_id_t"))
    )
    staged_ids = staged(staged_ids, _id_is_hex=F.coalesce(F.col("_id_hex").rlike(r"^[0-9a-f]{32}\z"), F.lit(False)))
    blank = F.col("_id_t").isNull() | (F.col("_id_t") == "")
    staged_ids = staged(
        staged_ids, _id_digest=F.when(~blank & ~F.col("_id_is_hex"), _name_digest(F.col("_id_t")))
    )
    canonical = (
        F.when(blank, F.lit(None).cast("string"))
        .when(F.col("_id_is_hex"), _dashed(F.col("_id_hex")))
        .otherwise(_uuid5_from_digest(F.col("_id_digest")))
    )
    return staged_ids.withColumn(target, canonical).drop("_id_t", "_id_hex", "_id_is_hex", "_id_digest")


def canonical_event_id(raw: Column | str) -> Column:
    """Single-expression form of the canonical id, for small inputs."""
    t = strip_ws(raw)
    hex32 = _undecorated(t)
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("string"))
        .when(hex32.rlike(r"^[0-9a-f]{32}\z"), _dashed(hex32))
        .otherwise(uuid5_dns(t))
    )
