"""Repair of free-form JSON text.

A value is kept, character for character (after trimming), when it is exactly one
complete JSON value; otherwise it is wrapped as {"raw": <text>}. Spark's
try_parse_json validates the first value but ignores anything after it, so the
text is parsed inside two different wrappers, '[t]' and '{"k":t}': text with
anything after its first value (another value, a stray ']' or '}', trailing
words) breaks at least one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentpulse.functions.text import staged, strip_ws


def accept_repeated_keys(df: DataFrame) -> None:
    """Objects that repeat a key are valid JSON; Spark accepts them only with this setting of the session."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_single_json_value(t: Column) -> Column:
    """True when the (already trimmed) text is one complete JSON value and nothing else."""
    in_array = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), t, F.lit("}")))
    return F.coalesce(in_array.isNotNull() & in_object.isNotNull(), F.lit(False))


def _repaired(t: Column) -> Column:
    return (
        F.when(t.isNull() | (t == ""), F.lit("{}"))
        .when(t == "{}", t)
        .when(is_single_json_value(t), t)
        .otherwise(F.to_json(F.struct(t.alias("raw"))))
    )


def with_repaired_json(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add `target`: '{}' for null or blank text, the trimmed text when valid JSON, else {"raw": text}."""
    accept_repeated_keys(df)
    return staged(df, _json_t=strip_ws(source)).withColumn(target, _repaired(F.col("_json_t"))).drop("_json_t")


def repair_json_text(raw: Column | str) -> Column:
    """Single-expression form, for small inputs."""
    return _repaired(strip_ws(raw))
