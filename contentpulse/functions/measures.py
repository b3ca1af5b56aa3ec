"""Exact rates, means and scores.

Rates and means are rounded half away from zero on exact integers:
round(a / b, s) = sign * ((2 * |a| * 10^s + |b|) div (2 * |b|)) / 10^s.
Dividing in floating point first would round some ties the wrong way
(57 / 800 is 0.07125 exactly and must give 0.0713).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contentpulse.functions.text import col_of

# Event types that count as engagement.
ENGAGEMENT_TYPES = ("like", "comment", "share", "bookmark")
# Event types that make a user a viewer of a content.
VIEWER_TYPES = ("click", "view_start", "view_end")
# Ranking weights in tenths: 1 x click + 2 x like + 3 x comment + 4 x share + 1.5 x bookmark.
ENGAGEMENT_SCORE_TENTHS = {"click": 10, "like": 20, "comment": 30, "share": 40, "bookmark": 15}
# Warehouse ranking weights in tenths: 1 x view + 2 x click + 3 x like + 4 x share.
VIEW_SCORE_TENTHS = {"view": 10, "click": 20, "like": 30, "share": 40}


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def rounded_ratio(num: Column | str, den: Column | str, scale: int = 4, precision: int = 10) -> Column:
    """num / den rounded half away from zero to `scale` places as DECIMAL; null when den is 0 or null."""
    n = col_of(num).cast("long")
    d = col_of(den).cast("long")
    mult = 10**scale
    magnitude = _div(F.lit(2) * F.abs(n) * F.lit(mult) + F.abs(d), F.lit(2) * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    value = (signed.cast("decimal(38,0)") / F.lit(mult)).try_cast(f"decimal({precision},{scale})")
    return F.when(d.isNotNull() & (d != 0), value)


def rate_or_zero(num: Column | str, den: Column | str, scale: int = 4) -> Column:
    """Rate for tables that store 0 instead of an undefined rate, and the largest value that fits instead of a larger one."""
    largest = F.lit("9" * (10 - scale) + "." + "9" * scale).cast(f"decimal(10,{scale})")
    undefined = F.coalesce(col_of(den), F.lit(0)) == 0
    return F.when(undefined, F.lit(0).cast(f"decimal(10,{scale})")).otherwise(F.coalesce(rounded_ratio(num, den, scale), largest))


def type_is(event_type: Column | str, *codes: str) -> Column:
    """Exact (case- and space-sensitive) match of the event type against the codes."""
    c = col_of(event_type)
    return c == F.lit(codes[0]) if len(codes) == 1 else c.isin(*codes)


def weighted_score(counts: dict[str, Column], weights_tenths: dict[str, int]) -> Column:
    """Sum of weight x count as DECIMAL(20,1), computed exactly in tenths."""
    total = None
    for code, w in weights_tenths.items():
        term = counts[code].cast("long") * F.lit(w)
        total = term if total is None else total + term
    return (total.cast("decimal(38,0)") / F.lit(10)).cast("decimal(20,1)")
