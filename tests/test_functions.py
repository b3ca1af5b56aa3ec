"""Column functions against brute-force Python versions, on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from contentpulse.functions.ids import canonical_event_id, with_canonical_event_id
from contentpulse.functions.jsonfix import repair_json_text, with_repaired_json
from contentpulse.functions.measures import rounded_ratio
from contentpulse.functions.text import integer_part, parse_timestamp
from contentpulse.operators.positions import tile_of, with_position


def _one_column(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_rounded_ratio_is_half_away_from_zero(spark):
    pairs = [(57, 800), (1, 3), (2, 3), (1, 8), (5, 0), (0, 7), (-57, 800), (12345, 7), (1, 20000), (3, 20000)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio("a", "b")).collect()]
    for (a, b), value in zip(pairs, got):
        if b == 0:
            assert value is None
        else:
            expected = (Decimal(a) / Decimal(b)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
            assert value == expected, (a, b, value, expected)
    assert got[0] == Decimal("0.0713")


def test_dwell_mean_ignores_zeros(spark):
    df = spark.createDataFrame([(25, 2), (0, 0)], "s long, n long")
    got = [r[0] for r in df.select(rounded_ratio("s", "n", 2)).collect()]
    assert got == [Decimal("12.50"), None]


def test_canonical_ids_agree_with_python_uuid(spark):
    base = "6D53B688-7336-44C3-A123-00EFA90E8DD5"
    spellings = [base, base.lower(), base.replace("-", ""), "{" + base + "}", "urn:uuid:" + base.lower(),
                 "  " + base.replace("-", "").lower() + "  "]
    legacy = ["evt-1", "evt-1445", "x", "ünïcødé-id", "12345678901234567890123456789012x", "{not-a-uuid}"]
    df = _one_column(spark, spellings + legacy + ["", "   ", None])
    via_column = [r[0] for r in df.select(canonical_event_id("s")).collect()]
    via_stages = [r["event_id"] for r in with_canonical_event_id(df, "s", "event_id").collect()]
    assert via_column == via_stages
    assert set(via_column[: len(spellings)]) == {str(uuid.UUID(base))}
    for name, got in zip(legacy, via_column[len(spellings):]):
        assert got == str(uuid.uuid5(uuid.NAMESPACE_DNS, name.strip()))
    assert via_column[len(spellings)] == "a28dbe34-3cd5-5334-93b4-23ba6bb7b6cb"
    assert via_column[-3:] == [None, None, None]


def _python_repair(text):
    if text is None or text.strip() == "":
        return "{}"
    t = text.strip()

    def refuse(_):
        raise ValueError("not JSON")

    try:
        json.loads(t, parse_constant=refuse)
        return t
    except ValueError:
        return {"raw": t}


def test_json_repair_agrees_with_python_json(spark):
    # Made-up metadata values, including broken and trailing-text forms.
    values = [None, "", "  ", " {} ", "{}", "12", "-0.5e3", "true", "null", '"s"', "[1, 2]",
              '{"a": 1} x', '{"k": "v"}}', "not json", "{broken", "ok", "1 2", "{}{}", "[1,2] ]", "NaN",
              "01", '{"a": {"b": [1, {"c": null}]}}', '"\\u00e9"', "[", "]", "1, 2", '1, "x": 2', "1]", "1}"]
    df = _one_column(spark, values)
    rows = with_repaired_json(df, "s", "m").select("s", "m", repair_json_text("s").alias("m2")).collect()
    for r in rows:
        assert r["m"] == r["m2"]
        expected = _python_repair(r["s"])
        if isinstance(expected, dict):
            assert json.loads(r["m"]) == expected, r["s"]
        else:
            assert r["m"] == expected, r["s"]


def test_integer_part_truncates_decimal_text(spark):
    values = ["12", "12.7", "-3.9", " 42 ", "+7", ".5", "-.5", "12.", "1e3", "abc", "", None, "1.2.3",
              "99999999999999999999", "10000123.0", "\t5\t"]
    got = [r[0] for r in _one_column(spark, values).select(integer_part("s")).collect()]
    pattern = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    for text, value in zip(values, got):
        t = (text or "").strip()
        if not pattern.match(t) or abs(Decimal(t)) >= 2**63:
            assert value is None, text
        else:
            assert value == int(Decimal(t)), text


def test_timestamps_must_be_real_and_exact(spark):
    values = ["2026-03-31 10:15:00", " 2026-03-31 10:15:00 ", "2026-02-30 10:00:00", "2026-02-28 24:00:00",
              "2026-02-28 23:59:60", "2024-02-29 12:00:00", "31/03/2026 10:15", "2026-3-1 10:00:00", "N/A",
              "0000-01-01 00:00:00", None]
    got = [r[0] for r in _one_column(spark, values).select(parse_timestamp("s")).collect()]
    for text, value in zip(values, got):
        t = (text or "").strip()
        try:
            expected = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S") if re.fullmatch(
                r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t) else None
        except ValueError:
            expected = None
        assert value == expected, text


def test_tiles_match_ntile_rule(spark):
    for n in (1, 5, 10, 23, 37):
        df = spark.range(1, n + 1).select(F.col("id").alias("pos"), F.lit(n).cast("long").alias("n"))
        got = [r[0] for r in df.orderBy("pos").select(tile_of(F.col("pos"), F.col("n"), 10)).collect()]
        q, r = divmod(n, 10)
        sizes = [q + 1] * r + [q] * (10 - r)
        expected = [i + 1 for i, size in enumerate(sizes) for _ in range(size)]
        assert got == expected
    assert [sum(1 for t in got if t == k) for k in range(1, 11)] == sizes


def test_positions_follow_a_total_order(spark):
    # Many equal leading values: positions must still follow the full order.
    rows = [(i % 3, 1000 - i) for i in range(500)]
    df = spark.createDataFrame(rows, "v int, id int").repartition(7)
    got = with_position(df, [F.col("v").desc(), F.col("id")], "pos").collect()
    expected = {key: i + 1 for i, key in enumerate(sorted(rows, key=lambda x: (-x[0], x[1])))}
    assert all(r["pos"] == expected[(r["v"], r["id"])] for r in got)
    assert {r["pos_total"] for r in got} == {500}
