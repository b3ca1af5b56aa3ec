"""Job semantics on small landing tables built here, with odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from contentpulse.operators import cleansing, dimensions
from contentpulse.plans import kpis, marts, retention

EVENT_COLUMNS = "ingest_seq long, src_file string, event_id string, event_ts string, user_id string, " \
                "content_id string, session_id string, event_type string, dwell_seconds string, " \
                "device_type string, referrer string, metadata string"


def _events(spark, rows):
    """Raw landing rows: (seq, day, id, ts, user, content, type, dwell[, metadata])."""
    full = []
    for r in rows:
        seq, day, eid, ts, user, content, etype, dwell = r[:8]
        meta = r[8] if len(r) > 8 else "{}"
        full.append((seq, f"events/dt={day}/part-000.csv", eid, ts, user, content, "s-1", etype, dwell,
                     "mobile", "home_feed", meta))
    return spark.createDataFrame(full, EVENT_COLUMNS)


def _id(n: int) -> str:
    return f"{n:032x}"


def test_cleansing_rules_and_rejects(spark):
    # Made-up raw rows covering each cleansing branch.
    raw = _events(spark, [
        (1, "2026-03-01", _id(1), "2026-03-01 10:00:00", "12.7", "500", "click", "abc"),
        (2, "2026-03-01", _id(1).upper(), "2026-03-01 11:00:00", "13", "500", "like", "5"),
        (3, "2026-03-01", "", "2026-03-01 10:00:00", "1", "500", "click", "0"),
        (4, "2026-03-01", _id(4), "31/03/2026 10:15", "1", "500", "click", "0"),
        (5, "2026-03-01", _id(5), "2026-03-01 10:00:00", "x", "500", "click", "0"),
        (6, "2026-03-01", _id(6), "2026-03-01 10:00:00", "1", "c-12", "click", "0"),
        (7, "2026-03-01", "evt-1", "2026-03-01 12:00:00", "1", "500", None, "-5", "  "),
        (8, "2026-03-02", _id(8), "2026-03-01 13:00:00", "2", "500", "CLICK", "12.5", '{"a": 1} x'),
    ])
    clean = {r["event_id"]: r for r in cleansing.clean_events(raw).collect()}
    first = clean["00000000-0000-0000-0000-000000000001"]
    assert first["user_id"] == 12 and first["event_type"] == "click" and first["dwell_seconds"] == 0
    legacy = clean["a28dbe34-3cd5-5334-93b4-23ba6bb7b6cb"]
    assert legacy["event_type"] == "view" and legacy["dwell_seconds"] == 0 and legacy["metadata"] == "{}"
    odd = clean["00000000-0000-0000-0000-000000000008"]
    assert odd["event_type"] == "CLICK" and odd["dwell_seconds"] == 12 and odd["event_date"] == dt.date(2026, 3, 1)
    assert odd["metadata"] == '{"raw":"{\\"a\\": 1} x"}'
    rejects = {r["ingest_seq"]: r["reason"] for r in cleansing.event_rejects(raw).collect()}
    assert rejects == {2: "duplicate_event_id", 3: "missing_event_id", 4: "bad_event_ts", 5: "bad_user_id",
                       6: "bad_content_id"}
    assert len(clean) + len(rejects) == raw.count()


def test_retention_rules(spark):
    day = dt.date(2026, 3, 1)

    def ev(seq, user, offset):
        d = day + dt.timedelta(days=offset)
        return (seq, str(d), _id(seq), f"{d} 10:00:00", str(user), "500", "click", "0")

    raw = _events(spark, [ev(1, 1, 0), ev(2, 1, 0), ev(3, 2, 0), ev(4, 2, 7), ev(5, 3, 0), ev(6, 3, 8),
                          ev(7, 4, 0), ev(8, 4, 1)])
    events = cleansing.clean_events(raw)
    revisit = {r["base_date"]: r for r in retention.revisit_rate(events).collect()}
    base = revisit[day]
    assert (base["base_users"], base["revisited_users_7d"], base["revisit_rate_7d"]) == (4, 2, Decimal("0.5000"))
    split = {r["event_date"]: (r["new_users"], r["returning_users"]) for r in retention.new_vs_returning(events).collect()}
    active = {r["event_date"]: r["dau"] for r in kpis.dau(events).collect()}
    assert all(sum(split[d]) == active[d] for d in active)
    assert split[day] == (4, 0)


def test_cohort_weeks_start_on_monday(spark):
    users = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 1, 9)), (2, dt.datetime(2026, 3, 2, 9)), (3, dt.datetime(2026, 3, 2, 9))],
        "user_id long, signup_at timestamp_ntz")
    raw = _events(spark, [(1, "2026-03-03", _id(1), "2026-03-03 10:00:00", "1", "500", "click", "0"),
                          (2, "2026-03-04", _id(2), "2026-03-04 10:00:00", "1", "500", "click", "0"),
                          (3, "2026-03-03", _id(3), "2026-03-03 10:00:00", "2", "500", "click", "0"),
                          (4, "2026-03-03", _id(4), "2026-03-03 10:00:00", "9", "500", "click", "0")])
    got = {r["cohort_week"]: r for r in retention.cohort_d1_retention(cleansing.clean_events(raw), users).collect()}
    assert set(got) == {dt.date(2026, 2, 23), dt.date(2026, 3, 2)}
    assert (got[dt.date(2026, 2, 23)]["cohort_size"], got[dt.date(2026, 2, 23)]["d1_retained"]) == (1, 1)
    assert (got[dt.date(2026, 3, 2)]["cohort_size"], got[dt.date(2026, 3, 2)]["d1_retained"]) == (1, 0)


def test_deciles_of_23_users(spark):
    facts = spark.createDataFrame(
        [(u, dt.date(2026, 3, 1)) for u in range(1, 24) for _ in range(1 + u % 4)], "user_id long, event_date date")
    users = spark.createDataFrame([(u, None, "ad") for u in range(1, 24)],
                                  "user_id long, region string, acquisition_channel string")
    rows = retention.user_activity_deciles(facts, users).collect()
    sizes = [sum(1 for r in rows if r["activity_decile"] == k) for k in range(1, 11)]
    assert sizes == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    ordered = sorted(rows, key=lambda r: (-r["avg_events_per_active_day"], r["user_id"]))
    assert [r["activity_decile"] for r in ordered] == sorted(r["activity_decile"] for r in rows)
    assert {r["region"] for r in rows} == {"unknown"}


def test_mart_stores_zero_for_undefined_rates(spark):
    raw = _events(spark, [(1, "2026-03-01", _id(1), "2026-03-01 10:00:00", "1", "7", "impression", "0"),
                          (2, "2026-03-01", _id(2), "2026-03-01 10:00:00", "2", "7", "impression", "0")])
    row = marts.mart_content_daily(cleansing.clean_events(raw)).collect()[0]
    assert (row["impressions"], row["clicks"], row["ctr"], row["engagement_rate"], row["avg_dwell_seconds"]) == (
        2, 0, Decimal("0.0000"), Decimal("0.0000"), Decimal("0.00"))


def test_dimension_merge_keeps_keys_and_creation(spark):
    cols = "src_file string, user_id long, signup_at timestamp_ntz, age_group string, gender string, " \
           "region string, acquisition_channel string"
    ts = dt.datetime(2026, 1, 1)
    first = spark.createDataFrame([
        ("users/extract=2026-02-16/part-000.csv", 5, ts, "20s", "F", "capital", "ad"),
        ("users/extract=2026-02-16/part-000.csv", 3, ts, "30s", "M", "island", "push"),
    ], cols)
    dim1 = dimensions.merge_dim_users(None, first).collect()
    keys1 = {r["user_id"]: r["user_sk"] for r in dim1}
    assert sorted(keys1.values()) == [1, 2] and keys1[3] < keys1[5]
    second = spark.createDataFrame([
        ("users/extract=2026-02-23/part-000.csv", 5, ts, "20s", "F", "north-east", "ad"),
        ("users/extract=2026-02-23/part-000.csv", 9, ts, "40s", "U", "capital", "organic"),
    ], cols)
    existing = spark.createDataFrame(dim1)
    dim2 = {r["user_id"]: r for r in dimensions.merge_dim_users(existing, second).collect()}
    assert {u: r["user_sk"] for u, r in dim2.items() if u in keys1} == keys1
    assert dim2[9]["user_sk"] == 3
    assert dim2[5]["region"] == "north-east" and dim2[5]["created_at"] == dt.datetime(2026, 2, 16)
    assert dim2[5]["updated_at"] == dt.datetime(2026, 2, 23) and dim2[3]["updated_at"] == dt.datetime(2026, 2, 16)


def test_event_type_registration_is_stable(spark):
    seeded = spark.createDataFrame([(1, "impression", "exposure", "d", dt.datetime(2026, 2, 1))],
                                   "event_type_sk smallint, event_type_code string, event_group string, "
                                   "description string, created_at timestamp_ntz")
    events = spark.createDataFrame([("view",), ("Like",), ("impression",), ("CLICK",), ("share",)], "event_type string")
    once = dimensions.register_event_types(seeded, events)
    got = {r["event_type_code"]: (r["event_type_sk"], r["event_group"]) for r in once.collect()}
    assert got == {"impression": (1, "exposure"), "CLICK": (2, "other"), "Like": (3, "other"),
                   "share": (4, "engagement"), "view": (5, "consumption")}
    twice = dimensions.register_event_types(spark.createDataFrame(once.collect(), once.schema), events)
    assert twice.count() == once.count()
