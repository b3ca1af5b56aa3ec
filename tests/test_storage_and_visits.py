"""Loads that are empty or interrupted, value rules at their edges, and visits, on hand-made rows."""

from __future__ import annotations

import datetime as dt

from contentpulse import jobs
from contentpulse.functions.ids import canonical_event_id
from contentpulse.functions.text import parse_timestamp, strict_whole_number
from contentpulse.plans import journeys, warehouse
from contentpulse.sources.landing import read_table
from tests.conftest import rows_of

EVENTS = ("event_id string, session_id string, user_id bigint, content_id bigint, event_ts timestamp_ntz, event_date date, "
          "event_type string, dwell_seconds int")


def event(number: int, minute: int, kind: str, content: int = 1, session: str = "s", user: int = 5) -> tuple:
    day = dt.date(2026, 3, 26)
    return (f"{number:03}", session, user, content, dt.datetime.combine(day, dt.time(10, minute)), day, kind, minute)


def test_edges_of_value_rules(spark):
    found = spark.createDataFrame([("-6d53b6884d5e4f0e8a7d0c7b1d2e3f40", "12\n", "2026-03-01 10:00:00\n")], "i string, n string, t string").select(
        canonical_event_id("i"), strict_whole_number("n"), parse_timestamp("t", strip=False)).first()
    assert tuple(found) == ("6d53b688-4d5e-4f0e-8a7d-0c7b1d2e3f40", False, None)


def test_a_load_after_an_empty_one_stores_its_facts(spark, small_dir):
    store = jobs.warehouse_with_dimensions(spark, small_dir)
    raw = read_table(spark, small_dir, "event_logs")
    assert warehouse.load_event_files(store, raw.where("false")).collect() == []
    counts = warehouse.load_event_files(store, raw).collect()
    assert {r["src_file"] for r in counts} == {r["src_file"] for r in raw.select("src_file").distinct().collect()}
    assert store.fact_table().count() == sum(r["inserted"] for r in counts) > 0


def test_a_repeated_day_completes_the_mart(spark, small_dir):
    raw = read_table(spark, small_dir, "event_logs")
    day = max(warehouse.landing_dates(raw.where("src_file < 'events/dt=2026-03-08'")))
    whole, broken = (jobs.warehouse_with_dimensions(spark, small_dir) for _ in range(2))
    warehouse.daily_cycle(whole, raw, day)
    # This run ended after the facts were stored and before the mart was refreshed.
    warehouse.load_event_files(broken, raw.where(f"src_file LIKE '%dt={day}%'"))
    warehouse.daily_cycle(broken, raw, day)
    assert rows_of(broken.mart()) == rows_of(whole.mart()) != []


def test_session_journeys_need_steps_in_order(spark):
    rows = [event(1, 5, "impression"), event(2, 4, "click"), event(3, 6, "like"),
            event(4, 1, "impression", 2), event(5, 1, "click", 2), event(6, 3, "view_start", 2), event(7, 2, "view_end", 2),
            event(8, 1, "click", 3), event(9, 1, "impression", 4, "unknown_session")]
    found = {r["content_id"]: (r["events"], r["steps_passed"], r["engaged"])
             for r in journeys.session_journeys(spark.createDataFrame(rows, EVENTS)).collect()}
    assert found == {1: (3, 1, True), 2: (4, 3, False), 3: (1, 0, False)}


def test_next_content_counts_neighbouring_clicks(spark):
    rows = [event(k, k, "click", content) for k, content in enumerate([1, 1, 2, 1, 3, 1, 2])] + [event(9, 3, "view", 8)]
    found = journeys.next_content(spark.createDataFrame(rows, EVENTS), 1).collect()
    assert {(r["content_id"], r["rank"], r["next_content_id"], r["moves"], str(r["share"])) for r in found} == {
        (1, 1, 2, 2, "0.6667"), (2, 1, 1, 1, "1.0000"), (3, 1, 1, 1, "1.0000")}


def test_period_viewers_count_each_user_once(spark):
    rows = [event(1, 1, "click"), event(2, 2, "view_end"), event(3, 3, "view_start", user=6), event(4, 4, "view", 2), event(5, 5, "CLICK", 2)]
    found = journeys.content_period_viewers(spark.createDataFrame(rows, EVENTS), dt.date(2026, 3, 25), dt.date(2026, 3, 26))
    assert rows_of(found) == [(1, 2)]
