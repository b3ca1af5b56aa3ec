"""Calendars and viewer sets: merged bit by bit, compared with plain sets of days and users."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from contentpulse import jobs
from contentpulse.operators.cleansing import with_clean_events_sql
from contentpulse.plans import bitmaps, journeys
from contentpulse.sources.published import PublishedTables
from tests.conftest import duck, rows_of, same_rows

EVENTS = "user_id bigint, content_id bigint, event_date date, event_type string"


def made_up_events(seed: int, rows: int) -> list[tuple]:
    """Users with negative, adjacent and very large ids over half a year around 1970 and 2026."""
    draw = random.Random(seed)
    users = [-65, -1, 0, 1, 62, 63, 64, 127, 128, 2**62, 2**63 - 1]
    starts = [dt.date(1969, 12, 1), dt.date(2026, 1, 1)]
    return [(draw.choice(users), draw.randrange(3), draw.choice(starts) + dt.timedelta(draw.randrange(150)),
             draw.choice(["click", "view_end", "impression"])) for _ in range(rows)]


def expected_days(rows: list[tuple], days: int) -> list[tuple]:
    by_user: dict[int, set] = {}
    for user, _, date, _ in rows:
        by_user.setdefault(user, set()).add(date)
    return sorted((user, date, date == min(active), date + dt.timedelta(1) in active,
                   any(date + dt.timedelta(k) in active for k in range(1, days + 1)))
                  for user, active in by_user.items() for date in active)


@pytest.mark.parametrize("days", [1, 7, 63])
def test_active_days_equal_plain_sets_after_several_loads(spark, tmp_path, days):
    first, second = made_up_events(1, 300), made_up_events(2, 200)
    tables = PublishedTables(spark, str(tmp_path / "calendars"))
    bitmaps.add_active_days(tables, spark.createDataFrame(first, EVENTS))
    for _ in range(2):
        calendars = bitmaps.add_active_days(tables, spark.createDataFrame(second, EVENTS))
    assert sorted(map(tuple, bitmaps.active_days(calendars, days).collect())) == expected_days(first + second, days)


def test_a_load_rewrites_only_the_dates_it_touches(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path / "viewers"))
    dates = [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
    bitmaps.add_viewers(tables, spark.createDataFrame([(1, 7, d, "click") for d in dates], EVENTS))
    before = set(tables.current()[bitmaps.VIEWERS])
    viewers = bitmaps.add_viewers(tables, spark.createDataFrame([(2, 7, dates[1], "click"), (3, 7, dates[1], "like")], EVENTS))
    assert [f.endswith("event_date=2026-03-01") for f in before & set(tables.current()[bitmaps.VIEWERS])] == [True]
    counts = {(r["period"], r["period_start"]): r["unique_viewers"] for r in bitmaps.content_reach(viewers).collect()}
    assert counts == {("day", dates[0]): 1, ("day", dates[1]): 2, ("week", dt.date(2026, 2, 23)): 1, ("week", dates[1]): 2,
                      ("month", dates[0]): 2}


def test_weekly_reach_equals_distinct_viewers_of_the_week(spark, tmp_path):
    events = spark.createDataFrame(made_up_events(3, 500), EVENTS)
    monday = dt.date(2026, 3, 2)
    reach = bitmaps.content_reach(bitmaps.add_viewers(PublishedTables(spark, str(tmp_path / "v")), events))
    week = reach.where((reach.period == "week") & (reach.period_start == monday)).select("content_id", "unique_viewers")
    assert rows_of(week) == rows_of(journeys.content_period_viewers(events, monday, monday + dt.timedelta(6)))


def test_no_events_give_empty_tables(spark, tmp_path):
    tables, none = PublishedTables(spark, str(tmp_path / "t")), spark.createDataFrame([], EVENTS)
    assert bitmaps.daily_retention(bitmaps.add_active_days(tables, none)).collect() == []
    assert bitmaps.content_reach(bitmaps.add_viewers(tables, none)).collect() == []


@pytest.mark.parametrize("job, sql", [(jobs.daily_retention, bitmaps.DAILY_RETENTION_SQL), (jobs.content_reach, bitmaps.CONTENT_REACH_SQL)])
def test_jobs_match_reference(spark, medium_dir, job, sql):
    same_rows(job(spark, medium_dir).collect(), duck(medium_dir, with_clean_events_sql(sql)))
