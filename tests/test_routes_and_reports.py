"""The combined event table, the category report and the rows that the file load leaves out."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from contentpulse import jobs
from contentpulse.functions.text import path_date
from contentpulse.plans import combined, marts, warehouse
from contentpulse.sources.landing import read_table
from contentpulse.streaming import file_load
from contentpulse.streaming.intake import API_EVENTS_SCHEMA, check_bodies
from tests.conftest import rows_of

LANDED = "ingest_seq bigint, src_file string, event_id string, event_ts string, user_id string, content_id string, event_type string"


def test_stream_quarantine_names_the_first_reason(spark, small_dir):
    store = jobs.warehouse_with_dimensions(spark, small_dir)
    user = str(store.dim_users.read().first()["user_id"])
    content = str(store.dim_contents.read().first()["content_id"])
    first, second, undated = "events/dt=2026-03-01/a.csv", "events/dt=2026-03-02/a.csv", "events/a.csv"
    time = "2026-03-01 10:00:00"
    # Made-up rows: "a" is sent again, "b" is refused first and stored later, "c" comes in a file without a date.
    rows = [
        (1, second, "a", time, user, content, "click"), (2, first, "a", time, user, content, "click"),
        (3, first, "A-", time, "x", content, "click"), (4, first, "a", time, user, content, "view"),
        (5, first, "b", time, "-77", content, "click"), (6, second, "b", time, user, content, "click"),
        (7, undated, "c", time, user, content, "click"), (8, second, "c", time, user, content, "click"),
        (9, first, " ", time, user, content, "click"), (10, first, "d", "yesterday", user, content, "click"),
        (11, first, "e", time, user, "-77", "click"), (12, first, "f", time, user, content, "never seen"),
    ]
    for _ in range(2):  # A batch that is replayed changes nothing.
        file_load.load_batch(store, spark.createDataFrame(rows, LANDED), 0)
        left_out = {r["ingest_seq"]: r["reason"] for r in file_load.quarantined_events(store).collect()}
        assert left_out == {
            1: "already_stored", 3: "bad_user_id", 4: "duplicate_event_id", 5: "unknown_user", 7: "already_stored",
            9: "missing_event_id", 10: "bad_event_ts", 11: "unknown_content", 12: "unknown_event_type"}
        assert store.fact_table().count() == len(rows) - len(left_out)


def test_file_stream_stores_or_quarantines_every_row(spark, small_dir):
    raw = read_table(spark, small_dir, "event_logs")
    store = jobs.warehouse_with_dimensions(spark, small_dir)
    warehouse.load_event_files(store, raw)
    streamed = jobs.event_file_stream_load(spark, small_dir)
    assert rows_of(streamed) == rows_of(store.fact_table())
    assert jobs.stream_event_rejects(spark, small_dir).select("ingest_seq").distinct().count() == raw.count() - streamed.count()


def test_daily_runs_read_their_own_files(spark, small_dir):
    raw = read_table(spark, small_dir, "event_logs").where("src_file < 'events/dt=2026-03-01'")
    days = warehouse.landing_dates(raw)[:2]
    undated = raw.limit(5).withColumn("src_file", F.lit("events/late.csv"))
    log = raw.where(path_date("src_file", "dt").isin(days)).unionByName(undated)
    store = jobs.warehouse_with_dimensions(spark, small_dir)
    mart = warehouse.daily_incremental_run(store, log)
    assert rows_of(mart.drop("created_at")) == rows_of(marts.mart_content_daily(store.fact_table())) != []
    one_day = warehouse.log_by_landing_date(store, log).where(F.col("landing_date") == F.lit(days[0]))
    assert "PartitionFilters: [isnotnull(landing_date" in one_day._jdf.queryExecution().toString()


def test_combined_store_holds_both_routes_once(spark, small_dir):
    store = jobs.combined_event_store(spark, small_dir)
    facts, posts = jobs.resolve_event_keys(spark, small_dir), jobs.ingest_event_stream(spark, small_dir)
    assert {r["source"]: r["count"] for r in store.groupBy("source").count().collect()} == {"file": facts.count(), "api": posts.count()}
    path = tempfile.mkdtemp(prefix="combined-") + "/events"
    named = combined.with_post_ids(posts)
    for source, events in (("api", named), ("file", facts), ("api", named), ("file", facts)):
        again = combined.store_events(spark, path, source, events)
    assert rows_of(again) == rows_of(store)


def test_category_report_sums_the_mart(spark, small_dir):
    report = jobs.category_daily_report(spark, small_dir).collect()
    categories = {r["content_id"]: r["content_category"] for r in jobs.contents_dimension(spark, small_dir).collect()}
    clicks, contents, engagements = Counter(), Counter(), Counter()
    for r in jobs.mart_content_daily_dw(spark, small_dir).collect():
        key = r["stat_date"], categories[r["content_id"]]
        contents[key] += 1
        clicks[key] += r["clicks"]
        engagements[key] += r["likes"] + r["comments"] + r["shares"] + r["bookmarks"]
    found = {(r["stat_date"], r["content_category"]): r for r in report}
    assert found.keys() == contents.keys() and len(found) == len(report)
    for key, r in found.items():
        assert (r["contents"], r["clicks"], r["engagements"]) == (contents[key], clicks[key], engagements[key])
        assert (r["engagement_rate"] is None) == (clicks[key] == 0)
        if clicks[key]:
            assert abs(float(r["engagement_rate"]) - engagements[key] / clicks[key]) <= 0.00005001


def test_keyed_mart_keeps_creation_times(spark, small_dir):
    w = jobs.warehouse_tables(spark, small_dir)
    store = warehouse.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    early, late = dt.datetime(2026, 4, 6), dt.datetime(2026, 4, 7)
    first = rows_of(store.upsert_keyed_mart(marts.mart_content_daily_dw(w["F"], w["T"], early), early).drop("updated_at"))
    second = rows_of(store.upsert_keyed_mart(marts.mart_content_daily_dw(w["F"], w["T"], late), late).drop("updated_at"))
    assert first == second != []


def test_integers_beyond_their_columns(spark):
    # Made-up posts with numbers at the edges of what the columns hold.
    body = '{"event_ts": "2026-03-01 10:00:00", "user_id": %s, "content_id": 1, "session_id": "s", "event_type": "view", "dwell_seconds": %s}'
    cases = [("1", "5", None), ("1", "3000000000", "bad_value"), ("1.0", "5", "bad_value"), ("12345678901234567890", "5", "unknown_user"),
             ("100000000000000000000", "5", "unknown_user")]
    posts = spark.createDataFrame([(k, None, body % case[:2]) for k, case in enumerate(cases)], API_EVENTS_SCHEMA)
    known = spark.range(-9, 9)
    checked = check_bodies(posts, known.select(F.col("id").alias("user_id")), known.select(F.col("id").alias("content_id")))
    assert {r["recv_seq"]: r["reason"] for r in checked.collect()} == {k: case[2] for k, case in enumerate(cases)}
