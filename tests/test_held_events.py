"""Events that land before their user or content is known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contentpulse import jobs
from contentpulse.plans import held, warehouse
from contentpulse.runtime import new_work_dir


def day(n: int) -> dt.date:
    return dt.date(2026, 3, n)


def test_held_events_are_stored_with_the_extract_that_supplies_them(spark):
    users = spark.createDataFrame(
        [(1, "users/extract=2026-03-02/a.csv", "1"), (2, "users/extract=2026-03-09/a.csv", "2"),
         (3, "users/extract=2026-03-09/a.csv", "1")], "ingest_seq bigint, src_file string, user_id string")
    for name in ("signup_at", "age_group", "gender", "region", "acquisition_channel"):
        users = users.withColumn(name, F.lit(None).cast("string"))
    contents = spark.createDataFrame(
        [(1, "contents/extract=2026-03-02/a.csv", "7"), (2, "contents/extract=2026-03-16/a.csv", "8")],
        "ingest_seq bigint, src_file string, content_id string")
    for name in ("content_title", "content_category", "content_type", "author_id", "publish_at"):
        contents = contents.withColumn(name, F.lit(None).cast("string"))
    # Event, day of landing, user, content, day of storage.
    cases = [("early", 1, 1, 7, 2), ("known", 4, 1, 7, 4), ("user later", 4, 2, 7, 9), ("both later", 5, 2, 8, 16),
             ("on the day", 9, 2, 7, 9), ("last", 20, 1, 8, 20), ("no user", 4, 99, 7, None), ("no content", 17, 1, 99, None)]
    events = spark.createDataFrame(
        [(name, day(landed), user, content, f"events/dt={day(landed)}/a.csv", k)
         for k, (name, landed, user, content, _) in enumerate(cases)],
        "event_id string, landed_on date, user_id bigint, content_id bigint, src_file string, ingest_seq bigint",
    ).select("*", F.col("landed_on").alias("event_date"), F.col("landed_on").cast("timestamp_ntz").alias("event_ts"),
             F.lit("click").alias("event_type"), F.lit(0).alias("dwell_seconds"),
             *[F.lit("x").alias(c) for c in ("session_id", "device_type", "referrer", "metadata")])
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "held"))
    wh.seed_event_types(spark.createDataFrame(
        [(2, "click", "exposure", None, dt.datetime(2026, 1, 1))],
        "event_type_sk smallint, event_type_code string, event_group string, description string, created_at timestamp_ntz"))
    expected = {(name, day(landed), day(landed), stored and day(stored)) for name, landed, _, _, stored in cases}
    first = held.replay_held_events(wh, users, contents, events).collect()
    assert len(first) == len(cases) and {tuple(r) for r in first} == expected
    # A repeated load of the last files changes nothing.
    held.load_period(wh, events.where(F.col("landed_on") >= F.lit(day(16))), day(16))
    assert wh.facts().count() == 6 and wh.held_events.read().count() == 2


def test_replay_stores_what_one_load_of_everything_stores(spark, small_dir):
    found = jobs.replay_held_events(spark, small_dir)
    tables = jobs.warehouse_tables(spark, small_dir)
    known = (
        tables["F"].select("event_id", "user_id", "content_id")
        .join(tables["U"].select("user_id", F.to_date("created_at").alias("u")), "user_id")
        .join(tables["C"].select("content_id", F.to_date("created_at").alias("c")), "content_id")
    )
    compared = found.join(known, "event_id", "left").select("stored_on", F.greatest("u", "c").alias("supplied"), "landed_on").collect()
    assert len(compared) == found.count() == tables["E"].count()
    assert all(r["stored_on"] == (r["supplied"] and max(r["supplied"], r["landed_on"])) for r in compared)
    assert any(r["stored_on"] and r["stored_on"] > r["landed_on"] for r in compared)
