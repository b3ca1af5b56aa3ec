"""Idempotent loads, the daily cycle, and the intake stream against batch and brute-force results."""

from __future__ import annotations

import datetime as dt
import json
import re
import tempfile

from pyspark.sql import functions as F

from contentpulse.functions.text import path_date
from contentpulse.operators import cleansing
from contentpulse.plans import kpis, marts, warehouse
from contentpulse.sources.landing import read_table
from contentpulse.sources.published import PublishedTables
from contentpulse.streaming import live
from contentpulse.streaming.intake import API_EVENTS_SCHEMA, check_bodies


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix)


def _load(spark, landing, wh):
    return dict(
        (r["stage"], r["rows"])
        for r in warehouse.load_warehouse(
            spark, wh, read_table(spark, landing, "user_extracts"), read_table(spark, landing, "content_extracts"),
            read_table(spark, landing, "event_logs"), read_table(spark, landing, "event_type_codes"),
        ).collect()
    )


def test_loading_twice_stores_nothing_new(spark, small_dir):
    wh = warehouse.Warehouse(spark, _fresh("wh-"))
    first = _load(spark, small_dir, wh)
    keys = {r["user_id"]: (r["user_sk"], r["created_at"]) for r in wh.dim_users.read().collect()}
    facts_before = wh.fact_table().count()
    second = _load(spark, small_dir, wh)
    assert first["inserted_events"] == first["mapped_events"] > 0
    assert second["inserted_events"] == 0 and wh.fact_table().count() == facts_before
    assert {r["user_id"]: (r["user_sk"], r["created_at"]) for r in wh.dim_users.read().collect()} == keys
    assert first["clean_events"] + wh.event_rejects.read().count() == first["raw_events"]


def test_daily_cycle_equals_one_mart_over_stored_facts(spark, small_dir):
    raw = read_table(spark, small_dir, "event_logs")
    days = warehouse.landing_dates(raw)[:4]
    wh = warehouse.Warehouse(spark, _fresh("wh-"))
    wh.merge_users(cleansing.clean_users(read_table(spark, small_dir, "user_extracts")))
    wh.merge_contents(cleansing.clean_contents(read_table(spark, small_dir, "content_extracts")))
    wh.seed_event_types(read_table(spark, small_dir, "event_type_codes"))
    wh.register_event_types(cleansing.clean_events(raw))
    for day in days:
        warehouse.daily_cycle(wh, raw, day)
    before = sorted(wh.mart().collect(), key=repr)
    rerun = warehouse.daily_cycle(wh, raw, days[1]).collect()
    assert all(r["inserted"] == 0 for r in rerun)
    assert sorted(wh.mart().collect(), key=repr) == before
    expected = marts.mart_content_daily(wh.fact_table()).collect()
    got = wh.mart().select(*marts.MART_COLUMNS).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))
    first_day_rows = wh.mart().where(F.col("created_at") == F.lit(dt.datetime.combine(days[0] + dt.timedelta(days=1), dt.time())))
    assert first_day_rows.count() > 0





def _python_reason(body, users, contents):
    try:
        obj = json.loads(body.strip(), parse_constant=lambda _: (_ for _ in ()).throw(ValueError()))
    except ValueError:
        return "bad_json"
    if not isinstance(obj, dict):
        return "bad_json"
    for f in ("event_ts", "user_id", "session_id", "content_id", "event_type"):
        if obj.get(f) is None:
            return "missing_field"

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool)

    ts = obj["event_ts"]
    good = isinstance(ts, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", ts) is not None
    if good:
        try:
            dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            good = False
    good = good and is_int(obj["user_id"]) and is_int(obj["content_id"])
    good = good and isinstance(obj["session_id"], str) and isinstance(obj["event_type"], str)
    if "dwell_seconds" in obj:
        good = good and is_int(obj["dwell_seconds"])
    for f in ("device_type", "referrer"):
        if f in obj:
            good = good and isinstance(obj[f], str)
    if "metadata" in obj:
        meta = obj["metadata"]
        if isinstance(meta, str):
            try:
                json.loads(meta.strip(), parse_constant=lambda _: (_ for _ in ()).throw(ValueError()))
            except ValueError:
                good = False
        else:
            good = False
    if not good:
        return "bad_value"
    if obj["user_id"] not in users:
        return "unknown_user"
    if obj["content_id"] not in contents:
        return "unknown_content"
    return None


def test_intake_agrees_with_python_validation(spark, medium_dir):
    users = warehouse.Warehouse(spark, _fresh("wh-"))
    u = users.merge_users(cleansing.clean_users(read_table(spark, medium_dir, "user_extracts")))
    c = users.merge_contents(cleansing.clean_contents(read_table(spark, medium_dir, "content_extracts")))
    bodies = read_table(spark, medium_dir, "api_events")
    got = {r["recv_seq"]: r["reason"] for r in check_bodies(bodies, u, c).select("recv_seq", "reason").collect()}
    known_users = {r[0] for r in u.select("user_id").collect()}
    known_contents = {r[0] for r in c.select("content_id").collect()}
    expected = {r["recv_seq"]: _python_reason(r["body"], known_users, known_contents) for r in bodies.collect()}
    assert got == expected


def test_stream_restart_equals_batch(spark, small_dir):
    wh = warehouse.Warehouse(spark, _fresh("wh-"))
    users = wh.merge_users(cleansing.clean_users(read_table(spark, small_dir, "user_extracts")))
    contents = wh.merge_contents(cleansing.clean_contents(read_table(spark, small_dir, "content_extracts")))
    bodies = read_table(spark, small_dir, "api_events")
    landing = _fresh("bodies-")
    third = bodies.select(F.max("recv_seq")).first()[0] // 3 + 1
    parts = [bodies.where(F.col("recv_seq") < third), bodies.where(F.col("recv_seq").between(third, 2 * third - 1)),
             bodies.where(F.col("recv_seq") >= 2 * third)]
    tables = live.LiveTables(_fresh("live-"))
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{landing}/part-{i}")
    keep = dict(keep_dau=True, keep_latest=True, keep_mart=True, max_files_per_trigger=1)
    live.run_intake_stream(spark, f"{landing}/*/*.parquet", users, contents, tables, **keep)
    parts[2].coalesce(1).write.parquet(f"{landing}/part-2")
    live.run_intake_stream(spark, f"{landing}/*/*.parquet", users, contents, tables, **keep)
    live.run_intake_stream(spark, f"{landing}/*/*.parquet", users, contents, tables, **keep)

    checked = check_bodies(bodies, users, contents)
    accepted = checked.where("reason IS NULL")
    assert live.accepted_table(spark, tables).count() == accepted.count()
    assert live.accepted_table(spark, tables).count() + live.rejects_table(spark, tables).count() == bodies.count()
    batch_dau = sorted(map(tuple, kpis.dau(accepted).collect()))
    assert sorted(map(tuple, live.dau_table(spark, tables).collect())) == batch_dau
    latest = [tuple(r) for r in live.latest_table(spark, tables).collect()]
    assert latest == sorted(batch_dau, reverse=True)[:30]
    batch_mart = sorted(map(tuple, marts.mart_content_daily(accepted).collect()))
    assert sorted(map(tuple, live.mart_table(spark, tables).collect())) == batch_mart


def test_file_loads_are_idempotent(spark, small_dir):
    raw = read_table(spark, small_dir, "event_logs")
    wh = warehouse.Warehouse(spark, _fresh("wh-"))
    wh.merge_users(cleansing.clean_users(read_table(spark, small_dir, "user_extracts")))
    wh.merge_contents(cleansing.clean_contents(read_table(spark, small_dir, "content_extracts")))
    wh.seed_event_types(read_table(spark, small_dir, "event_type_codes"))
    wh.register_event_types(cleansing.clean_events(raw))
    once = {r["src_file"]: (r["attempted"], r["inserted"]) for r in warehouse.load_event_files(wh, raw).collect()}
    again = warehouse.load_event_files(wh, raw.where(path_date("src_file", "dt") <= F.lit(dt.date(2026, 3, 1))))
    assert all(r["inserted"] == 0 for r in again.collect())
    assert all(inserted <= attempted for attempted, inserted in once.values())
    assert wh.fact_table().count() == sum(i for _, i in once.values())
    assert wh.fact_table().select("event_id").distinct().count() == wh.fact_table().count()


def test_replayed_intake_batch_stores_its_rows_once(spark, tmp_path):
    published = PublishedTables(spark, str(tmp_path))
    accepted = spark.createDataFrame([(k, dt.date(2026, 3, 1 + k % 2)) for k in range(6)], "recv_seq bigint, event_date date")
    refused = spark.createDataFrame([(9, "bad_json", "ping")], "recv_seq bigint, reason string, body string")
    live.store_batch(published, accepted.where("recv_seq < 0"), refused, 0)
    # The first attempt was interrupted after it had written some rows.
    published.write(live.ACCEPTED, accepted.where("recv_seq < 4"), "event_date", "batch-1")
    tables = live.LiveTables(str(tmp_path))
    assert live.accepted_table(spark, tables).count() == 0
    for _ in range(2):
        folders = live.store_batch(published, accepted, refused, 1)
        assert sorted(map(live.date_of, folders)) == ["2026-03-01", "2026-03-02"]
    assert sorted(r["recv_seq"] for r in live.accepted_table(spark, tables).collect()) == list(range(6))
    assert live.rejects_table(spark, tables).count() == 2


def test_files_of_a_date_stay_few_over_many_batches(spark, tmp_path):
    published, schema = PublishedTables(spark, str(tmp_path)), "n bigint, day date"
    for k in range(9):
        published.merge_small("t", schema, "day", most=3)
        row = spark.createDataFrame([(k, dt.date(2026, 3, 1))] + [(k, dt.date(2026, 3, 2))] * (k == 0), schema)
        published.publish({"t": published.write("t", row, "day")})
        assert len(published.current()["t"]) <= 5
    assert sorted(r["n"] for r in published.read("t", schema).collect()) == [0, *range(9)]
    # Folders of full size are left alone.
    before = published.current()["t"]
    published.merge_small("t", schema, "day", most=0, full_bytes=1)
    assert published.current()["t"] == before
