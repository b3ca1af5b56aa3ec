"""Published tables, upkeep, user reports and value rules, on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contentpulse.functions.jsonfix import with_repaired_json
from contentpulse.functions.measures import rate_or_zero
from contentpulse.operators import cleansing
from contentpulse.plans import churn, journeys, marts, quality, report, upkeep, warehouse
from contentpulse.sources.id_ledger import IdLedger
from contentpulse.sources.published import PublishedTables
from contentpulse.streaming import file_load, live
from contentpulse.streaming.intake import API_EVENTS_SCHEMA, classify_bodies
from tests.conftest import rows_of

LANDED = ("ingest_seq bigint, src_file string, event_id string, event_ts string, user_id string, content_id string, "
          "session_id string, event_type string, dwell_seconds string")
USERS = ("ingest_seq bigint, src_file string, user_id string, signup_at string, age_group string, gender string, region string, "
         "acquisition_channel string")
CONTENTS = ("ingest_seq bigint, src_file string, content_id string, content_title string, content_category string, content_type string, "
            "author_id string, publish_at string")
TYPES = [(1, "click", "exposure", None), (2, "view", "consumption", None)]


def user(number: int, user_id: int | str, region: str = "island", extract: str = "2026-03-02") -> tuple:
    return (number, f"users/extract={extract}/a.csv", str(user_id), "2026-01-01 00:00:00", "20s", "F", region, "ad")


def landed(number: int, name: str, day: int, user_id: int = 1, content: int = 7, kind: str = "click", month: int = 3, minute: int = 0) -> tuple:
    return (number, f"events/dt=2026-03-{day:02}/a.csv", name, f"2026-{month:02}-{min(day, 28):02} 10:{minute:02}:00", str(user_id), str(content), "s", kind, "3")


@pytest.fixture
def store(spark, tmp_path):
    """A warehouse that knows users 1 to 3 and contents 7 and 8."""
    wh = warehouse.Warehouse(spark, str(tmp_path / "wh"), id_buckets=3)
    wh.merge_users(cleansing.clean_users(spark.createDataFrame([user(k, k) for k in (1, 2, 3)], USERS)))
    rows = [(k, "contents/extract=2026-03-02/a.csv", str(k), "title", "news", "video", "1", "2026-01-01 00:00:00") for k in (7, 8)]
    wh.merge_contents(cleansing.clean_contents(spark.createDataFrame(rows, CONTENTS)))
    wh.seed_event_types(spark.createDataFrame(
        TYPES, "event_type_sk smallint, event_type_code string, event_group string, description string").withColumn(
        "created_at", F.lit(dt.datetime(2026, 2, 1)).cast("timestamp_ntz")))
    return wh


def test_new_facts_are_compared_without_moving_stored_ids(spark, store):
    warehouse.load_event_files(store, spark.createDataFrame([landed(1, "a", 2)], LANDED))
    runs = store.tables.current()[warehouse.FACT_IDS]
    new = spark.range(9).select(F.col("id").cast("string").alias("event_id"))
    plan = store.id_ledger().unseen(new, runs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Broadcast" not in plan and "Bucketed: true" in plan
    assert plan.index("Exchange") < plan.index("Bucketed: true") and "stored_ids" not in plan[plan.index("Exchange"):plan.index("Range")]


@pytest.fixture
def written(monkeypatch):
    """The plans of all facts that are written, and the rows that are added to the ledger of ids."""
    found = {"facts": [], "ids": []}
    write, add = PublishedTables.write, IdLedger.add

    def noted_write(self, table, rows, *rest, **named):
        if table == warehouse.FACTS:
            found["facts"].append((rows._jdf.queryExecution().executedPlan().toString(), named.get("arranged") or len(rest) > 3 and rest[3]))
        return write(self, table, rows, *rest, **named)

    def noted_add(self, rows, run):
        found["ids"].append(rows)
        return add(self, rows, run)

    monkeypatch.setattr(PublishedTables, "write", noted_write)
    monkeypatch.setattr(IdLedger, "add", noted_add)
    return found


def test_many_files_are_loaded_in_one_pass(spark, store, written):
    rows = [landed(k, "a" if k == 4 else f"e{k}", 2 + k, month=2 + k % 2) for k in range(5)] + [landed(9, "a", 9)]
    warehouse.load_each_file(store, spark.createDataFrame(rows, LANDED))
    loads = {r["load_id"]: r["ingest_seq"] for r in store.facts().collect()}
    assert sorted(loads.values()) == [0, 1, 2, 3, 4] and len(written["ids"]) == 1
    assert store.facts_of_load(next(iter(loads))).count() == 1
    warehouse.load_each_file(store, spark.createDataFrame([*rows, landed(10, "new", 10)], LANDED))
    assert sorted(r["ingest_seq"] for r in store.facts().collect()) == [0, 1, 2, 3, 4, 10]


def test_daily_runs_write_all_facts_in_one_pass(spark, store, written):
    # The second file brings a late event of the first day, and the third one repeats an event.
    rows = [landed(1, "a", 2), landed(2, "b", 3), (3, *landed(3, "c", 2)[1:]), landed(4, "b", 4), landed(5, "d", 4, content=8)]
    rows[2] = (3, rows[1][1], *rows[2][2:])
    for _ in range(2):
        mart = warehouse.daily_incremental_run(store, spark.createDataFrame(rows, LANDED))
        assert [(r["stat_date"].day, r["content_id"], r["clicks"], r["created_at"].day) for r in mart.orderBy("stat_date").collect()] == [
            (2, 7, 2, 3), (3, 7, 1, 4), (4, 8, 1, 5)]
    assert len(written["ids"]) == 2 and store.facts().count() == 4


def test_a_later_load_moves_no_stored_ids(spark, store, written):
    for day in (2, 3):
        warehouse.load_event_files(store, spark.createDataFrame([landed(day, f"e{day}", day)], LANDED))
    plan, _ = written["facts"][1]
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_a_first_load_deals_its_rows_once(spark, store, written):
    file_load.load_batch(store, spark.createDataFrame([landed(1, "a", 2), landed(2, "b", 3)], LANDED), 0)
    (plan, arranged), = written["facts"]
    assert arranged and plan.count("Exchange") == 1


def test_erasing_users_moves_no_facts(spark, store, written):
    warehouse.load_event_files(store, spark.createDataFrame([landed(1, "a", 3, 1), landed(2, "b", 3, 2)], LANDED))
    built = dt.datetime(2026, 4, 6)
    store.upsert_keyed_mart(marts.mart_content_daily_dw(store.fact_table(), store.dim_event_types.read(), built), built)
    upkeep.erase_users(store, [1], built)
    plan, arranged = written["facts"][-1]
    assert arranged and "hashpartitioning" not in plan and [r["event_id"] for r in store.facts().collect()] == [
        r["event_id"] for r in store.facts().where("user_id = 2").collect()] != []


def test_rows_left_out_are_compared_with_the_facts_once(spark, store):
    # Of event "a", the first file holds two copies and a broken one; user 9 is unknown.
    rows = [landed(1, "a", 2), landed(2, "a", 2), (3, landed(1, "a", 2)[1], "a", "no time", *landed(1, "a", 2)[4:]),
            landed(4, "b", 2, 9), landed(5, "b", 2, 9), landed(6, None, 2)]
    log = cleansing.validate_events(spark.createDataFrame(rows, LANDED)).checkpoint()
    warehouse.load_event_files(store, spark.createDataFrame(rows, LANDED), "one")
    dims = warehouse.current_dimensions(store)
    left = file_load.left_out_rows(log, store.facts_of_load("one"), dims)
    assert "fact_events" not in left._jdf.queryExecution().toString()
    assert {r["ingest_seq"]: r["reason"] for r in left.collect()} == {
        2: "duplicate_event_id", 3: "bad_event_ts", 4: "unknown_user", 5: "duplicate_event_id", 6: "missing_event_id"}


def test_a_change_that_is_not_published_is_not_seen(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path / "t"))
    schema = "v int, day date"
    days = [dt.date(2026, 3, d) for d in (1, 2)]
    tables.publish({"mart": tables.write("mart", spark.createDataFrame([(1, days[0]), (2, days[1])], schema), "day")})
    again = tables.write("mart", spark.createDataFrame([(5, days[1])], schema), "day")
    assert rows_of(tables.read("mart", schema)) == [(1, days[0]), (2, days[1])]
    tables.replace_partitions("mart", again)
    assert rows_of(tables.read("mart", schema)) == [(1, days[0]), (5, days[1])]
    assert tables.read("other", schema) is None


def test_a_second_build_replaces_mart_rows(spark, store):
    warehouse.load_event_files(store, spark.createDataFrame([landed(1, "a", 2), landed(2, "b", 3)], LANDED))
    first, second = dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 2)
    store.upsert_mart(marts.mart_content_daily(store.fact_table()), first)
    warehouse.load_event_files(store, spark.createDataFrame([landed(3, "c", 3), landed(4, "d", 4)], LANDED))
    mart = store.upsert_mart(marts.mart_content_daily(store.fact_table()), second)
    assert [(r["stat_date"].day, r["clicks"], r["created_at"]) for r in mart.orderBy("stat_date").collect()] == [
        (2, 1, first), (3, 2, first), (4, 1, second)]


@pytest.mark.parametrize("order", [(2, 3, 4), (4, 3, 2), (3, 4, 2)])
def test_order_of_arrival_does_not_change_streamed_facts(spark, store, order):
    # Every file holds event "a", with a time of its own; the one of the earliest file counts.
    for batch, day in enumerate(order):
        rows = [landed(10 * day, "a", day, minute=day, month=3 - day % 2), landed(10 * day + 1, f"own-{day}", day)]
        file_load.load_batch(store, spark.createDataFrame(rows, LANDED), batch)
    stored = {r["ingest_seq"] for r in store.facts().collect()}
    assert stored == {20, 21, 31, 41}
    assert {(r["ingest_seq"], r["reason"]) for r in file_load.quarantined_events(store).collect()} == {(30, "already_stored"), (40, "already_stored")}


def test_compaction_keeps_every_fact_and_runs_once(spark, store):
    rows = [landed(k, f"e{k}", 2 + k, 1 + k % 3, 7 + k % 2, month=2 + k % 2) for k in range(6)]
    warehouse.load_each_file(store, spark.createDataFrame(rows, LANDED))
    before = rows_of(store.facts())
    first = {r["month_start"].month: (r["rows"], r["files_before"], r["files_after"]) for r in upkeep.compact_facts(store).collect()}
    assert first == {2: (3, 3, 1), 3: (3, 3, 1)}
    names = store.tables.files(warehouse.FACTS)
    second = upkeep.compact_facts(store).collect()
    assert all(r["files_before"] == r["files_after"] == 1 for r in second) and store.tables.files(warehouse.FACTS) == names
    assert rows_of(store.facts()) == before and len(before) == 6
    assert [r["inserted"] for r in warehouse.load_event_files(store, spark.createDataFrame(rows[:1], LANDED)).collect()] == [0]


def test_erased_users_leave_all_tables_and_stay_out(spark, store):
    # Content 7 keeps a click of user 2 on the 3rd; on the 4th only user 1 was there.
    log = spark.createDataFrame([landed(1, "a", 3, 1), landed(2, "b", 3, 2), landed(3, "c", 4, 1), landed(4, "d", 5, 2)], LANDED)
    warehouse.load_event_files(store, log)
    built, erased = dt.datetime(2026, 4, 6), dt.datetime(2026, 4, 7)
    store.upsert_keyed_mart(marts.mart_content_daily_dw(store.fact_table(), store.dim_event_types.read(), built), built)
    for _ in range(2):
        mart = upkeep.erase_users(store, [1, 1, 99], erased)
        assert [(r["stat_date"].day, r["clicks"], r["created_at"], r["updated_at"]) for r in mart.orderBy("stat_date").collect()] == [
            (3, 1, built, erased), (5, 1, built, built)]
        assert {r["user_id"] for r in store.dim_users.read().collect()} == {2, 3}
        assert {r["user_id"] for r in store.fact_table().collect()} == {2}
        store.merge_users(cleansing.clean_users(spark.createDataFrame([user(9, 1), user(10, 2)], USERS)))
        warehouse.load_event_files(store, log.union(spark.createDataFrame([landed(5, "new", 6, 1)], LANDED)))


def test_recommendations_add_up_shares(spark):
    clicks = spark.createDataFrame([(1, 10, "click"), (1, 11, "click"), (1, 11, "click"), (2, 12, "click"), (1, 12, "view")],
                                   "user_id bigint, content_id bigint, event_type string")
    following = spark.createDataFrame([(10, 12, "0.2"), (11, 12, "0.1"), (10, 11, "0.5")], "content_id bigint, next_content_id bigint, share string")
    found = journeys.user_recommendations(clicks, following.withColumn("share", F.col("share").cast("decimal(5,4)")), 3)
    assert [(r["user_id"], r["rank"], r["content_id"], str(r["score"]), r["led_by"]) for r in found.collect()] == [(1, 1, 12, "0.3000", 2)]


def test_churn_risk_tells_fading_users_apart_and_reads_no_future(spark):
    as_of, days = dt.date(2026, 3, 24), []
    for k in range(200):
        # Even users come daily; odd ones once every two weeks.
        step = 1 if k % 2 == 0 else 14
        days += [(k, as_of - dt.timedelta(days=d), 1 + k % 3) for d in range(k % 7 if step > 1 else 0, 56, step)]
    schema = "user_id bigint, event_date date, events bigint"
    known = spark.createDataFrame(days, schema)
    risks = {r["user_id"]: r["churn_risk"] for r in churn.churn_risk_scores(known, as_of).collect()}
    assert max(r for k, r in risks.items() if k % 2 == 0) < 0.3 < 0.7 < min(r for k, r in risks.items() if k % 2)
    later = spark.createDataFrame([(k, as_of + dt.timedelta(days=1), 5) for k in range(0, 200, 3)], schema)
    again = {r["user_id"]: r["churn_risk"] for r in churn.churn_risk_scores(known.union(later), as_of).collect()}
    assert again == pytest.approx(risks)
    lone = churn.churn_risk_scores(spark.createDataFrame([(1, as_of, 2)], schema), as_of)
    assert [tuple(r) for r in lone.collect()] == [(1, 0.5)]


def test_kpi_report_over_stored_events(spark):
    first = dt.date(2026, 3, 1)
    rows = [(1, 0, "impression", 0), (1, 0, "click", 0), (1, 0, "click", 0), (2, 0, "view_end", -3), (2, 0, "view_end", 8),
            (1, 7, "view", 5), (2, 8, "view_end", 0), (3, 8, "View", 0)]
    events = spark.createDataFrame([(u, first + dt.timedelta(days=d), t, n) for u, d, t, n in rows],
                                   "user_id bigint, event_date date, event_type string, dwell_seconds int")
    found = {r["event_date"].day: tuple(r)[1:] for r in report.warehouse_kpi_report(events).collect()}
    plain = {day: tuple(None if v is None else float(v) for v in values) for day, values in found.items()}
    assert plain == {1: (5, 2, 1, 0, 2, 2, 2.5, 2, 0, 0.5), 8: (1, 1, 0, 1, 0, None, None, 0, 1, 0), 9: (2, 2, 0, 0, 0, None, None, 1, 1, 0)}


def strict_rows(spark, dwell: str = "3000000000", user_id: str = "1"):
    users = spark.createDataFrame([user(1, user_id)], USERS)
    contents = spark.createDataFrame([(1, "c", "7.0", "t", "news", "video", "x", "2026-01-01 00:00:00")], CONTENTS)
    events = [(*landed(k, f"e{k}", 2)[:-1], dwell if k else None) for k in (1, 0)]
    return users, contents, spark.createDataFrame(events, LANDED)


def test_strict_load_stores_three_tables_or_none(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "strict")
    bad = quality.strict_log_load(spark, *strict_rows(spark, "1.5", "12345678901234567890"), target)
    assert rows_of(bad) == [("event_logs", 1, "dwell_seconds", "1.5"), ("user_extracts", 1, "user_id", "12345678901234567890")]
    tables = PublishedTables(spark, target)
    written = PublishedTables.write

    def stops_at_events(self, table, *rest, **named):
        if table == "fact_user_events":
            raise OSError("disk full")
        return written(self, table, *rest, **named)

    with monkeypatch.context() as patch:
        patch.setattr(PublishedTables, "write", stops_at_events)
        with pytest.raises(OSError):
            quality.strict_log_load(spark, *strict_rows(spark), target)
    assert tables.current() == {}
    for _ in range(2):
        assert quality.strict_log_load(spark, *strict_rows(spark), target).count() == 0
    events = tables.read("fact_user_events", "event_id bigint, user_id bigint, dwell_seconds bigint, event_date date")
    assert rows_of(events.select("event_id", "dwell_seconds")) == [(1, 0), (2, 3000000000), (3, 0), (4, 3000000000)]
    assert tables.read("dim_users", "user_id bigint").count() == tables.read("dim_content", "content_id bigint").count() == 2


def test_values_at_the_edges_of_their_columns(spark):
    cells = ["2147483647", "2147483648", "99999999999999999999", "-1", "12.9", None]
    found = spark.createDataFrame([(c,) for c in cells], "c string").select(cleansing.dwell_from_stripped(F.col("c"))).collect()
    assert [r[0] for r in found] == [2147483647, 0, 0, 0, 12, 0]
    rates = spark.createDataFrame([(2_000_000, 1), (1, 0), (1, 3)], "a bigint, b bigint").select(rate_or_zero("a", "b")).collect()
    assert [str(r[0]) for r in rates] == ["999999.9999", "0.0000", "0.3333"]


def test_repeated_json_keys_are_valid(spark):
    texts = ['{"a":1,"a":2}', '{"a":1,"a":2} x']
    found = with_repaired_json(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "m").collect()
    assert [r["m"] for r in found] == [texts[0], '{"raw":"{\\"a\\":1,\\"a\\":2} x"}']
    # A made-up post that names its user twice; the last one counts.
    body = '{"event_ts": "2026-03-01 10:00:00", "user_id": 1, "user_id": 2, "content_id": 1, "session_id": "s", "event_type": "view"}'
    post = classify_bodies(spark.createDataFrame([(1, None, body)], API_EVENTS_SCHEMA)).first()
    assert (post["reason"], post["user_id"]) == (None, 2)


def test_dau_with_lateness_counts_users_once_and_reports_late_events(spark, tmp_path):
    # Made-up posts: one file a day, each with a user of that day twice and one of the first day.
    body = '{"event_ts": "2026-03-%02d 10:00:00", "user_id": %d, "content_id": 7, "session_id": "s", "event_type": "view"}'
    users, contents = spark.range(9).withColumnRenamed("id", "user_id"), spark.createDataFrame([(7,)], "content_id bigint")
    tables = live.LiveTables(str(tmp_path / "live"))
    late = 0
    for day in range(1, 7):
        posts = [(10 * day + k, None, body % (d, u)) for k, (d, u) in enumerate([(day, 1), (day, 1), (1, day)])] + [(day, None, "ping")]
        spark.createDataFrame(posts, API_EVENTS_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"posts/{day}"))
        late += live.run_dau_stream_with_lateness(spark, str(tmp_path / "posts/*/*.parquet"), users, contents, tables, "2 days")
    # The third day closes the first one, so the events of the three files after it come too late.
    assert late == 3
    assert rows_of(live.dau_within_lateness(spark, tables)) == [(dt.date(2026, 3, 1), 3), *((dt.date(2026, 3, d), 1) for d in range(2, 7))]
