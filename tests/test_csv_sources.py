"""Raw CSV drops: quoting, landing order, required columns, and the CSV file stream."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from contentpulse.operators import cleansing
from contentpulse.plans import warehouse
from contentpulse.sources.csv_files import lines_of, read_csv_drop, read_raw_csv
from contentpulse.sources.landing import MissingColumnsError
from contentpulse.streaming.file_load import run_event_file_stream

# Made-up drop: ids, names and JSON cells are invented for the test.
USERS = "user_id,signup_at,age_group,gender,region,acquisition_channel\n1,2026-01-05 10:00:00,20s,F,capital,ad\n2,,30s,,island,push\n"
CONTENTS = "content_id,content_title,content_category,content_type,author_id,publish_at\n7,\"Title, with comma\",news,video,3,2026-01-01 00:00:00\n"
EVENTS = (
    "event_id,event_ts,user_id,content_id,session_id,event_type,dwell_seconds,device_type,referrer,metadata\n"
    "00000000000000000000000000000001,2026-03-01 10:00:00,1,7,s-1,click,0,mobile,search,\"{\"\"category\"\": \"\"news\"\"}\"\n"
    "00000000000000000000000000000001,2026-03-01 10:05:00,2,7,s-2,like,0,mobile,search,{}\n"
    "00000000000000000000000000000002,2026-03-01 10:06:00,2,7,s-2,view_end,45,tablet,push,\"multi\nline\"\n"
)


def _drop(files: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="drop-")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder


def test_csv_drop_keeps_quoting_and_line_order(spark):
    users, contents, events = read_raw_csv(spark, _drop({"users.csv": USERS, "content.csv": CONTENTS, "events.csv": EVENTS}))
    assert contents.collect()[0]["content_title"] == "Title, with comma"
    rows = sorted(events.collect(), key=lambda r: r["ingest_seq"])
    assert rows[0]["metadata"] == '{"category": "news"}' and rows[2]["metadata"] == "multi\nline"
    clean = {r["event_id"]: r for r in cleansing.clean_events(events).collect()}
    assert clean["00000000-0000-0000-0000-000000000001"]["event_type"] == "click"
    assert clean["00000000-0000-0000-0000-000000000002"]["metadata"] == '{"raw":"multi\\nline"}'
    typed = {r["user_id"]: r for r in cleansing.clean_users(users).collect()}
    assert typed[2]["gender"] == "U" and str(typed[2]["signup_at"]) == "2025-01-01 00:00:00"


def test_csv_drop_requires_event_columns_and_contents(spark):
    with pytest.raises(MissingColumnsError):
        read_raw_csv(spark, _drop({"users.csv": USERS, "contents.csv": CONTENTS,
                                   "events.csv": "event_id,event_ts\nx,2026-03-01 10:00:00\n"}))
    with pytest.raises(FileNotFoundError):
        read_raw_csv(spark, _drop({"users.csv": USERS, "events.csv": EVENTS}))


def test_cells_are_found_by_the_header_of_their_file(spark):
    folder = _drop({"a.csv": "id,note,extra\n1,x,\"a, b\"\n2,y\n", "b.csv": "\ufeffnote,id\r\nz,3\r\n,4,surplus\r\n", "c.csv": "", "d.csv": "id\n"})
    found = read_csv_drop(spark, folder).orderBy("ingest_seq").select("id", "note", "extra").collect()
    assert [tuple(r) for r in found] == [("1", "x", "a, b"), ("2", "y", None), ("3", "z", None), ("4", None, None)]
    with pytest.raises(MissingColumnsError):
        read_csv_drop(spark, folder, ("id", "note"))


def _loaded_dimensions(spark) -> warehouse.Warehouse:
    users, contents, _ = read_raw_csv(spark, _drop({"users.csv": USERS, "contents.csv": CONTENTS, "events.csv": EVENTS}))
    wh = warehouse.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.merge_users(cleansing.clean_users(users))
    wh.merge_contents(cleansing.clean_contents(contents))
    wh.seed_event_types(spark.createDataFrame(
        [(1, "click", "exposure", None), (2, "like", "engagement", None), (3, "view_end", "consumption", None)],
        "event_type_sk smallint, event_type_code string, event_group string, description string",
    ).selectExpr("*", "TIMESTAMP_NTZ'2026-02-01 00:00:00' AS created_at"))
    return wh


def test_csv_file_stream_takes_columns_in_any_order(spark):
    wh, landing = _loaded_dimensions(spark), tempfile.mkdtemp(prefix="landing-")
    header = "user_id,content_id,event_type,event_id,event_ts,session_id"
    with open(os.path.join(landing, "log [1].csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n1,7,like,0000000000000000000000000000000a,2026-03-02 10:00:00,s-9\n")
    run_event_file_stream(spark, f"{landing}/*.csv", wh, os.path.join(wh.root, "_stream"), fmt="csv")
    stored = wh.fact_table().collect()
    assert [(r["user_id"], r["event_type"], r["session_id"], r["dwell_seconds"], r["metadata"]) for r in stored] == [(1, "like", "s-9", 0, "{}")]
    with open(os.path.join(landing, "short.csv"), "w", encoding="utf-8") as fh:
        fh.write("user_id,content_id\n2,7\n")
    with pytest.raises(StreamingQueryException, match="lacks required columns"):
        run_event_file_stream(spark, f"{landing}/*.csv", wh, os.path.join(wh.root, "_stream"), fmt="csv")
    assert wh.fact_table().count() == 1


def test_csv_file_stream_loads_each_file_once(spark):
    wh = _loaded_dimensions(spark)
    landing = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(landing, "dt=2026-03-01"))
    with open(os.path.join(landing, "dt=2026-03-01", "part-000.csv"), "w", encoding="utf-8") as fh:
        fh.write(EVENTS)
    checkpoint = os.path.join(wh.root, "_stream")
    run_event_file_stream(spark, f"{landing}/*/*.csv", wh, checkpoint, fmt="csv")
    run_event_file_stream(spark, f"{landing}/*/*.csv", wh, checkpoint, fmt="csv")
    stored = {r["event_id"]: r for r in wh.fact_table().collect()}
    assert set(stored) == {"00000000-0000-0000-0000-000000000001", "00000000-0000-0000-0000-000000000002"}
    assert stored["00000000-0000-0000-0000-000000000001"]["event_type"] == "click"


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_csv_files_are_read_by_many_tasks(spark, tmp_path, ending):
    chance = random.Random(2)
    # Made-up cells with quotes, commas and line breaks, some longer than a split.
    parts = ["a", "b c", ",", '"', "\n", "é", "x" * 300, " "]
    expected = []
    for name in ("a.csv", "b.csv"):
        rows = [[f"{name}-{k}", "".join(chance.choice(parts) for _ in range(chance.randint(0, 9)))] for k in range(300)]
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator=ending)
            writer.writerows([["id", "note"], *rows[:100]])
            file.write(ending)
            writer.writerows(rows[100:])
        expected += rows
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4096")
    try:
        assert lines_of(spark, str(tmp_path)).select("src_file", "_split").distinct().count() > 20
        found = read_csv_drop(spark, str(tmp_path)).orderBy("ingest_seq").collect()
    finally:
        spark.conf.set(setting, before)
    assert [[r["id"], r["note"] or ""] for r in found] == expected
    assert [r["ingest_seq"] % 2**33 for r in found] == [*range(300), *range(300)]
