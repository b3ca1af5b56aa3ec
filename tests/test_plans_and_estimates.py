"""Plan checks and approximate measures against exact ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contentpulse import jobs

PURE_QUERIES = (
    "clean_events", "event_rejects", "canonicalize_event_ids", "repair_metadata", "dau", "dau_latest", "ctr_daily",
    "dwell_daily", "funnel_daily", "referrer_ctr", "new_vs_returning", "revisit_rate", "mart_content_daily",
    "mart_content_daily_compact", "ctr_daily_from_mart", "top_content_by_viewers", "content_ranking",
    "category_top_content", "category_top_content_completed", "category_engagement", "dwell_by_content_type",
    "approx_dau", "approx_content_daily_viewers", "approx_content_period_viewers", "user_daily_activity",
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.mark.parametrize("name", PURE_QUERIES)
def test_plans_stay_in_the_jvm_without_cartesian_joins(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


def test_landing_scan_reads_only_needed_columns(spark, small_dir):
    plan = jobs.dau(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "metadata" not in scan and "device_type" not in scan


def test_period_viewers_estimate_the_exact_count(spark, medium_dir):
    as_of = dt.date(2026, 3, 31)
    events = jobs.events_table(spark, medium_dir)
    exact = (
        events.where(F.col("event_type").isin("click", "view_start", "view_end"))
        .where(F.col("event_date").between(as_of - dt.timedelta(days=6), as_of))
        .groupBy("content_id").agg(F.countDistinct("user_id").alias("exact"))
    )
    got = jobs.approx_content_period_viewers(spark, medium_dir, as_of, 7).join(exact, "content_id", "full")
    rows = got.collect()
    assert rows and all(r["exact"] is not None and r["viewers_estimate"] is not None for r in rows)
    assert all(abs(r["viewers_estimate"] - r["exact"]) <= max(2, 0.05 * r["exact"]) for r in rows)


def test_approx_dau_and_deciles_within_bounds(spark, medium_dir):
    joined = jobs.approx_dau(spark, medium_dir).join(jobs.dau(spark, medium_dir), "event_date", "full").collect()
    assert all(abs(r["dau_estimate"] - r["dau"]) <= max(2, 0.05 * r["dau"]) for r in joined)
    approx = {r["user_id"]: r for r in jobs.approx_activity_deciles(spark, medium_dir).collect()}
    exact = {r["user_id"]: r for r in jobs.user_activity_deciles(spark, medium_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[u]["activity_decile"] - exact[u]["activity_decile"]) <= 1 for u in exact)
    by_mean = sorted(approx.values(), key=lambda r: -r["avg_events_per_active_day"])
    for a, b in zip(by_mean, by_mean[1:]):
        if a["avg_events_per_active_day"] > b["avg_events_per_active_day"]:
            assert a["activity_decile"] <= b["activity_decile"]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from contentpulse.operators import cleansing
    from contentpulse.plans import marts, retention
    from contentpulse.sources.landing import read_table

    raw = read_table(spark, small_dir, "event_logs")
    results = []
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions, split in ((3, 1), (23, 11)):
            spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
            events = cleansing.clean_events(raw.repartition(split))
            results.append((
                sorted(map(tuple, marts.mart_content_daily(events).collect())),
                sorted(map(tuple, retention.revisit_rate(events).collect())),
                sorted(map(tuple, cleansing.event_rejects(raw.repartition(split)).collect())),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
