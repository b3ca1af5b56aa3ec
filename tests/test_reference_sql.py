"""Spark jobs against independent DuckDB formulations, on the sf0.01 landing tables."""

from __future__ import annotations

import pytest

from contentpulse import jobs
from contentpulse.operators.cleansing import (
    CANONICALIZE_EVENT_IDS_SQL,
    CLEAN_EVENTS_SQL,
    EVENT_REJECTS_SQL,
    REPAIR_METADATA_SQL,
    with_clean_events_sql,
    with_dimension_sql,
)
from contentpulse.plans import kpis, marts, rankings, report, retention

from tests.conftest import duck, same_rows

CASES = {
    "dau": (jobs.dau, kpis.DAU_SQL),
    "ctr_daily": (jobs.ctr_daily, kpis.CTR_DAILY_SQL),
    "dwell_daily": (jobs.dwell_daily, kpis.DWELL_DAILY_SQL),
    "funnel_daily": (jobs.funnel_daily, kpis.FUNNEL_DAILY_SQL),
    "referrer_ctr": (jobs.referrer_ctr, kpis.REFERRER_CTR_SQL),
    "user_daily_activity": (jobs.user_daily_activity, retention.USER_DAILY_ACTIVITY_SQL),
    "new_vs_returning": (jobs.new_vs_returning, retention.NEW_VS_RETURNING_SQL),
    "revisit_rate": (jobs.revisit_rate, retention.REVISIT_RATE_SQL),
    "mart_content_daily": (jobs.mart_content_daily, marts.MART_CONTENT_DAILY_SQL),
    "dau_latest": (jobs.dau_latest, kpis.DAU_LATEST_SQL),
    "mart_content_daily_compact": (jobs.mart_content_daily_compact, marts.MART_CONTENT_DAILY_COMPACT_SQL),
    "ctr_daily_from_mart": (jobs.ctr_daily_from_mart, marts.CTR_DAILY_FROM_MART_SQL),
    "daily_kpi_report": (jobs.daily_kpi_report, report.DAILY_KPI_REPORT_SQL),
}
RAW_CASES = {
    "canonicalize_event_ids": (jobs.canonicalize_event_ids, CANONICALIZE_EVENT_IDS_SQL),
    "repair_metadata": (jobs.repair_metadata, REPAIR_METADATA_SQL),
    "event_rejects": (jobs.event_rejects, EVENT_REJECTS_SQL),
}


def test_clean_events_matches_reference(spark, medium_dir):
    got = jobs.clean_events(spark, medium_dir).collect()
    ref = duck(medium_dir, CLEAN_EVENTS_SQL)
    # Wrapped metadata may differ in spacing and escaping; compare it parsed.
    import json

    def key(r):
        r = tuple(r)
        return r[:-1] + (json.dumps(json.loads(r[-1]), sort_keys=True),)

    same_rows([key(r) for r in got], [key(r) for r in ref])


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference(spark, medium_dir, name):
    job, sql = CASES[name]
    same_rows(job(spark, medium_dir).collect(), duck(medium_dir, with_clean_events_sql(sql)))


@pytest.mark.parametrize("name", sorted(RAW_CASES))
def test_raw_row_query_matches_reference(spark, medium_dir, name):
    job, sql = RAW_CASES[name]
    same_rows(job(spark, medium_dir).collect(), duck(medium_dir, sql))


DIMENSION_CASES = {
    "dwell_by_content_type": (jobs.dwell_by_content_type, kpis.DWELL_BY_CONTENT_TYPE_SQL),
    "category_engagement": (jobs.category_engagement, kpis.CATEGORY_ENGAGEMENT_SQL),
    "top_content_by_viewers": (jobs.top_content_by_viewers, rankings.TOP_CONTENT_BY_VIEWERS_SQL),
    "content_ranking": (jobs.content_ranking, rankings.CONTENT_RANKING_SQL),
    "category_top_content": (jobs.category_top_content, rankings.CATEGORY_TOP_CONTENT_SQL),
    "category_top_content_completed": (jobs.category_top_content_completed, rankings.CATEGORY_TOP_CONTENT_COMPLETED_SQL),
    "cohort_d1_retention": (jobs.cohort_d1_retention, retention.COHORT_D1_RETENTION_SQL),
}


@pytest.mark.parametrize("name", sorted(DIMENSION_CASES))
def test_dimension_query_matches_reference(spark, medium_dir, name):
    job, sql = DIMENSION_CASES[name]
    same_rows(job(spark, medium_dir).collect(), duck(medium_dir, with_dimension_sql(sql)))
