"""Queries without reference SQL, against brute-force pandas versions on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from contentpulse import jobs

Q4 = Decimal("0.0001")
AS_OF = dt.date(2026, 3, 31)


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    w = jobs.warehouse_tables(spark, medium_dir)
    return {k: w[k].toPandas() for k in ("E", "U", "C", "F")}


def test_churn_rolls_the_rounded_rates_over_rows(spark, medium_dir, tables):
    facts = tables["F"]
    user_days = facts[["user_id", "event_date"]].drop_duplicates()
    active = user_days.groupby("user_id").event_date.apply(set).to_dict()
    daily = []
    for day in sorted(user_days.event_date.unique()):
        users = user_days[user_days.event_date == day].user_id
        back = sum(1 for u in users if any(day < d <= day + dt.timedelta(days=7) for d in active[u]))
        base = len(users)
        daily.append((day, base, back, (Decimal(base - back) / Decimal(base)).quantize(Q4, ROUND_HALF_UP)))
    expected = []
    for i, (day, base, back, rate) in enumerate(daily):
        window = [r[3] for r in daily[max(0, i - 6): i + 1]]
        expected.append((day, base, back, base - back, rate, (sum(window) / len(window)).quantize(Q4, ROUND_HALF_UP)))
    assert sorted(tuple(r) for r in jobs.churn_rate(spark, medium_dir).collect()) == expected


def test_deciles_cut_the_sorted_users_into_ten(spark, medium_dir, tables):
    per = tables["F"].groupby("user_id").agg(days=("event_date", "nunique"), total=("event_id", "count")).reset_index()
    per["mean"] = [(Decimal(t) / Decimal(d)).quantize(Decimal("0.01"), ROUND_HALF_UP) for t, d in zip(per.total, per.days)]
    per = per.sort_values(["mean", "user_id"], ascending=[False, True])
    q, r = divmod(len(per), 10)
    tiles = [i + 1 for i, size in enumerate([q + 1] * r + [q] * (10 - r)) for _ in range(size)]
    got = {row["user_id"]: row["activity_decile"] for row in jobs.user_activity_deciles(spark, medium_dir).collect()}
    assert got == dict(zip(per.user_id, tiles))


def test_user_dimension_takes_the_last_batch(spark, medium_dir, tables):
    batches = jobs.clean_users(spark, medium_dir).toPandas()
    batches["d"] = batches.src_file.str.extract(r"extract=(\d{4}-\d\d-\d\d)")[0]
    batches = batches.sort_values(["d", "src_file"])
    last = batches.groupby("user_id").tail(1).set_index("user_id")
    first = batches.groupby("user_id").head(1).set_index("user_id")
    dim = tables["U"].set_index("user_id")
    assert len(dim) == len(last) and dim.user_sk.is_unique
    for user in last.index:
        assert dim.loc[user, "region"] == last.loc[user, "region"]
        assert dim.loc[user, "acquisition_channel"] == last.loc[user, "acquisition_channel"]
        assert str(dim.loc[user, "created_at"])[:10] == first.loc[user, "d"]
        assert str(dim.loc[user, "updated_at"])[:10] == last.loc[user, "d"]


def test_top_contents_by_viewers_and_by_score(spark, medium_dir, tables):
    events, contents = tables["E"], tables["C"]
    recent = events[(events.event_date >= AS_OF - dt.timedelta(days=6)) & events.content_id.isin(contents.content_id)]
    viewers = recent[recent.event_type.isin(["click", "view_start", "view_end"])]
    uv = viewers.groupby("content_id").user_id.nunique().reset_index(name="uv")
    uv = uv.sort_values(["uv", "content_id"], ascending=[False, True]).head(10)
    got = [(r["content_id"], r["uv"]) for r in jobs.top_content_by_viewers(spark, medium_dir).collect()]
    assert got == list(zip(uv.content_id, uv.uv))
    tenths = {"click": 10, "like": 20, "comment": 30, "share": 40, "bookmark": 15}
    scores = recent.assign(w=recent.event_type.map(tenths).fillna(0)).groupby("content_id").w.sum().reset_index()
    scores = scores.sort_values(["w", "content_id"], ascending=[False, True]).head(20)
    got = [(r["content_id"], r["ranking_score"]) for r in jobs.content_ranking(spark, medium_dir).collect()]
    assert got == [(c, Decimal(int(w)) / 10) for c, w in zip(scores.content_id, scores.w)]


def test_category_top_content_views_ranks(spark, medium_dir, tables):
    facts, contents = tables["F"], tables["C"]
    recent = facts[facts.event_date >= AS_OF - dt.timedelta(days=29)]
    counts = pd.crosstab(recent.content_sk, recent.event_type).reindex(columns=["view", "click", "like", "share"], fill_value=0)
    counts["score"] = counts.view * 10 + counts.click * 20 + counts.like * 30 + counts.share * 40
    merged = counts.reset_index().merge(contents[["content_sk", "content_id", "content_category"]], on="content_sk")
    merged = merged.sort_values(["content_category", "score", "click", "view", "content_id"],
                                ascending=[True, False, False, False, True])
    merged["rank"] = merged.groupby("content_category").cumcount() + 1
    expected = {(r.content_category, r.content_id): r.rank for r in merged[merged["rank"] <= 10].itertuples()}
    got = {(r["content_category"], r["content_id"]): r["rank_in_category"]
           for r in jobs.category_top_content_views(spark, medium_dir).collect()}
    assert got == expected
