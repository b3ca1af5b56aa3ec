"""Runnable jobs: each takes (spark, landing_dir) and returns a DataFrame.

`landing_dir` holds the landing tables as Parquet (user_extracts.parquet,
content_extracts.parquet, event_logs.parquet, api_events.parquet,
event_type_codes.parquet). The functions here only wire landing tables to the
operators and plans; the work itself lives in those modules.

Shared derived tables:
    E  clean_events(event_logs)                                  canonical events
    U  merge_dim_users(clean_users(user_extracts))               user dimension
    C  merge_dim_contents(clean_contents(content_extracts))      content dimension
    T  register_event_types(event_type_codes, E)                 event-type dimension
    F  resolve_event_keys(E, U, C, T)                            warehouse facts
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from contentpulse.functions.text import path_date
from contentpulse.operators import cleansing, dimensions, facts
from contentpulse.plans import approx, bitmaps, churn, combined, held, journeys, kpis, marts, quality, rankings, report, retention, segments, upkeep, warehouse
from contentpulse.runtime import checkpoint_root, new_work_dir
from contentpulse.sources.landing import read_table, stream_path
from contentpulse.sources.published import PublishedTables
from contentpulse.sources.storage import rebalanced
from contentpulse.streaming import file_load, live

log = logging.getLogger(__name__)

REGISTRATION_TIME = dt.datetime(2026, 4, 6)


# ---- shared derived tables -------------------------------------------------

def events_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """E: the canonical event table from event_logs."""
    return cleansing.clean_events(read_table(spark, landing_dir, "event_logs"))


def users_dimension(spark: SparkSession, landing_dir: str) -> DataFrame:
    """U: every user extract merged into an empty user dimension."""
    cleaned = cleansing.clean_users(read_table(spark, landing_dir, "user_extracts"))
    return dimensions.merge_dim_users(None, cleaned)


def contents_dimension(spark: SparkSession, landing_dir: str) -> DataFrame:
    """C: every content extract merged into an empty content dimension."""
    cleaned = cleansing.clean_contents(read_table(spark, landing_dir, "content_extracts"))
    return dimensions.merge_dim_contents(None, cleaned)


def event_types_dimension(spark: SparkSession, landing_dir: str, events: DataFrame | None = None) -> DataFrame:
    """T: the seeded event types extended with the types of E."""
    events = events if events is not None else events_table(spark, landing_dir)
    codes = read_table(spark, landing_dir, "event_type_codes")
    return dimensions.register_event_types(codes, events, REGISTRATION_TIME)


# What measures over the facts need of each event.
MEASURED_COLUMNS = ("event_id", "event_ts", "event_date", "user_id", "content_id", "event_type", "dwell_seconds")


def warehouse_tables(spark: SparkSession, landing_dir: str, columns: tuple[str, ...] = MEASURED_COLUMNS) -> dict[str, DataFrame]:
    """E, U, C, T and F with the given event columns.

    E is materialised once in the shared checkpoint folder, because the event-type
    dimension and the facts both read it; T is stored, so that joins know its size.
    """
    checkpoint_root(spark)
    e = events_table(spark, landing_dir).select(*columns).checkpoint(eager=True)
    u = users_dimension(spark, landing_dir)
    c = contents_dimension(spark, landing_dir)
    t = kept(spark, event_types_dimension(spark, landing_dir, e), "event_types")
    return {"E": e, "U": u, "C": c, "T": t, "F": facts.resolve_event_keys(e, u, c, t)}


def kept(spark: SparkSession, df: DataFrame, name: str, *partitions: str) -> DataFrame:
    """df written as a table of this run, and read back from there."""
    path = new_work_dir(spark, name)
    rows = rebalanced(df, *partitions) if partitions else df
    rows.write.partitionBy(*partitions).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# ---- cleansing ----------------------------------------------------------------

def clean_events(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Canonical events: typed columns, defaults, repaired ids and metadata, first row per event id."""
    return kept(spark, events_table(spark, landing_dir), "clean_events")


def clean_users(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed user rows per extract file: invalid ids dropped, defaults applied, first row per user and file."""
    return cleansing.clean_users(read_table(spark, landing_dir, "user_extracts"))


def clean_contents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed content rows per extract file: invalid ids dropped, defaults applied, first row per content and file."""
    return cleansing.clean_contents(read_table(spark, landing_dir, "content_extracts"))


def canonicalize_event_ids(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw and canonical event id of every row with a non-blank id."""
    return cleansing.canonicalize_event_ids(read_table(spark, landing_dir, "event_logs"))


def repair_metadata(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Metadata of every raw event row, repaired so that each value is valid JSON."""
    return cleansing.repair_metadata(read_table(spark, landing_dir, "event_logs"))


def event_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw event rows that cleansing drops, with the first reason that applies."""
    return kept(spark, cleansing.event_rejects(read_table(spark, landing_dir, "event_logs")), "event_rejects")


def user_daily_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Events per (user, date): the shared base of the retention jobs."""
    return kept(spark, retention.user_daily_activity(events_table(spark, landing_dir)), "user_daily_activity")


# ---- dimensions and facts -----------------------------------------------------

def merge_dim_users(spark: SparkSession, landing_dir: str) -> DataFrame:
    """User dimension after merging every extract in file order (type 1, stable keys)."""
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "warehouse"))
    return wh.merge_users(cleansing.clean_users(read_table(spark, landing_dir, "user_extracts")))


def merge_dim_contents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Content dimension after merging every extract in file order (type 1, stable keys)."""
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "warehouse"))
    return wh.merge_contents(cleansing.clean_contents(read_table(spark, landing_dir, "content_extracts")))


def register_event_types(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Seeded event types plus every unseen type of the cleaned events."""
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "warehouse"))
    wh.seed_event_types(read_table(spark, landing_dir, "event_type_codes"))
    return wh.register_event_types(events_table(spark, landing_dir), REGISTRATION_TIME)


def resolve_event_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Facts: cleaned events known to all dimensions, with their surrogate keys."""
    return warehouse_tables(spark, landing_dir, cleansing.EVENT_COLUMNS)["F"]


def orphan_events(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cleaned events whose user or content is missing from the dimensions."""
    orphans = kept(spark, facts.orphan_events(
        events_table(spark, landing_dir), users_dimension(spark, landing_dir), contents_dimension(spark, landing_dir)
    ), "orphan_events")
    log.info("%d events name an unknown user or content", orphans.count())
    return orphans


# ---- KPIs over E ----------------------------------------------------------------

def dau(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct active users per event date."""
    return kpis.dau(events_table(spark, landing_dir))


def dau_latest(spark: SparkSession, landing_dir: str, n: int = 30) -> DataFrame:
    """DAU of the n newest dates with data, newest first."""
    return kpis.dau_latest(events_table(spark, landing_dir), n)


def ctr_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clicks over impressions per event date."""
    return kpis.ctr_daily(events_table(spark, landing_dir))


def dwell_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean non-zero dwell of completed views per date."""
    return kpis.dwell_daily(events_table(spark, landing_dir))


def funnel_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Impression, click and completion counts per date with step rates."""
    return kpis.funnel_daily(events_table(spark, landing_dir))


def referrer_ctr(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All-time click-through per referrer, best first."""
    return kpis.referrer_ctr(events_table(spark, landing_dir))


def dwell_by_content_type(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean non-zero dwell of completed views per content type."""
    return kpis.dwell_by_content_type(events_table(spark, landing_dir), contents_dimension(spark, landing_dir))


def category_engagement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All-time engagements per click by content category."""
    return kpis.category_engagement(events_table(spark, landing_dir), contents_dimension(spark, landing_dir))


def new_vs_returning(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Active users per date split into first-time and returning users."""
    return retention.new_vs_returning(events_table(spark, landing_dir))


def revisit_rate(spark: SparkSession, landing_dir: str, days: int = 7) -> DataFrame:
    """Share of each day's users active again within the next `days` days."""
    return retention.revisit_rate(events_table(spark, landing_dir), days)


def cohort_d1_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Day-1 retention per Monday-based signup week, from first activity."""
    return retention.cohort_d1_retention(events_table(spark, landing_dir), users_dimension(spark, landing_dir))


def top_content_by_viewers(spark: SparkSession, landing_dir: str, as_of: dt.date = rankings.DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """Top n contents of the last seven days by distinct viewers."""
    return rankings.top_content_by_viewers(events_table(spark, landing_dir), contents_dimension(spark, landing_dir), as_of, n)


def content_ranking(spark: SparkSession, landing_dir: str, as_of: dt.date = rankings.DEFAULT_AS_OF, n: int = 20) -> DataFrame:
    """Top n contents of the last seven days by weighted engagement score."""
    return rankings.content_ranking(events_table(spark, landing_dir), contents_dimension(spark, landing_dir), as_of, n)


def category_top_content(spark: SparkSession, landing_dir: str, as_of: dt.date = rankings.DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """Per category, the n best contents of the last thirty days by score, then clicks."""
    return rankings.category_top_content(events_table(spark, landing_dir), contents_dimension(spark, landing_dir), as_of, n)


def category_top_content_completed(spark: SparkSession, landing_dir: str, as_of: dt.date = rankings.DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """Per category top n of the last thirty days, ties broken by completed views."""
    return rankings.category_top_content_completed(
        events_table(spark, landing_dir), contents_dimension(spark, landing_dir), as_of, n
    )


# ---- KPIs over the warehouse facts F --------------------------------------------

def ctr_daily_views(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Warehouse form of daily click-through: clicks over views via the event-type dimension."""
    w = warehouse_tables(spark, landing_dir)
    return kpis.ctr_daily_views(w["F"], w["T"])


def dwell_daily_views(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Warehouse form of daily dwell: mean non-zero dwell of view events."""
    w = warehouse_tables(spark, landing_dir)
    return kpis.dwell_daily_views(w["F"], w["T"])


def churn_rate(spark: SparkSession, landing_dir: str, days: int = 7) -> DataFrame:
    """Seven-day churn per base date from the facts, with a 7-row rolling mean."""
    return retention.churn_rate(warehouse_tables(spark, landing_dir)["F"], days)


def user_activity_deciles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-user activity with region and channel, in ten equal tiles (1 = most active)."""
    w = warehouse_tables(spark, landing_dir)
    return retention.user_activity_deciles(w["F"], w["U"])


def category_top_content_views(spark: SparkSession, landing_dir: str, as_of: dt.date = rankings.DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """Warehouse per-category top n with view-based weights, dwell and rank."""
    w = warehouse_tables(spark, landing_dir)
    return rankings.category_top_content_views(w["F"], w["T"], w["C"], as_of, n)


# ---- marts -------------------------------------------------------------------------

def mart_content_daily(spark: SparkSession, landing_dir: str, wh: warehouse.Warehouse | None = None) -> DataFrame:
    """Daily content mart: exposure, engagement, viewers, dwell and rates per date and content; rows of a mart that `wh` already holds are replaced."""
    wh = wh or warehouse.Warehouse(spark, new_work_dir(spark, "warehouse"))
    return wh.upsert_mart(marts.mart_content_daily(events_table(spark, landing_dir)), REGISTRATION_TIME).select(*marts.MART_COLUMNS)


def mart_content_daily_compact(spark: SparkSession, landing_dir: str, wh: warehouse.Warehouse | None = None) -> DataFrame:
    """Compact daily content mart without per-engagement columns; rows of a mart that `wh` already holds are replaced."""
    wh = wh or warehouse.Warehouse(spark, new_work_dir(spark, "warehouse"))
    built = marts.mart_content_daily_compact(events_table(spark, landing_dir))
    return wh.upsert("mart_content_daily_compact", built, REGISTRATION_TIME).select(*marts.COMPACT_COLUMNS)


def mart_content_daily_dw(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Warehouse content mart keyed by content surrogate key, with completions and bookmarks."""
    w = warehouse_tables(spark, landing_dir)
    return kept(spark, marts.mart_content_daily_dw(w["F"], w["T"], REGISTRATION_TIME), "mart_content_daily_dw", "stat_date")


def ctr_daily_from_mart(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily click-through from the summed counts of the stored mart."""
    return marts.ctr_daily_from_mart(mart_content_daily(spark, landing_dir))


def daily_kpi_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Builds the report, writes it as a table, and returns the stored table."""
    target = new_work_dir(spark, "daily_kpi_report")
    report.daily_kpi_report(events_table(spark, landing_dir)).write.parquet(target)
    return spark.read.parquet(target).select(*report.REPORT_COLUMNS)


def category_daily_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The whole reporting cycle: clean events, facts and the mart are stored, and categories reported per day from the mart."""
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "warehouse"))
    events = clean_events(spark, landing_dir)
    users = wh.merge_users(cleansing.clean_users(read_table(spark, landing_dir, "user_extracts")))
    contents = wh.merge_contents(cleansing.clean_contents(read_table(spark, landing_dir, "content_extracts")))
    wh.seed_event_types(read_table(spark, landing_dir, "event_type_codes"))
    types = wh.register_event_types(events, REGISTRATION_TIME)
    stored = kept(spark, facts.resolve_event_keys(events, users, contents, types), "facts")
    mart = wh.upsert_keyed_mart(marts.mart_content_daily_dw(stored, types, REGISTRATION_TIME), REGISTRATION_TIME)
    return kept(spark, report.category_daily_report(mart, contents), "category_daily_report")


# ---- visits and recommendations -----------------------------------------------------

def content_period_viewers(spark: SparkSession, landing_dir: str, first_date: dt.date = dt.date(2026, 3, 25),
                           last_date: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Exact distinct viewers per content from first_date to last_date, both included."""
    return journeys.content_period_viewers(events_table(spark, landing_dir), first_date, last_date)


def session_journeys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How far each visit to a content got, from impression to completed view and engagement."""
    return kept(spark, journeys.session_journeys(events_table(spark, landing_dir)), "session_journeys")


def next_content(spark: SparkSession, landing_dir: str, n: int = 10) -> DataFrame:
    """For each content, the n contents that users most often click next on the same day."""
    return kept(spark, journeys.next_content(warehouse_tables(spark, landing_dir, cleansing.EVENT_COLUMNS)["F"], n), "next_content")


def user_recommendations(spark: SparkSession, landing_dir: str, n: int = 10) -> DataFrame:
    """For each user, the n contents not clicked yet that readers of the user's contents most often click next."""
    clicks = kept(spark, warehouse_tables(spark, landing_dir)["F"].where(F.col("event_type") == "click"), "clicks")
    following = kept(spark, journeys.next_content(clicks, 10), "next_content")
    return kept(spark, journeys.user_recommendations(clicks, following, n), "user_recommendations")


def segment_daily_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily activity by the region and acquisition channel that each user had at that time."""
    cleaned = cleansing.clean_users(read_table(spark, landing_dir, "user_extracts"))
    history = kept(spark, segments.user_history(cleaned), "user_history")
    return kept(spark, segments.segment_daily_activity(warehouse_tables(spark, landing_dir)["F"], history), "segment_daily_activity")


def churn_risk_scores(spark: SparkSession, landing_dir: str, as_of: dt.date = dt.date(2026, 3, 24)) -> DataFrame:
    """The chance that each user active in the week up to as_of stays away for the week after it."""
    past = warehouse_tables(spark, landing_dir)["F"].where(F.col("event_date") <= F.lit(as_of))
    user_days = kept(spark, retention.user_daily_activity(past), "user_days")
    return kept(spark, churn.churn_risk_scores(user_days, as_of), "churn_risk_scores")


# ---- measures from stored bitmaps ---------------------------------------------------

def _loads_by_date(spark: SparkSession, landing_dir: str) -> list[DataFrame]:
    """The events of the files up to the refresh cut-off, and those of all later files."""
    cleaned = cleansing.finish_events(cleansing.kept_event_rows(read_table(spark, landing_dir, "event_logs")), carry=("src_file",))
    early = F.coalesce(path_date("src_file", "dt") <= F.lit(REFRESH_CUTOFF), F.lit(False))
    events = kept(spark, cleaned.select("event_date", "user_id", "content_id", "event_type", early.alias("early")), "dated_events", "early")
    return [events.where("early"), events.where("NOT early")]


def daily_retention(spark: SparkSession, landing_dir: str, days: int = 7) -> DataFrame:
    """New, returning, revisiting and lost users per date, from stored user calendars that each load adds its days to."""
    tables = PublishedTables(spark, new_work_dir(spark, "calendars"))
    for events in _loads_by_date(spark, landing_dir):
        calendars = bitmaps.add_active_days(tables, events)
    return bitmaps.daily_retention(calendars, days)


def content_reach(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact distinct viewers per content by day, week and month, merged from stored daily viewer sets that each load adds to."""
    tables = PublishedTables(spark, new_work_dir(spark, "viewers"))
    for events in _loads_by_date(spark, landing_dir):
        viewers = bitmaps.add_viewers(tables, events)
    return kept(spark, bitmaps.content_reach(viewers), "content_reach")


# ---- warehouse loads ------------------------------------------------------------

def _load_into(spark: SparkSession, landing_dir: str, wh: warehouse.Warehouse) -> DataFrame:
    """The whole load of one landing folder into `wh`."""
    return warehouse.load_warehouse(
        spark,
        wh,
        read_table(spark, landing_dir, "user_extracts"),
        read_table(spark, landing_dir, "content_extracts"),
        read_table(spark, landing_dir, "event_logs"),
        read_table(spark, landing_dir, "event_type_codes"),
        REGISTRATION_TIME,
    )


def load_warehouse(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Whole load into a fresh warehouse; returns row counts per stage."""
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "warehouse"))
    return _load_into(spark, landing_dir, wh)


def fact_month_partitions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loads a fresh warehouse and reports the month partitions of its fact table."""
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "warehouse"))
    _load_into(spark, landing_dir, wh)
    return facts.fact_month_partitions(wh.fact_table())


def warehouse_with_dimensions(spark: SparkSession, landing_dir: str) -> warehouse.Warehouse:
    """A fresh warehouse holding the merged dimensions and registered event types."""
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "warehouse"))
    wh.merge_users(cleansing.clean_users(read_table(spark, landing_dir, "user_extracts")))
    wh.merge_contents(cleansing.clean_contents(read_table(spark, landing_dir, "content_extracts")))
    wh.seed_event_types(read_table(spark, landing_dir, "event_type_codes"))
    wh.register_event_types(events_table(spark, landing_dir), REGISTRATION_TIME)
    return wh


def append_new_facts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loads every landing file into an empty fact table; attempted and inserted rows per file."""
    wh = warehouse_with_dimensions(spark, landing_dir)
    return warehouse.load_event_files(wh, read_table(spark, landing_dir, "event_logs"))


def daily_incremental_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Runs the daily cycle for every landing date; returns the mart after the last run."""
    wh = warehouse_with_dimensions(spark, landing_dir)
    return warehouse.daily_incremental_run(wh, read_table(spark, landing_dir, "event_logs"))


def replay_held_events(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loads events as their users and contents become known; when each event landed and was stored."""
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "warehouse"))
    kept_rows = cleansing.kept_event_rows(read_table(spark, landing_dir, "event_logs"))
    cleaned = cleansing.finish_events(kept_rows, carry=("src_file", "ingest_seq"))
    events = kept(spark, cleaned.withColumn("landed_on", held.file_date("dt")), "landed_events", "landed_on")
    wh.seed_event_types(read_table(spark, landing_dir, "event_type_codes"))
    wh.register_event_types(events, REGISTRATION_TIME)
    return held.replay_held_events(
        wh, read_table(spark, landing_dir, "user_extracts"), read_table(spark, landing_dir, "content_extracts"), events)


def check_constraints(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Violations per key, not-null, foreign-key and length rule of the warehouse tables."""
    checkpoint_root(spark)
    e = events_table(spark, landing_dir).checkpoint(eager=True)
    return quality.check_constraints(
        users_dimension(spark, landing_dir), contents_dimension(spark, landing_dir),
        event_types_dimension(spark, landing_dir, e), e,
    )


def strict_log_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Strict load into a fresh folder; returns the cells that fail typing."""
    return quality.strict_log_load(
        spark,
        read_table(spark, landing_dir, "user_extracts"),
        read_table(spark, landing_dir, "content_extracts"),
        read_table(spark, landing_dir, "event_logs"),
        new_work_dir(spark, "strict_load"),
    )


REFRESH_BUILT_AT = dt.datetime(2026, 3, 21)
REFRESH_CUTOFF = dt.date(2026, 3, 20)


def refresh_mart(spark: SparkSession, landing_dir: str, dates: list[dt.date] | None = None) -> DataFrame:
    """A mart built from files landed up to the cut-off, then refreshed for `dates`.

    Without dates, those that later files touch are refreshed.
    """
    raw = read_table(spark, landing_dir, "event_logs")
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "warehouse"))
    early = raw.where(path_date("src_file", "dt") <= F.lit(REFRESH_CUTOFF))
    wh.upsert_mart(marts.mart_content_daily(cleansing.clean_events(early)), REFRESH_BUILT_AT)
    events = cleansing.finish_events(cleansing.kept_event_rows(raw), carry=("src_file",))
    if dates is None:
        late_dates = events.where(path_date("src_file", "dt") > F.lit(REFRESH_CUTOFF)).select("event_date").distinct()
        chosen = events.join(late_dates, "event_date", "left_semi").drop("src_file")
    else:
        chosen = events.where(F.col("event_date").isin(dates)).drop("src_file")
    wh.upsert_mart(marts.mart_content_daily(chosen), REGISTRATION_TIME)
    return wh.mart().select(*marts.MART_COLUMNS, "created_at")


ERASED_USERS = (4000001, 4000002, 4000003)
ERASED_AT = dt.datetime(2026, 4, 7)


def loaded_warehouse(spark: SparkSession, landing_dir: str) -> warehouse.Warehouse:
    """A fresh warehouse with dimensions, facts and the mart by surrogate key."""
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "warehouse"))
    _load_into(spark, landing_dir, wh)
    wh.upsert_keyed_mart(marts.mart_content_daily_dw(wh.fact_table(), wh.dim_event_types.read(), REGISTRATION_TIME), REGISTRATION_TIME)
    return wh


def erase_users(spark: SparkSession, landing_dir: str, user_ids: tuple[int, ...] = ERASED_USERS,
                erased_at: dt.datetime = ERASED_AT) -> DataFrame:
    """Removes users and their events from a loaded warehouse; returns the corrected mart."""
    return upkeep.erase_users(loaded_warehouse(spark, landing_dir), user_ids, erased_at)


# ---- streams over posted bodies ----------------------------------------------------

def _run_intake(spark: SparkSession, landing_dir: str, **keep) -> live.LiveTables:
    """Materialise the dimensions, then consume every posted body available."""
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "warehouse"))
    users = wh.merge_users(cleansing.clean_users(read_table(spark, landing_dir, "user_extracts")))
    contents = wh.merge_contents(cleansing.clean_contents(read_table(spark, landing_dir, "content_extracts")))
    tables = live.LiveTables(new_work_dir(spark, "intake"))
    live.run_intake_stream(spark, stream_path(landing_dir, "api_events"), users, contents, tables, **keep)
    return tables


def ingest_event_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Accepted events of the intake stream over all posted bodies."""
    return live.accepted_table(spark, _run_intake(spark, landing_dir))


def api_event_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Refused bodies of the intake stream with their reasons."""
    return live.rejects_table(spark, _run_intake(spark, landing_dir))


def dau_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Live DAU kept by the intake stream, late events counted on their own dates."""
    return live.dau_table(spark, _run_intake(spark, landing_dir, keep_dau=True))


def dau_latest_stream(spark: SparkSession, landing_dir: str, n: int = 30) -> DataFrame:
    """The newest n dates of the live DAU, as served after the last micro-batch."""
    tables = _run_intake(spark, landing_dir, keep_dau=True, keep_latest=True, latest_n=n)
    return live.latest_table(spark, tables)


def mart_content_daily_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Content mart kept current by the intake stream."""
    return live.mart_table(spark, _run_intake(spark, landing_dir, keep_mart=True))


def combined_event_store(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Facts from landing files and accepted posts in one table, with the daily content mart over both."""
    path = new_work_dir(spark, "combined_events")
    combined.store_events(spark, path, combined.FILES, resolve_event_keys(spark, landing_dir))
    events = combined.store_events(spark, path, combined.POSTS, combined.with_post_ids(ingest_event_stream(spark, landing_dir)))
    kept(spark, marts.mart_content_daily(events), "combined_mart", "stat_date")
    return events


def warehouse_kpi_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stores the events of both routes, and reports the daily KPIs from the stored events alone."""
    return kept(spark, report.warehouse_kpi_report(combined_event_store(spark, landing_dir)), "warehouse_kpi_report")


# ---- continuous load of landing files ------------------------------------------------

def _run_file_load(spark: SparkSession, landing_dir: str) -> warehouse.Warehouse:
    """Consume the event log as a file stream into a fresh warehouse."""
    wh = warehouse_with_dimensions(spark, landing_dir)
    file_load.run_event_file_stream(spark, stream_path(landing_dir, "event_logs"), wh, f"{wh.root}/_stream_checkpoint")
    return wh


def event_file_stream_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Facts stored by the continuous file load."""
    return _run_file_load(spark, landing_dir).fact_table()


def stream_event_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed rows that the continuous file load did not store, with their file and the reason."""
    return file_load.quarantined_events(_run_file_load(spark, landing_dir))


def compact_fact_store(spark: SparkSession, landing_dir: str, target_bytes: int = upkeep.TARGET_BYTES) -> DataFrame:
    """Loads every landing file on its own, then merges the small files of each month; files before and after."""
    wh = warehouse_with_dimensions(spark, landing_dir)
    raw = read_table(spark, landing_dir, "event_logs")
    warehouse.load_each_file(wh, raw)
    return upkeep.compact_facts(wh, target_bytes)


# ---- approximate measures -----------------------------------------------------------

def approx_dau(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated DAU from mergeable distinct-count sketches."""
    return approx.approx_dau(events_table(spark, landing_dir))


def approx_content_daily_viewers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated distinct viewers per date and content from sketches."""
    return approx.approx_content_daily_viewers(events_table(spark, landing_dir))


def approx_activity_deciles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Activity deciles from quantile sketches, without a global sort of users."""
    w = warehouse_tables(spark, landing_dir)
    return approx.approx_activity_deciles(w["F"], w["U"])


def approx_content_period_viewers(spark: SparkSession, landing_dir: str, as_of: dt.date = rankings.DEFAULT_AS_OF,
                                  days: int = 7) -> DataFrame:
    """Distinct viewers per content over the last `days` days, merged from daily viewer sketches."""
    daily = approx.content_day_viewer_sketches(events_table(spark, landing_dir))
    return approx.approx_content_period_viewers(kept(spark, daily, "viewer_sketches", "stat_date"), as_of, days)
