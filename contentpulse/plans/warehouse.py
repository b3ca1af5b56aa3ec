"""The warehouse: dimensions, event types, the fact table, rejects and the content marts.

Layout under one root folder:
    dim_users/v=N, dim_contents/v=N, dim_event_types/v=N   versioned snapshots
    event_rejects/v=N, orphan_events/v=N                   rows left out by the last load
    held_events/v=N                                        events that wait for their user or content
    fact_events/run=LOAD/event_month=YYYY-MM-01/           facts, by load and event month
    fact_ids/run=LOAD/                                     the ids of all facts, in buckets
    <mart>/run=BUILD/stat_date=YYYY-MM-DD/                 content-day marts
    _manifests/                                            which of these folders count
    landing_log/landing_date=YYYY-MM-DD/                   what the files of a daily run touch, by date of the files

Facts, ids and marts are published tables: a load or a refresh shows all of its changes at
once, and one that stops early shows none. Loads are idempotent: a fact whose event_id is
stored in any month is never stored again, so rerunning a load, or a replayed stream
micro-batch, inserts nothing twice. Each stored fact records the landing row it came from
and the load that stored it (src_file, ingest_seq, load_id).
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentpulse.functions.text import path_date
from contentpulse.operators import cleansing, dimensions, facts
from contentpulse.operators.dedup import keep_first
from contentpulse.plans import marts
from contentpulse.runtime import checkpoint_root
from contentpulse.sources.landing import REQUIRED_EVENT_COLUMNS, require_columns
from contentpulse.sources.id_ledger import IdLedger
from contentpulse.sources.published import PublishedTables, label_of, partition_of
from contentpulse.sources.storage import SnapshotTable, rebalanced

log = logging.getLogger(__name__)

STORED_FACTS = (
    "event_id string, event_ts timestamp_ntz, event_date date, user_id bigint, content_id bigint, user_sk bigint, "
    "content_sk bigint, event_type_sk smallint, session_id string, event_type string, dwell_seconds int, device_type string, "
    "referrer string, metadata string, src_file string, ingest_seq bigint, load_id string, event_month date"
)
FACTS, FACT_IDS = "fact_events", "fact_ids"
# Facts that gave way to the same event from an earlier file.
REPLACED = "replaced_facts"
ERASED_USERS, ERASED_SCHEMA = "erased_users", "user_id bigint, erased_at timestamp_ntz"
COMPACTED = "compacted"
DEFAULT_ID_BUCKETS = 16
DEFAULT_LOAD_TIME = dt.datetime(2026, 4, 6)


class Warehouse:
    """id_buckets is the number of buckets for stored ids; it counts when the first facts are stored."""

    KEYED_MART = "mart_content_daily_dw"

    def __init__(self, spark: SparkSession, root: str, id_buckets: int = DEFAULT_ID_BUCKETS):
        self.spark = spark
        checkpoint_root(spark)
        self.root = root.rstrip("/")
        self.tables = PublishedTables(spark, self.root)
        self.id_buckets = id_buckets
        self.dim_users = SnapshotTable(spark, f"{self.root}/dim_users")
        self.dim_contents = SnapshotTable(spark, f"{self.root}/dim_contents")
        self.dim_event_types = SnapshotTable(spark, f"{self.root}/dim_event_types")
        self.event_rejects = SnapshotTable(spark, f"{self.root}/event_rejects")
        self.orphan_events = SnapshotTable(spark, f"{self.root}/orphan_events")
        self.held_events = SnapshotTable(spark, f"{self.root}/held_events")

    # ---- reads ----------------------------------------------------------------
    def facts(self) -> DataFrame | None:
        return self.tables.read(FACTS, STORED_FACTS)

    def facts_of_load(self, load_id: str) -> DataFrame:
        """Facts that one load stored; only its own folders, and compacted ones, are read."""
        folders = [f for f in self.tables.current().get(FACTS, []) if label_of(f) in (load_id, COMPACTED)]
        return self.tables.read_folders(FACTS, folders, STORED_FACTS).where(F.col("load_id") == load_id)

    def fact_table(self) -> DataFrame | None:
        """Stored facts with the columns of resolved events."""
        stored = self.facts()
        return None if stored is None else stored.select(*facts.FACT_COLUMNS)

    def mart(self) -> DataFrame | None:
        return self.tables.read("mart_content_daily", marts.STORED_MART)

    def keyed_mart(self) -> DataFrame | None:
        """The mart by surrogate key."""
        stored = self.tables.read(self.KEYED_MART, marts.STORED_KEYED_MART)
        return None if stored is None else stored.select(*marts.DW_MART_COLUMNS)

    # ---- dimensions -----------------------------------------------------------
    def seed_event_types(self, codes: DataFrame) -> DataFrame:
        current = self.dim_event_types.read()
        return current if current is not None else self.dim_event_types.write(codes)

    def merge_users(self, cleaned: DataFrame) -> DataFrame:
        erased = self.tables.read(ERASED_USERS, ERASED_SCHEMA)
        if erased is not None:
            cleaned = cleaned.join(erased, "user_id", "left_anti")
        return self.dim_users.write(dimensions.merge_dim_users(self.dim_users.read(), cleaned))

    def merge_contents(self, cleaned: DataFrame) -> DataFrame:
        return self.dim_contents.write(dimensions.merge_dim_contents(self.dim_contents.read(), cleaned))

    def register_event_types(self, events: DataFrame, now: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
        current = self.dim_event_types.read()
        merged = dimensions.register_event_types(current, events, now)
        return self.dim_event_types.write(merged)

    # ---- facts ----------------------------------------------------------------
    def id_ledger(self) -> IdLedger:
        buckets = self.tables.current().get("id_buckets", [str(self.id_buckets)])[0]
        return IdLedger(self.spark, f"{self.root}/{FACT_IDS}", int(buckets))

    def append_facts(self, resolved: DataFrame, load_id: str, files: DataFrame | None = None,
                     earliest_file_wins: bool = False, one_per_id: bool = False) -> DataFrame:
        """Store resolved rows whose event_id is not stored yet; return counts per src_file.

        `files` lists the src_file of every input file; a file without a
        resolvable row is then reported with zeros.

        `resolved` carries src_file and ingest_seq next to the fact columns and is
        already first-row-per-event_id within each file; it is read more than once, so
        it should be stored. Across files of the batch the earliest file (date in the path,
        then path; files without a date last) wins, exactly as if the files were loaded one
        after another. Ids are checked against all months, since a replayed event may carry
        a timestamp in another month. With earliest_file_wins, a fact stored from a later file is
        replaced, so that the result does not depend on the order in which files arrive.
        With one_per_id, no two rows of the batch share an event_id, and none are compared.
        """
        tables, ledger = self.tables.current(), self.id_ledger()
        winners, replaced = resolved.withColumn("_file_date", landing_date("src_file")), None
        # First the ledger: its ids stay where they are only if the rows are not dealt by event_id yet.
        if tables.get(FACT_IDS) and earliest_file_wins:
            winners = ledger.compared(winners, tables[FACT_IDS], landing_date)
        elif tables.get(FACT_IDS):
            winners = ledger.unseen(winners, tables[FACT_IDS])
        if not one_per_id:
            winners = keep_first(winners, ["event_id"], ["_file_date", "src_file", "ingest_seq"])
        if tables.get(FACT_IDS) and earliest_file_wins:
            before = F.col("_stored")
            earlier = (F.col("_file_date") < before["d"]) | ((F.col("_file_date") == before["d"]) & (F.col("src_file") < before["f"]))
            winners = winners.where(before.isNull() | earlier).checkpoint(eager=True)
            replaced = winners.where(before.isNotNull()).select("event_id", before["m"].alias("event_month"))
        new = winners.select(*facts.FACT_COLUMNS, "src_file", "ingest_seq", F.lit(load_id).alias("load_id"),
                             F.trunc("event_date", "month").alias("event_month"))
        # Without a ledger to compare with, rows come in parts of suitable size; its buckets may hold few rows each.
        folders = self.tables.write(FACTS, new, "event_month", load_id, ("event_date", "content_id"), arranged=not tables.get(FACT_IDS))
        run = f"{load_id}.{new_load_id()}"
        ledger.add(self.tables.read_folders(FACTS, folders, STORED_FACTS), run)
        added, removed = {FACTS: folders, FACT_IDS: [run]}, {}
        if replaced is not None and not replaced.isEmpty():
            kept, old, gone = self.facts_without(replaced, replaced.select("event_id").distinct())
            added, removed = {**added, FACTS: folders + kept, REPLACED: self.tables.write(REPLACED, gone)}, {FACTS: old}
        if "id_buckets" not in tables:
            added["id_buckets"] = [str(ledger.buckets)]
        self.tables.publish(added, removed)
        attempted = resolved.groupBy("src_file").agg(F.count("*").alias("attempted"))
        inserted = self.facts_of_load(load_id).groupBy("src_file").agg(F.count("*").alias("inserted"))
        every = attempted.select("src_file") if files is None else files.select("src_file").distinct()
        return every.join(attempted, "src_file", "left").join(inserted, "src_file", "left").select(
            "src_file", F.coalesce("attempted", F.lit(0)).cast("long").alias("attempted"), F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted")
        )

    def facts_without(self, gone: DataFrame, keys: DataFrame, arranged: bool = False) -> tuple[list[str], list[str], DataFrame]:
        """Writes the months of some facts (event_month) anew without them; `keys` has one column that tells them from all others.

        With `arranged`, the files that are read decide how the rows are dealt to new ones, and no row moves. Returns the new folders, those that they replace, and the facts that are left out. Their
        ids stay in the ledger.
        """
        months = {f"event_month={r[0]}" for r in gone.select("event_month").distinct().collect()}
        old = [f for f in self.tables.current().get(FACTS, []) if partition_of(f) in months]
        rows = self.tables.read_folders(FACTS, old, STORED_FACTS)
        others = rows.join(keys, keys.columns, "left_anti").select(rows.columns)
        kept = self.tables.write(FACTS, others, "event_month", COMPACTED, ("event_date", "content_id"), arranged)
        return kept, old, rows.join(keys, keys.columns, "left_semi").select(rows.columns)

    def stage_loads(self, resolved: DataFrame, load_id: Column) -> dict[str, dict[str, list[str]]]:
        """Write the new facts of several loads in one pass; what to publish for each load, by load id.

        `load_id` names the load of each row; the ids must be new ones. An event that several files hold belongs to the
        earliest of them, so the loads store what they would store one after another in the order of their files. Nobody
        sees the facts of a load, nor are their ids taken, before the load is published.
        """
        tables, ledger = self.tables.current(), self.id_ledger()
        unseen = ledger.unseen(resolved, tables[FACT_IDS]) if tables.get(FACT_IDS) else resolved
        new = keep_first(unseen.withColumn("_file_date", landing_date("src_file")), ["event_id"], ["_file_date", "src_file", "ingest_seq"])
        run = F.concat("load_id", F.lit(f".{new_load_id()}"))
        rows = new.select(*facts.FACT_COLUMNS, "src_file", "ingest_seq", load_id.alias("load_id"),
                          F.trunc("event_date", "month").alias("event_month")).withColumn("run", run)
        folders = self.tables.write_runs(FACTS, rows, "event_month", ("event_date", "content_id"))
        ledger.add(self.tables.read_folders(FACTS, [f for own in folders.values() for f in own], STORED_FACTS), run)
        buckets = {} if "id_buckets" in tables else {"id_buckets": [str(ledger.buckets)]}
        return {label_of(f"run={name}"): {FACTS: own, FACT_IDS: [name], **buckets} for name, own in folders.items()}

    # ---- marts ------------------------------------------------------------------
    def upsert(self, mart: str, recomputed: DataFrame, now: dt.datetime, keys: tuple[str, ...] = ("stat_date", "content_id")) -> DataFrame:
        """Put recomputed content-day rows into a mart, and return the stored mart.

        Only their dates are written, and they replace the old ones all at once.
        """
        fresh = recomputed.checkpoint(eager=True)
        # One date per day that was recomputed: a list as long as the calendar.
        dates = {f"stat_date={r[0]}" for r in fresh.select("stat_date").distinct().collect()}
        schema, stored = marts.stored_schema(recomputed), self.tables.current().get(mart)
        same_days = None if stored is None else self.tables.read_folders(mart, [f for f in stored if partition_of(f) in dates], schema)
        merged = marts.upsert_mart(same_days, fresh, now, keys)
        self.tables.replace_partitions(mart, self.tables.write(mart, merged, "stat_date"))
        return self.tables.read(mart, schema)

    def upsert_mart(self, recomputed: DataFrame, now: dt.datetime) -> DataFrame:
        return self.upsert("mart_content_daily", recomputed, now)

    def upsert_keyed_mart(self, recomputed: DataFrame, now: dt.datetime) -> DataFrame:
        """The same for the mart by surrogate key."""
        return self.upsert(self.KEYED_MART, recomputed, now, ("stat_date", "content_sk")).select(*recomputed.columns)


def landing_date(path: str) -> Column:
    """Date in the path of a landing file; files without one come after all others."""
    return F.coalesce(path_date(path, "dt"), F.lit(dt.date.max))


def new_load_id() -> str:
    return uuid.uuid4().hex


def resolved_by_file(raw_events: DataFrame, users: DataFrame, contents: DataFrame, event_types: DataFrame) -> DataFrame:
    """Each landing file cleansed on its own and resolved against the dimensions."""
    per_file = cleansing.clean_events_by_file(raw_events)
    return facts.resolve_event_keys(per_file, users, contents, event_types, carry=("src_file", "ingest_seq"))


def load_warehouse(
    spark: SparkSession,
    warehouse: Warehouse,
    user_rows: DataFrame,
    content_rows: DataFrame,
    event_rows: DataFrame,
    event_type_codes: DataFrame,
    now: dt.datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """The whole batch load; returns one row per stage with its row count."""
    require_columns(event_rows, REQUIRED_EVENT_COLUMNS, "event input")
    # Each row is parsed once; the kept and the refused rows both come from here.
    checked = cleansing.validate_events(event_rows).checkpoint(eager=True)
    # E with the landing position of each kept row, materialised once: the
    # event types, the orphans, the facts and the counts all read it.
    origin = ("src_file", "ingest_seq")
    events_with_origin = cleansing.finish_events(cleansing.first_valid_events(checked), carry=origin).checkpoint(eager=True)
    events = events_with_origin.drop(*origin)
    users = warehouse.merge_users(cleansing.clean_users(user_rows))
    contents = warehouse.merge_contents(cleansing.clean_contents(content_rows))
    warehouse.seed_event_types(event_type_codes)
    types = warehouse.register_event_types(events, now)
    warehouse.event_rejects.write(cleansing.refused_events(checked))
    warehouse.orphan_events.write(facts.orphan_events(events, users, contents))
    # The whole input is one batch of files: the first kept row per event id wins.
    resolved_with_origin = facts.resolve_event_keys(events_with_origin, users, contents, types, carry=origin).checkpoint(eager=True)
    per_file = warehouse.append_facts(resolved_with_origin, new_load_id(), one_per_id=True)
    totals = per_file.agg(F.sum("attempted").alias("a"), F.sum("inserted").alias("i")).first()
    counts = [
        ("raw_users", user_rows.count()),
        ("dim_users", users.count()),
        ("raw_contents", content_rows.count()),
        ("dim_contents", contents.count()),
        ("raw_events", checked.count()),
        ("clean_events", events.count()),
        ("mapped_events", int(totals["a"] or 0)),
        ("inserted_events", int(totals["i"] or 0)),
    ]
    return spark.createDataFrame(counts, "stage string, rows bigint")


def current_dimensions(warehouse: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    return warehouse.dim_users.read(), warehouse.dim_contents.read(), warehouse.dim_event_types.read()


def load_event_files(warehouse: Warehouse, raw_events: DataFrame, load_id: str | None = None) -> DataFrame:
    """Append landing files to the fact table against the current dimensions; counts per file."""
    resolved = resolved_by_file(raw_events, *current_dimensions(warehouse)).checkpoint(eager=True)
    return warehouse.append_facts(resolved, load_id or new_load_id(), raw_events)


def load_each_file(warehouse: Warehouse, raw_events: DataFrame) -> None:
    """Load landing files in the order of their dates, each as a load of its own with data files of its own.

    The facts of all files are written in one pass, and the loads are published together.
    """
    resolved = resolved_by_file(raw_events.where("src_file IS NOT NULL"), *current_dimensions(warehouse))
    loads = warehouse.stage_loads(resolved, F.concat(F.lit(f"{new_load_id()}-"), F.md5("src_file")))
    added = {table: [f for load in loads.values() for f in load[table]] for table in (FACTS, FACT_IDS)}
    warehouse.tables.publish({**next(iter(loads.values()), {}), **added})


def daily_cycle(warehouse: Warehouse, raw_events: DataFrame, day: dt.date,
                dims: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """One day's run: load that day's landing files, then refresh the mart rows they touched.

    The run happens at midnight after the landing date; rerunning a day stores nothing new and
    leaves the mart's measures as they are. The rows to refresh come from the files, not from
    what this run stored, so a run repeated after an interruption refreshes what the first one
    left out. Only the months of those rows are read back.
    """
    day_files = raw_events.where(path_date("src_file", "dt") == F.lit(day))
    resolved = resolved_by_file(day_files, *(dims or current_dimensions(warehouse))).checkpoint(eager=True)
    counts = warehouse.append_facts(resolved, daily_load_id(day), day_files)
    refresh_touched(warehouse, resolved.select("event_date", "content_id").distinct(), day)
    return counts


def daily_load_id(day: dt.date) -> str:
    return f"daily-{day.isoformat()}-{new_load_id()}"


def refresh_touched(warehouse: Warehouse, touched: DataFrame, day: dt.date) -> None:
    """Compute the mart rows (event_date, content_id) that the day's files touched again from all stored facts.

    Only facts of these dates are read; they lie together in the files of their month.
    """
    # One date per day with events in the files: a list as long as the calendar.
    dates = [r[0] for r in touched.select("event_date").distinct().collect()]
    months = {f"event_month={d.replace(day=1)}" for d in dates}
    folders = [f for f in warehouse.tables.current().get(FACTS, []) if partition_of(f) in months]
    stored = warehouse.tables.read_folders(FACTS, folders, STORED_FACTS).where(F.col("event_date").isin(dates))
    affected = stored.join(touched, ["event_date", "content_id"], "left_semi").select(*facts.FACT_COLUMNS)
    warehouse.upsert_mart(marts.mart_content_daily(affected), dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))


def landing_dates(raw_events: DataFrame) -> list[dt.date]:
    """The landing dates named in the file paths, oldest first (one per day: a calendar-sized list)."""
    rows = raw_events.select(path_date("src_file", "dt").alias("d")).distinct().where("d IS NOT NULL").collect()
    return sorted(r["d"] for r in rows)


def log_by_landing_date(warehouse: Warehouse, raw_events: DataFrame) -> DataFrame:
    """Rows of the log stored once, partitioned by the date in their file paths."""
    path = f"{warehouse.root}/landing_log/{new_load_id()}"
    dated = raw_events.withColumn("landing_date", path_date("src_file", "dt"))
    rebalanced(dated, "landing_date").write.partitionBy("landing_date").parquet(path)
    return warehouse.spark.read.schema(dated.schema).parquet(path)


def daily_incremental_run(warehouse: Warehouse, raw_events: DataFrame) -> DataFrame:
    """Run the daily cycle for every landing date in order; returns the mart after the last run.

    All files are cleansed and resolved together, and the facts of all days written in one pass. Each
    day's run then publishes its own facts and refreshes the mart rows that its files touched, from the
    facts published so far. Files without a date in their path belong to no day; their rows are counted
    in a warning.
    """
    dated = raw_events.where(path_date("src_file", "dt").isNotNull())
    resolved = resolved_by_file(dated, *current_dimensions(warehouse)).checkpoint(eager=True)
    touched = log_by_landing_date(warehouse, resolved.select("src_file", "event_date", "content_id").distinct())
    days = {day: daily_load_id(day) for day in landing_dates(raw_events)}
    # One load id per day.
    names = warehouse.spark.createDataFrame(list(days.items()), "landing_date date, _load string")
    named = resolved.withColumn("landing_date", path_date("src_file", "dt")).join(F.broadcast(names), "landing_date")
    loads = warehouse.stage_loads(named, F.col("_load"))
    for day, load_id in days.items():
        warehouse.tables.publish(loads.get(load_id, {}))
        refresh_touched(warehouse, touched.where(F.col("landing_date") == F.lit(day)).select("event_date", "content_id").distinct(), day)
    undated = raw_events.where(path_date("src_file", "dt").isNull()).count()
    if undated:
        log.warning("%d rows are in files without a landing date and were not loaded", undated)
    return warehouse.mart().select(*marts.MART_COLUMNS, "created_at")
