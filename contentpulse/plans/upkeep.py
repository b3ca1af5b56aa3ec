"""Upkeep of a loaded warehouse: merging small files, and removing users on request."""

from __future__ import annotations

import datetime as dt
import logging
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentpulse.plans import marts
from contentpulse.plans.warehouse import COMPACTED, ERASED_USERS, FACT_IDS, FACTS, REPLACED, STORED_FACTS, Warehouse, new_load_id
from contentpulse.sources.published import partition_of
from contentpulse.sources.storage import SnapshotTable

log = logging.getLogger(__name__)

TARGET_BYTES = 128 << 20


def month_files(warehouse: Warehouse) -> dict[str, list[int]]:
    """Sizes of the fact table's files by month partition."""
    sizes = defaultdict(list)
    for folder, _, size in warehouse.tables.files(FACTS):
        sizes[partition_of(folder)].append(size)
    return sizes


def compact_facts(warehouse: Warehouse, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of every month that has more than its size calls for; one row per month.

    All months are switched at once, and months with few enough files are left alone. The
    ledger of stored ids is merged with them.
    """
    tables, before = warehouse.tables.current(), month_files(warehouse)
    parts = {month: max(1, sum(sizes) // target_bytes) for month, sizes in before.items()
             if len(sizes) > 1 + 2 * sum(sizes) // target_bytes}
    if parts:
        old = [f for f in tables[FACTS] if partition_of(f) in parts]
        rows = warehouse.tables.read_folders(FACTS, old, STORED_FACTS)
        shares = F.create_map(*[F.lit(x) for month, n in parts.items() for x in (month.partition("=")[2], n)])
        share = F.pmod(F.xxhash64("event_id"), F.try_element_at(shares, F.col("event_month").cast("string")))
        dealt = rows.repartition(sum(parts.values()), "event_month", share)
        folders = warehouse.tables.write(FACTS, dealt, "event_month", COMPACTED, ("event_date", "content_id"), arranged=True)
        ledger, run = warehouse.id_ledger(), f"{COMPACTED}.{new_load_id()}"
        ledger.add(ledger.ids(tables[FACT_IDS]), run)
        warehouse.tables.publish({FACTS: folders, FACT_IDS: [run]}, {FACTS: old, FACT_IDS: tables[FACT_IDS]})
    after = month_files(warehouse)
    files = [(month.partition("=")[2], len(before[month]), len(sizes), sum(sizes)) for month, sizes in after.items()]
    counted = warehouse.facts().groupBy(F.col("event_month").alias("month_start")).agg(F.count("*").alias("rows"))
    sizes = warehouse.spark.createDataFrame(files, "month string, files_before bigint, files_after bigint, bytes_after bigint")
    return counted.join(F.broadcast(sizes), F.col("month_start").cast("string") == F.col("month")).drop("month")


def without_users(table: SnapshotTable, users: DataFrame) -> int:
    """Write a table's next version without the users' rows, if it has any; returns their number."""
    rows = table.read()
    if rows is None:
        return 0
    removed = rows.join(users, "user_id", "left_semi").count()
    if removed:
        table.write(rows.join(users, "user_id", "left_anti"))
    return removed


def erase_users(warehouse: Warehouse, user_ids: Iterable[int], erased_at: dt.datetime) -> DataFrame:
    """Remove users and their events from all tables, correct the mart by surrogate key, and return it.

    Later loads leave these users out. Mart rows that counted one of their events are computed
    again from the remaining facts; rows without any facts left are removed. Facts and mart
    change at once. The number of removed rows of each table is logged. Older versions of the
    tables stay on disk until they are deleted.
    """
    spark, tables = warehouse.spark, warehouse.tables
    # The ids come from the caller's memory, so every task can hold them, and no table is shuffled to find them.
    users = F.broadcast(spark.createDataFrame([(int(u),) for u in set(user_ids)], "user_id bigint"))
    tables.publish({ERASED_USERS: tables.write(ERASED_USERS, users.withColumn("erased_at", F.lit(erased_at).cast("timestamp_ntz")))})
    removed = {name: without_users(getattr(warehouse, name), users) for name in ("dim_users", "held_events", "orphan_events")}
    mart = warehouse.keyed_mart()
    gone = warehouse.facts().join(users, "user_id", "left_semi").select("event_id", "event_month", "event_date", "content_sk").checkpoint(eager=True)
    removed[FACTS] = gone.count()
    log.info("rows removed: %s", removed)
    replaced = tables.read(REPLACED, STORED_FACTS)
    if replaced is not None:
        left = tables.write(REPLACED, replaced.join(users, "user_id", "left_anti"))
        tables.publish({REPLACED: left}, {REPLACED: tables.current()[REPLACED]})
    if not removed[FACTS]:
        return mart
    folders, old, _ = warehouse.facts_without(gone, users, arranged=True)
    touched = gone.select(F.col("event_date").alias("stat_date"), "content_sk").distinct()
    dates = {f"stat_date={r[0]}" for r in touched.select("stat_date").distinct().collect()}
    remaining = tables.read_folders(FACTS, folders, STORED_FACTS).withColumnRenamed("event_date", "stat_date").join(
        touched, ["stat_date", "content_sk"], "left_semi").withColumnRenamed("stat_date", "event_date")
    again = marts.mart_content_daily_dw(remaining, warehouse.dim_event_types.read(), erased_at)
    created = mart.select("stat_date", "content_sk", F.col("created_at").alias("_created"))
    corrected = again.join(created, ["stat_date", "content_sk"]).withColumn("created_at", F.col("_created")).select(mart.columns)
    old_days = [f for f in tables.current()[warehouse.KEYED_MART] if partition_of(f) in dates]
    same_days = mart.where(F.concat(F.lit("stat_date="), F.col("stat_date").cast("string")).isin(list(dates)))
    rows = same_days.join(touched, ["stat_date", "content_sk"], "left_anti").select(mart.columns).unionByName(corrected)
    days = tables.write(warehouse.KEYED_MART, rows, "stat_date")
    tables.publish({FACTS: folders, warehouse.KEYED_MART: days}, {FACTS: old, warehouse.KEYED_MART: old_days})
    return warehouse.keyed_mart()
