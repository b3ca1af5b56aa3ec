"""Loads that hold events until an extract supplies their user and content.

Events may land before the extract that first names their user or content. Such
events wait in a table of their own and are stored in the fact table after the
first extract that supplies what was missing.

What is known changes only on the dates of extracts, so all files that land from one
extract date to the day before the next are loaded together. An interrupted or
repeated load stores and holds nothing twice.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentpulse.functions.text import path_date
from contentpulse.operators import cleansing, facts
from contentpulse.operators.dedup import keep_first
from contentpulse.plans.warehouse import Warehouse, current_dimensions

log = logging.getLogger(__name__)


def file_date(key: str) -> Column:
    """Date in the path of a row's file; files without one come after all others."""
    return F.coalesce(path_date("src_file", key), F.lit(dt.date.max))


def load_period(warehouse: Warehouse, landed: DataFrame, start: dt.date) -> None:
    """Store what the dimensions know of the held and the landed events, and hold the rest."""
    held = warehouse.held_events.read()
    due = landed if held is None else held.unionByName(landed)
    users, contents, types = current_dimensions(warehouse)
    looked_up = facts.look_up_keys(due, users, contents).checkpoint(eager=True)
    warehouse.append_facts(facts.resolve_event_types(looked_up, types, carry=("src_file", "ingest_seq")), start.isoformat())
    unknown = looked_up.where("user_sk IS NULL OR content_sk IS NULL").select(*landed.columns)
    # In a repeated load, events land that are held already.
    waiting = warehouse.held_events.write(keep_first(unknown, ["event_id"], ["src_file", "ingest_seq"]))
    log.info("extracts of %s: %d events still held", start, waiting.count())


def replay_held_events(warehouse: Warehouse, user_rows: DataFrame, content_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Load all extracts and events in the order of their dates; when each event landed and was stored.

    `events` are cleaned events with src_file, ingest_seq and landed_on; their types are registered.
    stored_on is null for events that are still held at the end.
    """
    extracts = user_rows.select("src_file").union(content_rows.select("src_file"))
    # One date per extract: a list as long as the calendar.
    dates = sorted(r[0] for r in extracts.select(file_date("extract")).distinct().collect()) or [dt.date.max]
    for k, start in enumerate(dates):
        warehouse.merge_users(cleansing.clean_users(user_rows.where(file_date("extract") == F.lit(start))))
        warehouse.merge_contents(cleansing.clean_contents(content_rows.where(file_date("extract") == F.lit(start))))
        landed = events if k == 0 else events.where(F.col("landed_on") >= F.lit(start))
        if k + 1 < len(dates):
            landed = landed.where(F.col("landed_on") < F.lit(dates[k + 1]))
        load_period(warehouse, landed, start)
    stored = warehouse.facts().select("event_id", "event_date", file_date("dt").alias("landed_on"), F.to_date("load_id").alias("_start"))
    held = warehouse.held_events.read().select("event_id", "event_date", "landed_on", F.lit(None).cast("date").alias("stored_on"))
    return stored.withColumn("stored_on", F.greatest("landed_on", "_start")).drop("_start").unionByName(held)
