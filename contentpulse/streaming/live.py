"""The intake stream and the live tables it keeps current.

One streaming query reads posted bodies (files of recv_seq, received_at, body)
and keeps these tables, each changed all at once:

    accepted    accepted events by event_date
    rejects     refused bodies with their reason
    user_days   distinct (event_date, user_id) seen so far: the live DAU state;
                a batch adds only pairs not stored yet
    dau         DAU per date, recounted from user_days for the dates the batch touched
    mart        content-day mart rows, recomputed from all accepted events for
                the (date, content) keys the batch touched
    latest/     the newest n DAU rows, rewritten after every batch (a snapshot)

A micro-batch shows all of its accepted and refused rows or none. One that is replayed
finds them stored and only brings the other tables up to date. Small additions to
the same date are merged before new ones come, so that the number of files stays
bounded however long the stream runs.

Late events simply touch their own (old) date; no watermark drops anything,
because every update is a recount of stored rows rather than in-memory state.
run_dau_stream_with_lateness is the cheaper choice where late events may be left out.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentpulse.plans import marts
from contentpulse.sources.published import PublishedTables, label_of, partition_of
from contentpulse.sources.storage import SnapshotTable
from contentpulse.streaming.intake import (
    ACCEPTED_COLUMNS,
    ACCEPTED_TABLE_SCHEMA,
    API_EVENTS_SCHEMA,
    DEFAULT_REFERRER,
    REJECT_COLUMNS,
    accepted_rows,
    check_bodies,
    refused_rows,
)


log = logging.getLogger(__name__)

ACCEPTED, REJECTS, USER_DAYS, DAU, MART = "accepted", "rejects", "user_days", "dau", "mart"
REJECTS_SCHEMA = "recv_seq bigint, reason string, body string, batch_id bigint"
USER_DAYS_SCHEMA = "user_id bigint, event_date date"
DAU_SCHEMA = "dau bigint, event_date date"


@dataclass
class LiveTables:
    root: str

    @property
    def new_users(self) -> str:
        return f"{self.root}/new_users"

    @property
    def latest(self) -> str:
        return f"{self.root}/latest"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _stored(spark: SparkSession, tables: LiveTables, name: str, schema: str) -> DataFrame:
    stored = PublishedTables(spark, tables.root).read(name, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def date_of(folder: str) -> str:
    return partition_of(folder).partition("=")[2]


def _of_dates(published: PublishedTables, table: str, folders: list[str]) -> list[str]:
    """The table's folders of the dates that some other folders belong to."""
    dates = {date_of(f) for f in folders}
    return [f for f in published.current().get(table, []) if date_of(f) in dates]


def store_batch(published: PublishedTables, accepted: DataFrame, refused: DataFrame, batch_id: int) -> list[str]:
    """Store the rows of a micro-batch unless they are stored already; returns the folders of its accepted rows.

    Older batches are complete by then, so their small folders can be merged. Those of this batch
    keep its number, by which a replay knows them.
    """
    label = f"batch-{batch_id}"
    if not any(label_of(f) == label for f in published.current().get(REJECTS, [])):
        published.merge_small(ACCEPTED, ACCEPTED_TABLE_SCHEMA, "event_date")
        published.merge_small(REJECTS, REJECTS_SCHEMA)
        number = F.lit(batch_id).cast("long")
        added = {ACCEPTED: published.write(ACCEPTED, accepted.withColumn("batch_id", number), "event_date", label),
                 REJECTS: published.write(REJECTS, refused.withColumn("batch_id", number), label=label)}
        published.publish(added)
    return [f for f in published.current()[ACCEPTED] if label_of(f) == label]


def update_dau(published: PublishedTables, batch: list[str]) -> None:
    """Add the batch's new user-days to the state and recount the dates it touched."""
    published.merge_small(USER_DAYS, USER_DAYS_SCHEMA, "event_date")
    known = _of_dates(published, USER_DAYS, batch)
    pairs = published.read_folders(ACCEPTED, batch, ACCEPTED_TABLE_SCHEMA).select("user_id", "event_date").distinct()
    unseen = pairs.join(published.read_folders(USER_DAYS, known, USER_DAYS_SCHEMA), ["event_date", "user_id"], "left_anti")
    added = published.write(USER_DAYS, unseen, "event_date")
    recount = published.read_folders(USER_DAYS, known + added, USER_DAYS_SCHEMA).groupBy("event_date").agg(F.count("*").alias("dau"))
    published.publish({USER_DAYS: added, DAU: published.write(DAU, recount, "event_date")}, {DAU: _of_dates(published, DAU, batch)})


def update_latest(spark: SparkSession, tables: LiveTables, n: int) -> None:
    newest = dau_table(spark, tables).orderBy(F.col("event_date").desc()).limit(n)
    SnapshotTable(spark, tables.latest).write(newest.select("event_date", "dau"))


def update_mart(published: PublishedTables, batch: list[str], now: dt.datetime) -> None:
    """Recompute the mart rows of every (date, content) the batch touched from all accepted rows of its dates."""
    keys = published.read_folders(ACCEPTED, batch, ACCEPTED_TABLE_SCHEMA).select("event_date", "content_id").distinct()
    same_dates = published.read_folders(ACCEPTED, _of_dates(published, ACCEPTED, batch), ACCEPTED_TABLE_SCHEMA)
    recomputed = marts.mart_content_daily(same_dates.join(keys, ["event_date", "content_id"], "left_semi"))
    old = published.read_folders(MART, _of_dates(published, MART, batch), marts.STORED_MART)
    published.replace_partitions(MART, published.write(MART, marts.upsert_mart(old, recomputed, now), "stat_date"))


def run_intake_stream(
    spark: SparkSession,
    source: str,
    users: DataFrame,
    contents: DataFrame,
    tables: LiveTables,
    keep_dau: bool = False,
    keep_latest: bool = False,
    keep_mart: bool = False,
    latest_n: int = 30,
    default_referrer: str = DEFAULT_REFERRER,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume every body file available under `source` (a folder or glob), then stop.

    Restarting with the same `tables.root` resumes from the checkpoint: files
    already consumed are not read again.
    """
    reader = spark.readStream.schema(API_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    bodies, published = reader.parquet(source), PublishedTables(spark, tables.root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the same checked rows; keep them for the two writes.
        checked = check_bodies(batch, users, contents, default_referrer).persist(StorageLevel.MEMORY_AND_DISK)
        stored = store_batch(published, accepted_rows(checked), refused_rows(checked), batch_id)
        checked.unpersist()
        if keep_dau and stored:
            update_dau(published, stored)
            if keep_latest:
                update_latest(spark, tables, latest_n)
        if keep_mart and stored:
            update_mart(published, stored, dt.datetime.now().replace(microsecond=0))

    query = (
        bodies.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", tables.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_dau_stream_with_lateness(spark: SparkSession, source: str, users: DataFrame, contents: DataFrame, tables: LiveTables,
                                 lateness: str, max_files_per_trigger: int | None = None) -> int:
    """Keep live DAU in streaming state of bounded size; returns the number of late events left out.

    A day is closed once events are `lateness` (such as "3 days") newer than it. Its users are then
    forgotten, and events that still arrive for it are late: they do not count. Use
    run_intake_stream where every event must count. The counts are read with dau_within_lateness.
    """
    reader = spark.readStream.schema(API_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    accepted = accepted_rows(check_bodies(reader.parquet(source), users, contents))
    user_days = accepted.select(F.col("event_date").cast("timestamp").alias("day"), "user_id").withWatermark("day", lateness).dropDuplicates()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch overwrites its own counts.
        new = batch.groupBy(F.to_date("day").alias("event_date")).agg(F.count("*").alias("users"))
        new.write.mode("overwrite").parquet(f"{tables.new_users}/batch_id={batch_id}")

    query = (
        user_days.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{tables.new_users}_checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    late = sum(state["numRowsDroppedByWatermark"] for progress in query.recentProgress for state in progress["stateOperators"])
    log.info("%d events came more than %s late and were not counted", late, lateness)
    return late


def dau_within_lateness(spark: SparkSession, tables: LiveTables) -> DataFrame:
    counts = spark.read.schema("event_date date, users bigint, batch_id bigint").parquet(tables.new_users)
    return counts.groupBy("event_date").agg(F.sum("users").alias("dau"))


def accepted_table(spark: SparkSession, tables: LiveTables) -> DataFrame:
    return _stored(spark, tables, ACCEPTED, ACCEPTED_TABLE_SCHEMA).select(*ACCEPTED_COLUMNS)


def rejects_table(spark: SparkSession, tables: LiveTables) -> DataFrame:
    return _stored(spark, tables, REJECTS, REJECTS_SCHEMA).select(*REJECT_COLUMNS)


def dau_table(spark: SparkSession, tables: LiveTables) -> DataFrame:
    return _stored(spark, tables, DAU, DAU_SCHEMA).select("event_date", "dau")


def latest_table(spark: SparkSession, tables: LiveTables) -> DataFrame:
    return SnapshotTable(spark, tables.latest).read().orderBy(F.col("event_date").desc())


def mart_table(spark: SparkSession, tables: LiveTables) -> DataFrame:
    return _stored(spark, tables, MART, marts.STORED_MART).select(*marts.MART_COLUMNS)
