"""Continuous fact load from landing files.

Landing files are read as a file stream. Each micro-batch is handled exactly
like a batch load of those files: every file is cleansed on its own, rows are
resolved against the current dimensions, and facts are stored only when their
event_id is not stored yet (in any month). A fact gives way when the same event turns up in
a file with an earlier date, so the order in which files arrive does not matter. A replayed micro-batch therefore
stores nothing twice, and the checkpoint records which files were consumed, so
a restart neither skips nor repeats a file. Rows that are not stored go to a
quarantine table, in a folder per micro-batch that a replay overwrites.

Parquet landing files carry the landing columns (ingest_seq, src_file and the
raw text cells). CSV drops carry only the cells; the file path and the line
order then give src_file and ingest_seq. CSV columns may come in any order, and optional
ones may be missing; a file without a required column stops the stream before any of its
micro-batch is stored.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from contentpulse.functions.text import default_if_missing
from contentpulse.operators import cleansing, facts
from contentpulse.plans.warehouse import REPLACED, STORED_FACTS, Warehouse, current_dimensions
from contentpulse.sources.csv_files import read_csv_drop
from contentpulse.sources.landing import REQUIRED_EVENT_COLUMNS

EVENT_CELLS = (
    "event_id", "event_ts", "user_id", "content_id", "session_id", "event_type", "dwell_seconds",
    "device_type", "referrer", "metadata",
)
LANDING_EVENT_SCHEMA = StructType(
    [StructField("ingest_seq", LongType()), StructField("src_file", StringType())]
    + [StructField(c, StringType()) for c in EVENT_CELLS]
)
LISTED_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
QUARANTINE_SCHEMA = "ingest_seq bigint, src_file string, event_id string, reason string"


def csv_rows(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """The landing rows of a micro-batch of CSV files; the batch lists the files, and many tasks read each."""
    paths = [re.sub(r"([\[\]{}*?\\])", r"\\\1", r["path"]) for r in batch.select("path").collect()]
    rows = read_csv_drop(spark, paths, REQUIRED_EVENT_COLUMNS)
    missing = {c: F.lit(None).cast("string") for c in EVENT_CELLS if c not in rows.columns}
    return rows.withColumns(missing).select(*LANDING_EVENT_SCHEMA.names)


def load_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Store the batch's new facts, then its counts per file and every row that was not stored."""
    dims = current_dimensions(warehouse)
    load_id = f"stream-{batch_id}"
    # Parsed once; the kept rows, the rows left out and the list of files all come from here.
    checked = cleansing.validate_events(batch).checkpoint(eager=True)
    per_file = cleansing.finish_events(cleansing.first_valid_events(checked, ("src_file",)), carry=("ingest_seq", "src_file"))
    resolved = facts.resolve_event_keys(per_file, *dims, carry=("src_file", "ingest_seq")).checkpoint(eager=True)
    counts = warehouse.append_facts(resolved, load_id, checked, earliest_file_wins=True)
    counts.write.mode("overwrite").parquet(f"{warehouse.root}/stream/loads/batch_id={batch_id}")
    left_out = left_out_rows(checked, warehouse.facts_of_load(load_id), dims)
    left_out.write.mode("overwrite").parquet(f"{quarantine_path(warehouse)}/batch_id={batch_id}")


def left_out_rows(checked: DataFrame, stored: DataFrame, dims: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Every validated row that is not among the facts stored from its file, with the first reason that applies.

    All rows are compared once with the stored facts, by file and id. Few are left after that, and
    only those are compared with each other and with the dimensions.
    """
    event_type = default_if_missing("_raw_event_type", cleansing.EVENT_DEFAULTS["event_type"]).alias("event_type")
    # Rows without an id have a key of their own, so that they do not meet in one task.
    key = F.coalesce("event_id", F.concat(F.lit("#"), F.col("ingest_seq").cast("string")))
    rows = checked.select("ingest_seq", "src_file", "event_id", "user_id", "content_id", event_type, "reason", key.alias("_key"))
    taken = stored.select("src_file", F.col("event_id").alias("_key"), F.col("ingest_seq").alias("_taken"))
    compared = rows.join(taken, ["src_file", "_key"], "left")
    valid, copied = F.col("reason").isNull(), F.col("_taken").isNotNull()
    rest = compared.where(~valid | ~copied | (F.col("ingest_seq") > F.col("_taken"))).checkpoint(eager=True)
    refused = rest.where(~valid | copied).select(
        "ingest_seq", "src_file", "event_id", F.coalesce("reason", F.lit("duplicate_event_id")).alias("reason"))
    unstored = rest.where(valid & ~copied)
    firsts = cleansing.first_valid_events(unstored, ("src_file",))
    return refused.unionByName(cleansing.refused_events(unstored, ("src_file",))).unionByName(facts.unstored_events(firsts, *dims))


def quarantine_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/stream/event_rejects"


def quarantined_events(warehouse: Warehouse) -> DataFrame:
    """Every landed row that the stream did not store, with its file and the reason."""
    rows = warehouse.spark.read.schema(f"{QUARANTINE_SCHEMA}, batch_id bigint").parquet(quarantine_path(warehouse)).drop("batch_id")
    replaced = warehouse.tables.read(REPLACED, STORED_FACTS)
    if replaced is None:
        return rows
    return rows.unionByName(replaced.select("ingest_seq", "src_file", "event_id", F.lit("already_stored").alias("reason")))


def run_event_file_stream(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume every landing file available under `source` (folder or glob), then stop."""
    if fmt == "csv":
        reader = spark.readStream.schema(LISTED_FILE_SCHEMA).format("binaryFile")
    else:
        reader = spark.readStream.schema(LANDING_EVENT_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(source)
    if fmt == "csv":
        # Only the paths pass through the stream; contents are not read here.
        files = files.select("path")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        load_batch(warehouse, csv_rows(spark, batch) if fmt == "csv" else batch, batch_id)

    query = (
        files.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
