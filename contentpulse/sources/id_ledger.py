"""The ids of all stored facts, kept in buckets by their hash.

A load compares its own ids with the stored ones bucket by bucket: only the load's rows are
shuffled, however many ids are stored. The number of buckets is fixed when the ledger is
made; a few thousand suit tables of many terabytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentpulse.sources.storage import path_exists

LEDGER_COLUMNS = ("event_id", "src_file", "event_month")


class IdLedger:
    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.name = f"stored_ids_{hashlib.sha256(path.encode()).hexdigest()[:16]}"

    def _registered(self) -> str:
        """The ledger's table in the session's catalog, which knows its buckets."""
        if not self.spark.catalog.tableExists(self.name):
            self.spark.sql(
                f"CREATE TABLE {self.name} (event_id string, src_file string, event_month date, run string) USING parquet "
                f"PARTITIONED BY (run) CLUSTERED BY (event_id) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")
            if path_exists(self.spark, self.path):
                self.spark.catalog.recoverPartitions(self.name)
        return self.name

    def add(self, rows: DataFrame, run: str | Column) -> None:
        """Write ids under the name of a run, or of each row's run; they count once the run is published."""
        named = rows.select(*LEDGER_COLUMNS, (F.lit(run) if isinstance(run, str) else run).alias("run"))
        named.repartition(self.buckets, "event_id").write.insertInto(self._registered())

    def ids(self, runs: list[str]) -> DataFrame:
        return self.spark.table(self._registered()).where(F.col("run").isin(runs)).select(*LEDGER_COLUMNS)

    def unseen(self, rows: DataFrame, runs: list[str]) -> DataFrame:
        """The rows whose event_id none of these runs has stored."""
        return rows.join(self.ids(runs).select("event_id").hint("merge"), "event_id", "left_anti")

    def compared(self, rows: DataFrame, runs: list[str], file_date: Callable[[str], Column]) -> DataFrame:
        """rows with _stored (d, f, m): date, path and event month of the earliest file that stored their event_id."""
        order = F.struct(file_date("src_file").alias("d"), F.col("src_file").alias("f"), F.col("event_month").alias("m"))
        known = self.ids(runs).groupBy("event_id").agg(F.min(order).alias("_stored"))
        return rows.join(known.hint("merge"), "event_id", "left")
