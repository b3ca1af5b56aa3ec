"""Tables whose contents change all at once, also several of them together.

A job writes new data to folders of its own, `<table>/run=<label>.<id>/`, which nobody reads
yet. Publishing then writes one small manifest that names the folders of every table. The
newest manifest counts: readers see all of a change or nothing of it, and a job that stops
at any point before leaves the tables as they were. One job publishes at a time.

Folders that a later manifest no longer names stay on disk for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from contentpulse.sources.storage import file_system, rebalanced

MANIFESTS = "_manifests"
MERGED = "merged"
# A partition may have this many folders below full size before they are merged.
MOST_SMALL_FOLDERS = 16
FULL_FOLDER_BYTES = 128 << 20


def partition_of(folder: str) -> str:
    """The partition part of a folder, such as `stat_date=2026-03-01`; empty for tables without partitions."""
    return folder.partition("/")[2]


def label_of(folder: str) -> str:
    return folder.partition("/")[0].removeprefix("run=").rpartition(".")[0]


class PublishedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _names(self, folder: str) -> list[str]:
        path, fs = file_system(self.spark, folder)
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def current(self) -> dict[str, list[str]]:
        """The folders of each table."""
        manifests = [n for n in self._names(f"{self.root}/{MANIFESTS}") if n.endswith(".json")]
        if not manifests:
            return {}
        path, fs = file_system(self.spark, f"{self.root}/{MANIFESTS}/{manifests[-1]}")
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write(self, table: str, rows: DataFrame, partition: str | None = None, label: str = "data",
              order: tuple[str, ...] = (), arranged: bool = False) -> list[str]:
        """Write rows to a new folder, and return what there is to publish: a folder for each partition value.

        Rows are dealt to files of a suitable size, unless they are arranged already, and sorted by `order` within each.
        """
        run = f"run={label}.{uuid.uuid4().hex}"
        path = f"{self.root}/{table}/{run}"
        if partition is None:
            rows.write.parquet(path)
            return [run]
        dealt = rows if arranged else rebalanced(rows, partition)
        dealt.sortWithinPartitions(partition, *order).write.partitionBy(partition).parquet(path)
        return [f"{run}/{name}" for name in self._names(path) if name.startswith(f"{partition}=")]

    def write_runs(self, table: str, rows: DataFrame, partition: str, order: tuple[str, ...] = ()) -> dict[str, list[str]]:
        """Write the rows of several runs in one pass; the folders to publish by run, as the column `run` names it.

        The names of the runs must be new ones.
        """
        path = f"{self.root}/{table}"
        before = set(self._names(path))
        dealt = rebalanced(rows, "run", partition).sortWithinPartitions("run", partition, *order)
        dealt.write.mode("append").partitionBy("run", partition).parquet(path)
        runs = [n for n in self._names(path) if n.startswith("run=") and n not in before]
        return {run.removeprefix("run="): [f"{run}/{name}" for name in self._names(f"{path}/{run}") if name.startswith(f"{partition}=")]
                for run in runs}

    def publish(self, added: dict[str, list[str]], removed: dict[str, list[str]] | None = None) -> None:
        """Add folders to tables and take others out, all at once."""
        tables = self.current()
        for table, folders in (removed or {}).items():
            gone = set(folders)
            tables[table] = [f for f in tables.get(table, []) if f not in gone]
        for table, folders in added.items():
            tables[table] = tables.get(table, []) + folders
        manifests = [n for n in self._names(f"{self.root}/{MANIFESTS}") if n.endswith(".json")]
        number = int(manifests[-1].removesuffix(".json")) + 1 if manifests else 1
        written, fs = file_system(self.spark, f"{self.root}/{MANIFESTS}/{uuid.uuid4().hex}.new")
        stream = fs.create(written)
        stream.write(bytearray(json.dumps(tables), "utf-8"))
        stream.close()
        target, _ = file_system(self.spark, f"{self.root}/{MANIFESTS}/{number:012d}.json")
        if fs.exists(target) or not fs.rename(written, target):
            raise RuntimeError(f"another job has published to {self.root}")

    def replace_partitions(self, table: str, folders: list[str]) -> None:
        """Publish folders in place of those of the same partitions."""
        partitions = {partition_of(f) for f in folders}
        self.publish({table: folders}, {table: [f for f in self.current().get(table, []) if partition_of(f) in partitions]})

    def read_folders(self, table: str, folders: Iterable[str], schema: str) -> DataFrame:
        """The rows of these folders; schema lists all columns with the partition column."""
        paths = [f"{self.root}/{table}/{f}" for f in folders]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(f"{schema}, run string").option("basePath", f"{self.root}/{table}")
        return reader.parquet(*paths).drop("run")

    def read(self, table: str, schema: str) -> DataFrame | None:
        """The whole table; None if nothing was ever published to it."""
        folders = self.current().get(table)
        return None if folders is None else self.read_folders(table, folders, schema)

    def merge_small(self, table: str, schema: str, partition: str | None = None, most: int = MOST_SMALL_FOLDERS,
                    full_bytes: int = FULL_FOLDER_BYTES) -> None:
        """Merge the small folders of every partition that has more than `most` of them.

        Folders of full size are not written again, so frequent small additions cost each row only a few rewrites.
        """
        by_partition = defaultdict(list)
        for folder in self.current().get(table, []):
            by_partition[partition_of(folder)].append(folder)
        many = [group for group in by_partition.values() if len(group) > most]
        sizes = Counter()
        for folder, _, size in self.files(table, [f for group in many for f in group]):
            sizes[folder] += size
        small = [[f for f in group if sizes[f] < full_bytes] for group in many]
        old = [f for group in small if len(group) > most for f in group]
        if old:
            self.publish({table: self.write(table, self.read_folders(table, old, schema), partition, MERGED)}, {table: old})

    def files(self, table: str, folders: list[str] | None = None) -> list[tuple[str, str, int]]:
        """Folder, name and size in bytes of every data file of the table, or of some of its folders."""
        found = []
        for folder in self.current().get(table, []) if folders is None else folders:
            path, fs = file_system(self.spark, f"{self.root}/{table}/{folder}")
            found += [(folder, s.getPath().getName(), s.getLen()) for s in fs.listStatus(path)
                      if s.getPath().getName().endswith(".parquet")]
        return found
