"""Table storage on a shared file system: versioned snapshots and partitioned appends.

Parquet has no MERGE, and a job must not overwrite the files it is reading. A
merged table (a dimension, a rejects table) is therefore written as a new
version folder `v=000001`, `v=000002`, ... and readers take the newest complete
version (one with a _SUCCESS marker). Appends to partitioned tables rely on
Spark's commit protocol, which publishes a job's files only when it succeeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """The path as the cluster's file system names it, and that file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return bool(fs.exists(p))


def complete_table(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a table written by a job that succeeded."""
    p, fs = file_system(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


class SnapshotTable:
    """A table whose every rewrite is a new version folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        p, fs = file_system(self.spark, self.path)
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
                if complete_table(self.spark, f"{self.path}/{name}"):
                    found.append(int(name[2:]))
        return sorted(found)

    def read(self) -> DataFrame | None:
        versions = self.versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/v={versions[-1]:06d}")

    def write(self, df: DataFrame) -> DataFrame:
        """Write df as the next version and return the stored table."""
        versions = self.versions()
        nxt = (versions[-1] + 1) if versions else 1
        target = f"{self.path}/v={nxt:06d}"
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)


def rebalanced(df: DataFrame, *columns: str) -> DataFrame:
    """Prepare a frame for a write partitioned by `columns`.

    The rebalance hint lets adaptive execution merge small output partitions
    (few files per table partition) and split a partition value that holds
    most rows (no single writer for a hot date), which hash repartitioning by
    the partition column alone would not do.
    """
    return df.hint("rebalance", *columns)
