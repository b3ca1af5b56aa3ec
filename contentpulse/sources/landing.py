"""Landing tables: raw extracts and logs kept as text, one Parquet table each.

user_extracts, content_extracts and event_logs hold the CSV cells exactly as they
landed (all strings) plus `ingest_seq` (landing position) and `src_file`;
api_events holds the bodies posted to the event intake; event_type_codes is the
seeded event-type catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns an event drop must carry; the others take their defaults.
REQUIRED_EVENT_COLUMNS = ("event_id", "event_ts", "user_id", "content_id", "session_id", "event_type")


class MissingColumnsError(ValueError):
    """Raised before anything is written when an input lacks required columns."""


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A landing table, spread over the cluster's cores when its files arrive in too few splits.

    Cleansing does regex, hashing and JSON work per row. A landing table made of
    a handful of large row groups would run that work in a handful of tasks; it
    is then redistributed round-robin first. A table already split into at
    least as many partitions as there are cores is read as is (no shuffle).
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores * 2)
    return df


def require_columns(df: DataFrame | list[str], required: tuple[str, ...], what: str) -> None:
    present = df if isinstance(df, list) else df.columns
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def stream_path(base_dir: str, name: str) -> str:
    """A path a file stream can watch that matches exactly the table file `name`.parquet.

    File streams watch folders or globs, not single files; a one-letter
    character class turns the file name into a glob that matches only itself.
    """
    return f"{base_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
