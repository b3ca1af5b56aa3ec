"""Raw CSV drops: headed UTF-8 files with doubled-quote escaping.

Every cell is read as text, as the landing tables hold it, and each row carries
its file path and a landing position (`ingest_seq`) that follows file order and
line order, so that "first row wins" rules can be applied later.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contentpulse.runtime import checkpoint_root
from contentpulse.sources.landing import REQUIRED_EVENT_COLUMNS, require_columns


def lines_of(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of the files with its file, the split it was read in, and the quotes before it in that split."""
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        "value", F.input_file_name().alias("src_file"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_line"), (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("_quotes"))
    before = Window.partitionBy("src_file", "_split").orderBy("_line").rowsBetween(Window.unboundedPreceding, -1)
    return lines.withColumn("_before", F.coalesce(F.sum("_quotes").over(before), F.lit(0)))


def earlier_splits(per_split: DataFrame, column: str) -> DataFrame:
    """Replaces the column's value of each split by its sum over the splits before it in the file."""
    before = Window.partitionBy("src_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    return per_split.withColumn(column, F.coalesce(F.sum(column).over(before), F.lit(0)))


def columns_of(header: str) -> list[str]:
    return next(csv.reader([header]), [])


def read_csv_drop(spark: SparkSession, paths: str | list[str], required: tuple[str, ...] = ()) -> DataFrame:
    """Read headed CSV files as strings with src_file and a landing position.

    A large file is read by many tasks. A line continues a quoted cell when an odd number of
    quotes lies before it in the file; such lines are joined to the line that the row starts
    on. Only counts per split pass from one split to the next. Cells may hold quotes if they are
    quoted themselves and double them.

    ingest_seq = rank of the file path * 2^33 + row index, which orders rows by file, then by
    line. Empty lines are left out. Files may have different columns, in any order: cells are
    found by the header of their own file, and columns that a file lacks are null. It is an
    error if one lacks a required column. Of columns with the same name, the first counts.
    """
    checkpoint_root(spark)
    lines = lines_of(spark, paths).checkpoint(eager=True)
    split = ["src_file", "_split"]
    quotes = earlier_splits(lines.groupBy(*split).agg(F.sum("_quotes").alias("_all")), "_all")
    lines = lines.join(quotes, split).withColumn("_inside", (F.col("_all") + F.col("_before")) % 2 == 1)
    starts = (~F.col("_inside") & ~F.col("value").isin("", "\r")).cast("int")
    rows_before = earlier_splits(lines.groupBy(*split).agg(F.sum(starts).alias("_rows")), "_rows")
    so_far = Window.partitionBy(*split).orderBy("_line").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.join(rows_before, split).withColumns({"_starts": starts, "_row": F.col("_rows") + F.sum(starts).over(so_far)})
    rest = lines.where("_inside").groupBy("src_file", "_row").agg(
        F.array_sort(F.collect_list(F.struct("_split", "_line", "value"))).alias("_rest"))
    header = F.regexp_replace("value", "^\ufeff|\r$", "").alias("_header")
    files = lines.where("_starts = 1 AND _row = 1").select("src_file", header).withColumn(
        "_file", F.row_number().over(Window.orderBy("src_file")).cast("long"))
    # Files come in a few layouts, however many they are.
    layouts = {r["_header"]: columns_of(r["_header"]) for r in files.select("_header").distinct().orderBy("_header").collect()}
    for columns in layouts.values():
        require_columns(columns, required, "a CSV file")
    rows = lines.where("_starts = 1 AND _row > 1").join(rest, ["src_file", "_row"], "left").join(files, "src_file")
    text = F.concat_ws("\n", F.array("value"), F.col("_rest.value"))
    schema = ", ".join(f"_c{k} string" for k in range(max(map(len, layouts.values()), default=1)))
    cells = F.from_csv(F.regexp_replace(text, "\r$", ""), schema, {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"})

    def cell(name: str) -> Column:
        places = [F.when(F.col("_header") == first_line, F.col("_cells")[f"_c{columns.index(name)}"])
                  for first_line, columns in layouts.items() if name in columns]
        return F.coalesce(*places).alias(name)

    names = dict.fromkeys(name for columns in layouts.values() for name in columns)
    parsed = rows.select(cells.alias("_cells"), "_header", "src_file", (F.col("_file") * F.lit(1 << 33) + F.col("_row") - 2).alias("ingest_seq"))
    return parsed.select(*map(cell, names), "src_file", "ingest_seq")


def read_raw_csv(spark: SparkSession, directory: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Users, contents and events from a drop folder.

    contents.csv wins over the legacy content.csv; it is an error if neither exists.
    Event files must carry the required event columns.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(directory)
    fs = base.getFileSystem(conf)

    def exists(name: str) -> bool:
        return fs.exists(jvm.org.apache.hadoop.fs.Path(base, name))

    if exists("contents.csv"):
        contents_path = f"{directory.rstrip('/')}/contents.csv"
    elif exists("content.csv"):
        contents_path = f"{directory.rstrip('/')}/content.csv"
    else:
        raise FileNotFoundError(f"neither contents.csv nor content.csv in {directory}")
    users = read_csv_drop(spark, f"{directory.rstrip('/')}/users.csv")
    contents = read_csv_drop(spark, contents_path)
    events = read_csv_drop(spark, f"{directory.rstrip('/')}/events.csv")
    require_columns(events, REQUIRED_EVENT_COLUMNS, "events.csv")
    return users, contents, events
