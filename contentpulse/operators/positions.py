"""Exact global positions and equal tiles without a single-task window.

`row_number()` over an unpartitioned window moves every row to one task. Here
the rows are range-partitioned and sorted by the order key (Spark samples the
key, so partitions are balanced even when many rows share a leading value), each
row gets its index inside its partition, and one small frame with a row count
per partition turns that index into a global position. The sorted, tagged frame
is checkpointed to the shared checkpoint folder so that the counts and the rows
come from the same materialised partitioning, also after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contentpulse.runtime import checkpoint_root

_INDEX_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in `order`, which must be a total order."""
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright("_rid", _INDEX_BITS)).withColumn(
        "_idx", F.col("_rid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    )
    # One row per partition: its size, the rows before it, and the total.
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_offset") + F.col("_idx") + F.lit(1)).drop(
        "_rid", "_part", "_idx", "_offset"
    ).withColumnRenamed("_total", f"{name}_total")


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """NTILE numbering: the first total mod tiles tiles hold one row more than the rest."""
    q = F.call_function("div", total, F.lit(tiles))
    r = total - q * F.lit(tiles)
    big = r * (q + F.lit(1))
    in_big = F.call_function("div", position - F.lit(1), q + F.lit(1)) + F.lit(1)
    in_small = r + F.call_function("div", position - big - F.lit(1), F.greatest(q, F.lit(1))) + F.lit(1)
    return F.when(position <= big, in_big).otherwise(in_small).cast("int")
