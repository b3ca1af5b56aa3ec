"""Keep the first row per key in landing order.

Spark has no row order, so "first" is defined by an explicit order column (the
landing position). The plan is row_number() over (key ordered by position)
filtered to 1: Spark turns that filter into a group limit that also runs before
the shuffle, so each map task forwards at most one row per key and a key
repeated millions of times never lands whole in one task.

When only some rows may win (valid rows), they are ranked ahead of the others
and the choice is made above the window. A plain filter placed before the
window would be pushed down into the scan with every column expression of the
cleansing projections inlined into it, which multiplies their cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def rank_in_landing_order(keys: Sequence[str], order: str | Sequence[str], eligible: Column | None = None) -> Column:
    """1 for the first eligible row per key (eligible rows rank before the rest)."""
    ordering = [F.col(c) for c in ([order] if isinstance(order, str) else order)]
    if eligible is not None:
        ordering = [F.when(eligible, 0).otherwise(1), *ordering]
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*ordering))


def keep_first(df: DataFrame, keys: Sequence[str], order: str | Sequence[str], eligible: Column | None = None) -> DataFrame:
    """One row per key: the eligible row first in `order` (one column or several; the order must be total)."""
    ranked = df.withColumn("_rank", rank_in_landing_order(keys, order, eligible))
    winner = F.col("_rank") == 1
    if eligible is not None:
        winner = winner & eligible
    return ranked.where(winner).drop("_rank")
