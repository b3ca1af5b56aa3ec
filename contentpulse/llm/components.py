"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentpulse.llm.words import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b): component is the smallest node it reaches.

    Every node points at the smallest node known to it. A round takes over smaller
    pointers of neighbours and then follows pointers once, so chains shorten
    fast. Each round's table is written to the shared folder, which keeps the
    lineage short. Nodes may be numbers of any
    size; null links are left out, and an empty table gives an empty table.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b")
    both = stored(spark, links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(spark, both.groupBy(F.col("a").alias("node"))
                    .agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        smaller = labels.union(near).groupBy("node").agg(F.min("component").alias("component"))
        ahead = smaller.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = smaller.join(ahead, "component", "left").select(
            "node", F.least("component", "next").alias("component"))
        after = stored(spark, moved, "labels")
        changed = after.join(labels, "node").where(after["component"] < labels["component"])
        if changed.isEmpty():
            return after
        labels = after
