"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from panel_analytics.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node reachable by ``links`` (``a``, ``b``).

    Each round every node takes the smallest label among its own and its
    neighbours', then the label of the node that its label names, so long chains
    shrink by more than half a round.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label")
        )
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        moved = stored(
            lower.join(jump, "label", "left").select("node", "old", F.coalesce("further", "label").alias("component")),
            "labels",
        )
        labels = moved.drop("old")
        if moved.where("component != old").isEmpty():
            return labels
