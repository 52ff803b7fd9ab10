"""Connected components of a link table too large for any single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteorank.llm.steps import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach.

    ``links`` has columns a and b, in any direction and with repeats.  Returns node and
    component.  Each round every node takes the smallest label among its neighbours, then
    the label of its label, which shortens chains by half; it ends when none changes.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    edges = stored(both.distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("label"), F.lit(True).alias("changed")), "labels")
    while not labels.where("changed").isEmpty():
        offered = edges.join(labels, edges.b == labels.node).groupBy("a").agg(
            F.min("label").alias("offer"))
        nearer = stored(labels.join(offered, labels.node == offered.a).select(
            "node", F.col("label").alias("old"), F.least("label", "offer").alias("label")), "labels")
        above = nearer.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = stored(nearer.join(above, "label").select(
            "node", F.col("next").alias("label"), (F.col("next") != F.col("old")).alias("changed")),
            "labels")
    return labels.select("node", F.col("label").alias("component"))
