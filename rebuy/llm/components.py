"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links ``a``, ``b``; a component is named by its smallest node.

    Every round takes the smallest label among the neighbours and then the
    label of that label, so chains shorten by half. Only (node, label) rows
    move, minima are taken before the shuffle, and no group is gathered.
    Repeats until nothing changes.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = saved(labels, "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("_near"))
        step = labels.join(near, "node").select("node", F.col("component").alias("_old"), F.least("component", "_near").alias("_new"))
        jump = labels.select(F.col("node").alias("_new"), F.col("component").alias("_far"))
        step = saved(step.join(jump, "_new").select("node", "_old", F.least("_new", "_far").alias("component")), "labels")
        labels = step.select("node", "component")
        if step.filter("component != _old").isEmpty():
            return labels
