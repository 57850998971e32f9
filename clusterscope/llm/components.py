"""Connected components of a large graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.llm.text import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); a component is named by its least node.

    Every step gives a node the least label among its neighbours and then
    follows that label's own label, so long chains shrink quickly.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).filter("a != b").distinct(), "edges")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("mid"))
        jump = labels.select(F.col("node").alias("mid"), F.col("component").alias("far"))
        following = materialize(lower.join(jump, "mid", "left").select(
            "node", "old", F.least("mid", "far").alias("component")), "labels")
        changed = following.filter("component != old").limit(1).count()
        labels = following.select("node", "component")
        if not changed:
            return labels
