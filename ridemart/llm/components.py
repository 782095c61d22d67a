"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node that has a link, with the smallest node of its component.

    links: two columns of one orderable type; direction, repeats and loops do not matter.
    Every node takes the smallest label among its neighbours and then the label of that
    label, so a chain of n links needs about log n rounds.  Each round is a stored table.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    both = links.select(a.alias("node"), b.alias("other")).union(links.select(b, a))
    both = stored(both.filter("node <> other").distinct(), "links")
    labels = stored(both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("m"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("was"), F.least("component", "m").alias("via"))
        after = labels.select(F.col("node").alias("via"), "component")
        lower = stored(lower.join(after, "via").select("node", "was", F.least("component", "via").alias("component")), "labels")
        labels = lower.select("node", "component")
        if lower.filter("was <> component").isEmpty():
            return labels
