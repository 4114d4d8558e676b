"""Connected components of a large graph by label spreading with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlake.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns node and root: the smallest node that each linked node reaches.

    Each round a node takes the smallest label among its neighbours and then
    that label's own label, so long chains halve.  Rounds go on until no label
    changes; each is stored in the shared folder, which cuts the lineage and
    outlives lost executors.  Nodes without a link don't appear.
    """
    both = (links.select(F.col(a).alias("node"), F.col(b).alias("other"))
            .unionByName(links.select(F.col(b).alias("node"), F.col(a).alias("other"))))
    edges = materialize(both.where("node != other").distinct(), "links")
    labels = materialize(edges.groupBy("node").agg(
        F.least("node", F.min("other")).alias("root")), "labels")
    while True:
        heard = (edges.join(labels.select(F.col("node").alias("other"), "root"), "other")
                 .groupBy("node").agg(F.min("root").alias("heard")))
        nearer = labels.join(heard, "node").select(
            "node", F.col("root").alias("before"), F.least("root", "heard").alias("root"))
        jump = labels.select(F.col("node").alias("root"), F.col("root").alias("next"))
        after = materialize(nearer.join(jump, "root").select(
            "node", "before", F.least("root", "next").alias("root")), "labels")
        labels = after.select("node", "root")
        if after.where("root != before").isEmpty():
            return labels
