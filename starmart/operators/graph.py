"""Connected components of large graphs.

Every node starts with itself as label. In each round a node takes the least
label among its neighbours', then the label of that label's own node, which
halves long paths. The loop ends when no label changes, however long the
longest path is. Each round is checkpointed so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.config import checkpoint_root


def connected(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of the undirected ``edges`` (two columns); label is the least reachable node."""
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.col(a).alias("node"), F.col(b).alias("_other"))
    links = links.union(links.select("_other", "node")).distinct().checkpoint()
    labels = links.groupBy("node").agg(F.min("_other").alias("_least")).select(
        "node", F.least("node", "_least").alias("label"), F.lit(True).alias("_changed"))
    changed = True
    while changed:
        near = (links.join(labels.select(F.col("node").alias("_other"), "label"), "_other")
                .groupBy("node").agg(F.min("label").alias("_near")))
        pulled = labels.join(near, "node").select("node", F.col("label").alias("_old"), F.least("label", "_near").alias("_next"))
        own = pulled.select(F.col("node").alias("_next"), F.col("_next").alias("_own"))
        labels = (pulled.join(own, "_next")
                  .select("node", F.col("_own").alias("label"), (F.col("_own") != F.col("_old")).alias("_changed"))
                  .checkpoint())
        changed = not labels.where("_changed").isEmpty()
    return labels.select("node", "label")


def components(nodes: DataFrame, edges: DataFrame, node: str, link: str) -> DataFrame:
    """``node, group_id, group_size`` for every node of ``nodes``.

    ``edges`` holds (link, node) pairs; nodes that share a link are connected, and
    nodes without edges form groups of one. A group is named by its least node.
    """
    pairs = edges.select(link, node).distinct()
    hubs = pairs.groupBy(link).agg(F.min(node).alias("_hub"))
    labels = connected(pairs.join(hubs, link).select(node, "_hub")).withColumnRenamed("node", node)
    labels = nodes.select(node).distinct().join(labels, node, "left").select(node, F.coalesce("label", node).alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select(node, "group_id", "group_size")
