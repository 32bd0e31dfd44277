"""Connected components of a bipartite node-key graph.

Nodes (for example customers) are linked when they share a key (for
example a contact number). The component label of a node is the smallest
node id reachable through shared keys. Labels are found by alternating
min-propagation through keys with a shortcut step (a node adopts the label
of its label), repeated until no label changes; each round is a few
aggregations and joins, and the label table is checkpointed every round so
the lineage stays short and a lost executor only repeats the current round.

Every step is an aggregation or an equi-join, so a key shared by a large
share of all nodes is combined map-side and split by adaptive skew
handling; no pairs of nodes are ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import shared_dir


def component_labels(edges: DataFrame, scope: Sequence[str], node: str, key: str) -> DataFrame:
    """Label every node that appears in ``edges`` with the smallest node of
    its component. ``scope`` columns (e.g. the tenant) must match for two
    edges to connect. Returns ``scope + [node, 'label']``."""
    shared_dir(edges.sparkSession)
    scope = list(scope)
    e = edges.select(*scope, node, key).dropDuplicates()
    labels = e.select(*scope, node).dropDuplicates().withColumn("label", F.col(node))
    labels = labels.checkpoint()
    while True:
        by_key = (e.join(labels, on=scope + [node])
                  .groupBy(*scope, key).agg(F.min("label").alias("label")))
        spread = (e.join(by_key, on=scope + [key])
                  .groupBy(*scope, node).agg(F.min("label").alias("label")))
        # Shortcut: a node's label is itself a node; take that node's label too.
        hop = spread.alias("a").join(
            spread.alias("b"),
            [F.col(f"a.{c}") == F.col(f"b.{c}") for c in scope]
            + [F.col("a.label") == F.col(f"b.{node}")], "left")
        new = hop.select(*[F.col(f"a.{c}").alias(c) for c in scope], F.col(f"a.{node}").alias(node),
                         F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
                         .alias("label")).checkpoint()
        changed = (new.alias("n").join(labels.alias("o"), on=scope + [node])
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new
        if changed == 0:
            return labels


def components(nodes: DataFrame, edges: DataFrame, scope: Sequence[str], node: str,
               key: str) -> DataFrame:
    """All ``nodes`` with ``cluster_id`` (smallest node of the component)
    and ``cluster_size``; nodes without edges are clusters of one."""
    scope = list(scope)
    labels = component_labels(edges, scope, node, key)
    tagged = (nodes.select(*scope, node).dropDuplicates()
              .join(labels, on=scope + [node], how="left")
              .withColumn("cluster_id", F.coalesce("label", F.col(node))).drop("label"))
    sizes = tagged.groupBy(*scope, "cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return tagged.join(sizes, on=scope + ["cluster_id"]).select(*scope, node, "cluster_id",
                                                              "cluster_size")
