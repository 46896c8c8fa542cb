"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b`` in any order and any number of
    times. Each round points every node and all its neighbours at the
    smallest node among them and keeps the links that this leaves open, so
    stars collapse in one round and chains halve. All rounds are joins and
    aggregations with a row per link; a hot node is pre-aggregated on the map
    side, and nothing but a count reaches the driver. The result is staged in
    ``scratch``.
    """
    both = links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a"))
    # Start: every node points at the smallest node next to it, or at itself.
    edges = scratch.stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    labels = scratch.stage(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")))
    while True:
        # Point at the label of the label.
        up = labels.select(F.col("node").alias("component"), F.col("component").alias("_above"))
        jumped = labels.join(up, "component", "left").select("node", F.coalesce("_above", "component").alias("component"))
        # Labels across each link: both ends' labels learn the smaller one.
        ends = (
            edges.join(labels.select(F.col("node").alias("a"), F.col("component").alias("_a")), "a")
            .join(labels.select(F.col("node").alias("b"), F.col("component").alias("_b")), "b")
            .where("_a <> _b")
        )
        news = ends.select(F.explode(F.array(F.col("a"), F.col("b"), F.greatest("_a", "_b"))).alias("node"), F.least("_a", "_b").alias("component"))
        merged = jumped.union(news).groupBy("node").agg(F.min("component").alias("component"))
        following = scratch.stage(merged)
        same = following.join(labels, ["node", "component"], "left_anti").isEmpty()
        scratch.drop(labels)
        labels = following
        if same:
            scratch.drop(edges)
            return labels
