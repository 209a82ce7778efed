"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and self-links don't matter,
    links with a null end are ignored. Each round hangs every node's larger neighbours on its
    smallest one, then the smaller ones too, which keeps all components connected and turns each
    into a star in a number of rounds that grows with the logarithm of its size. Nothing is
    collected; the links of a round are written under the checkpoint folder.
    """
    links = checkpoint(links.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    mark = None
    while True:
        # Larger neighbours of a node go to the smallest node around it.
        both = links.union(links.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        large = (both.where("near > node").join(least, "node")
                 .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct())
        large = checkpoint(large)
        # Smaller neighbours of a node, and the node itself, go to the smallest of them.
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = checkpoint(small.where("high <> low").union(least).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)
