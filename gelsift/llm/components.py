"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsift.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has integer columns ``a`` and ``b``; nulls and self-links are ignored. Returns
    (node, root) for every node that is not itself a root.

    Each round points a node at the smallest node known to its neighbours and links the
    displaced neighbours to each other, so path lengths shrink geometrically. The lowest
    neighbours are stored before they are joined: both join inputs are then plain scans, and
    adaptive execution can split the rows of a node that very many others point to.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = stored(
        links.where("a <> b").select(high.alias("node"), low.alias("root")).distinct(), "links"
    )
    while True:
        lowest = stored(edges.groupBy("node").agg(F.min("root").alias("lowest")), "lowest")
        of_node = lowest.select("node", F.col("lowest").alias("p"))
        of_root = lowest.select(F.col("node").alias("root"), F.col("lowest").alias("q"))
        near = (
            edges.join(of_node, "node")
            .join(of_root, "root", "left")
            .withColumn("q", F.coalesce("q", "root"))
        )
        moved = (F.col("p") != F.col("root")) | (F.col("q") != F.col("root"))
        pairs = F.array(
            F.struct(F.col("node"), F.least("p", "q").alias("root")),
            F.struct(F.greatest("p", "q").alias("node"), F.least("p", "q").alias("root")),
        )
        edges = stored(
            near.select(F.explode(pairs).alias("e"), moved.alias("moved"))
            .where("e.node <> e.root")
            .groupBy("e.node", "e.root")
            .agg(F.max("moved").alias("moved")),
            "links",
        )
        if edges.where("moved").isEmpty():
            return edges.select("node", "root")
