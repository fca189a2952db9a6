"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.tables import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has longs ``a, b``; returns ``node, root`` for every node that is not its
    component's smallest.

    Each round hangs a node's larger neighbours on its smallest one, then the smaller
    neighbours too. Links stay as many as nodes, and rounds grow with the logarithm of
    the longest path. Only a count and a checksum reach the driver.
    """
    tree = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                       .distinct())
    state = None
    while True:
        both = tree.union(tree.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        hung = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        joined = hung.join(least, "u")
        tree = cut_lineage(joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                           .union(least).distinct())
        now = tree.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return tree.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
