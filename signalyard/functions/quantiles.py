"""Exact quantiles of groups that are too large for one buffer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, shares: Sequence[float], name: str,
                    ranges: int = 256) -> DataFrame:
    """``keys`` and ``name``, an array of the interpolated quantiles of ``value`` per group.

    Approximate quantiles cut each group into ranges of about equal size. Counting them tells
    which ranges hold the wanted ranks, and only those are sorted, each on its own. The result
    does not depend on how good the cuts are. Nulls don't count; equal values are combined
    before any shuffle.
    """
    rows = df.select(*keys, F.col(value).cast("double").alias("_v")).where("_v is not null")
    edges = rows.groupBy(*keys).agg(
        F.percentile_approx("_v", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("_edges"))
    below = F.size(F.filter("_edges", lambda edge: edge < F.col("_v")))
    counts = rows.join(edges, list(keys)).groupBy(*keys, below.alias("_range"), "_v").agg(F.count(F.lit(1)).alias("_n"))

    group = Window.partitionBy(*keys)
    sizes = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_size"))
    sizes = sizes.select(*keys, "_range", "_size", F.sum("_size").over(group).alias("_all"),
                         (F.sum("_size").over(group.orderBy("_range")) - F.col("_size")).alias("_before"))

    def place(share: float) -> Column:
        return F.lit(float(share)) * (F.col("_all") - 1)

    ranks = [rank(place(share)) for share in shares for rank in (F.floor, F.ceil)]
    held = F.exists(F.array(*ranks), lambda rank: (rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_size")))
    inside = Window.partitionBy(*keys, "_range").orderBy("_v")
    sorted_ = counts.join(sizes.where(held), [*keys, "_range"]).withColumn("_end", F.col("_before") + F.sum("_n").over(inside))
    found = sorted_.groupBy(*keys, "_all").agg(*[
        F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_n")), F.col("_v"))).alias(f"_{i}")
        for i, rank in enumerate(ranks)])

    def between(i: int, share: float) -> Column:
        low, high, at = F.col(f"_{2 * i}"), F.col(f"_{2 * i + 1}"), place(share)
        return F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high)

    return found.select(*keys, F.array(*[between(i, share) for i, share in enumerate(shares)]).alias(name))
