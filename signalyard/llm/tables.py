"""Helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.session import shared_folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Lost executors then cost a re-read, and steps that use the rows twice see the same
    rows.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def row_key(id_col: str, text_col: str) -> Column:
    """Identifies a document row: its id and a hash that tells rows of a repeated id apart.

    A struct compares null ids as equal, so documents without an id join too. Rows
    repeated in full have one key and count as one document.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("mark"))


def possibly_in(df: DataFrame, key: str, wanted: DataFrame, bits: int = 1 << 24) -> DataFrame:
    """The rows of ``df`` whose long ``key`` may be in ``wanted``, which has the same column.

    A bitmap of fixed size, at most a few MB, is broadcast, so rows that cannot match are
    dropped before a join has to shuffle them. It lets some others pass, so the join must
    follow; the more keys are wanted, the less it saves.
    """
    def places(table: DataFrame) -> DataFrame:
        at = F.pmod(F.xxhash64(key), F.lit(bits))
        return table.withColumn("_word", F.floor(at / 64)).withColumn(
            "_bit", F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int")))

    bitmap = places(wanted.select(key)).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return (places(df).join(F.broadcast(bitmap), "_word")
            .where(F.col("_bits").bitwiseAND(F.col("_bit")) != 0).drop("_word", "_bit", "_bits"))


def running_positions(df: DataFrame, groups: list[str], order: str, amount: str, name: str,
                      shards: int) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the group that come before.

    ``order`` must be a uniformly spread long (a hash) that is unique within the group.
    Its range is cut into ``shards``; sums run inside each shard and start from the
    totals of the shards before it, so no group is ever sorted in one task.
    """
    from pyspark.sql import Window

    shard = F.floor((F.col(order).cast("double") / F.lit(2.0**64) + F.lit(0.5)) * shards).cast("int")
    df = df.withColumn("_shard", F.least(shard, F.lit(shards - 1)))
    totals = df.groupBy(*groups, "_shard").agg(F.sum(amount).alias("_total"))
    before = Window.partitionBy(*groups).orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*groups, "_shard", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*groups, "_shard").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn(name, F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .join(starts, [*groups, "_shard"])
            .withColumn(name, F.col(name) + F.col("_start")).drop("_shard", "_start"))


def number_rows(df: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Add ``place``, the row's position from 0 in its group, and ``n``, the group's size.

    Rows are sorted over the whole table, so a large group spreads over many tasks; only
    the parts' sizes are added up. Rows that are equal in ``order`` may change places.
    """
    from pyspark.sql import Window

    keys = [*groups, *order]
    rows = cut_lineage(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                       .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33).alias("_part")
    parts = rows.groupBy(*groups, part).agg(F.min("_at").alias("_first"), F.count("*").alias("_size"))
    group = Window.partitionBy(*groups)
    before = F.sum("_size").over(group.orderBy("_part")) - F.col("_size")
    starts = parts.select(*groups, "_part", (before - F.col("_first")).alias("_shift"), F.sum("_size").over(group).alias("n"))
    return (rows.withColumn("_part", part).join(starts, [*groups, "_part"])
            .withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"))
