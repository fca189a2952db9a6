"""Exact de-duplication of documents by deterministic block naming.

Each text is cut into blocks of a fixed size, and equal blocks get one integer name.
Adjacent names are then paired and the pairs named again, until one name is left for
each document. Names stand for the text itself, not for a hash of it, so two documents
share their last name only if their texts are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.tables import cut_lineage, row_key

# Stands for the missing right half of an odd last pair; no name takes this value.
_NO_PARTNER = -(2**63)


def name_values(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``name``, a long that is equal for equal ``keys`` and differs otherwise.

    ``df`` has a unique non-negative long ``uid``. Values that repeat are sorted and
    numbered; a value that occurs once is named by its own ``uid``, below zero. So only
    repeated values travel back to the rows, and a very frequent one is counted before
    the shuffle and joined from a side that Spark can split.
    """
    repeated = (df.groupBy(*keys).count().where("count > 1").select(*keys)
                .sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id()))
    return (df.join(repeated, keys, "left")
            .withColumn("name", F.coalesce("name", -1 - F.col("uid"))).drop("uid", *keys))


def text_blocks(docs: DataFrame, id_col: str, text_col: str, block_chars: int) -> DataFrame:
    """One row per block: ``row, n`` (blocks of the text), ``i`` and ``block``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    cut = F.when(F.length(text) <= block_chars, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    return (docs.select(row_key(id_col, text_col).alias("row"), cut.alias("blocks"))
            .select("row", F.size("blocks").alias("n"), F.posexplode("blocks").alias("i", "block"))
            .withColumn("uid", F.monotonically_increasing_id()))


def identities(docs: DataFrame, id_col: str, text_col: str, block_chars: int) -> DataFrame:
    """``row, blocks, name``: texts are identical exactly if ``blocks`` and ``name`` are equal."""
    names = cut_lineage(name_values(text_blocks(docs, id_col, text_col, block_chars), ["block"]).distinct())
    longest = names.agg(F.max("n")).first()[0] or 1
    done, width = [names.where("n = 1").select("row", F.lit(1).alias("blocks"), "name")], 1
    while width < longest:
        width *= 2
        half = F.when(F.col("i") % 2 == 0, F.col("name")), F.when(F.col("i") % 2 == 1, F.col("name"))
        pairs = (names.where("n > 1").groupBy("row", "n", F.floor(F.col("i") / 2).alias("half"))
                 .agg(F.max(half[0]).alias("left"), F.coalesce(F.max(half[1]), F.lit(_NO_PARTNER)).alias("right"))
                 .select("row", F.ceil(F.col("n") / 2).alias("n"), F.col("half").alias("i"), "left", "right"))
        pairs = cut_lineage(pairs.withColumn("uid", F.monotonically_increasing_id()))
        names = cut_lineage(name_values(pairs, ["left", "right"]))
        done.append(names.where("n = 1").select("row", F.lit(width).alias("blocks"), "name"))
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_chars: int = 4096) -> DataFrame:
    """Groups documents with identical texts; the one with the largest id stays.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``, one row per document.
    A null text counts as empty. Documents without an id take part and stay only if no
    copy has an id. Rows repeated in full (id and text) are one document and give one
    row; an id repeated with another text is another document. Other columns are not
    read, so their names do not matter. An empty table gives an empty result.
    """
    named = identities(docs, id_col, text_col, block_chars)
    groups = named.groupBy("blocks", "name").agg(
        F.max("row.id").alias("keep_id"), F.count("*").alias("group_size"), F.max("row").alias("keep_row"))
    verdicts = named.join(groups, ["blocks", "name"]).select("row", "keep_id", "group_size", "keep_row")
    texts = docs.select(row_key(id_col, text_col).alias("row"),
                        F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return texts.distinct().join(verdicts, "row").select(
        F.col("row.id").alias(id_col), "keep_id", "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")
