"""Batches of similar length for padded training.

Texts are cut into sequences of at most ``window`` tokens. The histogram of all sequence
lengths, at most ``window`` numbers, decides where length buckets end so that padding is
as small as it can be, and each bucket is dealt into batches of one token budget.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.encoding import counter
from signalyard.llm.tables import cut_lineage, row_key, running_positions


def bucket_ends(counts: np.ndarray, buckets: int) -> list[int]:
    """Bucket ends, ascending, that minimise total padding; ``counts[n]`` sequences have length n.

    Dynamic programming over the lengths that occur: the best cost of the first j lengths
    in k buckets is the least over i of the best cost of i lengths in k - 1 buckets plus
    that of padding the rest to length j.
    """
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    rows = np.concatenate(([0], np.cumsum(counts[lengths]))).astype(np.float64)
    m, buckets = len(lengths), min(buckets, len(lengths))
    # Tokens do not change with the cuts, so the least padded size is the least padding.
    best = np.concatenate(([0], rows[1:] * lengths))
    cuts = np.zeros((buckets, m + 1), dtype=np.int64)
    for k in range(1, buckets):
        longer = best.copy()
        for j in range(k + 1, m + 1):
            cost = best[k:j] + (rows[j] - rows[k:j]) * lengths[j - 1]
            i = int(np.argmin(cost))
            if cost[i] < longer[j]:
                longer[j], cuts[k, j] = cost[i], i + k
        best = longer
    ends, j = [], m
    for k in range(buckets - 1, -1, -1):
        ends.append(int(lengths[j - 1]))
        j = int(cuts[k, j])
        if not j:
            break
    return ends[::-1]


def token_lengths(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of the whole text; null counts as empty."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([*map(counter(vocabulary).count, texts)], dtype="int64")

    # Spark copies a deterministic function into the filters on its result and runs it again there.
    return docs.withColumn("n_tokens", count.asNondeterministic()(text_col))


def length_batches(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 4096, buckets: int = 16, batch_tokens: int = 65536) -> DataFrame:
    """Deals every text into padded batches.

    Returns a row per sequence: ``id_col, piece`` (which window of its text), ``start`` and
    ``length`` in tokens, ``padded_length``, ``batch`` and ``slot``. A batch is named by
    ``padded_length`` and ``batch``, holds at most ``batch_tokens`` tokens with padding, and
    only the last batch of a bucket can be short. Order within a bucket is by hash. Texts
    that are null, empty or without tokens have no sequence. Rows repeated in full and
    repeated ids are packed like any other. Other columns are not read.
    """
    if batch_tokens < window:
        raise ValueError("batch_tokens must hold one sequence of the full window")
    sized = token_lengths(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                      row_key(id_col, text_col).alias("row")), vocabulary)
    starts = F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(window))
    pieces = cut_lineage(
        sized.where("n_tokens > 0").select("id", "row", "n_tokens", F.posexplode(starts).alias("piece", "start"))
        .select("id", "piece", "start", F.least(F.lit(window), F.col("n_tokens") - F.col("start")).alias("length"),
                F.xxhash64("row", "piece", F.monotonically_increasing_id()).alias("place")))
    counts = np.zeros(window + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().toLocalIterator():
        counts[length] = count
    ends = bucket_ends(counts, buckets)
    padded = F.array_min(F.filter(F.array(*[F.lit(end).cast("long") for end in ends or [window]]),
                                  lambda end: end >= F.col("length")))
    shards = int(counts.sum() // 100_000) + 1
    placed = running_positions(pieces.withColumn("padded_length", padded).withColumn("one", F.lit(1)),
                               ["padded_length"], "place", "one", "position", shards)
    room = F.floor(F.lit(batch_tokens) / F.col("padded_length"))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "padded_length",
                         F.floor(F.col("position") / room).alias("batch"),
                         (F.col("position") % room).cast("int").alias("slot"))
