"""Exact top-k inner products by the threshold algorithm.

The vectors are cut into blocks, and each block keeps one list per dimension, sorted by
that component. For a query the lists are read from the end that suits the sign of its
weight. No vector below the depth read so far can score more than the query's product
with the components at that depth, so reading stops once the k-th best beats that bound.
Blocks of queries meet blocks of vectors by an equality join on the cell of a grid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.tables import cut_lineage

QUERY_BLOCK = 1024
VECTOR_BLOCK = 8192


class SortedLists:
    """A block of vectors with one descending list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.largest = int(np.abs(vectors).max(initial=0))
        self.doubles = vectors.astype(np.float64) if self.largest < 2**53 else None
        self.order = np.argsort(-vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)

    def products(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Scores of the chosen rows. Doubles are exact, and faster, while every sum fits 53 bits."""
        if self.doubles is None or self.largest * int(np.abs(query).sum()) >= 2**53:
            return self.vectors[rows] @ query
        if 4 * np.count_nonzero(rows) < len(rows):
            return (self.doubles[rows] @ query.astype(np.float64)).astype(np.int64)
        return (self.doubles @ query.astype(np.float64))[rows].astype(np.int64)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors whose id is not the query's; ties to smaller ids."""
        used = np.flatnonzero(query)
        rows, depth = len(self.ids), 0
        seen = np.zeros(rows, dtype=bool)
        scores = np.empty(rows, dtype=np.int64)
        own = self.ids == query_id
        falling = query[used] > 0
        while depth < rows:
            reach = min(rows, max(k, rows // 64, 4 * depth))
            ranks = np.arange(depth, reach)[:, None]
            ranks = np.where(falling, ranks, rows - 1 - ranks)
            fresh = np.zeros(rows, dtype=bool)
            # A query of zeros has no list to read: every vector scores zero.
            fresh[self.order[ranks, used] if len(used) else slice(None)] = True
            fresh &= ~seen
            scores[fresh] = self.products(query, fresh)
            seen |= fresh
            depth = reach
            found = np.flatnonzero(seen & ~own)
            if seen.all():
                break
            if len(found) >= k:
                kth = np.partition(scores[found], len(found) - k)[len(found) - k]
                edge = self.sorted[np.where(falling, depth - 1, rows - depth), used]
                if kth > int(edge @ query[used]):  # on a tie an unread vector may have a smaller id
                    break
        if len(found) > k:
            kth = np.partition(scores[found], len(found) - k)[len(found) - k]
            found = found[scores[found] >= kth]
        found = found[np.lexsort((self.ids[found], -scores[found]))[:k]]
        return self.ids[found], scores[found]


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Rows ``id, v`` packed into rows ``ids, data`` of at most ``size`` vectors of one length."""
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["v"].map(len)):
                for at in range(0, len(part), size):
                    rows = part.iloc[at:at + size]
                    yield pd.DataFrame({"width": [len(rows["v"].iloc[0])],
                                        "ids": [rows["id"].to_numpy(dtype="<i8").tobytes()],
                                        "data": [np.stack(rows["v"].to_numpy()).astype("<i8").tobytes()]})

    return vectors.mapInPandas(packed, "width int, ids binary, data binary")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but those of its own id.

    Both tables have a long ``id`` and an array of whole numbers ``v``; a query meets only
    vectors of its own length. Rows with a null id, a null array or a null component take
    no part. Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the smaller
    id, and a query with fewer partners gets them all. Products must fit 64 bits.
    """
    whole = F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull())
    vectors, queries = vectors.where(whole).select("id", "v"), queries.where(whole).select("id", "v")
    columns = vectors.count() // VECTOR_BLOCK + 1
    asked = cut_lineage(_blocks(queries.repartition(queries.count() // QUERY_BLOCK + 1), QUERY_BLOCK)
                        .withColumn("row", F.spark_partition_id()))
    last = asked.agg(F.max("row")).first()[0] or 0
    stored = (_blocks(vectors, VECTOR_BLOCK).withColumnsRenamed({"ids": "s_ids", "data": "s_data", "width": "s_width"})
              .withColumn("column", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(columns)))
              .withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(last)))))
    spread = asked.withColumn("column", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(columns - 1).cast("long"))))
    met = stored.join(spread, ["row", "column"]).where("width = s_width")

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                read = lambda data, w=row.width: np.frombuffer(data, "<i8").reshape(-1, w)
                lists = SortedLists(np.frombuffer(row.s_ids, "<i8"), read(row.s_data))
                found = [(query_id, *lists.top(query_id, query, k)) for query_id, query in
                         zip(np.frombuffer(row.ids, "<i8").tolist(), read(row.data), strict=True)]
                yield pd.DataFrame({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                                    "vec_id": np.concatenate([f[1] for f in found]),
                                    "score": np.concatenate([f[2] for f in found])})

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInPandas(best, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
