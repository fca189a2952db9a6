"""Whitening of embeddings by their leading principal components.

The components come from subspace iteration. A block of directions Q is multiplied by the
covariance without ever forming it: every task centres its vectors X and adds up Xᵀ(XQ).
Between two orthonormalisations a Chebyshev polynomial of the covariance is applied, by a
recurrence with one such pass over the data for each degree; it damps the unwanted part of
the spectrum far faster than plain powers. A Rayleigh-Ritz step then gives eigenvalues,
vectors and their residuals, and iteration ends once the residuals certify the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.tables import cut_lineage

BLOCK_ROWS = 8192
TASK_ROWS = 32 * BLOCK_ROWS
DEGREE = 12
DIRECTIONS = 32
# Residuals are compared with the largest eigenvalue.
CERTIFIED, ROUNDING = 1e-13, 1e-10


def pack_rows(vectors: DataFrame) -> DataFrame:
    """The arrays of whole numbers ``x``, all of one length, as blocks of the narrowest type that holds them."""
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = np.stack(batch["x"].iloc[at:at + BLOCK_ROWS].to_numpy())
                kind = np.result_type(np.min_scalar_type(int(rows.min())), np.min_scalar_type(int(rows.max())), np.int8)
                kind = kind if kind.kind == "i" else np.dtype(np.int64)
                yield pd.DataFrame({"kind": [kind.str], "data": [rows.astype(kind).tobytes()]})

    return vectors.select("x").mapInPandas(packed, "kind string, data binary")


def add_up(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part(rows)`` over all blocks; every task hands on one small matrix."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for data, stored in zip(batch["data"], batch["kind"], strict=True):
                found = part(np.frombuffer(data, stored).reshape(-1, width))
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"i": np.arange(total.size, dtype="int32"), "v": total.ravel()})

    rows = blocks.mapInPandas(sums, f"i int, v {kind}").groupBy("i").agg(F.sum("v").alias("v")).coalesce(8).toPandas()
    return rows.sort_values("i")["v"].to_numpy().reshape(part(np.zeros((1, width), dtype=np.int64)).shape)


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors, as columns, of a symmetric
    matrix without negative eigenvalues that is only known by its products.

    The directions are doubled when a round hardly helps, as it does where many eigenvalues
    are almost equal; with as many as ``size`` the Rayleigh-Ritz step is exact.
    """
    random = np.random.default_rng(0)
    q = np.linalg.qr(random.standard_normal((size, min(size, DIRECTIONS))))[0]
    last = np.inf
    while True:
        image = multiply(q)
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        top = max(values[0], np.finfo(float).tiny)
        missed = np.linalg.norm(image[:, :wanted] - q[:, :wanted] * values[:wanted], axis=0).max() / top
        if missed <= CERTIFIED or q.shape[1] == size or last / 2 < missed <= ROUNDING:
            return values[:wanted], q[:, :wanted]
        if missed > last / 10:
            more = random.standard_normal((size, min(size, 2 * q.shape[1]) - q.shape[1]))
            q = np.linalg.qr(np.hstack([q, more]))[0]
            last = np.inf
            continue
        last = missed
        # Chebyshev polynomials stay within 1 on [0, edge] and grow fast above it.
        half = max(values[-1], top * 1e-6) / 2
        before, now = q, (image - half * q) / half
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (multiply(now) - half * now) / half - before
        q = np.linalg.qr(now)[0]


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Projects vectors onto their leading principal components, scaled to variance one.

    ``vectors`` has ``id`` and an array of whole numbers ``x``. Every distinct vector counts
    once in the mean and covariance, so copies don't weigh. Returns a row per vector and
    component: ``id, component`` (from 1), ``n`` (distinct vectors), ``deviation`` (the squared
    distance from the mean, times n squared; null beyond 64 bits), ``whitened, explained`` (the
    component's share of the variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity at most). Null arrays, arrays with nulls and those
    not of the commonest length take no part. Components without variance are left out, so a
    single distinct vector gives no rows.
    """
    vectors = vectors.where(F.col("x").isNotNull() & ~F.exists("x", lambda v: v.isNull())).select("id", "x")
    lengths = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width"))
    found = lengths.first()
    width = found["width"] if found else 0
    vectors = vectors.where(F.size("x") == width)
    schema = ("component int, n long, deviation long, whitened double, explained double, identity_error double")
    empty = vectors.select("id").where("false").withColumns(
        {name: F.lit(None).cast(kind) for name, kind in map(str.split, schema.split(", "))})
    if not width:
        return empty
    # Every pass reads all blocks, so they lie in few tasks that are worth starting.
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, found["count"] // TASK_ROWS)
    blocks = cut_lineage(pack_rows(vectors.select("x").distinct().coalesce(tasks)))
    counted = add_up(blocks, width, lambda x: np.column_stack([x.sum(axis=0, dtype=np.int64), np.full(width, len(x))]), "long")
    sums, n = counted[:, 0], int(counted[0, 1])
    mean = sums / n

    def multiply(q: np.ndarray) -> np.ndarray:
        return add_up(blocks, width, lambda x: (x - mean).T @ ((x - mean) @ q)) / n

    spread = float(add_up(blocks, width, lambda x: np.array([[((x - mean)**2).sum()]]))[0, 0]) / n
    if not spread:
        return empty
    values, directions = leading_components(multiply, width, min(components, width))
    kept = values > 1e-12 * spread
    values, scaled = values[kept], directions[:, kept] / np.sqrt(values[kept])
    spherical = add_up(blocks, width, lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled)) / n
    error = float(np.abs(spherical - np.eye(len(values))).max())

    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(x.to_numpy()) - mean) @ scaled)) if len(x) else pd.Series([], dtype=object)

    total = F.array(*[F.lit(int(s)) for s in sums])
    apart = F.zip_with("x", total, lambda v, s: F.lit(n) * v - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda t, v: F.try_add(t, F.try_multiply(v, v)))
    shares = F.array(*[F.lit(float(v / spread)) for v in values])
    return (vectors.select("id", deviation.alias("deviation"), F.posexplode(project("x")).alias("at", "whitened"))
            .select("id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
