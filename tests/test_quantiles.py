"""Quantiles by rank against Spark's own exact percentile."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from signalyard.functions.quantiles import exact_quantiles


@pytest.mark.parametrize("ranges", [2, 7, 256])
def test_quantiles_by_rank_are_exact(spark, ranges):
    rng = random.Random(ranges)
    rows = [("one", 5.0), ("none", None), ("two", 1.0), ("two", 2.0), ("same", 3.0), ("same", 3.0), ("same", None)]
    rows += [("many", rng.gauss(0, 1)) for _ in range(3000)] + [("ties", float(rng.randrange(5))) for _ in range(2000)]
    rows += [("tail", 10 ** rng.uniform(-9, 9)) for _ in range(1001)]
    df, shares = spark.createDataFrame(rows, "k string, v double").repartition(3), [0.0, 0.25, 0.3, 0.5, 0.75, 1.0]
    got = {r.k: r.q for r in exact_quantiles(df, ["k"], "v", shares, "q", ranges).collect()}
    want = {r.k: r.q for r in df.groupBy("k").agg(F.percentile("v", shares).alias("q")).collect() if r.q}
    assert got == want and set(got) == {"one", "two", "same", "many", "ties", "tail"}
