"""Trailing statistics from joined blocks against windows taken one by one."""

from __future__ import annotations

import numpy as np

from pyspark.sql import functions as F

from signalyard.functions.recursive import indicator_pass
from signalyard.functions.trailing import add_statistics
from signalyard.functions.windows import lag, rolling


def test_blocks_equal_single_windows_after_a_spike_and_a_gap():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(2, 900)).cumsum(axis=1) + 50
    x[100], x[300], x[500:620] = np.nan, 1e9, 7.3
    wanted = {"avg": np.mean, "stddev_pop": np.std, "min": np.min, "max": np.max}
    series = {"x": x, "y": y}
    add_statistics(series, [(f"{agg}_{n}", agg, "x", n) for agg in wanted for n in (1, 3, 70, 200)]
                   + [("corr", "corr", ("x", "y"), 30)])
    for n in (1, 3, 70, 200):
        windows = np.lib.stride_tricks.sliding_window_view(np.r_[np.full(n - 1, np.nan), x], n)
        for agg, of in wanted.items():
            np.testing.assert_allclose(series[f"{agg}_{n}"], of(windows, axis=1), rtol=1e-11, atol=1e-13)
    assert series["stddev_pop_70"][600] == 0 and np.isnan(series["corr"][[115, 600]]).all()
    np.testing.assert_allclose(series["corr"][250], np.corrcoef(x[221:251], y[221:251])[0, 1])


def test_long_windows_are_not_sliding_frames(spark):
    bars = spark.range(500).selectExpr("'S' as symbol", "id as date", "cast(id as double) as close")
    df = rolling(bars, [("mean", "avg", "close", 200), ("mean_of_mean", "avg", "mean", 100)])
    assert "Window" not in df._jdf.queryExecution().optimizedPlan().toString()
    last = df.where("date = 499").first()
    assert (last["mean"], last["mean_of_mean"]) == (399.5, 350.0)


def test_lags_and_ratios_of_the_pass_equal_windows(spark):
    rows = [("S", None, 7.0, 2.0)] + [("S", i, None if i == 4 else float(i), float(i % 3)) for i in range(9)]
    bars = spark.createDataFrame(rows, "symbol string, date int, x double, y double")
    df = indicator_pass(bars, ema_spans=(), rsi_of=(), with_macd=False,
                        statistics=[("r", "ratio", ("x", "y"), 1), ("r_2", "lag", "r", 2), ("x_20", "lag", "x", 20)])
    df = df.withColumn("want", F.try_divide("x", "y"))
    found = df.select("r", "r_2", "x_20", "want", lag("want", 2).alias("want_2")).collect()
    assert len(found) == 10 and sum(row.r_2 is not None for row in found) == 4
    assert all((row.r, row.r_2, row.x_20) == (row.want, row.want_2, None) for row in found)
