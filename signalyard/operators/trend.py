"""Trend, momentum and volatility columns built on the recursive pass.

Each function adds one family and expects its inputs (``ema_{n}``, ``rsi``,
``macd_*``) from :func:`signalyard.functions.recursive.indicator_pass`.
Dependent columns are added in layers (one ``withColumns`` per layer), so
Catalyst evaluates each layer's windows in one operator after one sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.recursive import EMA_SPANS
from signalyard.functions.windows import div, lag, rolling

EMA_LAGS = (1, 5)
COEF_LAGS = (3, 5, 10)
RATIO_LAGS = (1, 2, 3, 5, 10)
RSI_LAGS = (1, 2, 3, 5, 10, 15, 20, 30)
RSI_PERIODS = (35, 70, 105, 140, 175, 210)
MACD_LAGS = (1, 2, 3, 5, 10, 15, 20, 30)
MACD_SLOPES = (3, 5, 7)
MACD_STAT_PERIODS = (35, 70, 140)
BAND_LAGS = (1, 2, 3, 5, 10)


def first_round_specs(ema_spans: Sequence[int] = EMA_SPANS, rsi_periods: Sequence[int] = RSI_PERIODS,
                      macd_periods: Sequence[int] = MACD_STAT_PERIODS, band: int = 70) -> list[tuple]:
    """Rolling statistics that the trend families read, to take in the recursive pass itself
    (Bollinger bands at their default two deviations)."""
    specs = [(f"rsi_{agg}_{n}", fn, "rsi", n) for n in rsi_periods
             for agg, fn in (("mean", "avg"), ("sd", "stddev_samp"), ("min", "min"))]
    if rsi_periods:
        specs.append(("rsi_max_35", "max", "rsi", 35))
    specs += [(f"hist_sd_{n}", "stddev_samp", "macd_hist", n) for n in macd_periods]
    specs += [(f"hist_mean_{n}", "avg", "macd_hist", n) for n in macd_periods]
    specs += _macd_means(macd_periods)
    specs += close_sd_specs(ema_spans)
    specs += [("bb_mid", "avg", "close", band), ("_bb_sd", "stddev_pop", "close", band)]
    specs.append(("bb_std_mean_100", "avg", "_bb_sd", 100))
    return specs


def close_sd_specs(spans: Sequence[int] = EMA_SPANS) -> list[tuple]:
    """The deviation of close that belongs to each average, to take in the recursive pass."""
    return [(f"close_sd_{n}", "stddev_samp", "close", n) for n in spans]


def zscore_specs(spans: Sequence[int] = EMA_SPANS) -> list[tuple]:
    """Each average's z-score and its extremes, to take in the recursive pass."""
    specs = [(f"z_{n}", "zscore", ("close", f"ema_{n}"), n) for n in spans]
    return specs + [(f"z_{n}_{agg}", agg, f"z_{n}", n) for n in spans for agg in ("min", "max")]


def ratio_specs(spans: Sequence[int] = EMA_SPANS) -> list[tuple]:
    """Each ratio of two averages and its lags, to take in the recursive pass."""
    pairs = ema_pairs(spans)
    return [(f"ratio_{a}_{b}", "ratio", (f"ema_{a}", f"ema_{b}"), 1) for a, b in pairs] + _ratio_lags(pairs)


def _ratio_lags(pairs: Sequence[tuple[int, int]]) -> list[tuple]:
    return [(f"ratio_{a}_{b}_lag_{k}", "lag", f"ratio_{a}_{b}", k) for a, b in pairs for k in RATIO_LAGS]


def _macd_means(periods: Sequence[int]) -> list[tuple]:
    return ([(f"hist_sd_mean_{n}", "avg", f"hist_sd_{n}", n) for n in periods]
            + [(f"hist_mean_min_{n}", "min", f"hist_mean_{n}", n) for n in periods])


def ema_pairs(spans: Sequence[int] = EMA_SPANS) -> list[tuple[int, int]]:
    return list(combinations(sorted(spans), 2))


def ema_slopes(df: DataFrame, spans: Sequence[int] = EMA_SPANS) -> DataFrame:
    """``ema_{n}_lag_1/5``; ``ema_coef_{n}`` = (ema - ema n rows back) / 2, and its lags."""
    cols = {f"ema_{n}_lag_{k}": lag(f"ema_{n}", k) for n in spans for k in EMA_LAGS}
    cols.update({f"ema_coef_{n}": (F.col(f"ema_{n}") - lag(f"ema_{n}", n)) / 2 for n in spans})
    df = df.withColumns(cols)
    return df.withColumns({f"ema_coef_{n}_lag_{k}": lag(f"ema_coef_{n}", k)
                           for n in spans for k in COEF_LAGS})


def ema_ratios(df: DataFrame, spans: Sequence[int] = EMA_SPANS) -> DataFrame:
    """``ratio_{a}_{b}`` = ema_a / ema_b for a < b, its lags, and one-row slope.

    Ratios and lags that the recursive pass took (see :func:`ratio_specs`) stay as they are.
    """
    pairs = ema_pairs(spans)
    df = df.withColumns({f"ratio_{a}_{b}": div(f"ema_{a}", f"ema_{b}") for a, b in pairs
                         if f"ratio_{a}_{b}" not in df.columns})
    df = rolling(df, _ratio_lags(pairs))
    return df.withColumns({f"ratio_coef_{a}_{b}": (F.col(f"ratio_{a}_{b}") - F.col(f"ratio_{a}_{b}_lag_1")) / 2
                           for a, b in pairs})


def ema_zscore(df: DataFrame, spans: Sequence[int] = EMA_SPANS) -> DataFrame:
    """Distance of close from each EMA in units of the n-row sample sd of close."""
    df = df.withColumns({f"diff_{n}": F.col("close") - F.col(f"ema_{n}") for n in spans})
    df = rolling(df, close_sd_specs(spans))
    df = df.withColumns({f"z_{n}": div(f"diff_{n}", f"close_sd_{n}") for n in spans})
    df = df.withColumns({f"z_{n}_lag_{k}": lag(f"z_{n}", k) for n in spans for k in (5, 10)})
    df = rolling(df, [(f"z_{n}_{agg}", agg, f"z_{n}", n) for n in spans for agg in ("min", "max")])
    return df.drop(*[f"close_sd_{n}" for n in spans])


def rsi_lags(df: DataFrame, lags: Sequence[int] = RSI_LAGS, source: str = "rsi") -> DataFrame:
    """RSI ``k`` rows back with missing values, warm-up included, filled by 0."""
    return df.withColumns({f"{source}_lag_{k}": F.coalesce(lag(source, k), F.lit(0.0)) for k in lags})


def rsi_stats(df: DataFrame, periods: Sequence[int] = RSI_PERIODS) -> DataFrame:
    """Rolling mean, sd and min of RSI, the 35-row max, floors and 140-row bands."""
    df = rolling(df, [(f"rsi_{agg}_{n}", fn, "rsi", n) for n in periods
                      for agg, fn in (("mean", "avg"), ("sd", "stddev_samp"), ("min", "min"))]
                 + [("rsi_max_35", "max", "rsi", 35)])
    cols = {}
    for k in [k for k in (2, 4, 6) if k <= len(periods)]:
        mins = [F.col(f"rsi_min_{n}") for n in list(periods)[:k]]
        floor = mins[0]
        for m in mins[1:]:
            floor = floor + m
        cols[f"rsi_floor_{k}"] = floor / k
    df = df.withColumns(cols)
    cols = {f"rsi_minus_floor_{k}": F.col("rsi") - F.col(f"rsi_floor_{k}")
            for k in (2, 4, 6) if k <= len(periods)}
    if 140 in periods:
        cols["rsi_upper_140"] = F.col("rsi_mean_140") + 2 * F.col("rsi_sd_140")
        cols["rsi_lower_140"] = F.col("rsi_mean_140") - 2 * F.col("rsi_sd_140")
    return df.withColumns(cols)


def macd_lags_and_slopes(df: DataFrame) -> DataFrame:
    """Lags of the three MACD series and short slopes of line and histogram.

    ``x_slope_k = (x one row back - x k rows back) / (k - 1)``: today is excluded.
    """
    series = ("macd_line", "macd_signal", "macd_hist")
    cols = {f"{s}_lag_{k}": lag(s, k) for s in series for k in MACD_LAGS}
    for s in ("macd_line", "macd_hist"):
        for k in MACD_SLOPES:
            cols[f"{s}_slope_{k}"] = (lag(s, 1) - lag(s, k)) / (k - 1)
    df = df.withColumns(cols)
    return df.withColumns({f"{s}_slope_3_lag_{k}": lag(f"{s}_slope_3", k)
                           for s in ("macd_line", "macd_hist") for k in (1, 2, 3)})


def macd_stats(df: DataFrame, periods: Sequence[int] = MACD_STAT_PERIODS) -> DataFrame:
    """Rolling sd and mean of the histogram, then a rolling mean of that sd and a
    rolling min of that mean."""
    return rolling(df, [(f"hist_sd_{n}", "stddev_samp", "macd_hist", n) for n in periods]
                   + [(f"hist_mean_{n}", "avg", "macd_hist", n) for n in periods] + _macd_means(periods))


def bollinger(df: DataFrame, n: int = 70, k: float = 2.0, std_mean: int = 100) -> DataFrame:
    """Bollinger bands with population sd, band width and distance of close to the bands."""
    df = rolling(df, [("bb_mid", "avg", "close", n), ("_bb_sd", "stddev_pop", "close", n)])
    df = df.withColumns({"bb_upper": F.col("bb_mid") + k * F.col("_bb_sd"),
                         "bb_lower": F.col("bb_mid") - k * F.col("_bb_sd")})
    df = df.withColumn("bb_std", (F.col("bb_upper") - F.col("bb_mid")) / 2).drop("_bb_sd")
    df = rolling(df, [(f"bb_std_mean_{std_mean}", "avg", "bb_std", std_mean)])
    df = df.withColumns({
        "d_lower": div(F.col("close") - F.col("bb_lower"), "bb_std"),
        "d_upper": div(F.col("close") - F.col("bb_upper"), "bb_std"),
    })
    return df.withColumns({f"{c}_lag_{j}": lag(c, j)
                           for c in ("d_lower", "d_upper", "bb_mid", "bb_upper", "bb_lower")
                           for j in BAND_LAGS})
