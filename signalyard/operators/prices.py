"""Price, volume and return windows over clean bars (per symbol, in date order)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.windows import div, flag, lag, lead, rolling, series

OHLC = ("open", "high", "low", "close")
SUPPORT_OFFSETS = (0, 10, 20, 30, 40)
VOLUME_PERIODS = (30, 60, 90)
PRICE_LAGS = (1, 2, 3, 4, 5, 10, 15, 20, 30)
RETURN_PERIODS = (1, 2, 3, 4, 5, 10, 20, 30, 60, 90, 120, 150, 180)
STAT_PERIODS = (30, 60, 90)
FORWARD_HORIZONS = (1, 3, 5, 7, 14, 21, 30, 60, 90, 120)


def first_round_specs() -> list[tuple]:
    """Rolling statistics of volume, traded value and daily return, to take in one shared
    pass (needs ``volume_traded`` and ``daily_return``)."""
    specs = [(f"traded_mean_{n}", "avg", "volume_traded", n) for n in VOLUME_PERIODS]
    specs += [(f"volume_mean_{n}", "avg", "volume", n) for n in VOLUME_PERIODS]
    specs += [(f"return_mean_{n}", "avg", "daily_return", n) for n in STAT_PERIODS]
    specs += [(f"return_sd_{n}", "stddev_samp", "daily_return", n) for n in STAT_PERIODS]
    return specs


def history_counts(bars: DataFrame) -> DataFrame:
    """Number of clean bars per symbol."""
    return bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"))


def require_history(bars: DataFrame, min_rows: int = 15) -> DataFrame:
    """Keep only symbols with at least ``min_rows`` bars (a per-symbol count window)."""
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    return bars.withColumn("_bars", n).where(F.col("_bars") >= min_rows).drop("_bars")


def support_resistance(df: DataFrame, fields: Sequence[str] = OHLC,
                       offsets: Sequence[int] = SUPPORT_OFFSETS, n: int = 10) -> DataFrame:
    """``min_{f}_{k}``/``max_{f}_{k}``: extremes of the ``n`` rows ending ``k`` rows back,
    which is the extreme ending on this row, ``k`` rows back."""
    df = rolling(df, [(f"{agg}_{f}_0", agg, f, n) for f in fields for agg in ("min", "max")])
    return df.withColumns({f"{agg}_{f}_{k}": lag(f"{agg}_{f}_0", k)
                           for f in fields for k in offsets if k for agg in ("min", "max")})


def volume_profile(df: DataFrame, periods: Sequence[int] = VOLUME_PERIODS) -> DataFrame:
    """Traded value in billions and its rolling means, with rolling mean volume."""
    df = df.withColumn("volume_traded", F.col("close") * F.col("volume") / F.lit(1e9))
    return rolling(df, [(f"traded_mean_{n}", "avg", "volume_traded", n) for n in periods]
                   + [(f"volume_mean_{n}", "avg", "volume", n) for n in periods])


def price_lags(df: DataFrame, lags: Sequence[int] = PRICE_LAGS,
               fields: Sequence[str] = OHLC) -> DataFrame:
    return df.withColumns({f"{f}_lag_{k}": lag(f, k) for f in fields for k in lags})


def daily_return(df: DataFrame) -> DataFrame:
    """Gross return on the previous bar's close (1.05 is +5%)."""
    return df.withColumn("daily_return", div("close", lag("close", 1)))


def compound_returns(df: DataFrame, periods: Sequence[int] = RETURN_PERIODS) -> DataFrame:
    """Product of the last ``n`` daily returns; needs ``daily_return``.

    When all ``n`` returns exist the product telescopes to close / close ``n`` rows
    back.  How many exist is a difference of running counts, whatever ``n`` is.
    """
    so_far = series().rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_returns", F.count("daily_return").over(so_far))
    df = df.withColumns({f"return_{n}": F.when(F.col("_returns") - F.coalesce(lag("_returns", n), F.lit(0)) == n,
                                               div("close", lag("close", n))) for n in periods})
    return df.drop("_returns")


def return_stats(df: DataFrame, periods: Sequence[int] = STAT_PERIODS) -> DataFrame:
    """Rolling mean and sample sd of daily return, and a floor of mean - 2 sd."""
    df = rolling(df, [(f"return_mean_{n}", "avg", "daily_return", n) for n in periods]
                 + [(f"return_sd_{n}", "stddev_samp", "daily_return", n) for n in periods])
    return df.withColumns({f"return_floor_{n}": F.col(f"return_mean_{n}") - 2 * F.col(f"return_sd_{n}")
                           for n in periods})


def forward_returns(df: DataFrame, horizons: Sequence[int] = FORWARD_HORIZONS,
                    label_horizon: int = 30, threshold: float = 1.05) -> DataFrame:
    """Close ``h`` rows ahead and its gross ratio to today's; an outcome, not a feature."""
    df = df.withColumns({f"next_close_{h}": lead("close", h) for h in horizons})
    df = df.withColumns({f"next_return_{h}": div(f"next_close_{h}", "close") for h in horizons})
    if label_horizon in horizons:
        df = df.withColumn(f"label_{label_horizon}",
                           flag(F.col(f"next_return_{label_horizon}") >= threshold))
    return df


def return_outliers(df: DataFrame, threshold: float = 1.5) -> DataFrame:
    """Bars whose gross daily return exceeds ``threshold``: likely bad prices."""
    prev = lag("close", 1)
    return (df.withColumn("prev_close", prev)
            .withColumn("daily_return", div("close", "prev_close"))
            .where(F.col("daily_return") > threshold)
            .select("symbol", "date", "prev_close", "close", "daily_return"))
