"""Event flags: boolean columns on indicator values.

Comparisons are strict and an unknown comparison is false.  A "cross" tests
an older value against today's threshold, so it can stay true for several
rows; that is the intended behaviour of these flags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.recursive import EMA_SPANS
from signalyard.functions.windows import div, flag, lag
from signalyard.operators.trend import RSI_PERIODS, ema_pairs

RSI_LEVELS = tuple(range(20, 100, 10))
DIVERGENCE_LAGS = (10, 15, 20, 30)
BAND_KS = (1, 2)
ZSCORE_KS = (2, 3)


def _c(name: str) -> Column:
    return F.col(name)


def rsi_level_cross(df: DataFrame, levels: Sequence[int] = RSI_LEVELS) -> DataFrame:
    """``rsi_up_L``: RSI above L now and below it two rows back; ``rsi_down_L`` mirrors."""
    cols = {}
    for lv in levels:
        cols[f"rsi_up_{lv}"] = flag((_c("rsi") > lv) & (_c("rsi_lag_2") < lv))
        cols[f"rsi_down_{lv}"] = flag((_c("rsi") < lv) & (_c("rsi_lag_2") > lv))
    return df.withColumns(cols)


def rsi_mean_cross(df: DataFrame, periods: Sequence[int] = RSI_PERIODS) -> DataFrame:
    """RSI crossing its own n-row mean (three rows back versus today's mean)."""
    cols = {}
    for n in periods:
        m = _c(f"rsi_mean_{n}")
        cols[f"rsi_mean_up_{n}"] = flag((_c("rsi") > m) & (_c("rsi_lag_3") < m))
        cols[f"rsi_mean_down_{n}"] = flag((_c("rsi") < m) & (_c("rsi_lag_3") > m))
    return df.withColumns(cols)


def rsi_band_cross(df: DataFrame, periods: Sequence[int] = RSI_PERIODS,
                   ks: Sequence[int] = BAND_KS) -> DataFrame:
    """RSI crossing ``mean_n +/- k sd_n``: ``rsi_{upper|lower}_{k}_{up|down}_{n}``."""
    cols = {}
    for n in periods:
        for k in ks:
            for side, sign in (("upper", 1), ("lower", -1)):
                band = _c(f"rsi_mean_{n}") + sign * k * _c(f"rsi_sd_{n}")
                cols[f"rsi_{side}_{k}_up_{n}"] = flag((_c("rsi") > band) & (_c("rsi_lag_3") < band))
                cols[f"rsi_{side}_{k}_down_{n}"] = flag((_c("rsi") < band) & (_c("rsi_lag_3") > band))
    return df.withColumns(cols)


def _rsi_ratio_above(k: int, level: float) -> Column:
    """rsi / rsi_lag_k > level, where a zero lag counts as an infinite ratio."""
    lagged = _c(f"rsi_lag_{k}")
    return F.when(lagged == 0, _c("rsi") > 0).otherwise(div("rsi", lagged) > level)


def _rsi_ratio_below(k: int, level: float) -> Column:
    lagged = _c(f"rsi_lag_{k}")
    return F.when(lagged == 0, F.lit(False)).otherwise(div("rsi", lagged) < level)


def rsi_divergence(df: DataFrame, lags: Sequence[int] = DIVERGENCE_LAGS) -> DataFrame:
    """Price down 5% while RSI is up 5% over k rows (bullish), and the mirror (bearish).

    Uses the zero-filled RSI lags, so a warm-up lag of 0 reads as RSI having risen.
    """
    cols = {}
    for k in lags:
        price = div("close", lag("close", k))
        cols[f"rsi_bull_div_{k}"] = flag((price < 0.95) & _rsi_ratio_above(k, 1.05))
        cols[f"rsi_bear_div_{k}"] = flag((price > 1.05) & _rsi_ratio_below(k, 0.95))
    return df.withColumns(cols)


def bollinger_cross(df: DataFrame) -> DataFrame:
    """Close crossing each band: above it now and below it three rows back (today's band)."""
    close3 = lag("close", 3)
    cols = {}
    for band in ("mid", "upper", "lower"):
        b = _c(f"bb_{band}")
        cols[f"{band}_cross_up"] = flag((_c("close") > b) & (close3 < b))
        cols[f"{band}_cross_down"] = flag((_c("close") < b) & (close3 > b))
    return df.withColumns(cols)


def bollinger_buy_zone(df: DataFrame) -> DataFrame:
    """Close within one band-sd of the upper band for 3, 4 or "6" days, and the zone's end."""
    d = [_c("d_upper")] + [lag("d_upper", j) for j in (1, 2, 3, 4, 5)]

    def above(*idx: int) -> Column:
        cond = d[idx[0]] > -1
        for i in idx[1:]:
            cond = cond & (d[i] > -1)
        return flag(cond)

    return df.withColumns({
        "zone_3d": above(0, 1, 2),
        "zone_4d": above(0, 1, 2, 3),
        "zone_6d": above(0, 1, 2, 3, 5),
        "zone_end": flag((d[0] < -1) & (d[1] > -1)),
    })


def ema_pair_cross(df: DataFrame, spans: Sequence[int] = EMA_SPANS) -> DataFrame:
    """Shorter EMA rising above the longer: ratio above 1 now, below 1 three rows back."""
    return df.withColumns({
        f"pair_cross_{a}_{b}": flag((_c(f"ratio_{a}_{b}") > 1) & (lag(f"ratio_{a}_{b}", 3) < 1))
        for a, b in ema_pairs(spans)})


def ema_price_flags(df: DataFrame, spans: Sequence[int] = EMA_SPANS) -> DataFrame:
    """``ema_cross_n``: EMA above close now, below it one row back; ``above_n``: close above EMA."""
    cols = {}
    for n in spans:
        e = _c(f"ema_{n}")
        cols[f"ema_cross_{n}"] = flag((e > _c("close")) & (lag(f"ema_{n}", 1) < _c("close")))
        cols[f"above_{n}"] = flag(_c("close") > e)
    return df.withColumns(cols)


def zscore_recovery(df: DataFrame, spans: Sequence[int] = EMA_SPANS,
                    ks: Sequence[int] = ZSCORE_KS) -> DataFrame:
    """z-score back above -k after being below it five rows earlier."""
    return df.withColumns({
        f"z_recover_{n}_{k}": flag((_c(f"z_{n}") > -k) & (lag(f"z_{n}", 5) < -k))
        for n in spans for k in ks})


def macd_divergence(df: DataFrame, lags: Sequence[int] = DIVERGENCE_LAGS) -> DataFrame:
    """Price against MACD line over k rows.  ``macd_bull_k`` is price up 5% with the line
    ratio down 5%; ``macd_bear_k`` the mirror.  The labels are the reverse of the RSI
    divergences and the ratio ignores the line's sign, as the rule set defines them."""
    cols = {}
    for k in lags:
        price = div("close", lag("close", k))
        line = div("macd_line", lag("macd_line", k))
        cols[f"macd_bull_{k}"] = flag((price > 1.05) & (line < 0.95))
        cols[f"macd_bear_{k}"] = flag((price < 0.95) & (line > 1.05))
    return df.withColumns(cols)


def _runs(df: DataFrame, field: str, name: str, rising: bool) -> DataFrame:
    x = [_c(field)] + [lag(field, j) for j in (1, 2, 3, 4)]

    def up(a: Column, b: Column) -> Column:
        return a > b if rising else a < b

    return df.withColumns({
        f"{name}_3d": flag(up(x[0], x[1]) & up(x[1], x[2])),
        f"{name}_4d": flag(up(x[0], x[1]) & up(x[1], x[2]) & up(x[2], x[3])),
        f"{name}_3d_end": flag(up(x[1], x[0]) & up(x[1], x[2]) & up(x[2], x[3])),
        f"{name}_4d_end": flag(up(x[1], x[0]) & up(x[1], x[2]) & up(x[2], x[3]) & up(x[3], x[4])),
    })


def higher_highs(df: DataFrame) -> DataFrame:
    """Three- and four-day runs of rising highs, and the row where such a run ends."""
    return _runs(df, "high", "higher_highs", rising=True)


def lower_lows(df: DataFrame) -> DataFrame:
    """Mirror of :func:`higher_highs` on lows."""
    return _runs(df, "low", "lower_lows", rising=False)


ADX_FLAGS = ("di_cross_up", "adx_above_25")


def adx_flags(df: DataFrame) -> DataFrame:
    """The positive directional indicator rising above the negative one, and an index above 25."""
    up = F.col("plus_di") > F.col("minus_di")
    return df.withColumns({"di_cross_up": flag(up & (lag("plus_di", 1) <= lag("minus_di", 1))),
                           "adx_above_25": flag(F.col("adx") > 25)})
