"""Quality gates and the seven buy and seven sell rules.

Rules are boolean projections over one row of the feature table: no joins,
no shuffles.  The formulas are kept exactly as the rule set defines them,
including two branches that can never be true (RSI at its 35-row max yet
below its value two rows back; the histogram turning positive while falling).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.windows import flag, lag, rolling

BUY_RULES = tuple(f"buy_{i}" for i in range(1, 8))
SELL_RULES = tuple(f"sell_{i}" for i in range(1, 8))


def c(name: str) -> Column:
    return F.col(name)


def quality_gates(df: DataFrame) -> DataFrame:
    """EPS trend, fundamentals quality, size and liquidity gates; unknown is false.

    Needs ``g_0_60, g_60_120, g_120_180`` (EPS momentum), carried operating cash
    flow and revenue with their 4-reports-earlier values, ``market_cap_calc``
    (millions) and ``volume``.
    """
    if "volume_mean_90" not in df.columns:
        df = quality_gates_volume(df)
    return df.withColumns({
        "eps_growing": flag((c("g_0_60") >= 0) & (c("g_60_120") > 0) & (c("g_120_180") > 0)),
        "eps_falling": flag((c("g_0_60") <= 0) & (c("g_60_120") < 0) & (c("g_120_180") < 0)),
        "good_fundamentals": flag((c("net_oper_cf_ttm") > c("net_oper_cf_ttm_4"))
                                  & (c("total_revenue_ttm") > c("total_revenue_ttm_4"))),
        "large": flag(c("market_cap_calc") > 2000),
        "liquid": flag(c("volume_mean_90") > 300000),
    }).withColumn("gate", ~c("eps_falling") & c("good_fundamentals") & c("liquid") & c("large"))


GATES = ("eps_growing", "eps_falling", "good_fundamentals", "large", "liquid", "gate")


def quality_gates_volume(df: DataFrame) -> DataFrame:
    """The 90-row mean volume the liquidity gate reads."""
    return rolling(df, [("volume_mean_90", "avg", "volume", 90)])


def rule_inputs(df: DataFrame) -> DataFrame:
    """Lags the rules read that the indicator families do not already provide."""
    return df.withColumns({
        "_close_1": lag("close", 1),
        "_mid_1": lag("bb_mid", 1),
        "_ratio_10_20_1": lag("ratio_10_20", 1),
        "_ratio_10_20_2": lag("ratio_10_20", 2),
        "_ratio_20_50_1": lag("ratio_20_50", 1),
        "_ratio_20_50_2": lag("ratio_20_50", 2),
        "_ratio_50_200_1": lag("ratio_50_200", 1),
    })


def buy_rules(df: DataFrame) -> DataFrame:
    """``buy_1`` ... ``buy_7``; expects :func:`quality_gates` and :func:`rule_inputs` columns."""
    rsi, hist, line, sig = c("rsi"), c("macd_hist"), c("macd_line"), c("macd_signal")
    close, mid, width = c("close"), c("bb_mid"), c("bb_std")
    gate = c("gate")
    a, b = c("ratio_10_20"), c("ratio_20_50")
    return df.withColumns({
        # Momentum.
        "buy_1": flag((c("rsi_lag_2") < rsi) & (rsi < c("rsi_max_35")) & (hist >= c("macd_hist_lag_1"))
                      & (c("macd_line_slope_3") > 0) & (c("macd_line_slope_3") > c("macd_line_slope_5"))
                      & (line > sig) & (close < mid + width) & gate),
        # MACD cross.
        "buy_2": flag((close < mid + width) & (sig < line) & (line < c("macd_signal_lag_3")) & gate),
        # Histogram rebound from a deep trough.
        "buy_3": flag((rsi > c("rsi_lag_3")) & (hist > c("macd_hist_lag_3"))
                      & (c("macd_hist_lag_1") > c("macd_hist_lag_3")) & (c("macd_hist_lag_2") > c("macd_hist_lag_3"))
                      & (c("hist_mean_35") - 3 * c("hist_sd_35") < c("macd_hist_lag_3"))
                      & (c("macd_hist_lag_3") < c("hist_mean_35") - 1.75 * c("hist_sd_35"))
                      & (hist < 0) & gate),
        # Converging averages.
        "buy_4": flag((a > 0.99) & (a < 1.01) & (b > c("_ratio_20_50_1")) & (c("_ratio_10_20_1") > c("_ratio_10_20_2"))
                      & (a > c("_ratio_10_20_2")) & (a > b) & ((b - c("_ratio_20_50_1")) / 2 > 0.001)
                      & (c("g_0_60") >= 0) & c("liquid") & c("large") & c("good_fundamentals")),
        # Golden cross.
        "buy_5": flag((c("ratio_50_200") > 1) & (c("_ratio_50_200_1") < 1) & (c("d_upper") < 0)
                      & (rsi < 60) & c("liquid")),
        # RSI crossing down through its 35-row mean.
        "buy_6": flag(c("rsi_mean_down_35") & c("large") & c("liquid")),
        # Alerted rule.
        "buy_7": flag((rsi > c("rsi_lag_3")) & (hist >= c("macd_hist_lag_1")) & (c("macd_line_slope_3") > 0)
                      & (line > sig) & (close < mid) & gate),
    })


def sell_rules(df: DataFrame) -> DataFrame:
    """``sell_1`` ... ``sell_7``; expects :func:`rule_inputs` columns."""
    rsi, hist, line, sig = c("rsi"), c("macd_hist"), c("macd_line"), c("macd_signal")
    close, mid, width = c("close"), c("bb_mid"), c("bb_std")
    macd_down = (c("macd_line_lag_2") > c("macd_signal_lag_2")) & (line < sig)
    t = c("hist_mean_70") + 2 * c("hist_sd_70")
    return df.withColumns({
        "sell_1": flag(((rsi == c("rsi_max_35")) & (rsi < c("rsi_lag_2")))
                       | ((hist < c("macd_hist_lag_2")) & (c("macd_line_slope_3") < 0))
                       | macd_down
                       | ((close < mid) & (c("_close_1") > c("_mid_1")))),
        "sell_2": flag((close > mid + width) | macd_down),
        "sell_3": flag((hist < c("macd_hist_lag_2")) & (c("macd_hist_lag_1") < c("macd_hist_lag_2"))),
        "sell_4": flag((c("ratio_20_50") < c("_ratio_20_50_1")) & (c("_ratio_20_50_1") < c("_ratio_20_50_2"))),
        "sell_5": flag((c("ratio_50_200") < 1) & (c("_ratio_50_200_1") > 1)),
        "sell_6": flag(c("rsi_up_80")),
        "sell_7": flag(((c("macd_hist_lag_1") < t) & (t < hist))
                       | ((line > sig) & (c("macd_line_lag_1") < c("macd_signal_lag_1")) & (hist < c("macd_hist_lag_1")))),
    })


def compose_signals(df: DataFrame, strategies: Sequence[tuple[str, Sequence[str], Sequence[str]]],
                    liquidity: str = "liquid_q30") -> DataFrame:
    """Per strategy (name, buy flags, sell flags): ``{name}_buy`` = all buy flags and
    the liquidity flag; ``{name}_sell`` = all sell flags."""
    cols = {}
    for name, buys, sells in strategies:
        buy = c(liquidity)
        for f in buys:
            buy = buy & c(f)
        sell = F.lit(True)
        for f in sells:
            sell = sell & c(f)
        cols[f"{name}_buy"] = flag(buy)
        cols[f"{name}_sell"] = flag(sell)
    return df.withColumns(cols)
