"""Cross-sectional aggregates and benchmark joins.

Per-date and per-group statistics are computed with ``groupBy`` (partial
aggregation before the shuffle) and joined back, so a crowded date or
industry costs one pre-aggregated row per task, not one row per stock.
Tables joined back by date are bounded by the number of trading days, which
is what makes broadcasting them safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.windows import div, flag, full, lag
from signalyard.operators.prices import compound_returns, daily_return

BENCH_RETURN_PERIODS = (1, 2, 3, 10, 20, 30, 60, 90, 120, 150, 180)
BEAT_PERIODS = (10, 20, 30, 60, 90, 120, 150, 180)
INDEX_RETURN_PERIODS = (2, 3, 4, 5, 7, 10, 15, 20, 30, 60, 90, 120)
INDEX_STAT_PERIODS = (30, 60, 90)
GROUP = ("date", "industry", "sector")


def without_benchmarks(df: DataFrame, benchmarks: DataFrame) -> DataFrame:
    return df.join(benchmarks.select("symbol"), "symbol", "left_anti")


def liquidity_threshold(bars: DataFrame, benchmarks: DataFrame, q: float = 0.3) -> DataFrame:
    """Per date, the exact interpolated q-quantile of ``volume_traded`` over stocks
    (index funds excluded): one row per trading day."""
    return (without_benchmarks(bars.select("symbol", "date", "volume_traded"), benchmarks)
            .where(F.col("volume_traded").isNotNull())
            .groupBy("date").agg(F.percentile("volume_traded", q).alias("q30")))


def attach_liquidity(df: DataFrame, per_date: DataFrame, name: str = "liquid") -> DataFrame:
    """Give every row its date's threshold and flag rows strictly above it.  The
    threshold table has one row per trading day, a size bounded by the calendar."""
    return (df.join(F.broadcast(per_date), "date", "left")
            .withColumn(name, flag(F.col("volume_traded") > F.col("q30"))))


def liquidity_filter(df: DataFrame, benchmarks: DataFrame, q: float = 0.3) -> DataFrame:
    """Per date, the exact interpolated q-quantile of ``volume_traded`` over stocks
    (index funds excluded) attached to every row; ``liquid`` is strictly above it.
    Pass a narrow frame: the threshold is computed from ``df`` itself."""
    return attach_liquidity(df, liquidity_threshold(df, benchmarks, q))


def benchmark_series(bars: DataFrame, symbol: str = "XMKT",
                     periods: Sequence[int] = BENCH_RETURN_PERIODS) -> DataFrame:
    """One row per date of the benchmark: its close and compound returns over its own rows."""
    b = bars.where(F.col("symbol") == symbol).select("symbol", "date", "close")
    b = compound_returns(daily_return(b), periods)
    return b.select("date", F.col("close").alias("bench_close"),
                    *[F.col(f"return_{n}").alias(f"bench_return_{n}") for n in periods])


def attach_benchmark(df: DataFrame, bench: DataFrame) -> DataFrame:
    """Left join the benchmark's per-date row; one symbol's dates are a calendar-sized table."""
    return df.join(F.broadcast(bench), "date", "left")


def beats_benchmark(df: DataFrame, periods: Sequence[int] = BEAT_PERIODS,
                    factor: float = 1.2) -> DataFrame:
    """n-row gross return above ``factor`` times the benchmark's."""
    return df.withColumns({f"beats_{n}": flag(F.col(f"return_{n}") > factor * F.col(f"bench_return_{n}"))
                           for n in periods})


def industry_key(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def benchmark_trend(fund_rows: DataFrame) -> DataFrame:
    """Up-trend of an index fund: its 50-row EMA above its 100-row EMA."""
    return fund_rows.withColumn("uptrend", flag(F.col("ema_50") > F.col("ema_100")))


def industry_regime(stocks: DataFrame, fund_trend: DataFrame, funds: DataFrame) -> DataFrame:
    """Give each stock row the up-trend of its industry's fund on the same date."""
    trend = (fund_trend.join(funds.select("symbol", industry_key("industry").alias("industry_key")), "symbol")
             .where(F.col("industry_key").isNotNull())
             .select("date", "industry_key", F.col("uptrend").alias("industry_uptrend")))
    return (stocks.withColumn("industry_key", industry_key("industry"))
            .join(trend, ["date", "industry_key"], "left").drop("industry_key"))


def cap_category(cap: Column) -> Column:
    """Size bucket of a cap in billions."""
    return (F.when((cap > 0) & (cap <= 2), "small").when((cap > 2) & (cap <= 10), "mid")
            .when((cap > 10) & (cap <= 1e7), "big"))


def pct_change(df: DataFrame) -> DataFrame:
    return df.withColumn("pct_change", div("close", lag("close", 1)) - 1)


def market_cap_history(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Daily cap in billions: shares from the screened cap over the close on the
    panel's last date, times each day's close."""
    last_date = bars.select(F.max("date")).scalar()
    last_close = (bars.groupBy("symbol")
                  .agg(F.max(F.when(F.col("date") == last_date, F.col("close"))).alias("_last_close")))
    shares = (universe.select("symbol", "market_cap_bn").join(last_close, "symbol", "left")
              .select("symbol", div("market_cap_bn", "_last_close").alias("shares_bn")))
    out = bars.join(shares, "symbol", "left").withColumn("cap", F.col("shares_bn") * F.col("close"))
    return out.withColumn("cap_category", cap_category(F.col("cap")))


def sector_cap_stats(caps: DataFrame, keep_uncapped: bool = False) -> DataFrame:
    """Sum, count, mean and sample sd of cap per (date, industry, sector), and each
    row's share.  One-member groups get nulls (their sd is undefined).  Rows without
    a cap are left out unless ``keep_uncapped``; they never count as members."""
    rows = caps if keep_uncapped else caps.where(F.col("cap").isNotNull())
    stats = rows.groupBy(*GROUP).agg(F.sum("cap").alias("cap_sum"), F.count("cap").alias("cap_count"),
                                     F.avg("cap").alias("cap_mean"), F.stddev_samp("cap").alias("cap_sd"))
    single = F.col("cap_count") < 2
    out = rows.join(stats, list(GROUP), "left")
    return out.withColumns({
        "cap_share": F.when(~single, div("cap", "cap_sum")),
        "cap_sum": F.when(~single, F.col("cap_sum")),
        "cap_count": F.when(~single, F.col("cap_count")),
        "cap_mean": F.when(~single, F.col("cap_mean")),
        "cap_sd": F.when(~single, F.col("cap_sd")),
    })


def sector_index(stats: DataFrame) -> DataFrame:
    """Cap-weighted daily index per (date, industry, sector): 1 + sum(pct_change x share).

    Expects ``pct_change`` (close over the previous bar's close, minus 1) on each row.
    A group without any known term stands at 1.
    """
    terms = stats.withColumn("_term", F.col("pct_change") * F.col("cap_share"))
    index = terms.groupBy(*GROUP).agg((1 + F.coalesce(F.sum("_term"), F.lit(0.0))).alias("index"))
    keys = ("industry", "sector")
    cols = {f"index_return_{n}": full(F.product, "index", n, keys=keys) for n in INDEX_RETURN_PERIODS}
    for n in INDEX_STAT_PERIODS:
        cols[f"index_mean_{n}"] = full(F.avg, "index", n, keys=keys)
        cols[f"index_sd_{n}"] = full(F.stddev_samp, "index", n, keys=keys)
    index = index.withColumns(cols)
    return index.withColumns({f"index_floor_{n}": F.col(f"index_mean_{n}") - 2 * F.col(f"index_sd_{n}")
                              for n in INDEX_STAT_PERIODS})


def peer_valuation(df: DataFrame, value: str = "pe") -> DataFrame:
    """Mean and sample sd of a ratio per (date, industry, sector) and the cheapness
    score (mean - value) / sd.  One-member groups get nulls."""
    rows = df.where(F.col(value).isNotNull())
    stats = rows.groupBy(*GROUP).agg(F.avg(value).alias(f"{value}_mean"),
                                     F.stddev_samp(value).alias(f"{value}_sd"),
                                     F.count(value).alias("_n"))
    out = df.join(stats, list(GROUP), "left")
    single = F.coalesce(F.col("_n"), F.lit(0)) < 2
    out = out.withColumns({f"{value}_mean": F.when(~single, F.col(f"{value}_mean")),
                           f"{value}_sd": F.when(~single, F.col(f"{value}_sd"))})
    return out.withColumn("score", F.when(F.col(value).isNotNull(),
                                          div(F.col(f"{value}_mean") - F.col(value), f"{value}_sd"))).drop("_n")


def drawdown_recovery(bars: DataFrame, peak: str, bottom: str, today: str) -> DataFrame:
    """For symbols with a bar on ``peak``: today/peak, bottom/peak and their difference."""
    dates = [F.lit(d).cast("date") for d in (peak, bottom, today)]
    picked = bars.where(F.col("date").isin(*dates))

    def close_on(d: Column) -> Column:
        return F.max(F.when(F.col("date") == d, F.col("close")))

    per = (picked.groupBy("symbol")
           .agg(close_on(dates[0]).alias("_peak"), close_on(dates[1]).alias("_bottom"),
                close_on(dates[2]).alias("_today"),
                F.max((F.col("date") == dates[0]).cast("int")).alias("_has_peak"))
           .where(F.col("_has_peak") == 1))
    return (per.withColumns({"today_peak": div("_today", "_peak"), "bottom_peak": div("_bottom", "_peak")})
            .withColumn("difference", F.col("today_peak") - F.col("bottom_peak"))
            .select("symbol", "today_peak", "bottom_peak", "difference"))


def industry_laggards(recovery: DataFrame) -> DataFrame:
    """Recovering stocks (positive difference) more than one sd below their industry's
    mean today/peak, with the industry bands."""
    stats = (recovery.where(F.col("today_peak").isNotNull()).groupBy("industry")
             .agg(F.avg("today_peak").alias("industry_mean"), F.stddev_samp("today_peak").alias("_sd")))
    stats = stats.withColumns({
        "minus_1sd": F.col("industry_mean") - F.col("_sd"),
        "minus_2sd": F.col("industry_mean") - 2 * F.col("_sd"),
        "plus_1sd": F.col("industry_mean") + F.col("_sd"),
        "plus_2sd": F.col("industry_mean") + 2 * F.col("_sd"),
    }).drop("_sd")
    out = recovery.join(stats, "industry", "inner")
    return (out.where((F.col("today_peak") < F.col("minus_1sd")) & (F.col("difference") > 0))
            .select("symbol", "industry", "today_peak", "difference", "industry_mean",
                    "minus_1sd", "minus_2sd", "plus_1sd", "plus_2sd"))


def group_median(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                 prefix: str = "industry_median_") -> DataFrame:
    """Exact median (mean of the two middle values for an even count) per group, joined back."""
    med = df.groupBy(*keys).agg(*[F.median(v).alias(f"{prefix}{v}") for v in values])
    return df.join(med, list(keys), "left")
