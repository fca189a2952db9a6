"""Feature table, trading rules, the daily signal table, picks and alert digests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.recursive import indicator_pass
from signalyard.functions.windows import add_families
from signalyard.operators import cross_section as cs
from signalyard.operators import flags, prices, rules, trend
from signalyard.operators import fundamentals as fu
from signalyard.plans import market
from signalyard.session import shared_folder
from signalyard.sources.tables import Tables

# Fundamentals the rules and valuation ratios read, carried onto daily rows.
RULE_FUNDAMENTALS = ["basic_eps_ttm", "net_income_ttm", "net_oper_cf_ttm", "total_revenue_ttm",
                     "total_assets", "total_liabilities", "long_term_debt", "total_equity",
                     *fu.CARRIED_LAGS]


def rule_frame(spark: SparkSession, root: str, tables: Tables | None = None) -> DataFrame:
    """Every clean bar with the indicator, fundamental and gate columns the 14 rules read.

    Fundamentals are attached before the recursive pass: their fill shuffles bars by
    symbol, and the grouped pass reuses that partitioning.
    """
    t = tables or Tables(spark, root)
    bars = t.bars(["close", "volume"])
    daily = fu.point_in_time(bars, market._aligned(t), RULE_FUNDAMENTALS, keep_raw=("basic_eps_ttm",))
    df = indicator_pass(daily, ema_spans=(10, 20, 50, 100, 200), rsi_of=("close",), with_macd=True,
                        statistics=[*trend.first_round_specs(ema_spans=(), rsi_periods=(35,), macd_periods=(35, 70)),
                                    ("volume_mean_90", "avg", "volume", 90)])
    df = trend.rsi_stats(df, periods=(35,))
    df = trend.macd_stats(df, periods=(35, 70))
    df = trend.bollinger(df)
    df = rules.quality_gates_volume(df)
    df = fu.valuation_ratios(fu.eps_momentum(df))
    df = trend.ema_ratios(df)
    df = flags.rsi_level_cross(flags.rsi_mean_cross(trend.rsi_lags(df), periods=(35,)), levels=(80,))
    df = trend.macd_lags_and_slopes(df)
    df = rules.rule_inputs(rules.quality_gates(df))
    return rules.sell_rules(rules.buy_rules(df))


def quality_gates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    bars = t.bars(["close", "volume"])
    daily = fu.point_in_time(bars, market._aligned(t), RULE_FUNDAMENTALS, keep_raw=("basic_eps_ttm",))
    df = rules.quality_gates(fu.valuation_ratios(fu.eps_momentum(daily)))
    return df.select("symbol", "date", "eps_growing", "eps_falling", "good_fundamentals", "large", "liquid", "gate")


def buy_rules(spark: SparkSession, root: str) -> DataFrame:
    return rule_frame(spark, root).select("symbol", "date", "close", *rules.BUY_RULES)


def sell_rules(spark: SparkSession, root: str) -> DataFrame:
    return rule_frame(spark, root).select("symbol", "date", "close", *rules.SELL_RULES)


def daily_signal_table(spark: SparkSession, root: str) -> DataFrame:
    """Close, the fourteen rule flags, days from the governing earnings release and the
    previous calendar day's close, per symbol and calendar day, written as a table."""
    path = f"{shared_folder(spark).rstrip('/')}/signals-{uuid.uuid4().hex}"
    return spark.read.parquet(write_signal_table(daily_signal_table_from(Tables(spark, root)), path))


def daily_signal_table_from(t: Tables, first_day=None, last_day=None) -> DataFrame:
    """The signal table over ``t``'s bars, with the calendar spine from ``first_day`` to
    ``last_day`` (by default the bars' own first and last date)."""
    flags_df = rule_frame(t.spark, t.root, t).select("symbol", "date", "close", *rules.BUY_RULES, *rules.SELL_RULES)
    names = [*rules.BUY_RULES, *rules.SELL_RULES]
    # The spine comes from the narrow bars, so the rules are computed once.
    bars = t.bars([])
    first_day = bars.select(F.min("date")).scalar() if first_day is None else first_day
    last_day = bars.select(F.max("date")).scalar() if last_day is None else last_day
    out = fu.earnings_spine(flags_df, fu.releases(t.earnings()), carry=names,
                            first_day=first_day, last_day=last_day, symbols=bars)
    return out.select("symbol", "date", "close", *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in names],
                      "earnings_difference", "previous_day_price")


def write_signal_table(df: DataFrame, path: str) -> str:
    """Write the signal table as the next version of the table at ``path``."""
    from signalyard.sources.io import write_version

    return write_version(df, path)


def feature_frame(spark: SparkSession, root: str) -> DataFrame:
    """The wide feature table: the stock's universe entry, benchmark columns, per-symbol
    indicators and panel-wide flags."""
    t = Tables(spark, root)
    bars = t.bars(["open", "high", "low", "close", "volume"])
    df = prices.daily_return(bars.withColumn("volume_traded", F.col("close") * F.col("volume") / F.lit(1e9)))
    df = indicator_pass(df, ema_spans=(10, 20, 50, 100, 200), rsi_of=("close",), with_macd=True,
                        statistics=[*prices.first_round_specs(), *trend.first_round_specs(), *trend.zscore_specs()])
    df = add_families(
        df, prices.volume_profile, prices.price_lags, prices.forward_returns,
        lambda f: prices.return_stats(prices.compound_returns(f)),
        trend.ema_slopes, trend.macd_stats, trend.macd_lags_and_slopes,
        lambda f: flags.rsi_divergence(flags.rsi_band_cross(flags.rsi_mean_cross(flags.rsi_level_cross(
            trend.rsi_stats(trend.rsi_lags(f)))))),
        lambda f: flags.bollinger_buy_zone(flags.bollinger_cross(trend.bollinger(f))),
        lambda f: flags.ema_pair_cross(trend.ema_ratios(f)),
        lambda f: flags.zscore_recovery(trend.ema_zscore(f)),
        flags.ema_price_flags, flags.macd_divergence, flags.higher_highs, flags.lower_lows)
    df = cs.attach_benchmark(df, cs.benchmark_series(bars.select("symbol", "date", "close"), market.BENCHMARK))
    df = cs.beats_benchmark(df)
    funds = t.benchmarks()
    df = df.join(funds.select("symbol", F.lit(True).alias("_fund")), "symbol", "left")
    df = df.withColumn("benchmark_trend", F.when(F.col("_fund"), F.coalesce(F.col("ema_50") > F.col("ema_100"),
                                                                          F.lit(False)))).drop("_fund")
    df = df.join(t.universe().select("symbol", "description", "sector", "industry"), "symbol", "left")
    return _with_liquidity(df, bars, funds)


def _with_liquidity(df: DataFrame, bars: DataFrame, funds: DataFrame) -> DataFrame:
    traded = bars.select("symbol", "date", (F.col("close") * F.col("volume") / F.lit(1e9)).alias("volume_traded"))
    return cs.attach_liquidity(df, cs.liquidity_threshold(traded, funds), name="liquid_q30")


def feature_table_build(spark: SparkSession, root: str) -> DataFrame:
    return feature_frame(spark, root)


# Picks and alerts ------------------------------------------------------------------------

PICK_COLUMNS = ["symbol", "close", "consensus", "target", "potential", "sentiment", "earnings_difference"]


def signal_rows(spark: SparkSession, root: str, signal: str) -> DataFrame:
    """(symbol, date, close, fired) for a named rule or pattern flag over all clean bars."""
    if signal in rules.BUY_RULES or signal in rules.SELL_RULES:
        return rule_frame(spark, root).select("symbol", "date", "close", F.col(signal).alias("fired"))
    df = Tables(spark, root).bars(["high", "low", "close"])
    df = flags.lower_lows(flags.higher_highs(df))
    if signal not in df.columns:
        raise ValueError(f"unknown signal {signal!r}")
    return df.select("symbol", "date", "close", F.col(signal).alias("fired"))


def daily_picks(spark: SparkSession, root: str, as_of: str = "2027-01-07",
                signal: str = "higher_highs_3d") -> DataFrame:
    """A day's signal rows with the latest analyst ratings and upside to the target,
    highest potential first."""
    t = Tables(spark, root)
    day = F.lit(as_of).cast("date")
    rows = signal_rows(spark, root, signal).where((F.col("date") == day) & F.col("fired"))
    rated = (t.ratings().where(F.col("fetched_at") < F.date_add(day, 1).cast("timestamp_ntz"))
             .groupBy("symbol").agg(F.max_by(F.struct("consensus", "target", "sentiment"), "fetched_at").alias("r"))
             .select("symbol", "r.*"))
    first_day = t.bars([]).select(F.min("date")).scalar()
    gov = fu.governing_release(fu.releases(t.earnings()), day, first_day)
    out = (rows.join(rated, "symbol", "left").join(gov, "symbol", "left")
           .withColumns({
               "potential": F.bround(100 * (F.try_divide(F.col("target"), F.col("close")) - 1), 0).cast("long"),
               "earnings_difference": F.datediff(day, "earnings_date").cast("int"),
           }))
    return out.select(*PICK_COLUMNS).orderBy(F.col("potential").desc_nulls_last(), "symbol")


def alert_digest(spark: SparkSession, root: str, as_of: str = "2027-01-07",
                 signal: str = "higher_highs_3d") -> DataFrame:
    """One text digest per signal and day: a line per pick in pick order, or a fallback."""
    picks = daily_picks(spark, root, as_of, signal)

    def text(c: str, fmt: str = "%s") -> F.Column:
        return F.when(F.col(c).isNull(), F.lit("n/a")).otherwise(F.format_string(fmt, F.col(c)))

    line = F.concat_ws(" | ", F.col("symbol"), F.concat(F.lit("close "), text("close", "%.2f")),
                       F.concat(F.lit("consensus "), F.coalesce(F.upper("consensus"), F.lit("n/a"))),
                       F.concat(F.lit("target "), text("target", "%.2f")),
                       F.concat(F.lit("potential "), text("potential"), F.lit("%")),
                       F.concat(F.lit("sentiment "), text("sentiment", "%.2f")),
                       F.concat(F.lit("earnings in "), text("earnings_difference"), F.lit(" days")))
    keyed = picks.select(F.struct(F.col("potential").isNull().alias("k0"), (-F.col("potential")).alias("k1"),
                                  F.col("symbol").alias("k2"), line.alias("line")).alias("p"))
    # The digest is one message per day: its size is the number of picks that day.
    # A global aggregate yields exactly one row, also when there are no picks.  The
    # digest is one message per day: its size is the number of picks that day.
    out = keyed.agg(F.array_sort(F.collect_list("p")).alias("ps")).select(
        F.lit(signal).alias("signal"), F.lit(as_of).cast("date").alias("as_of"), "ps")
    n = F.coalesce(F.size("ps"), F.lit(0))
    digest = F.when(n > 0, F.array_join(F.transform("ps", lambda p: p["line"]), "\n")).otherwise(
        F.concat(F.lit("No picks for "), F.col("signal"), F.lit(" on "), F.col("as_of").cast("string"), F.lit(".")))
    return out.select("signal", "as_of", digest.alias("digest"),
                      F.when(n > 0, n).otherwise(F.lit(1)).cast("int").alias("line_count"))


def compose_signals(spark: SparkSession, root: str) -> DataFrame:
    """Two example strategies from the rule set turned into buy and sell columns."""
    t = Tables(spark, root)
    bars = t.bars(["high", "low", "close", "volume"])
    df = indicator_pass(bars, ema_spans=(10, 20, 200), rsi_of=("close",), with_macd=False,
                        statistics=trend.first_round_specs(ema_spans=(), rsi_periods=(), macd_periods=()))
    df = add_families(
        df, flags.higher_highs, flags.lower_lows, lambda f: flags.rsi_level_cross(trend.rsi_lags(f, lags=(2,))),
        lambda f: flags.ema_pair_cross(trend.ema_ratios(f, spans=(10, 20)), spans=(10, 20)),
        lambda f: flags.bollinger_cross(trend.bollinger(f)), lambda f: flags.ema_price_flags(f, spans=(200,)),
        lambda f: prices.volume_profile(f, periods=()))
    df = _with_liquidity(df, bars, t.benchmarks())
    strategies = [
        ("pattern", ["higher_highs_3d", "above_200"], ["lower_lows_3d", "always"]),
        ("momentum", ["rsi_up_30", "pair_cross_10_20"], ["rsi_down_70", "mid_cross_down"]),
    ]
    df = df.withColumn("always", F.lit(True))
    out = rules.compose_signals(df, strategies)
    return out.select("symbol", "date", "close", *[f"{n}_{s}" for n, _, _ in strategies for s in ("buy", "sell")])

