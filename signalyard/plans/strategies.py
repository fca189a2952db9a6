"""Strategy evaluation jobs: trades, scores, searches and signal reports.

The single-strategy reports use the three-day higher-high run as the buy
signal and the three-day lower-low run as the sell signal; the search scores
every extension of seed pairs by one more flag per side.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.functions.recursive import indicator_pass
from signalyard.functions.windows import div
from signalyard.operators import backtest as bt
from signalyard.operators import cross_section as cs
from signalyard.operators import flags, prices, rules, trend
from signalyard.operators import fundamentals as fu
from signalyard.plans import market
from signalyard.plans.indicators import CLEAN_BARS_CTE, HIGH_LOW_FLAGS_CTE
from signalyard.plans.market import UNIVERSE_CLEAN_CTE
from signalyard.plans.signals import RULE_FUNDAMENTALS
from signalyard.session import apply_engine_conf, shared_folder
from signalyard.sources.tables import Tables

BUY_SIGNAL = "higher_highs_3d"
SELL_SIGNAL = "lower_lows_3d"
STRATEGY = f"{BUY_SIGNAL}|{SELL_SIGNAL}"
SEEDS = (("mid_cross_up", "mid_cross_down"), ("rsi_up_30", "rsi_down_70"))
TEST_YEARS = tuple(range(2021, 2027))
MUCH_TRADED = "much_traded"  # the liquidity filter's flag; "liquid" is a flag of the search too


def pattern_frame(spark: SparkSession, root: str, horizons: Sequence[int] = (7, 14, 21)) -> DataFrame:
    """Clean bars with the high/low run flags and forward returns."""
    df = Tables(spark, root).bars(["high", "low", "close"])
    df = flags.lower_lows(flags.higher_highs(df))
    return prices.forward_returns(df, horizons=horizons, label_horizon=0)


def _trades(spark: SparkSession, root: str) -> DataFrame:
    df = pattern_frame(spark, root)
    return bt.match_trades(df, F.col(BUY_SIGNAL), F.col(SELL_SIGNAL))


def match_trades(spark: SparkSession, root: str) -> DataFrame:
    return _trades(spark, root)


def _exclusive(spark: SparkSession, root: str) -> DataFrame:
    return bt.exclusive_trades(_trades(spark, root), STRATEGY)


def exclusive_trades(spark: SparkSession, root: str) -> DataFrame:
    return _exclusive(spark, root)


def strategy_stats(spark: SparkSession, root: str) -> DataFrame:
    return bt.strategy_stats(pattern_frame(spark, root), F.col(BUY_SIGNAL), F.col(SELL_SIGNAL))


def trade_distribution(spark: SparkSession, root: str) -> DataFrame:
    return bt.trade_distribution(_exclusive(spark, root))


def annualized_returns(spark: SparkSession, root: str) -> DataFrame:
    return bt.annualized_returns(_exclusive(spark, root))


def holding_histogram(spark: SparkSession, root: str) -> DataFrame:
    return bt.holding_histogram(_exclusive(spark, root))


def trades_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    return bt.trades_per_symbol(_exclusive(spark, root))


def track_record(spark: SparkSession, root: str) -> DataFrame:
    return bt.track_record(pattern_frame(spark, root), [BUY_SIGNAL, SELL_SIGNAL])


def signal_breadth(spark: SparkSession, root: str) -> DataFrame:
    df = Tables(spark, root).bars(["high", "close"])
    df = indicator_pass(df, ema_spans=(200,), rsi_of=(), with_macd=False)
    df = flags.ema_price_flags(flags.higher_highs(df), spans=(200,))
    return bt.signal_breadth(df, [BUY_SIGNAL, "above_200"])


def signal_coverage(spark: SparkSession, root: str) -> DataFrame:
    df = Tables(spark, root).bars(["high", "low"])
    return bt.signal_coverage(flags.higher_highs(df), "higher_highs_4d")


def signal_snapshots(spark: SparkSession, root: str, flag_name: str = "rsi_up_30",
                     symbols: Sequence[str] | None = None, before: str | None = None) -> DataFrame:
    """Close, RSI and its 140-row mean on the rows where the flag fired."""
    df = Tables(spark, root).bars(["close"])
    df = indicator_pass(df, ema_spans=(), rsi_of=("close",), with_macd=False)
    df = flags.rsi_level_cross(trend.rsi_stats(trend.rsi_lags(df), periods=(140,)))
    out = df.where(F.col(flag_name))
    if symbols:
        out = out.where(F.col("symbol").isin(*symbols))
    if before:
        out = out.where(F.col("date") < F.lit(before).cast("date"))
    return out.select("symbol", "date", "close", "rsi", "rsi_mean_140")


def _yearly(spark: SparkSession, root: str) -> DataFrame:
    df = pattern_frame(spark, root)
    df = df.join(Tables(spark, root).universe().select("symbol", "description", "industry"), "symbol", "left")
    return bt.yearly_signal_record(df, BUY_SIGNAL)


def yearly_signal_record(spark: SparkSession, root: str) -> DataFrame:
    return _yearly(spark, root)


def suggested_trades(spark: SparkSession, root: str, days: int = 10, since_year: int = 2019) -> DataFrame:
    """Recent signal rows, marked proven if any year since ``since_year`` had both mean
    14 and 21-bar forward returns above 1."""
    df = pattern_frame(spark, root)
    last_day = Tables(spark, root).bars([]).select(F.max("date")).scalar()
    recent = df.where(F.col(BUY_SIGNAL) & (F.col("date") > F.date_sub(last_day, days)))
    proven = (_yearly(spark, root).where((F.col("year") >= since_year) & (F.col("mean_14") > 1)
                                         & (F.col("mean_21") > 1))
              .select("symbol").distinct().withColumn("proven", F.lit(True)))
    return (recent.join(proven, "symbol", "left")
            .select("symbol", "date", "close", F.coalesce("proven", F.lit(False)).alias("proven")))


# Sampling and search ---------------------------------------------------------------------

def number_symbols(symbols: DataFrame) -> DataFrame:
    """Number distinct symbols 0..m-1 in sorted order without one global sort task.

    Symbols are bucketed by their first two characters (a bound set by the alphabet),
    bucket offsets come from a running sum over the bucket counts, and each bucket is
    numbered by its own window.
    """
    s = symbols.select("symbol").distinct().withColumn("_b", F.substring("symbol", 1, 2))
    counts = s.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_off", F.coalesce(
        F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("_b").orderBy("symbol")) - 1
    return (s.join(F.broadcast(offsets.select("_b", "_off")), "_b")
            .select("symbol", (F.col("_off") + within).alias("idx")))


def sample_symbols(symbols: DataFrame, draws: int, seed: int, exclude: Sequence[str] = ()) -> DataFrame:
    """Symbols drawn with replacement by a seeded hash of (seed, draw number), de-duplicated."""
    pool = symbols.select("symbol").distinct()
    if exclude:
        pool = pool.where(~F.col("symbol").isin(*exclude))
    numbered = number_symbols(pool)
    m = pool.select(F.count(F.lit(1))).scalar()
    picks = (pool.sparkSession.range(draws)
             .select(F.pmod(F.xxhash64(F.lit(seed), F.col("id")), m).alias("idx")).distinct())
    return numbered.join(picks, "idx", "left_semi").select("symbol")


def volume_traded() -> Column:
    """Traded value in billions."""
    return (F.col("close") * F.col("volume") / F.lit(1e9)).alias("volume_traded")


def liquid_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    bars = t.bars(["close", "volume"]).select("symbol", "date", volume_traded())
    return cs.liquidity_filter(bars, t.benchmarks()).select("symbol", "date", "liquid")


def sample_universe(spark: SparkSession, root: str, draws: int = 1000, seed: int = 0,
                    exclude: Sequence[str] = ()) -> DataFrame:
    """Liquid rows of a seeded sample of symbols drawn with replacement."""
    rows = liquid_rows(spark, root)
    drawn = sample_symbols(Tables(spark, root).bars([]).select("symbol"), draws, seed, exclude)
    return rows.where("liquid").join(drawn, "symbol", "left_semi").select("symbol", "date")


def search_frame(spark: SparkSession, root: str) -> DataFrame:
    """``symbol, date, close, volume_traded`` and every flag the search may combine: all event
    flags, the benchmark comparisons and the fundamental gates."""
    apply_engine_conf(spark)
    t = Tables(spark, root)
    bars = t.bars(["high", "low", "close", "volume"])
    df = fu.point_in_time(bars, market._aligned(t), RULE_FUNDAMENTALS, keep_raw=("basic_eps_ttm",))
    df = rules.quality_gates(fu.valuation_ratios(fu.eps_momentum(df)))
    df = df.select(*bars.columns, *rules.GATES)
    df = indicator_pass(df, ema_spans=trend.EMA_SPANS, rsi_of=("close",), with_macd=True,
                        statistics=trend.first_round_specs(macd_periods=()))
    # Returns take window passes of their own, which copy every column: so before the flags.
    df = prices.compound_returns(prices.daily_return(df), cs.BEAT_PERIODS)
    df = trend.bollinger(trend.rsi_lags(df))
    df = df.withColumns({f"ratio_{a}_{b}": div(f"ema_{a}", f"ema_{b}") for a, b in trend.ema_pairs()})
    df = df.withColumns({f"z_{n}": div(F.col("close") - F.col(f"ema_{n}"), f"close_sd_{n}") for n in trend.EMA_SPANS})
    df = flags.rsi_divergence(flags.rsi_band_cross(flags.rsi_mean_cross(flags.rsi_level_cross(df))))
    df = flags.bollinger_buy_zone(flags.bollinger_cross(df))
    df = flags.zscore_recovery(flags.ema_price_flags(flags.ema_pair_cross(df)))
    df = flags.lower_lows(flags.higher_highs(flags.macd_divergence(df)))
    df = cs.beats_benchmark(cs.attach_benchmark(
        df, cs.benchmark_series(bars.select("symbol", "date", "close"), market.BENCHMARK)))
    return df.select("symbol", "date", "close", volume_traded(), *search_flags(df))


def search_flags(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "boolean" and f.name != MUCH_TRADED]


def _candidates(df: DataFrame, seeds: Sequence[tuple[str, str]]) -> DataFrame:
    names = df.sparkSession.createDataFrame([(name,) for name in search_flags(df)], "flag string")
    return bt.strategy_candidates(seeds, names)


def strategy_candidates(spark: SparkSession, root: str, seeds: Sequence[tuple[str, str]] = SEEDS) -> DataFrame:
    """Candidates from seed pairs extended by each flag of the searched rows."""
    return _candidates(search_frame(spark, root), seeds)


def _traded_frame(spark: SparkSession, root: str) -> DataFrame:
    """The search frame with the liquidity filter's flag of each row."""
    t = Tables(spark, root)
    per_date = cs.liquidity_threshold(t.bars(["close", "volume"]).select("symbol", "date", volume_traded()), t.benchmarks())
    return cs.attach_liquidity(search_frame(spark, root), per_date, MUCH_TRADED).drop("volume_traded", "q30")


def _stored_frame(spark: SparkSession, root: str) -> DataFrame:
    """The search frame written once, for jobs that read it several times."""
    path = f"{shared_folder(spark).rstrip('/')}/search-{uuid.uuid4().hex}"
    _traded_frame(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def _search(spark: SparkSession, root: str, seeds: Sequence[tuple[str, str]] = SEEDS,
            frame: DataFrame | None = None) -> DataFrame:
    """Scores of all candidates over the liquid rows of every symbol."""
    df = _traded_frame(spark, root) if frame is None else frame
    return bt.strategy_search(df.where(MUCH_TRADED), _candidates(df, seeds), search_flags(df))


def strategy_walk_forward(spark: SparkSession, root: str, years: Sequence[int] = TEST_YEARS) -> DataFrame:
    """Per year, the strategies that had done best before it and how they did in it."""
    df = _traded_frame(spark, root)
    return bt.walk_forward(df.where(MUCH_TRADED), _candidates(df, SEEDS), search_flags(df), years)


def strategy_votes(spark: SparkSession, root: str) -> DataFrame:
    """Per stock and day, how many of the 50 best searched strategies say buy or sell."""
    df = _stored_frame(spark, root)
    best = bt.winning_strategies(_search(spark, root, frame=df)).select("buy", "sell").collect()
    return bt.strategy_votes(df, [(row.buy, row.sell) for row in best], MUCH_TRADED)


def strategy_search(spark: SparkSession, root: str) -> DataFrame:
    return _search(spark, root)


def top_strategies(spark: SparkSession, root: str) -> DataFrame:
    return bt.top_strategies(_search(spark, root))


def screen_strategies(spark: SparkSession, root: str, preset: str = "strict") -> DataFrame:
    return bt.screen_strategies(_search(spark, root), preset)


# Reference SQL (DuckDB, over views named like the tables) -------------------------------

PATTERN_CTE = f"""{CLEAN_BARS_CTE}, {HIGH_LOW_FLAGS_CTE}, pattern AS (
  SELECT *,
    CASE WHEN close <> 0 THEN lead(close, 7) OVER (PARTITION BY symbol ORDER BY date) / close END AS next_return_7,
    CASE WHEN close <> 0 THEN lead(close, 14) OVER (PARTITION BY symbol ORDER BY date) / close END AS next_return_14,
    CASE WHEN close <> 0 THEN lead(close, 21) OVER (PARTITION BY symbol ORDER BY date) / close END AS next_return_21
  FROM high_low_flags)"""

# Each buy takes the earliest strictly later sell of the same symbol.
TRADES_CTE = f"""{PATTERN_CTE}, trades AS (
  SELECT b.symbol, b.date AS buy_date, b.close AS buy_price, s.date AS sell_date, s.close AS sell_price,
    s.close / b.close - 1 AS gain
  FROM pattern b
  JOIN LATERAL (SELECT date, close FROM pattern s
                WHERE s.symbol = b.symbol AND s.date > b.date AND s.lower_lows_3d
                ORDER BY date LIMIT 1) s ON true
  WHERE b.higher_highs_3d), exclusive AS (
  SELECT '{STRATEGY}' AS strategy, symbol, buy_date, buy_price, sell_date, sell_price, gain FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, sell_date ORDER BY buy_date) AS rk FROM trades) t
  WHERE rk = 1)"""

MATCH_TRADES_SQL = f"WITH {TRADES_CTE} SELECT * FROM trades"

EXCLUSIVE_TRADES_SQL = f"WITH {TRADES_CTE} SELECT * FROM exclusive"

STRATEGY_STATS_SQL = f"""WITH {TRADES_CTE}, ev AS (
  SELECT count(*) FILTER (WHERE higher_highs_3d) AS no_buys, count(*) FILTER (WHERE lower_lows_3d) AS no_sells
  FROM pattern)
SELECT ev.no_buys, ev.no_sells,
  (SELECT count(*) FILTER (WHERE gain > 0) FROM trades) AS winners,
  (SELECT count(*) FILTER (WHERE NOT coalesce(gain > 0, false)) FROM trades) AS losers,
  (SELECT avg(gain) FROM trades) AS gain_mean, (SELECT stddev_samp(gain) FROM trades) AS gain_std,
  (SELECT avg(gain) FROM trades WHERE gain > 0) AS gain_winner_mean,
  (SELECT stddev_samp(gain) FROM trades WHERE gain > 0) AS gain_winner_std,
  (SELECT avg(gain) FROM trades WHERE NOT coalesce(gain > 0, false)) AS gain_loss_mean,
  (SELECT stddev_samp(gain) FROM trades WHERE NOT coalesce(gain > 0, false)) AS gain_loss_std
FROM ev WHERE ev.no_buys > 0 AND ev.no_sells > 0"""

TRADES_PER_SYMBOL_SQL = f"""WITH {TRADES_CTE}
SELECT strategy, symbol, count(*) AS trades FROM exclusive GROUP BY strategy, symbol ORDER BY trades, symbol"""

HOLDING_HISTOGRAM_SQL = f"""WITH {TRADES_CTE}, binned AS (
  SELECT strategy, CAST(ceil((sell_date - buy_date) / 10.0) AS INTEGER) AS bin, gain FROM exclusive),
grid AS (SELECT s.strategy, b.bin FROM (SELECT DISTINCT strategy FROM exclusive) s,
         (SELECT unnest(range(1, 100)) AS bin) b), agg AS (
  SELECT strategy, bin, count(*) AS trades, avg(gain) AS gain_mean, stddev_samp(gain) AS gain_sd
  FROM binned WHERE bin BETWEEN 1 AND 99 GROUP BY strategy, bin)
SELECT g.strategy, CAST((g.bin - 1) * 10 AS INTEGER) AS lower, CAST(g.bin * 10 AS INTEGER) AS upper,
  coalesce(a.trades, 0) AS trades, a.gain_mean, a.gain_sd
FROM grid g LEFT JOIN agg a ON a.strategy = g.strategy AND a.bin = g.bin"""

TRADE_DISTRIBUTION_SQL = f"""WITH {TRADES_CTE}, long AS (
  SELECT strategy, 'gain' AS measure, gain AS value FROM exclusive
  UNION ALL SELECT strategy, 'days', CAST(buy_date - sell_date AS DOUBLE) FROM exclusive), s AS (
  SELECT strategy, measure, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value) AS max FROM long GROUP BY strategy, measure)
SELECT *, CASE WHEN sd <> 0 THEN mean / sd END AS mean_sd FROM s"""

ANNUALIZED_RETURNS_SQL = f"""WITH {TRADES_CTE}, s AS (
  SELECT strategy, avg(gain) AS gain_mean, stddev_samp(gain) AS gain_sd, avg(sell_date - buy_date) AS days_mean,
    stddev_samp(sell_date - buy_date) AS days_sd FROM exclusive GROUP BY strategy)
SELECT *, pow(1 + gain_mean, 365.0 / days_mean) - 1 AS annualized,
  CAST(row_number() OVER (ORDER BY gain_mean / gain_sd DESC NULLS LAST, strategy) AS INTEGER) AS rank
FROM s"""

TRACK_RECORD_SQL = f"""WITH {PATTERN_CTE}, long AS (
  SELECT '{BUY_SIGNAL}' AS signal, symbol, date, next_return_21 AS fwd FROM pattern WHERE higher_highs_3d
  UNION ALL
  SELECT '{SELL_SIGNAL}', symbol, date, next_return_21 FROM pattern WHERE lower_lows_3d), run AS (
  SELECT signal, symbol, date,
    sum(CASE WHEN fwd > 1.10 THEN 1 ELSE 0 END) OVER w AS successes,
    sum(CASE WHEN fwd < 0.9 THEN 1 ELSE 0 END) OVER w AS failures
  FROM long WINDOW w AS (PARTITION BY signal, symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT signal, symbol, date, CAST(successes AS BIGINT) AS successes, CAST(failures AS BIGINT) AS failures,
  CASE WHEN successes + failures > 0 THEN successes / (successes + failures) END AS win_rate
FROM run"""

SIGNAL_COVERAGE_SQL = f"""WITH {CLEAN_BARS_CTE}, {HIGH_LOW_FLAGS_CTE}
SELECT symbol, bool_or(higher_highs_4d) AS fired, min(CASE WHEN higher_highs_4d THEN date END) AS first_fired
FROM high_low_flags GROUP BY symbol"""

YEARLY_CTE = f"""{PATTERN_CTE}, {UNIVERSE_CLEAN_CTE}, yearly AS (
  SELECT p.symbol, u.description, u.industry, CAST(year(p.date) AS INTEGER) AS year, count(*) AS signals,
    avg(next_return_7) AS mean_7, avg(next_return_14) AS mean_14, avg(next_return_21) AS mean_21
  FROM pattern p LEFT JOIN universe_clean u ON u.symbol = p.symbol
  WHERE p.higher_highs_3d GROUP BY p.symbol, u.description, u.industry, year(p.date))"""

YEARLY_SIGNAL_RECORD_SQL = f"""WITH {YEARLY_CTE}
SELECT symbol, description, industry, year, signals, mean_7, mean_14, mean_21 FROM yearly"""

SUGGESTED_TRADES_SQL = f"""WITH {YEARLY_CTE}, proven AS (
  SELECT DISTINCT symbol FROM yearly WHERE year >= 2019 AND mean_14 > 1 AND mean_21 > 1)
SELECT p.symbol, p.date, p.close, p.symbol IN (SELECT symbol FROM proven) AS proven
FROM pattern p
WHERE p.higher_highs_3d AND p.date > (SELECT max(date) FROM clean_bars) - INTERVAL 10 DAY"""
