"""Backtests and event studies over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.windows import flag, lag
from signalyard.operators import options, rules, studies
from signalyard.operators import cross_section as cs
from signalyard.plans import signals
from signalyard.plans.indicators import CLEAN_BARS_CTE, golden_cross_frame
from signalyard.plans.market import BENCHMARK
from signalyard.sources.tables import Tables


def earnings_drift(spark: SparkSession, root: str) -> DataFrame:
    """Moves 2 to 60 bars after earnings beats, misses and in-line results, against the market fund."""
    t = Tables(spark, root)
    return studies.earnings_drift(t.bars(["close"]), t.earnings(), BENCHMARK)


def straddle_backtest(spark: SparkSession, root: str) -> DataFrame:
    """A call and a put bought before each past release and held to expiration."""
    t = Tables(spark, root)
    return options.straddle_backtest(t.options(), t.earnings(), t.bars(["close"]))


def portfolio_equity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Equal weights in all stocks between their golden and death cross, day by day."""
    df = golden_cross_frame(spark, root)
    death = flag((F.col("ratio_50_200") < 1) & (lag("ratio_50_200", 1) > 1))
    stocks = F.col("fund").isNull()
    funds = Tables(spark, root).benchmarks().select("symbol", F.lit(True).alias("fund"))
    df = df.withColumn("held", studies.held_since_last_row(F.col("golden_cross"), death)).select("symbol", "date", "close", "held")
    return studies.equity_curve(df.join(F.broadcast(funds), "symbol", "left").withColumn("held", F.col("held") & stocks), BENCHMARK)


def rule_pair_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The seven buy rules over stocks, each closed by the sell rule of the same number."""
    rows = cs.without_benchmarks(signals.rule_frame(spark, root), Tables(spark, root).benchmarks())
    return studies.rule_pairs(rows, list(zip(rules.BUY_RULES, rules.SELL_RULES, strict=True)))


# Reference SQL (DuckDB, over views named like the tables) -------------------------------

EARNINGS_DRIFT_SQL = f"""WITH {CLEAN_BARS_CTE}, b AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS i FROM clean_bars), releases AS (
  SELECT symbol, CAST(earnings_date AS DATE) AS day, max(eps_surprise) AS surprise FROM earnings_dates GROUP BY ALL), base AS (
  SELECT r.*, (SELECT max(i) FROM b WHERE b.symbol = r.symbol AND b.date < r.day) AS i FROM releases r), moves AS (
  SELECT CASE WHEN surprise > 0 THEN 'beat' WHEN surprise < 0 THEN 'miss' WHEN surprise = 0 THEN 'inline' ELSE 'unknown' END AS outcome,
    h, y.close / x.close - 1 AS move, n.close / m.close - 1 AS market
  FROM base CROSS JOIN (SELECT unnest([2, 5, 20, 60]) AS h)
  JOIN b x ON x.symbol = base.symbol AND x.i = base.i
  JOIN b y ON y.symbol = base.symbol AND y.i = base.i + h
  LEFT JOIN b m ON m.symbol = '{BENCHMARK}' AND m.date = x.date
  LEFT JOIN b n ON n.symbol = '{BENCHMARK}' AND n.date = y.date)
SELECT outcome, h, count(*) AS releases, avg(move) AS mean_move, avg(move - market) AS mean_excess,
  avg(CASE WHEN move > 0 THEN 1.0 ELSE 0.0 END) AS share_up
FROM moves GROUP BY outcome, h"""

STRADDLE_BACKTEST_SQL = f"""WITH {CLEAN_BARS_CTE}, snapshots AS (
  SELECT *, CAST(quote_time AS DATE) AS day FROM option_quotes), entries AS (
  SELECT e.symbol, e.release_date, max(s.day) AS entry_date
  FROM (SELECT DISTINCT symbol, CAST(earnings_date AS DATE) AS release_date FROM earnings_dates) e
  JOIN (SELECT DISTINCT symbol, day FROM snapshots) s
    ON s.symbol = e.symbol AND s.day BETWEEN e.release_date - 25 AND e.release_date - 15
  GROUP BY ALL), priced AS (
  SELECT e.*, (SELECT arg_max(close, date) FROM clean_bars b WHERE b.symbol = e.symbol AND b.date <= e.entry_date) AS stock_price
  FROM entries e), latest AS (
  SELECT * FROM snapshots QUALIFY row_number() OVER (
    PARTITION BY symbol, day, expiration, option_type, strike ORDER BY quote_time DESC, quote_id DESC) = 1), liquid AS (
  SELECT * FROM latest WHERE open_interest > 100 AND ask <> 0 AND (ask - bid) / ask < 0.3), pairs AS (
  SELECT p.*, c.expiration, c.strike, c.ask + q.ask AS cost, row_number() OVER (
    PARTITION BY p.symbol, p.release_date ORDER BY c.expiration, abs(c.strike - p.stock_price), c.strike) AS k
  FROM priced p
  JOIN liquid c ON c.symbol = p.symbol AND c.day = p.entry_date AND c.option_type = 'calls' AND c.expiration > p.release_date
  JOIN liquid q ON q.symbol = p.symbol AND q.day = p.entry_date AND q.option_type = 'puts' AND q.expiration = c.expiration
    AND q.strike = c.strike
  WHERE p.stock_price BETWEEN 5 AND 100), ended AS (
  SELECT *, abs((SELECT arg_max(close, date) FROM clean_bars b WHERE b.symbol = p.symbol AND b.date <= p.expiration) - strike) AS payoff
  FROM pairs p WHERE k = 1 AND expiration <= (SELECT max(date) FROM clean_bars))
SELECT symbol, release_date, entry_date, expiration, strike, stock_price, cost, payoff, payoff / cost - 1 AS gain FROM ended"""
