"""Benchmark, cross-sectional and fundamentals jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.recursive import indicator_pass
from signalyard.functions.windows import flag, lag
from signalyard.plans.indicators import CLEAN_BARS_CTE
from signalyard.operators import cross_section as cs
from signalyard.operators import extra
from signalyard.operators import fundamentals as fu
from signalyard.operators.prices import compound_returns, daily_return
from signalyard.sources.payloads import flatten_ratio_series
from signalyard.sources.tables import FUNDAMENTAL_METRICS, Tables

BENCHMARK = "XMKT"
RATIOS = ("pe_ratio", "price_to_book_value")
DRAWDOWN_DATES = ("2026-01-02", "2026-04-01", "2027-01-07")


# Benchmarks -----------------------------------------------------------------------------

def benchmark_relative_returns(spark: SparkSession, root: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Every bar with the market fund's close and returns on its date, and beat flags."""
    bars = Tables(spark, root).bars(["close"])
    bench = cs.benchmark_series(bars, benchmark)
    df = compound_returns(daily_return(bars), cs.BEAT_PERIODS)
    df = cs.beats_benchmark(cs.attach_benchmark(df, bench))
    return df.select("symbol", "date", "bench_close",
                     *[f"bench_return_{n}" for n in cs.BENCH_RETURN_PERIODS],
                     *[f"beats_{n}" for n in cs.BEAT_PERIODS])


def benchmark_correlation(spark: SparkSession, root: str, benchmark: str = BENCHMARK) -> DataFrame:
    bars = Tables(spark, root).bars(["close"])
    bench = bars.where(F.col("symbol") == benchmark).select("date", F.col("close").alias("bench_close"))
    df = extra.benchmark_correlation(bars.join(F.broadcast(bench), "date", "left"))
    return df.select("symbol", "date", *[f"corr_{n}" for n in extra.CORR_PERIODS])


def market_regime(spark: SparkSession, root: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Per date: the market fund's MACD histogram, 20/50 EMAs with lags, returns, up flag."""
    bars = Tables(spark, root).bars(["close"]).where(F.col("symbol") == benchmark)
    df = indicator_pass(bars, ema_spans=(20, 50), rsi_of=())
    df = compound_returns(daily_return(df), (20, 60))
    df = df.withColumns({f"bench_ema_{n}_lag_{k}": lag(f"ema_{n}", k) for n in (20, 50) for k in (20, 60)})
    return df.select("date", F.col("macd_hist").alias("bench_hist"),
                     F.col("ema_20").alias("bench_ema_20"), F.col("ema_50").alias("bench_ema_50"),
                     *[f"bench_ema_{n}_lag_{k}" for n in (20, 50) for k in (20, 60)],
                     F.col("return_20").alias("bench_return_20"), F.col("return_60").alias("bench_return_60"),
                     flag(F.col("ema_20") > F.col("ema_50")).alias("up_market"))


def _fund_trends(t: Tables) -> DataFrame:
    fund_bars = t.bars(["close"]).join(t.benchmarks().select("symbol", "industry"), "symbol")
    return cs.benchmark_trend(indicator_pass(fund_bars, ema_spans=(50, 100), rsi_of=(), with_macd=False))


def benchmark_trend_regime_funds(spark: SparkSession, root: str) -> DataFrame:
    """Up-trend flag of each index fund itself."""
    return _fund_trends(Tables(spark, root)).select("symbol", "date", "industry", "uptrend")


def benchmark_trend_regime(spark: SparkSession, root: str) -> DataFrame:
    """Each stock bar with its industry and that industry fund's up-trend flag on the date."""
    t = Tables(spark, root)
    bars, funds, trend = t.bars(["close"]), t.benchmarks(), _fund_trends(t)
    stocks = cs.without_benchmarks(bars, funds).join(t.universe().select("symbol", "industry"), "symbol", "left")
    out = cs.industry_regime(stocks, trend.select("symbol", "date", "uptrend"), funds)
    return out.select("symbol", "date", "industry", "industry_uptrend")


def liquidity_filter(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    bars = t.bars(["close", "volume"]).select("symbol", "date", (F.col("close") * F.col("volume") / F.lit(1e9)).alias("volume_traded"))
    return cs.liquidity_filter(bars, t.benchmarks()).select("symbol", "date", "volume_traded", "q30", "liquid")


# Market cap and sectors -----------------------------------------------------------------

def universe_clean(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).universe()


def _cap_history(t: Tables) -> DataFrame:
    bars = t.bars(["close"])
    return cs.market_cap_history(bars, t.universe())


def market_cap_history(spark: SparkSession, root: str) -> DataFrame:
    return _cap_history(Tables(spark, root)).select("symbol", "date", "shares_bn", "cap", "cap_category")


def _cap_stats(t: Tables, keep_uncapped: bool = False) -> DataFrame:
    caps = cs.pct_change(_cap_history(t))
    # Symbols outside the universe have no cap and belong to no sector.
    caps = caps.join(t.universe().select("symbol", "industry", "sector"), "symbol")
    return cs.sector_cap_stats(caps, keep_uncapped)


def sector_cap_stats(spark: SparkSession, root: str) -> DataFrame:
    return _cap_stats(Tables(spark, root)).select("symbol", "date", "industry", "sector", "cap_sum", "cap_count",
                                                  "cap_mean", "cap_sd", "cap_share")


def sector_index(spark: SparkSession, root: str) -> DataFrame:
    out = cs.sector_index(_cap_stats(Tables(spark, root), keep_uncapped=True))
    return out.select("date", "industry", "sector", "index",
                      *[f"index_return_{n}" for n in cs.INDEX_RETURN_PERIODS],
                      *[f"index_{s}_{n}" for n in cs.INDEX_STAT_PERIODS for s in ("mean", "sd", "floor")])


def _recovery(t: Tables) -> DataFrame:
    bars = t.bars(["close"])
    rec = cs.drawdown_recovery(bars, *DRAWDOWN_DATES)
    return rec.join(t.universe().select("symbol", "industry"), "symbol", "left")


def drawdown_recovery(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` symbols with the smallest recovery difference (nulls last, ties by symbol)."""
    rec = _recovery(Tables(spark, root))
    return (rec.orderBy(F.col("difference").asc_nulls_last(), "symbol").limit(k)
            .select("symbol", "industry", "today_peak", "bottom_peak", "difference"))


def industry_laggards(spark: SparkSession, root: str) -> DataFrame:
    return cs.industry_laggards(_recovery(Tables(spark, root)))


# Fundamentals ---------------------------------------------------------------------------

def _reports_with_lags(t: Tables) -> DataFrame:
    return fu.quarter_lags(fu.dedupe_reports(t.reports()))


def fundamental_quarter_lags(spark: SparkSession, root: str) -> DataFrame:
    df = _reports_with_lags(Tables(spark, root))
    return df.select("symbol", "quarter", *[f"{m}_{k}" for m in fu.LAGGED_METRICS for k in fu.QUARTER_LAGS])


def _aligned(t: Tables) -> DataFrame:
    return fu.align_releases(_reports_with_lags(t), fu.releases(t.earnings()))


def release_alignment(spark: SparkSession, root: str) -> DataFrame:
    df = _aligned(Tables(spark, root))
    return df.select("symbol", "quarter", "earnings_date", *FUNDAMENTAL_METRICS)


PIT_VALUES = list(FUNDAMENTAL_METRICS) + list(fu.CARRIED_LAGS)


def daily_fundamentals(t: Tables, bars: DataFrame | None = None) -> DataFrame:
    """Clean bars with every metric as known on the day (carried from its release)."""
    if bars is None:
        bars = t.bars(["close"])
    return fu.point_in_time(bars, _aligned(t), PIT_VALUES, keep_raw=("basic_eps_ttm",))


def point_in_time_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    df = daily_fundamentals(Tables(spark, root))
    return df.select("symbol", "date", "close", *FUNDAMENTAL_METRICS)


def eps_momentum(spark: SparkSession, root: str) -> DataFrame:
    df = fu.eps_momentum(daily_fundamentals(Tables(spark, root)))
    return df.select("symbol", "date", "g_0_60", "g_60_120", "g_120_180", "g_180_240")


def _valuation(t: Tables) -> DataFrame:
    return fu.valuation_ratios(daily_fundamentals(t))


VALUATION_COLUMNS = ["shares", "pe", "book", "book_per_share", "pb", "debt_equity", "sales_per_share", "ps",
                     "market_cap_calc", "growth", "peg"]
LAGGED_RATIOS = ("pe", "pb", "debt_equity", "ps", "peg")


def valuation_ratios(spark: SparkSession, root: str) -> DataFrame:
    return _valuation(Tables(spark, root)).select("symbol", "date", *VALUATION_COLUMNS)


def valuation_lags(spark: SparkSession, root: str) -> DataFrame:
    df = _valuation(Tables(spark, root))
    df = df.withColumns({f"{r}_lag_{k}": lag(r, k) for r in LAGGED_RATIOS for k in fu.EPS_LAGS})
    return df.select("symbol", "date", *[f"{r}_lag_{k}" for r in LAGGED_RATIOS for k in fu.EPS_LAGS])


def industry_median_ratios(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    df = _valuation(t).select("symbol", "date", *LAGGED_RATIOS)
    df = df.join(t.universe().select("symbol", "industry"), "symbol", "left")
    out = cs.group_median(df, ["date", "industry"], LAGGED_RATIOS)
    return out.select("symbol", "date", "industry", *[f"industry_median_{r}" for r in LAGGED_RATIOS])


def ratio_densify(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    bars = t.bars(["close"])
    obs = flatten_ratio_series(t.payloads("weekly_pe_ratio", "weekly_price_to_book_value"))
    return fu.densify_ratio(bars, obs, RATIOS)


def peer_valuation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    daily = ratio_densify(spark, root).where(F.col("ratio") == "pe_ratio").select(
        "symbol", "date", F.col("value").alias("pe"))
    daily = daily.join(t.universe().select("symbol", "industry", "sector"), "symbol", "left")
    return cs.peer_valuation(daily).select("symbol", "date", "pe", "pe_mean", "pe_sd", "score")


def earnings_distance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    bars = t.bars(["close"])
    return fu.earnings_spine(bars, fu.releases(t.earnings()))


# Reference SQL (DuckDB, over views named like the tables) -------------------------------

def _w(n: int, part: str = "symbol", order: str = "date") -> str:
    return f"(PARTITION BY {part} ORDER BY {order} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


_COMPOUND = sorted(set(cs.BENCH_RETURN_PERIODS) | set(cs.BEAT_PERIODS))

BENCHMARK_RELATIVE_RETURNS_SQL = f"""WITH {CLEAN_BARS_CTE}, r AS (
  SELECT symbol, date, close,
    CASE WHEN lag(close) OVER (PARTITION BY symbol ORDER BY date) <> 0
         THEN close / lag(close) OVER (PARTITION BY symbol ORDER BY date) END AS dr
  FROM clean_bars), c AS (
  SELECT symbol, date, close,
    {", ".join(f"CASE WHEN count(dr) OVER {_w(n)} = {n} THEN exp(sum(ln(dr)) OVER {_w(n)}) END AS return_{n}"
               for n in _COMPOUND)}
  FROM r), b AS (
  SELECT date, close AS bench_close, {", ".join(f"return_{n} AS bench_return_{n}" for n in cs.BENCH_RETURN_PERIODS)}
  FROM c WHERE symbol = '{BENCHMARK}')
SELECT c.symbol, c.date, b.bench_close, {", ".join(f"b.bench_return_{n}" for n in cs.BENCH_RETURN_PERIODS)},
  {", ".join(f"coalesce(c.return_{n} > 1.2 * b.bench_return_{n}, false) AS beats_{n}" for n in cs.BEAT_PERIODS)}
FROM c LEFT JOIN b ON b.date = c.date"""

BENCHMARK_CORRELATION_SQL = f"""WITH {CLEAN_BARS_CTE}, j AS (
  SELECT c.symbol, c.date, c.close, b.close AS bench_close,
    CASE WHEN c.close IS NOT NULL AND b.close IS NOT NULL THEN 1 END AS pair
  FROM clean_bars c LEFT JOIN (SELECT date, close FROM clean_bars WHERE symbol = '{BENCHMARK}') b ON b.date = c.date),
s AS (
  SELECT symbol, date,
    {", ".join(f"count(pair) OVER {_w(n)} AS n_{n}, covar_samp(close, bench_close) OVER {_w(n)} AS cov_{n}, "
               f"stddev_samp(CASE WHEN pair = 1 THEN close END) OVER {_w(n)} AS sx_{n}, "
               f"stddev_samp(CASE WHEN pair = 1 THEN bench_close END) OVER {_w(n)} AS sy_{n}"
               for n in extra.CORR_PERIODS)}
  FROM j)
SELECT symbol, date,
  {", ".join(f"CASE WHEN n_{n} = {n} AND sx_{n} <> 0 AND sy_{n} <> 0 THEN cov_{n} / (sx_{n} * sy_{n}) END AS corr_{n}"
             for n in extra.CORR_PERIODS)}
FROM s"""

LIQUIDITY_FILTER_SQL = f"""WITH {CLEAN_BARS_CTE}, v AS (
  SELECT symbol, date, close * volume / 1e9 AS volume_traded FROM clean_bars), q AS (
  SELECT date, quantile_cont(volume_traded, 0.3) AS q30 FROM v
  WHERE volume_traded IS NOT NULL AND symbol NOT IN (SELECT symbol FROM benchmark_list) GROUP BY date)
SELECT v.symbol, v.date, v.volume_traded, q.q30, coalesce(v.volume_traded > q.q30, false) AS liquid
FROM v LEFT JOIN q ON q.date = v.date"""

UNIVERSE_CLEAN_CTE = """spellings AS (
  SELECT lower(trim(industry)) AS industry_key, trim(industry) AS spelling, count(*) AS n
  FROM stock_universe GROUP BY 1, 2), canonical AS (
  SELECT industry_key, spelling AS canonical FROM (
    SELECT *, row_number() OVER (PARTITION BY industry_key
      ORDER BY (spelling <> upper(spelling)) DESC, n DESC, spelling DESC) AS rk FROM spellings) s WHERE rk = 1),
latest_universe AS (
  SELECT symbol, description, trim(industry) AS industry, trim(sector) AS sector, market_cap FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY upload_datetime DESC, id DESC) AS rk
    FROM stock_universe) u WHERE rk = 1), universe_clean AS (
  SELECT u.symbol, u.description, coalesce(c.canonical, u.industry) AS industry, u.sector, u.market_cap,
    CASE WHEN regexp_matches(u.market_cap, '^\\s*([0-9]+(\\.[0-9]+)?|\\.[0-9]+)\\s*[TBM]\\s*$') THEN
      CAST(regexp_extract(u.market_cap, '([0-9]*\\.?[0-9]+)', 1) AS DOUBLE) *
      CASE regexp_extract(u.market_cap, '([TBM])\\s*$', 1) WHEN 'T' THEN 1000.0 WHEN 'B' THEN 1.0 ELSE 0.001 END
    END AS market_cap_bn
  FROM latest_universe u LEFT JOIN canonical c ON c.industry_key = lower(u.industry))"""

UNIVERSE_CLEAN_SQL = f"WITH {UNIVERSE_CLEAN_CTE} SELECT * FROM universe_clean"

CAP_HISTORY_CTE = f"""{CLEAN_BARS_CTE}, {UNIVERSE_CLEAN_CTE}, last_close AS (
  SELECT symbol, max(CASE WHEN date = (SELECT max(date) FROM clean_bars) THEN close END) AS last_close
  FROM clean_bars GROUP BY symbol), shares AS (
  SELECT u.symbol, CASE WHEN l.last_close <> 0 THEN u.market_cap_bn / l.last_close END AS shares_bn
  FROM universe_clean u LEFT JOIN last_close l ON l.symbol = u.symbol), caps AS (
  SELECT b.symbol, b.date, b.close, s.shares_bn, s.shares_bn * b.close AS cap
  FROM clean_bars b LEFT JOIN shares s ON s.symbol = b.symbol)"""

MARKET_CAP_HISTORY_SQL = f"""WITH {CAP_HISTORY_CTE}
SELECT symbol, date, shares_bn, cap,
  CASE WHEN cap > 0 AND cap <= 2 THEN 'small' WHEN cap > 2 AND cap <= 10 THEN 'mid'
       WHEN cap > 10 AND cap <= 1e7 THEN 'big' END AS cap_category
FROM caps"""

SECTOR_CAP_STATS_SQL = f"""WITH {CAP_HISTORY_CTE}, g AS (
  SELECT c.symbol, c.date, u.industry, u.sector, c.cap,
    sum(c.cap) OVER grp AS s, count(c.cap) OVER grp AS n, avg(c.cap) OVER grp AS m, stddev_samp(c.cap) OVER grp AS sd
  FROM caps c LEFT JOIN universe_clean u ON u.symbol = c.symbol
  WHERE c.cap IS NOT NULL
  WINDOW grp AS (PARTITION BY c.date, u.industry, u.sector))
SELECT symbol, date, industry, sector,
  CASE WHEN n > 1 THEN s END AS cap_sum, CASE WHEN n > 1 THEN n END AS cap_count,
  CASE WHEN n > 1 THEN m END AS cap_mean, CASE WHEN n > 1 THEN sd END AS cap_sd,
  CASE WHEN n > 1 AND s <> 0 THEN cap / s END AS cap_share
FROM g"""

RECOVERY_CTE = f"""{CLEAN_BARS_CTE}, {UNIVERSE_CLEAN_CTE}, p AS (
  SELECT symbol,
    max(CASE WHEN date = DATE '{DRAWDOWN_DATES[0]}' THEN close END) AS peak,
    max(CASE WHEN date = DATE '{DRAWDOWN_DATES[1]}' THEN close END) AS bottom,
    max(CASE WHEN date = DATE '{DRAWDOWN_DATES[2]}' THEN close END) AS today,
    bool_or(date = DATE '{DRAWDOWN_DATES[0]}') AS has_peak
  FROM clean_bars GROUP BY symbol), rec AS (
  SELECT p.symbol, u.industry,
    CASE WHEN peak <> 0 THEN today / peak END AS today_peak,
    CASE WHEN peak <> 0 THEN bottom / peak END AS bottom_peak
  FROM p LEFT JOIN universe_clean u ON u.symbol = p.symbol WHERE has_peak), recovery AS (
  SELECT *, today_peak - bottom_peak AS difference FROM rec)"""

DRAWDOWN_RECOVERY_SQL = f"""WITH {RECOVERY_CTE}
SELECT symbol, industry, today_peak, bottom_peak, difference FROM recovery
ORDER BY difference ASC NULLS LAST, symbol LIMIT 100"""

INDUSTRY_LAGGARDS_SQL = f"""WITH {RECOVERY_CTE}, st AS (
  SELECT industry, avg(today_peak) AS m, stddev_samp(today_peak) AS s FROM recovery
  WHERE today_peak IS NOT NULL GROUP BY industry)
SELECT r.symbol, r.industry, r.today_peak, r.difference, st.m AS industry_mean, st.m - st.s AS minus_1sd,
  st.m - 2 * st.s AS minus_2sd, st.m + st.s AS plus_1sd, st.m + 2 * st.s AS plus_2sd
FROM recovery r JOIN st ON st.industry = r.industry
WHERE r.today_peak < st.m - st.s AND r.difference > 0"""

_METRIC_ORDER = ", ".join(f"{m} DESC NULLS LAST" for m in FUNDAMENTAL_METRICS)
_NONNULL = " + ".join(f"CAST({m} IS NOT NULL AS INTEGER)" for m in FUNDAMENTAL_METRICS)

REPORTS_CTE = f"""reports AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, quarter ORDER BY {_NONNULL} DESC, {_METRIC_ORDER}) AS rk
    FROM quarterly_reports) q WHERE rk = 1), lagged AS (
  SELECT *, {", ".join(f"lag({m}, {k}) OVER (PARTITION BY symbol ORDER BY quarter) AS {m}_{k}"
                       for m in fu.LAGGED_METRICS for k in fu.QUARTER_LAGS)}
  FROM reports)"""

FUNDAMENTAL_QUARTER_LAGS_SQL = f"""WITH {REPORTS_CTE}
SELECT symbol, quarter, {", ".join(f"{m}_{k}" for m in fu.LAGGED_METRICS for k in fu.QUARTER_LAGS)} FROM lagged"""

ALIGNED_CTE = f"""{REPORTS_CTE}, release_days AS (
  SELECT DISTINCT symbol, CAST(earnings_date AS DATE) AS release_date FROM earnings_dates), matched AS (
  SELECT l.symbol, l.quarter, min(r.release_date) AS earnings_date
  FROM lagged l JOIN release_days r ON r.symbol = l.symbol AND r.release_date >= l.quarter
  GROUP BY l.symbol, l.quarter), aligned AS (
  SELECT l.*, m.earnings_date FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, earnings_date ORDER BY quarter DESC) AS rk FROM matched) m
  JOIN lagged l ON l.symbol = m.symbol AND l.quarter = m.quarter WHERE m.rk = 1)"""

RELEASE_ALIGNMENT_SQL = f"""WITH {ALIGNED_CTE}
SELECT symbol, quarter, earnings_date, {", ".join(FUNDAMENTAL_METRICS)} FROM aligned"""

POINT_IN_TIME_FUNDAMENTALS_SQL = f"""WITH {CLEAN_BARS_CTE}, {ALIGNED_CTE}
SELECT b.symbol, b.date, b.close,
  {", ".join(f"last_value(a.{m} IGNORE NULLS) OVER (PARTITION BY b.symbol ORDER BY b.date "
             f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {m}" for m in FUNDAMENTAL_METRICS)}
FROM clean_bars b LEFT JOIN aligned a ON a.symbol = b.symbol AND a.earnings_date = b.date"""

EARNINGS_DISTANCE_SQL = f"""WITH {CLEAN_BARS_CTE}, span AS (SELECT min(date) AS lo, max(date) AS hi FROM clean_bars),
spine AS (
  SELECT s.symbol, CAST(d.day AS DATE) AS date
  FROM (SELECT DISTINCT symbol FROM clean_bars) s,
       (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS day FROM span) d),
takeovers AS (
  SELECT DISTINCT symbol, CAST(earnings_date AS DATE) AS release_date,
    CAST(earnings_date AS DATE) - INTERVAL 60 DAY AS takeover FROM earnings_dates),
filled AS (
  SELECT sp.symbol, sp.date, b.close,
    last_value(t.release_date IGNORE NULLS) OVER (PARTITION BY sp.symbol ORDER BY sp.date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS release_date
  FROM spine sp LEFT JOIN clean_bars b ON b.symbol = sp.symbol AND b.date = sp.date
  LEFT JOIN takeovers t ON t.symbol = sp.symbol AND CAST(t.takeover AS DATE) = sp.date)
SELECT symbol, date, close, CAST(date - release_date AS INTEGER) AS earnings_difference,
  lag(close) OVER (PARTITION BY symbol ORDER BY date) AS previous_day_price
FROM filled"""
