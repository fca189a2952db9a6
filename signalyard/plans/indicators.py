"""Indicator jobs over clean bars.

Each job takes ``(spark, root)``, where ``root`` is a folder of Parquet tables,
and returns a lazy DataFrame.  They share one shape: clean the landed bars
(one shuffle, combined map-side), run the recursive pass grouped by symbol
with only the columns it needs, then add windowed families.  Window
columns that a job does not select are pruned by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.recursive import EMA_SPANS, indicator_pass
from signalyard.functions.windows import flag, lag, rolling
from signalyard.operators import extra, flags, prices, trend
from signalyard.sources.tables import Tables

BENCHMARK = "XMKT"


def base_bars(spark: SparkSession, root: str, columns: Sequence[str] = ("open", "high", "low", "close", "volume")) -> DataFrame:
    return Tables(spark, root).bars(list(columns))


def indicator_frame(spark: SparkSession, root: str, ema_spans: Sequence[int] = EMA_SPANS,
                    rsi_of: Sequence[str] = ("close",), with_macd: bool = True,
                    with_adx: bool = False,
                    columns: Sequence[str] = ("open", "high", "low", "close", "volume"),
                    statistics: Sequence[tuple] = ()) -> DataFrame:
    """Clean bars plus the recursive indicators, one row per symbol and date."""
    return indicator_pass(base_bars(spark, root, columns), ema_spans=ema_spans, rsi_of=rsi_of,
                          with_macd=with_macd, with_adx=with_adx, statistics=statistics)


def _pick(df: DataFrame, *prefix_or_names: str) -> DataFrame:
    keep = ["symbol", "date"]
    for c in df.columns:
        if c in keep:
            continue
        if any(c == p or c.startswith(p) for p in prefix_or_names):
            keep.append(c)
    return df.select(*keep)


# Prices, volume and returns ----------------------------------------------------------

def clean_bar_table(spark: SparkSession, root: str) -> DataFrame:
    """One final version per symbol and day, NaN as null."""
    return Tables(spark, root).bars()


def history_gate(spark: SparkSession, root: str) -> DataFrame:
    """Symbols with more than 14 clean bars, with their bar count."""
    return prices.history_counts(Tables(spark, root).bars([])).where(F.col("bars") > 14)


def support_resistance(spark: SparkSession, root: str) -> DataFrame:
    bars = base_bars(spark, root, prices.OHLC)
    return prices.support_resistance(bars).select(
        "symbol", "date", *[f"{agg}_{f}_{k}" for f in prices.OHLC for k in prices.SUPPORT_OFFSETS
                            for agg in ("min", "max")])


def volume_profile(spark: SparkSession, root: str) -> DataFrame:
    bars = base_bars(spark, root, ("close", "volume"))
    df = prices.volume_profile(bars)
    return df.select("symbol", "date", "volume_traded", *[f"traded_mean_{n}" for n in prices.VOLUME_PERIODS],
                     *[f"volume_mean_{n}" for n in prices.VOLUME_PERIODS])


def compound_returns(spark: SparkSession, root: str) -> DataFrame:
    bars = base_bars(spark, root, prices.OHLC)
    df = prices.compound_returns(prices.daily_return(bars))
    df = prices.price_lags(df)
    return _pick(df, "daily_return", "return_", *[f"{f}_lag_" for f in prices.OHLC])


def return_stats(spark: SparkSession, root: str) -> DataFrame:
    bars = base_bars(spark, root, ("close",))
    df = prices.return_stats(prices.daily_return(bars))
    return df.select("symbol", "date", *[f"return_{s}_{n}" for n in prices.STAT_PERIODS for s in ("mean", "sd")],
                     *[f"return_floor_{n}" for n in prices.STAT_PERIODS])


def forward_returns(spark: SparkSession, root: str) -> DataFrame:
    bars = base_bars(spark, root, ("close",))
    return _pick(prices.forward_returns(bars), "next_close_", "next_return_", "label_")


def return_outliers(spark: SparkSession, root: str) -> DataFrame:
    return prices.return_outliers(base_bars(spark, root, ("close",)))


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    return extra.calendar_parts(base_bars(spark, root, ())).select("symbol", "date", "year", "week", "weekday")


# Trend, momentum and volatility ------------------------------------------------------

def ema_averages(spark: SparkSession, root: str) -> DataFrame:
    df = indicator_frame(spark, root, rsi_of=(), with_macd=False, columns=("close",))
    df = trend.ema_ratios(trend.ema_slopes(df))
    return _pick(df, "ema_", "ratio_")


def zscore_frame(spark: SparkSession, root: str) -> DataFrame:
    """Close, its averages and all that their z-scores read of other rows, from one pass."""
    return indicator_frame(spark, root, rsi_of=(), with_macd=False, columns=("close",),
                           statistics=[*trend.close_sd_specs(), *trend.zscore_specs()])


def ema_zscore(spark: SparkSession, root: str) -> DataFrame:
    return trend.ema_zscore(zscore_frame(spark, root)).select(
        "symbol", "date", *[f"diff_{n}" for n in EMA_SPANS], *[f"z_{n}" for n in EMA_SPANS],
        *[f"z_{n}_lag_{k}" for n in EMA_SPANS for k in (5, 10)],
        *[f"z_{n}_{agg}" for n in EMA_SPANS for agg in ("min", "max")])


def rsi_indicator(spark: SparkSession, root: str) -> DataFrame:
    df = indicator_frame(spark, root, ema_spans=(), with_macd=False, columns=("close",))
    return _pick(trend.rsi_lags(df), "rsi")


def rsi_statistics(spark: SparkSession, root: str) -> DataFrame:
    df = indicator_frame(spark, root, ema_spans=(), with_macd=False, columns=("close",))
    return _pick(trend.rsi_stats(df), "rsi")


def macd_indicator(spark: SparkSession, root: str) -> DataFrame:
    df = indicator_frame(spark, root, ema_spans=(), rsi_of=(), columns=("close",))
    return _pick(trend.macd_lags_and_slopes(df), "macd_")


def macd_statistics(spark: SparkSession, root: str) -> DataFrame:
    df = indicator_frame(spark, root, ema_spans=(), rsi_of=(), columns=("close",))
    return _pick(trend.macd_stats(df), "hist_")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    df = trend.bollinger(base_bars(spark, root, ("close",)))
    return _pick(df, "bb_", "d_lower", "d_upper")


# Event flags --------------------------------------------------------------------------

def rsi_event_flags(spark: SparkSession, root: str) -> DataFrame:
    df = indicator_frame(spark, root, ema_spans=(), with_macd=False, columns=("close",))
    df = trend.rsi_stats(trend.rsi_lags(df))
    df = flags.rsi_divergence(flags.rsi_band_cross(flags.rsi_mean_cross(flags.rsi_level_cross(df))))
    return df.select("symbol", "date", *[c for c in df.columns
                                         if df.schema[c].dataType.typeName() == "boolean"])


def _bool_columns(df: DataFrame) -> DataFrame:
    return df.select("symbol", "date", *[c for c in df.columns
                                         if df.schema[c].dataType.typeName() == "boolean"])


def bollinger_event_flags(spark: SparkSession, root: str) -> DataFrame:
    df = trend.bollinger(base_bars(spark, root, ("close",)))
    return _bool_columns(flags.bollinger_buy_zone(flags.bollinger_cross(df)))


def ema_event_flags(spark: SparkSession, root: str) -> DataFrame:
    df = trend.ema_zscore(trend.ema_ratios(zscore_frame(spark, root)))
    return _bool_columns(flags.zscore_recovery(flags.ema_price_flags(flags.ema_pair_cross(df))))


def macd_divergence_flags(spark: SparkSession, root: str) -> DataFrame:
    df = indicator_frame(spark, root, ema_spans=(), rsi_of=(), columns=("close",))
    return _bool_columns(flags.macd_divergence(df))


def high_low_pattern_flags(spark: SparkSession, root: str) -> DataFrame:
    df = base_bars(spark, root, ("high", "low"))
    return _bool_columns(flags.lower_lows(flags.higher_highs(df)))


# Less used indicator families --------------------------------------------------------

def ema_ratio_bands(spark: SparkSession, root: str) -> DataFrame:
    """Everything that reads other rows is taken in the recursive pass, so the wide rows are never shuffled.

    A bar of three columns becomes a row of some 240, so the work is split into four tasks a core
    instead of by the size of what they read.
    """
    bars = base_bars(spark, root, ("close",)).repartition(4 * spark.sparkContext.defaultParallelism, "symbol")
    df = indicator_pass(bars, rsi_of=(), with_macd=False,
                        statistics=list(dict.fromkeys([*trend.ratio_specs(), *extra.ratio_band_specs()])))
    df = extra.ema_ratio_bands(trend.ema_ratios(df))
    return _pick(df, *[f"ratio_{a}_{b}_" for a, b in trend.ema_pairs()], "ratio_coef5_")


def rsi_variants(spark: SparkSession, root: str) -> DataFrame:
    df = indicator_frame(spark, root, ema_spans=(), rsi_of=("close", "low", "high"),
                         with_macd=False, columns=("high", "low", "close"))
    return _pick(extra.rsi_variants(df), "rsi_low", "rsi_high", "rsi_mean_")


def rsi_retests(spark: SparkSession, root: str) -> DataFrame:
    df = indicator_frame(spark, root, ema_spans=(), with_macd=False, columns=("close",))
    return extra.rsi_retests(trend.rsi_stats(df, periods=(35, 70))).select("symbol", "date", "retests")


def macd_minima(spark: SparkSession, root: str) -> DataFrame:
    df = indicator_frame(spark, root, ema_spans=(), rsi_of=(), columns=("close",))
    return _pick(extra.macd_minima(df), "hist_min_")


def awesome_oscillator(spark: SparkSession, root: str) -> DataFrame:
    return extra.awesome_oscillator(base_bars(spark, root, ("high", "low"))).select("symbol", "date", "ao")


def adx(spark: SparkSession, root: str) -> DataFrame:
    df = indicator_frame(spark, root, ema_spans=(), rsi_of=(), with_macd=False, with_adx=True,
                         columns=("high", "low", "close"))
    return df.select("symbol", "date", "plus_di", "minus_di", "adx")


def adx_flags(spark: SparkSession, root: str) -> DataFrame:
    """Crossings of the directional indicators and a strong trend, as flags."""
    return flags.adx_flags(adx(spark, root)).select("symbol", "date", *flags.ADX_FLAGS)


def pivot_points(spark: SparkSession, root: str) -> DataFrame:
    df = extra.pivot_points(base_bars(spark, root, ("high", "low", "close")))
    return df.select("symbol", "date", "pivot", "s1", "s2", "r1", "r2")


def rate_of_change(spark: SparkSession, root: str) -> DataFrame:
    return _pick(extra.rate_of_change(base_bars(spark, root, ("close",))), "roc_")


def zscore_prior_lows(spark: SparkSession, root: str) -> DataFrame:
    df = trend.ema_zscore(zscore_frame(spark, root))
    return _pick(extra.zscore_prior_lows(df), *[f"z_{n}_prior" for n in EMA_SPANS])


# Benchmark and golden cross ---------------------------------------------------------

def golden_cross_returns(spark: SparkSession, root: str) -> DataFrame:
    """Bars where the golden-cross buy rule fired, with the close 21 bars later.

    Rule: the 50/200 EMA ratio crosses above 1 on this row, close is below the
    upper Bollinger band, RSI is under 60 and 90-row mean volume exceeds 300,000.
    """
    df = golden_cross_frame(spark, root)
    return (df.where("golden_cross")
            .select("symbol", "date", "close", "next_close_21", "next_return_21"))


def golden_cross_frame(spark: SparkSession, root: str) -> DataFrame:
    df = indicator_frame(spark, root, ema_spans=(50, 200), with_macd=False, columns=("close", "volume"))
    df = df.withColumn("ratio_50_200", F.try_divide(F.col("ema_50"), F.col("ema_200")))
    df = rolling(df, [("volume_mean_90", "avg", "volume", 90)])
    df = trend.bollinger(df)
    df = prices.forward_returns(df, horizons=(21,), label_horizon=0)
    return df.withColumn("golden_cross", flag(
        (F.col("ratio_50_200") > 1) & (lag("ratio_50_200", 1) < 1) & (F.col("d_upper") < 0)
        & (F.col("rsi") < 60) & (F.col("volume_mean_90") > 300000)))


def golden_cross_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per symbol: how often the golden cross fired and the mean 21-bar return."""
    df = golden_cross_frame(spark, root)
    return (df.groupBy("symbol")
            .agg(F.count_if("golden_cross").alias("fires"),
                 F.avg(F.when(F.col("golden_cross"), F.col("next_return_21"))).alias("mean_return_21"))
            .orderBy("symbol"))


# Reference SQL (DuckDB, over views named like the tables) -------------------------------
# Each statement restates a job's definition independently of the code above; the
# tests run both and compare.

CLEAN_BARS_CTE = """clean_bars AS (
  SELECT symbol, date,
    CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan' THEN NULL ELSE open END AS open,
    CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan' THEN NULL ELSE high END AS high,
    CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan' THEN NULL ELSE low END AS low,
    CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE close END AS close,
    CASE WHEN lower(CAST(adjclose AS VARCHAR)) LIKE '%nan' THEN NULL ELSE adjclose END AS adjclose,
    CASE WHEN lower(CAST(volume AS VARCHAR)) LIKE '%nan' THEN NULL ELSE volume END AS volume,
    CASE WHEN lower(CAST(dividends AS VARCHAR)) LIKE '%nan' THEN NULL ELSE dividends END AS dividends,
    CASE WHEN lower(CAST(splits AS VARCHAR)) LIKE '%nan' THEN NULL ELSE splits END AS splits
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY upload_datetime DESC) AS rn
        FROM price_bars) latest
  WHERE rn = 1)"""

CLEAN_BARS_SQL = f"WITH {CLEAN_BARS_CTE} SELECT * FROM clean_bars"

HISTORY_GATE_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, count(*) AS bars FROM clean_bars GROUP BY symbol HAVING count(*) > 14"""


def _frame(start: int, end: int) -> str:
    lo = f"{start} PRECEDING"
    hi = "CURRENT ROW" if end == 0 else f"{end} PRECEDING"
    return f"(PARTITION BY symbol ORDER BY date ROWS BETWEEN {lo} AND {hi})"


def _full_sql(agg: str, x: str, n: int, end: int = 0) -> str:
    w = _frame(n - 1 + end, end)
    return f"CASE WHEN count({x}) OVER {w} = {n} THEN {agg}({x}) OVER {w} END"


SUPPORT_RESISTANCE_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, date, {", ".join(f"{_full_sql(a, f, 10, k)} AS {a}_{f}_{k}"
                                for f in prices.OHLC for k in prices.SUPPORT_OFFSETS for a in ("min", "max"))}
FROM clean_bars"""

VOLUME_PROFILE_SQL = f"""WITH {CLEAN_BARS_CTE}, v AS (
  SELECT symbol, date, volume, close * volume / 1e9 AS volume_traded FROM clean_bars)
SELECT symbol, date, volume_traded,
  {", ".join(f"{_full_sql('avg', 'volume_traded', n)} AS traded_mean_{n}" for n in prices.VOLUME_PERIODS)},
  {", ".join(f"{_full_sql('avg', 'volume', n)} AS volume_mean_{n}" for n in prices.VOLUME_PERIODS)}
FROM v"""

DAILY_RETURN_CTE = """r AS (
  SELECT *, CASE WHEN lag(close) OVER (PARTITION BY symbol ORDER BY date) <> 0
                 THEN close / lag(close) OVER (PARTITION BY symbol ORDER BY date) END AS daily_return
  FROM clean_bars)"""

COMPOUND_RETURNS_SQL = f"""WITH {CLEAN_BARS_CTE}, {DAILY_RETURN_CTE}
SELECT symbol, date, daily_return,
  {", ".join(f"CASE WHEN count(daily_return) OVER {_frame(n - 1, 0)} = {n} "
             f"THEN exp(sum(ln(daily_return)) OVER {_frame(n - 1, 0)}) END AS return_{n}"
             for n in prices.RETURN_PERIODS)},
  {", ".join(f"lag({f}, {k}) OVER (PARTITION BY symbol ORDER BY date) AS {f}_lag_{k}"
             for f in prices.OHLC for k in prices.PRICE_LAGS)}
FROM r"""

RETURN_STATS_SQL = f"""WITH {CLEAN_BARS_CTE}, {DAILY_RETURN_CTE}, s AS (
  SELECT symbol, date,
    {", ".join(f"{_full_sql('avg', 'daily_return', n)} AS return_mean_{n}, "
               f"{_full_sql('stddev_samp', 'daily_return', n)} AS return_sd_{n}" for n in prices.STAT_PERIODS)}
  FROM r)
SELECT *, {", ".join(f"return_mean_{n} - 2 * return_sd_{n} AS return_floor_{n}" for n in prices.STAT_PERIODS)}
FROM s"""

FORWARD_RETURNS_SQL = f"""WITH {CLEAN_BARS_CTE}, f AS (
  SELECT symbol, date, close,
    {", ".join(f"lead(close, {h}) OVER (PARTITION BY symbol ORDER BY date) AS next_close_{h}"
               for h in prices.FORWARD_HORIZONS)}
  FROM clean_bars)
SELECT symbol, date, {", ".join(f"next_close_{h}" for h in prices.FORWARD_HORIZONS)},
  {", ".join(f"CASE WHEN close <> 0 THEN next_close_{h} / close END AS next_return_{h}"
             for h in prices.FORWARD_HORIZONS)},
  coalesce(CASE WHEN close <> 0 THEN next_close_30 / close END >= 1.05, false) AS label_30
FROM f"""

RETURN_OUTLIERS_SQL = f"""WITH {CLEAN_BARS_CTE}, p AS (
  SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close FROM clean_bars)
SELECT symbol, date, prev_close, close, close / prev_close AS daily_return
FROM p WHERE prev_close <> 0 AND close / prev_close > 1.5"""

CALENDAR_PARTS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, date, CAST(year(date) AS INTEGER) AS year, CAST(weekofyear(date) AS INTEGER) AS week,
  CAST(isodow(date) - 1 AS INTEGER) AS weekday
FROM clean_bars"""

PIVOT_POINTS_SQL = f"""WITH {CLEAN_BARS_CTE}, hl AS (
  SELECT symbol, date, {_full_sql('max', 'high', 5)} AS h, {_full_sql('min', 'low', 5)} AS l,
    {_full_sql('avg', 'close', 5)} AS c FROM clean_bars), p AS (
  SELECT symbol, date, h, l, (h + l + c) / 3 AS pv FROM hl)
SELECT symbol, date, pv AS "pivot", 2 * pv - h AS s1, pv - (h - l) AS s2, 2 * pv - l AS r1, pv + (h - l) AS r2
FROM p"""

RATE_OF_CHANGE_SQL = f"""WITH {CLEAN_BARS_CTE}, r AS (
  SELECT symbol, date,
    {", ".join(f"CASE WHEN lag(close, {n}) OVER (PARTITION BY symbol ORDER BY date) <> 0 THEN "
               f"100 * (close / lag(close, {n}) OVER (PARTITION BY symbol ORDER BY date) - 1) END AS roc_{n}"
               for n in extra.ROC_PERIODS)}
  FROM clean_bars)
SELECT symbol, date, {", ".join(f"roc_{n}" for n in extra.ROC_PERIODS)},
  {", ".join(f"lag(roc_{n}, {k}) OVER (PARTITION BY symbol ORDER BY date) AS roc_{n}_lag_{k}"
             for n in extra.ROC_PERIODS for k in extra.ROC_LAGS)}
FROM r"""

AWESOME_OSCILLATOR_SQL = f"""WITH {CLEAN_BARS_CTE}, m AS (SELECT symbol, date, (high + low) / 2 AS mid FROM clean_bars)
SELECT symbol, date, {_full_sql('avg', 'mid', 5)} - {_full_sql('avg', 'mid', 34)} AS ao FROM m"""

BOLLINGER_BANDS_SQL = f"""WITH {CLEAN_BARS_CTE}, b AS (
  SELECT symbol, date, close, {_full_sql('avg', 'close', 70)} AS bb_mid,
    {_full_sql('stddev_pop', 'close', 70)} AS sd FROM clean_bars), c AS (
  SELECT symbol, date, close, bb_mid, bb_mid + 2 * sd AS bb_upper, bb_mid - 2 * sd AS bb_lower,
    ((bb_mid + 2 * sd) - bb_mid) / 2 AS bb_std FROM b), d AS (
  SELECT *, {_full_sql('avg', 'bb_std', 100)} AS bb_std_mean_100,
    CASE WHEN bb_std <> 0 THEN (close - bb_lower) / bb_std END AS d_lower,
    CASE WHEN bb_std <> 0 THEN (close - bb_upper) / bb_std END AS d_upper FROM c)
SELECT symbol, date, bb_mid, bb_upper, bb_lower, bb_std, bb_std_mean_100, d_lower, d_upper,
  {", ".join(f"lag({c}, {j}) OVER (PARTITION BY symbol ORDER BY date) AS {c}_lag_{j}"
             for c in ("d_lower", "d_upper", "bb_mid", "bb_upper", "bb_lower") for j in trend.BAND_LAGS)}
FROM d"""


def _lag_sql(x: str, k: int) -> str:
    return f"lag({x}, {k}) OVER (PARTITION BY symbol ORDER BY date)"


def _runs_sql(field: str, name: str, op: str) -> str:
    x = [field] + [_lag_sql(field, j) for j in (1, 2, 3, 4)]
    rev = ">" if op == "<" else "<"

    def flag(cond: str) -> str:
        return f"coalesce({cond}, false)"

    return ", ".join([
        f"{flag(f'{x[0]} {op} {x[1]} AND {x[1]} {op} {x[2]}')} AS {name}_3d",
        f"{flag(f'{x[0]} {op} {x[1]} AND {x[1]} {op} {x[2]} AND {x[2]} {op} {x[3]}')} AS {name}_4d",
        f"{flag(f'{x[0]} {rev} {x[1]} AND {x[1]} {op} {x[2]} AND {x[2]} {op} {x[3]}')} AS {name}_3d_end",
        f"{flag(f'{x[0]} {rev} {x[1]} AND {x[1]} {op} {x[2]} AND {x[2]} {op} {x[3]} AND {x[3]} {op} {x[4]}')} "
        f"AS {name}_4d_end",
    ])


HIGH_LOW_FLAGS_CTE = f"""high_low_flags AS (
  SELECT symbol, date, close, {_runs_sql('high', 'higher_highs', '>')}, {_runs_sql('low', 'lower_lows', '<')}
  FROM clean_bars)"""

HIGH_LOW_PATTERN_FLAGS_SQL = f"""WITH {CLEAN_BARS_CTE}, {HIGH_LOW_FLAGS_CTE}
SELECT * EXCLUDE (close) FROM high_low_flags"""

# Seeded recursions, one step per row: EMA(n) with a = 2/(n+1) and Wilder RSI with a = 1/14.
EMA_RECURSION_CTE = """numbered AS (
  SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM clean_bars),
ema AS (
  SELECT symbol, rn, close AS e10, close AS e20, close AS e50, close AS e100, close AS e200
  FROM numbered WHERE rn = 1
  UNION ALL
  SELECT n.symbol, n.rn,
    coalesce((1 - 2.0 / 11) * e.e10 + 2.0 / 11 * n.close, e.e10),
    coalesce((1 - 2.0 / 21) * e.e20 + 2.0 / 21 * n.close, e.e20),
    coalesce((1 - 2.0 / 51) * e.e50 + 2.0 / 51 * n.close, e.e50),
    coalesce((1 - 2.0 / 101) * e.e100 + 2.0 / 101 * n.close, e.e100),
    coalesce((1 - 2.0 / 201) * e.e200 + 2.0 / 201 * n.close, e.e200)
  FROM ema e JOIN numbered n ON n.symbol = e.symbol AND n.rn = e.rn + 1)"""

EMA_AVERAGES_SQL = f"""WITH RECURSIVE {CLEAN_BARS_CTE}, {EMA_RECURSION_CTE}, shown AS (
  SELECT n.symbol, n.date,
    CASE WHEN n.rn >= 10 THEN e10 END AS ema_10, CASE WHEN n.rn >= 20 THEN e20 END AS ema_20,
    CASE WHEN n.rn >= 50 THEN e50 END AS ema_50, CASE WHEN n.rn >= 100 THEN e100 END AS ema_100,
    CASE WHEN n.rn >= 200 THEN e200 END AS ema_200
  FROM numbered n JOIN ema e ON e.symbol = n.symbol AND e.rn = n.rn), ratios AS (
  SELECT *,
    (ema_20 - lag(ema_20, 20) OVER (PARTITION BY symbol ORDER BY date)) / 2 AS ema_coef_20,
    ema_10 / ema_20 AS ratio_10_20, ema_20 / ema_50 AS ratio_20_50, ema_50 / ema_200 AS ratio_50_200
  FROM shown)
SELECT symbol, date, ema_10, ema_50, ema_200, ema_coef_20, ratio_10_20, ratio_50_200,
  (ratio_20_50 - lag(ratio_20_50) OVER (PARTITION BY symbol ORDER BY date)) / 2 AS ratio_coef_20_50
FROM ratios"""

RSI_INDICATOR_SQL = f"""WITH RECURSIVE {CLEAN_BARS_CTE}, numbered AS (
  SELECT symbol, date, rn,
    CASE WHEN rn = 1 THEN 0 ELSE close - prev END AS d FROM (
    SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev,
      row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM clean_bars) x), smooth AS (
  SELECT symbol, rn, greatest(d, 0) AS g, greatest(-d, 0) AS l FROM numbered WHERE rn = 1
  UNION ALL
  SELECT n.symbol, n.rn, 13.0 / 14 * s.g + 1.0 / 14 * greatest(n.d, 0), 13.0 / 14 * s.l + 1.0 / 14 * greatest(-n.d, 0)
  FROM smooth s JOIN numbered n ON n.symbol = s.symbol AND n.rn = s.rn + 1), r AS (
  SELECT n.symbol, n.date,
    CASE WHEN n.rn < 14 THEN NULL WHEN s.l = 0 THEN 100.0 ELSE 100 - 100 / (1 + s.g / s.l) END AS rsi
  FROM numbered n JOIN smooth s ON s.symbol = n.symbol AND s.rn = n.rn)
SELECT symbol, date, rsi,
  {", ".join(f"coalesce(lag(rsi, {k}) OVER (PARTITION BY symbol ORDER BY date), 0) AS rsi_lag_{k}"
             for k in trend.RSI_LAGS)}
FROM r"""
