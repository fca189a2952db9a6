"""Every job that SQL can state is compared with its DuckDB reference statement."""

from __future__ import annotations

import pytest

from compare import assert_frames_match, run_sql
from signalyard.plans import indicators as ind
from signalyard.plans import ingest as ing
from signalyard.plans import market as mk
from signalyard.plans import strategies as st

SD = ["symbol", "date"]
CASES = [
    (ing.clean_bars, ind.CLEAN_BARS_SQL, SD),
    (ind.history_gate, ind.HISTORY_GATE_SQL, ["symbol"]),
    (ind.support_resistance, ind.SUPPORT_RESISTANCE_SQL, SD),
    (ind.volume_profile, ind.VOLUME_PROFILE_SQL, SD),
    (ind.compound_returns, ind.COMPOUND_RETURNS_SQL, SD),
    (ind.return_stats, ind.RETURN_STATS_SQL, SD),
    (ind.forward_returns, ind.FORWARD_RETURNS_SQL, SD),
    (ind.return_outliers, ind.RETURN_OUTLIERS_SQL, SD),
    (ind.calendar_parts, ind.CALENDAR_PARTS_SQL, SD),
    (ind.ema_averages, ind.EMA_AVERAGES_SQL, SD),
    (ind.rsi_indicator, ind.RSI_INDICATOR_SQL, SD),
    (ind.bollinger_bands, ind.BOLLINGER_BANDS_SQL, SD),
    (ind.high_low_pattern_flags, ind.HIGH_LOW_PATTERN_FLAGS_SQL, SD),
    (ind.awesome_oscillator, ind.AWESOME_OSCILLATOR_SQL, SD),
    (ind.pivot_points, ind.PIVOT_POINTS_SQL, SD),
    (ind.rate_of_change, ind.RATE_OF_CHANGE_SQL, SD),
    (mk.benchmark_relative_returns, mk.BENCHMARK_RELATIVE_RETURNS_SQL, SD),
    (mk.benchmark_correlation, mk.BENCHMARK_CORRELATION_SQL, SD),
    (mk.liquidity_filter, mk.LIQUIDITY_FILTER_SQL, SD),
    (mk.universe_clean, mk.UNIVERSE_CLEAN_SQL, ["symbol"]),
    (mk.market_cap_history, mk.MARKET_CAP_HISTORY_SQL, SD),
    (mk.sector_cap_stats, mk.SECTOR_CAP_STATS_SQL, SD),
    (mk.drawdown_recovery, mk.DRAWDOWN_RECOVERY_SQL, ["symbol"]),
    (mk.industry_laggards, mk.INDUSTRY_LAGGARDS_SQL, ["symbol"]),
    (mk.fundamental_quarter_lags, mk.FUNDAMENTAL_QUARTER_LAGS_SQL, ["symbol", "quarter"]),
    (mk.release_alignment, mk.RELEASE_ALIGNMENT_SQL, ["symbol", "quarter"]),
    (mk.point_in_time_fundamentals, mk.POINT_IN_TIME_FUNDAMENTALS_SQL, SD),
    (mk.earnings_distance, mk.EARNINGS_DISTANCE_SQL, SD),
    (st.match_trades, st.MATCH_TRADES_SQL, ["symbol", "buy_date"]),
    (st.exclusive_trades, st.EXCLUSIVE_TRADES_SQL, ["strategy", "symbol", "sell_date"]),
    (st.strategy_stats, st.STRATEGY_STATS_SQL, ["no_buys"]),
    (st.trade_distribution, st.TRADE_DISTRIBUTION_SQL, ["strategy", "measure"]),
    (st.annualized_returns, st.ANNUALIZED_RETURNS_SQL, ["strategy"]),
    (st.holding_histogram, st.HOLDING_HISTOGRAM_SQL, ["strategy", "lower"]),
    (st.trades_per_symbol, st.TRADES_PER_SYMBOL_SQL, ["strategy", "symbol"]),
    (st.track_record, st.TRACK_RECORD_SQL, ["signal", "symbol", "date"]),
    (st.signal_coverage, st.SIGNAL_COVERAGE_SQL, ["symbol"]),
    (st.yearly_signal_record, st.YEARLY_SIGNAL_RECORD_SQL, ["symbol", "year"]),
    (st.suggested_trades, st.SUGGESTED_TRADES_SQL, SD),
    (ing.bar_constraint_audit, ing.BAR_CONSTRAINT_AUDIT_SQL, ["column_name", "rule"]),
    (ing.duplicate_audit, ing.DUPLICATE_AUDIT_SQL, []),
    (ing.date_coverage, ing.DATE_COVERAGE_SQL, ["symbol"]),
    (ing.stale_symbols, ing.STALE_SYMBOLS_SQL, ["symbol"]),
    (ing.load_high_water_mark, ing.LOAD_HIGH_WATER_MARK_SQL, ["max_date"]),
    (ing.nearest_strikes, ing.NEAREST_STRIKES_SQL, ["symbol", "expiration", "option_type", "strike"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql, keys):
    got = job(spark, sf001).toPandas()
    want = run_sql(sf001, sql)
    assert_frames_match(got, want, keys)


@pytest.mark.parametrize("job,sql,keys", [c for c in CASES if c[0].__name__ in
                                           ("clean_bars", "support_resistance", "liquidity_filter",
                                            "point_in_time_fundamentals", "match_trades", "duplicate_audit",
                                            "universe_clean", "release_alignment")],
                         ids=lambda c: getattr(c, "__name__", None))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, job, sql, keys):
    got = job(spark, odd).toPandas()
    want = run_sql(odd, sql)
    assert_frames_match(got, want, keys)
