"""Physical-plan checks: no row-at-a-time Python, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from signalyard.plans import indicators, ingest, market, signals, strategies
from signalyard.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [indicators.support_resistance, indicators.ema_averages, indicators.golden_cross_returns,
        market.point_in_time_fundamentals, market.sector_index, market.earnings_distance,
        signals.daily_signal_table, strategies.match_trades, strategies.strategy_search,
        ingest.straddle_screen, ingest.duplicate_audit]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_row_udf_and_no_cartesian_product(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "BatchEvalPython" not in text
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_bar_scan_prunes_columns(spark, sf0001):
    text = plan_text(indicators.calendar_parts(spark, sf0001))
    assert "ReadSchema: struct<symbol:string,date:date>" in text
    text = plan_text(indicators.return_stats(spark, sf0001))
    assert "ReadSchema: struct<symbol:string,date:date,close:double,upload_datetime:timestamp_ntz>" in text
    text = plan_text(ingest.load_high_water_mark(spark, sf0001))
    assert "ReadSchema: struct<date:date,upload_datetime:timestamp_ntz>" in text


def test_benchmark_filter_reaches_scan(spark, sf0001):
    from signalyard.plans import market

    text = plan_text(market.market_regime(spark, sf0001))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,XMKT)]" in text


def test_option_chain_date_filter_reaches_scan(spark, sf0001):
    text = plan_text(ingest.liquid_contracts(spark, sf0001))
    assert "PushedFilters: [IsNotNull(quote_time)" in text or "PushedFilters: [IsNotNull(symbol)" in text


def test_signal_table_computes_the_rules_once(spark, sf0001):
    plan = signals.daily_signal_table_from(Tables(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FlatMapGroupsInPandas") == 1
