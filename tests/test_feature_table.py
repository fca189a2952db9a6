"""The wide feature table against the jobs of its families, and families added step by step."""

from __future__ import annotations

import datetime as dt

from compare import assert_frames_match
from signalyard.functions.windows import add_families
from signalyard.operators import flags, prices, trend
from signalyard.plans import indicators, signals
from signalyard.sources.tables import Tables


def test_families_together_equal_families_in_turn(spark):
    first = dt.date(2026, 1, 1)
    closes = {"UP": [float(i) for i in range(1, 41)], "GAPS": [None if i % 7 == 3 else 50.0 - i for i in range(40)],
              "ONE": [3.0]}
    rows = [(symbol, first + dt.timedelta(days=i), close, 10.0 * i) for symbol, values in closes.items()
            for i, close in enumerate(values)]
    df = spark.createDataFrame(rows, "symbol string, date date, close double, volume double")

    def returns(f):
        return prices.compound_returns(prices.daily_return(f), periods=(1, 5))

    def bands(f):
        return flags.bollinger_cross(trend.bollinger(f, n=5, std_mean=3))

    together = add_families(df, returns, bands, lambda f: prices.volume_profile(f, periods=(3,)))
    in_turn = prices.volume_profile(bands(returns(df)), periods=(3,))
    assert sorted(together.columns) == sorted(in_turn.columns)
    got = together.select(*in_turn.columns).toPandas()
    assert_frames_match(got, in_turn.toPandas(), ["symbol", "date"])
    last = got[(got.symbol == "UP") & (got.date == first + dt.timedelta(days=39))].iloc[0]
    assert (last.daily_return, last.return_5, last.bb_mid) == (40 / 39, 40 / 35, 38.0)


def test_feature_table_holds_what_the_narrow_jobs_compute(spark, sf0001, scratch):
    signals.feature_table_build(spark, sf0001).write.parquet(f"{scratch}/features")
    wide = spark.read.parquet(f"{scratch}/features")
    assert wide.count() == Tables(spark, sf0001).bars([]).count()
    assert {"description", "sector", "industry", "benchmark_trend", "liquid_q30"} <= set(wide.columns)
    for job in (indicators.rsi_statistics, indicators.bollinger_bands, indicators.compound_returns,
                indicators.high_low_pattern_flags):
        narrow = job(spark, sf0001)
        shared = [name for name in narrow.columns if name in wide.columns]
        assert len(shared) > 5, job.__name__
        assert_frames_match(wide.select(*shared).toPandas(), narrow.select(*shared).toPandas(), ["symbol", "date"])
