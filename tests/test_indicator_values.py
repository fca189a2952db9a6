"""Indicator, regime, pick and screen queries by value, over a small folder of made-up tables.

Expected values come from pandas formulas, one symbol at a time.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from signalyard.functions.recursive import macd, wilder_rsi
from signalyard.operators import backtest as bt
from signalyard.plans import indicators, market, signals, strategies
from signalyard.sources.tables import SCHEMAS

ROWS, FIRST = 460, dt.date(2025, 1, 1)
SPANS = (10, 20, 50, 100, 200)
PAIRS = [(a, b) for a in SPANS for b in SPANS if a < b]


@pytest.fixture(scope="module")
def closes():
    rng = np.random.default_rng(6)
    found = {s: 20 * np.exp(np.cumsum(rng.normal(0, 0.02, ROWS))) for s in ("AAAAA", "BBBBB", "CCCCC", "XMKT", "XEN")}
    for s in ("AAAAA", "BBBBB"):  # four rising days at the end
        found[s][-5:] = found[s][-6] * np.array([1, 1.01, 1.02, 1.03, 1.04])
    found["CCCCC"][-4:] = found["CCCCC"][-5] * np.array([0.99, 0.98, 0.97, 0.96])
    return {s: pd.Series(v) for s, v in found.items()}


@pytest.fixture(scope="module")
def folder(spark, closes):
    root, load = tempfile.mkdtemp(prefix="run-", dir="/tmp"), dt.datetime(2027, 1, 1)
    last = FIRST + dt.timedelta(days=ROWS - 1)
    bars = [(s, FIRST + dt.timedelta(days=i), c, 1.01 * c, 0.99 * c, c, c, 1e6, 0.0, 0.0, f"{s}{i}", load)
            for s, values in closes.items() for i, c in enumerate(values.tolist())]
    at = lambda days: dt.datetime.combine(last + dt.timedelta(days=days), dt.time(12))
    tables = {
        "price_bars": bars, "benchmark_list": [("XMKT", "market", None), ("XEN", "energy", "Energy")],
        "stock_universe": [(s, s, industry, "x", "2.00B", s, load) for s, industry in
                           (("AAAAA", "ENERGY "), ("BBBBB", "Energy"), ("CCCCC", "Tech"))],
        "earnings_dates": [("AAAAA", at(10), 1.0, None, None, "BMO")],
        "analyst_ratings": [("AAAAA", at(-9), "buy", 1, 1, 1, 1.0, 0.1), ("AAAAA", at(0), "hold", 1, 1, 1, 1.5 * float(closes["AAAAA"].iloc[-1]), 0.5),
                            ("AAAAA", at(1), "sell", 1, 1, 1, 9.0, 0.9)]}
    for name, rows in tables.items():
        pq.write_table(spark.createDataFrame(rows, SCHEMAS[name]).toArrow(), f"{root}/{name}.parquet")
    return root


def ema(x, n):
    return x.ewm(span=n, adjust=False).mean().where(np.arange(len(x)) >= n - 1)


def zscores(close):
    want = {}
    for n in SPANS:
        want[f"diff_{n}"] = close - ema(close, n)
        z = want[f"z_{n}"] = want[f"diff_{n}"] / close.rolling(n).std()
        want |= {f"z_{n}_lag_{k}": z.shift(k) for k in (5, 10)}
        want |= {f"z_{n}_min": z.rolling(n).min(), f"z_{n}_max": z.rolling(n).max()}
    return want


def prior_lows(close):
    z, want = zscores(close), {}
    for n in SPANS:
        lows = [z[f"z_{n}_min"].shift(k) for k in (n // 2, n, 3 * n // 2)]
        want |= {f"z_{n}_prior_{i}": low for i, low in enumerate(lows, 1)}
        least = want[f"z_{n}_prior_min"] = pd.concat(lows, axis=1).min(axis=1)
        want |= {f"z_{n}_prior_min_lag_{k}": least.shift(k) for k in (5, 10)}
    return want


def rsi_statistics(close):
    rsi, periods = pd.Series(wilder_rsi(close)), (35, 70, 105, 140, 175, 210)
    want = {f"rsi_{name}_{n}": getattr(rsi.rolling(n), fn)() for n in periods
            for name, fn in (("mean", "mean"), ("sd", "std"), ("min", "min"))}
    want |= {"rsi_max_35": rsi.rolling(35).max()}
    for k in (2, 4, 6):
        floor = sum(want[f"rsi_min_{n}"] for n in periods[:k]) / k
        want |= {f"rsi_floor_{k}": floor, f"rsi_minus_floor_{k}": rsi - floor}
    for name, sign in (("upper", 1), ("lower", -1)):
        want[f"rsi_{name}_140"] = want["rsi_mean_140"] + sign * 2 * want["rsi_sd_140"]
    return want


def rsi_retests(close):
    rsi = pd.Series(wilder_rsi(close))
    low, lower = rsi.rolling(35).min(), rsi.rolling(70).min()
    return {"retests": sum((m.shift(k) == rsi).astype(float) for m, ks in ((low, (35, 70, 105)), (lower, (70, 140, 210))) for k in ks)}


def rsi_variants(close):
    want = {f"rsi_mean_{n}": pd.Series(wilder_rsi(close)).rolling(n).mean() for n in (3, 5, 10, 20, 50, 100)}
    for name, factor in (("rsi_low", 0.99), ("rsi_high", 1.01)):
        rsi = want[name] = pd.Series(wilder_rsi(factor * close))
        want |= {f"{name}_lag_{k}": rsi.shift(k).fillna(0) for k in (1, 2, 3)}
        want |= {f"{name}_min_35": rsi.rolling(35).min(), f"{name}_max_35": rsi.rolling(35).max()}
    return want


def macd_indicator(close):
    series = dict(zip(("macd_line", "macd_signal", "macd_hist"), map(pd.Series, macd(close)), strict=True))
    want = dict(series)
    for name, x in series.items():
        want |= {f"{name}_lag_{k}": x.shift(k) for k in (1, 2, 3, 5, 10, 15, 20, 30)}
        if name != "macd_signal":
            want |= {f"{name}_slope_{k}": (x.shift(1) - x.shift(k)) / (k - 1) for k in (3, 5, 7)}
            want |= {f"{name}_slope_3_lag_{k}": want[f"{name}_slope_3"].shift(k) for k in (1, 2, 3)}
    return want


def macd_statistics(close):
    hist, want = pd.Series(macd(close)[2]), {}
    for n in (35, 70, 140):
        sd, mean = hist.rolling(n).std(), hist.rolling(n).mean()
        want |= {f"hist_sd_{n}": sd, f"hist_mean_{n}": mean, f"hist_sd_mean_{n}": sd.rolling(n).mean(),
                 f"hist_mean_min_{n}": mean.rolling(n).min()}
    return want


def macd_minima(close):
    hist, want = pd.Series(macd(close)[2]), {}
    for n in (2, 3, 5, 10, 20, 35, 70, 140):
        low = hist.rolling(n).min()
        want |= {f"hist_min_{n}": low, f"hist_min_{n}_lag_1": low.shift(1), f"hist_min_{n}_change": low.diff()}
    return want


def ema_ratio_bands(close):
    want = {}
    for a, b in PAIRS:
        ratio, name = ema(close, a) / ema(close, b), f"ratio_{a}_{b}"
        mean, sd = ratio.rolling(200).mean(), ratio.rolling(200).std()
        want |= {f"{name}_mean_200": mean, f"{name}_sd_200": sd, f"ratio_coef5_{a}_{b}": (ratio - ratio.shift(5)) / 5}
        want |= {f"{name}_lag_{k}": ratio.shift(k) for k in (1, 2, 3, 5, 10)}
        for k, label in ((0.5, "05"), (1, "1"), (1.5, "15"), (2, "2")):
            want |= {f"{name}_upper_{label}": mean + k * sd, f"{name}_lower_{label}": mean - k * sd,
                     f"{name}_dist_upper_{label}": ratio - mean - k * sd, f"{name}_dist_lower_{label}": ratio - mean + k * sd}
    return want


@pytest.mark.parametrize("query, formula", [
    (indicators.ema_zscore, zscores), (indicators.zscore_prior_lows, prior_lows), (indicators.rsi_statistics, rsi_statistics),
    (indicators.rsi_retests, rsi_retests), (indicators.rsi_variants, rsi_variants), (indicators.macd_indicator, macd_indicator),
    (indicators.macd_statistics, macd_statistics), (indicators.macd_minima, macd_minima), (indicators.ema_ratio_bands, ema_ratio_bands)])
def test_indicators_equal_pandas(spark, folder, closes, query, formula):
    got = query(spark, folder).toPandas().sort_values("date")
    for symbol in ("AAAAA", "XMKT"):
        rows = got[got.symbol == symbol]
        assert len(rows) == ROWS
        for name, want in formula(closes[symbol]).items():
            if name in got:
                np.testing.assert_allclose(rows[name].to_numpy(float), want.to_numpy(float), rtol=1e-6, atol=1e-9, err_msg=name)
    assert len(set(formula(closes["XMKT"])) & set(got.columns)) >= len(got.columns) - 4


@pytest.mark.parametrize("query, later", [
    (indicators.ema_ratio_bands, 0), (indicators.ema_zscore, 1), (indicators.zscore_prior_lows, 1), (indicators.ema_event_flags, 1)])
def test_wide_rows_are_not_shuffled_between_passes(spark, folder, query, later):
    plan = query(spark, folder)._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert plan.split("FlatMapGroupsInPandas")[0].count("Exchange") == later


def test_market_regime(spark, folder, closes):
    got, close = market.market_regime(spark, folder).toPandas().sort_values("date"), closes["XMKT"]
    want = {"bench_hist": pd.Series(macd(close)[2]), "up_market": ema(close, 20) > ema(close, 50)}
    for n in (20, 50):
        want |= {f"bench_ema_{n}": ema(close, n)} | {f"bench_ema_{n}_lag_{k}": ema(close, n).shift(k) for k in (20, 60)}
    want |= {f"bench_return_{k}": close / close.shift(k) for k in (20, 60)}
    for name, values in want.items():
        np.testing.assert_allclose(got[name].to_numpy(float), values.to_numpy(float), rtol=1e-9, err_msg=name)


def test_stocks_take_the_trend_of_their_industrys_fund(spark, folder, closes):
    up = (ema(closes["XEN"], 50) > ema(closes["XEN"], 100)).tolist()
    got = market.benchmark_trend_regime(spark, folder).toPandas().sort_values("date")
    assert set(got.symbol) == {"AAAAA", "BBBBB", "CCCCC"} and 0 < sum(up) < ROWS
    assert all(got[got.symbol == s].industry_uptrend.tolist() == up for s in ("AAAAA", "BBBBB"))
    assert got[got.symbol == "CCCCC"].industry_uptrend.isna().all()
    funds = market.benchmark_trend_regime_funds(spark, folder).toPandas().sort_values("date")
    assert funds[funds.symbol == "XEN"].uptrend.tolist() == up
    assert set(zip(funds.symbol, funds.industry, strict=True)) == {("XEN", "Energy"), ("XMKT", None)}


def test_golden_cross(spark, folder, closes):
    want = set()
    for symbol, close in closes.items():
        ratio, mean, sd = ema(close, 50) / ema(close, 200), close.rolling(70).mean(), close.rolling(70).std(ddof=0)
        fired = (ratio > 1) & (ratio.shift(1) < 1) & (close < mean + 2 * sd) & (wilder_rsi(close) < 60)
        want |= {(symbol, FIRST + dt.timedelta(days=int(i)), round(close.get(i + 21, 0) / close[i], 9)) for i in np.flatnonzero(fired)}
    got = {(r.symbol, r.date, round(r.next_return_21 or 0, 9)) for r in indicators.golden_cross_returns(spark, folder).collect()}
    assert got == want
    fires = {r.symbol: r.fires for r in indicators.golden_cross_summary(spark, folder).collect()}
    assert fires == {s: sum(row[0] == s for row in want) for s in closes}


def test_snapshots_show_the_rows_where_a_flag_fired(spark, folder, closes):
    flags = indicators.rsi_event_flags(spark, folder).where("rsi_up_30").select("symbol", "date").collect()
    want = {(r.symbol, r.date): closes[r.symbol][(r.date - FIRST).days] for r in flags}
    got = strategies.signal_snapshots(spark, folder).collect()
    assert {(r.symbol, r.date): r.close for r in got} == want and want
    for r in got:
        assert r.rsi == pytest.approx(wilder_rsi(closes[r.symbol])[(r.date - FIRST).days])
    one = strategies.signal_snapshots(spark, folder, symbols=["AAAAA"], before="2025-06-01").collect()
    assert {(r.symbol, r.date) for r in one} == {k for k in want if k[0] == "AAAAA" and k[1] < dt.date(2025, 6, 1)}


def test_picks_and_their_digest(spark, folder, closes):
    day = str(FIRST + dt.timedelta(days=ROWS - 1))
    a, b = signals.daily_picks(spark, folder, day).collect()  # the stock without a target comes last
    assert (a.symbol, a.close, a.consensus, a.potential, a.sentiment, a.earnings_difference) == (
        "AAAAA", closes["AAAAA"].iloc[-1], "hold", 50, 0.5, -10)
    assert (b.symbol, b.consensus, b.potential, b.earnings_difference) == ("BBBBB", None, None, None)
    digest = signals.alert_digest(spark, folder, day).first()
    lines = digest.digest.split("\n")
    assert digest.line_count == 2 and lines[0].startswith("AAAAA | close ") and "consensus HOLD" in lines[0] and "potential 50%" in lines[0]
    assert lines[1].startswith("BBBBB") and "target n/a" in lines[1]
    none = signals.alert_digest(spark, folder, "2024-01-01").first()
    assert none.line_count == 1 and none.digest == "No picks for higher_highs_3d on 2024-01-01."


def test_breadth_counts_symbols_with_every_flag(spark):
    rows = [("A", 1, True, True), ("B", 1, True, True), ("B", 1, True, True), ("C", 1, True, None), ("A", 2, False, True), ("A", 3, True, True)]
    df = spark.createDataFrame(rows, "symbol string, date int, x boolean, y boolean")
    assert {tuple(r) for r in bt.signal_breadth(df, ["x", "y"]).collect()} == {(1, 2), (3, 1)}


def test_sampled_universe_keeps_liquid_rows_of_drawn_symbols(spark, folder):
    liquid = {(r.symbol, r.date) for r in strategies.liquid_rows(spark, folder).where("liquid").collect()}
    every = {tuple(r) for r in strategies.sample_universe(spark, folder, draws=500, exclude=["CCCCC"]).collect()}
    assert every == {row for row in liquid if row[0] != "CCCCC"} and every
    once = {tuple(r) for r in strategies.sample_universe(spark, folder, draws=1, seed=3).collect()}
    assert once == {tuple(r) for r in strategies.sample_universe(spark, folder, draws=1, seed=3).collect()}
    assert len({s for s, _ in once}) <= 1 and once <= liquid


def test_screens_of_searched_strategies(spark):
    names = "no_buys, no_sells, winners, losers, gain_mean, gain_std, gain_winner_mean, gain_loss_mean".split(", ")
    good = dict(zip(names, (2000, 3000, 1900, 100, 0.1, 0.1, 0.2, -0.1), strict=True))
    cases = {"good": {}, "few": {"no_buys": 900, "winners": 800, "losers": 10}, "sells": {"no_sells": 1500}, "losers": {"losers": 300},
             "losses": {"gain_loss_mean": -0.3}, "spread": {"gain_std": 0.2}, "unknown": {"gain_std": None}}
    rows = [([name], ["s"], *(good | change).values()) for name, change in cases.items()]
    df = spark.createDataFrame(rows, "buy array<string>, sell array<string>, no_buys long, no_sells long, winners long, losers long, "
                               "gain_mean double, gain_std double, gain_winner_mean double, gain_loss_mean double")
    assert [r.buy for r in bt.screen_strategies(df, "strict").collect()] == [["good"]]
    assert {r.buy[0] for r in bt.screen_strategies(df, "loose").collect()} == set(cases)
