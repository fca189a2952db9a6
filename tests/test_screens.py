"""Sector, valuation and option steps on small hand-made tables with written-out answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from signalyard.operators import cross_section as cs
from signalyard.operators import fundamentals, options
from signalyard.plans import market

DAY = dt.date(2024, 1, 2)
GROUPED = "symbol string, date date, industry string, sector string"


def test_sector_index_keeps_groups_without_a_cap(spark):
    rows = [("a", DAY, "tech", "chips", 3.0, 0.5), ("b", DAY, "tech", "chips", 1.0, -0.1),
            ("c", DAY, "tech", "chips", None, 9.0), ("d", DAY, "energy", "oil", None, 0.5),
            ("e", DAY, "energy", "gas", 5.0, 0.5)]
    caps = spark.createDataFrame(rows, GROUPED + ", cap double, pct_change double")
    index = {r["sector"]: r["index"] for r in cs.sector_index(cs.sector_cap_stats(caps, keep_uncapped=True)).collect()}
    # A group with one member has no shares, like one whose members have no cap.
    assert index == {"chips": pytest.approx(1 + 0.5 * 0.75 - 0.1 * 0.25), "oil": 1.0, "gas": 1.0}
    assert {r["symbol"] for r in cs.sector_cap_stats(caps).collect()} == {"a", "b", "e"}


def test_peers_are_scored_against_their_sector(spark):
    rows = [("a", DAY, "tech", "chips", 10.0), ("b", DAY, "tech", "chips", 20.0), ("c", DAY, "tech", "chips", None),
            ("d", DAY, "energy", "oil", 7.0)]
    out = {r["symbol"]: r for r in cs.peer_valuation(spark.createDataFrame(rows, GROUPED + ", pe double")).collect()}
    assert out["a"]["pe_mean"] == 15 and out["a"]["pe_sd"] == pytest.approx(50**0.5)
    assert out["a"]["score"] == pytest.approx(5 / 50**0.5) and out["b"]["score"] == pytest.approx(-5 / 50**0.5)
    assert out["c"]["pe_mean"] == 15 and out["c"]["score"] is None
    assert out["d"]["pe_mean"] is None and out["d"]["score"] is None


def test_industry_medians(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("x", 10.0), ("x", 4.0), ("x", None), ("y", 5.0)],
                               "industry string, pe double")
    out = cs.group_median(df, ["industry"], ["pe"]).select("industry", "industry_median_pe").distinct().collect()
    assert {tuple(r) for r in out} == {("x", 3.0), ("y", 5.0)}


def test_valuation_ratios(spark):
    row = dict(close=20.0, net_income_ttm=100.0, basic_eps_ttm=2.0, basic_eps_ttm_16=0.125, total_assets=500.0,
               total_liabilities=300.0, long_term_debt=50.0, total_equity=200.0, total_revenue_ttm=400.0)
    loss = row | dict(basic_eps_ttm_16=-1.0, total_equity=0.0)
    good, bad = fundamentals.valuation_ratios(spark.createDataFrame([row, loss])).orderBy(F.desc("basic_eps_ttm_16")).collect()
    want = dict(shares=50, pe=10, book=200, debt_equity=0.25, book_per_share=4, sales_per_share=8, market_cap_calc=1000,
                pb=5, ps=2.5, growth=100, peg=0.1)
    assert {name: good[name] for name in want} == pytest.approx(want)
    assert (bad["growth"], bad["peg"], bad["debt_equity"]) == (None, None, None)


def test_eps_momentum_compares_releases_sixty_rows_apart(spark):
    releases = {0: 1.0, 60: 2.0, 120: 3.0}
    filled = [releases[max(day for day in releases if day <= i)] for i in range(125)]
    rows = [("s", DAY + dt.timedelta(days=i), filled[i], releases.get(i)) for i in range(125)]
    df = spark.createDataFrame(rows, "symbol string, date date, basic_eps_ttm double, basic_eps_ttm_raw double")
    out = fundamentals.eps_momentum(df, lags=(0, 60, 120)).orderBy("date").collect()
    assert out[59]["g_0_60"] is None and out[60]["g_0_60"] == pytest.approx(1.0)
    assert out[124]["g_0_60"] == pytest.approx(0.5)
    # Growth between the two earlier releases is known on the third one's day and carried on.
    assert out[119]["g_60_120"] is None
    assert [out[i]["g_60_120"] for i in (120, 124)] == [pytest.approx(1.0)] * 2


def test_sparse_ratios_become_daily_ones(spark):
    bars = spark.createDataFrame([("s", DAY + dt.timedelta(days=i), close) for i, close in enumerate([10.0, 20.0, 30.0])],
                                 "symbol string, date date, close double")
    seen = spark.createDataFrame([("s", "pe", DAY + dt.timedelta(days=1), 5.0), ("s", "pe", dt.date(2013, 1, 1), 1.0)],
                                 "symbol string, ratio string, date date, value double")
    out = fundamentals.densify_ratio(bars, seen, ["pe"]).orderBy("date").collect()
    assert [(r["base"], r["value"]) for r in out] == [(4.0, 2.5), (4.0, 5.0), (4.0, 7.5)]


def test_candidates_report_soon_and_cost_little(spark):
    def at(days: int) -> dt.datetime:
        return dt.datetime(2024, 1, 2, 16) + dt.timedelta(days=days)

    earnings = spark.createDataFrame([("a", at(15)), ("b", at(25)), ("c", at(14)), ("d", at(26)), ("e", at(20)),
                                      ("f", at(20)), ("g", at(20)), ("a", at(15))],
                                     "symbol string, earnings_date timestamp_ntz")
    prices = spark.createDataFrame([("a", DAY, 5.0), ("b", DAY, 100.0), ("c", DAY, 50.0), ("d", DAY, 50.0),
                                    ("e", DAY, 4.99), ("f", DAY, 100.01), ("g", dt.date(2024, 1, 1), 50.0)],
                                   "symbol string, quote_date date, stock_price double")
    out = options.earnings_candidates(earnings, prices, "2024-01-02").orderBy("symbol").collect()
    assert [r["symbol"] for r in out] == ["a", "b"]


def test_nearest_expirations_on_both_sides_of_a_release_stay(spark):
    release = spark.createDataFrame([("s", dt.datetime(2024, 1, 10, 16), 50.0)],
                                    "symbol string, earnings_date timestamp_ntz, stock_price double")
    days = spark.createDataFrame([("s", dt.date(2024, 1, d)) for d in (3, 9, 11, 12, 19)], "symbol string, expiration date")
    out = options.bracketing_expirations(days, release).orderBy("expiration").collect()
    # The 11th starts eight hours after the release: day 0, which is neither side.
    assert [(r["expiration"].day, r["d"]) for r in out] == [(9, -2), (12, 1)]


def test_liquid_contracts_and_straddles(spark):
    rows = [("calls", 10.0, 101, 8.0, 10.0), ("puts", 10.0, 101, 8.0, 10.0), ("calls", 20.0, 100, 8.0, 10.0),
            ("puts", 20.0, 101, 5.0, 10.0), ("calls", 30.0, 101, 0.0, 0.0), ("puts", 30.0, 101, None, 10.0),
            ("calls", 40.0, 500, 9.0, 10.0), ("calls", 40.0, 500, 9.5, 10.0)]
    chain = spark.createDataFrame(rows, "option_type string, strike double, open_interest long, bid double, ask double")
    chain = chain.withColumns({"symbol": F.lit("s"), "expiration": F.lit(DAY)})
    liquid = options.liquid_contracts(chain)
    assert sorted(r["strike"] for r in liquid.collect()) == [10, 10, 40, 40]
    assert sorted((r["option_type"], r["strike"]) for r in options.straddle_pairs(liquid).collect()) == [
        ("calls", 10), ("puts", 10)]


def test_valuation_lags_are_earlier_ratios(spark, sf0001):
    ratios = market.valuation_ratios(spark, sf0001).toPandas().sort_values(["symbol", "date"]).reset_index(drop=True)
    got = market.valuation_lags(spark, sf0001).toPandas().sort_values(["symbol", "date"]).reset_index(drop=True)
    assert got[["symbol", "date"]].equals(ratios[["symbol", "date"]]) and got["pe_lag_60"].notna().any()
    for name in got.columns[2:]:
        ratio, _, rows = name.rpartition("_lag_")
        assert got[name].equals(ratios.groupby("symbol")[ratio].shift(int(rows))), name
