"""Backtests, studies and strategy choice against hand-made cases, plain loops and reference SQL.

All prices, quotes and releases below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_frames_match, duck, run_sql
from signalyard.operators import backtest as bt
from signalyard.operators import flags, holdings, options, studies
from signalyard.plans import backtests, ingest, market

DAY = dt.date(2026, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def bars(spark, closes):
    rows = [(symbol, day(n), float(c)) for symbol, values in closes.items() for n, c in enumerate(values) if c is not None]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


@pytest.mark.parametrize("name, keys", [("earnings_drift", ["outcome", "h"]), ("straddle_backtest", ["symbol", "release_date"])])
def test_jobs_equal_reference_sql(spark, sf001, odd, name, keys):
    for root in (sf001, odd):
        got = getattr(backtests, name)(spark, root).toPandas()
        assert_frames_match(got, run_sql(root, getattr(backtests, f"{name.upper()}_SQL")), keys)


def test_holdings_equal_reference_sql(spark, sf001):
    con = duck(sf001)
    for name, df in (("quotes", ingest.quotes_flatten(spark, sf001)), ("positions", ingest.positions_flatten(spark, sf001)),
                     ("universe", market.universe_clean(spark, sf001))):
        con.register(name, df.toPandas())
    got = ingest.holdings_report(spark, sf001).toPandas()
    assert len(got) > 0
    assert_frames_match(got, con.execute(ingest.HOLDINGS_SQL).df(), ["account_id", "symbol"])


def test_holdings_keep_unpriced_and_short_positions(spark):
    positions = spark.createDataFrame([("a", "X", 3.0, None, 2.0), ("a", "Y", None, 2.0, 0.0), ("a", "Z", 1.0, 0.0, 5.0)],
                                      "account_id string, symbol string, long_quantity double, short_quantity double, average_price double")
    quotes = spark.createDataFrame([("X", day(1), 4.0), ("X", day(2), None), ("Y", day(2), 1.0)],
                                   "symbol string, quote_date date, stock_price double")
    universe = spark.createDataFrame([("X", "Energy")], "symbol string, industry string")
    earnings = spark.createDataFrame([("X", day(1)), ("X", day(2)), ("X", day(9))], "symbol string, earnings_date date")
    got = {r.symbol: tuple(r)[2:] for r in holdings.holdings_report(positions, quotes, universe, earnings).collect()}
    assert got == {"X": (3.0, 4.0, 12.0, 1.0, 1.2, "Energy", day(2)), "Y": (-2.0, 1.0, -2.0, None, -0.2, None, None),
                   "Z": (1.0, None, None, None, None, None, None)}


def test_drift_counts_moves_from_the_bar_before_the_release(spark):
    prices = bars(spark, {"A": [10, 11, 12, 15, None, 18], "M": [100, 100, None, 110, 120, 130]})
    releases = spark.createDataFrame([("A", day(2), 1.0), ("A", day(2), None), ("A", day(0), -1.0), ("B", day(2), 1.0)],
                                     "symbol string, earnings_date date, eps_surprise double")
    got = {(r.outcome, r.h): tuple(r)[2:] for r in studies.earnings_drift(prices, releases, "M", (1, 2, 9)).collect()}
    # The release of day 2 starts from day 1; the fund lacks day 2.
    assert set(got) == {("beat", 1), ("beat", 2)}
    assert got["beat", 1] == (1, pytest.approx(12 / 11 - 1), None, 1.0)
    assert got["beat", 2] == (1, pytest.approx(15 / 11 - 1), pytest.approx(15 / 11 - 1.1), 1.0)


def test_equity_curve_equals_a_plain_loop(spark):
    rng = random.Random(4)
    closes = {s: [None if rng.random() < 0.1 else rng.uniform(5, 15) for _ in range(60)] for s in "ABCM"}
    signals = {(s, day(n)): rng.choice(["buy", "sell", None, None, None]) for s in "ABC" for n in range(60)}
    df = bars(spark, closes).join(spark.createDataFrame([(*k, v) for k, v in signals.items()], "symbol string, date date, s string"),
                                  ["symbol", "date"], "left")
    held = studies.held_since_last_row(F.col("s") == "buy", F.col("s") == "sell")
    got = studies.equity_curve(df.withColumn("held", held), "M").orderBy("date").collect()
    open_, last, value, peak, first = {}, {}, 1.0, 1.0, None
    for row in got:
        n = (row.date - DAY).days
        changes = [closes[s][n] / last[s] - 1 for s in "ABC" if closes[s][n] is not None and open_.get(s)]
        for s in "ABC":
            if closes[s][n] is not None:
                last[s] = closes[s][n]
                open_[s] = {"buy": True, "sell": False}.get(signals[s, row.date], open_.get(s))
        value *= 1 + (sum(changes) / len(changes) if changes else 0)
        peak = max(peak, value)
        if closes["M"][n] is not None:
            first, latest = first or closes["M"][n], closes["M"][n]
        assert row.holdings == len(changes)
        assert (row.portfolio_value, row.drawdown) == (pytest.approx(value), pytest.approx(value / peak - 1))
        assert row.market_value == pytest.approx(latest / first if first else 1.0)
    assert len(got) > 55 and min(row.drawdown for row in got) < -0.1


def test_rule_pairs_close_with_their_own_sell(spark):
    rows = [("A", 0, 10.0, True, False, True, False), ("A", 1, 20.0, True, True, False, False),
            ("A", 2, 15.0, None, False, False, True), ("B", 0, 5.0, False, True, True, False)]
    df = spark.createDataFrame([(s, day(n), *rest) for s, n, *rest in rows],
                               "symbol string, date date, close double, b1 boolean, s1 boolean, b2 boolean, s2 boolean")
    got = {r.buy: r for r in studies.rule_pairs(df, [("b1", "s1"), ("b2", "s2")]).collect()}
    one, two = got["b1"], got["b2"]
    assert (one.buys, one.trades, one.open, one.winners, one.gain_mean, one.days_mean) == (2, 1, 1, 1, 1.0, 1.0)
    assert (two.buys, two.trades, two.open, two.win_ratio, two.gain_mean, two.days_max) == (2, 1, 1, 1.0, 0.5, 2)


def test_straddle_takes_the_first_expiration_with_a_pair(spark):
    quote = "quote_id long, symbol string, quote_time timestamp_ntz, expiration date, option_type string, strike double, bid double, ask double, open_interest long"
    at = dt.datetime(2026, 1, 1, 21)
    rows = [("calls", 24, 10, 1.0, 500), ("puts", 24, 11, 1.0, 500),  # no pair at one strike
            ("calls", 31, 9, 1.0, 500), ("puts", 31, 9, 2.0, 500),
            ("calls", 31, 11, 1.5, 500), ("puts", 31, 11, 1.5, 500),  # as near as 9, but higher
            ("calls", 31, 10, 1.0, 100), ("puts", 31, 10, 1.0, 500)]  # too little interest
    chain = [(i, "A", at, day(e), kind, float(k), 0.9 * ask, ask, n) for i, (kind, e, k, ask, n) in enumerate(rows)]
    chain.append((99, "A", at + dt.timedelta(seconds=41), day(31), "calls", 9.0, 1.0, 1.1, 500))  # captured again
    prices = bars(spark, {"A": [10] + [None] * 29 + [13, None, 14]})
    releases = spark.createDataFrame([("A", day(20)), ("A", day(26)), ("B", day(20))], "symbol string, earnings_date date")
    got = options.straddle_backtest(spark.createDataFrame(chain, quote), releases, prices).collect()
    assert [(r.release_date, r.entry_date, r.expiration, r.strike, r.stock_price, r.payoff) for r in got] == [
        (day(20), DAY, day(31), 9.0, 10.0, 4.0)]
    assert got[0].cost == pytest.approx(3.1) and got[0].gain == pytest.approx(4 / 3.1 - 1)


def test_directional_flags(spark):
    rows = [("A", day(0), None, None, None), ("A", day(1), 1.0, 1.0, 25.0), ("A", day(2), 2.0, 1.0, 26.0), ("A", day(3), 3.0, 1.0, 27.0)]
    df = spark.createDataFrame(rows, "symbol string, date date, plus_di double, minus_di double, adx double")
    got = [(r.di_cross_up, r.adx_above_25) for r in flags.adx_flags(df).orderBy("date").collect()]
    assert got == [(False, False), (False, False), (True, True), (False, True)]


# Choosing strategies -----------------------------------------------------------------------

NAMES = ["b", "s", "x", "y"]


def searched(seed, late=0):
    """Random flags and closes of three stocks over three years; ``late`` changes the last year only."""
    rng, other, rows = random.Random(seed), random.Random(late), []
    for symbol in "ABC":
        for n in range(0, 1090, 5):
            date = dt.date(2020, 1, 1) + dt.timedelta(days=n)
            values = [rng.uniform(5, 15), *[rng.random() < 0.3 for _ in NAMES]]
            if late and date.year == 2022:
                values = [other.uniform(5, 15), *[other.random() < 0.3 for _ in NAMES]]
            rows.append((symbol, date, *values))
    return rows


def walk(spark, rows, k=50):
    df = spark.createDataFrame(rows, "symbol string, date date, close double, b boolean, s boolean, x boolean, y boolean")
    candidates = bt.strategy_candidates([("b", "s")], spark.createDataFrame([(n,) for n in NAMES], "flag string"))
    return bt.walk_forward(df, candidates, NAMES, (2021, 2022, 2023), k=k, min_trades=5).toPandas(), candidates.collect()


def test_walk_forward_equals_a_plain_loop(spark):
    rows = searched(1)
    got, candidates = walk(spark, rows)
    trades = []
    for c in candidates:
        on = lambda row, names: all(name == "always" or row[3 + NAMES.index(name)] for name in names)
        for i, row in enumerate(rows):
            if on(row, c.buy):
                later = next((r for r in rows[i + 1:] if r[0] == row[0] and on(r, c.sell)), None)
                if later:
                    trades.append(("|".join(c.buy), "|".join(c.sell), row[1].year, later[1].year, later[2] / row[2] - 1))
    trades = pd.DataFrame(trades, columns=["buy", "sell", "bought", "sold", "gain"])
    want = []
    for year in (2021, 2022, 2023):
        past = trades[trades.sold < year].groupby(["buy", "sell"]).gain.agg(past_trades="size", past_win_ratio=lambda g: (g > 0).mean())
        now = trades[trades.bought == year].groupby(["buy", "sell"]).gain.agg(trades="size", win_ratio=lambda g: (g > 0).mean(), gain_mean="mean")
        rows_ = past[past.past_trades >= 5].join(now).reset_index().fillna({"trades": 0})
        rows_ = rows_.sort_values(["past_win_ratio", "past_trades", "buy", "sell"], ascending=[False, False, True, True])
        want.append(rows_.assign(year=year, rank=range(1, len(rows_) + 1)))
    want = pd.concat(want).astype({"trades": "int64"})
    got = got.assign(buy=got.buy.map("|".join), sell=got.sell.map("|".join))
    assert_frames_match(got, want[got.columns.tolist()].reset_index(drop=True), ["year", "rank"])


def test_a_years_data_never_change_the_choice_for_it(spark):
    chosen = [walk(spark, searched(1, late), k=3)[0].query("year == 2022") for late in (0, 7)]
    same = ["rank", "past_trades", "past_win_ratio"]
    assert len(chosen[0]) == 3 and chosen[0][same].equals(chosen[1][same])
    assert [list(map(list, c.buy)) for c in chosen][0] == [list(map(list, c.buy)) for c in chosen][1]
    assert not chosen[0].gain_mean.equals(chosen[1].gain_mean)


def test_votes_count_strategies_per_row(spark):
    stats = spark.createDataFrame([(["always", "b"], ["s", "x"], 90, 10), (["b", "x"], ["always", "s"], 99, 0), (["x", "y"], ["b", "s"], 80, 20),
                                   (["b", "y"], ["always", "x"], 80, 20)],
                                  "buy array<string>, sell array<string>, winners long, losers long")
    best = [(r.buy, r.sell) for r in bt.winning_strategies(stats, k=2).collect()]
    assert best == [(["always", "b"], ["s", "x"]), (["b", "y"], ["always", "x"])]
    rows = [("A", day(0), True, True, True, True, True), ("A", day(1), False, True, True, True, True), ("A", day(2), None, True, None, None, True)]
    df = spark.createDataFrame(rows, "symbol string, date date, liq boolean, b boolean, s boolean, x boolean, y boolean")
    got = [(r.buy_votes, r.sell_votes) for r in bt.strategy_votes(df, best, "liq").orderBy("date").collect()]
    assert got == [(2, 2), (0, 2), (0, 0)]
