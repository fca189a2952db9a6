"""The one-job strategy search against single-strategy statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from compare import assert_frames_match
from signalyard.operators import backtest as bt
from signalyard.plans import strategies


def test_search_scores_equal_single_strategy_stats(spark, sf001):
    df = strategies.pattern_frame(spark, sf001)
    flag_names = ["higher_highs_3d", "higher_highs_4d", "lower_lows_3d", "lower_lows_4d"]
    candidates = spark.createDataFrame(
        [(["always", "higher_highs_3d"], ["always", "lower_lows_3d"]),
         (["higher_highs_3d", "higher_highs_4d"], ["always", "lower_lows_4d"]),
         (["always", "lower_lows_3d"], ["always", "lower_lows_3d"])],
        "buy array<string>, sell array<string>")
    got = bt.strategy_search(df, candidates, flag_names).toPandas()
    cases = [(F.col("higher_highs_3d"), F.col("lower_lows_3d")),
             (F.col("higher_highs_3d") & F.col("higher_highs_4d"), F.col("lower_lows_4d")),
             (F.col("lower_lows_3d"), F.col("lower_lows_3d"))]
    want = []
    for (buy, sell), cand in zip(cases, candidates.collect()):
        row = bt.strategy_stats(df, buy, sell).toPandas()
        row.insert(0, "key", "|".join(cand.buy) + "/" + "|".join(cand.sell))
        want.append(row)
    want = pd.concat(want, ignore_index=True)
    got.insert(0, "key", ["|".join(b) + "/" + "|".join(s) for b, s in zip(got.buy, got.sell)])
    assert_frames_match(got.drop(columns=["buy", "sell"]), want, ["key"])


def test_search_scores_every_symbol(spark):
    # Made-up prices: each symbol is bought on the first day and sold on the third; every tenth loses.
    days = spark.range(1500).selectExpr("concat('S', id) as symbol", "id", "explode(sequence(1, 3)) as day")
    df = days.selectExpr("symbol", "date_add(date'2024-01-01', day) as date", "day = 1 as b", "day = 3 as s",
                         "case when day < 3 then 10.0D when id % 10 = 0 then 9.0D else 11.0D end as close")
    candidates = spark.createDataFrame([(["always", "b"], ["always", "s"]), (["b", "s"], ["always", "s"])],
                                       "buy array<string>, sell array<string>")
    found = bt.strategy_search(df, candidates, ["b", "s"]).collect()
    assert [(r.no_buys, r.no_sells, r.winners, r.losers) for r in found] == [(1500, 1500, 1350, 150)]
    assert abs(found[0].gain_mean - 0.08) < 1e-12 and abs(found[0].gain_loss_mean + 0.1) < 1e-12


def test_only_rows_that_can_trade_are_scored(spark):
    # Flags b and s fire on one row in fifty each; x and y are on everywhere.
    df = spark.range(5000).selectExpr("concat('S', id % 7) as symbol", "date_add(date'2010-01-01', cast(id as int)) as date",
                                      "1.0D + id % 11 as close", "id % 50 = 1 as b", "id % 50 = 2 as s", "true as x", "true as y")
    candidates = spark.createDataFrame([(["b", "x"], ["always", "s"]), (["b", "y"], ["always", "s"])],
                                       "buy array<string>, sell array<string>")
    seen = spark.sparkContext.accumulator(0)

    def counted(year, symbol, *rest):
        seen.add(len(symbol))
        return {0: bt.round_trip_sums(symbol, *rest)}

    _, sums = bt._scored(df, candidates, ["b", "s", "x", "y"], bt._SUMS, counted)
    assert sums.agg(F.sum("no_buys"), F.sum("no_sells")).first() == (200, 200)
    assert seen.value == 200
    assert bt._deciding_flags([("b", "x"), ("always", "b"), ("s", "x")]) == ["x", "b"]
    assert bt._deciding_flags([("b", "x"), ("always", "always")]) == []


def test_blocks_of_symbols_score_like_single_symbols():
    rng = np.random.default_rng(5)
    symbol = np.repeat(np.arange(4), [30, 1, 50, 19])
    on = np.column_stack([rng.random((100, 3)) < 0.3, np.ones(100, dtype=bool)])
    close, year = rng.uniform(5, 15, 100), 2020 + np.arange(100) % 50 // 20
    sets = np.array([[0, 1], [0, 3], [2, 3]]), np.array([[1, 3], [1, 2]])
    alone = [(year[symbol == k], symbol[symbol == k], on[symbol == k], close[symbol == k], *sets) for k in range(4)]
    np.testing.assert_allclose(bt.round_trip_sums(symbol, on, close, *sets), sum(bt.round_trip_sums(*one[1:]) for one in alone))
    together, apart = bt.yearly_sums(year, symbol, on, close, *sets), [bt.yearly_sums(*one) for one in alone]
    for y, sums in together.items():
        np.testing.assert_allclose(sums, sum(one[y] for one in apart if y in one))


def test_votes_read_a_stored_table_of_flags(spark, sf0001):
    stored = strategies._stored_frame(spark, sf0001)
    liquid = strategies.liquid_rows(spark, sf0001).where("liquid").select("symbol", "date")
    assert stored.inputFiles() and strategies.MUCH_TRADED not in strategies.search_flags(stored)
    assert stored.where(strategies.MUCH_TRADED).select("symbol", "date").exceptAll(liquid).isEmpty()
    assert stored.where(strategies.MUCH_TRADED).count() == liquid.count()


def test_wide_rows_are_not_put_into_methods_too_long_to_compile(spark, sf0001):
    strategies.search_frame(spark, sf0001)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_search_combines_all_flag_families(spark, sf0001):
    names = strategies.search_flags(strategies.search_frame(spark, sf0001))
    assert {"rsi_up_30", "rsi_mean_up_35", "rsi_upper_2_up_210", "rsi_bull_div_10", "mid_cross_up", "zone_end",
            "pair_cross_10_20", "ema_cross_50", "above_200", "z_recover_50_2", "macd_bull_10", "higher_highs_4d_end",
            "lower_lows_3d", "beats_180", "gate", "good_fundamentals"} <= set(names)


def test_candidates_are_unordered_distinct_and_exclude_lookahead(spark):
    flags = spark.createDataFrame([("a",), ("b",), ("next_return_5",)], "flag string")
    out = bt.strategy_candidates([("s1", "s2")], flags).collect()
    pairs = {(tuple(r.buy), tuple(r.sell)) for r in out}
    assert len(pairs) == len(out)
    assert all("next_return_5" not in b + s for b, s in pairs)
    assert (("always", "s1"), ("a", "s2")) in pairs and (("b", "s1"), ("always", "s2")) in pairs
    assert all(len(set(b) | set(s)) == 4 for b, s in pairs)


def test_top_strategies_drop_lookahead_and_excluded_families(spark):
    names = ["rsi_cross_30", "label_30", "next_return_5", "zone_upper", "above_ema_50", "rsi_div_10", "macd_up"]
    rows = [(["always", name], ["always", "rsi_cross_70"], 20000, 100) for name in names]
    rows.append((["always", "few"], ["always", "rsi_cross_70"], 10, 0))
    stats = spark.createDataFrame(rows, "buy array<string>, sell array<string>, winners long, losers long")
    assert [r.buy for r in bt.top_strategies(stats).collect()] == [["always", "rsi_cross_30"]]
