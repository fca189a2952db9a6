"""Rules, gates and event flags on hand-made rows: one that meets every condition, and for
each condition one that just misses it."""

from __future__ import annotations

import datetime as dt

import pytest

from signalyard.operators import flags, rules

BOOLEANS = {"gate", "liquid", "large", "good_fundamentals", "rsi_mean_down_35", "rsi_up_80", "liquid_q30", "a", "b", "c"}

BELOW_BAND = dict(close=10, bb_mid=9, bb_std=2)
MACD_DOWN = dict(macd_line_lag_2=2, macd_signal_lag_2=1, macd_line=1, macd_signal=2)

# Rule, a row that meets it, and changes that each break it.
BUY = [
    ("buy_1", dict(rsi_lag_2=40, rsi=50, rsi_max_35=60, macd_hist=1, macd_hist_lag_1=1, macd_line_slope_3=0.5,
                   macd_line_slope_5=0.25, macd_line=2, macd_signal=1, gate=True, **BELOW_BAND),
     [dict(rsi_lag_2=50), dict(rsi_max_35=50), dict(macd_hist_lag_1=1.5), dict(macd_line_slope_5=0.5),
      dict(macd_line_slope_3=0, macd_line_slope_5=-1), dict(macd_signal=2), dict(bb_std=1), dict(gate=False),
      dict(rsi_max_35=None)]),
    ("buy_2", dict(macd_signal=1, macd_line=2, macd_signal_lag_3=3, gate=True, **BELOW_BAND),
     [dict(bb_std=1), dict(macd_signal=2), dict(macd_signal_lag_3=2), dict(gate=False), dict(bb_mid=None)]),
    ("buy_3", dict(rsi=50, rsi_lag_3=40, macd_hist=-1, macd_hist_lag_1=-1.5, macd_hist_lag_2=-1.5, macd_hist_lag_3=-2.5,
                   hist_mean_35=0, hist_sd_35=1, gate=True),
     [dict(rsi_lag_3=50), dict(macd_hist=-2.5), dict(macd_hist_lag_1=-2.5), dict(macd_hist_lag_2=-2.5),
      dict(macd_hist_lag_3=-3), dict(macd_hist_lag_3=-1.75), dict(macd_hist=0), dict(gate=False)]),
    ("buy_4", dict(ratio_10_20=1.0, ratio_20_50=0.98, _ratio_20_50_1=0.97, _ratio_10_20_1=0.99, _ratio_10_20_2=0.98,
                   g_0_60=0, liquid=True, large=True, good_fundamentals=True),
     [dict(ratio_10_20=1.01), dict(ratio_10_20=0.99), dict(_ratio_20_50_1=0.979), dict(_ratio_10_20_1=0.98),
      dict(_ratio_10_20_1=1.005, _ratio_10_20_2=1.0), dict(ratio_20_50=1.0), dict(g_0_60=-0.1), dict(liquid=False),
      dict(large=False), dict(good_fundamentals=False)]),
    ("buy_5", dict(ratio_50_200=1.5, _ratio_50_200_1=0.5, d_upper=-0.5, rsi=59, liquid=True),
     [dict(ratio_50_200=1), dict(_ratio_50_200_1=1), dict(d_upper=0), dict(rsi=60), dict(liquid=False)]),
    ("buy_6", dict(rsi_mean_down_35=True, large=True, liquid=True),
     [dict(rsi_mean_down_35=False), dict(large=False), dict(liquid=False), dict(liquid=None)]),
    ("buy_7", dict(rsi=50, rsi_lag_3=40, macd_hist=1, macd_hist_lag_1=1, macd_line_slope_3=0.5, macd_line=2,
                   macd_signal=1, close=8, bb_mid=9, gate=True),
     [dict(rsi_lag_3=50), dict(macd_hist_lag_1=1.5), dict(macd_line_slope_3=0), dict(macd_signal=2), dict(close=9),
      dict(gate=False)]),
]
SELL = [
    ("sell_1", dict(rsi=50, rsi_max_35=50, rsi_lag_2=60), [dict(rsi_max_35=55), dict(rsi_lag_2=50)]),
    ("sell_1", dict(macd_hist=1, macd_hist_lag_2=2, macd_line_slope_3=-0.5),
     [dict(macd_hist=2), dict(macd_line_slope_3=0)]),
    ("sell_1", MACD_DOWN, [dict(macd_line_lag_2=1), dict(macd_line=2)]),
    ("sell_1", dict(close=8, bb_mid=9, _close_1=10, _mid_1=9), [dict(close=9), dict(_close_1=9)]),
    ("sell_2", dict(close=12, bb_mid=9, bb_std=2), [dict(close=11)]),
    ("sell_2", MACD_DOWN, [dict(macd_signal_lag_2=2), dict(macd_signal=1)]),
    ("sell_3", dict(macd_hist=1, macd_hist_lag_1=1.5, macd_hist_lag_2=2), [dict(macd_hist=2), dict(macd_hist_lag_1=2)]),
    ("sell_4", dict(ratio_20_50=1, _ratio_20_50_1=2, _ratio_20_50_2=3), [dict(ratio_20_50=2), dict(_ratio_20_50_2=2)]),
    ("sell_5", dict(ratio_50_200=0.5, _ratio_50_200_1=1.5), [dict(ratio_50_200=1), dict(_ratio_50_200_1=1)]),
    ("sell_6", dict(rsi_up_80=True), [dict(rsi_up_80=False), dict(rsi_up_80=None)]),
    ("sell_7", dict(hist_mean_70=1, hist_sd_70=1, macd_hist_lag_1=2, macd_hist=4),
     [dict(macd_hist_lag_1=3), dict(macd_hist=3)]),
    ("sell_7", dict(macd_line=2, macd_signal=1, macd_line_lag_1=1, macd_signal_lag_1=2, macd_hist=1, macd_hist_lag_1=2),
     [dict(macd_line=1), dict(macd_line_lag_1=2), dict(macd_hist=2)]),
]


def frame(spark, rows: list[dict]):
    """One row per dict, numbered; absent values are null."""
    names = sorted({name for row in rows for name in row})
    kinds = {name: "boolean" if name in BOOLEANS else "double" for name in names}
    values = [(i, *[None if row.get(name) is None else bool(row[name]) if name in BOOLEANS else float(row[name])
                    for name in names]) for i, row in enumerate(rows)]
    return spark.createDataFrame(values, "case int, " + ", ".join(f"`{name}` {kind}" for name, kind in kinds.items()))


@pytest.mark.parametrize("apply, cases", [(rules.buy_rules, BUY), (rules.sell_rules, SELL)], ids=["buy", "sell"])
def test_rules_fire_only_when_every_condition_holds(spark, apply, cases):
    rows, want = [], []
    for rule, met, breaks in cases:
        for change in [{}, *breaks]:
            rows.append(met | change)
            want.append((rule, change, not change))
    got = {row["case"]: row for row in apply(frame(spark, rows)).collect()}
    assert [(rule, change, got[i][rule]) for i, (rule, change, _) in enumerate(want)] == want


def test_quality_gates(spark):
    met = dict(g_0_60=0, g_60_120=1, g_120_180=1, net_oper_cf_ttm=2, net_oper_cf_ttm_4=1, total_revenue_ttm=2,
               total_revenue_ttm_4=1, market_cap_calc=2001, volume_mean_90=300001)
    falling = dict(g_0_60=0, g_60_120=-1, g_120_180=-1)
    cases = [({}, "eps_growing", True), (dict(g_60_120=0), "eps_growing", False), (dict(g_0_60=-1), "eps_growing", False),
             (falling, "eps_falling", True), (falling | dict(g_0_60=1), "eps_falling", False),
             (dict(net_oper_cf_ttm=1), "good_fundamentals", False), (dict(total_revenue_ttm=1), "good_fundamentals", False),
             (dict(market_cap_calc=2000), "large", False), (dict(volume_mean_90=300000), "liquid", False),
             ({}, "gate", True), (falling, "gate", False), (dict(total_revenue_ttm=None), "gate", False),
             (dict(market_cap_calc=2000), "gate", False), (dict(volume_mean_90=None), "gate", False),
             (dict(g_0_60=None, g_60_120=None, g_120_180=None), "gate", True)]
    got = {row["case"]: row for row in rules.quality_gates(frame(spark, [met | change for change, *_ in cases])).collect()}
    assert [(change, name, got[i][name]) for i, (change, name, _) in enumerate(cases)] == cases


def test_composed_signals_need_all_their_flags(spark):
    rows = [dict(liquid_q30=True, a=True, b=True, c=True), dict(liquid_q30=False, a=True, b=True, c=True),
            dict(liquid_q30=True, a=True, b=False, c=False), dict(liquid_q30=True, a=None, b=True, c=None)]
    out = rules.compose_signals(frame(spark, rows), [("s", ["a", "b"], ["c"])]).orderBy("case").collect()
    assert [(row["s_buy"], row["s_sell"]) for row in out] == [(True, True), (False, True), (False, False), (False, False)]


def last_values(spark, apply, cases: list[dict[str, list]]) -> list:
    """Each case is a symbol with series of equal length; returns its last row."""
    names = sorted(cases[0])
    start = dt.date(2024, 1, 1)
    rows = [(f"s{i:03}", start + dt.timedelta(days=day), *map(float, values)) for i, case in enumerate(cases)
            for day, values in enumerate(zip(*[case[name] for name in names], strict=True))]
    out = apply(spark.createDataFrame(rows, "symbol string, date date, " + ", ".join(f"{n} double" for n in names)))
    last = max(row[1] for row in rows)
    return out.where(out["date"] == last).orderBy("symbol").collect()


def test_rsi_crossings(spark):
    rows = [dict(rsi=31, rsi_lag_2=29, rsi_lag_3=29, rsi_mean_7=30, rsi_sd_7=5),
            dict(rsi=30, rsi_lag_2=29, rsi_lag_3=29, rsi_mean_7=30, rsi_sd_7=5),
            dict(rsi=29, rsi_lag_2=31, rsi_lag_3=31, rsi_mean_7=30, rsi_sd_7=5),
            dict(rsi=36, rsi_lag_2=34, rsi_lag_3=34, rsi_mean_7=30, rsi_sd_7=5),
            dict(rsi=24, rsi_lag_2=26, rsi_lag_3=26, rsi_mean_7=30, rsi_sd_7=5)]
    df = flags.rsi_level_cross(frame(spark, rows), levels=(30,))
    df = flags.rsi_band_cross(flags.rsi_mean_cross(df, periods=(7,)), periods=(7,), ks=(1,))
    fired = [{name for name, value in row.asDict().items() if value is True} for row in df.orderBy("case").collect()]
    assert fired == [{"rsi_up_30", "rsi_mean_up_7"}, set(), {"rsi_down_30", "rsi_mean_down_7"}, {"rsi_upper_1_up_7"},
                     {"rsi_lower_1_down_7"}]


def test_price_and_rsi_divergence(spark):
    rest = [100] * 9
    cases = [dict(close=[100, *rest, 94], rsi_lag_10=[0] * 10 + [40], rsi=[0] * 10 + [43]),
             dict(close=[100, *rest, 95], rsi_lag_10=[0] * 10 + [40], rsi=[0] * 10 + [43]),
             dict(close=[100, *rest, 94], rsi_lag_10=[0] * 10 + [40], rsi=[0] * 10 + [42]),
             dict(close=[100, *rest, 94], rsi_lag_10=[0] * 11, rsi=[0] * 10 + [1]),
             dict(close=[100, *rest, 106], rsi_lag_10=[0] * 10 + [40], rsi=[0] * 10 + [37])]
    got = last_values(spark, lambda df: flags.rsi_divergence(df, lags=(10,)), cases)
    assert [row["rsi_bull_div_10"] for row in got] == [True, False, False, True, False]
    assert [row["rsi_bear_div_10"] for row in got] == [False, False, False, False, True]


def test_price_and_macd_divergence(spark):
    def case(close, line):
        return dict(close=[100] * 10 + [close], macd_line=[2] * 10 + [line])

    got = last_values(spark, lambda df: flags.macd_divergence(df, lags=(10,)),
                      [case(106, 1), case(105, 1), case(106, 2), case(94, 3), case(95, 3), case(94, 2)])
    assert [row["macd_bull_10"] for row in got] == [True, False, False, False, False, False]
    assert [row["macd_bear_10"] for row in got] == [False, False, False, True, False, False]


def test_band_crossings_and_zones(spark):
    def case(close, d_upper):
        return dict(close=close, d_upper=d_upper, bb_mid=[10] * 6, bb_upper=[12] * 6, bb_lower=[8] * 6)

    got = last_values(spark, lambda df: flags.bollinger_buy_zone(flags.bollinger_cross(df)), [
        case([9, 9, 9, 9, 9, 11], [0] * 6), case([9, 9, 10, 9, 9, 11], [0, -2, 0, 0, 0, 0]),
        case([9, 9, 11, 9, 9, 9], [0, 0, -1, 0, 0, 0]), case([9, 9, 13, 9, 9, 7], [0, 0, 0, 0, 0, -2])])
    names = ["mid_cross_up", "mid_cross_down", "upper_cross_down", "lower_cross_down", "zone_3d", "zone_4d", "zone_6d",
             "zone_end"]
    assert [[name for name in names if row[name]] for row in got] == [
        ["mid_cross_up", "zone_3d", "zone_4d", "zone_6d"],
        ["zone_3d", "zone_4d", "zone_6d"],  # the sixth-day zone skips the fifth row back
        ["mid_cross_down", "zone_3d"],
        ["mid_cross_down", "upper_cross_down", "lower_cross_down", "zone_end"]]


def test_average_crosses_and_recoveries(spark):
    def case(ratio, ema, close, z):
        return dict(ratio_10_20=ratio, ema_10=ema, ema_20=ema, close=close, z_10=z)

    def apply(df):
        df = flags.ema_price_flags(flags.ema_pair_cross(df, spans=(10, 20)), spans=(10,))
        return flags.zscore_recovery(df, spans=(10,), ks=(2,))

    got = last_values(spark, apply, [
        case([2, 2, 0.5, 1, 1, 1.5], [9] * 5 + [11], [10] * 6, [-3, 0, 0, 0, 0, -1]),
        case([2, 2, 1.0, 0.5, 0.5, 1.5], [10] * 5 + [11], [10] * 6, [-2, -3, -3, -3, -3, -1]),
        case([2, 2, 0.5, 1, 1, 1.0], [9] * 6, [10] * 6, [-3, 0, 0, 0, 0, -2])])
    names = ["pair_cross_10_20", "ema_cross_10", "above_10", "z_recover_10_2"]
    assert [[name for name in names if row[name]] for row in got] == [
        ["pair_cross_10_20", "ema_cross_10", "z_recover_10_2"], [], ["above_10"]]
