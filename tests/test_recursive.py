"""Recursive indicators against plain-Python loops on small series built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalyard.functions.recursive import adx, indicator_pass


def ema_loop(xs, span):
    a = 2.0 / (span + 1)
    out, e = [], None
    for i, x in enumerate(xs):
        if x is not None:
            e = x if e is None else (1 - a) * e + a * x
        out.append(e if i + 1 >= span else None)
    return out


def rsi_loop(xs, n=14):
    out, g, l = [], None, None
    for i, x in enumerate(xs):
        d = 0.0 if i == 0 else x - xs[i - 1]
        up, down = max(d, 0.0), max(-d, 0.0)
        g = up if g is None else (1 - 1 / n) * g + up / n
        l = down if l is None else (1 - 1 / n) * l + down / n
        r = 100.0 if l == 0 else 100 - 100 / (1 + g / l)
        out.append(r if i + 1 >= n else None)
    return out


def macd_loop(xs):
    a30, a65, a22 = 2 / 31, 2 / 66, 2 / 23
    e30 = e65 = None
    line = []
    for x in xs:
        e30 = x if e30 is None else (1 - a30) * e30 + a30 * x
        e65 = x if e65 is None else (1 - a65) * e65 + a65 * x
        line.append(e30 - e65)
    signal, s = [], None
    for i, v in enumerate(line):
        if i + 1 < 65:
            signal.append(None)
            continue
        s = v if s is None else (1 - a22) * s + a22 * v
        signal.append(s if i + 1 >= 86 else None)
    shown_line = [v if i + 1 >= 65 else None for i, v in enumerate(line)]
    hist = [None if s is None else v - s for v, s in zip(shown_line, signal)]
    return shown_line, signal, hist


def adx_loop(high, low, close, n=14):
    tr, pdm, mdm = [None], [None], [None]
    for t in range(1, len(close)):
        tr.append(max(high[t] - low[t], abs(high[t] - close[t - 1]), abs(low[t] - close[t - 1])))
        up, down = high[t] - high[t - 1], low[t - 1] - low[t]
        pdm.append(up if up > down and up > 0 else 0.0)
        mdm.append(down if down > up and down > 0 else 0.0)

    def wilder(x):
        out = [None] * len(x)
        if len(x) <= n:
            return out
        s = sum(x[1:n + 1])
        out[n] = s
        for t in range(n + 1, len(x)):
            s = s - s / n + x[t]
            out[t] = s
        return out

    s_tr, s_p, s_m = wilder(tr), wilder(pdm), wilder(mdm)
    pdi = [None if a is None or b in (None, 0) else 100 * a / b for a, b in zip(s_p, s_tr)]
    mdi = [None if a is None or b in (None, 0) else 100 * a / b for a, b in zip(s_m, s_tr)]
    dx = [None if p is None or m is None or p + m == 0 else 100 * abs(p - m) / (p + m) for p, m in zip(pdi, mdi)]
    adx = [None] * len(close)
    first = 2 * n - 1
    if len(close) > first:
        acc = sum(dx[n:first + 1]) / n
        adx[first] = acc
        for t in range(first + 1, len(close)):
            acc = (acc * (n - 1) + dx[t]) / n
            adx[t] = acc
    return pdi, mdi, adx


def close_enough(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(7)
    rows = []
    # Three made-up symbols of different lengths, one shorter than every warm-up.
    for sym, n in (("AAAAA", 260), ("BBBBB", 90), ("CCCCC", 5)):
        price = 50.0
        for i in range(n):
            price = max(1.0, price + rng.choice([-1.25, -0.5, 0.0, 0.5, 1.0, 2.0]))
            rows.append((sym, i, price, price + rng.random(), price - rng.random()))
    df = spark.createDataFrame(rows, "symbol string, day int, close double, high double, low double")
    df = df.withColumn("date", F.date_add(F.lit("2020-01-01").cast("date"), F.col("day"))).drop("day")
    # Shuffle the row order: the pass must sort by date itself.
    return df.orderBy(F.rand(3)), rows


def test_recursive_pass_matches_loops(spark, series):
    df, rows = series
    got = indicator_pass(df, ema_spans=(10, 50, 200), rsi_of=("close",), with_macd=True, with_adx=True)
    got = {(r.symbol, r.date.toordinal()): r for r in got.collect()}
    for sym in ("AAAAA", "BBBBB", "CCCCC"):
        sub = [r for r in rows if r[0] == sym]
        close = [r[2] for r in sub]
        high = [r[3] for r in sub]
        low = [r[4] for r in sub]
        mine = [got[k] for k in sorted(k for k in got if k[0] == sym)]
        assert len(mine) == len(sub)
        for span in (10, 50, 200):
            want = ema_loop(close, span)
            assert all(close_enough(r[f"ema_{span}"], w) for r, w in zip(mine, want)), (sym, span)
        assert all(close_enough(r.rsi, w) for r, w in zip(mine, rsi_loop(close)))
        line, signal, hist = macd_loop(close)
        assert all(close_enough(r.macd_line, w) for r, w in zip(mine, line))
        assert all(close_enough(r.macd_signal, w) for r, w in zip(mine, signal))
        assert all(close_enough(r.macd_hist, w) for r, w in zip(mine, hist))
        pdi, mdi, adx = adx_loop(high, low, close)
        assert all(close_enough(r.plus_di, w) for r, w in zip(mine, pdi))
        assert all(close_enough(r.minus_di, w) for r, w in zip(mine, mdi))
        assert all(close_enough(r.adx, w) for r, w in zip(mine, adx))


def test_warm_up_boundaries(spark, series):
    df, _ = series
    got = indicator_pass(df, ema_spans=(10,), rsi_of=("close",), with_macd=True)
    rows = sorted((r for r in got.collect() if r.symbol == "AAAAA"), key=lambda r: r.date)
    first = {name: next(i for i, r in enumerate(rows) if r[name] is not None) + 1
             for name in ("ema_10", "rsi", "macd_line", "macd_signal", "macd_hist")}
    assert first == {"ema_10": 10, "rsi": 14, "macd_line": 65, "macd_signal": 86, "macd_hist": 86}


def test_missing_values_are_null_not_nan(spark, series):
    df, _ = series
    got = indicator_pass(df, ema_spans=(200,), rsi_of=(), with_macd=False)
    assert got.where(F.isnan("ema_200")).count() == 0
    assert got.where(F.col("ema_200").isNull()).count() > 0


def test_adx_survives_a_missing_high_and_a_missing_low():
    rng = np.random.default_rng(3)
    close = 50 + np.cumsum(rng.normal(size=120))
    high, low = close + 1, close - 1
    high[40] = low[60] = np.nan
    plus_di, minus_di, value = adx(high, low, close)
    assert not np.isnan(plus_di[14:]).any() and not np.isnan(minus_di[14:]).any()
    assert not np.isnan(value[27:]).any()
    whole = adx(close + 1, close - 1, close)[2]
    assert np.allclose(value[27:40], whole[27:40])
    assert abs(value[-1] - whole[-1]) < 2
