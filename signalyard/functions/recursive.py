"""Recursive indicators: exponential averages, Wilder RSI, MACD and ADX.

These have no window frame (each value depends on the previous one), so they
run in one grouped pandas pass per symbol.  A symbol's clean history is at
most one row per trading day, so a group stays small however many symbols
the panel holds; the work spreads over symbols.  Select only the columns the
pass needs before calling it: it cannot be column-pruned afterwards.

Definitions (first non-null row, 1-based):
- EMA(n): e_1 = first value, e_t = (1-a) e_(t-1) + a x_t, a = 2/(n+1); row n.
- RSI(14): changes with the first one 0; gains and losses smoothed with
  a = 1/14 from their first value; 100 - 100/(1 + gain/loss), 100 if loss 0; row 14.
- MACD(30, 65, 22): line = EMA30 - EMA65 from row 65; signal = EMA22 of the
  line seeded at its first value; hist = line - signal; both from row 86.
- ADX(14): Wilder sums of true range and directional moves from row 2.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from signalyard.functions.trailing import add_statistics

# Ship this module's functions inside the task, so executors need only pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMA_SPANS = (10, 20, 50, 100, 200)
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 30, 65, 22
RSI_PERIOD = 14
ADX_PERIOD = 14


def ema(values: np.ndarray, span: int) -> np.ndarray:
    """Seeded EMA; a missing value leaves the average unchanged."""
    return (pd.Series(values, dtype="float64")
            .ewm(alpha=2.0 / (span + 1), adjust=False, ignore_na=True).mean().to_numpy())


def shown_from(values: np.ndarray, first_row: int) -> np.ndarray:
    out = values.astype("float64", copy=True)
    out[: max(first_row - 1, 0)] = np.nan
    return out


def wilder_rsi(values: np.ndarray, period: int = RSI_PERIOD) -> np.ndarray:
    x = pd.Series(values, dtype="float64")
    change = x.diff()
    if len(change):
        change.iloc[0] = 0.0
    alpha = 1.0 / period
    gain = change.clip(lower=0).ewm(alpha=alpha, adjust=False, ignore_na=True).mean().to_numpy()
    loss = (-change).clip(lower=0).ewm(alpha=alpha, adjust=False, ignore_na=True).mean().to_numpy()
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(loss == 0, 100.0, 100.0 - 100.0 / (1.0 + gain / loss))
    rsi = np.where(np.isnan(gain) | np.isnan(loss), np.nan, rsi)
    return shown_from(rsi, period)


def macd(values: np.ndarray, fast: int = MACD_FAST, slow: int = MACD_SLOW,
         signal_span: int = MACD_SIGNAL) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    line = shown_from(ema(values, fast) - ema(values, slow), slow)
    signal = np.full(len(values), np.nan)
    if len(values) >= slow:
        signal[slow - 1:] = ema(line[slow - 1:], signal_span)
    signal = shown_from(signal, slow + signal_span - 1)
    hist = line - signal
    return line, signal, hist


def _wilder_sum(x: np.ndarray, start: int, period: int) -> np.ndarray:
    """s = sum of x[start:start+period], then s_t = s_(t-1) - s_(t-1)/period + x_t."""
    out = np.full(len(x), np.nan)
    first = start + period - 1
    if len(x) <= first:
        return out
    seed = x[start:first + 1].sum()
    decay = 1.0 - 1.0 / period
    acc = seed
    out[first] = acc
    for t in range(first + 1, len(x)):
        acc = acc * decay + x[t]
        out[t] = acc
    return out


def adx(high: np.ndarray, low: np.ndarray, close: np.ndarray,
        period: int = ADX_PERIOD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(close)
    nan = np.full(n, np.nan)
    if n < 2:
        return nan, nan.copy(), nan.copy()
    prev_close = np.r_[np.nan, close[:-1]]
    prev_high = np.r_[np.nan, high[:-1]]
    prev_low = np.r_[np.nan, low[:-1]]
    tr = np.fmax(high - low, np.fmax(np.abs(high - prev_close), np.abs(low - prev_close)))
    up = high - prev_high
    down = prev_low - low
    plus_dm = np.where((up > down) & (up > 0), up, 0.0)
    minus_dm = np.where((down > up) & (down > 0), down, 0.0)
    # A missing high or low makes a comparison unknown, which counts as no movement; a day
    # without any known range adds nothing. So one gap does not blank the rest of the symbol.
    tr = np.nan_to_num(tr, nan=0.0)
    s_tr = _wilder_sum(tr, 1, period)
    s_plus = _wilder_sum(plus_dm, 1, period)
    s_minus = _wilder_sum(minus_dm, 1, period)
    with np.errstate(divide="ignore", invalid="ignore"):
        plus_di = np.where(s_tr != 0, 100.0 * s_plus / s_tr, np.nan)
        minus_di = np.where(s_tr != 0, 100.0 * s_minus / s_tr, np.nan)
        total = plus_di + minus_di
        dx = np.where(total != 0, 100.0 * np.abs(plus_di - minus_di) / total, np.nan)
    out = np.full(n, np.nan)
    first_dx = period  # 0-based row of the first directional index
    first_adx = first_dx + period - 1
    if n > first_adx:
        seed = dx[first_dx:first_adx + 1]
        acc = np.mean(seed[~np.isnan(seed)]) if not np.isnan(seed).all() else np.nan
        out[first_adx] = acc
        for t in range(first_adx + 1, n):
            if np.isnan(acc):
                acc = dx[t]
            elif not np.isnan(dx[t]):
                acc = (acc * (period - 1) + dx[t]) / period
            out[t] = acc
    return plus_di, minus_di, out


def indicator_pass(bars: DataFrame, ema_spans: Sequence[int] = EMA_SPANS,
                   rsi_of: Sequence[str] = ("close",), with_macd: bool = True,
                   with_adx: bool = False, keys: Sequence[str] = ("symbol",),
                   order: str = "date", statistics: Sequence[tuple] = ()) -> DataFrame:
    """Add the recursive columns to a per-symbol bar frame in one grouped pass.

    Adds ``ema_{n}`` for each span, ``rsi`` (close) and ``rsi_{field}`` for the
    other fields in ``rsi_of``, ``macd_line/macd_signal/macd_hist`` and
    ``plus_di/minus_di/adx``.  All input columns pass through unchanged.

    ``statistics`` are trailing-window statistics as :func:`signalyard.functions.windows.rolling`
    takes them, of input columns, recursive columns or earlier statistics.  Taken here they
    need no pass of their own.
    """
    spans = list(ema_spans)
    rsi_fields = list(rsi_of)
    added: list[str] = [f"ema_{n}" for n in spans]
    added += ["rsi" if f == "close" else f"rsi_{f}" for f in rsi_fields]
    if with_macd:
        added += ["macd_line", "macd_signal", "macd_hist"]
    if with_adx:
        added += ["plus_di", "minus_di", "adx"]
    statistics = [tuple(spec) for spec in statistics]
    types = dict.fromkeys(added, T.DoubleType()) | {name: T.LongType() if agg == "count" else T.DoubleType()
                                                    for name, agg, _, _ in statistics}
    schema = T.StructType(bars.schema.fields + [T.StructField(c, kind) for c, kind in types.items()])
    columns = [f.name for f in schema.fields]
    made = {name for name, *_ in statistics}
    sources = {s for _, _, source, _ in statistics for s in ([source] if isinstance(source, str) else source)} - made
    needs_close = bool(spans or with_macd or with_adx)

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        close = pdf["close"].to_numpy(dtype="float64", na_value=np.nan) if needs_close else None
        for n in spans:
            pdf[f"ema_{n}"] = shown_from(ema(close, n), n)
        for f in rsi_fields:
            values = pdf[f].to_numpy(dtype="float64", na_value=np.nan)
            pdf["rsi" if f == "close" else f"rsi_{f}"] = wilder_rsi(values)
        if with_macd:
            pdf["macd_line"], pdf["macd_signal"], pdf["macd_hist"] = macd(close)
        if with_adx:
            high = pdf["high"].to_numpy(dtype="float64", na_value=np.nan)
            low = pdf["low"].to_numpy(dtype="float64", na_value=np.nan)
            pdf["plus_di"], pdf["minus_di"], pdf["adx"] = adx(high, low, close)
        if statistics:
            series = {s: pdf[s].to_numpy(dtype="float64", na_value=np.nan) for s in sources}
            add_statistics(series, statistics, undated=int(pdf[order].isna().sum()))
            pdf = pd.concat([pdf, pd.DataFrame({name: series[name] for name in types if name in made})], axis=1)
        return pdf[columns]

    return bars.groupBy(*keys).applyInPandas(per_symbol, schema)
