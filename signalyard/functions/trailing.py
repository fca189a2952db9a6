"""Trailing-window statistics of one series held as an array.

A width-``n`` statistic is put together from blocks of 1, 2, 4, ... rows: block ``2p`` at
row ``t`` joins block ``p`` at ``t`` with block ``p`` at ``t - p``.  So the cost per row grows
with log(n), not with n.  Moments are joined by the pairwise update of Chan, Golub and LeVeque,
which never subtracts sums, so a flat window has a deviation of exactly 0 whatever came before.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
from pyspark import cloudpickle

# Ship this module's functions inside the task, so executors need only NumPy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOMENT_AGGS = ("avg", "sum", "stddev_samp", "stddev_pop", "count", "corr", "zscore")
EXTREME_AGGS = ("min", "max")
ROW_AGGS = ("lag", "ratio")


def shifted(x: np.ndarray, k: int, fill: float) -> np.ndarray:
    """``x`` moved ``k`` rows later along its last axis."""
    if not k:
        return x
    out = np.full_like(x, fill)
    out[..., k:] = x[..., :-k]
    return out


class Moments:
    """Counts, means and sums of products of deviations over blocks of rows, for one series
    or two; a row counts where all of them hold a value."""

    def __init__(self, *series: np.ndarray):
        x = np.stack(series)
        known = ~np.isnan(x).any(axis=0)
        self.first, self.second = np.triu_indices(len(series))
        self.blocks = {1: (known.astype(np.float64), np.where(known, x, 0.0), np.zeros((len(self.first), x.shape[1])))}

    def join(self, a: tuple, b: tuple) -> tuple:
        n = a[0] + b[0]
        share = b[0] / np.maximum(n, 1.0)
        delta = b[1] - a[1]
        return n, a[1] + delta * share, a[2] + b[2] + delta[self.first] * delta[self.second] * (a[0] * share)

    def block(self, p: int) -> tuple:
        if p not in self.blocks:
            half = self.block(p // 2)
            self.blocks[p] = self.join(half, tuple(shifted(part, p // 2, 0.0) for part in half))
        return self.blocks[p]

    def over(self, n: int) -> tuple:
        """Count, means and products over the last ``n`` rows."""
        found, taken = None, 0
        for bit in reversed(range(n.bit_length())):
            if n >> bit & 1:
                part = tuple(shifted(x, taken, 0.0) for x in self.block(1 << bit))
                found = part if found is None else self.join(found, part)
                taken += 1 << bit
        return found


def extreme(x: np.ndarray, n: int, pick: Callable) -> np.ndarray:
    """Least or greatest value of the last ``n`` rows, missing unless all hold a value."""
    p = 1
    while 2 * p <= n:
        x = pick(x, shifted(x, p, np.nan))
        p *= 2
    return pick(x, shifted(x, n - p, np.nan))


def add_statistics(series: dict[str, np.ndarray], specs: Sequence[tuple], undated: int = 0) -> None:
    """Add each ``(name, agg, source, n)`` to ``series``; a source may be an earlier name.

    ``zscore`` takes a series and its centre, and gives their distance in sample deviations
    of the series.  ``ratio`` divides the first of two series by the second, row by row, and is
    missing where that is 0.  ``lag`` is the value ``n`` rows back; for it the last ``undated``
    rows, which have no date, come before all others, as they do in Spark's windows.
    """
    moments: dict[tuple, tuple[Moments, dict]] = {}
    with np.errstate(all="ignore"):
        for name, agg, source, n in specs:
            if agg in EXTREME_AGGS:
                series[name] = extreme(series[source], n, np.minimum if agg == "min" else np.maximum)
                continue
            if agg == "lag":
                series[name] = np.roll(shifted(np.roll(series[source], undated), n, np.nan), -undated)
                continue
            if agg == "ratio":
                top, bottom = (series[s] for s in source)
                series[name] = np.where(bottom != 0, top / bottom, np.nan)
                continue
            sources = (source,) if isinstance(source, str) else source[:1] if agg == "zscore" else source
            if sources not in moments:
                moments[sources] = Moments(*[series[s] for s in sources]), {}
            blocks, done = moments[sources]
            if n not in done:
                done[n] = blocks.over(n)
            count, mean, products = done[n]
            if agg == "count":
                series[name] = count
                continue
            if agg == "corr":
                spread = np.sqrt(products[0]) * np.sqrt(products[2])
                value = np.where(spread > 0, products[1] / spread, np.nan)
            elif agg in ("avg", "sum"):
                value = mean[0] * (n if agg == "sum" else 1)
            else:
                value = np.sqrt(products[0] / (n - (agg != "stddev_pop")))
            if agg == "zscore":
                value = np.where(value > 0, (series[source[0]] - series[source[1]]) / value, np.nan)
            series[name] = np.where(count == n, value, np.nan)
