"""Column helpers for per-symbol time series.

Every series is ordered by ``date`` inside ``symbol``; periods count rows
(bars), not calendar days.  Rolling statistics follow the pandas convention
the rules were written against: a value is shown only once its whole frame
holds ``n`` non-null inputs.  Windows that share the partition and order
keys run in one sort and one ``Window`` operator.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from signalyard.functions.recursive import indicator_pass
from signalyard.functions.trailing import EXTREME_AGGS, MOMENT_AGGS, ROW_AGGS

KEYS: tuple[str, ...] = ("symbol",)
ORDER = "date"


def series(keys: Sequence[str] = KEYS, order: str = ORDER) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def trailing(n: int, keys: Sequence[str] = KEYS, order: str = ORDER, end: int = 0) -> WindowSpec:
    """Frame of the ``n`` rows ending ``end`` rows before the current one."""
    return series(keys, order).rowsBetween(-(n - 1) - end, -end)


def col_of(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def full(agg: Callable[[Column], Column], x: str | Column, n: int,
         keys: Sequence[str] = KEYS, order: str = ORDER, end: int = 0) -> Column:
    """``agg`` over the trailing ``n`` rows, null unless all ``n`` hold a value."""
    c = col_of(x)
    w = trailing(n, keys, order, end)
    return F.when(F.count(c).over(w) == n, agg(c).over(w))


def lag(x: str | Column, k: int, keys: Sequence[str] = KEYS, order: str = ORDER) -> Column:
    return F.lag(col_of(x), k).over(series(keys, order))


def lead(x: str | Column, k: int, keys: Sequence[str] = KEYS, order: str = ORDER) -> Column:
    return F.lead(col_of(x), k).over(series(keys, order))


def ffill(x: str | Column, keys: Sequence[str] = KEYS, order: str = ORDER) -> Column:
    """Latest non-null value on or before the row."""
    w = series(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(col_of(x), ignorenulls=True).over(w)


def bfill(x: str | Column, keys: Sequence[str] = KEYS, order: str = ORDER) -> Column:
    """Earliest non-null value on or after the row (a reversed running fill)."""
    w = (Window.partitionBy(*keys).orderBy(F.col(order).desc())
         .rowsBetween(Window.unboundedPreceding, 0))
    return F.last(col_of(x), ignorenulls=True).over(w)


def flag(condition: Column) -> Column:
    """Unknown counts as false."""
    return F.coalesce(condition, F.lit(False))


def div(a: str | Column, b: str | Column) -> Column:
    """Division that gives null for a zero or null divisor instead of failing."""
    return F.try_divide(col_of(a), col_of(b))


def rint(x: Column, places: int) -> Column:
    """Round half to even at ``places`` decimals, scaling first as NumPy does."""
    scale = float(10 ** places)
    return F.bround(x * F.lit(scale), 0) / F.lit(scale)


class _Steps:
    """Stands in for a frame and notes the columns that a family adds to it, step by step."""

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)
        self.steps: list[dict[str, Column]] = []
        self.dropped: list[str] = []

    def withColumns(self, cols: dict[str, Column]) -> _Steps:
        self.steps.append(cols)
        self.columns += [name for name in cols if name not in self.columns]
        return self

    def withColumn(self, name: str, col: Column) -> _Steps:
        return self.withColumns({name: col})

    def drop(self, *names: str) -> _Steps:
        self.dropped += names
        return self


def add_families(df, *families: Callable):
    """Add the columns of several families to ``df`` in as few window passes as possible.

    A family is a function that takes a frame and adds columns to it, later ones built on
    earlier ones.  The first steps of all families are added at once, then the second ones,
    and so on, so the passes are as many as the longest family has steps, not as all have
    together.  A family may read the frame's columns and its own, not another family's.
    """
    noted = [_Steps(df.columns) for _ in families]
    for family, steps in zip(families, noted, strict=True):
        family(steps)
    for step in range(max((len(s.steps) for s in noted), default=0)):
        df = df.withColumns({name: col for s in noted if step < len(s.steps) for name, col in s.steps[step].items()})
    return df.drop(*[name for s in noted for name in s.dropped])


# Rolling statistics ---------------------------------------------------------------------
#
# Spark evaluates a sliding ROWS frame by re-aggregating the frame for every row, which
# costs rows x width.  Short frames stay with it; long ones are taken per symbol from arrays
# (see :mod:`signalyard.functions.trailing`), at a cost that grows with log(width).

# Frame rows per row, over all statistics, up to which sliding frames cost less than a pass.
_SLIDING_ROWS = 100


def _sliding(agg: str, src: str, n: int, keys: Sequence[str], order: str) -> Column:
    if agg == "count":
        return F.count(F.col(src)).over(trailing(n, keys, order))
    if agg == "lag":
        return lag(src, n, keys, order)
    fn = {"avg": F.avg, "sum": F.sum, "stddev_samp": F.stddev_samp, "stddev_pop": F.stddev_pop,
          "min": F.min, "max": F.max}[agg]
    return full(fn, src, n, keys, order)


def rolling(df, specs, keys: Sequence[str] = KEYS, order: str = ORDER, skip_existing: bool = True):
    """Add trailing-window statistics: ``specs`` holds ``(name, agg, source, n)``.

    ``agg`` is one of avg, sum, stddev_samp, stddev_pop, count, min, max, lag (the value ``n`` rows
    back), or corr with a pair of sources.  A source may be the name of an earlier statistic.  Like
    :func:`full`, a value is shown only when all ``n`` rows exist and hold a value (``count`` is shown
    always, ``lag`` reads one row only).  With ``skip_existing`` a spec whose output column
    is already present is taken as computed: a pipeline can compute the statistics
    of several families in one call, or in the recursive pass, before the families run.
    """
    specs = [tuple(s) for s in specs]
    if skip_existing:
        present = set(df.columns)
        specs = [s for s in specs if s[0] not in present]
    if not specs:
        return df
    for _, agg, _, n in specs:
        if agg not in MOMENT_AGGS + EXTREME_AGGS + ROW_AGGS or n < 1:
            raise ValueError(f"unsupported rolling statistic {agg!r} over {n}")
    frame_rows = sum(n for _, agg, _, n in specs if agg != "lag")
    if isinstance(df, _Steps) or all(isinstance(s[2], str) for s in specs) and frame_rows <= _SLIDING_ROWS:
        while specs:
            waiting = {name for name, *_ in specs}
            ready = [s for s in specs if s[2] not in waiting]
            df = df.withColumns({name: _sliding(agg, src, n, keys, order) for name, agg, src, n in ready})
            specs = [s for s in specs if s not in ready]
        return df
    return indicator_pass(df, ema_spans=(), rsi_of=(), with_macd=False, keys=keys, order=order, statistics=specs)
