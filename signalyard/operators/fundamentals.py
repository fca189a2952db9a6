"""Temporal joins between daily bars, quarterly reports and earnings releases.

As-of joins are written as a union of both sides followed by one ordered
window per symbol, instead of a per-symbol product of rows and a filter: one
shuffle by symbol, then a running fill.  Window partitions keyed by
``(symbol, date)`` are satisfied by the same hash partitioning on ``symbol``,
so collapsing rows of one day and filling across days share that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.windows import bfill, div, ffill, lag, rint
from signalyard.sources.tables import FUNDAMENTAL_METRICS

LAGGED_METRICS = ("basic_eps_ttm", "net_income_ttm", "net_oper_cf_ttm", "total_revenue_ttm")
QUARTER_LAGS = tuple(range(1, 17))
EPS_LAGS = (60, 120, 180, 240)
# Quarter-lag columns carried onto daily rows for growth and the quality gate.
CARRIED_LAGS = ("basic_eps_ttm_16", "net_oper_cf_ttm_4", "total_revenue_ttm_4")


def dedupe_reports(reports: DataFrame, metrics: Sequence[str] = FUNDAMENTAL_METRICS) -> DataFrame:
    """One report per (symbol, quarter): the most complete, then the largest values in
    column order.  Exact repeats collapse map-side."""
    filled = sum((F.col(m).isNotNull().cast("int") for m in metrics), F.lit(0))
    best = F.max_by(F.struct(*metrics), F.struct(filled.alias("_filled"), *[F.col(m) for m in metrics]))
    return (reports.groupBy("symbol", "quarter").agg(best.alias("r"))
            .select("symbol", "quarter", *[F.col(f"r.{m}").alias(m) for m in metrics]))


def quarter_lags(reports: DataFrame, metrics: Sequence[str] = LAGGED_METRICS,
                 lags: Sequence[int] = QUARTER_LAGS) -> DataFrame:
    """Metric values ``k`` reports earlier, in quarter order."""
    return reports.withColumns({f"{m}_{k}": lag(m, k, order="quarter") for m in metrics for k in lags})


def releases(earnings: DataFrame) -> DataFrame:
    """Distinct (symbol, release day)."""
    return earnings.select("symbol", F.to_date("earnings_date").alias("release_date")).distinct()


def align_releases(reports: DataFrame, release_days: DataFrame) -> DataFrame:
    """Give each quarter the first release on or after its end (same day included);
    drop quarters with none; keep only the latest quarter per release."""
    q = reports.select("symbol", F.col("quarter").alias("_d"), F.lit(1).alias("_kind"),
                       F.lit(None).cast("date").alias("_release"), F.col("quarter"))
    r = release_days.select("symbol", F.col("release_date").alias("_d"), F.lit(0).alias("_kind"),
                            F.col("release_date").alias("_release"), F.lit(None).cast("date").alias("quarter"))
    # Descending by day, releases before quarters on ties: the running last non-null
    # release is the earliest release on or after each quarter end.
    w = (Window.partitionBy("symbol").orderBy(F.col("_d").desc(), F.col("_kind").asc())
         .rowsBetween(Window.unboundedPreceding, 0))
    matched = (q.unionByName(r).withColumn("earnings_date", F.last("_release", ignorenulls=True).over(w))
               .where((F.col("_kind") == 1) & F.col("earnings_date").isNotNull())
               .select("symbol", "quarter", "earnings_date"))
    latest = Window.partitionBy("symbol", "earnings_date").orderBy(F.col("quarter").desc())
    matched = matched.withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n")
    return matched.join(reports, ["symbol", "quarter"], "inner")


def point_in_time(bars: DataFrame, aligned: DataFrame, values: Sequence[str],
                  keep_raw: Sequence[str] = ()) -> DataFrame:
    """Attach release rows to the bar dated on the release (a release on a day with no
    bar is lost) and carry each value forward separately per symbol.

    ``keep_raw`` values are also returned unfilled as ``{name}_raw``.
    """
    bar_cols = [c for c in bars.columns if c not in ("symbol", "date")]
    b = bars.select("symbol", "date", *bar_cols, F.lit(1).alias("_is_bar"),
                    *[F.lit(None).cast("double").alias(v) for v in values])
    r = aligned.select("symbol", F.col("earnings_date").alias("date"),
                       *[F.lit(None).cast(bars.schema[c].dataType).alias(c) for c in bar_cols],
                       F.lit(0).alias("_is_bar"), *[F.col(v) for v in values])
    both = b.unionByName(r).repartition("symbol")
    day = Window.partitionBy("symbol", "date")
    both = both.withColumn("_day_has_bar", F.max("_is_bar").over(day))
    # Per (symbol, date) there is at most one release row; fold it into the bar row.
    both = both.where(F.col("_day_has_bar") == 1)
    both = both.withColumns({v: F.max(v).over(day) for v in values}).where(F.col("_is_bar") == 1)
    raw = {f"{v}_raw": F.col(v) for v in keep_raw}
    both = both.withColumns(raw)
    both = both.withColumns({v: ffill(v) for v in values})
    return both.drop("_is_bar", "_day_has_bar")


def eps_momentum(df: DataFrame, lags: Sequence[int] = EPS_LAGS) -> DataFrame:
    """EPS growth between points 60 rows apart.  Adjacent growth uses unfilled release
    values (defined only when releases are exactly 60 rows apart) and is then carried
    forward; ``g_0_60`` compares filled EPS with filled EPS 60 rows back."""
    e = "basic_eps_ttm_raw"
    df = df.withColumns({f"_e_{k}": lag(e, k) for k in lags})
    raw_growth = {}
    for a, b in zip(lags[:-1], lags[1:]):
        raw_growth[f"g_{a}_{b}"] = div(F.col(f"_e_{a}") - F.col(f"_e_{b}"), F.abs(F.col(f"_e_{b}")))
    df = df.withColumns(raw_growth)
    df = df.withColumns({name: ffill(name) for name in raw_growth})
    df = df.withColumn("eps_60", lag("basic_eps_ttm", 60))
    return df.withColumn("g_0_60", div("basic_eps_ttm", "eps_60") - 1).drop(*[f"_e_{k}" for k in lags])


def valuation_ratios(df: DataFrame) -> DataFrame:
    """Per-share and valuation ratios from point-in-time fundamentals (millions) and close."""
    df = df.withColumns({
        "shares": div("net_income_ttm", "basic_eps_ttm"),
        "pe": div("close", "basic_eps_ttm"),
        "book": F.col("total_assets") - F.col("total_liabilities"),
        "debt_equity": div("long_term_debt", "total_equity"),
    })
    df = df.withColumns({
        "book_per_share": div("book", "shares"),
        "sales_per_share": div("total_revenue_ttm", "shares"),
        "market_cap_calc": F.col("shares") * F.col("close"),
    })
    df = df.withColumns({"pb": div("close", "book_per_share"), "ps": div("close", "sales_per_share")})
    base = div("basic_eps_ttm", "basic_eps_ttm_16")
    growth = F.when(base > 0, 100 * (F.pow(base, F.lit(0.25)) - 1))
    df = df.withColumn("growth", growth)
    return df.withColumn("peg", div("pe", "growth"))


def densify_ratio(bars: DataFrame, observations: DataFrame, ratios: Sequence[str],
                  since: str = "2014-01-01") -> DataFrame:
    """Daily ratio from sparse observations: base = close / observed ratio (3 places) on
    observation days, filled forward then backward; daily value = close / base."""
    obs = (observations.where(F.col("value").isNotNull() & (F.col("date") > F.lit(since).cast("date")))
           .select("symbol", "ratio", "date", F.col("value").alias("_obs"),
                   F.lit(None).cast("double").alias("close"), F.lit(0).alias("_is_bar")))
    ratio_names = F.array(*[F.lit(r) for r in ratios])
    b = bars.select("symbol", F.explode(ratio_names).alias("ratio"), "date", "close",
                    F.lit(None).cast("double").alias("_obs"), F.lit(1).alias("_is_bar"))
    both = b.unionByName(obs.select(*b.columns)).repartition("symbol")
    day = Window.partitionBy("symbol", "ratio", "date")
    both = both.withColumn("_obs", F.max("_obs").over(day)).where(F.col("_is_bar") == 1)
    both = both.withColumn("_base", rint(div("close", "_obs"), 3))
    keys = ("symbol", "ratio")
    both = both.withColumn("base", ffill("_base", keys=keys))
    both = both.withColumn("base", F.coalesce(F.col("base"), bfill("_base", keys=keys)))
    return both.select("symbol", "ratio", "date", "base", rint(div("close", "base"), 3).alias("value"))


def earnings_spine(bars: DataFrame, release_days: DataFrame, lead_days: int = 60,
                   carry: Sequence[str] = (), first_day=None, last_day=None,
                   symbols: DataFrame | None = None) -> DataFrame:
    """Every calendar day of the panel for every symbol, with close where a bar exists,
    the governing release and the previous calendar day's close.

    A release takes over on the spine day ``lead_days`` before it and holds until the
    next one takes over; a takeover day outside the spine is missed.  ``carry`` names
    further bar columns copied onto the spine (null on days without a bar).  The
    spine spans ``first_day`` to ``last_day``, by default the dates of ``bars``, for the
    distinct ``symbols``, by default those of ``bars``; give all three where ``bars`` is
    costly, since each default computes it once more.
    """
    first_day = bars.select(F.min("date")).scalar() if first_day is None else F.lit(first_day).cast("date")
    last_day = bars.select(F.max("date")).scalar() if last_day is None else F.lit(last_day).cast("date")
    symbols = (bars if symbols is None else symbols).select("symbol").distinct()
    extra = list(carry)

    def blanks() -> list[Column]:
        return [F.lit(None).cast(bars.schema[c].dataType).alias(c) for c in extra]

    spine = symbols.select("symbol", F.explode(F.sequence(first_day, last_day)).alias("date"),
                           F.lit(None).cast("double").alias("close"), *blanks(),
                           F.lit(None).cast("date").alias("_release"), F.lit(0).alias("_kind"))
    bar_rows = bars.select("symbol", "date", "close", *extra, F.lit(None).cast("date").alias("_release"),
                           F.lit(1).alias("_kind"))
    takeovers = release_days.select("symbol", F.date_sub("release_date", lead_days).alias("date"),
                                    F.lit(None).cast("double").alias("close"), *blanks(),
                                    F.col("release_date").alias("_release"), F.lit(2).alias("_kind"))
    rows = spine.unionByName(bar_rows).unionByName(takeovers).repartition("symbol")
    day = Window.partitionBy("symbol", "date")
    rows = (rows.withColumns({c: F.max(c).over(day) for c in ["close", "_release", *extra]})
            .where(F.col("_kind") == 0))
    rows = rows.withColumn("earnings_date", ffill("_release"))
    return rows.select("symbol", "date", "close", *extra,
                       F.datediff("date", "earnings_date").cast("int").alias("earnings_difference"),
                       lag("close", 1).alias("previous_day_price"))


def governing_release(release_days: DataFrame, as_of: Column, first_day: Column,
                      lead_days: int = 60) -> DataFrame:
    """Per symbol, the release governing ``as_of`` in the spine: the latest takeover day
    on or before it, within the panel."""
    takeover = F.date_sub("release_date", lead_days)
    return (release_days.where((takeover <= as_of) & (takeover >= first_day))
            .groupBy("symbol").agg(F.max_by("release_date", takeover).alias("earnings_date")))
