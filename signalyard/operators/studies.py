"""Event studies and portfolio backtests over clean daily bars.

Bars "as of" a day are found with a union and one ordered window per symbol; bars some
rows later are leads over the same window. So no step pairs every event with every bar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.windows import div, ffill, flag, lag, lead

HORIZONS = (2, 5, 20, 60)


def last_bar(events: DataFrame, bars: DataFrame, day: str, values: Sequence[str], name: str,
             inclusive: bool = True) -> DataFrame:
    """Add ``name``: a struct of the ``values`` of the symbol's last bar up to ``day``.

    Without ``inclusive`` the bar must be dated before it. Events whose symbol has no such
    bar get null. The rows of both sides meet in one window per symbol.
    """
    bar = F.struct(*values)
    row = F.struct(*[c for c in events.columns if c != "symbol"])
    known = bars.select("symbol", F.col("date").alias("_day"), F.lit(1).alias("_kind"), bar.alias("_bar"),
                        F.lit(None).cast(events.select(row).schema[0].dataType).alias("_event"))
    asked = events.select("symbol", F.col(day).alias("_day"), F.lit(2 if inclusive else 0).alias("_kind"),
                          F.lit(None).cast(bars.select(bar).schema[0].dataType).alias("_bar"), row.alias("_event"))
    order = Window.partitionBy("symbol").orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return (known.unionByName(asked).withColumn(name, F.last("_bar", ignorenulls=True).over(order))
            .where("_kind <> 1").select("symbol", "_event.*", name))


def earnings_drift(bars: DataFrame, earnings: DataFrame, benchmark: str, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """How stocks move after a release, by the sign of the surprise, with and without the market.

    A move runs from the close before the release to the close ``h`` rows later. Releases
    without either bar don't count for that ``h``; where the benchmark lacks a bar on one of
    the two days, the move counts but not the excess.
    """
    releases = (earnings.groupBy("symbol", F.to_date("earnings_date").alias("release_date"))
                .agg(F.max(F.nanvl("eps_surprise", F.lit(None).cast("double"))).alias("surprise")))
    market = bars.where(F.col("symbol") == benchmark).select("date", F.col("close").alias("market"))
    rows = bars.select("symbol", "date", "close", *[F.struct(lead("date", h).alias("date"), lead("close", h).alias("close"))
                                                    .alias(f"later_{h}") for h in horizons])
    found = last_bar(releases, rows, "release_date", ["date", "close", *[f"later_{h}" for h in horizons]], "base",
                     inclusive=False)
    outcome = (F.when(F.col("surprise") > 0, "beat").when(F.col("surprise") < 0, "miss")
               .when(F.col("surprise") == 0, "inline").otherwise("unknown"))
    steps = F.array(*[F.struct(F.lit(h).alias("h"), F.col(f"base.later_{h}").alias("later")) for h in horizons])
    moves = (found.select(outcome.alias("outcome"), F.col("base.date").alias("date"), F.col("base.close").alias("close"),
                          F.explode(steps).alias("step"))
             .select("outcome", "date", F.col("step.h").alias("h"), F.col("step.later.date").alias("later_date"),
                     (div("step.later.close", "close") - 1).alias("move"))
             .where("later_date is not null"))
    # The benchmark has one row per trading day, whatever the number of stocks.
    moves = (moves.join(F.broadcast(market), "date", "left")
             .join(F.broadcast(market.toDF("later_date", "market_later")), "later_date", "left"))
    excess = F.col("move") - (div("market_later", "market") - 1)
    return moves.groupBy("outcome", "h").agg(
        F.count(F.lit(1)).alias("releases"), F.avg("move").alias("mean_move"), F.avg(excess).alias("mean_excess"),
        F.avg(F.when(F.col("move") > 0, 1.0).otherwise(0.0)).alias("share_up"))


def held_since_last_row(buy: Column, sell: Column) -> Column:
    """Whether a position was open between the symbol's previous row and this one.

    A buy row opens it at its close and the first later sell row closes it at its own; buying
    while it is open changes nothing. So it is open after a row if the latest signal was a buy.
    """
    signal = F.when(buy, True).when(sell, False)
    return flag(lag(ffill(signal), 1))


def equity_curve(rows: DataFrame, benchmark: str) -> DataFrame:
    """Value and drawdown per day of equal weights in all held stocks, beside the benchmark.

    ``rows`` has ``symbol, date, close, held``; days come from all symbols. The last two steps
    run over one row per trading day.
    """
    change = F.when(F.col("held"), div("close", lag("close", 1)) - 1)
    daily = (rows.withColumn("change", change).groupBy("date").agg(
        F.count_if("held").alias("holdings"), F.coalesce(F.avg("change"), F.lit(0.0)).alias("portfolio_return"),
        F.max(F.when(F.col("symbol") == benchmark, F.col("close"))).alias("market")))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    latest, first = (pick("market", ignorenulls=True).over(so_far) for pick in (F.last, F.first))
    daily = daily.withColumns({"portfolio_value": F.product(1 + F.col("portfolio_return")).over(so_far),
                               "market_value": F.coalesce(div(latest, first), F.lit(1.0))})
    peak = F.greatest(F.max("portfolio_value").over(so_far), F.lit(1.0))
    return daily.select("date", "holdings", "portfolio_return", "portfolio_value", "market_value",
                        (F.col("portfolio_value") / peak - 1).alias("drawdown"))


def rule_pairs(rows: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Trades of each buy flag closed by its own sell flag, summed up per pair.

    One backward pass per symbol carries the next sell of all pairs. Buys without a later sell
    are still open. Returns ``buy, sell, buys, trades, open, winners, win_ratio, gain_mean,
    gain_sd, days_mean, days_max``, also for pairs that never trade.
    """
    later = (Window.partitionBy("symbol").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1))
    sold = [F.last(F.when(F.col(sell), F.struct("date", "close")), ignorenulls=True).over(later).alias(f"next_{i}")
            for i, (_, sell) in enumerate(pairs)]
    ahead = rows.select("symbol", "date", "close", *{buy for buy, _ in pairs}, *sold)
    each = F.array(*[F.struct(F.lit(buy).alias("buy"), F.lit(sell).alias("sell"), flag(F.col(buy)).alias("bought"),
                              F.col(f"next_{i}").alias("next")) for i, (buy, sell) in enumerate(pairs)])
    trades = ahead.select("date", "close", F.inline(each))
    closed = F.col("bought") & F.col("next").isNotNull()
    gain = F.when(closed, div("next.close", "close") - 1)
    days = F.when(closed, F.datediff("next.date", "date"))
    return trades.groupBy("buy", "sell").agg(
        F.count_if("bought").alias("buys"), F.count_if(closed).alias("trades"),
        F.count_if(F.col("bought") & ~closed).alias("open"), F.count_if(gain > 0).alias("winners"),
        div(F.count_if(gain > 0), F.count_if(closed)).alias("win_ratio"), F.avg(gain).alias("gain_mean"),
        F.stddev_samp(gain).alias("gain_sd"), F.avg(days).alias("days_mean"), F.max(days).alias("days_max"))
