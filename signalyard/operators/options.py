"""Earnings straddle screen over option chain snapshots.

The broad-market fund holds a large share of all quotes, so per-symbol steps
use ``groupBy`` aggregates (combined map-side) joined back, and per-chain
windows are keyed by (symbol, expiration, type, moneyness), which spreads
that fund's rows over its many expirations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.windows import div
from signalyard.operators.studies import last_bar

CONTRACT = ["symbol", "expiration", "option_type", "strike"]


def chain_as_of(quotes: DataFrame, as_of: str) -> DataFrame:
    """Per symbol, the contracts of its latest snapshot day on or before ``as_of``; a
    contract captured twice keeps its latest quote."""
    day = F.to_date("quote_time")
    q = quotes.where(day <= F.lit(as_of).cast("date")).withColumn("snapshot_date", day)
    latest_day = q.groupBy("symbol").agg(F.max("snapshot_date").alias("snapshot_date"))
    q = q.join(latest_day, ["symbol", "snapshot_date"], "left_semi")
    cols = ["in_the_money", "bid", "ask", "open_interest", "quote_time", "last_price", "volume",
            "implied_volatility"]
    best = q.groupBy(*CONTRACT).agg(F.max_by(F.struct(*cols), F.struct("quote_time", "quote_id")).alias("q"))
    return best.select(*CONTRACT, *[F.col(f"q.{c}").alias(c) for c in cols])


def nearest_strikes(chain: DataFrame, k: int = 2) -> DataFrame:
    """Per (symbol, expiration, type, moneyness) the ``k`` strikes nearest the money:
    highest for in-the-money calls and out-of-the-money puts, lowest otherwise.
    Tied strikes share their average rank."""
    highest = ((F.col("option_type") == "calls") & F.col("in_the_money")) | \
              ((F.col("option_type") == "puts") & ~F.col("in_the_money"))
    key = F.when(highest, -F.col("strike")).otherwise(F.col("strike"))
    group = ["symbol", "expiration", "option_type", "in_the_money"]
    ordered = Window.partitionBy(*group).orderBy(key)
    ties = Window.partitionBy(*group, "strike")
    ranked = chain.withColumn("_rank", F.rank().over(ordered) + (F.count(F.lit(1)).over(ties) - 1) / 2.0)
    return ranked.where(F.col("_rank") <= k).drop("_rank")


def earnings_candidates(earnings: DataFrame, prices: DataFrame, as_of: str,
                        min_days: int = 15, max_days: int = 25,
                        low: float = 5.0, high: float = 100.0) -> DataFrame:
    """Stocks reporting ``min_days``-``max_days`` days after ``as_of`` priced in [low, high]."""
    d0 = F.lit(as_of).cast("date")
    day = F.to_date("earnings_date")
    rel = earnings.where(day.between(F.date_add(d0, min_days), F.date_add(d0, max_days)))
    px = prices.where(F.col("quote_date") == d0).where(F.col("stock_price").isNotNull()) \
        .select("symbol", "stock_price")
    return (rel.join(px, "symbol").where(F.col("stock_price").between(low, high))
            .select("symbol", "earnings_date", "stock_price").distinct())


def bracketing_expirations(strikes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep, per symbol, the expirations nearest before and after its release.

    ``d`` = floor((expiration at midnight - earnings time) / 1 day); the smallest
    positive and the largest negative ``d`` survive, 0 drops.
    """
    # Whole seconds between two naive timestamps: plain arithmetic, no time zone.
    seconds = F.timestamp_diff("SECOND", F.col("earnings_date"), F.col("expiration").cast("timestamp_ntz"))
    joined = strikes.join(candidates.select("symbol", "earnings_date", "stock_price"), "symbol")
    joined = joined.withColumn("d", F.floor(seconds / 86400).cast("int"))
    best = joined.groupBy("symbol").agg(F.min(F.when(F.col("d") > 0, F.col("d"))).alias("_pos"),
                                        F.max(F.when(F.col("d") < 0, F.col("d"))).alias("_neg"))
    return (joined.join(best, "symbol")
            .where((F.col("d") == F.col("_pos")) | (F.col("d") == F.col("_neg"))).drop("_pos", "_neg"))


def liquid_contracts(chain: DataFrame, min_open_interest: int = 100, max_spread: float = 0.3) -> DataFrame:
    """Open interest above the floor and bid-ask spread under ``max_spread`` of the ask."""
    spread = F.try_divide(F.col("ask") - F.col("bid"), F.col("ask"))
    return chain.where((F.col("open_interest") > min_open_interest) & (F.col("ask") != 0)
                       & (spread < max_spread))


def straddle_pairs(chain: DataFrame) -> DataFrame:
    """Keep (symbol, expiration, strike) groups holding exactly one call and one put."""
    g = ["symbol", "expiration", "strike"]
    pairs = (chain.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"),
                                   F.count_if(F.col("option_type") == "calls").alias("_calls"))
             .where((F.col("_n") == 2) & (F.col("_calls") == 1)))
    return chain.join(pairs.select(*g), g, "left_semi")


def straddle_backtest(quotes: DataFrame, earnings: DataFrame, bars: DataFrame, min_days: int = 15, max_days: int = 25,
                      low: float = 5.0, high: float = 100.0) -> DataFrame:
    """Buys a call and a put at one strike before each release and holds them to expiration.

    The snapshot is the symbol's latest ``min_days`` to ``max_days`` before the release. Of the
    liquid pairs in it, the earliest expiration after the release is taken, then the strike
    nearest the stock's price. Releases without a snapshot, price or pair, and those whose
    options expire after the last bar, give no row.
    """
    releases = earnings.select("symbol", F.to_date("earnings_date").alias("release_date")).distinct()
    # Each release asks for a handful of days, so it meets the snapshots by equality.
    days = F.sequence(F.date_sub("release_date", max_days), F.date_sub("release_date", min_days))
    quotes = quotes.withColumn("entry_date", F.to_date("quote_time"))
    entries = (releases.select("symbol", "release_date", F.explode(days).alias("entry_date"))
               .join(quotes.select("symbol", "entry_date").distinct(), ["symbol", "entry_date"])
               .groupBy("symbol", "release_date").agg(F.max("entry_date").alias("entry_date")))
    entries = (last_bar(entries, bars, "entry_date", ["close"], "bar").withColumn("stock_price", F.col("bar.close"))
               .where(F.col("stock_price").between(low, high)).drop("bar"))
    latest = quotes.groupBy("entry_date", *CONTRACT).agg(
        F.max_by(F.struct("bid", "ask", "open_interest"), F.struct("quote_time", "quote_id")).alias("q"))
    liquid = liquid_contracts(latest.select("entry_date", *CONTRACT, "q.*"))
    pairs = (liquid.join(entries, ["symbol", "entry_date"]).where("expiration > release_date")
             .groupBy("symbol", "release_date", "entry_date", "stock_price", "expiration", "strike")
             .agg(F.max(F.when(F.col("option_type") == "calls", F.col("ask"))).alias("call"),
                  F.max(F.when(F.col("option_type") == "puts", F.col("ask"))).alias("put"))
             .where("call is not null and put is not null"))
    nearest = F.struct("expiration", F.abs(F.col("strike") - F.col("stock_price")).alias("away"), "strike")
    chosen = (pairs.groupBy("symbol", "release_date", "entry_date", "stock_price")
              .agg(F.min_by(F.struct("expiration", "strike", (F.col("call") + F.col("put")).alias("cost")), nearest).alias("p"))
              .select("symbol", "release_date", "entry_date", "stock_price", "p.*"))
    chosen = chosen.where(F.col("expiration") <= bars.select(F.max("date")).scalar())
    payoff = F.abs(F.col("bar.close") - F.col("strike"))
    return (last_bar(chosen, bars, "expiration", ["close"], "bar").withColumn("payoff", payoff)
            .select("symbol", "release_date", "entry_date", "expiration", "strike", "stock_price", "cost", "payoff",
                    (div("payoff", "cost") - 1).alias("gain")))
