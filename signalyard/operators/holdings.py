"""Reports on what accounts hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.windows import div


def holdings_report(positions: DataFrame, quotes: DataFrame, universe: DataFrame, earnings: DataFrame) -> DataFrame:
    """Values each position at its symbol's latest known quote.

    ``weight`` is the share in the account's priced positions, and ``next_earnings`` the first
    release on or after the latest day with quotes. What is unknown stays null.
    """
    latest = quotes.where("stock_price is not null").groupBy("symbol").agg(F.max_by("stock_price", "quote_date").alias("price"))
    today = quotes.select(F.max("quote_date")).scalar()
    day = F.to_date("earnings_date")
    releases = earnings.where(day >= today).groupBy("symbol").agg(F.min(day).alias("next_earnings"))
    zero = F.lit(0.0)
    rows = (positions.withColumn("quantity", F.coalesce("long_quantity", zero) - F.coalesce("short_quantity", zero))
            .join(latest, "symbol", "left").join(universe.select("symbol", "industry"), "symbol", "left")
            .join(releases, "symbol", "left").withColumn("value", F.col("quantity") * F.col("price")))
    whole = F.sum("value").over(Window.partitionBy("account_id"))
    return rows.select("account_id", "symbol", "quantity", "price", "value",
                       (div("price", "average_price") - 1).alias("gain"), div(F.col("value"), whole).alias("weight"),
                       "industry", "next_earnings")
