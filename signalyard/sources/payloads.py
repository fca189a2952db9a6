"""Turn landed API payloads into tables.

Bodies are parsed with Spark's JSON and regex functions inside the scan's
tasks: ``from_json`` in permissive mode yields null for a truncated or empty
body, so bad payloads drop out instead of failing the job.  When a key was
fetched several times, the payload with the greatest ``fetched_at`` (then
``payload_id``) wins.

Per kind of feed, ``*_rows`` flattens every payload on its own and keeps its id and
fetch time, as a stream needs it; ``flatten_*`` gives the latest state of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.sources.tables import latest_per_key

LATEST = ["fetched_at", "payload_id"]

# Statement payload keys and the report column each one fills, in report column order.
FUNDAMENTAL_KEYS = {
    "ap": "accounts_payable",
    "basic_eps": "basic_eps_ttm",
    "beta_5yr": "beta_5yr",
    "capex": "capex_ttm",
    "cash_st_invest": "cash_st_investments",
    "ebit": "ebit_ttm",
    "ebitda": "ebitda_ttm",
    "ebt": "ebt_ttm",
    "g_a_expense": "g_a_expense_ttm",
    "gross_profit": "gross_profit_ttm",
    "income_tax": "income_tax_ttm",
    "interest_exp": "interest_exp_ttm",
    "inventory": "inventory",
    "levered_fcf": "levered_fcf_ttm",
    "lt_debt": "long_term_debt",
    "cash_f_financing": "net_financing_cf_ttm",
    "ni": "net_income_ttm",
    "cash_f_investing": "net_investing_cf_ttm",
    "cash_oper": "net_oper_cf_ttm",
    "nppe": "net_property_plant_equip",
    "earning_co": "pre_tax_income",
    "current_port_capital_leases": "short_term_debt",
    "total_assets": "total_assets",
    "total_ca": "total_current_assets",
    "total_cl": "total_current_liabilities",
    "total_equity": "total_equity",
    "total_liabilities": "total_liabilities",
    "total_receiv": "total_receivables",
    "total_rev": "total_revenue_ttm",
}

EARNINGS_SCHEMA = ("array<struct<ticker:string,companyshortname:string,startdatetime:string,"
                   "epsestimate:double,epsactual:double,epssurprisepct:double>>")
STATEMENT_SCHEMA = ("struct<data:struct<analysis:struct<data:struct<extended:struct<data:struct<"
                    "raw_data:struct<data:struct<past:map<string,map<string,struct<value:double>>>>>>>>>>>")
POSITIONS_SCHEMA = ("struct<securitiesAccount:struct<positions:array<struct<shortQuantity:double,"
                    "averagePrice:double,longQuantity:double,marketValue:double,"
                    "instrument:struct<assetType:string,symbol:string>>>>>")
ORDERS_SCHEMA = ("array<struct<orderId:bigint,quantity:double,filledQuantity:double,cancelable:boolean,"
                 "editable:boolean,status:string,enteredTime:string,orderLegCollection:array<struct<"
                 "instruction:string,quantity:double,instrument:struct<symbol:string,assetType:string>>>>>")


def latest_payloads(payloads: DataFrame, feed: str) -> DataFrame:
    """The most recent payload per key of one feed."""
    return latest_per_key(payloads.where(F.col("feed") == feed), ["key"], LATEST)


def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def naive_utc_from_instant(instant: Column) -> Column:
    """Naive UTC wall-clock time of an instant, whatever the session time zone: the
    instant's microseconds since the epoch added to the naive epoch."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch_ntz())


def utc_naive(text: Column, fmt: str | None = None) -> Column:
    """Parse an ISO-8601 instant with its offset and keep it as naive UTC."""
    instant = F.try_to_timestamp(text, F.lit(fmt)) if fmt else F.try_to_timestamp(text)
    return naive_utc_from_instant(instant)


def iso_date(text: Column) -> Column:
    """A date written as year, month and day; null for any other text."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))


def trimmed(body: Column) -> Column:
    return F.regexp_replace(body, r"^\s+|\s+$", "")


def is_complete(body: Column, html: bool | Column = False) -> Column:
    """Whether a body is a whole JSON list or object or, where ``html`` holds, a whole page.

    Inside a list of its own a body is one element exactly if nothing is missing or left over.
    """
    body = trimmed(body)
    json = body.rlike(r"^[\[{]") & (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
    page = F.lower(F.right(body, F.lit(7))) == "</html>"
    return F.coalesce(json | (F.lit(html) if isinstance(html, bool) else html) & page, F.lit(False))


def earnings_rows(p: DataFrame) -> DataFrame:
    parsed = p.select("payload_id", "fetched_at",
                      F.explode(F.from_json("body", EARNINGS_SCHEMA)).alias("e"))
    return parsed.select(
        "payload_id", "fetched_at",
        F.upper(F.trim("e.ticker")).alias("symbol"),
        utc_naive(F.col("e.startdatetime")).alias("earnings_date"),
        F.col("e.epsestimate").alias("eps_estimate"), F.col("e.epsactual").alias("eps_actual"),
        F.col("e.epssurprisepct").alias("eps_surprise"),
    ).where(F.col("symbol").isNotNull() & (F.col("symbol") != "") & F.col("earnings_date").isNotNull())


def flatten_earnings(payloads: DataFrame) -> DataFrame:
    """One row per calendar event; the latest payload wins per (symbol, time)."""
    rows = earnings_rows(payloads.where(F.col("feed") == "earnings_calendar"))
    best = rows.groupBy("symbol", "earnings_date").agg(
        F.max_by(F.struct("eps_estimate", "eps_actual", "eps_surprise"),
                 F.struct(*LATEST)).alias("v"))
    return best.select("symbol", "earnings_date", "v.eps_estimate", "v.eps_actual", "v.eps_surprise")


def payload_health(payloads: DataFrame, feed: str, schema: str) -> DataFrame:
    """Count of payloads of a feed, and of those skipped as unreadable (invalid or empty)."""
    p = payloads.where(F.col("feed") == feed)
    bad = F.from_json("body", schema).isNull()
    return p.agg(F.lit(feed).alias("feed"), F.count(F.lit(1)).alias("payloads"),
                 F.count_if(bad).alias("skipped"))


def fundamental_rows(p: DataFrame) -> DataFrame:
    past = F.from_json("body", STATEMENT_SCHEMA)["data"]["analysis"]["data"]["extended"]["data"][
        "raw_data"]["data"]["past"]
    rows = p.select(F.col("key").alias("symbol"), "fetched_at", "payload_id",
                    F.explode(past).alias("epoch_ms", "fields"))
    return rows.select(
        "symbol", "fetched_at", "payload_id",
        F.to_date(F.timestamp_add("MILLISECOND", F.col("epoch_ms").try_cast("long"), epoch_ntz())).alias("quarter"),
        *[F.try_element_at("fields", F.lit(k))["value"].alias(col) for k, col in FUNDAMENTAL_KEYS.items()],
    ).where(F.col("quarter").isNotNull())


def flatten_fundamentals(payloads: DataFrame) -> DataFrame:
    """One row per symbol and quarter end with the 29 renamed statement metrics."""
    rows = fundamental_rows(payloads.where(F.col("feed") == "fundamentals"))
    metrics = list(FUNDAMENTAL_KEYS.values())
    best = rows.groupBy("symbol", "quarter").agg(F.max_by(F.struct(*metrics), F.struct(*LATEST)).alias("m"))
    return best.select("symbol", "quarter", *[F.col(f"m.{c}").alias(c) for c in metrics])


def search_rows(p: DataFrame) -> DataFrame:
    return p.select(*LATEST, F.col("key").alias("symbol"), F.get_json_object("body", "$[0].url").alias("url"),
                    F.get_json_object("body", "$[0].value").alias("value"))


def resolve_symbols(payloads: DataFrame, field: str = "url") -> DataFrame:
    """The ``url`` or ``value`` of the first search hit per symbol; null when nothing was found."""
    return search_rows(latest_payloads(payloads, "symbol_search")).select("symbol", field)


def rating_rows(p: DataFrame) -> DataFrame:
    base = "$.portfolioHoldingData.bestAnalystConsensus"
    targets = F.from_json(F.get_json_object("body", "$.ptConsensus"), "array<struct<priceTarget:double>>")
    return p.select(
        *LATEST, F.col("key").alias("symbol"),
        F.get_json_object("body", f"{base}.consensus").alias("consensus"),
        F.get_json_object("body", f"{base}.distribution.buy").try_cast("int").alias("buys"),
        F.get_json_object("body", f"{base}.distribution.hold").try_cast("int").alias("hold"),
        F.get_json_object("body", f"{base}.distribution.sell").try_cast("int").alias("sells"),
        F.try_element_at(targets, F.lit(-1))["priceTarget"].alias("target"),
    )


def sentiment_rows(p: DataFrame) -> DataFrame:
    return p.select(*LATEST, F.col("key").alias("symbol"),
                    F.get_json_object("body", "$.sentiment.bullishPercent").try_cast("double").alias("sentiment"))


def flatten_ratings(payloads: DataFrame) -> DataFrame:
    """Consensus, vote counts, the last price target and the bullish share per symbol."""
    ratings, sentiment = rating_rows(latest_payloads(payloads, "ratings")), sentiment_rows(latest_payloads(payloads, "sentiment"))
    return ratings.drop(*LATEST).join(sentiment.drop(*LATEST), "symbol", "left")


RATIO_FEEDS = ("weekly_pe_ratio", "weekly_price_to_book_value")


def ratio_rows(p: DataFrame, limit: int = 300) -> DataFrame:
    series = F.coalesce(*[F.when(F.col("feed") == feed, F.get_json_object("body", f"$.{feed}")) for feed in RATIO_FEEDS])
    # Parsed in a step before the explode, so once per payload and not once per entry.
    parsed = p.where(F.size(F.json_object_keys("body")) > 1).select(
        *LATEST, F.col("key").alias("symbol"), F.regexp_replace("feed", "^weekly_", "").alias("ratio"),
        F.from_json(series, "map<string,double>").alias("_values"), F.json_object_keys(series).alias("_dates"))
    rows = parsed.select(*LATEST, "symbol", "ratio", "_values", F.posexplode("_dates").alias("_pos", "_date"))
    return (rows.where(F.col("_pos") < limit)
            .select(*LATEST, "symbol", "ratio", iso_date(F.col("_date")).alias("date"),
                    F.try_element_at("_values", F.col("_date")).alias("value")))


def flatten_ratio_series(payloads: DataFrame, limit: int = 300) -> DataFrame:
    """First ``limit`` (date, value) entries in document order of each symbol's latest readable ratio map."""
    p = payloads.where(F.col("feed").isin(*RATIO_FEEDS) & is_complete(F.col("body")) & (F.size(F.json_object_keys("body")) > 1))
    return ratio_rows(latest_per_key(p, ["key", "feed"], LATEST), limit).drop(*LATEST)


def quote_rows(p: DataFrame) -> DataFrame:
    rows = p.select("fetched_at", "payload_id",
                    F.explode(F.from_json("body", "map<string,string>")).alias("symbol", "entry"))
    return rows.select("symbol", F.to_date("fetched_at").alias("quote_date"), "fetched_at", "payload_id",
                       F.get_json_object("entry", "$.regularMarketPrice").try_cast("double").alias("stock_price"))


def flatten_quotes(payloads: DataFrame) -> DataFrame:
    """Stock price per symbol and day; error entries and entries without a price give null."""
    rows = quote_rows(payloads.where(F.col("feed") == "quotes"))
    best = rows.groupBy("symbol", "quote_date").agg(F.max_by("stock_price", F.struct(*LATEST)).alias("stock_price"))
    return best


def position_rows(p: DataFrame) -> DataFrame:
    pos = F.from_json("body", POSITIONS_SCHEMA)["securitiesAccount"]["positions"]
    rows = p.select(*LATEST, F.col("key").alias("account_id"), F.explode(pos).alias("p"))
    return rows.select(*LATEST, "account_id", F.col("p.instrument.symbol").alias("symbol"),
                       F.col("p.instrument.assetType").alias("asset_type"),
                       F.col("p.longQuantity").alias("long_quantity"),
                       F.col("p.shortQuantity").alias("short_quantity"),
                       F.col("p.averagePrice").alias("average_price"),
                       F.col("p.marketValue").alias("market_value"))


def flatten_positions(payloads: DataFrame) -> DataFrame:
    """One row per account position with the instrument fields lifted to the top."""
    return position_rows(latest_payloads(payloads, "account")).drop(*LATEST)


def balance_rows(p: DataFrame) -> DataFrame:
    def num(path: str) -> Column:
        return F.get_json_object("body", f"$.securitiesAccount.{path}").try_cast("double")

    return p.select(
        *LATEST, F.col("key").alias("account_id"),
        num("initialBalances.cashAvailableForTrading").alias("initial_cash"),
        num("initialBalances.accountValue").alias("initial_value"),
        num("currentBalances.cashAvailableForTrading").alias("current_cash"),
        (num("currentBalances.cashAvailableForTrading") + num("currentBalances.longMarketValue")).alias("current_value"),
        num("projectedBalances.cashAvailableForTrading").alias("projected_cash"),
    )


def account_balances(payloads: DataFrame) -> DataFrame:
    """Initial, current and projected cash and value per account."""
    return balance_rows(latest_payloads(payloads, "account")).drop(*LATEST)


def order_rows(p: DataFrame) -> DataFrame:
    orders = p.select(*LATEST, F.col("key").alias("account_id"), F.explode(F.from_json("body", ORDERS_SCHEMA)).alias("o"))
    legs = orders.select(*LATEST, "account_id", "o", F.posexplode("o.orderLegCollection").alias("leg_index", "leg"))
    return legs.select(
        *LATEST, "account_id", F.col("o.orderId").alias("order_id"), F.col("leg_index").cast("int"),
        F.col("o.quantity").alias("order_quantity"), F.col("o.filledQuantity").alias("filled_quantity"),
        F.col("o.cancelable").alias("cancelable"), F.col("o.editable").alias("editable"),
        F.col("o.status").alias("status"),
        utc_naive(F.col("o.enteredTime"), "yyyy-MM-dd'T'HH:mm:ssZ").alias("entered_time"),
        F.col("leg.instruction").alias("instruction"), F.col("leg.quantity").alias("leg_quantity"),
        F.col("leg.instrument.symbol").alias("symbol"), F.col("leg.instrument.assetType").alias("asset_type"))


def flatten_orders(payloads: DataFrame) -> DataFrame:
    """One row per order leg, with order fields and the entry time as naive UTC."""
    return order_rows(latest_payloads(payloads, "orders")).drop(*LATEST)


def decode_entities(text: Column) -> Column:
    """Decode the HTML entities a screener page uses."""
    out = text
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&#x27;", "'"),
                         ("&nbsp;", " "), ("&amp;", "&")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


ROW_PATTERN = r'(?s)<tr[^>]*class="(?:table-dark-row-cp|table-light-row-cp)"[^>]*>(.*?)</tr>'
LINK_PATTERN = r"(?s)<a[^>]*>(.*?)</a>"


def screener_rows(p: DataFrame) -> DataFrame:
    rows = p.select("fetched_at", "payload_id",
                    F.explode(F.regexp_extract_all("body", F.lit(ROW_PATTERN), 1)).alias("row"))
    rows = rows.select("fetched_at", "payload_id",
                       F.transform(F.regexp_extract_all("row", F.lit(LINK_PATTERN), 1), decode_entities).alias("links"))
    return rows.where(F.size("links") >= 7).select(
        "fetched_at", "payload_id", F.col("links")[1].alias("symbol"), F.col("links")[2].alias("description"),
        F.col("links")[3].alias("industry"), F.col("links")[4].alias("sector"),
        F.col("links")[6].alias("market_cap"))


def universe_from_pages(payloads: DataFrame) -> DataFrame:
    """Screener table rows to (symbol, description, industry, sector, market cap text)."""
    rows = screener_rows(payloads.where(F.col("feed") == "screener"))
    best = rows.groupBy("symbol").agg(F.max_by(F.struct("description", "industry", "sector", "market_cap"),
                                               F.struct(*LATEST)).alias("u"))
    return best.select("symbol", "u.*")


def earnings_from_pages(payloads: DataFrame) -> DataFrame:
    """Symbols listed on each day's landed earnings calendar, once per ``symbol, earnings_date``.

    A JSON list gives its tickers and a whole HTML page its link texts. Truncated and other
    bodies, and keys that are no date, give nothing.
    """
    p = payloads.where(F.col("feed") == "earnings_calendar").select(iso_date(F.col("key")).alias("earnings_date"),
                                                                    trimmed(F.col("body")).alias("body"))
    p = p.where(F.col("earnings_date").isNotNull() & is_complete(F.col("body"), html=True))
    tickers = F.transform(F.from_json("body", EARNINGS_SCHEMA), lambda e: e["ticker"])
    links = F.transform(F.regexp_extract_all("body", F.lit(LINK_PATTERN), 1), decode_entities)
    names = F.when(F.col("body").startswith("["), tickers).when(~F.col("body").startswith("{"), links)
    symbol = F.upper(trimmed(F.col("symbol")))
    return (p.select("earnings_date", F.explode(names).alias("symbol")).select(symbol.alias("symbol"), "earnings_date")
            .where("symbol <> ''").distinct())


# Per kind of table: the feeds that fill it and the function that flattens their payloads.
KINDS = {
    "earnings": (("earnings_calendar",), earnings_rows), "fundamentals": (("fundamentals",), fundamental_rows),
    "searches": (("symbol_search",), search_rows), "ratings": (("ratings",), rating_rows),
    "sentiment": (("sentiment",), sentiment_rows), "ratios": (RATIO_FEEDS, ratio_rows), "quotes": (("quotes",), quote_rows),
    "positions": (("account",), position_rows), "balances": (("account",), balance_rows), "orders": (("orders",), order_rows),
    "screener": (("screener",), screener_rows),
}


def body_kind() -> Column:
    """``empty``, ``not_found``, ``readable`` or ``broken``."""
    body = trimmed(F.col("body"))
    return (F.when(F.coalesce(body, F.lit("")) == "", "empty").when(body == "not found", "not_found")
            .when(is_complete(body, F.col("feed") == "screener"), "readable").otherwise("broken"))
