"""Jobs that land payloads as tables, keep the bar table healthy, and screen options."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import holdings
from signalyard.operators import options as op
from signalyard.plans.indicators import CLEAN_BARS_CTE
from signalyard.session import shared_folder
from signalyard.sources import io, payloads, tables
from signalyard.sources.tables import BAR_VALUES, SCHEMAS, Tables

AS_OF_OPTIONS = "2026-12-31"
AS_OF_STALE = "2027-01-08"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a job's result as a table under the shared folder and reads it from there."""
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    io.load_table(df, path, replace=True)
    return io.read_latest(df.sparkSession, path)


# Payload flattening ---------------------------------------------------------------------

def earnings_flatten(spark: SparkSession, root: str) -> DataFrame:
    return payloads.flatten_earnings(Tables(spark, root).payloads("earnings_calendar"))


def earnings_payload_health(spark: SparkSession, root: str) -> DataFrame:
    """How many earnings-calendar payloads were read and how many were skipped as bad."""
    return payloads.payload_health(Tables(spark, root).payloads("earnings_calendar"), "earnings_calendar",
                                   payloads.EARNINGS_SCHEMA)


def fundamentals_flatten(spark: SparkSession, root: str) -> DataFrame:
    return payloads.flatten_fundamentals(Tables(spark, root).payloads("fundamentals"))


def symbol_resolution(spark: SparkSession, root: str) -> DataFrame:
    return payloads.resolve_symbols(Tables(spark, root).payloads("symbol_search"))


def ratings_flatten(spark: SparkSession, root: str) -> DataFrame:
    return payloads.flatten_ratings(Tables(spark, root).payloads("ratings", "sentiment"))


def ratio_series_flatten(spark: SparkSession, root: str) -> DataFrame:
    return payloads.flatten_ratio_series(Tables(spark, root).payloads("weekly_pe_ratio", "weekly_price_to_book_value"))


def quotes_flatten(spark: SparkSession, root: str) -> DataFrame:
    return payloads.flatten_quotes(Tables(spark, root).payloads("quotes"))


def positions_flatten(spark: SparkSession, root: str) -> DataFrame:
    return payloads.flatten_positions(Tables(spark, root).payloads("account"))


def holdings_report(spark: SparkSession, root: str) -> DataFrame:
    """Every account position at its latest quote, with gain, weight, industry and next release."""
    t = Tables(spark, root)
    return holdings.holdings_report(payloads.flatten_positions(t.payloads("account")), _prices(t), t.universe(), t.earnings())


def account_balances(spark: SparkSession, root: str) -> DataFrame:
    return payloads.account_balances(Tables(spark, root).payloads("account"))


def orders_flatten(spark: SparkSession, root: str) -> DataFrame:
    return payloads.flatten_orders(Tables(spark, root).payloads("orders"))


def universe_from_screener(spark: SparkSession, root: str) -> DataFrame:
    return payloads.universe_from_pages(Tables(spark, root).payloads("screener"))


def earnings_from_pages(spark: SparkSession, root: str) -> DataFrame:
    return payloads.earnings_from_pages(Tables(spark, root).payloads("earnings_calendar"))


def earnings_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Stored earnings plus flattened incoming events for universe symbols not yet stored, as a new table."""
    t = Tables(spark, root)
    incoming = payloads.flatten_earnings(t.payloads("earnings_calendar"))
    return stored(io.append_new_symbols(t.earnings(), incoming, t.read("stock_universe", ["symbol"])), "earnings")


# Bar table upkeep -----------------------------------------------------------------------

def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """The landed bars with one final version per symbol and day, written as the table that replaces them."""
    return stored(Tables(spark, root).bars(), "clean-bars")


def universe_bar_load(spark: SparkSession, root: str, loaded_at: str = "2027-01-08 00:00:00") -> DataFrame:
    """Bars of universe symbols since 2016, stamped with a key and load time, in a table made from its catalog."""
    t = Tables(spark, root)
    kinds = {"string": "string", "date": "date", "double": "float", "timestamp_ntz": "datetime"}
    catalog = spark.createDataFrame([("bars", f.name, kinds[f.dataType.typeName()]) for f in SCHEMAS["price_bars"].fields],
                                    "table_name string, column_name string, data_type string").coalesce(1)
    path = f"{shared_folder(spark).rstrip('/')}/universe-bars-{uuid.uuid4().hex}"
    io.table_from_catalog(spark, catalog, "bars", path)
    io.load_table(io.stamp_rows(tables.ingest_bars(t.raw_bars(), t.universe()), ["symbol", "date"], loaded_at), path)
    return io.read_latest(spark, path)


def first_loaded_bars(spark: SparkSession, root: str) -> DataFrame:
    """The landed bar table without later loads, written as the table that replaces it."""
    return stored(tables.first_loaded_bars(Tables(spark, root).raw_bars()), "first-loaded-bars")


def bar_constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = Tables(spark, root).raw_bars()
    columns = [f.name for f in SCHEMAS["price_bars"].fields]
    return io.constraint_violations(raw, not_null=columns, unique=["id"], primary_key=["id"])


def duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    return io.duplicate_audit(Tables(spark, root).raw_bars(), "id")


def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    return io.date_coverage(Tables(spark, root).bars([]))


def bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The holes in each symbol's price history, to be loaded again."""
    t = Tables(spark, root)
    return io.bar_gaps(t.bars([]), t.benchmarks())


def stale_symbols(spark: SparkSession, root: str, as_of: str = AS_OF_STALE) -> DataFrame:
    return io.stale_symbols(Tables(spark, root).read("price_bars", ["symbol", "date"]), as_of)


def load_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    raw = Tables(spark, root).read("price_bars", ["upload_datetime", "date"])
    return raw.agg(F.max("upload_datetime").alias("max_upload"), F.max("date").alias("max_date"))


def stamped_bars(spark: SparkSession, root: str, loaded_at: str) -> DataFrame:
    """Clean bars stamped with a load time and a key hash, ready to append to a bar table."""
    bars = Tables(spark, root).bars()
    return io.stamp_rows(bars, ["symbol", "date"], loaded_at).select("symbol", "date", *BAR_VALUES, "id",
                                                                     "upload_datetime")


# Earnings straddle screen ----------------------------------------------------------------

def _prices(t: Tables) -> DataFrame:
    return payloads.flatten_quotes(t.payloads("quotes"))


def earnings_candidates(spark: SparkSession, root: str, as_of: str = AS_OF_OPTIONS) -> DataFrame:
    t = Tables(spark, root)
    return op.earnings_candidates(t.earnings(), _prices(t), as_of)


def nearest_strikes(spark: SparkSession, root: str, as_of: str = AS_OF_OPTIONS) -> DataFrame:
    chain = op.chain_as_of(Tables(spark, root).options(), as_of)
    return op.nearest_strikes(chain).select("symbol", "expiration", "option_type", "strike", "in_the_money",
                                            "bid", "ask", "open_interest")


def _bracketing(t: Tables, as_of: str) -> DataFrame:
    strikes = op.nearest_strikes(op.chain_as_of(t.options(), as_of))
    return op.bracketing_expirations(strikes, op.earnings_candidates(t.earnings(), _prices(t), as_of))


def bracketing_expirations(spark: SparkSession, root: str, as_of: str = AS_OF_OPTIONS) -> DataFrame:
    out = _bracketing(Tables(spark, root), as_of)
    return out.select("symbol", "expiration", "option_type", "strike", "earnings_date", "d")


def liquid_contracts(spark: SparkSession, root: str, as_of: str = AS_OF_OPTIONS) -> DataFrame:
    t = Tables(spark, root)
    chain = op.chain_as_of(t.options(), as_of)
    px = _prices(t).where(F.col("quote_date") == F.lit(as_of).cast("date")).select("symbol", "stock_price")
    out = op.liquid_contracts(chain.join(px, "symbol"))
    return out.select("symbol", "expiration", "option_type", "strike", "bid", "ask", "open_interest",
                      "stock_price")


def straddle_screen(spark: SparkSession, root: str, as_of: str = AS_OF_OPTIONS) -> DataFrame:
    """Call and put pairs at one strike on expirations bracketing an upcoming release, as a CSV folder."""
    out = op.straddle_pairs(op.liquid_contracts(_bracketing(Tables(spark, root), as_of)))
    out = out.select("symbol", "expiration", "option_type", "strike", "bid", "ask", "open_interest",
                     "stock_price", "earnings_date", "d")
    path = io.write_csv(out, f"{shared_folder(spark).rstrip('/')}/straddles-{uuid.uuid4().hex}")
    return spark.read.schema(out.schema).csv(path, header=True)


# Reference SQL (DuckDB, over views named like the tables) -------------------------------

DATE_COVERAGE_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS bars
FROM clean_bars GROUP BY symbol ORDER BY last_date, symbol"""

BAR_GAPS_SQL = """WITH bars AS (SELECT DISTINCT symbol, date FROM price_bars), days AS (
  SELECT date, row_number() OVER (ORDER BY date) AS i FROM bars
  WHERE symbol IN (SELECT symbol FROM benchmark_list)
  GROUP BY date HAVING count(*) >= (SELECT count(*) / 2 FROM benchmark_list)), missing AS (
  SELECT s.symbol, d.date, d.i - row_number() OVER (PARTITION BY s.symbol ORDER BY d.i) AS run
  FROM (SELECT symbol, min(date) AS a, max(date) AS z FROM bars GROUP BY symbol) s
  JOIN days d ON d.date BETWEEN s.a AND s.z ANTI JOIN bars b ON b.symbol = s.symbol AND b.date = d.date)
SELECT symbol, min(date) AS first_missing, max(date) AS last_missing, count(*) AS missing_days
FROM missing GROUP BY symbol, run"""

STALE_SYMBOLS_SQL = f"""WITH d AS (SELECT DATE '{AS_OF_STALE}' AS as_of), b AS (
  SELECT CASE isodow(as_of) WHEN 1 THEN as_of - 3 WHEN 7 THEN as_of - 2 ELSE as_of - 1 END AS bday FROM d)
SELECT symbol, max(date) AS last_date, (SELECT bday FROM b) AS last_business_day
FROM price_bars GROUP BY symbol HAVING max(date) < (SELECT bday FROM b)"""

LOAD_HIGH_WATER_MARK_SQL = """SELECT max(upload_datetime) AS max_upload, max(date) AS max_date FROM price_bars"""

_BAR_COLUMNS = [f.name for f in SCHEMAS["price_bars"].fields]

DUPLICATE_AUDIT_SQL = f"""SELECT {", ".join(_BAR_COLUMNS)}, id_count, same_count FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS id_count,
    count(*) OVER (PARTITION BY {", ".join(_BAR_COLUMNS)}) AS same_count
  FROM price_bars) t
WHERE id_count = 2"""


def _missing_sql(c: str) -> str:
    if c in BAR_VALUES:
        return f"({c} IS NULL OR lower(CAST({c} AS VARCHAR)) LIKE '%nan')"
    return f"{c} IS NULL"


BAR_CONSTRAINT_AUDIT_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE {_missing_sql(c)}) AS violations "
     f"FROM price_bars" for c in _BAR_COLUMNS]
    + ["SELECT 'id', 'unique', coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM price_bars "
       "WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) r",
       "SELECT 'id', 'primary_key', coalesce((SELECT sum(n) FROM (SELECT id, count(*) AS n FROM price_bars "
       "WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) r), 0) + "
       "(SELECT count(*) FROM price_bars WHERE id IS NULL)"])

CHAIN_CTE = f"""snap AS (
  SELECT *, CAST(quote_time AS DATE) AS snapshot_date FROM option_quotes
  WHERE CAST(quote_time AS DATE) <= DATE '{AS_OF_OPTIONS}'), latest_day AS (
  SELECT symbol, max(snapshot_date) AS snapshot_date FROM snap GROUP BY symbol), chain AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.symbol, expiration, option_type, strike
                                   ORDER BY quote_time DESC, quote_id DESC) AS rk
    FROM snap s JOIN latest_day l ON l.symbol = s.symbol AND l.snapshot_date = s.snapshot_date) c WHERE rk = 1)"""

NEAREST_STRIKES_SQL = f"""WITH {CHAIN_CTE}, ranked AS (
  SELECT *, rank() OVER (PARTITION BY symbol, expiration, option_type, in_the_money ORDER BY
      CASE WHEN (option_type = 'calls' AND in_the_money) OR (option_type = 'puts' AND NOT in_the_money)
           THEN -strike ELSE strike END)
    + (count(*) OVER (PARTITION BY symbol, expiration, option_type, in_the_money, strike) - 1) / 2.0 AS rk
  FROM chain)
SELECT symbol, expiration, option_type, strike, in_the_money, bid, ask, open_interest FROM ranked WHERE rk <= 2"""

HOLDINGS_SQL = """WITH q AS (
  SELECT symbol, arg_max(stock_price, quote_date) FILTER (WHERE stock_price IS NOT NULL) AS price FROM quotes GROUP BY symbol), p AS (
  SELECT p.*, coalesce(long_quantity, 0) - coalesce(short_quantity, 0) AS quantity, q.price
  FROM positions p LEFT JOIN q USING (symbol))
SELECT account_id, symbol, quantity, price, quantity * price AS value,
  CASE WHEN average_price <> 0 THEN price / average_price - 1 END AS gain,
  quantity * price / nullif(sum(quantity * price) OVER (PARTITION BY account_id), 0) AS weight, u.industry,
  (SELECT min(CAST(earnings_date AS DATE)) FROM earnings_dates e
   WHERE e.symbol = p.symbol AND CAST(earnings_date AS DATE) >= (SELECT max(quote_date) FROM quotes)) AS next_earnings
FROM p LEFT JOIN universe u USING (symbol)"""
