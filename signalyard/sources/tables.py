"""Typed readers for the stored tables, and the two cleaned dimensions every
job starts from: ``clean_bars`` (one final bar per symbol and day) and
``universe_clean`` (one current screener row per symbol).

Every table is read with a fixed schema, so a drifted file fails loudly at
the scan instead of deep inside a job, and Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAR_VALUES = ["open", "high", "low", "close", "adjclose", "volume", "dividends", "splits"]

# The 29 statement metrics of a quarterly report, in stored column order.
FUNDAMENTAL_METRICS = [
    "accounts_payable", "basic_eps_ttm", "beta_5yr", "capex_ttm", "cash_st_investments",
    "ebit_ttm", "ebitda_ttm", "ebt_ttm", "g_a_expense_ttm", "gross_profit_ttm",
    "income_tax_ttm", "interest_exp_ttm", "inventory", "levered_fcf_ttm", "long_term_debt",
    "net_financing_cf_ttm", "net_income_ttm", "net_investing_cf_ttm", "net_oper_cf_ttm",
    "net_property_plant_equip", "pre_tax_income", "short_term_debt", "total_assets",
    "total_current_assets", "total_current_liabilities", "total_equity", "total_liabilities",
    "total_receivables", "total_revenue_ttm",
]

SCHEMAS: dict[str, T.StructType] = {
    "price_bars": T.StructType(
        [T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType())]
        + [T.StructField(c, T.DoubleType()) for c in BAR_VALUES]
        + [T.StructField("id", T.StringType()),
           T.StructField("upload_datetime", T.TimestampNTZType())]),
    "option_quotes": T.StructType([
        T.StructField("quote_id", T.LongType()), T.StructField("symbol", T.StringType()),
        T.StructField("quote_time", T.TimestampNTZType()),
        T.StructField("expiration", T.DateType()), T.StructField("option_type", T.StringType()),
        T.StructField("strike", T.DoubleType()), T.StructField("in_the_money", T.BooleanType()),
        T.StructField("bid", T.DoubleType()), T.StructField("ask", T.DoubleType()),
        T.StructField("last_price", T.DoubleType()), T.StructField("volume", T.LongType()),
        T.StructField("open_interest", T.LongType()),
        T.StructField("implied_volatility", T.DoubleType())]),
    "stock_universe": T.StructType([
        T.StructField(c, T.StringType()) for c in
        ["symbol", "description", "industry", "sector", "market_cap", "id"]]
        + [T.StructField("upload_datetime", T.TimestampNTZType())]),
    "earnings_dates": T.StructType([
        T.StructField("symbol", T.StringType()),
        T.StructField("earnings_date", T.TimestampNTZType()),
        T.StructField("eps_estimate", T.DoubleType()), T.StructField("eps_actual", T.DoubleType()),
        T.StructField("eps_surprise", T.DoubleType()), T.StructField("time_type", T.StringType())]),
    "quarterly_reports": T.StructType(
        [T.StructField("symbol", T.StringType()), T.StructField("quarter", T.DateType())]
        + [T.StructField(c, T.DoubleType()) for c in FUNDAMENTAL_METRICS]),
    "analyst_ratings": T.StructType([
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("consensus", T.StringType()), T.StructField("buys", T.IntegerType()),
        T.StructField("hold", T.IntegerType()), T.StructField("sells", T.IntegerType()),
        T.StructField("target", T.DoubleType()), T.StructField("sentiment", T.DoubleType())]),
    "landed_payloads": T.StructType([
        T.StructField("payload_id", T.LongType()), T.StructField("feed", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType())]),
    "benchmark_list": T.StructType([
        T.StructField("symbol", T.StringType()), T.StructField("description", T.StringType()),
        T.StructField("industry", T.StringType())]),
}

CLEAN_BAR_COLUMNS = ["symbol", "date"] + BAR_VALUES


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan ``{root}/{name}.parquet`` with its fixed schema, optionally only some columns."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def null_if_nan(column: str | Column) -> Column:
    """NaN is a missing value here; Spark compares NaN as larger than any number."""
    c = F.col(column) if isinstance(column, str) else column
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_bars(raw: DataFrame, values: list[str] | None = None) -> DataFrame:
    """One final version per (symbol, date): the load with the greatest upload time.

    A groupBy with ``max_by`` combines repeated loads map-side before the
    shuffle, so a bar restated many times costs one row per task, not one per
    load.  Loads sharing the winning upload time are exact copies.  Pass
    ``values`` to carry (and scan) only those bar columns.
    """
    cols = list(BAR_VALUES if values is None else values)
    if not cols:
        return raw.select("symbol", "date").distinct()
    latest = (raw.groupBy("symbol", "date")
              .agg(F.max_by(F.struct(*cols), "upload_datetime").alias("bar")))
    return latest.select("symbol", "date", *[null_if_nan(F.col(f"bar.{c}")).alias(c) for c in cols])


def first_loaded_bars(raw: DataFrame) -> DataFrame:
    """The first load of each (symbol, date), with every column as that load had it."""
    first = raw.groupBy("symbol", "date").agg(F.min_by(F.struct("*"), "upload_datetime").alias("bar"))
    return first.select(*[null_if_nan(F.col(f"bar.{f.name}")).alias(f.name) if f.dataType.typeName() == "double"
                          else F.col(f"bar.{f.name}") for f in raw.schema.fields])


def ingest_bars(raw: DataFrame, universe: DataFrame, start: str = "2016-01-01") -> DataFrame:
    """Typed clean bars of universe symbols from ``start`` on, ready for a replacing load."""
    bars = clean_bars(raw.where(F.col("date") >= F.lit(start).cast("date")))
    return bars.join(universe.select("symbol").distinct(), "symbol", "left_semi")


_CAP_PATTERN = r"^\s*([0-9]+(?:\.[0-9]+)?|\.[0-9]+)\s*([TBM])\s*$"


def parse_market_cap(text: Column) -> Column:
    """Market cap text such as ``2.40B`` in billions; T x1000, M x0.001, else null."""
    number = F.regexp_extract(text, _CAP_PATTERN, 1)
    unit = F.regexp_extract(text, _CAP_PATTERN, 2)
    scale = (F.when(unit == "T", F.lit(1000.0)).when(unit == "B", F.lit(1.0))
             .when(unit == "M", F.lit(0.001)))
    return F.when(number != "", number.try_cast("double") * scale)


def universe_clean(raw: DataFrame) -> DataFrame:
    """Current universe: the latest screener row per symbol, names tidied, cap parsed.

    Industry spellings are matched case-insensitively to the spelling the
    table uses most often (mixed case preferred over all-capitals), so a
    stray ``ENERGY `` joins the ``Energy`` group.
    """
    trimmed = raw.withColumn("industry", F.trim("industry")).withColumn("sector", F.trim("sector"))
    spelling = (trimmed.groupBy(F.lower("industry").alias("industry_key"), "industry")
                .agg(F.count(F.lit(1)).alias("n"))
                .groupBy("industry_key")
                .agg(F.max_by("industry", F.struct(
                    (F.col("industry") != F.upper("industry")).alias("mixed_case"),
                    F.col("n"), F.col("industry"))).alias("canonical")))
    latest = (trimmed.groupBy("symbol")
              .agg(F.max_by(F.struct("description", "industry", "sector", "market_cap"),
                            F.struct("upload_datetime", "id")).alias("u"))
              .select("symbol", "u.*"))
    return (latest.withColumn("industry_key", F.lower("industry"))
            .join(spelling, "industry_key", "left")
            .select("symbol", "description",
                    F.coalesce("canonical", "industry").alias("industry"), "sector",
                    "market_cap", parse_market_cap(F.col("market_cap")).alias("market_cap_bn")))


class Tables:
    """Lazy typed access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str, bars: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self._bars = bars

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.root, name, columns)

    def raw_bars(self) -> DataFrame:
        return self.read("price_bars")

    def bars(self, columns: list[str] | None = None) -> DataFrame:
        """Clean bars (only ``columns`` besides the key, when given), or the clean bar
        table given at construction."""
        if self._bars is not None:
            return self._bars if columns is None else self._bars.select("symbol", "date", *columns)
        if columns is None:
            return clean_bars(self.read("price_bars"))
        raw = self.read("price_bars", ["symbol", "date", "upload_datetime", *columns])
        return clean_bars(raw, list(columns))

    def universe(self) -> DataFrame:
        return universe_clean(self.read("stock_universe"))

    def benchmarks(self) -> DataFrame:
        return self.read("benchmark_list")

    def reports(self) -> DataFrame:
        return self.read("quarterly_reports")

    def earnings(self) -> DataFrame:
        return self.read("earnings_dates")

    def payloads(self, *feeds: str) -> DataFrame:
        df = self.read("landed_payloads")
        return df.where(F.col("feed").isin(*feeds)) if feeds else df

    def options(self) -> DataFrame:
        return self.read("option_quotes")

    def ratings(self) -> DataFrame:
        return self.read("analyst_ratings")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row greatest in ``order`` (for payload de-duplication)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
