"""Table upkeep: schema-checked loads, stamps, CSV output and the incremental load."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import assert_frames_match, run_sql
from pyspark.sql import functions as F

from signalyard.plans import ingest
from signalyard.sources import io
from signalyard.sources.tables import SCHEMAS, Tables, first_loaded_bars


def test_load_refuses_a_changed_column_set(spark, scratch):
    path = os.path.join(scratch, "t")
    base = spark.createDataFrame([("ABCDE", 1.0)], "symbol string, close double")
    first = io.load_table(base, path)
    io.load_table(base, path)
    assert io.read_latest(spark, path).count() == 2
    io.load_table(base, path, replace=True)
    assert io.read_latest(spark, path).count() == 1
    # Replacing writes a new version; the old one stays readable.
    assert spark.read.parquet(first).count() == 2
    changed = spark.createDataFrame([("ABCDE", 1.0)], "symbol string, open double")
    with pytest.raises(io.SchemaMismatch) as err:
        io.load_table(changed, path, replace=True)
    assert err.value.missing == ["close"] and err.value.extra == ["open"]
    assert io.read_latest(spark, path).count() == 1


def test_stamp_rows_is_deterministic_and_separated(spark):
    df = spark.createDataFrame([("AB", "C"), ("A", "BC")], "a string, b string")
    out = io.stamp_rows(df, ["a", "b"], "2027-01-08 10:00:00").collect()
    assert out[0].id != out[1].id
    assert out[0].upload_datetime == dt.datetime(2027, 1, 8, 10)


def test_csv_round_trip_keeps_commas(spark, scratch):
    path = os.path.join(scratch, "screen")
    df = spark.createDataFrame([("ABCDE", "Ember, Labs", 1.5)], "symbol string, description string, price double")
    folder = io.write_csv(df, path)
    back = spark.read.schema(df.schema).option("header", True).csv(folder).collect()
    assert back[0].description == "Ember, Labs" and back[0].price == 1.5


def test_incremental_earnings_load(spark):
    stored = spark.createDataFrame(
        [("ABCDE", dt.datetime(2026, 10, 1, 12), 1.0, None, None),
         ("ABCDE", dt.datetime(2026, 10, 1, 12), 1.0, None, None)],
        "symbol string, earnings_date timestamp_ntz, eps_estimate double, eps_actual double, eps_surprise double")
    incoming = spark.createDataFrame(
        [("ABCDE", dt.datetime(2027, 1, 20, 21), 1.1, None, None),
         ("FGHIJ", dt.datetime(2027, 1, 21, 12), 0.4, None, None),
         ("ZZZZZ", dt.datetime(2027, 1, 21, 12), 0.4, None, None)], stored.schema)
    universe = spark.createDataFrame([("ABCDE",), (" fghij",)], "symbol string")
    out = io.append_new_symbols(stored, incoming, universe).collect()
    assert sorted((r.symbol, r.source) for r in out) == [("ABCDE", "stored"), ("ABCDE", "stored"),
                                                          ("FGHIJ", "incoming")]


def test_last_business_day(spark):
    days = {"2027-01-11": "2027-01-08", "2027-01-10": "2027-01-08", "2027-01-08": "2027-01-07"}
    for as_of, want in days.items():
        got = spark.range(1).select(io.last_business_day(as_of).alias("d")).first().d
        assert str(got) == want


def test_table_from_catalog(spark, scratch):
    # A made-up catalog of two tables.
    catalog = spark.createDataFrame(
        [("bars", "symbol", "string"), ("bars", "date", "date"), ("bars", "close", "float"),
         ("bars", "upload_datetime", "datetime"), ("universe", "symbol", "string")],
        "table_name string, column_name string, data_type string")
    path = os.path.join(scratch, "bars")
    folder = io.table_from_catalog(spark, catalog, "bars", path)
    made = spark.read.parquet(folder)
    assert made.count() == 0
    assert [(f.name, f.dataType.simpleString()) for f in made.schema.fields] == [
        ("symbol", "string"), ("date", "date"), ("close", "double"), ("upload_datetime", "timestamp_ntz")]
    with pytest.raises(io.TableExists):
        io.table_from_catalog(spark, catalog, "bars", path)
    io.table_from_catalog(spark, catalog, "bars", path, replace=True)
    with pytest.raises(KeyError):
        io.table_from_catalog(spark, catalog, "orders", os.path.join(scratch, "orders"))


def test_ingest_bars_keeps_universe_symbols_from_start(spark, sf0001):
    from pyspark.sql import functions as F

    from signalyard.sources.tables import Tables, ingest_bars

    t = Tables(spark, sf0001)
    universe = t.read("stock_universe", ["symbol"])
    out = ingest_bars(t.raw_bars(), universe, start="2024-01-01")
    assert out.where(F.col("date") < "2024-01-01").count() == 0
    assert out.join(universe, "symbol", "left_anti").count() == 0
    assert out.count() == out.select("symbol", "date").distinct().count() > 0


def test_first_load_of_each_bar_wins(spark):
    nan = float("nan")
    raw = spark.createDataFrame(
        [("A", 1, 5.0, 2), ("A", 1, nan, 1), ("A", 1, nan, 1), ("B", 1, 7.0, 3), ("A", 2, 8.0, 9)],
        "symbol string, date int, close double, upload_datetime int")
    assert sorted(map(tuple, first_loaded_bars(raw).collect())) == [("A", 1, None, 1), ("A", 2, 8.0, 9), ("B", 1, 7.0, 3)]


def test_universe_bars_are_stamped_into_a_typed_table(spark, odd):
    got = ingest.universe_bar_load(spark, odd, "2027-01-08 01:02:03")
    universe = {r.symbol for r in Tables(spark, odd).universe().collect()}
    clean = Tables(spark, odd).bars().where(F.col("symbol").isin(*universe) & (F.col("date") >= "2016-01-01"))
    assert {f.name: f.dataType for f in got.schema} == {f.name: f.dataType for f in SCHEMAS["price_bars"].fields}
    assert got.drop("id", "upload_datetime").exceptAll(clean).isEmpty() and got.count() == clean.count() > 0
    marks = got.agg(F.countDistinct("id").alias("ids"), F.min("upload_datetime").alias("a"), F.max("upload_datetime").alias("b")).first()
    assert marks.ids == got.count() and str(marks.a) == str(marks.b) == "2027-01-08 01:02:03"


def test_earnings_load_keeps_stored_symbols_and_adds_new_ones(spark, odd):
    got = ingest.earnings_incremental_load(spark, odd)
    stored = Tables(spark, odd).earnings()
    assert got.where("source = 'stored'").count() == stored.count()
    assert got.where("source = 'incoming'").join(stored, "symbol", "left_semi").isEmpty()


def test_gaps_equal_reference_sql(spark, sf001, odd):
    for root in (sf001, odd):
        got = ingest.bar_gaps(spark, root).toPandas()
        assert len(got) > 0
        assert_frames_match(got, run_sql(root, ingest.BAR_GAPS_SQL), ["symbol", "first_missing"])


def test_days_without_trading_neither_fill_nor_split_a_gap(spark):
    day = lambda n: dt.date(2026, 1, n)
    rows = [("F", n) for n in (1, 2, 3, 6, 7, 8)] + [("A", n) for n in (1, 4, 7)] + [("B", n) for n in (5, 7, 9)] + [("C", 2)]
    bars = spark.createDataFrame([(s, day(n)) for s, n in rows], "symbol string, date date")
    funds = spark.createDataFrame([("F",), ("G",)], "symbol string")
    got = {tuple(r) for r in io.bar_gaps(bars, funds).collect()}
    assert got == {("A", day(2), day(6), 3), ("B", day(6), day(6), 1), ("B", day(8), day(8), 1)}
