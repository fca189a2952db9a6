"""Payload flattening on small landed rows built here, bad bodies included.

Every body below is made up for the test: tickers, accounts, prices and pages
are invented, and the truncated or empty bodies are deliberately corrupted.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from signalyard.sources import payloads as pl

SCHEMA = "payload_id long, feed string, key string, fetched_at timestamp_ntz, body string"
T0 = dt.datetime(2026, 12, 30, 20, 0)
T1 = dt.datetime(2026, 12, 31, 20, 0)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_earnings_flatten_skips_bad_bodies_and_keeps_latest(spark):
    events = [{"ticker": " abcde ", "startdatetime": "2027-01-20T21:00:00.000Z", "epsestimate": 0.5},
              {"ticker": "FGHIJ", "startdatetime": "2027-01-21T12:30:00.000+0000", "epsactual": 1.0},
              {"startdatetime": "2027-01-21T12:30:00.000Z"}]
    later = [{"ticker": "ABCDE", "startdatetime": "2027-01-20T21:00:00.000Z", "epsestimate": 0.7,
              "epsactual": 0.8, "epssurprisepct": 14.3}]
    rows = [(1, "earnings_calendar", "2027-01-20", T0, json.dumps(events)),
            (2, "earnings_calendar", "2027-01-20", T1, json.dumps(later)),
            (3, "earnings_calendar", "2027-01-21", T0, '[{"ticker": "KLMNO", "startdat'),
            (4, "earnings_calendar", "2027-01-22", T0, ""),
            (5, "earnings_calendar", "2027-01-23", T0, "[]")]
    out = {r.symbol: r for r in pl.flatten_earnings(frame(spark, rows)).collect()}
    assert set(out) == {"ABCDE", "FGHIJ"}
    assert out["ABCDE"].earnings_date == dt.datetime(2027, 1, 20, 21, 0)
    assert (out["ABCDE"].eps_estimate, out["ABCDE"].eps_actual) == (0.7, 0.8)
    assert out["FGHIJ"].earnings_date == dt.datetime(2027, 1, 21, 12, 30)
    health = pl.payload_health(frame(spark, rows), "earnings_calendar", pl.EARNINGS_SCHEMA).first()
    assert (health.payloads, health.skipped) == (5, 2)


def test_fundamentals_flatten_renames_and_handles_missing(spark):
    past = {"1640908800000": {"basic_eps": {"value": -0.3}, "ni": {"value": 10.0}, "total_rev": {"value": 99.5}},
            "1648684800000": {"basic_eps": {"value": 0.2}}}
    body = {"data": {"analysis": {"data": {"extended": {"data": {"raw_data": {"data": {"past": past}}}}}}}}
    rows = [(1, "fundamentals", "ABCDE", T0, json.dumps(body)), (2, "fundamentals", "FGHIJ", T0, "not found"),
            (3, "fundamentals", "KLMNO", T0, json.dumps(body)[:50])]
    out = pl.flatten_fundamentals(frame(spark, rows))
    assert len(out.columns) == 31
    got = {r.quarter: r for r in out.collect()}
    assert set(got) == {dt.date(2021, 12, 31), dt.date(2022, 3, 31)}
    q1 = got[dt.date(2021, 12, 31)]
    assert (q1.symbol, q1.basic_eps_ttm, q1.net_income_ttm, q1.total_revenue_ttm) == ("ABCDE", -0.3, 10.0, 99.5)
    assert got[dt.date(2022, 3, 31)].net_income_ttm is None


def test_symbol_search_and_ratings(spark):
    ratings = {"portfolioHoldingData": {"bestAnalystConsensus": {"consensus": "moderatebuy",
                                                                 "distribution": {"buy": 5, "hold": 2, "sell": 1}}},
               "ptConsensus": [{"priceTarget": 11.0}, {"priceTarget": 12.5}]}
    rows = [(1, "symbol_search", "ABCDE", T0, json.dumps([{"url": "/a", "name": "x"}, {"url": "/b"}])),
            (2, "symbol_search", "FGHIJ", T0, "[]"),
            (3, "symbol_search", "KLMNO", T0, '[{"url": '),
            (4, "ratings", "ABCDE", T0, json.dumps(ratings)),
            (5, "ratings", "FGHIJ", T0, json.dumps({"ptConsensus": []})),
            (6, "ratings", "KLMNO", T0, ""),
            (7, "sentiment", "ABCDE", T0, json.dumps({"sentiment": {"bullishPercent": 0.61}}))]
    urls = {r.symbol: r.url for r in pl.resolve_symbols(frame(spark, rows)).collect()}
    assert urls == {"ABCDE": "/a", "FGHIJ": None, "KLMNO": None}
    got = {r.symbol: r for r in pl.flatten_ratings(frame(spark, rows)).collect()}
    assert set(got) == {"ABCDE", "FGHIJ", "KLMNO"}
    a = got["ABCDE"]
    assert (a.consensus, a.buys, a.hold, a.sells, a.target, a.sentiment) == ("moderatebuy", 5, 2, 1, 12.5, 0.61)
    assert got["FGHIJ"].target is None and got["KLMNO"].consensus is None


def test_ratio_series_keeps_document_order_and_limit(spark):
    series = {f"2026-{m:02d}-{d:02d}": (None if d == 8 else float(m * 100 + d))
              for m in (12, 11) for d in (25, 18, 11, 8)}
    body = json.dumps({"weekly_pe_ratio": series, "ticker": "ABCDE"})
    rows = [(1, "weekly_pe_ratio", "ABCDE", T0, body),
            (2, "weekly_pe_ratio", "FGHIJ", T0, json.dumps({"weekly_pe_ratio": {}})),
            (3, "weekly_price_to_book_value", "ABCDE", T0, body[:20])]
    out = pl.flatten_ratio_series(frame(spark, rows), limit=5).collect()
    assert [(r.ratio, str(r.date)) for r in out] == [("pe_ratio", d) for d in list(series)[:5]]
    assert [r.value for r in out][3] is None


def test_quotes_positions_balances_orders(spark):
    quotes = {"ABCDE": {"regularMarketPrice": 12.5}, "FGHIJ": "error: symbol not found", "KLMNO": {"currency": "USD"}}
    account = {"securitiesAccount": {
        "positions": [{"longQuantity": 10.0, "shortQuantity": 0.0, "averagePrice": 9.5, "marketValue": 125.0,
                       "instrument": {"symbol": "ABCDE", "assetType": "EQUITY"}}],
        "initialBalances": {"cashAvailableForTrading": 1000.0, "accountValue": 1125.0},
        "currentBalances": {"cashAvailableForTrading": 900.0, "longMarketValue": 125.0},
        "projectedBalances": {"cashAvailableForTrading": 880.0}}}
    orders = [{"orderId": 7, "quantity": 30.0, "filledQuantity": 0.0, "cancelable": True, "editable": False,
               "status": "QUEUED", "enteredTime": "2026-11-09T15:06:19+0000",
               "orderLegCollection": [{"instruction": "BUY", "quantity": 10.0,
                                       "instrument": {"symbol": "ABCDE", "assetType": "EQUITY"}},
                                      {"instruction": "BUY", "quantity": 20.0,
                                       "instrument": {"symbol": "FGHIJ", "assetType": "EQUITY"}}]},
              {"orderId": 8, "quantity": 5.0, "orderLegCollection": []}]
    rows = [(1, "quotes", "batch-0", T0, json.dumps(quotes)), (2, "quotes", "batch-1", T0, "{\"ABC"),
            (3, "account", "10000001", T0, json.dumps(account)), (4, "orders", "10000001", T0, json.dumps(orders))]
    df = frame(spark, rows)
    px = {r.symbol: r.stock_price for r in pl.flatten_quotes(df).collect()}
    assert px == {"ABCDE": 12.5, "FGHIJ": None, "KLMNO": None}
    pos = pl.flatten_positions(df).collect()
    assert [(p.symbol, p.long_quantity, p.market_value) for p in pos] == [("ABCDE", 10.0, 125.0)]
    bal = pl.account_balances(df).first()
    assert (bal.initial_cash, bal.current_value, bal.projected_cash) == (1000.0, 1025.0, 880.0)
    legs = sorted(pl.flatten_orders(df).collect(), key=lambda r: r.leg_index)
    assert [(r.order_id, r.leg_index, r.leg_quantity, r.symbol) for r in legs] == [(7, 0, 10.0, "ABCDE"),
                                                                                 (7, 1, 20.0, "FGHIJ")]
    assert legs[0].entered_time == dt.datetime(2026, 11, 9, 15, 6, 19)


def test_screener_rows(spark):
    def row(cls, cells):
        links = "".join(f'<td><a href="q" class="screener-link">{c}</a></td>' for c in cells)
        return f'<tr valign="top" class="{cls}">{links}</tr>'

    page = ("<html><body><table>"
            + row("table-light-row-cp", ["1", "ABCDE", "Ember &amp; Co", "Energy", "Oil", "USA", "2.40B", "8.5"])
            + row("table-dark-row-cp", ["2", "FGHIJ", "Granite Labs", "Healthcare", "Biotech", "USA", "812.34M"])
            + row("table-top", ["3", "KLMNO", "x", "y", "z", "USA", "1B"])
            + row("table-dark-row-cp", ["4", "PQRST", "too short"])
            + "</table></body></html>")
    rows = [(1, "screener", "page-0", T0, page), (2, "screener", "page-1", T0, "not html")]
    got = {r.symbol: r for r in pl.universe_from_pages(frame(spark, rows)).collect()}
    assert set(got) == {"ABCDE", "FGHIJ"}
    assert got["ABCDE"].description == "Ember & Co" and got["ABCDE"].market_cap == "2.40B"
    assert got["FGHIJ"].sector == "Biotech"


@pytest.mark.parametrize("text,value", [("2.40B", 2.4), ("812.34M", 0.81234), ("1.20T", 1200.0), ("-", None),
                                        ("", None), ("12", None), ("3.1b", None)])
def test_market_cap_text(spark, text, value):
    from pyspark.sql import functions as F

    from signalyard.sources.tables import parse_market_cap

    got = spark.createDataFrame([(text,)], "t string").select(parse_market_cap(F.col("t")).alias("v")).first().v
    assert got == pytest.approx(value) if value is not None else got is None


def test_calendar_pages_keep_only_whole_bodies_of_real_days(spark):
    page = '<html><a href="x"> abcde </a><a>F&amp;G</a><a> </a></html>\n'
    rows = [(1, "earnings_calendar", "2027-01-20", T0, page), (2, "earnings_calendar", "2027-01-20", T1, '[{"ticker": "ABCDE"}, {}]'),
            (3, "earnings_calendar", "2027-01-21", T0, page[:30]), (4, "earnings_calendar", "soon", T0, page),
            (5, "earnings_calendar", "2027", T0, page), (6, "earnings_calendar", "2027-01-22", T0, '[{"ticker": "KLMNO"}, {"ti'),
            (7, "earnings_calendar", "2027-01-23", T0, '{"ticker": "KLMNO"}'), (8, "earnings_calendar", "2027-02-30", T0, page),
            (9, "earnings_calendar", "2027-01-24", T0, "<a>KLMNO</a>")]
    out = pl.earnings_from_pages(frame(spark, rows))
    assert out.columns == ["symbol", "earnings_date"]
    assert sorted(map(tuple, out.collect())) == [("ABCDE", dt.date(2027, 1, 20)), ("F&G", dt.date(2027, 1, 20))]


def test_unreadable_times_give_no_rows_and_no_error(spark):
    events = [{"ticker": "ABCDE", "startdatetime": "tomorrow"}, {"ticker": "FGHIJ", "startdatetime": "2027-01-21T12:30:00Z"}]
    orders = [{"orderId": 1, "enteredTime": "late", "orderLegCollection": [{"quantity": 1.0}]}]
    ratios = {"weekly_pe_ratio": {"2026-01-02": 5.0, "n/a": 6.0}, "ticker": "X"}
    rows = [(1, "earnings_calendar", "k", T0, json.dumps(events)), (2, "orders", "k", T0, json.dumps(orders)),
            (3, "weekly_pe_ratio", "X", T0, json.dumps(ratios)), (4, "weekly_pe_ratio", "X", T1, json.dumps(ratios)[:40])]
    assert [r.symbol for r in pl.flatten_earnings(frame(spark, rows)).collect()] == ["FGHIJ"]
    assert [r.entered_time for r in pl.flatten_orders(frame(spark, rows)).collect()] == [None]
    # The latest payload is cut off, so the one before it counts.
    assert [(r.date, r.value) for r in pl.flatten_ratio_series(frame(spark, rows)).collect()] == [(dt.date(2026, 1, 2), 5.0), (None, 6.0)]


def test_first_search_hit_by_field(spark):
    rows = [(1, "symbol_search", "X", T0, '[{"url": "/x", "value": "X Corp"}, {"url": "/y"}]'), (2, "symbol_search", "Y", T0, "[]")]
    got = {r.symbol: r["value"] for r in pl.resolve_symbols(frame(spark, rows), "value").collect()}
    assert got == {"X": "X Corp", "Y": None}


def test_ratio_series_are_parsed_before_they_are_exploded(spark):
    # A made-up payload with two weekly observations.
    body = '{"id": 1, "weekly_pe_ratio": {"2026-01-02": 10.5, "2026-01-09": 11.0}}'
    p = spark.createDataFrame([(1, "weekly_pe_ratio", "ABCDE", body)], "payload_id long, feed string, key string, body string")
    rows = pl.flatten_ratio_series(p.selectExpr("*", "timestamp_ntz'2026-01-10 00:00:00' as fetched_at"))
    above, _, below = rows._jdf.queryExecution().optimizedPlan().toString().partition("Generate")
    assert "from_json" in below and "from_json" not in above
    assert sorted(r.value for r in rows.collect()) == [10.5, 11.0]
