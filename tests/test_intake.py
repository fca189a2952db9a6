"""The payload stream over made-up landed files, some bodies deliberately cut off."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from signalyard.sources.payloads import flatten_quotes
from signalyard.streaming import intake

SCHEMA = "payload_id long, feed string, key string, fetched_at timestamp_ntz, body string"


def at(hour):
    return dt.datetime(2027, 1, 5, hour)


QUOTES = [(i, "quotes", "all", at(i), json.dumps({"ABCDE": {"regularMarketPrice": float(i)}})) for i in (1, 2, 3)]
REST = [(4, "quotes", "all", at(4), '{"ABCDE": {"regul'), (5, "quotes", "all", at(5), " \n"), (6, "quotes", "all", at(6), " {} \n"),
        (7, "fundamentals", "ABCDE", at(7), " not found "), (8, "screener", "1", at(8), "<html><p>none</p></html> "),
        (9, "screener", "2", at(9), "<html><p>cut"), (10, "new_feed", "x", at(10), "[1, 2]"), (11, "new_feed", "x", at(3), "[1], [2]"),
        (12, "quotes", "all", at(12), "<html></html>"), (13, "new_feed", "x", at(2), None)]
# feed: payloads, readable, not_found, empty, broken, last_fetched
REPORT = {"quotes": (7, 4, 0, 1, 2, at(12)), "fundamentals": (1, 0, 1, 0, 0, at(7)), "screener": (2, 1, 0, 0, 1, at(9)),
          "new_feed": (3, 1, 0, 1, 1, at(10))}


def report(spark, work):
    return {r.feed: tuple(r)[1:] for r in intake.feed_report(spark, work).collect()}


def test_stops_restarts_and_replays_count_each_payload_once(spark, scratch, monkeypatch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    rows = QUOTES + REST
    def put(number, part):
        os.makedirs(landing, exist_ok=True)
        pq.write_table(spark.createDataFrame(part, SCHEMA).toArrow(), f"{landing}/landed_payloads{number}.parquet")

    put(0, rows[:5])
    intake.run_intake(spark, landing, work)
    # The next batch is interrupted after some of its tables were written.
    put(1, rows[4:])
    write = intake._write_attempt

    def fail(df, table, *rest):
        if table.endswith("quarantine"):
            raise RuntimeError("executor lost")
        write(df, table, *rest)

    monkeypatch.setattr(intake, "_write_attempt", fail)
    with pytest.raises(Exception, match="executor lost"):
        intake.run_intake(spark, landing, work)
    assert sum(r[0] for r in report(spark, work).values()) == 5
    monkeypatch.undo()
    intake.run_intake(spark, landing, work)
    put(2, rows[:3])  # the same payloads land again
    intake.run_intake(spark, landing, work)
    assert report(spark, work) == REPORT

    quotes = intake.read_table(spark, work, "quotes")
    assert sorted(r.stock_price for r in quotes.collect()) == [1.0, 2.0, 3.0]
    bad = {r.payload_id: r.reason for r in intake.read_table(spark, work, "quarantine").collect()}
    assert bad == {4: "broken", 5: "empty", 9: "broken", 11: "broken", 12: "broken", 13: "empty"}
    latest = flatten_quotes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.stock_price for r in latest] == [3.0]


def test_payloads_landed_as_a_folder_of_part_files(spark, scratch):
    spark.createDataFrame(QUOTES + REST, SCHEMA).repartition(3).write.parquet(f"{scratch}/landed_payloads.parquet")
    assert {r.feed: tuple(r)[1:] for r in intake.payload_ingest_stream(spark, scratch).collect()} == REPORT
