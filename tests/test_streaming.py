"""Streaming upkeep of the bar and signal tables against the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from compare import assert_frames_match
from signalyard.plans import signals
from signalyard.sources.tables import Tables
from signalyard.streaming import bars as bs
from signalyard.streaming import refresh as rf


def land_in_parts(root: str, landing: str, parts: int, seed: int) -> None:
    """Copy the stored bar loads into ``parts`` files in a shuffled order."""
    table = pq.read_table(os.path.join(root, "price_bars.parquet"))
    import numpy as np

    order = np.random.default_rng(seed).permutation(table.num_rows)
    os.makedirs(landing, exist_ok=True)
    for i, chunk in enumerate(np.array_split(order, parts)):
        pq.write_table(table.take(chunk), os.path.join(landing, f"price_bars_part{i:02d}.parquet"))


def test_stream_equals_batch_for_any_split(spark, sf0001, scratch):
    want = Tables(spark, sf0001).bars().toPandas()
    for parts, seed in ((4, 1), (2, 2)):
        run = os.path.join(scratch, f"split{parts}")
        land_in_parts(sf0001, os.path.join(run, "landing"), parts, seed)
        bs.run_bar_upsert(spark, os.path.join(run, "landing"), os.path.join(run, "bars"),
                          os.path.join(run, "checkpoint"), os.path.join(run, "changes"), max_files=1)
        got = bs.read_bar_table(spark, os.path.join(run, "bars")).toPandas()
        assert_frames_match(got, want, ["symbol", "date"])
        assert sorted(bs.complete_attempts(spark, os.path.join(run, "changes"))) == list(range(parts))
    # Restarting over the same landing folder finds nothing new and leaves the table as it was.
    bs.run_bar_upsert(spark, os.path.join(run, "landing"), os.path.join(run, "bars"),
                      os.path.join(run, "checkpoint"), os.path.join(run, "changes"), max_files=1)
    assert_frames_match(bs.read_bar_table(spark, os.path.join(run, "bars")).toPandas(), want, ["symbol", "date"])


def test_replayed_batch_and_late_older_load(spark, scratch):
    schema = ("symbol string, date date, open double, high double, low double, close double, adjclose double, "
              "volume double, dividends double, splits double, id string, upload_datetime timestamp_ntz")
    day = dt.date(2026, 12, 1)

    def load(close, at, nan_open=False):
        return ("ABCDE", day, float("nan") if nan_open else 1.0, 2.0, 0.5, close, close, 100.0, 0.0, 0.0, "h1", at)

    table, changes = os.path.join(scratch, "bars"), os.path.join(scratch, "changes")
    evening = spark.createDataFrame([load(10.0, dt.datetime(2026, 12, 1, 21)),
                                     load(9.0, dt.datetime(2026, 12, 1, 15), nan_open=True)], schema)
    bs.merge_batch(evening, 0, table, changes)
    bs.merge_batch(evening, 0, table, changes)
    late_old = spark.createDataFrame([load(7.0, dt.datetime(2026, 12, 1, 12))], schema)
    bs.merge_batch(late_old, 1, table, changes)
    rows = bs.read_bar_table(spark, table).collect()
    assert len(rows) == 1 and rows[0].close == 10.0 and rows[0].open == 1.0
    assert bs.read_changes(spark, changes, 1).count() == 0


def test_bars_landed_as_a_folder_of_part_files(spark, scratch):
    rows = spark.range(40).selectExpr(
        "concat('S', id % 4) as symbol", "date_add(date'2026-12-01', cast(id div 4 as int)) as date", "1d as open",
        "2d as high", "1d as low", "cast(id as double) as close", "1d as adjclose", "5d as volume", "0d as dividends",
        "0d as splits", "cast(id as string) as id", "timestamp_ntz'2026-12-31 20:00:00' as upload_datetime")
    rows.repartition(3).write.parquet(os.path.join(scratch, "price_bars.parquet"))
    got = bs.bar_stream_upsert(spark, scratch)
    assert sorted(r.close for r in got.collect()) == [float(i) for i in range(40)]


def test_reads_do_not_grow_with_the_number_of_batches(spark, scratch):
    table = os.path.join(scratch, "bars")
    shapes = {}
    for batch in range(12):
        rows = spark.range(3).selectExpr("id", f"{batch} as value",
                                         f"if(id = 0, '2026-01', '2026-{batch % 2 + 2:02d}') as month")
        bs._write_attempt(rows.coalesce(1), table, batch, "month")
        if batch in (2, 11):
            current = bs.read_latest_partitions(spark, table, "month")
            plan = current._jdf.queryExecution().sparkPlan().toString()
            shapes[batch] = (plan.count("FileScan"), plan.count("Join"), len(current.inputFiles()))
    assert shapes[2] == shapes[11] == (1, 0, 3)
    got = sorted((r.id, r.value) for r in bs.read_latest_partitions(spark, table, "month").collect())
    assert got == [(0, 11), (1, 10), (1, 11), (2, 10), (2, 11)]
    before = bs.read_latest_partitions(spark, table, "month", before=1).collect()
    assert sorted((r.id, r.value) for r in before) == [(0, 0), (1, 0), (2, 0)]


def test_signal_refresh_equals_batch_job(spark, sf0001, scratch):
    land_in_parts(sf0001, os.path.join(scratch, "landing"), 3, 5)
    rf.run_signal_refresh(spark, sf0001, os.path.join(scratch, "landing"), os.path.join(scratch, "work"),
                          max_files=1)
    got = rf.read_signal_table(spark, os.path.join(scratch, "work")).toPandas()
    want = signals.daily_signal_table(spark, sf0001).toPandas()
    assert_frames_match(got, want, ["symbol", "date"])
    assert want.filter(like="buy_").any().any() or want.filter(like="sell_").any().any()


def test_signals_refresh_from_a_folder_of_part_files(spark, sf0001, scratch):
    few = Tables(spark, sf0001).raw_bars().where("date >= '2026-12-01'")
    few.repartition(3).write.parquet(os.path.join(scratch, "price_bars.parquet"))
    rf.run_signal_refresh(spark, sf0001, scratch, os.path.join(scratch, "work"))
    got = rf.read_signal_table(spark, os.path.join(scratch, "work"))
    assert got.where("close is not null").count() == few.select("symbol", "date").distinct().count() > 0
