"""Refresh the signal table from newly landed bars.

Each micro-batch first merges into the bar table (see
:mod:`signalyard.streaming.bars`).  The symbols whose bars changed are then
recomputed over their whole history, and the signal table's symbol buckets
that hold them are written again by that batch (readers take the newest batch
per bucket; nothing is deleted).  Every bucket is
rebuilt from the bar table as it stands, so a replayed batch gives the same
table and the result equals a batch run of the signal job on the same bars.
The calendar spine spans the whole panel, so a batch that moves the panel's
first or last date rebuilds every bucket.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.plans import signals
from signalyard.sources.tables import Tables
from signalyard.streaming.bars import (_write_attempt, complete_attempts, landed_files, merge_batch,
                                       read_changes, read_latest_partitions, work_folder)

BUCKETS = 16


def bucket_of(symbol: F.Column, buckets: int = BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(symbol), F.lit(buckets)).cast("int")


def refresh_batch(batch: DataFrame, batch_id: int, root: str, work: str, buckets: int = BUCKETS) -> None:
    spark = batch.sparkSession
    bars_path, changes_path, signals_path = f"{work}/bars", f"{work}/changes", f"{work}/signals"
    if batch_id in complete_attempts(spark, signals_path):
        return  # Replayed after a stop: this batch's signals are already complete.
    before = None
    prior = read_latest_partitions(spark, bars_path, "month", before=batch_id)
    if prior is not None:
        before = prior.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    merge_batch(batch, batch_id, bars_path, changes_path)
    bars = read_latest_partitions(spark, bars_path, "month").select("symbol", "date", "open", "high", "low",
                                                                     "close", "adjclose", "volume", "dividends",
                                                                     "splits")
    span = bars.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    changed = read_changes(spark, changes_path, batch_id).select("symbol")
    signals_exist = bool(read_latest_partitions(spark, signals_path, "bucket", before=batch_id) is not None)
    if before is None or before != span or not signals_exist:
        touched = bars.select(bucket_of(F.col("symbol"), buckets).alias("bucket")).distinct()
    else:
        touched = changed.select(bucket_of(F.col("symbol"), buckets).alias("bucket")).distinct()
    subset = (bars.withColumn("bucket", bucket_of(F.col("symbol"), buckets))
              .join(touched, "bucket", "left_semi").drop("bucket"))
    table = signals.daily_signal_table_from(Tables(spark, root, bars=subset), span["lo"], span["hi"])
    _write_attempt(table.withColumn("bucket", bucket_of(F.col("symbol"), buckets)), signals_path, batch_id, "bucket")


def run_signal_refresh(spark: SparkSession, root: str, landing_dir: str, work: str,
                       file_glob: str = "price_bars*.parquet", max_files: int | None = None) -> None:
    query = (landed_files(spark, "price_bars", landing_dir, file_glob, max_files).writeStream
             .foreachBatch(lambda df, bid: refresh_batch(df, bid, root, work))
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def read_signal_table(spark: SparkSession, work: str) -> DataFrame:
    """The current signal table: per symbol bucket, the rows of the newest batch."""
    return read_latest_partitions(spark, f"{work}/signals", "bucket").drop("bucket")


def signal_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the folder's landed bars into a fresh signal table and return it."""
    work = work_folder(spark, f"signal_refresh_stream-{uuid.uuid4().hex[:12]}")
    run_signal_refresh(spark, root, root, work)
    return read_signal_table(spark, work)
