"""Stream landed payloads of all feeds into typed tables.

Each micro-batch sorts its payloads by what their body is. Readable ones are flattened into
one table per kind of feed, empty and broken ones go to a quarantine table with the reason,
and every payload is noted in a log, which the report per feed counts. Progress lies in the
stream's checkpoint. A batch writes folders of its own and its log comes last, so a batch
that was interrupted is simply written again, and readers take one complete copy of it.

A payload that lands again in a later batch stays in all tables, but counts once: readers
keep each payload's rows from the first batch that had it.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.sources.payloads import KINDS, body_kind
from signalyard.streaming.bars import _write_attempt, complete_attempts, landed_files, work_folder

LOG, QUARANTINE = "log", "quarantine"


def take_batch(batch: DataFrame, batch_id: int, work: str) -> None:
    """Write one micro-batch to the tables under ``work``; a complete batch is not written twice."""
    spark = batch.sparkSession
    if batch_id in complete_attempts(spark, f"{work}/{LOG}"):
        return
    rows = batch.withColumn("status", body_kind()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        readable = rows.where("status = 'readable'").drop("status")
        for kind, (feeds, flatten) in KINDS.items():
            _write_attempt(flatten(readable.where(F.col("feed").isin(*feeds))), f"{work}/{kind}", batch_id, None)
        bad = rows.where("status in ('empty', 'broken')")
        _write_attempt(bad.withColumnRenamed("status", "reason"), f"{work}/{QUARANTINE}", batch_id, None)
        _write_attempt(rows.select("payload_id", "feed", "fetched_at", "status"), f"{work}/{LOG}", batch_id, None)
    finally:
        rows.unpersist()


def run_intake(spark: SparkSession, landing_dir: str, work: str, file_glob: str = "landed_payloads*.parquet",
               max_files: int | None = None) -> None:
    """Take in every payload file not yet seen, then stop. A later run goes on from there."""
    query = (landed_files(spark, "landed_payloads", landing_dir, file_glob, max_files).writeStream
             .foreachBatch(lambda df, batch_id: take_batch(df, batch_id, work))
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def read_table(spark: SparkSession, work: str, name: str) -> DataFrame:
    """The rows of one table, each payload's from the first batch that had it."""
    done = complete_attempts(spark, f"{work}/{LOG}")
    paths = [path for batch_id, path in complete_attempts(spark, f"{work}/{name}").items() if batch_id in done]
    batch = F.regexp_extract(F.input_file_name(), r"/batch=(\d+)/attempt=[^/]*/[^/]*$", 1).cast("long")
    rows = spark.read.parquet(*paths).withColumn("batch", batch)
    first = rows.groupBy("payload_id").agg(F.min("batch").alias("batch"))
    return rows.join(first, ["payload_id", "batch"], "left_semi").drop("batch")


def feed_report(spark: SparkSession, work: str) -> DataFrame:
    """Payloads of each feed by what their body was, and the latest fetch."""
    log = read_table(spark, work, LOG).dropDuplicates(["payload_id"])
    counts = [F.count_if(F.col("status") == status).alias(status) for status in ("readable", "not_found", "empty", "broken")]
    return log.groupBy("feed").agg(F.count(F.lit(1)).alias("payloads"), *counts, F.max("fetched_at").alias("last_fetched"))


def payload_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the folder's landed payloads into fresh tables and report what came per feed."""
    work = work_folder(spark, f"payload_ingest_stream-{uuid.uuid4().hex[:12]}")
    run_intake(spark, root, work)
    return feed_report(spark, work)
