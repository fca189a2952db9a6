"""Keep the clean bar table current from landed bar files.

Landed files are read with Structured Streaming (``trigger(availableNow=True)``
for a catch-up run).  Each micro-batch is merged into a Parquet bar table
partitioned by month: the batch's latest load per (symbol, date) is unioned
with the stored rows of the months it touches, the greatest upload time wins,
and only those months are written again.

Merging is "latest upload wins", so it is commutative and idempotent: a batch
replayed after a stop, or the same rows split into other batches, produce the
same table.  Progress lives in the stream's checkpoint; the symbols whose bars
changed are written per batch id for downstream refreshes.  Each batch writes its
months into a folder of its own and readers take the newest batch per month, so
the table is never rewritten in place and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.session import shared_folder
from signalyard.sources import io
from signalyard.sources.tables import BAR_VALUES, CLEAN_BAR_COLUMNS, SCHEMAS, null_if_nan


STORED_COLUMNS = [*CLEAN_BAR_COLUMNS, "upload_datetime", "month"]


def latest_loads(rows: DataFrame) -> DataFrame:
    """Latest load per (symbol, date) of landed rows, with NaN as null and its month."""
    best = rows.groupBy("symbol", "date").agg(
        F.max_by(F.struct(*BAR_VALUES), "upload_datetime").alias("bar"),
        F.max("upload_datetime").alias("upload_datetime"))
    return best.select("symbol", "date", *[null_if_nan(F.col(f"bar.{c}")).alias(c) for c in BAR_VALUES],
                       "upload_datetime", F.date_format("date", "yyyy-MM").alias("month"))


def _table_exists(spark: SparkSession, path: str) -> bool:
    return bool(complete_attempts(spark, path))


def complete_attempts(spark: SparkSession, table: str) -> dict[int, str]:
    """Per batch id, one complete attempt folder of a batch-versioned table.

    Each micro-batch writes ``{table}/batch=<id>/attempt=<uuid>/...``; an attempt is
    complete once Spark has written its ``_SUCCESS`` file.  Nothing is ever deleted:
    an interrupted attempt is simply never read.
    """
    out: dict[int, str] = {}
    for value, path in io.complete_children_nested(spark, table, "batch", "attempt"):
        out.setdefault(int(value), path)
    return out


def read_latest_partitions(spark: SparkSession, table: str, partition: str,
                           before: int | None = None) -> DataFrame | None:
    """Rows of the newest batch that wrote each partition value (optionally only
    batches before ``before``).

    The newest folder of each value comes from the folders' names, so one scan reads the
    current rows alone, however many batches were written before."""
    attempts = {b: p for b, p in complete_attempts(spark, table).items() if before is None or b < before}
    newest: dict[str, str] = {}
    for _, path in sorted(attempts.items(), reverse=True):
        for value, folder in io.partition_folders(spark, path, partition):
            newest.setdefault(value, folder)
    if not newest:
        return None
    return spark.read.option("basePath", table).parquet(*newest.values()).drop("batch", "attempt")


def _write_attempt(df: DataFrame, table: str, batch_id: int, partition: str | None) -> None:
    target = f"{table.rstrip('/')}/batch={batch_id}/attempt={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(target)


def merge_batch(batch: DataFrame, batch_id: int, table_path: str, changes_path: str) -> None:
    """Merge one micro-batch of landed rows into the bar table (idempotent)."""
    spark = batch.sparkSession
    if batch_id in complete_attempts(spark, table_path) and batch_id in complete_attempts(spark, changes_path):
        return  # Replayed after a stop: this batch's output is already complete.
    incoming = latest_loads(batch)
    months = incoming.select("month").distinct()
    stored = read_latest_partitions(spark, table_path, "month", before=batch_id)
    if stored is not None:
        stored = stored.select(*STORED_COLUMNS).join(months, "month", "left_semi")
        both = stored.withColumn("_stored", F.lit(1)).unionByName(incoming.withColumn("_stored", F.lit(0)))
    else:
        both = incoming.withColumn("_stored", F.lit(0))
    # Latest upload wins; on a tie the stored row stays, so replays change nothing.
    merged = both.groupBy("symbol", "date").agg(
        F.max_by(F.struct(*BAR_VALUES, "upload_datetime", "month", "_stored"),
                 F.struct("upload_datetime", "_stored")).alias("r"))
    merged = merged.select("symbol", "date", "r.*")
    if batch_id not in complete_attempts(spark, changes_path):
        changed = merged.where(F.col("_stored") == 0).select("symbol").distinct()
        _write_attempt(changed.withColumn("batch_id", F.lit(batch_id)), changes_path, batch_id, None)
    if batch_id not in complete_attempts(spark, table_path):
        _write_attempt(merged.select(*STORED_COLUMNS), table_path, batch_id, "month")


def read_changes(spark: SparkSession, changes_path: str, batch_id: int) -> DataFrame:
    """Symbols whose bars changed in one batch."""
    return spark.read.parquet(complete_attempts(spark, changes_path)[batch_id]).select("symbol", "batch_id")


def work_folder(spark: SparkSession, name: str) -> str:
    """A folder for stream state under the session's shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{name}"


def landed_files(spark: SparkSession, table: str, landing_dir: str, file_glob: str, max_files: int | None) -> DataFrame:
    """Stream a table's landed files. Each match of ``file_glob`` is a file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{file_glob}")


def run_bar_upsert(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                   changes_path: str, file_glob: str = "price_bars*.parquet", max_files: int | None = None) -> None:
    """Process every landed bar file not yet seen, then stop."""
    query = (landed_files(spark, "price_bars", landing_dir, file_glob, max_files).writeStream
             .foreachBatch(lambda df, bid: merge_batch(df, bid, table_path, changes_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_bar_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current bar table: per month, the rows of the newest batch that wrote it."""
    return read_latest_partitions(spark, table_path, "month").select(*CLEAN_BAR_COLUMNS)


def bar_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the folder's landed bar files into a fresh bar table and return it."""
    work = work_folder(spark, f"bar_stream_upsert-{uuid.uuid4().hex[:12]}")
    run_bar_upsert(spark, root, f"{work}/bars", f"{work}/checkpoint", f"{work}/changes")
    return read_bar_table(spark, f"{work}/bars")

