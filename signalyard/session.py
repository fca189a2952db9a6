"""Session settings the engine relies on.

All timestamps are naive UTC, so the session time zone is pinned to UTC.
Adaptive query execution stays on: it coalesces the many small shuffle
partitions of per-date aggregates and splits skewed join partitions (the
broad-market fund dominates the option chain).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Wide feature tables exceed the default field limit of whole-stage codegen.
    "spark.sql.codegen.maxFields": "400",
    # The JVM never compiles a method of more than 8000 bytes of bytecode, and interprets it for
    # every row. Above that size Spark evaluates each operator by itself, in short methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "signalyard", driver_memory: str | None = None) -> SparkSession:
    """Create or reuse a session with the engine's settings.

    ``driver_memory`` only takes effect when this call starts the JVM; in local
    mode it is the memory every task shares.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in ENGINE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_engine_conf(spark)
    return spark


def apply_engine_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable engine settings to an existing session."""
    for key, value in ENGINE_CONF.items():
        if key.startswith("spark.ui."):
            continue
        spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that every executor can read.

    A cluster names it in ``spark.checkpoint.dir``. Only a single-machine session
    without one gets a fresh local folder; a cluster without one is an error, since
    executors would each write to their own disk.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local["):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="signalyard-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()
