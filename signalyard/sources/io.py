"""Table upkeep: schema-checked loads, staged outputs, audits and load marks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class SchemaMismatch(ValueError):
    """Raised when a load's column set differs from the target table's."""

    def __init__(self, missing: Sequence[str], extra: Sequence[str]):
        self.missing = sorted(missing)
        self.extra = sorted(extra)
        super().__init__(f"column sets differ: target has {self.missing} that the data lacks; "
                         f"data has {self.extra} that the target lacks")


# Tables are folders of versions: ``{path}/version=<n>`` holds one complete copy, marked
# complete by Spark's ``_SUCCESS`` file.  Replacing writes the next version and readers
# take the newest complete one, so nothing is ever deleted and a reader never sees a
# half-written table.


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def partition_folders(spark: SparkSession, path: str, name: str) -> list[tuple[str, str]]:
    """(value, full path) of the sub-folders ``{name}=<value>``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    folders = [status.getPath() for status in fs.listStatus(hpath) if status.isDirectory()]
    return [(folder.getName().split("=", 1)[1], folder.toString()) for folder in folders
            if folder.getName().startswith(name + "=")]


def complete_children(spark: SparkSession, path: str, prefix: str) -> list[tuple[str, str]]:
    """(value, full path) of the sub-folders ``{prefix}=<value>`` that hold ``_SUCCESS``."""
    return [(value, folder) for value, folder in partition_folders(spark, path, prefix)
            if exists(spark, folder + "/_SUCCESS")]


def complete_children_nested(spark: SparkSession, path: str, outer: str, inner: str) -> list[tuple[str, str]]:
    """(outer value, full path) of ``{outer}=<v>/{inner}=<w>`` folders holding ``_SUCCESS``."""
    return [(value, full) for value, folder in partition_folders(spark, path, outer)
            for _, full in complete_children(spark, folder, inner)]


def latest_version(spark: SparkSession, path: str) -> str | None:
    versions = complete_children(spark, path, "version")
    return max(versions, key=lambda v: int(v[0]))[1] if versions else None


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a versioned table."""
    latest = latest_version(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no complete version under {path}")
    return spark.read.parquet(latest)


def _next_version(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    taken = []
    if fs.exists(hpath):
        taken = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(hpath)
                 if st.getPath().getName().startswith("version=")
                 and st.getPath().getName().split("=", 1)[1].isdigit()]
    return f"{path.rstrip('/')}/version={max(taken, default=0) + 1}"


def write_version(df: DataFrame, path: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as the next version of the table at ``path`` and return its folder."""
    target = _next_version(df.sparkSession, path)
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(target)
    return target


def load_table(df: DataFrame, path: str, replace: bool = False) -> str:
    """Append to (or replace) a versioned Parquet table, only if the column sets match.

    On a mismatch nothing is written and :class:`SchemaMismatch` names the columns
    each side lacks.  A missing table is created.  Replacing writes a new version;
    appending adds files to the newest version.  Returns the version folder written.
    """
    spark = df.sparkSession
    latest = latest_version(spark, path)
    if latest is not None:
        existing = spark.read.parquet(latest).columns
        missing = set(existing) - set(df.columns)
        extra = set(df.columns) - set(existing)
        if missing or extra:
            raise SchemaMismatch(missing, extra)
        df = df.select(*existing)
    if replace or latest is None:
        return write_version(df, path)
    df.write.mode("append").parquet(latest)
    return latest


def stage_table(spark: SparkSession, build, path: str, reuse: bool = True) -> DataFrame:
    """Reuse a stage's saved output when asked and present; otherwise build and save a
    new version of it."""
    if not (reuse and latest_version(spark, path) is not None):
        write_version(build(), path)
    return read_latest(spark, path)


def write_csv(df: DataFrame, path: str) -> str:
    """A new version of a headered CSV folder; fields with commas are quoted."""
    return write_version(df, path, fmt="csv", header=True)


def stamp_rows(df: DataFrame, id_columns: Sequence[str], loaded_at: str | Column) -> DataFrame:
    """Add ``upload_datetime`` and an ``id`` hashed from the key columns (SHA-256 with a separator)."""
    stamp = F.lit(loaded_at).cast("timestamp_ntz") if isinstance(loaded_at, str) else loaded_at
    key = F.concat_ws("\u001f", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in id_columns])
    return df.withColumns({"id": F.sha2(key, 256), "upload_datetime": stamp})


def constraint_violations(df: DataFrame, not_null: Sequence[str], unique: Sequence[str],
                          primary_key: Sequence[str]) -> DataFrame:
    """Violations per (column, rule): nulls (or NaN) per NOT NULL column, rows sharing a
    value of a UNIQUE column, and null plus repeated values of a primary-key column."""
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}

    def missing(c: str) -> Column:
        col = F.col(c)
        return col.isNull() | F.isnan(col) if c in numeric else col.isNull()

    null_counts = df.agg(*[F.count_if(missing(c)).alias(c) for c in df.columns])
    stacked = null_counts.select(F.stack(F.lit(len(df.columns)),
                                         *[x for c in df.columns for x in (F.lit(c), F.col(c))])
                                 .alias("column_name", "violations"))
    parts = [stacked.where(F.col("column_name").isin(*not_null)).select(
        "column_name", F.lit("not_null").alias("rule"), "violations")]
    for c in sorted(set(unique) | set(primary_key)):
        # Rows per value (a repeated value is combined map-side), then one global aggregate.
        counts = df.groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        both = counts.agg(
            F.coalesce(F.sum(F.when(F.col(c).isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias("rep"),
            F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_n"))), F.lit(0)).alias("nul"))
        if c in unique:
            parts.append(both.select(F.lit(c).alias("column_name"), F.lit("unique").alias("rule"),
                                     F.col("rep").alias("violations")))
        if c in primary_key:
            parts.append(both.select(F.lit(c).alias("column_name"), F.lit("primary_key").alias("rule"),
                                     (F.col("rep") + F.col("nul")).alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("violations", F.col("violations").cast("long"))


def duplicate_audit(df: DataFrame, id_column: str = "id") -> DataFrame:
    """Stored rows whose id occurs exactly twice, each with the id's row count and the
    count of fully identical rows.  Identical rows are combined before any shuffle, so
    a heavily repeated row costs one aggregate per task."""
    cols = df.columns
    same = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("same_count"))
    per_id = same.groupBy(id_column).agg(F.sum("same_count").alias("id_count"))
    twice = per_id.where(F.col("id_count") == 2)
    out = same.join(twice, id_column, "inner")
    # Each distinct row stands for ``same_count`` stored rows.
    out = out.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("same_count").cast("int"))))
    return out.select(*cols, F.col("id_count").cast("long"), F.col("same_count").cast("long"))


def high_water_mark(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.agg(*[F.max(c).alias(f"max_{c}") for c in columns])


def date_coverage(bars: DataFrame) -> DataFrame:
    """First and last bar date and number of distinct dates per symbol, by last date."""
    return (bars.groupBy("symbol").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                                       F.countDistinct("date").alias("bars"))
            .orderBy("last_date", "symbol"))


def last_business_day(as_of: date | str) -> Column:
    """Back 3 days on a Monday, 2 on a Sunday, else 1; holidays ignored."""
    d = F.lit(str(as_of)).cast("date")
    wd = F.dayofweek(d)  # 1 = Sunday, 2 = Monday
    return F.when(wd == 2, F.date_sub(d, 3)).when(wd == 1, F.date_sub(d, 2)).otherwise(F.date_sub(d, 1))


def stale_symbols(bars: DataFrame, as_of: date | str) -> DataFrame:
    """Symbols whose last bar is before the last business day relative to ``as_of``."""
    bday = last_business_day(as_of)
    return (bars.groupBy("symbol").agg(F.max("date").alias("last_date"))
            .withColumn("last_business_day", bday)
            .where(F.col("last_date") < F.col("last_business_day")))


def append_new_symbols(existing: DataFrame, incoming: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep every stored row; add incoming rows only for universe symbols with no stored row."""
    norm = F.upper(F.trim(F.col("symbol")))
    known = existing.select(norm.alias("_key")).distinct()
    allowed = universe.select(norm.alias("_key")).distinct()
    new = (incoming.withColumn("_key", norm).join(allowed, "_key", "left_semi")
           .join(known, "_key", "left_anti").drop("_key"))
    cols = ["symbol", "earnings_date", "eps_estimate", "eps_actual", "eps_surprise"]
    return (existing.select(*cols, F.lit("stored").alias("source"))
            .unionByName(new.select(*cols, F.lit("incoming").alias("source"))))


# Catalog types (as declared in a table catalog) and the Spark type each becomes.
CATALOG_TYPES = {"integer": "int", "string": "string", "date": "date", "float": "double",
                 "datetime": "timestamp_ntz"}


class TableExists(ValueError):
    """Raised when a table already exists and replacing it was not asked for."""


def table_from_catalog(spark: SparkSession, catalog: DataFrame, name: str, path: str,
                       replace: bool = False) -> str:
    """Create an empty typed table from the catalog rows of ``name``.

    ``catalog`` has ``table_name, column_name, data_type`` (one row per column, in
    order).  An unknown name, or an existing table without ``replace``, is refused.
    The catalog of one table is column metadata, so it is read on the driver.
    """
    rows = catalog.where(F.col("table_name") == name).select("column_name", "data_type").collect()
    if not rows:
        raise KeyError(f"table {name!r} is not in the catalog")
    if latest_version(spark, path) is not None and not replace:
        raise TableExists(f"{path} already holds table {name!r}")
    ddl = ", ".join(f"`{r.column_name}` {CATALOG_TYPES[r.data_type.strip().lower()]}" for r in rows)
    return write_version(spark.createDataFrame([], ddl), path)


def bar_gaps(bars: DataFrame, funds: DataFrame) -> DataFrame:
    """Runs of trading days on which a symbol has no bar, between its first and last one.

    A trading day is a date with bars of at least half of the ``funds``. Days are numbered, so a
    gap shows as a jump between two rows of a symbol; calendar tables hold one row per date.
    """
    known = bars.join(F.broadcast(funds.select("symbol", F.lit(True).alias("fund"))), "symbol", "left")
    half = funds.select(F.count(F.lit(1)) / 2).scalar()
    so_far = Window.orderBy("date")
    days = (known.groupBy("date").agg(F.count_if("fund").alias("funds")).withColumn("trading", F.col("funds") >= half)
            .select("date", "trading", F.count_if("trading").over(so_far).alias("upto")))
    numbered = days.where("trading")
    # Rows on other dates neither fill nor split a gap, but may be a symbol's first or last.
    own = Window.partitionBy("symbol")
    rows = (bars.select("symbol", "date").join(F.broadcast(days), "date")
            .withColumns({"first": F.min("date").over(own), "last": F.max("date").over(own)})
            .where("trading or date = first or date = last"))
    rows = rows.withColumns({"from": F.lag("upto").over(own.orderBy("date")) + 1,
                             "to": F.col("upto") - F.col("trading").cast("int")}).where("`to` >= `from`")
    return (rows.join(F.broadcast(numbered.select(F.col("upto").alias("from"), F.col("date").alias("first_missing"))), "from")
            .join(F.broadcast(numbered.select(F.col("upto").alias("to"), F.col("date").alias("last_missing"))), "to")
            .select("symbol", "first_missing", "last_missing", (F.col("to") - F.col("from") + 1).alias("missing_days")))
