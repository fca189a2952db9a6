"""From raw documents to padded training batches, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that go on, with
their columns; the last returns batches. ``run`` writes every stage to the shared folder
and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm import language, lines, mixing, packing, simhash
from signalyard.llm.encoding import vocabulary
from signalyard.llm.jobs import RANKS, page_addresses, read
from signalyard.llm.tables import row_key
from signalyard.session import shared_folder


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as ``doc`` beside its ``row``, which tells missing and repeated ids apart."""
    return docs.select(row_key("doc_id", "text").alias("row"), F.struct("*").alias("doc"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a recognisable language and corrects the language of the rest.

    Documents without an id, and those that share one, are each judged by their own text. What
    the web pages in ``sf_dir`` declare counts for the documents they show; without a folder
    there are no pages.
    """
    rows = docs.select(row_key("doc_id", "text").alias("row"), "text", "lang", "source")
    addresses = None
    if sf_dir:
        pages = page_addresses(read(spark, sf_dir, "pages"))
        addresses = (rows.select("row").distinct().join(pages, F.col("row.id") == F.col("id"))
                     .select(F.col("row").alias("id"), "declared", "suffix", "host"))
    found = language.identify_languages(rows, id_col="row", addresses=addresses).where("accepted")
    found = found.groupBy("row").agg(F.min("language").alias("language"))
    corrected = F.col("doc").withField("lang", F.col("language"))
    return _keyed(docs).join(found, "row").select(corrected.alias("doc")).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines seen earlier, and documents that have none but blank ones left."""
    left = lines.deduplicate_lines(docs).where((F.col("dropped_lines") == 0) | lines.has_print(F.col("text")))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Rows repeated in full are one document, of which one row stays. Documents without an
    id come first; of an id with several texts, each text is a document.
    """
    rows = docs.select(row_key("doc_id", "text").alias("row"), "text")
    first = simhash.near_duplicates(rows, id_col="row", shingle=4, bits=4).where("row = component_id").select("row")
    return _keyed(docs).dropDuplicates(["row"]).join(first, "row", "left_semi").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that small sources gain weight."""
    return mixing.mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deals the documents into padded batches."""
    return packing.length_batches(docs, vocabulary(RANKS))


STAGES = [("language ID", keep_known_languages), ("line dedup", drop_repeated_lines),
          ("SimHash near-dedup", drop_near_copies), ("mixing sources", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
