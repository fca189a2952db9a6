"""The text operators applied to a folder of Parquet tables.

Each job takes ``(spark, root)`` and returns its result for the whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm import exact, language, lines, minhash, mixing, packing, quality, simhash, spans, tokenfile, topk, whitening
from signalyard.llm.encoding import vocabulary
from signalyard.session import shared_folder

MODEL = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
END_ID = 2


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from weak labels."""
    return quality.score_quality(read(spark, root, "documents"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that came earlier, in it or in others."""
    return lines.deduplicate_lines(read(spark, root, "documents").select("doc_id", "text"))


def page_addresses(pages: DataFrame) -> DataFrame:
    """``id, declared, suffix, host`` of the documents that web pages name in their address.

    A document on several pages takes the page with the smallest id.
    """
    found = pages.select(
        "page_id", F.expr(r"try_cast(regexp_extract(url, '/([0-9]+)', 1) as bigint)").alias("id"),
        F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1).alias("declared"),
        F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1).alias("host"))
    found = found.withColumn("suffix", F.regexp_extract("host", r"([^.]+)$", 1)).where("id is not null")
    return (found.groupBy("id").agg(F.min(F.struct("page_id", "declared", "suffix", "host")).alias("page"))
            .select("id", "page.declared", "page.suffix", "page.host"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, with what its web page declares where it has one."""
    return language.identify_languages(read(spark, root, "documents"),
                                       addresses=page_addresses(read(spark, root, "pages")))


def padded_batches(spark: SparkSession, root: str) -> DataFrame:
    """All documents as sequences in batches of similar length."""
    return packing.length_batches(read(spark, root, "documents"), vocabulary(RANKS))


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, as counted in the whole text."""
    return spans.section_tokens(read(spark, root, "documents"), vocabulary(RANKS))


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``id, v``: every component as a whole number of 1/256, without vectors that are null or
    have a null or non-finite component."""
    value = F.transform("embedding", lambda x: x.cast("double"))
    finite = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").alias("id"), F.transform(value, lambda x: F.floor(x * 256)).alias("v"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest product for every fiftieth vector.

    Components become whole numbers of 1/256, so scores are exact. A vector that is null
    or has a null or non-finite component takes no part.
    """
    vectors = whole_vectors(read(spark, root, "embeddings"))
    return topk.top_products(vectors, vectors.where("id % 50 = 0"), 5)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents with identical texts, and which of each group stays."""
    return exact.exact_duplicates(read(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by fingerprints of four-word shingles that differ in at most four bits."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=4, bits=4)


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token file and return its index with checksums of what it holds."""
    path = f"{shared_folder(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    tokenfile.write_token_file(read(spark, root, "documents"), path, vocabulary(MODEL), END_ID)
    return tokenfile.read_token_file(spark, path).withColumnRenamed("id", "doc_id")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain weight, in random order."""
    return mixing.mix_sources(read(spark, root, "documents"))


def near_copy_sets(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by sharing 85 % of their five-word shingles, and which of each group stays."""
    return minhash.near_duplicate_sets(read(spark, root, "documents"), words=5, percent=85)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings on their four leading principal components, scaled to variance one."""
    vectors = whole_vectors(read(spark, root, "embeddings")).withColumnRenamed("v", "x")
    return whitening.whiten(vectors, components=4).withColumnRenamed("id", "vec_id")
