"""Language identification by Bayesian fusion of four kinds of evidence.

A byte-trigram model gives the likelihood of the text under each language. How far the
declared language and the address suffix can be trusted, and how likely each language is
on a host, are counted over all documents, with the text's verdict as a soft label. A
host with few documents leans on its domain, and a domain on the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.tables import cut_lineage, row_key

BUCKETS = 1 << 16
# Neighbouring trigrams repeat each other's evidence, so a text counts as this many at most.
_INDEPENDENT = 60.0
_SMOOTHING = 20.0
# Share of a language's trigrams spread over all buckets. It is the same for all, so text
# like none of them does not go to the language with the smallest sample.
_UNSEEN = 0.02
_EVIDENCE = ("declared", "suffix", "host")


def trigrams(text: bytes | None) -> np.ndarray:
    """Hashed byte trigrams of the lower-cased text, white space as single spaces at its ends."""
    data = np.frombuffer(b" " + (text or b"").lower() + b" ", dtype=np.uint8).astype(np.uint32)
    return (data[:-2] * np.uint32(961) + data[1:-1] * np.uint32(31 * 257) + data[2:] * np.uint32(40503)) % BUCKETS


def fit_trigrams(docs: DataFrame, text_col: str, label_col: str, sample_rows: int, min_share: float,
                 min_rows: int) -> tuple[list[str], np.ndarray]:
    """Languages and their log trigram probabilities, from about ``sample_rows`` labelled rows of each.

    Labels with fewer than ``min_rows`` rows in the whole table are taken for noise, unless
    they have ``min_share`` of it. Trigrams are counted by the executors; only one number per
    language and bucket reaches the driver.
    """
    labelled = docs.select(F.lower(F.trim(F.col(label_col).cast("string"))).alias("label"),
                           F.col(text_col).cast("binary").alias("text"),
                           row_key(text_col, text_col).alias("row")).where("label <> '' and text is not null")
    sizes = cut_lineage(labelled.groupBy("label").agg(F.count("*").alias("n")))
    least = min(min_rows, min_share * (sizes.agg(F.sum("n")).first()[0] or 0))
    rows = {r["label"]: r["n"] for r in sizes.where(F.col("n") >= least).collect()}
    languages = sorted(rows)
    if not languages:
        return [], np.zeros((BUCKETS, 1), dtype=np.float32)
    place = (F.array_position(F.lit(languages), F.col("label")) - 1).cast("int")
    bounds = F.lit([int(min(1.0, sample_rows / rows[label]) * 2**40) for label in languages])
    picked = (labelled.withColumn("language", place).where("language >= 0")
              .where(F.pmod(F.xxhash64("row"), F.lit(2**40)) < F.get(bounds, F.col("language"))))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for batch in batches:
            for language, text in zip(batch["language"], batch["text"], strict=True):
                totals[language] = totals.get(language, 0) + np.bincount(trigrams(text), minlength=BUCKETS)
        for language, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pd.DataFrame({"language": language, "bucket": found, "n": counts[found]})

    counted = (picked.select("language", "text").mapInPandas(count, "language int, bucket int, n long")
               .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros((BUCKETS, len(languages)), dtype=np.float32)
    table[counted["bucket"], counted["language"]] = counted["n"]
    table *= (1 - _UNSEEN) / np.maximum(table.sum(axis=0, dtype=np.float64), 1).astype(np.float32)
    return languages, np.log(table + np.float32(_UNSEEN / BUCKETS))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", declared_col: str = "lang",
                       host_col: str = "source", suffix_col: str | None = None,
                       addresses: DataFrame | None = None, sample_rows: int = 5_000,
                       min_share: float = 0.005, min_confidence: float = 0.5, min_rows: int = 10) -> DataFrame:
    """One row per document: ``id_col, language, confidence, text_language, accepted``.

    ``declared_col`` is what the markup or the metadata says, ``suffix_col`` the end of the
    address, ``host_col`` the host. ``addresses``, with one row per ``id``, replaces the three by its
    columns ``declared, suffix, host`` for the documents it has. Missing evidence is a value of its own and says little.
    Declared labels also teach the trigram model, on a sample of ``sample_rows`` rows of each
    language. Every label with ``min_rows`` rows, or ``min_share`` of them, is a language. A text
    that is null or has no letters has no language and is not accepted, nor is one whose
    best language stays under ``min_confidence``. Rows repeated in full give one row. A
    table without any declared label accepts nothing. Other columns are not read.
    """
    languages, table = fit_trigrams(docs, text_col, declared_col, sample_rows, min_share, min_rows)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("array<float>")
    def posteriors(texts: pd.Series) -> pd.Series:
        """log P(language | text) when all languages are equally likely."""
        found = []
        for text in texts:
            grams = trigrams(text)
            weight = min(_INDEPENDENT, len(grams)) / max(len(grams), 1)
            scores = shared.value[grams].sum(axis=0, dtype=np.float64) * weight
            scores -= scores.max()
            found.append(scores - np.log(np.exp(scores).sum()))
        return pd.Series(found)

    def given(name: str | None) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")) if name else F.lit("")

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(row_key(id_col, text_col).alias("row"), F.lower(F.trim(given(declared_col))).alias("declared"),
                       F.lower(given(suffix_col)).alias("suffix"), F.lower(given(host_col)).alias("host"),
                       text.rlike(r"\p{L}").alias("letters"), posteriors(text.cast("binary")).alias("scores"))
    if addresses is not None:
        found = addresses.select("id", *[F.lower(F.trim(name)).alias(f"new_{name}") for name in _EVIDENCE])
        rows = rows.join(found, F.col("row.id") == F.col("id"), "left").select(
            "row", "letters", "scores", *[F.coalesce(f"new_{name}", name).alias(name) for name in _EVIDENCE])
    rows = cut_lineage(rows.withColumn("domain", F.regexp_extract("host", r"([^.]*\.[^.]*)$", 1)))
    if not languages:
        return rows.select(F.col("row.id").alias(id_col), F.lit(None).cast("string").alias("language"),
                           F.lit(0.0).alias("confidence"), F.lit(None).cast("string").alias("text_language"),
                           F.lit(False).alias("accepted")).distinct()
    each = range(len(languages))

    def together(held: DataFrame, *keys: str) -> DataFrame:
        """Rows ``n`` of each group, and ``p``, how many of them each language has."""
        return held.groupBy(*keys).agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("p")[i]) for i in each]).alias("p"))

    counts = cut_lineage(rows.groupBy("declared", "suffix", "host", "domain").agg(
        F.count("*").alias("n"), F.array(*[F.sum(F.exp(F.col("scores")[i])) for i in each]).alias("p")))
    sums = together(counts).first()
    everything, totals = sums["n"] or 1, [value or 0.0 for value in sums["p"]]

    def reliability(name: str) -> DataFrame:
        """log P(value | language), leaning on the value's overall share."""
        share = F.col("n") / everything
        return together(counts, name).select(name, F.transform("p", lambda p, i: F.log(
            (p + _SMOOTHING * share) / (F.get(F.lit(totals), i) + _SMOOTHING))).alias(f"{name}_log"))

    def prior(above: Column) -> Column:
        return F.transform("p", lambda p, i: (p + _SMOOTHING * F.get(above, i)) / (F.col("n") + _SMOOTHING))

    domains = together(counts, "domain").select("domain", prior(F.lit([t / everything for t in totals])).alias("above"))
    hosts = together(counts, "host", "domain").join(domains, "domain").select(
        "host", F.transform(prior(F.col("above")), lambda p: F.log(p)).alias("host_log"))
    fused = rows.join(reliability("declared"), "declared").join(reliability("suffix"), "suffix").join(hosts, "host")
    fused = fused.select("row", "letters", "scores", F.transform("scores", lambda score, i: score + F.get(
        "declared_log", i) + F.get("suffix_log", i) + F.get("host_log", i)).alias("final"))
    fused = fused.withColumn("top", F.array_max("final"))
    names = F.lit(languages)

    def best(values: Column) -> Column:
        return F.get(names, (F.array_position(values, F.array_max(values)) - 1).cast("int"))

    share = 1 / F.aggregate("final", F.lit(0.0), lambda total, score: total + F.exp(score - F.col("top")))
    confidence = F.when(F.col("letters"), share).otherwise(0.0)
    return fused.select(
        F.col("row.id").alias(id_col), F.when(F.col("letters"), best(F.col("final"))).alias("language"),
        confidence.alias("confidence"), F.when(F.col("letters"), best(F.col("scores"))).alias("text_language"),
        (confidence >= min_confidence).alias("accepted"), F.col("row.mark").alias("mark")).distinct().drop("mark")
