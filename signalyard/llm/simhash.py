"""SimHash near-duplicate detection with deletion-variant signatures.

Fingerprints that differ in at most ``bits`` of 64 bits are cut into so few segments
that in at least one of them they differ by one bit or not at all. Each fingerprint is
indexed under every segment as it is, and under every segment with one bit left out, so
equality joins find all candidates, and the bit distance of each is then verified.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.graph import connected_components
from signalyard.llm.tables import cut_lineage, row_key


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a UTF-8 text over word shingles; 0 without words."""
    words = (text or b"").lower().split()  # bytes: lower-cases A-Z and cuts at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, 42)]
    else:
        ends = np.cumsum([len(word) + 1 for word in words])
        starts = np.concatenate(([0], ends[:-shingle])).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], 42) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist(), strict=True)]
    set_bits = np.zeros(64, dtype=np.int64)
    packed = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
    for at in range(0, len(packed), 100_000):
        set_bits += np.unpackbits(packed[at:at + 100_000], axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_bits > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    return of(text.cast("binary"))


def _segments(bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fewest segments of which one differs by one bit at most."""
    count = bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def near_pairs(prints: DataFrame, bits: int) -> DataFrame:
    """Pairs ``a, b`` of the distinct longs in ``prints.fp`` that differ in 1 to ``bits`` bits.

    A variant that leaves out a bit is keyed by the segment and the bit's place; the
    fingerprint with that bit clear stands on one side of the join and the one with it
    set on the other. A pair is kept only under the first segment that can find it, so
    it comes out once.
    """
    segments = _segments(bits)
    masks = [_signed(((1 << width) - 1) << start) for start, width in segments]
    fp = F.col("fp")
    whole = [F.struct(F.xxhash64(F.lit(64 + s), fp.bitwiseAND(F.lit(mask))).alias("key"), F.lit(s).alias("s"),
                      F.lit(None).cast("boolean").alias("bit")) for s, mask in enumerate(masks)]
    cut = []
    for s, (start, width) in enumerate(segments):
        for bit in range(start, start + width):
            one = _signed(1 << bit)
            rest = _signed((((1 << width) - 1) << start) & ~(1 << bit) & (2**64 - 1))
            cut.append(F.struct(F.xxhash64(F.lit(bit), fp.bitwiseAND(F.lit(rest))).alias("key"), F.lit(s).alias("s"),
                                (fp.bitwiseAND(F.lit(one)) != 0).alias("bit")))
    variants = prints.select("fp", F.explode(F.array(*whole, *cut)).alias("v")).select("fp", "v.*")
    left = variants.where("bit is null or not bit").select(F.col("fp").alias("a"), "key", "s", "bit")
    right = variants.where("bit is null or bit").select(F.col("fp").alias("b"), "key", F.col("bit").alias("b_bit"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    first = F.lit(True)
    for s, mask in enumerate(masks[:-1]):
        first = first & ((F.col("s") <= s) | (F.bit_count(differ.bitwiseAND(F.lit(mask))) > 1))
    once = F.col("bit").isNotNull() | (F.col("a") < F.col("b"))
    same_kind = F.col("bit").isNull() == F.col("b_bit").isNull()
    return (left.join(right, "key").where(same_kind & once & (F.bit_count(differ) <= bits) & (differ != 0) & first)
            .select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    bits: int = 4) -> DataFrame:
    """Links documents whose fingerprints differ in at most ``bits`` bits.

    Returns one row per document: ``id_col, fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links reach. Texts that are null or without
    words have fingerprint zero and link like any other. Rows repeated in full count
    once; documents without an id take part, and a group of only such documents has a
    null ``component_id``. Other columns are not read. An empty table gives no rows.
    """
    rows = cut_lineage(docs.select(row_key(id_col, text_col).alias("row"),
                                   fingerprints(F.col(text_col), shingle).alias("fp")))
    prints = cut_lineage(rows.groupBy("fp").agg(F.min("row.id").alias("first_id")))
    roots = connected_components(near_pairs(prints, bits))
    rooted = prints.join(roots, F.col("fp") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rooted.select("fp", "root").join(smallest, "root").select("fp", "component_id")
    return (rows.distinct().join(found, "fp")
            .select(F.col("row.id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                    "component_id"))
