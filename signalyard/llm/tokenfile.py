"""Token files: packed id streams with an index of documents.

A segment holds the ids of consecutive documents in blocks of 512. From each block its
minimum is subtracted; the rest is packed at the width that fits nine tenths of the
block, and larger values go to an exception list. An index has every block's start, so a
range of ids is read without unpacking the rest. Segments are rows of a Parquet table,
which Spark writes to and reads from any store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.llm.encoding import encoder, pack

BLOCK = 512
_LANES = BLOCK // 32
_FIT = int(0.9 * (BLOCK - 1))
SEGMENT_BYTES = 4_000_000
SEGMENT_SCHEMA = "shard int, segment int, ids array<long>, lengths array<long>, n_tokens long, data binary"
DOCUMENT_SCHEMA = "shard int, segment int, id long, at long, n_tokens long, ids_crc32 long"


def pack_stream(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as blocks.

    Layout, all unsigned 32-bit little-endian: id count, block count, exception count;
    then per block its minimum, width and start (in words of the packed area); the
    exceptions' places and values; the packed area.
    """
    count = -(-len(ids) // BLOCK)
    blocks = np.pad(ids.astype("<u4"), (0, count * BLOCK - len(ids)), mode="edge" if len(ids) else "constant")
    blocks = blocks.reshape(count, BLOCK)
    low = blocks.min(axis=1, initial=2**32 - 1).astype("<u4")
    rest = blocks - low[:, None]
    widths = np.ceil(np.log2(np.partition(rest, _FIT, axis=1)[:, _FIT].astype(np.float64) + 1)).astype("<u4")
    over = (rest.astype(np.uint64) >> widths[:, None].astype(np.uint64)) > 0
    places = np.flatnonzero(over).astype("<u4")
    values = rest[over].astype("<u4")
    rest[over] = 0
    starts = np.concatenate(([0], np.cumsum(widths * _LANES))).astype("<u4")
    words = np.zeros(int(starts[-1]), dtype="<u4")
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        lanes = rest[chosen].reshape(-1, 32, _LANES)
        out = np.zeros((len(chosen), width, _LANES), dtype="<u4")
        for lane in range(32):
            word, shift = divmod(lane * width, 32)
            out[:, word] |= lanes[:, lane] << np.uint32(shift)
            if shift + width > 32:
                out[:, word + 1] |= lanes[:, lane] >> np.uint32(32 - shift)
        words[starts[chosen][:, None] + np.arange(width * _LANES)] = out.reshape(len(chosen), -1)
    head = np.array([len(ids), count, len(places)], dtype="<u4")
    return b"".join(part.tobytes() for part in (head, low, widths, starts[:-1], places, values, words))


def unpack_stream(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop``; only the blocks that hold them are unpacked."""
    total, count, exceptions = np.frombuffer(data, "<u4", 3).tolist()
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, dtype="<u4")
    low, widths, starts = np.frombuffer(data, "<u4", 3 * count, 12).reshape(3, count)
    places, values = np.frombuffer(data, "<u4", 2 * exceptions, 12 + 12 * count).reshape(2, exceptions)
    words = np.frombuffer(data, "<u4", -1, 12 + 12 * count + 8 * exceptions)
    first, last = start // BLOCK, -(-stop // BLOCK)
    blocks = np.zeros((last - first, BLOCK), dtype="<u4")
    for width in np.unique(widths[first:last]).tolist():
        if not width:
            continue
        chosen = np.flatnonzero(widths[first:last] == width)
        packed = words[starts[first:last][chosen][:, None] + np.arange(width * _LANES)].reshape(-1, width, _LANES)
        mask = np.uint32(2**width - 1)
        lanes = np.empty((len(chosen), 32, _LANES), dtype="<u4")
        for lane in range(32):
            word, shift = divmod(lane * width, 32)
            value = packed[:, word] >> np.uint32(shift)
            if shift + width > 32:
                value = value | (packed[:, word + 1] << np.uint32(32 - shift))
            lanes[:, lane] = value & mask
        blocks[chosen] = lanes.reshape(len(chosen), BLOCK)
    a, b = np.searchsorted(places, [first * BLOCK, last * BLOCK])
    flat = blocks.reshape(-1)
    flat[places[a:b] - first * BLOCK] = values[a:b]
    return (blocks + low[first:last, None]).reshape(-1)[start - first * BLOCK:stop - first * BLOCK]


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                     text_col: str = "text") -> None:
    """Encode every whole text, end it with ``end_id`` and write all in ascending id order.

    Null texts are empty and leave only the end id; documents without an id come first.
    Repeated ids each keep their own entry.
    """
    end = pack([end_id])

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, shard, number = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        ids, streams, size = [], [], 0

        def flush() -> pd.DataFrame:
            lengths = [len(stream) // 4 for stream in streams]
            data = pack_stream(np.frombuffer(b"".join(streams), dtype="<u4"))
            return pd.DataFrame({"shard": [shard], "segment": [number], "ids": [list(ids)], "lengths": [lengths],
                                 "n_tokens": [sum(lengths)], "data": [data]})

        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                ids.append(None if doc is None else int(doc))
                streams.append(encode(text) + end)
                size += len(streams[-1])
                if size >= SEGMENT_BYTES:
                    yield flush()
                    ids, streams, size, number = [], [], 0, number + 1
        if ids:
            yield flush()

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .withColumn("id", F.col("id").cast("string"))  # pandas would turn longs with nulls into doubles
     .mapInPandas(segments, SEGMENT_SCHEMA).write.parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the file alone: ``id, start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its unpacked ids."""
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                stream = memoryview(unpack_stream(row.data).astype("<u4").tobytes())
                ends = np.cumsum(np.asarray(row.lengths, dtype=np.int64))
                starts = ends - row.lengths
                yield pd.DataFrame({
                    "shard": row.shard, "segment": row.segment, "id": pd.array(row.ids, dtype="Int64"),
                    "at": starts, "n_tokens": row.lengths,
                    "ids_crc32": [zlib.crc32(stream[4 * a:4 * b]) for a, b in zip(starts, ends, strict=True)]})

    table = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    sizes = table.select("shard", "segment", "n_tokens")
    # One row per writing task is small enough to add up in one place.
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("size")).select(
        "shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("segment")
    starts = (sizes.withColumn("segment_start", F.sum("n_tokens").over(within) - F.col("n_tokens"))
              .join(shards, "shard")
              .select("shard", "segment", (F.col("segment_start") + F.col("shard_start")).alias("before")))
    return (table.mapInPandas(documents, DOCUMENT_SCHEMA).join(starts, ["shard", "segment"])
            .select("id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))
