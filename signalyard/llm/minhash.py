"""Near-duplicate detection by shared word shingles, with MinHash bands and odd sketches.

Each document is the set of its distinct word shingles. 240 samples of the set, in bands of
six, are the keys under which documents meet; two sets with a similarity of 0.85 miss each
other once in 160 million times. The same samples, folded into a bitmap that keeps only the
parity of every bit, make an odd sketch: the bits in which two sketches differ tell a high
similarity precisely, so most chance meetings end there. What is left is confirmed on the
full sets.

Documents with equal sets are one node. The nodes of a key are first compared with one of
them only, its hub, which joins a group of copies in as many pairs as it has members. Nodes
that their hub did not reach may still be linked with each other: they are compared block
against block inside the tasks, and only links leave those.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.graph import connected_components
from signalyard.llm.tables import cut_lineage, possibly_in, row_key

BANDS, ROWS = 40, 6
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
# Estimates vary by 0.025 around the true similarity; those this far below the bound are dropped.
MARGIN = 0.2

_SPACE = re.compile(rb"[ \t-\r]")
_PIECE = 1 << 20
_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FLIPS = _rng.integers(0, 2**32, (SAMPLES, 1), dtype=np.uint32)
_TURNS = _rng.integers(0, 2**31, (SAMPLES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


class WordHashes(dict):
    """Maps a word to its 64-bit hash; it forgets all words when it holds too many."""

    most_words = 300_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most_words:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = WordHashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _FACTORS[-1]
    return values ^ (values >> np.uint64(29))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """The hashes, rising, of a UTF-8 text's distinct shingles of so many words.

    A-Z count as a-z, and words end at ASCII white space. A text with fewer words has one
    shingle, a text without words none. Long texts are cut at white space piece by piece.
    """
    text, parts, start = text or b"", [], 0
    while start < len(text):
        cut = _SPACE.search(text, start + _PIECE)
        end = cut.start() if cut else len(text)
        found = text[start:end].lower().split()
        parts.append(np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found)))
        start = end
    hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    size = min(words, len(hashes))
    if not size:
        return hashes
    sums = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for at in range(size):
        sums += hashes[at:at + len(sums)] * _FACTORS[at]
    return np.unique(_mixed(sums))


def samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the set's values under each of 240 permutations."""
    low = np.full(SAMPLES, 2**32 - 1, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(low, ((short[at:at + 2048] ^ _FLIPS) * _TURNS).min(axis=1), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit key for the samples of each band."""
    bands = low.reshape(BANDS, ROWS).astype(np.uint64)
    return _mixed((bands * _FACTORS[:ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _FACTORS[ROWS])


def odd_sketch(low: np.ndarray) -> np.ndarray:
    """Every sample flips one of 1024 bits; equal samples of two sets flip the same bit."""
    places = _mixed(low.astype(np.uint64) + np.arange(SAMPLES, dtype=np.uint64) * _FACTORS[ROWS + 1])
    odd = np.bincount((places % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def estimated_similarity(a: Column, b: Column) -> Column:
    """The similarity of two sets, from the bits in which their odd sketches differ."""
    differ = sum((F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(SKETCH_BITS // 64)), F.lit(0))
    share = F.least(2.0 * differ / SKETCH_BITS, F.lit(0.999))
    return 1 + SKETCH_BITS / (4 * SAMPLES) * F.log(1 - share)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _marks(text: Column, words: int) -> Column:
    @F.pandas_udf("n long, set binary, keys array<long>, sketch array<long>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, words)
            if len(shingles):
                low = samples(shingles)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), _signed(band_keys(low)), odd_sketch(low)))
            else:
                rows.append((0, None, None, None))
        return pd.DataFrame(rows, columns=["n", "set", "keys", "sketch"])

    return of(text.cast("binary"))


def full_sets(nodes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``node, shingles`` (packed longs) of the nodes, from the texts of their rows."""
    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, words).tobytes() for text in texts], dtype=object)

    asked = nodes.select("node", "row").withColumn("key", F.xxhash64("row"))
    texts = possibly_in(docs.withColumn("key", F.xxhash64("row")), "key", asked.select("key")).drop("key")
    return cut_lineage(texts.dropDuplicates(["row"]).join(asked.drop("key"), "row")
                       .select("node", shingles("text").alias("shingles")))


def close_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sizes and odd sketches allow a similarity of ``percent``."""
    sizes = nodes.select("node", "n", "sketch")
    return (pairs.join(sizes.toDF("a", "n_a", "sketch_a"), "a").join(sizes.toDF("b", "n_b", "sketch_b"), "b")
            .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            .where(estimated_similarity(F.col("sketch_a"), F.col("sketch_b")) >= percent / 100 - MARGIN)
            .select("a", "b"))


def confirmed_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are at least ``percent`` alike."""
    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        found = []
        for left, right in zip(a, b, strict=True):
            left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            common = len(np.intersect1d(left, right, assume_unique=True))
            found.append(100 * common >= percent * (len(left) + len(right) - common))
        return pd.Series(found, dtype=bool)

    return (pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
            .where(alike("set_a", "set_b")).select("a", "b"))


def common_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set on the left shares with each on the right."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, len(shared), 4096):
        part = shared[at:at + 4096]
        total += _members(left, part) @ _members(right, part).T
    return total.astype(np.int64)


def _members(sets: list[np.ndarray], values: np.ndarray) -> np.ndarray:
    found = np.zeros((len(sets), len(values)), dtype=np.float32)
    for row, members in zip(found, sets, strict=True):
        inside = members[np.searchsorted(members, values[0]):np.searchsorted(members, values[-1], "right")]
        places = np.searchsorted(values, inside)
        row[places[values[places] == inside]] = 1
    return found


def links_apart(spokes: DataFrame, roots: DataFrame, sets: DataFrame, percent: int, block: int = 512) -> DataFrame:
    """Links between nodes of one ``hub`` that are in different components so far.

    Nodes outside the hub's largest component are compared with all of its nodes. A link
    between two components is enough to join them, so each cell of the grid of blocks hands on
    one for each pair of components.
    """
    placed = spokes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = placed.groupBy("hub", "root").agg(F.count("*").alias("size"))
    hubs = (parts.groupBy("hub").agg(F.max_by("root", F.struct("size", "root")).alias("main"), F.sum("size").alias("all"),
                                     F.max("size").alias("most")).where("`all` > most")
            .select("hub", "main", F.ceil(F.col("all") / block).alias("columns"),
                    F.ceil((F.col("all") - F.col("most")) / block).alias("rows")))
    placed = placed.join(hubs, "hub").withColumn("mark", F.xxhash64("node"))

    def cells(side: int, own: str, other: str) -> DataFrame:
        mine, others = F.pmod("mark", own).alias("mine"), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias("others")
        rows = placed if side else placed.where("root <> main")
        rows = rows.select("hub", "node", "root", mine, others, F.lit(side).alias("side"))
        return rows.select("hub", *[F.col(c) for c in (("others", "mine") if side else ("mine", "others"))], "side", "node",
                           "root").toDF("hub", "i", "j", "side", "node", "root")

    grid = cells(0, "rows", "columns").union(cells(1, "columns", "rows")).join(sets, "node")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(batch.itertuples(index=False) for batch in batches)
        for _, cell in groupby(rows, key=lambda row: (row.hub, row.i, row.j)):
            sides = [], []
            for row in cell:
                sides[row.side].append((row.node, row.root, np.frombuffer(row.shingles, np.uint64)))
            if not all(sides):
                continue
            (a, root_a, left), (b, root_b, right) = (list(zip(*side, strict=True)) for side in sides)
            common = common_sizes(left, right)
            union = np.array([[len(s)] for s in left]) + np.array([len(s) for s in right]) - common
            hits = np.nonzero((100 * common >= percent * union) & (np.array(root_a)[:, None] != np.array(root_b)))
            found = pd.DataFrame({"a": np.array(a)[hits[0]], "b": np.array(b)[hits[1]],
                                  "x": np.array(root_a)[hits[0]], "y": np.array(root_b)[hits[1]]})
            yield found.drop_duplicates(["x", "y"])[["a", "b"]]

    return (grid.repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j")
            .select("hub", "i", "j", "side", "node", "root", "shingles").mapInPandas(compare, "a long, b long"))


def near_duplicate_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                        percent: int = 85) -> DataFrame:
    """Links documents that share at least ``percent`` of the word shingles of both.

    Returns one row per document: ``id_col, n_shingles, component_id`` (the smallest id that
    links reach) and ``kept`` (whether it is that document). A text that is null or has no
    words is linked with nothing. Rows repeated in full count once; documents without an id
    take part and are never kept unless alone. Other columns are not read. An empty table
    gives no rows.
    """
    docs = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).cast("binary").alias("text"))
    marked = cut_lineage(docs.select("row", _marks(F.col("text"), words).alias("m")))
    rows = marked.select("row", "m.*")
    nodes = cut_lineage(rows.where("n > 0").groupBy("set").agg(
        F.min("row").alias("row"), F.min("row.id").alias("first_id"), F.any_value("n").alias("n"),
        F.any_value("keys").alias("keys"), F.any_value("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()))

    index = nodes.select("node", F.explode("keys").alias("key"))
    shared = index.groupBy("key").agg(F.count("*").alias("met")).where("met > 1")
    shared = cut_lineage(shared)
    met = cut_lineage(possibly_in(index, "key", shared.select("key")).join(shared, "key"))
    # The node that meets most others is likely in the middle of its group, and linked with all of it.
    weights = met.groupBy("node").agg(F.sum("met").alias("weight"))
    hubs = met.join(weights, "node").groupBy("key").agg(F.max_by("node", F.struct("weight", "node")).alias("hub"))
    spokes = cut_lineage(met.join(hubs, "key").select("hub", "node").distinct())

    sets = full_sets(nodes.join(weights.select("node"), "node", "left_semi"), docs, words)
    pairs = spokes.where("hub <> node").toDF("a", "b")
    links = cut_lineage(confirmed_pairs(close_pairs(pairs, nodes, percent), sets, percent))
    links = links.union(links_apart(spokes, connected_components(links), sets, percent))

    rooted = (nodes.select("set", "node", "first_id").join(connected_components(links), "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rooted.select("set", "root").join(smallest, "root").select("set", "component_id")
    own = F.when(F.col("n") == 0, F.col("row.id")).otherwise(F.col("component_id"))
    return (rows.select("row", "n", "set").distinct().join(found, "set", "left")
            .select(F.col("row.id").alias(id_col), F.col("n").alias("n_shingles"), own.alias("component_id"),
                    F.col("row.id").eqNullSafe(own).alias("kept")))
