"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate, its target share over its actual share. Each
document draws its number of copies from the Poisson distribution of that mean, by
inverting it at a uniform number that a hash of the seed and the document gives. So the
draw needs no state, is the same on every run, and sources are never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.tables import cut_lineage, row_key

# A mean above this is drawn as a sum of independent parts, which is Poisson again.
_PART_MEAN = 8.0
# Beyond this many copies in one part the remaining probability is below 2 ** -53.
_PART_MOST = 48
# Rates of this many sources take a few MB; more are joined by a shuffle.
_BROADCAST_SOURCES = 50_000


def poisson(mean: Column, *seed: Column) -> Column:
    """A Poisson number with this mean: how many steps of its distribution lie below a hash."""
    parts = F.greatest(F.ceil(mean / _PART_MEAN), F.lit(1))
    share = mean / parts

    def draw(part: Column) -> Column:
        uniform = F.xxhash64(*seed, part).cast("double") / F.lit(2.0**64) + F.lit(0.5)
        start = F.struct(F.exp(-share).alias("p"), F.exp(-share).alias("below"), F.lit(0).alias("n"))

        def step(at: Column, n: Column) -> Column:
            p = at["p"] * share / n
            return F.when(at["below"] > uniform, at).otherwise(
                F.struct(p.alias("p"), (at["below"] + p).alias("below"), n.cast("int").alias("n")))

        return F.aggregate(F.sequence(F.lit(1), F.lit(_PART_MOST)), start, step, lambda at: at["n"])

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), parts.cast("int")), F.lit(0),
                                        lambda total, part: total + draw(part))).otherwise(0)


def repetition_rates(docs: DataFrame, source_col: str, weights: dict[str, float] | None, flatten: float,
                     total: float | None) -> DataFrame:
    """``source, rate``: mean copies per document; rates times documents add up to the total."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").cast("double").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("n", F.lit(flatten)))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
        weight = F.try_element_at(given, F.col("source")) if weights else F.lit(None)
        sizes = sizes.withColumn("weight", F.coalesce(weight.cast("double"), F.lit(0.0)))
    sizes = cut_lineage(sizes)
    documents, weight = sizes.agg(F.sum("n"), F.sum("weight")).first()
    scale = (documents if total is None else total) / weight if weight else 0.0
    return sizes.select("source", (F.col("weight") * scale / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5,
                total: float | None = None, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Repeats or leaves out documents so that sources meet their target weights, in random order.

    ``weights`` gives each source's weight, and one that it leaves out gets none; without
    it a source weighs its number of documents to the power ``flatten``, which lifts small
    sources. ``total`` is the expected number of rows, by default as many as came in.
    Returns all columns of ``docs`` plus ``copy``, counted from 1, which replaces a column
    of that name. A null source is a source of its own. Rows repeated in full draw the same
    number. An empty table stays empty.
    """
    rates = repetition_rates(docs, source_col, weights, flatten, total)
    if rates.count() <= _BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    row = row_key(id_col, text_col)
    plain = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"), row.alias("row"))
    drawn = (plain.join(rates, plain["source"].eqNullSafe(rates["source"]))
             .select("doc", "row", poisson(F.col("rate"), F.lit(seed), F.col("row")).alias("copies"))
             .where("copies > 0"))
    copies = drawn.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
                          F.col("row").alias("row"))
    place = F.xxhash64(F.lit(seed), F.lit("place"), F.col("row"), F.col("copy"))
    mixed = copies.select("doc", "copy", place.alias("place")).repartition("place").sortWithinPartitions("place")
    return mixed.select(*[F.col("doc")[name].alias(name) for name in docs.columns if name.lower() != "copy"], "copy")
