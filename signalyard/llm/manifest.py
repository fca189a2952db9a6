"""A Merkle manifest of a table, and the check of received rows against it.

Every row is a leaf, and every group of rows (say, a source) has a tree of its own; a last
tree joins the groups' roots. Sixteen consecutive nodes hash into one. Leaves are cut into
aligned blocks of 16 x 16 x 16, so the lowest three levels of a tree are built inside one
task, the next three from the blocks' roots, and so on.

The tree is persistent: a changed leaf makes a version that copies the leaf's ancestors and
shares every other node. A block receives the untouched nodes beside its own way to the
root, so each version is continued to the top where its leaf is, and versions never gather
in the upper levels, however many rows have changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from signalyard.llm.tables import cut_lineage, number_rows

RUN = 16
LEVELS = 3
BLOCK = RUN**LEVELS


def combine(*digests: str) -> str:
    """The digest, as hex text, of digests in a row."""
    return sha256("".join(digests).encode()).hexdigest()


def height(nodes: int) -> int:
    """How many levels a tree has above so many nodes."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // RUN), levels + 1
    return levels


class BlockTree:
    """At most 4096 consecutive nodes and those above them, which all versions share.

    ``nodes`` is the size of the whole tree on the lowest level; a small one ends early.
    """

    def __init__(self, digests: Sequence[str], nodes: int):
        self.levels = [list(digests)]
        for _ in range(min(LEVELS, height(nodes))):
            below = self.levels[-1]
            self.levels.append([combine(*below[at:at + RUN]) for at in range(0, len(below), RUN)])
        self.root = self.levels[-1][0]

    def beside(self, place: int) -> list[str]:
        """What lies left and right of the way from a node to the block's root, from below."""
        found = []
        for nodes in self.levels[:-1]:
            first = place - place % RUN
            found += ["".join(nodes[first:place]), "".join(nodes[place + 1:first + RUN])]
            place //= RUN
        return found


def copied_path(leaf: str, beside: Sequence[str]) -> list[str]:
    """The nodes that a version with this leaf has of its own, from the leaf to the root."""
    copied = [leaf]
    for left, right in zip(beside[::2], beside[1::2], strict=True):
        copied.append(combine(left, copied[-1], right))
    return copied


@F.pandas_udf(StringType())
def _root(digests: pd.Series, nodes: pd.Series) -> pd.Series:
    return pd.Series([BlockTree(*row).root for row in zip(digests, nodes, strict=True)])


@F.pandas_udf(ArrayType(ArrayType(StringType())))
def _ways(digests: pd.Series, nodes: pd.Series, above: pd.Series) -> pd.Series:
    """Per node of a block, what lies beside its whole way to the last root."""
    trees = [BlockTree(*row) for row in zip(digests, nodes, strict=True)]
    return pd.Series([[tree.beside(at) + list(upper) for at in range(len(tree.levels[0]))]
                      for tree, upper in zip(trees, above, strict=True)])


@F.pandas_udf(ArrayType(ArrayType(StringType())))
def _checks(digests: pd.Series, received: pd.Series, nodes: pd.Series, above: pd.Series) -> pd.Series:
    """Per leaf of a block, the digest of what lies beside its way, and the root of the version received."""
    found = []
    for row, got, size, upper in zip(digests, received, nodes, above, strict=True):
        tree, upper = BlockTree(row, size), list(upper)
        ways = [tree.beside(at) + upper for at in range(len(row))]
        found.append([[combine(*way), copied_path(leaf, way)[-1]] for leaf, way in zip(got, ways, strict=True)])
    return pd.Series(found)


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: every value as ``<bytes>:<value>``, a null as ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def _blocks(nodes: DataFrame, *more: str) -> DataFrame:
    """Rows ``tree, place, n`` (nodes of the tree), ``digest`` as a row for each block, with its root."""
    rows = (nodes.groupBy("tree", "n", F.floor(F.col("place") / BLOCK).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "digest", *more))).alias("nodes")))
    return cut_lineage(rows.withColumn("root", _root("nodes.digest", "n")))


def _rounds(nodes: DataFrame, *more: str) -> list[DataFrame]:
    """The blocks of three levels at a time, until every tree is down to the block of its root."""
    found = [_blocks(nodes, *more)]
    while found[-1].where("block > 0").take(1):
        found.append(_blocks(found[-1].select("tree", F.col("block").alias("place"), F.col("root").alias("digest"),
                                              F.ceil(F.col("n") / BLOCK).alias("n"))))
    return found


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, block, above`` from the last round's blocks down to the nodes of the first round given."""
    for blocks in reversed(rounds):
        ways = blocks.join(above, ["tree", "block"]).select("tree", "block", _ways("nodes.digest", "n", "above").alias("w"))
        above = ways.select("tree", "block", F.posexplode("w").alias("at", "above")).select(
            "tree", (F.col("block") * BLOCK + F.col("at")).alias("block"), "above")
    return above


def verify_rows(rows: DataFrame, id_col: str, group_col: str, columns: Sequence[str],
                received: dict[str, str] | None = None) -> DataFrame:
    """Builds the manifest of ``rows`` over ``columns`` and checks what was received against it.

    ``received`` names, for columns that may have changed since, the column with the value
    received. Leaves ascend by id within their group, groups by name; nulls come first.
    Returns one row per row: ``id_col, leaf, subroot`` (the group's), ``root, proof_sha256``
    (of the nodes beside the leaf's way to the root), ``folded_root`` (from the leaf received
    and those nodes) and ``verified``. Rows repeated in full are a leaf each. An empty table
    gives no rows. Other columns are not read.
    """
    received = received or {}
    changed = F.lit(False)
    for name, other in received.items():
        changed = changed | ~F.col(name).eqNullSafe(F.col(other))
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # no name sorts before any
    leaves = rows.select(tree.alias("tree"), F.col(id_col).alias("id"),
                         leaf_digest([F.col(name) for name in columns]).alias("digest"),
                         F.when(changed, leaf_digest([F.col(received.get(name, name)) for name in columns])).alias("got"))
    rounds = _rounds(number_rows(leaves, ["tree"], ["id", "digest", "got"]), "id", "got")

    # The roots of the groups are the leaves of the last tree.
    subroots = rounds[-1].select("tree", "root")
    groups = number_rows(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("digest")),
                         ["tree"], ["group"])
    last = _rounds(groups)
    above = _descend(last, last[-1].select("tree", "block", F.array().cast("array<string>").alias("above")))
    above = above.join(groups.withColumnRenamed("place", "block"), "block").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("block"), "above")
    above = _descend(rounds[1:], above)

    got = F.transform("nodes", lambda node: F.coalesce(node["got"], node["digest"]))
    checked = (rounds[0].join(above, ["tree", "block"])
               .withColumn("checks", _checks("nodes.digest", got, "n", "above"))
               .select("tree", F.explode(F.arrays_zip("nodes", "checks")).alias("leaf")))
    whole = last[-1].select(F.col("root").alias("whole"))
    return (checked.join(F.broadcast(subroots), "tree").join(F.broadcast(whole))
            .select(F.col("leaf.nodes.id").alias(id_col), F.col("leaf.nodes.digest").alias("leaf"),
                    F.col("root").alias("subroot"), F.col("whole").alias("root"),
                    F.col("leaf.checks")[0].alias("proof_sha256"), F.col("leaf.checks")[1].alias("folded_root"),
                    (F.col("leaf.checks")[1] == F.col("whole")).alias("verified")))
