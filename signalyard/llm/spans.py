"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than training sees. So each text is
encoded once, every token keeps the bytes it covers, and the token spans are joined to
the section spans. A token that crosses a boundary goes to the section that holds most
of its bytes, and on a tie to the earlier one; it is counted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.encoding import encoder


def allocate(token_ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and boundary-crossing tokens per section; both arguments ascend to the same end."""
    token_starts = np.concatenate(([0], token_ends[:-1])).astype(np.int64)
    first = np.searchsorted(section_ends, token_starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    home = first.copy()
    for t in np.flatnonzero(first < last):
        edges = np.clip(section_ends[first[t]:last[t] + 1], token_starts[t], token_ends[t])
        home[t] = first[t] + int(np.argmax(np.diff(edges, prepend=token_starts[t])))
    crossing = np.bincount(home[first < last], minlength=len(section_ends))
    return np.bincount(home, minlength=len(section_ends)), crossing


def section_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", sections: list[str] | None = None,
                   text_col: str = "text") -> DataFrame:
    """Token counts per section: ``id_col, section, tokens, crossing_tokens``.

    By default the sections are the lines of ``text_col``, numbered from 0, each with its
    line end. With ``sections``, a list of columns, the whole text is those fields joined
    by line ends, and they are the sections in that order. Every document gives a row per
    section, with zero tokens where it is empty; null texts and fields are empty. Repeated
    ids give their own rows. Counts of a document add up to the tokens of its whole text.
    """
    if sections:
        parts = F.array(*[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in sections])
    else:
        parts = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = encoder(vocabulary)
        for batch in batches:
            ids, numbers, totals, crossings = [], [], [], []
            for doc, pieces in zip(batch["id"], batch["parts"], strict=True):
                text = "\n".join(pieces)
                # Every section but the last ends after its line end.
                ends = np.cumsum([len(piece.encode()) + 1 for piece in pieces])
                ends[-1] -= 1
                found, crossing = allocate(tokens.byte_ends(tokens.encode(text)), ends)
                ids += [doc] * len(pieces)
                numbers.append(np.arange(len(pieces)))
                totals.append(found[:len(pieces)])
                crossings.append(crossing[:len(pieces)])
            if ids:
                yield pd.DataFrame({"id": ids, "section": np.concatenate(numbers),
                                    "tokens": np.concatenate(totals), "crossing_tokens": np.concatenate(crossings)})

    # Ids travel as text: pandas would turn longs with nulls into doubles.
    rows = docs.select(F.col(id_col).cast("string").alias("id"), parts.alias("parts"))
    return (rows.mapInPandas(count, "id string, section int, tokens long, crossing_tokens long")
            .select(F.col("id").cast("long").alias(id_col), "section", "tokens", "crossing_tokens"))
