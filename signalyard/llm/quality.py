"""Text quality from weak labels.

Eight heuristic labellers look at each text and vote good, bad or not at all. Expectation
maximisation over the counts of all vote patterns finds how accurate each labeller is,
without any true label, and so the probability that a text is good given its votes. A
linear scorer over hashed features then learns these posteriors and generalises to texts
on which the labellers are silent or split.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.tables import cut_lineage, row_key

FEATURES = 2048
# Per labeller: votes bad from the first bound up, good up to the second, else not at all.
# Good votes rest on evidence of their own (small words between others, sentences that end in
# different words), so they meet bad votes on the same texts and each kind tests the other.
# Silence is no evidence.
LABELLERS = {
    "symbols": (0.07, None), "capitals": (0.5, None), "repeats": (0.15, None), "bare_symbols": (0.08, None),
    "stale_pairs": (0.5, None), "odd_words": (0.3, None), "function_words": (None, 0.93), "sentences": (None, 0.5),
}
# A labeller is taken to be right this often until the texts say otherwise; the belief
# weighs as much as this many texts.
_ACCURACY, _BELIEF = 0.9, 100.0
# Common small words of English, German, French, Spanish, Italian, Dutch and Portuguese.
_FUNCTION_WORDS = frozenset(
    b"the of and to in is that for with as was der die und das von den mit ist ein zu de la le les et des que un une "
    b"en el los y del se por il di e che per non een het van o a do da em".split())
# A word of letters and digits, with at most one stop and one quote or bracket around it.
_PLAIN_WORD = re.compile(rb"(?<!\S)[\"'(]?[A-Za-z0-9\x80-\xff]+(?:['-][A-Za-z0-9\x80-\xff]+)*[.,;:?!]?[\"')]?(?!\S)")


def measures(text: bytes) -> list[float]:
    """What each labeller looks at, from 0 (as in prose) to 1."""
    data = np.frombuffer(text, dtype=np.uint8)
    words = text.split()
    n = max(len(words), 1)
    small = [word in _FUNCTION_WORDS for word in words]
    pairs = set(zip(words, words[1:], strict=False))
    ends = sum(last[-1:] in b".?!" and last[-2:-1] not in b".?!" for _, last in pairs) / n
    kinds = np.bincount(_KINDS[data], minlength=4)
    return [
        kinds[3] / max(len(data), 1),
        kinds[1] / max(kinds[1] + kinds[2], 1),
        sum(map(bytes.__eq__, words, words[1:])) / n,
        sum(len(word) == 1 and word in b"|*#&%$=+~<>/\\-_" for word in words) / n,
        1 - len(pairs) / max(len(words) - 1, 1) if len(words) > 1 else 0.0,
        1 - len(_PLAIN_WORD.findall(text)) / n,
        1 - sum(here and not after for here, after in zip(small, small[1:], strict=False)) / n,
        0.0 if 0.03 <= ends <= 0.3 else 1.0,
    ]


# 1 capital, 2 small letter, 3 symbol, 0 the rest (digits, white space, stops, non-ASCII bytes).
_KINDS = np.array([1 if 65 <= b <= 90 else 2 if 97 <= b <= 122 else
                   3 if 33 <= b < 127 and not chr(b).isalnum() and b not in b".,'-" else 0 for b in range(256)])


def votes(found: list[float]) -> int:
    """The votes as one number in base 3: 0 bad, 1 good, 2 none."""
    code = 0
    for value, (bad, good) in zip(found, LABELLERS.values(), strict=True):
        vote = 0 if bad is not None and value >= bad else 1 if good is not None and value <= good else 2
        code = 3 * code + vote
    return code


def label_posteriors(patterns: dict[int, int], rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of every vote pattern, and how often each labeller is right when it speaks.

    Expectation: the votes' accuracies give each pattern's posterior. Maximisation: the
    posteriors give the accuracies. Good and bad count as equally likely beforehand: were the
    share of good texts learnt too, it would outvote a labeller that alone sees some kind of
    junk, and so unlearn it. ``patterns`` holds how many texts have each pattern.
    """
    size = len(LABELLERS)
    codes = np.arange(3**size)
    table = np.stack([codes // 3**(size - 1 - i) % 3 for i in range(size)], axis=1)
    counts = np.zeros(len(codes))
    counts[list(patterns)] = list(patterns.values())
    accuracy = np.full(size, _ACCURACY)
    for _ in range(rounds):
        odds = np.log(accuracy / (1 - accuracy))
        good = 1 / (1 + np.exp(-((table == 1) * odds - (table == 0) * odds).sum(axis=1)))
        right = np.where(table == 1, good[:, None], np.where(table == 0, 1 - good[:, None], 0))
        spoken = counts @ (table < 2)
        accuracy = (counts @ right + _ACCURACY * _BELIEF) / (spoken + _BELIEF)
        accuracy = np.clip(accuracy, 0.55, 0.99)
    return good, accuracy


def features(text: bytes, found: list[float]) -> np.ndarray:
    """Hashed byte trigrams, on a root scale and with length one, and hashed levels of the measures."""
    data = np.frombuffer(b" " + text + b" ", dtype=np.uint8).astype(np.uint32)
    grams = (data[:-2] * np.uint32(2654435761) + data[1:-1] * np.uint32(40503) + data[2:] * np.uint32(69069)) >> 7
    vector = np.sqrt(np.bincount(grams % FEATURES, minlength=FEATURES))
    vector /= max(np.linalg.norm(vector), 1e-9)
    for name, value in zip(LABELLERS, found, strict=True):
        vector[zlib.crc32(f"{name} {min(int(10 * value), 20)}".encode()) % FEATURES] += 0.5
    return vector.astype(np.float32)


def fit_scorer(x: np.ndarray, target: np.ndarray, steps: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Weights and bias of a logistic scorer for soft targets, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    weights = ahead = np.zeros(x.shape[1])
    rate = 4 / max(float((x**2).sum(axis=1).max(initial=1)), 1)
    for step in range(steps if len(x) else 0):
        miss = 1 / (1 + np.exp(-(x @ ahead))) - target
        moved = ahead - rate * (x.T @ miss / len(x) + decay * ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", train_rows: int = 4000,
                  min_score: float = 0.5) -> DataFrame:
    """One row per document: ``id_col, quality`` (0 to 1), ``label_posterior, kept``.

    Labeller accuracies come from the votes on all documents; the scorer is fitted on about
    ``train_rows`` of them, picked by hash, and scores every whole text. A null or empty
    text has quality 0. Rows repeated in full give one row. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(row_key(id_col, text_col).alias("row"), text.alias("text"))

    @F.pandas_udf("int")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(measures(text)) for text in texts], dtype="int32")

    voted = cut_lineage(rows.select("row", vote("text").alias("pattern")).distinct())
    patterns = {row["pattern"]: row["count"] for row in voted.groupBy("pattern").count().collect()}
    posterior, _ = label_posteriors(patterns)
    share = min(1.0, train_rows / max(sum(patterns.values()), 1))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [measures(text) for text in batch["text"]]
            yield pd.DataFrame({"x": [features(text, m).tobytes() for text, m in zip(batch["text"], found, strict=True)],
                                "pattern": [votes(m) for m in found]})

    picked = rows.where(F.pmod(F.xxhash64("row"), F.lit(2**40)) < F.lit(int(share * 2**40)))
    sample = picked.select("text").mapInPandas(examples, "x binary, pattern int").toPandas()
    x = np.frombuffer(b"".join(sample["x"]), dtype=np.float32).reshape(-1, FEATURES)
    weights = fit_scorer(x, posterior[sample["pattern"].to_numpy(dtype=np.int64)])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(1 / (1 + np.exp(-(features(text, measures(text)) @ weights[:-1] + weights[-1]))))
                          if text.strip() else 0.0 for text in texts], dtype="float64")

    scored = rows.select("row", score("text").alias("quality")).distinct()
    chances = F.lit(posterior)
    return scored.join(voted, "row").select(
        F.col("row.id").alias(id_col), "quality", F.get(chances, F.col("pattern")).alias("label_posterior"),
        (F.col("quality") >= min_score).alias("kept"))
