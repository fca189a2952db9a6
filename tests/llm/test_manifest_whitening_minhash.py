"""The manifest, whitening and shared-shingle operators against plain versions on small made-up rows."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from signalyard.llm import manifest, minhash, whitening


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][at:at + 16]) for at in range(0, len(found[-1]), 16)])
    return found


def test_manifest_equals_a_plain_tree(spark):
    # A group over two rounds of blocks, small groups, one leaf alone, and rows without group, id or text.
    rows = [("big", i, f"Text {i}") for i in range(4100)] + [("é", i, "Same") for i in range(17)]
    rows += [("one", 5, "alone"), (None, 1, None), (None, None, "no id"), ("one more", 2, ""), ("one more", 2, "again")]
    got_text = {("big", 7): "other", ("one", 5): None, (None, 1): ""}
    table = [(g, i, t, got_text.get((g, i), t), "clash") for g, i, t in rows]
    df = spark.createDataFrame(table, "g string, id long, t string, got string, tree string").repartition(3)
    result = manifest.verify_rows(df, "id", "g", ["id", "t"], {"t": "got"}).collect()

    def leaf(i, t):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, t)])

    groups = {}
    for g, i, t, got, _ in sorted(table, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None,
                                                       r[1] or 0, leaf(r[1], r[2]))):
        groups.setdefault(g, []).append((i, leaf(i, t), leaf(i, got)))
    trees = {g: levels([leaf for _, leaf, _ in members]) for g, members in groups.items()}
    top = levels([tree[-1][0] for tree in trees.values()])
    want = []
    for at, (g, members) in enumerate(groups.items()):
        for place, (i, old, now) in enumerate(members):
            beside = []
            for tree, p in ((trees[g], place), (top, at)):
                for nodes in tree[:-1]:
                    first = p - p % 16
                    left, right = nodes[first:p], nodes[p + 1:first + 16]
                    beside += left + right
                    now, p = digest(*left, now, *right), p // 16
            want.append((i, old, trees[g][-1][0], top[-1][0], digest(*beside), now, now == top[-1][0]))
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, result), key=key) == sorted(want, key=key)
    assert sum(not row.verified for row in result) == 3
    assert manifest.verify_rows(df.where("false"), "id", "g", ["t"]).collect() == []


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    rows = (rng.standard_normal((300, 40)) @ rng.standard_normal((40, 40)) * 50).astype(int)
    table = [(i, row.tolist(), 0) for i, row in enumerate(np.vstack([rows, rows[:50]]))]
    odd = [(900, None, 0), (901, [1, 2], 0), (902, [None] * 40, 0)]
    df = spark.createDataFrame(table + odd, "id long, x array<long>, component int")
    got = whitening.whiten(df, 3).orderBy("id", "component").toPandas()
    sums, n = rows.sum(axis=0), len(rows)
    apart = rows - sums / n
    values, vectors = np.linalg.eigh(apart.T @ apart / n)
    want = (apart @ vectors / np.sqrt(values))[:, :-4:-1]
    found = got["whitened"].to_numpy().reshape(-1, 3)
    assert len(found) == 350 and np.allclose(found[:50], found[300:], atol=1e-12)
    assert np.abs(found[:300] * np.sign((found[:300] * want).sum(axis=0)) - want).max() < 1e-9
    assert np.allclose(got["explained"][:3], values[:-4:-1] / values.sum(), rtol=1e-9) and got["identity_error"][0] < 1e-9
    assert got["deviation"][::3].tolist()[:300] == ((n * rows - sums)**2).sum(axis=1).tolist()
    same = spark.createDataFrame([(1, [3, 3]), (2, [3, 3])], "id long, x array<long>")
    assert whitening.whiten(same).collect() == [] and whitening.whiten(same.where("false")).collect() == []


def test_near_duplicate_sets_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for copies in (60, 25, 1, 1, 1):  # groups of copies with up to three changed words each
        base = rng.choices(words, k=120)
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(120)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [texts[0].upper().replace(" ", "\t"), "Two words", "two  WORDS ", "two", "", " \n", None, "a b c d e", "a b c d e a b c d e"]
    rows = [*enumerate(texts, 1), (3, texts[2]), (None, texts[0])]
    df = spark.createDataFrame([(i, t, "n", 1) for i, t in rows], "doc_id long, text string, node string, key int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicate_sets(df).collect()}
    sets = {}
    for i, text in rows[:-2]:
        found = (text or "").lower().split()
        sets[i] = {tuple(found[at:at + 5]) for at in range(max(1, len(found) - 4))} if found else set()
    root = {i: i for i in sets}
    for _ in range(20):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert got.pop(None) == (116, 1, False)
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert minhash.near_duplicate_sets(df.where("false")).collect() == []


def test_long_texts_are_cut_without_losing_shingles(monkeypatch):
    text = " ".join(random.Random(1).choices(["ab", "cd", "efg"], k=4000)).encode()
    whole = minhash.shingle_set(text, 5)
    monkeypatch.setattr(minhash, "_PIECE", 100)
    assert np.array_equal(minhash.shingle_set(text, 5), whole)


def test_block_comparison_counts_common_values():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 9000, size).astype(np.uint64)) for size in (1, 30, 4000, 9000)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert minhash.common_sizes(sets, sets).tolist() == want
