"""The text operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalyard.llm import exact, graph, jobs, language, lines, mixing, packing, quality, simhash, spans, tokenfile, topk
from signalyard.llm.encoding import TokenCounter, encoder, vocabulary

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, copy string, lines string, row string, "
          "name string, i int, id string, place string, key string")


def documents(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", 0, "c", "l", "r", "n", 1, "x", "p", "k") for i, t in rows], SCHEMA)


def random_texts(seed, count, letters="ab \n", longest=12):
    rng = random.Random(seed)
    texts = ["".join(rng.choices(letters, k=rng.randrange(longest))) for _ in range(count)]
    return [*enumerate(texts), (count, None), (count + 1, ""), (None, "ab"), (3, "another text"), (count, None)]


def test_exact_duplicates_match_grouping_by_text(spark):
    rows = random_texts(1, 300)
    got = exact.exact_duplicates(documents(spark, rows), block_chars=2).collect()
    groups = {}
    for i, text in set(rows):
        groups.setdefault(text or "", set()).add((i, text))
    assert len(got) == sum(map(len, groups.values()))
    for text, members in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        found = [r for r in got if r.text_sha256 == digest]
        keep = max((i for i, _ in members if i is not None), default=None)
        assert {r.doc_id for r in found} == {i for i, _ in members}
        assert {(r.keep_id, r.group_size) for r in found} == {(keep, len(members))}
        assert sum(r.kept for r in found) == 1


def test_components_match_a_search(spark):
    rng = random.Random(2)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(i, i + 1) for i in range(300, 360)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.root for r in graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in root.items() if n != r}


@pytest.mark.parametrize("bits", [1, 3, 4])
def test_near_pairs_match_all_comparisons(spark, bits):
    rng = random.Random(3)
    prints = {0, -1}
    for _ in range(40):
        centre = rng.getrandbits(64)
        for _ in range(8):
            value = centre
            for bit in rng.sample(range(64), rng.randrange(6)):
                value ^= 1 << bit
            prints.add(value - 2**64 if value >= 2**63 else value)
    got = simhash.near_pairs(spark.createDataFrame([(p,) for p in prints], "fp long"), bits).collect()
    want = {(a, b) for a, b in itertools.combinations(sorted(prints), 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= bits}
    assert len(got) == len(want)
    assert {(min(r), max(r)) for r in got} == want


def slow_fingerprint(text, shingle=4):
    import re

    import xxhash
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_slow_fingerprints(spark):
    rng = random.Random(4)
    base = [rng.choice(["Är", "b c", "The", "dog", "x,", "ÉT"]) for _ in range(60)]
    texts = [" ".join(base), "\t".join([*base[:-1], "end"]), "one two", "ONE two", None, "", " \n", "a b c d", "É"]
    rows = [*enumerate(texts), (0, texts[0]), (None, "one two")]
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert len(got) == len(set(rows))
    for r in got:
        if r.doc_id is not None:
            assert r.fingerprint == f"{prints[r.doc_id]:016x}"
            linked = {r.doc_id}
            for _ in texts:
                linked |= {j for j in prints for i in linked if (prints[i] ^ prints[j]).bit_count() <= 4}
            assert r.component_id == min(linked)


def within_one(a, b):
    """Whether at most one changed, missing or extra character separates two texts."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def test_line_dedup_matches_pairwise_comparison(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        rows.append((i, "\n".join("".join(rng.choices("abé", k=rng.randrange(8))) for _ in range(rng.randrange(6)))))
    rows += [(60, None), (61, ""), (62, "\n\n"), (63, "ab" * 500), (64, "ab" * 499 + "a"), (64, "ab" * 499 + "a")]
    got = lines.deduplicate_lines(documents(spark, rows), min_chars=4).collect()
    assert len(got) == len(rows)
    seen, want = [], {}
    for i, text in dict.fromkeys(rows):
        stay = []
        for line in (text or "").split("\n"):
            if not line or not (line in seen or len(line) >= 4 and any(within_one(line, other) for other in seen)):
                stay.append(line)
            seen.append(line)
        want[i] = None if text is None else "\n".join(stay)
    assert {r.doc_id: r.text for r in got} == want
    assert all(r.dropped_lines == r.lines - len(want[r.doc_id].split("\n")) or not want[r.doc_id]
               for r in got if r.text is not None)
    assert got[0].place == "p"


def test_languages_are_found_without_the_label(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    hidden = F.when(F.col("doc_id") % 2 == 0, F.col("lang"))
    got = language.identify_languages(docs.withColumn("declared", hidden), declared_col="declared")
    checked = got.join(docs, "doc_id").where("doc_id % 2 = 1 and n_chars > 100")
    right, rows, accepted = checked.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.count("*"),
                                        F.avg(F.col("accepted").cast("int"))).first()
    assert rows > 300
    assert right > 0.98
    assert accepted > 0.99


def test_language_evidence_decides_short_texts(spark):
    # Made-up pages: the text alone cannot tell the language of "12 ok".
    rows = [(i, "the cat and the dog with that hat", "en", "a.example.com") for i in range(40)]
    rows += [(40 + i, "der hund und die katze mit dem hut", "de", "b.example.de") for i in range(40)]
    rows += [(90, "12 ok", "de", "b.example.de"), (91, "12 ok", "en", "a.example.com"), (92, "12 34", "en", "a.example.com"),
             (93, None, "en", None), (94, "the dog", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert (got[90].language, got[91].language, got[94].language) == ("de", "en", "en")
    assert not got[92].accepted and not got[93].accepted and got[92].language is None


def test_rare_languages_are_found(spark):
    # Made-up texts: Italian has 12 of 4,000 rows; nobody declares the last three.
    rng = random.Random(8)
    words = {"en": "the cat and dog with that hat were there when she thought of what they brought".split(),
             "de": "der hund und die katze mit dem hut waren dort als sie nicht wusste was ich brachte".split(),
             "it": "il gatto e il cane con quel cappello erano qui quando lei pensava a cosa portavano".split()}
    labels = ["en"] * 2500 + ["de"] * 1488 + ["it"] * 12
    rows = [(i, " ".join(rng.choices(words[label], k=12)), label, "s") for i, label in enumerate(labels)]
    rows += [(4000, "quando il cane portavano quel gatto", None, "s"), (4001, "when the dog brought that hat", None, "s"),
             (4002, "zzx#qj zqx|yy xjq~zz", None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.language for r in language.identify_languages(docs).collect()}
    assert [i for i, label in enumerate(labels) if got[i] != label] == []
    assert (got[4000], got[4001]) == ("it", "en")
    assert got[4002] != "it"


def test_quality_agrees_with_held_out_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").withColumnRenamed("quality", "true")
    rows = quality.score_quality(docs).join(labels, "doc_id").collect()
    bad = [r for r in rows if r.true == 0]
    good = [r for r in rows if r.true == 1]
    assert sum(r.kept for r in good) / len(good) > 0.97
    assert sum(not r.kept for r in bad) / len(bad) > 0.8


def vote_pattern(**given: int) -> int:
    code = 0
    for name in quality.LABELLERS:
        code = 3 * code + given.get(name, 2)
    return code


def test_junk_that_one_labeller_sees_is_not_good():
    clean = vote_pattern(function_words=1, sentences=1)
    lone = {name: vote_pattern(**{name: 0}) for name, (bad, _) in quality.LABELLERS.items() if bad is not None}
    for name, pattern in lone.items():
        for share in (100, 500, 2000):
            good, accuracy = quality.label_posteriors({clean: 10_000 - share, pattern: share})
            assert good[pattern] < 0.2 and good[clean] > 0.9, name
            assert accuracy[list(quality.LABELLERS).index(name)] > 0.8


def test_labeller_accuracies_follow_the_update_rule():
    names = list(quality.LABELLERS)
    rng = random.Random(11)
    patterns = {tuple(rng.choice((0, 1, 2, 2)) for _ in names): rng.randrange(1, 400) for _ in range(40)}

    def chance(votes, right):
        weight = {0: 1.0, 1: 1.0}
        for truth in weight:
            for vote, accuracy in zip(votes, right, strict=True):
                if vote != 2:
                    weight[truth] *= accuracy if vote == truth else 1 - accuracy
        return weight[1] / (weight[0] + weight[1])

    right = [0.9] * len(names)
    for _ in range(5):
        agreed, spoken = [90.0] * len(names), [100.0] * len(names)
        for votes, count in patterns.items():
            good = chance(votes, right)
            for i, vote in enumerate(votes):
                if vote != 2:
                    agreed[i] += count * (good if vote else 1 - good)
                    spoken[i] += count
        before, right = right, [min(max(a / s, 0.55), 0.99) for a, s in zip(agreed, spoken, strict=True)]
    codes = {vote_pattern(**dict(zip(names, votes, strict=True))): votes for votes in patterns}
    good, accuracy = quality.label_posteriors({code: patterns[votes] for code, votes in codes.items()}, rounds=5)
    assert np.allclose(accuracy, right)
    assert all(abs(good[code] - chance(votes, before)) < 1e-9 for code, votes in codes.items())


def test_null_and_empty_texts_have_no_quality(spark):
    prose = "The house of the old man is on a hill. It was built with stones from the river."
    rows = [(i, prose + f" It has {i} rooms and a garden in front.") for i in range(30)]
    rows += [(50, None), (51, ""), (52, "  \n"), (None, prose), (1, rows[1][1]), (53, prose * 3000)]
    got = {r.doc_id: r for r in quality.score_quality(documents(spark, rows)).collect()}
    assert len(got) == 35
    assert [got[i].quality for i in (50, 51, 52)] == [0.0] * 3 and not got[50].kept
    assert got[None].kept and got[3].kept and got[53].quality > 0


def test_buckets_minimise_padding():
    rng = random.Random(6)
    for _ in range(30):
        counts = np.array([0] + [rng.choice([0, 1, 5, 20]) for _ in range(9)])
        lengths = [n for n, c in enumerate(counts) if c]
        cost = lambda ends: sum(c * min(e for e in ends if e >= n) for n, c in enumerate(counts) if c)
        if not lengths:
            assert packing.bucket_ends(counts, 3) == []
            continue
        options = [(*cut, lengths[-1]) for size in range(3) for cut in itertools.combinations(lengths[:-1], size)]
        assert cost(packing.bucket_ends(counts, 3)) == min(map(cost, options))


def test_batches_hold_every_token_once(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices(["the", "cat", "ab1"], k=rng.randrange(60)))) for i in range(200)]
    rows += [(200, None), (1, "again"), (1, "again"), (None, "no id")]
    got = packing.length_batches(documents(spark, rows), vocabulary(jobs.RANKS), window=32, buckets=4,
                                 batch_tokens=100).collect()
    encode = encoder(vocabulary(jobs.RANKS)).encode
    assert sum(r.length for r in got) == sum(len(encode(text)) // 4 for _, text in rows)
    batches = {}
    for r in got:
        assert r.length <= r.padded_length <= 32
        batches.setdefault((r.padded_length, r.batch), []).append(r.slot)
    for (padded, batch), slots in batches.items():
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) * padded <= 100
        assert len(slots) == 100 // padded or (padded, batch + 1) not in batches


def test_encoding_by_word_equals_encoding_whole():
    rng = random.Random(8)
    pieces = ["a", "B", " ", "  ", "\n", "'s", "9", "é", "...", ",", "\t", "漢", "<|endoftext|>", "_", "\x1c", "²", "'"]
    for name in (jobs.MODEL, jobs.RANKS):
        tokens = encoder(vocabulary(name))
        for _ in range(3000):
            text = "".join(rng.choices(pieces, k=rng.randrange(9)))
            assert tokens.encode(text) == (tokens.encode_whole(text) if text else b"")


@pytest.mark.parametrize("run", [" ", "\n", "\t "])
def test_very_long_white_space_has_the_tokens_of_the_library(run):
    text = "The start." + run * 2_000_000 + "end" + run * 60_000
    whole = encoder(vocabulary(jobs.MODEL)).tokenizer.encode(text, add_special_tokens=False)
    assert TokenCounter(encoder(vocabulary(jobs.RANKS))).count(text) == len(whole.ids)


@pytest.mark.parametrize("most", [0, 3, 1000])
@pytest.mark.parametrize("name", [jobs.RANKS, jobs.MODEL])
def test_counts_equal_encoding_whole(name, most):
    """Also once the counter is full and takes new words together."""
    tokens = encoder(vocabulary(name))
    counter = TokenCounter(tokens)
    counter.most_words = most
    for text in [None, "", " ", "one", "one two, two three. four", "a  b", "two one\nthree\n", "x\n y", " \nfoo bar",
                 "naïve 12 34's café's don't", "\t tab\tend ", "new words, all new words |*# twice twice"] * 2:
        assert counter.count(text) == len(tokens.encode_whole(text or "")) // 4


def test_sections_share_the_tokens_of_the_whole_text(spark):
    rows = [(1, "The cat.\n\n\nA dog\n"), (2, None), (3, "é漢\n'll"), (4, ""), (1, "twice")]
    got = spans.section_tokens(documents(spark, rows), vocabulary(jobs.RANKS)).collect()
    encode = encoder(vocabulary(jobs.RANKS)).encode
    assert len(got) == sum((text or "").count("\n") + 1 for _, text in rows)
    assert sum(r.tokens for r in got) == sum(len(encode(text)) // 4 for _, text in rows)
    fields = spans.section_tokens(documents(spark, rows[:1]), vocabulary(jobs.RANKS), sections=["lang", "text"]).collect()
    assert [r.section for r in fields] == [0, 1]
    assert sum(r.tokens for r in fields) == len(encode("en\n" + rows[0][1])) // 4


def test_crossing_tokens_go_to_the_larger_part():
    # Tokens cover bytes 0-3, 3-5 and 5-9; sections end at 1, 4, 4 and 9.
    tokens, crossing = spans.allocate(np.array([3, 5, 9]), np.array([1, 4, 4, 9]))
    assert tokens.tolist() == [0, 2, 0, 1]
    assert crossing.tolist() == [0, 2, 0, 0]


def test_top_products_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 64)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 5)
    rng = random.Random(9)
    rows = [(i, [rng.randrange(-3, 4) for _ in range(4)]) for i in range(300)] + [(300 + i, [3, 3, 3, 3]) for i in range(90)]
    rows += [(500, None), (501, [1, None, 1, 1]), (502, [0, 0, 0, 0]), (None, [1, 1, 1, 1]), (503, [2**40, 2**20, 1, 0]),
             (504, [5])]
    vectors = spark.createDataFrame(rows, "id long, v array<long>")
    got = topk.top_products(vectors, vectors.where("id % 10 = 0 or id > 500"), 5).collect()
    clean = [(i, v) for i, v in rows if i is not None and v and None not in v]
    for q, query in clean:
        if q % 10 == 0 or q > 500:
            scores = sorted((-sum(a * b for a, b in zip(query, v, strict=True)), i) for i, v in clean
                            if i != q and len(v) == len(query))[:5]
            found = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
            assert found == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]


@pytest.mark.parametrize("high", [1, 2, 300, 50257, 2**32])
def test_packed_streams_come_back(high):
    rng = np.random.default_rng(10)
    for n in (0, 1, 511, 512, 513, 5000):
        ids = rng.integers(0, high, n, dtype=np.uint64)
        ids = np.where(rng.random(n) < 0.95, ids % 300, ids).astype("<u4")
        data = tokenfile.pack_stream(ids)
        assert tokenfile.unpack_stream(data).tolist() == ids.tolist()
        a, b = sorted(rng.integers(0, n + 1, 2).tolist())
        assert tokenfile.unpack_stream(data, a, b).tolist() == ids[a:b].tolist()


def test_token_file_returns_what_was_encoded(spark, scratch, monkeypatch):
    rows = [(i, f"text {i} " * i) for i in range(80)] + [(2**60 + 1, None), (90, "")]
    random.Random(11).shuffle(rows)
    path = f"{scratch}/tokens"
    tokenfile.write_token_file(documents(spark, rows), path, vocabulary(jobs.MODEL), 2)
    got = {r.id: r for r in tokenfile.read_token_file(spark, path).collect()}
    whole, start = encoder(vocabulary(jobs.MODEL)).encode_whole, 0
    for i, text in sorted(rows):
        ids = whole(text or "") + b"\2\0\0\0"
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_poisson_numbers_follow_their_distribution(spark):
    for mean in (0.0, 0.3, 2.5, 40.0):
        drawn = spark.range(20000).select(mixing.poisson(F.lit(mean), F.lit(1), F.col("id")).alias("n"))
        average, variance, most = drawn.agg(F.avg("n"), F.var_pop("n"), F.max("n")).first()
        assert math.isclose(average, mean, abs_tol=0.03 + 0.02 * mean)
        assert math.isclose(variance, mean, abs_tol=0.05 + 0.05 * mean)
        assert most < mean + 8 * math.sqrt(mean) + 3


def test_mixing_meets_target_weights(spark):
    docs = spark.range(30000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("old").alias("copy"),
                                     F.when(F.col("id") % 10 == 0, F.lit("small")).when(F.col("id") % 10 < 9, F.lit("big"))
                                     .alias("source"))
    mixed = mixing.mix_sources(docs, {"small": 1, "big": 1}, total=20000)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"small", "big"}
    assert all(abs(n - 10000) < 500 for n in counts.values())
    assert mixed.where("source = 'small'").agg(F.max("copy")).first()[0] > 5
    assert sorted(mixed.columns) == ["copy", "doc_id", "source", "text"]
    again = mixing.mix_sources(docs, {"small": 1, "big": 1}, total=20000)
    assert mixed.agg(F.sum(F.hash("doc_id", "copy"))).first() == again.agg(F.sum(F.hash("doc_id", "copy"))).first()
    assert mixing.mix_sources(docs).where("source is null").count() > 0


def test_empty_tables_give_empty_results(spark, scratch):
    docs = documents(spark, []).repartition(2)
    results = [exact.exact_duplicates(docs), simhash.near_duplicates(docs), lines.deduplicate_lines(docs),
               language.identify_languages(docs), quality.score_quality(docs), mixing.mix_sources(docs),
               packing.length_batches(docs, vocabulary(jobs.RANKS)), spans.section_tokens(docs, vocabulary(jobs.RANKS))]
    tokenfile.write_token_file(docs, f"{scratch}/none", vocabulary(jobs.MODEL), 2)
    vectors = spark.createDataFrame([], "id long, v array<long>")
    results += [tokenfile.read_token_file(spark, f"{scratch}/none"), topk.top_products(vectors, vectors)]
    assert [df.count() for df in results] == [0] * len(results)
