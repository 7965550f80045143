"""Near copies, manifests and spelling variants against plain computations on small rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake.llm import hyperminhash, manifest, spelling


def words_of(text):
    return (text or "").encode().lower().split()


def shingle_set(text):
    words = words_of(text)
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def expected_groups(texts):
    sets, root = {k: shingle_set(t) for k, t in texts.items()}, {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                x, y = sets[a], sets[b]
                if x and y and 100 * len(x & y) >= 85 * len(x | y) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return {k: (len(sets[k]), root[k], root[k] == k) for k in texts}


@pytest.mark.parametrize("rounds", [1, 3])
def test_near_copies_match_all_pairs(spark, monkeypatch, rounds):
    monkeypatch.setattr(hyperminhash, "ROUNDS", rounds)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts, key = {}, 100
    for size in (12, 60, 300):
        chain = [rng.choice(vocabulary) for _ in range(size)]
        for _ in range(25):  # each differs a little from the one before, so the ends are far apart
            chain = chain.copy()
            chain[rng.randrange(size)] = rng.choice(vocabulary)
            texts[key := key - 1] = " ".join(chain)
    odd = [None, "", " \t\n", "one", "ONE", "one two", "one two", "one two three", "É é x", "é é x", "word " * 5000, "word word word"]
    texts |= {200 + i: text for i, text in enumerate(odd)}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, root string")
    found = hyperminhash.near_copies(docs.union(docs.where("doc_id = 203")))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected_groups(texts)
    assert found.count() == len(texts)
    assert hyperminhash.near_copies(docs.limit(0)).count() == 0


def test_estimates_are_corrected_for_chance(spark):
    rng = np.random.default_rng(1)
    a, b = (np.unique(rng.integers(0, 1 << 63, 4000).astype(np.uint64)) for _ in range(2))
    buckets = 20_000
    share = (hyperminhash.registers_of(a, buckets) == hyperminhash.registers_of(b, buckets)).mean()
    chance = hyperminhash.chance_agreement(np.array(len(a)), np.array(len(b)))
    assert 0.5 * chance < share + 1e-4 and share < 3 * chance + 1e-4
    half = np.concatenate([a[:2000], b[:2000]])
    agreeing = (hyperminhash.registers_of(a, 2000) == hyperminhash.registers_of(half, 2000)).mean()
    assert hyperminhash.estimated(agreeing, np.array(4000), np.array(4000)) == pytest.approx(1 / 3, abs=0.05)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The top of a tree over (digest, leaves), and for each leaf what stands before and after its way up."""
    ways = {leaf: [] for _, leaves in nodes for leaf in leaves}
    while len(nodes) > 1:
        above = []
        for run in (nodes[i : i + 3] for i in range(0, len(nodes), 3)):
            for i, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    ways[leaf].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1 :])))
            above.append((digest(*[d for d, _ in run]), [leaf for _, leaves in run for leaf in leaves]))
        nodes = above
    return nodes[0], ways


@pytest.mark.parametrize("sent_nodes", [0, 20, 1000])
def test_manifest_matches_plain_hashing(spark, sent_nodes):
    rows = [(i, None if i % 5 == 0 else "hot" if i % 5 < 4 else f"g{i}", f"text {i}\n" if i % 7 else None) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("node", F.lit(1))
    cleaned = F.replace(F.col("text"), F.lit("\n"), F.lit(""))
    found = F.when(F.col("doc_id") % 2 == 0, cleaned).otherwise(F.col("text"))

    def of(text):
        return manifest.digest_of(F.col("doc_id"), text)

    result = {r[0]: tuple(r)[1:] for r in manifest.verified(docs, "doc_id", "source", of(F.col("text")), of(found), sent_nodes).collect()}

    def leaf(key, text):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text)])

    tops, ways = [], {}
    for group in sorted({r[1] for r in rows}, key=lambda g: (g is not None, g or "")):
        top, below = climb([(leaf(k, t), [k]) for k, g, t in rows if g == group])
        tops.append(top)
        ways |= below
    subroots = {k: d for d, leaves in tops for k in leaves}
    (root, _), above = climb(tops)
    for key, _, text in rows:
        folded = leaf(key, text.replace("\n", "") if text and key % 2 == 0 else text)
        way = ways[key] + above[key]
        for before, after in way:
            folded = digest(before, folded, after)
        expected = (leaf(key, text), subroots[key], root, digest(*[x for pair in way for x in pair]), folded, folded == root)
        assert result[key] == expected, key


def test_manifest_of_one_document_and_of_none(spark):
    docs = spark.createDataFrame([(None, None)], "doc_id long, source string")
    row = manifest.verified(docs, "doc_id", "source", manifest.digest_of(F.col("doc_id")), manifest.digest_of(F.col("doc_id"))).first()
    assert row["leaf"] == row["root"] == digest("-") and row["proof_sha256"] == digest() and row["verified"]
    none = manifest.verified(docs.limit(0), "doc_id", "source", manifest.digest_of(F.col("doc_id")), manifest.digest_of(F.col("doc_id")))
    assert none.count() == 0


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(3, 6))) for _ in range(250)} | {"x" * 300, "x" * 301}
    counts = {w: rng.choice([3, 4, 8, 17, 40]) for w in words}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    around = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in around.items() if vs}
    forms = {w: v for w, v in forms.items() if counts[v] >= 2 * counts[w]}
    expected = {}
    for w in counts:
        root = w
        while root in forms:
            root = forms[root]
        expected[w] = (forms.get(w), root, counts[w], len(around[w]), counts.get(forms.get(w)))
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {r[0]: tuple(r)[1:] for r in spelling.variants(df).collect()} == expected
    assert spelling.variants(df.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    texts = ["Straße STRASSE straße中straße", "Élan vital élan", None, "", "a1b2 \U0001f600 ab"]
    docs = spark.createDataFrame([(t,) for t in texts * 2], "text string")
    found = dict(spelling.word_counts(docs, min_chars=2, min_count=1).collect())
    assert found == Counter({"straße": 6, "strasse": 2, "Élan": 2, "vital": 2, "élan": 2, "ab": 2})
