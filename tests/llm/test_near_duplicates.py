"""Fingerprints and groups against brute force over all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from termweave.llm import simhash
from termweave.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in " ".join(words).encode().split()]
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=5)) for _ in range(300)]
    texts = [None, "", " \t\n", "One", "one", "two words", "a b c", "A\x0bB\nC", "x " * 5000]
    for _ in range(25):
        base = rng.choices(vocabulary, k=150)
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            copy[rng.randrange(150)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += texts[10:14]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, fp string, root int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    values = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{v:016x}" for v in values]
    assert [got[i].component_id for i in range(len(texts))] == plain_groups(values)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_groups(values)))


def test_one_row_of_each_group_stays_under_null_and_repeated_ids(spark):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(9)]
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:7]] + [(1, texts[7]), (7, texts[7]), (None, texts[7])]
    rows += [(2, texts[8]), (2, texts[8])]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert {r.text: r.doc_id for r in kept} == dict(zip(texts, [None] * 4 + [7] * 3 + [1, 2]))


def test_a_ball_of_fingerprints_stays_connected_without_all_pairs(spark):
    centre = 0x0123456789ABCDEF
    near = [centre] + [centre ^ (1 << i) for i in range(40)] + [centre ^ (1 << i) ^ (1 << (i + 1)) for i in range(40)]
    far = [near[-1] ^ (7 << 50), (near[-1] ^ (7 << 50)) ^ (7 << 55)]
    nodes = spark.createDataFrame([(v, 9 if v == centre else 1) for v in near + far], "fp long, copies long")
    edges = simhash.links(nodes).collect()
    assert all((e.a ^ e.b).bit_count() <= 3 for e in edges)
    assert len(edges) < len(near) ** 2 / 4
    roots = connected_components(spark.createDataFrame(edges)).collect()
    assert len(roots) == len(near + far) and len({r.root for r in roots}) == 1


def test_components_of_chains_loops_and_nothing(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (3, 2), (2, 3), (None, 4)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 2: 2, 3: 2}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.near_duplicates(docs.withColumn("n", F.lit(1))).columns == ["doc_id", "fingerprint", "component_id"]
