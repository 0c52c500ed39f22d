"""Ranked search against the scores of all pairs."""

import math
import random
import re
from collections import Counter

import pytest

from termweave.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, queries, k):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(map(bool, (h for _, h in held))), sum(h.total() for _, h in held)
    found = []
    for item, text in queries:
        scores = []
        for doc_id, counts in held:
            score = 0
            for term in terms(text):
                if counts[term]:
                    df = sum(term in h for _, h in held)
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    m = 100 - 75 + (75 * counts.total() * n_docs) // n_terms
                    score += weight * ((1_000_000_000 * counts[term]) // (1000 * counts[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        found += [(item, rank, None if none else d, -s) for rank, (s, none, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=repr)


def cases():
    rng = random.Random(11)
    vocabulary = ["a", "the", "Über", "x9", "größe", "naïve", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(rng.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=rng.choice([1, 8, 40])))) for i in range(150)]
    docs += [(900, None), (901, ""), (902, "...!"), (None, docs[3][1]), (None, docs[3][1]), (7, docs[7][1]), (903, docs[8][1]), (904, "a " * 9000)]
    queries = [(i, ", ".join(rng.choices(vocabulary, k=rng.choice([1, 4, 12])))) for i in range(30)]
    return docs, queries + [(30, None), (31, "?"), (32, "unheard"), (None, "the the A"), (3, "größe w1")]


@pytest.mark.parametrize("width, block_bytes", [(1 << 16, 1_000_000), (8, 300)])
def test_equals_the_scores_of_all_pairs(spark, width, block_bytes):
    docs, queries = cases()
    table = spark.createDataFrame([(d, t, "s") for d, t in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([(q, t, 0) for q, t in queries], "item_id long, text string, rank int")
    found = lexical.search(table, asked, 5, block_bytes=block_bytes, width=width)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain(docs, queries, 5)


def test_most_documents_are_not_scored():
    docs, queries = cases()
    held = [lexical.words_of((t or "").encode()) for _, t in docs]
    asked = {i: Counter(lexical.words_of((t or "").encode())) for i, (_, t) in enumerate(queries)}
    counts = Counter(t for h in held for t in set(h))
    block = lexical.QueryBlock(asked, counts, sum(map(bool, held)), sum(map(len, held)), 3)
    scored = []

    class Watched(dict):
        def __contains__(self, term):
            scored.append(term)
            return super().__contains__(term)

    plain_impacts = block.impacts
    block.impacts = lambda words: Watched(plain_impacts(words))
    list(block.search((d, (t or "").encode()) for d, t in docs))
    assert len(scored) < len(docs) * sum(map(len, asked.values())) / 4


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.search(docs.limit(0), asked).count() == 0
    assert lexical.search(docs, asked.limit(0)).count() == 0
    assert lexical.search(docs, asked).count() == 1
