"""Index and search on small corpora whose expected values are known by hand."""

import math

import pytest
from pyspark.sql import functions as F

from termweave.operators.index import Index, doc_terms
from termweave.operators.ranking import rank_all
from termweave.operators.search import batch_search, search

FIVE = [
    ("a.txt", "Spark is fast, Spark is fun."),
    ("b.txt", "Search is fun"),
    ("c.txt", "spark\nsearch engine"),
    ("d.txt", "is"),
    ("e.txt", ""),
]


@pytest.fixture()
def five(spark):
    docs = spark.createDataFrame(FIVE, "doc_id string, text string")
    return Index.of_documents(docs)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_five_document_index(five):
    got = {(r.term, r.doc_id): round(r.tfidf, 6) for r in five.tfidf.collect()}
    assert len(got) == 13
    assert got[(",", "a.txt")] == 0.778151
    assert got[("is", "a.txt")] == 0.391649
    assert got[("is", "b.txt")] == 0.30103
    assert got[("spark", "a.txt")] == 0.620749
    assert got[("search", "c.txt")] == 0.477121


def test_empty_document_counts_in_n_docs(spark, five):
    assert spark.range(1).select(five.n_docs).first()[0] == 5


@pytest.mark.parametrize(
    "query,expected",
    [
        ("spark fun", [("a.txt", 1.09787), ("b.txt", 0.477121), ("c.txt", 0.477121)]),
        ("spark spark", [("a.txt", 1.241498), ("c.txt", 0.954243)]),
        ("is", [("a.txt", 0.391649), ("b.txt", 0.30103), ("d.txt", 0.30103)]),
        ("fast,", []),
        (",", [("a.txt", 0.778151)]),
        ("   ", []),
        ("SPARK Fun", [("a.txt", 1.09787), ("b.txt", 0.477121), ("c.txt", 0.477121)]),
    ],
)
def test_five_document_search(spark, five, query, expected):
    hits = search(five.tfidf, spark, query)
    assert [(d, round(s, 6)) for d, s in rows(hits, "doc_id", "score")] == expected


def test_search_is_additive(spark, five):
    a = dict(rows(search(five.tfidf, spark, "spark"), "doc_id", "score"))
    b = dict(rows(search(five.tfidf, spark, "fun"), "doc_id", "score"))
    ab = dict(rows(search(five.tfidf, spark, "spark fun"), "doc_id", "score"))
    for doc, score in ab.items():
        assert score == pytest.approx(a.get(doc, 0.0) + b.get(doc, 0.0))


def test_batch_search_matches_single_queries(spark, five):
    queries = spark.createDataFrame(
        [(1, "spark fun"), (2, "SPARK   fun"), (3, None), (4, "  "), (5, "is"), (5, "is")],
        "query_id long, query string",
    )
    got = rows(batch_search(five.tfidf, queries), "query_id", "doc_id", "score")
    expected = []
    for qid, q in [(1, "spark fun"), (2, "spark fun"), (5, "is")]:
        expected += [(qid, d, s) for d, s in rows(search(five.tfidf, spark, q), "doc_id", "score")]
    assert [(a, b, round(c, 9)) for a, b, c in got] == [(a, b, round(c, 9)) for a, b, c in sorted(expected)]


def saved_score_corpus(spark):
    """Eight documents whose term counts reproduce two stored ranked outputs."""
    counts = {
        "cp.html": {"alpha": 1, "beta": 1, "gamma": 1, "delta": 8},
        "lcet10.txt": {"alpha": 37, "beta": 42, "gamma": 44, "delta": 54},
        "plrabn12.txt": {"alpha": 1, "beta": 1},
    }
    for i in range(5):
        counts[f"f{i}.txt"] = {"filler": 1}
    docs = [(d, " ".join(" ".join([w] * n) for w, n in words.items())) for d, words in counts.items()]
    return spark.createDataFrame(docs, "doc_id string, text string")


def test_saved_scores_reproduced(spark):
    index = Index.of_documents(saved_score_corpus(spark))
    q1 = dict(rows(search(index.tfidf, spark, "alpha beta"), "doc_id", "score"))
    assert q1["lcet10.txt"] == pytest.approx(2.4769516218371557, rel=1e-15)
    assert q1["cp.html"] == pytest.approx(0.9542425094393249, rel=1e-15)
    assert q1["plrabn12.txt"] == pytest.approx(0.9542425094393249, rel=1e-15)
    q2 = dict(rows(search(index.tfidf, spark, "gamma delta"), "doc_id", "score"))
    assert q2 == pytest.approx({"lcet10.txt": 3.757555406896782, "cp.html": 2.029172820795612})


def test_saved_scores_need_integer_idf(spark):
    index = Index.of_documents(saved_score_corpus(spark), idf_mode="real")
    q1 = dict(rows(search(index.tfidf, spark, "alpha beta"), "doc_id", "score"))
    assert q1["cp.html"] != pytest.approx(0.9542425094393249)


def test_ranking_orders_ties_by_id(spark):
    index = Index.of_documents(saved_score_corpus(spark))
    hits = search(index.tfidf, spark, "alpha beta")
    ranked = rank_all(hits, [F.round("score", 6).desc(), F.col("doc_id")])
    assert [r.doc_id for r in ranked.orderBy("rank").collect()] == ["lcet10.txt", "cp.html", "plrabn12.txt"]
    assert [r.rank for r in ranked.orderBy("rank").collect()] == [1, 2, 3]


def test_idf_laws(spark, five):
    n = 5
    for r in five.idf.collect():
        assert 1 <= r.doc_freq <= n
        assert r.idf >= math.log10(2) - 1e-15
        if r.doc_freq * 2 > n:
            assert r.idf == pytest.approx(math.log10(2))
