"""Approximate statistics stay within their stated bounds on a skewed corpus."""

import random

from pyspark.sql import functions as F

from termweave.operators.approximate import approx_document_frequency, approx_vocabulary_size, frequent_terms


def skewed_terms(spark, seed=3):
    rnd = random.Random(seed)
    rows = []
    for doc in range(400):
        for _ in range(60):
            # a Zipf-like vocabulary: a few very common terms and a long tail
            term = f"t{int(rnd.paretovariate(1.1)) % 5000}"
            rows.append((f"d{doc}", term))
    return spark.createDataFrame(rows, "doc_id string, term string").repartition(7)


def test_document_frequency_estimates(spark):
    terms = skewed_terms(spark)
    exact = terms.distinct().groupBy("term").agg(F.count("*").alias("df"))
    approx = approx_document_frequency(terms)
    joined = {r.term: (r.df, r.approx_doc_freq) for r in exact.join(approx, "term", "full").collect()}
    assert all(a is not None and e is not None for e, a in joined.values())
    assert all(a == e for e, a in joined.values() if e <= 100)
    big = [abs(a / e - 1) for e, a in joined.values() if e > 100]
    assert sum(1 for r in big if r <= 0.05) >= 0.95 * len(big)


def test_vocabulary_size_estimate(spark):
    terms = skewed_terms(spark)
    exact = terms.select("term").distinct().count()
    approx = approx_vocabulary_size(terms).first()[0]
    assert abs(approx / exact - 1) <= 0.02


def test_frequent_terms_bounds(spark):
    terms = skewed_terms(spark)
    k = 20
    totals = {r.term: r.c for r in terms.groupBy("term").agg(F.count("*").alias("c")).collect()}
    n = sum(totals.values())
    got = {r.term: r.est_count for r in frequent_terms(terms, k).collect()}
    assert len(got) <= 2 * k
    for term, total in totals.items():
        if total * k >= n:
            assert term in got
        if total * 2 * k < n:
            assert term not in got
    for term, est in got.items():
        assert totals[term] <= est <= totals[term] + n / (10 * k)
