"""Whole jobs over a small drop folder whose results are known by hand."""

import datetime as dt
import math

import pytest

from termweave.plans import corpus_jobs

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
# Made-up files of two collections, with their lines.
TEXTS = {
    "/corpus/one/a.txt": ["Spark is fast, Spark is fun."],
    "/corpus/one/b.txt": ["Search is fun"],
    "/corpus/two/c.txt": ["spark", "search engine"],
    "/corpus/two/d.txt": ["is"],
    "/corpus/two/e.txt": [],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    files = [(i, path, "put", 9, T0, T0) for i, path in enumerate(TEXTS)]
    lines = [(i, n, line) for i, texts in enumerate(TEXTS.values()) for n, line in enumerate(texts, 1)]
    judged = [(1, "Spark  fun", 0, 3), (2, "spark fun", 1, 0), (3, "spark fun", 2, 2), (4, "nothing", 3, 1)]
    spark.createDataFrame(files, "file_id long, path string, op string, size_bytes long, modified_at timestamp, arrived_at timestamp").write.parquet(f"{folder}/corpus_files.parquet")
    spark.createDataFrame(lines, "file_id long, line_no long, line string").write.parquet(f"{folder}/corpus_lines.parquet")
    spark.createDataFrame(
        [(i, query, file_id, grade, 1, T0) for i, query, file_id, grade in judged],
        "judgment_id long, query string, file_id long, grade int, assessor_id long, judged_at timestamp",
    ).write.parquet(f"{folder}/judgments.parquet")
    return folder


def test_postings_lists_are_sorted_by_document(spark, tables):
    found = {r.term: (r.doc_freq, [(p.doc_id, round(p.tf, 6)) for p in r.postings]) for r in corpus_jobs.postings_lists(spark, tables).collect()}
    assert found["is"] == (3, [("a.txt", 1.30103), ("b.txt", 1.0), ("d.txt", 1.0)])
    assert found["spark"] == (2, [("a.txt", 1.30103), ("c.txt", 1.0)])
    assert set(found) == {"spark", "is", "fast", ",", "fun", ".", "search", "engine"}


def test_collections_are_weighed_apart(spark, tables):
    found = {(r.collection, r.term, r.doc_id): r.tfidf for r in corpus_jobs.per_collection_index(spark, tables).collect()}
    assert len(found) == 13
    assert found["one", "spark", "a.txt"] == pytest.approx((1 + math.log10(2)) * math.log10(3))
    assert found["two", "spark", "c.txt"] == pytest.approx(math.log10(4))
