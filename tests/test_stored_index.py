"""The index over stored counts: the same weights, with the text read and moved once."""

import datetime as dt

import pytest

from termweave.operators import index as ix
from termweave.plans import corpus_jobs
from termweave.sources import manifest

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
FILES = "file_id long, path string, op string, size_bytes long, modified_at timestamp, arrived_at timestamp"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Made-up files: each has a common word and one of its own, so that both frequent and rare terms occur.
    folder = str(tmp_path_factory.mktemp("tables"))
    files = [(i, f"/corpus/{'one' if i % 3 else 'two'}/F{i}.txt", "put", 9, T0, T0) for i in range(1200)]
    lines = [(i, 1, f"common own{i} own{i}") for i in range(1200)]
    spark.createDataFrame(files, FILES).write.parquet(f"{folder}/corpus_files.parquet")
    spark.createDataFrame(lines, "file_id long, line_no long, line string").write.parquet(f"{folder}/corpus_lines.parquet")
    return folder


def weights(df):
    return sorted((*r[:-1], round(r[-1], 9)) for r in df.collect())


@pytest.mark.parametrize("job", [corpus_jobs.index_lower_ids, corpus_jobs.index_ids_from_path, corpus_jobs.tfidf_real_idf])
def test_whole_index_jobs_weigh_stored_counts(spark, tables, job):
    assert not [f for f in job(spark, tables).inputFiles() if "corpus_lines" in f]


def test_stored_index_has_the_same_weights(spark, tables):
    index = corpus_jobs.snapshot_index(corpus_jobs.snapshot(spark, tables))
    found = weights(index.stored().tfidf.select("term", "doc_id", "tfidf"))
    assert len(found) == 2400
    assert found == weights(index.tfidf.select("term", "doc_id", "tfidf"))


def test_collections_are_weighed_apart(spark, tables):
    found = corpus_jobs.collection_indexes(spark, tables)
    own = {r.doc_id: r.tfidf for r in found.filter("term like 'own%'").collect()}
    # 400 documents in one collection and 800 in the other; every own word is in one of them, twice.
    assert len(own) == 1200
    assert own["F0.txt"] == pytest.approx(1.30103 * 2.603144, abs=1e-5)
    assert own["F1.txt"] == pytest.approx(1.30103 * 2.903633, abs=1e-5)


def test_long_files_are_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(manifest, "PORTION_LINES", 10)
    files = spark.createDataFrame([(1, "/corpus/a/x.txt", "put", 9, T0, T0)], FILES)
    # Made-up lines: each delivered twice, one without a number, and one of an unlisted file.
    rows = [(1, n, "word") for n in range(1, 36)] * 2 + [(1, None, "word"), (2, 1, "word")]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, line string")
    snap = manifest.Snapshot(files, lines)
    counts = ix.word_counts(ix.doc_terms(snap.lines, "doc_id", "line")).collect()
    assert [tuple(r) for r in counts] == [("word", "x.txt", 36)]
