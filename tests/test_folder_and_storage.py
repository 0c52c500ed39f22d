"""Reading a corpus from text files, and writes that never leave half an output."""

import gzip
import os

from pyspark.sql import functions as F

from termweave.operators.index import doc_terms, word_counts
from termweave.sources.folder import LISTING_TASKS, TextCorpus
from termweave.sources.storage import fresh_path, path_exists, write_new


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_text_corpus_reads_like_the_indexer(spark, scratch):
    root = f"{scratch}/corpus"
    _write(f"{root}/x/a.txt", b"Hello world\n")
    _write(f"{root}/y/a.txt", b"hello again\n")
    _write(f"{root}/y/A b+c=1%20.txt", b"plus name\n")
    _write(f"{root}/z/empty.txt", b"")
    _write(f"{root}/z/packed.txt.gz", gzip.compress(b"zipped words\r\nmore\n"))
    _write(f"{root}/z/_hidden.txt", b"never read\n")
    _write(f"{root}/z/.dot", b"never read\n")
    corpus = TextCorpus(spark, root)
    docs = sorted(r.doc_id for r in corpus.documents.collect())
    assert docs == ["A b+c=1%20.txt", "a.txt", "empty.txt", "packed.txt.gz"]
    assert spark.range(1).select(corpus.n_docs).first()[0] == 4
    counts = {(r.term, r.doc_id): r.term_count for r in word_counts(doc_terms(corpus.lines)).collect()}
    assert counts[("hello", "a.txt")] == 2
    assert counts[("zipped", "packed.txt.gz")] == 1
    assert not any(doc == "_hidden.txt" for _, doc in counts)
    by_path = TextCorpus(spark, root, id_mode="path")
    assert by_path.documents.filter(F.col("doc_id").endswith("/a.txt")).count() == 2


def test_fresh_paths_and_write_new(spark):
    path = fresh_path(spark, "storage-test")
    assert not path_exists(spark, path)
    write_new(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3
    siblings = os.listdir(os.path.dirname(path.removeprefix("file:")))
    assert not any(s.startswith(os.path.basename(path) + ".staging") for s in siblings)


def test_many_folders_are_listed_by_few_tasks(spark, scratch):
    context, before = spark.sparkContext, spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, "1000")
    most = 4 * context.defaultParallelism
    for i in range(most + 40):
        _write(f"{scratch}/c/v{i}/{i} +ä.txt", b"word\n" if i else b"")
    context.setJobGroup("listing", "")
    try:
        corpus = TextCorpus(spark, f"{scratch}/c")
        assert spark.conf.get(LISTING_TASKS) == "1000"
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(LISTING_TASKS, before)
    status = context.statusTracker()
    stages = [stage for job in status.getJobIdsForGroup("listing") for stage in status.getJobInfo(job).stageIds]
    assert stages and max(status.getStageInfo(stage).numTasks for stage in stages) <= most
    assert {r.doc_id for r in corpus.documents.collect()} == {f"{i} +ä.txt" for i in range(most + 40)}


def test_small_files_are_read_together(spark, scratch):
    size, most = "spark.sql.files.maxPartitionBytes", 4 * spark.sparkContext.defaultParallelism
    before = spark.conf.get(size)
    for i in range(3 * most):
        _write(f"{scratch}/c/{i}.txt", b"a b\nc\n")
    spark.conf.set(size, "8m")
    try:
        lines = TextCorpus(spark, f"{scratch}/c").lines
        assert lines.rdd.getNumPartitions() <= most
        assert lines.select("file", "line").distinct().count() == lines.count() == 6 * most
    finally:
        spark.conf.set(size, before)
