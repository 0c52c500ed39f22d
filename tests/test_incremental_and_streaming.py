"""The stored index and the streaming jobs against a batch rebuild, including restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from termweave.operators.incremental import empty_state, merge
from termweave.plans.index_store import IndexStore
from termweave.sources.manifest import Snapshot
from termweave.operators.index import Index, doc_terms
from termweave.streaming import index_maintenance, word_count

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


FILES_SCHEMA = "file_id long, path string, op string, size_bytes long, modified_at timestamp, arrived_at timestamp"
LINES_SCHEMA = "file_id long, line_no long, line string"

# Made-up drop-folder events: a put, a newer put, a late older put, a delete, a hidden file.
EVENTS = [
    (1, "/corpus/a/x.txt", "put", 10, ts(0), ts(1)),
    (2, "/corpus/a/x.txt", "put", 10, ts(10), ts(11)),
    (3, "/corpus/a/x.txt", "put", 10, ts(5), ts(60)),
    (4, "/corpus/b/y.txt", "put", 10, ts(1), ts(2)),
    (5, "/corpus/b/y.txt", "delete", None, ts(20), ts(21)),
    (6, "/corpus/c/x.txt", "put", 10, ts(3), ts(4)),
    (7, "/corpus/c/_h.txt", "put", 10, ts(3), ts(4)),
    (8, "/corpus/c/z.txt", "put", 0, ts(3), ts(4)),
]
LINES = [
    (1, 1, "old version"),
    (2, 1, "New version, new words"),
    (2, 2, None),
    (2, 2, None),
    (3, 1, "late older version"),
    (4, 1, "deleted later"),
    (6, 1, "same name other folder"),
    (7, 1, "hidden"),
    (99, 1, "orphan line"),
]


def batch_index(spark, files, lines):
    snap = Snapshot(files, lines)
    idx = Index(doc_terms(snap.lines), snap.n_docs)
    return {(r.term, r.doc_id): round(r.tfidf, 9) for r in idx.tfidf.collect()}


def test_merge_in_two_steps_equals_rebuild(spark):
    files = spark.createDataFrame(EVENTS, FILES_SCHEMA)
    lines = spark.createDataFrame(LINES, LINES_SCHEMA)
    events = files.select("path", "file_id", "op", "modified_at")
    first = merge(empty_state(spark), events.filter(F.col("file_id") <= 2), lines)
    second = merge(first, events, lines)
    got = {(r.term, r.doc_id): round(r.tfidf, 9) for r in second.tfidf().collect()}
    assert got == batch_index(spark, files, lines)
    again = merge(second, events, lines)
    assert {(r.term, r.doc_id): r.term_count for r in again.counts.collect()} == {
        (r.term, r.doc_id): r.term_count for r in second.counts.collect()
    }


def test_store_skips_committed_batches(spark, scratch):
    files = spark.createDataFrame(EVENTS, FILES_SCHEMA).select("path", "file_id", "op", "modified_at")
    lines = spark.createDataFrame(LINES, LINES_SCHEMA)
    store = IndexStore(spark, f"{scratch}/store")
    assert store.apply(0, files, lines)
    assert not store.apply(0, files, lines)
    assert store.index().count() > 0


def test_small_batch_leaves_other_documents_untouched(spark, scratch):
    # Made-up files, one document each; then one of them gets a newer version and another is deleted.
    files = [(i, f"/corpus/a/{i}.txt", "put", 10, ts(0), ts(1)) for i in range(100)]
    later = [(200, "/corpus/a/7.txt", "put", 10, ts(5), ts(6)), (201, "/corpus/a/8.txt", "delete", None, ts(5), ts(6))]
    lines = spark.createDataFrame([(i, 1, f"word{i} shared") for i in (*range(100), 200)], LINES_SCHEMA)
    columns = ("path", "file_id", "op", "modified_at")
    store = IndexStore(spark, f"{scratch}/store")
    store.apply(0, spark.createDataFrame(files, FILES_SCHEMA).select(*columns), lines)
    before = store.last_commit().buckets
    store.apply(1, spark.createDataFrame(later, FILES_SCHEMA).select(*columns), lines)
    after = store.last_commit().buckets
    assert len(before) > 40
    assert len(set(before.items()) - set(after.items())) <= 2
    got = {(r.term, r.doc_id): round(r.tfidf, 9) for r in store.index().collect()}
    assert got == batch_index(spark, spark.createDataFrame(files + later, FILES_SCHEMA), lines)


def watched(rows):
    """The rows, and an accumulator that counts how often their ``line`` is read."""
    reads = rows.sparkSession.sparkContext.accumulator(0)

    @F.udf("string")
    def read(line):
        reads.add(1)
        return line

    return rows.withColumn("line", read.asNondeterministic()("line")), reads


def test_a_batch_reads_each_line_once(spark, scratch):
    files = spark.createDataFrame(EVENTS, FILES_SCHEMA).select("path", "file_id", "op", "modified_at")
    lines, reads = watched(spark.createDataFrame(LINES, LINES_SCHEMA))
    IndexStore(spark, f"{scratch}/store").apply(0, files, lines)
    assert reads.value == len(LINES)


def _land(spark, folder, name, rows, schema, part):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/staging-{name}-{part}")
    src = f"{folder}/staging-{name}-{part}"
    data = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.rename(f"{src}/{data}", f"{folder}/{name}-{part:03d}.parquet")


def test_streaming_word_count_survives_restart(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)
    _land(spark, src, "corpus_lines", LINES[:4], LINES_SCHEMA, 1)
    table, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"
    word_count.start_word_count(spark, src, table, ckpt, buckets=4).awaitTermination()
    # a redelivered line and new lines arrive after a restart
    _land(spark, src, "corpus_lines", LINES[1:], LINES_SCHEMA, 2)
    word_count.start_word_count(spark, src, table, ckpt, buckets=4).awaitTermination()
    got = {(r.file_id, r.term): r.term_count for r in word_count.read_counts(spark, table).collect()}
    # "New version, new words" holds "new" twice; its redelivered copy is not counted again
    assert got[(2, "new")] == 2
    assert got[(2, "version")] == 1
    assert got[(99, "orphan")] == 1
    assert got[(1, "version")] == 1


def test_replayed_batch_counts_nothing_twice(spark, scratch):
    table = f"{scratch}/counts"
    add = word_count.add_counts(table, 2)
    # The last batch is delivered twice, as after a stop, and repeats a line of the first one.
    for number, rows in ((0, LINES[:4]), (1, LINES[1:]), (1, LINES[1:])):
        add(spark.createDataFrame(rows, LINES_SCHEMA), number)
    got = {(r.file_id, r.term): r.term_count for r in word_count.read_counts(spark, table).collect()}
    distinct = spark.createDataFrame(LINES, LINES_SCHEMA).dropDuplicates(["file_id", "line_no"])
    terms = doc_terms(distinct, "file_id").groupBy("doc_id", "term").count()
    assert got == {(r.doc_id, r.term): r["count"] for r in terms.collect()}


def test_streaming_index_maintenance_equals_rebuild(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)
    _land(spark, src, "corpus_files", EVENTS[:3], FILES_SCHEMA, 1)
    _land(spark, src, "corpus_lines", LINES[4:], LINES_SCHEMA, 1)
    _land(spark, src, "corpus_files", EVENTS[3:], FILES_SCHEMA, 2)
    _land(spark, src, "corpus_lines", LINES[:4], LINES_SCHEMA, 2)
    root = f"{scratch}/idx"
    index_maintenance.start_index_maintenance(spark, src, root, files_per_batch=1).awaitTermination()
    got = {(r.term, r.doc_id): round(r.tfidf, 9) for r in index_maintenance.current_index(spark, root).collect()}
    files = spark.createDataFrame(EVENTS, FILES_SCHEMA)
    lines = spark.createDataFrame(LINES, LINES_SCHEMA)
    assert got == batch_index(spark, files, lines)
    # Lines of files 4 to 7 came before their events and are released; file 99 never had one.
    held_back = index_maintenance.quarantined_lines(spark, root).collect()
    assert [(r.file_id, r.line) for r in held_back] == [(99, "orphan line")]


def test_an_arriving_line_is_read_once_and_quarantined_once(spark, scratch):
    lines = spark.createDataFrame([*LINES, LINES[-1]], LINES_SCHEMA).withColumn("kind", F.lit("line"))
    events = spark.createDataFrame(EVENTS, FILES_SCHEMA).select("path", "file_id", "op", "modified_at").withColumn("kind", F.lit("event"))
    batch, reads = watched(lines.unionByName(events, allowMissingColumns=True))
    index_maintenance.maintain(scratch)(batch.filter("kind is not null"), 0)
    assert reads.value <= len(LINES) + 1 + len(EVENTS)
    assert [r.line for r in index_maintenance.quarantined_lines(spark, scratch).collect()] == ["orphan line"]


def brute_volume(rows):
    seen, best, out = set(), None, {}
    for qid, sid, sub, rec in sorted(rows, key=lambda r: (r[3], r[0])):
        if qid in seen:
            continue
        seen.add(qid)
        start = sub.replace(minute=sub.minute - sub.minute % 5, second=0, microsecond=0)
        end = start + dt.timedelta(minutes=5)
        late = best is not None and end <= best - dt.timedelta(minutes=10)
        best = sub if best is None else max(best, sub)
        if not late:
            out.setdefault(start, set()).add((qid, sid))
    return {k: (len({q for q, _ in v}), len({s for _, s in v})) for k, v in out.items()}
