"""Keeping a stored index current with new file events instead of rebuilding it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.weights import log_tf
from termweave.operators import index as ix
from termweave.plans.common import snapshot
from termweave.plans.corpus_jobs import build_word_counts
from termweave.plans.index_store import IndexStore, event_columns, first_and_rest
from termweave.plans.text_jobs import legacy_postings
from termweave.sources.storage import fresh_path, path_exists, refuse_existing, write_new, write_once
from termweave.sources.tables import read_table

# Default cut between the first stored state and the merged events.
FIRST_STATE_CUT = "2026-03-01 00:00:00+00:00"


def update_index(spark: SparkSession, tables_dir: str, store_root: str, cut: str = FIRST_STATE_CUT) -> IndexStore:
    """Build the state of events that had arrived by ``cut``, then merge everything after it."""
    files = read_table(spark, tables_dir, "corpus_files")
    lines = read_table(spark, tables_dir, "corpus_lines")
    store = IndexStore(spark, store_root)
    first, rest = first_and_rest(files, cut)
    store.apply(0, event_columns(first), lines)
    store.apply(1, event_columns(rest), lines)
    return store


def incremental_index_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, doc_id, term_count, tfidf`` of the stored index after merging late events."""
    store = update_index(spark, tables_dir, fresh_path(spark, "index-store"))
    return store.index()


def merge_with_old_index(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Merge the stored counts of an old index, whose texts are gone, with those of the current corpus.

    Under ``out_dir`` it writes ``counts`` (the current corpus), ``quarantine`` (malformed old
    lines), ``merged-counts`` and ``idf`` of both together, and last ``merged`` with ``term, doc_id, term_count, tfidf``; it returns the path of that one.
    A run that was stopped goes on from what it finds there.
    """
    merged_path = f"{out_dir}/merged"
    refuse_existing(spark, merged_path)
    if not path_exists(spark, f"{out_dir}/counts"):
        build_word_counts(spark, tables_dir, f"{out_dir}/counts")
    rows, malformed = legacy_postings(spark, tables_dir)
    write_once(malformed.filter("dataset = 'wordcount'"), f"{out_dir}/quarantine")
    old = rows.filter("dataset = 'wordcount'").select("term", "doc_id", F.col("value").cast("bigint").alias("term_count"))
    counts = ix.merge_counts(old, spark.read.parquet(f"{out_dir}/counts"))
    counts = spark.read.parquet(write_once(counts, f"{out_dir}/merged-counts"))
    names = old.select("doc_id").union(snapshot(spark, tables_dir).documents).distinct()
    n_docs = names.select(F.count("*")).scalar()
    # An old count can be zero; its posting still makes the document one that has the term.
    doc_freq = counts.groupBy("term").agg(F.count("term_count").alias("doc_freq"))
    idf = write_once(ix.inverse_document_frequencies(doc_freq, n_docs), f"{out_dir}/idf")
    weighed = ix.with_stored_idf(counts, spark.read.parquet(idf))
    return write_new(
        weighed.select("term", "doc_id", "term_count", (log_tf("term_count") * F.col("idf")).alias("tfidf")), merged_path
    )


def merge_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, doc_id, term_count, tfidf`` over an old stored index and the current one."""
    return spark.read.parquet(merge_with_old_index(spark, tables_dir, fresh_path(spark, "merged-index")))
