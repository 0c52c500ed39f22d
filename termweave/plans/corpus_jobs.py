"""Batch jobs over the drop folder's corpus: snapshot, counts, weights and statistics.

Every job takes ``(spark, tables_dir)``, reads ``corpus_files`` and
``corpus_lines`` from that folder and returns a DataFrame. Jobs that store a
result write it under the session's work folder (``spark.checkpoint.dir``)
with ``write_new`` (refuses existing outputs, staged then moved into place)
and return the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import collection_of
from termweave.operators import index as ix
from termweave.operators.index import Index, line_terms
from termweave.plans.common import snapshot, snapshot_index
from termweave.sources.manifest import distinct_lines
from termweave.sources.storage import fresh_path, refuse_existing, write_new, write_once
from termweave.sources.tables import read_table


def corpus_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current documents: ``doc_id, n_files, n_lines, last_modified``."""
    return snapshot(spark, tables_dir).summary()


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_docs``: documents of the snapshot, empty ones included."""
    snap = snapshot(spark, tables_dir)
    return snap.documents.agg(F.count("*").alias("n_docs"))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, line_no, pos, term``: every ingested line split into terms."""
    lines = distinct_lines(read_table(spark, tables_dir, "corpus_lines"))
    return line_terms(lines, "line", keep=("file_id", "line_no"))


def build_word_counts(spark: SparkSession, tables_dir: str, out_path: str) -> str:
    """Write ``term, doc_id, term_count`` of the current snapshot to ``out_path``."""
    return write_new(snapshot_index(snapshot(spark, tables_dir)).counts, out_path)


def build_term_frequencies(spark: SparkSession, tables_dir: str, out_path: str) -> str:
    """Write ``term, doc_id, tf`` of the current snapshot to ``out_path``."""
    return write_new(snapshot_index(snapshot(spark, tables_dir)).tf, out_path)


def build_tfidf_index(
    spark: SparkSession, tables_dir: str, tf_path: str, index_path: str, idf_mode: str = "floor", **snapshot_args
) -> tuple[str, str]:
    """Two-stage index build: write the term-frequency table, then weigh it into the index.

    The second stage reads the compact stored tf table instead of the text,
    and takes ``n_docs`` from the corpus, never from the postings. An existing
    index is refused; a tf table left by a stopped run is used.
    """
    refuse_existing(spark, index_path)
    snap = snapshot(spark, tables_dir, **snapshot_args)
    write_once(snapshot_index(snap).tf, tf_path)
    tf = spark.read.parquet(tf_path)
    doc_freq = ix.document_frequencies(tf)
    idf = ix.inverse_document_frequencies(doc_freq, snap.n_docs, idf_mode)
    write_new(ix.weigh(tf, idf), index_path)
    return tf_path, index_path


def doc_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, doc_id, term_count``, written as a table and read back."""
    return spark.read.parquet(build_word_counts(spark, tables_dir, fresh_path(spark, "word-counts")))


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, doc_id, tf``, written as a table and read back."""
    return spark.read.parquet(build_term_frequencies(spark, tables_dir, fresh_path(spark, "term-frequencies")))


def tfidf_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, doc_id, tfidf``; the term-frequency stage is kept as a side output."""
    _, index_path = build_tfidf_index(
        spark, tables_dir, fresh_path(spark, "tf"), fresh_path(spark, "tfidf")
    )
    return spark.read.parquet(index_path)


def tfidf_real_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index with real (untruncated) division inside the IDF."""
    return snapshot_index(snapshot(spark, tables_dir), idf_mode="real").stored().tfidf


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, doc_freq`` over the current snapshot."""
    return snapshot_index(snapshot(spark, tables_dir)).doc_freq


def inverse_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, idf`` with the integer ratio ``n_docs div doc_freq``."""
    return snapshot_index(snapshot(spark, tables_dir)).idf.select("term", "idf")


def postings_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, doc_freq, postings``: inverted lists of ``(doc_id, tf)`` sorted by document."""
    return ix.postings_lists(snapshot_index(snapshot(spark, tables_dir)).tf)


def vocabulary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, total_count, doc_freq, idf, max_count``."""
    snap = snapshot(spark, tables_dir)
    return ix.vocabulary_stats(snapshot_index(snap).counts, snap.n_docs)


def document_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_terms, n_distinct, n_word_terms, max_tf`` for every document."""
    snap = snapshot(spark, tables_dir)
    return ix.document_stats(snapshot_index(snap).counts, snap.documents)


def index_lower_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index with document names folded to lower case before counting."""
    return snapshot_index(snapshot(spark, tables_dir, id_mode="lower")).stored().tfidf


def index_ids_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index with the full path as document id."""
    return snapshot_index(snapshot(spark, tables_dir, id_mode="path")).stored().tfidf


def union_word_counts(spark: SparkSession, tables_dir: str, collections: list[str]) -> DataFrame:
    """Word counts over the snapshot files of several collection folders read together."""
    snap = snapshot(spark, tables_dir)
    chosen = snap.held.filter(collection_of("path").isin(collections)).select("file_id")
    lines = snap.lines.join(chosen, "file_id", "left_semi")
    return ix.word_counts(ix.doc_terms(lines, "doc_id", "line"))


def corpus_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the ``essays`` and ``mail`` folders read together."""
    return union_word_counts(spark, tables_dir, ["essays", "mail"])


def collection_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``collection, term, doc_id, tfidf``: one independent index per collection folder.

    Documents, ``n_docs`` and ``doc_freq`` are all keyed by collection, so the
    indexes are built side by side in one job.
    """
    snap = snapshot(spark, tables_dir)
    held = snap.held.withColumn("collection", collection_of("path"))
    docs = held.select("collection", "doc_id").distinct()
    n_docs = docs.groupBy("collection").agg(F.count("*").alias("n_docs"))
    lines = snap.lines.join(held.select("file_id", "collection"), "file_id", "inner")
    terms = lines.select("collection", "doc_id", F.explode(ix.terms_of("line")).alias("term"))
    counts = terms.groupBy("collection", "term", "doc_id").agg(F.count("*").alias("term_count"))
    counts = spark.read.parquet(write_new(counts, fresh_path(spark, "collection-counts")))
    doc_freq = counts.groupBy("collection", "term").agg(F.count("*").alias("doc_freq"))
    frequent = F.col("doc_freq") * ix.FREQUENT_ONE_IN >= n_docs.select(F.sum("n_docs")).scalar()
    idf = doc_freq.join(n_docs, "collection").select(
        "collection", "term", ix.idf_expr("n_docs", "doc_freq").alias("idf"), frequent.alias("frequent")
    )
    idf = spark.read.parquet(write_new(idf, fresh_path(spark, "collection-idf")))
    weighted = ix.with_stored_idf(counts, idf, F.col("frequent"), on=("collection", "term"))
    return weighted.select(
        "collection", "term", "doc_id", (ix.log_tf("term_count") * F.col("idf")).alias("tfidf")
    )


def per_collection_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-collection indexes, written partitioned by collection and read back."""
    path = write_new(collection_indexes(spark, tables_dir), fresh_path(spark, "collection-index"), partition_by=["collection"])
    stored = spark.read.schema("term string, doc_id string, tfidf double, collection string").parquet(path)
    return stored.select("collection", "term", "doc_id", "tfidf")


def approx_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, approx_doc_freq`` estimated by HLL sketches of document ids."""
    from termweave.operators.approximate import approx_document_frequency as estimate

    return estimate(snapshot_index(snapshot(spark, tables_dir)).terms)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``approx_terms``: estimated number of distinct terms of the snapshot."""
    from termweave.operators.approximate import approx_vocabulary_size as estimate

    return estimate(snapshot_index(snapshot(spark, tables_dir)).terms)


def approx_frequent_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``term, est_count`` of the terms holding at least 1/k of all occurrences."""
    from termweave.operators.approximate import frequent_terms

    return frequent_terms(snapshot_index(snapshot(spark, tables_dir)).terms, k)
