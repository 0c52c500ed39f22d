"""Search jobs: one query, a query table, ranking, stored indexes and the shared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import search as se
from termweave.operators.best import all_hits
from termweave.operators.clusters import cluster_documents
from termweave.operators.index import Index, line_terms
from termweave.operators.phrases import search_phrase, term_positions
from termweave.operators.ranking import rank_all, top_k
from termweave.operators.similar import similar_documents as most_similar
from termweave.operators.wildcards import rotated_terms, search_patterns
from termweave.plans.common import (
    DEFAULT_QUERY,
    documents_index,
    score_order,
    snapshot,
    snapshot_index,
)
from termweave.plans.corpus_jobs import build_tfidf_index
from termweave.functions.text import query_pieces
from termweave.sources.storage import fresh_path, path_exists, refuse_existing, write_new, write_once
from termweave.sources.tables import dealt_by, read_table, spread

# Query of the flagship search over the shared documents table.
DOCUMENTS_QUERY = "the license und"
# Query of the search over raw web pages: markup terms.
PAGES_QUERY = "< href </"
# Phrase and word patterns searched when none are given.
PHRASE = "of the"
PATTERNS = "ka* *ung m*r the"


def corpus_index(spark: SparkSession, tables_dir: str, idf_mode: str = "floor") -> Index:
    return snapshot_index(snapshot(spark, tables_dir), idf_mode)


def search_query(
    spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, hits_path: str | None = None
) -> DataFrame:
    """``doc_id, score`` of one query against the current index, written as the hits table and read back."""
    hits = se.search(corpus_index(spark, tables_dir).tfidf, spark, query)
    return spark.read.parquet(write_new(hits, hits_path or fresh_path(spark, "hits")))


def search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of the default query against the current index."""
    return search_query(spark, tables_dir)


def search_by_count(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """``doc_id, score``: sums of raw term counts."""
    return se.search(corpus_index(spark, tables_dir).counts, spark, query, weight_col="term_count")


def search_by_tf(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """``doc_id, score``: sums of log term frequencies."""
    return se.search(corpus_index(spark, tables_dir).tf, spark, query, weight_col="tf")


def term_postings_lookup(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """``pos, term, doc_id, tfidf``: the index rows each query piece matches."""
    return se.postings_for_query(corpus_index(spark, tables_dir).tfidf, spark, query)


def rank_hits_by_score(hits: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Every hit with its rank by rounded score descending, then key ascending."""
    return rank_all(hits, score_order("score", key_col))


def ranked_search_query(
    spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, out_dir: str | None = None
) -> DataFrame:
    """The documented workflow: build (and store) the index, search, rank, store the ranked hits."""
    out_dir = out_dir or fresh_path(spark, "ranked-search")
    refuse_existing(spark, f"{out_dir}/hits")
    if not path_exists(spark, f"{out_dir}/tfidf"):
        build_tfidf_index(spark, tables_dir, f"{out_dir}/tf", f"{out_dir}/tfidf")
    index = spark.read.parquet(f"{out_dir}/tfidf")
    ranked = rank_hits_by_score(se.search(index, spark, query)).select("doc_id", "score", "rank")
    write_new(ranked.orderBy("rank"), f"{out_dir}/hits")
    return spark.read.parquet(f"{out_dir}/hits")


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, score, rank`` for the default query."""
    return ranked_search_query(spark, tables_dir)


def ranked_search_top_k(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, k: int = 10) -> DataFrame:
    """The best ``k`` documents of one query with rank numbers."""
    hits = se.search(corpus_index(spark, tables_dir).tfidf, spark, query)
    return top_k(hits, k, score_order()).select("doc_id", "score", "rank")


def saved_index_search(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Store the index once, then answer the query from the stored copy only.

    The stored index is range-partitioned and sorted by term, so the term
    filter of a search skips whole files and row groups by their statistics.
    """
    path = fresh_path(spark, "saved-index")
    index = corpus_index(spark, tables_dir).stored().tfidf
    write_new(index.repartitionByRange("term").sortWithinPartitions("term"), path)
    return se.search(spark.read.parquet(path), spark, query)


def query_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``query_id, pos, term``: the pieces each logged query is matched by."""
    log = read_table(spark, tables_dir, "query_log").dropDuplicates(["query_id"])
    exploded = log.select("query_id", F.posexplode(query_pieces("query")).alias("pos", "term"))
    return exploded.select("query_id", (F.col("pos") + 1).cast("int").alias("pos"), "term")


def tfidf_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, doc_id, tfidf`` of the shared documents table."""
    return documents_index(spark, tables_dir).tfidf


def ranked_search_documents(spark: SparkSession, tables_dir: str, query: str = DOCUMENTS_QUERY) -> DataFrame:
    """``doc_id, score, rank``: the flagship search over the shared documents table."""
    hits = se.search(documents_index(spark, tables_dir).tfidf, spark, query)
    return rank_hits_by_score(hits).select("doc_id", "score", "rank")


def pages_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, page_id, tfidf``: raw web pages indexed as plain text, markup included."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "html")
    index = Index.of_documents(pages, "page_id", "html", tokenize_from=spread(pages))
    return index.tfidf.withColumnRenamed("doc_id", "page_id")


def search_pages(spark: SparkSession, tables_dir: str, query: str = PAGES_QUERY, out_dir: str | None = None) -> DataFrame:
    """``page_id, score, rank``: web pages that match a query, markup terms such as ``<`` included.

    The hits are stored first and then ranked, so a stopped run goes on from them.
    """
    out_dir = out_dir or fresh_path(spark, "page-search")
    refuse_existing(spark, f"{out_dir}/ranked")
    found = se.search(pages_index(spark, tables_dir).withColumnRenamed("page_id", "doc_id"), spark, query)
    hits = spark.read.parquet(write_once(found.withColumnRenamed("doc_id", "page_id"), f"{out_dir}/hits"))
    ranked = rank_hits_by_score(hits, "page_id").select("page_id", "score", "rank")
    return spark.read.parquet(write_new(ranked.orderBy("rank"), f"{out_dir}/ranked"))


def search_benchmark_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item_id, doc_id, score, rank``: every benchmark query against the documents index.

    Items with the same key text share one search and one ranking.
    """
    index = documents_index(spark, tables_dir).stored().tfidf
    items = read_table(spark, tables_dir, "benchmark").select("item_id", "text")
    keys = se.keyed_queries(items, "item_id", "text")
    numbered = se.numbered_keys(keys)
    ranked = rank_all(all_hits(index, numbered), score_order(), by=["key_no"])
    numbers = keys.join(numbered, "key").select("item_id", "key_no")
    return numbers.join(ranked, "key_no").select("item_id", "doc_id", "score", "rank")


def phrase_search(spark: SparkSession, tables_dir: str, phrase: str = PHRASE, index_path: str | None = None) -> DataFrame:
    """``doc_id, n_matches, score, rank``: documents that hold an exact sequence of terms.

    Term positions are stored first, or found at ``index_path``, and the phrase is answered from them.
    """
    snap = snapshot(spark, tables_dir)
    path = index_path or fresh_path(spark, "positions")
    if not path_exists(spark, path):
        # Very frequent terms are split by file and position.
        placed = term_positions(snap.lines).repartitionByRange("term", "file_id", "position")
        write_new(placed.sortWithinPartitions("term", "file_id", "position"), path)
    return search_phrase(spark.read.parquet(path), snap.n_docs, phrase)


def wildcard_search(spark: SparkSession, tables_dir: str, query: str = PATTERNS, index_dir: str | None = None) -> DataFrame:
    """``doc_id, score, n_terms, rank``: documents with terms that fit the query's word patterns.

    The index and its dictionary of rotated terms are stored first, or found in ``index_dir``.
    """
    index_dir = index_dir or fresh_path(spark, "pattern-index")
    if not path_exists(spark, f"{index_dir}/dictionary"):
        weights = corpus_index(spark, tables_dir).stored().tfidf
        write_once(weights.repartitionByRange("term").sortWithinPartitions("term"), f"{index_dir}/tfidf")
        rotated = rotated_terms(spark.read.parquet(f"{index_dir}/tfidf").select("term").distinct())
        write_new(rotated.repartitionByRange("rotation", "term").sortWithinPartitions("rotation"), f"{index_dir}/dictionary")
    index, dictionary = (spark.read.parquet(f"{index_dir}/{name}") for name in ("tfidf", "dictionary"))
    pieces = [row.term for row in se.pieces_table(spark, query).collect()]
    return rank_all(search_patterns(index, dictionary, pieces), score_order()).select("doc_id", "score", "n_terms", "rank")


def similar_documents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``doc_id, similar_doc_id, similarity, rank``: the ``k`` documents most like each current document."""
    return most_similar(corpus_index(spark, tables_dir).stored().tfidf, k)


def document_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """``doc_id, cluster, similarity``: the shared documents table in ``k`` groups by the terms they use."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    # Texts are moved once, so that the terms of a document are counted and collected where it is.
    index = Index.of_documents(docs, tokenize_from=dealt_by(docs, "doc_id"))
    return cluster_documents(index.counts, index.n_docs, k)
