"""Keyword search over an index: match query pieces to terms and sum weights.

A query is lower-cased and split at white space; pieces are *not* tokenized,
so ``fast,`` matches only the term ``fast,``. Every piece is added once per
occurrence, so ``the the`` doubles the weight of ``the``. A document is a hit
when at least one piece matches; unmatched documents are absent, not 0.

Works on any ``term, doc_id, <weight>`` relation: TF-IDF weights, term
frequencies or raw counts.

Single query: the pieces (bounded by the query's length) are broadcast, and
the same terms are also given to the index as an ``IN`` filter, which
Catalyst pushes down to the term counting of a lazily built index or to the
Parquet scan of a stored one.

Many queries: queries are normalized to their key text (pieces joined by one
space) and each distinct key is searched once. Popular queries therefore cost
one search, not thousands; hits are joined back to the submissions afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import query_key, query_pieces
from termweave.sources.storage import reliable_checkpoint

# Most distinct (query text, term) pieces broadcast to every task in batch search.
BROADCAST_PIECE_ROWS = 1_000_000


def pieces_table(spark: SparkSession, query: str) -> DataFrame:
    """``pos, term``: the pieces of one query with their 1-based positions."""
    one = spark.createDataFrame([(query,)], "query string")
    return one.select(F.posexplode(query_pieces("query")).alias("pos", "term")).select(
        (F.col("pos") + 1).cast("int").alias("pos"), "term"
    )


def query_term_list(spark: SparkSession, query: str) -> list[str]:
    """The distinct pieces of one query (a handful of strings, bounded by the query)."""
    return [r.term for r in pieces_table(spark, query).select("term").distinct().collect()]


def postings_for_query(index: DataFrame, spark: SparkSession, query: str, weight_col: str = "tfidf") -> DataFrame:
    """``pos, term, doc_id, <weight>``: index rows of every piece, repeated per position."""
    terms = query_term_list(spark, query)
    if not terms:
        return pieces_table(spark, query).select("pos", "term").join(
            index.select("term", "doc_id", weight_col).limit(0), "term"
        ).select("pos", "term", "doc_id", weight_col)
    matched = index.filter(F.col("term").isin(terms)).select("term", "doc_id", weight_col)
    joined = matched.join(F.broadcast(pieces_table(spark, query)), "term", "inner")
    return joined.select("pos", "term", "doc_id", weight_col)


def search(index: DataFrame, spark: SparkSession, query: str, weight_col: str = "tfidf") -> DataFrame:
    """``doc_id, score``: sum over the query's pieces (repeats kept) of the document's weight."""
    terms = query_term_list(spark, query)
    weight_type = index.schema[weight_col].dataType.simpleString()
    if not terms:
        return index.select("doc_id", F.col(weight_col).alias("score")).limit(0)
    pieces = pieces_table(spark, query).groupBy("term").agg(F.count("*").alias("times"))
    matched = index.filter(F.col("term").isin(terms)).select("term", "doc_id", weight_col)
    joined = matched.join(F.broadcast(pieces), "term", "inner")
    hits = joined.groupBy("doc_id").agg(F.sum(F.col(weight_col) * F.col("times")).alias("score"))
    return hits.select("doc_id", F.col("score").cast(weight_type).alias("score"))


def keyed_queries(queries: DataFrame, id_col: str = "query_id", text_col: str = "query") -> DataFrame:
    """``<id>, key``: one row per distinct id with its normalized key text (empty when blank)."""
    distinct = queries.dropDuplicates([id_col])
    return distinct.select(id_col, query_key(text_col).alias("key"))


def numbered_keys(keys: DataFrame) -> DataFrame:
    """``key_no, key``: the distinct non-empty key texts, numbered.

    Hits of many queries are summed and sorted by key; numbers make that much cheaper than texts.
    """
    distinct_keys = keys.select("key").filter(F.col("key") != "").distinct()
    return reliable_checkpoint(distinct_keys.select(F.monotonically_increasing_id().alias("key_no"), "key"))


def key_pieces(keys: DataFrame, by: str = "key") -> DataFrame:
    """``<by>, term, times``: the pieces of each distinct key with their multiplicity."""
    distinct_keys = keys.select(by, F.col("key").alias("_key")).filter(F.col("_key") != "").distinct()
    pieces = distinct_keys.select(by, F.explode(F.split("_key", " ")).alias("term"))
    return pieces.groupBy(by, "term").agg(F.count("*").alias("times"))


def key_matches(index: DataFrame, keys: DataFrame, broadcast_rows: int = BROADCAST_PIECE_ROWS, by: str = "key") -> DataFrame:
    """The postings that each distinct non-empty key text of ``keys`` matches, with ``<by>`` and ``times``.

    When the distinct ``(key, term)`` pieces number at most ``broadcast_rows``
    they are broadcast and the index is partitioned by document: every
    contribution to a ``(key, doc_id)`` score is then summed inside one task
    and the sum needs no further shuffle. Beyond that size the pieces are
    joined to the index by a shuffle on ``term``.
    """
    pieces = key_pieces(keys, by)
    if pieces.count() <= broadcast_rows:
        # Postings that no query asks for are left out before the rest is moved.
        asked = index.join(F.broadcast(pieces.select("term").distinct()), "term", "left_semi")
        return asked.repartition("doc_id").join(F.broadcast(pieces), "term", "inner")
    return index.join(pieces, "term", "inner")


def search_keys(
    index: DataFrame, keys: DataFrame, weight_col: str = "tfidf", broadcast_rows: int = BROADCAST_PIECE_ROWS, by: str = "key"
) -> DataFrame:
    """``key, doc_id, score`` for every distinct non-empty key text of ``keys``.

    ``by`` names a column that stands for the key in the result, such as its number.
    """
    joined = key_matches(index.select("term", "doc_id", weight_col), keys, broadcast_rows, by)
    return joined.groupBy(by, "doc_id").agg(F.sum(F.col(weight_col) * F.col("times")).alias("score"))


def batch_search(
    index: DataFrame,
    queries: DataFrame,
    id_col: str = "query_id",
    text_col: str = "query",
    weight_col: str = "tfidf",
) -> DataFrame:
    """``<id>, doc_id, score`` for every query of a table (each id once)."""
    keys = keyed_queries(queries, id_col, text_col)
    hits = search_keys(index, keys, weight_col)
    return keys.join(hits, "key", "inner").select(id_col, "doc_id", "score")
