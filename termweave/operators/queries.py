"""Analytics over the query log and relevance labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import QUERY_BLANKS, query_key
from termweave.operators.ranking import top_k


def keyed_log(log: DataFrame) -> DataFrame:
    """The query log, each ``query_id`` once, with its key text (pieces joined by one space)."""
    return log.dropDuplicates(["query_id"]).withColumn("key", query_key("query"))


def popular_queries(log: DataFrame, k: int = 50) -> DataFrame:
    """``query_text, n_queries, n_sessions, rank``: the ``k`` most asked key texts."""
    keyed = keyed_log(log).filter(F.col("key") != "")
    counts = keyed.groupBy(F.col("key").alias("query_text")).agg(
        F.count("*").alias("n_queries"), F.count_distinct("session_id").alias("n_sessions")
    )
    return top_k(counts, k, [F.col("n_queries").desc(), F.col("query_text").asc()], rank_type="int")


def zero_result_queries(log: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``query_text, n_queries, n_sessions, first_seen`` for key texts that match no term.

    A key text has no hits exactly when none of its pieces is a term of the
    index, so this is an anti-join of pieces against the vocabulary; no
    search is run.
    """
    keyed = keyed_log(log).filter(F.col("key") != "")
    keys = keyed.select("key").distinct()
    pieces = keys.select("key", F.explode(F.split("key", " ")).alias("term"))
    matched = pieces.join(vocabulary.select("term"), "term", "left_semi").select("key").distinct()
    empty = keys.join(matched, "key", "left_anti")
    stats = keyed.join(empty, "key", "left_semi").groupBy(F.col("key").alias("query_text")).agg(
        F.count("*").alias("n_queries"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.min("submitted_at").alias("first_seen"),
    )
    return stats


def query_result_summary(log: DataFrame, per_key: DataFrame) -> DataFrame:
    """``query_id, n_terms, n_hits, top_score, zero_result`` per distinct query_id.

    ``per_key`` is ``key, n_hits, top_score``, one row for each key text with hits.
    """
    keyed = keyed_log(log).select(
        "query_id", "key", F.size(F.split(F.col("key"), " ")).alias("_n")
    )
    joined = keyed.join(per_key.select("key", "n_hits", "top_score"), "key", "left")
    n_hits = F.coalesce(F.col("n_hits"), F.lit(0)).cast("bigint")
    return joined.select(
        "query_id",
        F.when(F.col("key") == "", F.lit(0)).otherwise(F.col("_n")).cast("int").alias("n_terms"),
        n_hits.alias("n_hits"),
        "top_score",
        (n_hits == 0).alias("zero_result"),
    )


def judgment_consensus(judgments: DataFrame) -> DataFrame:
    """``query, file_id, grade, n_assessors, disagree`` from repeated, conflicting labels.

    Per (query key, file, assessor) only the latest label counts (greater
    ``judgment_id`` on ties); the consensus grade is the median, halves
    rounded up.
    """
    labels = judgments.filter(F.col("grade").isNotNull()).withColumn(
        "query_key", F.trim(F.regexp_replace(F.lower("query"), QUERY_BLANKS, " "))
    )
    latest = labels.groupBy("query_key", "file_id", "assessor_id").agg(
        F.max(F.struct("judged_at", "judgment_id", "grade")).alias("j")
    )
    grades = latest.select("query_key", "file_id", F.col("j.grade").alias("grade"))
    consensus = grades.groupBy("query_key", "file_id").agg(
        F.percentile(F.col("grade"), F.lit(0.5)).alias("median"),
        F.count("*").alias("n_assessors"),
        (F.min("grade") != F.max("grade")).alias("disagree"),
    )
    return consensus.select(
        F.col("query_key").alias("query"),
        "file_id",
        F.ceil(F.col("median")).cast("int").alias("grade"),
        "n_assessors",
        "disagree",
    )


def relevance_metrics(labels: DataFrame, ranked: DataFrame, k: int = 10) -> DataFrame:
    """``query, n_labels, precision_at_k, ndcg_at_k`` per labeled query.

    ``labels``: ``query, doc_id, grade`` (one per pair). ``ranked``:
    ``query, doc_id, rank`` with ``rank <= k``. Gains are ``2^grade - 1``,
    discounts ``log2(rank + 1)``; unlabeled hits have grade 0.
    """
    gain = F.pow(F.lit(2.0), F.col("grade")) - F.lit(1.0)
    discount = F.log2(F.col("rank") + F.lit(1))
    hits = ranked.join(labels, ["query", "doc_id"], "left").fillna({"grade": 0})
    dcg = hits.groupBy("query").agg(
        F.sum(gain / discount).alias("dcg"),
        F.sum(F.when(F.col("grade") >= 2, 1).otherwise(0)).alias("relevant"),
    )
    ideal = top_k(labels, k, [F.col("grade").desc(), F.col("doc_id").asc()], by=["query"])
    idcg = ideal.groupBy("query").agg(F.sum(gain / discount).alias("idcg"))
    n_labels = labels.groupBy("query").agg(F.count("*").alias("n_labels"))
    joined = n_labels.join(idcg, "query", "left").join(dcg, "query", "left")
    return joined.select(
        "query",
        "n_labels",
        (F.coalesce(F.col("relevant"), F.lit(0)) / F.lit(float(k))).alias("precision_at_k"),
        F.when(F.coalesce(F.col("idcg"), F.lit(0.0)) > 0, F.coalesce(F.col("dcg"), F.lit(0.0)) / F.col("idcg"))
        .otherwise(F.lit(0.0))
        .alias("ndcg_at_k"),
    )
