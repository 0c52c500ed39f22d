"""Building the TF-IDF index: counts, term frequencies, document frequencies, weights.

Quantities (per term ``t`` and document ``d``):

* ``term_count(t, d)``  occurrences of ``t`` in ``d``
* ``tf(t, d)``          ``1 + log10(term_count)``
* ``doc_freq(t)``       documents that contain ``t``
* ``idf(t)``            ``log10(1 + floor(n_docs / doc_freq))`` (or real division)
* ``tfidf(t, d)``       ``tf * idf``, not normalized

Plan shape, chosen so that no single term or document loads one task:

1. terms are counted per ``(term, doc_id)`` with map-side partial counting,
   so a huge document is combined before the shuffle;
2. ``doc_freq`` is a second partial count of those postings per term;
3. weights are attached by joining postings to the per-term IDF table on
   ``term``. The planner broadcasts that table when its measured size
   allows; otherwise both sides are shuffled for the join alone, which lets
   adaptive execution split the partitions of very frequent terms. A window over ``term`` would instead send every posting of ``the`` to a single task;
4. ``n_docs`` is a scalar subquery over the document list (not the
   postings), so documents without terms still count.

Lazily, each use of the counts may tokenize the text again. That suits a search, whose
few terms are filtered first. Jobs that need the whole index take it from ``Index.stored``:
counts are stored once, and of the postings only those of rare terms are shuffled to be weighed.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import is_word_term, terms_of
from termweave.functions.weights import idf as idf_expr
from termweave.functions.weights import log_tf
from termweave.sources.storage import fresh_path, write_new

# A term is frequent if at least one in so many documents has it.
FREQUENT_ONE_IN = 500


def line_terms(lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per term occurrence with its 1-based position ``pos`` in the text.

    ``keep`` names the columns carried along (for example ``file_id, line_no``).
    """
    exploded = lines.select(*keep, F.posexplode(terms_of(text_col)).alias("pos", "term"))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("pos"), "term")


def doc_terms(docs: DataFrame, doc_col: str = "doc_id", text_col: str = "line") -> DataFrame:
    """One row per term occurrence: ``doc_id, term`` (text may be a line or a whole document)."""
    return docs.select(F.col(doc_col).alias("doc_id"), F.explode(terms_of(text_col)).alias("term"))


def word_counts(terms: DataFrame) -> DataFrame:
    """``term, doc_id, term_count``: one row per term occurring in a document."""
    return terms.groupBy("term", "doc_id").agg(F.count("*").alias("term_count"))


def merge_counts(*parts: DataFrame) -> DataFrame:
    """``term, doc_id, term_count`` of several indexes together; a document in more than one has all their terms."""
    rows = parts[0].select("term", "doc_id", "term_count")
    for part in parts[1:]:
        rows = rows.unionByName(part.select("term", "doc_id", "term_count"))
    return rows.groupBy("term", "doc_id").agg(F.sum("term_count").cast("bigint").alias("term_count"))


def term_frequencies(counts: DataFrame) -> DataFrame:
    """``term, doc_id, tf`` with ``tf = 1 + log10(term_count)``."""
    return counts.select("term", "doc_id", log_tf("term_count").alias("tf"))


def document_frequencies(counts: DataFrame) -> DataFrame:
    """``term, doc_freq``: number of documents containing each term (one posting each).

    On word counts, counting postings that have a positive count (all of them) keeps
    ``term_count`` referenced, so this branch shares the ``(term, doc_id)``
    shuffle of the counts instead of tokenizing the text a second time.
    """
    if "term_count" in counts.columns:
        return counts.groupBy("term").agg(F.count_if(F.col("term_count") > 0).alias("doc_freq"))
    return counts.groupBy("term").agg(F.count("*").alias("doc_freq"))


def inverse_document_frequencies(doc_freq: DataFrame, n_docs: Column, mode: str = "floor") -> DataFrame:
    """``term, doc_freq, idf`` for a scalar ``n_docs`` column."""
    return doc_freq.select("term", "doc_freq", idf_expr(n_docs, F.col("doc_freq"), mode).alias("idf"))


def with_idf(postings: DataFrame, idf: DataFrame) -> DataFrame:
    """Postings with the ``idf`` of their term.

    The IDF table comes out of an aggregation by term. Joined on the bare column, it
    would keep that partitioning, and a join can be split at a frequent term only when
    both sides are shuffled for it. The join key is therefore a new expression.
    """
    keyed = idf.select(F.concat("term", F.lit("")).alias("_term"), "idf")
    return postings.join(keyed, F.col("term") == F.col("_term"), "inner").drop("_term")


def with_stored_idf(postings: DataFrame, idf: DataFrame, frequent: Column | None = None, on: tuple[str, ...] = ("term",)) -> DataFrame:
    """``with_idf`` for stored tables, which are cheap to read twice: only postings of rare terms are shuffled.

    ``frequent`` tells the rows of ``idf`` that are broadcast. By default these are the terms that at
    least one in ``FREQUENT_ONE_IN`` documents has, known by their low IDF. No corpus has more
    than ``FREQUENT_ONE_IN`` times as many of them as a document has terms on average.
    """
    keys = list(on)
    if frequent is None:
        frequent = F.col("idf") <= math.log10(1 + FREQUENT_ONE_IN)
    known, others = (idf.filter(chosen).select(*keys, "idf") for chosen in (frequent, ~frequent))
    met = postings.join(F.broadcast(known), keys, "left")
    rare = met.filter("idf is null").drop("idf").join(others, keys)
    return met.filter("idf is not null").unionByName(rare)


def weigh(tf: DataFrame, idf: DataFrame, join: Callable[[DataFrame, DataFrame], DataFrame] = with_idf) -> DataFrame:
    """``term, doc_id, tfidf``: each posting's tf times its term's idf."""
    return join(tf, idf).select("term", "doc_id", (F.col("tf") * F.col("idf")).alias("tfidf"))


class Index:
    """Every stage of the index for one corpus, as lazy DataFrames.

    ``terms``     term occurrences (``doc_id, term``)
    ``n_docs``    scalar column, the number of documents
    ``counts``    ``term, doc_id, term_count``
    ``tf``        ``term, doc_id, tf``
    ``doc_freq``  ``term, doc_freq``
    ``idf``       ``term, doc_freq, idf``
    ``tfidf``     ``term, doc_id, tfidf``
    ``full``      ``term, doc_id, term_count, tf, tfidf`` in one pass
    """

    def __init__(self, terms: DataFrame, n_docs: Column, idf_mode: str = "floor") -> None:
        self.terms = terms
        self.n_docs = n_docs
        self.idf_mode = idf_mode
        self.counts = word_counts(terms)
        self.tf = term_frequencies(self.counts)
        self.doc_freq = document_frequencies(self.counts)
        self.idf = inverse_document_frequencies(self.doc_freq, n_docs, idf_mode)
        self.tfidf = weigh(self.tf, self.idf)

    def stored(self) -> "Index":
        """The same index over stored counts, for jobs that need all of it: the text is read once."""
        spark, index = self.terms.sparkSession, copy.copy(self)
        index.counts = spark.read.parquet(write_new(self.counts, fresh_path(spark, "counts")))
        index.tf = term_frequencies(index.counts)
        index.doc_freq = document_frequencies(index.counts)
        idf = inverse_document_frequencies(index.doc_freq, self.n_docs, self.idf_mode)
        index.idf = spark.read.parquet(write_new(idf, fresh_path(spark, "idf")))
        index.tfidf = weigh(index.tf, index.idf, with_stored_idf)
        return index

    @property
    def full(self) -> DataFrame:
        joined = with_idf(self.counts, self.idf)
        tf = log_tf("term_count")
        return joined.select(
            "term", "doc_id", "term_count", tf.alias("tf"), (tf * F.col("idf")).alias("tfidf")
        )

    @classmethod
    def of_documents(
        cls,
        docs: DataFrame,
        doc_col: str = "doc_id",
        text_col: str = "text",
        idf_mode: str = "floor",
        tokenize_from: DataFrame | None = None,
    ) -> "Index":
        """Index a table with one row per document; every row counts in ``n_docs``.

        ``tokenize_from`` may give the same rows redistributed for tokenizing,
        so that counting the documents reads the table directly.
        """
        n_docs = docs.select(F.count("*")).scalar()
        source = docs if tokenize_from is None else tokenize_from
        return cls(doc_terms(source, doc_col, text_col), n_docs, idf_mode)


def postings_lists(tf: DataFrame) -> DataFrame:
    """``term, doc_freq, postings``: per term, the sorted list of ``(doc_id, tf)``.

    This is the one output that must hold a whole term's postings in one row,
    so it is built only when asked for; the weighted index never uses it.
    """
    grouped = tf.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings")
    )
    return grouped.select("term", F.size("postings").cast("bigint").alias("doc_freq"), "postings")


def vocabulary_stats(counts: DataFrame, n_docs: Column, mode: str = "floor") -> DataFrame:
    """``term, total_count, doc_freq, idf, max_count`` per term (one partial aggregation)."""
    stats = counts.groupBy("term").agg(
        F.sum("term_count").alias("total_count"),
        F.count("*").alias("doc_freq"),
        F.max("term_count").alias("max_count"),
    )
    return stats.select(
        "term",
        F.col("total_count").cast("bigint").alias("total_count"),
        "doc_freq",
        idf_expr(n_docs, F.col("doc_freq"), mode).alias("idf"),
        "max_count",
    )


def document_stats(counts: DataFrame, documents: DataFrame) -> DataFrame:
    """``doc_id, n_terms, n_distinct, n_word_terms, max_tf`` for every document.

    Documents without terms get zeros and a null ``max_tf``.
    """
    per_doc = counts.groupBy("doc_id").agg(
        F.sum("term_count").alias("n_terms"),
        F.count("*").alias("n_distinct"),
        F.sum(F.when(is_word_term("term"), F.col("term_count")).otherwise(0)).alias("n_word_terms"),
        F.max("term_count").alias("max_count"),
    )
    joined = documents.select("doc_id").join(per_doc, "doc_id", "left")
    return joined.select(
        "doc_id",
        F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.coalesce("n_word_terms", F.lit(0)).cast("bigint").alias("n_word_terms"),
        F.when(F.col("max_count").isNotNull(), log_tf("max_count")).alias("max_tf"),
    )
