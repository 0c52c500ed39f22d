"""Merging file events into a stored index without rebuilding it.

State of a stored index:

* ``versions``  the deciding event of every path (deletes included, so a late
                older put can be recognised and ignored);
* ``counts``    ``term, doc_id, term_count`` of every document;
* ``doc_freq``  ``term, doc_freq``.

``merge`` takes the state and a batch of new events (and the lines known so
far) and returns the next state. Only documents whose set of held versions
changed, or that received lines, are recounted; their old postings are
removed and ``doc_freq`` is adjusted by the difference for the terms they
touch. ``n_docs`` follows from ``versions``, so IDF is re-derived on read.

Applying the same batch twice changes nothing: the version rule is a
maximum over ``(modified_at, file_id)``, so already-known events never
change a path's deciding event.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import base_name, is_hidden_name, terms_of
from termweave.functions.weights import idf_floor, log_tf
from termweave.operators.index import merge_counts, with_stored_idf
from termweave.sources.manifest import held_portions

VERSION_COLUMNS = ["path", "file_id", "op", "modified_at"]


@dataclass
class IndexState:
    versions: DataFrame
    counts: DataFrame
    doc_freq: DataFrame

    def held(self) -> DataFrame:
        """``path, file_id, doc_id`` of held, visible paths."""
        return held_of(self.versions)

    def n_docs(self) -> Column:
        return self.held().select(F.count_distinct("doc_id")).scalar()

    def tfidf(self) -> DataFrame:
        """``term, doc_id, term_count, tfidf`` derived from the stored counts."""
        idf = self.doc_freq.select("term", idf_floor(self.n_docs(), F.col("doc_freq")).alias("idf"))
        joined = with_stored_idf(self.counts, idf)
        return joined.select("term", "doc_id", "term_count", (log_tf("term_count") * F.col("idf")).alias("tfidf"))


def held_of(versions: DataFrame) -> DataFrame:
    name = base_name("path")
    return versions.filter((F.col("op") == "put") & ~is_hidden_name(name)).select(
        "path", "file_id", name.alias("doc_id")
    )


def decide(events: DataFrame) -> DataFrame:
    """Deciding event per path among ``events`` (``path, file_id, op, modified_at``)."""
    best = events.groupBy("path").agg(F.max(F.struct("modified_at", "file_id", "op")).alias("e"))
    return best.select("path", "e.file_id", "e.op", "e.modified_at")


def partial_counts(docs: DataFrame, held: DataFrame, lines: DataFrame) -> DataFrame:
    """``term, doc_id, term_count`` of the given documents from the lines of their held versions.

    Terms are counted where the lines of a file are. A document of several files, or of a very
    long one, has several rows for a term, to be added up.
    """
    files = held.join(docs, "doc_id", "left_semi").select("file_id", "doc_id")
    found = held_portions(lines, files).select("file_id", "_portion", "doc_id", F.explode(terms_of("line")).alias("term"))
    counted = found.groupBy("file_id", "_portion", "doc_id", "term").agg(F.count("*").alias("term_count"))
    return counted.select("term", "doc_id", "term_count")


def empty_state(spark) -> IndexState:
    return IndexState(
        spark.createDataFrame([], "path string, file_id bigint, op string, modified_at timestamp"),
        spark.createDataFrame([], "term string, doc_id string, term_count bigint"),
        spark.createDataFrame([], "term string, doc_freq bigint"),
    )


def next_versions(versions: DataFrame, new_events: DataFrame) -> DataFrame:
    """The deciding event of every path once ``new_events`` are known."""
    return decide(versions.select(*VERSION_COLUMNS).unionByName(new_events.select(*VERSION_COLUMNS)))


def affected_documents(before: DataFrame, after: DataFrame, touched_files: DataFrame | None = None) -> DataFrame:
    """``doc_id`` of documents to recount when versions go from ``before`` to ``after``.

    ``touched_files`` (``file_id``) names files that received new lines; their
    documents are among them too.
    """
    old_held, new_held = held_of(before), held_of(after)
    # Every path of before is still in after, so its deciding event either stayed or is new there.
    changed = after.join(before.select("path", "file_id", "op"), ["path", "file_id", "op"], "left_anti").select("path")
    affected = old_held.join(changed, "path", "left_semi").unionByName(new_held.join(changed, "path", "left_semi"))
    if touched_files is not None:
        affected = affected.unionByName(new_held.join(touched_files, "file_id", "left_semi").select(*affected.columns))
    return affected.select("doc_id").distinct()


def next_doc_freq(doc_freq: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``term, doc_freq`` once the counts ``before`` have become those in ``after``.

    Both may be any part of the index that holds all postings which differ.
    """
    signed = before.select("term", F.lit(-1).alias("d")).unionByName(after.select("term", F.lit(1).alias("d")))
    delta = signed.groupBy("term").agg(F.sum("d").alias("d"))
    return (
        doc_freq.join(delta, "term", "full")
        .select("term", (F.coalesce("doc_freq", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("bigint").alias("doc_freq"))
        .filter(F.col("doc_freq") > 0)
    )


def merge(state: IndexState, new_events: DataFrame, lines: DataFrame, touched_files: DataFrame | None = None) -> IndexState:
    """Next state after ``new_events``; ``lines`` are all lines known so far."""
    versions = next_versions(state.versions, new_events)
    affected = affected_documents(state.versions, versions, touched_files)
    counted = merge_counts(partial_counts(affected, held_of(versions), lines))
    counts = state.counts.join(affected, "doc_id", "left_anti").unionByName(counted)
    return IndexState(versions, counts, next_doc_freq(state.doc_freq, state.counts, counts))
