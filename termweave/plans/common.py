"""Shared plumbing of the end-to-end jobs: reading the corpus and building its index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators.index import Index, doc_terms
from termweave.sources.manifest import Snapshot
from termweave.sources.tables import read_table, spread

# Query used by the single-query jobs when none is given.
DEFAULT_QUERY = "the license"


def snapshot(
    spark: SparkSession,
    tables_dir: str,
    as_of: str | dt.datetime | None = None,
    arrived_by: str | dt.datetime | None = None,
    id_mode: str = "base",
    include_hidden: bool = False,
) -> Snapshot:
    """The corpus snapshot built from ``corpus_files`` and ``corpus_lines``."""
    files = read_table(spark, tables_dir, "corpus_files")
    lines = read_table(spark, tables_dir, "corpus_lines")
    return Snapshot(
        files, lines, as_of=as_of, arrived_by=arrived_by, id_mode=id_mode, include_hidden=include_hidden
    )


def snapshot_index(snap: Snapshot, idf_mode: str = "floor") -> Index:
    """Index of a snapshot: lines tokenized per line, merged per document."""
    return Index(doc_terms(snap.lines, "doc_id", "line"), snap.n_docs, idf_mode)


def documents_index(spark: SparkSession, tables_dir: str, idf_mode: str = "floor") -> Index:
    """Index of the shared ``documents`` table: one row is one document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return Index.of_documents(docs, "doc_id", "text", idf_mode, tokenize_from=spread(docs))


def score_order(score_col: str = "score", key_col: str = "doc_id") -> list:
    """Rank order: score rounded to 6 decimals descending, then the key ascending."""
    return [F.round(F.col(score_col), 6).desc(), F.col(key_col).asc()]


def as_strings(df: DataFrame, *cols: str) -> DataFrame:
    for c in cols:
        df = df.withColumn(c, F.col(c).cast("string"))
    return df
