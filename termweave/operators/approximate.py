"""Approximate corpus statistics for corpora too large for exact distinct counts.

* ``approx_document_frequency``: per term, an HLL sketch of the documents it
  occurs in, built straight from term occurrences, so the (term, document)
  pairs are never de-duplicated through a shuffle. With ``lg_k = 14`` the
  relative standard error is about 0.8%; small counts are kept exactly
  while the sketch is still a list of distinct hashes.
* ``approx_vocabulary_size``: one HLL sketch over all terms.
* ``frequent_terms``: every term holding at least ``1/k`` of all
  occurrences, with its count. Tasks count their terms before anything is
  shuffled, so the text is tokenized once and a frequent term costs one row
  per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_document_frequency(terms: DataFrame, lg_k: int = 14) -> DataFrame:
    """``term, approx_doc_freq`` from term occurrences ``doc_id, term``."""
    sketches = terms.groupBy("term").agg(F.hll_sketch_agg(F.col("doc_id"), lg_k).alias("s"))
    return sketches.select("term", F.hll_sketch_estimate("s").cast("bigint").alias("approx_doc_freq"))


def approx_vocabulary_size(terms: DataFrame, lg_k: int = 16) -> DataFrame:
    """``approx_terms``: estimated number of distinct terms."""
    sketch = terms.agg(F.hll_sketch_agg(F.col("term"), lg_k).alias("s"))
    return sketch.select(F.hll_sketch_estimate("s").cast("bigint").alias("approx_terms"))


def frequent_terms(terms: DataFrame, k: int = 100) -> DataFrame:
    """``term, est_count`` for every term with at least ``N/k`` of the ``N`` occurrences.

    Counts are exact, which satisfies any overestimate bound; at most ``k``
    terms can qualify.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    counted = terms.groupBy("term").agg(F.count("*").alias("est_count"))
    total = counted.select(F.sum("est_count")).scalar()
    return counted.filter(F.col("term").isNotNull() & (F.col("est_count") * F.lit(k) >= total))
