"""Term weights: log-scaled term frequency and smoothed inverse document frequency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_tf(term_count: str | Column) -> Column:
    """``1 + log10(term_count)``; 0 for a non-positive count (never produced by counting)."""
    n = _col(term_count)
    return F.when(n > 0, F.lit(1.0) + F.log10(n)).otherwise(F.lit(0.0))


def idf_floor(n_docs: str | Column, doc_freq: str | Column) -> Column:
    """``log10(1 + floor(n_docs / doc_freq))`` with integer division (SQL ``div``).

    Every term found in more than half of the documents gets exactly
    ``log10(2)``, and the weight is never 0.
    """
    ratio = F.call_function("div", _col(n_docs).cast("bigint"), _col(doc_freq).cast("bigint"))
    return F.log10(F.lit(1) + ratio)


def idf_real(n_docs: str | Column, doc_freq: str | Column) -> Column:
    """``log10(1 + n_docs / doc_freq)`` with real division."""
    return F.log10(F.lit(1.0) + _col(n_docs).cast("double") / _col(doc_freq).cast("double"))


def idf(n_docs: str | Column, doc_freq: str | Column, mode: str = "floor") -> Column:
    """IDF by mode: ``"floor"`` (integer ratio, the default) or ``"real"``."""
    if mode == "floor":
        return idf_floor(n_docs, doc_freq)
    if mode == "real":
        return idf_real(n_docs, doc_freq)
    raise ValueError(f"unknown idf mode {mode!r}; use 'floor' or 'real'")
