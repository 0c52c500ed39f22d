"""Tokenizer, query splitter and path helpers as Spark column expressions.

Terms are what the index counts. A line is lower-cased and cut into
alternating *word* runs and *non-word* runs, and both kinds are terms:

* a word starts with a letter, a decimal digit or ``_`` and goes on with
  letters, decimal digits, nonspacing marks or ``_``;
* spaces, tabs, vertical tabs and form feeds that touch a word are removed;
* CR and LF always break, so no term spans two lines;
* every other non-empty stretch between words or breaks is one term, so
  ``"a , . b"`` gives ``a``, ``", ."`` and ``b``.

The rule is written out explicitly instead of relying on a regex ``\\b``
split, whose meaning for accented letters differs between JVM versions.
Everything here is a JVM-side expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word surrounded by the blanks it absorbs: space, tab, vertical tab, form feed.
# A match starts only where a run of blanks starts, and gives nothing back, so long runs cost linear time.
WORD_WITH_BLANKS = (
    r"(?:\G|(?<![ \t\x0B\f]))[ \t\x0B\f]*+([\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*+)[ \t\x0B\f]*+"
)
# Line breaks separate terms and are never part of one.
LINE_BREAKS = r"[\r\n]+"
# White space at which queries are split: space, tab, LF, CR, vertical tab, form feed.
QUERY_BLANKS = r"[ \t\n\r\x0B\f]+"
# A term that starts like a word (letter, decimal digit or underscore).
WORD_START = r"^[\p{L}\p{Nd}_]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def terms_of(text: str | Column) -> Column:
    """Array of the terms of ``text`` in order; null text gives an empty array.

    Works on a single line or on a whole multi-line document.
    """
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    marked = F.regexp_replace(lowered, WORD_WITH_BLANKS, "\n$1\n")
    return F.array_remove(F.split(marked, LINE_BREAKS), "")


def query_pieces(query: str | Column) -> Column:
    """Array of the pieces a search matches: lower-cased, split at white space.

    Pieces are not tokenized further, so ``fast,`` stays ``fast,``; repeats are
    kept. Null, blank and white-space-only queries give an empty array.
    """
    lowered = F.lower(F.coalesce(_col(query), F.lit("")))
    return F.array_remove(F.split(lowered, QUERY_BLANKS), "")


def query_key(query: str | Column) -> Column:
    """Normalized query text: the pieces joined by one space (empty when none).

    Two queries with the same key get the same hits, so batch search runs
    once per key instead of once per submission.
    """
    return F.array_join(query_pieces(query), " ")


def is_word_term(term: str | Column) -> Column:
    """True for terms that start with a letter, a decimal digit or ``_``."""
    return _col(term).rlike(WORD_START)


def base_name(path: str | Column) -> Column:
    """Text after the last ``/`` of a path, byte for byte."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def is_hidden_name(name: str | Column) -> Column:
    """Hidden files: base names starting with ``_`` or ``.``."""
    return _col(name).startswith("_") | _col(name).startswith(".")


def collection_of(path: str | Column) -> Column:
    """Second component of an absolute path: ``/corpus/<collection>/...``."""
    return F.split_part(_col(path), F.lit("/"), F.lit(3))
