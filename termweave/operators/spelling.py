"""Closest known terms for words that no document holds.

Comparing every unknown word with the whole vocabulary would grow with the product of
both. Instead a word is cut into ``MAX_EDITS + 1`` segments. Of a term within ``MAX_EDITS``
edits at least one segment is left untouched, and edits before and after it bound
how far it can have moved. So a term is looked up by a fixed number of its
substrings, whatever its length, and only terms found that way are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def _segment(text: str, length: Column, number: int, moved: int) -> Column:
    """What stands where a word of ``length`` has its segment ``number``, ``moved`` characters on."""
    parts = MAX_EDITS + 1
    start, end = F.floor(length * number / parts), F.floor(length * (number + 1) / parts)
    at = (start + moved + 1).cast("int")
    found = F.substring(F.col(text), at, (end - start).cast("int"))
    key = F.struct(length.alias("length"), F.lit(number).alias("segment"), found.alias("found"))
    return F.when((at >= 1) & (at + end - start - 1 <= F.char_length(text)), key)


def word_keys(text: str) -> Column:
    """One key for each segment of a word."""
    return F.array(*(_segment(text, F.char_length(text), number, 0) for number in range(MAX_EDITS + 1)))


def term_keys(text: str) -> Column:
    """The keys of all words that can lie within ``MAX_EDITS`` edits of a term."""
    keys = [
        _segment(text, F.char_length(text) - longer, number, moved)
        for longer in range(-MAX_EDITS, MAX_EDITS + 1)
        for number in range(MAX_EDITS + 1)
        for moved in range(-number, number + 1)
        if abs(moved - longer) <= MAX_EDITS - number
    ]
    return F.array_compact(F.array(*keys))


def closest_terms(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``words`` (distinct ``piece``) with ``suggestion`` and ``distance``; both null if no term is close.

    ``vocabulary`` has ``term, doc_freq``. Of equally close terms the one in more documents is
    taken, then the first in code-point order.
    """
    wanted = words.select("piece", F.explode(word_keys("piece")).alias("key"))
    known = vocabulary.select("term", "doc_freq", F.explode(term_keys("term")).alias("key"))
    measured = known.join(wanted, "key").withColumn("distance", F.levenshtein("piece", "term", MAX_EDITS))
    order = F.struct("distance", (-F.col("doc_freq")).alias("rarity"), "term")
    best = measured.filter("distance >= 0").groupBy("piece").agg(F.min(order).alias("best"))
    return words.join(best, "piece", "left").select(
        *words.columns, F.col("best.term").alias("suggestion"), F.col("best.distance").alias("distance")
    )
