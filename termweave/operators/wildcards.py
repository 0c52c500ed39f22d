"""Word patterns such as ``lic*``, ``*ense`` or ``l*e``, looked up in a dictionary of rotated terms.

Every term is stored once for each way to rotate it, with a mark at its end. The pattern
``l*e`` then is the beginning ``e<mark>l`` of a rotation. The dictionary is sorted by
rotation, so a look-up reads a few row groups of it and no other term.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ends a term; line breaks are never part of one.
MARK = "\n"
# Longer terms, runs of rules and the like, aren't rotated; every pattern is tried on them.
LONGEST_ROTATED = 64


def rotated_terms(vocabulary: DataFrame) -> DataFrame:
    """``rotation, term`` for every way to rotate each ``term``; very long terms have one row without a rotation."""
    length = F.char_length("term")
    rotate = F.transform(
        F.sequence(F.lit(0), length),
        lambda i: F.concat(F.substr("term", i + 1), F.lit(MARK), F.substr("term", F.lit(1), i)),
    )
    rotations = F.when(length <= LONGEST_ROTATED, rotate).otherwise(F.array(F.lit(None).cast("string")))
    return vocabulary.select(F.explode(rotations).alias("rotation"), "term")


def fits(term: str | Column, pattern: str) -> Column:
    """Whether a term fits a pattern from end to end; ``*`` stands for any characters, none included."""
    literals = ("\\Q" + part.replace("\\E", "\\E\\\\E\\Q") + "\\E" if part else "" for part in re.split(r"\*+", pattern))
    return (F.col(term) if isinstance(term, str) else term).rlike("(?s)\\A" + ".*?".join(literals) + "\\z")


def rotation_start(pattern: str) -> str:
    """How a rotation of every fitting term begins."""
    first, *inner, last = pattern.split("*") if "*" in pattern else ("", pattern + MARK)
    if first or last or not any(inner):
        return last if "*" not in pattern else last + MARK + first
    return max(inner, key=len)


def matching_terms(dictionary: DataFrame, pieces: list[str]) -> DataFrame:
    """``term, times``: the terms that fit a piece of a query, with the number of pieces they fit."""
    found = dictionary.select("term", F.lit(0).alias("times")).limit(0)
    for piece, times in Counter(pieces).items():
        near = F.col("rotation").startswith(rotation_start(piece))
        for rows in (dictionary.filter(near), dictionary.filter(F.col("rotation").isNull())):
            found = found.unionByName(rows.filter(fits("term", piece)).select("term").distinct().withColumn("times", F.lit(times)))
    return found.groupBy("term").agg(F.sum("times").alias("times"))


def search_patterns(index: DataFrame, dictionary: DataFrame, pieces: list[str]) -> DataFrame:
    """``doc_id, score, n_terms``: weights summed over all terms that each piece fits."""
    hits = index.join(matching_terms(dictionary, pieces), "term")
    return hits.groupBy("doc_id").agg(F.sum(F.col("tfidf") * F.col("times")).alias("score"), F.count("*").alias("n_terms"))
