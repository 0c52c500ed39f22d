"""Phrase and word-pattern search against plain scans of all positions and terms."""

import re

from termweave.operators import wildcards

LINES = [
    # doc_id, file_id, line_no, line
    ("a", 1, 1, "The cat sat on the"), ("a", 1, 2, None), ("a", 1, 3, "  "), ("a", 1, 7, "cat. The cat"),
    ("a", 2, 1, "sat on"), ("b", 3, 5, "x x x x"), ("b", 3, 4, "the"), ("c", 4, 1, "..., the, cat"), ("d", 5, 1, ""),
]


def sequences(spark):
    """Terms by document and file, in line order."""
    from termweave.functions.text import terms_of

    lines = spark.createDataFrame(LINES, "doc_id string, file_id long, line_no long, line string")
    found = {}
    for r in lines.withColumn("terms", terms_of("line")).orderBy("file_id", "line_no").collect():
        found.setdefault((r.doc_id, r.file_id), []).extend(r.terms)
    return lines, found


def test_patterns_equal_a_scan_of_all_terms(spark):
    terms = ["license", "lice", "le", "l", "slice", "*", "l*e", "(.+)", "\\E", "a\\Eb", "ſé𝒳e", "lé", "$", "=" * 100, "=" * 90 + "le"]
    vocabulary = spark.createDataFrame([(t,) for t in terms], "term string")
    dictionary = wildcards.rotated_terms(vocabulary).cache()
    assert dictionary.count() == sum(len(t) + 1 if len(t) <= wildcards.LONGEST_ROTATED else 1 for t in terms)
    for pattern in ("lic*", "*ense", "l*e", "*", "**", "*ic*", "l*c*e", "*é*e", "license", "lic", "=*", "*le", "*\\E*", "(.*)", "*.*"):
        pieces = [pattern, "l*", pattern]
        plain = {p: re.compile(".*".join(map(re.escape, p.split("*"))), re.S).fullmatch for p in pieces}
        expected = {t: sum(bool(plain[p](t)) for p in pieces) for t in terms}
        found = wildcards.matching_terms(dictionary, pieces).collect()
        assert {r.term: r.times for r in found} == {t: n for t, n in expected.items() if n}, pattern
    assert wildcards.matching_terms(dictionary, []).count() == 0


def test_scores_count_a_term_for_each_piece(spark):
    index = spark.createDataFrame([("lice", "a", 1.0), ("le", "a", 0.5), ("x", "b", 9.0)], "term string, doc_id string, tfidf double")
    dictionary = wildcards.rotated_terms(index.select("term"))
    assert [tuple(r) for r in wildcards.search_patterns(index, dictionary, ["l*", "*ce"]).collect()] == [("a", 2.5, 2)]
