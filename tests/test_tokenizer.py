import pytest
from pyspark.sql import functions as F

from termweave.functions.text import query_pieces, terms_of

CASES = [
    ("Hello, World!", ["hello", ",", "world", "!"]),
    ("don't stop", ["don", "'", "t", "stop"]),
    ("3.14 foo_bar a-b", ["3", ".", "14", "foo_bar", "a", "-", "b"]),
    ("a , . b", ["a", ", .", "b"]),
    ("  a  b  ", ["a", "b"]),
    ('  "Hi" there.  ', ['  "', "hi", '"', "there", ".  "]),
    ("   ", ["   "]),
    ("", []),
    ("<p>x</p>", ["<", "p", ">", "x", "</", "p", ">"]),
    ("Café ÜBER straße", ["café", "über", "straße"]),
    ("日本語 text", ["日本語", "text"]),
    ("a\xa0b", ["a", "\xa0", "b"]),
    ("a,\t,b", ["a", ",\t,", "b"]),
    ("a ##### b", ["a", "#####", "b"]),
    ("a.\n\n-b", ["a", ".", "-", "b"]),
    ("line\r", ["line"]),
    ("x​y", ["x", "​", "y"]),
    ("éte", ["éte"]),
    ("_́", ["_́"]),
    ("́a", ["́", "a"]),
    ("ΟΔΟΣ", ["οδος"]),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_terms_of(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(terms_of("t")).first()[0] == expected


def test_null_text_has_no_terms(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(terms_of("t")).first()[0] == []


@pytest.mark.parametrize(
    "query,expected",
    [
        ("the license", ["the", "license"]),
        ("THE  the", ["the", "the"]),
        (",", [","]),
        ("  fast,\tDon't \n", ["fast,", "don't"]),
        ("   ", []),
        (" a", [" a"]),
    ],
)
def test_query_pieces(spark, query, expected):
    df = spark.createDataFrame([(query,)], "q string")
    assert df.select(query_pieces("q")).first()[0] == expected


def test_null_query_has_no_pieces(spark):
    df = spark.createDataFrame([(None,)], "q string")
    assert df.select(F.size(query_pieces("q"))).first()[0] == 0
