"""Suggestions for unknown words equal a comparison of every word with every term."""

import random

import pytest

from termweave.operators.spelling import closest_terms


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def closest(word: str, vocabulary: dict[str, int]) -> tuple:
    best = min((edits(word, term), -n, term) for term, n in vocabulary.items())
    return (word, best[2], best[0]) if best[0] <= 2 else (word, None, None)


@pytest.mark.parametrize("alphabet,longest", [("ab", 7), ("abcdeé𝒳", 9), ("abcdefghij", 5)])
def test_same_as_comparing_all(spark, alphabet, longest):
    # Words are made up from few letters, so that many lie close together and tie.
    rng = random.Random(longest)
    made = sorted({"".join(rng.choices(alphabet, k=rng.randint(1, longest))) for _ in range(400)})
    rng.shuffle(made)
    words, terms = made[:60], {term: rng.randint(1, 3) for term in made[60:]}
    got = closest_terms(
        spark.createDataFrame([(w,) for w in words], "piece string"),
        spark.createDataFrame(list(terms.items()), "term string, doc_freq bigint"),
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted((closest(w, terms) for w in words), key=repr)


def test_long_words_and_empty_vocabulary(spark):
    words = spark.createDataFrame([("x" * 50_000,), ("y",)], "piece string")
    long_term = spark.createDataFrame([("x" * 49_999, 1)], "term string, doc_freq bigint")
    got = {r.piece[0]: (r.suggestion and len(r.suggestion), r.distance) for r in closest_terms(words, long_term).collect()}
    assert got == {"x": (49_999, 1), "y": (None, None)}
    assert closest_terms(words, long_term.limit(0)).filter("suggestion is null").count() == 2
