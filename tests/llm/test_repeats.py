"""Periodic runs against a search of every period."""

import random

import numpy as np
import pytest

from termweave.llm import repeats


def plain_runs(words, least):
    """Stretches in which words ``p`` apart are equal, for every ``p``, without those that a smaller period explains."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def texts():
    rng = random.Random(7)
    for _ in range(1500):
        words = rng.choices(range(rng.choice([1, 2, 3, 6])), k=rng.randrange(70))
        if words and rng.random() < 0.5:
            first, period = rng.randrange(len(words)), rng.randint(1, 9)
            words = [words[min(i if i < first else first + (i - first) % period, len(words) - 1)] for i in range(len(words))]
        yield words


@pytest.mark.parametrize("block", [4, repeats.BLOCK])
def test_runs_equal_a_search_of_every_period(monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    for words in texts():
        for least in (2, 7, 12):
            assert repeats.runs_of(np.array(words, np.int64), least) == plain_runs(words, least)


def test_a_very_long_run_is_found_in_time():
    words = np.zeros(120_001, np.int64)
    words[60_000] = 1
    assert repeats.runs_of(words) == [(0, 60_000, 1), (60_001, 60_000, 1)]


def test_rows_columns_and_odd_texts_stay(spark):
    loop = "Start " + "menu\thome \n" * 7 + "end é"
    rows = [(1, None, 5), (None, "", 6), (2, loop, 7), (2, loop, 7), (3, "no repeats here", 8), (4, "x " * 40, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `Runs` int").withColumnRenamed("Runs", "runs")
    found = repeats.find_runs(docs)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    got = sorted((r.doc_id or 0, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect())
    collapsed = "Start menu home end é"
    assert got == [
        (0, [], ""), (1, [], ""), (2, [(1, 14, 2)], collapsed), (2, [(1, 14, 2)], collapsed),
        (3, [], "no repeats here"), (4, [(0, 40, 1)], "x"),
    ]
    assert repeats.find_runs(docs.limit(0)).count() == 0
