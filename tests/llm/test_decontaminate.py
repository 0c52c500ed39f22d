"""Benchmark passages found by suffix arrays, against a search of every window."""

import random
import re

from termweave.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        for start in range(max(1, len(w) - window + 1)) if w else ():
            part = w[start : start + window]
            for i in range(len(own) - len(part) + 1):
                if own[i : i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add("" if item is None else str(item))
    return len(own), len(hit), sorted(found)


def cases():
    rng = random.Random(3)
    vocabulary = ["a", "b", "ä", "the", "9", "z{"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 13, 20, 40])))) for i in range(12)]
    items += [(12, "rare words only"), (13, ""), (14, None), (None, "item without id"), (2, items[2][1]), (15, "a " * 30)]
    texts = [None, "", "...", "Rare WORDS, only!", "rare words", "an item without id.", "a " * 500]
    for _ in range(40):
        parts = [rng.choice(items)[1] or "" if rng.random() < 0.5 else " ".join(rng.choices([*vocabulary, "q"], k=9)) for _ in range(4)]
        texts.append(". ".join(parts))
    return texts + texts[8:10], items


def test_equals_a_search_of_every_window(spark, monkeypatch):
    texts, items = cases()
    monkeypatch.setattr(decontaminate, "SHARD_WORDS", 200)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "items")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1_000_000, 300):
        rows = decontaminate.contamination(docs, benchmark, block_bytes=block_bytes).collect()
        assert len(rows) == len(texts)
        for row in rows:
            n, hit, found = plain(texts[row["items"]], items)
            assert (row.found.n_words, row.n_hit, row.found["items"]) == (n, hit, found)
            assert row.contaminated == (hit > 0 and 20 * hit >= n)


def test_removal_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "One, two")], "item_id long, text string")
    kept = decontaminate.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert decontaminate.remove_contaminated(docs, benchmark.limit(0)).count() == 3
    assert decontaminate.remove_contaminated(docs.limit(0), benchmark).count() == 0
