"""Packing: every token is placed once, sequences are few, ids are the tokenizer's own."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termweave.llm import packing, queries

ODD = [
    None, "", " \n\t", "It's 1234 DON'T stop.", "a.b,c!? d...e", "é ́x café.", "\x1c a\x1cb", "ΟΔΟΣ ΣΑΣ",
    "a b c\x85d", "漢字かな 🎉🎉!", "İstanbul <|startoftext|> x<|endoftext|>y", "A\x00b", "word " * 9000,
]


def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    found.encode_special_tokens = True
    return found


def placed(plan, capacity):
    used = Counter()
    for sequences, contents in plan:
        assert sequences > 0 and sum(length * copies for length, copies in contents) <= capacity
        for length, copies in contents:
            used[length] += sequences * copies
    return used


def test_plans_place_every_piece():
    rng = random.Random(4)
    for _ in range(60):
        capacity = rng.choice([64, 100, 4096])
        histogram = {rng.randint(1, capacity): rng.randint(1, rng.choice([2, 40, 9999])) for _ in range(rng.randrange(300))}
        assert placed(packing.plan(histogram, capacity), capacity) == histogram


def test_plans_come_close_to_the_least_number_of_sequences():
    rng = random.Random(8)
    lengths = Counter(min(4096, int(rng.lognormvariate(6.4, 0.9)) + 2) for _ in range(20_000))
    least = -(-sum(length * n for length, n in lengths.items()) // 4096)
    assert sum(n for n, _ in packing.plan(lengths)) <= 1.002 * least
    # Two lengths that fill sequences only together: no other plan needs as few.
    assert sum(n for n, _ in packing.plan({3072: 900, 1024: 900})) == 900


def test_least_squares_are_the_best_nonnegative_fit():
    rng = np.random.default_rng(1)
    for _ in range(30):
        a, b = rng.integers(0, 3, (8, 20)).astype(float), rng.integers(0, 50, 8).astype(float)
        x = packing.nonnegative_least_squares(a, b)
        slope = a.T @ (a @ x - b)
        assert (x >= 0).all() and (slope > -1e-6).all() and (np.abs(slope[x > 0]) < 1e-6).all()


def test_tokens_come_back_from_the_sequences(spark):
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choices(["alpha", "Beta,", "größe", "42"], k=rng.randrange(900))) for _ in range(60)] + ODD[3:5]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    pieces = packing.token_pieces(docs, capacity=1000)
    packed = packing.pack(pieces.withColumn("offset", F.lit("old")), capacity=1000)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    rows = packed.collect()
    joined = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    assert len(rows) == pieces.count() and sorted(joined) == list(range(len(joined)))
    encoder, found = tokenizer(), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        whole = joined[r.sequence_id]
        assert whole.length <= 1000 and whole.ids[4 * r.offset : 4 * (r.offset + r.length)] == r.ids
        assert r.start == len(found.setdefault(r.doc_id, [])) and len(r.ids) == 4 * r.length
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert sum(j.length for j in joined.values()) == sum(r.length for r in rows)
    for i, text in enumerate(texts):
        assert found[i] == [*encoder.encode(text or "", add_special_tokens=False).ids, 1]


def test_no_rows_and_impossible_lengths(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(empty)).count() == 0
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(5000,)], "length long"))


def test_packed_documents_table(spark, data_root):
    rows = queries.packed_documents(spark, f"{data_root}/sf0.001").collect()
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096 and len(ends) <= 1 + -(-sum(ends.values()) // 4000)
