"""Encoding against a public tokenizer library, and round trips."""

import hashlib
import random

import numpy as np
import pytest

from termweave.llm import byte_bpe
from termweave.llm.attention_lm import tokenizer

ODD = ["", " ", "   ", "a", "don't  stop\n\n now ", "\x1c\x85　x", "İstanbul ΑΣ 中文字符 😀🏽", "=" * 3000, "ab" * 2000, "\n" * 999, "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


def random_texts():
    rng = random.Random(2)
    alphabet = "aeinrstTHE  \n\t'.,!09äéñß中😀"
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(3000)]


def test_ids_equal_the_library(ranks):
    own, library = byte_bpe.BytePairEncoder(ranks), tokenizer(ranks)
    for text in ODD + random_texts():
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_compatible_pairs_are_those_that_merging_keeps(ranks):
    own, rng = byte_bpe.BytePairEncoder(ranks), random.Random(4)
    tokens = list(own.ranks)
    for _ in range(5000):
        a, b = rng.choice(tokens), rng.choice(tokens)
        assert own.fits(a, b) == (own.merged(a + b) == [a, b])


def test_columns(spark):
    texts = [None, *ODD, ODD[4]]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = byte_bpe.decode(byte_bpe.encode(docs)).collect()
    assert [bytes(r.decoded) for r in rows] == [(t or "").encode() for t in texts]
    digests = byte_bpe.round_trip_digests(docs).collect()
    assert digests[0].n_tokens == 0
    assert [d.ids_sha256 for d in digests] == [hashlib.sha256(r.ids).hexdigest() for r in rows]
    assert [d.decoded_sha256 for d in digests] == [hashlib.sha256(r.decoded).hexdigest() for r in rows]
    assert byte_bpe.encode(docs.limit(0)).count() == 0
