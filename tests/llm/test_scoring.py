"""Text probabilities: the baseline against plain counts, the model against its own definition."""

import math
from collections import Counter

import numpy as np
import pytest

from termweave.llm import attention_lm, scoring


def test_each_position_is_scored_once():
    lengths = np.array([2, 3, 33, 34, 500, 2])
    owner, at, scored = attention_lm.windows_of(lengths)
    first = np.cumsum(lengths) - lengths
    for text, n in enumerate(lengths):
        positions = sorted((at[owner == text][scored[owner == text]] - first[text]).tolist())
        assert positions == list(range(n - 1))


def test_context_before_each_token_and_ids_predicted_from_it():
    _, at, scored = attention_lm.windows_of(np.array([500]))
    before = np.broadcast_to(np.arange(attention_lm.WINDOW), at.shape)[scored & (at >= attention_lm.WINDOW)]
    assert before.min() >= 8
    model = attention_lm.fit([np.arange(200)], 300, steps=1)
    assert (model.within == 0).sum() >= 127


def test_the_model_learns_and_its_probabilities_add_up():
    rng = np.random.default_rng(0)
    texts = [np.tile(rng.permutation(6), 30) for _ in range(60)]
    model = attention_lm.fit(texts, 50, steps=300)
    one = [1, 2]
    total = sum(10 ** (model.score([[*one, t]])[0] - _given_end(model, one, t)) for t in range(50))
    assert total <= 1.0001
    assert model.score([texts[0].tolist()])[0] > -len(texts[0]) * math.log10(6)
    assert attention_lm.fit([], 50).score([[1, 2], []]).shape == (2,)


def _given_end(model, before, token):
    """Log10 of the probability that the text ends after ``before`` and ``token``, so that only the token's is left."""
    ids = np.array([[model.end, *before, token] + [model.end] * (attention_lm.WINDOW - len(before) - 2)])
    x, *_, seen = model.hidden(ids)
    logits = model.logits(np.concatenate([x, seen], axis=-1))[0]
    logs = logits - np.log(np.exp(logits).sum(axis=-1, keepdims=True))

    def log_of(position, target):
        return logs[position, min(model.place[target], attention_lm.OUTPUTS - 1)] + model.within[target]

    earlier = sum(log_of(i, t) for i, t in enumerate(before))
    return (earlier + log_of(len(before) + 1, model.end)) / math.log(10)


def test_every_text_teaches_the_model(spark):
    kinds = ["red green blue " * 40, "one two three " * 40, "north east south " * 40]
    texts = [kinds[i % 3] for i in range(1200)] + [" zebra" * 9, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    model = attention_lm.train(docs, most=1)
    encode = attention_lm.tokenizer(attention_lm.read_ranks()).encode_ordinary
    ids = [encode(kind) for kind in kinds]
    counts = np.bincount(np.concatenate([[model.end, *i, model.end] for i in ids]), minlength=model.end + 1)
    alone = [attention_lm.fit([np.array(i)], model.end, counts=counts).score(ids).min() for i in ids]
    assert model.score(ids).min() > max(alone) / 2
    zebra, unseen = encode(" zebra")[0], encode(" giraffe")[0]
    assert model.place[zebra] < model.place[unseen]
    assert attention_lm.train(docs.limit(0)).score([[1, 2]]).shape == (1,)


@pytest.mark.parametrize("common", [1, 500_000])
def test_baseline_equals_plain_counts(spark, monkeypatch, common):
    monkeypatch.setattr(scoring, "COMMON_WORDS", common)
    texts = ["The cat the", None, "", "dog\tÄ ä cat", "new words", "The cat the", "x " * 3000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    training = docs.filter("doc_id <> 4")
    counts = Counter(w for i, t in enumerate(texts) if i != 4 for w in [*_words(t), None])
    n, v = sum(counts.values()), len(counts)
    model = attention_lm.fit([np.array([1, 2, 3])], 50_256, steps=2)
    for r in scoring.score_texts(docs.drop("score"), training, model).collect():
        tokens = [*_words(texts[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens))
        assert r.score < 0
    nothing = scoring.score_texts(docs.drop("score"), training.limit(0), model).collect()
    assert {r.n_known for r in nothing} == {0}


def _words(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").split()]
