"""Toxicity scores learned from toxic examples and unlabelled text.

Confirmed toxic texts are few, and the rest of a corpus is unlabelled, not clean.
Non-negative positive-unlabelled learning handles that: with ``prior``, the share of
toxic texts, the risk on clean texts is estimated as the risk on unlabelled texts
minus what toxic texts among them add, and kept from falling below zero, which is
where a flexible model would start to learn the unlabelled texts by heart.

The classifier is linear over the distinct words of a text. A word's weight is the
sum of the weights of its features: the word itself and its beginnings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.sampling import sample_per_class
from termweave.llm.worker_cache import cache_of

BUCKETS = 1 << 20
PREFIXES = range(3, 10)
REMEMBERED_WORDS = 200_000
# Characters that end a word: ASCII white space and punctuation.
BREAKS = str.maketrans({chr(c): " " for c in range(128) if not chr(c).isalnum()})


def words_of(text: str) -> set[str]:
    """Distinct words in lower case."""
    return set(text.lower().translate(BREAKS).split())


def features_of(word: str) -> list[int]:
    """Buckets of the whole word and of its beginnings of a few characters."""
    parts = [f"{word}$", *(word[:n] for n in PREFIXES if n <= len(word))]
    return [xxhash.xxh32_intdigest(part) % BUCKETS for part in parts]


@dataclass
class ToxicityModel:
    """``weights`` by feature bucket and an intercept ``bias``."""

    weights: np.ndarray
    bias: float
    of_word: dict[str, float] = field(default_factory=dict)

    def __getstate__(self):
        return {"weights": self.weights, "bias": self.bias, "of_word": {}}

    def score(self, text: str) -> float:
        """Estimated probability that a text is toxic."""
        known, total = self.of_word, self.bias
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in words_of(text):
            weight = known.get(word)
            if weight is None:
                weight = known[word] = float(self.weights[features_of(word)].sum())
            total += weight
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
    steps: int = 1500, rate: float = 0.03, ridge: float = 1e-4,
) -> ToxicityModel:
    """Minimises the non-negative risk over features that are mostly found in toxic texts.

    Each example is an array of distinct feature buckets. A feature takes part when, by
    the prior and a cautious count, at least half of the texts with it are toxic.
    ``ridge`` shares the weight among features that go together. Without toxic
    examples every score is the prior.
    """
    flat_toxic, flat_other = (np.concatenate([np.zeros(0, np.int64), *rows]) for rows in (toxic, unlabelled))
    columns, times = np.unique(flat_toxic, return_counts=True)
    among = np.bincount(flat_other, minlength=BUCKETS)[columns]
    expected = prior * (times - np.sqrt(times)) * len(unlabelled) / max(len(toxic), 1)
    columns = columns[expected >= 0.5 * (among + 1)]
    weights, bias = np.zeros(len(columns)), float(np.log(prior / (1 - prior)))
    if unlabelled and len(columns):
        place = np.full(BUCKETS, -1)
        place[columns] = np.arange(len(columns))
        rows = [p[p >= 0] for p in (place[r] for r in (*toxic, *unlabelled))]
        flat, n = np.concatenate(rows), len(toxic)
        owner = np.repeat(np.arange(len(rows)), np.fromiter(map(len, rows), np.int64, len(rows)))
        mean, spread = np.zeros(len(columns) + 1), np.zeros(len(columns) + 1)
        for step in range(1, steps + 1):
            value = np.bincount(owner, weights[flat], len(rows)) + bias
            chance, as_clean = 1 / (1 + np.exp(-np.clip(value, -30, 30))), np.logaddexp(0, value)
            # Where the risk on clean texts falls below zero, the step undoes that and does nothing else.
            sound = as_clean[n:].mean() >= prior * as_clean[:n].mean()
            slope = np.append(-prior * chance[:n] / n, chance[n:] / len(unlabelled)) * (1 if sound else -1)
            if sound:
                slope[:n] -= prior * (1 - chance[:n]) / n
            gradient = np.append(np.bincount(flat, slope[owner], len(columns)) + ridge * weights, slope.sum())
            mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
            move = rate * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-6)
            weights, bias = np.maximum(weights - move[:-1], 0), bias - move[-1]
    full = np.zeros(BUCKETS, np.float32)
    full[columns] = weights
    return ToxicityModel(full, bias)


def train(
    docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "toxic",
    most_toxic: int = 1500, most_unlabelled: int = 5000,
) -> ToxicityModel:
    """Learns from toxic-labelled documents and from ``docs`` at large, up to the given numbers of whole texts.

    ``labels`` holds ids and 0/1 labels; null labels say nothing. The prior is the share
    of ones among them, kept within 0.001 and 0.5.
    """

    @F.arrow_udf("binary")
    def buckets(texts: pa.Array) -> pa.Array:
        found = ({f for word in words_of(t.as_py() or "") for f in features_of(word)} for t in texts)
        return pa.array((np.array(sorted(f), np.int32).tobytes() for f in found), pa.binary())

    known = labels.filter(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = sample_per_class(known.filter("toxic = 1"), "toxic", id_col, most_toxic).select(id_col).distinct()
    examples = docs.select(id_col, text_col).join(F.broadcast(toxic), id_col, "left_semi").withColumn("kind", F.lit(1))
    at_large = docs.select(id_col, text_col).withColumn("kind", F.lit(0))
    at_large = sample_per_class(at_large, "kind", id_col, most_unlabelled)
    rows = examples.unionByName(at_large).select("kind", F.xxhash64(id_col).alias("r"), buckets(F.col(text_col)).alias("b")).collect()
    rows.sort(key=lambda r: (r["r"], r["b"]))
    arrays = {k: [np.frombuffer(r["b"], np.int32) for r in rows if r["kind"] == k] for k in (0, 1)}
    return fit(arrays[1], arrays[0], min(max(share, 0.001), 0.5))


def toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """Column with the score of every whole text, from 0 to 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        cache_of("toxicity")  # words are remembered with the model; only others' caches go
        return pa.array((shared.value.score(t.as_py() or "") for t in texts), pa.float64())

    return score(F.col(text_col))
