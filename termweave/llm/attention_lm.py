"""Scoring texts with a small causal self-attention model over subword ids.

The model is trained in numpy on all texts, by tasks whose results are averaged: one attention
layer reads the ids before a position and predicts the next one among the most frequent ids;
the rest share one output and are told apart by their frequency in the corpus. A text is cut into overlapping windows, so that each
token is scored exactly once and, after the first window, with at least ``WINDOW - STRIDE``
ids before it. Windows of many texts are evaluated together under one causal mask.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from termweave.llm.sampling import sample_per_class
from termweave.sources.storage import fresh_path, write_new

WINDOW, STRIDE, WIDTH = 32, 24, 16
#: The most frequent ids have an input vector, or an output, of their own; the last of each stands for all others.
INPUTS, OUTPUTS = 512, 128
WINDOWS_AT_ONCE, WINDOWS_A_STEP = 256, 128
MASK = np.tri(WINDOW, dtype=np.float32)
#: Ids of training texts whose windows are laid out together.
IDS_AT_ONCE = 200_000
#: Exponents are kept within this, which spares looking for the greatest of each row.
BOUND = 60
#: Step size of the pass over all texts.
PACE = 0.002


@lru_cache(maxsize=1)
def tokenizer(rank_file: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file, kept by each worker process."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def windows_of(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts of ``lengths`` ids laid end to end: each window's text, its positions, and which of them it scores.

    A text of n ids has n - 1 positions that predict the id after them.
    """
    steps = np.maximum(lengths - 1, 0)
    per_text = np.where(steps > 0, 1 + np.maximum(0, -(-(steps - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(lengths)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    inside = number[:, None] * STRIDE + np.arange(WINDOW)
    scored = (inside < steps[text][:, None]) & ((number == 0)[:, None] | (np.arange(WINDOW) >= WINDOW - STRIDE))
    first = np.cumsum(lengths) - lengths
    return text, first[text][:, None] + np.minimum(inside, steps[text][:, None]), scored


@dataclass
class AttentionModel:
    """Parameters by name, the output of each id, and the log share each id has of its output."""

    params: dict[str, np.ndarray]
    place: np.ndarray
    within: np.ndarray

    @property
    def end(self) -> int:
        """The id that stands before and after every text."""
        return len(self.place) - 1

    def hidden(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """What the layer computes for windows of ids: inputs, projections, attention and its result."""
        p = self.params
        x = p["embed"][np.minimum(self.place[ids], INPUTS - 1)] + p["position"]
        q, k, v = np.split(x @ p["qkv"], 3, axis=-1)
        weights = (q * np.float32(WIDTH**-0.5)) @ k.transpose(0, 2, 1)
        np.exp(np.clip(weights, -BOUND, BOUND, out=weights), out=weights)
        weights *= MASK
        weights /= weights.sum(axis=-1, keepdims=True)
        return x, q, k, v, weights, weights @ v

    def logits(self, both: np.ndarray) -> np.ndarray:
        """Scores of the outputs; their exponentials are in proportion to the probabilities."""
        scores = both @ self.params["out"]
        scores += self.params["bias"]
        return np.clip(scores, -BOUND, BOUND, out=scores)

    def score(self, texts: list[list[int]]) -> np.ndarray:
        """Log10 probability of each text and its end; ``texts`` hold ids without the end."""
        lengths = np.fromiter((len(t) + 2 for t in texts), np.int64, len(texts))
        ids = np.full(int(lengths.sum()), self.end, np.int32)
        for start, text in zip((np.cumsum(lengths) - lengths).tolist(), texts):
            ids[start + 1 : start + 1 + len(text)] = text
        owner, at, scored = windows_of(lengths)
        total = np.zeros(len(texts))
        for i in range(0, len(owner), WINDOWS_AT_ONCE):
            here, use = at[i : i + WINDOWS_AT_ONCE], scored[i : i + WINDOWS_AT_ONCE]
            x, *_, seen = self.hidden(ids[here])
            target = ids[here[use] + 1]
            scores = self.logits(np.concatenate([x[use], seen[use]], axis=-1))
            values = scores[np.arange(len(target)), np.minimum(self.place[target], OUTPUTS - 1)] + self.within[target]
            values -= np.log(np.exp(scores, out=scores).sum(axis=-1))
            total += np.bincount(np.repeat(owner[i : i + WINDOWS_AT_ONCE], use.sum(axis=1)), values, len(texts))
        return total / np.log(10)


def fit(
    texts: list[np.ndarray], vocabulary: int, steps: int = 500, rate: float = 0.01, seed: int = 1, counts: np.ndarray | None = None
) -> AttentionModel:
    """Trains on texts given as ids below ``vocabulary``, by Adam on random windows. No texts give an untrained model.

    ``counts`` says how often each id and the end occur in the corpus; by default, in ``texts``.
    """
    rng = np.random.default_rng(seed)
    ids, owner, at, scored = _laid_out(texts, vocabulary)
    if counts is None:
        counts = np.bincount(ids, minlength=vocabulary + 1)
    place = np.empty(vocabulary + 1, np.int64)
    place[np.argsort(-counts, kind="stable")] = np.arange(vocabulary + 1)
    output, smooth = np.minimum(place, OUTPUTS - 1), counts + 0.1
    within = np.log(smooth / np.bincount(output, smooth)[output]).astype(np.float32)
    within[output < OUTPUTS - 1] = 0
    shapes = {"embed": (INPUTS, WIDTH), "position": (WINDOW, WIDTH), "qkv": (WIDTH, 3 * WIDTH), "out": (2 * WIDTH, OUTPUTS)}
    params = {name: rng.normal(0, 0.1, shape).astype(np.float32) for name, shape in shapes.items()}
    params["bias"] = np.log((np.bincount(output, smooth, OUTPUTS) + 1e-9) / smooth.sum()).astype(np.float32)
    learner = Learner(AttentionModel(params, place, within))
    for step in range(1, steps + 1 if len(owner) else 1):
        picked = rng.integers(0, len(owner), min(len(owner), WINDOWS_A_STEP))
        learner.step(ids, at[picked], scored[picked], rate * min(1.0, 2 * (1 - step / (steps + 1))))
    return learner.model


def _laid_out(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, ...]:
    """The ids of all texts end to end, each between two ends, and their windows."""
    ids = np.concatenate([part for t in texts for part in ([end], t, [end])] or [[end]]).astype(np.int64)
    return ids, *windows_of(np.fromiter((len(t) + 2 for t in texts), np.int64, len(texts)))


class Learner:
    """Changes a model's parameters in place by Adam."""

    def __init__(self, model: AttentionModel):
        self.model, self.steps = model, 0
        self.state = {name: (np.zeros_like(p), np.zeros_like(p)) for name, p in model.params.items()}

    def step(self, ids: np.ndarray, at: np.ndarray, scored: np.ndarray, pace: float) -> None:
        """One step on the windows whose positions in ``ids`` are ``at``."""
        self.steps += 1
        for name, slope in _slopes(self.model, ids[at], ids[np.minimum(at + 1, len(ids) - 1)], scored).items():
            mean, spread = self.state[name]
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope**2 - spread)
            change = pace * (mean / (1 - 0.9**self.steps)) / (np.sqrt(spread / (1 - 0.99**self.steps)) + 1e-8)
            self.model.params[name] -= change.astype(np.float32)


def _slopes(model: AttentionModel, ids: np.ndarray, targets: np.ndarray, use: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean loss over the scored positions, by parameter."""
    p = model.params
    x, q, k, v, weights, seen = model.hidden(ids)
    both = np.concatenate([x[use], seen[use]], axis=-1)
    slope = np.exp(model.logits(both))
    slope /= slope.sum(axis=-1, keepdims=True)
    slope[np.arange(len(both)), np.minimum(model.place[targets[use]], OUTPUTS - 1)] -= 1
    slope /= np.float32(max(len(both), 1))
    d_both = np.zeros((*ids.shape, 2 * WIDTH), np.float32)
    d_both[use] = slope @ p["out"].T
    d_x, d_seen = d_both[..., :WIDTH], d_both[..., WIDTH:]
    d_weights = d_seen @ v.transpose(0, 2, 1)
    d_scores = weights * (d_weights - (d_weights * weights).sum(axis=-1, keepdims=True)) * np.float32(WIDTH**-0.5)
    d_qkv = np.concatenate([d_scores @ k, d_scores.transpose(0, 2, 1) @ q, weights.transpose(0, 2, 1) @ d_seen], axis=-1)
    d_x = d_x + d_qkv @ p["qkv"].T
    cells = np.minimum(model.place[ids], INPUTS - 1)[..., None] * WIDTH + np.arange(WIDTH)
    embed = np.bincount(cells.ravel(), d_x.ravel(), INPUTS * WIDTH).reshape(INPUTS, WIDTH).astype(np.float32)
    return {
        "embed": embed,
        "position": d_x.sum(axis=0),
        "qkv": x.reshape(-1, WIDTH).T @ d_qkv.reshape(-1, 3 * WIDTH),
        "out": both.T @ slope,
        "bias": slope.sum(axis=0),
    }


def train(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", most: int = 1500, vocabulary: str | None = None) -> AttentionModel:
    """Learns from all texts; null texts teach nothing.

    Ids are counted over the whole corpus. A first model comes from at most ``most`` texts, chosen
    by a hash of their ids. From there every task goes once through all windows of its texts,
    and the parameters that the tasks arrive at are averaged by the tokens they learned from.
    """
    ranks = read_ranks(vocabulary)
    end = tokenizer(ranks).n_vocab
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(ranks)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encode = tokenizer(shared.value).encode_ordinary
        return pa.array((np.array(encode(t.as_py()), np.int32).tobytes() for t in texts), pa.binary())

    rows = docs.filter(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), ids(F.col(text_col)).alias("ids"), F.lit(0).alias("kind"))
    rows = docs.sparkSession.read.parquet(write_new(rows, fresh_path(docs.sparkSession, "token-ids")))
    counts = np.zeros(end + 1, np.int64)
    for place, n in _summed(rows, lambda batches: _id_counts(batches, end)):
        counts[place] = n
    sample = sample_per_class(rows, "kind", "id", most).select(F.xxhash64("id").alias("r"), "ids").collect()
    texts = [np.frombuffer(row["ids"], np.int32) for row in sorted(sample, key=lambda row: (row["r"], row["ids"]))]
    model = fit(texts, end, counts=counts)
    first = context.broadcast(model)
    total = dict(_summed(rows, lambda batches: _learned(batches, first.value)))
    if total.get(-1):
        mean = np.array([total[i] for i in range(len(total) - 1)]) / total[-1]
        cuts = np.cumsum([p.size for p in model.params.values()])[:-1]
        model.params = {
            name: part.reshape(p.shape).astype(np.float32) for (name, p), part in zip(model.params.items(), np.split(mean, cuts))
        }
    return model


def _summed(rows: DataFrame, of: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> list[tuple[int, float]]:
    """Sums by place of what ``of`` makes of the ids in each task."""
    return [tuple(r) for r in rows.select("ids").mapInArrow(of, "place int, value double").groupBy("place").agg(F.sum("value")).collect()]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The texts of a task, some ``IDS_AT_ONCE`` ids at a time."""
    texts, held = [], 0
    for batch in batches:
        for text in batch.column(0):
            texts.append(np.frombuffer(text.as_py(), np.int32))
            held += len(texts[-1])
            if held >= IDS_AT_ONCE:
                yield texts
                texts, held = [], 0
    if texts:
        yield texts


def _placed(places: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(values, pa.float64())], ["place", "value"])


def _id_counts(batches: Iterator[pa.RecordBatch], end: int) -> Iterator[pa.RecordBatch]:
    """How often each id, and the end around texts, occurs in a task's texts."""
    counts = np.zeros(end + 1, np.int64)
    for texts in _portions(batches):
        counts += np.bincount(np.concatenate(texts), minlength=end + 1)
        counts[end] += 2 * len(texts)
    found = np.flatnonzero(counts)
    yield _placed(found, counts[found].astype(float))


def _learned(batches: Iterator[pa.RecordBatch], first: AttentionModel) -> Iterator[pa.RecordBatch]:
    """The parameters after one pass over a task's texts, times the tokens in them; these are at place -1."""
    learner = Learner(AttentionModel({name: p.copy() for name, p in first.params.items()}, first.place, first.within))
    rng, tokens = np.random.default_rng(1), 0
    for texts in _portions(batches):
        ids, owner, at, scored = _laid_out(texts, first.end)
        order = rng.permutation(len(owner))
        for i in range(0, len(order), WINDOWS_A_STEP):
            picked = order[i : i + WINDOWS_A_STEP]
            learner.step(ids, at[picked], scored[picked], PACE * len(picked) / WINDOWS_A_STEP)
        tokens += int(scored.sum())
    if tokens:
        values = np.concatenate([p.ravel() for p in learner.model.params.values()]).astype(float)
        yield _placed(np.arange(-1, len(values)), np.append(tokens, values * tokens))
