"""Probabilities of whole texts under a word-frequency baseline and the attention model.

The baseline needs the count of every word of the corpus. That table grows with the input, so it
is never broadcast as a whole. At most ``COMMON_WORDS`` words can make up 1 / ``COMMON_WORDS`` of
the corpus each; those are sent to the tasks that score texts. Occurrences of all others, none
of which is frequent, meet their counts in a join.
"""

from __future__ import annotations

import math
from itertools import repeat

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.attention_lm import AttentionModel, tokenizer
from termweave.llm.byte_bpe import read_ranks
from termweave.sources.storage import reliable_checkpoint

COMMON_WORDS = 500_000
SMOOTHING = 0.1
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SCORES = "n_tokens long, n_common long, common_score double, rare array<long>, score double"
TEXTS_AT_ONCE = 200


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, c`` over all texts: words between ASCII white space, A-Z in lower case."""
    words = F.split(F.translate(F.col(text_col), UPPER, LOWER), "[\\x20\\x09-\\x0D]+")
    return docs.select(F.explode(words).alias("word")).filter("word <> ''").groupBy("word").agg(F.count("*").alias("c"))


def score_texts(
    docs: DataFrame, training: DataFrame, model: AttentionModel, text_col: str = "text", vocabulary: str | None = None
) -> DataFrame:
    """``docs`` without its text, with ``n_tokens, n_known, train_tokens, base_score, score``.

    Each text is its words and one end. ``base_score`` sums log10((c + 0.1) / (N + 0.1 (V + 1)))
    over them: c the token's count in ``training``, ``n_known`` of them above zero, N
    (``train_tokens``) all and V distinct tokens there. ``score`` is the model's log10
    probability of the text. A null text is empty; repeated rows are scored alike.
    """
    context = docs.sparkSession.sparkContext
    counts = reliable_checkpoint(word_counts(training, text_col))
    texts = training.count()
    total, distinct = counts.agg(F.sum("c"), F.count("*")).first()
    total, distinct = (total or 0) + texts, distinct + (texts > 0)
    below = math.log10(total + SMOOTHING * (distinct + 1))

    def log_share(count: int) -> float:
        return math.log10(count + SMOOTHING) - below

    common = counts.filter(F.col("c") * COMMON_WORDS >= total).collect()
    shared = context.broadcast(({row["word"].encode(): log_share(row["c"]) for row in common}, model, read_ranks(vocabulary)))
    end = log_share(texts)

    @F.arrow_udf(SCORES)
    def score(column: pa.Array) -> pa.Array:
        shares, attention, ranks = shared.value
        encode = tokenizer(ranks).encode_ordinary
        rows = []
        for start in range(0, len(column), TEXTS_AT_ONCE):
            batch = [t or "" for t in column[start : start + TEXTS_AT_ONCE].to_pylist()]
            scores = attention.score([encode(text) for text in batch])
            for text, value in zip(batch, scores.tolist()):
                words = text.encode().lower().split()
                found = list(map(shares.get, words, repeat(None)))
                known = [share for share in found if share is not None]
                rare = [word for word, share in zip(words, found) if share is None] if len(known) < len(words) else []
                rows.append((len(words) + 1, len(known), math.fsum(known) + end, list(map(_hashed, rare)), value))
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.float64())
        names = [field.split()[0] for field in SCORES.split(", ")]
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    others = [c for c in docs.columns if c != text_col]
    scored = docs.select(F.struct(*others).alias("_row"), F.monotonically_increasing_id().alias("_id"), score(F.col(text_col)).alias("_s"))
    scored = reliable_checkpoint(scored.select("_row", "_id", "_s.*"))
    rare = scored.select("_id", F.explode("rare").alias("h")).join(counts.select(F.xxhash64("word").alias("h"), "c"), "h", "left")
    share = F.log10(F.coalesce("c", F.lit(0)) + SMOOTHING) - below
    sums = rare.groupBy("_id").agg(F.sum(share).alias("rare_score"), F.count("c").alias("n_rare"))
    texts_known = 1 if texts else 0
    return scored.join(sums, "_id", "left").select(
        "_row.*",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + texts_known).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        "score",
    )


def _hashed(word: bytes) -> int:
    """The hash that Spark's xxhash64 gives the word."""
    value = xxhash.xxh64_intdigest(word, 42)
    return value - (1 << 64) if value >> 63 else value
