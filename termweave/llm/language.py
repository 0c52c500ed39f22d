"""Language identification by nearest centroid over character n-grams.

A text becomes a vector of hashed 1-, 2- and 3-grams of its letters, weighted by
TF-IDF and scaled to length one. Each language has several centroids, found by
clustering its training vectors by cosine. A text gets the language of the nearest
centroid; one that is far from all of them is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.sampling import sample_per_class

UNDETERMINED = "und"
BUCKETS = 1 << 12
ROWS_AT_ONCE = 512
#: Distinct n-grams from which on a text counts as long.
FULL_TEXT = 200


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it isn't a letter."""
    lowered = ((c, chr(c).lower()) for c in range(0x110000) if chr(c).isalpha())
    table = np.zeros(0x110000, np.uint32)
    for code, low in lowered:
        table[code] = ord(low[0])
    return table


def ngram_counts(text: str) -> np.ndarray:
    """Counts of hashed n-grams; runs of other characters than letters count as one gap."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    gaps = codes == 0
    codes = np.delete(codes, np.flatnonzero(gaps[1:] & gaps[:-1]))
    counts = np.zeros(BUCKETS, np.float32)
    if not codes.any():
        return counts
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    grams = codes[1:-1] * np.uint32(2654435761)
    counts += np.bincount(grams[codes[1:-1] > 0] >> np.uint32(20), minlength=BUCKETS)
    for shift in (1, 2):
        earlier = codes[: len(codes) - 1 - shift + 1]
        grams = (codes[shift:] + np.uint32(7919 * shift)) * np.uint32(2654435761) ^ earlier * np.uint32(2246822519)
        if shift == 2:
            grams ^= codes[1:-1] * np.uint32(3266489917)
        counts += np.bincount((grams * np.uint32(668265263)) >> np.uint32(20), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """``centroids``: one unit column each; ``labels``: their languages; ``floor``: the least cosine accepted for a long text."""

    labels: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    floor: float

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Languages, cosines to the nearest centroid, and which texts are rejected."""
        counts = np.array([ngram_counts(t or "") for t in texts], np.float32).reshape(len(texts), BUCKETS)
        if not self.labels:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        cosines = self.vectors(counts) @ self.centroids
        nearest, blank = cosines.argmax(axis=1), ~counts.any(axis=1)
        score = np.where(blank, 0, np.clip(cosines.max(axis=1), 0, 1))
        names = [UNDETERMINED if b else self.labels[i] for i, b in zip(nearest, blank)]
        # A short text has few n-grams in common with any centroid, so less is asked of it.
        asked = self.floor * np.sqrt(np.minimum(1, (counts > 0).sum(axis=1) / FULL_TEXT))
        return names, score, blank | (score < asked)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, clusters: int, steps: int = 12) -> np.ndarray:
    """Unit centroids of unit rows, by spherical k-means from far-apart starts."""
    centres = rows[:1]
    while len(centres) < min(clusters, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(steps):
        own = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.array([rows[own == k].sum(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))]))
    return centres


def train(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
    per_language: int = 300, clusters: int = 4, tolerance: float = 0.5,
) -> LanguageModel:
    """Learns from at most ``per_language`` whole texts of each language.

    Rows without a language or a letter teach nothing; without any such row every text
    is undetermined. Tasks send vectors of fixed size, not texts. A text is accepted down to
    ``tolerance`` times the cosine that 99 in 100 training texts reach.
    """

    @F.arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array((ngram_counts(t.as_py() or "").tobytes() for t in texts), pa.binary())

    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = sample_per_class(rows, lang_col, id_col, per_language)
    sample = chosen.select(F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("r"), counted(F.col(text_col)).alias("counts")).collect()
    sample = sorted((r for r in sample if any(r["counts"])), key=lambda r: (r["lang"], r["r"], r["counts"]))
    if not sample:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.ones(BUCKETS, np.float32), 0.0)
    counts = np.array([np.frombuffer(r["counts"], np.float32) for r in sample])
    langs = np.array([r["lang"] for r in sample], object)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = _unit(np.log1p(counts) * idf)
    found = {lang: cluster(vectors[langs == lang], clusters) for lang in sorted(set(langs))}
    labels = [lang for lang, centres in found.items() for _ in centres]
    centroids = np.vstack(list(found.values())).T.astype(np.float32)
    floor = tolerance * float(np.quantile((vectors @ centroids).max(axis=1), 0.01))
    return LanguageModel(labels, centroids, idf, floor)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A struct column ``lang_pred, score, rejected`` for whole texts.

    ``lang_pred`` is ``und`` and the text rejected if it is null or has no letter.
    ``score`` is the cosine to the nearest centroid, from 0 to 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores, rejected = [], [], []
        for start in range(0, len(texts), ROWS_AT_ONCE):
            names, cosines, far = shared.value.predict(texts[start : start + ROWS_AT_ONCE].to_pylist())
            langs += names
            scores += cosines.tolist()
            rejected += far.tolist()
        arrays = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]
        return pa.StructArray.from_arrays(arrays, ["lang_pred", "score", "rejected"])

    return predict(F.col(text_col))
