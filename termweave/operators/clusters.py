"""Groups of documents that use the same terms: k-means on the directions of their term weights.

* Documents are assigned by the ``terms`` most frequent terms, so the size of the centres is
  bounded and every task can have them. Lengths of documents count all terms, and what rare
  terms add to the similarities is joined in at the end.
* Starting centres come from ``sample`` documents: several groupings are begun with random
  documents as centres, and the best one is kept.
* Each pass then reads all documents. A task assigns its documents and adds up their vectors;
  only one sum for each cluster and term comes back. Nothing is stored between passes, since a
  document's cluster follows from the centres alone, and no task holds a whole cluster.
* Passes end when at most ``moving`` of the documents have another centre nearer than their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.weights import log_tf
from termweave.operators.index import document_frequencies, inverse_document_frequencies, term_frequencies, weigh
from termweave.operators.ranking import top_k
from termweave.sources.storage import reliable_checkpoint

STARTS = 10
MOST_PASSES = 30


class Vectors:
    """Document vectors of one batch as flat arrays."""

    def __init__(self, rows: pd.DataFrame) -> None:
        self.n = len(rows)
        self.row = np.repeat(np.arange(self.n), [len(terms) for terms in rows["terms"]])
        self.terms = np.concatenate([*rows["terms"], np.array([], dtype=np.int32)]).astype(np.int64)
        self.values = np.concatenate([*rows["values"], np.array([])])

    def similarities(self, centres: np.ndarray) -> np.ndarray:
        """Similarity of each document to each centre, rounded so that equal documents stay together."""
        found = [np.bincount(self.row, self.values * centre[self.terms], self.n) for centre in centres]
        return np.round(np.stack(found, axis=1), 9)

    def sums(self, cluster: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        """The added vectors of each cluster."""
        place = cluster[self.row] * shape[1] + self.terms
        return np.bincount(place, self.values, shape[0] * shape[1]).reshape(shape)


def scaled(sums: np.ndarray) -> np.ndarray:
    """Sums scaled to length 1; empty ones stay 0."""
    length = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
    return np.divide(sums, length, out=np.zeros_like(sums), where=length > 0)


def starting_centres(sample: Vectors, k: int, n_terms: int, starts: int = STARTS) -> np.ndarray:
    """Centres of the best of several groupings of a sample."""
    rng = np.random.default_rng(0)
    best, best_mean = np.zeros((k, n_terms)), -1.0
    for _ in range(starts):
        chosen = np.full(sample.n, k)
        chosen[rng.permutation(sample.n)[:k]] = np.arange(min(k, sample.n))
        centres = scaled(sample.sums(chosen, (k + 1, n_terms))[:k])
        cluster = chosen
        for _ in range(MOST_PASSES):
            found = sample.similarities(centres)
            nearest = found.argmax(axis=1)
            nearness = found.max(axis=1)
            for empty in np.setdiff1d(np.arange(k), nearest):
                # An empty cluster begins anew with the document that fits its centre least.
                furthest = nearness.argmin()
                if nearness[furthest] < 1 - 1e-6:
                    nearest[furthest], nearness[furthest] = empty, 1
            if (nearest == cluster).all():
                break
            cluster = nearest
            centres = scaled(sample.sums(cluster, (k, n_terms)))
        mean = sample.similarities(centres).max(axis=1).mean()
        if mean > best_mean:
            best, best_mean = centres, mean
    return best


def document_vectors(counts: DataFrame, n_docs: Column, terms: int) -> tuple[DataFrame, DataFrame, int]:
    """Vectors over the numbered frequent terms, weights of all other terms, and how many terms are numbered.

    Vectors are ``doc_id, terms, values, length`` for every document with a term, other weights
    ``doc_id, term, tfidf``. Only postings of rare terms are shuffled to find their IDF.
    """
    idf = reliable_checkpoint(inverse_document_frequencies(document_frequencies(counts), n_docs))
    frequent = top_k(idf, terms, [F.col("doc_freq").desc(), F.col("term").asc()])
    frequent = reliable_checkpoint(frequent.select("term", (F.col("rank") - 1).cast("int").alias("term_no"), "idf"))
    rare = counts.join(F.broadcast(frequent), "term", "left_anti")
    rare = reliable_checkpoint(weigh(term_frequencies(rare), idf).select("doc_id", "term", "tfidf"))
    weight = (log_tf("term_count") * F.col("idf")).alias("tfidf")
    numbered = counts.join(F.broadcast(frequent), "term").select("doc_id", "term_no", weight)
    square = F.sum(F.col("tfidf") * F.col("tfidf"))
    entries = F.sort_array(F.collect_list(F.struct("term_no", "tfidf")))
    grouped = numbered.groupBy("doc_id").agg(entries.alias("entries"), square.alias("square"))
    joined = grouped.join(rare.groupBy("doc_id").agg(square.alias("rare_square")), "doc_id", "full")
    length = F.sqrt(F.coalesce("square", F.lit(0.0)) + F.coalesce("rare_square", F.lit(0.0)))
    vectors = joined.select(
        "doc_id",
        F.coalesce("entries.term_no", F.array().cast("array<int>")).alias("terms"),
        F.coalesce(F.transform("entries.tfidf", lambda value: value / length), F.array().cast("array<double>")).alias("values"),
        length.alias("length"),
    )
    return reliable_checkpoint(vectors), rare, frequent.count()


def with_rare_terms(grouping: DataFrame, rare: DataFrame, square: np.ndarray) -> DataFrame:
    """``doc_id, cluster, similarity`` of ``doc_id, cluster, product, length``.

    ``product`` is a document's product with the sum of its cluster over frequent terms, and
    ``square`` the squared length of each of those sums. Both are completed by the rare terms.
    """
    placed = rare.join(grouping, "doc_id").select("doc_id", "cluster", "term", (F.col("tfidf") / F.col("length")).alias("value"))
    sums = reliable_checkpoint(placed.groupBy("cluster", "term").agg(F.sum("value").alias("total")))
    for row in sums.groupBy("cluster").agg(F.sum(F.col("total") * F.col("total")).alias("square")).collect():
        square[row.cluster] += row.square
    added = placed.join(sums, ["cluster", "term"]).groupBy("doc_id").agg(F.sum(F.col("value") * F.col("total")).alias("added"))
    whole = F.array(*(F.lit(float(value)) for value in np.sqrt(square)))[F.col("cluster")]
    similarity = (F.col("product") + F.coalesce("added", F.lit(0.0))) / whole
    return grouping.join(added, "doc_id", "left").select("doc_id", "cluster", similarity.alias("similarity"))


def cluster_documents(
    counts: DataFrame, n_docs: Column, k: int = 8, terms: int = 16_384, sample: int = 1_000, moving: float = 0.02
) -> DataFrame:
    """``doc_id, cluster, similarity``: the cluster of every document and its similarity to the cluster's centre.

    ``counts`` holds ``term, doc_id, term_count``, one row for each term of a document; it is read three
    times and best partitioned by document. Documents without terms have no rows; an empty index gives an empty result. Documents with equal weights
    share a cluster, so fewer than ``k`` different documents leave clusters empty.
    """
    vectors, rare, n_terms = document_vectors(counts, n_docs, terms)
    shape = (k, n_terms)
    id_type = counts.schema["doc_id"].dataType.simpleString()
    plain = vectors.select("doc_id", "terms", "values")
    if not n_terms:
        return plain.select("doc_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("similarity"))
    first = plain.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("terms", "values")
    before = starting_centres(Vectors(first.toPandas()), k, n_terms)

    def add_up(centres: np.ndarray, earlier: np.ndarray | None):
        def added(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, moved, seen = np.zeros(shape), 0, 0
            for batch in map(Vectors, batches):
                cluster = batch.similarities(centres).argmax(axis=1)
                total += batch.sums(cluster, shape)
                seen += batch.n
                if earlier is not None:
                    moved += int((cluster != batch.similarities(earlier).argmax(axis=1)).sum())
            place = np.flatnonzero(total)
            yield pd.DataFrame({"place": place, "total": total.ravel()[place]})
            # Two places after the last term count documents.
            yield pd.DataFrame({"place": [total.size, total.size + 1], "total": [float(seen), float(moved)]})

        rows = plain.mapInPandas(added, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
        flat = np.zeros(k * n_terms + 2)
        flat[rows["place"].to_numpy(dtype=np.int64)] = rows["total"]
        return flat[:-2].reshape(shape), flat[-1] / max(flat[-2], 1)

    sums, _ = add_up(before, None)
    for _ in range(MOST_PASSES):
        following, moved = add_up(scaled(sums), before)
        if moved <= moving or (following.any(axis=1) < sums.any(axis=1)).any():
            break
        before, sums = scaled(sums), following

    def assigned(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            batch = Vectors(rows)
            cluster = batch.similarities(before).argmax(axis=1)
            product = np.bincount(batch.row, batch.values * sums[cluster[batch.row], batch.terms], batch.n)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "cluster": cluster, "product": product, "length": rows["length"]})

    schema = f"doc_id {id_type}, cluster int, product double, length double"
    return with_rare_terms(reliable_checkpoint(vectors.mapInPandas(assigned, schema)), rare, (sums * sums).sum(axis=1))
