"""Clusters of documents: planted subjects, and the measures that make a grouping good."""

import random

import numpy as np
from pyspark.sql import functions as F

from termweave.operators.clusters import cluster_documents
from termweave.plans.common import documents_index
from termweave.plans.search_jobs import document_clusters
from termweave.sources.tables import dealt_by

SCHEMA = "term string, doc_id long, term_count long"


def test_planted_subjects_are_recovered(spark):
    rng = random.Random(2)
    rows = []
    for doc in range(240):
        subject = doc % 4
        rows += [(f"s{subject}-{t}", doc, 1) for t in rng.sample(range(20), 8)]
        rows += [(f"common{t}", doc, 1) for t in rng.sample(range(10), 5)]
    found = {r.doc_id: r.cluster for r in cluster_documents(spark.createDataFrame(rows, SCHEMA), F.lit(240), 4, sample=80).collect()}
    assert len(found) == 240
    assert len({(doc % 4, cluster) for doc, cluster in found.items()}) == 4 == len(set(found.values()))


def test_documents_lie_with_their_nearest_centre(spark, sf001):
    k = 8
    weights = documents_index(spark, sf001).tfidf.toPandas()
    got = document_clusters(spark, sf001, k).toPandas().set_index("doc_id").sort_index()
    docs, row = np.unique(weights["doc_id"], return_inverse=True)
    terms, column = np.unique(weights["term"], return_inverse=True)
    table = np.zeros((len(docs), len(terms)), dtype=np.float32)
    table[row, column] = weights["tfidf"]
    table /= np.linalg.norm(table, axis=1, keepdims=True)

    def centres(cluster):
        sums = np.stack([table[cluster == c].sum(axis=0) for c in range(k)])
        return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)

    assert list(got.index) == list(docs) and set(got["cluster"]) == set(range(k))
    cluster = got["cluster"].to_numpy()
    nearness = table @ centres(cluster).T
    own = nearness[np.arange(len(docs)), cluster]
    assert np.abs(own - got["similarity"]).max() < 0.01
    assert (nearness.argmax(axis=1) == cluster).mean() >= 0.95
    rng, best = np.random.default_rng(9), 0
    for _ in range(10):
        trial = (table @ table[rng.choice(len(docs), k, replace=False)].T).argmax(axis=1)
        for _ in range(40):
            nearer = (table @ centres(trial).T).argmax(axis=1)
            if (nearer == trial).all():
                break
            trial = nearer
        best = max(best, (table @ centres(trial).T).max(axis=1).mean())
    assert own.mean() >= 0.9 * best


def test_pieces_grow_in_number_with_the_input(spark):
    sizes = [dealt_by(spark.range(1000).repartition(n), "id").rdd.getNumPartitions() for n in (2, 6)]
    assert sizes == [16, 48]


def test_few_or_no_documents(spark):
    rows = [("a", 1, 1), ("b", 1, 2), ("a", 2, 1), ("b", 2, 2), ("c", 3, 1)]
    found = {r.doc_id: (r.cluster, round(r.similarity, 6)) for r in cluster_documents(spark.createDataFrame(rows, SCHEMA), F.lit(3)).collect()}
    assert found[1] == found[2] != found[3] and {s for _, s in found.values()} == {1.0}
    assert cluster_documents(spark.createDataFrame([], SCHEMA), F.lit(0)).count() == 0
