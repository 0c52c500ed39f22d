"""Stopped jobs that go on, both table layouts of the streams, late queries, hot terms and folder indexes."""

import datetime as dt
import gzip
import math
import os
import time

import pytest
from pyspark.sql import functions as F
from termweave.functions.text import terms_of
from termweave.operators.index import Index
from termweave.plans import search_jobs
from termweave.sources import storage


@pytest.fixture()
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def rerun_after_stops(monkeypatch, job, modules):
    """Runs ``job`` with a stop after its first, second, ... new output until it finishes; returns its stops."""
    stops = 0
    for allowed in range(1, 9):
        written = []

        def counted(df, path, *args, **options):
            if len(written) == 1:
                raise InterruptedError
            written.append(path)
            return storage_write(df, path, *args, **options)

        storage_write = ORIGINAL
        for module in modules:
            monkeypatch.setattr(module, "write_new", counted)
        try:
            job()
            return stops
        except InterruptedError:
            stops += 1
    raise AssertionError("the job never finished")


ORIGINAL = storage.write_new


def test_a_frequent_term_is_split_in_the_index_join(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k) for k in settings}
    docs = spark.range(40_000).select("id", F.concat(F.lit("the w"), (F.col("id") % 50).cast("string")).alias("text")).repartition(8)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        index = Index.of_documents(docs, "id", "text").tfidf
        index.collect()
        assert "skew=true" in index._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_long_runs_of_blanks_take_linear_time(spark):
    row = spark.range(1).select(F.concat(F.lit("a"), F.repeat(F.lit(" "), 80_000), F.lit(".")).alias("t"))
    start = time.monotonic()
    terms = row.select(terms_of("t").alias("t")).first().t
    assert terms == ["a", "."] and time.monotonic() - start < 10


def test_markup_terms_find_pages(spark, tables):
    ranked = search_jobs.search_pages(spark, tables).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(ranked) + 1)) and ranked
    once, twice = (
        {r.page_id: r.score for r in search_jobs.search_pages(spark, tables, q).collect()} for q in ("HREF", "href  href")
    )
    assert once.keys() == twice.keys() and all(twice[p] == pytest.approx(2 * s) for p, s in once.items())
