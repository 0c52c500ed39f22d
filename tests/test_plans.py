"""The physical plans keep the properties the jobs are designed around."""

import os

from termweave.operators import search as se
from termweave.plans import search_jobs
from termweave.sources.storage import fresh_path, write_new


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_index_build_stays_in_the_jvm_and_tokenizes_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    index = search_jobs.tfidf_documents(spark, folder)
    index.collect()
    plan = plan_of(index)
    assert "isFinalPlan=true" in plan
    assert "EvalPython" not in plan
    assert "Window" not in plan
    # document frequency reads the shuffle of the counts instead of tokenizing again
    assert "ReusedExchange" in plan


def test_stored_index_search_pushes_the_term_filter(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    path = fresh_path(spark, "plan-index")
    write_new(search_jobs.corpus_index(spark, folder).tfidf, path)
    hits = se.search(spark.read.parquet(path), spark, "the license")
    plan = plan_of(hits)
    assert "PushedFilters: [In(term, [license,the])" in plan or "PushedFilters: [In(term, [the,license])" in plan
    assert "ReadSchema: struct<term:string,doc_id:string,tfidf:double>" in plan
