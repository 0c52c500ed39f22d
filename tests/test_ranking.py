"""The distributed rank equals a brute-force window rank, with and without groups."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from termweave.operators.ranking import rank_all, top_k


def make_rows(spark, n=3000, groups=5, seed=7):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        # one hot group holds about half of all rows
        g = "hot" if rnd.random() < 0.5 else f"g{rnd.randrange(groups)}"
        data.append((g, f"d{i:05d}", float(rnd.randrange(50)) / 7))
    return spark.createDataFrame(data, "grp string, doc_id string, score double")


def brute(df, by):
    w = Window.partitionBy(*by).orderBy(F.round("score", 6).desc(), F.col("doc_id"))
    return df.withColumn("rank", F.row_number().over(w))


def as_set(df):
    return {(r.grp, r.doc_id, r.rank) for r in df.select("grp", "doc_id", "rank").collect()}


def test_rank_all_grouped_equals_window(spark):
    df = make_rows(spark)
    order = [F.round("score", 6).desc(), F.col("doc_id")]
    assert as_set(rank_all(df, order, by=["grp"])) == as_set(brute(df, ["grp"]))


def test_rank_all_global_equals_window(spark):
    df = make_rows(spark, n=2000)
    order = [F.round("score", 6).desc(), F.col("doc_id")]
    assert as_set(rank_all(df, order)) == as_set(brute(df, []))


def test_top_k_per_group(spark):
    df = make_rows(spark)
    order = [F.round("score", 6).desc(), F.col("doc_id")]
    expected = {t for t in as_set(brute(df, ["grp"])) if t[2] <= 3}
    assert as_set(top_k(df, 3, order, by=["grp"])) == expected
    assert as_set(top_k(df, 4, order)) == {t for t in as_set(brute(df, [])) if t[2] <= 4}
