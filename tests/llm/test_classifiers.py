"""Language, toxicity and quality: held-out accuracy on the given tables, and odd rows."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termweave.llm import language, quality, queries, toxicity


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_held_out_languages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, tables).join(docs, "doc_id")
    assert found.count() == docs.count()
    held = found.filter("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert held > 0.97
    assert found.filter("score < 0 or score > 1 or score is null").count() == 0
    assert found.filter("rejected").count() < 0.02 * docs.count()


def test_language_of_odd_texts(spark):
    rows = [(1, "der die das und nicht", "de"), (2, "the and of to in", "en"), (3, None, "en"), (4, "x", None)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [None, "", "12 + 3!", "the the and", "und die", "the " * 200_000]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    found = [r.f for r in docs.select(language.identify(docs, model).alias("f")).collect()]
    assert [f.lang_pred for f in found] == ["und", "und", "und", "en", "de", "en"]
    assert [f.rejected for f in found[:3]] == [True] * 3
    untaught = language.train(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.f.lang_pred for r in docs.select(language.identify(docs, untaught).alias("f")).collect()} == {"und"}


def test_toxic_words_are_learned_from_few_examples(spark):
    # Invented words stand for insults here.
    texts = [(i, f"plain word{i % 50} text of number{i % 30}" + (" grumbolt" if i % 5 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 600, 3)] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    odd = spark.createDataFrame([(0, "You GRUMBOLT!"), (1, "plain text"), (2, None), (3, ""), (4, "plain " * 100_000)], "doc_id long, text string")
    scores = [r.s for r in odd.select(toxicity.toxicity(odd, model).alias("s")).collect()]
    assert scores[0] > 0.5 and max(scores[1:]) < 0.5
    nothing = toxicity.train(docs.limit(0), labels.limit(0))
    assert all(0 <= r.s < 0.5 for r in odd.select(toxicity.toxicity(odd, nothing).alias("s")).collect())


def plain_statistics(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_a_plain_count(spark, tables):
    made = [None, "", " \n\t", "a", "a b", "a b c a b c", "x " * 3000, "é#é\n\né#é\n \nb\x0bc", "a a a a"]
    docs = spark.createDataFrame([(-i, t, 7) for i, t in enumerate(made)], "doc_id long, text string, n_words int")
    real = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", F.lit(7).alias("n_words"))
    docs = docs.unionByName(real)
    texts = {r.doc_id: r.text for r in docs.filter("doc_id <> 0").collect()} | {0: None}
    for r in quality.statistics(docs).filter("doc_id <> 0").collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(texts[r.doc_id])


def test_rules_are_native_and_reject_bad_texts(spark, tables):
    found = queries.document_quality(spark, tables)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    judged = found.filter("not base_failed").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    assert judged.filter("quality = 1 and not kept").count() <= 0.03 * judged.filter("quality = 1").count()
    assert judged.filter("quality = 0 and not kept").count() >= 0.7 * judged.filter("quality = 0").count()
    assert found.filter("base_failed and kept").count() == 0
    docs = spark.createDataFrame([(1, "fine text")], "doc_id long, text string")
    assert quality.statistics(docs).select(quality.verdict([]).alias("k")).first().k
