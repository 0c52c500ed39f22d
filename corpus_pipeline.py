"""From raw documents to tokens: five stages that clean a corpus for language-model training.

Every stage takes the documents that the one before kept. Between stages the table is
written as Parquet to the shared work folder, so a lost executor or a stopped driver costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm import byte_bpe, decontaminate, language, simhash, toxicity
from termweave.sources.storage import fresh_path, write_new
from termweave.sources.tables import read_table

# Near duplicates are documents whose fingerprints over word shingles differ in few bits.
SHINGLE_WORDS = 3
MAX_BITS = 3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under one half."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.withColumn("_score", toxicity.toxicity(docs, model)).filter("_score < 0.5").drop("_score")


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the corpus names."""
    model = language.train(docs)
    return docs.withColumn("_found", language.identify(docs, model)).filter("not _found.rejected").drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return simhash.keep_one_per_group(docs, SHINGLE_WORDS, MAX_BITS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages are less than a twentieth."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in place of its text, and whether they decode to that text."""
    coded = byte_bpe.decode(byte_bpe.encode(docs))
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    tokens = coded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")).withColumn("decodes", same)
    return tokens.drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("language ID", drop_unknown_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = spark.read.parquet(write_new(stage(spark, docs, sf_dir), fresh_path(spark, f"stage-{number}")))
    return docs
