"""The operators applied to whole tables; each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm import (
    attention_lm,
    byte_bpe,
    decontaminate,
    html_text,
    language,
    lexical,
    packing,
    quality,
    scoring,
    shards,
    simhash,
    toxicity,
    warc,
)
from termweave.llm.sampling import fold
from termweave.sources.storage import fresh_path
from termweave.sources.tables import read_table

SHARDS = 40


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        "n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        F.array_max(F.col("found.spans.words")).alias("longest_match"),
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document."""
    return byte_bpe.round_trip_digests(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.filter(fold("doc_id", 3) != 1))
    return docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), language.identify(docs, model).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents shuffled into shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shards.shuffle_into_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    seen = fold("doc_id", 5) != 0
    model = toxicity.train(docs.filter(seen), read_table(spark, tables_dir, "labels").filter(seen))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity.toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to train on.

    Texts under 50 words, or with over half their words in repeated windows, fail outright.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = quality.train(docs, read_table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality.statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality.verdict(rules)).alias("kept"),
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    path = warc.write_archives(read_table(spark, tables_dir, "pages"), fresh_path(spark, "archives"))
    page = F.regexp_extract("record_id", "urn:page:(-?[0-9]+)", 1).cast("bigint")
    first = F.regexp_extract("refers_to", "urn:page:(-?[0-9]+)", 1).cast("bigint")
    return warc.read_archives(spark, path).select(
        page.alias("page_id"), F.col("payload_bytes").cast("bigint").alias("payload_bytes"), "payload_digest", "record_type",
        first.alias("refers_to"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is; a tenth of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (fold("doc_id", 10) == 0).alias("held_out"))
    training = docs.filter("not held_out")
    return scoring.score_texts(docs, training, attention_lm.train(training))


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document lies in the training sequences, with a checksum of its tokens."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
