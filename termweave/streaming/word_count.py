"""Per-file term counts kept current while lines land in the ingest folder.

Each distinct ``(file_id, line_no)`` counts once however often it is delivered: the keys of
counted lines are kept beside the counts, by batch. Counts lie in buckets by a hash of
``file_id``. A micro-batch adds its own counts to those of the buckets it touches and writes
the sums under its number; the newest version of a bucket is the current one. A batch that is
replayed after a stop starts from the versions of earlier batches, so it counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import terms_of
from termweave.sources.manifest import distinct_portions
from termweave.sources.storage import path_exists
from termweave.streaming.sources import LINES_SCHEMA, table_stream

COUNTS_SCHEMA = "file_id bigint, term string, term_count bigint, bucket int, batch bigint"
SEEN_SCHEMA = "file_id bigint, line_no bigint, batch bigint"
# Tasks that write one bucket.
TASKS_PER_BUCKET = 8


def line_counts(lines: DataFrame) -> DataFrame:
    """``file_id, term, term_count`` over distinct lines; a very long file has several rows for a term, to be added up."""
    terms = distinct_portions(lines).select("file_id", "_portion", F.explode(terms_of("line")).alias("term"))
    return terms.groupBy("file_id", "_portion", "term").agg(F.count("*").alias("term_count")).drop("_portion")


def newest(counts: DataFrame) -> DataFrame:
    """The rows of each bucket's newest version."""
    versions = counts.groupBy("bucket").agg(F.max("batch").alias("batch"))
    return counts.join(F.broadcast(versions), ["bucket", "batch"], "left_semi")


def _write(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Writes a batch's part of a table; a replayed batch replaces its own part only."""
    numbered = rows.withColumn("batch", F.lit(batch_id).cast("bigint"))
    writer = numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions, "batch").parquet(path)


def add_counts(table_path: str, buckets: int):
    """foreachBatch function that adds the counts of new lines to the table."""

    def add(batch: DataFrame, batch_id: int) -> None:
        spark, seen_path = batch.sparkSession, f"{table_path}-lines"
        if path_exists(spark, seen_path):
            seen = spark.read.schema(SEEN_SCHEMA).parquet(seen_path).filter(F.col("batch") < batch_id)
            batch = batch.join(seen, ["file_id", "line_no"], "left_anti")
        place = ["bucket", "_slice"]
        bucket = F.pmod(F.xxhash64("file_id"), F.lit(buckets)).cast("int").alias("bucket")
        counts = line_counts(batch).select("*", bucket)
        if path_exists(spark, table_path):
            current = newest(spark.read.schema(COUNTS_SCHEMA).parquet(table_path).filter(F.col("batch") < batch_id)).drop("batch")
            touched = batch.select(bucket).distinct()
            counts = counts.unionByName(current.join(F.broadcast(touched), "bucket", "left_semi"))
        dealt = counts.withColumn("_slice", F.pmod(F.xxhash64("term"), F.lit(TASKS_PER_BUCKET))).repartition(*place)
        summed = dealt.groupBy(*place, "file_id", "term").agg(F.sum("term_count").alias("term_count")).drop("_slice")
        _write(summed, table_path, batch_id, "bucket")
        _write(batch.select("file_id", "line_no"), seen_path, batch_id)

    return add


def start_word_count(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    buckets: int = 64,
    available_now: bool = True,
    files_per_batch: int | None = None,
):
    """Start the stream; returns the StreamingQuery."""
    lines = table_stream(spark, source_dir, "corpus_lines", LINES_SCHEMA, files_per_batch)
    writer = lines.writeStream.foreachBatch(add_counts(table_path, buckets)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return newest(spark.read.schema(COUNTS_SCHEMA).parquet(table_path)).select("file_id", "term", "term_count")
