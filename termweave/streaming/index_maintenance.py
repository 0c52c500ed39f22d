"""Maintain the searchable index continuously as file events and lines stream in.

Both ingest tables are read as streams and unioned into one stream of
``kind``-tagged rows, so each micro-batch sees the events and lines that
arrived together. A batch

1. appends its new lines, as delivered, to a lines table (partitioned by batch);
2. notes which files the manifest has listed, and quarantines lines of others (they
   stay in the lines table and are used once their event arrives, which also
   releases them from quarantine);
3. merges its events into the stored, versioned index, recounting only the
   documents whose held versions changed or that received lines.

The version rule (greatest ``(modified_at, file_id)`` per path) makes a late
older put harmless and lets a delete remove its path. Index states are
committed per batch number, so a restart from the checkpoint replays at
most the uncommitted batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.plans.index_store import IndexStore
from termweave.sources.storage import path_exists
from termweave.streaming.sources import FILES_SCHEMA, LINES_SCHEMA, table_stream

STORED_LINES_SCHEMA = "file_id bigint, line_no bigint, line string, batch bigint"
LISTED_SCHEMA = "file_id bigint, batch bigint"


def tagged_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    events = table_stream(spark, source_dir, "corpus_files", FILES_SCHEMA, files_per_batch).select(
        F.lit("event").alias("kind"), "file_id", "path", "op", "modified_at",
        F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("line"),
    )
    lines = table_stream(spark, source_dir, "corpus_lines", LINES_SCHEMA, files_per_batch).select(
        F.lit("line").alias("kind"), "file_id", F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("string").alias("op"), F.lit(None).cast("timestamp").alias("modified_at"),
        "line_no", "line",
    )
    return events.unionByName(lines)


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's part of a table; a replayed batch replaces its own part only."""
    writer = rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def maintain(root: str):
    store_root = f"{root}/index"
    lines_path = f"{root}/lines"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = IndexStore(spark, store_root)
        if store.committed(batch_id):
            return
        events = batch.filter(F.col("kind") == "event").select("path", "file_id", "op", "modified_at")
        new_lines = batch.filter(F.col("kind") == "line").select("file_id", "line_no", "line")
        known = None
        if path_exists(spark, lines_path):
            known = spark.read.schema(STORED_LINES_SCHEMA).parquet(lines_path).filter(F.col("batch") != batch_id)
            new_lines = new_lines.join(known.select("file_id", "line_no"), ["file_id", "line_no"], "left_anti")
        _write_batch(new_lines, lines_path, batch_id)
        _write_batch(events.select("file_id").distinct(), f"{root}/listed", batch_id)
        stored = spark.read.schema(STORED_LINES_SCHEMA).parquet(lines_path)
        all_lines, new_lines = stored.drop("batch"), stored.filter(F.col("batch") == batch_id).drop("batch")
        listed = spark.read.schema(LISTED_SCHEMA).parquet(f"{root}/listed")
        orphans = new_lines.join(listed, "file_id", "left_anti").dropDuplicates(["file_id", "line_no"])
        _write_batch(orphans, f"{root}/quarantine", batch_id)
        touched = new_lines.select("file_id").distinct()
        store.apply(batch_id, events, all_lines, touched)

    return run


def start_index_maintenance(
    spark: SparkSession, source_dir: str, root: str, available_now: bool = True, files_per_batch: int | None = None
):
    writer = (
        tagged_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(maintain(root))
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_index(spark: SparkSession, root: str) -> DataFrame:
    """``term, doc_id, tfidf`` of the last committed state."""
    return IndexStore(spark, f"{root}/index").index().select("term", "doc_id", "tfidf")


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """``file_id, line_no, line`` of lines whose file the manifest hasn't listed to this day."""
    held_back = spark.read.schema(STORED_LINES_SCHEMA).parquet(f"{root}/quarantine").drop("batch")
    return held_back.join(spark.read.schema(LISTED_SCHEMA).parquet(f"{root}/listed"), "file_id", "left_anti")
