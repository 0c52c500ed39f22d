"""Queries per five-minute window of submission time, closing windows as late data stops.

Rows are taken in arrival order (``received_at``, ties by ``query_id``). The
watermark current at a row's arrival is the greatest ``submitted_at`` seen
before it minus the allowed delay; a row whose window ends at or before
that watermark is dropped as late and reported. Each ``query_id`` counts
once.

Spark's built-in watermark advances only between micro-batches, which would
keep rows that this per-row rule drops, so each micro-batch evaluates the
rule itself: a distributed prefix maximum over the batch in arrival order,
seeded with the greatest ``submitted_at`` of earlier batches (kept in a
small state table). Every batch writes its kept rows, its late rows and its
state under its own batch number, so a replayed batch overwrites only its
own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators.sequence import prefix_max_before
from termweave.sources.storage import path_exists

WINDOW = "5 minutes"
DELAY_SECONDS = 600
STATE_SCHEMA = "batch bigint, max_submitted timestamp"
KEPT_SCHEMA = "query_id bigint, session_id bigint, window_start timestamp, window_end timestamp, batch bigint"


def _state_max(spark: SparkSession, root: str, batch_id: int):
    path = f"{root}/state"
    if not path_exists(spark, path):
        return None
    state = spark.read.schema(STATE_SCHEMA).parquet(path).filter(F.col("batch") < batch_id)
    return state.agg(F.max("max_submitted")).first()[0]


def _seen_ids(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    path = f"{root}/seen"
    if not path_exists(spark, path):
        return None
    return spark.read.schema("query_id bigint, batch bigint").parquet(path).filter(F.col("batch") < batch_id)


def classify(batch: DataFrame, earlier_max) -> DataFrame:
    """Adds ``window_start, window_end, late`` to a batch of distinct query rows."""
    seeded = prefix_max_before(batch, [F.col("received_at"), F.col("query_id")], "submitted_at", "seen_max")
    if earlier_max is not None:
        seeded = seeded.withColumn("seen_max", F.greatest(F.col("seen_max"), F.lit(earlier_max)))
    win = F.window("submitted_at", WINDOW)
    watermark = F.col("seen_max") - F.expr(f"INTERVAL {DELAY_SECONDS} SECONDS")
    with_window = seeded.withColumn("w", win)
    return with_window.select(
        "*",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.coalesce(F.col("w.end") <= watermark, F.lit(False)).alias("late"),
    ).drop("w")


def process_batch(root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["query_id"])
        seen = _seen_ids(spark, root, batch_id)
        if seen is not None:
            rows = rows.join(seen.select("query_id"), "query_id", "left_anti")
        classified = classify(rows, _state_max(spark, root, batch_id)).withColumn("batch", F.lit(batch_id).cast("bigint"))
        classified = classified.cache()
        try:
            overwrite = {"partitionOverwriteMode": "dynamic"}
            classified.select("query_id", "batch").write.mode("overwrite").options(**overwrite).partitionBy(
                "batch"
            ).parquet(f"{root}/seen")
            classified.filter(~F.col("late")).select(
                "query_id", "session_id", "window_start", "window_end", "batch"
            ).write.mode("overwrite").options(**overwrite).partitionBy("batch").parquet(f"{root}/kept")
            classified.filter(F.col("late")).select(
                "query_id", "session_id", "submitted_at", "received_at", "window_end", "batch"
            ).write.mode("overwrite").options(**overwrite).partitionBy("batch").parquet(f"{root}/late")
            best = classified.agg(F.max("submitted_at").alias("max_submitted")).withColumn(
                "batch", F.lit(batch_id).cast("bigint")
            )
            best.write.mode("overwrite").options(**overwrite).partitionBy("batch").parquet(f"{root}/state")
        finally:
            classified.unpersist()

    return run


def window_volume(spark: SparkSession, root: str) -> DataFrame:
    """``window_start, window_end, n_queries, n_sessions`` over all kept rows."""
    kept = spark.read.schema(KEPT_SCHEMA).parquet(f"{root}/kept")
    return kept.groupBy("window_start", "window_end").agg(
        F.count_distinct("query_id").alias("n_queries"), F.count_distinct("session_id").alias("n_sessions")
    )


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/late")
