"""Ranking: 1-based positions by a total order, globally or within groups.

Two shapes:

* ``top_k`` keeps the first ``k`` rows (per group). It is a row-number window
  followed by a filter, which Spark turns into a per-group limit applied
  before the shuffle, so even a huge group ships only ``k`` rows per task.
  Without groups it is a distributed ``orderBy().limit(k)``.
* ``rank_all`` numbers every row. Rows are range-partitioned on
  ``(group, order)`` so a very large group spreads over many tasks. Each task
  numbers its sorted block; a small table of block sizes gives each block's
  offset within its group. The numbered blocks are checkpointed once, so the
  size table and the final pass read the very same block ids and sequence
  numbers.

``order`` must be a total order within a group (end it with a unique key);
ranks are then dense positions ``1..n`` without gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.sources.storage import reliable_checkpoint

# Above this many (group, block) rows the block offsets are joined by a shuffle
# instead of being broadcast.
BLOCK_BROADCAST_ROWS = 2_000_000


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    by: Sequence[str] = (),
    rank_col: str = "rank",
    rank_type: str = "bigint",
) -> DataFrame:
    """Rows with position ``<= k`` by ``order`` (within each ``by`` group), with the position."""
    if k < 0:
        raise ValueError("k must be >= 0")
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        numbered = df.withColumn(rank_col, F.row_number().over(w))
        return numbered.filter(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast(rank_type))
    limited = df.orderBy(*order).limit(k)
    numbered = limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.withColumn(rank_col, F.col(rank_col).cast(rank_type))


def rank_all(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    rank_col: str = "rank",
    rank_type: str = "bigint",
) -> DataFrame:
    """Every row with its 1-based position by ``order`` within its ``by`` group."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by] + list(order)
    numbered = reliable_checkpoint(
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_block", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    blocks = numbered.groupBy(*by, "_block").agg(F.count("*").alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        *by, "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    if not by:
        offsets = F.broadcast(offsets)
    else:
        offsets = reliable_checkpoint(offsets)
        if offsets.count() <= BLOCK_BROADCAST_ROWS:
            offsets = F.broadcast(offsets)
    joined = numbered.join(offsets, [*by, "_block"], "inner")
    position = F.col("_before") + (F.col("_seq") - F.col("_first")) + F.lit(1)
    return joined.withColumn(rank_col, position.cast(rank_type)).drop("_block", "_seq", "_first", "_before")
