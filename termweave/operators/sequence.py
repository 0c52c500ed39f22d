"""Running quantities over a total order, computed without a single-task window.

Rows are range-partitioned on the order so every task holds one contiguous
block; a per-block summary (one row per block) gives each block the value
carried in from the blocks before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.sources.storage import reliable_checkpoint


def prefix_max_before(df: DataFrame, order: Sequence[Column], value_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col`` = greatest ``value_col`` over all rows strictly before each row in ``order``.

    ``order`` must be a total order. Null for the first row.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = reliable_checkpoint(
        df.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("_block", F.spark_partition_id())
    )
    per_block = blocks.groupBy("_block").agg(F.max(value_col).alias("_block_max"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("_block", F.max("_block_max").over(earlier).alias("_carried"))
    within = Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    running = blocks.withColumn("_running", F.max(value_col).over(within))
    joined = running.join(F.broadcast(carried), "_block", "inner")
    return joined.withColumn(out_col, F.greatest("_running", "_carried")).drop("_block", "_running", "_carried")
