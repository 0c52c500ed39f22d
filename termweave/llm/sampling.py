"""Bounded training samples that are the same on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """CRC-32 of the id written as text, modulo ``folds``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(-1))


#: Rows of a class that are ranked together. Up to a thousand, tasks drop what can't be chosen before the shuffle.
RANKED_TOGETHER = 500


def sample_per_class(rows: DataFrame, class_col: str, id_col: str, most: int) -> DataFrame:
    """At most ``most`` rows of each class, chosen by a hash of the id.

    Only ids and classes are ranked, in several groups for each class, so that no task
    gets a whole class. The chosen ids, at most ``most`` a class, are then broadcast to
    fetch the rows.
    """
    groups = -(-most // RANKED_TOGETHER)
    group = F.pmod(F.xxhash64(id_col, F.lit(groups)), F.lit(groups))
    order = Window.partitionBy(class_col, group).orderBy(F.xxhash64(id_col), id_col)
    ids = rows.select(id_col, class_col).withColumn("place", F.row_number().over(order))
    chosen = ids.filter(F.col("place") <= most // groups).select(id_col).distinct()
    return rows.join(F.broadcast(chosen), id_col, "left_semi")
