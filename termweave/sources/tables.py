"""Reading the service's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def dealt_by(df: DataFrame, key: str) -> DataFrame:
    """A scan moved to where equal keys are together, in pieces of about an eighth of what one task reads.

    Terms of a text take many times its space while they are counted. The number of pieces
    grows with the input, so that the memory of a task doesn't.
    """
    return df.repartition(8 * df.rdd.getNumPartitions(), key)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster has cores.

    A table stored as one row group is read by one task, which would then
    tokenize everything alone. Inputs that already split into enough
    partitions are returned unchanged and pay no shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
