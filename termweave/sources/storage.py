"""Where jobs write, and how they write so that a stopped run leaves no half output.

* ``work_root`` is the shared folder the cluster names in ``spark.checkpoint.dir``.
  On a local master with no such setting, a private folder is created and set
  as the checkpoint directory; on a cluster the setting is required, because
  a machine-local folder would not survive the loss of an executor.
* ``write_new`` never writes over an existing output. It writes into a fresh
  staging folder beside the target and renames it into place once the write
  has fully succeeded, so the target either does not exist or is complete.
  A rerun after a stop finds no target and writes it again.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class OutputExistsError(RuntimeError):
    """Raised when a job would write over an existing output."""


def _conf_checkpoint_dir(spark: SparkSession) -> str | None:
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        value = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        value = None
    if value:
        return value
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    return current.get() if current.isDefined() else None


def work_root(spark: SparkSession) -> str:
    """The shared work folder (``spark.checkpoint.dir``), made on a local master if unset."""
    root = _conf_checkpoint_dir(spark)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    root = tempfile.mkdtemp(prefix="termweave-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_new(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` to ``path``, refusing an existing path, staged then renamed into place."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise OutputExistsError(f"output already exists: {path}")
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, path)
    if not fs.rename(src, dst):
        raise OutputExistsError(f"could not move finished output into place: {path}")
    return path


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Fail if ``path`` exists. A job with several outputs calls this for the one it writes last."""
    if path_exists(spark, path):
        raise OutputExistsError(f"output already exists: {path}")


def write_once(df: DataFrame, path: str, **options) -> str:
    """``write_new``, but an existing output is kept.

    Outputs are always complete, so a job that was stopped between two of them goes on
    with what it finished when it is run again with the same paths.
    """
    return path if path_exists(df.sparkSession, path) else write_new(df, path, **options)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read twice and both reads must see the same rows
    (for example a sort-based rank), and to bound recomputation when an
    executor is lost.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
