"""Reading a corpus from folders of text files: one document per file.

``spark.read.text`` scans files, directories and globs line by line,
decompresses by extension (``.gz`` and other Hadoop codecs) and skips
hidden files (names starting ``_`` or ``.``). A zero-byte file yields no
lines, yet it is a document, so the file listing of the scan is added as
documents without lines. A document is named by its file's base name, so
same-named files in different folders merge (``id_mode="path"`` keeps
them apart). File names come back percent-encoded from the scan and are
decoded, with ``+`` protected so it is not read as a space.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import base_name

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
PARTS_A_TASK = 32


def decoded(uri: Column) -> Column:
    """A file URI with percent-escapes decoded (``+`` kept as ``+``)."""
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def _doc_id(uri: Column, id_mode: str) -> Column:
    path = F.regexp_replace(decoded(uri), r"^file:", "")
    if id_mode == "base":
        return base_name(path)
    if id_mode == "lower":
        return F.lower(base_name(path))
    if id_mode == "path":
        return path
    raise ValueError("id_mode must be 'base', 'lower' or 'path'")


@contextmanager
def _shared_listing(spark: SparkSession) -> Iterator[None]:
    """Lets each task list many folders. By default Spark starts one for every folder, which takes longer than listing it."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def _joined(scan: DataFrame, n_files: int) -> DataFrame:
    """A scan of small files with up to ``PARTS_A_TASK`` of its parts in a task. Spark puts only few files in a part, however short they are."""
    parts = scan.rdd.getNumPartitions()
    if n_files <= parts:
        return scan
    return scan.coalesce(max(4 * scan.sparkSession.sparkContext.defaultParallelism, parts // PARTS_A_TASK))


def _files_of(scan: DataFrame) -> tuple[DataFrame, int]:
    """``file``, the URI of every file of a scan, without lines too, and their number. Python would take the names one by one, so they stay in the JVM."""
    spark = scan.sparkSession
    jvm, names = spark.sparkContext._jvm, scan._jdf.inputFiles()
    items = spark.sparkContext._gateway.new_array(jvm.Object, len(names))
    jvm.System.arraycopy(names, 0, items, 0, len(names))
    rows = spark._jsparkSession.createDataset(jvm.java.util.Arrays.asList(items), jvm.org.apache.spark.sql.Encoders.STRING())
    return DataFrame(rows.toDF(), spark).withColumnRenamed("value", "file"), len(names)


class TextCorpus:
    """A corpus read from text files.

    ``lines``      ``doc_id, file, line`` one row per line of every file
    ``documents``  ``doc_id`` one row per document, empty files included
    ``n_docs``     scalar column, the number of documents
    """

    def __init__(self, spark: SparkSession, paths: str | Sequence[str], id_mode: str = "base") -> None:
        paths = [paths] if isinstance(paths, str) else list(paths)
        with _shared_listing(spark):
            scan = spark.read.option("recursiveFileLookup", "true").text(paths)
        files, n_files = _files_of(scan)
        lines = scan.select(
            _doc_id(F.col("_metadata.file_path"), id_mode).alias("doc_id"),
            F.col("_metadata.file_path").alias("file"),
            F.col("value").alias("line"),
        )
        self.lines = _joined(lines, n_files)
        self.documents = files.select(_doc_id(F.col("file"), id_mode).alias("doc_id")).distinct()
        self.n_docs = self.documents.select(F.count("*")).scalar()
