"""Corpus snapshots from a drop folder's manifest (file events) and ingested lines.

The manifest has one row per file event: a ``put`` writes a new version of a
path (its ``file_id`` names that content) and a ``delete`` removes the path.
At time T a path holds the event with the greatest ``(modified_at, file_id)``
among its events with ``modified_at <= T``; if that event is a delete the path
is absent. Late and redelivered rows are therefore harmless: the rule depends
only on the set of distinct events, not on their arrival order.

A *snapshot document* is named by its file's base name (text after the last
``/``), byte for byte; held paths that share a base name form one document, as
the indexing jobs name them. Hidden files (base name starting ``_`` or ``.``)
are not documents. Other id modes: ``"lower"`` folds base names to lower case,
``"path"`` keeps every path apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import base_name, is_hidden_name

ID_MODES = ("base", "lower", "path")
# Lines of one file that are kept together.
PORTION_LINES = 10_000


def _ts(value: str | dt.datetime | None) -> Column | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return F.lit(value)
    return F.to_timestamp(F.lit(value))


def distinct_events(files: DataFrame) -> DataFrame:
    """Manifest rows with redeliveries removed (rows equal in ``file_id`` are copies)."""
    return files.dropDuplicates(["file_id"])


def latest_events(
    files: DataFrame,
    as_of: str | dt.datetime | None = None,
    arrived_by: str | dt.datetime | None = None,
) -> DataFrame:
    """The deciding event of every path: greatest ``(modified_at, file_id)``.

    ``as_of`` keeps only events with ``modified_at <= as_of``; ``arrived_by``
    keeps only events that had reached us by then. Aggregating a struct keeps
    the whole event and is combined map-side, so a path with many events
    does not load one task.
    """
    events = files
    if as_of is not None:
        events = events.filter(F.col("modified_at") <= _ts(as_of))
    if arrived_by is not None:
        events = events.filter(F.col("arrived_at") <= _ts(arrived_by))
    decided = events.groupBy("path").agg(
        F.max(F.struct("modified_at", "file_id", "op", "size_bytes")).alias("e")
    )
    return decided.select(
        "path",
        F.col("e.file_id").alias("file_id"),
        F.col("e.op").alias("op"),
        F.col("e.size_bytes").alias("size_bytes"),
        F.col("e.modified_at").alias("modified_at"),
    )


def doc_id_for(path: str | Column, mode: str = "base") -> Column:
    """Document id of a path under an id mode (``base``, ``lower`` or ``path``)."""
    p = F.col(path) if isinstance(path, str) else path
    if mode == "base":
        return base_name(p)
    if mode == "lower":
        return F.lower(base_name(p))
    if mode == "path":
        return p
    raise ValueError(f"unknown id mode {mode!r}; use one of {ID_MODES}")


def held_files(
    files: DataFrame,
    as_of: str | dt.datetime | None = None,
    arrived_by: str | dt.datetime | None = None,
    include_hidden: bool = False,
    id_mode: str = "base",
) -> DataFrame:
    """Held versions: one row per path whose deciding event is a put.

    Columns: ``path, file_id, size_bytes, modified_at, hidden, doc_id``.
    Hidden paths are dropped unless ``include_hidden``.
    """
    held = latest_events(files, as_of=as_of, arrived_by=arrived_by).filter(F.col("op") == "put")
    held = held.withColumn("hidden", is_hidden_name(base_name("path"))).withColumn(
        "doc_id", doc_id_for("path", id_mode)
    )
    if not include_hidden:
        held = held.filter(~F.col("hidden"))
    return held.drop("op")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Ingested lines with redeliveries removed (one row per ``(file_id, line_no)``)."""
    return lines.dropDuplicates(["file_id", "line_no"])


def distinct_portions(lines: DataFrame) -> DataFrame:
    """``distinct_lines`` with the ``_portion`` of its file that each line is in; rows are partitioned by file and portion."""
    portion = F.coalesce(F.floor(F.col("line_no") / PORTION_LINES), F.lit(0))
    placed = lines.withColumn("_portion", portion).repartition("file_id", "_portion")
    return placed.dropDuplicates(["file_id", "_portion", "line_no"])


def held_lines(lines: DataFrame, held: DataFrame) -> DataFrame:
    """Lines of held versions, each ``(file_id, line_no)`` once, tagged with ``doc_id``."""
    return held_portions(lines, held).drop("_portion")


def held_portions(lines: DataFrame, held: DataFrame) -> DataFrame:
    """``held_lines`` with the ``_portion`` of its file that each line is in; rows are partitioned by file and portion.

    Texts are moved once, to where the other lines of their file are, so that its terms can be
    counted before they are moved. Files of more than ``PORTION_LINES`` lines are divided,
    so that no file loads a single task.
    """
    keys = ["file_id", "_portion"]
    placed = lines.withColumn("_portion", F.coalesce(F.floor(F.col("line_no") / PORTION_LINES), F.lit(0)))
    portions = placed.select(keys).distinct().join(held.select("file_id", "doc_id"), "file_id")
    tagged = placed.repartition(*keys).join(portions, keys)
    return tagged.dropDuplicates([*keys, "line_no"])


def snapshot_documents(held: DataFrame, doc_lines: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_files, n_lines, last_modified``.

    Documents without lines (empty files, puts whose lines never came) are
    kept with ``n_lines = 0``.
    """
    per_doc = held.groupBy("doc_id").agg(
        F.count("*").alias("n_files"), F.max("modified_at").alias("last_modified")
    )
    line_counts = doc_lines.groupBy("doc_id").agg(F.count("*").alias("n_lines"))
    return per_doc.join(line_counts, "doc_id", "left").select(
        "doc_id",
        "n_files",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        "last_modified",
    )


class Snapshot:
    """The documents of a drop folder at one moment, as DataFrames.

    ``held``       one row per held path (``path, file_id, ..., doc_id``)
    ``lines``      their lines, ``doc_id, file_id, line_no, line``
    ``documents``  one row per document id (``doc_id``)
    ``n_docs``     a scalar column: number of documents, empty ones included

    Nothing is computed until an action runs.
    """

    def __init__(
        self,
        files: DataFrame,
        lines: DataFrame,
        as_of: str | dt.datetime | None = None,
        arrived_by: str | dt.datetime | None = None,
        id_mode: str = "base",
        include_hidden: bool = False,
    ) -> None:
        self.held = held_files(
            distinct_events(files),
            as_of=as_of,
            arrived_by=arrived_by,
            include_hidden=include_hidden,
            id_mode=id_mode,
        )
        self.lines = held_lines(lines, self.held)
        self.documents = self.held.select("doc_id").distinct()
        self.n_docs = self.documents.select(F.count("*")).scalar()

    def summary(self) -> DataFrame:
        """``doc_id, n_files, n_lines, last_modified`` per document."""
        return snapshot_documents(self.held, self.lines)
