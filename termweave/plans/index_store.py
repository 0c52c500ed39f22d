"""A stored, versioned TF-IDF index kept current by merging file events.

Layout under ``root``::

    state-<n>-<id>/versions|doc_freq        one row per path and per term
    state-<n>-<id>/counts/bucket=<b>        postings of the documents in changed buckets only
    commits/<n>                             written last: marks state <n> as complete

Documents are dealt into buckets by a hash of their id. A batch reads and writes only the
buckets of the documents it changes, and its commit says where the current copy
of every bucket lies, so the postings of all other documents stay where they are.

Every state is written into a fresh folder and only then committed, so a
stop at any point leaves the last committed state intact; the batch is
simply applied again. A batch whose number is already committed is skipped,
so a rerun of the same batch changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from termweave.operators.incremental import (
    IndexState,
    affected_documents,
    empty_state,
    held_of,
    next_doc_freq,
    next_versions,
    partial_counts,
)
from termweave.sources.storage import path_exists, reliable_checkpoint, write_new

VERSIONS_SCHEMA = "path string, file_id bigint, op string, modified_at timestamp"
COUNTS_SCHEMA = "term string, doc_id string, term_count bigint"
DOC_FREQ_SCHEMA = "term string, doc_freq bigint"
COMMIT_SCHEMA = "batch int, state string, buckets map<int, string>"
#: Buckets of documents, and the tasks that write one of them.
BUCKETS = 64
TASKS_PER_BUCKET = 16


def bucket_of(doc_id: str = "doc_id") -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(BUCKETS)).cast("int")


class IndexStore:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self, batch: int) -> bool:
        return path_exists(self.spark, f"{self.root}/commits/{batch:08d}")

    def last_commit(self) -> Row | None:
        """``batch, state, buckets`` of the newest complete state; ``buckets`` maps each bucket to its folder."""
        path = f"{self.root}/commits"
        if not path_exists(self.spark, path):
            return None
        commits = self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
        return commits.orderBy(F.col("batch").desc()).first()

    def _counts(self, folders: Iterable[str]) -> DataFrame:
        folders = list(folders)
        return self.spark.read.schema(COUNTS_SCHEMA).parquet(*folders) if folders else empty_state(self.spark).counts

    def state(self) -> IndexState:
        last = self.last_commit()
        if last is None:
            return empty_state(self.spark)
        read = self.spark.read
        return IndexState(
            read.schema(VERSIONS_SCHEMA).parquet(f"{last.state}/versions"),
            self._counts(last.buckets.values()),
            read.schema(DOC_FREQ_SCHEMA).parquet(f"{last.state}/doc_freq"),
        )

    def apply(self, batch: int, events: DataFrame, lines: DataFrame, touched_files: DataFrame | None = None) -> bool:
        """Merge one batch; returns False when the batch was already committed."""
        if self.committed(batch):
            return False
        last, before = self.last_commit(), self.state()
        folder = f"{self.root}/state-{batch:08d}-{uuid.uuid4().hex[:8]}"
        write_new(next_versions(before.versions, events), f"{folder}/versions")
        versions = self.spark.read.schema(VERSIONS_SCHEMA).parquet(f"{folder}/versions")
        affected = reliable_checkpoint(affected_documents(before.versions, versions, touched_files))
        changed = {row.bucket for row in affected.select(bucket_of().alias("bucket")).distinct().collect()}
        buckets = dict(last.buckets) if last else {}
        stored = self._counts(path for bucket, path in buckets.items() if bucket in changed)
        # New counts are moved once, to the task that adds them up and writes them into their bucket.
        place = ["bucket", "_slice"]
        slices = F.pmod(F.xxhash64("term"), F.lit(TASKS_PER_BUCKET)).alias("_slice")
        parts = partial_counts(affected, held_of(versions), lines).select("*", bucket_of().alias("bucket"), slices).repartition(*place)
        counted = parts.groupBy(*place, "term", "doc_id").agg(F.sum("term_count").alias("term_count")).drop("_slice")
        kept = stored.join(affected, "doc_id", "left_anti").withColumn("bucket", bucket_of())
        write_new(kept.unionByName(counted), f"{folder}/counts", partition_by=["bucket"])
        # Document frequencies follow from the stored counts, so that the text is read once.
        write_new(next_doc_freq(before.doc_freq, stored, self._counts([f"{folder}/counts"])), f"{folder}/doc_freq")
        written = {bucket: f"{folder}/counts/bucket={bucket}" for bucket in changed}
        buckets = {b: path for b, path in (buckets | written).items() if b not in changed or path_exists(self.spark, path)}
        marker = self.spark.createDataFrame([(batch, folder, buckets)], COMMIT_SCHEMA)
        write_new(marker.coalesce(1), f"{self.root}/commits/{batch:08d}")
        return True

    def index(self) -> DataFrame:
        """``term, doc_id, term_count, tfidf`` of the last committed state."""
        return self.state().tfidf()


def event_columns(files: DataFrame) -> DataFrame:
    return files.dropDuplicates(["file_id"]).select("path", "file_id", "op", "modified_at")


def first_and_rest(files: DataFrame, cut: str) -> tuple[DataFrame, DataFrame]:
    """Events that had arrived by ``cut`` and those that arrived after it."""
    moment = F.to_timestamp(F.lit(cut))
    return files.filter(F.col("arrived_at") <= moment), files.filter(F.col("arrived_at") > moment)
