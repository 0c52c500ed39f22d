"""Answer queries as they arrive in the log, against a stored index held fixed.

Every query is answered once, however late or often its row is delivered: the ids
of answered queries, those without hits included, are kept in a table beside the
answers, and each micro-batch takes only ids not yet in it. Both tables are written
under the batch's own number, so a replayed batch overwrites only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.sources.storage import path_exists, reliable_checkpoint

ANSWERS_SCHEMA = "query_id bigint, doc_id string, score double, rank bigint, batch bigint"


def read_answers(spark: SparkSession, out_path: str) -> DataFrame:
    answers = spark.read.schema(ANSWERS_SCHEMA).parquet(out_path)
    return answers.select("query_id", "doc_id", "score", "rank")
