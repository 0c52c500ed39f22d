"""Uniform shuffle of a table into shards of exact size.

Sending each row to a random shard gives shards of uneven size, and sorting the
whole table by a random key costs a global sort. Instead, the number of rows that each
source block gives to each part of a shard is drawn first, from the distribution those
numbers have under a uniform shuffle: a matrix with given row and column sums
(multivariate hypergeometric). Then each block is permuted, cut according to its row
of the matrix, exchanged, and each part is permuted again.

All rows are handled by built-in expressions. Only the matrix is drawn in the driver:
its size depends on the numbers of blocks and parts, which are bounded.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.sources.storage import reliable_checkpoint

#: Rows that a block or a part of a shard should hold, and the most blocks and parts there may be.
ROWS_AT_ONCE = 1_000_000
MOST_BLOCKS = 1024


def part_sizes(rows: int, shards: int, parts: int) -> np.ndarray:
    """Rows of each part of each shard: shards differ by one row at most, and so do parts of one."""
    shard = rows // shards + (np.arange(shards) < rows % shards)
    return shard[:, None] // parts + (np.arange(parts) < shard[:, None] % parts)


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items, taken without replacement, are good; for numbers of any size."""
    if good + bad < 1_000_000_000:
        return int(rng.hypergeometric(good, bad, drawn))
    low, high = max(0, drawn - bad), min(good, drawn)
    mean, total = drawn * good / (good + bad), good + bad
    reach = int(12 * np.sqrt(mean * (bad / total) * ((total - drawn) / max(total - 1, 1)) + 1)) + 12
    k = np.arange(max(low, int(mean) - reach), min(high, int(mean) + reach) + 1, dtype=float)
    ratios = np.log((good - k[:-1]) * (drawn - k[:-1])) - np.log((k[1:]) * (bad - drawn + k[1:]))
    logs = np.concatenate([[0.0], np.cumsum(ratios)])
    weights = np.exp(logs - logs.max())
    return int(rng.choice(k, p=weights / weights.sum()))


def draw_matrix(block_rows: list[int], sizes: np.ndarray, seed: int) -> list[np.ndarray]:
    """Rows that each block gives to each part: row sums ``block_rows``, column sums ``sizes``."""
    rng, left, matrix = np.random.default_rng(seed), sizes.ravel().astype(np.int64).copy(), []
    for rows in block_rows:
        row, open_rows = np.zeros(len(left), np.int64), int(left.sum())
        for part, size in enumerate(left.tolist()):
            open_rows -= size
            row[part] = hypergeometric(rng, size, open_rows, rows) if rows and size else 0
            rows -= int(row[part])
        left -= row
        matrix.append(row.reshape(sizes.shape))
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without gaps).

    Every assignment of rows to places is equally likely. Shards differ by one row at
    most; with fewer rows than shards the last ones stay empty. Repeated and null rows
    are rows like others. Columns named ``shard`` or ``slot`` are replaced. The rows are
    checkpointed once, so that a retried task sees the same order.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    numbered = reliable_checkpoint(rows.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("id")))
    total = numbered.count()
    blocks = min(MOST_BLOCKS, max(total // rows_at_once, numbered.sparkSession.sparkContext.defaultParallelism))
    parts = max(1, min(MOST_BLOCKS, total // rows_at_once) // shards)
    blocked = numbered.withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(blocks)).cast("int"))
    counts = sorted((r["block"], r["count"]) for r in blocked.groupBy("block").count().collect())
    sizes = part_sizes(total, shards, parts)
    matrix = draw_matrix([n for _, n in counts], sizes, seed)
    # For each block, where in its permutation the rows for each shard, and for each part of it, end.
    ends = [np.cumsum(m.ravel()).reshape(sizes.shape) for m in matrix]
    cuts = numbered.sparkSession.createDataFrame(
        [(b, e[:, -1].tolist(), e.tolist()) for (b, _), e in zip(counts, ends)],
        "block int, shard_ends array<bigint>, part_ends array<array<bigint>>",
    )
    first_slots = (np.cumsum(sizes, axis=1) - sizes).tolist()
    permuted = blocked.withColumn(
        "place", F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id")) - 1
    )

    def passed(bounds):
        return F.size(F.filter(bounds, lambda end: end <= F.col("place")))

    sent = (
        permuted.join(F.broadcast(cuts), "block")
        .withColumn("shard", passed(F.col("shard_ends")))
        .withColumn("part", passed(F.get("part_ends", F.col("shard"))))
        .select("row", "id", "shard", "part")
    )
    again = Window.partitionBy("shard", "part").orderBy(F.xxhash64("id", F.lit(seed + 2)), "id")
    offsets = F.array(*(F.array(*(F.lit(n).cast("bigint") for n in shard)) for shard in first_slots))
    first = F.get(F.get(offsets, F.col("shard")), F.col("part")) if parts > 1 else F.lit(0)
    return sent.withColumn("slot", (F.row_number().over(again) - 1 + first).cast("bigint")).select("row.*", "shard", "slot")
