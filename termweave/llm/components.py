"""Connected components of an undirected graph held as an edge table.

The edges are rewired into stars, alternately around each node's smallest
neighbour among the larger and among the smaller nodes, until nothing moves.
Every round is a few joins and aggregations over edges; the number of rounds
grows with the logarithm of the longest chain. Each round is checkpointed in
the shared folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.sources.storage import reliable_checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(lowest, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (two columns of one ordered type).

    ``root`` is the smallest node that can be reached. Loops, repeated edges and
    edges with a null end are allowed and change nothing; no edges give no rows.
    """
    a, b = edges.columns[:2]
    links = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).filter("u <> v").distinct()
    links, before = reliable_checkpoint(links), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = reliable_checkpoint(_small_star(_large_star(links)))
    leaves = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return leaves.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
