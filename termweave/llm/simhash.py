"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint has bit ``i`` set when over half of its word shingles
have bit ``i`` set in their XXH64 hash. Fingerprints link at a few differing
bits; a document's group is everything reachable over links.

How links are found without comparing all pairs:

1. Documents with equal fingerprints become one node (partial aggregation, so a
   group of a billion copies costs one row per task).
2. The 64 bits are cut into ``max_bits + 2`` blocks. Two fingerprints within
   ``max_bits`` agree in at least two blocks, so candidates share the value of
   some pair of blocks. Values held by one fingerprint only are dropped.
3. Within such a bucket, fingerprints close to the bucket's most common one link
   to it directly. Pairs of two such fingerprints are connected already and
   never formed; this keeps a large group of near copies from being squared.
4. For the other pairs, each fingerprint carries a table of its Hamming distances
   to fixed reference fingerprints (pivots). By the triangle inequality a linked
   pair differs by at most ``max_bits`` in every coordinate; others are discarded,
   and the survivors are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.components import connected_components
from termweave.sources.storage import fresh_path, reliable_checkpoint, write_new

SEED = 42
PIVOTS = 16


def text_fingerprint(data: bytes, shingle: int = 3) -> int:
    """Fingerprint of a UTF-8 text as an unsigned integer; no words give zero.

    Words are separated by ASCII white space and A-Z are lower-cased. Shingles
    count as often as they occur; a text shorter than one is a single shingle.
    """
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    hashed = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [hashed(joined, SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = [0, *(ends[:-shingle] + 1).tolist()]
        hashes = [hashed(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :].tolist())]
    lanes = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    set_bits = np.unpackbits(lanes, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a long (same 64 bits); null counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = (text_fingerprint(x.as_py() or b"", shingle) for x in texts)
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return of((F.col(text) if isinstance(text, str) else text).cast("binary"))


def fingerprint_hex(value: str | Column) -> Column:
    """Sixteen lower-case hex digits of a fingerprint."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _pivot_table(value: str) -> Column:
    """Hamming distances of a fingerprint to the fixed reference fingerprints."""
    pivots = np.array([xxhash.xxh64_intdigest(str(i), SEED) for i in range(PIVOTS)], np.uint64).view(np.int64)
    return F.array(*(F.bit_count(F.col(value).bitwiseXOR(F.lit(int(p)))).cast("tinyint") for p in pivots))


def _block_keys(value: str, max_bits: int) -> Column:
    """One key for each pair of blocks: which pair it is, and the bits in it."""
    cuts = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cuts, cuts[1:])]
    both = np.array([a | b for a, b in combinations(masks, 2)], np.uint64).view(np.int64)
    return F.array(
        *(F.struct(F.lit(i).alias("blocks"), F.col(value).bitwiseAND(F.lit(int(m))).alias("bits")) for i, m in enumerate(both))
    )


def links(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints within ``max_bits`` of each other.

    ``nodes`` has distinct ``fp`` and ``copies``. Every edge is a true link; links
    inside a ball around a bucket's most common fingerprint are left out, as its
    members are connected through it.
    """
    keyed = nodes.select("fp", "copies", F.explode(_block_keys("fp", max_bits)).alias("key"))
    shared = (
        keyed.groupBy("key")
        .agg(F.count("*").alias("n"), F.max(F.struct("copies", "fp")).alias("top"))
        .filter("n > 1")
        .select("key", F.col("top.fp").alias("hub"))
    )
    members = keyed.join(shared, "key").select("key", "fp", "hub", (_differing("fp", "hub") <= max_bits).alias("near"))
    members = reliable_checkpoint(members)
    spokes = members.filter("near and fp <> hub").select(F.col("fp").alias("a"), F.col("hub").alias("b"))
    tabled = members.withColumn("table", _pivot_table("fp"))
    left = tabled.filter("not near").select("key", F.col("fp").alias("a"), F.col("table").alias("ta"))
    right = tabled.select("key", F.col("fp").alias("b"), F.col("table").alias("tb"), "near")
    apart = F.greatest(*(F.abs(F.get("ta", F.lit(i)) - F.get("tb", F.lit(i))) for i in range(PIVOTS)))
    pairs = (
        left.join(right, "key")
        .filter((F.col("near") | (F.col("a") < F.col("b"))) & (apart <= max_bits) & (_differing("a", "b") <= max_bits))
        .select("a", "b")
    )
    return spokes.unionByName(pairs).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``doc_id, fingerprint, component_id``: one row per row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Texts without words share fingerprint zero and link like any other;
    repeated rows stay and share a group. Other columns of ``docs`` are ignored. A
    null id is kept and never names a group that has another id.
    """
    marked = docs.select(F.col(id_col).alias("doc_id"), fingerprint(text_col, shingle).alias("fp"))
    marked = reliable_checkpoint(marked)
    rooted = _rooted(marked.groupBy("fp").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")), max_bits)
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select("doc_id", fingerprint_hex("fp").alias("fingerprint"), "component_id")


def _rooted(nodes: DataFrame, max_bits: int) -> DataFrame:
    """``nodes`` (distinct ``fp``, ``copies`` and others) with ``root``, the same for all that links connect."""
    roots = reliable_checkpoint(connected_components(links(nodes, max_bits)).withColumnRenamed("node", "fp"))
    return nodes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without near duplicates: of each group one row with the smallest ``doc_id`` stays.

    Groups are told apart by their texts alone, so different texts under a null or repeated
    id all stay. A row without an id stays only if its group has no other.
    """
    spark = docs.sparkSession
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    rows = spark.read.parquet(write_new(rows, fresh_path(spark, "numbered-rows")))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    marked = rows.select(order.alias("at"), fingerprint("text", shingle).alias("fp"))
    nodes = reliable_checkpoint(marked.groupBy("fp").agg(F.count("*").alias("copies"), F.min("at").alias("first")))
    kept = _rooted(nodes, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
