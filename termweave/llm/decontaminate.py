"""Benchmark decontamination: find benchmark passages in documents by suffix arrays.

Documents are searched where they lie. Each task cuts its rows into shards of
some hundred thousand words and builds for each a suffix array: the positions of
its suffixes, sorted by their first ``window`` words. Suffixes that run into a word
no benchmark has before the shortest passage could end can't match and are left
out. Every benchmark suffix is then looked up by binary search, which gives all
places in the shard where it occurs; overlapping occurrences join into the longest
verbatim stretches. Nothing is shuffled.

The benchmark is a table that tasks must hold. It is broadcast in blocks of at
most ``BLOCK_BYTES`` of text; a larger one is searched block after block, each pass
adding to what the ones before found.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from termweave.sources.storage import reliable_checkpoint

WINDOW = 13
BLOCK_BYTES = 4_000_000
SHARD_WORDS = 400_000
FOUND = "n_words long, spans array<struct<start:int,words:int>>, items array<string>"
# Digits, letters a-z and all non-ASCII characters make words; A-Z are lower-cased.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(data: bytes) -> list[bytes]:
    """The words of a UTF-8 text, ASCII letters in lower case."""
    return data.translate(FOLD).split()


class Passages:
    """The windows of one block of benchmark items, as keys in word order."""

    def __init__(self, items: list[Row], window: int = WINDOW):
        self.window = window
        self.word_ids: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item in items:
            ids = [self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words_of((item["text"] or "").encode())]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[i : i + window]), set()).add(item["item"])
        self.owners = [tuple(sorted(o)) for o in owners.values()]
        self.lengths = np.fromiter(map(len, owners), np.int64, len(owners))
        first = np.zeros((len(owners), window), ">u4")
        last = np.full((len(owners), window), 0xFFFFFFFF, ">u4")
        for row, ids in enumerate(owners):
            first[row, : len(ids)] = last[row, : len(ids)] = ids
        self.first, self.last = self._keys(first), self._keys(last)

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        """Rows of word ids as byte strings that sort in the same order."""
        return np.ascontiguousarray(windows).view(f"S{4 * self.window}").ravel()

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur in a shard, and which: ``ids`` has 0 for unknown words and ends with one."""
        none = np.zeros(0, np.int64)
        if not len(self.lengths):
            return none, none
        stops = np.flatnonzero(ids == 0)
        known = np.repeat(stops, np.diff(stops, prepend=-1)) - np.arange(len(ids))
        suffixes = np.flatnonzero(known >= self.lengths.min())
        if not len(suffixes):
            return none, none
        steps = np.arange(self.window)
        heads = ids[np.minimum(suffixes[:, None] + steps, len(ids) - 1)]
        heads[steps >= known[suffixes][:, None]] = 0
        keys = self._keys(heads.astype(">u4"))
        order = np.argsort(keys, kind="stable")
        array, keys = suffixes[order], keys[order]
        low, high = np.searchsorted(keys, self.first, "left"), np.searchsorted(keys, self.last, "right")
        times = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(times)), times)
        places = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        return array[places], which

    def search(self, shard: list[list[bytes]], earlier: list[dict | None]) -> list[dict]:
        """What is found in each text of a shard, joined with what earlier passes found."""
        sizes = np.fromiter(map(len, shard), np.int64, len(shard))
        starts = np.cumsum(sizes + 1) - sizes - 1
        words = chain.from_iterable(chain(words, (b"",)) for words in shard)
        ids = np.fromiter(map(self.word_ids.get, words, repeat(0)), np.int64, int(sizes.sum()) + len(shard))
        at, which = self.occurrences(ids)
        begun, ended = [at], [at + self.lengths[which]]
        items: dict[int, set[str]] = {}
        text_of = np.searchsorted(starts, at, "right") - 1
        for pair in np.unique(text_of * len(self.lengths) + which).tolist() if len(at) else ():
            text, window = divmod(pair, len(self.lengths))
            items.setdefault(text, set()).update(self.owners[window])
        for text, found in enumerate(earlier):
            if found and found["items"]:
                items.setdefault(text, set()).update(found["items"])
                spans = np.array([(s["start"], s["start"] + s["words"]) for s in found["spans"]]) + starts[text]
                begun, ended = [*begun, spans[:, 0]], [*ended, spans[:, 1]]
        change = np.zeros(len(ids) + 1, np.int64)
        np.add.at(change, np.concatenate(begun), 1)
        np.add.at(change, np.concatenate(ended), -1)
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).reshape(-1, 2)
        spans_of: dict[int, list[dict]] = {}
        for text, (start, end) in zip((np.searchsorted(starts, edges[:, 0], "right") - 1).tolist(), edges.tolist()):
            spans_of.setdefault(text, []).append({"start": start - int(starts[text]), "words": end - start})
        return [
            {"n_words": int(n), "spans": spans_of.get(i, []), "items": sorted(items.get(i, ()))}
            for i, n in enumerate(sizes)
        ]


def _search_pass(docs: DataFrame, passages: Passages, text_col: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(passages)

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found, shard, held = [], [], 0
        before = earlier.to_pylist()
        for text in texts:
            shard.append(words_of(text.as_py() or b""))
            held += len(shard[-1])
            if held >= SHARD_WORDS:
                found += shared.value.search(shard, before[len(found) : len(found) + len(shard)])
                shard, held = [], 0
        if shard:
            found += shared.value.search(shard, before[len(found) :])
        span = pa.struct([("start", pa.int32()), ("words", pa.int32())])
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return docs.withColumn("found", search(F.col(text_col).cast("binary"), F.col("found")))


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with a struct ``found``: ``n_words``, ``spans`` and ``items``.

    ``spans`` are the longest stretches of words (start, number of words) that lie
    wholly in verbatim benchmark windows; ``items`` the sorted ids, as strings, of the
    items with a window in the text. An item shorter than ``window`` words is one
    window; one without words never matches. Null texts have no words, items without
    an id go by an empty one, repeated rows stay. A column named ``found`` is replaced.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    result = docs.withColumn("found", F.lit(None).cast(f"struct<{_as_fields(FOUND)}>"))
    for block in range(blocks):
        if block:
            result = reliable_checkpoint(result)
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        result = _search_pass(result, Passages(rows, window), text_col)
    return result


def _as_fields(ddl: str) -> str:
    return ", ".join(f"{name}:{kind}" for name, kind in (field.split(" ", 1) for field in ddl.split(", ")))


def contamination(docs: DataFrame, benchmark: DataFrame, share: float = 0.05, **options) -> DataFrame:
    """Adds to ``find_passages`` the columns ``n_hit`` (words in spans) and ``contaminated``.

    A text is contaminated when it has a hit word and they are at least ``share`` of its words.
    """
    found = find_passages(docs, benchmark, **options)
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    counted = found.withColumn("n_hit", hit)
    return counted.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * F.lit(round(1 / share)) >= F.col("found.n_words"))
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without contaminated documents; columns stay as they are."""
    return contamination(docs, benchmark, **options).filter("not contaminated").select(*docs.columns)
