"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with a smallest period ``p`` (words ``p``
apart are equal) that holds at least two periods and that no neighbouring word
extends. Menus copied down a page, looping generators and padded forms show up
as runs; collapsing each to its first period keeps the text and drops the noise.

How a text's runs are found:

1. Its suffixes are sorted, and neighbours in that order get the number of words
   they share (LCP).
2. Suffixes are united into classes by descending LCP, as Kruskal's algorithm does
   with edges. Each class keeps its positions in text order, and the smaller class
   always moves into the larger.
3. When a level of LCP ``l`` is done, two positions that became neighbours in a class
   share exactly ``l`` words. If they are ``p <= l`` apart, ``p + l`` words from the first
   one on have smallest period ``p``. This finds every run, from its first word.

Classes that share fewer words than a run needs are never formed, so prose without
repeats costs little more than the sort. Work is per row; nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
RUN = "struct<start:long,length:long,period:long>"
# Positions that lie together in one list of a class; longer lists are halved.
BLOCK = 2_000


class Positions:
    """A set of text positions in order, in blocks so that adding stays fast in large sets."""

    def __init__(self, first: int):
        self.blocks, self.size = [[first]], 1

    def add(self, position: int) -> tuple[int | None, int | None]:
        """Adds a new position and returns its neighbours."""
        at = max(bisect_right(self.blocks, position, key=itemgetter(0)) - 1, 0)
        block = self.blocks[at]
        place = bisect_right(block, position)
        before = block[place - 1] if place else None
        if place < len(block):
            after = block[place]
        else:
            after = self.blocks[at + 1][0] if at + 1 < len(self.blocks) else None
        block.insert(place, position)
        self.size += 1
        if len(block) > BLOCK:
            self.blocks[at : at + 1] = [block[: BLOCK // 2], block[BLOCK // 2 :]]
        return before, after

    def __iter__(self):
        return (position for block in self.blocks for position in block)


def suffix_order(words: np.ndarray, least: int) -> np.ndarray | None:
    """Starts of all suffixes in order, or None if no ``least`` words in a row occur twice.

    Suffixes are sorted by ever more words; only those still tied are sorted again.
    """
    n, width = len(words), 1
    order = np.argsort(words, kind="stable")
    slots = np.arange(n)
    rank, keys = np.empty(n, np.int64), words[order]
    while True:
        fresh = np.diff(keys, prepend=keys[:1] - 1) != 0
        firsts = slots[np.maximum.accumulate(np.where(fresh, np.arange(len(slots)), 0))]
        rank[order[slots]] = firsts
        tied = ~(fresh & np.append(fresh[1:], True))
        slots, firsts = slots[tied], firsts[tied]
        if not len(slots):
            return order if width > least else None
        step = min(width, least - width) if width < least else width
        later = order[slots] + step
        keys = firsts * (n + 1) + np.where(later < n, rank[np.minimum(later, n - 1)] + 1, 0)
        moved = np.argsort(keys, kind="stable")
        order[slots], keys, width = order[slots][moved], keys[moved], width + step


def shared_words(words: list[int], order: list[int]) -> np.ndarray:
    """How many words each suffix in ``order`` shares with the one before it."""
    n, same = len(words), 0
    before = dict(zip(order[1:], order))
    shared = np.zeros(n, np.int64)
    for i in range(n):
        j = before.get(i)
        if j is None:
            same = 0
            continue
        stop = n - max(i, j)
        while same < stop and words[i + same] == words[j + same]:
            same += 1
        shared[i] = same
        same -= same > 0
    return shared[order]


def runs_of(words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``min_words`` words, in order.

    ``words`` are numbers, equal for equal words.
    """
    least = max(1, -(-min_words // 2))
    order = suffix_order(words, least) if len(words) >= max(min_words, 2) else None
    if order is None:
        return []
    text, order = words.tolist(), order.tolist()
    shared = shared_words(text, order)
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    parent: dict[int, int] = {}
    classes: dict[int, Positions] = {}
    following: dict[int, int] = {}
    found = []

    def root(node: int) -> int:
        if node not in parent:
            parent[node], classes[node] = node, Positions(node)
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    levels = shared[edges]
    bounds = [*np.flatnonzero(np.diff(levels, prepend=-1)).tolist(), len(edges)]
    edges = edges.tolist()
    for begin, end in zip(bounds, bounds[1:]):
        earlier: dict[int, int | None] = {}
        for edge in edges[begin:end]:
            large, small = root(order[edge - 1]), root(order[edge])
            if classes[large].size < classes[small].size:
                large, small = small, large
            parent[small] = large
            for position in classes.pop(small):
                before, after = classes[large].add(position)
                for i, j in ((before, position), (position, after)):
                    if i is not None and j is not None:
                        earlier.setdefault(i, following.get(i))
                        following[i] = j
        for i, old in earlier.items():
            j = following[i]
            level, period = int(levels[begin]), j - i
            if j != old and period <= level and period + level >= min_words and (i == 0 or text[i - 1] != text[j - 1]):
                found.append((i, period + level, period))
    return sorted(found, key=itemgetter(0, 2))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def find_runs(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words, by start) and ``collapsed``.

    Words are separated by ASCII white space and numbered from 0. ``collapsed`` is the text
    with every run cut to its first period, its words joined by one space. Null and empty
    texts have no runs and collapse to an empty text. Rows and other columns stay as they
    are; columns named ``runs`` or ``collapsed`` are replaced.
    """

    @F.arrow_udf(f"runs array<{RUN}>, collapsed string")
    def find(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for text in texts:
            words = (text.as_py() or b"").split()
            numbers: dict[bytes, int] = {}
            ids = np.fromiter(map(numbers.setdefault, words, count()), np.int64, len(words))
            found = runs_of(ids, min_words)
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
            collapsed.append(b" ".join(collapse(words, found)).decode())
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return docs.select(*others, find(F.col(text_col).cast("binary")).alias("_found")).select(
        *others, "_found.runs", "_found.collapsed"
    )
