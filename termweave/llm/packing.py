"""Packing documents into training sequences of fixed length.

Documents are tokenized, each followed by an end token, and only those longer than a
sequence are cut. The pieces are then packed by their lengths alone:

1. The histogram of lengths (at most one entry for each length) goes to Spark's driver,
   grouped into ``CLASSES`` classes.
2. Patterns of two to ``PATTERN_PIECES`` classes that fill a sequence are enumerated, and
   non-negative least squares finds how often to repeat each so that together they use
   up the histogram. The repeats are rounded down and filled with real lengths.
3. All pieces that remain are packed by best fit, longest first, into what the patterns
   left free and then into new sequences. Equal sequences are handled as one entry with
   a count, so this takes as long for a billion pieces as for a million.
4. Pieces of each length are numbered in parallel, and a table of number ranges, whose
   size depends on the sequence length only, gives each its sequence and offset.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termweave.llm.worker_cache import cache_of
from termweave.operators.ranking import rank_all
from termweave.sources.storage import reliable_checkpoint

SEQUENCE_TOKENS = 4096
END = 1
VOCABULARY = "word_bpe_49k.json"
CLASSES = 64
PATTERN_PIECES = 4
WORD_END = re.compile(rb"(?<=[a-z])(?=[.,;:!?])")
# Words that a worker remembers with their ids; twice as many are held at most.
REMEMBERED = 400_000
PIECE = "struct<piece:int,start:long,length:long,ids:binary>"


class WordEncoder:
    """Token ids of UTF-8 texts, as little-endian 32-bit integers.

    The vocabulary ignores case, drops white space and never joins over it, nor over the
    place between a letter and a punctuation mark. Texts are cut there, and each distinct word
    is encoded once and remembered. Strings that look like special tokens are ordinary text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        others, letters = [], []
        for word in words:
            if word.isalpha():  # ASCII letters only: nothing to normalize or to split
                self.known[word] = _packed(token.id for token in self.model.tokenize(word.decode()))
            else:
                (letters if word.decode().isalpha() else others).append(word)
        if letters:
            # Letters stay together, so one call does for all words if it finds as many.
            coded = self.tokenizer.encode(b" ".join(letters).decode(), add_special_tokens=False)
            found = [[] for _ in range(coded.word_ids[-1] + 1)]
            for place, token in zip(coded.word_ids, coded.ids):
                found[place].append(token)
            if len(found) == len(letters):
                self.known.update(zip(letters, map(_packed, found)))
            else:
                others += letters
        for word in others:
            self.known[word] = _packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)

    def encode(self, text: bytes) -> bytes:
        words = WORD_END.sub(b" ", text.lower()).split()
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        new = []
        for word in set(words).difference(self.known):
            if word in self.older:
                self.known[word] = self.older[word]
            else:
                new.append(word)
        self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


def _packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


def token_pieces(
    docs: DataFrame, text_col: str = "text", vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS, end: int = END
) -> DataFrame:
    """One row per piece of each document: the document's other columns, ``piece, start, length, ids``.

    ``ids`` are little-endian 32-bit token ids. A document is its tokens and ``end``; a null or
    empty text is the end alone. Only documents over ``capacity`` tokens have several
    pieces, all full but the last. Columns of those names in ``docs`` are replaced.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    closing, step = np.array([end], "<u4").tobytes(), 4 * capacity

    @F.arrow_udf(f"array<{PIECE}>")
    def cut(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        cache = cache_of("packing")
        if path not in cache:
            cache[path] = WordEncoder(path)
        encoder = cache[path]
        sizes, pieces, starts, lengths, parts = [0], [], [], [], []
        for text in texts:
            ids = encoder.encode(text.as_py() or b"") + closing
            for piece, at in enumerate(range(0, len(ids), step)):
                pieces.append(piece)
                starts.append(at // 4)
                parts.append(ids[at : at + step])
                lengths.append(len(parts[-1]) // 4)
            sizes.append(len(pieces))
        columns = [pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(parts, pa.binary())]
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"]))

    made = ("piece", "start", "length", "ids", text_col.lower())
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in made]
    return docs.select(*others, F.explode(cut(F.col(text_col).cast("binary"))).alias("_p")).select(*others, "_p.*")


def patterns(classes: int, pieces: int) -> Iterator[tuple[int, ...]]:
    """Every way to write ``classes`` as a sum of 2 to ``pieces`` numbers from 1 up, largest first."""

    def parts(left: int, most: int, slots: int) -> Iterator[tuple[int, ...]]:
        if left == 0:
            yield ()
        elif slots:
            for part in range(min(left, most), -(-left // slots) - 1, -1):
                yield from ((part, *rest) for rest in parts(left - part, part, slots - 1))

    return parts(classes, classes - 1, pieces)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` with the least ``|a x - b|``, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(a.T @ b).max(initial=0))
    for _ in range(3 * a.shape[0]):
        gain = np.where(active, 0, a.T @ (b - a @ x))
        if gain.max(initial=0) <= tolerance:
            break
        active[gain.argmax()] = True
        while active.any():
            best = np.zeros_like(x)
            best[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (best <= 0)
            if not low.any():
                x = best
                break
            step = (x[low] / np.maximum(x[low] - best[low], 1e-300)).min()
            x += step * (best - x)
            active &= x > tolerance
            x[~active] = 0
    return x


Contents = tuple[tuple[int, int], ...]


def plan(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, Contents]]:
    """``(sequences, ((length, copies), ...))``: how many sequences hold which lengths, in their order.

    ``histogram`` counts the pieces of each length from 1 to ``capacity``; every piece is placed.
    """
    left = Counter({length: n for length, n in histogram.items() if n})
    width = -(-capacity // CLASSES)
    by_class: dict[int, list[int]] = {}
    lengths = sorted(left)
    for length in lengths:
        by_class.setdefault(-(-length // width), []).append(length)
    wanted = np.array([sum(left[length] for length in by_class.get(c, ())) for c in range(1, CLASSES + 1)], float)
    mixes = [m for m in patterns(capacity // width, PATTERN_PIECES) if all(c in by_class for c in m)]
    uses = np.zeros((CLASSES, len(mixes)))
    for column, mix in enumerate(mixes):
        np.add.at(uses[:, column], np.array(mix) - 1, 1)
    repeats = nonnegative_least_squares(uses, wanted) if mixes else np.zeros(0)
    # Free tokens -> what sequences with so much room hold, and how many there are.
    open_groups: dict[int, list[tuple[int, Contents]]] = {}
    rooms: list[int] = []
    full: list[tuple[int, Contents]] = []

    def put(sequences: int, contents: Contents) -> None:
        room = capacity - sum(length * copies for length, copies in contents)
        if not room:
            full.append((sequences, contents))
        elif sequences:
            if room not in open_groups:
                insort(rooms, room)
            open_groups.setdefault(room, []).append((sequences, contents))

    for column in np.argsort(-repeats, kind="stable"):
        missing = int(repeats[column])
        while missing:
            chosen, room = Counter(), capacity
            for place, c in enumerate(mixes[column], 1):
                fitting = by_class[c] if place < len(mixes[column]) else lengths[: bisect_right(lengths, room)]
                length = next((x for x in reversed(fitting) if left[x] > chosen[x]), None)
                if length is None:
                    break
                chosen[length] += 1
                room -= length
            if chosen.total() < len(mixes[column]):
                break
            times = min(missing, *(left[length] // copies for length, copies in chosen.items()))
            left -= Counter({length: copies * times for length, copies in chosen.items()})
            put(times, tuple(chosen.items()))
            missing -= times
    for length in sorted(left, reverse=True):
        waiting = left[length]
        while waiting:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                sequences, contents = open_groups[room].pop()
                if not open_groups[room]:
                    del open_groups[room], rooms[at]
            else:
                room, sequences, contents = capacity, waiting, ()
            copies = min(room // length, waiting)
            filled = min(sequences, waiting // copies)
            put(filled, (*contents, (length, copies)))
            if contents:
                put(sequences - filled, contents)
            waiting -= filled * copies
    return full + [group for groups in open_groups.values() for group in groups]


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its sequence and its first token's place there.

    Every length must lie between 1 and ``capacity``. Sequences have no gaps before their end
    and ids from 0 up. Repeated rows are packed as often as they occur; columns named
    ``sequence_id`` or ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    rows = reliable_checkpoint(
        pieces.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("_row"), F.col(length_col).cast("long").alias("_length"))
        .withColumn("_at", F.monotonically_increasing_id())
    )
    histogram = {r["_length"]: r["n"] for r in rows.groupBy("_length").agg(F.count("*").alias("n")).collect()}
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    ranges, first, used = [], 0, Counter()
    for sequences, contents in plan(histogram, capacity):
        offset = 0
        for length, copies in contents:
            ranges.append((length, used[length], first, copies, offset))
            used[length] += sequences * copies
            offset += length * copies
        first += sequences
    table = np.array(sorted(ranges), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number, ranges = lengths.to_numpy(False), numbers.to_numpy(False), shared.value
        at = np.empty(len(length), np.int64)
        for value in np.unique(length):
            begin, end = np.searchsorted(ranges[:, 0], [value, value + 1])
            chosen = length == value
            at[chosen] = begin + np.searchsorted(ranges[begin:end, 1], number[chosen], "right") - 1
        _, start, first, copies, offset = ranges[at].T
        sequence, copy = np.divmod(number - start, copies)
        return pa.StructArray.from_arrays([pa.array(first + sequence), pa.array(offset + copy * length)], ["sequence_id", "offset"])

    numbered = rank_all(rows, [F.col("_at")], by=["_length"], rank_col="_number")
    placed = numbered.select("_row", place(F.col("_length"), F.col("_number") - 1).alias("_place"))
    return placed.select("_row.*", "_place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, length, ids``: the packed pieces of each sequence joined in their order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
