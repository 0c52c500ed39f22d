"""Byte-level BPE: exact encoding by backtracking over longest matches, and decoding.

Merging pairs by rank, as BPE is defined, costs more than linear time on long
pieces. The same ids follow from a property of BPE: a token sequence is the
encoding of its bytes exactly when every two neighbours are, taken alone, the
encoding of theirs. So the encoder takes the longest token at each position,
checks that it may follow the one before, falls back to shorter tokens, and
steps back when none fits. Positions found to be dead ends are remembered, which
keeps the work linear. Whether two tokens may stand side by side is computed once
by plain merging and memoised.

The trie of tokens is a pyahocorasick automaton. It holds strings, so bytes are
mapped to the Latin-1 characters with the same numbers.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.worker_cache import cache_of

# How texts are cut into pieces before encoding; no token spans two pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# A space before a character that isn't white space always starts a piece.
WORD_START = r" (?=\S)"
#: Pieces whose ids a worker remembers, and half as many words; up to twice as many are held. Pairs of tokens
#: start anew at twice this number.
REMEMBERED = 250_000


class BytePairEncoder:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file given as bytes."""

    def __init__(self, rank_file: bytes, split_pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        self.bytes_of = {rank: token.encode("latin-1") for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks), default=0)
        self.trie = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.trie.add_word(token, rank)
        self.pieces = regex.compile(split_pattern).findall
        self.words = re.compile(WORD_START).split
        self.compatible: dict[tuple[str, str], bool] = {}
        self.edges: dict[int, dict[str, list[tuple[str, int]]]] = {0: {}, -1: {}}
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.of_piece = _Remembered(self.encode_piece, REMEMBERED)
        self.of_word = _Remembered(lambda word: self.encode_word(f" {word}"), REMEMBERED // 2)

    def merged(self, text: str, until: int = 1) -> list[str]:
        """BPE by its definition: merge the lowest-ranked neighbours while any can be and over ``until`` are left."""
        parts = list(text)
        while len(parts) > until:
            ranked = [(self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(ranked)
            if rank == 1 << 60:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts that touch one end of a token while it is built, each with the rank of the merge that takes it in."""
        known = self.edges[side].get(token)
        if known is None:
            known, part, taken = [], token, 1 << 60
            while True:
                known.append((part, taken))
                if len(part) == 1:
                    break
                part, taken = self.merged(part, until=2)[side], self.ranks[part]
            self.edges[side][token] = known
        return known

    def fits(self, before: str, token: str) -> bool:
        """Whether BPE leaves two neighbouring tokens as they are when only they are encoded.

        It doesn't when two parts that touch across the border merge before either is
        taken in by its own token. Of equal ranks the leftmost merge comes first.
        """
        pair = (before, token)
        known = self.compatible.get(pair)
        if known is None:
            if len(self.compatible) >= 2 * REMEMBERED:
                self.compatible.clear()
            rank_of, right = self.ranks.get, self._edge(token, 0)
            known = True
            for a, a_taken in self._edge(before, -1):
                for b, b_taken in right:
                    rank = rank_of(a + b)
                    if rank is not None and rank < a_taken and rank <= b_taken:
                        known = False
            self.compatible[pair] = known
        return known

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece, packed. A piece that is a token is that token."""
        text = piece.encode().decode("latin-1")
        packed, prefix, fits, longest = self.packed, self.trie.longest_prefix, self.fits, self.longest
        if text in packed:
            return packed[text]
        chosen: list[str] = []
        dead: set[int] = set()
        before, at, size, end = "", 0, longest, len(text)
        while at < end:
            window = text[at : at + size]
            size = prefix(window)
            token = window[:size]
            while size and (token not in packed or at + size in dead or (before and not fits(before, token))):
                size -= 1
                token = window[:size]
            if size:
                chosen.append(token)
                before, at, size = token, at + size, longest
            elif chosen:
                dead.add(at)
                size = len(chosen.pop())
                before, at, size = chosen[-1] if chosen else "", at - size, size - 1
            else:
                raise ValueError("the vocabulary lacks single bytes of the text")
        return b"".join([packed[token] for token in chosen])

    def encode_word(self, word: str) -> bytes:
        """Ids of some text that starts and ends where pieces do."""
        return b"".join(map(self.of_piece.__getitem__, self.pieces(word)))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        first, *words = self.words(text)
        return self.encode_word(first) + b"".join(map(self.of_word.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Remembered(dict):
    """Results of a function by argument, computed when first asked for.

    At ``most`` results all become old; those asked for again are taken back, and the others
    go when that happens the next time.
    """

    def __init__(self, function: Callable[[str], bytes], most: int):
        super().__init__()
        self.function, self.most, self.older = function, most, {}

    def __missing__(self, text: str) -> bytes:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(text)
        if ids is None:
            ids = self.function(text)
        self[text] = ids
        return ids


def encoder(rank_file: bytes) -> BytePairEncoder:
    """One encoder for each worker process, kept between tasks."""
    cache = cache_of("byte-level BPE")
    if rank_file not in cache:
        cache.clear()
        cache[rank_file] = BytePairEncoder(rank_file)
    return cache[rank_file]


def read_ranks(path: str | None = None) -> bytes:
    """The rank file; by default the multilingual one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, text_col: str = "text", ids_col: str = "ids", vocabulary: str | None = None) -> DataFrame:
    """Adds ``ids_col``: the text's ids as little-endian unsigned 32-bit integers.

    A null or empty text has no ids. A column of that name is replaced; all others,
    repeated rows included, pass through. Special tokens in a text are plain text.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        bpe = encoder(ranks.value)
        return pa.array((bpe.encode(x.as_py() or "") for x in texts), pa.binary())

    return docs.withColumn(ids_col, ids(F.col(text_col)))


def decode(encoded: DataFrame, ids_col: str = "ids", bytes_col: str = "decoded", vocabulary: str | None = None) -> DataFrame:
    """Adds ``bytes_col``: the bytes that the ids of ``encode`` stand for; null ids give none."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    @F.arrow_udf("binary")
    def plain(ids: pa.Array) -> pa.Array:
        bpe = encoder(ranks.value)
        return pa.array((bpe.decode(x.as_py() or b"") for x in ids), pa.binary())

    return encoded.withColumn(bytes_col, plain(F.col(ids_col)))


def round_trip_digests(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Encodes and decodes every text and keeps counts and digests in place of both.

    Returns the other columns with ``n_tokens, ids_sha256, decoded_sha256``. Doing
    both in one pass over a text spares moving its ids out of the worker and back.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        bpe = encoder(ranks.value)
        sizes, of_ids, of_bytes = [], [], []
        for text in texts:
            ids = bpe.encode(text.as_py() or "")
            sizes.append(len(ids) // 4)
            of_ids.append(hashlib.sha256(ids).hexdigest())
            of_bytes.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
        arrays = [pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())]
        return pa.StructArray.from_arrays(arrays, ["n_tokens", "ids_sha256", "decoded_sha256"])

    others = [c for c in docs.columns if c not in (text_col, "n_tokens", "ids_sha256", "decoded_sha256")]
    return docs.select(*others, digests(F.col(text_col)).alias("digests")).select(*others, "digests.*")
