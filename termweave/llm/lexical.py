"""Ranked lexical search: the best documents for every query of a table, exactly.

A document's score for a query sums, over the query's terms, the term's weight (rare terms
weigh more) times its impact in the document (which grows with its count there, ever
more slowly, and less in long documents).

How most documents are skipped:

1. Each document gets a sketch: its terms are hashed to ``WIDTH`` places, and each place
   keeps the greatest impact that falls on it.
2. The sketches of a block of documents are looked up for all queries at once, as one
   matrix product. A place holds at least the impact of each term hashed to it, so this
   gives upper bounds of the scores.
3. For each query, documents are scored exactly in descending order of their bounds, until
   the next bound is below the query's ``k``-th best score so far.

Each task goes through its own documents and hands on at most ``k`` for each query; no text is
shuffled. Queries are broadcast in blocks of at most ``BLOCK_BYTES`` of text, and a larger
query table is answered block after block.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.decontaminate import words_of
from termweave.operators.ranking import top_k
from termweave.sources.storage import reliable_checkpoint

WIDTH = 1 << 16
DOCUMENTS_AT_ONCE = 512
BLOCK_BYTES = 1_000_000
# Matrix products are rounded; bounds are raised by more than that.
ROUNDING = 1.001


def impact(tf: np.ndarray, length_norm: int) -> np.ndarray:
    """What ``tf`` occurrences of a term add to a score for each unit of the term's weight."""
    return (1_000_000_000 * tf) // (1_000 * tf + 8 * length_norm)


def term_weight(n_docs: int, doc_freq: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))


class QueryBlock:
    """Some queries with all that their scores need, and the search through blocks of documents."""

    def __init__(self, queries: dict[int, Counter], doc_freq: dict[bytes, int], n_docs: int, n_terms: int, k: int, width: int = WIDTH):
        self.n_docs, self.n_terms, self.k, self.width = n_docs, n_terms, k, width
        self.numbers = list(queries)
        weights = {term: term_weight(n_docs, n) for term, n in doc_freq.items()}
        self.terms = [[(t, weights[t] * times) for t, times in query.items() if t in weights] for query in queries.values()]
        places = {crc32(t) % width for t in weights}
        # Only places that a query looks at are kept; all others share the last column.
        self.column = np.full(width, len(places), np.int64)
        self.column[sorted(places)] = np.arange(len(places))
        self.lookups = np.zeros((len(places) + 1, len(self.terms)), np.float32)
        for q, terms in enumerate(self.terms):
            for term, weight in terms:
                self.lookups[self.column[crc32(term) % width], q] += weight

    def sketch(self, impacts: dict[bytes, int], sketch: np.ndarray) -> None:
        """Folds the impacts of one document's terms into ``sketch``, all zeros before."""
        places = self.column[np.fromiter(map(crc32, impacts), np.int64, len(impacts)) % self.width]
        values = np.fromiter(impacts.values(), np.float32, len(impacts))
        order = np.argsort(values)
        sketch[places[order]] = values[order]
        sketch[-1] = 0

    def impacts(self, words: list[bytes]) -> dict[bytes, int]:
        """The impact of each term of a document."""
        counts = Counter(words)
        norm = 25 + (75 * len(words) * self.n_docs) // self.n_terms
        return dict(zip(counts, impact(np.fromiter(counts.values(), np.int64, len(counts)), norm).tolist()))

    def search(self, documents: Iterator[tuple]) -> Iterator[tuple]:
        """``(query number, document id, score)`` of the best ``k`` of ``(id, text)`` pairs for each query."""
        best: list[list[tuple]] = [[] for _ in self.terms]
        least = np.zeros(len(self.terms), np.float32)
        block: list[tuple] = []
        for document in documents:
            block.append(document)
            if len(block) == DOCUMENTS_AT_ONCE:
                self._search_block(block, best, least)
                block = []
        if block:
            self._search_block(block, best, least)
        for number, found in zip(self.numbers, best):
            yield from ((number, doc_id, -missing) for missing, _, doc_id in found)

    def _search_block(self, block: list[tuple], best: list[list[tuple]], least: np.ndarray) -> None:
        words = [words_of(text or b"") for _, text in block]
        impacts = [self.impacts(w) if w else {} for w in words]
        sketches = np.zeros((len(block), len(self.lookups)), np.float32)
        for held, sketch in zip(impacts, sketches):
            self.sketch(held, sketch)
        bounds = (sketches @ self.lookups * ROUNDING).T
        for q in np.flatnonzero((bounds.max(axis=1) >= least) & (bounds.max(axis=1) > 0)).tolist():
            found, row = best[q], bounds[q]
            hopeful = np.flatnonzero((row >= least[q]) & (row > 0))
            for d in hopeful[np.argsort(-row[hopeful], kind="stable")].tolist():
                if len(found) == self.k and row[d] < -found[-1][0]:
                    break
                held = impacts[d]
                score = sum([weight * held[term] for term, weight in self.terms[q] if term in held])
                if score > 0:
                    insort(found, (-score, block[d][0] is None, block[d][0]), key=_order)
                    del found[self.k :]
            if len(found) == self.k:
                least[q] = np.nextafter(np.float32(-found[-1][0]), np.float32(0))


def _order(hit: tuple) -> tuple:
    return hit[:2] if hit[1] else hit


def _binary(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))


def _statistics(docs: DataFrame, terms: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, all their terms, and how many documents hold each of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, held, n_docs, n_terms = shared.value, Counter(), 0, 0
        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py() or b"")
                n_docs += bool(words)
                n_terms += len(words)
                held.update(wanted.intersection(words))
        rows = [(None, n_docs, n_terms), *((term, n, 0) for term, n in held.items())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64()))], ["term", "n", "words"])

    counted = docs.select("text").mapInArrow(count, "term binary, n long, words long")
    totals = {r["term"] and bytes(r["term"]): r for r in counted.groupBy("term").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).collect()}
    everything = totals.pop(None, None)
    n_docs, n_terms = (everything["n"], everything["words"]) if everything else (0, 0)
    return n_docs, n_terms, {term: r["n"] for term, r in totals.items()}


def search(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text", block_bytes: int = BLOCK_BYTES, width: int = WIDTH,
) -> DataFrame:
    """``<query id>, rank, <document id>, score``: the ``k`` best documents with a score above 0 for each query.

    Equal scores rank by ascending id, a null id last. Terms are runs of ASCII letters and digits
    and of any other characters beyond ASCII, with A-Z in lower case. Null texts have
    no terms: such queries have no rows, and such documents are in none. Repeated rows
    count as often as they occur, on both sides. Other columns are ignored.
    """
    numbered = reliable_checkpoint(_binary(queries, query_id_col, query_text_col).withColumn("_q", F.monotonically_increasing_id()))
    size = numbered.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    texts = _binary(docs, id_col, text_col)
    kind = texts.schema["id"].dataType
    parts = []
    for block in range(blocks):
        rows = numbered.filter(F.pmod(F.xxhash64("_q"), F.lit(blocks)) == block).collect()
        asked = {row["_q"]: Counter(words_of(row["text"] or b"")) for row in rows}
        parts.append(_search_pass(texts, asked, k, width, kind.simpleString()))
    best = top_k(reduce(DataFrame.unionByName, parts), k, [F.col("score").desc(), F.col("doc").asc_nulls_last()], by=["_q"], rank_type="int")
    return best.join(numbered.select("_q", "id"), "_q").select(F.col("id").alias(query_id_col), "rank", F.col("doc").alias(id_col), "score")


def _search_pass(texts: DataFrame, asked: dict[int, Counter], k: int, width: int, id_type: str) -> DataFrame:
    n_docs, n_terms, doc_freq = _statistics(texts, set().union(*asked.values()))
    shared = texts.sparkSession.sparkContext.broadcast(QueryBlock(asked, doc_freq, n_docs, n_terms, k, width))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def documents() -> Iterator[tuple]:
            nonlocal schema
            for batch in batches:
                schema = pa.schema([("_q", pa.int64()), ("doc", batch.schema.field("id").type), ("score", pa.int64())])
                for doc_id, text in zip(batch.column("id"), batch.column("text")):
                    yield doc_id.as_py(), text.as_py()

        found = list(shared.value.search(documents()))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    return texts.mapInArrow(find, f"_q long, doc {id_type}, score long")
