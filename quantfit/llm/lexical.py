"""Ranked lexical search with sketches that tell early which documents cannot win.

The index keeps, for each document, its terms with their counts and a sketch: terms
are hashed into a few cells, and each cell holds the largest impact among its terms.
An impact grows with a term's count and falls with the document's length, so the
largest count of a cell stands for its largest impact in any later state of the corpus.

A batch of queries is looked up in all sketches by one matrix product, which bounds
every score from above. Documents are then scored exactly, from the highest bound
down, until the bound falls below the query's ``k``-th best score so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched, chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantfit.llm.tables import stored

#: Cells of a sketch.
CELLS = 256
#: Counts from here on share one value in a sketch, which stands for any count.
MANY = 255
#: What an impact stays below, whatever the count.
FULL_IMPACT = 1_000_000
NO_ID = np.iinfo(np.int64).max

#: Lower-cases A-Z and turns every ASCII byte but letters and digits into a space.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

INDEX = "doc_id long, n long, terms array<string>, counts array<int>, sketch binary"
HITS_ARROW = pa.schema([("item", pa.int32()), ("task", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, A-Z in lower case."""
    return (text or b"").translate(FOLD).split()


def cell(term: bytes) -> int:
    return crc32(term) % CELLS


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The search index of ``docs``, one row each: ``doc_id, n, terms, counts, sketch``.

    ``n`` counts the terms with repeats. A null text has none. The index does not depend
    on other documents, so those of several batches can be united.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, 2000) for b in batches for i in range(0, b.num_rows, 2000)):
            found = [Counter(terms(text.as_py())) for text in part["text"].cast(pa.binary())]
            keys = list(chain.from_iterable(found))
            counts = np.fromiter(chain.from_iterable(c.values() for c in found), np.int32, len(keys))
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            sketch = np.zeros(len(found) * CELLS, np.uint8)
            at = np.repeat(np.arange(len(found)) * CELLS, sizes) + np.fromiter(map(cell, keys), np.int64, len(keys))
            np.maximum.at(sketch, at, np.minimum(counts, MANY).astype(np.uint8))
            total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(total[ends[1:]] - total[ends[:-1]]),
                 pa.ListArray.from_arrays(ends, pa.array(keys, pa.binary()).cast(pa.string())),
                 pa.ListArray.from_arrays(ends, pa.array(counts)),
                 pa.array([row.tobytes() for row in sketch.reshape(-1, CELLS)], pa.binary())],
                ["doc_id", "n", "terms", "counts", "sketch"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, INDEX)


def impact(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """How much ``count`` occurrences say about a document whose relative length is ``norm`` percent."""
    return 1_000_000_000 * count // np.maximum(1, 1000 * count + 8 * norm)


class Queries(NamedTuple):
    """A block of queries: term ``term[i]`` adds ``weight[i]`` times its impact, for ``i`` in ``ends[q]:ends[q + 1]``."""

    vocabulary: list[str]
    term: np.ndarray
    weight: np.ndarray
    ends: np.ndarray

    def lookup(self) -> np.ndarray:
        """Summed weights by sketch cell and query."""
        cells = np.array([cell(t.encode()) for t in self.vocabulary], np.int64)
        out = np.zeros((CELLS, len(self.ends) - 1))
        np.add.at(out, (cells[self.term], np.repeat(np.arange(len(self.ends) - 1), np.diff(self.ends))), self.weight)
        return out


def document_counts(index: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of ``vocabulary`` occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = pa.array(vocabulary, pa.string()), np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            found = pc.index_in(batch["terms"].flatten(), value_set=known).drop_null()
            total += np.bincount(found.to_numpy(), minlength=len(vocabulary))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "df"])

    sums = index.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df"))
    return {vocabulary[i]: n for i, n in sums.collect()}


class Best:
    """The ``k`` best documents of every query so far, equal scores by ascending id."""

    def __init__(self, queries: int, k: int):
        self.score, self.doc = np.zeros((queries, k), np.int64), np.full((queries, k), NO_ID)

    def least(self) -> np.ndarray:
        """The score a further document needs at least."""
        return np.maximum(1, self.score[:, -1])

    def add(self, score: np.ndarray, doc: np.ndarray) -> None:
        """Offer documents to every query; a score of 0 is none."""
        score, doc = np.hstack([self.score, score]), np.hstack([self.doc, doc])
        first = np.lexsort((doc, -score))[:, :self.score.shape[1]]
        self.score, self.doc = np.take_along_axis(score, first, 1), np.take_along_axis(doc, first, 1)


def exact_scores(held: np.ndarray, queries: Queries, query: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Scores of pairs of a query and a row of ``held``, the impacts by document and word."""
    size = np.diff(queries.ends)[query]
    starts = np.cumsum(size) - size
    at = np.arange(size.sum()) + np.repeat(queries.ends[query] - starts, size)
    parts = queries.weight[at] * held[np.repeat(row, size), queries.term[at]]
    return np.add.reduceat(parts, starts) if len(parts) else np.zeros(0, np.int64)


def search_block(best: Best, queries: Queries, lookup: np.ndarray, doc: np.ndarray, sketch: np.ndarray,
                 held: np.ndarray, norm: np.ndarray, at_once: int = 16) -> int:
    """Offer a block of documents to ``best``; returns how many pairs were scored exactly."""
    most = np.where(sketch == MANY, FULL_IMPACT, impact(sketch.astype(np.int64), norm[:, None])).astype(float)
    bound = (most @ lookup).T * (1 + 1e-9)  # sums of doubles may be rounded down
    order = np.argsort(-bound, axis=1)
    scored = 0
    for first in range(0, len(doc), at_once):
        rows = order[:, first:first + at_once]
        query, place = np.nonzero(np.take_along_axis(bound, rows, 1) >= best.least()[:, None])
        if not len(query):
            break
        score = np.zeros(rows.shape, np.int64)
        score[query, place] = exact_scores(held, queries, query, rows[query, place])
        best.add(score, np.where(score > 0, doc[rows], NO_ID))
        scored += len(query)
    return scored


def search_task(queries: Queries, k: int, documents: int, words: int):
    """The worker function: the best documents of its part of the index for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        best, lookup, known = Best(len(queries.ends) - 1, k), queries.lookup(), pa.array(queries.vocabulary, pa.string())
        rows = max(1, min(2000, (8 << 20) // len(known)))
        for part in (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows)):
            norm = 25 + 75 * part["n"].to_numpy() * documents // words
            sizes = pc.list_value_length(part["terms"]).to_numpy()
            term = pc.fill_null(pc.index_in(part["terms"].flatten(), value_set=known), -1).to_numpy()
            ours = term >= 0
            row = np.repeat(np.arange(part.num_rows), sizes)[ours]
            held = np.zeros((part.num_rows, len(known)), np.int64)
            held[row, term[ours]] = impact(part["counts"].flatten().to_numpy()[ours].astype(np.int64), norm[row])
            sketch = np.frombuffer(b"".join(part["sketch"].to_pylist()), np.uint8).reshape(-1, CELLS)
            search_block(best, queries, lookup, pc.fill_null(part["doc_id"], NO_ID).to_numpy(), sketch, held, norm)
        item, place = np.nonzero(best.score)
        doc = best.doc[item, place]
        yield pa.RecordBatch.from_arrays(
            [pa.array(item.astype(np.int32)), pa.array(np.full(len(item), TaskContext.get().partitionId(), np.int32)),
             pa.array(doc, mask=doc == NO_ID), pa.array(best.score[item, place])], schema=HITS_ARROW)

    return run


def search(index: DataFrame, items: DataFrame, k: int = 10, *, id_col: str = "item_id", text_col: str = "text",
           items_at_once: int = 1000) -> DataFrame:
    """The ``k`` best documents of ``index`` for every item: ``item_id, rank`` (from 1), ``doc_id, score``.

    A document's score sums over the item's terms, repeats included, the term's weight
    times its impact there: the rarer the term and the more often it occurs for the
    document's length, the more. Documents that share no term with the item do not
    appear. Equal scores go by ascending ``doc_id``, missing ones last. ``index`` is read
    three times, so store it first. Items are looked up in blocks of ``items_at_once``.
    """
    spark = index.sparkSession
    documents, words = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    found = []
    texts = items.select(F.col(id_col), F.col(text_col).cast("string")).toLocalIterator()
    for block in batched(texts, items_at_once):
        asked = [Counter(t.decode() for t in terms((text or "").encode())) for _, text in block]
        df = document_counts(index, sorted(set().union(*asked)))
        number = {term: i for i, term in enumerate(df)}
        if not df:
            continue
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in df.items()}
        pairs = [[(number[t], weight[t] * n) for t, n in counts.items() if t in df] for counts in asked]
        term, weights = np.array(list(chain.from_iterable(pairs)), np.int64).reshape(-1, 2).T
        queries = Queries(list(df), term, weights, np.cumsum([0, *map(len, pairs)]))
        hits = index.mapInArrow(search_task(queries, k, documents, words), "item int, task int, doc_id long, score long")
        ids = spark.createDataFrame([(i, row[0]) for i, row in enumerate(block)],
                                    f"item int, item_id {items.schema[id_col].dataType.simpleString()}")
        found.append(best_hits(best_hits(hits, k, "item", F.floor(F.col("task") / 1000)), k, "item").join(F.broadcast(ids), "item"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.select("item_id", "rank", "doc_id", "score")


def best_hits(hits: DataFrame, k: int, *keys) -> DataFrame:
    """The ``k`` best rows per key, numbered by ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``search`` over ``docs`` with an index made for the occasion."""
    return search(stored(index_documents(docs), "search-index"), items, k)
