"""Ranked full-text search that mixes two ways to walk through inverted lists.

Documents are indexed in shards, only for terms that the queries use. Within a shard, a query first adds
up its short lists term at a time. The sums form one more list, with the largest sum as its bound.
Then this list and the long ones are merged document at a time: lists whose bounds together don't
reach the current k-th score are only looked up at documents that others bring, and skip the rest.

A term's weight in a document depends on how rare the term is, how often it occurs there and how
long the document is against the average. All scores are integers, so they don't depend on how
rows are spread over tasks.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gelsift.session import stored
from gelsift.sources.tables import read_table

TOP = 50
#: Bounds of a shard; it is closed when it reaches one of them.
SHARD_DOCS = 16_384
SHARD_POSTINGS = 2_000_000
#: Lists of at most this share of a shard's documents are added up first.
SHORT_SHARE = 1 / 32
#: Documents between two updates of the k-th score.
WINDOW_DOCS = 2048
#: Bytes of query text that are searched for in one pass over the documents.
BLOCK_BYTES = 8_000_000

_TERM_BYTES = string.ascii_letters.encode() + string.digits.encode() + bytes(range(128, 256))
_TERMS = bytes(c if c in _TERM_BYTES else 32 for c in range(256)).lower()
_SHARD = (
    "n_docs long, n_terms long, doc_ids array<long>, sizes array<long>, terms array<int>, lists array<int>,"
    " docs array<int>, counts array<int>"
)


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters in UTF-8, with only A-Z lower-cased."""
    return (text or b"").translate(_TERMS).split()


@dataclass
class _ShardBuilder:
    """Inverted lists of a run of documents for the terms numbered in ``numbers``."""

    numbers: dict[bytes, int]
    n_docs: int = 0
    n_terms: int = 0
    doc_ids: list[int | None] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    found: list[int] = field(default_factory=list)
    terms: list[int] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)

    def add(self, doc_id: int | None, text: bytes | None) -> None:
        terms = terms_of(text)
        self.n_docs += bool(terms)
        self.n_terms += len(terms)
        counts = Counter(terms)
        wanted = counts.keys() & self.numbers.keys()
        if wanted:
            self.doc_ids.append(doc_id)
            self.sizes.append(len(terms))
            self.found.append(len(wanted))
            self.terms += map(self.numbers.__getitem__, wanted)
            self.counts += map(counts.__getitem__, wanted)

    def full(self) -> bool:
        return len(self.doc_ids) >= SHARD_DOCS or len(self.terms) >= SHARD_POSTINGS

    def row(self) -> pa.RecordBatch:
        """The shard as one row; its documents ascend by id, nulls first."""
        order = sorted(range(len(self.doc_ids)), key=lambda i: (self.doc_ids[i] is not None, self.doc_ids[i] or 0))
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        docs, terms = np.repeat(place, self.found), np.array(self.terms, np.int32)
        by_term = np.lexsort((docs, terms))
        present, lists = np.unique(terms, return_counts=True)
        columns = {
            "n_docs": self.n_docs,
            "n_terms": self.n_terms,
            "doc_ids": [self.doc_ids[i] for i in order],
            "sizes": [self.sizes[i] for i in order],
            "terms": present,
            "lists": lists.astype(np.int32),
            "docs": docs[by_term],
            "counts": np.array(self.counts, np.int32)[by_term],
        }
        types = [pa.int64()] * 2 + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.int32())] * 4
        return pa.record_batch([pa.array([v], t) for v, t in zip(columns.values(), types, strict=True)], list(columns))


def _index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(numbers)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _ShardBuilder(sent.value)
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].cast(pa.binary()), strict=True):
                shard.add(doc_id, text.as_py())
                if shard.full():
                    yield shard.row()
                    shard = _ShardBuilder(sent.value)
        yield shard.row()

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, _SHARD), "search-index")


class Shard:
    """The lists of one shard with the score that every entry adds, and each list's largest."""

    def __init__(self, row: dict, weights: np.ndarray, n_docs: int, n_terms: int):
        self.doc_ids = row["doc_ids"]
        self.docs = np.array(row["docs"], np.int64)
        lists, terms = np.array(row["lists"], np.int64), np.array(row["terms"], np.int64)
        length = np.array([50 + 50 * n * n_docs // n_terms for n in row["sizes"]], np.int64)
        counts = np.array(row["counts"], np.int64)
        share = 1_000_000_000 * counts // (1000 * counts + 20 * length[self.docs])
        self.scores = np.repeat(weights[terms], lists) * share
        ends = np.cumsum(lists)
        self.span = dict(zip(terms.tolist(), zip((ends - lists).tolist(), ends.tolist(), strict=True), strict=True))

    def lists(self, terms: Iterable[int]) -> list[tuple[np.ndarray, np.ndarray]]:
        spans = [self.span[t] for t in terms if t in self.span]
        return [(self.docs[a:b], self.scores[a:b]) for a, b in spans]


def _summed(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add lists up term at a time: the documents that occur, ascending, and their sums."""
    docs = np.concatenate([d for d, _ in lists])
    order = np.argsort(docs, kind="stable")
    docs, scores = docs[order], np.concatenate([s for _, s in lists])[order]
    first = np.flatnonzero(np.diff(docs, prepend=-1))
    return docs[first], np.add.reduceat(scores, first)


def best_documents(
    lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, top: int, least: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` documents by summed score, ties to the earlier one, and their scores.

    ``lists`` holds ascending documents from 0 to ``n_docs`` with their scores. Documents below
    ``least`` (1 or more) are left out.
    """
    short = [entry for entry in lists if len(entry[0]) <= n_docs * SHORT_SHARE]
    merged = [entry for entry in lists if len(entry[0]) > n_docs * SHORT_SHARE]
    if short:
        sums = _summed(short)
        merged.append(sums)
        if len(sums[1]) >= top:  # the full scores are no smaller
            least = max(least, int(np.partition(sums[1], -top)[-top]))
    merged.sort(key=lambda entry: entry[1].max())
    bounds = np.cumsum([0] + [int(s.max()) for _, s in merged])
    best_docs, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, n_docs, WINDOW_DOCS):
        # Documents that stand only in the first ``looked_up`` lists can't reach the k-th score.
        looked_up = int(np.searchsorted(bounds, least)) - 1
        if looked_up == len(merged):
            break
        partial = np.zeros(WINDOW_DOCS, np.int64)
        for docs, scores in merged[looked_up:]:
            a, b = np.searchsorted(docs, (start, start + WINDOW_DOCS))
            partial[docs[a:b] - start] += scores[a:b]
        found = np.flatnonzero((partial > 0) & (partial + bounds[looked_up] >= least))
        totals = partial[found]
        for i in range(looked_up - 1, -1, -1):
            docs, scores = merged[i]
            at = np.minimum(np.searchsorted(docs, found + start), len(docs) - 1)
            totals = totals + np.where(docs[at] == found + start, scores[at], 0)
            reach = totals + bounds[i] >= least
            found, totals = found[reach], totals[reach]
        best_docs, best = np.concatenate([best_docs, found + start]), np.concatenate([best, totals])
        order = np.argsort(-best, kind="stable")[:top]
        best_docs, best = best_docs[order], best[order]
        if len(best) == top:
            least = max(least, int(best[-1]))
    kept = best >= least
    return best_docs[kept], best[kept]


def _weights(shards: DataFrame, n_numbers: int, n_docs: int) -> np.ndarray:
    """Weight of each numbered term by the share of documents that hold it."""
    entries = shards.select(F.inline(F.arrays_zip("terms", "lists"))).groupBy("terms").agg(F.sum("lists").alias("df"))
    weights = np.zeros(n_numbers, np.int64)
    for row in entries.collect():  # at most one row for each term of the queries
        weights[row.terms] = floor(1000 * log((2 * n_docs + 2) / (2 * row.df + 1)))
    return weights


def _search(docs: DataFrame, items: list[tuple[int | None, set[bytes]]], top: int) -> DataFrame:
    """Best documents of one block of items."""
    numbers = {t: i for i, t in enumerate(sorted(set().union(*[terms for _, terms in items])))}
    shards = _index(docs, numbers)
    n_docs, n_terms = shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    weights = _weights(shards, len(numbers), n_docs or 0)
    queries = [(item, [n for t in terms if weights[n := numbers[t]]]) for item, terms in items]
    sent = docs.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = sent.value
        best: list[list[tuple[int, bool, int]]] = [[] for _ in queries]
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard(batch.slice(row, 1).to_pylist()[0], weights, n_docs, n_terms)
                for q, (_, terms) in enumerate(queries):
                    least = -best[q][-1][0] if len(best[q]) == top else 1
                    lists = shard.lists(terms)
                    if not lists:
                        continue
                    found, scores = best_documents(lists, len(shard.doc_ids), top, least)
                    ids = [shard.doc_ids[d] for d in found.tolist()]
                    new = [(-s, i is not None, i or 0) for s, i in zip(scores.tolist(), ids, strict=True)]
                    best[q] = sorted(best[q] + new)[:top]
        rows = [(q, queries[q][0], i if known else None, -s) for q, found in enumerate(best) for s, known, i in found]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query", "item_id", "doc_id", "score"])

    found = shards.where(F.size("doc_ids") > 0).mapInArrow(search, "query long, item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, set[bytes]]]]:
    block, held = [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        text = (row.text or "").encode()
        if block and held + len(text) > BLOCK_BYTES:
            yield block
            block, held = [], 0
        block.append((row.item_id, set(terms_of(text))))
        held += len(text)
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """Find the ``top`` highest-scoring ``docs`` (doc_id, text) of each item (item_id, text).

    Returns item_id, rank (from 1, ties to the smaller doc_id), doc_id and score, which is above 0.
    Fewer rows return if fewer documents share a weighty term with the item. Null and empty texts
    have no terms: such items find nothing and such documents are never found. Rows with repeated
    ids are items or documents of their own. Empty tables give an empty result.

    Items are searched for in blocks of ``BLOCK_BYTES`` of text, each in one pass over ``docs``.
    """
    blocks = [stored(_search(docs, block, top), "ranked") for block in _blocks(items)]
    if not blocks:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, blocks)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best-matching ``documents`` of every ``benchmark`` item."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
