"""Find documents that contain benchmark items, also with a few edited words.

Windows of an item's size are embedded by random walks that turn edit distance into Hamming
distance: a walk writes down the word it stands on and moves on or stays, as a random bit for
this step and word decides. After an edit, two walks soon fall into step again. Samples of a few
steps are hashed, and a window that shares a hash with an item in any of several repetitions is a
candidate. The exact edit distance decides. Short items are looked up word by word instead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsift.llm.word_hash import word_hashes
from gelsift.session import stored
from gelsift.sources.tables import read_table

#: Edited words allowed, as a share of the item's words.
MAX_EDIT_SHARE = 0.2
#: Shorter items must occur unaltered: with an edited word, they are hardly told from other phrases.
MIN_WORDS = 8
REPETITIONS = 10
SAMPLED_STEPS = 2
#: Items that are compared with all documents in one pass.
ITEM_BLOCK = 20_000
#: Characters of documents that are embedded together.
CHARACTER_BLOCK = 2_000_000


def _equal_pairs(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes (into ``wanted``, into the sorted ``keys``) of all pairs of equal values."""
    low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
    hit = np.flatnonzero(high > low)
    count = (high - low)[hit]
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(hit, count), np.repeat(low[hit], count) + nth


def edits_within(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest words to insert, delete or replace to turn ``item`` into some part of ``text``."""
    place = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        step = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate([[i], step]) - place) + place
    return int(row.min())


@dataclass
class _Walk:
    """One repetition: moves by step and word, sampled steps, and the items by their hash."""

    moves: np.ndarray
    sampled: np.ndarray
    keys: np.ndarray
    items: np.ndarray

    def hashes(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        key = np.zeros(len(at), np.uint64)
        last = len(words) - 1
        for step, move in enumerate(self.moves):
            word = words[np.minimum(at, last)]
            if step in self.sampled:
                key = key * np.uint64(0x9E3779B97F4A7C15) + word.astype(np.uint64) + np.uint64(1)
            at = at + move[word]
        return key


class _SizeClass:
    """Items of about the same size, which share windows."""

    def __init__(self, items: dict[int, np.ndarray], vocabulary: int, rng: np.random.Generator):
        sizes = [len(w) for w in items.values()]
        self.shortest, longest = min(sizes), max(sizes)
        self.edits = int(MAX_EDIT_SHARE * longest)
        used = np.unique(np.concatenate(list(items.values())))
        self.number = np.zeros(vocabulary, np.int32)  # 0 stands for all words of no item
        self.number[used] = np.arange(1, len(used) + 1)
        order = np.array(list(items))
        joined = np.concatenate([np.append(self.number[w], np.zeros(longest, np.int32)) for w in items.values()])
        starts = np.cumsum([0] + [s + longest for s in sizes[:-1]])
        self.walks = []
        for _ in range(REPETITIONS):
            sampled = np.sort(rng.choice(2 * self.shortest, SAMPLED_STEPS, replace=False))
            moves = rng.integers(0, 2, (sampled[-1] + 1, len(used) + 1), np.int8)
            walk = _Walk(moves, sampled, np.zeros(0, np.uint64), order)
            keys = walk.hashes(joined, starts)
            by = np.argsort(keys, kind="stable")
            walk.keys, walk.items = keys[by], order[by]
            self.walks.append(walk)

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """(item, start) pairs, sorted, whose hashes agree in some repetition."""
        words = self.number[words]
        # A window with more foreign words than edits can't match; most of the text ends here.
        size = max(1, self.shortest - self.edits)
        foreign = np.concatenate([[0], np.cumsum(words == 0)])
        at = np.flatnonzero(foreign[size:] - foreign[:-size] <= self.edits)
        found = [np.zeros((0, 2), np.int64)]
        for walk in self.walks if len(at) else ():
            keys = walk.hashes(words, at)
            window, item = _equal_pairs(walk.keys, keys)
            found.append(np.stack([walk.items[item], at[window]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


class _ShortItems:
    """Items that must occur word for word, as a tree: a node stands for the words up to it."""

    def __init__(self, items: dict[int, np.ndarray]):
        self.levels = []  # the keys (node before, word) of all nodes, and the items that end at a node
        node = dict.fromkeys(items, 0)
        while node:
            depth = len(self.levels)
            key = {n: before << 32 | int(items[n][depth]) for n, before in node.items()}
            keys = np.unique(np.array(list(key.values()), np.int64))
            node = {n: int(np.searchsorted(keys, k)) for n, k in key.items()}
            ends = sorted((at, n) for n, at in node.items() if len(items[n]) == depth + 1)
            self.levels.append((keys, np.array(ends, np.int64).reshape(-1, 2)))
            node = {n: at for n, at in node.items() if len(items[n]) > depth + 1}

    def matches(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(items, starts) of all places where an item stands; ``words`` ends with a 0."""
        at, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        for depth, (keys, ends) in enumerate(self.levels):
            # A 0 is in no item, so no place reaches over the end of a text.
            key = node << 32 | words[at + depth]
            node = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            held = keys[node] == key
            at, node = at[held], node[held]
            place, end = _equal_pairs(ends[:, 0], node)
            yield ends[end, 1], at[place]


class ItemIndex:
    """Hashed embeddings of a block of items."""

    def __init__(self, items: list[tuple[int, str]], seed: int = 11):
        hashes, sizes = word_hashes([t for _, t in items])
        self.known = np.unique(hashes)
        numbers = np.split(np.searchsorted(self.known, hashes) + 1, np.cumsum(sizes)[:-1])
        self.items = [(i, ws) for (i, _), ws in zip(items, numbers, strict=True) if len(ws)]
        rng = np.random.default_rng(seed)
        classes: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        short = {n: ws for n, (_, ws) in enumerate(self.items) if len(ws) < MIN_WORDS}
        self.short = _ShortItems(short)
        for n, (_, ws) in enumerate(self.items):
            if n not in short:
                classes[int(np.log(len(ws)) / np.log(1.15))][n] = ws
        self.classes = [_SizeClass(c, len(self.known) + 1, rng) for c in classes.values()]

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int]]:
        """(index of the text, item_id, edits) for every text and item that it contains."""
        if not self.items:
            return
        hashes, sizes = word_hashes(texts)
        number = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        ends = np.cumsum(sizes + 1)
        words = np.zeros(ends[-1], np.int64)  # a 0 closes each text
        words[np.arange(len(hashes)) + np.repeat(np.arange(len(sizes)), sizes)] = np.where(
            self.known[number] == hashes, number + 1, 0
        )
        seen = np.zeros(len(self.known) + 1, bool)
        best: dict[tuple[int, int], int] = {}
        for n, start in self.short.matches(words):
            pairs = np.unique(np.stack([np.searchsorted(ends, start, "right"), n], axis=1), axis=0)
            best.update(dict.fromkeys(map(tuple, pairs.tolist()), 0))
        for size_class in self.classes:
            done = (-1, -1)
            for n, start in size_class.candidates(words).tolist():
                item = self.items[n][1]
                most = int(MAX_EDIT_SHARE * len(item))
                text = int(np.searchsorted(ends, start, "right"))
                pair = (text, n)
                if best.get(pair) == 0 or (n == done[0] and start <= done[1]):
                    continue
                first = ends[text - 1] if text else 0
                if start + len(item) < ends[text] and (words[start : start + len(item)] == item).all():
                    best[pair] = 0
                    continue
                window = words[max(first, start - most) : min(ends[text] - 1, start + len(item) + 2 * most)]
                # Words that the window lacks must have been edited.
                seen[window] = True
                held = np.count_nonzero(seen[item])
                seen[window] = False
                if held >= len(item) - most:
                    edits = edits_within(item, window)
                    if edits <= most:
                        best[pair] = min(edits, best.get(pair, edits))
                done = (n, min(start + most, int(ends[text]) - 1))
        for (text, n), edits in best.items():
            yield text, self.items[n][0], edits


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block: list[tuple[int, str]] = []
    for row in items.where("text is not null").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        if len(block) == ITEM_BLOCK:
            yield block
            block = []
    if block:
        yield block


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id and edits for every document that contains an item (item_id, text).

    Words are compared without case, punctuation and line breaks; in scripts without spaces,
    every character is a word. Up to a fifth of an item's words may be edited, but items of fewer
    than 8 words must occur unaltered. So an item of one common word is in most documents. Null
    texts and texts without words match nothing.
    An item found several times in a document gives one row, with the fewest edits found;
    repeated documents or items give repeated rows. Items are a stated list: they are compared
    with all documents in blocks, one pass over the documents for each.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, edits long"
    found = None
    for block in _item_blocks(items):
        index = spark.sparkContext.broadcast(ItemIndex(block))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            def matches(ids: list[int | None], texts: list[str | None]) -> pa.RecordBatch:
                rows = [(ids[t], item, edits) for t, item, edits in index.value.search(texts)]
                columns = [*zip(*rows, strict=True)] or [(), (), ()]
                return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits"])

            ids, texts, size = [], [], 0
            for b in batches:
                for doc_id, text in zip(b[0].to_pylist(), b[1].to_pylist(), strict=True):
                    ids.append(doc_id)
                    texts.append(text)
                    size += len(text or "")
                    if size >= CHARACTER_BLOCK:
                        yield matches(ids, texts)
                        ids, texts, size = [], [], 0
            if ids:
                yield matches(ids, texts)

        part = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema), "leaks")
        found = part if found is None else found.unionByName(part)
    return spark.createDataFrame([], schema) if found is None else found


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain none of the ``items``; documents without an id stay."""
    leaks = find_leaks(docs, items).select(F.col("doc_id").alias("leaking")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["leaking"], "left_anti")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` that contain items of ``benchmark``, with the items."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
