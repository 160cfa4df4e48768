"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as the bit counts of its 2-bit segments. Flipping one bit changes one
count by one, so the Manhattan distance of two count vectors never exceeds the number of
differing bits. That makes a range join on a grid of count vectors lossless: if the segments are
dealt into ``bits + k`` blocks, two fingerprints within ``bits`` differ in at most ``bits``
blocks and so share a cell in at least one of the grids over ``k`` blocks. Cell mates are
compared by Manhattan distance first, then bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gelsift.llm.components import connected_components
from gelsift.session import stored
from gelsift.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Most fingerprints of one cell that one block holds; fuller cells are compared block by block.
CELL_BLOCK = 1024

_ODD_BITS = 0x5555555555555555
_BYTE_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text over its word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    n = min(shingle_words, len(words))
    starts = (ends - size)[: len(words) - n + 1].tolist()
    shingles = [line[a:b] for a, b in zip(starts, ends[n - 1 :].tolist(), strict=True)]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64, len(shingles))
    # Eight bits are counted at once, one in each byte of a sum over at most 255 hashes.
    rows = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    rows[: len(hashes)] = hashes
    rows = rows.reshape(-1, 255)
    counts = [
        ((rows >> np.uint64(bit)) & _BYTE_LANES).sum(axis=1).view(np.uint8).reshape(-1, 8).sum(axis=0)
        for bit in range(8)
    ]
    majority = np.array(counts).T.ravel() * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every document; ``fp`` is the 64-bit fingerprint as a signed integer."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = [fingerprint(t, shingle_words) for t in b.column("text").cast(pa.binary()).to_pylist()]
            yield pa.record_batch([b.column("doc_id"), pa.array(fp, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, fp long")


def _unary_counts(x):
    """Bit counts of all 2-bit segments, each in unary, so that XOR counts Manhattan distance."""
    y = (x >> 1) & _ODD_BITS
    x = x & _ODD_BITS
    return (x | y) | ((x & y) << 1)


def grid_masks(max_bits: int, shared: int) -> list[int]:
    """One mask per grid: the segments of ``shared`` out of ``max_bits + shared`` blocks."""
    blocks = [0] * (max_bits + shared)
    for segment in range(32):
        blocks[segment * len(blocks) // 32] |= 3 << (2 * segment)
    masks = [sum(chosen) for chosen in combinations(blocks, shared)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links to one link from each node to the smallest node that it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        for end in (root[a], root[b], a, b):
            np.minimum.at(after, end, low)
        after = after[after]
        if (after == root).all():
            break
        root = after
    child = root != np.arange(len(nodes))
    return nodes[child], nodes[root[child]]


def _cell_links(cell: np.ndarray, fp: np.ndarray, node: np.ndarray, max_bits: int):
    """Links between neighbours of equal ``cell`` in rows sorted by cell, reduced to a forest."""
    counts = _unary_counts(fp)
    found: list[np.ndarray] = []
    held = 0
    at, step = np.arange(len(cell) - 1), 1
    while len(at):
        at = at[at + step < len(cell)]
        at = at[cell[at] == cell[at + step]]
        near = at[np.bitwise_count(counts[at] ^ counts[at + step]) <= max_bits]
        near = near[np.bitwise_count(fp[near] ^ fp[near + step]) <= max_bits]
        if len(near):
            found.append(np.stack([node[near], node[near + step]]))
            held += len(near)
        if held > 1_000_000:
            found = [np.stack(forest(*np.concatenate(found, axis=1)))]
            held = 0
        step += 1
    return forest(*np.concatenate(found, axis=1)) if found else (node[:0], node[:0])


def _link_cells(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        rows = 0

        def links(part: np.ndarray) -> pa.RecordBatch:
            a, b = _cell_links(part[0], part[1].view(np.uint64), part[2], max_bits)
            return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            kept.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
            rows += batch.num_rows
            last = kept[-1][0]
            if rows < 50_000 or last[0] == last[-1]:
                continue
            part = np.concatenate(kept, axis=1)
            cut = np.flatnonzero(part[0] != part[0, -1])[-1] + 1
            yield links(part[:, :cut])
            kept, rows = [part[:, cut:]], part.shape[1] - cut
        if rows:
            yield links(np.concatenate(kept, axis=1))

    return run


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, shared: int | None = None) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row per distinct fingerprint: ``fp`` and an integer ``node`` that stands
    for it. Inside a cell only a spanning forest is returned, never all pairs of a group, so a
    large group of near copies gives about as many links as it has members. ``shared`` blocks
    make up a grid; more of them make smaller cells and more grids. By default their number
    follows the number of fingerprints; the links found connect the same groups either way.
    """
    if shared is None:
        n = prints.count()
        shared = 2 + (n > 1 << 24) + (n > 1 << 28)
    x = F.col("fp")
    y = F.shiftright(x, 1).bitwiseAND(F.lit(_ODD_BITS))
    x = x.bitwiseAND(F.lit(_ODD_BITS))
    counts = x.bitwiseOR(y).bitwiseOR(F.shiftleft(x.bitwiseAND(y), 1))
    cells = F.array(
        *[
            F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(mask)))
            for i, mask in enumerate(grid_masks(max_bits, shared))
        ]
    )
    keyed = prints.select(F.explode(cells).alias("cell"), "fp", "node")
    full = stored(
        keyed.groupBy("cell")
        .agg(F.ceil(F.count(F.lit(1)) / CELL_BLOCK).cast("int").alias("blocks"))
        .where("blocks > 1"),
        "full-cells",
    )
    # A full cell is dealt into blocks, and each pair of blocks is compared as a cell of its own.
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda i: F.xxhash64("cell", F.least(i, own), F.greatest(i, own)),
    )
    split = keyed.join(full, "cell", "left").select(
        F.explode(F.when(F.col("blocks").isNull(), F.array("cell")).otherwise(others)).alias("cell"),
        "fp",
        "node",
    )
    return (
        split.repartition("cell").sortWithinPartitions("cell").mapInArrow(_link_cells(max_bits), "a long, b long")
    )


def simhash_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns doc_id,
    fingerprint (16 hex digits) and component_id, the smallest doc_id of the group. Null and
    empty texts, and texts of white space, have fingerprint zero. Repeated rows are returned as
    often as they occur. A document without an id takes the group of an equal fingerprint, or
    null if no document with an id has it, and links no others. An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(
        prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints"
    )
    roots = connected_components(near_links(distinct, max_bits))
    groups = stored(
        distinct.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id")), "groups"
    )
    return prints.join(groups, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the document with the smallest id of every group; documents without an id stay."""
    groups = simhash_groups(docs, shingle_words, max_bits)
    copies = groups.where("component_id < doc_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def document_simhash(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate groups of all ``documents``."""
    return simhash_groups(read_table(spark, root, "documents"))
