"""Best-fit packing of tokenised documents into training sequences of fixed length.

Best-fit decreasing takes pieces from long to short and puts each into the open sequence with the
least room that still holds it. Which piece of a length goes where makes no difference, so the plan
is made from the number of pieces of each length: sequences with equal room are runs in the leaves
of a segment tree over the remaining room, which finds the tightest in logarithmic time and fills a
whole run at once. The plan's size depends on the sequence length only, not on the number of
documents. Pieces are then numbered within their length by the tasks that hold them, and
each looks up its place.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gelsift.llm.batches import text_blocks
from gelsift.llm.token_files import TOKENIZER_FILE, word_encoder
from gelsift.session import stored
from gelsift.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0


@dataclass(frozen=True)
class Placement:
    """Where the pieces of one ``length`` go, from the one numbered ``first`` up to the next placement.

    ``each`` of them go into every sequence from ``sequence`` on, the first at ``offset``.
    """

    length: int
    first: int
    sequence: int
    each: int
    offset: int


class OpenSequences:
    """Runs of sequences by remaining room, in a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any_open = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]

    def _update(self, room: int) -> None:
        node = room + self.leaves
        self.any_open[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.any_open[node] = self.any_open[2 * node] or self.any_open[2 * node + 1]

    def put(self, room: int, first: int, n: int) -> None:
        """Open the sequences ``first`` to ``first + n``; those without room are closed."""
        if room and n:
            self.runs[room].append((first, n))
            self._update(room)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove a run with the least room of at least ``length``: room, first sequence, their number."""
        node = length + self.leaves
        while not self.any_open[node]:
            while node & 1:  # right children have nothing larger beside them
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any_open[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, n = self.runs[room].pop()
        self._update(room)
        return room, first, n


def best_fit_decreasing(pieces: Mapping[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Placement]:
    """Plan ``pieces``, the number of pieces of each length from 1 to ``capacity``, by length and number."""
    open_sequences, sequences, plan = OpenSequences(capacity), 0, []
    for length in sorted(pieces, reverse=True):
        placed = 0
        while left := pieces[length] - placed:
            room, first, n = open_sequences.take(length) or (capacity, sequences, -(-left // (capacity // length)))
            sequences = max(sequences, first + n)
            each = room // length
            full = min(n, left // each)
            plan.append(Placement(length, placed, first, each, capacity - room))
            open_sequences.put(room - each * length, first, full)
            placed += full * each
            if full < n:
                rest = pieces[length] - placed
                open_sequences.put(room - rest * length, first + full, 1)
                open_sequences.put(room, first + full + 1, n - full - 1)
                placed += rest
    return sorted(plan, key=lambda p: (p.length, p.first))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (length from 1 to ``capacity``, any other columns).

    Pieces of a sequence follow each other from offset 0 without gaps. Repeated rows are pieces of
    their own. An empty table gives an empty result.
    """
    names = pieces.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch[names.index("length")].to_numpy(zero_copy_only=False)
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=capacity + 1)
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
            nth += seen[length]
            seen += counts
            columns = [pa.StructArray.from_arrays(batch.columns, names), pa.array(np.full(len(nth), part)), pa.array(nth)]
            yield pa.record_batch(columns, ["piece", "part", "nth"])

    row = f"piece {pieces.schema.simpleString()}, part long, nth long"
    numbered = stored(pieces.mapInArrow(number, row), "numbered-pieces")
    counts = numbered.groupBy("part", F.col("piece.length").alias("length")).agg(F.count("*").alias("n"))
    counts = stored(counts, "piece-counts")
    totals = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # at most one row for each length
    plan = best_fit_decreasing({r.length: r.n for r in totals}, capacity)
    sent = pieces.sparkSession.sparkContext.broadcast(
        np.array([(p.length, p.first, p.sequence, p.each, p.offset) for p in plan], np.int64).reshape(-1, 5)
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, sequences, each, offsets = sent.value.T
        # Lengths and numbers in one ascending key; no length has more pieces than the widest gap.
        gap = int(firsts.max(initial=0)) + 1
        keys = lengths * gap + firsts
        for batch in batches:
            length = batch[0].field("length").to_numpy(zero_copy_only=False).astype(np.int64)
            nth = batch[1].to_numpy()
            at = np.searchsorted(keys, length * gap + np.minimum(nth, gap - 1), "right") - 1
            full, within = np.divmod(nth - firsts[at], each[at])
            columns = [*batch[0].flatten(), pa.array(sequences[at] + full), pa.array(offsets[at] + within * length)]
            yield pa.record_batch(columns, [*names, "sequence_id", "offset"])

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    starts = counts.select(F.col("part").alias("p"), F.col("length").alias("l"), before.alias("start"))
    rows = numbered.join(starts, (F.col("part") == F.col("p")) & (F.col("piece.length") == F.col("l")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return rows.select("piece", (F.col("nth") + F.col("start")).alias("nth")).mapInArrow(
        place, f"{schema}, sequence_id long, offset long"
    )


def token_pieces(
    docs: DataFrame, tokenizer_json: str, end_id: int = END_ID, most: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut what is longer than ``most`` ids into pieces.

    Returns doc_id, piece (from 0), start (ids of the document before it) and ids (32-bit, little-endian).
    ``end_id`` closes every document, so a null or empty text is one piece of one id.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(source.value), np.array([end_id], "<u4").tobytes()
        for block in text_blocks(batches, 1):
            rows = []
            encoded = encode(block[1].cast(pa.binary()).to_pylist())
            for doc_id, ids in zip(block[0].to_pylist(), encoded, strict=True):
                ids += end
                rows += [(doc_id, i // most // 4, i // 4, ids[i : i + 4 * most]) for i in range(0, len(ids), 4 * most)]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.record_batch(columns, ["doc_id", "piece", "start", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, ids binary")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """Join packed pieces (sequence_id, offset, ids) into the training sequences: sequence_id, ids."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(in_order, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of ``documents`` in sequences of 2048 tokens, with a checksum of its ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        pieces = token_pieces(read_table(spark, root, "documents"), f.read())
    length = (F.length("ids") / 4).cast("long").alias("length")
    return pack(pieces.select("doc_id", "piece", "start", length, F.crc32("ids").alias("ids_crc32")))
