"""Token-id files compressed by Re-Pair grammars.

Documents are tokenised in a given order, by default that of their ids, and cut into shards. In every shard the most
frequent pairs of neighbouring ids are replaced by new symbols, again and again. A shard file
keeps the replacement rules and the number of ids that each new symbol expands to, so any
document, or any range of ids, can be decoded without decoding what precedes it.

File layout, little-endian: ``MAGIC``; five 64-bit counts (first new symbol, rules, documents,
symbols, bytes per symbol); rules (two 32-bit symbols each); expansion lengths (64-bit, one per
rule); document ids (64-bit) and a byte for each that is 0 where the id is null; the first symbol
of each document plus the end (64-bit); the symbols.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gelsift.llm.batches import text_blocks
from gelsift.llm.storage import open_store, write_once
from gelsift.session import output_dir, stored
from gelsift.sources.tables import read_table

MAGIC = b"REPAIR01"
END_ID = 1
SHARD_IDS = 4_000_000
#: A rule takes 16 bytes in a file and saves a symbol of two bytes or more wherever it is used.
MIN_REPEATS = 9
#: Least number of pairs that a round may replace.
ROUND_PAIRS = 1000
TOKENIZER_FILE = "word_bpe_49k.json"

_CACHED_WORDS = 1_000_000


_SPACE, _LETTER, _MARK, _OTHER = 0, 1, 2, 3
_SPACES = b" \t\n\r\x0b\x0c"
#: What each byte is to words: ASCII white space, letters in lower case, visible marks and digits, all else.
_KINDS = np.array(
    [
        _SPACE if c in _SPACES else _LETTER if chr(c) in string.ascii_lowercase else _MARK if 32 < c < 127 else _OTHER
        for c in range(256)
    ],
    np.uint8,
)


def _ignores_case_and_ends_at_letters(tokenizer: Tokenizer) -> bool:
    """Whether ASCII case makes no difference and no id spans a letter and the mark after it."""

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    marks = [c for c in string.printable if c in string.digits + string.punctuation]
    return ids(string.ascii_uppercase) == ids(string.ascii_lowercase) and all(
        ids(f"a{c}a") == ids("a") + ids(f"{c}a") for c in marks
    )


def _takes_letters_as_they_are(tokenizer: Tokenizer) -> bool:
    """Whether a word of lower-case ASCII letters reaches the tokenizer's model whole and unchanged."""
    word = string.ascii_lowercase
    normal = tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str(word) if tokenizer.pre_tokenizer else [(word, None)]
    return normal == word and [piece for piece, _ in pieces] == [word]


def _distinct_words(text: bytes, finer: bool) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Split ``text`` at ASCII white space, if ``finer`` also where a mark follows a lower-case letter.

    Returns the distinct words, which of them stands at each place, and where each place is in ``text``.
    """
    codes = np.frombuffer(text, np.uint8)
    kinds = _KINDS[codes]
    inside = kinds != _SPACE
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | ((kinds[:-1] == _LETTER) & (kinds[1:] == _MARK) if finer else False)
    offsets = np.append(np.flatnonzero(starts[inside]), np.count_nonzero(inside)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(codes[inside])]
    words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers).dictionary_encode()
    _, ends, letters = words.dictionary.buffers()
    letters = letters.to_pybytes() if letters else b""
    ends = np.frombuffer(ends, np.int32, len(words.dictionary) + 1).tolist()
    return [letters[a:b] for a, b in pairwise(ends)], words.indices.to_numpy(), np.flatnonzero(starts)


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> Callable[[list[bytes | None]], list[bytes]]:
    """Encode texts to 32-bit ids with a tokenizer that drops white space.

    Such a tokenizer gives a text the ids of its words one after the other, so each distinct
    word is encoded once and then looked up. Texts are split at ASCII white space. If the
    tokenizer allows it, they are also lower-cased and split where a mark or digit follows a
    letter, which leaves far fewer distinct words. Texts with combining marks stay as they are:
    a tokenizer may compose characters before it ignores case, and some exist only in lower case.
    The words stay known to later tasks of the same Python process.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = tokenizer.model
    finer, direct = _ignores_case_and_ends_at_letters(tokenizer), _takes_letters_as_they_are(tokenizer)
    # Tokens such as <|endoftext|> are looked for in the text as it stands.
    verbatim = [t.content.lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]
    # First bytes of U+0300 to U+037F, which hold all marks that compose with ASCII letters.
    as_it_stands = [b"\xcc", b"\xcd", *verbatim]
    known: dict[bytes, int] = {}  # place of a word's ids among the ends
    ids, ends = array("I"), array("q", [0])

    def learn(words: list[bytes]) -> None:
        plain = [w for w in words if direct and w.isalpha() and w.islower()]
        for word in plain:
            ids.extend([token.id for token in model.tokenize(word.decode())])
            ends.append(len(ids))
        others = [w for w in words if not (direct and w.isalpha() and w.islower())]
        for found in tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False):
            ids.extend(found.ids)
            ends.append(len(ids))
        known.update(zip(plain + others, range(len(known), len(ends) - 1), strict=True))

    def encode_alike(texts: list[bytes], finer: bool) -> list[bytes]:
        if len(known) > _CACHED_WORDS:
            known.clear()
            del ids[:], ends[1:]
        words, which, places = _distinct_words(b" ".join(texts), finer)
        learn([w for w in words if w not in known])
        which = np.fromiter(map(known.__getitem__, words), np.int64, len(words))[which]
        word_ends = np.frombuffer(ends, np.int64)
        sizes = np.diff(word_ends)[which]
        after = np.cumsum(sizes)
        found = np.frombuffer(ids, np.uint32)[np.repeat(word_ends[which + 1] - after, sizes) + np.arange(sizes.sum())].tobytes()
        texts_end = np.searchsorted(places, np.cumsum([len(t) + 1 for t in texts]))
        return [found[4 * a : 4 * b] for a, b in pairwise([0, *np.append(0, after)[texts_end].tolist()])]

    def encode(texts: list[bytes | None]) -> list[bytes]:
        lower = [(t or b"").lower() for t in texts]
        split = [finer and not any(mark in t for mark in as_it_stands) for t in lower]
        finely = iter(encode_alike([t for t, s in zip(lower, split, strict=True) if s], True))
        whole = iter(encode_alike([t or b"" for t, s in zip(texts, split, strict=True) if not s], False))
        return [next(finely if s else whole) for s in split]

    return encode


def _frequent_pairs(symbols: np.ndarray, last: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions where one of the most frequent pairs starts, all pairs, and the pair at each position.

    No pair starts at a ``last`` symbol.
    """
    left, right = symbols[:-1], symbols[1:]
    slot = (left * np.uint32(2654435761) ^ right * np.uint32(2246822519)) >> np.uint32(12)
    full = np.bincount(slot, minlength=1 << 20) >= MIN_REPEATS
    at = np.flatnonzero(full[slot] & ~last[:-1])
    keys = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
    pairs, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    chosen = np.zeros(len(pairs), bool)
    chosen[np.argsort(-counts, kind="stable")[:most]] = True
    kept = (chosen & (counts >= MIN_REPEATS))[which]
    return at[kept], pairs, which[kept]


def compress(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Re-Pair of documents of ``sizes`` ids: returns (symbols, starts, rules, first new symbol).

    A round counts all neighbouring pairs and replaces the frequent ones together, from left to
    right; it may use up half of the new symbols that are left. The last round leaves no pair that
    pays for its rule, or no new symbol. No pair reaches over the end of a document; ``starts`` has
    the first symbol of each and the end. New symbols stop at 65,536 while the ids fit below it,
    which keeps a symbol in two bytes.
    """
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(ids), bool)
    last[np.cumsum(sizes) - 1] = True
    first = int(symbols.max(initial=0)) + 1
    room = 65_536 - first if first < 65_536 else 65_536
    rules = np.zeros((0, 2), np.uint32)
    while left := room - len(rules):
        at, pairs, which = _frequent_pairs(symbols, last, min(max(left // 2, ROUND_PAIRS), left))
        if not len(at):
            break
        # In a run of overlapping pairs, as in "a a a a", every other one is replaced.
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        run = np.repeat(starts, np.diff(starts, append=len(at)))
        replaced = (np.arange(len(at)) - run) % 2 == 0
        at, which = at[replaced], which[replaced]
        present = np.bincount(which, minlength=len(pairs)) > 0
        used, number = pairs[present], np.cumsum(present) - 1
        symbols[at], last[at] = first + len(rules) + number[which], last[at + 1]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, last = symbols[kept], last[kept]
        pair = np.stack([used >> np.uint64(32), used & np.uint64(0xFFFFFFFF)], axis=1)
        rules = np.concatenate([rules, pair.astype(np.uint32)])
    return symbols, np.concatenate([[0], np.flatnonzero(last) + 1]), rules, first


def expand(symbols: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """Undo ``compress`` for any run of symbols."""
    symbols = symbols.astype(np.uint32)
    while len(new := np.flatnonzero(symbols >= first)):
        pair = rules[symbols[new] - first]
        symbols = np.repeat(symbols, np.where(symbols >= first, 2, 1))
        new = new + np.arange(len(new))
        symbols[new], symbols[new + 1] = pair[:, 0], pair[:, 1]
    return symbols


def expansion_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """Number of ids that each rule's symbol stands for; rules only use earlier rules."""
    lengths = np.ones(len(rules), np.int64)
    while True:
        sides = [np.where(s >= first, lengths[np.maximum(s.astype(np.int64) - first, 0)], 1) for s in rules.T]
        after = sides[0] + sides[1] if len(rules) else lengths
        if (after == lengths).all():
            return lengths
        lengths = after


def shard_bytes(doc_ids: list[int | None], sizes: list[int], ids: np.ndarray) -> bytes:
    """One shard file of documents of ``sizes`` ids (at least one each), joined in ``ids``."""
    symbols, starts, rules, first = compress(ids, np.array(sizes))
    width = 2 if first + len(rules) <= 65_536 else 4
    return b"".join(
        [
            MAGIC,
            struct.pack("<5q", first, len(rules), len(doc_ids), len(symbols), width),
            rules.astype("<u4").tobytes(),
            expansion_lengths(rules, first).astype("<i8").tobytes(),
            np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
            bytes(d is not None for d in doc_ids),
            starts.astype("<i8").tobytes(),
            symbols.astype(f"<u{width}").tobytes(),
        ]
    )


class TokenShard:
    """Random access to the documents of one shard file."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a Re-Pair token file")
        self.first, rules, docs, symbols, width = struct.unpack_from("<5q", data, 8)
        at = 48

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, n, at)
            at += out.nbytes
            return out

        self.rules = take("<u4", 2 * rules).reshape(-1, 2)
        self.lengths = take("<i8", rules)
        ids, known = take("<i8", docs), take("u1", docs)
        self.doc_ids = [int(i) if k else None for i, k in zip(ids, known, strict=True)]
        self.starts = take("<i8", docs + 1)
        self.symbols = take(f"<u{width}", symbols)

    def _sizes(self, symbols: np.ndarray) -> np.ndarray:
        """Number of ids that each symbol stands for."""
        sizes, new = np.ones(len(symbols), np.int64), symbols >= self.first
        sizes[new] = self.lengths[symbols[new].astype(np.int64) - self.first]
        return sizes

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents, one after the other, and where each one starts, with the end."""
        starts = np.append(0, np.cumsum(self._sizes(self.symbols)))[self.starts]
        return expand(self.symbols, self.rules, self.first), starts

    def document(self, index: int) -> np.ndarray:
        """All ids of the document at ``index``, its end id included."""
        return expand(self.symbols[self.starts[index] : self.starts[index + 1]], self.rules, self.first)

    def tokens(self, index: int, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of a document; only symbols that reach into them are expanded."""
        symbols = self.symbols[self.starts[index] : self.starts[index + 1]]
        ends = np.cumsum(self._sizes(symbols))
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        before = int(ends[a - 1]) if a else 0
        return expand(symbols[a:b], self.rules, self.first)[start - before : stop - before]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int = END_ID,
    shard_ids: int = SHARD_IDS,
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) into shard files in ``folder``, in ascending order of the columns ``order``.

    Returns the list of shards: part, seq (their order), file, start (ids in all shards before),
    n_ids. A null text is an empty one; nulls in ``order`` come first. In the default order,
    repeated ids stay next to each other. ``end_id`` closes every document. A shard holds whole
    documents, about ``shard_ids`` ids.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seq, total = word_encoder(source.value), TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], "<u4").tobytes()
        doc_ids: list[int | None] = []
        held: list[bytes] = []
        sizes: list[int] = []

        def shard() -> pa.RecordBatch:
            name, store, path = write_once(folder, ".repair")
            ids = np.frombuffer(b"".join(held), "<u4")
            with store.open_output_stream(path, compression=None) as out:
                out.write(shard_bytes(doc_ids, sizes, ids))
            return pa.RecordBatch.from_pylist([{"part": part, "seq": seq, "file": name, "n_ids": len(ids)}])

        # Words new to a block of texts are encoded in one call.
        for block in text_blocks(batches, 1):
            encoded = encode(block[1].cast(pa.binary()).to_pylist())
            for doc_id, ids in zip(block[0].to_pylist(), encoded, strict=True):
                doc_ids.append(doc_id)
                held += [ids, end]
                sizes.append(len(held[-2]) // 4 + 1)
                total += sizes[-1]
                if total >= shard_ids:
                    yield shard()
                    doc_ids, held, sizes, total, seq = [], [], [], 0, seq + 1
        if doc_ids:
            yield shard()

    rows = docs.select(F.col("doc_id").cast("long"), "text", *[c for c in order if c not in ("doc_id", "text")])
    # The number is given, or Spark would merge small partitions that take long to encode.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order).select("doc_id", "text")
    shards = stored(rows.mapInArrow(write, "part long, seq long, file string, n_ids long"), "token-shards")
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Decode the listed shard files: doc_id, start, n_tokens and ids_crc32 of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for name, start in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                with store.open_input_stream(f"{path}/{name}", compression=None) as f:
                    shard = TokenShard(f.read())
                ids, starts = shard.documents()
                data, bounds = memoryview(ids.astype("<u4").tobytes()), pairwise((4 * starts).tolist())
                columns = {
                    "doc_id": pa.array(shard.doc_ids, pa.int64()),
                    "start": pa.array(start + starts[:-1]),
                    "n_tokens": pa.array(np.diff(starts)),
                    "ids_crc32": pa.array([zlib.crc32(data[a:b]) for a, b in bounds], pa.int64()),
                }
                yield pa.record_batch(list(columns.values()), list(columns))

    tasks = max(1, min(shards.count(), 16 * shards.sparkSession.sparkContext.defaultParallelism))
    return (
        shards.select("file", "start")
        .repartition(tasks)
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def tokenize_to_files(
    docs: DataFrame, tokenizer_path: str | None = None, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Write ``docs`` to token files in the shared folder, in ``order``, and return what the files hold.

    ``tokenizer_path`` defaults to the word tokenizer in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    folder = output_dir(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder, tokenizer_json, order=order), folder)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token positions, counts and checksums of all ``documents``, read back from token files."""
    return tokenize_to_files(read_table(spark, root, "documents"))
