"""Allow and block rules for URLs, tested with Bloom filter cascades.

A rule is a host and a path prefix, written ``host/path``. It fits the host and its subdomains.
Every URL gives the keys of all rules that could fit it. A cascade answers exactly which of those
keys are listed, although it holds only a few bits a key: its first Bloom filter encodes the
listed keys, the second the corpus's keys that the first takes for listed, the third the listed
keys that the second wrongly catches, and so on until a filter makes no error. Since the false
positives are gathered over all keys of the corpus, no URL needs a join with the rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gelsift.session import stored
from gelsift.sources.tables import read_table

BITS_PER_KEY = 12
HASHES = 8
#: Largest filter that is sent to the executors, in bits (128 MB). Longer lists are joined.
MAX_FILTER_BITS = 1 << 30

#: Example policy: language sections that a corpus of English pages leaves out.
LANGUAGE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def rule_keys(host: str, path: str, lengths: list[int], longest_host: int) -> list[str]:
    """Keys of all rules that could fit, the longest first.

    ``lengths`` are those of rule paths; no rule's host is longer than ``longest_host``.
    """
    hosts, at = [host] if len(host) <= longest_host else [], len(host) - longest_host - 1
    while (at := host.find(".", max(at, 0)) + 1) > 0:
        hosts.append(host[at:])
    keys = [(len(h) + n, len(h), h + path[:n]) for h in hosts if h for n in lengths if n <= len(path)]
    return [k for _, _, k in sorted(keys, reverse=True)]


def _positions(keys: list[str], bits: int, level: int) -> np.ndarray:
    """Bit positions of each key, one row a key; every level hashes anew."""
    h = np.fromiter((xxh64_intdigest(k.encode(), level) for k in keys), np.uint64, len(keys))
    first, step = h & np.uint64(0xFFFFFFFF), h >> np.uint64(32) | np.uint64(1)
    return (first[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(bits)


@dataclass
class Cascade:
    """Bloom filters of alternating meaning; exact for the keys it was built over."""

    levels: list[np.ndarray]

    def __contains__(self, key: str) -> bool:
        return bool(self.listed([key])[0])

    def listed(self, keys: list[str]) -> np.ndarray:
        out = np.zeros(len(keys), bool)
        open_ = np.arange(len(keys))
        for level, words in enumerate(self.levels):
            hit = _hits([keys[i] for i in open_], words, level)
            out[open_[~hit]] = level % 2 == 1
            open_ = open_[hit]
        out[open_] = len(self.levels) % 2 == 1
        return out


def _hits(keys: list[str], words: np.ndarray, level: int) -> np.ndarray:
    at = _positions(keys, 64 * len(words), level)
    return ((words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)


def _bloom(keys: DataFrame, count: int, level: int) -> np.ndarray:
    """Bloom filter of ``keys``; executors merge the bits, the driver gets the finished words."""
    size = -(-max(count, 1) * BITS_PER_KEY // 64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = _positions(b[0].to_pylist(), 64 * size, level).ravel()
            bit = (np.uint64(1) << (at & np.uint64(63))).view(np.int64)
            yield pa.record_batch([pa.array((at >> np.uint64(6)).view(np.int64)), pa.array(bit)], ["word", "bit"])

    words = np.zeros(size, np.int64)
    merged = keys.mapInArrow(place, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits"))
    for row in merged.toLocalIterator():
        words[row.word] = row.bits
    return words.view(np.uint64)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Cascade that tells the ``listed`` keys from all others in ``universe`` (one column, key)."""
    inside, outside = listed.distinct(), listed
    levels: list[np.ndarray] = []
    while count := inside.count():
        words = _bloom(inside, count, len(levels))

        def caught(batches, words=words, level=len(levels)) -> Iterator[pa.RecordBatch]:
            for b in batches:
                yield b.filter(pa.array(_hits(b[0].to_pylist(), words, level)))

        if not levels:  # only keys that the first filter catches are left to be joined
            outside = universe.mapInArrow(caught, "key string").join(listed, "key", "left_anti").distinct()
        else:
            outside = outside.mapInArrow(caught, "key string")
        levels.append(words)
        inside, outside = stored(outside, "false-positives"), inside
    return Cascade(levels)


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` has ``rule`` (``host/path``) and
    ``verdict`` (allow or block). Returns page_id, host, path, rule and verdict for every row.
    Where no rule fits, rule is null and verdict is ``default``. A null URL, or one without
    ``://``, has an empty host and path and fits no rule. Of rules equal in length the one with
    the longer host wins. A rule listed with both verdicts blocks. Rules without a host or a
    verdict are ignored. An empty table gives no rows.
    """
    spark = pages.sparkSession
    host = F.lower(F.substring_index("rule", "/", 1))
    path = F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)")
    rules = stored(
        rules.where("rule is not null and verdict in ('allow', 'block')")
        .groupBy(F.concat(host, path).alias("key"), F.length(path).alias("length"))
        .agg(F.max("verdict").alias("verdict")),
        "rules",
    )
    lengths = sorted(r.length for r in rules.select("length").distinct().collect())
    longest = rules.agg(F.max(F.length("key") - F.col("length"))).first()[0] or 0
    urls = pages.select("page_id", "url")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = {k for url in b[0].to_pylist() for k in rule_keys(*split_url(url), lengths, longest)}
            yield pa.record_batch([pa.array(found, pa.string())], ["key"])

    universe = urls.select("url").mapInArrow(keys, "key string")
    if rules.count() * BITS_PER_KEY > MAX_FILTER_BITS:
        return _join_rules(urls, rules, lengths, longest, default)
    cascades = [
        (verdict, build_cascade(rules.where(F.col("verdict") == verdict).select("key"), universe))
        for verdict in ("allow", "block")
    ]
    shared = spark.sparkContext.broadcast(cascades)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts = [split_url(url) for url in b[1].to_pylist()]
            own = [rule_keys(h, p, lengths, longest) for h, p in parts]
            flat = [k for ks in own for k in ks]
            page = np.repeat(np.arange(len(own)), [len(ks) for ks in own])
            rule: list[str | None] = [None] * len(own)
            verdict = [default] * len(own)
            listed = {name: c.listed(flat) for name, c in shared.value}
            for i in np.flatnonzero(listed["allow"] | listed["block"])[::-1]:
                rule[page[i]] = flat[i]
                verdict[page[i]] = "block" if listed["block"][i] else "allow"
            hosts, paths = zip(*parts, strict=True) if parts else ((), ())
            yield pa.record_batch(
                [b[0], *(pa.array(c, pa.string()) for c in (hosts, paths, rule, verdict))],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    kind = urls.schema["page_id"].dataType.simpleString()
    return urls.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def _join_rules(urls: DataFrame, rules: DataFrame, lengths: list[int], longest: int, default: str) -> DataFrame:
    """The same result by a join, for lists whose filters are too large to send to executors."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts = [split_url(url) for url in b.column("url").to_pylist()]
            columns = [*zip(*parts, strict=True)] or [(), ()]
            found = [rule_keys(h, p, lengths, longest) for h, p in parts]
            yield pa.record_batch(
                [*b.columns, *(pa.array(c, pa.string()) for c in columns), pa.array(found, pa.list_(pa.string()))],
                [*b.schema.names, "host", "path", "keys"],
            )

    kind = urls.schema["page_id"].dataType.simpleString()
    rows = urls.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        candidates, f"page_id {kind}, url string, row long, host string, path string, keys array<string>"
    )
    rows = stored(rows, "url-keys")
    best = (
        rows.select("row", F.posexplode("keys").alias("rank", "key"))
        .join(rules, "key")
        .groupBy("row")
        .agg(F.min(F.struct("rank", "key", "verdict")).alias("best"))
    )
    return rows.join(best, "row", "left").select(
        "page_id", "host", "path", F.col("best.key").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the language rules on the URL of every row of ``pages``."""
    rules = spark.createDataFrame(LANGUAGE_RULES, "rule string, verdict string")
    return filter_urls(read_table(spark, root, "pages"), rules)
