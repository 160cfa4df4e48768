"""Spelling variants of words, found with grams of variable length.

A gram starts with two letters and grows by one while the gram so far is frequent among all
words, so common beginnings get long, selective grams and rare ones stay short. A word keeps the
grams that aren't inside an earlier one. For every word, the most grams that one edit can change
is worked out from the same gram dictionary. Two words that are one edit apart share all their
other grams, so they must meet in the list of one of the word's rarest grams, one more than an
edit can change. Only those lists are merged, and every meeting is verified by edit distance.

Grams also carry their place: an edit leaves a gram's distance from the word's start or from its
end as it was. Words are compared within a length class, which holds the words of one length and
those one letter longer. Grams reach over at most half of a class's shortest word, so at least one
gram survives any edit.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Set
from math import ceil, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsift.session import stored

MIN_LETTERS = 6
MIN_COUNT = 5
#: A word's usual form occurs at least this many times as often.
RATIO = 5
SHORTEST_GRAM = 2
LONGEST_GRAM = 8
#: Grams that occur more often than this are extended by a letter.
LIST_WORDS = 48
#: Most grams that are extended; the dictionary is sent to every task.
DICTIONARY_GRAMS = 150_000

_HELD = 500_000
_START, _END = "^", "$"
#: Latin-1 letters in lower case, as far as ASCII goes; everything else separates words.
_LETTERS = bytes(c if c >= 0xC0 or chr(c) in "abcdefghijklmnopqrstuvwxyz" else 32 for c in bytes(range(256)).lower())


def latin_words(text: str | None) -> list[bytes]:
    """The runs of the letters A-Z, a-z and U+00C0 to U+00FF in Latin-1, with only A-Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def _counted(counts: Counter, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], [name, "n"])


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Count the words of ``docs`` (text): word, n; without short and rare ones.

    A null text has no words, and an empty table gives none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return _counted({w.decode("latin-1"): n for w, n in counts.items() if len(w) >= min_letters}, "word")

        for batch in batches:
            for text in batch[0]:
                counts.update(latin_words(text.as_py()))
                if len(counts) >= _HELD:
                    yield rows()
                    counts.clear()
        yield rows()

    words = docs.select("text").mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def gram_spans(word: str, frequent: Set[str], longest: int) -> list[tuple[int, int]]:
    """Start and end of the grams of ``word``; both ascend from gram to gram."""
    spans, reach = [], 0
    for start in range(len(word) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < len(word) and end - start < longest and word[start:end] in frequent:
            end += 1
        if end > reach:
            spans.append((start, end))
            reach = end
    return spans


def most_affected(
    word: str, spans: list[tuple[int, int]], frequent: Set[str], endings: Set[str], longest: int, shorter: bool
) -> int:
    """The most grams of ``word`` that one edit can change, wherever it falls.

    The edit deletes a letter if ``shorter``, else it replaces or inserts one. ``endings`` holds
    all that follows the first letter of a frequent gram. The first and last character are marks
    that no edit touches.
    """
    starts, ends = [s for s, _ in spans], [e for _, e in spans]
    # Grams before an edit at ``at`` survive if they end there or earlier and if no gram that
    # starts at or before theirs could grow over the edit.
    before = [0]
    for at in range(1, len(word)):
        grows = at - SHORTEST_GRAM + 1
        for start in range(max(at - longest + 1, 0), grows):
            if word[start:at] in frequent:
                grows = start
                break
        before.append(min(bisect_right(ends, at), bisect_left(starts, grows)))
    # Grams after it survive if they start at ``at`` or later and reach further than any gram
    # that comes from before it.
    after = [0]
    for at in range(1, len(word)):
        reach = at + 1
        while reach < len(word) and reach - at < longest - 1 and word[at:reach] in endings:
            reach += 1
        after.append(len(spans) - max(bisect_left(starts, at), bisect_right(ends, reach)))
    changed = min(before[at] + after[at + 1] for at in range(1, len(word) - 1))
    if not shorter:
        changed = min(changed, *(before[at] + after[at] for at in range(1, len(word))))
    return len(spans) - changed


def _gram_dictionary(words: DataFrame) -> dict[str, int]:
    """The grams that are extended, and their counts over all words; at most ``DICTIONARY_GRAMS``.

    Longer grams than the limit allows are left out by raising the count they must exceed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for word in batch[0]:
                marked = f"{_START}{word.as_py()}{_END}"
                for size in range(SHORTEST_GRAM, LONGEST_GRAM):
                    counts.update(marked[i : i + size] for i in range(len(marked) - size + 1))
                if len(counts) >= _HELD:
                    yield _counted(counts, "gram")
                    counts.clear()
        yield _counted(counts, "gram")

    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    least = max(LIST_WORDS, places * (LONGEST_GRAM - SHORTEST_GRAM) // DICTIONARY_GRAMS)
    grams = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r.gram: r.n for r in grams.where(F.col("n") > least).collect()}


def _gram_lists(words: DataFrame, dictionary: dict[str, int]) -> DataFrame:
    """Inverted lists of each word's rarest grams: letters, place, gram, own, word, n.

    ``letters`` names the length class. ``own`` is false for a word that is one letter longer;
    its grams stand there at their distance from the start and at that from the end.
    """
    sent = words.sparkSession.sparkContext.broadcast(dictionary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = sent.value
        endings = {gram[i:] for gram in frequent for i in range(1, len(gram))}
        for batch in batches:
            rows = []
            for word, n in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                marked = f"{_START}{word}{_END}"
                for letters in (len(word), len(word) - 1):
                    longest, own = min((letters + 2) // 2, LONGEST_GRAM), letters == len(word)
                    spans = gram_spans(marked, frequent, longest)
                    needed = most_affected(marked, spans, frequent, endings, longest, not own) + 1
                    grams = sorted((frequent.get(marked[s:e], 0), s - e, marked[s:e], s) for s, e in spans)
                    for _, _, gram, place in grams[:needed]:
                        rows.append((letters, place, gram, own, word, n))
                        if not own:
                            rows.append((letters, place - 1, gram, own, word, n))
            names = ["letters", "place", "gram", "own", "word", "n"]
            types = [pa.int32(), pa.int32(), pa.string(), pa.bool_(), pa.string(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return words.select("word", "n").mapInArrow(
        index, "letters int, place int, gram string, own boolean, word string, n long"
    )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n) that are one edit apart, in both directions: word, near, near_n.

    An edit inserts, deletes or replaces one code point. Words are distinct and have at least
    four letters.
    """
    lists = stored(_gram_lists(words, _gram_dictionary(words)), "gram-lists")
    left = lists.where("own").select("letters", "place", "gram", F.col("word").alias("a"), F.col("n").alias("a_n"))
    right = lists.select("letters", "place", "gram", "own", F.col("word").alias("b"), F.col("n").alias("b_n"))
    once = (F.col("a") < F.col("b")) | ~F.col("own")
    one_edit = F.levenshtein("a", "b", 1) == 1
    same_list = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("letters", "place", "gram")]
    pairs = left.alias("l").join(right.alias("r"), [*same_list, once, one_edit]).select("a", "a_n", "b", "b_n").distinct()
    ways = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return pairs.select(F.inline(ways))


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Group ``words`` (word, n) under their usual spelling: word, form, root, n, n_near, form_n.

    A word's form is the most frequent word one edit away, ties to the smallest in code-point
    order, if it occurs at least ``ratio`` (2 or more) times as often; else null. The root follows forms to the last
    one and is the word itself if it has none. Words are distinct, not null and have at least four letters; an empty
    table gives an empty result.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    table = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    # Counts grow by the ratio from form to form, so chains are short; each step doubles the way.
    most = table.agg(F.max("form_n")).first()[0] or 1
    step = stored(table.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    for _ in range(ceil(log(log(most, ratio) + 2, 2))):
        further = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = step.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        step = stored(step, "word-roots")
    root = F.coalesce("root", "word").alias("root")
    return table.join(step, "word", "left").select("word", "form", root, "n", "n_near", "form_n")


def document_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants among the frequent words of ``docs`` (text)."""
    return spelling_variants(word_counts(docs))
