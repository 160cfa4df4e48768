"""Language of texts, also where they switch between languages.

A linear-chain conditional random field labels every word. A word speaks for a language through
its affixes, its character n-grams and, if it is a common one, its place in the lexicon; learned
transitions make it costly to switch. Forward-backward gives each word's probabilities, and a
text's language is the one that most of its words are expected to have.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gelsift.llm.labelled import held_out, training_sample
from gelsift.sources.tables import read_table

UNKNOWN = "und"
BUCKET_BITS = 16
GRAMS = (2, 3, 4)
#: Uses in the training texts from which a word belongs to the lexicon.
COMMON = 5
#: Words of one chain. Many chains are worked on side by side. Labelling carries what it knows from a
#: text's chains to their neighbours, so a cut changes nothing; training takes each chain by itself.
CHAIN = 64
#: Words after which weights are scaled again, long before they can get too small.
RESCALED = 8
#: Most documents with a language that the field is trained on.
TRAINING_ROWS = 1000
EPOCHS = 25
LEARNING_RATE = 2.0

#: Characters of one piece of a long text. Pieces are labelled one after the other, in memory that the
#: text's length doesn't change, and are carried over like chains.
PIECE = 200_000

_LETTER = re.compile(r"[^\W\d_]")
_BETWEEN = np.array([not chr(c).isalpha() for c in range(128)] + [False])
_POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B1, np.uint32), dtype=np.uint32)


def word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all words of ``texts``: (bucket, index of the word) pairs and words per text.

    n-grams with a space at one end are affixes. Whole words use the upper half of the buckets.
    """
    texts = [t.lower() for t in texts]
    codes = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le", "replace"), np.uint32)
    between = _BETWEEN[np.minimum(codes, 128)]
    codes = np.where(between, np.uint32(32), codes)
    starts = np.flatnonzero(between[:-1] & ~between[1:]) + 1
    word = np.cumsum(between[:-1] & ~between[1:])  # words begun up to the next character
    buckets, words = [], []
    hashed, whole = codes, np.ones(len(codes), bool)
    for n in range(2, max(GRAMS) + 1):
        hashed = hashed[:-1] * np.uint32(0x9E3779B1) + codes[n - 1 :]
        whole = whole[:-1] & ~between[n - 2 : -1] if n > 2 else whole[:-1] & ~(between[:-1] & between[1:])
        if n in GRAMS:
            at = np.flatnonzero(whole)
            buckets.append(hashed[at] * np.uint32(0x85EBCA6B) >> np.uint32(32 - BUCKET_BITS))
            words.append(np.where(between[at], word[np.minimum(at, len(word) - 1)], word[np.maximum(at - 1, 0)]) - 1)
    if len(starts):
        inside = np.flatnonzero(~between)
        own = word[inside - 1] - 1
        sums = codes[inside] * _POWERS[(inside - starts[own]) % len(_POWERS)]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        hashed = np.add.reduceat(sums, first, dtype=np.uint32) * np.uint32(0x85EBCA6B)
        buckets.append((hashed >> np.uint32(32 - BUCKET_BITS)) + np.uint32(1 << BUCKET_BITS))
        words.append(np.arange(len(starts)))
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts)
    return np.concatenate(buckets), np.concatenate(words), np.bincount(text, minlength=len(texts))


def _chains(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts of ``sizes`` words into chains: place of every word, chain lengths, text of each chain."""
    parts = -(-sizes // CHAIN)
    text = np.repeat(np.arange(len(sizes)), parts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    lengths = np.minimum(CHAIN, sizes[text] - nth * CHAIN)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(np.arange(len(text)), lengths) * CHAIN + within, lengths, text


def _spans(emission: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """For each chain, the weight of all ways from each label of its first word to each of its last.

    Each chain's weights are scaled to at most 1.
    """
    e = np.exp(emission - emission.max(axis=2, keepdims=True))
    t = np.exp(transition - transition.max())
    spans = np.eye(e.shape[2]) * e[:, 0, None]
    for i in range(1, int(lengths.max(initial=0))):
        longer = np.flatnonzero(lengths > i)
        s = (spans[longer].reshape(-1, len(t)) @ t).reshape(-1, *t.shape) * e[longer, i, None]
        spans[longer] = s / s.max(axis=(1, 2), keepdims=True) if i % RESCALED == 0 else s
    return spans / spans.max(axis=(1, 2), keepdims=True)


def _carried(
    spans: np.ndarray, transition: np.ndarray, text: np.ndarray, entry: np.ndarray, leave: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """What the words before and after each span say about its first and its last label.

    Spans with equal ``text`` follow each other. ``entry`` and ``leave`` say what comes before and after each text.
    """
    t = np.exp(transition - transition.max())
    before, after = entry[text], leave[text]
    joints = np.flatnonzero(text[1:] == text[:-1])
    for i in joints:
        weights = before[i] @ spans[i] @ t
        before[i + 1] = weights / weights.sum()
    for i in joints[::-1]:
        weights = t @ (spans[i + 1] @ after[i + 1])
        after[i] = weights / weights.sum()
    return before, after


def forward_backward(
    emission: np.ndarray, lengths: np.ndarray, transition: np.ndarray, before: np.ndarray | float = 1.0, after: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and expected transitions over all chains.

    ``emission`` is (chains, CHAIN, labels) in logs. Words past a chain's length count for nothing.
    ``before`` and ``after`` weigh the labels of each chain's first and last word by what surrounds it.
    """
    chains, steps, _ = emission.shape
    e = np.exp(emission - emission.max(axis=2, keepdims=True))
    t = np.exp(transition - transition.max())
    ahead = np.empty_like(e)
    ahead[:, 0] = e[:, 0] * before
    ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
    for i in range(1, steps):
        a = (ahead[:, i - 1] @ t) * e[:, i]
        ahead[:, i] = a / a.sum(axis=1, keepdims=True)
    marginal, moves = np.zeros_like(e), np.zeros_like(t)
    after = np.broadcast_to(after, (chains, e.shape[2]))
    behind = after
    for i in range(steps - 1, -1, -1):
        m = ahead[:, i] * behind
        marginal[:, i] = np.where((i < lengths)[:, None], m / m.sum(axis=1, keepdims=True), 0)
        if i:
            here = np.where((i < lengths)[:, None], e[:, i] * behind, 0)
            scale = np.einsum("ci,ij,cj->c", ahead[:, i - 1], t, here)
            moves += t * (ahead[:, i - 1].T @ (here / np.where(scale > 0, scale, 1)[:, None]))
            back = here @ t.T
            behind = np.where((i < lengths)[:, None], back / np.maximum(back.sum(axis=1, keepdims=True), 1e-300), after)
    return marginal, moves


def has_letters(text: str) -> bool:
    """Whether any character is a letter; digits in other forms, such as ``²`` and ``½``, are not."""
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


def _pieces(text: str) -> Iterator[str]:
    """Cut a long text at spaces; a word longer than ``PIECE`` stays whole."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


@dataclass
class LanguageField:
    """Weights of features and transitions for each language."""

    languages: list[str]
    weights: np.ndarray
    transition: np.ndarray

    def _emission(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What each word says about its language, chain by chain, with ``_chains`` and the words per text."""
        buckets, words, sizes = word_features(texts)
        place, lengths, text = _chains(sizes)
        emission = np.zeros((len(lengths) * CHAIN, len(self.languages)))
        count = np.maximum(np.bincount(words, minlength=len(place)), 1)
        for k, weights in enumerate(self.weights.T):
            emission[place, k] = np.bincount(words, weights[buckets], len(place)) / count
        return emission.reshape(len(lengths), CHAIN, -1), place, lengths, text, sizes

    def label(self, texts: list[str], before: np.ndarray | None = None, after: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of every word's language, and the number of words of each text.

        ``before`` and ``after`` have a line for each text that is a piece of a longer one, see ``_carried``.
        """
        emission, place, lengths, text, sizes = self._emission(texts)
        open_ = np.ones((len(texts), len(self.languages)))
        spans = _spans(emission, lengths, self.transition)
        around = _carried(spans, self.transition, text, open_ if before is None else before, open_ if after is None else after)
        return forward_backward(emission, lengths, self.transition, *around)[0].reshape(-1, len(self.languages))[place], sizes

    def _surrounded(self, text: str) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Pieces of a text that have words, each with what the others say about its first and last word."""
        pieces, open_ = list(_pieces(text)), np.ones((1, len(self.languages)))
        if len(pieces) == 1:
            yield text, open_[0], open_[0]
            return
        spans, t = {}, np.exp(self.transition - self.transition.max())
        for i, piece in enumerate(pieces):
            emission, _, lengths, _, _ = self._emission([piece])
            for span in _spans(emission, lengths, self.transition):
                span = spans[i] @ t @ span if i in spans else span
                spans[i] = span / span.max()
        around = _carried(np.array(list(spans.values())), self.transition, np.zeros(len(spans), int), open_, open_)
        for i, before, after in zip(spans, *around, strict=True):
            yield pieces[i], before, after

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and expected share of its words for each text; ``und`` without any letter."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        known = [i for i, t in enumerate(texts) if t and has_letters(t)] if self.languages else []
        pieces = [(k, *piece) for k, i in enumerate(known) for piece in self._surrounded(texts[i])]
        shares, words = np.zeros((len(known), len(self.languages))), np.zeros(len(known))
        while pieces:
            held = np.cumsum([len(piece) for _, piece, _, _ in pieces])
            block = pieces[: int(np.searchsorted(held, PIECE)) + 1]
            del pieces[: len(block)]
            owners, parts, before, after = zip(*block, strict=True)
            marginal, sizes = self.label(list(parts), np.array(before), np.array(after))
            text = np.repeat(owners, sizes)
            shares += np.stack([np.bincount(text, m, len(known)) for m in marginal.T], axis=1)
            words += np.bincount(text, minlength=len(known))
        for i, share, n in zip(known, shares, words, strict=True):
            out[i] = (self.languages[share.argmax()], min(float(share.max() / n), 1.0))
        return out


def train(texts: list[str], labels: list[str]) -> LanguageField:
    """Fit the field by gradient ascent on the likelihood of the words' labels.

    Every word of a training text counts as one of the text's language.
    """
    languages = sorted(set(labels))
    k, size = len(languages), 2 << BUCKET_BITS
    field = LanguageField(languages, np.zeros((size, k)), np.zeros((k, k)))
    buckets, words, sizes = word_features(texts)
    if k < 2 or not len(words):
        return field
    place, lengths, text = _chains(sizes)
    rare = (np.bincount(buckets, minlength=size) < COMMON) & (np.arange(size) >> BUCKET_BITS > 0)
    count = np.bincount(words, minlength=len(place))
    truth = np.searchsorted(languages, labels)
    target = np.zeros((len(lengths), CHAIN, k))
    target[np.arange(len(lengths)), :, truth[text]] = np.arange(CHAIN) < lengths[:, None]
    stays = np.diag(np.bincount(truth[text], lengths - 1, k))
    share = np.bincount(buckets, 1 / count[words], size)[:, None]
    speed = np.zeros((k, k))
    for _ in range(EPOCHS):
        emission = np.zeros((len(lengths) * CHAIN, k))
        for j, weights in enumerate(field.weights.T):
            emission[place, j] = np.bincount(words, weights[buckets], len(place)) / count
        marginal, moves = forward_backward(emission.reshape(target.shape), lengths, field.transition)
        error = (target - marginal).reshape(-1, k)[place] / count[:, None]
        gradient = np.stack([np.bincount(buckets, e[words], size) for e in error.T], axis=1)
        gradient[rare] = 0
        field.weights += 10 * LEARNING_RATE * gradient / (share + 10)
        speed = 0.5 * speed + LEARNING_RATE * (stays - moves) / len(place)
        field.transition += speed
    return field


def fit_languages(docs: DataFrame, most: int = TRAINING_ROWS) -> LanguageField:
    """Train on at most ``most`` documents with a language that aren't held out."""
    rows = training_sample(docs.where("text is not null and lang is not null").select("doc_id", "text", "lang"), most)
    sample = rows.select("text", "lang").toPandas()
    return train(list(sample["text"]), list(sample["lang"]))


def predict_languages(docs: DataFrame, field: LanguageField) -> DataFrame:
    """doc_id, lang_pred and score for every row of ``docs``, from its whole text only.

    ``und`` with score 0 stands for a null text or one without letters. Other columns are
    ignored; repeated rows get equal results; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = shared.value.predict(b[1].to_pylist())
            columns = [pa.array([p[0] for p in found], pa.string()), pa.array([p[1] for p in found], pa.float64())]
            yield pa.record_batch([b[0], *columns], ["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every row of ``documents``."""
    docs = read_table(spark, root, "documents")
    found = predict_languages(docs, fit_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
