"""Hashes of all words of many texts at once."""

from __future__ import annotations

import unicodedata

import numpy as np

_BETWEEN, _IN_WORD, _OWN_WORD = 0, 1, 2
#: Scripts written without spaces: Thai to Tibetan, Myanmar, Khmer, Tai and Javanese scripts, kana, Bopomofo, Han.
_UNSPACED = [
    (0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
    (0x2E80, 0x2FDF), (0x3005, 0x3007), (0x3021, 0x302F), (0x3031, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF),
    (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F),
    (0x1AFF0, 0x1B16F),
]


def _kinds() -> np.ndarray:
    """What each character is to words; the last entry is for U+20000, where more Han follows, and up."""
    kinds = np.full(0x20001, _IN_WORD, np.uint8)
    for low, high in _UNSPACED:
        kinds[low : high + 1] = _OWN_WORD
    kinds[-1] = _OWN_WORD
    for c in range(0x20000):
        if not (chr(c).isalnum() or c == ord("_")) if c < 128 else unicodedata.category(chr(c))[0] in "PZ":
            kinds[c] = _BETWEEN
    return kinds


_KINDS = _kinds()
_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 12, _MIX), dtype=np.uint64)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of ``texts`` without case, in order, and the number per text.

    Words stand between spaces and punctuation. In scripts that are written without spaces, every
    character is a word.
    """
    texts = [(t or "").lower() for t in texts]
    codes = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le", "replace"), np.uint32)
    kinds = _KINDS[np.minimum(codes, len(_KINDS) - 1)]
    at = np.flatnonzero(kinds)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    first = np.flatnonzero((kinds[at - 1] != _IN_WORD) | (kinds[at] == _OWN_WORD))
    within = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
    hashes = np.add.reduceat(codes[at] * _POWERS[within % len(_POWERS)], first)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), at[first])
    return (hashes ^ hashes >> np.uint64(29)) * _MIX, np.bincount(text, minlength=len(texts))
