"""Word shingles of texts as hashes, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = np.ones(1, np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the finaliser of MurmurHash3)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word: runs without ASCII white space, A-Z as a-z."""
    global _powers
    raw = _LOWER[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    edges = np.diff(_SPACES[raw].astype(np.int8), prepend=1, append=1)
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    longest = int((ends - starts).max(initial=0))
    if longest > len(_powers):
        _powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * longest, _BASE)]))
    # Each byte weighs a power of the base by its place in its word, so equal words sum to equal values.
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw))) if len(starts) and starts[0] == 0 else None
    if place is None:
        if not len(starts):
            return np.zeros(0, np.uint64)
        raw, ends, starts = raw[starts[0] :], ends - starts[0], starts - starts[0]
        place = np.arange(len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw)))
    weights = np.where(_SPACES[raw], np.uint64(0), (raw.astype(np.uint64) + np.uint64(1)) * _powers[np.minimum(place, len(_powers) - 1)])
    return _mixed(np.add.reduceat(weights, starts))


def shingle_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """The distinct runs of ``words`` consecutive words, as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as its one shingle; a
    null text, or one without words, has none.
    """
    each = _word_hashes(text or "")
    if not len(each):
        return each
    width = min(words, len(each))
    total = np.full(len(each) - width + 1, np.uint64(width))
    for i in range(width):
        total = _mixed(total * _BASE + each[i : len(each) - width + 1 + i])
    return np.unique(total)
