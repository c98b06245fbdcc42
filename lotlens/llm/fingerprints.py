"""64-bit fingerprints of words and of runs of consecutive words."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)


def word_prints(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    h = (left * _MULTIPLY) ^ (right + (right >> _SHIFT))
    h *= _MIX
    return h ^ (h >> _SHIFT)


def window_prints(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of each run of ``size`` words, from those of the words.

    Runs are put together from runs of half the length. Fewer than ``size``
    words give none.
    """
    n = len(words) - size + 1
    if n <= 0:
        return words[:0]
    out, done, power, length = None, 0, words, 1
    while True:
        if size & length:
            part = power[done:done + n]
            out = part if out is None else _joined(out, part)
            done += length
        if done == size:
            return out
        power = _joined(power[:-length], power[length:])
        length *= 2
