"""Small array helpers for words and word windows inside Python tasks."""

from __future__ import annotations

import numpy as np

#: ASCII letters to lower case, every byte that is no ASCII letter or digit to a blank; bytes from
#: 0x80 on stay, so letters beyond ASCII remain part of words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256)
)
#: ASCII letters to lower case, all else unchanged.
LOWER_BYTES = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


class Numbering(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number


def window_keys(codes: np.ndarray, k: int) -> np.ndarray:
    """One 64-bit key for each window of `k` consecutive codes."""
    n = len(codes) - k + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        out = (out ^ codes[i:i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out
