"""Runs of periodically repeated words, all of them and in near-linear time.

A run is a stretch of words that repeats itself at least once with its smallest period and that no
neighbouring word continues. Short periods are compared directly. Longer ones are found scale by
scale: a hash picks positions so that equal contexts are picked alike (a string synchronising set),
hence a run of a period of this scale holds two picked positions with equal contexts, one period
apart. Only stretches of a much smaller period hold no picked position. Those are known from earlier
scales, and where two of them with the same words meet, the periods that the pair gives are
proposed as well. Each proposed period is then extended as far as it goes.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import add_text_columns
from panelrisk.llm.word_windows import Numbering

#: Periods compared directly, and the words of the first scale that follows from them.
DIRECT, FIRST_SCALE = 7, 3
NOWHERE = np.iinfo(np.uint64).max


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit name for each pair of names."""
    out = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + np.uint64(0x7F4A7C15F39CC060))
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(29))


class Stretches:
    """Names for the stretches of 3, 6, 12, ... words from each position; equal stretches share a name.

    They take 8 bytes a word and scale, about log2 of the longest text's words in all.
    """

    def __init__(self, codes: np.ndarray, longest: int):
        self.codes, self.n = codes, len(codes)
        self.beyond = mixed(np.arange(self.n, dtype=np.uint64), np.full(self.n, 1 << 62, dtype=np.uint64))
        single = codes.astype(np.uint64)
        self.levels = [self.joined(self.joined(single, single, 1), single, 2)]
        while FIRST_SCALE << len(self.levels) <= longest:
            last = self.levels[-1]
            self.levels.append(self.joined(last, last, FIRST_SCALE << (len(self.levels) - 1)))

    def joined(self, first: np.ndarray, second: np.ndarray, gap: int) -> np.ndarray:
        """Names of neighbouring stretches as one; a stretch past the end equals no other."""
        out = self.beyond.copy()
        if gap < self.n:
            out[:self.n - gap] = mixed(first[:self.n - gap], second[gap:])
        return out

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from `a` on equal those from `b` on, for a < b."""
        return self._equal(a, b, 1)

    def equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before `a` equal those before `b`, for a < b."""
        return self._equal(a, b, -1)

    def _equal(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        total = np.zeros(len(a), dtype=np.int64)
        sizes = [FIRST_SCALE << k for k in range(len(self.levels))]
        for size, names in [*zip(sizes, self.levels)][::-1] + [(1, self.codes)]:
            going = np.arange(len(a))
            while len(going):
                shift = total[going] if way > 0 else -total[going] - size
                x, y = a[going] + shift, b[going] + shift
                inside = (x >= 0) & (y < self.n)
                same = inside & (names[np.where(inside, x, 0)] == names[np.where(inside, y, 0)])
                going = going[same]
                total[going] += size
        return total


def edges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of true flags."""
    turns = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return turns[::2], turns[1::2]


def least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The least of `width` values from each position on, where there are as many."""
    size, out = 1, values
    while size < width:
        step = min(size, width - size)
        out = np.minimum(out[:len(out) - step], out[step:])
        size += step
    return out


class Runs:
    """The runs of `codes`, where texts are kept apart by codes that occur once."""

    def __init__(self, codes: np.ndarray, longest: int):
        self.start = self.length = self.period = np.empty(0, dtype=np.int64)
        for period in range(1, min(DIRECT, longest // 2) + 1):
            first, last = edges(codes[period:] == codes[:-period])
            self.add(first, last - first + period, np.full(len(first), period))
        scale = FIRST_SCALE
        if 3 * scale - 1 > longest // 2:
            return
        self.words = Stretches(codes, longest)
        level = 0
        while 3 * scale - 1 <= longest // 2:
            at, period = map(np.concatenate, zip(self.contexts(level, scale), self.meetings(scale)))
            before, after = self.words.equal_before(at, at + period), self.words.equal_after(at, at + period)
            self.add(at - before, before + after + period, period)
            level, scale = level + 1, 2 * scale

    def add(self, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> None:
        """Keeps what holds its period twice; of equal stretches only the smallest period counts."""
        whole = length >= 2 * period
        start, length, period = (
            np.concatenate([old, new[whole]]) for old, new in ((self.start, start), (self.length, length), (self.period, period))
        )
        order = np.lexsort((period, length, start))
        start, length, period = start[order], length[order], period[order]
        new = np.ones(len(start), dtype=bool)
        new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
        self.start, self.length, self.period = start[new], length[new], period[new]

    def contexts(self, level: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and periods proposed by pairs of picked positions with equal contexts."""
        names, around = self.words.levels[level:level + 2]
        n = len(names)
        small = (self.period <= scale // 3) & (self.length >= scale)
        depth = np.zeros(n + 1, dtype=np.int64)
        np.add.at(depth, self.start[small], 1)
        np.add.at(depth, self.start[small] + self.length[small] - scale + 1, -1)
        names = np.where(np.cumsum(depth[:n]) > 0, NOWHERE, names)
        least = least_within(names, scale + 1)
        picked = np.flatnonzero((least != NOWHERE) & ((least == names[:len(least)]) | (least == names[scale:])))
        order = picked[np.argsort(around[picked], kind="stable")]
        context = around[order]
        at, period, step = [], [], 1
        while step < len(order):
            gap = order[step:] - order[:-step]
            near = (context[step:] == context[:-step]) & (gap < 6 * scale - 1)
            if not near.any():
                break
            far = near & (gap >= 3 * scale - 1)
            at.append(order[:-step][far])
            period.append(gap[far])
            step += 1
        return tuple(np.concatenate([np.empty(0, dtype=np.int64), *found]) for found in (at, period))

    def meetings(self, scale: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and periods proposed where two stretches of the same small period meet."""
        low, high = 3 * scale - 1, 6 * scale - 1
        long = np.flatnonzero((self.period <= scale // 3) & (self.length >= low))
        long = long[np.lexsort((self.start[long], self.period[long]))]
        a, b = long[:-1], long[1:]
        meet = (self.period[a] == self.period[b]) & (self.start[b] <= self.start[a] + self.length[a])
        at, period = [], []
        for i, j in zip(a[meet].tolist(), b[meet].tolist()):
            small, second = int(self.period[i]), int(self.start[j])
            back = np.arange(small, 2 * small)
            aligned = back[self.words.equal_after(second - back, np.full(small, second)) >= small]
            for first in aligned.tolist():
                found = np.arange(first, min(self.length[i], self.length[j]) + 1, small)
                found = found[(found >= low) & (found < high)]
                at.append(np.maximum(second - found, self.start[i]))
                period.append(found)
        return tuple(np.concatenate([np.empty(0, dtype=np.int64), *found]) for found in (at, period))


def runs_of_texts(texts: list[bytes], least: int) -> tuple[pa.Array, pa.Array]:
    """For each text its runs of at least `least` words, and its words without their repetitions."""
    numbers = Numbering()
    words = [t.split() for t in texts]
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(sizes + 1) - sizes - 1
    codes = -1 - np.arange(int(sizes.sum()) + len(words), dtype=np.int64)
    for first, its in zip(starts.tolist(), words):
        codes[first:first + len(its)] = np.fromiter(map(numbers.__getitem__, its), dtype=np.int64, count=len(its))
    runs = Runs(codes, int(sizes.max(initial=0)))
    long = np.flatnonzero(runs.length >= least)
    long = long[np.lexsort((runs.period[long], runs.start[long]))]
    start, length, period = runs.start[long], runs.length[long], runs.period[long]

    depth = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    kept = np.cumsum(depth) == 0
    bounds = np.searchsorted(start, np.append(starts, len(codes)))
    collapsed = [
        b" ".join(its if a == b else compress(its, kept[first:first + len(its)].tolist()))
        for its, first, a, b in zip(words, starts.tolist(), bounds.tolist(), bounds[1:].tolist())
    ]
    own = start - np.repeat(starts, np.diff(bounds))
    found = pa.StructArray.from_arrays([pa.array(own), pa.array(length), pa.array(period)], names=["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found), pa.array(collapsed, pa.binary()).cast(pa.string())


def add_runs(df: DataFrame, text_col: str = "text", least: int = 12) -> DataFrame:
    """`df` with `runs` (start, length and period in words, by start, then period) and `collapsed`.

    Words are split at ASCII white space. `collapsed` is the text's words, joined by single blanks,
    without those that only repeat: what follows the first period of any run. A null or empty text has
    no runs and collapses to an empty text. Columns named `runs` or `collapsed` are replaced; repeated
    rows are treated alike.
    """
    fields = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return add_text_columns(df, text_col, fields, lambda: lambda texts: list(runs_of_texts(texts, least)))


def longest_run() -> Column:
    """The run of greatest length of a row with `runs`, of equal ones the first, then the shortest period."""
    return F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
