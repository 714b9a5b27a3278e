"""Token counts that follow edits without encoding a whole text again.

A text's pre-tokens lie in leaves of `LEAF` pieces; two segment trees over the leaves hold characters
and tokens. The edits of a text are made in one pass from left to right. Edits near each other form one
region: the leaves that it touches are encoded, with the next leaf as context, until the new piece
boundaries meet the old ones, and the sums above these leaves are updated.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from panelrisk.llm.batches import add_text_columns, map_batches
from panelrisk.llm.byte_bpe import Encoder, encoder_of

LEAF = 64
#: Characters after a piece that its end may depend on.
LOOKAHEAD = 2


class SumTree:
    """Sums over a row of leaves: point updates and prefix search in as many steps as the tree is high."""

    def __init__(self, values: list[int]):
        self.size = 1 << max(0, len(values) - 1).bit_length()
        self.sums = [0] * self.size + list(values) + [0] * (self.size - len(values))
        for i in range(self.size - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    def __getitem__(self, leaf: int) -> int:
        return self.sums[self.size + leaf]

    def total(self) -> int:
        return self.sums[1]

    def put(self, leaf: int, value: int) -> None:
        i = self.size + leaf
        change = value - self.sums[i]
        while i:
            self.sums[i] += change
            i //= 2

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that covers `position`, and the sum before it."""
        i, before = 1, 0
        while i < self.size:
            i *= 2
            if before + self.sums[i] <= position:
                before += self.sums[i]
                i += 1
        return i - self.size, before


class TokenTree:
    """One text with its leaves; `encoded` counts the characters encoded for edits."""

    def __init__(self, text: str, leaf_chars: list[int], leaf_tokens: list[int], encoder: Encoder):
        self.text, self.leaves, self.encoder, self.encoded = text, len(leaf_chars), encoder, 0
        self.chars, self.tokens = SumTree(leaf_chars), SumTree(leaf_tokens)

    def total(self) -> int:
        return self.tokens.total()

    def edit(self, edits: list[tuple[int, int, str]]) -> None:
        """Replaces characters from `start` to `end` by new text, for edits in order and without overlaps."""
        old_size, parts, upto, shifts = len(self.text), [], 0, [0]
        for start, end, new in edits:
            parts += [self.text[upto:start], new]
            upto = end
            shifts.append(shifts[-1] + len(new) - (end - start))
        self.text = "".join([*parts, self.text[upto:]])
        if not self.leaves:
            self.leaves, self.chars, self.tokens = 1, SumTree([0]), SumTree([0])
        done = 0
        while done < len(edits):
            done = self._edit_region(edits, done, shifts, old_size + shifts[done])

    def _edit_region(self, edits: list[tuple[int, int, str]], done: int, shifts: list[int], size: int) -> int:
        """Counts the region of the first edit that isn't `done` anew; returns how many edits are done then.

        Positions are those of the text with the first `done` edits made, whose length is `size`.
        """
        moved, upcoming = shifts[done], done + 1
        first, at = self.chars.find(max(0, min(edits[done][0] + moved, size - 1) - LOOKAHEAD))
        if first >= self.leaves:
            first, at = self.leaves - 1, size - self.chars[self.leaves - 1]
        last, upto = first, at + self.chars[first]
        while True:  # take in further leaves until a leaf's start is a piece boundary in the new text too
            while upto < edits[upcoming - 1][1] + moved and last < self.leaves - 1:
                last += 1
                upto += self.chars[last]
            ahead, reach = last, upto
            while ahead < self.leaves - 1 and reach < upto + LOOKAHEAD + 1:
                ahead += 1
                reach += self.chars[ahead]
            if upcoming < len(edits) and (edits[upcoming][0] + moved < reach or ahead == self.leaves - 1):
                upcoming += 1
                continue
            shift = shifts[upcoming] - moved
            window = self.text[at:reach + shift]
            self.encoded += len(window)
            starts, counts = self.encoder.piece_counts(window)
            inside = int(np.searchsorted(starts, upto + shift - at))
            if ahead == last or inside < len(starts) and starts[inside] == upto + shift - at:
                break
            last, upto = ahead, reach
        for leaf in range(first, last + 1):
            self.chars.put(leaf, upto + shift - at if leaf == first else 0)
            self.tokens.put(leaf, int(counts[:inside].sum()) if leaf == first else 0)
        return upcoming


def add_trees(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """`docs` with `leaf_chars` and `leaf_tokens`, the leaves of each whole text's trees.

    Null and empty texts have no leaves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encoder = encoder_of(shared)

        def compute(texts):
            chars, tokens = [], []
            for starts, counts, size in encoder.counts(texts):
                heads = np.arange(0, len(starts), LEAF)
                chars.append(np.diff(np.append(starts[heads], size)) if size else heads)
                tokens.append(np.add.reduceat(counts, heads) if size else heads)
            return [pa.array(chars, pa.list_(pa.int32())), pa.array(tokens, pa.list_(pa.int32()))]

        return compute

    return add_text_columns(docs, text_col, "leaf_chars array<int>, leaf_tokens array<int>", make)


def count_after_edits(
    docs: DataFrame, ranks: dict[bytes, int], find_edits: Callable[[str], list[tuple[int, int, str]]], text_col: str = "text"
) -> DataFrame:
    """`docs` (with the columns of `add_trees`) with the token count of each text after edits.

    `find_edits` gives the edits of one text as start, end and new text, in order and without overlaps.
    A null text counts as empty; input columns named like a new one are replaced. Adds `n_tokens`, `n_edits`, `n_tokens_after` and `n_encoded`, the characters encoded for the edits.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    added = ("n_tokens", "n_edits", "n_tokens_after", "n_encoded")
    base = docs.drop(*added)
    names = {c.lower(): i for i, c in enumerate(base.columns)}
    schema = StructType(base.schema.fields + [StructField(n, LongType()) for n in added])

    def run(batches):
        encoder = encoder_of(shared)
        for batch in batches:
            text, chars, tokens = (batch.column(names[c]) for c in (text_col.lower(), "leaf_chars", "leaf_tokens"))
            rows = []
            for i in range(batch.num_rows):
                value = text[i].as_py() or ""
                edits = find_edits(value)
                before = int(np.sum(tokens[i].values.to_numpy())) if len(tokens[i]) else 0
                if not edits:
                    rows.append((before, 0, before, 0))
                    continue
                tree = TokenTree(value, chars[i].as_py(), tokens[i].as_py(), encoder)
                tree.edit(edits)
                rows.append((before, len(edits), tree.total(), tree.encoded))
            new = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, new)], names=schema.names)

    return map_batches(base, run, schema)
