"""Byte-level BPE encoding and decoding of text columns.

Pre-tokens are found without a regular expression: every code point is mapped to a class through
an array, each code point's transition function either starts a new run or keeps the current one,
and the running maximum over the start positions composes these functions for a whole slice of
texts. The slices between the boundaries go through a cache of merged pieces; those that
the cache lacks are merged pair by pair, many at a time.
"""

from __future__ import annotations

import base64
import functools
import heapq
import sys
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from panelrisk.llm.batches import add_text_columns, map_batches

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3
#: Code points with the Unicode property White_Space, as (first, last).
WHITE_SPACE = (
    (0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
    (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000),
)
#: Bytes up to which pieces are merged together; the rank of a pair that doesn't merge.
SHORT, NO_RANK = 48, 1 << 62
#: Pieces kept in a worker's cache before it starts afresh.
CACHE_PIECES = 400_000
#: Ids decoded at once inside a task; one longer list is taken by itself.
DECODED_IDS = 1 << 18


@functools.cache
def code_point_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
        dtype=np.uint8, count=sys.maxunicode + 1,
    )
    for first, last in WHITE_SPACE:
        table[first:last + 1] = SPACE
    return table


def piece_starts(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Start positions of all pre-tokens in texts laid end to end.

    `points` holds the code points and `firsts` the position of each non-empty text's first one.
    A piece is an English contraction after an apostrophe, or a run of letters, numbers or other
    signs with at most one blank before it, or white space; of white space before a word the last
    character is left for the word.
    """
    n = len(points)
    if n == 0:
        return np.empty(0, dtype=np.int64)
    kind = code_point_classes()[points]
    first = np.zeros(n + 3, dtype=bool)
    first[firsts] = True
    first[n:] = True
    resets = first[:n].copy()
    resets[1:] |= kind[1:] != kind[:-1]
    index = np.arange(n, dtype=np.int32 if n < 2**31 else np.int64)
    run = np.maximum.accumulate(np.where(resets, index, 0))
    starts = np.zeros(n + 3, dtype=bool)
    starts[:n] = run == index
    word = np.flatnonzero(starts[1:n] & (kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~first[1:n]) + 1
    starts[word - 1] = True
    starts[word[points[word - 1] == 32]] = False

    mark = np.flatnonzero(starts[:n] & (points == 39))
    after = np.concatenate([points, np.zeros(3, dtype=points.dtype)])
    one, two = after[mark + 1], after[mark + 2]
    inside = ~first[mark + 1]
    short = inside & np.isin(one, [ord(c) for c in "stmd"])
    pair = np.zeros(len(mark), dtype=bool)
    for a, b in ("re", "ve", "ll"):
        pair |= (one == ord(a)) & (two == ord(b))
    pair &= inside & ~first[mark + 2]
    starts[mark[short | pair] + 1] = False
    starts[mark[short] + 2] = True
    starts[mark[pair] + 3] = True
    return np.flatnonzero(starts[:n])


class Merges:
    """Which tokens two neighbouring tokens merge to: the pair's key in a sorted array, and the result."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        get = ranks.get
        pairs = [
            (first << 32 | second, rank) for token, rank in ranks.items() for cut in range(1, len(token))
            if (first := get(token[:cut])) is not None and (second := get(token[cut:])) is not None
        ]
        self.keys, self.merged = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2).T.copy()

    def of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The token that each pair merges to, `NO_RANK` if it doesn't."""
        keys = first << 32 | second
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], NO_RANK)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many short pieces one after another, and how many each piece has.

        In each round every piece merges its adjacent pair of lowest rank, the leftmost of equal ones;
        pieces without such a pair are done and leave the arrays.
        """
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        piece = np.repeat(np.arange(len(pieces)), sizes)
        token = self.single[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        rank = np.full(len(token), NO_RANK)
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        rank[inner] = self.of(token[inner], token[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(token):
            starts = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            lengths = np.diff(np.append(starts, len(piece)))
            least = np.minimum.reduceat(rank, starts)
            goes_on = np.repeat(least < NO_RANK, lengths)
            done.append((piece[~goes_on], token[~goes_on]))
            at = np.flatnonzero((rank == np.repeat(least, lengths)) & goes_on)
            at = at[np.concatenate([[True], piece[at][1:] != piece[at][:-1]])] if len(at) else at
            token[at] = rank[at]
            goes_on[at + 1] = False
            at = np.cumsum(goes_on)[at] - 1
            piece, token, rank = piece[goes_on], token[goes_on], rank[goes_on]
            for left in (at[(at > 0)] - 1, at):
                inside = left + 1 < len(piece)
                left = left[inside]
                same = piece[left] == piece[left + 1]
                rank[left] = np.where(same, self.of(token[left], token[left + 1]), NO_RANK)
            rank[at[at + 1 >= len(piece)]] = NO_RANK
        number, ids = (np.concatenate(x) for x in zip(*done))
        return ids[np.argsort(number, kind="stable")], np.bincount(number, minlength=len(pieces))


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one long piece by the same rule, through a linked list and a heap, in n log n steps."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    get = ranks.get
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        j = end[i]
        if j <= 0 or j >= n or end[j] != stop:
            continue
        end[i], end[j] = stop, -1
        if stop < n:
            before[stop] = i
            if (r := get(piece[i:end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        h = before[i]
        if h >= 0 and (r := get(piece[h:stop])) is not None:
            heapq.heappush(heap, (r, h, stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


class PieceCache(dict):
    """Piece -> row number of its merged ids, which lie one after another in `ids`.

    New pieces get a row at once and are merged together by `settle`.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.merges, self.new = Merges(ranks), []
        self.ids, self.offsets = np.empty(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = row = len(self)
        return row

    def settle(self) -> None:
        if not self.new:
            return
        pieces = [piece.encode("utf-8", "surrogatepass") for piece in self.new]
        long = {i: merge_long(p, self.merges.ranks) for i, p in enumerate(pieces) if len(p) > SHORT}
        ids, counts = self.merges.merge([b"" if i in long else p for i, p in enumerate(pieces)])
        if long:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i, found in long.items():
                parts[i], counts[i] = np.array(found), len(found)
            ids = np.concatenate(parts)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(counts)])
        self.new = []

    def trim(self) -> None:
        if len(self) > CACHE_PIECES:
            self.clear()
            self.ids, self.offsets = self.ids[:0], self.offsets[:1]


class Encoder:
    """Encodes lists of texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.cache = PieceCache(ranks)

    def pieces(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cache row and start of each piece, and the number of pieces up to each text's end."""
        self.cache.trim()
        decoded = [t.decode("utf-8", "replace") for t in texts]
        lengths = np.fromiter(map(len, decoded), dtype=np.int64, count=len(texts))
        ends = np.cumsum(lengths)
        joined = "".join(decoded)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        starts = piece_starts(points, (ends - lengths)[lengths > 0])
        cuts = [*starts.tolist(), len(joined)]
        rows = np.fromiter(
            map(self.cache.__getitem__, [joined[a:b] for a, b in zip(cuts, cuts[1:])]),
            dtype=np.int64, count=len(starts),
        )
        self.cache.settle()
        return rows, starts, np.searchsorted(starts, ends)

    def counts(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """For each text the start and token count of its pieces, and its length in code points."""
        rows, starts, upto = self.pieces(texts)
        offsets = self.cache.offsets
        tokens = (offsets[1:] - offsets[:-1])[rows]
        first = base = 0
        for last, text in zip(upto.tolist(), texts):
            size = len(text.decode("utf-8", "replace"))
            yield starts[first:last] - base, tokens[first:last], size
            first, base = last, base + size

    def piece_counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Start and token count of each piece of one text."""
        starts, counts, _ = next(self.counts([text.encode("utf-8", "surrogatepass")]))
        return starts, counts

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and the offsets that part them by text."""
        rows, _, upto = self.pieces(texts)
        offsets = self.cache.offsets
        counts = (offsets[1:] - offsets[:-1])[rows]
        total = np.concatenate([[0], np.cumsum(counts)])
        flat = np.arange(total[-1]) + np.repeat(offsets[rows] - total[:-1], counts)
        ids = self.cache.ids[flat]
        return ids, np.concatenate([[0], total[upto]])


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes -> rank, from a file of lines `<base64 token> <rank>`.

    A plain path is read where the job starts, a URL from any store that Spark reads. A vocabulary has
    a fixed size, whatever the corpus; it is sent to the workers once.
    """
    if "://" in path:
        lines = [row.value for row in spark.read.text(path).collect()]
    else:
        lines = Path(path).read_text("ascii").splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode_column(df: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """`df` with `ids` (array of int), the tokens of each whole text without special tokens.

    A null or empty text has no tokens. An input column `ids` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encoder = encoder_of(shared)

        def compute(texts):
            ids, offsets = encoder.encode(texts)
            return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))]

        return compute

    return add_text_columns(df, text_col, "ids array<int>", make)


_encoders: dict[int, Encoder] = {}


def encoder_of(shared) -> Encoder:
    """The worker's encoder for a broadcast vocabulary, kept with its cache between tasks."""
    key = hash(frozenset(list(shared.value.items())[:1000])) ^ len(shared.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(shared.value)
    return _encoders[key]


def decode_column(df: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """`df` with `decoded` (binary), the bytes that the ids in `ids_col` stand for.

    Null or empty ids decode to no bytes. An input column `decoded` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    base = df.drop("decoded")
    at = [c.lower() for c in base.columns].index(ids_col.lower())
    schema = StructType([*base.schema.fields, StructField("decoded", BinaryType())])

    def run(batches):
        tokens = sorted((rank, token) for token, rank in shared.value.items())
        sizes = np.zeros(tokens[-1][0] + 1 if tokens else 1, dtype=np.int64)
        sizes[[rank for rank, _ in tokens]] = [len(token) for _, token in tokens]
        starts, letters = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(t for _, t in tokens), dtype=np.uint8)

        def decode(lists: pa.ListArray) -> pa.Array:
            ids = lists.flatten().to_numpy()
            ends = np.cumsum(sizes[ids])
            found = letters[np.arange(ends[-1] if len(ids) else 0) + np.repeat(starts[ids] - ends + sizes[ids], sizes[ids])]
            cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])]
            return pa.Array.from_buffers(
                pa.large_binary(), len(lists), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(found)]
            ).cast(pa.binary())

        for batch in batches:
            upto = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(at)), 0).to_numpy()) // DECODED_IDS
            cuts = [0, *(np.flatnonzero(np.diff(upto)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    part = batch.slice(a, b - a)
                    yield pa.RecordBatch.from_arrays([*part.columns, decode(part.column(at).fill_null([]))], names=schema.names)

    return map_batches(base, run, schema)
