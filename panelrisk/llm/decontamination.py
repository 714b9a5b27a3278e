"""Finding benchmark passages in documents by winnowed word fingerprints.

Every sliding window of k-grams keeps its smallest hash, on both sides. A shared span of at least
`span` words holds a whole window of k-grams, hence a fingerprint that both sides keep. Each
common fingerprint is extended to both sides word by word, and only full matches count, so
the result is exact.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import add_text_columns
from panelrisk.llm.word_windows import WORD_BYTES, window_keys
from panelrisk.llm.storage import stored

#: Largest number of benchmark text bytes sent to the workers at once.
BLOCK_BYTES = 32 << 20
HIT_FIELDS = "n_words bigint, hits array<struct<item_id:string,start:int,end:int>>"


def winnow(keys: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest key of each window of `width` keys; the first of equal keys."""
    if len(keys) < width:
        return np.empty(0, dtype=np.int64)
    if width == 1:
        return np.arange(len(keys))
    windows = np.lib.stride_tricks.sliding_window_view(keys, width)
    return np.unique(np.argmin(windows, axis=1) + np.arange(len(windows)))


class PassageIndex:
    """Fingerprints of benchmark items, by the length from which a shared span counts.

    Items of at least `span` words share one length; a shorter item must occur whole.
    """

    def __init__(self, items: list[tuple[str, bytes]], span: int):
        self.ids = [item_id for item_id, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        self.words = []
        for _, text in items:
            words = text.translate(WORD_BYTES).split()
            self.words.append([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words])
        places: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        for number, codes in enumerate(self.words):
            if codes:
                length = min(span, len(codes))
                k, width = self.shape(length, span)
                keys = window_keys(np.array(codes), k)
                for at in winnow(keys, width).tolist():
                    places[length][int(keys[at])].append((number, at))
        self.places = {
            length: (np.array(sorted(found), dtype=np.uint64), dict(found))
            for length, found in places.items()
        }
        self.span = span

    @staticmethod
    def shape(length: int, span: int) -> tuple[int, int]:
        """Words in a k-gram and k-grams in a window, for shared spans of `length` words."""
        k = (length + 1) // 2 if length == span else length
        return k, length - k + 1

    def search(self, codes: np.ndarray) -> list[tuple[int, int, int]]:
        """(item number, start, end) of every maximal shared span, in words of the document."""
        found: list[tuple[int, int, int]] = []
        document: list[int] | None = None
        for length, (known, places) in self.places.items():
            k, width = self.shape(length, self.span)
            keys = window_keys(codes, k)
            kept = winnow(keys, width)
            if not len(kept):
                continue
            at = np.minimum(np.searchsorted(known, keys[kept]), len(known) - 1)
            kept = kept[known[at] == keys[kept]]
            if not len(kept):
                continue
            document = document or codes.tolist()
            reached: dict[tuple[int, int], int] = {}
            for p in kept.tolist():
                for number, q in places[int(keys[p])]:
                    diagonal = (number, p - q)
                    if reached.get(diagonal, -1) >= p + k:
                        continue
                    start, end = extend(document, self.words[number], p, q)
                    reached[diagonal] = end
                    if end - start >= length:
                        found.append((number, start, end))
        return found


def extend(a: list[int], b: list[int], p: int, q: int) -> tuple[int, int]:
    """Start and end in `a` of the longest run equal to `b` that covers position `p` of `a`."""
    if a[p] != b[q]:
        return p, p
    start, i = p, q
    while start > 0 and i > 0 and a[start - 1] == b[i - 1]:
        start, i = start - 1, i - 1
    end, i = p, q
    while end < len(a) and i < len(b) and a[end] == b[i]:
        end, i = end + 1, i + 1
    return start, end


def find_passages(
    docs: DataFrame, benchmark: DataFrame, span: int = 10, text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """`docs` with `n_words` and `hits`, all maximal word spans shared with benchmark items.

    Words are runs of ASCII letters and digits, lower-cased, and of all signs beyond ASCII. A span
    counts from `span` words on, or when it is a whole item of fewer words. Null and empty texts
    have no words and no hits; so have null items. An item without an id has a null `item_id`.
    Input columns named like a new one are replaced.

    Documents are read in one pass without a shuffle, however often a passage occurs. The benchmark
    is the query set: a block of it, at most `block_bytes` long (or one longer item), goes to the
    workers at a time, and each further block adds its hits in a pass of its own.
    """
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("body")
    ).where("body is not null").distinct()
    sized = items.withColumn("size", F.octet_length("body"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    blocks = 1
    while total > block_bytes:
        block = F.pmod(F.xxhash64("item", "body"), F.lit(blocks))
        most = sized.groupBy(block.alias("b")).agg(F.sum("size").alias("s"), F.max("size").alias("m"))
        if not most.where((F.col("s") > block_bytes) & (F.col("s") > F.col("m"))).take(1):
            break
        blocks *= 2
    out = docs
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == number)
        out = add_hits(out, [(r.item, r.body.encode()) for r in part.collect()], span, text_col, number > 0)
        if blocks > 1:
            out = stored(out)
    return out


def add_hits(docs: DataFrame, items: list, span: int, text_col: str, more: bool) -> DataFrame:
    """One pass over `docs` for one block of items; with `more`, earlier hits are kept too."""
    if more:
        docs = docs.withColumnRenamed("hits", "earlier_hits_of_passages")
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def make():
        index = PassageIndex(shared.value, span)
        number = index.vocabulary.get

        def compute(texts):
            n_words, hits = [], []
            for text in texts:
                words = text.translate(WORD_BYTES).split()
                n_words.append(len(words))
                codes = np.fromiter([number(w, -1) for w in words], dtype=np.int64, count=len(words))
                hits.append([
                    {"item_id": index.ids[i], "start": a, "end": b} for i, a, b in index.search(codes)
                ] if codes.max(initial=-1) >= 0 else [])
            return [pa.array(n_words, pa.int64()), pa.array(hits, HIT_TYPE)]

        return compute

    out = add_text_columns(docs, text_col, HIT_FIELDS, make)
    if more:
        out = out.withColumn("hits", F.concat("earlier_hits_of_passages", "hits")).drop("earlier_hits_of_passages")
    return out


HIT_TYPE = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def covered_words(hits: str = "hits") -> F.Column:
    """How many words lie in at least one of the spans in column `hits`."""
    ordered = F.array_sort(F.transform(hits, lambda h: F.struct(h["start"].alias("a"), h["end"].alias("b"))))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(
        ordered, start,
        lambda acc, h: F.struct(
            (acc["n"] + F.greatest(F.lit(0), h["b"] - F.greatest(h["a"], acc["upto"]))).alias("n"),
            F.greatest(acc["upto"], h["b"]).alias("upto"),
        ),
        lambda acc: acc["n"],
    )
