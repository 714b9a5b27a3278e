"""Documents whose sets of word n-grams are similar, by a sparse product of documents and n-grams.

The number of n-grams that two documents share is an entry of the product of the incidence matrix
with its transpose. The product is taken in two blocks of columns. The first holds the rarest n-grams of
each document, as many as two similar ones can't all differ in. A pair that meets there is discarded when
what may follow its first shared n-gram, or the parity maps of both sets, leave its count below the bound
that the sets' sizes demand. For the other pairs the shared n-grams of all columns are counted.

Only the classes that the links form are wanted, so documents of one class needn't be compared with each
other. Of the documents that share a rare n-gram, all are first compared with one, the one with the
fewest rarer n-grams; this joins nearly all copies of one text. After that only documents of different
classes are compared. No link between classes is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import add_text_columns, map_batches
from panelrisk.llm.components import component_labels
from panelrisk.llm.storage import stored
from panelrisk.llm.word_windows import LOWER_BYTES, window_keys

#: N-gram groups by hash whose frequency orders n-grams by rarity; bits that mark texts to compare;
#: least bits of a set's parity map; word hashes that a task remembers.
GROUPS, MARKS, PARITY, KNOWN_WORDS = 1 << 20, 1 << 23, 1 << 10, 1 << 20


class WordHashes(dict):
    """A 64-bit hash for each word, remembered up to a number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def ngrams(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """The sorted hashes of the distinct n-grams of a text; fewer words than `size` are one n-gram."""
    words = text.translate(LOWER_BYTES).split()
    codes = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(size, len(words))
    found = window_keys(codes, width) if width else codes
    return np.unique(found if width == size else found ^ np.uint64(width))


def set_key(grams: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set of n-grams."""
    return tuple(np.frombuffer(xxhash.xxh3_128_digest(grams.tobytes()), dtype=np.int64).tolist())


def text_mark(text: bytes) -> int:
    """The bit that marks a text."""
    return xxhash.xxh64_intdigest(text) & (MARKS - 1)


def parity(grams: np.ndarray) -> np.ndarray:
    """For each of `PARITY` groups, or as many as the set is large, whether it holds an odd number of their n-grams."""
    groups = max(PARITY, 1 << (len(grams) - 1).bit_length()) if len(grams) else PARITY
    counts = np.bincount((grams >> np.uint64(20)).astype(np.int64) % groups, minlength=groups)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.int64)


def frequency_levels(docs: DataFrame, text_col: str, size: int) -> np.ndarray:
    """For each group of n-grams the logarithm of how often its n-grams occur in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(GROUPS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).drop_null():
                np.add.at(counts, (ngrams(text.as_py().encode(), size, hashes) & np.uint64(GROUPS - 1)).astype(np.int64), 1)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], names=["slot", "n"])

    total = map_batches(docs.select(text_col), count, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(GROUPS, dtype=np.uint8)
    levels[total["slot"].to_numpy()] = 2 * np.log2(total["n"].to_numpy()) + 1
    return levels


def needed(n: Column, m: Column, similarity: int) -> Column:
    """N-grams that sets of `n` and `m` share at least when they are similar enough."""
    return F.ceil(similarity * (n + m) / (100 + similarity))


def add_sets(docs: DataFrame, text_col: str, size: int, similarity: int) -> DataFrame:
    """`docs` without the text, with the size `n` of its set, the set's key, parity map and rarest n-grams, and the text's mark.

    A set that is similar to no other one, as a single further n-gram is too much, has no rarest ones.
    """
    levels = frequency_levels(docs, text_col, size)

    def make():
        hashes = WordHashes()

        def compute(texts):
            rows = []
            for text in texts:
                grams = ngrams(text, size, hashes)
                n = len(grams)
                rare = n + 1 - -(-similarity * n // 100) if 100 * n >= similarity * (n + 1) else 0
                ordered = (levels[grams & np.uint64(GROUPS - 1)].astype(np.uint64) << np.uint64(56)) | (grams >> np.uint64(8))
                rows.append((n, *set_key(grams), text_mark(text), parity(grams), np.sort(ordered)[:rare].view(np.int64)))
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2
            return [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]

        return compute

    return add_text_columns(docs, text_col, "n bigint, high bigint, low bigint, mark bigint, parity array<bigint>, rarest array<bigint>", make, keep_text=False)


def similar_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame, text_col: str, size: int, similarity: int) -> DataFrame:
    """The `pairs` (a, b) of set numbers whose sets are similar enough, counted over all n-grams.

    Only the texts in question are cut into n-grams and shuffled; a bit map of fixed size marks them.
    """
    pairs = stored(pairs)
    asked = stored(sets.join(pairs.select(F.explode(F.array("a", "b")).alias("num")).distinct(), "num").select("num", "high", "low", "mark"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("mark").bitwiseAND(F.lit(63)).cast("int"))
    words = asked.groupBy(F.shiftright("mark", 6).alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, dtype=np.int64)
    marks[words["slot"].to_numpy()] = words["bits"].to_numpy()

    def make():
        hashes = WordHashes()

        def compute(texts):
            rows = []
            for text in texts:
                at = text_mark(text)
                grams = ngrams(text, size, hashes) if int(marks[at >> 6]) >> (at & 63) & 1 else None
                rows.append((None, None, None) if grams is None else (*set_key(grams), grams.view(np.int64)))
            return [pa.array(values, kind) for values, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int64())))]

        return compute

    found = add_text_columns(docs.select(text_col), text_col, "high bigint, low bigint, grams array<bigint>", make, keep_text=False)
    rows = found.where("grams IS NOT NULL").groupBy("high", "low").agg(F.any_value("grams").alias("grams"))
    rows = stored(rows.join(asked, ["high", "low"]).select("num", "grams"))
    both = pairs.join(rows.selectExpr("num AS a", "grams AS x"), "a").join(rows.selectExpr("num AS b", "grams AS y"), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= similarity * (F.size("x") + F.size("y") - shared)).select("a", "b")


def differing(x: str, y: str) -> Column:
    """In how many bits two parity maps differ, the larger one folded to the size of the other.

    Sets that may be similar have maps of one size, or one map is twice as large.
    """

    def folded(long: str, short: str) -> Column:
        size = F.size(short)
        halves = F.zip_with(F.slice(long, 1, size), F.slice(long, size + 1, size), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(long) > size, halves).otherwise(F.col(long))

    bits = F.zip_with(folded(x, y), folded(y, x), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def possible_pairs(askers: DataFrame, others: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) of different classes that share a rare n-gram and may reach their bound from there on."""
    a, b = askers.alias("a"), others.alias("b")
    n, m = F.col("a.n"), F.col("b.n")
    least, after = needed(n, m, similarity), F.least(n - F.col("a.at"), m - F.col("b.at"))
    folded = F.bit_count(F.col("a.even").bitwiseXOR(F.col("b.even"))) + F.bit_count(F.col("a.odd").bitwiseXOR(F.col("b.odd")))
    fits = (100 * F.least(n, m) >= similarity * F.greatest(n, m)) & (after >= least) & (folded <= n + m - 2 * least)
    met = a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.class") != F.col("b.class")) & fits)
    pairs = met.select(F.least("a.num", "b.num").alias("a"), F.greatest("a.num", "b.num").alias("b"), (n + m - 2 * least).alias("room")).distinct()
    maps = lambda num, name: sets.select(F.col("num").alias(num), F.col("parity").alias(name))
    return pairs.join(maps("a", "x"), "a").join(maps("b", "y"), "b").where(differing("x", "y") <= F.col("room")).select("a", "b")


def similar_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4, similarity: int = 85) -> DataFrame:
    """One row for each document: its id, `n_ngrams` (distinct ones) and `component_id`.

    Documents are linked when their sets of n-grams have a Jaccard similarity of at least `similarity`
    percent; `component_id` is the smallest id that links lead to (null ids don't count). Words are split
    at ASCII white space after lower-casing ASCII letters; fewer than `size` words are one n-gram. Null,
    empty and blank texts have no n-grams and no links. Repeated rows each get a row; an empty table none.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(add_sets(slim, "text", size, similarity))
    sets = stored(
        rows.where("n > 0").groupBy("n", "high", "low").agg(F.min("id").alias("least"), *[F.any_value(c).alias(c) for c in ("mark", "parity", "rarest")])
        .withColumn("num", F.monotonically_increasing_id())
    )
    posted = sets.select("num", "n", F.posexplode("rarest").alias("at", "gram"))
    # the share of rarer n-grams, then the number, in one value whose least is the column's head
    rank = F.floor(F.col("at") * 1023 / F.col("n")) * F.lit(1 << 53) + F.col("num")
    heads = posted.groupBy("gram").agg(F.min(rank).bitwiseAND(F.lit((1 << 53) - 1)).alias("head"), F.count("*").alias("size")).where("size > 1")
    # the parity map folded to 128 bits goes along with every shared n-gram
    fold = lambda odd: F.aggregate(F.filter("parity", lambda w, i: i % 2 == odd), F.lit(0).cast("bigint"), lambda x, w: x.bitwiseXOR(w))
    folds = sets.select("num", "n", fold(0).alias("even"), fold(1).alias("odd"))
    # heads grow with the corpus, so they are merged at every size and never broadcast
    columns = stored(posted.drop("n").join(heads.drop("size").hint("merge"), "gram").join(folds, "num"))
    compare = lambda a, b: similar_pairs(possible_pairs(a, b, sets, similarity), sets, slim, "text", size, similarity)

    apart = columns.withColumn("class", F.col("num"))
    first = stored(compare(apart.where("num <> head"), apart.where("num = head")))
    labels = stored(component_labels(first))
    named = lambda df, of, name: df.join(labels.select(F.col("node").alias(of), F.col("label").alias(name)), of, "left").withColumn(name, F.coalesce(name, of))
    classed = stored(named(named(columns, "num", "class"), "head", "head_class"))
    further = compare(classed.where("class <> head_class"), classed)

    labels = component_labels(first.union(further))
    classes = named(sets.select("num", "n", "high", "low", "least"), "num", "class")
    ids = classes.groupBy("class").agg(F.min("least").alias("component_id"))
    of_set = classes.join(ids, "class").select("n", "high", "low", "component_id")
    return rows.join(of_set, ["n", "high", "low"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_ngrams"), F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )
