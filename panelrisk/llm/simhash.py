"""SimHash fingerprints and groups of near copies, found with BK-trees.

Equal fingerprints are one. The distinct ones are sharded by bands of equal bits: two fingerprints
at most `radius` bits apart agree in all but `radius` of the bands, so they meet in some shard.
Each shard is a BK-tree, children keyed by the Hamming distance to their parent; a search follows
the edges within the radius only. A shard gives one link for each fingerprint and tree found, and
the links are joined into components by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import add_text_columns, map_batches
from panelrisk.llm.components import component_labels
from panelrisk.llm.storage import stored
from panelrisk.llm.word_windows import LOWER_BYTES

SEED = 42
#: Distinct fingerprints that a shard should hold on average, at most.
SHARD_SIZE = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of one text; 0 without words."""
    words = text.translate(LOWER_BYTES).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
        starts = [0, *ends[:-shingle].tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())]
    array = np.array(hashes, dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(array), 65_536):
        bits = np.unpackbits(array[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(counts * 2 > len(array), bitorder="little")
    return int(majority.view(np.uint64)[0])


def add_fingerprints(df: DataFrame, shingle: int = 4, text_col: str = "text") -> DataFrame:
    """`df` with `simhash` (bigint, the 64 bits), made of all word shingles of the whole text.

    Words are split at ASCII white space after lower-casing ASCII letters. A text of fewer words is
    one shingle; null, empty and blank texts have the fingerprint 0. A column `simhash` is replaced.
    """

    def make():
        def compute(texts):
            values = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
            return [pa.array(values.view(np.int64))]

        return compute

    return add_text_columns(df, text_col, "simhash bigint", make)


class Trees:
    """BK-trees of many shards at once, built level by level with arrays.

    In each group the first point becomes a node; the others are grouped anew by their distance
    to it, which is the edge that leads to their subtree.
    """

    def __init__(self, points: np.ndarray, shards: np.ndarray):
        self.points = points
        n = len(points)
        self.parent = np.full(n, -1, dtype=np.int64)
        self.edge = np.zeros(n, dtype=np.int64)
        left = np.argsort(shards, kind="stable")
        groups = shards[left]
        level = []
        while len(left):
            heads = np.concatenate([[True], groups[1:] != groups[:-1]])
            head_of = left[np.flatnonzero(heads)[np.cumsum(heads) - 1]]
            level.append(left[heads])
            rest, above = left[~heads], head_of[~heads]
            distance = np.bitwise_count(points[rest] ^ points[above]).astype(np.int64)
            self.parent[rest], self.edge[rest] = above, distance
            groups = above * 65 + distance
            order = np.argsort(groups, kind="stable")
            left, groups = rest[order], groups[order]
        self.roots = level[0] if level else np.empty(0, dtype=np.int64)
        nodes = np.flatnonzero(self.parent >= 0)
        # a node's parent is the head of the group it came from; of its siblings in one group only
        # the head keeps that edge, the others hang below the head
        keys = self.parent[nodes] * 65 + self.edge[nodes]
        order = np.argsort(keys, kind="stable")
        self.children, self.keys = nodes[order], keys[order]

    def join_near(self, queries: np.ndarray, start: np.ndarray, radius: int) -> np.ndarray:
        """For every point the first point of its group, when points at most `radius` bits apart join.

        Each query is searched from its own root. Pairs are used as they are found and not kept, so a
        dense group needs no memory for its pairs.
        """
        group = np.arange(len(self.points))
        frontier = [(queries, start)]
        while frontier:
            q, node = frontier.pop()
            if len(q) > FRONTIER:
                half = len(q) // 2
                frontier += [(q[half:], node[half:]), (q[:half], node[:half])]
                continue
            distance = np.bitwise_count(self.points[q] ^ self.points[node]).astype(np.int64)
            close = distance <= radius
            unite(group, q[close], node[close])
            first = np.searchsorted(self.keys, node * 65 + np.maximum(distance - radius, 0))
            last = np.searchsorted(self.keys, node * 65 + np.minimum(distance + radius, 64), side="right")
            counts = last - first
            if counts.sum():
                at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
                frontier.append((np.repeat(q, counts), self.children[at]))
        return group


def unite(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of the pairs `a, b`; `group` leads every point to the first of its group."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (further := group[group]).tobytes() != group.tobytes():
            group[:] = further


#: Pairs of query and node looked at together.
FRONTIER = 1 << 18
#: Rows of whole shards that a task works on at once; fingerprints from which on a shard is split.
HELD_ROWS, CELL_ROWS = 200_000, 50_000


def bands_for(count: int, radius: int) -> int:
    """The fewest bands that leave about `SHARD_SIZE` of `count` fingerprints in a shard."""
    bands = radius + 1
    while bands < 2 * radius and count >> (64 * (bands - radius) // bands) > SHARD_SIZE:
        bands += 1
    return bands


def shard_links(shards: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links `a, b` from each fingerprint to the first of its group, for rows sorted by shard and cell."""

    def links(table: pa.Table) -> pa.RecordBatch:
        points = table["simhash"].to_numpy().view(np.uint64)
        cells = table["shard"].to_numpy() * 31 + table["cell"].to_numpy()
        starts = np.concatenate([[True], cells[1:] != cells[:-1]])
        trees = Trees(points, np.cumsum(starts))
        root = np.flatnonzero(starts)[np.cumsum(starts) - 1]
        group = trees.join_near(np.arange(len(points)), root, radius)
        linked = np.flatnonzero(group != np.arange(len(points)))
        signed = points.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[group[linked]])], names=["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in shards:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) >= HELD_ROWS:
            table = pa.Table.from_batches(held)
            cells = table["shard"].to_numpy() * 31 + table["cell"].to_numpy()
            cut = int(np.flatnonzero(np.diff(cells))[-1]) + 1 if cells[0] != cells[-1] else 0
            if cut:
                yield links(table.slice(0, cut))
                held = table.slice(cut).to_batches()
    if held:
        yield links(pa.Table.from_batches(held))


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links `a, b` that connect all fingerprints `simhash` (distinct) at most `radius` bits apart.

    A shard with more than `CELL_ROWS` fingerprints is dealt out as cells of two parts each, so that
    every two of its fingerprints still meet in one task of bounded size.
    """
    bands = bands_for(prints.count(), radius)
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = []
    for chosen in combinations(range(bands), bands - radius):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keyed = prints.select("simhash", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("simhash").bitwiseAND(F.lit(mask).cast("bigint"))) for i, mask in enumerate(masks)
    ])).alias("shard"))
    full = keyed.groupBy("shard").count().where(F.col("count") > CELL_ROWS).select(
        "shard", F.ceil(F.col("count") * 2 / CELL_ROWS).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("simhash"), F.col("parts")).cast("int")
    cells = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1),
        lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other),
    ))
    dealt = keyed.join(full, "shard", "left").select("simhash", "shard", F.explode(cells).alias("cell"))
    shards = dealt.repartition("shard", "cell").sortWithinPartitions("shard", "cell")
    return map_batches(shards, lambda batches: shard_links(batches, radius), "a bigint, b bigint").distinct()


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row for each document: its id, `simhash`, `component_id`, `group` and `row_key`.

    Documents belong together when a chain of fingerprints at most `radius` bits apart leads from one
    to the other; `component_id` is the smallest id in the `group` (null when all its ids are null).
    `row_key` is a hash of id and text. Repeated rows each get a row; an empty table gives none.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    prints = stored(add_fingerprints(slim, shingle).drop("text"))
    each = prints.groupBy("simhash").agg(F.min("id").alias("least"))
    labels = component_labels(fingerprint_links(each.select("simhash"), radius))
    of = each.join(labels.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "least", F.coalesce("label", "simhash").alias("group")
    )
    whole = of.groupBy("group").agg(F.min("least").alias("component_id"))
    named = of.join(whole, "group").select("simhash", "component_id", "group")
    return prints.join(named, "simhash").select(F.col("id").alias(id_col), "simhash", "component_id", "group", "row_key")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """The rows of `docs` without near copies: of each group the document of the smallest id stays.

    A null id comes last; of rows equal in id and text one stays. Texts without words are one group.
    """
    groups = copy_groups(docs, id_col, text_col, shingle, radius)
    first = groups.groupBy("group").agg(F.min(F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("row_key"))).alias("first"))
    keys = first.select(F.col("first.row_key").alias("key_of_first"))
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("key_of_first"))
    return keyed.join(keys, "key_of_first", "left_semi").dropDuplicates(["key_of_first"]).select("row.*")
