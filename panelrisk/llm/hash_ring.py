"""Placing documents in shards by a consistent-hash ring with bounded loads.

The ring has a fixed number of ticks; every shard owns many points on it. A document belongs to the
next point clockwise from the tick of its id. A shard that is full lets further documents continue
clockwise to the next point of a shard with room, so shards differ by one document at most and a
document moves only when its own shard is full.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.llm.storage import stored

#: Ticks of the ring, and parts by text into which a tick's documents are split for numbering, as one id may be frequent.
TICKS, PARTS = 1 << 16, 16
#: Equal rows that are numbered together.
BLOCK = 1 << 16


def ring_points(shards: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Ticks of all points in ring order, and the shard of each."""
    at = np.array([[xxhash.xxh64_intdigest(f"{s}/{p}") % TICKS, s] for s in range(shards) for p in range(points)])
    at = at[np.lexsort((at[:, 1], at[:, 0]))]
    return at[:, 0], at[:, 1]


def fill_ring(counts: np.ndarray, shards: int, points: int) -> list[tuple[int, int, int, int, int]]:
    """Where the documents of each tick go: tick, first and last rank (exclusive), shard and first slot.

    Documents settle in their own shard in ring order first; those that find it full move on after
    that, so a full shard never pushes out a document of its own.
    """
    total = int(counts.sum())
    size = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    ticks, owner = ring_points(shards, points)
    out, moving = [], []

    def settle(tick, first, count, shard):
        taken = min(count, size[shard] - used[shard])
        if taken:
            out.append((tick, first, first + taken, shard, used[shard]))
            used[shard] += taken
        return first + taken, count - taken

    for tick in np.flatnonzero(counts).tolist():
        point = int(np.searchsorted(ticks, tick)) % len(ticks)
        first, left = settle(tick, 0, int(counts[tick]), int(owner[point]))
        if left:
            moving.append((tick, first, left, point))
    for tick, first, left, point in moving:
        while left:
            point = (point + 1) % len(ticks)
            first, left = settle(tick, first, left, int(owner[point]))
    return out


def place(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16, points: int = 256) -> DataFrame:
    """Id, `size` (UTF-8 bytes plus 1), `text_crc32`, `shard` and `slot` (from 0, gapless) of each document.

    Null texts count as empty; null and repeated ids are placed like all others. Id and text alone decide on
    the place, not the files or partitions that hold the rows. Only the counts of the ring's ticks go to the
    driver, whose number is fixed.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("crc"),
    ).groupBy("id", "size", "crc").agg(F.count("*").alias("n"))
    rows = stored(rows.select(
        "*", F.pmod(F.xxhash64("id"), F.lit(TICKS)).cast("int").alias("tick"),
        F.pmod(F.xxhash64("crc", "size", "id"), F.lit(PARTS)).cast("int").alias("part"),
    ))
    of_parts = stored(rows.groupBy("tick", "part").agg(F.sum("n").alias("n")))
    counts = np.zeros(TICKS, dtype=np.int64)
    for row in of_parts.groupBy("tick").agg(F.sum("n").alias("n")).collect():
        counts[row.tick] = row.n

    def before(window):
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    offsets = of_parts.select("tick", "part", before(Window.partitionBy("tick").orderBy("part")).alias("offset"))
    plan = docs.sparkSession.createDataFrame(
        fill_ring(counts, shards, points), "tick int, first bigint, last bigint, shard int, first_slot bigint"
    )
    ranked = rows.withColumn("r", before(Window.partitionBy("tick", "part").orderBy("id", "crc", "size"))).join(offsets, ["tick", "part"])
    # Equal rows are numbered block by block, and the blocks of a very frequent row are spread over tasks.
    blocks = ranked.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(BLOCK))).alias("block")).repartition("tick", "part", "block")
    copies = F.sequence(F.col("block"), F.least(F.col("block") + BLOCK, F.col("n")) - 1)
    placed = blocks.select("id", "size", "crc", "tick", (F.col("r") + F.col("offset")).alias("at"), F.explode(copies).alias("copy"))
    placed = placed.withColumn("rank", F.col("at") + F.col("copy"))
    here = (placed["tick"] == plan["tick"]) & (placed["rank"] >= plan["first"]) & (placed["rank"] < plan["last"])
    return placed.join(F.broadcast(plan), here).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"),
    )
