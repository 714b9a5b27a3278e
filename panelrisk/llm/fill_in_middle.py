"""Fill-in-the-middle training texts: a document cut in three, with the middle moved to the end.

Cuts are drawn in lines or code points, texts are cut in bytes. An index of exceptions converts
between the two: it records only the multibyte characters, their positions and how many bytes they
take beyond one, so that a binary search finds the difference and ASCII text needs none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from panelrisk.llm.batches import bounded, map_batches


@dataclass(frozen=True)
class MiddleRules:
    #: Marks before the prefix, the suffix and the middle.
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    #: Cut between lines, else between any two code points.
    lines: bool = True
    #: Percent of the texts that are rearranged, and of those the percent that starts with the suffix.
    rate: int = 100
    suffix_first: int = 50
    seed: int = 7


class CodePoints:
    """Converts between code-point and byte offsets of one UTF-8 text."""

    def __init__(self, text: np.ndarray):
        self.bytes = np.flatnonzero(text >= 0xC0)
        first = text[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))])
        self.points = self.bytes - self.excess[:-1]

    def to_bytes(self, points):
        return points + self.excess[np.searchsorted(self.points, points)]

    def to_points(self, offsets):
        return offsets - self.excess[np.searchsorted(self.bytes, offsets)]


def rearranged(text: bytes, draws: tuple[int, int, int, int], rules: MiddleRules) -> tuple:
    """The new text, its form, the number of units, and the code points of prefix and middle."""
    raw = np.frombuffer(text, dtype=np.uint8)
    index = CodePoints(raw)
    if rules.lines:
        ends = np.flatnonzero(raw == 10) + 1
        if text and not text.endswith(b"\n"):
            ends = np.append(ends, len(text))
        units = len(ends)
    else:
        units = int(index.to_points(len(text)))
    marks = [m.encode() for m in (rules.prefix, rules.suffix, rules.middle)]
    if not text or draws[2] % 100 >= rules.rate or any(m in text for m in marks):
        return text, "plain", units, None, None
    cuts = np.sort([draws[0] % (units + 1), draws[1] % (units + 1)])
    a, b = np.concatenate([[0], ends])[cuts] if rules.lines else index.to_bytes(cuts)
    before, upto = index.to_points(np.array([a, b])).tolist()
    parts = {m: m + part for m, part in zip(marks, (text[:a], text[b:], text[a:b]))}
    form = "spm" if draws[3] % 100 < rules.suffix_first else "psm"
    order = marks if form == "psm" else [marks[1], marks[0], marks[2]]
    return b"".join(parts[m] for m in order), form, units, before, upto - before


def move_middle(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: MiddleRules = MiddleRules()) -> DataFrame:
    """The columns of `df` but the text, and `fim_text`, `form`, `units`, `prefix_chars`, `middle_chars`.

    `form` is `psm` (prefix, suffix, middle), `spm` (suffix first) or `plain`. Texts that hold a mark,
    null and empty texts stay plain (null becomes empty); plain texts have no part lengths. The cuts
    follow from the seed and the id, so repeated rows are cut alike; a null id counts as empty text.
    Input columns named like a new one are replaced.
    """
    added: StructType = _parse_datatype_string("fim_text string, form string, units bigint, prefix_chars bigint, middle_chars bigint")
    names = {f.name for f in added.fields} | {text_col.lower()}
    digest = F.sha2(F.concat(F.lit(f"{rules.seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = F.transform(F.array(*map(F.lit, (1, 9, 17, 25))), lambda i: F.conv(F.substring(digest, i, F.lit(8)), 16, 10).cast("bigint"))
    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in names])
    schema = StructType(kept.schema.fields + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch, batch.num_columns - 1):
                *others, drawn, texts = part.columns
                texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
                made = zip(*(rearranged(t, d, rules) for t, d in zip(texts, drawn.to_pylist())))
                new = [pa.array(values, kind) for values, kind in zip(made, (pa.binary(), pa.string(), *[pa.int64()] * 3))]
                yield pa.RecordBatch.from_arrays([*others, new[0].cast(pa.string()), *new[1:]], names=schema.names)

    wide = df.select(*[F.col(f"`{c}`") for c in kept.columns], draws.alias("draws"), F.col(text_col).alias("text to cut"))
    return map_batches(wide, run, schema)


def restored(text: Column, form: Column, rules: MiddleRules = MiddleRules()) -> Column:
    """The original text of a `fim_text` with its `form`."""
    parts = F.split(text, "|".join(re.escape(m) for m in (rules.prefix, rules.suffix, rules.middle)))
    order = lambda *at: F.concat(*[F.get(parts, F.lit(i)) for i in at])
    return F.when(form == "psm", order(1, 3, 2)).when(form == "spm", order(2, 3, 1)).otherwise(text)
