"""Quality rules whose thresholds follow the corpus: one for each measure, language and source.

Every measure is a share between 0 and 1. A quantile sketch of a group is a histogram of `BINS`
equal steps, so sketches of parts add up to the sketch of the whole, and a quantile read from it is
off by one step at most. A document fails a rule when its share lies beyond the upper fence of its
group: the third quartile plus a multiple of the spread between the quartiles. The sketch of a group is
blended with that of its language, and this with that of all documents, the less the larger the group is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import add_text_columns
from panelrisk.llm.storage import stored
from panelrisk.llm.word_windows import Numbering

BINS = 1000
SYMBOLS = b"#*$%&|<>"
#: Bytes that are no code point of a word: ASCII white space and the continuation bytes of UTF-8.
NOT_COUNTED = bytes([9, 10, 11, 12, 13, 32, *range(0x80, 0xC0)])
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Shares that the adaptive rules look at, as a count and what it is divided by, and the least distance
#: of a fence from the median, so that a group of equal documents keeps its mild outliers.
SHARES = {
    "symbols": ("n_symbols", "word_chars", 0.05),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.4),
    "repeated_words": ("n_repeat_words", "n_words", 0.3),
    "capitals": ("n_capitals", "word_chars", 0.3),
    "marks": ("n_marks", "word_chars", 0.1),
}


@dataclass(frozen=True)
class FenceRules:
    """Where a fence lies, and the fixed rules that hold for every group."""

    spreads: float = 3.0
    #: Documents at which a group's own sketch weighs as much as what it is blended with.
    group_size: int = 200
    least_words: int = 50
    most_repeated: int = 50


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three that occurs twice or more in `words`."""
    if len(words) < 4:
        return 0
    number = Numbering()
    codes = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
    pairs = codes[:-2] * len(number) + codes[1:-1]
    if len(number) >= 1 << 20:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * len(number) + codes[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    inside = np.zeros(len(words), dtype=bool)
    at = np.concatenate([order[1:][same], order[:-1][same]])
    for shift in range(3):
        inside[at + shift] = True
    return int(inside.sum())


def count_text(text: bytes) -> tuple[int, ...]:
    """The counts of one text, then its lines with words, ASCII capitals and exclamation or question marks."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words), len(text.translate(None, NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words), len(lines),
        len(text) - len(text.translate(None, bytes(range(65, 91)))), text.count(b"!") + text.count(b"?"),
    )


def add_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with the counts of `count_text`; all are 0 for null, empty and blank texts."""
    names = [*COUNTS, "n_lines", "n_capitals", "n_marks"]

    def make():
        def compute(texts):
            table = np.array([count_text(t) for t in texts], dtype=np.int64).reshape(len(texts), len(names))
            return [pa.array(column) for column in table.T]

        return compute

    return add_text_columns(docs, text_col, ", ".join(f"{n} bigint" for n in names), make)


def fences(sketches: DataFrame, rules: FenceRules) -> DataFrame:
    """`lang`, `source` and `own`, the fences of each group by measure; no rows if no document counts."""

    def added_up(name: str, *groups: str) -> DataFrame:
        bins = sketches.groupBy(*groups, "measure", "bin").agg(F.sum("n").cast("double").alias("n"))
        return bins.groupBy(*groups, "measure").agg(F.sum("n").alias(f"{name}_total"), F.collect_list(F.struct("bin", "n")).alias(name))

    of_lang = added_up("of_lang", "lang").withColumnsRenamed({"lang": "l", "measure": "m"})
    rows = added_up("own", "lang", "source").join(of_lang, F.col("lang").eqNullSafe(F.col("l")) & (F.col("measure") == F.col("m")))
    rows = rows.join(added_up("of_all"), "measure")
    size = float(rules.group_size)
    lang_weight = size / (F.col("of_lang_total") + size)
    weighted = lambda bins, weight: F.transform(bins, lambda b: F.struct(b["bin"].alias("bin"), (b["n"] * weight).alias("n")))
    rows = rows.where("of_all_total > 0").select("lang", "source", "measure", (F.col("own_total") + size).alias("total"), F.array_sort(F.concat(
        "own", weighted("of_lang", lang_weight), weighted("of_all", lang_weight * size / F.col("of_all_total"))
    )).alias("bins"))
    # the first bin up to which the given share of the weight lies
    quantile = lambda q: F.aggregate(
        "bins", F.struct(F.lit(0.0).alias("upto"), F.lit(0).cast("bigint").alias("bin")),
        lambda s, b: F.struct((s["upto"] + b["n"]).alias("upto"), F.when(s["upto"] < F.col("total") * q, b["bin"]).otherwise(s["bin"]).alias("bin")),
        lambda s: s["bin"] / BINS,
    )
    margin = F.create_map(*[F.lit(x) for name, (_, _, least) in SHARES.items() for x in (name, least)])[F.col("measure")]
    cut = rows.select("lang", "source", "measure", quantile(0.25).alias("q1"), (quantile(0.5) + margin).alias("least"), quantile(0.75).alias("q3"))
    fence = F.greatest(F.col("q3") + rules.spreads * (F.col("q3") - F.col("q1")), F.col("least")).alias("fence")
    return cut.select("lang", "source", "measure", fence).groupBy("lang", "source").agg(
        F.map_from_entries(F.collect_list(F.struct("measure", "fence"))).alias("own"))


def judge(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    source_col: str = "source", rules: FenceRules = FenceRules(),
) -> DataFrame:
    """Id, counts, `base_failed`, `kept` and `failed_rules` (names, comma-joined), one row per document.

    A document fails outright with fewer than `least_words` words or more than `most_repeated` percent
    repeated ones. The fences are drawn from the documents that pass this. A null language or source
    is a group like any other; an empty table gives an empty result.
    """
    slim = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.col(text_col).alias("text")
    )
    failed = (F.col("n_words") < rules.least_words) | (100 * F.col("n_repeat_words") > rules.most_repeated * F.col("n_words"))
    counted = stored(add_counts(slim).drop("text").withColumn("base_failed", failed))
    share = {name: F.coalesce(F.try_divide(count, by), F.lit(0.0)) for name, (count, by, _) in SHARES.items()}
    sketches = counted.select("lang", "source", "base_failed", F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.floor(F.least(value, F.lit(1.0)) * BINS).alias("bin")) for name, value in share.items()
    ])).alias("m")).groupBy("lang", "source", "m.measure", "m.bin").agg(F.count_if(~F.col("base_failed")).alias("n"))
    own = fences(stored(sketches), rules).withColumnsRenamed({"lang": "g", "source": "s"})
    joined = counted.join(own, F.col("lang").eqNullSafe(F.col("g")) & F.col("source").eqNullSafe(F.col("s")), "left")
    broken = F.concat_ws(",", *[F.when(value > F.col("own")[name], F.lit(name)) for name, value in share.items()])
    return joined.select(F.col("id").alias(id_col), *COUNTS, "base_failed", broken.alias("failed_rules")).select(
        id_col, *COUNTS, "base_failed", (~F.col("base_failed") & (F.col("failed_rules") == "")).alias("kept"), "failed_rules"
    )
