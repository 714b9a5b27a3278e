"""A text quality score from an additive model that can be read as tables.

The model is a sum of lookup tables: one for each feature and one for each chosen pair of features.
They are learned by boosting in cycles: each round fits a shallow tree to what is left over, one
feature after another, and adds the tree's leaves to that feature's table. A score takes the bin of
each feature and adds up the entries.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import add_text_columns
from panelrisk.llm.quality_rules import count_text

FEATURES = (
    "words", "word_length", "symbols", "marks", "capitals", "digits", "repeated_lines", "repeated_words",
    "same_as_before", "distinct_words", "line_words", "stops_and_commas",
)


#: Words of a text among which distinct ones are counted at a time, so that their share doesn't fall with length.
BLOCK_WORDS = 1000


def text_features(text: bytes) -> list[float]:
    """The features of one whole text, in the order of `FEATURES`; an empty text has zeros."""
    n, chars, symbols, dup_lines, repeated, lines, capitals, marks = count_text(text)
    words = text.split()
    same = sum(map(bytes.__eq__, words, words[1:]))
    distinct = sum(len(set(words[i:i + BLOCK_WORDS])) for i in range(0, len(words), BLOCK_WORDS))
    digits = len(text) - len(text.translate(None, b"0123456789"))
    n, chars, lines = max(n, 1), max(chars, 1), max(lines, 1)
    return [
        np.log1p(len(words)), chars / n if words else 0.0, symbols / n, marks / n, capitals / chars, digits / chars,
        dup_lines / lines, repeated / n, same / n, distinct / n, np.log1p(len(words) / lines),
        (text.count(b".") + text.count(b",")) / n,
    ]


@dataclass(frozen=True)
class Boosting:
    """How a model is fitted."""

    #: Labelled documents to learn from, at most; which ones is decided by a hash of their id.
    sample: int = 20_000
    bins: int = 64
    pair_bins: int = 8
    pairs: int = 6
    rounds: int = 150
    rate: float = 0.1
    leaves: int = 4


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges of each feature, its table, and the tables of feature pairs over coarser bins."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.start)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, i], side="right")]
        coarse = [np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.pair_edges)]
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def cut_points(values: np.ndarray, bins: int) -> np.ndarray:
    """Edges of at most `bins` bins that hold about as many values each."""
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def tree_steps(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """The value of each bin in a tree that splits the bins into `leaves` runs, best split first."""
    parts = [(0, len(gradient))]
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    gain_of = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1)
    while len(parts) < leaves:
        best = (1e-9, 0, 0)
        for number, (a, b) in enumerate(parts):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gains = gain_of(a, at) + gain_of(at, b) - gain_of(a, b)
                k = int(np.argmax(gains))
                best = max(best, (float(gains[k]), number, int(at[k])))
        if not best[2]:
            break
        a, b = parts[best[1]]
        parts[best[1]:best[1] + 1] = [(a, best[2]), (best[2], b)]
    out = np.empty(len(gradient))
    for a, b in parts:
        out[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1)
    return out


def pair_steps(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The values of a tree over a grid that cuts one axis, then each half along the other; its gain."""
    best = (np.zeros_like(gradient), 0.0)
    for flip in (False, True):
        g, w = (gradient.T, weight.T) if flip else (gradient, weight)
        for row in range(1, len(g)):
            values, gain = np.empty_like(g), 0.0
            for part in (slice(0, row), slice(row, None)):
                steps = tree_steps(g[part].sum(0), w[part].sum(0), 2)
                values[part] = steps
                gain += float((steps * g[part].sum(0)).sum())
            if gain > best[1]:
                best = (values.T if flip else values, gain)
    return best


def fit(x: np.ndarray, y: np.ndarray, how: Boosting = Boosting()) -> AdditiveModel:
    """Learns a model from rows of features `x` and labels `y` (0 or 1); without rows every score is 0.5."""
    n_features = len(FEATURES)
    if not len(x):
        none = [np.empty(0)] * n_features
        return AdditiveModel(0.0, none, [np.zeros(1)] * n_features, none, {})
    share = np.clip(y.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    edges = [cut_points(column, how.bins) for column in x.T]
    pair_edges = [cut_points(column, how.pair_bins) for column in x.T]
    codes = [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)]
    coarse = [np.searchsorted(e, c, side="right") for e, c in zip(pair_edges, x.T)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(x), start)

    def left_over():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(how.rounds):
        for i, code in enumerate(codes):
            g, w = (np.bincount(code, v, len(tables[i])) for v in left_over())
            steps = how.rate * tree_steps(g, w, how.leaves)
            tables[i] += steps
            total += steps[code]

    def grid(i, j):
        shape = len(pair_edges[i]) + 1, len(pair_edges[j]) + 1
        code = coarse[i] * shape[1] + coarse[j]
        return code, [np.bincount(code, v, shape[0] * shape[1]).reshape(shape) for v in left_over()]

    gains = {pair: pair_steps(*grid(*pair)[1])[1] for pair in combinations(range(n_features), 2)}
    pairs = {pair: 0.0 for pair in sorted(gains, key=gains.get, reverse=True)[:how.pairs]}
    for _ in range(how.rounds // 3):
        for pair in pairs:
            code, (g, w) = grid(*pair)
            steps = how.rate * pair_steps(g, w)[0]
            pairs[pair] = pairs[pair] + steps
            total += steps.ravel()[code]
    return AdditiveModel(start, edges, tables, pair_edges, pairs)


def add_features(docs: DataFrame, text_col: str) -> DataFrame:
    """`docs` with the array `features` of each whole text."""

    def make():
        def compute(texts):
            return [pa.array([text_features(t) for t in texts], pa.list_(pa.float64()))]

        return compute

    return add_text_columns(docs, text_col, "features array<double>", make)


def id_remainder(id_col: str) -> F.Column:
    """The remainder by 4 of the checksum of an id; rows where it is 2 are never learned from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 4


def learn(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", how: Boosting = Boosting(),
) -> AdditiveModel:
    """A model of `label_col`, from at most `how.sample` labelled documents outside the held-out quarter.

    Labels other than 0 and 1 are left out; of several labels of one document the largest counts.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & (id_remainder(id_col) != 2))
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(how.sample)
    )
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    found = add_features(rows, "text").select("label", "features", "id").limit(2 * how.sample).toPandas()
    found = found.sort_values("id", kind="stable")
    return fit(np.array(found.features.tolist()).reshape(-1, len(FEATURES)), found.label.to_numpy(dtype=float), how)


def add_scores(docs: DataFrame, model: AdditiveModel, text_col: str = "text") -> DataFrame:
    """`docs` with `score`, the probability of good quality, from 0 to 1.

    Null and empty texts are scored by their features like all others. A column `score` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def compute(texts):
            x = np.array([text_features(t) for t in texts]).reshape(len(texts), len(FEATURES))
            return [pa.array(shared.value.score(x))]

        return compute

    return add_text_columns(docs, text_col, "score double", make)
