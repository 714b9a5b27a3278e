"""Expressions of the rule-based risk score, in exact decimal arithmetic.

Doubles would move scores across band cuts (0.6 * 0.75 + 0.4 * 0.125 is
0.49999999999999994 in binary floating point), so every step stays decimal.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelrisk.settings import COVERAGE_TYPE, NORM_TYPE, SCORE_TYPE


def shortfall(coverage: Column, target: int) -> Column:
    """max(0, target - coverage); greatest() skips a null, giving 0."""
    return F.greatest(F.lit(0), F.lit(target) - coverage).cast(COVERAGE_TYPE)


def minmax(value: Column, lo: Column, hi: Column) -> Column:
    """(value - lo) / (hi - lo) rounded half up to 6 places; 0 when hi == lo.

    Operands are widened to precision 38 so Spark's decimal division keeps
    six fractional digits with half-up rounding.
    """
    num = (value - lo).cast("decimal(38,4)")
    den = (hi - lo).cast("decimal(38,4)")
    return F.when(hi == lo, F.lit(0).cast(NORM_TYPE)).otherwise((num / den).cast(NORM_TYPE))


def weighted_score(weights: Mapping[str, Decimal] | Sequence[tuple[Column, Decimal]]) -> Column:
    """Sum of weight * column with decimal literals, narrowed to the score type."""
    items = weights.items() if isinstance(weights, Mapping) else weights
    total = None
    for col, weight in items:
        term = F.lit(Decimal(weight)) * (F.col(col) if isinstance(col, str) else col)
        total = term if total is None else total + term
    return total.cast(SCORE_TYPE)


def band(score: Column, cuts: Sequence[Decimal], labels: Sequence[str]) -> Column:
    """Label of the band a score falls in; a value on a cut goes up; null stays null."""
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one more label than cut points")
    expr = F.when(score < F.lit(cuts[0]), F.lit(labels[0]))
    for cut, label in zip(cuts[1:], labels[1:-1]):
        expr = expr.when(score < F.lit(cut), F.lit(label))
    return expr.when(score.isNotNull(), F.lit(labels[-1]))


def band_rank(band_col: Column, labels: Sequence[str]) -> Column:
    """Position of a band label in the ordered label list (0 = lowest)."""
    expr = None
    for i, label in enumerate(labels):
        expr = F.when(band_col == label, F.lit(i)) if expr is None else expr.when(band_col == label, F.lit(i))
    return expr
