"""Constants of the risk rules, kept in one frozen dataclass.

Every operator takes the rules as an argument with these defaults, so a
different target, weighting or label threshold is a parameter, not a fork.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class RiskRules:
    # Years up to and including this one are dropped in staging.
    year_floor: int = 1999
    # Coverage target in percent; the shortfall is measured against it.
    coverage_target: int = 95
    # Weights of the normalised case count and coverage gap in the score.
    cases_weight: Decimal = Decimal("0.6")
    gap_weight: Decimal = Decimal("0.4")
    # Band cut points (a value on a cut goes to the upper band) and labels.
    band_cuts: tuple[Decimal, ...] = (Decimal("0.25"), Decimal("0.5"), Decimal("0.75"))
    band_labels: tuple[str, ...] = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
    # Next period's cases strictly above this value make the high-risk label.
    high_risk_cases: int = 500
    # Dose tags of the two coverage feeds.
    first_dose: str = "MCV1"
    second_dose: str = "MCV2"


DEFAULT_RULES = RiskRules()

# Column types used across the layers.
COVERAGE_TYPE = "decimal(38,4)"
NORM_TYPE = "decimal(7,6)"
SCORE_TYPE = "decimal(8,7)"
