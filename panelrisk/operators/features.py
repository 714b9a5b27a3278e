"""Mart layer: lag and lead features for the risk classifier.

Both feature marts start from the same rows: each cases fact row, named by
every dimension row of its code, left-joined to the coverage fact on code
and year. Previous and next are adjacent rows of a code in a fixed order
(year, then name and measures, nulls first), not calendar years, so a gap
in the series is jumped. All windows share one specification, so Spark
plans a single shuffle on the code and a single sort for the lags, the
lead and the per-code latest year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.settings import DEFAULT_RULES, RiskRules

TRAINING_COLUMNS = [
    "country_code", "country_name", "year", "measles_cases", "total_cases_prev_year",
    "mcv1_prev_year", "mcv2_prev_year", "measles_coverage_mcv1_pct", "measles_coverage_mcv2_pct",
    "delta_mcv1", "delta_mcv2", "high_risk_next_year",
]
SCORING_COLUMNS = [
    "country_code", "country_name", "year", "measles_cases", "total_cases_prev_year",
    "measles_coverage_mcv1_pct", "measles_coverage_mcv2_pct", "mcv1_prev_year", "mcv2_prev_year",
    "delta_mcv1", "delta_mcv2",
]
# The model's inputs, by source column.
FEATURE_COLUMNS = [
    "measles_cases", "total_cases_prev_year", "measles_coverage_mcv1_pct",
    "measles_coverage_mcv2_pct", "mcv1_prev_year", "mcv2_prev_year", "delta_mcv1", "delta_mcv2",
    "year", "country_code",
]
LABEL_COLUMN = "high_risk_next_year"

_ORDER = ["year", "country_name", "measles_cases", "measles_coverage_mcv1_pct", "measles_coverage_mcv2_pct"]


def series_window() -> Window:
    """Rows of one code in their fixed order (ascending, nulls first)."""
    return Window.partitionBy("country_code").orderBy(*[F.col(c).asc_nulls_first() for c in _ORDER])


def panel_rows(fact_cases: DataFrame, fact_coverage: DataFrame, dim: DataFrame) -> DataFrame:
    """Cases rows named from the dimension by code, with coverage of the same code and year."""
    cases = fact_cases.select(
        "country_code", "year", F.coalesce("measles_cases", F.lit(0).cast("bigint")).alias("measles_cases")
    )
    names = dim.select("country_code", "country_name")
    cov = fact_coverage.select(
        "country_code", "year", "measles_coverage_mcv1_pct", "measles_coverage_mcv2_pct"
    )
    return cases.join(names, "country_code").join(cov, ["country_code", "year"], "left")


def with_lags(rows: DataFrame) -> DataFrame:
    """Previous row's cases and doses, and the change of each dose."""
    w = series_window()
    prev_mcv1 = F.lag("measles_coverage_mcv1_pct").over(w)
    prev_mcv2 = F.lag("measles_coverage_mcv2_pct").over(w)
    return (
        rows.withColumn(
            "total_cases_prev_year", F.coalesce(F.lag("measles_cases").over(w), F.lit(0).cast("bigint"))
        )
        .withColumn("mcv1_prev_year", prev_mcv1)
        .withColumn("mcv2_prev_year", prev_mcv2)
        .withColumn("delta_mcv1", F.col("measles_coverage_mcv1_pct") - F.col("mcv1_prev_year"))
        .withColumn("delta_mcv2", F.col("measles_coverage_mcv2_pct") - F.col("mcv2_prev_year"))
    )


def labelled_rows(
    fact_cases: DataFrame, fact_coverage: DataFrame, dim: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """The training set with `next_year`, the year of the row that gave the label."""
    w = series_window()
    lagged = with_lags(panel_rows(fact_cases, fact_coverage, dim))
    nxt = F.lead("measles_cases").over(w)
    labelled = lagged.withColumn("next_year", F.lead("year").over(w)).withColumn("_next_cases", nxt).where(
        F.col("_next_cases").isNotNull()
    )
    return labelled.withColumn(
        LABEL_COLUMN,
        F.when(F.col("_next_cases") > rules.high_risk_cases, F.lit(1)).otherwise(F.lit(0)),
    ).select(*TRAINING_COLUMNS, "next_year")


def training_set(
    fact_cases: DataFrame, fact_coverage: DataFrame, dim: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Labelled rows: 1 when the next row's cases exceed the threshold; last rows dropped."""
    return labelled_rows(fact_cases, fact_coverage, dim, rules).select(*TRAINING_COLUMNS)


def scoring_set(fact_cases: DataFrame, fact_coverage: DataFrame, dim: DataFrame) -> DataFrame:
    """Each code's rows at its largest year (ties kept), with the same lag features."""
    lagged = with_lags(panel_rows(fact_cases, fact_coverage, dim))
    latest = F.max("year").over(Window.partitionBy("country_code"))
    return lagged.withColumn("_latest", latest).where(F.col("year") == F.col("_latest")).select(
        *SCORING_COLUMNS
    )


def training_label_balance(training: DataFrame) -> DataFrame:
    """Per year: training rows, positives and their share."""
    return training.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL_COLUMN) == 1).alias("positives"),
    ).withColumn("positive_share", F.col("positives").cast("double") / F.col("rows").cast("double"))


def country_panel_gaps(fact_cases: DataFrame) -> DataFrame:
    """Codes whose case series skips calendar years between its first and last."""
    per_code = fact_cases.groupBy("country_code").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.countDistinct("year").alias("years"),
    )
    missing = (F.col("last_year") - F.col("first_year") + 1).cast("bigint") - F.col("years")
    return per_code.withColumn("missing_years", missing).where(F.col("missing_years") > 0)


def unseen_scoring_countries(scoring: DataFrame, training: DataFrame) -> DataFrame:
    """Scoring rows whose code never appears in training (the model must still score them)."""
    return (
        scoring.select("country_code", "country_name", "year")
        .distinct()
        .join(training.select("country_code"), "country_code", "left_anti")
    )
