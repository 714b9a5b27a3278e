"""The warehouse's datasets as one lazy plan over the landed line tables.

`build_from_lines` wires raw, staging, core and mart layers together without
running anything; each attribute is a DataFrame whose plan Catalyst
optimises when it is written or read. Jobs pick the datasets they need.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators import features, quality, risk, staging, star
from panelrisk.session import materialise, read_table
from panelrisk.settings import DEFAULT_RULES, RiskRules
from panelrisk.sources import feeds


@dataclass
class Warehouse:
    """Lazy datasets built from typed raw cases and raw coverage rows."""

    spark: SparkSession
    raw_cases: DataFrame
    raw_coverage: DataFrame
    rules: RiskRules = DEFAULT_RULES

    @cached_property
    def stg_cases(self) -> DataFrame:
        return staging.stage_cases(self.spark, self.raw_cases, self.rules)

    @cached_property
    def stg_coverage(self) -> DataFrame:
        return staging.stage_coverage(self.spark, self.raw_coverage, self.rules)

    @cached_property
    def dim_country(self) -> DataFrame:
        return staging.dim_country(self.spark, self.stg_coverage, self.stg_cases)

    @cached_property
    def fact_cases(self) -> DataFrame:
        return star.fact_cases(self.stg_cases, self.dim_country)

    @cached_property
    def fact_coverage(self) -> DataFrame:
        return star.fact_coverage(self.stg_coverage, self.dim_country)

    @cached_property
    def country_year_risk(self) -> DataFrame:
        return risk.country_year_risk(self.fact_coverage, self.fact_cases, self.rules)

    @cached_property
    def training(self) -> DataFrame:
        return features.training_set(self.fact_cases, self.fact_coverage, self.dim_country, self.rules)

    @cached_property
    def scoring(self) -> DataFrame:
        return features.scoring_set(self.fact_cases, self.fact_coverage, self.dim_country)

    def tables(self) -> dict[str, DataFrame]:
        """Published datasets by table name (the inputs of the data checks)."""
        return {
            "stg_measles_cases": self.stg_cases,
            "stg_measles_coverage": self.stg_coverage,
            "dim_country": self.dim_country,
            "fact_measles_cases": self.fact_cases,
            "fact_measles_coverage": self.fact_coverage,
            "mart_measles_country_year_risk": self.country_year_risk,
            "mart_measles_risk_training": self.training,
            "mart_measles_risk_scoring": self.scoring,
        }

    def check_report(self) -> DataFrame:
        return quality.run_checks(self.tables())


def line_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The landed cases and coverage lines stored as tables under `root`."""
    return read_table(spark, root, "case_lines"), read_table(spark, root, "coverage_lines")


def build_from_lines(
    spark: SparkSession, case_lines: DataFrame, coverage_lines: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> Warehouse:
    return Warehouse(
        spark,
        feeds.raw_cases(case_lines, "cases"),
        feeds.raw_coverage(coverage_lines, "coverage"),
        rules,
    )


def build(spark: SparkSession, root: str, rules: RiskRules = DEFAULT_RULES) -> Warehouse:
    """The warehouse over the line tables stored under `root`."""
    cases, coverage = line_tables(spark, root)
    return build_from_lines(spark, cases, coverage, rules)


def build_stored(spark: SparkSession, root: str, rules: RiskRules = DEFAULT_RULES) -> Warehouse:
    """The same with checkpoints of both staged feeds.

    The dimension, facts and marts each read the staged feeds, so without these the raw lines would be parsed
    and aggregated several times for one mart.
    """
    warehouse = build(spark, root, rules)
    warehouse.stg_cases, warehouse.stg_coverage = materialise(warehouse.stg_cases), materialise(warehouse.stg_coverage)
    return warehouse
