"""Staging and dimension layers: cleaned feeds and the country dimension.

These three datasets are published as views, so each one is kept as a SQL
template over a named source. The same text runs over a stored table (a
persistent view in the staging or core namespace) or over any DataFrame
(passed to ``spark.sql`` as a named argument), so both paths share one
definition.

Cleaning rules, identical for both feeds:
- code and name are upper-cased (full Unicode) and never trimmed, so
  ' ZZT' and 'ZZT' stay different codes;
- years up to the floor (1999) and rows without a code or year go;
- duplicates collapse by maximum, so a later downward revision loses and
  repeated lines or repeated loads change nothing;
- a null name is kept as its own group (it fails its check downstream).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelrisk.settings import DEFAULT_RULES, RiskRules

# Cases: one row per upper-cased code, name and year; the largest count wins.
STAGE_CASES_SQL = """
SELECT {further}country_code, country_name, year, COALESCE(MAX(measles_cases), 0) AS measles_cases
FROM (
  SELECT {further}UPPER(code) AS country_code, UPPER(entity) AS country_name, year, measles_cases
  FROM {source}
  WHERE year > {year_floor} AND code IS NOT NULL AND year IS NOT NULL
)
GROUP BY {further}country_code, country_name, year
"""

# Coverage: long rows (one per dose) pivoted to one row per country-year in a
# single aggregation; the headline coverage repeats the first dose, with no
# fallback to the second.
STAGE_COVERAGE_SQL = """
SELECT
  {further}country_code, country_name, year,
  MAX(CASE WHEN antigen = '{first_dose}' THEN coverage_pct END) AS measles_coverage_mcv1_pct,
  MAX(CASE WHEN antigen = '{second_dose}' THEN coverage_pct END) AS measles_coverage_mcv2_pct,
  MAX(CASE WHEN antigen = '{first_dose}' THEN coverage_pct END) AS measles_coverage_pct
FROM (
  SELECT {further}UPPER(code) AS country_code, UPPER(entity) AS country_name, year, antigen, coverage_pct
  FROM {source}
  WHERE year > {year_floor} AND code IS NOT NULL AND year IS NOT NULL
)
GROUP BY {further}country_code, country_name, year
"""

# Dimension: every distinct (code, name) pair of either staged feed, both set.
# region has no source yet and is a typed null.
DIM_COUNTRY_SQL = """
SELECT country_code, country_name, CAST(NULL AS STRING) AS region
FROM (
  SELECT country_code, country_name FROM {coverage}
  UNION
  SELECT country_code, country_name FROM {cases}
)
WHERE country_code IS NOT NULL AND country_name IS NOT NULL
"""


def _list(columns: Sequence[str]) -> str:
    return "".join(f"{c}, " for c in columns)


def stage_cases_sql(source: str, rules: RiskRules = DEFAULT_RULES, further: Sequence[str] = ()) -> str:
    """Staged cases; `further` names columns of the source that keep rows apart, beside the usual key."""
    return STAGE_CASES_SQL.format(source=source, year_floor=rules.year_floor, further=_list(further))


def stage_coverage_sql(source: str, rules: RiskRules = DEFAULT_RULES, further: Sequence[str] = ()) -> str:
    """Staged coverage; `further` names columns of the source that keep rows apart, beside the usual key."""
    return STAGE_COVERAGE_SQL.format(
        source=source,
        further=_list(further),
        year_floor=rules.year_floor,
        first_dose=rules.first_dose,
        second_dose=rules.second_dose,
    )


def dim_country_sql(coverage: str, cases: str) -> str:
    return DIM_COUNTRY_SQL.format(coverage=coverage, cases=cases)


def stage_cases(
    spark: SparkSession, raw_cases: DataFrame, rules: RiskRules = DEFAULT_RULES, further: Sequence[str] = ()
) -> DataFrame:
    """Cleaned cases from typed raw cases rows (entity, code, year, measles_cases)."""
    return spark.sql(stage_cases_sql("{raw}", rules, further), raw=raw_cases)


def stage_coverage(
    spark: SparkSession, raw_coverage: DataFrame, rules: RiskRules = DEFAULT_RULES, further: Sequence[str] = ()
) -> DataFrame:
    """Cleaned, pivoted coverage from typed raw rows (entity, code, year, antigen, coverage_pct)."""
    return spark.sql(stage_coverage_sql("{raw}", rules, further), raw=raw_coverage)


def dim_country(spark: SparkSession, stg_coverage: DataFrame, stg_cases: DataFrame) -> DataFrame:
    """Country dimension from the two staged feeds."""
    return spark.sql(dim_country_sql("{coverage}", "{cases}"), coverage=stg_coverage, cases=stg_cases)
