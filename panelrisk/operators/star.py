"""Core layer: facts conformed to the country dimension.

Conforming is an inner equi-join on (code, name): it adds the dimension's
attributes and drops staged rows whose pair is not a member, which in
practice are the rows with a null name. The dimension is one row per
country, orders of magnitude smaller than the facts, so adaptive execution
turns the join into a broadcast once it has measured the dimension's size
at runtime; no fixed broadcast hint is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["country_code", "country_name"]

FACT_CASES_COLUMNS = ["country_code", "country_name", "region", "year", "measles_cases"]
FACT_COVERAGE_COLUMNS = [
    "country_code", "country_name", "region", "year",
    "measles_coverage_mcv1_pct", "measles_coverage_mcv2_pct", "measles_coverage_pct",
]


def conform(staged: DataFrame, dim: DataFrame, columns: list[str]) -> DataFrame:
    """Inner join of staged rows to the dimension on code and name."""
    return staged.join(dim.select(*KEY, "region"), KEY, "inner").select(*columns)


def fact_cases(stg_cases: DataFrame, dim: DataFrame) -> DataFrame:
    return conform(stg_cases, dim, FACT_CASES_COLUMNS)


def fact_coverage(stg_coverage: DataFrame, dim: DataFrame) -> DataFrame:
    return conform(stg_coverage, dim, FACT_COVERAGE_COLUMNS)


def multi_name_countries(dim: DataFrame) -> DataFrame:
    """Codes with two or more names in the dimension, with the names sorted.

    Such codes fan out every later join on the code alone.
    """
    return (
        dim.groupBy("country_code")
        .agg(
            F.countDistinct("country_name").cast("int").alias("name_count"),
            F.sort_array(F.collect_set("country_name")).alias("names"),
        )
        .where(F.col("name_count") >= 2)
    )
