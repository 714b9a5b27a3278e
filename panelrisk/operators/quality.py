"""Data checks and data-quality reports.

Declared checks select offending rows and pass when there are none. All
not-null counts of one table come from a single aggregation pass, then are
unpivoted into one report row per column; a referential check is a left
anti join against the dimension's codes. Reports never abort the build.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrisk.functions import parsing as P
from panelrisk.operators.revisions import reported_values
from panelrisk.session import in_small_parts, materialise
from panelrisk.settings import DEFAULT_RULES, RiskRules

# Declared not-null columns per published table (16 checks).
NOT_NULL_CHECKS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("stg_measles_coverage", ("country_code", "country_name")),
    ("stg_measles_cases", ("country_code", "country_name")),
    ("dim_country", ("country_code", "country_name")),
    ("fact_measles_coverage", ("country_code", "country_name", "year")),
    ("fact_measles_cases", ("country_code", "country_name", "year")),
    ("mart_measles_country_year_risk", ("country_code", "country_name", "year", "risk_score")),
)
# Declared references from a fact's code to the dimension (2 checks).
RELATIONSHIP_CHECKS: tuple[tuple[str, str], ...] = (
    ("fact_measles_cases", "country_code"),
    ("fact_measles_coverage", "country_code"),
)

#: Sorts after every run date, for files without one.
NO_DATE = 99_999_999


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: (table_name, column_name, failures = null rows)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "failures").select(
        F.lit(table).alias("table_name"), "column_name", F.col("failures").cast("bigint")
    )


def not_null_checks(
    tables: Mapping[str, DataFrame],
    checks: Sequence[tuple[str, Sequence[str]]] = NOT_NULL_CHECKS,
) -> DataFrame:
    parts = [null_counts(tables[name], name, cols) for name, cols in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_metrics(table: str, checks: Sequence[tuple[str, Sequence[str]]] = NOT_NULL_CHECKS) -> list[Column]:
    """What to observe while `table` is written: its `rows`, and the null values of each column that may have none."""
    return [F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in dict(checks).get(table, ())]]


def observed_not_null_checks(
    spark: SparkSession, seen: Mapping[str, Mapping[str, int]], checks: Sequence[tuple[str, Sequence[str]]] = NOT_NULL_CHECKS
) -> DataFrame:
    """`not_null_checks` from the metrics observed while the tables were written, which reads none of them again."""
    rows = [(table, column, seen[table][column]) for table, columns in checks for column in columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, failures bigint")


def missing_references(child: DataFrame, table: str, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows of `child` with a non-null `column` matching no `parent.field`, as one count row."""
    keys = parent.select(F.col(field).alias(column)).distinct()
    orphans = child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "failures"
    )


def referential_checks(
    tables: Mapping[str, DataFrame],
    dim_name: str = "dim_country",
    checks: Sequence[tuple[str, str]] = RELATIONSHIP_CHECKS,
) -> DataFrame:
    dim = tables[dim_name]
    parts = [missing_references(tables[t], t, c, dim, c) for t, c in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_report(not_null: DataFrame, referential: DataFrame) -> DataFrame:
    """All checks with their verdict; a failed check is reported, never raised."""
    rows = not_null.withColumn("check_name", F.lit("not_null")).unionByName(
        referential.withColumn("check_name", F.lit("relationships"))
    )
    return rows.select(
        "table_name", "column_name", "check_name", "failures", (F.col("failures") == 0).alias("passed")
    )


def run_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The full check report over the published tables, keyed by table name."""
    return check_report(not_null_checks(tables), referential_checks(tables))


def _rows_by_first_date(raw: DataFrame, rules: RiskRules) -> DataFrame:
    """Every row of the checked tables with the run date `day` from which the warehouse has it.

    A staged row appears with the first file that reports its code, name and year, and never goes again; so do the
    rows built from it. The staged rows are stored, as every table is built from them and the raw lines are far more.
    """
    key = ["country_code", "country_name", "year"]
    staged = materialise(
        reported_values(raw, rules, with_blank=True).groupBy("feed", *key).agg(F.min(_day(F.col("run_date"))).alias("day"))
    )
    named = staged.where(F.col("country_name").isNotNull())
    cases, coverage = (named.where(F.col("feed") == feed).drop("feed") for feed in ("cases", "coverage"))
    dim = named.groupBy("country_code", "country_name").agg(F.min("day").alias("day")).withColumn("year", F.lit(None).cast("int"))
    # A coverage row is in the risk mart from its first day; each further name with cases adds a row.
    in_time = Window.partitionBy("country_code", "year").orderBy("day", "country_name")
    further = cases.withColumn("place", F.row_number().over(in_time)).where("place > 1").select("country_code", "year", F.col("day").alias("joined"))
    added = coverage.join(further, ["country_code", "year"]).select(*key, F.greatest("day", "joined").alias("day"))
    tables = {
        "stg_measles_cases": staged.where(F.col("feed") == "cases"), "stg_measles_coverage": staged.where(F.col("feed") == "coverage"),
        "dim_country": dim, "fact_measles_cases": cases, "fact_measles_coverage": coverage,
        "mart_measles_country_year_risk": coverage.unionByName(added),
    }
    parts = [rows.select(F.lit(name).alias("table_name"), "day", *key) for name, rows in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _day(run_date: Column) -> Column:
    """A run date as a number, which can be aggregated without sorting; a missing one comes last."""
    return F.coalesce(run_date.cast("int"), F.lit(NO_DATE))


def check_history(raw: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Every data check as it stood after each run date's files, with the rows checked and the change since the date before.

    All dates come from one pass: the rows and null values that each date adds are counted, then summed up over
    time. A fact holds only codes of the dimension and a risk score has a default for each figure, so the reference
    checks and that of the score count no failure at any date.
    """
    columns = ["country_code", "country_name", "year"]
    added = _rows_by_first_date(raw, rules).groupBy("table_name", "day").agg(
        F.count("*").alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in columns]
    )
    checks = [(t, c, "not_null") for t, of in NOT_NULL_CHECKS for c in of] + [(t, c, "relationships") for t, c in RELATIONSHIP_CHECKS]
    names = ("table_name", "column_name", "check_name")
    each = F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, check)]) for check in checks]))
    days = raw.select("file_path").distinct().select(_day(P.run_date_of("file_path")).alias("day")).distinct().select("day", each.alias("c")).select("day", "c.*")
    failed = F.lit(0)
    for c in columns:
        failed = F.when((F.col("check_name") == "not_null") & (F.col("column_name") == c), F.col(f"no_{c}")).otherwise(failed)
    in_time = Window.partitionBy(*names).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    change = F.coalesce(failed, F.lit(0)).cast("bigint")
    return days.join(added, ["table_name", "day"], "left").withColumn("change", change).withColumn("failures", F.sum("change").over(in_time)).select(
        P.run_date_text(F.nullif("day", F.lit(NO_DATE))).alias("run_date"), *names,
        F.coalesce(F.sum("rows").over(in_time), F.lit(0)).cast("bigint").alias("checked_rows"),
        "failures", "change", (F.col("failures") == 0).alias("passed"),
    )


def feed_line_profile(lines: DataFrame, feed: str, value_col: str) -> DataFrame:
    """Per landed file: line count, blank fields, early years, bad values, repeated lines.

    Identical lines are first counted together (one shuffle on all five
    fields, which also spreads a file that holds most lines), then rolled up
    per file; every per-line measure is weighted by the group's size. Most
    lines differ, so many lines are dealt out before they are grouped: else a
    task would hold every line of its part of the table.
    """
    fields = ["file_path", "entity", "code", "year", value_col]
    groups = in_small_parts(lines, lines.count(), keys=fields).groupBy(*fields).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    return groups.groupBy("file_path").agg(
        F.sum(n).cast("bigint").alias("lines"),
        weighted(P.is_blank("entity")).alias("blank_entity"),
        weighted(P.is_blank("code")).alias("blank_code"),
        weighted(P.is_blank("year")).alias("blank_year"),
        weighted(P.is_blank(value_col)).alias("blank_value"),
        weighted(P.try_year("year") < 2000).alias("before_2000"),
        weighted(P.is_bad_number(value_col)).alias("bad_value"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeated_lines"),
    ).select("file_path", F.lit(feed).alias("feed"), *[
        "lines", "blank_entity", "blank_code", "blank_year", "blank_value", "before_2000",
        "bad_value", "repeated_lines",
    ])


def feed_profiles(case_lines: DataFrame, coverage_lines: DataFrame) -> DataFrame:
    return feed_line_profile(case_lines, "cases", "cases").unionByName(
        feed_line_profile(coverage_lines, "coverage", "coverage")
    )


class BadFeedValues(ValueError):
    """Raised when landed files hold values that are not numbers."""


def require_clean_values(lines: DataFrame, value_col: str) -> None:
    """Fail the load when any line holds a value or a year that is not a number.

    A filtered count: one pass over the lines with no shuffle.
    """
    bad_year = ~P.is_blank("year") & P.try_year("year").isNull()
    bad = lines.where(P.is_bad_number(value_col) | bad_year).agg(
        F.count(F.lit(1)).alias("values"), F.countDistinct("file_path").alias("files")
    ).first()
    if bad["values"]:
        raise BadFeedValues(f"{bad['values']} unparseable values or years in {bad['files']} landed files")


def unnamed_staged_rows(stg_cases: DataFrame, stg_coverage: DataFrame) -> DataFrame:
    """Staged rows without a name: they fail the name check and drop out of the facts."""
    cases = stg_cases.where(F.col("country_name").isNull()).select(
        F.lit("cases").alias("feed"), "country_code", "year",
        F.col("measles_cases").cast("decimal(38,4)").alias("value"),
    )
    cov = stg_coverage.where(F.col("country_name").isNull()).select(
        F.lit("coverage").alias("feed"), "country_code", "year",
        F.col("measles_coverage_mcv1_pct").alias("value"),
    )
    return cases.unionByName(cov)


def code_variant_report(codes: DataFrame, code_col: str = "code") -> DataFrame:
    """Codes that only become one after trimming spaces, which staging keeps apart.

    `codes` holds one row per landed line (both feeds). Lines are counted per
    upper-cased form first, so the grouping by trimmed value sees few rows.
    """
    forms = (
        codes.where(F.col(code_col).isNotNull())
        .groupBy(F.upper(code_col).alias("form"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        forms.groupBy(F.trim("form").alias("trimmed"))
        .agg(F.sort_array(F.collect_set("form")).alias("variants"), F.sum("n").cast("bigint").alias("lines"))
        .where(F.size("variants") >= 2)
    )


def dose_order_violations(fact_coverage: DataFrame) -> DataFrame:
    """Country-years reporting more second-dose than first-dose coverage.

    The second dose is given after the first, so a higher second-dose share
    usually means a data-entry or denominator error in one of the feeds.
    """
    return fact_coverage.where(
        F.col("measles_coverage_mcv2_pct") > F.col("measles_coverage_mcv1_pct")
    ).select(
        "country_code", "country_name", "year", "measles_coverage_mcv1_pct", "measles_coverage_mcv2_pct",
        (F.col("measles_coverage_mcv2_pct") - F.col("measles_coverage_mcv1_pct")).alias("excess_pct"),
    )
