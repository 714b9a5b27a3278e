"""Mart layer: the rule-based country-year risk score and its reports.

The score weights two panel-normalised measures, the shortfall of first-dose
coverage against the 95% target and the case count:

    risk_score = 0.6 * norm_cases + 0.4 * norm_coverage_gap

Normalisation spans every row of the mart, so one new extreme changes every
score; the mart is always rebuilt in full. The panel-wide minimum and maximum
are computed as scalar subqueries (one merged aggregation that ships four
numbers to every task) instead of an empty ``OVER ()`` window, which Spark
would run in a single partition. All arithmetic is exact decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.functions.scoring import band, band_rank, minmax, shortfall, weighted_score
from panelrisk.settings import COVERAGE_TYPE, DEFAULT_RULES, RiskRules

RISK_COLUMNS = [
    "country_code", "country_name", "region", "year", "measles_coverage_pct", "measles_cases",
    "coverage_gap_vs_95", "norm_coverage_gap", "norm_cases", "risk_score", "risk_band",
]


def align_coverage_cases(fact_coverage: DataFrame, fact_cases: DataFrame) -> DataFrame:
    """Coverage rows left-joined to cases on code and year (any name).

    Coverage decides which rows exist; missing coverage counts as 0% and
    missing cases as 0.
    """
    cases = fact_cases.select("country_code", "year", "measles_cases")
    return fact_coverage.join(cases, ["country_code", "year"], "left").select(
        "country_code",
        "country_name",
        "region",
        "year",
        F.coalesce("measles_coverage_pct", F.lit(0).cast(COVERAGE_TYPE)).cast(COVERAGE_TYPE).alias(
            "measles_coverage_pct"
        ),
        F.coalesce("measles_cases", F.lit(0).cast("bigint")).alias("measles_cases"),
    )


def with_panel_bounds(df: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``<col>_lo`` / ``<col>_hi`` holding the whole-table extremes of each column.

    All extremes come from one aggregation, evaluated once as a single
    scalar subquery whose struct result every task receives.
    """
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}_lo"), F.max(c).alias(f"{c}_hi")]
    out = df.withColumn("_bounds", df.select(F.struct(*aggs)).scalar())
    for c in cols:
        out = out.withColumn(f"{c}_lo", F.col(f"_bounds.{c}_lo")).withColumn(f"{c}_hi", F.col(f"_bounds.{c}_hi"))
    return out.drop("_bounds")


def score_rows(base: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Gap, normalised measures, score and band for aligned coverage-case rows."""
    gapped = base.withColumn(
        "coverage_gap_vs_95", shortfall(F.col("measles_coverage_pct"), rules.coverage_target)
    )
    bounded = with_panel_bounds(gapped, ["coverage_gap_vs_95", "measles_cases"])
    normed = bounded.withColumn(
        "norm_coverage_gap",
        minmax(F.col("coverage_gap_vs_95"), F.col("coverage_gap_vs_95_lo"), F.col("coverage_gap_vs_95_hi")),
    ).withColumn(
        "norm_cases",
        minmax(F.col("measles_cases"), F.col("measles_cases_lo"), F.col("measles_cases_hi")),
    )
    scored = normed.withColumn(
        "risk_score",
        weighted_score([("norm_cases", rules.cases_weight), ("norm_coverage_gap", rules.gap_weight)]),
    )
    return scored.withColumn(
        "risk_band", band(F.col("risk_score"), rules.band_cuts, rules.band_labels)
    ).select(*RISK_COLUMNS)


def country_year_risk(
    fact_coverage: DataFrame, fact_cases: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """The risk mart: one row per coverage fact row and each matching cases row."""
    return score_rows(align_coverage_cases(fact_coverage, fact_cases), rules)


def risk_band_summary(risk: DataFrame) -> DataFrame:
    """Rows, distinct countries and score range per band that has rows."""
    return risk.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("country_code").alias("countries"),
        F.min("risk_score").alias("min_score"),
        F.max("risk_score").alias("max_score"),
    )


def highest_risk_per_year(risk: DataFrame) -> DataFrame:
    """Per year, every distinct row at that year's top score (ties kept).

    Ranked in slices like every top list here, so no task sorts a whole year.
    """
    cols = [
        "year", "country_code", "country_name", "measles_coverage_pct", "measles_cases",
        "risk_score", "risk_band",
    ]
    return top_k_per_group(risk.select(*cols).distinct(), "year", "risk_score", 1).select(*cols)


def top_k_per_group(df: DataFrame, group: str, score: str, k: int, buckets: int = 64) -> DataFrame:
    """Rows ranked in the top k of their group by descending score, ties kept.

    Adds ``rank_in_group``: one plus the number of rows of the group with a
    strictly higher score. Runs in two steps so that no single task sorts a
    whole group: rows are first ranked inside (group, bucket) slices, where
    a row in the global top k is always in its slice's top k, and only those
    candidates are ranked again per group.
    """
    bucket = F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % buckets
    local = Window.partitionBy(group, "_bucket").orderBy(F.col(score).desc())
    candidates = (
        df.withColumn("_bucket", bucket)
        .withColumn("_local_rank", F.rank().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_bucket", "_local_rank")
    )
    w = Window.partitionBy(group).orderBy(F.col(score).desc())
    return candidates.withColumn("rank_in_group", F.rank().over(w).cast("int")).where(
        F.col("rank_in_group") <= k
    )


def top_risk_countries(risk: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the distinct rows ranked in the top k by score, ties at the cut kept."""
    cols = [
        "year", "country_code", "country_name", "measles_cases", "measles_coverage_pct",
        "risk_score", "risk_band",
    ]
    top = top_k_per_group(risk.select(*cols).distinct(), "year", "risk_score", k)
    return top.withColumnRenamed("rank_in_group", "rank_in_year")


def country_risk_history(risk: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Per country and name: scored year span, top score, worst band, critical years."""
    critical = rules.band_labels[-1]
    ranked = risk.withColumn("_band_rank", band_rank(F.col("risk_band"), rules.band_labels))
    agg = ranked.groupBy("country_code", "country_name").agg(
        F.countDistinct("year").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max("risk_score").alias("max_risk_score"),
        F.max("_band_rank").alias("_worst"),
        F.countDistinct(F.when(F.col("risk_band") == critical, F.col("year"))).alias("critical_years"),
    )
    worst = None
    for i, label in enumerate(rules.band_labels):
        cond = F.col("_worst") == i
        worst = F.when(cond, F.lit(label)) if worst is None else worst.when(cond, F.lit(label))
    return agg.select(
        "country_code", "country_name", "years", "first_year", "last_year", "max_risk_score",
        worst.alias("worst_band"), "critical_years",
    )


def risk_normalisation_bounds(risk: DataFrame) -> DataFrame:
    """One row: row count, gap and case extremes, and the code holding the most cases."""
    return risk.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("coverage_gap_vs_95").alias("min_gap"),
        F.max("coverage_gap_vs_95").alias("max_gap"),
        F.min("measles_cases").alias("min_cases"),
        F.max("measles_cases").alias("max_cases"),
        # Largest cases, smallest code on ties: the smallest (-cases, code).
        F.min_by("country_code", F.struct(-F.col("measles_cases"), F.col("country_code"))).alias(
            "max_cases_code"
        ),
    )


def coverage_shortfall_by_year(risk: DataFrame) -> DataFrame:
    """Per year: distinct countries, those below target and their mean gap.

    Identical mart rows count once; missing coverage counted as 0%, so it
    shows as the largest gap. Score and band follow from the other columns,
    so they needn't be compared. Each country is summed up first, which the
    rows' order by code and year allows without a shuffle.
    """
    country = ["year", "country_code", "country_name"]
    gap = F.col("coverage_gap_vs_95")
    rows = risk.select(*country, "region", "measles_coverage_pct", "measles_cases", gap).distinct()
    countries = rows.groupBy(*country).agg(
        F.sum(gap.cast("double")).alias("gaps"), F.count(gap).alias("n"), F.max(gap).alias("largest")
    )
    return countries.groupBy("year").agg(
        F.count_if(F.col("country_code").isNotNull() & F.col("country_name").isNotNull()).alias("rows"),
        F.count_if(F.col("largest") > 0).alias("below_target"),
        F.try_divide(F.sum("gaps"), F.sum("n")).alias("mean_gap"),
    )


def coverage_above_target_streaks(fact_coverage: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Per country and name: years of first-dose coverage at or above the target, and the
    longest run of consecutive such years (the earliest run on ties).

    A year breaks a run when it is missing from the panel, has no first-dose
    value, or falls short of the target. Gaps and islands: along a country's
    years, the running count of at-target years grows by one per year inside
    a run, so ``year - running count`` is constant on a run and changes across
    a break. The window, the per-run aggregation and the per-country pick all
    group by the country first, so they share one shuffle; a country has one
    row per year, so no window partition grows with the panel.
    """
    key = ["country_code", "country_name"]
    mcv1 = F.col("measles_coverage_mcv1_pct")
    at = F.coalesce(mcv1 >= F.lit(rules.coverage_target), F.lit(False))
    w = Window.partitionBy(*key).orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = fact_coverage.select(*key, "year", mcv1.isNotNull().alias("_reported"), at.alias("_at")).withColumn(
        "_run", F.when(F.col("_at"), F.col("year") - F.sum(F.col("_at").cast("int")).over(w))
    )
    runs = marked.groupBy(*key, "_run").agg(
        F.count_if("_reported").alias("_reported"),
        F.count_if("_at").alias("_len"),
        F.min("year").alias("_first"),
        F.max("year").alias("_last"),
    )
    # Longest run first, then the earliest start; the rows of non-target years have no run.
    best = F.max_by(
        F.struct(F.col("_len"), F.col("_first"), F.col("_last")),
        F.when(F.col("_run").isNotNull(), F.struct(F.col("_len"), -F.col("_first"))),
    )
    return runs.groupBy(*key).agg(
        F.sum("_reported").cast("bigint").alias("reported_years"),
        F.sum("_len").cast("bigint").alias("years_at_target"),
        best.alias("_best"),
    ).select(
        *key,
        "reported_years",
        "years_at_target",
        F.coalesce(F.col("_best._len"), F.lit(0)).cast("bigint").alias("longest_streak"),
        F.col("_best._first").alias("streak_first_year"),
        F.col("_best._last").alias("streak_last_year"),
    )


def dose_dropout_by_year(fact_coverage: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Per year, over countries reporting both doses: how many, the mean drop from first to
    second dose in points, how many lose ten points or more, and how many reach the target
    with the second dose.

    The drop between doses shows children who start but do not finish the
    schedule. One grouped aggregation with map-side partial aggregation; the
    result has one row per year.
    """
    mcv1, mcv2 = F.col("measles_coverage_mcv1_pct"), F.col("measles_coverage_mcv2_pct")
    drop = mcv1 - mcv2
    return (
        fact_coverage.where(mcv1.isNotNull() & mcv2.isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("countries"),
            (F.sum(drop).cast("double") / F.count(F.lit(1))).alias("mean_drop_pct"),
            F.count_if(drop >= 10).alias("countries_dropping_10_or_more"),
            F.count_if(mcv2 >= rules.coverage_target).alias("second_dose_at_target"),
        )
    )
