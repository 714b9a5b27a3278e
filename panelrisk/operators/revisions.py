"""Revisions across snapshots: what "largest value wins" hides.

Staging keeps the largest value reported for a country-year, so a later
downward revision is ignored. These operators compare that choice with the
newest report (the value of the latest run date that carried one).
Everything is a two-level aggregation: first per group and run date, then
per group, so no group's raw lines are collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.functions import parsing as P
from panelrisk.functions.scoring import band
from panelrisk.operators.risk import country_year_risk
from panelrisk.operators.staging import dim_country, stage_cases, stage_coverage
from panelrisk.operators.star import KEY, fact_cases, fact_coverage
from panelrisk.session import in_small_parts, materialise
from panelrisk.settings import COVERAGE_TYPE, DEFAULT_RULES, SCORE_TYPE, RiskRules

GROUP = ["feed", "antigen", "country_code", "country_name", "year"]


def reported_values(raw: DataFrame, rules: RiskRules = DEFAULT_RULES, with_blank: bool = False) -> DataFrame:
    """Staging-keyed reported values with their run date.

    `raw` is the combined raw row shape (feed, file_path, entity, code, year,
    antigen, measles_cases, coverage_pct). Keys follow staging: upper-cased,
    years after the floor, code and year present; rows without a value are kept only `with_blank`.
    """
    value = F.when(F.col("feed") == "cases", F.col("measles_cases").cast("decimal(38,4)")).otherwise(
        F.col("coverage_pct")
    )
    return raw.where(
        (F.col("year") > rules.year_floor) & F.col("code").isNotNull() & F.col("year").isNotNull()
    ).select(
        "feed",
        "antigen",
        F.upper("code").alias("country_code"),
        F.upper("entity").alias("country_name"),
        "year",
        P.run_date_of(F.col("file_path")).alias("run_date"),
        value.alias("value"),
    ).where(F.lit(with_blank) | F.col("value").isNotNull())


def kept_and_newest(reported: DataFrame) -> DataFrame:
    """Per group: the kept (largest) value, the newest run date and its value, and files."""
    # Run dates are compared as numbers, as Spark sorts all rows to aggregate text.
    per_date = reported.withColumn("run_date", F.col("run_date").cast("int")).groupBy(*GROUP, "run_date").agg(F.max("value").alias("date_value"))
    return per_date.groupBy(*GROUP).agg(
        F.max("date_value").alias("kept_value"),
        F.max_by("date_value", F.when(F.col("date_value").isNotNull(), F.col("run_date"))).alias("newest_value"),
        P.run_date_text(F.max("run_date")).alias("newest_run_date"),
        F.count(F.lit(1)).alias("files"),
    )


def downward_revisions(raw: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Groups whose newest reported value is below the kept maximum."""
    groups = kept_and_newest(reported_values(raw, rules))
    return groups.where(F.col("newest_value") < F.col("kept_value")).select(
        *GROUP, "kept_value", "newest_value", "newest_run_date", "files"
    )


def value_history(raw: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Every version of each reported figure with the run dates between which it stood.

    A version starts on the first run date whose largest value differs from the one before; dates without
    a value change nothing. `valid_to` is the next version's start, null for the current one.
    """
    per_date = reported_values(raw, rules).groupBy(*GROUP, "run_date").agg(F.max("value").alias("value"))
    in_time = Window.partitionBy(*GROUP).orderBy("run_date")
    changed = per_date.withColumn("before", F.lag("value").over(in_time)).where(~F.col("value").eqNullSafe(F.col("before")))
    return changed.select(
        *GROUP,
        F.row_number().over(in_time).alias("version"),
        "value",
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(in_time).alias("valid_to"),
    )


def raw_of(groups: DataFrame, value: str) -> tuple[DataFrame, DataFrame]:
    """Raw cases and coverage rows, one per group, that hold the column `value` of each group.

    Groups that never had a value stay, as they do in staging.
    """
    rows = groups.select(
        "feed", F.col("country_name").alias("entity"), F.col("country_code").alias("code"), "year", "antigen", F.col(value).alias("value")
    )
    cases = rows.where(F.col("feed") == "cases").select("entity", "code", "year", F.col("value").cast("bigint").alias("measles_cases"))
    coverage = rows.where(F.col("feed") == "coverage").select("entity", "code", "year", "antigen", F.col("value").alias("coverage_pct"))
    return cases, coverage


def risk_from_raw(spark, raw_cases_df: DataFrame, raw_coverage_df: DataFrame, rules: RiskRules, count: int) -> DataFrame:
    """The risk mart of raw rows, of which there are at most `count`; each join takes them in parts of limited size."""
    stg_cases = stage_cases(spark, raw_cases_df, rules)
    stg_cov = stage_coverage(spark, raw_coverage_df, rules)
    dim = in_small_parts(dim_country(spark, stg_cov, stg_cases), count, keys=KEY)
    cases, coverage = (in_small_parts(staged, count, keys=KEY) for staged in (stg_cases, stg_cov))
    return country_year_risk(
        in_small_parts(fact_coverage(coverage, dim), count), in_small_parts(fact_cases(cases, dim), count), rules
    )


def revision_impact_on_risk(spark, raw: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Country-years whose band changes when the newest values replace the largest.

    Both values of each figure come from one aggregation of the raw rows, stored before the two marts are
    built from it. Each mart is normalised over its own panel, as a rebuild would be. A country-year that
    fans out to several mart rows is summarised by its highest score.
    """
    key = ["country_code", "country_name", "year"]
    groups = materialise(kept_and_newest(reported_values(raw, rules, with_blank=True)))
    count = groups.count()
    kept, newest = (risk_from_raw(spark, *raw_of(groups, f"{side}_value"), rules, count) for side in ("kept", "newest"))
    return _side_by_side(kept, newest, key, "kept", "newest", rules).where(
        ~F.col("kept_band").eqNullSafe(F.col("newest_band"))
    ).select(*key, "kept_score", "kept_band", "newest_score", "newest_band")


def _side_by_side(one: DataFrame, other: DataFrame, key: list[str], a: str, b: str, rules: RiskRules) -> DataFrame:
    """Per key the highest score of both marts with its band, null where a mart lacks the key, and `figures_differ`.

    The latter tells whether the marts have different sets of coverage and cases for the key.
    """
    figures = ["measles_coverage_pct", "measles_cases"]
    rows = one.select(*key, *figures, F.col("risk_score").alias("_a"), F.lit(None).cast(SCORE_TYPE).alias("_b")).unionByName(
        other.select(*key, *figures, F.lit(None).cast(SCORE_TYPE).alias("_a"), F.col("risk_score").alias("_b"))
    )
    pairs = rows.groupBy(*key, *figures).agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    best = pairs.groupBy(*key).agg(
        F.max("_a").alias(f"{a}_score"), F.max("_b").alias(f"{b}_score"),
        F.bool_or(F.col("_a").isNull() | F.col("_b").isNull()).alias("figures_differ"),
    )
    return best.withColumns({f"{s}_band": band(F.col(f"{s}_score"), rules.band_cuts, rules.band_labels) for s in (a, b)})


def delivery_impact_on_risk(spark, raw: DataFrame, delivered: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Country-years (by code) whose band changes once the `delivered` raw rows are loaded after `raw`, or that are new.

    `own_data_changed` is false where only the panel-wide extremes moved the band. Nothing is loaded.
    """
    rows = reported_values(raw, rules, with_blank=True).withColumn("loaded", F.lit(True)).unionByName(
        reported_values(delivered, rules, with_blank=True).withColumn("loaded", F.lit(False))
    )
    groups = materialise(rows.groupBy(*GROUP).agg(
        F.max(F.when(F.col("loaded"), F.col("value"))).alias("before_value"),
        F.max("value").alias("after_value"),
        F.bool_or("loaded").alias("loaded"),
    ))
    count = groups.count()
    before = risk_from_raw(spark, *raw_of(groups.where("loaded"), "before_value"), rules, count)
    after = risk_from_raw(spark, *raw_of(groups, "after_value"), rules, count)
    return _side_by_side(before, after, ["country_code", "year"], "before", "after", rules).where(
        ~F.col("before_band").eqNullSafe(F.col("after_band"))
    ).select(
        "country_code", "year", F.col("before_score").alias("score_before"), F.col("before_band").alias("band_before"),
        F.col("after_score").alias("score_after"), F.col("after_band").alias("band_after"),
        F.col("figures_differ").alias("own_data_changed"),
    )


def figures_at_scoring(log: DataFrame, raw: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Per logged scoring call, the scored year's figures in the files of its day and earlier, and those of today.

    A file without a run date is later than any call. A figure is the largest under any name of the code. The
    figures of a country-year are kept as one short list, an entry per run date, so each call joins one row.
    """
    names = {"cases": F.col("feed") == "cases", "mcv1": F.col("antigen") == rules.first_dose, "mcv2": F.col("antigen") == rules.second_dose}
    types = {"cases": "bigint", "mcv1": COVERAGE_TYPE, "mcv2": COVERAGE_TYPE}
    dated = reported_values(raw, rules).groupBy("country_code", "year", "run_date").agg(
        *[F.max(F.when(of, F.col("value"))).alias(n) for n, of in names.items()]
    )
    known = dated.groupBy("country_code", "year").agg(F.collect_list(F.struct("run_date", *names)).alias("known"))
    day = F.date_format(F.to_utc_timestamp("scored_at", F.current_timezone()), "yyyyMMdd")
    calls = log.select("prediction_id", "model_name", "country_code", "year", day.alias("day"))
    joined = calls.join(known, ["country_code", "year"], "left").withColumn(
        "then", F.filter("known", lambda v: v["run_date"] <= F.col("day"))
    )
    figures = {
        f"{n}_{when}": F.array_max(rows[n]).cast(types[n])
        for n in names for when, rows in (("then", F.col("then")), ("now", F.col("known")))
    }
    changed = [~F.col(f"{n}_then").eqNullSafe(F.col(f"{n}_now")) for n in names]
    return joined.withColumns(figures).select(
        "prediction_id", "model_name", "country_code", "year", *figures, (changed[0] | changed[1] | changed[2]).alias("changed")
    )
