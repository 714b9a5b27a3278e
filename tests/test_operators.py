"""Operators on small panels built here, checked against brute force."""

import itertools
from decimal import Decimal

from pyspark.sql import functions as F

from panelrisk.operators import features, logged, risk, staging, star
from panelrisk.plans.build import Warehouse


def test_top_k_keeps_ties_like_brute_force(spark):
    rows = [(y, f"C{i}", Decimal(s)) for y, i, s in [
        (2000, 1, "0.9"), (2000, 2, "0.9"), (2000, 3, "0.8"), (2000, 4, "0.7"), (2000, 5, "0.7"),
        (2000, 6, "0.1"), (2001, 1, "0.5"), (2001, 2, "0.5"), (2001, 3, "0.4"),
    ]]
    df = spark.createDataFrame(rows, "year int, code string, score decimal(8,7)")
    for k in (1, 2, 3, 4, 10):
        got = sorted((r["year"], r["code"], r["rank_in_group"])
                     for r in risk.top_k_per_group(df, "year", "score", k, buckets=3).collect())
        want = []
        for y, grp in itertools.groupby(sorted(rows), key=lambda r: r[0]):
            grp = list(grp)
            for r in grp:
                rank = 1 + sum(1 for o in grp if o[2] > r[2])
                if rank <= k:
                    want.append((y, r[1], rank))
        assert got == sorted(want), k


def _raw(spark):
    # A made-up panel: a code with two names, a null name, repeats, a revision down, an early year.
    cases = spark.createDataFrame(
        [
            ("Alpha", "aaa", 2001, 10), ("Alpha", "aaa", 2001, 7), ("Alpha", "aaa", 2001, 10),
            ("Alpha", "aaa", 2003, 900), ("Alpha", "aaa", 2004, 0), ("ALPHA ISLANDS", "AAA", 2003, 5),
            ("Beta", "bbb", 1999, 50), ("Beta", "bbb", 2002, 600), (None, "ccc", 2002, 1),
            ("Gamma", None, 2002, 3), ("Gamma", "ggg", None, 3),
        ],
        "entity string, code string, year int, measles_cases bigint",
    )
    coverage = spark.createDataFrame(
        [
            ("Alpha", "aaa", 2001, "MCV1", Decimal("90.5")), ("Alpha", "aaa", 2001, "MCV2", Decimal("80")),
            ("Alpha", "aaa", 2003, "MCV1", Decimal("101.25")), ("Beta", "bbb", 2002, "MCV2", Decimal("40")),
            ("Beta", "bbb", 2005, "MCV1", None),
        ],
        "entity string, code string, year int, antigen string, coverage_pct decimal(38,4)",
    )
    return Warehouse(spark, cases, coverage)


def test_staging_rules(spark):
    wh = _raw(spark)
    got = {(r[0], r[1], r[2]): r[3] for r in wh.stg_cases.collect()}
    assert got[("AAA", "ALPHA", 2001)] == 10 and ("BBB", "BETA", 1999) not in got
    assert ("CCC", None, 2002) in got and all(k[0] is not None and k[2] is not None for k in got)
    cov = {(r[0], r[1], r[2]): r for r in wh.stg_coverage.collect()}
    a = cov[("AAA", "ALPHA", 2001)]
    assert (a[3], a[4], a[5]) == (Decimal("90.5000"), Decimal("80.0000"), Decimal("90.5000"))
    b = cov[("BBB", "BETA", 2002)]
    assert b[3] is None and b[4] == Decimal("40.0000") and b[5] is None
    assert ("BBB", "BETA", 2005) in cov


def test_duplicating_raw_changes_nothing(spark):
    wh = _raw(spark)
    doubled = Warehouse(spark, wh.raw_cases.unionByName(wh.raw_cases), wh.raw_coverage.unionByName(wh.raw_coverage))
    for a, b in [(wh.country_year_risk, doubled.country_year_risk), (wh.training, doubled.training),
                 (wh.scoring, doubled.scoring)]:
        assert sorted(a.collect()) == sorted(b.collect())


def test_risk_scores_in_unit_interval_and_fanout(spark):
    wh = _raw(spark)
    rows = wh.country_year_risk.collect()
    assert all(Decimal(0) <= r["risk_score"] <= Decimal(1) for r in rows)
    # Coverage row AAA/2003 matches two case rows (two names), so it appears twice.
    assert sum(1 for r in rows if r["country_code"] == "AAA" and r["year"] == 2003) == 2
    gaps = {(r["country_code"], r["year"]): r["coverage_gap_vs_95"] for r in rows}
    assert gaps[("AAA", 2003)] == Decimal("0.0000") and gaps[("BBB", 2005)] == Decimal("95.0000")


def test_training_and_scoring_partition_cases_with_one_name(spark):
    wh = _raw(spark)
    one_name = wh.fact_cases.where(F.col("country_name") != "ALPHA ISLANDS")
    dim = wh.dim_country.where(F.col("country_name") != "ALPHA ISLANDS")
    train = features.training_set(one_name, wh.fact_coverage, dim)
    score = features.scoring_set(one_name, wh.fact_coverage, dim)
    assert train.count() + score.count() == one_name.count()
    labels = {(r["country_code"], r["year"]): r["high_risk_next_year"] for r in train.collect()}
    assert labels[("AAA", 2001)] == 1 and labels[("AAA", 2003)] == 0
    # CCC has no name, so it never reaches the facts.
    assert {r["country_code"] for r in score.collect()} == {"AAA", "BBB"}


def test_multi_name_codes(spark):
    wh = _raw(spark)
    got = star.multi_name_countries(wh.dim_country).collect()
    assert [(r["country_code"], r["name_count"], r["names"]) for r in got] == [
        ("AAA", 2, ["ALPHA", "ALPHA ISLANDS"])
    ]


def test_staging_sql_matches_for_named_tables(spark):
    wh = _raw(spark)
    wh.raw_cases.createOrReplaceTempView("raw_cases_for_test")
    via_name = spark.sql(staging.stage_cases_sql("raw_cases_for_test"))
    assert sorted(via_name.collect()) == sorted(wh.stg_cases.collect())


def _brute_streaks(rows, target=95):
    """Longest run of consecutive years at target per key, earliest on ties, by enumeration."""
    out = {}
    keys = sorted({(c, n) for c, n, _, _ in rows}, key=str)
    for key in keys:
        vals = {y: v for c, n, y, v in rows if (c, n) == key}
        hits = {y for y, v in vals.items() if v is not None and v >= target}
        best = (0, None, None)
        for start in sorted(hits):
            end = start
            while end + 1 in hits:
                end += 1
            if end - start + 1 > best[0]:
                best = (end - start + 1, start, end)
        out[key] = (sum(v is not None for v in vals.values()), len(hits), *best)
    return out


def test_coverage_streaks_match_enumeration(spark):
    # A made-up coverage panel: a missing year, a null first dose, a value exactly on target,
    # two runs of equal length, a country never at target and one with a null name.
    d = Decimal
    rows = [
        ("AAA", "ALPHA", 2000, d("95")), ("AAA", "ALPHA", 2001, d("96.5")), ("AAA", "ALPHA", 2003, d("99")),
        ("AAA", "ALPHA", 2004, d("97")), ("AAA", "ALPHA", 2005, d("94.9999")), ("AAA", "ALPHA", 2006, d("100")),
        ("BBB", "BETA", 2000, d("80")), ("BBB", "BETA", 2001, None),
        ("CCC", "GAMMA", 2000, d("98")), ("CCC", "GAMMA", 2001, None), ("CCC", "GAMMA", 2002, d("98")),
        ("CCC", "GAMMA", 2003, d("98")), ("CCC", "GAMMA", 2004, d("98")),
        ("DDD", None, 2010, d("99")), ("DDD", None, 2011, d("99")),
        ("AAA", "ALPHA ISLANDS", 2001, d("120")),
    ]
    df = spark.createDataFrame(rows, "country_code string, country_name string, year int, "
                                     "measles_coverage_mcv1_pct decimal(38,4)")
    got = {
        (r["country_code"], r["country_name"]): (
            r["reported_years"], r["years_at_target"], r["longest_streak"], r["streak_first_year"],
            r["streak_last_year"],
        )
        for r in risk.coverage_above_target_streaks(df).collect()
    }
    assert got == _brute_streaks(rows)
    assert got[("AAA", "ALPHA")] == (6, 5, 2, 2000, 2001)


def test_model_drift_compares_with_previous_scored_year(spark):
    # Made-up scoring calls: a gap between scored years, a call without a year, an invalid call.
    rows = [
        ("m1", 2012, 1, 0.9), ("m1", 2012, 0, 0.2), ("m1", 2015, 1, 0.8), ("m1", None, 1, 0.7),
        ("m2", 2012, 0, 0.1), ("m2", 2015, None, None),
    ]
    schema = "model_name string, year int, predicted_class int, prob_high_risk double"
    scores = spark.createDataFrame(rows, schema)
    got = {(r["model_name"], r["year"]): r for r in logged.model_drift_by_year(scores).collect()}
    assert got[("m1", 2012)]["high_share"] == 0.5
    assert got[("m1", 2012)]["high_share_change"] is None
    assert got[("m1", 2015)]["high_share_change"] == 0.5
    assert got[("m1", None)]["high_share_change"] is None
    assert abs(got[("m1", 2012)]["all_models_high_share"] - 1 / 3) < 1e-12
    assert got[("m2", 2015)]["valid_calls"] == 0 and got[("m2", 2015)]["high_share"] is None
    assert got[("m2", 2015)]["calls"] == 1
