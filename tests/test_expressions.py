"""Column expressions on small rows built here, including odd ones."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelrisk.functions import parsing as P
from panelrisk.functions import predictions as PJ
from panelrisk.functions.scoring import band, minmax, weighted_score
from panelrisk.settings import DEFAULT_RULES


def test_exact_score_lands_on_band_cut(spark):
    df = spark.createDataFrame(
        [(Decimal("0.750000"), Decimal("0.125000"))], "nc decimal(7,6), ng decimal(7,6)"
    )
    out = df.select(weighted_score([("nc", Decimal("0.6")), ("ng", Decimal("0.4"))]).alias("s"))
    out = out.select("s", band(F.col("s"), DEFAULT_RULES.band_cuts, DEFAULT_RULES.band_labels).alias("b"))
    row = out.first()
    # In binary floating point this sum is 0.49999999999999994 and would band MEDIUM.
    assert row["s"] == Decimal("0.5000000") and row["b"] == "HIGH"


def test_band_edges_and_null(spark):
    df = spark.createDataFrame(
        [(Decimal(x),) if x is not None else (None,) for x in ["0", "0.2499999", "0.25", "0.5", "0.75", "1", None]],
        "s decimal(8,7)",
    )
    got = [r["b"] for r in df.select(band(F.col("s"), DEFAULT_RULES.band_cuts, DEFAULT_RULES.band_labels).alias("b")).collect()]
    assert got == ["LOW", "LOW", "MEDIUM", "HIGH", "CRITICAL", "CRITICAL", None]


def test_minmax_half_up_and_constant(spark):
    df = spark.createDataFrame([(1, 0, 3), (2, 0, 3), (5, 5, 5)], "v bigint, lo bigint, hi bigint")
    got = [r["n"] for r in df.select(minmax(F.col("v"), F.col("lo"), F.col("hi")).alias("n")).collect()]
    assert got == [Decimal("0.333333"), Decimal("0.666667"), Decimal("0.000000")]


def test_field_parsing(spark):
    rows = [("1,234",), ("2.5",), ("",), ("  ",), (None,), ("12,5",), ("x1",)]
    df = spark.createDataFrame(rows, "t string")
    out = df.where("t is null or t <> 'x1'").select(P.parse_count("t").alias("n"), P.parse_percent("t").alias("p")).collect()
    assert [r["n"] for r in out] == [1234, 3, 0, 0, 0, 125]
    assert [r["p"] for r in out] == [Decimal("1234.0000"), Decimal("2.5000"), None, None, None, Decimal("125.0000")]
    assert [r["bad"] for r in df.select(P.is_bad_number("t").alias("bad")).collect()] == [False] * 6 + [True]
    for parse in (P.parse_count, P.parse_percent, P.parse_year):
        with pytest.raises(Exception, match="unreadable"):
            df.where("t = 'x1'").select(parse("t")).collect()


def test_path_routing(spark):
    paths = [
        "a/cases/measles_cases_20240105.csv",
        "a/coverage/run_date=20240105/measles_coverage_mcv1.csv",
        "a/coverage/measles_coverage_mcv2_20240105.csv",
        "a/cases/measles_cases_20240105.csv.tmp",
        "a/coverage/run_date=20240105/_SUCCESS",
        "a/coverage/measles_coverage_mcv3_20240105.csv",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    out = df.select(P.feed_of("p").alias("f"), P.coverage_antigen("p").alias("a"), P.run_date_of("p").alias("d")).collect()
    assert [r["f"] for r in out] == ["cases", "coverage", "coverage", None, None, None]
    assert [r["a"] for r in out][:3] == [None, "MCV1", "MCV2"]
    assert [r["d"] for r in out][:3] == ["20240105"] * 3


def test_first_dose_named_in_a_path_counts(spark):
    paths = ["a/measles_coverage_mcv2_old/measles_coverage_mcv1_20240105.csv", "a/measles_coverage_mcv1.d/measles_coverage_mcv2.csv"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    assert [r["a"] for r in df.select(P.coverage_antigen("p").alias("a")).collect()] == ["MCV2", "MCV1"]


def test_prediction_json_reasons(spark):
    # Model outputs made up for the test, one per failure reason and two valid shapes.
    texts = [
        '{"class":"1","probability":{"0":0.25,"1":0.75}}',
        '{"probability": {"1": 0.1, "0": 0.9}, "class": 0}',
        None,
        '{"class":"0","probability":{"0":0.6',
        '{"class":"1","probability":{"0":0.3}}',
        '{"class":"1","probability":{"0":0.3,"1":0.3}}',
        '{"class":"2","probability":{"0":0.5,"1":0.5}}',
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(
        PJ.rejection_reason(F.col("t")).alias("r"),
        PJ.class_int(PJ.parsed(F.col("t"))).alias("c"),
        PJ.probability(PJ.parsed(F.col("t")), "1").alias("p1"),
    ).collect()
    assert [r["r"] for r in out] == [None, None, "null", "unparseable", "incomplete", "inconsistent", "inconsistent"]
    assert [r["c"] for r in out][:2] == [1, 0]
    assert [r["p1"] for r in out][:2] == [0.75, 0.1]
