"""Jobs that write: load-once ingest, snapshot landing, refresh, publish, model."""

import uuid

import pytest
from pyspark.sql import functions as F

from panelrisk import jobs
from panelrisk.plans.build import line_tables
from panelrisk.plans.refresh import Refresh
from panelrisk.session import read_table, shared_dir
from panelrisk.sources import feeds, landing
from tests.oracle import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def _folder(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def test_checkpoint_update_adds_only_new_feed_files(spark, root):
    before = read_table(spark, root, "load_checkpoint")
    after = jobs.checkpoint_update(spark, root)
    assert after.count() == after.select("path").distinct().count()
    kept = before.join(after, ["path", "loaded_at", "rows_loaded"], "left_anti").count()
    assert kept == 0
    added = after.join(before, "path", "left_anti")
    routed = feeds.route_objects(read_table(spark, root, "landing_objects"))
    assert added.join(routed.where(F.col("feed").isNull()), "path").count() == 0


def test_snapshot_rerun_replaces_same_day(spark, root):
    folder = _folder(spark, "snap")
    cases, _ = line_tables(spark, root)
    lines = cases.withColumnRenamed("cases", "value")
    one_day = lines.where(F.col("file_path").contains("20190105"))
    first = landing.land_snapshots(one_day, folder).collect()
    assert len(first) == 1 and first[0]["lines"] == one_day.count()
    again = landing.land_snapshots(one_day.limit(3), folder).collect()
    assert again[0]["lines"] == 3
    other = lines.where(F.col("file_path").contains("20190205"))
    landing.land_snapshots(other, folder)
    files = feeds.scan_feed(spark, folder).groupBy("file_path").count().collect()
    assert sorted(r["count"] for r in files) == sorted([3, other.count()])


def test_landed_csv_round_trip(spark, root):
    folder = _folder(spark, "mirror")
    cases, _ = line_tables(spark, root)
    landing.land_files(cases.withColumnRenamed("cases", "value"), folder)
    back = feeds.scan_feed(spark, folder).withColumn("file_path", feeds.relative_path("file_path", folder))
    want = cases.withColumnRenamed("cases", "value")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_refresh_twice_gives_same_tables(spark, root):
    folder = _folder(spark, "refresh")
    cases, coverage = line_tables(spark, root)
    job = Refresh(spark, folder)
    first = {r["output"]: r["rows"] for r in job.run(cases, coverage).collect()}
    snap = spark.table("MART.mart_measles_country_year_risk").collect()
    second = {r["output"]: r["rows"] for r in Refresh(spark, folder).run(cases, coverage).collect()}
    assert first == second and len(first) == 11
    assert sorted(spark.table("MART.mart_measles_country_year_risk").collect()) == sorted(snap)
    kinds = {(d.name, d.tableType) for db in ("stage", "core", "mart") for d in spark.catalog.listTables(db)}
    assert ("stg_measles_cases", "VIEW") in kinds and ("dim_country", "VIEW") in kinds
    assert ("fact_measles_cases", "EXTERNAL") in kinds


def test_evaluation_supports_match_test_part(spark, root):
    split = jobs.holdout_split(spark, root)
    metrics = {r["class"]: r for r in jobs.classifier_evaluation(spark, root).collect()}
    test = split.where("split = 'test'")
    assert metrics[1]["support"] == test.where("high_risk_next_year = 1").count()
    assert metrics[0]["support"] == test.where("high_risk_next_year = 0").count()


def test_download_landing_and_listing(spark, root):
    folder = _folder(spark, "download")
    # Made-up downloaded lines of the first-dose feed.
    lines = spark.createDataFrame(
        [("Alpha", "AAA", "2020", "91.5"), ("Beta, the", " BBB", "2020", None)],
        "entity string, code string, year string, value string",
    )
    out = landing.land_download(lines, folder, "coverage", "MCV1", run_date="20240105").collect()
    assert [(r["feed"], r["antigen"], r["run_date"], r["path"], r["lines"]) for r in out] == [
        ("coverage", "MCV1", "20240105", "coverage/run_date=20240105/measles_coverage_mcv1.csv", 2)
    ]
    listing = feeds.list_objects(spark, folder).collect()
    assert [r["path"] for r in listing] == ["coverage/run_date=20240105/measles_coverage_mcv1.csv"]
    manifest = feeds.manifest(feeds.list_objects(spark, folder)).collect()
    assert manifest[0]["dataset"] == "coverage" and manifest[0]["run_date"] == "20240105"
    back = feeds.scan_feed(spark, folder).orderBy("entity").collect()
    assert [(r["entity"], r["code"], r["value"]) for r in back] == [("Alpha", "AAA", "91.5"), ("Beta, the", " BBB", None)]
    assert len(landing.utc_run_date()) == 8


REFRESH_SQL = {
    "raw_cases": "RAW_CASES_LOAD",
    "raw_coverage": "RAW_COVERAGE_LOAD",
    "stg_measles_cases": "CLEAN_CASES",
    "stg_measles_coverage": "CLEAN_COVERAGE",
    "dim_country": "DIM_COUNTRY",
    "fact_measles_cases": "FACT_CASES",
    "fact_measles_coverage": "FACT_COVERAGE",
    "mart_measles_country_year_risk": "COUNTRY_YEAR_RISK",
    "mart_measles_risk_training": "RISK_TRAINING_SET",
    "mart_measles_risk_scoring": "RISK_SCORING_SET",
    "check_report": "CHECK_REPORT",
}


def test_refresh_counts_match_reference_sql(spark):
    from panelrisk.operators import reference_sql
    from tests.oracle import duck

    root = data_dir("odd")
    con = duck(root)
    got = {r["output"]: r["rows"] for r in jobs.refresh_with_retrain(spark, root).collect()}
    for output, const in REFRESH_SQL.items():
        want = con.sql(f"SELECT count(*) FROM ({getattr(reference_sql, const)})").fetchall()[0][0]
        assert got[output] == want, output
    scoring = got["mart_measles_risk_scoring"]
    assert got["model_metrics"] == 2 and got["feature_importance"] == 10
    assert got["mart_measles_risk_predictions"] == scoring and got["mart_measles_risk_scores"] == scoring
    assert len(got) == 15
    published = {(r["name"], r["layer"], r["kind"]) for r in jobs.layered_publish(spark, root).collect()}
    assert published == {
        ("stg_measles_cases", "STAGE", "view"), ("stg_measles_coverage", "STAGE", "view"),
        ("dim_country", "CORE", "view"), ("fact_measles_cases", "CORE", "table"),
        ("fact_measles_coverage", "CORE", "table"), ("mart_measles_country_year_risk", "MART", "table"),
        ("mart_measles_risk_training", "MART", "table"), ("mart_measles_risk_scoring", "MART", "table"),
    }
