"""Repeated loads, unreadable fields, split outputs, one saved model, and streams over part files."""

import uuid

import pytest
from pyspark.sql import functions as F

from panelrisk import jobs
from panelrisk.operators import logged, quality, revisions
from panelrisk.plans.build import line_tables
from panelrisk.plans.refresh import MODEL_NAME, Refresh
from panelrisk.session import read_table, shared_dir, stream_table
from panelrisk.sources import feeds, landing
from panelrisk.streaming import raw_stream, scores_stream
from tests.oracle import data_dir

CASES = "file_path string, entity string, code string, year string, cases string"
COVERAGE = "file_path string, entity string, code string, year string, coverage string"


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def _folder(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def test_snapshots_hold_every_line_with_small_files_set(spark, root):
    cases, _ = line_tables(spark, root)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "20")
    try:
        written = landing.land_snapshots(cases.withColumnRenamed("cases", "value"), _folder(spark, "small")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert sum(r["lines"] for r in written) == cases.count()


def test_retraining_replaces_the_model_that_predictions_load(spark, root):
    jobs.refresh_with_retrain(spark, root).collect()
    registry = f"{jobs.model_path(spark, root)}/registry"
    before = spark.read.parquet(registry).count()
    jobs.batch_predictions(spark, root).collect()
    assert spark.read.parquet(registry).count() == before
    jobs.refresh_with_retrain(spark, root).collect()
    assert spark.read.parquet(registry).count() == before + 1
    with pytest.raises(Exception):
        jobs.feature_importance(spark, f"{root}/no-such-folder")


def test_changed_rows_at_the_same_path_give_a_new_model(spark, root):
    folder = _folder(spark, "changing")
    cases, coverage = line_tables(spark, root)
    cases.write.parquet(f"{folder}/case_lines.parquet")
    coverage.write.parquet(f"{folder}/coverage_lines.parquet")
    saved = lambda: spark.read.parquet(f"{jobs.model_path(spark, folder)}/registry").count()
    for _ in range(2):
        assert jobs.feature_importance(spark, folder).count() == 10 and saved() == 1
    more = cases.where("year = '2010'").withColumn("cases", F.lit("123456"))  # made-up revision
    more.write.mode("append").parquet(f"{folder}/case_lines.parquet")
    jobs.classifier_evaluation(spark, folder).collect()
    assert saved() == 2


def test_damaged_model_is_an_error(spark):
    folder = _folder(spark, "damaged")
    spark.createDataFrame([("v1", f"{folder}/gone")], "version string, path string").write.parquet(f"{jobs.model_path(spark, folder)}/registry")
    with pytest.raises(Exception):
        jobs.feature_importance(spark, folder)


def test_score_stream_over_part_files_with_a_late_call(spark, root):
    folder = _folder(spark, "log")
    log = read_table(spark, root, "prediction_log")
    log.repartition(3).write.parquet(f"{folder}/prediction_log.parquet")
    table, checkpoint = f"{folder}/latest", f"{folder}/checkpoint"

    def run():
        calls = stream_table(spark, folder, "prediction_log")
        scores_stream.start_scores_upsert(calls, table, checkpoint).awaitTermination()
        return scores_stream.current_scores(spark, table)

    want = logged.latest_scores(logged.flat_scores(log))
    assert run().exceptAll(want).count() == 0 and run().count() == want.count()
    # A made-up call older than all others arrives after them, with one for a new country.
    valid = log.join(want.select("prediction_id"), "prediction_id", "left_semi").limit(1)
    late = valid.withColumn("prediction_id", F.lit("late")).withColumn("scored_at", F.lit("2001-01-01").cast("timestamp"))
    new = late.withColumn("prediction_id", F.lit("new")).withColumn("country_code", F.lit("QQQ"))
    late.union(new).select(*log.columns).write.mode("append").parquet(f"{folder}/prediction_log.parquet")
    got = run()
    assert got.where("prediction_id = 'late'").count() == 0 and got.where("prediction_id = 'new'").count() == 1
    assert got.count() == want.count() + 1
    assert got.exceptAll(logged.latest_scores(logged.flat_scores(spark.read.parquet(f"{folder}/prediction_log.parquet")))).count() == 0


def test_class_metrics_by_hand(spark):
    pairs = [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 4 + [(1, 2)]
    rows = logged.class_metrics(spark.createDataFrame([("m", *p) for p in pairs], "m string, l int, p int"), ["m"], "l", "p")
    got = {r["class"]: r for r in rows.collect()}
    assert got[1]["support"] == 6 and got[0]["support"] == 5
    assert got[1]["precision"] == pytest.approx(3 / 4) and got[1]["recall"] == pytest.approx(3 / 6)
    assert got[0]["precision"] == pytest.approx(4 / 6) and got[0]["f1"] == pytest.approx(2 * (4 / 6) * (4 / 5) / (4 / 6 + 4 / 5))


def test_country_year_without_coverage_is_no_revision(spark):
    # Made-up lines: Beta never reports coverage, Gamma is revised down.
    name = "a/measles_coverage_mcv1_{}.csv"
    cov = spark.createDataFrame([
        (name.format("20230105"), "Alpha", "AAA", "2020", "95"), (name.format("20230105"), "Beta", "BBB", "2020", None),
        (name.format("20230105"), "Gamma", "CCC", "2020", "94"), (name.format("20240105"), "Gamma", "CCC", "2020", "10"),
    ], COVERAGE)
    cases = spark.createDataFrame([("a/cases/measles_cases_20230105.csv", "Alpha", "AAA", "2020", "5")], CASES)
    raw = feeds.raw_rows(cases, cov)
    changed = revisions.revision_impact_on_risk(spark, raw).collect()
    assert {r["country_code"] for r in changed} == {"CCC"}
    down = revisions.downward_revisions(raw).collect()
    assert [(r["country_code"], float(r["kept_value"]), float(r["newest_value"])) for r in down] == [("CCC", 94.0, 10.0)]


def test_monthly_refresh_loads_new_files_once(spark, root):
    runs = {}
    for r in jobs.monthly_refresh(spark, root).collect():
        runs.setdefault(r["run"], {})[r["output"]] = r["rows"]
    full = {r["output"]: r["rows"] for r in jobs.full_refresh(spark, root).collect()}
    assert len(runs[0]) == 12 and runs[0]["raw_cases"] < runs[1]["raw_cases"]
    assert runs[1] == runs[2] == full | {"mart_measles_risk_predictions": full["mart_measles_risk_scoring"]}


def test_warehouse_is_kept_between_sessions(spark, root):
    folder, lines = _folder(spark, "kept"), line_tables(spark, root)
    first = Refresh(spark, folder).update(*lines).collect()
    tables = {t.name for t in spark.catalog.listTables("MART")}
    location = spark.table("MART.mart_measles_risk_scoring").inputFiles()
    models = spark.read.parquet(f"{folder}/models/{MODEL_NAME}/registry").count()
    for name in ("mart_measles_risk_scores", "mart_measles_risk_scoring"):  # as in a session with a new catalog
        spark.sql(f"DROP {'VIEW' if name.endswith('scores') else 'TABLE'} MART.{name}")
    again = Refresh(spark, folder)
    assert again.update(*lines).collect() == first and again.store.load_count() == 1
    assert spark.read.parquet(f"{folder}/models/{MODEL_NAME}/registry").count() == models == 1
    assert {t.name for t in spark.catalog.listTables("MART")} == tables
    assert spark.table("MART.mart_measles_risk_scoring").inputFiles() == location
    assert spark.table("MART.mart_measles_risk_scores").count() == {r["output"]: r["rows"] for r in first}["mart_measles_risk_scores"]
    # a load that no refresh followed is taken up by the next run
    late = lines[0].limit(1).withColumn("file_path", F.lit("a/cases/measles_cases_20991231.csv"))  # made-up file
    again.store.load_new(late, lines[1].limit(0))
    counts = {r["output"]: r["rows"] for r in Refresh(spark, folder).update(*lines).collect()}
    assert counts["raw_cases"] == {r["output"]: r["rows"] for r in first}["raw_cases"] + 1


def test_second_incremental_load_finds_nothing(spark, root):
    folder = _folder(spark, "store")
    assert jobs.incremental_raw_load(spark, root, folder).count() > 0
    assert jobs.incremental_raw_load(spark, root, folder).count() == 0


def test_staged_feed_needs_its_own_lines_only(spark, root):
    for table, job in (("case_lines", jobs.clean_cases), ("coverage_lines", jobs.clean_coverage)):
        folder = _folder(spark, table)
        read_table(spark, root, table).write.parquet(f"{folder}/{table}.parquet")
        assert job(spark, folder).exceptAll(job(spark, root)).isEmpty()


def test_best_threshold_by_hand(spark):
    calls = [("m", 0.9, 1), ("m", 0.4, 1), ("m", 0.4, 0), ("m", 0.3, 1), ("m", 0.1, 0), ("m", None, 1), ("none", 0.7, 0)]
    frame = spark.createDataFrame(calls, "model_name string, prob_high_risk double, label int")
    (row,) = logged.best_thresholds(frame).collect()
    assert (row["threshold"], row["precision"], row["recall"], row["calls"], row["positives"]) == (0.3, 0.75, 1.0, 5, 3)
    assert row["f1"] == pytest.approx(6 / 7) and row["f1_at_half"] == 0.5


def test_counts_taken_while_writing_equal_those_of_the_stored_tables(spark, tmp_path):
    root = data_dir("odd")
    job = Refresh(spark, str(tmp_path))
    job.run(read_table(spark, root, "case_lines"), read_table(spark, root, "coverage_lines"))
    places = {name: f"{layer}.{name}" for name, layer, _ in job.publisher.published}
    tables = {name: spark.table(places[name]) for name, _ in quality.NOT_NULL_CHECKS}
    assert sorted(quality.observed_not_null_checks(spark, job.seen).collect()) == sorted(quality.not_null_checks(tables).collect())
    for row in job.row_counts().collect():
        assert row["rows"] == spark.table(places[row["output"]]).count(), row["output"]


def test_stream_over_part_files_resumes_where_it_stopped(spark, root):
    parts = _folder(spark, "parts")
    for name in ("case_lines", "coverage_lines"):
        read_table(spark, root, name).repartition(3).write.parquet(f"{parts}/{name}.parquet")
    sink, checkpoint = f"{parts}/raw", f"{parts}/checkpoint"
    whole = jobs.raw_stream_load(spark, root)
    rows = raw_stream.run_with_restart(spark, parts, sink, checkpoint)
    assert rows.exceptAll(whole).isEmpty() and whole.exceptAll(rows).isEmpty()
    again = raw_stream.append_rows(raw_stream.stored_line_stream(spark, parts), sink, checkpoint)
    again.awaitTermination()
    assert spark.read.parquet(sink).count() == whole.count()


def test_last_state_of_the_check_history_is_the_check_report(spark):
    root = data_dir("odd")
    history = jobs.quality_history(spark, root)
    last = history.orderBy(F.desc_nulls_first("run_date")).first()["run_date"]
    columns = ["table_name", "column_name", "check_name", "failures", "passed"]
    assert sorted(history.where(F.col("run_date").eqNullSafe(F.lit(last))).select(columns).collect()) == sorted(
        jobs.check_report(spark, root).select(columns).collect()
    )
