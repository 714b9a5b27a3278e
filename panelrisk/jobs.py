"""Runnable jobs: each takes a SparkSession and the folder holding the
landed tables (``case_lines``, ``coverage_lines``, ``landing_objects``,
``load_checkpoint``, ``prediction_log`` as Parquet) and returns a DataFrame.

Read-only jobs return lazy DataFrames. Jobs whose purpose is to write
(loads, publishes, refreshes, streams, model training) do their writes
under a new run folder inside the shared folder named by
``spark.checkpoint.dir`` and return a DataFrame read back from what they
wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.operators import features, logged, model, panel, quality, revisions, risk, star
from panelrisk.plans.build import Warehouse, build, build_stored, line_tables
from panelrisk.plans.catch_up import StagedWarehouse
from panelrisk.plans.publish import Publisher
from panelrisk.plans.refresh import MODEL_NAME, Refresh
from panelrisk.session import materialise, path_status, read_table, run_folder, shared_dir, stream_table
from panelrisk.sources import delivery, feeds, ingest, landing
from panelrisk.streaming import raw_stream, scores_stream

# ---------------------------------------------------------------- raw layer


def raw_cases_load(spark: SparkSession, root: str) -> DataFrame:
    """Append one typed row per landed cases line to the raw cases table; the table's rows."""
    cases, coverage = line_tables(spark, root)
    store = ingest.LoadStore(spark, run_folder(spark, "raw-load"))
    store.load_new(cases, coverage.where(F.lit(False)))
    return store.raw_cases().drop("file_path")


def raw_coverage_load(spark: SparkSession, root: str) -> DataFrame:
    """Append one typed row per coverage line of either dose to the raw coverage table; its rows."""
    cases, coverage = line_tables(spark, root)
    store = ingest.LoadStore(spark, run_folder(spark, "raw-load"))
    store.load_new(cases.where(F.lit(False)), coverage)
    return store.raw_coverage().drop("file_path")


def feed_line_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: line counts, blanks, early years, bad values, repeats."""
    cases, coverage = line_tables(spark, root)
    return quality.feed_profiles(cases, coverage)


def code_variant_report(spark: SparkSession, root: str) -> DataFrame:
    """Codes that differ only by surrounding spaces, kept apart by staging."""
    cases, coverage = line_tables(spark, root)
    return quality.code_variant_report(cases.select("code").unionByName(coverage.select("code")))


def _raw_rows(spark: SparkSession, root: str) -> DataFrame:
    cases, coverage = line_tables(spark, root)
    return feeds.raw_rows(cases, coverage)


def downward_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Country-years whose newest report is below the kept maximum."""
    return revisions.downward_revisions(_raw_rows(spark, root))


def revision_impact_on_risk(spark: SparkSession, root: str) -> DataFrame:
    """Country-years whose band would change if the newest values were kept."""
    return revisions.revision_impact_on_risk(spark, _raw_rows(spark, root))


def delivery_dry_run(spark: SparkSession, root: str) -> DataFrame:
    """Country-years whose band would change if the delivered files were loaded; loads and publishes nothing.

    The readable files are stored first, so that no filter reaches, and stops at, a line of the other ones.
    """
    lines = materialise(delivery.clean_files(delivery.split_lines(read_table(spark, root, "incoming_lines"))))
    return revisions.delivery_impact_on_risk(spark, _raw_rows(spark, root), feeds.typed_lines(lines))


def scoring_input_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per logged scoring call, the figures known when it was made beside those known now."""
    return revisions.figures_at_scoring(read_table(spark, root, "prediction_log"), _raw_rows(spark, root))


def reported_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each reported figure; replaces CORE.reported_value_history."""
    return _published_table(spark, revisions.value_history(_raw_rows(spark, root)), "CORE", "reported_value_history")


# ------------------------------------------------------- staging and core


def _staged_view(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Load the landed lines of one feed and read its published staging view; the other feed isn't needed."""
    job = Refresh(spark, run_folder(spark, "views"))
    none = spark.createDataFrame([], "file_path string, entity string, code string, year string, cases string, coverage string")
    lines = {"cases": none, "coverage": none, feed: read_table(spark, root, "case_lines" if feed == "cases" else "coverage_lines")}
    job.store.load_new(lines["cases"], lines["coverage"])
    return spark.table(job.publish_staged(feed)[1])


def _published_table(spark: SparkSession, rows: DataFrame, layer: str, name: str) -> DataFrame:
    """Replace the table `layer.name` with `rows` and read what was stored."""
    publisher = Publisher(spark, f"{run_folder(spark, name)}/warehouse")
    publisher.table(rows, layer, name)
    return spark.read.parquet(publisher.table_path(layer, name))


def clean_cases(spark: SparkSession, root: str) -> DataFrame:
    """Staged cases, published as the view STAGE.stg_measles_cases."""
    return _staged_view(spark, root, "cases")


def clean_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Staged coverage of both doses, published as the view STAGE.stg_measles_coverage."""
    return _staged_view(spark, root, "coverage")


def dim_country(spark: SparkSession, root: str) -> DataFrame:
    """Every code and name pair, published as the view CORE.dim_country."""
    return spark.table(Refresh(spark, run_folder(spark, "views")).publish_views(*line_tables(spark, root))[-1])


def fact_cases(spark: SparkSession, root: str) -> DataFrame:
    """Staged cases with a known country; replaces CORE.fact_measles_cases."""
    return _published_table(spark, build(spark, root).fact_cases, "CORE", "fact_measles_cases")


def fact_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Staged coverage with a known country; replaces CORE.fact_measles_coverage."""
    return _published_table(spark, build(spark, root).fact_coverage, "CORE", "fact_measles_coverage")


def multi_name_countries(spark: SparkSession, root: str) -> DataFrame:
    return star.multi_name_countries(build(spark, root).dim_country)


def dose_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Country-years whose second-dose coverage exceeds the first dose."""
    return quality.dose_order_violations(build(spark, root).fact_coverage)


def unnamed_staged_rows(spark: SparkSession, root: str) -> DataFrame:
    wh = build(spark, root)
    return quality.unnamed_staged_rows(wh.stg_cases, wh.stg_coverage)


# ------------------------------------------------------------- risk mart


def country_year_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk score and band per country-year; replaces MART.mart_measles_country_year_risk."""
    return _published_table(spark, build(spark, root).country_year_risk, "MART", "mart_measles_country_year_risk")


def risk_band_summary(spark: SparkSession, root: str) -> DataFrame:
    return risk.risk_band_summary(build(spark, root).country_year_risk)


def highest_risk_per_year(spark: SparkSession, root: str) -> DataFrame:
    return risk.highest_risk_per_year(build(spark, root).country_year_risk)


def top_risk_countries(spark: SparkSession, root: str) -> DataFrame:
    return risk.top_risk_countries(build(spark, root).country_year_risk)


def country_risk_history(spark: SparkSession, root: str) -> DataFrame:
    return risk.country_risk_history(build(spark, root).country_year_risk)


def risk_normalisation_bounds(spark: SparkSession, root: str) -> DataFrame:
    return risk.risk_normalisation_bounds(build(spark, root).country_year_risk)


def coverage_shortfall_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year, how many countries miss the first-dose target and by how much on average."""
    wh = build(spark, root)
    lines = sum(part.count() for part in line_tables(spark, root))
    return risk.coverage_shortfall_by_year(revisions.risk_from_raw(spark, wh.raw_cases, wh.raw_coverage, wh.rules, lines))


def dose_dropout_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the drop from first- to second-dose coverage among countries reporting both."""
    return risk.dose_dropout_by_year(build(spark, root).fact_coverage)


def coverage_above_target_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per country, years at the first-dose target and the longest consecutive run of them."""
    return risk.coverage_above_target_streaks(build(spark, root).fact_coverage)


def conformed_country_panel(spark: SparkSession, root: str) -> DataFrame:
    """One row per country and year under one current name; replaces MART.conformed_country_panel."""
    return _conformed_panel(spark, root, build(spark, root))


def _conformed_panel(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    cases, coverage = line_tables(spark, root)
    names = ["file_path", "entity", "code"]
    rows = panel.conformed_panel(
        wh.stg_cases, wh.stg_coverage, cases.select(*names).unionByName(coverage.select(*names)),
        read_table(spark, root, "country_regions"), read_table(spark, root, "country_population"),
    )
    return _published_table(spark, rows, "MART", "conformed_country_panel")


def regional_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Per region and year: weighted coverage, incidence, countries below the target and mean risk."""
    wh = build_stored(spark, root)
    return panel.regional_risk_report(_conformed_panel(spark, root, wh), wh.country_year_risk)


def coverage_incidence_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per region, how first-dose coverage relates to incidence in the same and the next three years."""
    return panel.coverage_incidence_lag(conformed_country_panel(spark, root))


def gap_filled_panel(spark: SparkSession, root: str) -> DataFrame:
    """An unbroken yearly series per country, with coverage between reported years filled in and marked."""
    return panel.gap_filled_panel(conformed_country_panel(spark, root), read_table(spark, root, "country_population"))


def epidemiological_features(spark: SparkSession, root: str) -> DataFrame:
    """Incidence, recent and regional, and years since the last outbreak; replaces MART.epidemiological_features."""
    rows = panel.epidemiological_features(conformed_country_panel(spark, root))
    return _published_table(spark, rows, "MART", "epidemiological_features")


def campaign_priorities(spark: SparkSession, root: str) -> DataFrame:
    """Countries ranked by their vaccination gap, overall and within their region."""
    return panel.campaign_priorities(conformed_country_panel(spark, root))


# ---------------------------------------------------------- feature marts


def risk_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Labelled lag features; replaces MART.mart_measles_risk_training."""
    return _published_table(spark, build(spark, root).training, "MART", "mart_measles_risk_training")


def risk_scoring_set(spark: SparkSession, root: str) -> DataFrame:
    """Lag features of each country's latest year; replaces MART.mart_measles_risk_scoring."""
    return _published_table(spark, build(spark, root).scoring, "MART", "mart_measles_risk_scoring")


def training_label_balance(spark: SparkSession, root: str) -> DataFrame:
    return features.training_label_balance(build(spark, root).training)


def country_panel_gaps(spark: SparkSession, root: str) -> DataFrame:
    return features.country_panel_gaps(build(spark, root).fact_cases)


def unseen_scoring_countries(spark: SparkSession, root: str) -> DataFrame:
    wh = build(spark, root)
    return features.unseen_scoring_countries(wh.scoring, wh.training)


# ------------------------------------------------------------------ checks


def not_null_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_null_checks(build(spark, root).tables())


def referential_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.referential_checks(build(spark, root).tables())


def check_report(spark: SparkSession, root: str) -> DataFrame:
    """All data checks with their failure counts; replaces MART.check_report.

    Both staged feeds are checkpointed first, so the checked tables don't read the raw lines again.
    """
    wh = build(spark, root)
    wh.stg_cases, wh.stg_coverage = materialise(wh.stg_cases), materialise(wh.stg_coverage)
    return _published_table(spark, wh.check_report(), "MART", "check_report")


def quality_history(spark: SparkSession, root: str) -> DataFrame:
    """Every data check as it stood after each run date's files; replaces MART.quality_history."""
    return _published_table(spark, quality.check_history(_raw_rows(spark, root)), "MART", "quality_history")


# ------------------------------------------------------ landing and ingest


def feed_file_routing(spark: SparkSession, root: str) -> DataFrame:
    """Every landed object tagged with its feed, dose and run date."""
    return feeds.route_objects(read_table(spark, root, "landing_objects"))


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and run date, the feed files present in the landing area."""
    return feeds.manifest(read_table(spark, root, "landing_objects"))


def _incremental_store(spark: SparkSession, root: str, folder: str | None, with_listing: bool) -> tuple[ingest.LoadStore, str]:
    """The raw store in `folder` after loading its new files; a new one starts with the recorded load checkpoint."""
    store = ingest.LoadStore(spark, folder or run_folder(spark, "incremental-load"))
    if not store.load_count():
        store.seed_checkpoint(read_table(spark, root, "load_checkpoint"))
    cases, coverage = line_tables(spark, root)
    listing = read_table(spark, root, "landing_objects") if with_listing else None
    load_id = store.load_new(cases, coverage, listing)
    return store, load_id


def incremental_raw_load(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Raw rows appended for files not recorded yet; a second run on the same store folder appends none."""
    store, load_id = _incremental_store(spark, root, folder, with_listing=False)
    return store.loaded_rows(load_id)


def checkpoint_update(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The load checkpoint after an incremental load."""
    store, _ = _incremental_store(spark, root, folder, with_listing=True)
    return store.checkpoint()


def strict_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Append the delivered files that can be read as a whole to the raw tables; the rows appended.

    The unreadable lines of all other files go to RAW.stopped_lines.
    """
    split = materialise(delivery.split_lines(read_table(spark, root, "incoming_lines")))
    _published_table(spark, delivery.stopped_lines(split), "RAW", "stopped_lines")
    lines = delivery.clean_files(split)
    store = ingest.LoadStore(spark, run_folder(spark, "strict-load"))
    load_id = store.load_new(lines.withColumnRenamed("value", "cases"), lines.withColumnRenamed("value", "coverage"))
    return store.loaded_rows(load_id)


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed files against the checkpoint: loaded, pending, changed or missing."""
    cases, coverage = line_tables(spark, root)
    return ingest.reconcile(
        read_table(spark, root, "landing_objects"),
        read_table(spark, root, "load_checkpoint"),
        ingest.line_counts(cases, coverage),
    )


# ------------------------------------------------- logged model outputs


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return logged.flat_scores(read_table(spark, root, "prediction_log"))


def risk_scores_view(spark: SparkSession, root: str) -> DataFrame:
    """Logged outputs flattened to a class and two probabilities, published as a view."""
    scores = _scores(spark, root)
    scores.createOrReplaceTempView("mart_measles_risk_scores")
    return spark.table("mart_measles_risk_scores")


def prediction_json_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Logged outputs set aside as missing, unreadable, incomplete or inconsistent."""
    bad = logged.quarantine(read_table(spark, root, "prediction_log"))
    path = f"{run_folder(spark, 'quarantine')}/prediction_quarantine"
    bad.write.parquet(path)
    return spark.read.parquet(path)


def latest_logged_scores(spark: SparkSession, root: str) -> DataFrame:
    return logged.latest_scores(_scores(spark, root))


def model_disagreement(spark: SparkSession, root: str) -> DataFrame:
    return logged.model_disagreement(_scores(spark, root))


def model_score_summary(spark: SparkSession, root: str) -> DataFrame:
    return logged.model_score_summary(_scores(spark, root))


def model_drift_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per model and scored year, the high-risk share and its drift over years and models."""
    return logged.model_drift_by_year(_scores(spark, root))


def logged_prediction_evaluation(spark: SparkSession, root: str) -> DataFrame:
    return logged.logged_prediction_evaluation(_scores(spark, root), build(spark, root).training)


def tune_risk_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the probability from which calls are best flagged as high risk."""
    return logged.best_thresholds(logged.labelled_calls(_scores(spark, root), build(spark, root).training))


def calibrate_risk_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the steps that turn a logged probability into a calibrated one; replaces MART.risk_calibration."""
    calls = logged.labelled_calls(_scores(spark, root), build(spark, root).training)
    return _published_table(spark, logged.calibration_steps(calls), "MART", "risk_calibration")


def band_vs_logged_class(spark: SparkSession, root: str) -> DataFrame:
    return logged.band_vs_logged_class(
        build(spark, root).country_year_risk, logged.latest_scores(_scores(spark, root))
    )


def unscored_latest_rows(spark: SparkSession, root: str) -> DataFrame:
    return logged.unscored_latest_rows(build(spark, root).scoring, logged.latest_scores(_scores(spark, root)))


# ------------------------------------------------------------- classifier


def model_path(spark: SparkSession, root: str) -> str:
    """Where the classifier for the tables in `root` is saved, in the shared folder."""
    return f"{shared_dir(spark)}/models/{MODEL_NAME}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def _split(spark: SparkSession, root: str) -> DataFrame:
    return model.holdout_split(build(spark, root).training)


def _part(split: DataFrame, name: str) -> DataFrame:
    return split.where(F.col("split") == name).drop("split")


def _stored_split(wh: Warehouse) -> DataFrame:
    """The training rows with their part, stored, as several steps read them."""
    return materialise(model.holdout_split(wh.training))


def _saved_or_trained(spark: SparkSession, root: str, split: DataFrame) -> model.RiskModel:
    """The saved classifier for `root`, trained first if there is none for its present rows. A damaged one is an error."""
    path = model_path(spark, root)
    train_rows = _part(split, "train")
    saved = model.current_version(spark, path)
    if saved is None or saved["training_rows"] != model.fingerprint(train_rows):
        return model.train(train_rows, path)
    return model.load(spark, path)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Training rows tagged 'train' or 'test', repeatably."""
    return _split(spark, root).select(
        "country_code", "country_name", "year", "high_risk_next_year", "split"
    )


def train_risk_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit the classifier on the training part and save it, replacing the previous one."""
    train_rows = _part(_stored_split(build_stored(spark, root)), "train")
    model.train(train_rows, model_path(spark, root))
    return model.training_summary(train_rows)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return model.feature_importance(spark, _saved_or_trained(spark, root, _stored_split(build_stored(spark, root))))


def classifier_evaluation(spark: SparkSession, root: str) -> DataFrame:
    split = _stored_split(build_stored(spark, root))
    return model.evaluate(_saved_or_trained(spark, root, split), _part(split, "test"))


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The classifier on each of the latest five years, trained on what was known by then."""
    wh = build_stored(spark, root)
    return model.walk_forward(features.labelled_rows(wh.fact_cases, wh.fact_coverage, wh.dim_country))


def improve_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Four candidate classifiers on the same latest years; the best is saved beside the scoring model, which stays."""
    rows = conformed_country_panel(spark, root)
    candidates = panel.candidate_features(rows, panel.epidemiological_features(rows))
    return model.compare_candidates(candidates, f"{model_path(spark, root)}-candidate")


def batch_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every scoring row with the saved classifier's class and probabilities.

    The predictions replace the table MART.mart_measles_risk_predictions.
    """
    wh = build_stored(spark, root)
    fitted = _saved_or_trained(spark, root, _stored_split(wh))
    preds = model.predict(fitted, wh.scoring)
    return _published_table(spark, preds, "MART", "mart_measles_risk_predictions")


# ----------------------------------------------------------- refreshes


def _refresh(spark: SparkSession, root: str) -> Refresh:
    job = Refresh(spark, run_folder(spark, "refresh"), model_path=model_path(spark, root))
    cases, coverage = line_tables(spark, root)
    job.run(cases, coverage, read_table(spark, root, "landing_objects"))
    return job


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild raw, staging, core and marts plus the check report; rows per output."""
    return _refresh(spark, root).row_counts()


def layered_publish(spark: SparkSession, root: str) -> DataFrame:
    """The objects a refresh publishes: staging and dimension views, fact and mart tables."""
    job = _refresh(spark, root)
    return job.publisher.objects().where(F.col("layer").isin("STAGE", "CORE", "MART")).where(
        F.col("name") != "check_report"
    )


def refresh_with_retrain(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh, then retrain, evaluate, score and publish predictions and flat scores."""
    job = _refresh(spark, root)
    return job.retrain_and_score()


def monthly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rows per output of a running warehouse: at its start (0), with the new files (1), run once more (2).

    It starts with the files that the load checkpoint records. The runs share nothing but the folder.
    """
    folder = run_folder(spark, "monthly")
    lines = line_tables(spark, root)
    recorded = F.broadcast(read_table(spark, root, "load_checkpoint").select(F.col("path").alias("file_path")))
    states = [[part.join(recorded, "file_path", "left_semi") for part in lines], lines, lines]
    runs = [
        Refresh(spark, folder, model_path=model_path(spark, root)).update(*state).select(F.lit(run).alias("run"), "output", "rows")
        for run, state in enumerate(states)
    ]
    side_outputs = ("model_metrics", "feature_importance", "mart_measles_risk_scores")
    return runs[0].union(runs[1]).union(runs[2]).where(~F.col("output").isin(*side_outputs))


def monthly_catch_up(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring the staged tables kept in `folder` up to date, one run per pending run date; what each run changed.

    A new folder (the default) starts with the files that the load checkpoint records.
    """
    warehouse = StagedWarehouse(spark, folder or run_folder(spark, "catch-up"))
    lines = line_tables(spark, root)
    recorded = F.broadcast(read_table(spark, root, "load_checkpoint").select(F.col("path").alias("file_path")))
    warehouse.start(*[part.join(recorded, "file_path", "left_semi") for part in lines])
    return warehouse.catch_up(*lines)


# ------------------------------------------------------- landing and streams


def dated_snapshot_landing(spark: SparkSession, root: str) -> DataFrame:
    """Write each feed's lines as dated CSV snapshots; one row per snapshot written."""
    cases, coverage = line_tables(spark, root)
    lines = cases.withColumnRenamed("cases", "value").unionByName(
        coverage.withColumnRenamed("coverage", "value")
    )
    return landing.land_snapshots(lines, f"{run_folder(spark, 'snapshots')}/landing")


def raw_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds loaded by one stream over their stored lines, each line once."""
    folder = run_folder(spark, "stream")
    lines = stream_table(spark, root, "case_lines").withColumnRenamed("cases", "value").unionByName(
        stream_table(spark, root, "coverage_lines").withColumnRenamed("coverage", "value")
    )
    raw_stream.append_rows(feeds.typed_lines(lines, "value"), f"{folder}/raw", f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/raw")


def stream_restart_recovery(spark: SparkSession, root: str) -> DataFrame:
    """The stream load stopped after its first batch and resumed from its checkpoint."""
    folder = run_folder(spark, "stream")
    return raw_stream.run_with_restart(spark, root, f"{folder}/raw", f"{folder}/checkpoint")


def scores_stream_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Newest valid logged score per country-year, kept by a streaming upsert."""
    folder = run_folder(spark, "scores-stream")
    calls = stream_table(spark, root, "prediction_log")
    scores_stream.start_scores_upsert(calls, f"{folder}/latest", f"{folder}/checkpoint").awaitTermination()
    return scores_stream.current_scores(spark, f"{folder}/latest")
