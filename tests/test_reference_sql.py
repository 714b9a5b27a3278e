"""Each deterministic job against its reference SQL, on the landed test tables
and on the small copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from panelrisk import jobs
from panelrisk.operators import reference_sql as R
from tests.oracle import assert_same, data_dir, duck

PAIRS = {
    "clean_cases": (jobs.clean_cases, R.CLEAN_CASES),
    "clean_coverage": (jobs.clean_coverage, R.CLEAN_COVERAGE),
    "dim_country": (jobs.dim_country, R.DIM_COUNTRY),
    "fact_cases": (jobs.fact_cases, R.FACT_CASES),
    "fact_coverage": (jobs.fact_coverage, R.FACT_COVERAGE),
    "raw_cases_load": (jobs.raw_cases_load, R.RAW_CASES_LOAD),
    "raw_coverage_load": (jobs.raw_coverage_load, R.RAW_COVERAGE_LOAD),
    "multi_name_countries": (jobs.multi_name_countries, R.MULTI_NAME_COUNTRIES),
    "unnamed_staged_rows": (jobs.unnamed_staged_rows, R.UNNAMED_STAGED_ROWS),
    "dose_order_violations": (jobs.dose_order_violations, R.DOSE_ORDER_VIOLATIONS),
    "coverage_above_target_streaks": (jobs.coverage_above_target_streaks, R.COVERAGE_ABOVE_TARGET_STREAKS),
    "dose_dropout_by_year": (jobs.dose_dropout_by_year, R.DOSE_DROPOUT_BY_YEAR),
    "country_year_risk": (jobs.country_year_risk, R.COUNTRY_YEAR_RISK),
    "risk_band_summary": (jobs.risk_band_summary, R.RISK_BAND_SUMMARY),
    "highest_risk_per_year": (jobs.highest_risk_per_year, R.HIGHEST_RISK_PER_YEAR),
    "top_risk_countries": (jobs.top_risk_countries, R.TOP_RISK_COUNTRIES),
    "country_risk_history": (jobs.country_risk_history, R.COUNTRY_RISK_HISTORY),
    "risk_normalisation_bounds": (jobs.risk_normalisation_bounds, R.RISK_NORMALISATION_BOUNDS),
    "coverage_shortfall_by_year": (jobs.coverage_shortfall_by_year, R.COVERAGE_SHORTFALL_BY_YEAR),
    "risk_training_set": (jobs.risk_training_set, R.RISK_TRAINING_SET),
    "risk_scoring_set": (jobs.risk_scoring_set, R.RISK_SCORING_SET),
    "training_label_balance": (jobs.training_label_balance, R.TRAINING_LABEL_BALANCE),
    "country_panel_gaps": (jobs.country_panel_gaps, R.COUNTRY_PANEL_GAPS),
    "unseen_scoring_countries": (jobs.unseen_scoring_countries, R.UNSEEN_SCORING_COUNTRIES),
    "not_null_checks": (jobs.not_null_checks, R.NOT_NULL_CHECKS),
    "referential_checks": (jobs.referential_checks, R.REFERENTIAL_CHECKS),
    "check_report": (jobs.check_report, R.CHECK_REPORT),
    "feed_line_profile": (jobs.feed_line_profile, R.FEED_LINE_PROFILE),
    "code_variant_report": (jobs.code_variant_report, R.CODE_VARIANT_REPORT),
    "feed_file_routing": (jobs.feed_file_routing, R.FEED_FILE_ROUTING),
    "landing_manifest": (jobs.landing_manifest, R.LANDING_MANIFEST),
    "load_reconciliation": (jobs.load_reconciliation, R.LOAD_RECONCILIATION),
    "risk_scores_view": (jobs.risk_scores_view, R.RISK_SCORES_VIEW),
    "latest_logged_scores": (jobs.latest_logged_scores, R.LATEST_LOGGED_SCORES),
    "model_disagreement": (jobs.model_disagreement, R.MODEL_DISAGREEMENT),
    "model_score_summary": (jobs.model_score_summary, R.MODEL_SCORE_SUMMARY),
    "model_drift_by_year": (jobs.model_drift_by_year, R.MODEL_DRIFT_BY_YEAR),
    "prediction_json_quarantine": (jobs.prediction_json_quarantine, R.PREDICTION_JSON_QUARANTINE),
    "raw_stream_load": (jobs.raw_stream_load, R.RAW_STREAM_LOAD),
    "stream_restart_recovery": (jobs.stream_restart_recovery, R.RAW_STREAM_LOAD),
    "incremental_raw_load": (jobs.incremental_raw_load, R.INCREMENTAL_RAW_LOAD),
    "scores_stream_flatten": (jobs.scores_stream_flatten, R.LATEST_LOGGED_SCORES),
    "conformed_country_panel": (jobs.conformed_country_panel, R.CONFORMED_COUNTRY_PANEL),
    "gap_filled_panel": (jobs.gap_filled_panel, R.GAP_FILLED_PANEL),
    "epidemiological_features": (jobs.epidemiological_features, R.EPIDEMIOLOGICAL_FEATURES),
    "regional_risk_report": (jobs.regional_risk_report, R.REGIONAL_RISK_REPORT),
    "coverage_incidence_lag": (jobs.coverage_incidence_lag, R.COVERAGE_INCIDENCE_LAG),
    "reported_value_history": (jobs.reported_value_history, R.REPORTED_VALUE_HISTORY),
    "tune_risk_threshold": (jobs.tune_risk_threshold, R.TUNE_RISK_THRESHOLD),
    "strict_csv_load": (jobs.strict_csv_load, R.STRICT_CSV_LOAD),
    "campaign_priorities": (jobs.campaign_priorities, R.CAMPAIGN_PRIORITIES),
    "calibrate_risk_probabilities": (jobs.calibrate_risk_probabilities, R.CALIBRATE_RISK_PROBABILITIES),
    "delivery_dry_run": (jobs.delivery_dry_run, R.DELIVERY_DRY_RUN),
    "scoring_input_audit": (jobs.scoring_input_audit, R.SCORING_INPUT_AUDIT),
    "quality_history": (jobs.quality_history, R.QUALITY_HISTORY),
    "dated_snapshot_landing": (jobs.dated_snapshot_landing, R.DATED_SNAPSHOT_LANDING),
}

FOLDERS = [os.environ.get("PANELRISK_TEST_SF", "sf0.01"), "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    root = data_dir(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, folder, name):
    root, con = folder
    job, sql = PAIRS[name]
    assert_same(job(spark, root), con, sql)
