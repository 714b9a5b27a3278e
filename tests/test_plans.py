"""Shape of the physical plans of the read-only jobs.

Results alone do not show how a job would run on a large cluster, so these
tests read the planned operators: no Python evaluation in any plan (all
expressions stay in the JVM and in generated code), no cartesian or nested
loop joins, no window without a partition key (which Spark runs in a single
task), and scans that read only the columns a job needs.
"""

import pytest

from panelrisk import jobs
from panelrisk.operators import  quality
from panelrisk.plans.build import build, build_stored, line_tables
from panelrisk.sources import feeds
from tests.oracle import data_dir

READ_ONLY = [
    "multi_name_countries", "unnamed_staged_rows",
    "dose_order_violations", "dose_dropout_by_year", "coverage_above_target_streaks",
    "feed_line_profile",
    "code_variant_report", "downward_revisions", "revision_impact_on_risk",
    "risk_band_summary", "highest_risk_per_year", "top_risk_countries", "country_risk_history",
    "risk_normalisation_bounds", "coverage_shortfall_by_year",
    "training_label_balance", "country_panel_gaps", "unseen_scoring_countries",
    "not_null_checks", "referential_checks", "feed_file_routing",
    "landing_manifest", "latest_logged_scores", "model_disagreement", "model_score_summary",
    "model_drift_by_year", "logged_prediction_evaluation", "band_vs_logged_class",
    "unscored_latest_rows", "tune_risk_threshold",
]

PYTHON_NODES = ("Python", "ArrowEval", "BatchEval", "InPandas", "MapInArrow")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def nodes(plan):
    """Every node of a physical plan, depth first."""
    out = [plan]
    children = plan.children()
    for i in range(children.size()):
        out.extend(nodes(children.apply(i)))
    return out


def physical(df):
    return nodes(df._jdf.queryExecution().sparkPlan())


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_stays_in_the_jvm_and_partitioned(spark, root, name):
    check_plan(physical(getattr(jobs, name)(spark, root)))


def test_published_datasets_stay_in_the_jvm_and_partitioned(spark, root):
    for rows in build(spark, root).tables().values():
        check_plan(physical(rows))


def check_plan(plan):
    names = [n.nodeName() for n in plan]
    assert not [n for n in names if any(p in n for p in PYTHON_NODES)], names
    assert not [n for n in names if n in PAIRWISE_NODES], names
    for n in plan:
        if n.nodeName() == "Window":
            assert not n.partitionSpec().isEmpty(), n.toString()


def _scan_columns(df, table):
    cols = []
    for n in physical(df):
        if "Scan" in n.nodeName() and f"{table}.parquet" in n.toString():
            cols.append(set(n.schema().fieldNames()))
    return cols


def test_log_reports_read_only_needed_columns(spark, root):
    summary = _scan_columns(jobs.model_score_summary(spark, root), "prediction_log")
    assert summary == [{"model_name", "scored_at", "prediction"}]
    drift = _scan_columns(jobs.model_drift_by_year(spark, root), "prediction_log")
    assert drift == [{"model_name", "year", "prediction"}]


def test_staging_pushes_filters_to_the_line_scans(spark, root):
    wh = build(spark, root)
    for df, table in ((wh.stg_cases, "case_lines"), (wh.stg_coverage, "coverage_lines")):
        scans = [n for n in physical(df) if "Scan" in n.nodeName() and f"{table}.parquet" in n.toString()]
        assert scans
        for n in scans:
            pushed = n.metadata().get("PushedFilters").get()
            assert "IsNotNull(code)" in pushed, pushed


def test_stored_warehouse_reads_the_lines_once(spark, root):
    wh = build_stored(spark, root)
    for rows in (wh.training, wh.scoring, wh.country_year_risk):
        assert not [n for n in physical(rows) if "_lines.parquet" in n.toString()]


def test_check_history_reads_the_lines_again_for_their_dates_only(spark, root):
    history = quality.check_history(feeds.raw_rows(*line_tables(spark, root)))
    assert [c for t in ("case_lines", "coverage_lines") for c in _scan_columns(history, t)] == [{"file_path"}, {"file_path"}]


def test_shortfall_report_keeps_one_copy_of_the_rows_and_no_score(spark, root):
    plan = jobs.coverage_shortfall_by_year(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and "norm_cases" not in plan
