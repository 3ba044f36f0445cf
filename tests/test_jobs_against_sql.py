"""Compare each job that can be expressed in SQL with its reference query, row by row."""

import pytest

from ebbline.plans import (
    diagnostics,
    diagnostics_sql,
    features,
    features_sql,
    intake,
    intake_sql,
    labels,
    labels_sql,
    score_reports,
    score_reports_sql,
)
from ebbline.streaming import feed, quality, results_sql, running_features, spells
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    intake.ingest_activity_files: intake_sql.ACCEPTED_LINES,
    intake.rejected_lines: intake_sql.REJECTED_LINES,
    intake.file_validation_report: intake_sql.FILE_VALIDATION_REPORT,
    intake.column_type_profile: intake_sql.COLUMN_TYPE_PROFILE,
    intake.activity_input_checks: intake_sql.ACTIVITY_INPUT_CHECKS,
    intake.drop_leaky_rows: intake_sql.ROWS_BEFORE_CUTOFF,
    intake.merge_activity_feed: intake_sql.MERGED_ACTIVITY,
    intake.refresh_churn_status: intake_sql.REFRESHED_CHURN_STATUS,
    labels.churn_labels: labels_sql.CHURN_LABELS,
    labels.forward_churn_labels: labels_sql.FORWARD_CHURN_LABELS,
    labels.churn_rule_sensitivity: labels_sql.CHURN_RULE_SENSITIVITY,
    labels.label_agreement_by_pace: labels_sql.LABEL_AGREEMENT_BY_PACE,
    labels.rolling_cutoff_snapshots: labels_sql.ROLLING_CUTOFF_SNAPSHOTS,
    labels.balanced_weights: labels_sql.BALANCED_WEIGHTS,
    features.churn_overview: features_sql.CHURN_OVERVIEW,
    features.customer_profile: features_sql.CUSTOMER_PROFILE,
    features.betting_aggregates: features_sql.BETTING_AGGREGATES,
    features.activity_variances: features_sql.ACTIVITY_VARIANCES,
    features.mean_gaps: features_sql.MEAN_GAPS,
    features.transaction_gaps: features_sql.TRANSACTION_GAPS,
    features.numeric_features: features_sql.FILLED_FEATURES,
    features.feature_checks: features_sql.FEATURE_CHECKS,
    features.quantile_bin_edges: features_sql.QUANTILE_BIN_EDGES,
    features.quantile_bins: features_sql.QUANTILE_BINS,
    features.quantile_bin_indicators: features_sql.QUANTILE_BIN_INDICATORS,
    features.rare_level_map: features_sql.RARE_LEVEL_MAP,
    features.one_hot_features: features_sql.ONE_HOT_FEATURES,
    features.fit_preprocessing: features_sql.PREPROCESSING_STATE,
    features.training_matrix: features_sql.TRAINING_MATRIX,
    features.scoring_matrix: features_sql.SCORING_MATRIX,
    score_reports.write_predictions: score_reports_sql.DELIVERED_PREDICTIONS,
    score_reports.soft_vote: score_reports_sql.SOFT_VOTE,
    score_reports.threshold_sweep: score_reports_sql.THRESHOLD_SWEEP,
    score_reports.campaign_threshold: score_reports_sql.CAMPAIGN_THRESHOLD,
    score_reports.model_accuracy: score_reports_sql.MODEL_ACCURACY,
    score_reports.model_log_loss: score_reports_sql.MODEL_LOG_LOSS,
    score_reports.confusion_matrix: score_reports_sql.CONFUSION_MATRIX,
    score_reports.precision_recall_curve: score_reports_sql.PRECISION_RECALL_CURVE,
    score_reports.average_precision: score_reports_sql.AVERAGE_PRECISION,
    score_reports.model_auc: score_reports_sql.MODEL_AUC,
    score_reports.score_calibration: score_reports_sql.SCORE_CALIBRATION,
    score_reports.score_histogram: score_reports_sql.SCORE_HISTOGRAM,
    score_reports.score_density: score_reports_sql.SCORE_DENSITY,
    score_reports.scores_by_outcome: score_reports_sql.SCORES_BY_OUTCOME,
    diagnostics.error_table: diagnostics_sql.ERROR_TABLE,
    diagnostics.confident_misses: diagnostics_sql.CONFIDENT_MISSES,
    diagnostics.cohort_comparison: diagnostics_sql.COHORT_COMPARISON,
    diagnostics.activity_by_correctness: diagnostics_sql.ACTIVITY_BY_CORRECTNESS,
    diagnostics.errors_by_level: diagnostics_sql.ERRORS_BY_LEVEL,
    diagnostics.churn_rate_by_level: diagnostics_sql.CHURN_RATE_BY_LEVEL,
    diagnostics.customer_survival: diagnostics_sql.CUSTOMER_SURVIVAL,
    diagnostics.unseen_levels: diagnostics_sql.UNSEEN_LEVELS,
    diagnostics.feature_range_drift: diagnostics_sql.FEATURE_RANGE_DRIFT,
    feed.stream_feed_upsert: results_sql.CURRENT_FEED_ROWS,
    running_features.stream_customer_features: results_sql.RUNNING_FEATURES,
    spells.stream_churn_spells: results_sql.CHURN_SPELLS,
    quality.stream_score_quality: results_sql.DAILY_SCORE_QUALITY,
}

FULL_TABLE_JOBS = [
    intake.ingest_activity_files,
    intake.refresh_churn_status,
    labels.rolling_cutoff_snapshots,
    features.training_matrix,
    features.scoring_matrix,
    score_reports.precision_recall_curve,
]

JOBS_WITH_LARGE_INPUT_PATH = [
    intake.ingest_activity_files,
    intake.refresh_churn_status,
    features.churn_overview,
    features.customer_profile,
    features.mean_gaps,
    features.transaction_gaps,
    features.one_hot_features,
    score_reports.precision_recall_curve,
    score_reports.campaign_threshold,
    score_reports.score_density,
    score_reports.scores_by_outcome,
]


def assert_job_matches_sql(job, spark, input_dir):
    expected = run_sql(input_dir, SQL_BY_JOB[job])
    assert expected.num_rows
    assert_same_rows(job(spark, input_dir).toArrow(), expected)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql_on_messy_tables(job, spark, messy_dir):
    assert_job_matches_sql(job, spark, messy_dir)


@pytest.mark.parametrize("job", FULL_TABLE_JOBS)
def test_job_matches_sql_on_full_tables(job, spark, data_dir):
    assert_job_matches_sql(job, spark, data_dir)
