"""Check that every deterministic job returns the same rows as its reference SQL."""

import pytest

from tablelearn.execution import run_in_parallel
from tablelearn.plans.claims import duckdb_sql as claims_sql
from tablelearn.plans.claims import features, ingest, prepare, profile
from tablelearn.plans.scores import classifiers, costs
from tablelearn.plans.scores import duckdb_sql as scores_sql
from tablelearn.streaming import claims as claim_streams
from tablelearn.streaming import duckdb_sql as streams_sql
from tablelearn.streaming import monitors
from tablelearn.streaming import signal as signal_streams
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    ingest.claims_infer_schema: claims_sql.INFERRED_SCHEMA,
    ingest.claims_file_audit: claims_sql.FILE_AUDIT,
    ingest.claims_merge_feed: claims_sql.MERGED_RECORDS,
    profile.claims_table_shape: claims_sql.TABLE_SHAPE,
    profile.claims_missing_profile: claims_sql.MISSING_PROFILE,
    profile.claims_describe: claims_sql.COLUMN_SUMMARIES,
    profile.claims_screen_columns: claims_sql.SCREENING_VERDICTS,
    profile.claims_row_loss: claims_sql.ROW_LOSS,
    profile.claims_target_correlations: claims_sql.TARGET_CORRELATIONS,
    profile.claims_correlation_matrix: claims_sql.CORRELATION_MATRIX,
    profile.claims_class_balance: claims_sql.CLASS_BALANCE,
    prepare.claims_nullify_sentinels: claims_sql.NULLIFIED_RECORDS,
    prepare.claims_clean: claims_sql.CLEAN_RECORDS,
    prepare.claims_screen_then_clean: claims_sql.SCREENED_RECORDS,
    prepare.claims_nonzero_numeric: claims_sql.NONZERO_NUMBERS,
    prepare.claims_split_preview: claims_sql.SPLIT_PREVIEW,
    prepare.claims_prepare: claims_sql.PREPARED_RECORDS,
    prepare.claims_prepare_natural_test: claims_sql.PREPARED_WITH_NATURAL_TEST,
    features.claims_category_index: claims_sql.CATEGORY_INDEX,
    features.claims_one_hot: claims_sql.ONE_HOT_CATEGORIES,
    features.claims_linear_features: claims_sql.LINEAR_FEATURES,
    features.claims_sparse_features: claims_sql.SPARSE_FEATURES,
    features.claims_tree_features: claims_sql.TREE_FEATURES,
    features.claims_unseen_levels: claims_sql.UNSEEN_LEVELS,
    classifiers.classifier_accuracy: scores_sql.CONFUSION_COUNTS,
    classifiers.classifier_auc: scores_sql.ROC_AREAS,
    classifiers.classifier_roc_curve: scores_sql.ROC_CURVES,
    classifiers.classifier_best_threshold: scores_sql.BEST_THRESHOLDS,
    classifiers.tuning_report: scores_sql.RANKED_CANDIDATES,
    costs.gate_predictions: scores_sql.GATED_AMOUNTS,
    costs.cost_errors: scores_sql.COST_ERRORS,
    costs.cost_errors_by_make: scores_sql.COST_ERRORS_BY_MAKE,
    costs.cost_gini: scores_sql.GINI_INDICES,
    claim_streams.stream_claims_prepare: streams_sql.PREPARED_VERSIONS,
    claim_streams.stream_class_balance: streams_sql.YEARLY_CLASS_BALANCE,
    claim_streams.stream_missing_profile: streams_sql.DAILY_MISSING_PROFILE,
    claim_streams.stream_target_correlations: streams_sql.YEARLY_CORRELATIONS,
    signal_streams.stream_signal_ingest: streams_sql.LINES_PER_FILE,
    monitors.stream_classifier_accuracy: streams_sql.DAILY_ACCURACY,
    monitors.stream_cost_errors: streams_sql.WEEKLY_COST_ERRORS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql_on_sample_adversarial_and_empty_tables(
    spark, job, data_dir, hostile_dir, empty_dir
):
    def check_dataset(input_dir: str) -> None:
        assert_matches_sql(job(spark, input_dir), REFERENCE_SQL[job], input_dir)

    run_in_parallel(spark, check_dataset, [data_dir, hostile_dir, empty_dir])
