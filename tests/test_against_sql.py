"""Check every query that can be expressed in SQL against its DuckDB reference query."""

from unittest.mock import patch

import pytest

from ratewright.operators import joins
from ratewright.queries import (
    baselines,
    baselines_sql,
    drift,
    drift_sql,
    feedback,
    feedback_sql,
    files,
    files_sql,
    ingestion,
    ingestion_sql,
    quality,
    quality_sql,
    registry,
    registry_sql,
    scoring,
    scoring_sql,
    serving,
    serving_sql,
)
from tests.helpers import assert_same_rows, parametrize_queries, collect_rows, run_sql

REFERENCE_SQL = {
    files.read_policy_csv: files_sql.CSV_RECORDS,
    files.validate_source_files: files_sql.FILE_VALIDATION_RESULTS,
    files.stream_ingest_files: files_sql.CURRENT_FILE_RECORDS,
    files.file_fingerprints: files_sql.FILE_FINGERPRINTS,
    quality.data_quality_report: quality_sql.QUALITY_REPORT,
    quality.unexpected_categories: quality_sql.UNEXPECTED_CATEGORIES,
    quality.quarantine_bad_records: quality_sql.RECORDS_WITH_FAILED_CHECKS,
    quality.iqr_outlier_records: quality_sql.OUTLIER_VALUES,
    quality.iqr_fences_by_broker: quality_sql.OUTLIER_BOUNDS_BY_BROKER,
    ingestion.ingest_initial_data: ingestion_sql.PROCESSED_INITIAL,
    ingestion.ingest_holdout_data: ingestion_sql.PROCESSED_HOLDOUT,
    ingestion.merge_training_data: ingestion_sql.MERGED_TRAINING_TABLE,
    ingestion.prepare_train_test: ingestion_sql.TRAIN_AND_TEST_SETS,
    ingestion.apply_training_transforms: ingestion_sql.TRANSFORMED_HOLDOUT,
    ingestion.onehot_fitted_categories: ingestion_sql.ONE_HOT_REGIONS,
    ingestion.encode_requests: ingestion_sql.ENCODED_REQUESTS,
    baselines.feature_baselines: baselines_sql.FEATURE_PROFILES,
    baselines.incremental_baselines: baselines_sql.CUMULATIVE_PROFILES,
    baselines.read_baseline_documents: baselines_sql.RUN_PROFILES,
    drift.drift_bin_counts: drift_sql.BIN_COUNTS,
    drift.psi_drift_report: drift_sql.DRIFT_REPORT,
    drift.psi_by_batch: drift_sql.DRIFT_BY_BATCH,
    drift.psi_by_broker: drift_sql.DRIFT_BY_BROKER,
    drift.prediction_drift: drift_sql.PREDICTION_DRIFT,
    drift.drift_any_table: drift_sql.LINE_ITEM_DRIFT,
    drift.stream_daily_drift: drift_sql.DAILY_REQUEST_DRIFT,
    drift.stream_drift_gauge: drift_sql.LATEST_DAY_DRIFT,
    scoring.background_sample: scoring_sql.BACKGROUND_SAMPLE,
    serving.stream_request_dead_letters: serving_sql.REJECTED_FIELDS,
    serving.stream_service_counters: serving_sql.SERVICE_COUNTERS,
    serving.stream_metric_histograms: serving_sql.METRIC_HISTOGRAMS,
    serving.stream_scrape_windows: serving_sql.SCRAPE_WINDOWS,
    serving.prediction_cards: serving_sql.PREDICTION_CARDS,
    serving.rank_feature_impact: serving_sql.RANKED_IMPACTS,
    serving.impact_chart_texts: serving_sql.CHART_LABELS,
    serving.served_feature_importance: serving_sql.IMPORTANCE_BY_VERSION,
    serving.risk_tier_by_bmi_band: serving_sql.RISK_TIERS_BY_BMI_BAND,
    serving.latency_sla_report: serving_sql.LATENCY_REPORT,
    serving.served_version_audit: serving_sql.SERVED_VERSION_AUDIT,
    feedback.feedback_accuracy_daily: feedback_sql.DAILY_ACCURACY,
    feedback.feedback_reconciliation: feedback_sql.POST_OUTCOMES,
    feedback.feedback_coverage: feedback_sql.DAILY_COVERAGE,
    feedback.feedback_to_training_rows: feedback_sql.LABELLED_RECORDS,
    feedback.stream_feedback_log: feedback_sql.FEEDBACK_LOG,
    feedback.stream_feedback_upsert: feedback_sql.CURRENT_CHARGES,
    feedback.stream_feedback_join: feedback_sql.FEEDBACK_PAIRS,
    feedback.stream_performance_decay: feedback_sql.DECAY_BY_VERSION,
    registry.run_tracking_table: registry_sql.TRACKING_TABLE,
    registry.run_leaderboard: registry_sql.LEADERBOARD,
    registry.register_model_versions: registry_sql.VERSIONS_AFTER_REGISTRATION,
    registry.promote_best_version: registry_sql.STAGES_AFTER_PROMOTION,
    registry.model_info_cards: registry_sql.MODEL_CARDS,
    registry.production_history: registry_sql.PRODUCTION_PERIODS,
}


@parametrize_queries(*REFERENCE_SQL)
def test_query_matches_reference_sql(rows, data_dir, query):
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    assert_same_rows(rows, expected)
    assert list(rows[0]) == list(expected[0])


@pytest.mark.parametrize(
    "query",
    [
        quality.iqr_fences_by_broker,
        drift.psi_by_broker,
        ingestion.onehot_fitted_categories,
    ],
)
@pytest.mark.parametrize("limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_lookup_joins_with_and_without_broadcast_in_non_ansi_mode(
    spark, awkward, query, limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with patch.object(joins, "BROADCAST_LIMIT_BYTES", limit):
        assert_same_rows(
            collect_rows(query(session, awkward)),
            run_sql(awkward, REFERENCE_SQL[query]),
        )
