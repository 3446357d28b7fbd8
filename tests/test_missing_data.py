"""Tests for query behaviour when input tables are empty or the registry has no available model."""

import shutil

import pytest

from ratewright.cli import get_builtin_queries
from ratewright.queries import lifecycle, scoring, serving
from tests.helpers import append_table_file, parametrize_queries

EMPTY_INPUT_ROW_COUNTS = {
    "data_quality_report": 28,
    "stream_service_counters": 4,
    "stream_metric_histograms": 18,
    "monitor_retrain_decision": 1,
}


@pytest.fixture
def without(awkward, tmp_path):
    def copy_with_empty_table(table_name):
        shutil.copytree(
            awkward,
            tmp_path / "data",
            ignore=shutil.ignore_patterns(f"{table_name}.parquet"),
        )
        append_table_file(tmp_path / "data", table_name, [])
        return str(tmp_path / "data")

    return copy_with_empty_table


@parametrize_queries(*get_builtin_queries().values())
@pytest.mark.parametrize("data_dir", ["empty"], indirect=True)
def test_empty_tables(rows, query):
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(query.__name__, 0)


@pytest.mark.parametrize(
    "absent_link", ["alias_changes", "model_versions", "stored_models"]
)
def test_no_production_model(spark, without, absent_link):
    data_dir = without(absent_link)
    for query in (
        scoring.batch_score_production,
        scoring.error_by_segment,
        serving.stream_predict,
    ):
        assert query(spark, data_dir).isEmpty()
    degradation_df = scoring.degradation_by_batch(spark, data_dir).drop(
        "batch_no", "records"
    )
    assert degradation_df.distinct().collect() == [(None, None, None, False)]
    responses_df = serving.stream_predict_model_reload(spark, data_dir).select(
        "http_status", "predicted_charge"
    )
    assert responses_df.distinct().collect() == [(503, None)]


def test_decisions_without_a_production_model(spark, without):
    data_dir = without("alias_changes")
    comparison_df = scoring.compare_stored_models(spark, data_dir).select(
        "is_production", "beats_production"
    )
    assert comparison_df.distinct().collect() == [(False, None)]
    assert lifecycle.retrain_after_merge(spark, data_dir).select(
        "production_rmse", "improved"
    ).first() == (None, True)
    decision = lifecycle.monitor_retrain_decision(spark, data_dir).first()
    assert (decision.holdout_rmse, decision.baseline_rmse, decision.rmse_degraded) == (
        None,
        None,
        False,
    )


def test_family_without_a_stored_model_scores_null(spark, without):
    scores_df = scoring.score_tree_models(spark, without("stored_models")).drop(
        "record_id"
    )
    assert scores_df.distinct().collect() == [(None, None)]
